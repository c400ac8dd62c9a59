"""Business constants of the fleet reports.

Every value here is part of the report definition: changing one changes
results.  Jobs take these as defaults and accept overrides as arguments.
"""

from __future__ import annotations

# Report grain of the manager summary: technical manager, country, area.
GROUP_COLUMNS = ("manager", "manager_country", "area")

# Status that marks a sent contract (exact, case-sensitive).
CONTRACT_SENT = "Contract sent"

# The house class code.
HOUSE_CLASS = "LR"

# Country of build that the Japan-built metrics look for (exact).
JAPAN = "Japan"

# The twelve report ship types with their output column names, in report
# order.  The last one really has a leading space.
REPORT_SHIP_TYPES = (
    ("Bulk carrier", "bulk_carrier"),
    ("Container ship", "container_ship"),
    ("Ferry", "ferry"),
    ("Gas", "gas"),
    ("General cargo", "general_cargo"),
    ("Oil tanker", "oil_tanker"),
    ("OSV", "osv"),
    ("Other type", "other_type"),
    ("Passenger", "passenger"),
    ("Roro cargo", "roro_cargo"),
    ("Vehicle carrier", "vehicle_carrier"),
    (" Yacht", "yacht"),
)

# The ten report class codes, in report order; output columns are lower case.
REPORT_CLASSES = ("AB", "BV", "CC", "IR", "KR", "NK", "OT", "RI", "VL", "LR")

# Enrolment rate card: exact, case-sensitive keys in one namespace (enrol
# types and ship types share it) mapped to the fee in GBP.
RATE_CARD = {
    "transfer": 0,
    "sers_sister": 1000,
    "Lead": 5000,
    "Sister": 1000,
    "Passenger Ship": 10300,
    "Passenger": 10300,
    "Ferry": 10300,
    "Container": 7700,
    "Tanker": 5750,
    "Oil tanker": 5750,
    "Bulk Carrier": 6400,
    "Bulk carrier": 100,
    "Ro/Ro Cargo": 7700,
    "Roro cargo": 7700,
    "vehicle carrier": 7700,
    "Vehicle carrier": 7700,
    "gas": 7050,
    "General Cargo": 7050,
    "General cargo": 7050,
    "OSV": 7050,
    "Yacht": 9500,
    "Other": 7050,
    "Container ship": 100,
}

# Export headers that carry the vessel number under another spelling, with
# the column they fill.
VESSEL_KEY_HEADERS = {"LR No": "lr_no", "LRNo": "lr_no"}

# All spellings of the vessel number's header.
VESSEL_KEY_SPELLINGS = ("IMO No", "LR No", "LRNo")

# Fleet-list fields that the list export drops.
LIST_SYSTEM_FIELDS = ("FolderChildCount", "Edit", "_ComplianceFlags")

# Escape that list exports use for a space inside a field name.
LIST_SPACE_ESCAPE = "_x0020_"

# Main sheet of the team workbooks.
MAIN_SHEET = "Fleet detail 2025-07"

# Normalized sheet headers and the column each lands in after import.
SHEET_COLUMNS = (
    ("technical.manager", "technical_manager"),
    ("tech_manager_domicile", "tech_manager_domicile"),
    ("lr_region", "lr_region"),
    ("ship_type_profile_main", "ship_type_profile_main"),
    ("classgroup", "classgroup"),
    ("approx._enrol_fee_â£", "approx_enrol_fee_gbp"),
    ("ship_name", "ship_name"),
    ("imo_no", "imo_no"),
    ("gt", "gt"),
    ("dob", "dob"),
    ("client_name", "client_name"),
    ("comments", "comments"),
)

# Imported columns that the analytics strip of edge white space before
# grouping, when the table has them (tables loaded by other tools may not be
# cleaned).
ANALYTICS_STRIPPED_COLUMNS = ("technical_manager", "ship_type_profile_main", "classgroup",
                              "approx_enrol_fee_gbp")

# Grain of the sheet analytics and the unique key of the keyed import.
SHEET_GROUP_COLUMNS = ("technical_manager", "tech_manager_domicile", "lr_region")
SHEET_UNIQUE_KEY = ("lr_region", "tech_manager_domicile", "technical_manager")

# Vessel-detail columns (internal name, display name) in report order.
DETAIL_COLUMNS = (
    ("manager", "Technical Manager Name"),
    ("manager_country", "Technical Manager Country of Domicile"),
    ("area", "Area"),
    ("client_name", "Client Name"),
    ("ship_name", "Ship Name"),
    ("ship_type", "Ship Type"),
    ("type_detail", "Type detail"),
    ("imo_no", "IMO No"),
    ("class1", "Class1"),
    ("class2", "Class 2"),
    ("gb_owner", "GB Owner"),
    ("gbo_country", "GBO Country"),
    ("lbp", "LBP"),
    ("gt", "GT"),
    ("dwt", "DWT"),
    ("ship_status", "Ship Status"),
    ("dob", "DOB"),
    ("cob", "COB"),
    ("ship_builder", "Ship Builder"),
    ("yard_no", "Yard No"),
    ("built_to_lr_class", "Built to LR Class"),
    ("note_flag", "SERS DESCRP.NOTE FLAG"),
    ("eco_flag", "ECO NOTATION FLAG"),
    ("ssd", "SSD"),
    ("glimo", "GLIMO"),
    ("contract_signed_date", "Contract Signed Date"),
    ("status", "Status"),
    ("transfer", "transfer"),
    ("sers_sister", "sers_sister"),
    ("role", "Client lead / sister"),
    ("enrol_type", "Enrol type"),
    ("enrol_fee", "Enrol Fee"),
)

# Manager-summary columns after the grain (internal name, display name).
SUMMARY_DISPLAY_NAMES = (
    ("manager", "Technical Manager Name"),
    ("manager_country", "Technical Manager Country of Domicile"),
    ("area", "Area"),
    *((name, label) for label, name in REPORT_SHIP_TYPES),
    *((code.lower(), code) for code in REPORT_CLASSES),
    ("fleet_total", "fleet_total"),
    ("csi", "csi"),
    ("cse", "cse"),
    ("csi_lr", "CSI LR"),
    ("not_csi_lr", "Not CSI LR"),
    ("enrol_lr_missing", "enrol_lr_missing"),
    ("cpe_lr_missing", "cpe_lr_missing"),
    ("jcob_ship_missing", "jcob_ship_missing"),
    ("all_sers_csi", "All SERS CSI"),
    ("all_lr", "All LR"),
    ("no_lr_ship", "no_lr_ship"),
    ("enrol_lr_ship", "enrol_lr_ship"),
    ("cpe_lr_ship", "cpe_lr_ship"),
    ("jcob_lr_ship", "jcob_lr_ship"),
    ("no_lr_client", "no_lr_client"),
    ("enrol_lr_client", "enrol_lr_client"),
    ("cpe_lr_client", "cpe_lr_client"),
    ("jcob_lr_client", "jcob_lr_client"),
)

# Largest lookup table that jobs broadcast without a shuffle.
BROADCAST_MAX_ROWS = 100_000
