"""Every query against its reference SQL, on the small tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from keelson.plans import coverage, detail, detail_sql, fleet_changes, lists, lists_sql, matching, matching_sql
from keelson.plans import pricing, registry, registry_sql, report, report_update, sheets, sheets_sql
from keelson.plans import sketches, sketches_sql, summary, summary_sql
from oracle import assert_same, duck

CASES = [
    (summary.manager_summary, summary_sql.MANAGER_SUMMARY_SQL),
    (summary.manager_summary_csv, summary_sql.MANAGER_SUMMARY_CSV_SQL),
    (summary.manager_summary_intended, summary_sql.MANAGER_SUMMARY_INTENDED_SQL),
    (summary.manager_fleet_counts, summary_sql.MANAGER_FLEET_COUNTS_SQL),
    (summary.ship_type_counts, summary_sql.SHIP_TYPE_COUNTS_SQL),
    (summary.class_counts, summary_sql.CLASS_COUNTS_SQL),
    (summary.contract_counts, summary_sql.CONTRACT_COUNTS_SQL),
    (summary.class_coverage, summary_sql.CLASS_COVERAGE_SQL),
    (summary.missing_class_fees, summary_sql.MISSING_CLASS_FEES_SQL),
    (summary.missing_class_japan, summary_sql.MISSING_CLASS_JAPAN_SQL),
    (summary.coverage_flags, summary_sql.COVERAGE_FLAGS_SQL),
    (summary.client_sent_lr, summary_sql.CLIENT_SENT_LR_SQL),
    (summary.client_sent_lr_japan, summary_sql.CLIENT_SENT_LR_JAPAN_SQL),
    (summary.prospect_open_rows, summary_sql.PROSPECT_OPEN_ROWS_SQL),
    (summary.prospect_japan, summary_sql.PROSPECT_JAPAN_SQL),
    (summary.prospect_managers, summary_sql.PROSPECT_MANAGERS_SQL),
    (summary.duplicate_row_weights, summary_sql.DUPLICATE_ROW_WEIGHTS_SQL),
    (summary.unlisted_class_codes, summary_sql.UNLISTED_CLASS_CODES_SQL),
    (pricing.enrol_pricing, registry_sql.ENROL_PRICING_SQL),
    (pricing.stale_fee_rows, registry_sql.STALE_FEE_ROWS_SQL),
    (report.detail_csv_export, detail_sql.DETAIL_CSV_EXPORT_SQL),
    (detail.vessel_detail, detail_sql.VESSEL_DETAIL_SQL),
    (detail.vessel_detail_intended, detail_sql.VESSEL_DETAIL_INTENDED_SQL),
    (report.fleet_manager_report, detail_sql.FLEET_MANAGER_REPORT_SQL),
    (report.list_manager_report, detail_sql.LIST_MANAGER_REPORT_SQL),
    (fleet_changes.vessel_detail_changes, detail_sql.VESSEL_DETAIL_CHANGES_SQL),
    (fleet_changes.unlisted_fleet_fees, detail_sql.UNLISTED_FLEET_FEES_SQL),
    (detail.canonical_imo_keys, detail_sql.CANONICAL_IMO_KEYS_SQL),
    (detail.fleet_unmatched_vessels, detail_sql.FLEET_UNMATCHED_VESSELS_SQL),
    (detail.vessel_source_matches, detail_sql.VESSEL_SOURCE_MATCHES_SQL),
    (registry.sister_group_sizes, registry_sql.SISTER_GROUP_SIZES_SQL),
    (registry.lead_sister_roles, registry_sql.LEAD_SISTER_ROLES_SQL),
    (registry.sister_group_profile, registry_sql.SISTER_GROUP_PROFILE_SQL),
    (registry.registry_duplicate_imos, registry_sql.REGISTRY_DUPLICATE_IMOS_SQL),
    (registry.manager_domicile_conflicts, registry_sql.MANAGER_DOMICILE_CONFLICTS_SQL),
    (registry.registry_with_area, registry_sql.REGISTRY_WITH_AREA_SQL),
    (registry.unmapped_manager_countries, registry_sql.UNMAPPED_MANAGER_COUNTRIES_SQL),
    (registry.unmapped_type_details, registry_sql.UNMAPPED_TYPE_DETAILS_SQL),
    (registry.unpriced_ship_types, registry_sql.UNPRICED_SHIP_TYPES_SQL),
    (registry.sister_fleet_coverage, registry_sql.SISTER_FLEET_COVERAGE_SQL),
    (sheets.workbook_rows, sheets_sql.WORKBOOK_ROWS_SQL),
    (sheets.normalize_headers, sheets_sql.NORMALIZE_HEADERS_SQL),
    (sheets.sheet_import, sheets_sql.SHEET_IMPORT_SQL),
    (sheets.sheet_import_keyed, sheets_sql.SHEET_IMPORT_KEYED_SQL),
    (sheets.sheet_type_profile, sheets_sql.SHEET_TYPE_PROFILE_SQL),
    (sheets.sheet_fee_values, sheets_sql.SHEET_FEE_VALUES_SQL),
    (sheets.sheet_fee_rejects, sheets_sql.SHEET_FEE_REJECTS_SQL),
    (sheets.sheet_fee_stats, sheets_sql.SHEET_FEE_STATS_SQL),
    (sheets.sheet_type_crosstab, sheets_sql.SHEET_TYPE_CROSSTAB_SQL),
    (sheets.sheet_class_crosstab, sheets_sql.SHEET_CLASS_CROSSTAB_SQL),
    (sheets.manager_analytics, sheets_sql.MANAGER_ANALYTICS_SQL),
    (sheets.saved_import_analytics, sheets_sql.MANAGER_ANALYTICS_SQL),
    (sheets.analytics_sql_types, sheets_sql.ANALYTICS_SQL_TYPES_SQL),
    (lists.list_items, lists_sql.LIST_ITEMS_SQL),
    (lists.list_field_names, lists_sql.LIST_FIELD_NAMES_SQL),
    (lists.list_export_merge, lists_sql.LIST_EXPORT_MERGE_SQL),
    (lists.list_export_audit, lists_sql.LIST_EXPORT_AUDIT_SQL),
    (lists.list_export_changes, lists_sql.LIST_EXPORT_CHANGES_SQL),
    (matching.unmatched_vessel_candidates, matching_sql.UNMATCHED_VESSEL_CANDIDATES_SQL),
    (matching.case_contract_status, matching_sql.CASE_CONTRACT_STATUS_SQL),
    (matching.cases_after_updates, matching_sql.CASES_AFTER_UPDATES_SQL),
    (matching.model_reuse_plan, matching_sql.MODEL_REUSE_PLAN_SQL),
    (coverage.market_coverage, matching_sql.MARKET_COVERAGE_SQL),
    (coverage.sheet_registry_check, matching_sql.SHEET_REGISTRY_CHECK_SQL),
    (report_update.manager_report_update, matching_sql.MANAGER_REPORT_UPDATE_SQL),
    (sketches.manager_fee_quantiles, sketches_sql.MANAGER_FEE_QUANTILES_SQL),
    (sketches.client_vessel_counts, sketches_sql.CLIENT_VESSEL_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def connections(sf_small, odd_dir):
    return {"sf0.001": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_reference_sql(spark, connections, scale, query, sql):
    root, con = connections[scale]
    assert os.path.isdir(root)
    assert_same(query(spark, root), con, sql)
