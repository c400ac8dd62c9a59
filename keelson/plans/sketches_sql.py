"""Reference SQL (DuckDB dialect) for the reports from saved sketches, exact for groups within a sketch's size."""

from __future__ import annotations

from keelson.plans.detail_sql import canon
from keelson.plans.lists_sql import LIST_ITEMS_SQL
from keelson.plans.sheets_sql import _GROUPED, SHEET_IMPORT_SQL, _fee

MANAGER_FEE_QUANTILES_SQL = f"""
WITH priced AS (SELECT *, {_fee('approx_enrol_fee_gbp')} AS fee FROM ({SHEET_IMPORT_SQL}) WHERE {_GROUPED})
SELECT technical_manager, tech_manager_domicile, lr_region,
  count(DISTINCT workbook) AS imports, count(*) AS rows, count(fee) AS priced_rows,
  quantile_disc(fee, 0.5) AS median_fee, quantile_disc(fee, 0.9) AS high_fee
FROM priced GROUP BY ALL
"""

CLIENT_VESSEL_COUNTS_SQL = f"""
SELECT fields['Client_Name'] AS client_name, count(DISTINCT export_id) AS runs,
  count(DISTINCT {canon("fields['LR_No']")}) AS vessels
FROM ({LIST_ITEMS_SQL}) GROUP BY 1
"""
