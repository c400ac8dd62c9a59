"""Reference SQL (DuckDB dialect) for vessel matching, market coverage, sheet checks and the report update."""

from __future__ import annotations

from keelson.plans.detail_sql import FLEET_MANAGER_REPORT_SQL, ONE_ROW_PER_VESSEL_CTE, _WS, canon
from keelson.plans.lists_sql import LIST_ITEMS_SQL
from keelson.plans.sheets_sql import SHEET_IMPORT_SQL, _collapse, _fee
from keelson.plans.summary import SUMMARY_COLUMNS
from keelson.plans.summary_sql import MANAGER_SUMMARY_SQL

_TRIPLES = ("list_distinct(list_transform(range(1, length(name) + 1), "
            "lambda i: substr(' ' || name || ' ', CAST(i AS INTEGER), 3)))")
_NAME = f"trim(regexp_replace(lower(ship_name), '{_WS}+', ' ', 'g'), ' ')"

# Every pair of names is compared, which only small tables allow.
UNMATCHED_VESSEL_CANDIDATES_SQL = f"""
WITH known AS (SELECT DISTINCT {_NAME} AS name, {canon('imo_no')} AS k FROM ship_registry),
lost AS (
  SELECT {_NAME} AS name, CAST(count(*) AS BIGINT) AS fleet_rows FROM fleet_list
  WHERE {canon('lr_no')} IS NULL OR {canon('lr_no')} NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
  GROUP BY 1 HAVING {_NAME} <> ''
),
ours AS (SELECT name, {_TRIPLES} AS t FROM lost),
theirs AS (SELECT name, {_TRIPLES} AS t FROM (SELECT DISTINCT name FROM known WHERE name <> '')),
pairs AS (
  SELECT o.name, r.name AS match, len(list_intersect(o.t, r.t)) AS shared, len(o.t) + len(r.t) AS total FROM ours o, theirs r
),
best AS (
  SELECT name, match, CAST(shared AS DOUBLE) / (total - shared) AS similarity FROM pairs
  WHERE shared * 2 >= total - shared
  QUALIFY rank() OVER (PARTITION BY name ORDER BY CAST(shared AS DOUBLE) / (total - shared) DESC) = 1
),
keys AS (
  SELECT b.name, max(similarity) AS similarity, list_sort(list(DISTINCT k.k) FILTER (WHERE k.k IS NOT NULL)) AS candidates
  FROM best b JOIN known k ON k.name = b.match GROUP BY b.name
)
SELECT name AS ship_name, fleet_rows, similarity, coalesce(candidates, CAST([] AS VARCHAR[])) AS candidates
FROM lost LEFT JOIN keys USING (name)
"""

CASE_CONTRACT_STATUS_SQL = f"""
WITH entries AS (
  SELECT {canon("i.fields['LR_No']")} AS k, i.id AS item_id, i.fields['Status'] AS status, p.fetched_at AS listed_at,
    i.export_id, i.page_no, i.position
  FROM ({LIST_ITEMS_SQL}) i
  JOIN (SELECT export_id, page_no, max(fetched_at) AS fetched_at FROM list_pages GROUP BY ALL) p USING (export_id, page_no)
),
opened AS (SELECT case_id, {canon('imo_no')} AS imo_key, opened_at FROM case_summary)
SELECT c.*, e.item_id, e.status, e.listed_at, coalesce(e.status = 'Contract sent', false) AS contracted
FROM opened c LEFT JOIN entries e ON e.k = c.imo_key AND e.listed_at <= c.opened_at
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY e.listed_at DESC NULLS LAST, e.export_id DESC, e.page_no DESC,
                           e.position DESC) = 1
"""

CASES_AFTER_UPDATES_SQL = f"""
SELECT DISTINCT case_id, {canon('imo_no')} AS imo_key, opened_at, f.status, last_updated AS updated_at,
  (epoch_us(opened_at) - epoch_us(last_updated)) // 86400000000 AS days_after
FROM case_summary JOIN fleet_list f ON {canon('imo_no')} = {canon('lr_no')}
WHERE opened_at >= last_updated AND opened_at <= last_updated + INTERVAL 30 DAY
"""

MODEL_REUSE_PLAN_SQL = f"""
WITH {ONE_ROW_PER_VESSEL_CTE},
refs AS (
  SELECT {canon('lr_no')} AS k, list_sort(list(DISTINCT model_ref)) AS model_refs FROM model_list GROUP BY 1 HAVING k IS NOT NULL
),
wanted AS (
  SELECT k, glimo, dob FROM one WHERE k IN (SELECT {canon('lr_no')} FROM fleet_list) AND k NOT IN (SELECT k FROM refs)
),
donors AS (SELECT one.k, glimo, dob, model_refs FROM one JOIN refs ON refs.k = one.k),
pairs AS (
  SELECT w.k AS imo_key, w.glimo, w.dob, d.k AS donor_key, d.dob AS donor_dob, d.model_refs,
    abs((w.dob // 100 * 12 + w.dob % 100) - (d.dob // 100 * 12 + d.dob % 100)) AS months_apart
  FROM wanted w LEFT JOIN donors d ON d.glimo = w.glimo
)
SELECT imo_key, glimo, dob, donor_key, months_apart, coalesce(model_refs, CAST([] AS VARCHAR[])) AS model_refs
FROM pairs
QUALIFY row_number() OVER (PARTITION BY imo_key ORDER BY months_apart NULLS LAST, donor_dob NULLS LAST, donor_key) = 1
"""

MARKET_COVERAGE_SQL = f"""
WITH places AS (
  SELECT DISTINCT {canon('r.imo_no')} AS k, g.area, t.ship_type FROM ship_registry r
  LEFT JOIN manager_regions g ON g.country = r.manager_country
  LEFT JOIN ship_type_map t ON t.type_detail = r.type_detail
),
areas AS (SELECT DISTINCT k, area FROM places WHERE area IS NOT NULL),
types AS (SELECT DISTINCT k, ship_type FROM places WHERE ship_type IS NOT NULL),
fleet AS (SELECT {canon('lr_no')} AS k, bool_or(coalesce(status = 'Contract sent', false)) AS sent FROM fleet_list GROUP BY 1),
counted AS (
  SELECT 'cell' AS level, area, ship_type, k FROM areas JOIN types USING (k)
  UNION ALL SELECT 'area', area, 'All', k FROM areas
  UNION ALL SELECT 'type', 'All', ship_type, k FROM types
  UNION ALL SELECT 'total', 'All', 'All', k FROM (SELECT DISTINCT k FROM places)
)
SELECT level, area, ship_type, CAST(count(*) AS BIGINT) AS vessels, CAST(count(sent) AS BIGINT) AS listed,
  CAST(count(*) FILTER (WHERE sent) AS BIGINT) AS contracted,
  CAST(count(*) FILTER (WHERE sent) AS DOUBLE) / count(*) AS share
FROM counted LEFT JOIN fleet USING (k) WHERE k IS NOT NULL GROUP BY level, area, ship_type
"""


def _compared() -> str:
    columns = {"ship_name": _collapse("r.ship_name"), "technical_manager": _collapse("r.manager"),
               "tech_manager_domicile": _collapse("r.manager_country"), "lr_region": _collapse("g.area"),
               "gt": "CAST(r.gt AS VARCHAR)", "dob": "CAST(r.dob AS VARCHAR)"}
    return "\n  UNION ALL ".join(
        f"SELECT s.workbook, s.row_no, s.k AS imo_key, '{name}' AS column_name, s.{name} AS sheet_value, "
        f"coalesce(list_sort(list(DISTINCT {given}) FILTER (WHERE {given} IS NOT NULL)), CAST([] AS VARCHAR[])) AS registry_values "
        f"FROM s JOIN r ON r.k = s.k LEFT JOIN manager_regions g ON g.country = r.manager_country "
        f"WHERE s.{name} IS NOT NULL GROUP BY ALL" for name, given in columns.items())


SHEET_REGISTRY_CHECK_SQL = f"""
WITH s AS (SELECT *, {canon('imo_no')} AS k FROM ({SHEET_IMPORT_SQL}) WHERE imo_no IS NOT NULL),
r AS (SELECT *, {canon('imo_no')} AS k FROM ship_registry),
compared AS (
  {_compared()}
)
SELECT * FROM compared
WHERE NOT list_contains(registry_values, sheet_value) AND NOT (sheet_value = '0' AND len(registry_values) = 0)
  AND NOT (column_name IN ('gt', 'dob') AND coalesce(list_contains(
    list_transform(registry_values, lambda v: TRY_CAST(v AS DOUBLE)), {_fee('sheet_value')}), false))
UNION ALL
SELECT workbook, row_no, k, 'imo_no', imo_no, CAST([] AS VARCHAR[]) FROM s
WHERE k IS NULL OR k NOT IN (SELECT k FROM r WHERE k IS NOT NULL)
"""

_ROW = [c for c in SUMMARY_COLUMNS if c not in ("manager", "manager_country", "area")]

MANAGER_REPORT_UPDATE_SQL = f"""
WITH old AS ({MANAGER_SUMMARY_SQL}), new AS ({FLEET_MANAGER_REPORT_SQL})
SELECT manager, manager_country, area, CASE WHEN o.csi IS NULL THEN 'new' WHEN n.csi IS NULL THEN 'gone' ELSE 'changed' END AS change,
  {", ".join(f"CASE WHEN n.csi IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _ROW)}
FROM old o FULL JOIN new n USING (manager, manager_country, area)
WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _ROW)}
"""
