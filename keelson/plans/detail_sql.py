"""Reference SQL (DuckDB dialect) for the vessel detail and its key checks.

The detail is written literally: the registry joined three times on the
canonical key, every combination one row.  ``FLEET_MANAGER_REPORT_SQL`` runs
the long-form manager summary over it.
"""

from __future__ import annotations

from keelson.config import RATE_CARD
from keelson.plans.lists_sql import LIST_EXPORT_MERGE_SQL
from keelson.plans.summary_sql import MANAGER_SUMMARY_SQL
from keelson.schemas import SHIP_REGISTRY, VESSEL_DETAIL

# White space as Python's str.isspace sees it, for RE2 (whose \s is ASCII only).
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def canon(expr: str) -> str:
    """Canonical vessel key of a text expression."""
    stripped = f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"nullif(regexp_replace({stripped}, '\\.0$', ''), '')"


_CARD_ROWS = ", ".join("('" + k.replace("'", "''") + f"', {v})" for k, v in RATE_CARD.items())
RATE_CARD_CTE = f"card(card_key, fee) AS (VALUES {_CARD_ROWS})"

SISTER_ROLES_CTE = """roles AS (
  SELECT *,
    CASE WHEN n = 1 THEN 'Lead'
         WHEN n = 2 THEN CASE WHEN dob = mn THEN 'Lead' ELSE 'Sister' END
         ELSE CASE WHEN dob = mx THEN 'Sister' ELSE 'Lead' END END AS role
  FROM (SELECT *, count(*) OVER w AS n, min(dob) OVER w AS mn, max(dob) OVER w AS mx
        FROM ship_registry WHERE glimo IS NOT NULL WINDOW w AS (PARTITION BY glimo))
)"""

VESSEL_DETAIL_SQL = f"""
WITH {RATE_CARD_CTE},
{SISTER_ROLES_CTE},
f AS (SELECT *, {canon('lr_no')} AS k FROM fleet_list),
r AS (SELECT *, {canon('imo_no')} AS k FROM ship_registry),
c AS (SELECT *, {canon('imo_no')} AS k FROM case_summary),
m AS (SELECT *, {canon('lr_no')} AS k FROM model_list),
r3 AS (SELECT *, {canon('imo_no')} AS k FROM roles),
joined AS (
  SELECT r1.manager, r1.manager_country, g.area, f.client_name, f.ship_name, t.ship_type,
    r1.type_detail, f.k AS imo_no, r1.class1, r1.class2, r1.gb_owner, r1.gbo_country,
    r1.lbp, r1.gt, r1.dwt, r1.ship_status, r1.dob, r1.cob, r1.ship_builder, r1.yard_no,
    r1.built_to_lr_class, c.note_flag, c.eco_flag, r1.ssd, r1.glimo,
    f.contract_signed_date, f.status, 'N' AS transfer, 'Y' AS sers_sister, r3.role
  FROM f
  JOIN r r1 ON r1.k IS NOT DISTINCT FROM f.k
  JOIN ship_type_map t ON t.type_detail = r1.type_detail
  JOIN c ON c.k IS NOT DISTINCT FROM f.k
  JOIN r r2 ON r2.k IS NOT DISTINCT FROM f.k
  JOIN manager_regions g ON g.country = r2.manager_country
  LEFT JOIN m ON m.k IS NOT DISTINCT FROM f.k
  LEFT JOIN r3 ON r3.k IS NOT DISTINCT FROM f.k
),
typed AS (
  SELECT *, CASE WHEN status IS NOT NULL AND status <> '' THEN status ELSE role END AS enrol_type
  FROM joined
)
SELECT typed.*, CAST(coalesce(a.fee, b.fee, 0) AS BIGINT) AS enrol_fee
FROM typed
LEFT JOIN card a ON a.card_key = typed.enrol_type
LEFT JOIN card b ON b.card_key = typed.ship_type
"""

FLEET_MANAGER_REPORT_SQL = f"""
WITH detail_export AS ({VESSEL_DETAIL_SQL})
SELECT * FROM ({MANAGER_SUMMARY_SQL})
"""

LIST_MANAGER_REPORT_SQL = f"""
WITH fleet_list AS (
  SELECT fields['LR_No'] AS lr_no, fields['Ship_Name'] AS ship_name, fields['Client_Name'] AS client_name,
    fields['Contract_Signed_Date'] AS contract_signed_date, fields['Status'] AS status
  FROM ({LIST_EXPORT_MERGE_SQL})
)
SELECT * FROM ({FLEET_MANAGER_REPORT_SQL})
"""

CANONICAL_IMO_KEYS_SQL = f"""
SELECT lr_no, {canon('lr_no')} AS imo_key, CAST(count(*) AS BIGINT) AS rows
FROM fleet_list WHERE lr_no IS NOT NULL GROUP BY lr_no
"""

FLEET_UNMATCHED_VESSELS_SQL = f"""
WITH f AS (SELECT *, {canon('lr_no')} AS imo_key FROM fleet_list),
known AS (SELECT DISTINCT {canon('imo_no')} AS k FROM ship_registry)
SELECT lr_no, imo_key,
  CASE WHEN imo_key IS NULL THEN 'missing_key' ELSE 'unknown_vessel' END AS reason,
  status, client_name, last_updated
FROM f
WHERE imo_key IS NULL OR imo_key NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
"""

VESSEL_SOURCE_MATCHES_SQL = f"""
WITH detail AS ({VESSEL_DETAIL_SQL}),
fk AS (SELECT {canon('lr_no')} AS imo_key, count(*) AS n FROM fleet_list GROUP BY 1),
rk AS (SELECT {canon('imo_no')} AS imo_key, count(*) AS n FROM ship_registry GROUP BY 1),
ck AS (SELECT {canon('imo_no')} AS imo_key, count(*) AS n FROM case_summary GROUP BY 1),
mk AS (SELECT {canon('lr_no')} AS imo_key, count(*) AS n FROM model_list GROUP BY 1),
dk AS (SELECT imo_no AS imo_key, count(*) AS n FROM detail GROUP BY 1)
SELECT fk.imo_key, CAST(fk.n AS BIGINT) AS fleet_rows,
  CAST(coalesce(rk.n, 0) AS BIGINT) AS registry_rows,
  CAST(coalesce(ck.n, 0) AS BIGINT) AS case_rows,
  CAST(coalesce(mk.n, 0) AS BIGINT) AS model_rows,
  CAST(coalesce(dk.n, 0) AS BIGINT) AS detail_rows
FROM fk
LEFT JOIN rk ON rk.imo_key = fk.imo_key
LEFT JOIN ck ON ck.imo_key = fk.imo_key
LEFT JOIN mk ON mk.imo_key = fk.imo_key
LEFT JOIN dk ON dk.imo_key = fk.imo_key
WHERE fk.imo_key IS NOT NULL
"""

def _detail_read_back() -> str:
    cols = [f"nullif({f.name}, '') AS {f.name}" if f.dataType.typeName() == "string" else f.name
            for f in VESSEL_DETAIL.fields]
    return "SELECT " + ", ".join(cols) + " FROM detail_export"


# A CSV round trip returns every row unchanged, except that an empty string
# comes back as null.
DETAIL_CSV_EXPORT_SQL = _detail_read_back()

# One registry row per vessel key k: smallest class code, then the other columns in table order.
ONE_ROW_PER_VESSEL_CTE = f"""one AS (
  SELECT *, CASE WHEN glimo IS NULL THEN NULL
         WHEN n = 1 THEN 'Lead'
         WHEN n = 2 THEN CASE WHEN dob = mn THEN 'Lead' ELSE 'Sister' END
         ELSE CASE WHEN dob = mx THEN 'Sister' ELSE 'Lead' END END AS role
  FROM (SELECT *, {canon('imo_no')} AS k, count(*) OVER w AS n, min(dob) OVER w AS mn, max(dob) OVER w AS mx
        FROM ship_registry WINDOW w AS (PARTITION BY glimo))
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY class1 NULLS LAST, {", ".join(
      f"{f.name} NULLS FIRST" for f in SHIP_REGISTRY.fields if f.name != "class1")}) = 1
)"""

VESSEL_DETAIL_INTENDED_SQL = f"""
WITH {RATE_CARD_CTE},
{ONE_ROW_PER_VESSEL_CTE},
areas AS (SELECT country, min(area) AS area FROM manager_regions GROUP BY country),
r AS (
  SELECT one.*, t.ship_type, a.area
  FROM one JOIN (SELECT type_detail, min(ship_type) AS ship_type FROM ship_type_map GROUP BY ALL) t
    ON t.type_detail = one.type_detail
  JOIN areas a ON a.country = one.manager_country
),
f AS (SELECT *, {canon('lr_no')} AS k FROM fleet_list),
c AS (SELECT {canon('imo_no')} AS k, max(note_flag) AS note_flag, max(eco_flag) AS eco_flag
      FROM case_summary GROUP BY 1),
m AS (SELECT DISTINCT {canon('lr_no')} AS k, true AS on_models FROM model_list),
fg AS (
  SELECT glimo, count(*) AS fleet_sisters FROM one
  WHERE glimo IS NOT NULL AND EXISTS (SELECT 1 FROM f WHERE f.k IS NOT DISTINCT FROM one.k)
  GROUP BY glimo
),
joined AS (
  SELECT r.manager, r.manager_country, r.area, f.client_name, f.ship_name, r.ship_type,
    r.type_detail, r.k AS imo_no, r.class1, r.class2, r.gb_owner, r.gbo_country,
    r.lbp, r.gt, r.dwt, r.ship_status, r.dob, r.cob, r.ship_builder, r.yard_no,
    r.built_to_lr_class, c.note_flag, c.eco_flag, r.ssd, r.glimo,
    f.contract_signed_date, f.status,
    CASE WHEN m.on_models THEN 'Y' ELSE 'N' END AS transfer,
    CASE WHEN coalesce(fg.fleet_sisters, 0) >= 2 THEN 'Y' ELSE 'N' END AS sers_sister,
    r.role
  FROM f
  JOIN r ON r.k IS NOT DISTINCT FROM f.k
  JOIN c ON c.k IS NOT DISTINCT FROM f.k
  LEFT JOIN m ON m.k IS NOT DISTINCT FROM f.k
  LEFT JOIN fg ON fg.glimo = r.glimo
),
typed AS (
  SELECT *, CASE WHEN status IS NOT NULL AND status <> '' THEN status
                 WHEN transfer = 'Y' THEN 'transfer'
                 WHEN sers_sister = 'Y' THEN 'sers_sister'
                 ELSE role END AS enrol_type
  FROM joined
)
SELECT typed.*, CAST(coalesce(a.fee, b.fee, 0) AS BIGINT) AS enrol_fee
FROM typed
LEFT JOIN card a ON a.card_key = typed.enrol_type
LEFT JOIN card b ON b.card_key = typed.ship_type
"""

UNLISTED_FLEET_FEES_SQL = f"""
WITH {RATE_CARD_CTE},
{ONE_ROW_PER_VESSEL_CTE},
f AS (SELECT DISTINCT {canon('lr_no')} AS k FROM fleet_list),
m AS (SELECT DISTINCT {canon('lr_no')} AS k FROM model_list),
listed AS (SELECT DISTINCT glimo FROM one JOIN f USING (k) WHERE glimo IS NOT NULL),
typed AS (
  SELECT *, CASE WHEN k IN (SELECT k FROM m WHERE k IS NOT NULL) THEN 'transfer'
                 WHEN glimo IN (SELECT glimo FROM listed) THEN 'sers_sister' ELSE role END AS enrol_type
  FROM one WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM f WHERE k IS NOT NULL)
),
rates AS (SELECT type_detail, max(fee) AS fee FROM ship_type_map JOIN card ON card_key = ship_type GROUP BY ALL),
priced AS (
  SELECT typed.*, CASE WHEN enrol_type IS NULL THEN coalesce(rates.fee, 0) ELSE card.fee END AS enrol_fee
  FROM typed LEFT JOIN card ON card_key = enrol_type LEFT JOIN rates ON rates.type_detail = typed.type_detail
)
SELECT manager, manager_country, area, CAST(count(*) AS BIGINT) AS ships,
  CAST(sum(enrol_fee) AS BIGINT) AS enrol_fee, avg(enrol_fee) AS cpe
FROM priced JOIN (SELECT DISTINCT country, area FROM manager_regions) g ON g.country = manager_country
WHERE manager IS NOT NULL AND area IS NOT NULL GROUP BY ALL
"""


def _column_changes() -> str:
    parts = []
    for field in VESSEL_DETAIL.fields:
        if field.name == "imo_no":
            continue
        text = f"regexp_replace(CAST({field.name} AS VARCHAR), '\\.0$', '')" if field.name == "lbp" else (
            f"CAST({field.name} AS VARCHAR)")
        values = [f"coalesce(list_sort(list(DISTINCT {text}) FILTER (WHERE {side} AND {field.name} IS NOT NULL)), [])"
                  for side in ("NOT fresh", "fresh")]
        parts.append(f"SELECT k AS imo_no, 'changed' AS change, '{field.name}' AS column_name, "
                     f"{values[0]} AS old_values, {values[1]} AS new_values FROM both_sides GROUP BY k "
                     "HAVING bool_or(fresh) AND bool_or(NOT fresh) AND old_values <> new_values")
    return " UNION ALL ".join(parts)


VESSEL_DETAIL_CHANGES_SQL = f"""
WITH both_sides AS MATERIALIZED (
  SELECT * FROM (
    SELECT *, {canon('imo_no')} AS k, true AS fresh FROM ({VESSEL_DETAIL_SQL})
    UNION ALL BY NAME SELECT *, {canon('imo_no')} AS k, false AS fresh FROM detail_export)
  WHERE k IS NOT NULL
)
SELECT k AS imo_no, CASE WHEN bool_or(fresh) THEN 'new' ELSE 'gone' END AS change, 'imo_no' AS column_name,
  CASE WHEN bool_or(fresh) THEN [] ELSE [k] END AS old_values,
  CASE WHEN bool_or(fresh) THEN [k] ELSE [] END AS new_values
FROM both_sides GROUP BY k HAVING bool_or(fresh) <> bool_or(NOT fresh)
UNION ALL {_column_changes()}
"""
