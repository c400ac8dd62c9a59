"""Reference SQL (DuckDB dialect) for the workbook import and sheet analytics."""

from __future__ import annotations

from keelson.config import MAIN_SHEET, SHEET_COLUMNS
from keelson.plans.detail_sql import _WS

_SHEET = "'" + MAIN_SHEET.replace("'", "''") + "'"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT = r"^[+-]?[0-9]+$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{_WS}+', ' ', 'g'), ' ')"


def _fee(x: str) -> str:
    return f"CASE WHEN regexp_matches({_strip(x)}, '{_DEC}') THEN CAST({_strip(x)} AS DOUBLE) END"


WORKBOOK_ROWS_SQL = f"""
WITH m AS (SELECT * FROM sheet_cells WHERE sheet = {_SHEET}),
w AS (SELECT workbook, max(col_no) AS width FROM m GROUP BY workbook),
r AS (SELECT DISTINCT workbook, row_no FROM m WHERE row_no >= 2),
grid AS (SELECT r.workbook, r.row_no, unnest(range(1, w.width + 1)) AS i FROM r JOIN w USING (workbook))
SELECT g.workbook, g.row_no, list(c.value ORDER BY g.i) AS cells
FROM grid g LEFT JOIN m c ON c.workbook = g.workbook AND c.row_no = g.row_no AND c.col_no = g.i
GROUP BY g.workbook, g.row_no
"""

_HEADERS = f"""
  SELECT workbook, col_no, value AS header,
    CASE WHEN value IS NULL OR value = '' THEN 'unnamed:_' || CAST(col_no - 1 AS VARCHAR)
         ELSE replace(lower({_strip('value')}), ' ', '_') END AS name
  FROM sheet_cells WHERE sheet = {_SHEET} AND row_no = 1"""

NORMALIZE_HEADERS_SQL = _HEADERS


def _import_cte() -> str:
    firsts = ",\n    ".join(
        f"first(c.value ORDER BY c.col_no) FILTER (WHERE h.name = '{h}') AS v{i}"
        for i, (h, _) in enumerate(SHEET_COLUMNS))
    has = ",\n    ".join(f"bool_or(name = '{h}') AS has{i}" for i, (h, _) in enumerate(SHEET_COLUMNS))
    filled = ",\n    ".join(
        f"CASE WHEN has{i} THEN {_collapse(f'coalesce(v{i}, {chr(39)}0{chr(39)})')} END AS {o}"
        for i, (_, o) in enumerate(SHEET_COLUMNS))
    raws = ",\n    ".join(
        f"CASE WHEN has{i} THEN {_collapse(f'v{i}')} END AS raw_{o}"
        for i, (_, o) in enumerate(SHEET_COLUMNS))
    outs = ", ".join(o for _, o in SHEET_COLUMNS)
    return f"""hdr AS ({_HEADERS}),
present AS (SELECT workbook, {has} FROM hdr GROUP BY workbook),
named AS (SELECT workbook, name, min(col_no) AS col_no FROM hdr GROUP BY workbook, name),
wide AS (
  SELECT c.workbook, c.row_no,
    {firsts}
  FROM sheet_cells c LEFT JOIN named h ON h.workbook = c.workbook AND h.col_no = c.col_no
  WHERE c.sheet = {_SHEET} AND c.row_no >= 2
  GROUP BY c.workbook, c.row_no
),
cleaned AS (
  SELECT workbook, row_no,
    {filled},
    {raws}
  FROM wide JOIN present USING (workbook)
),
imported AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY workbook, {outs} ORDER BY row_no) = 1
)"""


_OUTS = ", ".join(o for _, o in SHEET_COLUMNS)
_IMPORT = _import_cte()

SHEET_IMPORT_SQL = f"WITH {_IMPORT} SELECT workbook, row_no, {_OUTS} FROM imported"

SHEET_IMPORT_KEYED_SQL = f"""WITH {_IMPORT}
SELECT workbook, row_no, {_OUTS} FROM imported
QUALIFY row_number() OVER (PARTITION BY lr_region, tech_manager_domicile, technical_manager
                           ORDER BY workbook, row_no) = 1
"""

SHEET_TYPE_PROFILE_SQL = f"WITH {_IMPORT}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{o}' AS column_name,
  CASE WHEN count(raw_{o}) = 0 THEN 'TEXT'
       WHEN bool_and(raw_{o} IS NULL OR regexp_matches(raw_{o}, '{_INT}')) THEN 'INT'
       WHEN bool_and(raw_{o} IS NULL OR regexp_matches(raw_{o}, '{_DEC}')) THEN 'FLOAT'
       ELSE 'VARCHAR(255)' END AS sql_type,
  CAST(count(raw_{o}) AS BIGINT) AS non_null
FROM imported""" for _, o in SHEET_COLUMNS)

SHEET_FEE_VALUES_SQL = f"""WITH {_IMPORT}
SELECT workbook, row_no, approx_enrol_fee_gbp AS fee_text, {_fee('approx_enrol_fee_gbp')} AS fee
FROM imported
"""

SHEET_FEE_REJECTS_SQL = f"""WITH {_IMPORT}
SELECT workbook, row_no, technical_manager, approx_enrol_fee_gbp AS fee_text
FROM imported
WHERE {_fee('approx_enrol_fee_gbp')} IS NULL AND approx_enrol_fee_gbp IS NOT NULL
  AND approx_enrol_fee_gbp <> ''
"""

_GROUPED = ("technical_manager IS NOT NULL AND tech_manager_domicile IS NOT NULL "
            "AND lr_region IS NOT NULL")

SHEET_FEE_STATS_SQL = f"""WITH {_IMPORT},
f AS (SELECT *, {_fee('approx_enrol_fee_gbp')} AS fee FROM imported WHERE {_GROUPED})
SELECT technical_manager, tech_manager_domicile, lr_region,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(fee) AS BIGINT) AS priced_rows,
  coalesce(sum(fee), 0.0) AS total_fee, avg(fee) AS mean_fee
FROM f GROUP BY ALL
"""


def _crosstab(col: str) -> str:
    return f"""WITH {_IMPORT}
SELECT technical_manager, tech_manager_domicile, lr_region, {col} AS category,
  CAST(count(*) AS BIGINT) AS vessels
FROM imported WHERE {_GROUPED} AND {col} IS NOT NULL
GROUP BY ALL
"""


SHEET_TYPE_CROSSTAB_SQL = _crosstab("ship_type_profile_main")
SHEET_CLASS_CROSSTAB_SQL = _crosstab("classgroup")

MANAGER_ANALYTICS_SQL = f"""WITH {_IMPORT},
g AS (SELECT *, {_fee('approx_enrol_fee_gbp')} AS fee FROM imported WHERE {_GROUPED}),
st AS (SELECT technical_manager, tech_manager_domicile, lr_region, ship_type_profile_main AS k,
              count(*) AS n FROM g WHERE ship_type_profile_main IS NOT NULL GROUP BY ALL),
cl AS (SELECT technical_manager, tech_manager_domicile, lr_region, classgroup AS k,
              count(*) AS n FROM g WHERE classgroup IS NOT NULL GROUP BY ALL),
stm AS (SELECT technical_manager, tech_manager_domicile, lr_region,
               map_from_entries(list((k, CAST(n AS BIGINT)))) AS m, sum(n) AS total
        FROM st GROUP BY ALL),
clm AS (SELECT technical_manager, tech_manager_domicile, lr_region,
               map_from_entries(list((k, CAST(n AS BIGINT)))) AS m, sum(n) AS total
        FROM cl GROUP BY ALL),
fees AS (SELECT technical_manager, tech_manager_domicile, lr_region,
                coalesce(sum(fee), 0.0) AS fee_total, avg(fee) AS fee_mean FROM g GROUP BY ALL)
SELECT technical_manager, tech_manager_domicile, lr_region,
  coalesce(stm.m, MAP {{}}) AS ship_types, coalesce(clm.m, MAP {{}}) AS classes,
  CAST(coalesce(stm.total, 0) AS BIGINT) AS fleet_total,
  CAST(coalesce(clm.total, 0) AS BIGINT) AS total_class_ship_count,
  CAST(coalesce(clm.total, 0) AS BIGINT) AS whole_fleet_ex_sers_no_of_ships,
  fee_total AS whole_fleet_ex_sers_total_enrol_fee,
  fee_mean AS whole_fleet_ex_sers_cpe
FROM fees
LEFT JOIN stm USING (technical_manager, tech_manager_domicile, lr_region)
LEFT JOIN clm USING (technical_manager, tech_manager_domicile, lr_region)
"""

ANALYTICS_SQL_TYPES_SQL = f"""WITH {_IMPORT},
g AS (SELECT * FROM imported WHERE {_GROUPED}),
st AS (SELECT DISTINCT ship_type_profile_main AS v FROM g WHERE ship_type_profile_main IS NOT NULL),
cl AS (SELECT DISTINCT classgroup AS v FROM g WHERE classgroup IS NOT NULL),
cols AS (
  SELECT 1 AS part, 1 AS ord, 'technical_manager' AS column_name, 'VARCHAR(255)' AS sql_type
  UNION ALL SELECT 1, 2, 'tech_manager_domicile', 'VARCHAR(255)'
  UNION ALL SELECT 1, 3, 'lr_region', 'VARCHAR(255)'
  UNION ALL SELECT 2, row_number() OVER (ORDER BY v),
    CASE WHEN v IN (SELECT v FROM cl) THEN v || '_ship' ELSE v END, 'INT' FROM st
  UNION ALL SELECT 3, row_number() OVER (ORDER BY v),
    CASE WHEN v IN (SELECT v FROM st) THEN v || '_class' ELSE v END, 'INT' FROM cl
  UNION ALL SELECT 4, 1, 'fleet_total', 'INT'
  UNION ALL SELECT 4, 2, 'total_class_ship_count', 'INT'
  UNION ALL SELECT 4, 3, 'whole_fleet_ex_sers_no_of_ships', 'INT'
  UNION ALL SELECT 4, 4, 'whole_fleet_ex_sers_total_enrol_fee', 'DECIMAL(10,2)'
  UNION ALL SELECT 4, 5, 'whole_fleet_ex_sers_cpe', 'DECIMAL(10,2)'
)
SELECT CAST(row_number() OVER (ORDER BY part, ord) AS INTEGER) AS position, column_name, sql_type
FROM cols
"""
