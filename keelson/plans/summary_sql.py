"""Reference SQL (DuckDB dialect) for the manager-summary reports.

Each constant states, in long join form, what one report returns over the
table ``detail_export``.  The long form computes every metric on its own and
joins it back to the report groups, and it finds repeated rows with a real
self-join on all 32 columns, so it checks the fused single-aggregate plan in
``summary.py`` independently.
"""

from __future__ import annotations

from keelson.config import REPORT_CLASSES, REPORT_SHIP_TYPES
from keelson.schemas import VESSEL_DETAIL

_G = "manager, manager_country, area"
_ON = "x.manager = g.manager AND x.manager_country = g.manager_country AND x.area = g.area"
_ALL_COLUMNS = [f.name for f in VESSEL_DETAIL.fields]


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _ratio(num: str, den: str) -> str:
    return (f"CASE WHEN coalesce({den}, 0) = 0 THEN 0.0 "
            f"ELSE round_even(CAST({num} AS DOUBLE) / {den} * 100, 0) / 100 END")


def _ship_type_cte(yacht_label: str) -> str:
    labels = [(yacht_label if name == "yacht" else label, name) for label, name in REPORT_SHIP_TYPES]
    cols = ",\n    ".join(
        f"CAST(coalesce(sum(x.n) FILTER (WHERE x.ship_type = {_lit(label)}), 0) AS BIGINT) AS {name}"
        for label, name in labels)
    listed = ", ".join(_lit(label) for label, _ in labels)
    return f"""types AS (
  SELECT g.manager, g.manager_country, g.area,
    {cols},
    CASE WHEN count(x.n) > 0
         THEN CAST(coalesce(sum(x.n) FILTER (WHERE x.ship_type IN ({listed})), 0) AS BIGINT)
    END AS fleet_total
  FROM grp g LEFT JOIN (
    SELECT {_G}, ship_type, count(*) AS n FROM d WHERE ship_type IS NOT NULL
    GROUP BY {_G}, ship_type) x ON {_ON}
  GROUP BY g.manager, g.manager_country, g.area
)"""


def _class_cte() -> str:
    cols = ",\n    ".join(
        f"CAST(coalesce(sum(x.n) FILTER (WHERE x.class1 = {_lit(c)}), 0) AS BIGINT) AS {c.lower()}"
        for c in REPORT_CLASSES)
    return f"""classes AS (
  SELECT g.manager, g.manager_country, g.area,
    {cols}
  FROM grp g LEFT JOIN (
    SELECT {_G}, class1, count(*) AS n FROM d WHERE class1 IS NOT NULL
    GROUP BY {_G}, class1) x ON {_ON}
  GROUP BY g.manager, g.manager_country, g.area
)"""


def _common_rows_join() -> str:
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _ALL_COLUMNS)
    return f"""common AS (
  SELECT a.* FROM (SELECT * FROM d WHERE is_lr) a
  JOIN (SELECT * FROM d WHERE is_lr AND NOT is_cse) b ON {on}
)"""


def _summary_sql(*, yacht_label: str = " Yacht", squared: bool = True,
                 prospect_rows: str = "NOT is_cse", cmp: str = ">") -> str:
    common = _common_rows_join() if squared else \
        "common AS (SELECT * FROM d WHERE is_lr AND NOT is_cse)"
    return f"""
WITH d AS (
  SELECT *,
    coalesce(status = 'Contract sent', false) AS is_cse,
    coalesce(class1 = 'LR', false) AS is_lr,
    coalesce(cob = 'Japan', false) AS is_jp
  FROM detail_export
),
grp AS (
  SELECT {_G} FROM d
  WHERE manager IS NOT NULL AND manager_country IS NOT NULL AND area IS NOT NULL
  GROUP BY {_G}
  HAVING count(ship_type) + count(class1) > 0
),
{_ship_type_cte(yacht_label)},
{_class_cte()},
csi_n AS (SELECT {_G}, count(*) AS csi FROM d WHERE NOT is_cse GROUP BY {_G}),
cse_n AS (SELECT {_G}, count(*) AS cse FROM d WHERE is_cse GROUP BY {_G}),
{common},
missing AS (SELECT {_G}, sum(enrol_fee) AS fee FROM common GROUP BY {_G}),
missing_groups AS (SELECT DISTINCT {_G} FROM common),
jp_n AS (SELECT {_G}, count(*) AS n FROM d WHERE is_jp GROUP BY {_G}),
client_names AS (SELECT DISTINCT manager FROM d WHERE NOT is_cse AND manager IS NOT NULL),
lr_names AS (SELECT DISTINCT manager FROM d WHERE is_lr AND manager IS NOT NULL),
client_sent AS (
  SELECT {_G}, count(*) AS n, sum(enrol_fee) AS fee, count(*) FILTER (WHERE is_jp) AS jp
  FROM d WHERE manager IN (SELECT manager FROM client_names) AND is_lr AND is_cse
  GROUP BY {_G}
),
prospect_names AS (
  SELECT DISTINCT manager FROM d WHERE manager IS NOT NULL
  EXCEPT SELECT manager FROM client_names
  EXCEPT SELECT manager FROM lr_names
),
prospect_rows AS (
  SELECT {_G}, count(*) AS n, sum(enrol_fee) AS fee FROM d
  WHERE manager IN (SELECT manager FROM prospect_names) AND {prospect_rows}
  GROUP BY {_G}
),
prospect_jp AS (
  SELECT {_G}, count(*) AS n FROM d
  WHERE manager IN (SELECT manager FROM prospect_names) AND is_jp
  GROUP BY {_G}
),
base AS (
  SELECT t.*, {", ".join("c." + c.lower() for c in REPORT_CLASSES)},
    CAST(coalesce(csi_n.csi, 0) AS BIGINT) AS csi,
    CAST(coalesce(cse_n.cse, 0) AS BIGINT) AS cse,
    CAST(coalesce(missing.fee, 0) AS BIGINT) AS enrol_lr_missing,
    CAST(CASE WHEN mg.manager IS NOT NULL THEN coalesce(jp_n.n, 0) ELSE 0 END AS BIGINT)
      AS jcob_ship_missing,
    CAST(coalesce(cs.n, 0) AS BIGINT) AS no_lr_ship,
    CAST(coalesce(cs.fee, 0) AS BIGINT) AS enrol_lr_ship,
    CAST(coalesce(cs.jp, 0) AS BIGINT) AS jcob_lr_ship,
    CAST(coalesce(pr.n, 0) AS BIGINT) AS no_lr_client,
    CAST(coalesce(pr.fee, 0) AS BIGINT) AS enrol_lr_client,
    CAST(coalesce(pj.n, 0) AS BIGINT) AS jcob_lr_client
  FROM types t
  JOIN classes c USING ({_G})
  LEFT JOIN csi_n USING ({_G})
  LEFT JOIN cse_n USING ({_G})
  LEFT JOIN missing USING ({_G})
  LEFT JOIN missing_groups mg USING ({_G})
  LEFT JOIN jp_n USING ({_G})
  LEFT JOIN client_sent cs USING ({_G})
  LEFT JOIN prospect_rows pr USING ({_G})
  LEFT JOIN prospect_jp pj USING ({_G})
),
cov AS (
  SELECT *, least(lr, csi) AS csi_lr, lr - least(lr, csi) AS not_csi_lr FROM base
)
SELECT {_G},
  {", ".join(name for _, name in REPORT_SHIP_TYPES)},
  {", ".join(c.lower() for c in REPORT_CLASSES)},
  fleet_total, csi, cse, csi_lr, not_csi_lr,
  enrol_lr_missing, {_ratio("enrol_lr_missing", "not_csi_lr")} AS cpe_lr_missing,
  jcob_ship_missing,
  CASE WHEN csi {cmp} fleet_total THEN 'y' ELSE 'n' END AS all_sers_csi,
  CASE WHEN lr {cmp} fleet_total THEN 'y' ELSE 'n' END AS all_lr,
  no_lr_ship, enrol_lr_ship, {_ratio("enrol_lr_ship", "no_lr_ship")} AS cpe_lr_ship,
  jcob_lr_ship,
  no_lr_client, enrol_lr_client, {_ratio("enrol_lr_client", "no_lr_client")} AS cpe_lr_client,
  jcob_lr_client
FROM cov
"""


MANAGER_SUMMARY_SQL = _summary_sql()

MANAGER_SUMMARY_INTENDED_SQL = _summary_sql(
    yacht_label="Yacht", squared=False, prospect_rows="is_cse", cmp=">=")


def _columns_of_summary(cols: str) -> str:
    return f"SELECT {_G}, {cols} FROM ({MANAGER_SUMMARY_SQL})"


_TYPES = ", ".join(name for _, name in REPORT_SHIP_TYPES)
_CLASSES = ", ".join(c.lower() for c in REPORT_CLASSES)

SHIP_TYPE_COUNTS_SQL = _columns_of_summary(f"{_TYPES}, fleet_total")
CLASS_COUNTS_SQL = _columns_of_summary(_CLASSES)
CONTRACT_COUNTS_SQL = _columns_of_summary("csi, cse")
MANAGER_FLEET_COUNTS_SQL = _columns_of_summary(f"{_TYPES}, {_CLASSES}, fleet_total, csi, cse")
CLASS_COVERAGE_SQL = _columns_of_summary("lr, csi, csi_lr, not_csi_lr")
MISSING_CLASS_FEES_SQL = _columns_of_summary("enrol_lr_missing, not_csi_lr, cpe_lr_missing")
MISSING_CLASS_JAPAN_SQL = _columns_of_summary("jcob_ship_missing")
COVERAGE_FLAGS_SQL = _columns_of_summary("all_sers_csi, all_lr")
CLIENT_SENT_LR_SQL = _columns_of_summary("no_lr_ship, enrol_lr_ship, cpe_lr_ship")
CLIENT_SENT_LR_JAPAN_SQL = _columns_of_summary("jcob_lr_ship")
PROSPECT_OPEN_ROWS_SQL = _columns_of_summary("no_lr_client, enrol_lr_client, cpe_lr_client")
PROSPECT_JAPAN_SQL = _columns_of_summary("jcob_lr_client")

PROSPECT_MANAGERS_SQL = """
WITH flagged AS (
  SELECT manager FROM detail_export
  WHERE NOT coalesce(status = 'Contract sent', false) OR coalesce(class1 = 'LR', false)
)
SELECT manager,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT CASE WHEN manager_country IS NOT NULL AND area IS NOT NULL
                      THEN manager_country || chr(0) || area END) AS BIGINT) AS groups
FROM detail_export
WHERE manager IS NOT NULL AND manager NOT IN (SELECT manager FROM flagged WHERE manager IS NOT NULL)
GROUP BY manager
"""

DUPLICATE_ROW_WEIGHTS_SQL = f"""
SELECT manager, manager_country, area, imo_no, class1, status, enrol_fee,
       CAST(count(*) AS BIGINT) AS copies
FROM detail_export
GROUP BY {", ".join(_ALL_COLUMNS)}
HAVING count(*) > 1
"""

UNLISTED_CLASS_CODES_SQL = f"""
SELECT class1, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT manager) AS BIGINT) AS managers
FROM detail_export
WHERE class1 IS NULL OR class1 NOT IN ({", ".join(_lit(c) for c in REPORT_CLASSES)})
GROUP BY class1
"""


def _display_sql() -> str:
    from keelson.config import SUMMARY_DISPLAY_NAMES

    cols = ", ".join(f'{name} AS "{label}"' for name, label in SUMMARY_DISPLAY_NAMES)
    return f"SELECT {cols} FROM ({MANAGER_SUMMARY_SQL})"


MANAGER_SUMMARY_CSV_SQL = _display_sql()
