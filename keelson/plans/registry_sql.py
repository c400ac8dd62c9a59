"""Reference SQL (DuckDB dialect) for the registry checks and the pricing reports."""

from __future__ import annotations

from keelson.plans.detail_sql import RATE_CARD_CTE, SISTER_ROLES_CTE, canon

SISTER_GROUP_SIZES_SQL = """
SELECT imo_no, glimo,
  CASE WHEN glimo IS NOT NULL THEN CAST(count(*) OVER (PARTITION BY glimo) AS BIGINT) END AS imo_count
FROM ship_registry
"""

LEAD_SISTER_ROLES_SQL = f"""
WITH {SISTER_ROLES_CTE}
SELECT imo_no, glimo, dob, CAST(n AS BIGINT) AS group_size, role FROM roles
"""

SISTER_GROUP_PROFILE_SQL = f"""
WITH {SISTER_ROLES_CTE}
SELECT glimo, CAST(count(*) AS BIGINT) AS group_size,
  CAST(count(DISTINCT imo_no) AS BIGINT) AS vessels,
  min(dob) AS earliest_dob, max(dob) AS latest_dob,
  CAST(count(*) FILTER (WHERE role = 'Lead') AS BIGINT) AS leads,
  CAST(count(*) FILTER (WHERE role = 'Sister') AS BIGINT) AS sisters
FROM roles GROUP BY glimo
"""

REGISTRY_DUPLICATE_IMOS_SQL = """
WITH rows_per AS (
  SELECT imo_no, count(*) AS n FROM ship_registry GROUP BY imo_no HAVING count(*) >= 2
), distinct_per AS (
  SELECT imo_no, count(*) AS d FROM (SELECT DISTINCT * FROM ship_registry) GROUP BY imo_no
), classes AS (
  SELECT imo_no, list_sort(list(DISTINCT class1) FILTER (WHERE class1 IS NOT NULL)) AS classes
  FROM ship_registry GROUP BY imo_no
)
SELECT r.imo_no, CAST(r.n AS BIGINT) AS rows, CAST(d.d AS BIGINT) AS distinct_rows,
  coalesce(c.classes, []) AS classes
FROM rows_per r JOIN distinct_per d USING (imo_no) JOIN classes c USING (imo_no)
"""

MANAGER_DOMICILE_CONFLICTS_SQL = """
SELECT manager,
  list_sort(list(DISTINCT manager_country) FILTER (WHERE manager_country IS NOT NULL)) AS countries,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE manager_country IS NULL) AS BIGINT) AS null_country_rows
FROM ship_registry WHERE manager IS NOT NULL
GROUP BY manager
HAVING count(DISTINCT manager_country) >= 2
"""

REGISTRY_WITH_AREA_SQL = """
SELECT r.imo_no, r.manager, r.manager_country, g.area
FROM ship_registry r JOIN manager_regions g ON g.country = r.manager_country
"""

UNMAPPED_MANAGER_COUNTRIES_SQL = """
SELECT manager_country, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT manager) AS BIGINT) AS managers
FROM ship_registry
WHERE manager_country IS NULL OR manager_country NOT IN (SELECT country FROM manager_regions)
GROUP BY manager_country
"""

UNMAPPED_TYPE_DETAILS_SQL = """
SELECT type_detail, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT imo_no) AS BIGINT) AS vessels
FROM ship_registry
WHERE type_detail IS NULL OR type_detail NOT IN (SELECT type_detail FROM ship_type_map)
GROUP BY type_detail
"""

UNPRICED_SHIP_TYPES_SQL = f"""
WITH {RATE_CARD_CTE}
SELECT ship_type, CAST(count(*) AS BIGINT) AS type_details
FROM ship_type_map
WHERE ship_type IS NOT NULL AND ship_type NOT IN (SELECT card_key FROM card)
GROUP BY ship_type
"""

_PRICED = f"""
WITH {RATE_CARD_CTE},
typed AS (
  SELECT *, CASE WHEN status IS NOT NULL AND status <> '' THEN status
                 WHEN transfer = 'Y' THEN 'transfer' ELSE role END AS new_type
  FROM detail_export
),
priced AS (
  SELECT typed.*, CAST(coalesce(a.fee, b.fee, 0) AS BIGINT) AS new_fee
  FROM typed
  LEFT JOIN card a ON a.card_key = typed.new_type
  LEFT JOIN card b ON b.card_key = typed.ship_type
)"""

ENROL_PRICING_SQL = _PRICED + """
SELECT imo_no, status, role, ship_type, new_type AS enrol_type, new_fee AS enrol_fee FROM priced
"""

STALE_FEE_ROWS_SQL = _PRICED + """
SELECT imo_no, status, role, ship_type, enrol_type AS stored_type, enrol_fee AS stored_fee,
  new_type AS enrol_type, new_fee AS enrol_fee
FROM priced
WHERE enrol_type IS DISTINCT FROM new_type OR enrol_fee IS DISTINCT FROM new_fee
"""

SISTER_FLEET_COVERAGE_SQL = f"""
WITH {RATE_CARD_CTE},
members AS (
  SELECT DISTINCT glimo, {canon('imo_no')} AS imo_key FROM ship_registry
  WHERE glimo IS NOT NULL AND {canon('imo_no')} IS NOT NULL
), listed AS (
  SELECT {canon('lr_no')} AS imo_key, bool_or(status IS NOT DISTINCT FROM 'Contract sent') AS sent
  FROM fleet_list WHERE {canon('lr_no')} IS NOT NULL GROUP BY 1
), per_group AS (
  SELECT glimo, count(*) AS vessels, count(l.imo_key) AS on_fleet,
    count(*) FILTER (WHERE l.sent) AS contract_sent
  FROM members m LEFT JOIN listed l USING (imo_key) GROUP BY glimo
)
SELECT glimo, CAST(vessels AS BIGINT) AS vessels, CAST(on_fleet AS BIGINT) AS on_fleet,
  CAST(contract_sent AS BIGINT) AS contract_sent, CAST(vessels - on_fleet AS BIGINT) AS unlisted,
  CAST((vessels - on_fleet) * coalesce((SELECT fee FROM card WHERE card_key = 'sers_sister'), 0)
       AS BIGINT) AS unlisted_sister_fees
FROM per_group
"""
