"""Reference SQL (DuckDB dialect) for the list-export reports."""

from __future__ import annotations

from keelson.config import LIST_SPACE_ESCAPE, LIST_SYSTEM_FIELDS

_DROPPED = ", ".join(f"'{k}'" for k in (*LIST_SYSTEM_FIELDS, "id"))

_PAGES = """p AS (
  SELECT export_id, page_no, max(fetched_at) AS fetched_at,
    arg_max(value, fetched_at) AS value, arg_max(next_link, fetched_at) AS next_link,
    bool_or(value IS NULL) AS any_null
  FROM list_pages GROUP BY export_id, page_no
)"""

_ITEMS = f"""{_PAGES},
raw AS (
  SELECT export_id, page_no, fetched_at, unnest(value) AS item,
    unnest(generate_series(1, len(value))) AS position
  FROM p WHERE value IS NOT NULL AND len(value) > 0
),
dec AS (
  SELECT *, list_filter(
      list_transform(map_entries(item.fields),
                     lambda e: {{'key': replace(e.key, '{LIST_SPACE_ESCAPE}', '_'), 'value': e.value}}),
      lambda e: e.key NOT IN ({_DROPPED})) AS kept
  FROM raw
),
items AS (
  SELECT export_id, page_no, fetched_at, CAST(position AS INTEGER) AS position, item.id AS id,
    CASE WHEN item.fields IS NULL THEN MAP {{}}
         ELSE map_from_entries(list_filter(kept, lambda e, i:
                NOT list_contains(list_transform(kept[i + 1:], lambda x: x.key), e.key))) END AS fields
  FROM dec
)"""

LIST_ITEMS_SQL = f"WITH {_ITEMS} SELECT export_id, page_no, position, id, fields FROM items"

LIST_EXPORT_STREAM_SQL = LIST_ITEMS_SQL

LIST_EXPORT_MERGE_SQL = f"""WITH {_ITEMS}
SELECT id, export_id, fetched_at, fields FROM items
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY fetched_at DESC, export_id DESC, page_no DESC, position DESC) = 1
"""

LIST_FIELD_NAMES_SQL = f"""WITH {_PAGES},
it AS (SELECT unnest(value) AS item FROM p WHERE value IS NOT NULL)
SELECT field, CAST(count(*) AS BIGINT) AS items FROM (
  SELECT unnest(list_distinct(list_transform(map_keys(item.fields),
                                             lambda k: replace(k, '{LIST_SPACE_ESCAPE}', '_')))) AS field
  FROM it WHERE item.fields IS NOT NULL)
GROUP BY field
"""

LIST_EXPORT_AUDIT_SQL = f"""WITH {_PAGES}
SELECT export_id, CAST(count(*) AS BIGINT) AS pages,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS failed_pages,
  CAST(coalesce(sum(len(value)), 0) AS BIGINT) AS items,
  max(page_no) AS last_page,
  arg_max(value IS NOT NULL AND next_link IS NULL, page_no) AS complete
FROM p GROUP BY export_id
"""

LIST_EXPORT_CHANGES_SQL = f"""WITH {_ITEMS},
v AS (
  SELECT id, export_id, fields FROM items WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, export_id
                             ORDER BY fetched_at DESC, page_no DESC, position DESC) = 1
),
starts AS (SELECT export_id, min(fetched_at) AS export_start FROM p GROUP BY export_id),
pairs AS (
  SELECT v.id, v.export_id, v.fields,
    lag(v.export_id) OVER w AS previous_export_id, lag(v.fields) OVER w AS prev,
    row_number() OVER w AS rn
  FROM v LEFT JOIN starts s ON v.export_id IS NOT DISTINCT FROM s.export_id
  WINDOW w AS (PARTITION BY v.id ORDER BY s.export_start NULLS FIRST, v.export_id NULLS FIRST)
),
f AS (
  SELECT id, export_id, previous_export_id, prev, fields,
    unnest(list_distinct(list_concat(map_keys(prev), map_keys(fields)))) AS field
  FROM pairs WHERE rn > 1
)
SELECT id, export_id, previous_export_id, field, prev[field] AS old_value, fields[field] AS new_value
FROM f WHERE prev[field] IS DISTINCT FROM fields[field]
"""
