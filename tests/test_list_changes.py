"""The list change log against a brute-force diff of the same made-up pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.plans.lists import list_export_changes_of
from keelson.schemas import LIST_PAGES

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)

PAGE_SCHEMA = ("export_id string, page_no bigint, fetched_at timestamp, "
               "value array<struct<id: string, entries: array<struct<key: string, value: string>>>>, "
               "next_link string")


def _item(item_id, fields):
    return (item_id, None if fields is None else list(fields.items()))


# Made-up list exports.  The run named "z-first" starts earliest, so runs
# must be ordered by fetch time, not by name.  Item 1 changes a value, loses
# a field and gains one; item 2 is missing from the middle run; item 3 has
# no fields in one run; item 4 occurs twice in one run (the later page
# wins); item 5 appears only once; one page landed twice; one item has no id.
RUNS = [
    ("z-first", T0, [
        [_item("1", {"Title": "A", "Status": "Open", "Old": "x"}),
         _item("2", {"Title": "B"}),
         _item("3", {"Title": "C"}),
         _item(None, {"Title": "no id"})],
        [_item("4", {"Title": "D", "Status": "Open"})],
    ]),
    ("b-second", T0 + dt.timedelta(days=30), [
        [_item("1", {"Title": "A", "Status": "Closed", "New": "y"}),
         _item("3", None),
         _item("4", {"Title": "D", "Status": "Open"})],
        [_item("4", {"Title": "D", "Status": "Held"}),
         _item("5", {"Title": "E"})],
    ]),
    ("a-third", T0 + dt.timedelta(days=60), [
        [_item("1", {"Title": "A", "Status": "Closed", "New": "y"}),
         _item("2", {"Title": "B2"}),
         _item("3", {"Title": "C"}),
         _item("4", {"Title": "D", "Status": "Held", "Note": None})],
    ]),
]


def _pages(spark):
    rows = []
    for run, start, pages in RUNS:
        for n, items in enumerate(pages, start=1):
            link = None if n == len(pages) else f"{run}-{n + 1}"
            rows.append((run, n, start + dt.timedelta(seconds=n), items, link))
    rows.append(rows[0])
    raw = spark.createDataFrame(rows, PAGE_SCHEMA)
    value = F.transform("value", lambda v: F.struct(
        v["id"].alias("id"), F.map_from_entries(v["entries"]).alias("fields")))
    return raw.withColumn("value", value).select(*LIST_PAGES.fieldNames())


def _brute_force():
    versions = {}
    for run, _, pages in sorted(RUNS, key=lambda r: r[1]):
        for items in pages:
            for item_id, entries in items:
                if item_id is not None:
                    versions.setdefault(item_id, {})[run] = dict(entries or [])
    out = set()
    for item_id, by_run in versions.items():
        runs = list(by_run)
        for prev, cur in zip(runs, runs[1:]):
            a, b = by_run[prev], by_run[cur]
            for key in set(a) | set(b):
                if a.get(key) != b.get(key):
                    out.add((item_id, cur, prev, key, a.get(key), b.get(key)))
    return out


def test_change_log_matches_brute_force(spark):
    got = {tuple(r) for r in list_export_changes_of(_pages(spark)).collect()}
    want = _brute_force()
    assert got == want
    assert ("4", "b-second", "z-first", "Status", "Open", "Held") in got
    assert ("2", "a-third", "z-first", "Title", "B", "B2") in got
    assert not any(r[0] == "5" for r in got)
