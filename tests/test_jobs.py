"""Round trips, re-runs and streaming resume of the writing jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from keelson.operators.keyed import read_if_exists
from keelson.plans.lists import (
    flat_export_of,
    list_export_audit_of,
    list_export_job,
    list_field_names_of,
    list_items_of,
    merge_into_state,
    newest_version,
)
from keelson.plans.report import detail_csv_export_job
from keelson.plans.sheets import IMPORT_SCHEMA, keyed_import_job, sheet_import_job, sheet_rows
from keelson.schemas import LIST_PAGES, SHEET_CELLS, VESSEL_DETAIL
from keelson.sources.tables import read_table
from keelson.streaming.list_stream import drain_list_stream, read_list_stream_output
from oracle import normalized, spark_rows


def test_detail_csv_round_trip_keeps_awkward_text(spark, scratch):
    names = [f.name for f in VESSEL_DETAIL.fields]
    awkward = ["  leading", "trailing  ", 'say "hi"', "a,b", "line\nbreak", "tab\there",
               "Curaçao", "", None, "\r\nwindows"]
    rows = []
    for i, v in enumerate(awkward):
        r = dict.fromkeys(names)
        r.update(manager=v, ship_name=v, status=v, lbp=0.1 * i, gt=i, dob=202001,
                 transfer="N", sers_sister="Y", enrol_fee=i * 1000)
        rows.append(tuple(r[n] for n in names))
    df = spark.createDataFrame(rows, VESSEL_DETAIL)
    back = detail_csv_export_job(spark, df, os.path.join(scratch, "detail_csv"))
    want = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                       if t == "string" else F.col(c) for c, t in df.dtypes])
    assert spark_rows(back) == spark_rows(want)
    header = open(next(os.path.join(scratch, "detail_csv", f)
                       for f in os.listdir(os.path.join(scratch, "detail_csv"))
                       if f.endswith(".csv")), encoding="utf-8").readline()
    assert header.startswith("Technical Manager Name,Technical Manager Country of Domicile,Area,")
    assert "SERS DESCRP.NOTE FLAG" in header and header.rstrip().endswith("Enrol type,Enrol Fee")


def _cells(spark, rows):
    return spark.createDataFrame(rows, SHEET_CELLS)


HEADER = ["Technical.Manager", "Tech Manager Domicile", "LR Region", "Ship Type Profile Main",
          "ClassGroup", "Approx. Enrol Fee Â£", "Ship Name", "IMO No", "GT", "DOB",
          "Client Name", "Comments"]


def _workbook(name, data_rows):
    out = [(name, "Fleet detail 2025-07", 1, i + 1, h, "s") for i, h in enumerate(HEADER)]
    for r, values in enumerate(data_rows, start=2):
        for c, v in enumerate(values, start=1):
            if v is not ...:
                out.append((name, "Fleet detail 2025-07", r, c, v, "s" if v is not None else None))
    return out


def test_sheet_import_cleans_dedupes_and_reruns_append(spark, scratch):
    # Made-up workbook rows; '...' marks a cell that is not stored at all.
    data = [
        ["Mgr  A", "Greece", "GCY", "Gas ", "LR", " 5000", "S1", "5000001", "10", "202001", "C", "x"],
        ["Mgr A", "Greece", "GCY", "Gas", "LR", "5000", "S1", "5000001", "10", "202001", "C", "x"],
        ["Mgr B", "Malta", "SEU", ..., None, "TBC", "S2", "5000002", "11", "202002", "C", "y\ty"],
    ]
    cells = _cells(spark, _workbook("b.xlsx", data) + _workbook("empty.xlsx", [])
                   + [("b.xlsx", "Notes", 1, 1, "ignored", "s")])
    rows = sheet_rows(cells).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == [2, 4]
    assert rows[0]["technical_manager"] == "Mgr A" and rows[0]["ship_type_profile_main"] == "Gas"
    assert rows[1]["ship_type_profile_main"] == "0" and rows[1]["classgroup"] == "0"
    assert rows[1]["comments"] == "y y"

    target = os.path.join(scratch, "imported")
    assert sheet_import_job(spark, cells, target) == 2
    assert sheet_import_job(spark, cells, target) == 2
    assert read_if_exists(spark, target, IMPORT_SCHEMA).count() == 4

    empty_target = os.path.join(scratch, "nothing")
    assert sheet_import_job(spark, _cells(spark, _workbook("empty.xlsx", [])), empty_target) == 0
    assert not os.path.exists(empty_target)


def test_keyed_import_first_row_wins_and_rerun_adds_nothing(spark, scratch, sf_small):
    cells = read_table(spark, sf_small, "sheet_cells")
    target = os.path.join(scratch, "keyed")
    added = keyed_import_job(spark, cells, target)
    first = spark_rows(read_if_exists(spark, target, IMPORT_SCHEMA))
    assert added == len(first) > 0
    assert keyed_import_job(spark, cells, target) == 0
    assert spark_rows(read_if_exists(spark, target, IMPORT_SCHEMA)) == first
    keys = [(r[4], r[3], r[2]) for r in first]
    assert len(keys) == len(set(keys))


T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def item(item_id, fields):
    entries = None if fields is None else [(k, v) for k, v in fields.items()]
    return (item_id, entries)


ENTRY_PAGES = ("export_id string, page_no bigint, fetched_at timestamp, "
               "value array<struct<id: string, entries: array<struct<key: string, value: string>>>>, "
               "next_link string")


def _pages(spark):
    # Made-up list pages: an item with an extra key, one without fields, a
    # field named id, two keys that decode alike, system fields, a page
    # landed twice, a failed page and a cut-short export.
    p1 = [item("1", {"Title": "A", "LR_x0020_No": "5000001", "Edit": "e", "id": "x"}),
          item("2", {"Title": "B", "LR_No": "old", "LR_x0020_No": "5000002", "Extra": "z"}),
          item("3", None)]
    p2 = [item("1", {"Title": "A2", "FolderChildCount": "0", "_ComplianceFlags": "c"})]
    rows = [
        ("e1", 1, T0, p1, "next-2"),
        ("e1", 1, T0, p1, "next-2"),
        ("e1", 2, T0 + dt.timedelta(seconds=1), None, None),
        ("e2", 1, T0 + dt.timedelta(days=1), p2, None),
    ]
    # Field maps are built from ordered entries: key order decides which of
    # two alike keys wins, and a Python dict does not keep it on the way in.
    raw = spark.createDataFrame(rows, ENTRY_PAGES)
    value = F.transform("value", lambda v: F.struct(
        v["id"].alias("id"), F.map_from_entries(v["entries"]).alias("fields")))
    return raw.withColumn("value", value).select(*LIST_PAGES.fieldNames())


def test_list_items_fields_and_audit(spark):
    pages = _pages(spark)
    items = {(r["export_id"], r["page_no"], r["position"]): (r["id"], r["fields"])
             for r in list_items_of(pages).collect()}
    assert items == {
        ("e1", 1, 1): ("1", {"Title": "A", "LR_No": "5000001"}),
        ("e1", 1, 2): ("2", {"Title": "B", "LR_No": "5000002", "Extra": "z"}),
        ("e1", 1, 3): ("3", {}),
        ("e2", 1, 1): ("1", {"Title": "A2"}),
    }
    names = {r["field"]: r["items"] for r in list_field_names_of(pages).collect()}
    assert names == {"Title": 3, "LR_No": 2, "Edit": 1, "id": 1, "Extra": 1,
                     "FolderChildCount": 1, "_ComplianceFlags": 1}
    audit = {r["export_id"]: tuple(r)[1:] for r in list_export_audit_of(pages).collect()}
    assert audit == {"e1": (2, 1, 3, 2, False), "e2": (1, 0, 1, 1, True)}
    flat = flat_export_of(list_items_of(pages))
    assert flat.columns[:4] == ["export_id", "id", "Title", "LR_No"]
    assert flat.columns[4:] == ["Extra"]


def test_merge_keeps_latest_version_and_replay_changes_nothing(spark, scratch):
    pages = _pages(spark)
    state = os.path.join(scratch, "state")
    first = spark_rows(merge_into_state(spark, pages, state))
    again = spark_rows(merge_into_state(spark, pages.filter(F.col("export_id") == "e2"), state))
    assert first == again
    latest = {r[0]: r[1] for r in first}
    assert latest == {"1": "e2", "2": "e1", "3": "e1"}


def test_merge_that_stopped_before_its_end_leaves_the_old_state(spark, scratch):
    pages, state = _pages(spark), os.path.join(scratch, "state")
    first = spark_rows(merge_into_state(spark, pages, state))
    # A made-up leftover: items of a merge that never named its version.
    pages.limit(1).write.parquet(os.path.join(state, "version-unfinished"))
    _, folder = newest_version(spark, state)
    assert spark_rows(spark.read.parquet(folder)) == first
    assert spark_rows(merge_into_state(spark, pages, state)) == first


def test_stream_resumes_without_loss_or_repeats(spark, scratch):
    pages = _pages(spark)
    landing, sink, ckpt = (os.path.join(scratch, d) for d in ("landing", "sink", "ckpt"))
    pages.filter(F.col("export_id") == "e2").write.mode("append").parquet(landing)
    drain_list_stream(spark, landing, sink, ckpt)
    pages.filter(F.col("export_id") == "e1").write.mode("append").parquet(landing)
    pages.filter(F.col("export_id") == "e1").write.mode("append").parquet(landing)
    drain_list_stream(spark, landing, sink, ckpt, max_files_per_trigger=1)
    drain_list_stream(spark, landing, sink, ckpt)
    assert spark_rows(read_list_stream_output(spark, sink)) == normalized(
        tuple(r) for r in list_items_of(pages).collect())


def test_list_export_job_round_trip_and_empty_input(spark, scratch):
    pages = _pages(spark)
    out = os.path.join(scratch, "list_export")
    flat = list_export_job(spark, pages, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("export_id=")) == [
        "export_id=e1", "export_id=e2"]
    schema = ", ".join(f"`{c}` string" for c in flat.columns if c != "export_id")
    back = (spark.read.schema(schema).option("header", True).csv(out)
            .withColumn("export_id", F.col("export_id").cast("string")))
    assert spark_rows(back.select(*flat.columns)) == spark_rows(flat)

    empty_out = os.path.join(scratch, "list_export_empty")
    list_export_job(spark, pages.filter(F.col("value").isNull()), empty_out)
    assert not os.path.exists(empty_out)


def test_stream_keeps_a_page_that_lands_long_after_newer_ones(spark, scratch):
    """Made-up pages: one fetched 60 days before the others lands last, with a repeat."""
    pages = _pages(spark)
    landing, sink, ckpt = (os.path.join(scratch, d) for d in ("landing", "sink", "ckpt"))
    pages.filter("export_id = 'e1'").write.mode("append").parquet(landing)
    drain_list_stream(spark, landing, sink, ckpt, max_files_per_trigger=1)
    late = pages.withColumn("fetched_at", F.col("fetched_at") - F.expr("interval 60 days"))
    late.write.mode("append").parquet(landing)
    drain_list_stream(spark, landing, sink, ckpt)
    found = read_list_stream_output(spark, sink).drop("fetched_at")
    expected = list_items_of(pages).select(*found.columns)
    assert spark_rows(found) == normalized(tuple(r) for r in expected.collect())


def test_audit_counts_no_items_on_a_failed_page_in_either_mode(spark):
    from keelson.plans.lists import list_export_audit_of

    failed = _pages(spark).filter(F.col("value").isNull())
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert {r["items"] for r in list_export_audit_of(failed).collect()} <= {0}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_sheet_without_header_cells_keeps_its_rows(spark):
    from keelson.config import MAIN_SHEET
    from keelson.plans.sheets import sheet_rows

    cells = spark.createDataFrame(
        [("a", MAIN_SHEET, 1, 1, "Manager"), ("a", MAIN_SHEET, 2, 1, "M"), ("b", MAIN_SHEET, 2, 1, "N")],
        "workbook string, sheet string, row_no int, col_no int, value string")
    assert {(r["workbook"], r["row_no"]) for r in sheet_rows(cells).collect()} == {("a", 2), ("b", 2)}


def test_analytics_of_large_totals_and_changing_categories(spark, scratch):
    """Made-up rows: a fee total above 100 million, and two runs with different ship types."""
    from keelson.plans.sheets import OUTPUT_NAMES, manager_analytics_job, read_analytics_table

    table = os.path.join(scratch, "table")
    for run, kind in enumerate(("Gas", "Bulk")):
        values = {"ship_type_profile_main": kind, "classgroup": "LR", "approx_enrol_fee_gbp": "90000000"}
        rows = spark.createDataFrame([("w", n, *[values.get(o, "x") for o in OUTPUT_NAMES]) for n in (2, 3)],
                                     "workbook string, row_no long, " + ", ".join(f"`{o}` string" for o in OUTPUT_NAMES))
        manager_analytics_job(spark, rows, os.path.join(scratch, f"csv-{run}"), table_path=table)
    found = read_analytics_table(spark, table).collect()
    assert sorted((r["Gas"] or 0, r["Bulk"] or 0) for r in found) == [(0, 2), (2, 0)]
    assert {r["whole_fleet_ex_sers_total_enrol_fee"] for r in found} == {180_000_000.0}


def test_flat_export_matches_items_on_real_pages(spark, sf_small, odd_dir):
    from keelson.plans.lists import list_export, list_items

    for root in (sf_small, odd_dir):
        # Key order is read as an array: a collected map comes back as a dict
        # whose key order is not the map's.
        items = list_items(spark, root).withColumn("keys", F.map_keys("fields")).collect()
        first = min(items, key=lambda r: (r["export_id"], r["page_no"], r["position"]))
        head = list(first["keys"])
        names = sorted({k for r in items for k in r["fields"]} - set(head))
        fields = head + names
        flat = list_export(spark, root)
        assert flat.columns == ["export_id", "id", *fields]
        want = normalized((r["export_id"], r["id"] or None, *[r["fields"].get(k) or None for k in fields])
                          for r in items)
        assert spark_rows(flat) == want


def test_stream_of_landed_json_bodies_matches_batch_read(spark, scratch):
    import json

    from keelson.sources.tables import read_list_pages_json

    # Made-up page bodies in the landing layout; page 2 of e1 failed.
    bodies = {("e1", 1): {"value": [{"id": "1", "fields": {"Title": "A"}},
                                    {"id": "2", "fields": {"Title": "B", "Edit": "e"}}],
                          "@odata.nextLink": "next"},
              ("e1", 2): {"error": "throttled"},
              ("e2", 1): {"value": [{"id": "1", "fields": {"Title": "A2"}}]}}
    landing = os.path.join(scratch, "landing")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for i, ((run, page), body) in enumerate(bodies.items()):
        folder = os.path.join(landing, f"export_id={run}", f"page_no={page}")
        os.makedirs(folder)
        with open(os.path.join(folder, "body.json"), "w") as f:
            json.dump(body, f)
        if i == 0:
            drain_list_stream(spark, landing, sink, ckpt, landed_format="json")
    drain_list_stream(spark, landing, sink, ckpt, landed_format="json")
    want = normalized(tuple(r) for r in list_items_of(read_list_pages_json(spark, landing)).collect())
    assert spark_rows(read_list_stream_output(spark, sink)) == want
    assert len(want) == 3


def test_many_json_pages_in_one_file(spark, scratch):
    """Made-up pages as lines of one file: page 1 was fetched again with one item less, page 2 failed."""
    import json

    from keelson.sources.tables import read_list_pages_json

    items = [{"id": "1", "fields": {"Title": "A", "Note": None}}, {"id": "2", "fields": None}]
    page = {"export_id": "e1", "page_no": 1}
    bodies = [page | {"fetched_at": "2025-01-02T00:00:00.000002Z", "value": items[:1]},
              page | {"fetched_at": "2025-01-02T00:00:00.000001Z", "value": items, "@odata.nextLink": "next"},
              page | {"page_no": 2, "error": "throttled"}, {"export_id": "e2", "page_no": 1, "value": items}]
    landing, sink, ckpt = (os.path.join(scratch, d) for d in ("landing", "sink", "ckpt"))
    os.makedirs(landing)
    with open(os.path.join(landing, "bodies.json"), "w") as f:
        f.write("\n".join(map(json.dumps, bodies)))
    pages = read_list_pages_json(spark, landing, lines=True)
    assert pages.filter("fetched_at IS NULL").isEmpty()
    found = spark_rows(list_items_of(pages))
    assert len(found) == 3
    drain_list_stream(spark, landing, sink, ckpt, landed_format="json_lines")
    assert spark_rows(read_list_stream_output(spark, sink)) == found


def test_outputs_are_replaced_only_when_asked(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    df = spark.createDataFrame([("a", 1)], "k string, v long")
    path = os.path.join(scratch, "once_csv")
    from keelson.sources.sinks import write_csv

    write_csv(df, path)
    with pytest.raises(AnalysisException):
        write_csv(df, path)
    write_csv(df.withColumn("v", F.lit(2).cast("long")), path, replace=True)
    back = spark.read.schema("k string, v long").option("header", True).csv(path)
    assert [tuple(r) for r in back.collect()] == [("a", 2)]


def test_stream_shows_the_latest_fetch_of_a_page_in_either_order(spark, scratch):
    """Made-up pages: each is fetched twice, and the second fetch changed the items or failed."""
    pages = _pages(spark).filter("value IS NOT NULL")
    changed = (pages.withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 hour"))
               .withColumn("value", F.when(F.col("export_id") == "e1", F.slice("value", 1, 1))))
    expected = spark_rows(list_items_of(pages.unionByName(changed)))
    assert len(expected) == 1
    for name, order in (("forward", (pages, changed)), ("backward", (changed, pages))):
        landing, sink, ckpt = (os.path.join(scratch, name, d) for d in ("landing", "sink", "ckpt"))
        for part in order:
            part.write.mode("append").parquet(landing)
            drain_list_stream(spark, landing, sink, ckpt)
        assert spark_rows(read_list_stream_output(spark, sink)) == expected


def test_vessel_with_two_class_entries_gives_one_intended_row_per_fleet_row(spark, sf_small):
    from keelson.plans import detail

    sources = detail.read_sources(spark, sf_small)
    plain = detail.vessel_detail_intended_of(*[sources[name] for name in detail.SOURCES])
    keys = plain.groupBy("imo_no").count().orderBy("imo_no").collect()
    entry = sources["ship_registry"].filter(F.col("imo_no") == keys[0]["imo_no"]).limit(1)
    sources["ship_registry"] = sources["ship_registry"].unionByName(entry.withColumn("class1", F.lit("ZZ")))
    again = detail.vessel_detail_intended_of(*[sources[name] for name in detail.SOURCES])
    assert again.groupBy("imo_no").count().orderBy("imo_no").collect() == keys
