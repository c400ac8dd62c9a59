"""CSV readers: legacy encodings, null tokens, and headers read by name."""

from __future__ import annotations

import datetime as dt
import os

from keelson.schemas import FLEET_LIST, MANAGER_REGIONS
from keelson.sources.tables import header_to_name, read_csv, read_headed_csv


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_read_csv_latin1_quotes_and_null_tokens(spark, scratch):
    # Made-up region list in a legacy encoding, with a quoted comma, a
    # doubled quote, an edge space and an 'NA' token.
    text = ('country,area\n'
            'Curaçao,Americas\n'
            '"Korea, Republic of",Asia\n'
            '"Côte d""Ivoire",NA\n'
            ' Malta ,Europe\n')
    path = _write(os.path.join(scratch, "regions.csv"), text, encoding="latin-1")
    rows = [tuple(r) for r in read_csv(spark, path, MANAGER_REGIONS, encoding="ISO-8859-1",
                                       null_tokens=("NA",)).collect()]
    assert rows == [("Curaçao", "Americas"), ("Korea, Republic of", "Asia"),
                    ('Côte d"Ivoire', None), (" Malta ", "Europe")]


def test_header_names():
    assert header_to_name(" LR No ") == "lr_no"
    assert header_to_name("Contract Signed Date") == "contract_signed_date"
    assert header_to_name("Last-Updated") == "last_updated"


def test_read_headed_csv_maps_key_spellings_and_missing_columns(spark, scratch):
    # Two made-up fleet exports: other header order, the key spelled 'LRNo'
    # or 'LR No', a column the schema lacks, a column missing, and a bad
    # timestamp.
    a = _write(os.path.join(scratch, "a", "fleet.csv"),
               "Status,LRNo,Ship Name,Unused,Last Updated\n"
               "Contract sent,9000001.0,Alpha,x,2024-05-01 10:00:00\n"
               "Open,9000002,Beta,y,not a time\n")
    b = _write(os.path.join(scratch, "b", "fleet.csv"),
               "LR No,Ship Name,LR No\n"
               "9000003,Gamma,ignored\n")
    first = read_headed_csv(spark, a, FLEET_LIST)
    assert first.columns == FLEET_LIST.fieldNames()
    got = [(r["lr_no"], r["ship_name"], r["status"], r["last_updated"], r["client_name"])
           for r in first.collect()]
    assert got == [("9000001.0", "Alpha", "Contract sent", dt.datetime(2024, 5, 1, 10, 0), None),
                   ("9000002", "Beta", "Open", None, None)]
    second = [(r["lr_no"], r["ship_name"]) for r in read_headed_csv(spark, b, FLEET_LIST).collect()]
    assert second == [("9000003", "Gamma")]


def test_landed_json_pages_read_as_page_rows(spark, scratch):
    import json

    from pyspark.sql import functions as F

    from keelson.plans.lists import list_items_of
    from keelson.schemas import LIST_PAGES
    from keelson.sources.tables import read_list_pages_json

    # Made-up list pages as a list API would return them, landed one file per page.
    bodies = {
        ("e1", 1): {"value": [{"id": "1", "fields": {"Title": "A", "LR_x0020_No": "5000001"}},
                              {"id": "2", "fields": {"Title": "B"}}],
                    "@odata.nextLink": "https://example.invalid/next"},
        ("e1", 2): {"error": {"code": "429"}},
        ("e2", 1): {"value": [{"id": "1", "fields": {"Title": "A2"}}]},
    }
    root = os.path.join(scratch, "pages")
    times = {}
    for n, ((run, page), body) in enumerate(bodies.items()):
        folder = os.path.join(root, f"export_id={run}", f"page_no={page}")
        path = _write(os.path.join(folder, "body.json"), json.dumps(body, indent=2))
        stamp = dt.datetime(2024, 6, 1, 12, 0, n, tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
        times[(run, page)] = dt.datetime(2024, 6, 1, 12, 0, n)

    pages = read_list_pages_json(spark, root)
    assert pages.columns == LIST_PAGES.fieldNames()
    got = {(r["export_id"], r["page_no"]): (r["fetched_at"], r["value"] is None, r["next_link"])
           for r in pages.collect()}
    assert got == {
        ("e1", 1): (times[("e1", 1)], False, "https://example.invalid/next"),
        ("e1", 2): (times[("e1", 2)], True, None),
        ("e2", 1): (times[("e2", 1)], False, None),
    }
    items = {(r["export_id"], r["page_no"], r["position"]): (r["id"], r["fields"])
             for r in list_items_of(pages).collect()}
    assert items == {("e1", 1, 1): ("1", {"Title": "A", "LR_No": "5000001"}),
                     ("e1", 1, 2): ("2", {"Title": "B"}),
                     ("e2", 1, 1): ("1", {"Title": "A2"})}
    assert pages.filter(F.col("page_no") == 2).count() == 1


def test_jdbc_reader_goes_to_spark_jdbc(spark):
    import pytest

    from keelson.sources.tables import read_jdbc_table

    # No database runs here; an unknown URL shows the read reaches Spark's JDBC source.
    with pytest.raises(Exception, match="(?i)driver"):
        read_jdbc_table(spark, "jdbc:none-such:nowhere", "fleet_detail")
    with pytest.raises(Exception, match="(?i)driver"):
        read_jdbc_table(spark, "jdbc:none-such:nowhere", "fleet_detail", partition_column="row_no")
