"""Any field, category and header names can be exported and imported."""

from __future__ import annotations

import datetime as dt

from keelson.functions import distinct_names
from keelson.plans import lists, sheets
from keelson.schemas import LIST_PAGES, SHEET_CELLS


def test_distinct_names_keep_what_is_free():
    assert distinct_names(["Title", "title", "title_field", "ID"], ["id"]) == ["Title", "title_field_field", "title_field", "ID_field"]
    assert distinct_names(["Gas", "gas", "x"], ["x"], "_2", match_case=True) == ["Gas", "gas", "x_2"]


def test_fields_that_differ_only_in_case_are_exported(spark, scratch):
    """Made-up fields named like one another and like the export's own columns."""
    fields = {"Title": "a", "title": "b", "ID": "c", "export_id": "d", "export_id_field": "e", "a.b": "f"}
    page = ("run", 1, dt.datetime(2025, 1, 1), [("7", fields)], None)
    row = lists.list_export_job(spark, spark.createDataFrame([page], LIST_PAGES), f"{scratch}/out").first()
    assert row["export_id"] == "run" and row["id"] == "7"
    assert sorted(row[2:]) == list("abcdef") and row["Title"] == "a" and row["export_id_field"] == "e"


def cells(rows):
    """Cells of one made-up workbook from a list of rows; None is an absent cell, '' a stored blank."""
    return [("w.xlsx", "Fleet detail 2025-07", i, j, value or None, "s")
            for i, row in enumerate(rows, 1) for j, value in enumerate(row, 1) if value is not None]


def test_categories_named_like_other_columns_are_written(spark, scratch):
    header = ["Technical.Manager", "Tech Manager Domicile", "LR Region", "Ship Type Profile Main", "ClassGroup"]
    rows = [["m", "c", "r", *pair] for pair in (("fleet_total", "X"), ("X", "X_ship"), ("X_ship", "lr_region"))]
    imported = sheets.sheet_rows(spark.createDataFrame(cells([header, *rows]), SHEET_CELLS))
    analytics = sheets.manager_analytics_job(spark, imported, f"{scratch}/csv", table_path=f"{scratch}/table").first()
    assert analytics.ship_types == {"fleet_total": 1, "X": 1, "X_ship": 1} and analytics.fleet_total == 3
    table = sheets.read_analytics_table(spark, f"{scratch}/table")
    assert len(table.columns) == len(set(table.columns)) == 3 + 6 + 5
    assert table.select("fleet_total", "lr_region").first() == (3, "r")


def test_of_a_repeated_header_the_first_column_counts(spark):
    rows = [["Ship Name", "Ship Name", "GT"], [None, "second", "1"], ["", "second", "2"], ["first", "second", "3"]]
    found = sheets.sheet_rows(spark.createDataFrame(cells(rows), SHEET_CELLS)).orderBy("row_no").collect()
    assert [row.ship_name for row in found] == ["0", "0", "first"]
