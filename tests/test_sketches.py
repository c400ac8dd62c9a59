"""Reports from saved sketches: any choice of imports, imports saved again, groups beyond a sketch's size."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keelson.plans import sketches
from keelson.plans.sheets import OUTPUT_NAMES, SG


def sheet(spark, workbook: str, fees: list[str | None], manager: str = "m"):
    """Imported rows of one workbook with these fee texts; all other columns say nothing."""
    rows = spark.createDataFrame([(i, fee) for i, fee in enumerate(fees)], "row_no long, fee string")
    return rows.select(F.lit(workbook).alias("workbook"), "row_no", *[
        (F.col("fee") if name == "approx_enrol_fee_gbp" else F.lit(manager)).alias(name) for name in OUTPUT_NAMES])


def test_chosen_imports_and_an_import_saved_again(spark, scratch):
    path = f"{scratch}/fees"
    for workbook, fees in (("a", ["1", "2", "3"]), ("b", ["10", "TBC", None]), ("a", ["5", "6"])):
        sketches.save_sketches(sketches.fee_sketches_of(sheet(spark, workbook, fees)), path)

    def report(chosen=None):
        row = sketches.fee_quantiles_of(sketches.saved_sketches(spark, path, "workbook", chosen)).drop(*SG).first()
        return tuple(row)

    assert report() == (2, 5, 3, 6.0, 10.0)
    assert report(["a"]) == (1, 2, 2, 5.0, 6.0)
    assert report(["b"]) == (1, 3, 1, 10.0, 10.0)


def test_a_group_without_fees_has_no_quantile(spark):
    found = sketches.fee_quantiles_of(sketches.fee_sketches_of(sheet(spark, "a", ["TBC", None]))).first()
    assert (found.rows, found.priced_rows, found.median_fee, found.high_fee) == (2, 0, None, None)


def test_large_groups_stay_close(spark):
    """20,000 fees from 1 up in five workbooks: the rank of each quantile is off by less than 1 %."""
    fees = [str(fee) for fee in range(1, 20_001)]
    parts = [sketches.fee_sketches_of(sheet(spark, str(i), fees[i::5])) for i in range(5)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    found = sketches.fee_quantiles_of(merged).first()
    assert found.priced_rows == 20_000
    assert math.isclose(found.median_fee, 10_000, abs_tol=200) and math.isclose(found.high_fee, 18_000, abs_tol=200)


def test_vessels_on_several_lists_count_once(spark):
    """Three made-up list runs of 4,000 vessels each that share half of them with the next."""
    vessel = F.col("id") % 4000 + F.floor(F.col("id") / 4000) * 2000 + 1_000_000
    items = F.array(F.struct(F.col("id").cast("string").alias("id"), F.create_map(
        F.lit("LR_No"), vessel.cast("string"), F.lit("Client_Name"), F.lit("c")).alias("fields")))
    pages = spark.range(12_000).select(
        F.floor(F.col("id") / 4000).cast("string").alias("export_id"), F.col("id").alias("page_no"),
        F.timestamp_seconds("id").alias("fetched_at"), items.alias("value"), F.lit(None).cast("string").alias("next_link"))
    found = sketches.vessel_counts_of(sketches.vessel_sketches_of(pages)).first()
    assert (found.client_name, found.runs) == ("c", 3)
    assert found.vessels == pytest.approx(8000, rel=0.05)
