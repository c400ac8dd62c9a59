"""Results do not depend on how the input is split or how many shuffle partitions there are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.plans import detail, lists, registry, sheets
from keelson.sources.tables import read_table
from oracle import spark_rows


def _scatter(df, n, seed):
    return df.repartition(n, F.rand(seed)).sortWithinPartitions(F.rand(seed + 1))


def _sources(spark, root, n, seed):
    return {name: _scatter(read_table(spark, root, name), n, seed) for name in detail.SOURCES}


JOBS = {
    "vessel_detail": lambda t, s, r, n, seed: detail.vessel_detail_of(*[t[x] for x in detail.SOURCES]),
    "vessel_detail_intended": lambda t, s, r, n, seed: detail.vessel_detail_intended_of(
        *[t[x] for x in detail.SOURCES]),
    "sister_fleet_coverage": lambda t, s, r, n, seed: registry.sister_fleet_coverage_of(
        t["ship_registry"], t["fleet_list"]),
    "sheet_rows": lambda t, s, r, n, seed: sheets.sheet_rows(
        _scatter(read_table(s, r, "sheet_cells"), n, seed)),
    "list_export_changes": lambda t, s, r, n, seed: lists.list_export_changes_of(
        _scatter(read_table(s, r, "list_pages"), n, seed)),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_under_other_partitioning(spark, odd_dir, name):
    job = JOBS[name]
    base = spark_rows(job(_sources(spark, odd_dir, 1, 1), spark, odd_dir, 1, 1))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        other = spark_rows(job(_sources(spark, odd_dir, 7, 11), spark, odd_dir, 7, 11))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert other == base
