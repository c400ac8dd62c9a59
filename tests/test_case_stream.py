"""Cases matched with record updates as a stream, against the same join over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import random

from keelson.plans.matching import cases_after_updates_of
from keelson.schemas import CASE_SUMMARY, FLEET_LIST
from keelson.streaming.case_stream import drain_case_stream

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_stream_over_four_landings_equals_the_tables(spark, scratch):
    """Made-up cases and updates over 400 days: partners land apart, rows repeat, keys and times are null."""
    draw = random.Random(8)
    key = lambda: draw.choice(["1000001"] * 5 + ["1000002", " 1000003", "1000003.0", None])
    landed = {"cases": [], "fleet": []}
    for part in range(4):
        time = lambda: draw.choice([START + dt.timedelta(days=100 * part, minutes=draw.randint(0, 144_000))] * 9 + [None])
        cases = [(1000 * part + i, key(), None, None, "open", time()) for i in range(60)]
        fleet = [(key(), None, draw.choice(["Contract sent", None]), *[None] * 7, time(), None) for _ in range(40)]
        for name, rows, schema in (("cases", cases + cases[:9], CASE_SUMMARY), ("fleet", fleet + fleet[:9], FLEET_LIST)):
            landed[name].append(spark.createDataFrame(rows, schema))
            landed[name][-1].write.mode("append").parquet(f"{scratch}/{name}")
        drain_case_stream(spark, f"{scratch}/cases", f"{scratch}/fleet", f"{scratch}/found", f"{scratch}/state")
    expected = cases_after_updates_of(*[spark.read.parquet(f"{scratch}/{name}") for name in ("cases", "fleet")])
    rows = lambda df: sorted(df.collect(), key=str)
    assert rows(spark.read.parquet(f"{scratch}/found")) == rows(expected)
    crossing = expected.where("floor(datediff(opened_at, '2024-01-01') / 100) > floor(datediff(updated_at, '2024-01-01') / 100)")
    assert not crossing.isEmpty()


def test_state_stores_follow_cores_and_not_shuffle_partitions(spark, scratch):
    """Made-up rows: the state has two partitions per core at most, and the session keeps its own setting."""
    cores = spark.sparkContext.defaultParallelism
    case = (1, "1000001", None, None, "open", START + dt.timedelta(days=3))
    spark.createDataFrame([case], CASE_SUMMARY).write.parquet(f"{scratch}/cases")
    spark.createDataFrame([("1000001", *[None] * 9, START, None)], FLEET_LIST).write.parquet(f"{scratch}/fleet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(3 * cores))
    try:
        drain_case_stream(spark, f"{scratch}/cases", f"{scratch}/fleet", f"{scratch}/found", f"{scratch}/state")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [name for name in os.listdir(f"{scratch}/state/state/0") if name.isdigit()]
    assert 0 < len(stores) <= 2 * cores
    assert [row.days_after for row in spark.read.parquet(f"{scratch}/found").collect()] == [3]
