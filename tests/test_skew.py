"""The vessel detail with one vessel key holding most rows, with and without skew splitting."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from keelson.plans import detail
from oracle import spark_rows

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    # Keep every map task's output separate: a skewed partition is split
    # along map outputs, and the test tables are too small to keep several.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _hot_sources(spark, root):
    t = detail.read_sources(spark, root)
    args = [t[n] for n in detail.SOURCES]
    hot = detail.vessel_detail_of(*args).select("imo_no").orderBy("imo_no").first()["imo_no"]
    fleet_row = t["fleet_list"].filter(F.col("lr_no") == hot).limit(1)
    # Hashed names keep the copies from compressing away in the shuffle,
    # so the hot partition is large in bytes, not only in rows.
    hot_fleet = fleet_row.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(1999)))).withColumn(
        "ship_name", F.sha2(F.col("_i").cast("string"), 256)).drop("_i")
    hot_cases = (t["case_summary"].filter(F.col("imo_no") == hot).limit(1)
                 .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(2)))).drop("_i"))
    t["fleet_list"] = t["fleet_list"].unionByName(hot_fleet)
    t["case_summary"] = t["case_summary"].unionByName(hot_cases)
    return t


def test_hot_key_detail_is_exact_with_skew_splitting(spark, sf_small):
    t = _hot_sources(spark, sf_small)
    args = [t[n] for n in detail.SOURCES]
    expected_rows = (detail.vessel_source_matches_of(*args)
                     .agg(F.sum("detail_rows")).first()[0])
    plain = spark_rows(detail.vessel_detail_of(*args))
    assert len(plain) == expected_rows
    with settings(spark, SKEW_SETTINGS):
        split = detail.vessel_detail_of(*args)
        split_rows = spark_rows(split)
        final_plan = split._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in final_plan
    assert split_rows == plain
