"""Cases that follow an update of their vessel's client record, found while both still arrive.

Two file streams are joined: cases, and rows of the client fleet list.  Each side
waits in state for partners of the other, and watermarks say when none can come
any more: a case is dropped from state ``late_days`` after it was opened, a fleet row
``late_days`` after its last possible case.  State is thus bounded by the window and
not by the history.  Rows enter state before the watermark of their own landing is known,
so a drain also holds what landed since the last one: a long backlog is best landed and
drained in parts, oldest first.

Rows more than ``late_days`` older than the newest row of the stream that lags behind may not
be matched any more.  :func:`keelson.plans.matching.cases_after_updates_of` is the same
join over tables, for a run over everything that has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.plans.matching import UPDATE_DAYS, case_openings, match_cases_to_updates, record_updates
from keelson.schemas import CASE_SUMMARY, FLEET_LIST

LATE_DAYS = 30


def cases_after_updates_stream(spark: SparkSession, cases_dir: str, fleet_dir: str, within_days: int = UPDATE_DAYS,
                               late_days: int = LATE_DAYS) -> DataFrame:
    """The streaming join of the case and fleet files landing in the two folders."""
    late = f"{late_days} days"
    cases = case_openings(spark.readStream.schema(CASE_SUMMARY).parquet(cases_dir)).withWatermark("opened_at", late)
    updates = record_updates(spark.readStream.schema(FLEET_LIST).parquet(fleet_dir)).withWatermark("updated_at", late)
    return match_cases_to_updates(cases.dropDuplicates(), updates.dropDuplicates(), within_days)


def drain_case_stream(spark: SparkSession, cases_dir: str, fleet_dir: str, sink_dir: str, checkpoint: str,
                      within_days: int = UPDATE_DAYS, late_days: int = LATE_DAYS) -> None:
    """Match everything landed so far, append it to ``sink_dir`` and stop; the next call goes on from there.

    A stream opens and commits six state stores per shuffle partition in every batch, however
    few rows they hold, and its partitions never coalesce.  The first drain therefore takes no more
    partitions than two per core; later ones keep the number of the first.  Executors hold one version of
    the state, since a stopped query stays in their memory for a while.
    """
    writer = (cases_after_updates_stream(spark, cases_dir, fleet_dir, within_days, late_days).writeStream
              .format("parquet").outputMode("append").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {"spark.sql.shuffle.partitions": str(min(partitions, 2 * spark.sparkContext.defaultParallelism)),
                "spark.sql.streaming.maxBatchesToRetainInMemory": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    query.awaitTermination()
