"""The manager report brought up to date from the detail rows that changed.

Every figure of the report derives from counts and sums per group, and these
add up.  So the report keeps them as a table, and an update only adds what the
changed rows contribute: gained copies of a row count for it, lost ones
against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import GROUP_COLUMNS, HOUSE_CLASS
from keelson.plans.detail import DETAIL_ORDER, SOURCES, counted_detail_of, read_sources
from keelson.plans.summary import (
    SUMMARY_COLUMNS, counted_measures, group_measures, is_contract_sent, report_from_measures, write_summary)
from keelson.session import run_dir
from keelson.sources.tables import read_table

G = list(GROUP_COLUMNS)


def counted_rows(detail: DataFrame) -> DataFrame:
    """Distinct detail rows with their number of copies."""
    return detail.groupBy(*DETAIL_ORDER).agg(F.count(F.lit(1)).alias("copies"))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Detail rows that occur more or less often than before, with both numbers.

    Both details count repeated rows in ``copies``; the numbers are summed
    map-side, so repeated rows do not pile up.
    """
    zero = F.lit(0).cast("long")
    sides = old.select(*DETAIL_ORDER, F.col("copies").alias("before"), zero.alias("after")).union(
        new.select(*DETAIL_ORDER, zero, "copies"))
    return sides.groupBy(*DETAIL_ORDER).agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where(
        "before <> after")


def measure_changes(changes: DataFrame) -> DataFrame:
    """What changed rows add to the measures of each group, or take from them.

    The fee of open LR rows weights a row by its copies, so k copies count
    k * k times.
    """
    after, before = F.col("after"), F.col("before")
    weight = F.when((F.col("class1") == HOUSE_CLASS) & ~is_contract_sent(),
                    F.col("enrol_fee") * (after * after - before * before))
    counts = group_measures(changes, after - before)
    fees = changes.where(F.col("manager").isNotNull()).groupBy(*[F.col(c).alias(f"_{c}") for c in G]).agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("_lr_csi_fee"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in G]
    return counts.join(fees, same).drop(*[f"_{c}" for c in G])


def updated_measures(measures: DataFrame, changes: DataFrame) -> DataFrame:
    """Group measures after the changed rows of :func:`changed_rows`."""
    both = measures.unionByName(measure_changes(changes))
    return both.groupBy(*G).agg(*[F.sum(c).alias(c) for c in measures.columns if c not in G])


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report rows that are new, gone or changed: the new row, or the old one if it is gone."""
    row = F.struct(*[c for c in SUMMARY_COLUMNS if c not in G])
    both = (old.select(*G, row.alias("_old")).join(new.select(*G, row.alias("_new")), G, "full_outer")
            .where(~F.col("_old").eqNullSafe(F.col("_new"))))
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").otherwise("changed")
    return both.select(*G, change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select(*G, "change", "_row.*")


def update_report_job(spark: SparkSession, measures_path: str, changes: DataFrame, out_dir: str) -> DataFrame:
    """Bring the report whose measures are saved at ``measures_path`` up to date.

    The new measures and the new report (Parquet and sorted CSV) go to
    ``out_dir``; the earlier ones stay as they are.  Returns what changed in
    the report.
    """
    measures = spark.read.parquet(measures_path)
    updated_measures(measures, changes).write.parquet(f"{out_dir}/measures")
    report = write_summary(spark, report_from_measures(spark.read.parquet(f"{out_dir}/measures")), out_dir)
    return report_changes(report_from_measures(measures), report)


def manager_report_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the saved detail brought up to date with today's sources, and the rows that this changed."""
    out_dir, sources = run_dir(spark, "manager_report_update"), read_sources(spark, tables_dir)
    saved = counted_rows(read_table(spark, tables_dir, "detail_export"))
    counted_measures(saved).write.parquet(f"{out_dir}/old/measures")
    changed_rows(saved, counted_detail_of(*[sources[name] for name in SOURCES])).write.parquet(f"{out_dir}/changes")
    return update_report_job(spark, f"{out_dir}/old/measures", spark.read.parquet(f"{out_dir}/changes"), f"{out_dir}/new")
