"""Fee quantiles and distinct vessels over any set of past imports, from sketches saved per import.

Quantiles and distinct counts of several imports can't be computed from those
of each, so every import saves a small sketch per group instead.  Sketches
merge: a report over any choice of imports reads them and none of the rows.
Up to the sketch size results are exact; beyond it a quantile's rank is off by
about 0.4 % of the rows, and a distinct count by about 1.6 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import canonical_key, text_to_double
from keelson.plans.lists import list_items_of
from keelson.plans.report import LIST_FLEET_FIELDS
from keelson.plans.sheets import SG, grouped_rows, sheet_rows
from keelson.session import run_dir
from keelson.sources.tables import read_table

FEE_SKETCH_SIZE = 800


def save_sketches(sketches: DataFrame, path: str) -> None:
    """Append the sketches of one or more imports to the table at ``path``."""
    sketches.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(path)


def saved_sketches(spark: SparkSession, path: str, source: str, chosen: Sequence[str] | None = None) -> DataFrame:
    """The sketches of all imports, or of those whose ``source`` column is ``chosen``.

    Of an import that was saved more than once the latest sketches count, so
    saving it again replaces what it said before.
    """
    saved = spark.read.parquet(path)
    if chosen is not None:
        saved = saved.where(F.col(source).isin(list(chosen)))
    latest = saved.groupBy(source).agg(F.max("saved_at").alias("saved_at"))
    return saved.join(latest, [source, "saved_at"]).drop("saved_at")


def fee_sketches_of(rows: DataFrame) -> DataFrame:
    """Per workbook and manager group, its rows and a quantile sketch of their numeric fees."""
    return (grouped_rows(rows).groupBy("workbook", *SG)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.kll_sketch_agg_double(text_to_double("approx_enrol_fee_gbp"), FEE_SKETCH_SIZE).alias("fees")))


def fee_quantiles_of(sketches: DataFrame) -> DataFrame:
    """Per manager group, the median and the 90th percentile of the fees in all given sketches.

    A quantile is a fee that occurs: the smallest one that the share of rows
    reaches.  A group without a numeric fee has none.
    """
    merged = sketches.groupBy(*SG).agg(
        F.count(F.lit(1)).alias("imports"), F.sum("rows").alias("rows"), F.kll_merge_agg_double("fees").alias("fees"))
    priced = F.kll_sketch_get_n_double("fees")
    quantile = lambda rank: F.when(priced > 0, F.kll_sketch_get_quantile_double("fees", F.lit(rank)))
    return merged.select(*SG, "imports", "rows", priced.alias("priced_rows"),
                         quantile(0.5).alias("median_fee"), quantile(0.9).alias("high_fee"))


def manager_fee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile fee of every manager group over all team workbooks."""
    path = f"{run_dir(spark, 'manager_fee_quantiles')}/fee_sketches"
    save_sketches(fee_sketches_of(sheet_rows(read_table(spark, tables_dir, "sheet_cells"))), path)
    return fee_quantiles_of(saved_sketches(spark, path, "workbook"))


def vessel_sketches_of(pages: DataFrame) -> DataFrame:
    """Per list run and client, a distinct-count sketch of the vessels on the client's list."""
    field = lambda name: F.try_element_at("fields", F.lit(LIST_FLEET_FIELDS[name]))
    return (list_items_of(pages).select("export_id", field("client_name").alias("client_name"),
                                        canonical_key(field("lr_no")).alias("imo_key"))
            .groupBy("export_id", "client_name").agg(F.hll_sketch_agg("imo_key").alias("vessels")))


def vessel_counts_of(sketches: DataFrame) -> DataFrame:
    """Per client, the number of list runs that name it and of its distinct vessels in all of them."""
    return sketches.groupBy("client_name").agg(
        F.count(F.lit(1)).alias("runs"), F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias("vessels"))


def client_vessel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different vessels each client had on its list over all list runs."""
    path = f"{run_dir(spark, 'client_vessel_counts')}/vessel_sketches"
    save_sketches(vessel_sketches_of(read_table(spark, tables_dir, "list_pages")), path)
    return vessel_counts_of(saved_sketches(spark, path, "export_id"))
