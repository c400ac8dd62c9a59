"""Enrolment pricing of saved detail rows, and rows whose saved price is stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import enrol_fee, enrol_type
from keelson.sources.tables import read_table


def priced(detail: DataFrame) -> DataFrame:
    """Detail rows with the current enrol type and fee next to the saved ones."""
    return (
        detail.withColumn("_type", enrol_type("status", "transfer", "role"))
        .withColumn("_fee", enrol_fee("_type", "ship_type"))
    )


def enrol_pricing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrol type and fee of every saved detail row under the current rules."""
    return priced(read_table(spark, sf_dir, "detail_export")).select(
        "imo_no", "status", "role", "ship_type", F.col("_type").alias("enrol_type"),
        F.col("_fee").alias("enrol_fee"))


def stale_fee_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved detail rows whose stored enrol type or fee disagree with the rules."""
    p = priced(read_table(spark, sf_dir, "detail_export"))
    stale = ~F.col("enrol_type").eqNullSafe(F.col("_type")) | ~F.col("enrol_fee").eqNullSafe(F.col("_fee"))
    return p.filter(stale).select(
        "imo_no", "status", "role", "ship_type", F.col("enrol_type").alias("stored_type"),
        F.col("enrol_fee").alias("stored_fee"), F.col("_type").alias("enrol_type"),
        F.col("_fee").alias("enrol_fee"))
