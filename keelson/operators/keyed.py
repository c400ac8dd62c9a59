"""Keyed appends: first row per key, and appending only keys a table lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import checkpoint_dir


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key in ``order`` (nulls in the key compare equal).

    A ``min`` over a struct led by the order columns is an ordinary
    aggregate, so it is combined map-side: a key holding a third of all
    rows is reduced before the shuffle instead of sorted in one task.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    first = df.groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) if c not in key else F.col(c)
                          for c in df.columns])


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def rows_with_new_keys(new: DataFrame, existing: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key (null-safe) is not among ``existing``'s keys."""
    if existing is None:
        return new
    keys = existing.select(*[F.col(k).alias(f"_e_{k}") for k in key]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in key]
    return new.join(keys, cond, "left_anti")


def append_new_keys(spark: SparkSession, new: DataFrame, target: str, key: Sequence[str]) -> int:
    """Append the rows of ``new`` whose key the target table lacks; return how many.

    The target's keys are read and the rows to add are materialized (a
    reliable checkpoint in the cluster's checkpoint folder) before the
    append starts, so the job never reads the table it is writing.  A run
    stopped before its commit leaves the target unchanged, and a re-run adds
    exactly the missing keys.
    """
    checkpoint_dir(spark)
    existing = read_if_exists(spark, target, new.schema)
    to_add = rows_with_new_keys(new, existing, key).checkpoint(eager=True)
    n = to_add.count()
    if n:
        to_add.write.mode("append").parquet(target)
    return n
