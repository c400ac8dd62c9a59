"""Sinks: headed CSV that reads back unchanged, and Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options under which a written file reads back value for value: quotes
# are doubled, edge spaces are kept (Spark trims them on write by default),
# and null and empty both become an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}


@contextmanager
def case_sensitive_names(spark: SparkSession) -> Iterator[None]:
    """Let a write carry column names that differ only in case, such as 'Gas' and 'gas'.

    Spark compares column names without case by default and refuses such a
    schema; the setting is switched on for the duration of the block only.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def with_display_names(df: DataFrame, names: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``df``'s columns in report order under their display names."""
    return df.select(*[F.col(internal).alias(label) for internal, label in names])


def write_mode(replace: bool) -> str:
    """Save mode of a one-shot output: replace earlier output only when asked to."""
    return "overwrite" if replace else "errorifexists"


def write_csv(df: DataFrame, path: str, *, display_names: Sequence[tuple[str, str]] | None = None,
              sort_by: Sequence[str] = (), single_file: bool = False,
              replace: bool = False) -> None:
    """Write ``df`` as a headed UTF-8 CSV at ``path``.

    Existing output at ``path`` is an error unless ``replace`` is set, in
    which case it is replaced (the report's re-run behaviour).

    The output is a CSV dataset: parallel part files, each with the header,
    which Spark and most tools read as one table.  ``sort_by`` range-sorts
    the rows across the parts.  ``single_file`` funnels everything through
    one writer task and is meant for small reports only.
    """
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    if display_names is not None:
        out = with_display_names(out, display_names)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(write_mode(replace)).options(**CSV_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV dataset written by :func:`write_csv` with a declared schema."""
    return (
        spark.read.schema(schema).options(**{k: v for k, v in CSV_OPTIONS.items()
                                             if k != "emptyValue"})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table at ``path`` (``mode`` as in Spark's writer)."""
    df.write.mode(mode).parquet(path)
