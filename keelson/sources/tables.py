"""Readers for the fleet sources, always with declared schemas."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import VESSEL_KEY_HEADERS
from keelson.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed source table (Parquet) under ``root`` with its schema.

    Column pruning and filters reach the Parquet scan, so a job that uses two
    columns of a wide table reads only those two.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema, encoding: str = "UTF-8",
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed, quoted CSV export with a declared schema.

    Values keep their edge spaces; quotes are doubled inside quoted fields and
    fields may span lines.  ``encoding`` reads legacy exports such as
    ISO-8859-1 region lists.  ``null_tokens`` lists texts such as 'NA' or
    'NULL' that the export uses for a missing value.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if null_tokens:
        df = df.select(*[
            (F.when(F.col(f.name).isin(list(null_tokens)), None).otherwise(F.col(f.name))
             .alias(f.name)) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields
        ])
    return df


def header_to_name(header: str) -> str:
    """Column name of an export header: lower case, runs of other characters as ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def _original_headers(columns: list[str]) -> list[str]:
    """Headers as written, undoing the CSV reader's renaming of repeated headers.

    The reader appends the column position to every header that occurs more
    than once ('LR No' at positions 0 and 2 becomes 'LR No0' and 'LR No2').
    """
    out = []
    for i, name in enumerate(columns):
        base = name[: -len(str(i))] if name.endswith(str(i)) else None
        repeated = base is not None and any(
            j != i and other == f"{base}{j}" for j, other in enumerate(columns))
        out.append(base if repeated else name)
    return out


def read_headed_csv(spark: SparkSession, path: str, schema,
                    aliases: Mapping[str, str] = VESSEL_KEY_HEADERS,
                    encoding: str = "UTF-8") -> DataFrame:
    """Read a headed CSV export by header name into a declared schema.

    Exports from different tools order and spell their headers differently
    (the vessel number comes as 'LR No' or 'LRNo').  Each header is mapped
    to a column name through ``aliases`` or :func:`header_to_name`; of two
    headers that map to one column the leftmost wins.  Declared columns the
    export lacks are null, extra headers are ignored, and a value that does
    not fit its declared type is null.  Only the header line is read up
    front; the rows are read in parallel like any CSV.
    """
    raw = (
        spark.read.option("header", True).option("inferSchema", False)
        .option("encoding", encoding).option("multiLine", True)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    source: dict[str, str] = {}
    for header, column in zip(_original_headers(raw.columns), raw.columns):
        source.setdefault(aliases.get(header.strip(), header_to_name(header)), column)
    cols = []
    for field in schema.fields:
        if field.name in source:
            quoted = "`" + source[field.name].replace("`", "``") + "`"
            cols.append(F.col(quoted).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def landed_page_json_schema():
    """Schema of a landed JSON page body, with the run and page from its folders or its own fields."""
    from pyspark.sql import types as T

    from keelson.schemas import LIST_ITEM

    return T.StructType([
        T.StructField("value", T.ArrayType(LIST_ITEM, True), True),
        T.StructField("@odata.nextLink", T.StringType(), True),
        T.StructField("export_id", T.StringType(), True),
        T.StructField("page_no", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ])


def pages_from_landed_json(bodies: DataFrame) -> DataFrame:
    """Landed page bodies (batch or stream) as page rows; without ``fetched_at`` the file time is the fetch time."""
    return bodies.select(
        "export_id", "page_no",
        F.coalesce("fetched_at", "_metadata.file_modification_time").alias("fetched_at"),
        "value", F.col("`@odata.nextLink`").alias("next_link"),
    )


def read_list_pages_json(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Read list pages landed as JSON bodies into the page table's columns.

    The landing layout is ``<path>/export_id=<run>/page_no=<n>/<file>.json``,
    one page body ``{"value": [...], "@odata.nextLink": ...}`` per file.  The
    run and page number come from the folder names, the fetch time is the
    file's modification time, and a body without ``value`` (a failed page)
    has null items.

    With ``lines`` a file holds many pages, one body per line, and each body
    also carries its ``export_id``, ``page_no`` and, if known, ``fetched_at``.
    That suits large landings: listing one file per page takes longer than
    reading it, and Spark can split a file of lines over several tasks.
    """
    bodies = spark.read.schema(landed_page_json_schema()).option("multiLine", not lines).json(path)
    return pages_from_landed_json(bodies)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None, *,
                    partition_column: str | None = None, num_partitions: int | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Read a whole SQL table over JDBC, split into parallel range reads.

    With ``partition_column`` (a numeric or date column) the table is read
    by ``num_partitions`` tasks, each selecting one stride of that column;
    rows outside the bounds still land in the first or last stride, so no
    row is lost when the bounds are stale.  Missing bounds are taken from
    one ``MIN``/``MAX`` query that the database answers.  Without a
    partition column the table is one task, which suits only small tables.
    Filters and column selections on the result are pushed into the SQL.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds_query = (f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                        f"FROM {table}) bounds")
        lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
        if lo is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
    if isinstance(lower_bound, (int, float, Decimal)):
        # Strides are whole numbers, and Spark needs lower < upper; one
        # distinct value is still one stride.
        lower_bound, upper_bound = math.floor(lower_bound), math.ceil(upper_bound)
        upper_bound = max(upper_bound, lower_bound + 1)
    else:
        # Date and timestamp bounds travel as their ISO text.
        lower_bound, upper_bound = str(lower_bound), str(upper_bound)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props)
