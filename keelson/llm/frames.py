"""Small DataFrame helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later steps start from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def named(columns: Sequence[str]) -> list[Column]:
    """Columns by their exact names, which may hold dots or quotes."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in columns]


def map_rows(df: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` for columns of any name; Spark's own call takes none with a dot."""
    names = df.columns
    return df.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(
        lambda batches: run(batch.rename_columns(names) for batch in batches), schema)
