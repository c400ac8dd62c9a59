"""Repeated lines removed from documents, with the lines seen so far kept as sorted runs.

Known lines are hashes in levels of sorted runs.  A new batch of documents is
joined against every run by merging (the runs are bucketed by hash, so only
the batch moves), and its own new lines become one more run.  A level that has
gathered ``fanout`` runs is compacted into one run of the next level, so there
are only logarithmically many to look into.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import free_name, map_rows
from keelson.llm.texts import text_slices
from keelson.session import run_dir

MIN_CHARACTERS = 10
RUN_LIST = "version long, fanout int, buckets int, levels array<array<string>>"


def line_key(line: bytes) -> bytes | None:
    """The hash under which lines are compared, or None for a line too short to count.

    ASCII white space at both ends and the case of A-Z do not matter.
    """
    import xxhash

    line = line.strip().lower()
    if len(line) < MIN_CHARACTERS or len(line) < 4 * MIN_CHARACTERS and len(line.decode()) < MIN_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """The known lines, each with the first document that held it, as levels of sorted runs.

    The runs are bucketed tables with their files below ``folder``.  A list of
    the current ones is kept there too, from which :meth:`open` goes on with
    them, also in a later session.  When runs are compacted their tables are
    dropped; their files stay, since a running job may still read them.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4, buckets: int | None = None,
                 levels: list[list[str]] | None = None):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels = levels or [[]]
        self.version = 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LineRuns:
        """The runs that earlier documents left in ``folder``, as of the last completed batch."""
        last = spark.read.schema(RUN_LIST).parquet(f"{folder}/run-list").orderBy(F.desc("version")).first()
        runs = cls(spark, folder, last.fanout, last.buckets, [list(level) for level in last.levels])
        runs.version = last.version
        for name in (name for level in runs.levels for name in level):
            if not spark.catalog.tableExists(name):
                spark.sql(f"CREATE TABLE {name} (line BINARY, first_id BIGINT) USING parquet "
                          f"CLUSTERED BY (line) SORTED BY (line) INTO {runs.buckets} BUCKETS "
                          "LOCATION :place", args={"place": f"{folder}/{name}"})
        return runs

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in reversed(self.levels) for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose ``line`` no run holds."""
        for run in self.runs():
            lines = lines.join(run.hint("merge"), "line", "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Keep ``lines`` (``line``, ``first_id``; not known so far) as a new run, and compact full levels."""
        self.levels[0].append(self._write(lines))
        compacted = []
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                merged = self.spark.table(level[0])
                for name in level[1:]:
                    merged = merged.union(self.spark.table(name))
                self.levels[depth + 1].append(self._write(merged))
                compacted += level
                level.clear()
        self.version = max(self.version + 1, time.time_ns())
        (self.spark.createDataFrame([(self.version, self.fanout, self.buckets, self.levels)], RUN_LIST)
         .coalesce(1).write.mode("append").parquet(f"{self.folder}/run-list"))
        for name in compacted:
            self.spark.sql(f"DROP TABLE {name}")

    def known(self) -> DataFrame:
        """All known lines: ``line`` and ``first_id``.

        Read as plain files and not as buckets: a join with them shuffles both
        sides, and Spark can then split a line that very many documents share.
        """
        return self.spark.read.schema("line binary, first_id long").parquet(
            *(f"{self.folder}/{name}" for level in self.levels for name in level))

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.select("line", "first_id").repartition(self.buckets, "line")
         .write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}")
         .saveAsTable(name))
        return name


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids, keys = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            found = {line_key(line) for line in (text.as_py() or b"").split(b"\n")} - {None}
            ids += [doc_id] * len(found)
            keys += found
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line"])


def repeated_lines(docs: DataFrame, runs: LineRuns, folder: str, batches: int = 4) -> DataFrame:
    """``doc_id`` and ``repeated``: the keys of its lines that an earlier document holds.

    The documents pass in ``batches`` of ascending doc_id, each against the
    runs left by those before, so a line belongs to the smallest doc_id that
    has it.  Rows without a doc_id count as one document that comes last.
    """
    bounds = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    number = sum((F.coalesce(F.col("doc_id") >= bound, F.lit(True)).cast("int") for bound in bounds), F.lit(0))
    keys = docs.select("doc_id", "text").mapInArrow(_keys, "doc_id long, line binary").withColumn("batch", number)
    keys.write.partitionBy("batch").parquet(f"{folder}/lines")
    keys = docs.sparkSession.read.schema(keys.schema).parquet(f"{folder}/lines")
    for batch in range(batches):
        first = keys.where(F.col("batch") == batch).groupBy("line").agg(F.min("doc_id").alias("first_id"))
        runs.add(runs.unseen(first))
    repeats = keys.join(runs.known(), "line").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    return repeats.groupBy("doc_id").agg(F.collect_list("line").alias("repeated"))


def _with_kept_lines(docs: DataFrame, repeats: DataFrame, schema: str,
                     finish: Callable[[pa.RecordBatch, list[bytes], list[int], list[int]], pa.RecordBatch]) -> DataFrame:
    """Map documents to what ``finish`` makes of their kept text, line count and dropped lines."""
    repeated, owner = free_name(docs, "repeated"), free_name(docs, "repeats_of")
    repeats = repeats.toDF(owner, repeated)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, counts, dropped = [], [], []
            for text, known in zip(batch.column("text").cast(pa.binary()), batch.column(repeated)):
                text = text.as_py() or b""
                counts.append(text.count(b"\n") + 1)
                if known.is_valid:
                    keys = set(known.as_py())
                    text = b"\n".join(kept := [line for line in text.split(b"\n") if line_key(line) not in keys])
                    dropped.append(counts[-1] - len(kept))
                else:
                    dropped.append(0)
                texts.append(text)
            yield finish(batch, texts, counts, dropped)

    joined = docs.join(repeats, docs["doc_id"].eqNullSafe(repeats[owner]), "left").drop(owner)
    return map_rows(joined, run, schema)


def without_repeated_lines(docs: DataFrame, folder: str, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` where each line of ten characters or more stays only in the first document that holds it.

    The other lines keep their order.  A document may end up with an empty
    text; a null text stays null.
    """
    runs = runs or LineRuns(docs.sparkSession, folder)
    names = docs.columns

    def finish(batch: pa.RecordBatch, texts: list[bytes], _: list[int], __: list[int]) -> pa.RecordBatch:
        old = batch.column("text")
        new = pa.array([text if was.is_valid else None for text, was in zip(texts, old)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([new if name == "text" else batch.column(name) for name in names], names)

    return _with_kept_lines(docs, repeated_lines(docs, runs, folder), docs.schema, finish)


def line_dedup_report(docs: DataFrame, folder: str, runs: LineRuns | None = None) -> DataFrame:
    """Per document its number of lines, how many were dropped, and a digest of the kept text."""
    runs = runs or LineRuns(docs.sparkSession, folder)
    docs = docs.select("doc_id", "text")

    def finish(batch: pa.RecordBatch, texts: list[bytes], counts: list[int], dropped: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
             pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return _with_kept_lines(docs, repeated_lines(docs, runs, folder),
                            "doc_id long, n_lines long, n_dropped long, kept_sha256 string", finish)


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line deduplication of all documents."""
    return line_dedup_report(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "line-dedup"))
