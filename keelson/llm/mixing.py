"""A training mix of several sources, drawn to target weights.

Documents are drawn by weighted sampling without replacement: each gets an
exponential key, -ln(u) / quality from a uniform u, and a source gives its
documents in ascending key order until its budget is met.  A budget above the size of the
source first takes whole epochs; the draw covers only the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.llm.frames import free_name, named, saved
from keelson.session import run_dir

BINS = 4096
BLANKS = b" \t\n\v\f\r"
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def quality(text: bytes) -> float:
    """Between 0.05 and 1: the share of letters in what is not white space."""
    visible = len(text.translate(None, BLANKS))
    return max(0.05, len(text.translate(None, NO_LETTERS)) / visible) if visible else 0.05


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array([len(text.split()) for text in texts], pa.int64()),
             pa.array([quality(text) for text in texts], pa.float64())], ["doc_id", "source", "size", "quality"])


def source_targets(sizes: DataFrame, share: float, most: float, weights: Sequence[float]) -> DataFrame:
    """``target`` words for every row of ``sizes`` (``source``, ``source_size``).

    The sources, sorted by name with null last, take the ``weights`` in turn
    and share ``share`` times all words by them.  No target exceeds ``most``
    times its source; what is cut off there goes to the others by weight.
    With the sources in order of the level at which they fill up, the final
    level is the first one that the sources still open can bear.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_level = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                    .over(everything)["level"])
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").alias("target"))
    )


def draw_mix(docs: DataFrame, folder: str, share: float = 1.5, most: float = 2.0,
             weights: Sequence[float] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """Per document ``size``, ``source_size``, ``target`` and ``copies``, how often the mix holds it.

    A source's words are summed in bins of the key; only the bin in which its
    budget ends is sorted row by row, so no task orders a whole source.  The
    bins widen with the key, which spreads sources of low quality as well.  The
    last document is taken if that brings the source nearer its target.  The
    outcome per source is written out, so that Spark knows how small it is when
    it joins the documents with it.
    Equal rows get equal keys and the same ``seed`` gives the same mix.  A
    null source is a source; texts without words have size 0.
    """
    draw = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5
    docs = docs.select("doc_id", "source", "text").mapInArrow(
        _measured, "doc_id long, source string, size long, quality double")
    docs = saved(docs.select("doc_id", "source", "size", (-F.log(draw / float(1 << 52)) / F.col("quality")).alias("key"))
                 .withColumn("bin", F.floor(F.col("key") / (1 + F.col("key")) * BINS)), f"{folder}/sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, share, most, weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = saved(plan, f"{folder}/targets")

    in_order = Window.partitionBy("source").orderBy("bin")
    bins = docs.groupBy("source", "bin").agg(F.sum("size").alias("words")).withColumn(
        "until", F.sum("words").over(in_order))
    p, b = plan.alias("p"), bins.alias("b")
    last = (p.join(b, F.col("p.source").eqNullSafe(F.col("b.source")) & (F.col("until") >= F.col("budget")))
            .groupBy("p.source").agg(F.min(F.struct("bin", (F.col("budget") - F.col("until") + F.col("words")).alias("left")))
                                     .alias("end")).select("source", "end.bin", "end.left"))
    rows = docs.alias("d").join(last.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))
                                & (F.col("d.bin") == F.col("e.bin"))).select("d.source", "doc_id", "size", "key", "left")
    by_key = Window.partitionBy("source").orderBy("key", "doc_id")
    taken = rows.withColumn("middle", F.sum("size").over(by_key) - F.col("size") / 2).where("middle <= left")
    cuts = taken.groupBy("source").agg(F.max(F.struct("key", "doc_id")).alias("end"))
    cuts = last.alias("e").join(cuts.alias("c"), F.col("e.source").eqNullSafe(F.col("c.source")), "left").select(
        "e.source", "bin", "end")
    plan = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.*", F.col("bin").alias("last_bin"), "end")
    plan = saved(plan, f"{folder}/cuts")
    drawn = (F.col("d.bin") < F.col("last_bin")) | (
        (F.col("d.bin") == F.col("last_bin")) & (F.struct("key", "doc_id") <= F.col("end")))
    return docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, folder: str, **options) -> DataFrame:
    """``docs`` as the mix holds them: each document as often as it was drawn."""
    copies = free_name(docs, "copies")
    drawn = draw_mix(docs, folder, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias(copies))
    joined = docs.alias("d").join(drawn.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    copy = F.explode(F.sequence(F.lit(1), F.col(copies))).alias(free_name(docs, "copy"))
    return joined.select("d.*", copy).select(*named(docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: 150 % of their words, shared 5 : 2 : 1 among the sources."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return draw_mix(docs, run_dir(spark, "mix")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
