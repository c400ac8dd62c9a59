"""Raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one
before it kept: documents in no known language go, repeated lines go, one
document of each near-duplicate group stays, the sources are mixed to their
weights, and the mix is encoded.  All stages but the last return the columns of
``documents``; :func:`run` writes each result as Parquet and starts the next
stage from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import byte_bpe, languages, line_dedup, mixing, simhash
from keelson.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit the model of no language."""
    return languages.recognised(docs, languages.learn_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line of ten characters or more only where it occurs first, and count the characters anew."""
    return line_dedup.without_repeated_lines(docs, run_dir(spark, "pipeline-lines")).withColumn(
        "n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash fingerprints of 3-word shingles within 2 bits."""
    return simhash.without_near_duplicates(docs, run_dir(spark, "pipeline-near-duplicates"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and draw documents until every source has its share of the mix."""
    return mixing.mixed_documents(docs, run_dir(spark, "pipeline-mix"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, under the many-language byte vocabulary."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of each is kept as Parquet in the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
