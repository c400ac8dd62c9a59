"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint is cut into segments that form a ring.  If two fingerprints
differ in few bits, then some chain of consecutive segments keeps within its
share of those bits at every length, starting with segments that do not differ
at all.  The equal segments are the join key; the longer chains discard
candidates before the full distance is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.frames import named, saved
from keelson.session import run_dir

BITS = 64
CROWDED = 256
PIECE_BYTES = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z count as a-z and words are what ASCII white space separates.  A text
    with fewer words is one shingle; one without words has fingerprint 0.  Long
    texts are read in pieces, so memory stays near the size of the text.
    """
    import xxhash

    ones, n, words, start = np.zeros(BITS, np.int64), 0, [], 0
    while start < len(text):
        blank = BLANK.search(text, start + PIECE_BYTES)
        end = blank.start() if blank else len(text)
        words = words[max(0, len(words) - shingle_words + 1):] + text[start:end].lower().split()
        last, start = end == len(text), end
        shingles: Iterable[bytes] = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        if last and not n and 0 < len(words) < shingle_words:
            shingles = [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def segment_masks(distance: int, segments: int) -> list[list[int]]:
    """For every start on the ring, the bit masks of the chains of 1, 2, ... segments from there."""
    edges = [round(BITS * i / segments) for i in range(segments + 1)]
    single = [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:])]
    chains = []
    for start in range(segments):
        chains.append([0])
        for i in range(segments):
            chains[-1].append(chains[-1][-1] | single[(start + i) % segments])
        chains[-1].pop(0)
    return chains


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, folder: str, distance: int = 2, segments: int | None = None,
                      crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    ``segments`` (by default 2 * distance + 1, which gives keys of two
    segments) trades more keys per fingerprint for longer ones.  Groups of
    over ``crowded`` fingerprints under one key are not compared pair by pair:
    see :func:`_crowded_links`.
    """
    segments = segments or 2 * distance + 1
    chains = segment_masks(distance, segments)
    equal = max(i for i in range(1, segments + 1) if i * distance < segments)
    fingerprint = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(start).alias("start"), fingerprint.bitwiseAND(_signed(chain[equal - 1])).alias("key"))
                     for start, chain in enumerate(chains)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("at")).select("fingerprint", "at.start", "at.key")
    keyed = saved(keyed, f"{folder}/keys")
    full = saved(keyed.groupBy("start", "key").count().where(F.col("count") > crowded), f"{folder}/crowded")
    sparse = keyed.join(full, ["start", "key"], "left_anti")
    left, right = sparse.alias("l"), sparse.alias("r")
    differ = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    within = F.lit(True)
    for length in range(equal + 1, segments):
        mask = F.element_at(F.array(*[F.lit(_signed(chain[length - 1])) for chain in chains]), F.col("l.start") + 1)
        within = within & (F.bit_count(differ.bitwiseAND(mask)) <= length * distance // segments)
    pairs = left.join(right, (F.col("l.start") == F.col("r.start")) & (F.col("l.key") == F.col("r.key"))
                      & (F.col("l.fingerprint") < F.col("r.fingerprint")) & within
                      & (F.bit_count(differ) <= distance))
    pairs = pairs.select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
    if full.isEmpty():
        return pairs
    return pairs.union(_crowded_links(keyed.join(full, ["start", "key"], "left_semi"), distance))


def _crowded_links(keyed: DataFrame, distance: int) -> DataFrame:
    """Links within crowded keys, with work in proportion to their fingerprints.

    Two fingerprints within 2 * r bits have a value within r bits of both.
    Each fingerprint is listed under all values within r bits of it and linked
    to the smallest fingerprint there.  An odd distance leaves one bit over,
    which only one side of a pair may use.
    """
    flips = [0]
    for _ in range(distance // 2):
        flips = sorted({flip ^ 1 << bit for flip in flips for bit in range(BITS)} | set(flips))
    wide = sorted({flip ^ 1 << bit for flip in flips for bit in range(BITS)} | set(flips)) if distance % 2 else flips

    def around(values: list[int]) -> DataFrame:
        flip = F.explode(F.array(*[F.lit(_signed(value)) for value in values]))
        return members.select("fingerprint", flip.alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))

    members = keyed.select("fingerprint").distinct()
    roots = around(flips).groupBy("centre").agg(F.min("fingerprint").alias("root"))
    links = around(wide).join(roots, "centre").where("fingerprint <> root")
    return links.select(F.col("fingerprint").alias("a"), F.col("root").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, folder: str, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links.  A
    null or empty text has fingerprint 0 like any text without words.  Rows
    with a null doc_id take part and keep a null one; a group of only such
    rows has a null component_id.  Repeated rows give repeated rows.
    """
    prints = saved(with_fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(distinct.select("fingerprint"), folder, distance)
    linked = connected_components(links, folder)
    member = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that share a doc_id are one document; rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, folder, shingle_words, distance)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        *named(docs.columns))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, run_dir(spark, "near-duplicates")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
