"""Spelling variants: words one edit apart, each traced to the form it most likely stands for.

One edit changes the letter counts of a word little: a replaced letter moves
them by two in total, an added or lost one by one.  So the words near a word
are found by a range search over letter-count vectors, in k-d trees whose
boxes discard most words unseen; the order of the letters is compared last.
Words are searched by pairs of lengths, and a length with many words is cut
into shards along the top splits of such a tree.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import saved
from keelson.llm.texts import text_slices
from keelson.session import run_dir

SHARD_WORDS = 1 << 16
SAMPLE_WORDS = 1 << 18
LEAF_WORDS = 128
GATHERED_WORDS = 1 << 19

# a-z, then U+00C0 to U+00FF.
LETTERS = 26 + 64

# The top splits of a tree: letter, highest count on the left side, and both sides.
# A side is a further split or the number of a shard.
Split = tuple[int, int, "Split | int", "Split | int"]


# Words ------------------------------------------------------------------------

def _word_counts(min_letters: int, damage_every: int):
    run_of_letters = re.compile(f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}")

    def found(doc_id: int | None, text: str) -> Iterator[tuple[str, int]]:
        start = zlib.crc32(b"%s:" % ("" if doc_id is None else str(doc_id)).encode())
        for word, n in Counter(run_of_letters.findall(text)).items():
            if damage_every and (number := zlib.crc32(word.encode(), start)) % damage_every == 0:
                at = number % len(word)
                word = word[:at] + word[at + 1:]
                if len(word) < min_letters:
                    continue
            yield word, n

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = defaultdict(int)
        finish = lambda: pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for part in text_slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary())):
                for word, n in found(doc_id, (text.as_py() or b"").lower().decode()):
                    counts[word] += n
            if len(counts) > GATHERED_WORDS:
                yield finish()
                counts.clear()
        yield finish()

    return run


def letter_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2, damage_every: int = 31) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the words of ``min_letters`` letters or more.

    Words are runs of Latin letters (to U+00FF), with A-Z as a-z.  Typing
    errors are simulated with ``damage_every``: a word whose checksum with
    its document's number is divisible by it loses one letter; 0 leaves the
    words alone.  Null and empty texts have no words; a null doc_id counts as
    an empty number.
    """
    counted = docs.select("doc_id", "text").mapInArrow(_word_counts(min_letters, damage_every), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


# Trees over letter counts -------------------------------------------------------

def letter_codes(words: list[str]) -> np.ndarray:
    """The letters of words of one length as numbers from 0, one row per word."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
    return np.where(codes < 0xC0, codes - ord("a"), codes - (0xC0 - 26)).astype(np.uint8)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(codes)) * LETTERS, codes.shape[1])
    return np.bincount(rows + codes.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int8)


def median_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and its highest count on the left side that halve the words best; None if all are equal."""
    best = None
    for letter in np.argsort(-counts.var(axis=0))[:8]:
        ways = np.cumsum(np.bincount(counts[:, letter]))[:-1]
        if len(ways):
            at = int(np.abs(ways - len(counts) / 2).argmin())
            off = abs(ways[at] - len(counts) / 2)
            if 0 < ways[at] < len(counts) and (best is None or off < best[0]):
                best = off, int(letter), at
    return best and best[1:]


def top_splits(counts: np.ndarray, shards: int, first: int = 0) -> Split | int:
    """Splits that cut the space into about ``shards`` parts of equally many words, numbered from ``first``."""
    split = median_split(counts) if shards > 1 else None
    if split is None:
        return first
    letter, most = split
    left = counts[:, letter] <= most
    half = shards // 2
    return letter, most, top_splits(counts[left], half, first), top_splits(counts[~left], shards - half, first + half)


def shards_within(splits: Split | int, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shards with the rows of ``counts`` that have a part of them within L1 distance ``reach``."""
    open_ = [(splits, np.arange(len(counts)), np.zeros_like(counts), np.zeros(len(counts), np.int64))]
    while open_:
        node, rows, moved, away = open_.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, most, left, right = node
        value = counts[rows, letter].astype(np.int64)
        for side, step in ((left, np.maximum(value - most, 0)), (right, np.maximum(most + 1 - value, 0))):
            # Only the largest move along one letter counts, as later splits by it lie within earlier ones.
            more = np.maximum(step - moved[:, letter], 0)
            near = away + more <= reach
            new = moved[near].copy()
            new[:, letter] = np.maximum(new[:, letter], step[near])
            open_.append((side, rows[near], new, (away + more)[near]))


def _marks(counts: np.ndarray) -> np.ndarray:
    """Letter counts as bits, so that the differing bits of two words are at most their L1 distance.

    Each of a-z has a bit for one and one for two or more; the other letters
    share twelve bits for odd counts.
    """
    bits = np.zeros(len(counts), np.uint64)
    for letter in range(26):
        for least in (1, 2):
            bits |= (counts[:, letter] >= least).astype(np.uint64) << np.uint64(2 * letter + least - 1)
    for part in range(12):
        odd = counts[:, 26 + part::12].sum(axis=1) & 1
        bits |= odd.astype(np.uint64) << np.uint64(52 + part)
    return bits


def near_pairs(points: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and point numbers of all words one edit apart.

    Both are letter codes; the points' words are as long as the queries' or
    one letter longer.
    """
    longer = points.shape[1] - queries.shape[1]
    reach = 1 if longer else 2
    counts = letter_counts(points)
    marks, wanted = _marks(counts), _marks(letter_counts(queries))
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    open_ = [(np.arange(len(points)), np.arange(len(queries)))]
    while open_:
        rows, who = open_.pop()
        # The box around the rows: marks that all of them have, and marks that any of them has.
        low, high = np.bitwise_and.reduce(marks[rows]), np.bitwise_or.reduce(marks[rows])
        ask = wanted[who]
        who = who[np.bitwise_count(low & ~ask) + np.bitwise_count(ask & ~high) <= reach]
        if not len(who):
            continue
        split = median_split(counts[rows]) if len(rows) > LEAF_WORDS else None
        if split:
            left = counts[rows, split[0]] <= split[1]
            open_ += [(rows[left], who), (rows[~left], who)]
            continue
        step = max(1, (1 << 22) // len(rows))
        for part in range(0, len(who), step):
            some = who[part:part + step]
            query, point = np.nonzero(np.bitwise_count(wanted[some][:, None] ^ marks[rows]) <= reach)
            query, point = some[query], rows[point]
            same = _one_edit(points[point], queries[query])
            found.append((query[same], point[same]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _one_edit(longer: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one that only the longer word has."""
    size = word.shape[1]
    if longer.shape[1] == size:
        return (longer != word).sum(axis=1) == 1
    before = np.logical_and.accumulate(longer[:, :size] == word, axis=1).sum(axis=1)
    after = np.logical_and.accumulate((longer[:, 1:] == word)[:, ::-1], axis=1).sum(axis=1)
    return before + after >= size


# Search over shards ---------------------------------------------------------------

_PLACED = "length int, shard int, is_query boolean, word string, n long"


def _placed(splits: dict[int, Split | int]):
    """Each word in the shard it lies in, and as a query in all that may hold words near it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                counts = letter_counts(letter_codes(words[at].tolist()))
                for is_query, length, reach in ((False, size, 0), (True, size, 2), (True, size + 1, 1)):
                    for shard, rows in shards_within(splits.get(length, 0), counts, reach):
                        own = at[rows]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(own), length, np.int32)), pa.array(np.full(len(own), shard, np.int32)),
                             pa.array(np.full(len(own), is_query)), pa.array(words[own], pa.string()), pa.array(n[own])],
                            ["length", "shard", "is_query", "word", "n"])

    return run


def _searched(table: pa.Table) -> pa.Table:
    """What one shard tells about each word: how many are near, and the most frequent of them."""
    is_query = table.column("is_query").to_numpy()
    words, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    points, queries = np.flatnonzero(~is_query), np.flatnonzero(is_query)
    sizes = np.fromiter(map(len, words[queries]), np.int64, len(queries))
    pairs = [(np.zeros(0, np.int64),) * 2]
    if len(points):
        codes = letter_codes(words[points].tolist())
        for size in np.unique(sizes):
            who = queries[sizes == size]
            query, point = near_pairs(codes, letter_codes(words[who].tolist()))
            pairs.append((who[query], points[point]))
            if size < codes.shape[1]:
                pairs.append((points[point], who[query]))
    word, near = (np.concatenate(side) for side in zip(*pairs))
    order = np.lexsort((words[near].astype(str), -n[near], words[word].astype(str))) if len(word) else np.zeros(0, np.int64)
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, words[word[1:]] != words[word[:-1]])) if len(word) else np.zeros(0, np.int64)
    return pa.table({"word": pa.array(words[word[first]], pa.string()),
                     "n_near": np.diff(np.append(first, len(word))).astype(np.int64),
                     "near": pa.array(words[near[first]], pa.string()), "near_n": n[near[first]].astype(np.int64)})


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For every word with near ones: ``n_near``, and the most frequent of them with its count.

    ``words`` holds distinct ``word`` values with their counts ``n`` and is
    read several times, so it should be a saved table.  Ties go to the first
    word in code-point order.
    """
    lengths = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > shard_words).collect()
    splits: dict[int, Split | int] = {}
    if lengths:
        share = SAMPLE_WORDS / sum(row["count"] for row in lengths)
        drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30))
        sample = defaultdict(list)
        for row in words.where(F.length("word").isin([row.length for row in lengths]) & drawn).select("word").collect():
            sample[len(row.word)].append(row.word)
        splits = {row.length: top_splits(letter_counts(letter_codes(sample[row.length])), -(-row["count"] // shard_words))
                  for row in lengths if sample[row.length]}
    found = words.mapInArrow(_placed(splits), _PLACED).groupBy("length", "shard").applyInArrow(
        _searched, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(words: DataFrame, folder: str, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word.

    The form of a word is the most frequent word near it, if that occurs at
    least ``times`` as often; the root is where following the forms ends.
    Each step multiplies the count, so there are few.
    """
    words = saved(words, f"{folder}/words")
    is_form = F.col("near_n") >= times * F.col("n")
    formed = saved(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), f"{folder}/forms")
    roots, step = formed.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{step}")
        roots, step = moved.select("word", "root"), step + 1
        if moved.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return spelling_variants(letter_words(docs), run_dir(spark, "spelling-variants"))
