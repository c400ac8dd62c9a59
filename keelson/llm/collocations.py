"""Phrases of two and three words that belong together, per language.

Only the longest windows are counted: every word with the two that follow it
in its piece of text, padded where the piece ends.  How often shorter phrases
occur then follows by summing the windows over their last words, which one
ROLLUP does for all lengths.

Windows travel as one number each.  A window holds three word codes, and the
codes stand for the most frequent words, so their table has a fixed size.
Phrases with a frequent word outside that table are counted the same way from
windows of plain text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.frames import saved
from keelson.llm.texts import text_slices, word_keys
from keelson.session import run_dir

CODE_BITS = 20
NO_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

# Text that is split into words at once, and windows or distinct words that a
# task gathers before it passes them on.
PART_BYTES = 2 << 20
GATHERED_WINDOWS = 1 << 22
GATHERED_WORDS = 1 << 19

_END = b"."
_TABLE = bytes.maketrans(PIECE_ENDS + b"\t", _END * len(PIECE_ENDS) + b" ")
_WORDS = "lang string, w1 string, w2 string, w3 string"


def _chunks(text: bytes) -> Iterator[bytes]:
    """Cut a long text into parts of bounded size that end between words."""
    low = 0
    while len(text) - low > 2 * PART_BYTES:
        high = low + PART_BYTES
        cut = max(text.rfind(end, low, high) for end in (b" ", b".", b"\n", b"\t"))
        if cut < low:
            cut = min((at for end in (b" ", b".", b"\n", b"\t") if (at := text.find(end, high)) >= 0), default=len(text))
        yield text[low:cut + 1]
        low = cut + 1
    yield text[low:]


def numbered_words(chunk: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of a text as numbers, and the word that each number stands for.

    A-Z count as a-z.  Where a piece ends, a full stop stands as a word of
    its own.
    """
    data = chunk.lower().translate(_TABLE)
    letters = np.frombuffer(data, np.uint8)
    blank, end = letters == 0x20, letters == _END[0]
    start = np.ones(len(data), bool)
    start[1:] = (blank[1:] != blank[:-1]) | end[1:] | end[:-1]
    at = np.flatnonzero(start)
    word = np.flatnonzero(~blank[at])
    at = np.append(at, len(data))
    numbers, distinct = pd.factorize(word_keys(data, at)[word])
    first = np.zeros(len(distinct), np.int64)
    first[numbers[::-1]] = word[::-1]
    return numbers, list(map(data.__getitem__, map(slice, at[first].tolist(), at[first + 1].tolist())))


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[tuple[np.ndarray, list[bytes]]]]]:
    """The words of all texts by :func:`numbered_words`, for about ``PART_BYTES`` of one language at a time.

    The parts of one item follow one another without a gap, so a phrase may
    begin in one and end in the next.
    """
    def finish(lang: str) -> tuple[str, Iterator[tuple[np.ndarray, list[bytes]]]]:
        return lang, map(numbered_words, filter(None, _chunks(_END.join([*texts.pop(lang), b""]))))

    texts: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    for part in text_slices(batches):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary())):
            lang, text = NO_LANGUAGE if lang is None else lang, text.as_py() or b""
            texts[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] > PART_BYTES:
                sizes[lang] = 0
                yield finish(lang)
        if sum(sizes.values()) > 8 * PART_BYTES:
            sizes.clear()
            yield from map(finish, list(texts))
    yield from map(finish, list(texts))


def _counted_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finish() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != _END]
        langs, words, numbers = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())],
            ["lang", "word", "n"])

    counts: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
    for lang, parts in _numbered(batches):
        known = counts[lang]
        for numbers, words in parts:
            for word, n in zip(words, np.bincount(numbers, minlength=len(words)).tolist()):
                known[word] += n
        if sum(map(len, counts.values())) > GATHERED_WORDS:
            yield finish()
            counts.clear()
    yield finish()


def _padded(parts: Iterable[np.ndarray], end) -> Iterator[np.ndarray]:
    """The parts joined so that every item is once followed by the two after it; the last two get padding."""
    rest = np.zeros(0, np.int64)
    for items in parts:
        items = np.concatenate([rest, items]) if len(rest) else items
        yield items
        rest = items[-2:]
    yield np.append(rest, [end, end])


def _window_numbers(codes: dict[str, dict[bytes, int]]):
    """Counts of all windows that begin with a coded word; each window is one number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            windows, n = np.unique(np.concatenate([np.zeros(0, np.int64), *gathered]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(windows), pa.array(n.astype(np.int64))], ["window", "n"])

        gathered: list[np.ndarray] = []
        size = 0
        for lang, parts in _numbered(batches):
            known = codes.get(lang, {})
            coded = (np.fromiter((known.get(word, 0) for word in words), np.int64, len(words))[numbers]
                     for numbers, words in parts)
            for code in _padded(coded, 0):
                third = np.where(code[1:-1] > 0, code[2:], 0)
                window = (code[:-2] << 2 * CODE_BITS) + (code[1:-1] << CODE_BITS) + third
                gathered.append(window[code[:-2] > 0])
                size += len(gathered[-1])
            if size > GATHERED_WINDOWS:
                yield finish()
                gathered, size = [], 0
        yield finish()

    return run


def _window_texts(codes: dict[str, dict[bytes, int]]):
    """Counts of the windows that hold a word without a code, and at which place the first one stands."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, parts in _numbered(batches):
            known, counts = codes.get(lang, {}), Counter()
            for items in _padded((np.array(words, object)[numbers] for numbers, words in parts), _END):
                for window in zip(items, items[1:], items[2:]):
                    inside = window[:window.index(_END)] if _END in window else window
                    place = next((i for i, word in enumerate(inside, 1) if word not in known), 0)
                    if place:
                        counts[place, *inside, *[b""] * (3 - len(inside))] += 1
            if counts:
                place, *words = zip(*counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), *(pa.array(w, pa.binary()).cast(pa.string()) for w in words),
                     pa.array(place, pa.int32()), pa.array(counts.values(), pa.int64())],
                    ["lang", "w1", "w2", "w3", "place", "n"])

    return run


def _decoded(words: list[tuple[str, str]]):
    """Windows as numbers turned back into words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, texts = (pa.array(column, pa.string()) for column in zip(("", ""), *words))
        for batch in batches:
            window = batch.column("window").to_numpy()
            codes = [window >> shift & (1 << CODE_BITS) - 1 for shift in (2 * CODE_BITS, CODE_BITS, 0)]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(codes[0])), *(texts.take(pa.array(code)) for code in codes), batch.column("f")],
                ["lang", "w1", "w2", "w3", "f"])

    return run


def phrase_counts(docs: DataFrame, folder: str, min_count: int = 10,
                  table_words: int = (1 << CODE_BITS) - 1) -> tuple[DataFrame, DataFrame]:
    """Words and phrases that occur ``min_count`` times or more, and the number of words per language.

    The first result has ``lang``, ``w1``, ``w2``, ``w3`` (empty after the
    end of a shorter phrase) and ``f``; the second ``lang`` and ``n``.
    """
    spark, docs = docs.sparkSession, docs.select("lang", "text")
    words = docs.mapInArrow(_counted_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = saved(words, f"{folder}/words")
    frequent, above = words.where(F.col("n") >= min_count), min_count - 1
    while frequent.where(F.col("n") > above).count() > table_words:
        above *= 2
    table = [(row.lang, row.word) for row in frequent.where(F.col("n") > above).select("lang", "word").collect()]
    codes: dict[str, dict[bytes, int]] = defaultdict(dict)
    for code, (lang, word) in enumerate(table, 1):
        codes[lang][word.encode()] = code
    codes, table = spark.sparkContext.broadcast(dict(codes)), spark.sparkContext.broadcast(table)

    number = docs.mapInArrow(lambda batches: _window_numbers(codes.value)(batches), "window long, n long")
    number = number.groupBy("window").agg(F.sum("n").alias("f"))
    head = [F.shiftright("window", shift * CODE_BITS).alias(name) for name, shift in (("one", 2), ("two", 1))]
    shorter = number.select(*head, "f").rollup("one", "two").agg(F.sum("f").alias("f")).where("one is not null").select(
        F.coalesce(F.shiftleft("two", CODE_BITS), F.shiftleft("one", 2 * CODE_BITS)).alias("window"), "two", "f")
    low = (1 << CODE_BITS) - 1
    shorter = shorter.where(F.col("two").isNull() | (F.col("two").bitwiseAND(low) > 0)).select("window", "f")
    # One condition that needs the count: Spark then filters after the sum, whose shuffle both branches share.
    longest = number.where(F.when(F.col("f") >= min_count, F.col("window").bitwiseAND(low)) > 0)
    phrases = longest.union(shorter.where(F.col("f") >= min_count)).mapInArrow(
        lambda batches: _decoded(table.value)(batches), f"{_WORDS}, f long")
    if not frequent.where(F.col("n") <= above).isEmpty():
        plain = docs.mapInArrow(lambda batches: _window_texts(codes.value)(batches), f"{_WORDS}, place int, n long")
        size = F.when(F.col("w2").isNull(), 1).when(F.col("w3").isNull(), 2).otherwise(3)
        rolled = plain.rollup("lang", "place", "w1", "w2", "w3").agg(F.sum("n").alias("f")).where(
            (F.col("f") >= min_count) & F.col("w1").isNotNull() & (size >= F.col("place"))
            & (F.coalesce("w3", "w2", "w1") != ""))
        phrases = phrases.union(rolled.select("lang", "w1", *[F.coalesce(w, F.lit("")) for w in ("w2", "w3")], "f"))
    return saved(phrases, f"{folder}/phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _joined(*words: str) -> Column:
    return F.concat_ws(" ", *[F.when(F.col(word) != "", F.col(word)) for word in words])


def scored_phrases(docs: DataFrame, folder: str, min_count: int = 10, covered: int = 50,
                   table_words: int = (1 << CODE_BITS) - 1) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of every collocation.

    A phrase that occurs ``a`` times is cut in two where its parts, found
    ``l`` and ``r`` times, make the lowest score floor(1000000 * a * a / (l * r)).
    A phrase goes if a longer one that contains it has at least ``covered``
    percent of its occurrences.  ``n`` is the number of words of the
    language; texts without one count under ``und``.  Null and empty texts
    hold no words, and repeated rows count each time.
    """
    counts, sizes = phrase_counts(docs, folder, min_count, table_words)
    phrase = _joined("w1", "w2", "w3")
    parts = counts.select("lang", phrase.alias("part"), "f")
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), _joined(*left).alias("left"), _joined(*right).alias("right"))
    cuts = F.when(F.col("w3") == "", F.array(cut(1, ["w1"], ["w2"]))).otherwise(
        F.array(cut(1, ["w1"], ["w2", "w3"]), cut(2, ["w1", "w2"], ["w3"])))
    found = counts.where("w2 <> ''").select("lang", phrase.alias("phrase"), F.col("f").alias("a"), F.explode(cuts).alias("cut"))
    found = found.select("lang", "phrase", "a", "cut.*")
    for side, count in (("left", "l"), ("right", "r")):
        found = found.join(parts.select("lang", F.col("part").alias(side), F.col("f").alias(count)), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    found = found.withColumns({"over": F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"),
                               "under": exact("l") * exact("r")})
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("best")
    found = found.groupBy("lang", "phrase", "a").agg(lowest)

    inside = F.explode(F.array(_joined("w1", "w2"), _joined("w2", "w3"))).alias("phrase")
    longer = counts.where("w3 <> ''").select("lang", inside, "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.lit(100) * F.col("longer") < F.lit(covered) * F.col("a"), F.lit(True)))
    return kept.join(sizes, "lang").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def top_phrases(docs: DataFrame, folder: str, top: int = 2000, **options) -> DataFrame:
    """The first ``top`` collocations of every language by score, then count, then phrase.

    Each language is first ranked in parts, so no task sorts all its phrases.
    """
    scored = scored_phrases(docs, folder, **options)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    first = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents."""
    return top_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "collocations"))
