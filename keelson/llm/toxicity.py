"""Toxic passages as segments of maximum score.

Every word has a score, the logarithm of how much likelier it is in toxic
texts than in clean ones under a Dirichlet prior.  Nearly all words count
slightly against toxicity and a few strongly for it, so the stretches with the
highest sums are the toxic passages.  How high a sum chance alone reaches in a
text of a given length follows an extreme-value law, fitted to clean texts.  It
turns each passage's sum into the probability of meeting it by chance: the same
words say less in a long text than in a short one, and weak passages of long
texts say nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import saved
from keelson.llm.languages import held_out
from keelson.llm.simhash import near_duplicate_groups
from keelson.llm.texts import SLICE_BYTES, WordTable, code_points, text_slices, utf8, word_starts
from keelson.session import run_dir

SAMPLE_DOCUMENTS = 40_000
PRIOR_SHARE = 0.01
FALSE_WORDS = 0.01
VARIETY = 0.2
CHANCE_PASSAGES = 0.05


def segments(places: np.ndarray, scores: np.ndarray, gap: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, first place, last place), in one pass.

    ``scores`` belong to the words at ``places``; each word between them costs
    ``gap``.  A segment is maximal if no segment that overlaps it scores more
    and it cannot be extended or cut for a higher score.  Each candidate knows
    the nearest one before it that starts from a lower sum, so the search back
    skips all between them and the time grows with the number of words.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= gap * (place - last - 1)
        last = place
        left, total, first = total, total + score, place
        if score <= 0:
            continue
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= total:
                found.append((left, total, first, place, lower))
                break
            left, _, first, _, before = found[lower]
            del found[lower:]
            lower = before
    return [(right - left, first, last) for left, right, first, last, _ in found]


@dataclass
class ToxicityModel:
    """Scores of telling words, the cost of others, the chance level, and the map to a probability."""

    scores: dict[str, float]
    gap: float
    chance: float
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return (np.array([self.scores.get(normal(word), 0.0) for word in words], np.float32),
                np.ones(len(words), np.int64))

    def surprise(self, scores: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """What passages with these scores tell, each found in a text of ``n_words`` words.

        Chance alone reaches a score of x there with probability
        p = 1 - exp(-chance * n_words * exp(-x)).  A passage is significant if p
        is at most ``CHANCE_PASSAGES``, and then counts -log(p); others count 0.
        """
        p = -np.expm1(-self.chance * n_words * np.exp(-np.asarray(scores, np.float64)))
        return np.where(p <= CHANCE_PASSAGES, -np.log(np.maximum(p, 1e-300)), 0.0)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -50, 50)))


def normal(word: bytes) -> str:
    return word.decode().strip().lower()


def words_of(part: pa.RecordBatch, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """The table's row of every word of the texts, and the texts' bounds among the words."""
    data, bounds = utf8(part.column("text"))
    points, at, texts = code_points(data, bounds)
    start = word_starts(points, texts)
    return table.numbers(data, np.append(at[start], len(data))), np.concatenate([[0], np.cumsum(start)])[texts]


def _segments(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
    """Slices of the batches, with the number of words and the maximal segments of every text."""
    table = WordTable(model.word_scores)
    for part in text_slices(batches):
        numbers, texts = words_of(part, table)
        scores = table.values[numbers]
        telling = np.flatnonzero(scores)
        ends = np.searchsorted(telling, texts)
        yield part, np.diff(texts), [
            segments(telling[low:high] - first, scores[telling[low:high]], model.gap) if high > low else []
            for low, high, first in zip(ends[:-1], ends[1:], texts[:-1])]


def _with_copies(sample: DataFrame, folder: str) -> DataFrame:
    """``sample`` with ``copies``: the group of near copies that a text belongs to, or null for one that has none."""
    more = near_duplicate_groups(sample, folder).where("doc_id <> component_id")
    first = more.select(F.col("component_id").alias("doc_id"), "component_id").distinct()
    groups = more.select("doc_id", "component_id").union(first).withColumnRenamed("component_id", "copies")
    return sample.join(F.broadcast(groups), "doc_id", "left")


def _counts(part: pa.RecordBatch, names: list[str], numbers: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """Per word how many toxic and how many clean texts hold it; near copies count as one text."""
    names, same = np.unique(np.array([*names, ""], object), return_inverse=True)
    group = part.column("copies").fill_null(-1).to_numpy()
    text = np.repeat(np.arange(part.num_rows), np.diff(texts))
    _, first = np.unique(text * np.int64(len(names)) + same[numbers], return_index=True)
    found = pd.DataFrame({"word": same[numbers[first]], "copies": group[text[first]],
                          "toxic": part.column("toxic").to_numpy()[text[first]] == 1})
    counts = found.groupby(["word", "copies"])["toxic"].agg(["sum", "size"]).reset_index()
    return pa.RecordBatch.from_arrays(
        [pa.array(names[counts["word"]], pa.string()), pa.array(counts["copies"].to_numpy(np.int64)),
         pa.array(counts["sum"].to_numpy(np.int64)), pa.array((counts["size"] - counts["sum"]).to_numpy(np.int64))],
        ["word", "copies", "bad", "good"])


def _surprise(toxic_share: float) -> Column:
    """How far a word's toxic texts exceed their share of all words, as a log-likelihood ratio.

    Chance reaches a ratio of x with probability exp(-x) at most, however few
    texts hold the word; for a word that only toxic texts hold the two are equal.
    """
    bad, good, share = F.col("bad"), F.col("good"), F.col("bad") / (F.col("bad") + F.col("good"))
    clean = F.when(good > 0, good * F.log((1 - share) / (1 - toxic_share))).otherwise(0.0)
    return F.when(share > toxic_share, bad * F.log(share / toxic_share) + clean).otherwise(0.0)


def _limit(surprise: np.ndarray, highest: np.ndarray, words: np.ndarray) -> float:
    """The lowest ratio at which at most ``FALSE_WORDS`` of the words that reach it are expected to do so by chance.

    ``words`` tells how many words could reach each of the ratios ``highest``
    if only toxic texts held them; a word that cannot reach a limit is not tested by it.
    """
    surprise, order = np.sort(surprise)[::-1], np.argsort(highest)
    able = np.append(np.cumsum(words[order][::-1])[::-1], 0)[np.searchsorted(highest[order], surprise - 1e-9)]
    passed = np.flatnonzero(able * np.exp(-surprise) <= FALSE_WORDS * np.arange(1, len(surprise) + 1))
    return float(surprise[passed[-1]]) if len(passed) else np.inf


def learn_toxicity(docs: DataFrame, labels: DataFrame, folder: str, documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model from the texts of ``docs`` and ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    It reads the whole texts of about ``documents`` labelled rows chosen by a
    hash, which bounds its size.  A word has a score of its own if toxic texts
    hold it significantly more often and in many different surroundings: words
    of a passage that was copied many times always have the same neighbours,
    and tell nothing about other texts.  All other words share one score.
    Near copies of a text count as one text throughout, so that a text says no
    more about its words, and hides no more of them, for being copied often.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = documents / max(1, labels.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = saved(docs.where("text is not null").join(F.broadcast(labels.where(draw < share)), "doc_id")
                  .select(F.monotonically_increasing_id().alias("doc_id"), "text", "toxic"), f"{folder}/drawn")
    sample = saved(_with_copies(drawn, f"{folder}/copies"), f"{folder}/sample")

    def count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=4 * SLICE_BYTES):
            table = WordTable(lambda words: (np.zeros(len(words), np.int32), np.ones(len(words), np.int64)))
            numbers, texts = words_of(part, table)
            yield _counts(part, [normal(word) for word in table.number], numbers, texts)

    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("bad", "good")]
    once = [F.when(F.col("copies") < 0, F.col(name)).otherwise(F.least(name, F.lit(1))).alias(name)
            for name in ("bad", "good")]
    counted = sample.mapInArrow(count_texts, "word string, copies long, bad long, good long")
    counted = counted.groupBy("word", "copies").agg(*sums).select("word", *once)
    counted = saved(counted.groupBy("word").agg(*sums), f"{folder}/words")
    bad_words, good_words = (float(total) + 1 for total in counted.agg(*sums).first())
    toxic_share = bad_words / (bad_words + good_words)
    surprise, named = _surprise(toxic_share), counted.where("word <> ''")
    candidates = named.withColumn("surprise", surprise).where(F.col("surprise") >= -np.log(FALSE_WORDS)).toPandas()
    sizes = named.groupBy((F.col("bad") + F.col("good")).alias("texts")).count().toPandas()
    limit = _limit(candidates["surprise"].to_numpy(float), -np.log(toxic_share) * sizes["texts"].to_numpy(float),
                   sizes["count"].to_numpy(float))
    candidates = candidates[candidates["surprise"] >= limit]
    wanted = sample.sparkSession.sparkContext.broadcast(set(candidates["word"]))

    def surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            table = WordTable(lambda words: (np.array([normal(word) in wanted.value for word in words], np.int32),
                                             np.ones(len(words), np.int64)))
            numbers, texts = words_of(part, table)
            at = np.flatnonzero(table.values[numbers])
            names = np.array([normal(word) for word in table.number] + [""], object)
            around = np.concatenate([[-1], numbers, [-1]])
            toxic = part.column("toxic").to_numpy()[np.searchsorted(texts, at, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[numbers[at]], pa.string()),
                 pa.array(names[around[at]] + " " + names[around[at + 2]], pa.string()), pa.array(toxic == 1)],
                ["word", "around", "toxic"])

    places = sample.mapInArrow(surroundings, "word string, around string, toxic boolean").distinct()
    varied = places.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    telling = varied.where(surprise >= limit).toPandas().merge(candidates, on="word", suffixes=("", "_texts"))
    telling = telling[telling["bad"] >= VARIETY * telling["bad_texts"]]
    prior = PRIOR_SHARE * (telling["bad"] + telling["good"])
    telling["odds"] = (np.log((telling["bad"] + prior * toxic_share) / bad_words)
                       - np.log((telling["good"] + prior * (1 - toxic_share)) / good_words))
    others = ((bad_words - telling["bad"].sum()) / bad_words) / ((good_words - telling["good"].sum()) / good_words)
    model = ToxicityModel(dict(zip(telling["word"], telling["odds"])), max(-float(np.log(others)), 1e-6), 0.0)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, found in _segments(batches, shared.value):
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic").cast(pa.int32()), part.column("copies"), pa.array(sizes, pa.int64()),
                 pa.array([[score for score, *_ in each] for each in found], pa.list_(pa.float64()))],
                ["toxic", "copies", "size", "found"])

    judged = sample.mapInArrow(judge, "toxic int, copies long, size long, found array<double>").toPandas()
    alike = judged.groupby(["copies", "toxic"])["size"].transform("size")
    judged["weight"] = 1 / alike.where(judged["copies"].notna(), 1)
    _calibrate(model, judged)
    return model


def _calibrate(model: ToxicityModel, judged) -> None:
    """Fit the chance level to the clean texts' highest segments, and the slope and offset to the labels.

    The highest sum in ``n`` words of clean text stays below x with
    probability exp(-chance * n * exp(-x)); ``chance`` is its maximum
    likelihood estimate, with one unit of doubt.  Each text counts by its
    ``weight``, which near copies share.
    """
    judged["top"] = [max(found, default=0.0) for found in judged["found"]]
    clean = judged[judged["toxic"] == 0]
    model.chance = ((float(clean["weight"][clean["top"] > 0].sum()) + 1)
                    / (float((clean["weight"] * clean["size"] * np.exp(-clean["top"])).sum()) + 1))
    evidence = np.array([model.surprise(found, size).sum() for found, size in zip(judged["found"], judged["size"])], float)
    x, y = np.log1p(evidence), judged["toxic"].to_numpy(float)
    design, weights = np.column_stack([x, np.ones(len(x))]), np.array([1.0, -1.0])
    each = judged["weight"].to_numpy(float)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -50, 50)))
        slope = design.T @ (each * (p - y)) + 0.1 * (weights - [1.0, -1.0])
        curve = (design * (each * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights = weights - np.linalg.solve(curve, slope)
    model.slope, model.offset = max(float(weights[0]), 1e-6), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the significant ``passages`` of every text.

    A passage has its ``surprise`` (minus the logarithm of its probability by
    chance), first and last word.  A null or empty text has no passage and the
    score of a text without one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, model = ("surprise", "first_word", "last_word"), shared.value
        passage = pa.list_(pa.struct([("surprise", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
        for part, sizes, found in _segments(batches, model):
            weights = [model.surprise([score for score, *_ in each], size) for each, size in zip(found, sizes)]
            rows = [[dict(zip(names, (float(weight), first, last))) for weight, (_, first, last) in zip(some, each) if weight]
                    for some, each in zip(weights, found)]
            evidence = np.array([some.sum() for some in weights], np.float64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.probability(evidence)), pa.array(rows, passage)],
                ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<surprise: double, first_word: long, last_word: long>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(5, 0))
    scored = score_toxicity(docs, learn_toxicity(docs, labels, run_dir(spark, "toxicity")))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
