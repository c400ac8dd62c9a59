"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model over four characters.  A
text's language is the one whose model needs the fewest bits per character;
a text on which even that model does worse than on its own language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import map_rows
from keelson.llm.texts import LETTER, character_kinds, code_points, text_slices, utf8

ORDER = 4
SAMPLE_DOCUMENTS = 2000
UNKNOWN = "und"
TYPICAL = 0.95
TOLERANCE = 1.75
SHORT_TEXT_BITS = 4.0


@cache
def letters() -> np.ndarray:
    """The 16-bit symbol of every code point: a letter in lower case, or 0 for anything else.

    Letters beyond the first 65,536 code points fold onto these.
    """
    points = np.arange(0x110000, dtype=np.uint32)
    for i in np.flatnonzero(character_kinds()[:0x1F000] == LETTER):
        lower = chr(i).lower()
        points[i] = ord(lower) if len(lower) == 1 else i
    return np.where(character_kinds() == LETTER, np.maximum(points & 0xFFFF, 1), 0).astype(np.uint64)


def grams(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every letter or word gap with the three symbols before it, packed in 64 bits, and its text's number.

    Characters between words count as one gap, and a text starts after gaps.
    """
    points, _, texts = code_points(data, bounds)
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    symbols = letters()[points]
    stay = symbols > 0
    stay[1:] |= (symbols[:-1] > 0) & (text[1:] == text[:-1])
    symbols, text = symbols[stay], text[stay]
    at = np.arange(len(symbols)) + (ORDER - 1) * (text + 1)
    spread = np.zeros(len(symbols) + (ORDER - 1) * len(texts), np.uint64)
    spread[at] = symbols
    packed = np.zeros(len(symbols), np.uint64)
    for back in range(ORDER):
        packed |= spread[at - back] << np.uint64(16 * back)
    return packed, text


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class CharacterModel:
    """An interpolated Kneser-Ney model: per order, sorted keys with discounted shares and back-off weights."""

    def __init__(self, packed: np.ndarray, counts: np.ndarray):
        self.orders = []
        for order in range(ORDER, 0, -1):
            sort = np.argsort(packed)
            packed, counts = packed[sort], counts[sort].astype(np.float64)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, of = np.unique(packed >> np.uint64(16), return_inverse=True)
            totals = np.bincount(of, counts)
            shares = np.maximum(counts - discount, 0) / totals[of]
            self.orders.append((packed, shares, contexts, 1 - np.bincount(of, shares)))
            packed, counts = np.unique(packed & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
        self.orders.reverse()

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Minus the binary logarithm of each symbol's probability after its context."""
        chance = np.full(len(packed), 2.0 ** -16)
        for order, (keys, shares, contexts, left) in enumerate(self.orders, 1):
            part = packed & np.uint64((1 << 16 * order) - 1)
            chance = _find(keys, shares, part, 0.0) + _find(contexts, left, part >> np.uint64(16), 1.0) * chance
        return -np.log2(np.maximum(chance, 2.0 ** -60))


class LanguageModels:
    """The models of several languages with the bits per symbol above which each rejects a text."""

    def __init__(self, models: dict[str, CharacterModel], limits: dict[str, float] | None = None):
        self.names = sorted(models)
        self.models = [models[name] for name in self.names]
        self.limits = np.array([(limits or {}).get(name, np.inf) for name in self.names])
        self.known = np.unique(np.concatenate([model.orders[-1][0] for model in self.models]))
        self.costs = self._bits(self.known)

    def _bits(self, packed: np.ndarray) -> np.ndarray:
        return np.column_stack([model.bits(packed) for model in self.models])

    def bits_per_symbol(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the mean bits, and the number of symbols of each text."""
        packed, text = grams(data, bounds)
        same, distinct = pd.factorize(packed)
        at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
        costs, new = self.costs[at], self.known[at] != distinct
        costs[new] = self._bits(distinct[new])
        n = len(bounds) - 1
        sizes = np.bincount(text, minlength=n)
        sums = [np.bincount(text, costs[same, i], minlength=n) for i in range(len(self.names))]
        return np.column_stack(sums) / np.maximum(sizes, 1)[:, None], sizes

    def fits(self, bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which texts the best model accepts; the mean of few symbols varies more, so short texts have a wider limit."""
        margin = SHORT_TEXT_BITS / np.sqrt(np.maximum(sizes, 1))
        return (sizes > 0) & (bits.min(axis=1) <= self.limits[bits.argmin(axis=1)] + margin)


def _sample(labelled: DataFrame, documents: int, seed: int) -> DataFrame:
    """About ``documents`` rows of each language, chosen by a hash of doc_id."""
    counts = labelled.groupBy("lang").agg(F.count("*").alias("of_lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(F.broadcast(counts), "lang").where(draw * F.col("of_lang") < documents).select("lang", "text")


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, tolerance: float = TOLERANCE) -> LanguageModels:
    """Models of all ``lang`` values from the whole texts of about ``documents`` rows of each.

    That bound keeps the models small however large the table is.  A second
    sample sets the limits for rejection: ``tolerance`` times the mean bits
    within which the share ``TYPICAL`` of a language's texts stay under its own
    model.  A few wrong labels do not move that, and texts with tables, keys or
    passages in a second language stay below it.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            langs = part.column("lang").to_pandas()
            packed, text = grams(*utf8(part.column("text")))
            found = pd.DataFrame({"lang": langs.to_numpy()[text], "gram": packed.view(np.int64)})
            yield pa.RecordBatch.from_pandas(found.value_counts().rename("n").reset_index(), preserve_index=False)

    labelled = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang", "text")
    counted = _sample(labelled, documents, 1).mapInArrow(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    models = LanguageModels({lang: CharacterModel(rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy())
                             for lang, rows in table.groupby("lang")}) if len(table) else None
    if models is None:
        return None
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def own_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits, sizes = shared.value.bits_per_symbol(*utf8(part.column("text")))
            place = pd.Index(shared.value.names).get_indexer(part.column("lang").to_pandas())
            has = (sizes > 0) & (place >= 0)
            yield pa.RecordBatch.from_arrays([part.column("lang").filter(pa.array(has)),
                                              pa.array(bits[np.flatnonzero(has), place[has]])], ["lang", "bits"])

    own = _sample(labelled, documents, 2).mapInArrow(own_bits, "lang string, bits double")
    typical = dict(own.groupBy("lang").agg(F.percentile("bits", TYPICAL)).collect())
    models.limits = np.array([tolerance * typical.get(name, np.inf) for name in models.names])
    return models


def identify(docs: DataFrame, models: LanguageModels | None, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A null text or one without letters is ``und`` with score 0 and rejected,
    as is every text when there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for part in text_slices(batches):
            n = part.num_rows
            names, score, rejected = np.full(n, UNKNOWN, object), np.zeros(n), np.ones(n, bool)
            if models is not None:
                bits, sizes = models.bits_per_symbol(*utf8(part.column("text")))
                best, has = bits.argmin(axis=1), sizes > 0
                lead = (bits - bits.min(axis=1)[:, None]) * np.minimum(sizes, 50)[:, None]
                names[has] = np.array(models.names, object)[best[has]]
                score[has] = 1 / np.exp2(-lead[has]).sum(axis=1)
                rejected = ~models.fits(bits, sizes)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in columns), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                [*columns, "lang_pred", "score", "rejected"])

    given = docs.select(*columns, "text") if "text" not in columns else docs.select(*columns)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.select(*columns).schema)
    return given.mapInArrow(run, f"{fields}, lang_pred string, score double, rejected boolean")


def recognised(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows of ``docs`` whose language is recognised: those that :func:`identify` does not reject."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            if shared.value is not None:
                yield part.filter(pa.array(shared.value.fits(*shared.value.bits_per_symbol(*utf8(part.column("text"))))))

    return map_rows(docs, run, docs.schema)


def held_out(folds: int, fold: int) -> Column:
    """True where the CRC-32 of doc_id as text leaves remainder ``fold``; those rows are for testing only."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    models = learn_languages(docs.where(~held_out(3, 1)))
    return identify(docs, models, ["doc_id"]).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected")
