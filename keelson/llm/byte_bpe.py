"""Byte-level BPE encoding and decoding with numpy matrices.

Words of similar length are rows of one padded matrix.  In each round every
row merges its leftmost pair of lowest rank, so all rows lose one column per
round; rows without a further pair leave the matrix.  Each distinct word of a
task is encoded once (see :class:`keelson.llm.texts.WordTable`).

A round costs as much as the matrix is wide, so long words are first cut where
no token can reach across.  What is still long merges its pairs from a queue.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keelson.llm.texts import WordTable, code_points, per_text, text_slices, utf8, word_starts

NONE = np.iinfo(np.int32).max
LONG_WORD = 256
MATRIX_CELLS = 1 << 20


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Ranks from a rank file: per line a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in text.splitlines() if line)}


class PairTable:
    """Merged rank of a pair of ranks, by open addressing in two arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        keys = np.array([left << 32 | right for left, right in pairs], np.int64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], self._next(slots[~placed])
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, NONE where there is none (a padding of -1 never merges)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        slots = slots[open_]
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots = self._next(slots)
            hit = self.keys[slots] == keys[open_]
            found[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (self.keys[slots] != -1)
            open_, slots = open_[on], slots[on]
        found[(left < 0) | (right < 0)] = NONE
        return found

    @cached_property
    def single(self) -> dict[int, int]:
        """The same table for one pair at a time: left << 32 | right gives what they merge to."""
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.ranks[used].tolist()))


def merge_in_order(symbols: np.ndarray, table: PairTable, order: Sequence[int]) -> list[int]:
    """What is left of a long sequence after all merges, each time of the leftmost pair that comes first in ``order``.

    Pairs wait in a queue and a merge looks at its neighbours only, so time
    grows little faster than the sequence.
    """
    merged = table(symbols[:-1], symbols[1:])
    merged = [*np.where(merged == NONE, -1, merged).tolist(), -1]
    symbols, size, single = symbols.tolist(), len(symbols), table.single
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    queue = [order[new] << 32 | i for i, new in enumerate(merged) if new >= 0]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        at = entry & 0xFFFFFFFF
        new = merged[at]
        if new < 0 or order[new] != entry >> 32:
            continue
        gone = after[at]
        merged[gone], right, left = -1, after[gone], before[at]
        symbols[at], after[at] = new, right
        merged[at] = -1
        if right < size:
            before[right] = at
            merged[at] = single.get(new << 32 | symbols[right], -1) if symbols[right] >= 0 else -1
        if left >= 0:
            merged[left] = single.get(symbols[left] << 32 | new, -1) if symbols[left] >= 0 else -1
        for place in (left, at):
            if place >= 0 and merged[place] >= 0:
                heappush(queue, order[merged[place]] << 32 | place)
    kept, at = [], 0
    while at < size:
        kept.append(symbols[at])
        at = after[at]
    return kept


class BytePairs:
    """An encoder and decoder over the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        self.joined = np.zeros((256, 256), bool)
        for token, rank in ranks.items():
            letters = list(token)
            self.joined[letters[:-1], letters[1:]] = True
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = rank
        self.merged = PairTable(pairs)
        self.order = range(max(ranks.values()) + 1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of all words end to end, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        widths = np.where(sizes > LONG_WORD, 0, 1 << np.ceil(np.log2(np.maximum(sizes, 4))).astype(np.int64))
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            if not width:
                for row in rows:
                    found[row] = self._long(words[row])
                continue
            step = max(1, MATRIX_CELLS // int(width))
            for low in range(0, len(rows), step):
                part = rows[low:low + step]
                self._matrix([words[row] for row in part], part, int(width), found)
        return np.concatenate([*found, np.zeros(0, np.int32)]), np.fromiter(map(len, found), np.int64, len(words))

    def _matrix(self, words: list[bytes], rows: np.ndarray, width: int, found: list) -> None:
        cells = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        left = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.where(np.arange(width) < left[:, None], self.single[cells], -1)
        ranks = self.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE, np.int32)
            done = best == NONE
            if done.any():
                for row, line, size in zip(rows[done], ids[done], left[done]):
                    found[row] = line[:size]
                go = ~done
                rows, ids, ranks, left, at, best = rows[go], ids[go], ranks[go], left[go], at[go], best[go]
                if not len(rows):
                    return
            n, row = len(rows), np.arange(len(rows))
            ids[row, at] = best
            stay = np.ones(ids.shape, bool)
            stay[row, at + 1] = False
            ids = ids[stay].reshape(n, -1)
            stay = np.ones(ranks.shape, bool)
            stay[row, at] = False
            ranks = ranks[stay].reshape(n, -1)
            left = left - 1
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.merged(ids[inner, at[inner] - 1], ids[inner, at[inner]])
            inner = np.flatnonzero(at < ranks.shape[1])
            ranks[inner, at[inner]] = self.merged(ids[inner, at[inner]], ids[inner, at[inner] + 1])

    def _long(self, word: bytes) -> np.ndarray:
        letters = np.frombuffer(word, np.uint8)
        cuts = np.flatnonzero(~self.joined[letters[:-1], letters[1:]]) + 1
        if len(cuts):
            bounds = [0, *cuts.tolist(), len(word)]
            return self.encode_words([word[low:high] for low, high in zip(bounds, bounds[1:])])[0]
        return np.array(merge_in_order(self.single[letters], self.merged, self.order), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def _encoder(text: bytes) -> BytePairs:
    return BytePairs(read_ranks(text))


def encoded_texts(batches: Iterable[pa.RecordBatch], table: WordTable,
                  ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with all ids of their texts and the texts' bounds among the ids."""
    for part in text_slices(batches):
        data, bounds = utf8(part.column("text"))
        points, at, texts = code_points(data, bounds)
        start = word_starts(points, texts)
        words = np.concatenate([[0], np.cumsum(start)])[texts]
        ids, lengths = table.look_up(data, np.append(at[start], len(data)))
        yield part, ids, per_text(lengths, words)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array<int>) of every text under the ranks in ``ranks_path``.

    Each match of the vocabulary's split pattern is encoded by itself, without
    special tokens.  A null or empty text has no ids; repeated rows give
    repeated rows.
    """
    return _mapped(docs, ranks_path, "doc_id long, ids array<int>", lambda coder, ids: {"ids": ids})


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of ids, a digest of them, and a digest of the bytes they decode to."""
    def digests(coder: BytePairs, ids: np.ndarray) -> dict:
        return {"n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                "decoded_sha256": hashlib.sha256(coder.decode(ids)).hexdigest()}

    return _mapped(docs, ranks_path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _mapped(docs: DataFrame, ranks_path: str, schema: str, describe) -> DataFrame:
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        coder = _encoder(ranks.value)
        for part, ids, texts in encoded_texts(batches, WordTable(coder.encode_words)):
            ids = ids.astype(np.int32)
            rows = [describe(coder, ids[low:high]) for low, high in zip(texts[:-1], texts[1:])]
            names = list(rows[0])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array([row[name] for row in rows]) for name in names)], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the many-language byte vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
