"""Text columns as numpy arrays, in slices of bounded size.

The token operators read Arrow batches and work on the UTF-8 bytes of many
texts at once.  A slice holds about ``SLICE_BYTES`` of text, so a task's
memory depends on neither the batch size nor the partition; a single text
above that comes alone.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

OTHER, LETTER, NUMBER, SPACE = range(4)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces with about ``limit`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def utf8(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 bounds of the texts in them.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(bounds[0]), int(bounds[-1])
    return (data[low:high].to_pybytes() if high > low else b""), bounds - low


def code_points(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of ``data``, the byte position of each, and the texts' bounds among them."""
    points = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return points, at, np.searchsorted(at, bounds)


@cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, as the tokenizer library sees it.

    The library's own pattern engine sorts the characters, so its Unicode
    version applies and not Python's.
    """
    import tiktoken

    single = {bytes([b]): b for b in range(256)}
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        found = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks=single,
                                  special_tokens={}).encode_ordinary(everything)
        kinds[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


def word_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    r"""Where the words of byte-level vocabularies begin, as a mask over the code points.

    The same words as the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
    in each text by itself: runs of one kind of character, where the last
    blank before a run belongs to it and an English contraction after a word
    stands alone.  ``texts`` holds the bounds of the texts.
    """
    n = len(points)
    kind = character_kinds()[points]
    edge = np.zeros(n + 4, bool)
    edge[texts] = True
    edge[n:] = True
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n]) if n else []
    start[last] = True
    if len(last):
        start[last[points[last] == 0x20] + 1] = False

    quotes = np.flatnonzero((points == 0x27) & start)
    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    inside = ~edge[quotes + 1]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    pair = inside & ~edge[quotes + 2] & (
        (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
    for found, letters in ((quotes[short], 1), (quotes[pair], 2)):
        start[found + 1] = False
        after = found + 1 + letters
        start[after[after < n]] = True
    return start


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]``, end to end."""
    before = np.cumsum(lengths) - lengths
    return flat[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a random odd number, and those of its inverse, modulo 2**64."""
    base = int.from_bytes(os.urandom(7), "little") * 2 + 1
    factors = np.ones((2, n), np.uint64)
    factors[0, 1:], factors[1, 1:] = base, pow(base, -1, 1 << 64)
    return tuple(np.multiply.accumulate(factors, axis=1))


def word_keys(data: bytes, at: np.ndarray) -> np.ndarray:
    """A 64-bit key per word ``data[at[i]:at[i + 1]]``: its bytes as a polynomial in a random base.

    Words over 64 bytes, for which such keys can be made to clash, each get a
    key of their own.
    """
    powers, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    keys = (sums[at[1:]] - sums[at[:-1]]) * inverse[at[:-1]]
    long = np.flatnonzero(np.diff(at) > 64)
    keys[long] = (long.astype(np.uint64) + np.uint64(1)) * powers[-1]
    return keys


class WordTable:
    """Results of the distinct words met so far, so that each is encoded once.

    ``encode`` takes a list of words (bytes) and returns their values end to
    end with the number of values of each.  Beyond ``limit`` words the table
    keeps only its older half, which bounds its memory: common words come early.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.values = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def _trim(self) -> None:
        half = self.limit // 2
        self.number = defaultdict(count(half).__next__, islice(self.number.items(), half))
        self.values = self.values[:self.starts[half]].copy()
        self.starts, self.lengths = self.starts[:half].copy(), self.lengths[:half].copy()

    def look_up(self, data: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the words ``data[at[i]:at[i + 1]]`` end to end, and how many each has."""
        numbers = self.numbers(data, at)
        lengths = self.lengths[numbers]
        return ragged(self.values, self.starts[numbers], lengths), lengths

    def numbers(self, data: bytes, at: np.ndarray) -> np.ndarray:
        """The row of each word in this table, after encoding those that are new."""
        if len(self.number) > self.limit:
            self._trim()
        if len(at) < 2:
            return np.zeros(0, np.int64)
        same, keys = pd.factorize(word_keys(data, at))
        first = np.zeros(len(keys), np.int64)
        first[same[::-1]] = np.arange(len(same))[::-1]
        words = map(data.__getitem__, map(slice, at[first].tolist(), at[first + 1].tolist()))
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(first))
        if fresh := len(self.number) - len(self.lengths):
            values, lengths = self.encode(list(islice(reversed(self.number), fresh))[::-1])
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
            self.values = np.concatenate([self.values, values])
            self.lengths = np.concatenate([self.lengths, lengths])
        return numbers[same]


def per_text(lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Bounds of the texts among the words' values; ``words`` holds their bounds among the words."""
    return np.concatenate([[0], np.cumsum(lengths)])[words]
