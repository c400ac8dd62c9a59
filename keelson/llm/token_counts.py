"""Token counts under a sentence-piece BPE vocabulary, without building the tokens.

A word's symbols lie in one ragged array with those of all other new words.
In each round every word merges its best-scored pair at the same time; what is
left when no word has a pair any more is counted.  Words are cut where no
piece of the vocabulary can reach across, so the counts are the library's.
Rounds are many in a very long word; such a word merges its pairs from a queue.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from keelson.llm.byte_bpe import LONG_WORD, NONE, PairTable, merge_in_order
from keelson.llm.texts import WordTable, character_kinds, code_points, text_slices, utf8

BLANK = "▁"


class PieceCounter:
    """Counts the pieces of words under the scores of a sentence-piece BPE model."""

    def __init__(self, scores: dict[str, float]):
        pieces = sorted(scores, key=lambda piece: -scores[piece])
        number = {piece: i for i, piece in enumerate(pieces)}
        values = np.array([scores[piece] for piece in pieces])
        self.order = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])]).tolist()
        self.rank = np.append(self.order, NONE)
        self.unsettled = np.zeros(len(pieces) + 1, bool)
        pairs = {}
        kinds = character_kinds().copy()
        kinds[ord(BLANK)] = kinds[ord(" ")]
        self.reach = np.zeros((4, 4), bool)
        for piece, i in number.items():
            line = kinds[[ord(c) for c in piece]]
            self.reach[line[:-1], line[1:]] = True
            for cut in range(1, len(piece)):
                left, right = number.get(piece[:cut]), number.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = i
                    if max(self.rank[left], self.rank[right]) >= self.rank[i]:
                        self.unsettled[self.rank[[left, right]]] = True
        self.kinds = kinds
        self.merged = PairTable(pairs)
        points = np.arange(0x110000)
        self.symbol = -(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)).astype(np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.symbol[ord(BLANK)]

    def word_starts(self, points: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """A mask over the code points: text starts, and places that no piece reaches across.

        A blank opens a word even where pieces of several blanks exist, but
        never within a run of blanks.
        """
        kind = self.kinds[points]
        start = np.zeros(len(points) + 1, bool)
        start[texts] = True
        start[1:-1] |= ~self.reach[kind[:-1], kind[1:]]
        return start[:-1]

    def count_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each word (and a one for each, as every word has one value)."""
        text = b"".join(words)
        points, _, bounds = code_points(text, np.cumsum([0, *map(len, words)]))
        symbols, sizes = self.symbol[points], np.diff(bounds)
        unknown = np.concatenate([[0], np.cumsum(np.where(symbols < 0, -symbols - 1, 0))])
        counts = np.diff(unknown[bounds])
        for row in np.flatnonzero(sizes > LONG_WORD):
            counts[row] += len(merge_in_order(symbols[bounds[row]:bounds[row + 1]], self.merged, self.order))
        symbols = symbols[np.repeat(sizes <= LONG_WORD, sizes)]
        rows = np.flatnonzero((sizes > 0) & (sizes <= LONG_WORD))
        sizes = sizes[rows]
        merged = self._pairs(symbols, np.arange(len(symbols)), np.cumsum(sizes) - 1)
        while len(rows):
            ranks = self.rank[merged]
            best = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            live = best < NONE
            if not live.all():
                counts[rows[~live]] += sizes[~live]
                stay = np.repeat(live, sizes)
                symbols, merged, ranks = symbols[stay], merged[stay], ranks[stay]
                rows, sizes, best = rows[live], sizes[live], best[live]
                if not len(rows):
                    break
            row = np.repeat(np.arange(len(rows)), sizes)
            at = np.flatnonzero(ranks == best[row])
            first = np.diff(row[at], prepend=-1) > 0
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(first | (np.diff(at, prepend=-2) > 1), order, 0))
            at = at[((order - run) % 2 == 0) & (first | ~self.unsettled[ranks[at]])]
            sizes = sizes - np.bincount(row[at], minlength=len(rows))
            symbols[at] = merged[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, merged = symbols[stay], merged[stay]
            at = at - np.arange(len(at))
            ends = np.cumsum(sizes) - 1
            for near in (at, at[at > 0] - 1):
                merged[near] = self._pairs(symbols, near, ends)
        return counts.astype(np.int32), np.ones(len(words), np.int64)

    def _pairs(self, symbols: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What the symbols at ``at`` and after them merge to; -1 for none or at the end of a word."""
        after = np.append(symbols, -1)[at + 1]
        found = self.merged(symbols[at], after)
        found[found == NONE] = -1
        last = np.zeros(len(symbols), bool)
        last[ends] = True
        found[last[at]] = -1
        return found


@cache
def _counter(model: bytes) -> PieceCounter:
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(library.get_piece_size())
             if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
    return PieceCounter({library.id_to_piece(i): library.get_score(i) for i in plain})


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every text.

    The counts are those of the library for models that keep the text as it
    is, put a blank before it and fall back to bytes for unknown characters.
    Strings that look like special tokens are ordinary text.  A null or empty
    text has no tokens.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]):
        counter = _counter(model.value)
        table = WordTable(counter.count_words)
        for part in text_slices(batches):
            text = pc.fill_null(part.column("text").cast(pa.string()), "")
            sizes = pc.binary_length(text).cast(pa.int64())
            text = pc.if_else(pc.equal(sizes, 0), "", pc.binary_join_element_wise(" ", text, ""))
            data, bounds = utf8(text)
            points, at, texts = code_points(data, bounds)
            start = counter.word_starts(points, texts)
            numbers = table.numbers(data, np.append(at[start], len(data)))
            before = np.concatenate([[0], np.cumsum(table.values[numbers], dtype=np.int64)])
            tokens = np.diff(before[np.concatenate([[0], np.cumsum(start)])[texts]])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), sizes, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, and whether it exceeds a 4096-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        os.path.join(folder, "piece_bpe_32k.model"))
