"""Token operators against the libraries that define the vocabularies."""

from __future__ import annotations

import os
import random
import time
import zlib
from functools import cache

import numpy as np
import pytest

from keelson.llm import byte_bpe, token_counts, token_records
from keelson.llm.texts import WordTable, word_keys

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES, RECORDS = (os.path.join(FOLDER, name) for name in (
    "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"))
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "re", "ll", "'ve", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "字", "🙂", "　", "the", "</s>",
         "▁", "\x00", "##", "ion", "aaaa"]


@cache
def ranks() -> dict:
    with open(RANKS, "rb") as file:
        return byte_bpe.read_ranks(file.read())


@pytest.fixture(scope="module")
def mixed_texts(spark):
    """Made-up texts from awkward pieces."""
    draw = random.Random(4)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    texts += ["a" * 3000, "ab" * 2000, " " * 300, "".join(draw.choice("etaoins") for _ in range(2000))]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("name", ["mixed_texts", "odd_docs", "no_docs"])
def test_byte_bpe_equals_the_library_and_decodes(request, name):
    import tiktoken

    docs = request.getfixturevalue(name)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks(), special_tokens={})
    expected = sorted((row.doc_id or 0, library.encode_ordinary(row.text or "")) for row in docs.collect())
    found = byte_bpe.encode_documents(docs, RANKS).collect()
    assert sorted((row.doc_id or 0, row.ids) for row in found) == expected
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    coder = byte_bpe.BytePairs(ranks())
    assert all(coder.decode(np.array(row.ids, int)).decode() == texts[row.doc_id] for row in found)


def test_long_words_equal_the_libraries():
    """Made-up words without blanks, as in encoded data: letters, signs, repeated and mixed parts."""
    import sentencepiece
    import tiktoken

    draw = random.Random(2)
    words = ["".join(draw.choice(letters) for _ in range(size)) for size in (300, 5_000, 80_000)
             for letters in ("abcdefghijklmnopqrstuvwxyz", "etaoins", "ab", "=-#", "aéß字", "aA")]
    coder = byte_bpe.BytePairs(ranks())
    library = tiktoken.Encoding("test", pat_str=r"(?s).+", mergeable_ranks=ranks(), special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as file:
        counter = token_counts._counter(file.read())
    for word in words:
        assert coder.encode_words([word.encode()])[0].tolist() == library.encode_ordinary(word)
        assert counter.count_words([f" {word}".encode()])[0].tolist() == [len(pieces.encode(word))]


def test_time_grows_with_the_length_of_a_word():
    draw = random.Random(6)
    word = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(160_000)).encode()
    with open(PIECES, "rb") as file:
        encoders = [byte_bpe.BytePairs(ranks()).encode_words, token_counts._counter(file.read()).count_words]
    for encode in encoders:
        encode([word[:1000]])
        took = []
        for size in (20_000, 160_000):
            start = time.process_time()
            encode([word[:size]])
            took.append(time.process_time() - start)
        assert took[1] < 24 * took[0]


@pytest.mark.parametrize("name", ["mixed_texts", "odd_docs", "no_docs"])
def test_counts_equal_the_library(request, name):
    import sentencepiece

    docs = request.getfixturevalue(name)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = sorted((row.doc_id or 0, len((row.text or "").encode()), len(library.encode(row.text or "")))
                      for row in docs.collect())
    found = token_counts.count_tokens(docs, PIECES, limit=5).collect()
    assert sorted((row.doc_id or 0, row.n_bytes, row.n_tokens) for row in found) == expected
    assert all(row.over_limit == (row.n_tokens > 5) for row in found)


@pytest.mark.parametrize("name", ["mixed_texts", "odd_docs", "no_docs"])
def test_records_read_back_in_both_orders(spark, request, folder, name):
    from tokenizers import Tokenizer

    docs = request.getfixturevalue(name)
    library = Tokenizer.from_file(RECORDS)
    library.encode_special_tokens = True
    rows = sorted(docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0))
    expected = [(row.doc_id, library.encode(row.text or "", add_special_tokens=False).ids + [2]) for row in rows]
    token_records.write_records(docs, folder, RECORDS, end_id=2, file_bytes=10_000)
    index = token_records.index_records(spark, folder)
    found, start = token_records.with_starts(index).orderBy("start").collect(), 0
    for row, (doc_id, ids) in zip(found, expected, strict=True):
        check = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), check)
        start += len(ids)
    shuffled = [(row.doc_id, row.ids) for row in token_records.read_shuffled(spark, folder, index, seed=3).collect()]
    in_order = lambda pairs: sorted(pairs, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1]))
    assert in_order(shuffled) == in_order(expected)
    assert len(expected) < 100 or shuffled != expected


def test_damaged_record_is_noticed():
    content = bytearray(token_records.frame(5, np.arange(20), 2) + b"\n")
    assert token_records.read_frame(memoryview(content), 0)[0] == 5
    content[20] ^= 1
    with pytest.raises(ValueError, match="damaged record"):
        token_records.read_frame(memoryview(content), 0)


def test_word_table_keeps_its_older_half():
    calls = []

    def encode(words):
        calls.append(words)
        return np.array([len(word) for word in words], np.int32), np.ones(len(words), np.int64)

    table = WordTable(encode, limit=2)
    for text, at in ((b"aabbba", [0, 2, 5, 6]), (b"aabbbcccc", [0, 2, 5, 9]), (b"aaa", [0, 2, 3])):
        assert table.look_up(text, np.array(at))[0].tolist() == np.diff(at).tolist()
    assert calls == [[b"aa", b"bbb", b"a"], [b"bbb", b"cccc"], [b"a"]]


def test_long_words_have_keys_of_their_own():
    """A long word's key must not equal that of a single letter, wherever it stands."""
    letters = [bytes([b]) for b in range(1, 128)]
    text = b"".join(letters) + b"".join(b"x" * 70 for _ in range(300))
    at = np.concatenate([np.arange(127), 127 + 70 * np.arange(301)])
    assert len(set(word_keys(text, at).tolist())) == 427
