"""Collocations, spelling variants and Merkle fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keelson.llm import collocations, merkle, variants

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def phrases_by_hand(rows, top: int, least: int) -> list[tuple]:
    found, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = [word for word in re.split("[ \t]", piece) if word]
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in found.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least or len(phrase) == 2 and any(
                    100 * n >= 50 * a for longer, n in f.items()
                    if n >= least and len(longer) == 3 and phrase in (longer[:2], longer[1:])):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def made_up_prose(spark):
    """Random words in which some stand together more often than chance has it."""
    draw = random.Random(11)
    words = ["New York", "the", "a", "of", "é", "É", "state of the art", "\t", "  ", "x" * 80, "Ü", "de facto"]
    rows = [(i, draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", ", ", ".\n", "!"])
                                                         for _ in range(draw.randint(0, 60)))) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


@pytest.mark.parametrize("table_words", [1000, 5])
@pytest.mark.parametrize("name", ["made_up_prose", "odd_docs", "no_docs"])
def test_collocations_equal_brute_force(request, folder, name, table_words):
    """A table of five words sends nearly all phrases the way of words without a code."""
    docs = request.getfixturevalue(name)
    found = collocations.top_phrases(docs, folder, top=20, min_count=3, table_words=table_words).collect()
    assert sorted(map(tuple, found)) == phrases_by_hand([(row.lang, row.text) for row in docs.collect()], 20, 3)


def test_phrases_cross_the_parts_of_a_long_text(monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", 7)
    parts = [collocations.numbered_words(chunk) for chunk in collocations._chunks(b"one two three-four. five  six seven eight nine")]
    assert len(parts) > 3
    words = [words[number] for numbers, words in parts for number in numbers]
    assert words == b"one two three-four . five six seven eight nine".split()


def variants_by_hand(counts: dict[str, int], times: int = 10) -> list[tuple]:
    def one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize("shard_words", [1000, 40])
def test_variants_equal_brute_force(spark, folder, monkeypatch, shard_words):
    """Made-up words with chains of errors; small shards and leaves use all splits of the trees."""
    monkeypatch.setattr(variants.near_words, "__defaults__", (shard_words,))
    draw, counts = random.Random(7), {}
    letters = "abcdeéÿ÷Àß"
    for _ in range(40):
        word, n = "".join(draw.choice(letters) for _ in range(draw.randint(7, 9))), draw.choice([2, 30, 4000])
        for _ in range(12):
            counts[word] = n
            at, n = draw.randrange(len(word)), max(2, n // draw.choice([1, 10, 12]))
            word = word[:at] + draw.choice(["", draw.choice(letters), word[at] + draw.choice(letters)]) + word[at + 1:]
    found = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), folder)
    assert sorted(map(tuple, found.collect())) == variants_by_hand(counts)


def test_leaves_hold_few_words(monkeypatch):
    monkeypatch.setattr(variants, "LEAF_WORDS", 3)
    words = [a + b + c + "xyzw" for a in "abc" for b in "abc" for c in "abc"]
    codes = variants.letter_codes(words)
    query, point = variants.near_pairs(codes, codes)
    assert len(query) == 27 * 6 and all(sum(a != b for a, b in zip(words[q], words[p])) == 1 for q, p in zip(query, point))


@pytest.mark.parametrize("name", ["made_up_prose", "odd_docs", "no_docs"])
def test_words_with_made_errors(request, name):
    docs = request.getfixturevalue(name)
    counts = Counter()
    for row in docs.collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            word = word.translate(LOWER)
            number = zlib.crc32(f"{'' if row.doc_id is None else row.doc_id}:{word}".encode())
            at = number % len(word) if number % 31 == 0 else len(word)
            counts[word[:at] + word[at + 1:]] += 1
    found = {row.word: row.n for row in variants.letter_words(docs).collect()}
    assert found == {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}


@pytest.mark.parametrize("name", ["made_up_prose", "no_docs"])
def test_edited_texts_and_likeness(request, name):
    docs = request.getfixturevalue(name)
    texts = {row.doc_id: row.text for row in docs.collect()}
    found = {row.doc_id: row for row in merkle.edit_report(docs).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        row, cut, after = found[i], len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_edited == 1) == (edited == text) == (row.fingerprint == row.edited_fingerprint)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1


def test_fingerprints_of_odd_rows(odd_docs):
    rows = merkle.edit_report(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert len({row.fingerprint for row in rows if row.n_chars == 0}) == 1
    assert len({row.fingerprint for row in rows if row.doc_id == 2}) == 1


def test_branches_show_where_a_text_was_edited(spark):
    before = "Title\n\nFirst line. It has two sentences.\nSecond line.\n\nLast section.\n"
    after = before.replace("two", "2").replace("Last", "Final")
    row = merkle.with_fingerprint(merkle.with_fingerprint(spark.createDataFrame([(before, after)], "a string, b string"),
                                                          "a", "was"), "b", "now").select(
        merkle.edited_paragraphs(F.col("was"), F.col("now")).alias("edited"),
        merkle.edited_paragraphs(F.col("was"), F.col("was")).alias("same")).first()
    assert [tuple(place) for place in row.edited] == [(2, 2), (3, 4)] and row.same == []
