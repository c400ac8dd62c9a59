from __future__ import annotations

import pytest

# Made-up documents: nulls in every column, empty and very long texts, repeated
# rows, and further columns whose names the operators use themselves.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "size long, copies long, repeated string, score double, fingerprint string, line string, bin int, "
           "repeats_of long, col string, copy int, `a.b` string")
TEXTS = [
    (1, "The first line of all.\nshort\nA second line, seen again.", "en", "a"),
    (2, "  THE FIRST LINE OF ALL.\t\nshort\nSomething else entirely here.", "en", "b"),
    (2, "  THE FIRST LINE OF ALL.\t\nshort\nSomething else entirely here.", "en", "b"),
    (3, None, "en", None),
    (4, "", None, "a"),
    (5, "\n\n \t\n", "de", "b"),
    (6, "Wörter und Zeilen, die es nur hier gibt: 1234 ¿?", "de", None),
    (7, "long " * 30_000 + "end", "en", "a"),
    (8, "x" * 5_000, "en", "c"),
    (9, "12 34 !? <|endoftext|> </s> ▁ 　 🙂", None, "c"),
    (None, "A second line, seen again.\nand one more for a row without a number", "en", "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, lang, source, len(text or ""), 1, 2, "r", 0.5, "f", "l", 3, 7, "c", 1, "a") for i, text, lang, source in TEXTS]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture()
def folder(spark) -> str:
    from keelson.session import run_dir

    return run_dir(spark, "llm-test")
