"""Text rules against their plain-Python meaning, on generated strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.functions import canonical_key, collapse_whitespace, decode_field_name, strip_edges

# Letters, digits, dots and every kind of white space Python's str.isspace knows.
SPACES = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
ALPHABET = st.sampled_from(list("ab9._x0") + list(SPACES) + ["_x0020_", ".0", "é"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=60)


def _run(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn("t")).collect()]


def _canonical(t: str):
    s = t.strip()
    if s.endswith(".0"):
        s = s[:-2]
    return s or None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_text_rules_match_python(spark, texts):
    assert _run(spark, texts, collapse_whitespace) == [" ".join(t.split()) for t in texts]
    assert _run(spark, texts, strip_edges) == [t.strip() for t in texts]
    assert _run(spark, texts, canonical_key) == [_canonical(t) for t in texts]
    assert _run(spark, texts, decode_field_name) == [t.replace("_x0020_", "_") for t in texts]
