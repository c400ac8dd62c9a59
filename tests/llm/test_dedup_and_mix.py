"""Line dedup, near-duplicate groups and source mixing against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import defaultdict

import pytest
import xxhash

from keelson.llm import line_dedup, mixing, simhash
from keelson.llm.components import connected_components

BLANK = " \t\n\v\f\r"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def kept_by_hand(rows):
    """The kept text of each row: long lines stay only in the smallest doc_id, null last."""
    holders = defaultdict(set)
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    key = lambda line: line.strip(BLANK).translate(LOWER)
    for row in rows:
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(order(row.doc_id))
    return [(row.doc_id, "\n".join(line for line in (row.text or "").split("\n")
                                   if len(key(line)) < 10 or min(holders[key(line)]) == order(row.doc_id))) for row in rows]


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_lines_stay_where_they_occur_first(request, folder, name):
    docs = request.getfixturevalue(name)
    kept = line_dedup.without_repeated_lines(docs, folder)
    assert kept.columns == docs.columns
    in_order = lambda pairs: sorted(pairs, key=lambda pair: (pair[0] or 0, pair[1]))
    assert in_order((row.doc_id, row.text or "") for row in kept.collect()) == in_order(kept_by_hand(docs.collect()))


def test_runs_carry_over_to_later_documents(spark, folder):
    """Many batches compact the runs; a later load meets the lines of the earlier one."""
    rows = [(i, f"a line shared by all\nline number {i % 7} of seven\nonly in {i} and nowhere else") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = line_dedup.LineRuns(spark, folder, fanout=2, buckets=3)
    report = line_dedup.repeated_lines(docs, runs, f"{folder}/first", batches=5).collect()
    assert sum(len(row.repeated) for row in report) == 59 + 53
    assert all(len(level) < 2 for level in runs.levels) and len(runs.levels) > 1
    again = line_dedup.LineRuns(spark, folder, fanout=2, buckets=3, levels=runs.levels)
    late = spark.createDataFrame([(100, "A line shared by ALL\nquite a new line here")], "doc_id long, text string")
    assert line_dedup.without_repeated_lines(late, f"{folder}/late", again).first().text == "quite a new line here"
    assert line_dedup.LineRuns.open(spark, folder).levels == again.levels


LATER_SESSION = """
import sys
from keelson.llm import line_dedup
from keelson.session import build_session
spark = build_session("local[2]", 3)
docs = spark.createDataFrame([(100, "A line shared by ALL\\nquite a new line here")], "doc_id long, text string")
runs = line_dedup.LineRuns.open(spark, sys.argv[1])
runs.unseen(spark.createDataFrame([], "line binary")).explain()
print("kept:", line_dedup.without_repeated_lines(docs, sys.argv[1] + "/late", runs).first().text)
"""


def test_runs_outlive_their_session(spark, folder):
    """A second Spark process meets the lines that this one has stored, and leaves its own for the next."""
    rows = [(i, f"a line shared by all\nonly in {i} and nowhere else") for i in range(20)]
    runs = line_dedup.LineRuns(spark, folder, fanout=2, buckets=3)
    line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), runs, f"{folder}/first", batches=3)
    done = subprocess.run([sys.executable, "-c", LATER_SESSION, folder], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert "kept: quite a new line here" in done.stdout, done.stderr
    assert "SelectedBucketsCount: 3 out of 3" in done.stdout
    after = line_dedup.LineRuns.open(spark, folder)
    assert after.version > runs.version and after.known().count() == 22


def test_report_counts_lines_and_digests_the_kept_text(odd_docs, folder):
    rows = odd_docs.select("doc_id", "text").collect()
    expected = [(doc_id, (row.text or "").count("\n") + 1, (row.text or "").count("\n") - text.count("\n"),
                 hashlib.sha256(text.encode()).hexdigest()) for row, (doc_id, text) in zip(rows, kept_by_hand(rows))]
    in_order = lambda found: sorted(found, key=lambda row: (row[0] or 0, row[3]))
    assert in_order(map(tuple, line_dedup.line_dedup_report(odd_docs, folder).collect())) == in_order(expected)


def fingerprint_by_hand(text: str) -> int:
    words = [word for word in re.split("[\x20\x09-\x0D]+", text.translate(LOWER)) if word]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_fingerprints_do_not_depend_on_the_pieces(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE_BYTES", piece)
    for text in ("", " \n ", "One", "one  Two", " one two ", "a b c", "A b\tc d", "Ein Wörterbuch\u00a0voll ÄÖ und mehr " * 9,
                 "x" * 50, "a b" + " " * 30):
        assert simhash.fingerprint(text.encode()) == fingerprint_by_hand(text), text


def groups_by_hand(prints: dict[int, int], distance: int) -> dict[int, int]:
    parent = {value: value for value in prints}

    def root(value):
        while parent[value] != value:
            value = parent[value]
        return value

    values = list(prints)
    for i, left in enumerate(values):
        for right in values[i + 1:]:
            if ((left ^ right) & (2 ** 64 - 1)).bit_count() <= distance:
                parent[max(root(left), root(right))] = min(root(left), root(right))
    return {value: root(value) for value in values}


@pytest.mark.parametrize("distance, crowded", [(1, 1000), (2, 1000), (3, 1000), (1, 3), (2, 3), (3, 3)])
def test_links_connect_exactly_what_is_near(spark, folder, distance, crowded):
    """Made-up fingerprints around a few centres, compared with all pairs; small limits take the crowded way."""
    draw = random.Random(distance)
    values = set()
    for centre in (draw.getrandbits(64) for _ in range(12)):
        for _ in range(25):
            value = centre
            for bit in draw.sample(range(64), draw.randint(0, 4)):
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
    prints = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    links = simhash.fingerprint_links(prints, folder, distance, crowded=crowded)
    found = {row.node: row.component for row in connected_components(links, folder).collect()}
    assert {value: found.get(value, value) for value in values} == groups_by_hand(dict.fromkeys(values), distance)


def test_every_pair_of_flipped_bits_shares_a_chain():
    chains = simhash.segment_masks(2, 5)
    for first in range(64):
        for second in range(64):
            differ = 1 << first | 1 << second
            assert any(all((differ & mask).bit_count() * 5 <= 2 * length for length, mask in enumerate(chain, 1))
                       for chain in chains)


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_near_duplicates_keep_one_of_each_group(request, folder, name):
    docs = request.getfixturevalue(name)
    groups = simhash.near_duplicate_groups(docs, folder).collect()
    assert len(groups) == docs.count()
    if groups:
        assert {row.component_id for row in groups if row.doc_id in (3, 4, 5)} == {3}
    kept = simhash.without_near_duplicates(docs, f"{folder}/kept")
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in docs.collect()} - {4, 5}


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_mix_of_odd_rows(request, folder, name):
    docs = request.getfixturevalue(name)
    drawn = mixing.draw_mix(docs, folder).collect()
    assert len(drawn) == docs.count()
    assert all(row["size"] == 0 or row.copies <= 2 for row in drawn)
    mixed = mixing.mixed_documents(docs, f"{folder}/mixed")
    assert mixed.columns == docs.columns
    assert {row.doc_id for row in mixed.collect()} <= {row.doc_id for row in docs.collect()}


def test_mix_meets_its_targets_and_repeats(spark, folder):
    draw = random.Random(8)
    rows = [(i, "word " * draw.randint(1, 40), draw.choice(["a", "a", "a", "a", "b", "c", "d", None])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.draw_mix(docs, f"{folder}/1").collect()
    assert sorted(first) == sorted(mixing.draw_mix(docs.repartition(7), f"{folder}/2").collect())
    source, taken, target, size = {row[0]: row[2] for row in rows}, defaultdict(int), {}, {}
    for row in first:
        name = source[row.doc_id]
        taken[name] += row.copies * row["size"]
        target[name], size[name] = row.target, row.source_size
    weights, total, full = dict(zip(("a", "b", "c", "d", None), (5, 2, 1, 5, 2))), 1.5 * sum(size.values()), {}
    while True:
        left = [name for name in weights if name not in full]
        share = (total - sum(full.values())) / sum(weights[name] for name in left)
        over = {name: 2.0 * size[name] for name in left if share * weights[name] > 2 * size[name]}
        if not over:
            break
        full |= over
    for name in weights:
        assert target[name] == pytest.approx(full.get(name, share * weights[name]))
        assert abs(taken[name] - target[name]) <= 20


def test_texts_of_low_quality_spread_over_the_bins(spark, folder):
    """Made-up texts of digits alone: their keys are long, and still no bin holds many of them."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'12 34 56' AS text", "'a' AS source")
    drawn = mixing.draw_mix(docs, folder)
    assert drawn.selectExpr("sum(size * copies)").first()[0] == pytest.approx(90_000, abs=3)
    assert spark.read.parquet(f"{folder}/sizes").groupBy("bin").count().agg({"count": "max"}).first()[0] < 200


def test_pipeline_of_odd_documents(spark, odd_docs, scratch):
    """All five stages in order: what each must drop is gone, and every document left is encoded."""
    import corpus_pipeline

    prose = " ".join(["The harbour office keeps a list of all ships that called there last year."] * 2)
    rows = [(100 + i, f"{prose}\nNumber {i} on the list is ship {i * i} of them.", "en", "a") for i in range(40)]
    docs = odd_docs.select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    docs.selectExpr("*", "length(text) AS n_chars").write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert len(corpus_pipeline.STAGES) == 5 and found
    kept = {row.doc_id for row in found}
    assert not kept & {3, 4, 5} and all(isinstance(row.ids, list) for row in found)
