"""Classifiers on held-out rows, passages by brute force, and vector search against all pairs."""

from __future__ import annotations

import collections
import math
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import kd_search, languages, shard_search, toxicity, vp_search
from keelson.llm.shard_search import search, usable
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def given(spark, sf_mid):
    return spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))


def test_languages_of_held_out_documents(spark, sf_mid, given):
    found = languages.document_languages(spark, sf_mid).join(given.select("doc_id", "lang"), "doc_id").where("held_out")
    rows = found.collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_languages_of_odd_texts(odd_docs, no_docs, given):
    models = languages.learn_languages(given)
    found = {row.doc_id: row for row in languages.identify(odd_docs, models, ["doc_id"]).collect()}
    assert {found[i].lang_pred for i in (3, 4, 5)} == {"und"} and found[6].lang_pred == "de"
    assert all(0 <= row.score <= 1 for row in found.values())
    kept = languages.recognised(odd_docs, models)
    assert kept.columns == odd_docs.columns and not {3, 4, 5} & {row.doc_id for row in kept.collect()}
    assert languages.recognised(no_docs, models).count() == 0
    assert {row.lang_pred for row in languages.identify(odd_docs, languages.learn_languages(no_docs), ["doc_id"]).collect()} == {"und"}


def test_an_unknown_script_is_rejected(spark, given):
    docs = spark.createDataFrame([(1, "Καλημέρα σε όλους τους ανθρώπους της πόλης")], "doc_id long, text string")
    assert languages.identify(docs, languages.learn_languages(given), ["doc_id"]).first().rejected


def test_a_wrong_label_does_not_loosen_the_limits(spark, given):
    """A made-up text of random letters, which only the sample for the limits takes, passes for German."""
    noise = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz ", k=3000))
    first, second = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30) for seed in (1, 2))
    wrong = spark.range(10**6, 10**6 + 10_000).toDF("doc_id").where((first > 0.9) & (second < 0.05)).limit(1)
    labelled = given.select("doc_id", "lang", "text")
    mixed = labelled.union(wrong.select("doc_id", F.lit("de"), F.lit(noise)))
    right, loose = (languages.learn_languages(docs, documents=40) for docs in (labelled, mixed))
    assert loose.limits == pytest.approx(right.limits, rel=0.05)


def test_character_model_is_a_distribution():
    """The chances of all symbols after a context add up to one."""
    packed = np.array([1 << 48 | 2 << 32 | 3 << 16 | 4, 1 << 48 | 2 << 32 | 3 << 16 | 5, 9 << 48 | 2 << 32 | 3 << 16 | 4], np.uint64)
    model = languages.CharacterModel(packed, np.array([5, 1, 2]))
    after = np.uint64(1 << 48 | 2 << 32 | 3 << 16) | np.arange(1 << 16, dtype=np.uint64)
    assert np.exp2(-model.bits(after)).sum() == pytest.approx(1)


def test_character_model_equals_the_recursive_definition():
    """Interpolated Kneser-Ney by its formula, over made-up counts of a small alphabet."""
    draw, order = random.Random(4), languages.ORDER
    levels = {order: {tuple(draw.choices(range(1, 6), [9, 5, 3, 1, 1], k=order)): draw.choice([1, 1, 2, 3, 9]) for _ in range(150)}}
    for size in range(order, 1, -1):
        levels[size - 1] = collections.Counter(gram[1:] for gram in levels[size])

    def chance(gram: tuple) -> float:
        if not gram:
            return 2.0 ** -16
        counts, lower = levels[len(gram)], chance(gram[1:])
        once, twice = (sum(n == times for n in counts.values()) for times in (1, 2))
        discount = once / (once + 2 * twice) if once else 0.5
        beside = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not beside:
            return lower
        kept = max(counts.get(gram, 0) - discount, 0)
        return (kept + sum(min(discount, n) for n in beside) * lower) / sum(beside)

    pack = lambda gram: sum(symbol << 16 * place for place, symbol in enumerate(reversed(gram)))
    model = languages.CharacterModel(np.array([pack(gram) for gram in levels[order]], np.uint64),
                                     np.array(list(levels[order].values())))
    wanted = [*levels[order], *(tuple(draw.choices(range(1, 8), k=order)) for _ in range(200))]
    found = model.bits(np.array([pack(gram) for gram in wanted], np.uint64))
    assert np.allclose(found, [-math.log2(chance(gram)) for gram in wanted])


def test_segments_equal_the_recursive_definition():
    def best(scores, low, high):
        """The highest-scoring stretch, then the same on both sides of it."""
        sums = [(sum(scores[i:j]), -(j - i), -i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        score, _, i, j = max(sums)
        return best(scores, low, -i) + [(score, -i, j - 1)] + best(scores, j, high)

    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.choice([-1, -1, -1, 3.25, 1.5, -2.125]) for _ in range(draw.randint(1, 14))]
        places = np.array([i for i, score in enumerate(scores) if score != -1], int)
        found = toxicity.segments(places, np.array([scores[i] for i in places]), 1.0)
        assert sum(score for score, *_ in found) == pytest.approx(sum(score for score, *_ in best(scores, 0, len(scores))))
        assert all(sum(scores[first:last + 1]) == pytest.approx(score) for score, first, last in found)


def test_segments_are_found_in_one_pass():
    """Falling sums keep every candidate open, the slowest case; each step back skips all that it has passed."""
    n = 400_000
    scores = np.tile([1.0, -1.5], n // 2)
    start = time.perf_counter()
    found = toxicity.segments(np.arange(n), scores, 0.0)
    assert len(found) == n // 2 and {score for score, *_ in found} == {1.0}
    assert time.perf_counter() - start < 10


def test_chance_level_rejects_weak_passages_of_long_texts(spark):
    """The same made-up word is significant in a short text and what chance brings in a long one."""
    model = toxicity.ToxicityModel({"meh": 3.0, "vile": 12.0}, gap=0.01, chance=1e-3, slope=2.0, offset=-3.0)
    texts = {1: "so meh", 2: "so meh " + "and so on " * 10_000, 3: "so vile " + "and so on " * 10_000, 4: "and so on"}
    found = {row.doc_id: row for row in toxicity.score_toxicity(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect()}
    assert [len(found[i].passages) for i in texts] == [1, 0, 1, 0]
    assert found[1].score > found[2].score == found[4].score < found[3].score
    assert found[1].passages[0].surprise == pytest.approx(-np.log(-np.expm1(-1e-3 * 2 * np.exp(-3.0))), rel=1e-6)


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts: each toxic one has a few of three invented insults in it."""
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 5))) for _ in range(300)]
    rows = []
    for i in range(1500):
        text, toxic = [draw.choice(words) for _ in range(draw.randint(5, 80))], int(i % 6 == 0)
        for _ in range(toxic * draw.randint(1, 4)):
            text.insert(draw.randrange(len(text)), draw.choice(["grobnik", "Zlurp", "vexnog"]))
        rows.append((i, " ".join(text), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_texts_are_found(insults, odd_docs, no_docs, folder):
    learn = insults.where("doc_id % 5 <> 0")
    model = toxicity.learn_toxicity(learn.select("doc_id", "text"), learn.select("doc_id", "toxic"), folder)
    assert set(model.scores) == {"grobnik", "zlurp", "vexnog"}
    test = insults.where("doc_id % 5 = 0")
    found = toxicity.score_toxicity(test.drop("toxic"), model).join(test, "doc_id").collect()
    assert all((row.score >= 0.5) == row.toxic for row in found)
    one = next(row for row in found if row.toxic)
    words = one.text.split()
    assert words[one.passages[0].first_word].lower() in model.scores and words[one.passages[0].last_word].lower() in model.scores
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= row.score < 0.5 for row in odd)
    nothing = toxicity.learn_toxicity(no_docs, insults, f"{folder}/none")
    assert toxicity.score_toxicity(odd_docs, nothing).where("score >= 0.5").count() == 0


def test_a_toxic_text_copied_often_hides_no_words(spark, insults, folder):
    """One toxic text makes up a third of the rows; the made-up insults in it and in others still count."""
    learn, test = insults.where("doc_id % 5 <> 0"), insults.where("doc_id % 5 = 0")
    one = learn.where("toxic = 1").orderBy("doc_id").limit(1)
    copies = spark.range(10_000, 10_600).toDF("doc_id").crossJoin(one.select("text", "toxic"))
    learn = learn.union(copies)
    model = toxicity.learn_toxicity(learn.select("doc_id", "text"), learn.select("doc_id", "toxic"), folder)
    assert set(model.scores) == {"grobnik", "zlurp", "vexnog"}
    test = test.union(copies.limit(1))
    found = toxicity.score_toxicity(test.drop("toxic"), model).join(test, "doc_id").collect()
    assert all((row.score >= 0.5) == row.toxic for row in found)


def test_labels_of_held_out_documents_say_nothing(spark, insults, scratch):
    """The report gives the same scores when the labels of all held-out documents are turned round."""
    turned = F.when(languages.held_out(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    found = {}
    for name, toxic in (("given", F.col("toxic")), ("turned", turned)):
        insults.select("doc_id", "text").write.parquet(f"{scratch}/{name}/documents.parquet")
        insults.select("doc_id", toxic.alias("toxic")).write.parquet(f"{scratch}/{name}/labels.parquet")
        found[name] = {row.doc_id: row for row in toxicity.document_toxicity(spark, f"{scratch}/{name}").collect()}
    assert len(found["given"]) == insults.count()
    for doc_id, row in found["given"].items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.score == pytest.approx(found["turned"][doc_id].score)


def test_toxic_words_of_a_small_language_are_learned(spark, insults, folder):
    """Made-up texts of a second language, of which only eight toxic ones are there to learn from."""
    draw = random.Random(7)
    words = ["".join(draw.choice("pqrstuvw") for _ in range(draw.randint(2, 5))) for _ in range(100)]
    rows = []
    for i in range(96):
        text, toxic = draw.choices(words, k=40), int(i % 6 == 0)
        rows.append((10_000 + i, " ".join(text[:20] + ["ijmok"] * toxic + text[20:]), toxic))
    small = spark.createDataFrame(rows, insults.schema)
    learn, test = insults.union(small.where("doc_id < 10048")), small.where("doc_id >= 10048")
    model = toxicity.learn_toxicity(learn.select("doc_id", "text"), learn.select("doc_id", "toxic"), folder)
    assert set(model.scores) == {"grobnik", "zlurp", "vexnog", "ijmok"}
    found = toxicity.score_toxicity(test.drop("toxic"), model).join(test, "doc_id").collect()
    assert all((row.score >= 0.5) == row.toxic for row in found)


def odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=6).round(2)], i) for i in range(400)]
    rows += [(400 + i, rows[i][1], 0) for i in range(20)] + [(5, rows[5][1], 1)]
    rows += [(500, None, 0), (510, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (520, [float("nan")] * 6, 0), (None, [1.0] * 6, 0),
             (530, [float("inf")] + [0.0] * 5, 0), (540, [0.0] * 6, 0), (550, [], 0), (560, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, size int")


def by_hand(rows, every, k, whole):
    vectors = {row.vec_id: np.array(row.embedding, float) for row in rows if row.vec_id is not None and row.embedding
               and None not in row.embedding and np.isfinite(row.embedding).all() and (whole or any(row.embedding))}
    vectors = {i: np.floor(256 * v) if whole else v for i, v in vectors.items()}
    for i, query in vectors.items():
        if i % every == 0:
            scored = sorted((-(query * v).sum(), j) for j, v in vectors.items() if j != i and len(v) == len(query))
            yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(scored[:k], 1))


@pytest.mark.parametrize("whole", [True, False])
def test_searches_equal_all_pairs(spark, folder, whole):
    vectors = odd_vectors(spark)
    run = kd_search.exact_top_k if whole else vp_search.near_neighbours
    options = {} if whole else {"relaxation": 1.0}
    found = run(vectors, 10, 7, folder, **options).collect()
    expected = sorted(by_hand(vectors.collect(), 10, 7, whole))
    assert [row[:3] for row in sorted(map(tuple, found))] == [row[:3] for row in expected]
    assert np.allclose([row[3] for row in sorted(map(tuple, found))], [row[3] for row in expected], atol=1e-12)
    assert run(vectors.where("false"), 10, 7, f"{folder}/none").count() == 0


@pytest.mark.parametrize("tree", [kd_search.KD_TREE, vp_search.vp_tree()])
def test_many_shards_and_leaves(spark, folder, tree):
    """Clustered vectors in many small shards: the k-th score of the home shard goes to the others."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(15, 8)) * 4
    rows = [(i, (centres[i % 15] + draw.normal(size=8) * 0.2).tolist()) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = search(vectors.where(usable(F.col("vector"))), F.col("vec_id") % 100 == 0, 5, tree, folder,
                   shard_rows=200).collect()
    points = np.array([row[1] for row in rows])
    hits = 0
    for query in range(0, 3000, 100):
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:5]) & {row.vec_id for row in found if row.query_id == query})
    assert len(found) == 150 and hits >= (150 if tree is kd_search.KD_TREE else 135)


@pytest.mark.parametrize("tree", [kd_search.KD_TREE, vp_search.vp_tree(1.0)])
def test_queries_skip_shards_that_cannot_help(tree):
    """Clustered vectors: with its fifth best score known, a query skips most of the other shards, and misses none."""
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(40, 8)) * 4
    points = np.repeat(centres, 50, axis=0) + draw.normal(size=(2000, 8)) * 0.2
    region = shard_search.region_of(shard_search.top_splits(points, 40), points)
    assert np.bincount(region).max() <= 150
    shards = np.unique(region)
    outlines = np.array([tree.outline(points[region == shard]) for shard in shards])
    scores = points @ points.T
    floor = np.array([np.sort(row[region == own])[-5] for row, own in zip(scores, region)])
    asked = pa.RecordBatch.from_pydict({
        "size": pa.array([8] * 2000, pa.int32()), "region": pa.array(region, pa.int32()), "part": pa.array([0] * 2000, pa.int32()),
        "id": range(2000), "vector": points.tolist(), "floor": floor})
    sent = shard_search._sent({8: (shards, np.zeros(len(shards), int), outlines)}, tree.reach)([asked])
    visits = {(i, shard) for batch in sent for i, shard in zip(*(batch.column(name).to_pylist() for name in ("id", "region")))}
    assert len(visits) < 2000 * len(shards) / 2
    better = {(int(i), int(region[j])) for i, j in np.argwhere(scores > floor[:, None] + 1e-9) if region[i] != region[j]}
    assert better <= visits


def test_equal_vectors_fill_several_shards(spark, folder):
    """No split can part them, so they are dealt out by vec_id and all are still searched."""
    vectors = spark.range(500).selectExpr("id AS vec_id", "array(1D, 2D) AS vector")
    found = shard_search.search(vectors, F.col("vec_id") % 100 == 7, 3, kd_search.KD_TREE, folder, shard_rows=50).collect()
    assert sorted((row.query_id, row["rank"], row.vec_id) for row in found) == [
        (query, rank, rank - 1) for query in (7, 107, 207, 307, 407) for rank in (1, 2, 3)]
