"""Similarity join, as-of join and the incremental report against brute force and their laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators.as_of import with_state_as_of
from keelson.operators.similarity import most_similar
from keelson.plans import report_update
from keelson.plans.summary import counted_measures, report_from_measures, summary_metrics
from keelson.sources.tables import read_table


def triples(name: str) -> set[str]:
    padded = f" {name} "
    return {padded[i:i + 3] for i in range(len(name))}


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_most_similar_equals_all_pairs(spark, least):
    draw = random.Random(3)
    words = ["maersk", "ever", "star", "é", "x", "sea", "ocean star", "given", "aa aa"]
    left, right = ({" ".join(draw.choices(words, k=draw.randint(1, 3))) for _ in range(60)} for _ in range(2))
    expected = {}
    for name in left:
        alike = {other: len(triples(name) & triples(other)) / len(triples(name) | triples(other)) for other in right}
        best = max(alike.values())
        if best >= least:
            expected[name] = best, sorted(other for other, value in alike.items() if value == best)
    frame = lambda names: spark.createDataFrame([(name,) for name in names], "name string")
    found = most_similar(frame(left), frame(right), least).collect()
    assert {row.name: (row.similarity, sorted(row.matches)) for row in found} == expected


def test_state_as_of_equals_a_search_per_event(spark):
    """One key has most rows; states can share a time, and lie slots before the event."""
    draw, start = random.Random(5), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda: start + dt.timedelta(hours=draw.randint(0, 9000))
    key = lambda: draw.choice(["hot"] * 6 + ["a", "b", None])
    events = [(i, key(), draw.choice([at(), at(), at(), None])) for i in range(300)]
    states = [(key(), at(), i, draw.choice(["x", None])) for i in range(80)]
    states += [(k, t, i + 100, "tie") for k, t, i, _ in states[::4]]
    found = with_state_as_of(spark.createDataFrame(events, "id long, k string, at timestamp"),
                             spark.createDataFrame(states, "k string, since timestamp, rank long, value string"),
                             "k", "at", "since", ["rank"], slot_days=10)
    expected = {}
    for i, k, time in events:
        before = [s for s in states if k is not None and time is not None and s[0] == k and s[1] <= time]
        expected[i] = max(before, key=lambda s: (s[1], s[2]), default=(None,) * 4)[2]
    assert {row.id: row.state and row.state["rank"] for row in found.collect()} == expected


def test_report_updates_in_steps_end_in_the_same_report(spark, sf_small):
    """Half of the saved detail becomes the other half, at once and in three updates."""
    detail = read_table(spark, sf_small, "detail_export")
    part = F.pmod(F.xxhash64("imo_no"), F.lit(4))
    stages = [report_update.counted_rows(detail.where(part.isin(parts))) for parts in ([0, 1], [0, 1, 2], [1, 2], [2, 3])]
    measures = counted_measures(stages[0])
    at_once = report_update.updated_measures(measures, report_update.changed_rows(stages[0], stages[-1]))
    for old, new in zip(stages, stages[1:]):
        measures = report_update.updated_measures(measures, report_update.changed_rows(old, new))
    rows = lambda df: sorted(df.collect(), key=str)
    expected = rows(summary_metrics(detail.where(part.isin([2, 3]))))
    assert expected and rows(report_from_measures(measures)) == expected == rows(report_from_measures(at_once))


def test_an_unchanged_detail_changes_nothing(spark, sf_small):
    counted = report_update.counted_rows(read_table(spark, sf_small, "detail_export"))
    assert report_update.changed_rows(counted, counted).isEmpty()
    report = report_from_measures(counted_measures(counted))
    assert report_update.report_changes(report, report).isEmpty()
