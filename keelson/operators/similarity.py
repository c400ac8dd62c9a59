"""Similarity join of short texts by the letter triples that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def triples(name: Column) -> Column:
    """The distinct runs of three characters of a text with one space added at each end."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length(name)), lambda i: F.substring(padded, i, F.lit(3))))


def most_similar(left: DataFrame, right: DataFrame, least: float = 0.5) -> DataFrame:
    """For each ``name`` of ``left``, its highest similarity to names of ``right`` and the names that have it.

    Both tables hold distinct, non-empty ``name`` values.  The similarity is
    the number of triples that two names share over the number that either
    has; names without one of at least ``least`` give no row.

    Two names that similar must share one of the few rarest triples of each
    (all but the last ``least`` share of its triples, in order of frequency),
    so only those are join keys and frequent triples never meet.
    """
    sides = left.select("name", F.lit(True).alias("asks")).union(right.select("name", F.lit(False).alias("asks")))
    listed = sides.select("name", "asks", F.explode(triples(F.col("name"))).alias("triple"))
    often = listed.groupBy("triple").agg(F.count("*").alias("often"))
    ranked = listed.join(often, "triple").groupBy("name", "asks").agg(
        F.array_sort(F.collect_list(F.struct("often", "triple"))).alias("ranked"))
    size = F.size("ranked")
    rarest = ranked.select("name", "asks", size.alias("size"), F.explode(F.slice(
        "ranked", F.lit(1), size - F.ceil(size * F.lit(least)).cast("int") + 1)).alias("key"))
    asked = rarest.where("asks").select(F.col("key.triple").alias("triple"), "name", "size")
    known = rarest.where("not asks").select(
        F.col("key.triple").alias("triple"), F.col("name").alias("match"), F.col("size").alias("match_size"))
    fits = (F.col("size") >= F.col("match_size") * least) & (F.col("match_size") >= F.col("size") * least)
    pairs = asked.join(known, "triple").where(fits).select("name", "match").distinct()
    ours, theirs = triples(F.col("name")), triples(F.col("match"))
    shared = F.size(F.array_intersect(ours, theirs))
    scored = pairs.select("name", "match", (shared / (F.size(ours) + F.size(theirs) - shared)).alias("similarity"))
    return (scored.where(F.col("similarity") >= least)
            .groupBy("name", "similarity").agg(F.collect_list("match").alias("matches"))
            .groupBy("name").agg(F.max("similarity").alias("similarity"), F.max_by("matches", "similarity").alias("matches")))
