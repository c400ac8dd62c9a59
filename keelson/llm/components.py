"""Connected components of a graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.frames import saved


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the nodes of ``links`` (``a``, ``b``).

    One step points every node's larger neighbours at the smallest node around
    it, the next does so for the smaller ones; the number of steps grows with
    the logarithm of the graph.  Each round is written below ``folder`` and
    read back, so lineage stays short.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    before, step = None, 0
    links = saved(links.distinct(), f"{folder}/links-{step}")
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low")).distinct()
        before, step = state, step + 1
        links = saved(_small_star(_large_star(links)), f"{folder}/links-{step}")


def _large_star(links: DataFrame) -> DataFrame:
    sides = links.union(links.select("low", "high")).toDF("node", "near")
    roots = sides.groupBy("node").agg(F.min("near").alias("root")).select(
        "node", F.least("node", "root").alias("root"))
    return sides.where("near > node").join(roots, "node").select(
        F.col("near").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    roots = links.groupBy("high").agg(F.min("low").alias("root"))
    return links.join(roots, "high").where("low <> root").select(
        F.col("low").alias("high"), F.col("root").alias("low")).union(roots).distinct()
