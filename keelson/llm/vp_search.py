"""Approximate nearest neighbours with a vantage-point tree per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.shard_search import LEAF_ROWS, Tree, search, usable
from keelson.session import run_dir

RELAXATION = 1.25


def vp_index(points: np.ndarray, queries: np.ndarray, relaxation: float = RELAXATION,
             leaf_rows: int = LEAF_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Leaves of a vantage-point tree with the highest inner product each may hold.

    One further component gives all points the same length, after which the
    nearest point is the one of largest inner product.  By the triangle
    inequality a query is at least as far from a leaf as its distance to a
    vantage point lies outside the leaf's distances from it.  That bound times
    ``relaxation`` decides: 1 searches exactly, more skips leaves whose points
    are probably too far.
    """
    squares = (points ** 2).sum(axis=1)
    longest = squares.max()
    points = np.column_stack([points, np.sqrt(longest - squares)])
    queries = np.column_stack([queries, np.zeros(len(queries))])

    def distances(to: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((queries ** 2).sum(axis=1) + longest - 2 * queries @ to, 0))

    open_, leaves, bounds = [(np.arange(len(points)), np.zeros(len(queries)))], [], []
    while open_:
        rows, bound = open_.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            bounds.append(bound)
            continue
        vantage = points[rows[0]]
        inside = np.linalg.norm(points[rows] - vantage, axis=1)
        order, away = np.argsort(inside, kind="stable"), distances(vantage)
        for half in (order[:len(rows) // 2], order[len(rows) // 2:]):
            apart = np.maximum(away - inside[half].max(), inside[half].min() - away)
            open_.append((rows[half], np.maximum(bound, apart)))
    apart = relaxation * np.array(bounds).T
    return leaves, ((queries ** 2).sum(axis=1)[:, None] + longest - apart ** 2) / 2


def ball(points: np.ndarray) -> np.ndarray:
    """The middle of the points, then how far the farthest lies from it."""
    middle = points.mean(axis=0)
    return np.append(middle, np.linalg.norm(points - middle, axis=1).max())


def most_in_balls(balls: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The highest inner product of each query with a point of each ball."""
    return queries @ balls[:, :-1].T + np.linalg.norm(queries, axis=1)[:, None] * balls[:, -1]


def vp_tree(relaxation: float = RELAXATION) -> Tree:
    """Shards are skipped only if they cannot help; ``relaxation`` applies to the leaves within a shard."""
    return Tree(partial(vp_index, relaxation=relaxation), ball, most_in_balls)


def near_neighbours(embeddings: DataFrame, every: int, k: int, folder: str,
                    relaxation: float = RELAXATION) -> DataFrame:
    """About the ``k`` vectors of largest inner product for each row whose vec_id ``every`` divides.

    Scores are inner products of the given vectors in double precision.
    Vectors that are null or zero, or hold a null or non-finite component,
    take no part.
    """
    given = embeddings.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    vectors = given.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    return search(vectors, F.col("vec_id") % every == 0, k, vp_tree(relaxation), folder)


def embedding_near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return near_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 20, 20,
                           run_dir(spark, "near-neighbours"))
