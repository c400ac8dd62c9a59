"""Exact top-k search with a KD-tree per shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.shard_search import LEAF_ROWS, Tree, search, usable
from keelson.session import run_dir


def kd_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """The rows of each leaf: boxes are halved at the median of their widest side."""
    open_, leaves = [np.arange(len(points))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        inside = points[rows]
        side = np.argmax(inside.max(axis=0) - inside.min(axis=0))
        order = np.argpartition(inside[:, side], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def kd_index(points: np.ndarray, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Leaves with the highest inner product of each query with their tight bounding boxes.

    A box never promises more than the one around it, so opening leaves by
    their bounds is the order of a best-first descent from the root.
    """
    leaves = kd_leaves(points)
    return leaves, most_in_boxes(np.array([bounding_box(points[rows]) for rows in leaves]), queries)


def bounding_box(points: np.ndarray) -> np.ndarray:
    """The lowest values of all components, then the highest."""
    return np.concatenate([points.min(axis=0), points.max(axis=0)])


def most_in_boxes(boxes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The highest inner product of each query with a point of each box."""
    low, high = np.split(boxes, 2, axis=1)
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


KD_TREE = Tree(kd_index, bounding_box, most_in_boxes)


def exact_top_k(embeddings: DataFrame, every: int, k: int, folder: str) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for each row whose vec_id ``every`` divides.

    Components x count as floor(256 * x).  Scores are exact while they stay
    below 2 ** 53.  Vectors that are null or hold a null or non-finite
    component take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = embeddings.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    found = search(vectors, F.col("vec_id") % every == 0, k, KD_TREE, folder)
    return found.withColumn("score", F.col("score").cast("long"))


def embedding_exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 50, 5, run_dir(spark, "exact-search"))
