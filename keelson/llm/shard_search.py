"""Top-k inner-product search of a query set over sharded vectors.

Shards are regions of space with a bounded number of vectors each, cut along
the top splits of a tree that is learned on a sample.  The vectors stay in
their shard and the queries travel: a query first searches the shard it lies
in, and the k-th score found there decides which other shards can still hold
something better.  Only those are visited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.llm.frames import saved

SHARD_ROWS = 16384
SAMPLE_ROWS = 16384
LEAF_ROWS = 256

# What an index gives for a set of points and queries: the points of each leaf,
# and per query and leaf the highest inner product that the leaf can hold.
Index = Callable[[np.ndarray, np.ndarray], tuple[list[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class Tree:
    """How one kind of tree searches a shard, and what it tells about a shard as a whole.

    ``outline`` sums up a set of points in one row of numbers.  ``reach``
    takes outlines and queries and gives the highest inner product that each
    query (row) may find in each outlined set (column).
    """

    index: Index
    outline: Callable[[np.ndarray], np.ndarray]
    reach: Callable[[np.ndarray, np.ndarray], np.ndarray]


# A split of space: component, highest value on the left side, and both sides; a number names a region.
Split = tuple[int, float, "Split | int", "Split | int"]


def usable(vector: Column) -> Column:
    """True for a vector with components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))),
                      F.lit(False))


def best_first(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray,
               k: int, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, ids and scores of each query's ``k`` best points at or above its ``floor``.

    All queries move together: in each round a query opens its most promising
    leaf that is left, and it stops once no leaf can reach its k-th score.
    Scores are taken anew for the points found, in one fixed order of
    summation, so equal vectors tie exactly.
    """
    leaves, bounds = index(points, queries)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scale = np.linalg.norm(queries, axis=1) * max(np.linalg.norm(points, axis=1).max(initial=0), 1e-300)
    slack = 1e-9 * scale
    best = np.repeat(floor[:, None], k, axis=1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for turn in range(len(leaves)):
        leaf = order[:, turn]
        alive = np.flatnonzero(bounds[np.arange(len(queries)), leaf] + slack >= best[:, 0])
        if not len(alive):
            break
        for number in np.unique(leaf[alive]):
            rows, inside = alive[leaf[alive] == number], leaves[number]
            scores = queries[rows] @ points[inside].T
            scores[own[rows][:, None] == ids[inside]] = -np.inf
            row, column = np.nonzero(scores >= np.maximum(best[rows, :1] - slack[rows, None], -1e308))
            found.append((rows[row], inside[column], scores[row, column]))
            best[rows] = np.partition(np.concatenate([best[rows], scores], axis=1), -k, axis=1)[:, -k:]
    if not found:
        return np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
    query, point, score = (np.concatenate(parts) for parts in zip(*found))
    near = score >= best[query, 0] - slack[query]
    query, point = query[near], point[near]
    score = (queries[query] * points[point]).sum(axis=1)
    sort = np.lexsort((ids[point], -score, query))
    query, point, score = query[sort], point[sort], score[sort]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], ids[point[place < k]], score[place < k]


def top_splits(points: np.ndarray, regions: int, first: int = 0) -> Split | int:
    """Cut the space at medians of the widest sides into about ``regions`` parts, numbered from ``first``."""
    if regions < 2 or len(points) < 2:
        return first
    side = int(np.argmax(points.max(axis=0) - points.min(axis=0)))
    values = np.sort(points[:, side])
    at = float(values[(len(values) - 1) // 2])
    left = points[:, side] <= at
    if left.all():
        return first
    half = regions // 2
    return side, at, top_splits(points[left], half, first), top_splits(points[~left], regions - half, first + half)


def region_of(splits: Split | int, points: np.ndarray) -> np.ndarray:
    """The number of the region that each point lies in."""
    found, open_ = np.zeros(len(points), np.int32), [(splits, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        if isinstance(node, int):
            found[rows] = node
            continue
        side, at, left, right = node
        inside = points[rows, side] <= at
        open_ += [(left, rows[inside]), (right, rows[~inside])]
    return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _by_size(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        part = batch.filter(pa.array(sizes == size))
        yield size, part, _matrix(part.column(column))


_PLACED = "size int, region int, vec_id long, vector array<double>"
_SENT = "size int, region int, part int, asks boolean, id long, vector array<double>, floor double"
_FOUND = "query_id long, vec_id long, score double, size int, region int, part int, outline array<double>"


def _placed(splits: dict[int, Split | int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part, points in _by_size(batch, "vector"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("size"), pa.array(region_of(splits.get(size, 0), points)), part.column("vec_id"),
                     part.column("vector")], ["size", "region", "vec_id", "vector"])

    return run


def _sent(shards: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], reach: Callable):
    """Each query once for every other shard that may hold more than its k-th score so far."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part, queries in _by_size(batch, "vector"):
                region, number, outlines = shards[size]
                floor = part.column("floor").to_numpy()
                slack = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(outlines).max()
                home = part.column("region").to_numpy(), part.column("part").to_numpy()
                for shard in range(len(region)):
                    bound = reach(outlines[shard:shard + 1], queries)[:, 0]
                    goes = (bound + slack >= floor) & ((home[0] != region[shard]) | (home[1] != number[shard]))
                    if goes.any():
                        own = part.filter(pa.array(goes))
                        yield pa.RecordBatch.from_arrays(
                            [own.column("size"), pa.array(np.full(len(own), region[shard], np.int32)),
                             pa.array(np.full(len(own), number[shard], np.int32)), pa.array(np.ones(len(own), bool)),
                             own.column("id"), own.column("vector"), own.column("floor")],
                            ["size", "region", "part", "asks", "id", "vector", "floor"])

    return run


def _visited(k: int, tree: Tree):
    """Search shards whose rows arrive together, the vectors before the queries; the queries pass in batches."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, ids, vectors, points = None, [], [], None
        for batch in batches:
            key = np.column_stack([batch.column(name).to_numpy() for name in ("size", "region", "part")])
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, len(key)]):
                if here != tuple(key[low]):
                    if vectors:
                        yield outlined(here, np.concatenate(vectors))
                    here, ids, vectors, points = tuple(key[low]), [], [], None
                part = batch.slice(low, high - low)
                numbers, values = part.column("id").to_numpy(), _matrix(part.column("vector"))
                if not asks[low]:
                    ids.append(numbers)
                    vectors.append(values)
                elif vectors:
                    if points is None:
                        points, known = np.concatenate(vectors), np.concatenate(ids)
                    query, found, score = best_first(points, known, values, numbers, part.column("floor").to_numpy(), k, tree.index)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[query]), pa.array(found), pa.array(score),
                         *(pa.nulls(len(query), pa.int32()) for _ in range(3)), pa.nulls(len(query), pa.list_(pa.float64()))],
                        names)
        if vectors:
            yield outlined(here, np.concatenate(vectors))

    def outlined(here: tuple, points: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.float64()),
             *(pa.array([int(number)], pa.int32()) for number in here),
             pa.array([tree.outline(points).tolist()], pa.list_(pa.float64()))], names)

    names = ["query_id", "vec_id", "score", "size", "region", "part", "outline"]
    return run


def search(vectors: DataFrame, queries: Column, k: int, tree: Tree, folder: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other vectors of every query.

    ``vectors`` has ``vec_id`` and ``vector`` (array<double>, see
    :func:`usable`); ``queries`` tells which rows are queries.  Ties go to the
    smaller vec_id.  Rows that share a vec_id are one vector; a null vec_id
    takes no part.  Vectors are compared with those of their own length.

    A region that holds more than ``shard_rows`` vectors, because many are
    equal, is dealt out over several shards by vec_id.  The driver gets one
    row per shard.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = saved(vectors.withColumn("size", F.size("vector")), f"{folder}/vectors")
    sizes = {row["size"]: row["count"] for row in vectors.groupBy("size").count().where(F.col("count") > shard_rows).collect()}
    splits: dict[int, Split | int] = {}
    if sizes:
        drawn = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(sum(sizes.values()))) < SAMPLE_ROWS
        sample = defaultdict(list)
        for row in vectors.where(F.col("size").isin([*sizes]) & drawn).select("size", "vector").collect():
            sample[row.size].append(row.vector)
        splits = {size: top_splits(np.array(found), -(-sizes[size] // shard_rows)) for size, found in sample.items()}

    placed = vectors.mapInArrow(_placed(splits), _PLACED)
    placed = saved(placed, f"{folder}/placed")
    parts = placed.groupBy("size", "region").agg(F.ceil(F.count("*") / (2 * shard_rows)).alias("parts"))
    placed = placed.join(F.broadcast(parts), ["size", "region"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    floor = F.lit(float("-inf"))
    points = placed.select("size", "region", "part", F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "vector", floor.alias("floor"))
    asked = placed.where(queries).select("size", "region", "part", F.lit(True).alias("asks"), F.col("vec_id").alias("id"), "vector")

    def visit(questions: DataFrame, name: str) -> DataFrame:
        place = ["size", "region", "part"]
        rows = points.union(questions).repartition(*place).sortWithinPartitions(*place, "asks")
        return saved(rows.mapInArrow(_visited(k, tree), _FOUND), f"{folder}/{name}")

    home = visit(asked.withColumn("floor", floor), "home")
    found = home.where("query_id is not null")
    shards = defaultdict(list)
    for row in home.where("query_id is null").select("size", "region", "part", "outline").collect():
        shards[row.size].append((row.region, row.part, row.outline))
    if any(len(rows) > 1 for rows in shards.values()):
        outlines = spark.sparkContext.broadcast({
            size: tuple(np.array(column) for column in zip(*rows)) for size, rows in shards.items()})
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        waiting = asked.join(floors, asked["id"] == floors["query_id"], "left").select(*asked.columns, F.coalesce("floor", floor).alias("floor"))
        sent = waiting.mapInArrow(lambda batches: _sent(outlines.value, tree.reach)(batches), _SENT)
        found = found.union(visit(sent, "others").where("query_id is not null"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
