"""Approximate nearest neighbours by stable projections, a kd-tree and a chi-square stopping test.

Vectors are projected on a few Gaussian directions.  The squared projected
distance of two vectors, divided by their squared distance, follows a chi-square
distribution, so points that are far apart in the projection are seldom near.  A
kd-tree, fitted on a bounded sample, deals all projected vectors into cells.
Each query visits cells in the order of their projected distance and compares
its vector with every vector there.  It stops when the next cell is so far that
a vector nearer than the neighbours found would lie there with a probability of
at most ``1 - CONFIDENCE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.distributions import chi2_sf
from tablecraft.llm.common import stored
from tablecraft.session import ship_package

NEIGHBOURS = 10
DIRECTIONS = 8
CONFIDENCE = 0.95
SEED = 12
# Vectors that one comparison holds in memory, and about the number in a cell.
BLOCK = 8192
# Queries compared at a time.
SLICE = 256
# The tree is fitted on about this many vectors; all are indexed.
SAMPLE = 65_536
DEEPEST = 12
# Each round visits this many times as many cells as all rounds before.
GROWTH = 8


class Tree(NamedTuple):
    """A balanced kd-tree: axis and cut of each inner node in heap order, and the box of each cell."""

    directions: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        points, node = vectors @ self.directions, np.zeros(len(vectors), dtype=np.int64)
        while len(node) and node[0] < len(self.axes):
            right = points[np.arange(len(points)), self.axes[node]] > self.cuts[node]
            node = 2 * node + 1 + right
        return node - len(self.axes)

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """From each projected vector to the box of each cell."""
        points, squares = (vectors @ self.directions).T[:, :, None], np.zeros((len(vectors), len(self.low)))
        for point, low, high in zip(points, self.low.T, self.high.T):
            squares += np.square(np.maximum(np.maximum(low - point, point - high), 0))
        return squares


def fit_tree(sample: np.ndarray, depth: int, seed: int = SEED) -> Tree:
    """Halve the projected sample ``depth`` times, each part along the axis where it is widest."""
    directions = np.random.default_rng(seed).standard_normal((sample.shape[1], DIRECTIONS))
    axes, cuts = [], []
    parts = [(sample @ directions, np.full(DIRECTIONS, -np.inf), np.full(DIRECTIONS, np.inf))]
    for _ in range(depth):
        halves = []
        for points, low, high in parts:
            axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            right, below, above = points[:, axis] > cut, high.copy(), low.copy()
            below[axis], above[axis] = min(high[axis], cut), max(low[axis], cut)
            halves += [(points[~right], low, below), (points[right], above, high)]
            axes.append(axis)
            cuts.append(cut)
        parts = halves
    return Tree(directions, np.array(axes, dtype=np.int64), np.array(cuts),
                np.array([low for _, low, _ in parts]), np.array([high for _, _, high in parts]))


def stopping_ratio(confidence: float = CONFIDENCE) -> float:
    """Squared projected over squared true distance that only ``1 - confidence`` of pairs exceed."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_sf(middle, DIRECTIONS) > 1 - confidence else (low, middle)
    return high


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """``vec_id, vector`` of the rows that take part, and their number.

    Vectors that are null, zero or hold null or non-finite components take no part,
    nor do those of another length than most have, nor rows without an id.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    good = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(column, lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col(column).alias("vector"))
    length = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return (good.where(F.size("vector") == length[0]), length[1]) if length else (good, 0)


def nearest_in_block(ids: np.ndarray, block: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` nearest of the block (its own id left out): query, ids and distances.

    One matrix product finds who can be among them; their distances are then
    taken from the differences, so equal vectors are exactly equally far.
    """
    rough = np.square(queries).sum(axis=1)[:, None] + np.square(block).sum(axis=1) - 2 * queries @ block.T
    rough[query_ids[:, None] == ids] = np.inf
    slack = 1e-9 * (np.square(block).sum(axis=1).max() + np.square(queries).sum(axis=1).max())
    last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    for i, query in enumerate(queries):
        near = np.flatnonzero((rough[i] <= last[i] + slack) & (rough[i] < np.inf))
        distance = np.sqrt(np.square(block[near] - query).sum(axis=1))
        order = np.lexsort((ids[near], distance))[:k]
        yield int(query_ids[i]), ids[near][order], distance[order]


def _compare(k: int):
    """Compare queries with the block of vectors that comes before them in the sorted stream."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts, block = None, [], [], None
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "asks")])
            own, vectors = batch["id"].to_numpy(), _matrix(batch)
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            found = []
            for a, b in zip(bounds, bounds[1:]):
                if current != tuple(keys[a, :2]):
                    current, ids, parts, block = tuple(keys[a, :2]), [], [], None
                if not keys[a, 2]:
                    ids.append(own[a:b])
                    parts.append(vectors[a:b])
                elif parts:
                    block = np.concatenate(parts) if block is None else block
                    for at in range(a, b, SLICE):
                        end = min(b, at + SLICE)
                        found += nearest_in_block(np.concatenate(ids), block, own[at:end], vectors[at:end], k)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                pa.array(np.concatenate([i for _, i, _ in found] or [np.empty(0, np.int64)])),
                pa.array(np.concatenate([d for _, _, d in found] or [np.empty(0)]))], ["query_id", "vec_id", "score"])

    return compare


def _next_cells(tree: Tree, ratio: float, seen: int, until: int):
    """The cells at places ``seen`` to ``until`` of each query's order, as far as the stopping test lets it go."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            distances = tree.squared_distances(_matrix(batch))
            order = np.argsort(distances, axis=1, kind="stable")[:, seen:until]
            reach = ratio * np.square(batch["farthest"].to_numpy())
            row, place = np.nonzero(np.take_along_axis(distances, order, axis=1) <= reach[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(order[row, place]), batch["query_id"].take(pa.array(row)), batch["vector"].take(pa.array(row))],
                ["cell", "id", "vector"])

    return choose


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, column: str = "embedding",
                    confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    Both tables have ``vec_id`` and the vectors in ``column``; other columns are
    not read.  ``score`` is the Euclidean distance in double precision; ties go to
    the smaller ``vec_id``.  A query's own id is no neighbour; fewer rows than ``k``
    come back where there are fewer candidates.  Candidates that repeat an
    id are separate rows; queries that repeat one are searched once.  See ``usable_vectors`` for rows that take no part; without
    queries or candidates the result is empty.

    A cell crowded by like vectors is dealt into several blocks, so none outgrows
    a task.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good, n = usable_vectors(vectors, column)
    asked = usable_vectors(queries, column)[0].dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    element = good.schema["vector"].dataType.elementType.simpleString()
    depth = min(max(int(np.ceil(np.log2(max(n, 1) / BLOCK))), 0), DEEPEST)
    sample = good.sample(min(1.0, SAMPLE / max(n, 1)), seed=SEED).select("vector").limit(2 * SAMPLE).toArrow()
    length = len(sample["vector"][0]) if len(sample) else 1
    tree = fit_tree(sample["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, length), depth)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(tree.cells(_matrix(batch))), batch["vec_id"], batch["vector"]],
                                             ["cell", "id", "vector"])

    row = f"cell long, id long, vector array<{element}>"
    index = stored(good.mapInArrow(assign, row), "vector-cells")
    sizes = index.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))  # a row per cell, 2^DEEPEST at most
    dealt = index.join(F.broadcast(sizes), "cell").select(
        "cell", (F.monotonically_increasing_id() % F.col("parts")).alias("part"), F.lit(False).alias("asks"), "id", "vector")
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    seen, until, ratio = 0, 1, stopping_ratio(confidence)
    while seen < 2**depth:
        farthest = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).alias("farthest"))
        reach = asked.join(farthest, "query_id", "left").withColumn("farthest", F.coalesce("farthest", F.lit(float("inf"))))
        visits = stored(reach.mapInArrow(_next_cells(tree, ratio, seen, until), row), "visits")
        visited = visits.select("cell").distinct()
        if visits.isEmpty():
            break
        questions = visits.join(F.broadcast(sizes), "cell").select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "id", "vector")
        both = dealt.join(F.broadcast(visited), "cell", "left_semi").unionByName(questions)
        compared = both.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks").mapInArrow(
            _compare(k), "query_id long, vec_id long, score double")
        found = stored(found.unionByName(compared).withColumn("place", F.row_number().over(best))
                       .where(F.col("place") <= k).drop("place"), "neighbours")
        seen, until = until, until * GROWTH
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")


def stored_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth stored embedding."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
