"""The vectors with the largest inner products to many given ones, without comparing each with each.

Vectors are placed so that a larger inner product is a smaller distance, then projected to a few dimensions
by random normal (2-stable) numbers: a projected squared distance is the true one times a chi-square variable.
A k-d tree over the projections gives candidates nearest first, and each is verified on the original
vectors, until anything that follows is too far out to be a neighbour with more than a small probability.

The upper levels of the tree deal the vectors out into blocks of bounded size, one task each. A query first
searches its own block, then only those that its neighbours so far don't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.llm.workspace import read_corpus, stored

#: Projected dimensions; the chi-square formula below needs an even number.
DIMENSIONS = 8
#: Vectors in a block, in a leaf of its tree, and queries compared with them at once.
BLOCK_ROWS, LEAF_ROWS, QUERY_ROWS = 16_384, 64, 256
#: The upper levels of the tree are fitted on at most about so many vectors, and end in so many cells.
SAMPLE_ROWS, MAX_CELLS = 65_536, 4_096
#: Chance that the search meets a neighbour before it stops.
CONFIDENCE = 0.97


def chi_square_bound(confidence: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable stays below with the given probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if 1 - above < confidence else (low, middle)
    return high


@dataclass(frozen=True)
class Splits:
    """A k-d tree of equal depth everywhere: node i splits its points at ``cut[i]`` on ``axis[i]``."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, depth: int) -> Splits:
        """Split each node at the median of its widest axis."""
        axis, cut = np.zeros(1 << depth, int), np.full(1 << depth, np.inf)
        members = {1: points}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            if len(own):
                axis[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
                cut[node] = np.median(own[:, axis[node]])
            right = own[:, axis[node]] > cut[node]
            members[2 * node], members[2 * node + 1] = own[~right], own[right]
        return Splits(depth, axis, cut)

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        node, rows = np.ones(len(points), int), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axis[node]] > self.cut[node])
        return node - (1 << self.depth)

    def regions(self) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every leaf."""
        low, high = np.full((2 << self.depth, DIMENSIONS), -np.inf), np.full((2 << self.depth, DIMENSIONS), np.inf)
        for node in range(1, 1 << self.depth):
            for child in (2 * node, 2 * node + 1):
                low[child], high[child] = low[node], high[node]
            high[2 * node, self.axis[node]] = low[2 * node + 1, self.axis[node]] = self.cut[node]
        return low[1 << self.depth:], high[1 << self.depth:]


def squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from every point to every box; 0 inside."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - p, p - high[:, axis]), 0) ** 2
    return total


@dataclass(frozen=True)
class Space:
    """How vectors become points: ``longest`` is the largest norm of all vectors."""

    width: int
    longest: float
    confidence: float = CONFIDENCE

    def project(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Projections of vectors, or of queries, in the space where the largest inner product is nearest."""
        directions = np.random.default_rng(20240517).standard_normal((self.width + 1, DIMENSIONS))
        lift = 0 if queries else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))[:, None]
        return vectors @ directions[:-1] + lift * directions[-1]

    def reach(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Squared projected distance beyond which no score above ``least`` is to be expected."""
        distance = np.maximum(self.longest**2 + (queries**2).sum(axis=1) - 2 * least, 0)
        return chi_square_bound(self.confidence) * distance + 1e-9 * self.longest**2


class BlockIndex:
    """A k-d tree over one block of vectors."""

    def __init__(self, space: Space, ids: np.ndarray, vectors: np.ndarray):
        points = space.project(vectors, queries=False)
        splits = Splits.fit(points, max(0, math.ceil(math.log2(len(points) / LEAF_ROWS))))
        leaf = splits.place(points)
        self.order = np.argsort(leaf, kind="stable")
        self.space, self.ids, self.vectors = space, ids[self.order], vectors[self.order]
        self.starts = np.flatnonzero(np.diff(leaf[self.order], prepend=-1))
        self.ends = np.append(self.starts[1:], len(ids))
        self.low, self.high = (f.reduceat(points[self.order], self.starts) for f in (np.minimum, np.maximum))

    def search(self, queries: np.ndarray, least: np.ndarray, k: int, own: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, (ids, scores) of up to ``k`` neighbours that score at least ``least``, best first.

        ``own`` names the row of the block that each query is itself.
        """
        for start in range(0, len(queries), QUERY_ROWS):
            part = slice(start, start + QUERY_ROWS)
            scores, bounds = self._verify(queries[part], least[part], k, None if own is None else own[part])
            for row in range(len(scores)):
                near = np.flatnonzero((scores[row] >= bounds[row] - 1e-9) & (scores[row] > -np.inf))
                # Equal vectors get equal scores here, whatever their place in the block.
                exact = (self.vectors[near] * queries[start + row]).sum(axis=1)
                best = np.lexsort((self.ids[near], -exact))[:k]
                yield self.ids[near[best]], exact[best]

    def _verify(self, queries: np.ndarray, least: np.ndarray, k: int, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Scores with the vectors of the nearest leaves, as many as the stopping test asks for."""
        gaps = squared_gaps(self.space.project(queries, queries=True), self.low, self.high)
        nearest = np.argsort(gaps, axis=1, kind="stable")
        rank = np.empty_like(nearest)
        np.put_along_axis(rank, nearest, np.arange(nearest.shape[1])[None], axis=1)
        scores, least = np.full((len(queries), len(self.ids)), -np.inf), least.copy()
        done, step = 0, 8
        while done < len(self.starts):
            wanted = (rank >= done) & (rank < done + step) & (gaps <= self.space.reach(queries, least)[:, None])
            if not wanted.any():
                break
            for leaf in np.flatnonzero(wanted.any(axis=0)):
                rows, columns = np.flatnonzero(wanted[:, leaf]), slice(self.starts[leaf], self.ends[leaf])
                scores[rows, columns] = queries[rows] @ self.vectors[columns].T
            if own is not None:
                scores[np.arange(len(queries)), own] = -np.inf
            if scores.shape[1] >= k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            done, step = done + step, step * 2
        return scores, least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """The pieces of each block, from batches sorted by block and then by ``visits``."""

    def pieces():
        for batch in batches:
            if batch.num_rows:
                block, visits = batch["block"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(visits.astype(int)) != 0)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(block)]):
                    yield batch.slice(start, end - start)

    return groupby(pieces(), key=lambda piece: piece["block"][0].as_py())


def _index(space: Space, pieces: list[pa.RecordBatch]) -> BlockIndex:
    return BlockIndex(space, np.concatenate([p["vec_id"].to_numpy() for p in pieces]), np.concatenate([_matrix(p["embedding"]) for p in pieces]))


def _hits(queries: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row for each neighbour found of each query."""
    ids, scores = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
    owners = np.repeat(queries, [len(own) for own, _ in found])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (owners.astype(int), ids.astype(int), scores)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """For each vector that ``asked`` selects, its ``k`` neighbours among all others: largest inner product first.

    Takes ``vec_id`` and ``embedding``; ``asked`` is a condition on them; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, the inner product in double precision; equal scores go by the
    smaller vec_id. Rows without an id, and vectors that are null, empty, zero, not of the commonest length, or
    hold null or non-finite parts, take no part. Each neighbour is found with a probability of at
    least ``confidence``, and a query gets fewer than ``k`` only where the table has no more.
    """
    spark = vectors.sparkSession
    size = F.size("embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = vectors.select("vec_id", "embedding", F.coalesce(asked, F.lit(False)).alias("asked")).where(
        F.col("vec_id").isNotNull() & (size > 0) & finite
    ).withColumn("norm", norm).where("norm > 0")
    count, width, longest = usable.agg(F.count("*"), F.mode(size, deterministic=True), F.max("norm")).first()
    space = Space(width or 1, longest or 1.0, confidence)
    usable = usable.where(size == F.lit(space.width)).drop("norm")

    # The upper levels of the tree, and the cell of every vector.
    depth = max(0, min(math.ceil(math.log2(max(count, 1) / BLOCK_ROWS)), int(math.log2(MAX_CELLS))))
    sample = usable.sample(min(1.0, SAMPLE_ROWS / max(count, 1)), seed=1).select("embedding") if depth else usable.select("embedding").limit(0)

    def project(batches):
        for batch in batches:
            found = space.project(_matrix(batch["embedding"]), queries=False)
            yield pa.RecordBatch.from_pydict({"point": pa.array(found.tolist(), pa.list_(pa.float64()))})

    fitted = [row.point for row in sample.mapInArrow(project, "point array<double>").collect()]
    splits = Splits.fit(np.array(fitted).reshape(-1, DIMENSIONS), depth)

    def place(batches):
        for batch in batches:
            cell = splits.place(space.project(_matrix(batch["embedding"]), queries=False)) if batch.num_rows else []
            yield batch.append_column("cell", pa.array(cell, pa.int32()))

    placed = stored(usable.mapInArrow(place, T.StructType([*usable.schema.fields, T.StructField("cell", T.IntegerType())])), "neighbour-cells")

    # A cell that holds too much, such as many equal vectors, becomes several blocks.
    blocks_of = np.zeros(1 << depth, int)
    for cell, n in placed.groupBy("cell").count().collect():
        blocks_of[cell] = math.ceil(n / BLOCK_ROWS)
    first_block = np.cumsum(blocks_of) - blocks_of
    n_blocks = max(1, int(blocks_of.sum()))
    places = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(first_block, np.maximum(blocks_of, 1)))], "cell int, first int, n int")
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "n")).cast("int")
    rows = placed.join(F.broadcast(places), "cell").select(
        block.alias("block"), F.lit(False).alias("visits"), "vec_id", "embedding", "asked", F.lit(None).cast("double").alias("least")
    )
    low, high = (np.repeat(side, blocks_of, axis=0) for side in splits.regions())
    hits = "query_id long, vec_id long, score double"

    def search_own(batches):
        """Neighbours within each query's own block, and visits to the other blocks that may hold nearer ones."""
        for own_block, pieces in _by_block(batches):
            pieces = list(pieces)
            index = _index(space, pieces)
            asking = np.concatenate([p["asked"].to_numpy(zero_copy_only=False) for p in pieces]).astype(bool)
            own = np.flatnonzero(asking[index.order])
            for part in np.split(own, range(QUERY_ROWS, len(own), QUERY_ROWS)):
                queries, ids = index.vectors[part], index.ids[part]
                found = list(index.search(queries, np.full(len(part), -np.inf), k, part))
                batch = _hits(ids, found)
                nothing = [pa.nulls(batch.num_rows, t) for t in (pa.int32(), pa.list_(pa.float64()), pa.float64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *nothing], names=[*batch.schema.names, "block", "embedding", "least"])
                least = np.array([scores[-1] if len(scores) == k else -np.inf for _, scores in found])
                near = squared_gaps(space.project(queries, queries=True), low, high) <= space.reach(queries, least)[:, None]
                near[:, own_block] = False
                query, block = np.nonzero(near)
                vectors = pa.ListArray.from_arrays(np.arange(len(query) + 1) * space.width, queries[query].ravel())
                nothing = [pa.nulls(len(query), pa.int64()), pa.nulls(len(query), pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), *nothing, pa.array(block, pa.int32()), vectors, pa.array(least[query])],
                    names=["query_id", "vec_id", "score", "block", "embedding", "least"],
                )

    def search_others(batches):
        """Neighbours of visiting queries; the rows of a block come before its visitors."""
        for _, pieces in _by_block(batches):
            own, index = [], None
            for piece in pieces:
                if not piece["visits"][0].as_py():
                    own.append(piece)
                    continue
                index = index or _index(space, own)
                yield _hits(piece["vec_id"].to_numpy(), list(index.search(_matrix(piece["embedding"]), piece["least"].to_numpy(), k)))

    dealt = lambda df: df.repartitionById(n_blocks, F.col("block")).sortWithinPartitions("block", "visits")
    first = stored(dealt(rows).mapInArrow(search_own, f"{hits}, block int, embedding array<double>, least double"), "neighbours-own-block")
    visitors = first.where("block IS NOT NULL").select(
        "block", F.lit(True).alias("visits"), F.col("query_id").alias("vec_id"), "embedding", F.lit(False).alias("asked"), "least"
    )
    others = dealt(rows.withColumn("embedding", F.col("embedding").cast("array<double>")).union(visitors)).mapInArrow(search_others, hits)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    every = first.where("block IS NULL").select("query_id", "vec_id", "score").union(others)
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(read_corpus(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
