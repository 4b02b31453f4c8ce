"""Near-duplicate vectors by comparing each with each.

Vectors are packed into blocks, and every two blocks are multiplied. Each product gives the number of
links of its vectors, and just enough links to connect those that are linked. The work grows with the
square of the number of vectors and spreads over all cores; the rows written don't grow with the square
of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.components import connected, spanning_links
from vitalwatch.llm.workspace import read_corpus, stored

LEAST_COSINE = 0.9
_BLOCK_ROWS = 1024


def unit_rows(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of very large and small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, copies, vector): distinct vectors that have a direction, under their smallest id.

    Vectors that are null, empty or zero, or hold null or non-finite components, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    plain = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    return plain.where(F.coalesce(sound, F.lit(False))).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))


def _blocks(distinct: DataFrame) -> DataFrame:
    """Vectors of one size packed together: (size, first, ids, copies, rows), named by their first id."""
    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].str.len()):
                for begin in range(0, len(same), _BLOCK_ROWS):
                    some = same.iloc[begin : begin + _BLOCK_ROWS]
                    yield pd.DataFrame({
                        "size": [size], "first": [some["id"].iloc[0]], "ids": [some["id"].to_numpy(np.int64).tobytes()],
                        "copies": [some["copies"].to_numpy(np.int64).tobytes()], "rows": [unit_rows(some["vector"]).tobytes()],
                    })

    return distinct.select("id", "copies", "vector").mapInPandas(pack, "size int, first long, ids binary, copies binary, rows binary")


def linked_rows(some: np.ndarray, others: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, of unit vectors in ``some`` and in ``others``, with at least the cosine ``least``."""
    cosines = some.astype(np.float32) @ others.astype(np.float32).T
    # Single precision decides all but the closest cases.
    margin = 1e-6 + 2e-7 * some.shape[1]
    i, j = np.divmod(np.flatnonzero(cosines >= np.float32(least - margin)), len(others))
    linked = cosines[i, j] > least + margin
    close = np.flatnonzero(~linked)
    for begin in range(0, len(close), _BLOCK_ROWS):
        at = close[begin : begin + _BLOCK_ROWS]
        linked[at] = np.einsum("ij,ij->i", some[i[at]], others[j[at]]) >= least
    return i[linked], j[linked]


def vector_links(distinct: DataFrame, least: float) -> DataFrame:
    """(a, b, links) for vectors (id, copies, vector).

    Rows with different ids connect all that links connect. Those with equal ids add up to the number
    of other vectors, copies included, that are linked with ``a``.
    """
    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                ids, other_ids = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.other_ids, np.int64)
                rows = np.frombuffer(pair.rows).reshape(len(ids), -1)
                i, j = linked_rows(rows, np.frombuffer(pair.other_rows).reshape(len(other_ids), -1), least)
                i, j = i[ids[i] != other_ids[j]], j[ids[i] != other_ids[j]]
                if not len(i):
                    continue
                (left, row), (right, column) = np.unique(i, return_inverse=True), np.unique(j, return_inverse=True)
                linked = np.zeros((len(left), len(right)), bool)
                linked[row, column] = True
                tree = np.array(spanning_links(linked))
                yield pd.DataFrame({"a": ids[left[tree[:, 0]]], "b": other_ids[right[tree[:, 1]]], "links": 0})
                counts = [(ids[left], row, np.frombuffer(pair.other_copies, np.int64)[j])]
                if pair.first != pair.other_first:
                    counts.append((other_ids[right], column, np.frombuffer(pair.copies, np.int64)[i]))
                for of, place, copies in counts:
                    yield pd.DataFrame({"a": of, "b": of, "links": np.bincount(place, copies).astype(np.int64)})

    blocks = stored(_blocks(distinct), "vector-blocks")
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    # Written as a range, since a join on equal sizes would bring all blocks to one task.
    pairs = blocks.join(others, F.col("size").between(F.col("other_size"), F.col("other_size")) & (F.col("first") <= F.col("other_first")))
    return pairs.mapInPandas(compare, "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links of each vector: (vec_id, n_links, component_id, kept), one row per input row.

    ``n_links`` counts other vectors with at least the cosine ``least``, copies included.
    ``component_id`` is the smallest vec_id reachable over links, and ``kept`` tells whether that is the
    vector itself. Vectors without a direction link with nothing, and vectors of different sizes never
    link. Columns other than vec_id and embedding are ignored.
    """
    vectors = vectors.select("vec_id", "embedding")
    distinct = stored(usable_vectors(vectors), "vectors")
    links = stored(vector_links(distinct, least), "vector-links")
    groups = connected(links.where("a <> b"))
    counts = links.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))
    known = distinct.join(groups, "id", "left").join(counts, "id", "left").select(
        F.coalesce("component", "id").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), "vector"
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(known, vectors["embedding"] == known["vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(read_corpus(spark, tables, "embeddings"))
