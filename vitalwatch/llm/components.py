"""Groups of rows that links connect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.workspace import stored


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round points every id, and then every smaller neighbour of it, at the smallest id around it
    (large-star, small-star), until all point at the smallest of their component. That takes a few
    rounds even for long chains, and no step brings a component together.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct()
    before = None
    while True:
        around = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = around.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = around.join(least, "id").where("other > id").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.union(least).distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if after == before or not after[0]:
            break
        before = after
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect all rows and columns that ``linked`` connects, without circles."""
    links, new_row, new_column = [], linked.any(axis=1), linked.any(axis=0)
    while new_row.any():
        rows = np.array([new_row.argmax()])
        new_row[rows] = False
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & new_column)
            new_column[columns] = False
            links += zip(rows[linked[np.ix_(rows, columns)].argmax(axis=0)], columns)
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & new_row)
            new_row[rows] = False
            links += zip(rows, columns[linked[np.ix_(rows, columns)].argmax(axis=1)] if len(rows) else [])
    return links
