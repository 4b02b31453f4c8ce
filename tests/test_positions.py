"""Skew-safe numbering equals a brute-force sort, including a hot group and null keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vitalwatch.operators.positions import number_rows


def test_numbering_matches_brute_force_with_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        # A third of all rows belong to one patient; some keys and times are null, times repeat.
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"p{rng.randrange(40)}")
        t = None if i % 13 == 0 else rng.randrange(50)
        rows.append((key, t, i))
    df = spark.createDataFrame(rows, "k string, t int, id bigint")
    got = number_rows(df, ["k"], -F.floor(F.coalesce("t", F.lit(-10)) / 10), [F.col("t").desc_nulls_last(), F.col("id").desc()])
    got = {r.id: r.position for r in got.collect()}

    expected = {}
    groups = {}
    for k, t, i in rows:
        groups.setdefault(k, []).append((t, i))
    for members in groups.values():
        ordered = sorted(members, key=lambda m: (m[0] is None, -(m[0] or 0), -m[1]))
        for pos, (_, i) in enumerate(ordered, start=1):
            expected[i] = pos
    assert got == expected


def test_global_numbering_is_gap_free(spark):
    ids = list(range(0, 30000, 3))
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "line_no bigint").repartition(5)
    got = number_rows(df, [], F.floor(F.col("line_no") / 1000), [F.col("line_no").asc()], name="seq", start=0)
    assert sorted((r.line_no, r.seq) for r in got.collect()) == [(v, n) for n, v in enumerate(sorted(ids))]
