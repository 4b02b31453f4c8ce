"""The grading rule against a plain-Python statement of it, over generated readings."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalwatch.functions.readings import grade

# The thresholds as (critical below, critical above, warning below, warning above); None for none.
RULES = {
    "HeartRate": (40, 150, 50, 120),
    "Temperature": (35, 39.5, None, 38),
    "OxygenLevel": (90, None, 93, None),
    "BloodPressure": (70, 180, None, 130),
    "RespiratoryRate": (8, 30, 10, 24),
}
BOUNDS = sorted({b for r in RULES.values() for b in r if b is not None})


def python_grade(metric, value):
    if metric not in RULES or value is None:
        return "normal"
    v = np.float32(value)
    cb, ca, wb, wa = RULES[metric]

    def below(b):
        return b is not None and not math.isnan(v) and v < np.float32(b)

    def above(b):
        # NaN sorts above every number.
        return b is not None and (math.isnan(v) or v > np.float32(b))

    if below(cb) or above(ca):
        return "critical"
    if below(wb) or above(wa):
        return "warning"
    return "normal"


near_bounds = st.sampled_from(BOUNDS).flatmap(
    lambda b: st.sampled_from([float(b), float(np.nextafter(np.float32(b), np.float32(-1e9))),
                               float(np.nextafter(np.float32(b), np.float32(1e9))), b + 0.1, b - 0.1]))
values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.just(float("inf")),
    st.just(float("-inf")),
    near_bounds,
    st.floats(min_value=-10, max_value=300, width=32),
)
metrics = st.one_of(st.sampled_from(list(RULES)), st.sampled_from([None, "heartrate", " Temperature", "Glucose", ""]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(metrics, values), min_size=50, max_size=200))
def test_grade_matches_plain_rule(spark, rows):
    df = spark.createDataFrame(
        [(i, m, None if v is None else float(v)) for i, (m, v) in enumerate(rows)], "i int, metric string, value float")
    got = {r.i: r.level for r in df.select("i", grade(F.col("metric"), F.col("value")).alias("level")).collect()}
    for i, (m, v) in enumerate(rows):
        assert got[i] == python_grade(m, v), (m, v)
