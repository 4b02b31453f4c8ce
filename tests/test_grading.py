"""The grading rule on hand-built readings: strict bounds, critical first, NaN and bad input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from vitalwatch.functions.readings import grade
from vitalwatch.operators.envelopes import grade_readings, parse_metric_envelopes

NAN = float("nan")

# (metric, value, expected level); value None is a null reading.
CASES = [
    *[("HeartRate", v, "normal") for v in (50, 110, 120, None)],
    *[("HeartRate", v, "warning") for v in (40, 49.9, 120.1, 150)],
    *[("HeartRate", v, "critical") for v in (39.9, 150.1, NAN)],
    *[("Temperature", v, "normal") for v in (35, 35.5, 38, None)],
    *[("Temperature", v, "warning") for v in (38.1, 39.5)],
    *[("Temperature", v, "critical") for v in (34.9, 39.6, NAN)],
    *[("OxygenLevel", v, "normal") for v in (93, 100, 140, None, NAN)],
    *[("OxygenLevel", v, "warning") for v in (90, 92.9)],
    *[("OxygenLevel", v, "critical") for v in (0, 89.9)],
    *[("BloodPressure", v, "normal") for v in (70, 130, None)],
    *[("BloodPressure", v, "warning") for v in (130.1, 180)],
    *[("BloodPressure", v, "critical") for v in (69.9, 180.1, NAN)],
    *[("RespiratoryRate", v, "normal") for v in (10, 24, None)],
    *[("RespiratoryRate", v, "warning") for v in (8, 9.9, 24.1, 30)],
    *[("RespiratoryRate", v, "critical") for v in (7.9, 30.1, NAN)],
    *[(m, v, "normal") for m in (None, "heartrate", " HeartRate", "Glucose") for v in (0, 200, NAN, None)],
]


def test_threshold_boundaries(spark):
    df = spark.createDataFrame(
        [(i, m, None if v is None else float(v)) for i, (m, v, _) in enumerate(CASES)],
        "i int, metric string, value float",
    )
    got = {r.i: r.level for r in df.select("i", grade(F.col("metric"), F.col("value")).alias("level")).collect()}
    wrong = [(CASES[i], got[i]) for i in range(len(CASES)) if got[i] != CASES[i][2]]
    assert not wrong


def test_grading_is_idempotent_and_ignores_incoming_label(spark):
    rows = [(m, None if v is None else float(v), lvl) for m, v, lvl in CASES]
    df = spark.createDataFrame(rows, "metric string, value float, alertLevel string")
    once = grade_readings(df.withColumn("alertLevel", F.lit("critical")))
    twice = grade_readings(once)
    assert as_multiset(once.collect()) == as_multiset(twice.collect())
    assert [r.alertLevel for r in once.collect()] == [r[2] for r in rows]


def _log(spark, payloads):
    rows = [(i, "patient.heartrate", 0, i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "publish_id bigint, topic string, partition_no int, log_offset bigint, publish_ts timestamp, payload binary"
    )


def test_irregular_payloads(spark):
    # Payloads made up for the test: each kind of damage the monitor must survive.
    base = '"timestamp": "2025-03-01T00:00:00Z", "patientId": "P-1", "deviceId": "DEV-HE-001", "unit": "bpm"'
    payloads = {
        "broken": b'{"timestamp": "2025-03',
        "array": ('[{' + base + ', "metric": "HeartRate", "value": 30.0}]').encode(),
        "empty": b"",
        "null": None,
        "x_value": ('{' + base + ', "metric": "HeartRate", "value": "x"}').encode(),
        "quoted": ('{' + base + ', "metric": "HeartRate", "value": "35.0"}').encode(),
        "nan": ('{' + base + ', "metric": "HeartRate", "value": NaN}').encode(),
        "tiny_above": ('{' + base + ', "metric": "HeartRate", "value": 150.000001}').encode(),
        "integer": ('{' + base + ', "metric": "HeartRate", "value": 30}').encode(),
        "capital_key": ('{' + base + ', "Metric": "HeartRate", "value": 30.0}').encode(),
        "extra_key": ('{' + base + ', "metric": "HeartRate", "value": 30.0, "firmware": "fw-1"}').encode(),
        "bad_utf8": b'{"metric": "HeartRate", "value": 30.0, "unit": "bpm\xff\xfe}',
    }
    expected = {
        "broken": (None, None, "normal"),
        "array": (None, None, "normal"),
        "empty": (None, None, "normal"),
        "null": (None, None, "normal"),
        "x_value": ("HeartRate", None, "normal"),
        "quoted": ("HeartRate", None, "normal"),
        "nan": ("HeartRate", NAN, "critical"),
        "tiny_above": ("HeartRate", 150.0, "warning"),
        "integer": ("HeartRate", 30.0, "critical"),
        "capital_key": (None, 30.0, "normal"),
        "extra_key": ("HeartRate", 30.0, "critical"),
        "bad_utf8": (None, None, "normal"),
    }
    names = list(payloads)
    graded = grade_readings(parse_metric_envelopes(_log(spark, [payloads[n] for n in names])))
    got = {names[r.publish_id]: r for r in graded.collect()}
    assert len(got) == len(names)
    for name, (metric, value, level) in expected.items():
        row = got[name]
        assert row.metric == metric, name
        if value is None:
            assert row.value is None, name
        elif math.isnan(value):
            assert math.isnan(row.value), name
        else:
            assert row.value == pytest.approx(value), name
        assert row.alertLevel == level, name
    assert got["x_value"].patientId == "P-1" and got["capital_key"].deviceId == "DEV-HE-001"
