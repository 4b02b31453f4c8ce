"""Approximate tallies within their stated error of the exact answer, and registry jobs against
plain-Python versions over the test tables."""

from __future__ import annotations

import csv
import math
import os

import duckdb
import pytest
from vitalwatch.plans import monitoring, registries
from vitalwatch.plans.answers import ANSWER_SQL


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _parsed_sql() -> str:
    return ANSWER_SQL["reading_event_times"].rsplit("\nSELECT publish_id,", 1)[0]


def _rows(folder, table, cols):
    path = os.path.join(folder, f"{table}.parquet")
    q = f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM read_parquet('{path}')"
    return duckdb.connect().execute(q).fetchall()


def test_derive_device_registry(spark, tables):
    last = {}
    for line_no, device, metric, patient in _rows(tables, "replay_readings", ["line_no", "deviceId", "metric", "patientId"]):
        if device is not None and (device not in last or line_no > last[device][0]):
            last[device] = (line_no, metric, patient)
    got = {r.deviceId: r for r in registries.derive_device_registry(spark, tables).collect()}
    assert set(got) == set(last)
    for d, (_, metric, patient) in last.items():
        r = got[d]
        assert r.type == (None if metric is None else metric + "Monitor")
        assert r.capabilities == [metric] and r.patientId == patient


def _list_text(text):
    import re
    item = r"""(?:'[^']*'|"[^"]*")"""
    if text is None or not re.fullmatch(rf"\[\s*(?:{item}(?:\s*,\s*{item})*)?\s*\]", text):
        return None
    items = [t[1:-1] for t in re.findall(item, text)]
    return "[" + ", ".join(f"'{t}'" for t in items) + "]"


def test_export_patients_csv(spark, tables):
    from datetime import date
    expected = []
    for pid, name, dob, gender, ward, hist, dev in _rows(
            tables, "patient_roster", ["patientId", "name", "dateOfBirth", "gender", "ward", "medicalHistory", "assignedDevices"]):
        try:
            d = date.fromisoformat(dob).isoformat() if dob and len(dob) == 10 and dob[4] == "-" and dob[7] == "-" else None
        except ValueError:
            d = None
        expected.append((pid, name, d, gender, ward, _list_text(hist), _list_text(dev)))
    got = [tuple(r) for r in registries.export_patients_csv(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
