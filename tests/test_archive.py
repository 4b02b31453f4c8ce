"""Archive parsing, routing, quarantine and repeats checked against plain-Python versions."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest

from tests.conftest import as_multiset
from vitalwatch.plans import archiving

ROUTES = [("heartrate", "heartrate"), ("temperature", "temperature"), ("oxygen", "oxygen"),
          ("bloodpressure", "bloodpressure"), ("respiratoryrate", "respiratoryrate"),
          ("critical", "alerts_critical"), ("warning", "alerts_warning")]


class Token(str):
    """A JSON number kept as written."""


def _loads(text):
    return json.loads(text, parse_float=Token, parse_int=Token, parse_constant=Token)


def _shown(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _doc(payload):
    if payload is None:
        return None, False, None
    raw = payload.decode("utf-8", "replace")
    try:
        obj = _loads(raw)
    except ValueError:
        return raw, False, None
    return raw, isinstance(obj, dict), obj if isinstance(obj, dict) else None


def _log_rows(folder):
    path = os.path.join(folder, "telemetry_log.parquet")
    return duckdb.connect().execute(f"SELECT publish_id, topic, payload FROM read_parquet('{path}')").fetchall()


def _collection(topic):
    return next((c for needle, c in ROUTES if needle in topic), None)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_parse_archive_documents(spark, tables):
    expected = []
    for pid, _topic, payload in _log_rows(tables):
        _raw, is_obj, obj = _doc(payload)
        if obj is None:
            expected.append((pid, is_obj, None, None, None, None, None))
        else:
            expected.append((pid, True, sorted(set(obj)), *[_shown(obj.get(k)) for k in
                                                            ("patientId", "metric", "value", "alertLevel")]))
    got = archiving.parse_archive_documents(spark, tables).collect()
    assert as_multiset(map(tuple, got)) == as_multiset(expected)


def test_malformed_payloads(spark, tables):
    expected = []
    for pid, topic, payload in _log_rows(tables):
        if payload is None:
            expected.append((pid, topic, "null_payload", None))
            continue
        raw = payload.decode("utf-8", "replace")
        if len(payload) == 0:
            reason = "empty"
        else:
            try:
                payload.decode("utf-8")
                try:
                    reason = None if isinstance(_loads(raw), dict) else "not_object"
                except ValueError:
                    reason = "bad_json"
            except UnicodeDecodeError:
                reason = "bad_utf8"
        if reason:
            expected.append((pid, topic, reason, raw))
    got = archiving.malformed_payloads(spark, tables).collect()
    assert as_multiset(map(tuple, got)) == as_multiset(expected)


def test_repeated_messages(spark, tables):
    groups = {}
    for pid, topic, payload in _log_rows(tables):
        if payload:
            groups.setdefault((topic, payload), []).append(pid)
    expected = [(min(ids), t, p.decode("utf-8", "replace"), len(ids)) for (t, p), ids in groups.items() if len(ids) > 1]
    got = archiving.repeated_messages(spark, tables).collect()
    assert as_multiset(map(tuple, got)) == as_multiset(expected)
    assert sum(r.deliveries for r in got) - len(got) == sum(len(v) - 1 for v in groups.values())


def test_archive_log_lines(spark, tables):
    expected = []
    for pid, topic, payload in _log_rows(tables):
        if _collection(topic) is None:
            continue
        _raw, _is_obj, obj = _doc(payload)
        obj = obj or {}
        f = [_shown(obj.get(k)) or "?" for k in ("patientId", "metric", "value", "alertLevel")]
        expected.append((pid, f"[{topic}] Patient {f[0]} - {f[1]}: {f[2]} ({f[3]})"))
    got = archiving.archive_log_lines(spark, tables).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_ingest_metadata_replaces_payload_fields(spark):
    from vitalwatch.streaming.archive import archive_documents

    # Made-up payloads for the test: one carries keys named like the ingest metadata.
    rows = [(1, "patient.oxygen", b'{"metric": "OxygenLevel", "received_at": "old", "kafka_topic": "x", "value": NaN}'),
            (2, "patient.alerts.warning", b'{"metric": "HeartRate", "value": 121.5}'),
            (3, "device.status", b'{"metric": "HeartRate"}')]
    log = spark.createDataFrame(rows, "publish_id bigint, topic string, payload binary")
    docs = {r.publish_id: r for r in archive_documents(log).collect()}
    assert set(docs) == {1, 2}
    assert docs[1].fields == {"metric": "OxygenLevel", "value": "NaN"}
    assert docs[1].kafka_topic == "patient.oxygen" and docs[1].collection == "oxygen"
    assert docs[2].fields == {"metric": "HeartRate", "value": "121.5"} and docs[2].collection == "alerts_warning"


def test_repeated_messages_with_a_hot_copy(spark):
    from vitalwatch.operators.archive import repeated_messages

    # Made-up messages for the test: a third of all rows are one payload on one topic.
    hot = b'{"metric": "HeartRate", "value": 200.0}'
    rows = [(i, "patient.heartrate", hot) for i in range(1000)]
    rows += [(1000 + i, "patient.oxygen", f'{{"n": {i}}}'.encode()) for i in range(1998)]
    rows += [(5000, "patient.oxygen", hot), (5001, "patient.temperature", hot)]
    log = spark.createDataFrame(rows, "publish_id bigint, topic string, payload binary").repartition(7)
    got = sorted(tuple(r) for r in repeated_messages(log).collect())
    assert got == [(0, "patient.heartrate", hot.decode(), 1000)]
