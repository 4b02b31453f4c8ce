"""Streaming jobs equal their batch answers, survive restarts and retried batches without
duplicates, and keep state across restarts."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from vitalwatch.operators.envelopes import filter_alerts, grade_readings, parse_metric_envelopes
from vitalwatch.plans import monitoring, streams
from vitalwatch.sources.tables import LOG_SCHEMA, stream_folder
from vitalwatch.streaming import aggregates as agg
from vitalwatch.streaming import archive as arch
from vitalwatch.streaming import monitor as mon
from vitalwatch.streaming.sinks import run_to_end

ONCE = {"availableNow": True}
HISTORY = ["publish_id", "timestamp", "patientId", "deviceId", "metric", "value", "unit", "alertLevel", "topic"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def split_log(request, spark, data_root):
    """A test log written as four files, so a stream sees several micro-batches."""
    folder = tempfile.mkdtemp(prefix="vitalwatch-log-")
    log = spark.read.parquet(os.path.join(data_root, request.param, "telemetry_log.parquet"))
    log.repartition(4, "publish_id").write.parquet(os.path.join(folder, "log"))
    return os.path.join(folder, "log"), log


def _stream(spark, path):
    return stream_folder(spark, path, LOG_SCHEMA, max_files_per_trigger=1)


def test_monitor_store_equals_batch_and_restarts_cleanly(spark, split_log):
    path, log = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-monitor-")
    ckpt = f"{root}/ckpt"
    run_to_end(mon.start_monitor_store(_stream(spark, path), f"{root}/store", ckpt, ONCE, starting="earliest"))
    history = mon.read_history(spark, f"{root}/store")
    batch = grade_readings(parse_metric_envelopes(log)).select(*HISTORY)
    assert as_multiset(history.select(*HISTORY).collect()) == as_multiset(batch.collect())
    alerts = mon.read_alerts(spark, f"{root}/store")
    assert as_multiset(alerts.select(*HISTORY).collect()) == as_multiset(filter_alerts(batch).collect())
    summaries = mon.read_summaries(spark, f"{root}/store").collect()
    assert len(summaries) == 4
    assert sum(r.readings for r in summaries) == batch.count()
    assert sum(r.alerts for r in summaries) == alerts.count()
    # processed_at is one value per micro-batch.
    assert history.select("processed_at").distinct().count() == 4

    # A restart from the same checkpoint finds nothing new and adds nothing.
    run_to_end(mon.start_monitor_store(_stream(spark, path), f"{root}/store", ckpt, ONCE, starting="earliest"))
    assert mon.read_history(spark, f"{root}/store").count() == batch.count()


def test_retried_batch_leaves_no_duplicates(spark, split_log):
    _, log = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-retry-")
    store = mon.MonitorStore(f"{root}/store")
    graded = grade_readings(parse_metric_envelopes(log.limit(500)))
    mon.store_batch(graded, 7, store, "w1")
    mon.store_batch(graded, 7, store, "w1")
    assert mon.read_history(spark, store.root).count() == graded.count()
    assert mon.read_summaries(spark, store.root).count() == 1


def test_empty_batch_writes_nothing(spark, split_log):
    _, log = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-empty-")
    store = mon.MonitorStore(f"{root}/store")
    mon.store_batch(grade_readings(parse_metric_envelopes(log.limit(0))), 0, store, "w1")
    assert not os.path.exists(store.history)


def test_latest_skips_messages_published_before_first_start(spark, split_log):
    path, _ = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-latest-")
    run_to_end(mon.start_monitor_store(_stream(spark, path), f"{root}/store", f"{root}/ckpt", ONCE))
    assert not os.path.exists(f"{root}/store/sensor_readings")


def test_messages_after_an_interrupted_first_start_are_kept(spark, split_log, monkeypatch, tmp_path):
    path, log = split_log
    log.limit(10).write.parquet(f"{tmp_path}/log")
    stream = lambda: stream_folder(spark, f"{tmp_path}/log", LOG_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(mon, "write_marker", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mon.skip_earlier_messages(stream(), f"{tmp_path}/ckpt", "latest")
    log.where("topic = 'patient.oxygen'").limit(7).write.mode("append").parquet(f"{tmp_path}/log")
    run_to_end(mon.start_monitor_store(stream(), f"{tmp_path}/store", f"{tmp_path}/ckpt", ONCE))
    assert mon.read_history(spark, f"{tmp_path}/store").count() == 7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_joined_to_the_catalog_equals_the_batch_join(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    wanted = monitoring.attach_metric_config(spark, tables).collect()
    assert wanted and as_multiset(streams.metric_config_stream(spark, tables).collect()) == as_multiset(wanted)


def test_alert_publisher_messages(spark, split_log):
    path, log = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-publish-")
    run_to_end(mon.start_alert_publisher(_stream(spark, path), f"{root}/out", f"{root}/ckpt", ONCE, starting="earliest"))
    sent = spark.read.parquet(f"{root}/out").selectExpr("source_id as publish_id", "topic", "cast(payload as string) as m").collect()
    alerts = {r.publish_id: r for r in filter_alerts(grade_readings(parse_metric_envelopes(log))).collect()}
    assert len(sent) == len(alerts)
    for r in sent:
        a = alerts[r.publish_id]
        assert r.topic == ("patient.alerts.critical" if a.alertLevel == "critical" else "patient.alerts.warning")
        assert " " not in r.m.replace(a.unit or "", "").replace(a.patientId or "", "")
        msg = json.loads(r.m)
        keys = [k for k in ("patientId", "deviceId", "metric", "value", "unit", "alertLevel", "timestamp")
                if getattr(a, k) is not None]
        assert list(msg) == keys
        assert msg["alertLevel"] == a.alertLevel
        assert (math.isnan(msg["value"]) and math.isnan(a.value)) or float(msg["value"]) == pytest.approx(a.value)


def test_window_counts_stream_equals_batch_and_survive_restart(spark, split_log):
    path, log = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-windows-")
    half = f"{root}/half"
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    os.makedirs(half)
    for f in files[:2]:
        os.link(os.path.join(path, f), os.path.join(half, f))
    run_to_end(agg.start_update_table(agg.alert_window_counts(_stream(spark, half)), f"{root}/t", f"{root}/c", "w", ONCE))
    for f in files[2:]:
        os.link(os.path.join(path, f), os.path.join(half, f))
    run_to_end(agg.start_update_table(agg.alert_window_counts(_stream(spark, half)), f"{root}/t", f"{root}/c", "w", ONCE))
    got = agg.read_current(spark, f"{root}/t", ["patientId", "window_start"]).select(
        "patientId", "window_start", "window_end", "warnings", "criticals")
    expected = agg.alert_window_counts(log)
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_level_totals_and_topic_rates_stream_equal_batch(spark, split_log):
    path, log = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-totals-")
    run_to_end(agg.start_update_table(agg.level_totals(_stream(spark, path)), f"{root}/t", f"{root}/c", "t", ONCE))
    got = agg.read_current(spark, f"{root}/t", ["alertLevel"]).select("alertLevel", "readings")
    assert as_multiset(got.collect()) == as_multiset(agg.level_totals(log).collect())
    run_to_end(agg.start_update_table(agg.topic_minute_rates(_stream(spark, path)), f"{root}/r", f"{root}/rc", "r", ONCE))
    got = agg.read_current(spark, f"{root}/r", ["topic", "minute_start"]).select(
        "topic", "minute_start", "messages", "payload_bytes")
    assert as_multiset(got.collect()) == as_multiset(agg.topic_minute_rates(log).collect())


def test_archive_stream_stores_every_routed_message_once(spark, split_log):
    path, log = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-archive-")
    run_to_end(arch.start_archive(_stream(spark, path), root, group="g1", trigger=ONCE))
    run_to_end(arch.start_archive(_stream(spark, path), root, group="g1", trigger=ONCE))
    docs = arch.read_documents(spark, root)
    expected = arch.archive_documents(log).select("publish_id", "collection", "kafka_topic", "raw", "is_object")
    assert as_multiset(docs.select(*expected.columns).collect()) == as_multiset(expected.collect())
    lines = arch.read_audit_lines(spark, root)
    assert lines.count() == docs.count()
    # Documents keep every payload field, minus the two ingest names.
    sample = docs.filter(F.col("is_object")).select("fields").first().fields
    assert "patientId" in sample and "received_at" not in sample


def test_run_monitor_starts_both_queries_and_stops_together(spark, split_log):
    path, _ = split_log
    root = tempfile.mkdtemp(prefix="vitalwatch-runmonitor-")
    queries = mon.run_monitor(_stream(spark, path), f"{root}/store", f"{root}/log", f"{root}/ckpt",
                              trigger=ONCE, starting="earliest")
    assert len(queries) == 2
    assert not any(q.isActive for q in queries)
