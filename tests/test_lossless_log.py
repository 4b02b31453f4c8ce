"""Messages that arrive late, in old files or around a backfill are stored once; odd JSON is refused."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalwatch.functions.payloads import payload_problem
from vitalwatch.functions.readings import parse_json_struct
from vitalwatch.functions.times import format_iso_utc_micros
from vitalwatch.plans import monitoring, streams
from vitalwatch.sources.tables import LOG_SCHEMA, stream_folder
from vitalwatch.sources.topic_log import publish, read_log
from vitalwatch.streaming import monitor
from vitalwatch.streaming.sinks import run_to_end

ONCE = {"availableNow": True}


def _append(spark, folder, publish_id, published, topic="patient.heartrate"):
    """Add one invented reading to a log folder, as a file of its own."""
    reading = {"timestamp": "2025-03-01T00:00:00Z", "patientId": "P-1", "metric": "HeartRate", "value": 190.0}
    row = (publish_id, topic, 0, publish_id, published, bytearray(json.dumps(reading).encode()))
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_latest_keeps_late_stamps_and_old_files(spark):
    root = tempfile.mkdtemp(prefix="vitalwatch-late-")
    log, now = f"{root}/log", datetime.now(timezone.utc)
    run = lambda: run_to_end(monitor.start_monitor_store(stream_folder(spark, log, LOG_SCHEMA), f"{root}/store", f"{root}/ckpt", ONCE))
    _append(spark, log, 1, now)
    run()
    before = set(os.listdir(log))
    _append(spark, log, 2, now - timedelta(minutes=5))
    run()
    _append(spark, log, 3, now)
    nine_days_ago = time.time() - 9 * 86400
    for name in set(os.listdir(log)) - before:
        os.utime(f"{log}/{name}", (nine_days_ago, nine_days_ago))
    run()
    assert sorted(r.publish_id for r in monitor.read_history(spark, f"{root}/store").collect()) == [2, 3]


def test_backfill_between_monitor_runs_keeps_every_row_once(spark):
    root = tempfile.mkdtemp(prefix="vitalwatch-backfill-")
    log, store = f"{root}/telemetry_log.parquet", f"{root}/store"
    run = lambda: run_to_end(
        monitor.start_monitor_store(stream_folder(spark, log, LOG_SCHEMA), store, f"{root}/ckpt", ONCE, starting="earliest")
    )
    now = datetime.now(timezone.utc)
    _append(spark, log, 1, now)
    run()
    monitoring.regrade_history(spark, root, store)
    _append(spark, log, 2, now)
    run()
    for table in (monitor.read_history, monitor.read_alerts):
        assert sorted(r.publish_id for r in table(spark, store).collect()) == [1, 2]


def test_jobs_without_matching_messages_return_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="vitalwatch-none-")
    _append(spark, f"{root}/telemetry_log.parquet", 1, datetime.now(timezone.utc), topic="other")
    for job in (streams.alert_counts_per_window, streams.running_level_totals, streams.archive_stream, monitoring.history_layout):
        assert job(spark, root).collect() == []


@pytest.mark.parametrize("text", ['{"value": 1} x', '{"value": 1}{"value": 2}', '{"value": 1}]', '{"value": 1}] x', "{'value': 1}"])
def test_text_around_an_object_is_not_json(spark, text):
    row = spark.range(1).select(
        parse_json_struct(F.lit(text)).alias("reading"), payload_problem(F.lit(text).cast("binary")).alias("problem")
    ).first()
    assert row.reading is None or row.reading.value is None
    assert row.problem == "bad_json"


def test_far_future_time(spark):
    last = F.timestamp_micros(F.lit(253402300799999999))
    assert spark.range(1).select(format_iso_utc_micros(last)).first()[0] == "9999-12-31T23:59:59.999999Z"


def test_messages_are_written_as_they_come(spark, tmp_path):
    """A task that gathered its messages before writing would need memory for all of them."""
    path = str(tmp_path / "log")

    def messages(frames):
        for _ in frames:
            yield pd.DataFrame({"publish_id": range(20_000), "topic": "patient.heartrate", "message": "made up " * 20})
            end = time.monotonic() + 20
            while not (begun := glob.glob(f"{path}/**/*.parquet", recursive=True)) and time.monotonic() < end:
                time.sleep(0.1)
            yield pd.DataFrame({"publish_id": [20_000], "topic": "patient.oxygen", "message": "begun" if begun else "gathered"})

    publish(spark.range(1).coalesce(1).mapInPandas(messages, "publish_id long, topic string, message string"), path)
    log = read_log(spark, path)
    assert log.count() == 20_001
    assert [bytes(r.payload) for r in log.where("topic = 'patient.oxygen'").collect()] == [b"begun"]
