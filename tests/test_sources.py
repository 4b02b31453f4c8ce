"""Sources and sinks: the file-backed topic log, broker records as log rows, the readings CSV,
and stores read before anything was written."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from vitalwatch.plans.registries import write_csv
from vitalwatch.sources.files import read_readings_csv
from vitalwatch.sources.kafka import as_log_rows
from vitalwatch.sources.topic_log import publish, read_log, stream_log
from vitalwatch.streaming import monitor as mon
from vitalwatch.streaming.sinks import run_to_end


def test_topic_log_round_trip_batch_and_stream(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="vitalwatch-log-"), "log")
    assert read_log(spark, path).count() == 0
    msgs = spark.createDataFrame(
        [(1, "patient.heartrate", '{"metric": "HeartRate", "value": 30.0, "unit": "°C"}'),
         (2, "patient.alerts.critical", '{"alertLevel": "critical"}')],
        "publish_id bigint, topic string, message string")
    publish(msgs, path)
    rows = {r.publish_id: r for r in read_log(spark, path).collect()}
    assert rows[1].topic == "patient.heartrate" and rows[1].payload.decode() == msgs.collect()[0].message
    assert rows[2].partition_no == 0 and 0 <= rows[1].partition_no < 3
    # A stream over the log sees the topic from the partition folders.
    root = tempfile.mkdtemp(prefix="vitalwatch-logstream-")
    run_to_end(mon.start_monitor_store(stream_log(spark, path), f"{root}/store", f"{root}/ckpt",
                                       {"availableNow": True}, starting="earliest"))
    hist = mon.read_history(spark, f"{root}/store").collect()
    assert [(r.publish_id, r.topic, r.alertLevel) for r in hist] == [(1, "patient.heartrate", "critical")]
    # A subscription to some topics reads only their folders.
    only = tempfile.mkdtemp(prefix="vitalwatch-logtopics-")
    q = stream_log(spark, path, topics=["patient.alerts.critical"]).writeStream.format("parquet") \
        .option("checkpointLocation", f"{only}/ckpt").trigger(availableNow=True).start(f"{only}/out")
    run_to_end(q)
    assert [(r.publish_id, r.topic) for r in spark.read.parquet(f"{only}/out").collect()] == [(2, "patient.alerts.critical")]


def test_broker_records_become_log_rows(spark):
    records = spark.createDataFrame(
        [("patient.oxygen", 2, 17, datetime(2025, 3, 1), b'{"metric": "OxygenLevel"}')],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    row = as_log_rows(records).collect()[0]
    assert (row.topic, row.partition_no, row.log_offset, row.payload) == ("patient.oxygen", 2, 17, b'{"metric": "OxygenLevel"}')
    assert row.publish_id is not None


def test_readings_csv_numbered_in_file_order(spark):
    rows = spark.createDataFrame(
        [(i, f"2025-02-01T00:00:{i % 60:02d}Z", " P-1 ", "DEV-HE-001", "HeartRate", 60.0 + i / 10, "bpm", "normal")
         for i in range(2500)],
        "line_no bigint, timestamp string, patientId string, deviceId string, metric string, value double, "
        "unit string, alertLevel string")
    path = os.path.join(tempfile.mkdtemp(prefix="vitalwatch-readings-"), "readings")
    write_csv(rows.orderBy("line_no").drop("line_no"), path)
    back = read_readings_csv(spark, path)
    got = back.orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(2500))
    assert [r.value for r in got] == [60.0 + i / 10 for i in range(2500)]
    assert got[0].patientId == " P-1 "
    assert read_readings_csv(spark, "/nonexistent/readings.csv") is None


def test_stores_read_empty_before_first_batch(spark):
    root = tempfile.mkdtemp(prefix="vitalwatch-emptystore-")
    assert mon.read_history(spark, root).count() == 0
    assert mon.read_summaries(spark, root).columns == ["batch_id", "readings", "alerts"]


def test_registry_file_load_keeps_old_table_when_missing_or_invalid(spark):
    from vitalwatch.plans.registries import load_registry_file

    folder = tempfile.mkdtemp(prefix="vitalwatch-regfile-")
    registry = os.path.join(folder, "devices")
    # Made-up device file for the test.
    good = os.path.join(folder, "devices.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write("deviceId,type,manufacturer,capabilities,patientId,installedAt\n"
                'DEV-HE-001,HeartRateMonitor,"Acme, Inc.",[\'HeartRate\'],P-0001,2025-03-01T10:00:00Z\n')
    assert load_registry_file(spark, good, registry, "devices").written
    assert load_registry_file(spark, os.path.join(folder, "missing.csv"), registry, "devices") is None
    dup = os.path.join(folder, "dup.csv")
    with open(dup, "w", encoding="utf-8") as f:
        f.write("deviceId,type,manufacturer,capabilities,patientId,installedAt\nD1,,,[],,\nD1,,,[],,\nD2,,,[],,\n")
    assert not load_registry_file(spark, dup, registry, "devices").written
    assert [r.manufacturer for r in spark.read.parquet(registry).collect()] == ["Acme, Inc."]


def test_every_job_is_runnable_by_name():
    from vitalwatch.plans.catalog import JOBS
    from vitalwatch.plans.answers import ANSWER_SQL

    assert len(JOBS) == 69
    assert set(ANSWER_SQL) <= set(JOBS)


def test_table_stored_as_folder_streams_like_one_file(spark, sf001):
    from vitalwatch.plans import streams

    root = tempfile.mkdtemp(prefix="vitalwatch-foldertable-")
    log = spark.read.parquet(os.path.join(sf001, "telemetry_log.parquet"))
    log.repartition(3).write.parquet(os.path.join(root, "telemetry_log.parquet"))
    got = streams.running_level_totals(spark, root).collect()
    metric_topics = ["patient.heartrate", "patient.temperature", "patient.oxygen", "patient.bloodpressure",
                     "patient.respiratoryrate"]
    assert sum(r.readings for r in got) == log.filter(F.col("topic").isin(metric_topics)).count()


def test_command_line_runs_a_job_and_writes_its_result(spark, sf001):
    from vitalwatch.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="vitalwatch-cli-"), "counts")
    main(["load_counts", sf001, "--output", out])
    got = {r.table_name: r.row_count for r in spark.read.parquet(out).collect()}
    assert set(got) == {"patient_roster", "device_roster", "replay_readings"}
    assert got["replay_readings"] == spark.read.parquet(os.path.join(sf001, "replay_readings.parquet")).count()
