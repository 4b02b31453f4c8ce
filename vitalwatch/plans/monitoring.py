"""Batch jobs over the graded readings of the log: tallies, checks, lookups and the backfill.

Each job takes the folder of tables and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.functions.readings import grade
from vitalwatch.operators import history as hist
from vitalwatch.operators import reports
from vitalwatch.operators.envelopes import (
    filter_alerts,
    parse_alert_messages,
    with_event_time,
)
from vitalwatch.plans.common import graded_readings, graded_with_event_time, log_batch, parsed_readings
from vitalwatch.session import run_folder
from vitalwatch.sources.tables import read_table
from vitalwatch.streaming.monitor import MonitorStore, read_history
from vitalwatch.streaming.sinks import replace_table
from vitalwatch.vocabulary import CRITICAL, CRITICAL_TOPIC, WARNING, WARNING_TOPIC


def parse_metric_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Every metric-topic message as the seven reading fields, with publish id and topic."""
    return parsed_readings(spark, tables)


def grade_readings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every parsed reading graded normal, warning or critical by the fixed thresholds."""
    return graded_readings(spark, tables).select("publish_id", "metric", "value", "alertLevel")


def reading_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """Each parsed reading's event time, null where its timestamp text is not valid ISO-8601 UTC."""
    return with_event_time(parsed_readings(spark, tables)).select("publish_id", "event_time")


def level_counts_by_metric(spark: SparkSession, tables: str) -> DataFrame:
    """Graded readings counted by metric text and level."""
    return reports.level_counts_by_metric(graded_readings(spark, tables))


def upstream_label_changes(spark: SparkSession, tables: str) -> DataFrame:
    """How often grading changed the incoming label, per metric and label pair."""
    return reports.upstream_label_changes(parsed_readings(spark, tables))


def readings_on_threshold_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Readings lying exactly on a grading bound, where strictness decides the level."""
    return reports.readings_on_threshold_bounds(parsed_readings(spark, tables))


def patients_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct patients per metric and over all metrics."""
    return reports.patients_seen(parsed_readings(spark, tables))


def alerts_per_patient(spark: SparkSession, tables: str) -> DataFrame:
    """Patients ranked by the alerts they raised."""
    return reports.alerts_per_patient(filter_alerts(graded_readings(spark, tables)))


def approx_patients_per_metric_day(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct patients per metric and UTC day, for dashboards."""
    return reports.approx_patients_per_metric_day(with_event_time(parsed_readings(spark, tables)))


def approx_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, p95 and p99 of values per metric, to review thresholds."""
    return reports.approx_value_quantiles(parsed_readings(spark, tables))


def late_readings(spark: SparkSession, tables: str, max_lag_us: int = 3_600_000_000) -> DataFrame:
    """Readings that reached the log more than ``max_lag_us`` after they were measured."""
    rows = with_event_time(parsed_readings(spark, tables, keep=("publish_id", "topic", "publish_ts")))
    return reports.late_readings(rows, max_lag_us)


def silent_sensor_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Metric messages graded normal only because nothing could be graded."""
    return reports.silent_sensor_rows(parsed_readings(spark, tables))


def devices_with_many_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Devices that reported readings for more than one patient."""
    return reports.devices_with_many_patients(parsed_readings(spark, tables))


def attach_metric_config(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading with its catalog unit and nominal bands."""
    joined = reports.attach_metric_config(parsed_readings(spark, tables), read_table(spark, tables, "metric_catalog"))
    return joined.select(
        "publish_id", "metric", "unit", "catalog_unit", "normal_bands", "warning_bands", "critical_bands"
    )


def reading_catalog_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Readings whose unit, device prefix or topic disagree with their metric's catalog entry."""
    return reports.reading_catalog_mismatches(parsed_readings(spark, tables), read_table(spark, tables, "metric_catalog"))


def parse_alert_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Messages of the two alert topics as alert records."""
    return parse_alert_messages(log_batch(spark, tables))


def alert_message_regrade(spark: SparkSession, tables: str) -> DataFrame:
    """Published alerts checked against the grading rule and their topic."""
    alerts = parse_alert_messages(log_batch(spark, tables))
    graded = grade(F.col("metric"), F.col("value"))
    right_topic = (
        ((F.col("alertLevel") == F.lit(CRITICAL)) & (F.col("topic") == F.lit(CRITICAL_TOPIC)))
        | ((F.col("alertLevel") == F.lit(WARNING)) & (F.col("topic") == F.lit(WARNING_TOPIC)))
    )
    consistent = F.coalesce((F.col("alertLevel") == F.col("graded_level")) & right_topic, F.lit(False))
    return alerts.withColumn("graded_level", graded).select(
        "publish_id", "topic", "alertLevel", "graded_level", consistent.alias("consistent")
    )


def readings_by_level(spark: SparkSession, tables: str, level: str = CRITICAL) -> DataFrame:
    """Every graded reading at one level (default critical)."""
    rows = hist.readings_by_level(graded_readings(spark, tables), level)
    return rows.select("publish_id", "patientId", "metric", "value", "timestamp", "alertLevel")


_PATIENT_VIEW = ("patientId", "position", "publish_id", "event_time", "metric", "value", "alertLevel")


def patient_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's graded readings numbered newest first."""
    rows = graded_with_event_time(spark, tables).select(*[c for c in _PATIENT_VIEW if c != "position"])
    return hist.patient_history(rows).select(*_PATIENT_VIEW)


def patient_latest_k(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The latest ``k`` graded readings of every patient."""
    return hist.patient_latest(graded_with_event_time(spark, tables), k).select(*_PATIENT_VIEW)


def latest_vitals_per_patient(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's latest graded reading of each metric."""
    latest = hist.latest_per_patient_metric(graded_with_event_time(spark, tables))
    return latest.select("patientId", "metric", "value", "alertLevel", "event_time", "publish_id")


def alert_preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` alerts under a fixed order, printed untruncated."""
    preview = hist.alert_preview(filter_alerts(graded_readings(spark, tables)), n)
    preview.show(n, truncate=False)
    return preview


def _history_rows(spark: SparkSession, tables: str) -> DataFrame:
    rows = graded_readings(spark, tables).withColumn("processed_at", F.current_timestamp())
    return rows.select(*hist.HISTORY_COLUMNS)


def regrade_history(spark: SparkSession, tables: str, store: str) -> None:
    """Rebuild the history and alerts tables under ``store`` from the whole log, replacing them.

    The history is written once; the alerts table is derived from the written history, so both
    carry the same ``processed_at`` and a rerun leaves exactly one copy of each row.
    """
    replace_table(_history_rows(spark, tables), MonitorStore(store).history)
    replace_table(filter_alerts(read_history(spark, store)), MonitorStore(store).alerts)


def regrade_history_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill: regrade the whole log into fresh history and alerts tables; return the history."""
    store = run_folder(spark, "backfill")
    regrade_history(spark, tables, store)
    return read_history(spark, store)


def history_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Write the graded history split by level, patient-grouped and newest first; return it."""
    path = f"{run_folder(spark, 'history-layout')}/history"
    rows = with_event_time(_history_rows(spark, tables))
    hist.write_history_layout(rows, path)
    cols = ("publish_id", "timestamp", "event_time", "patientId", "deviceId", "metric", "value", "unit",
            "alertLevel", "topic", "processed_at")
    return spark.read.schema(rows.schema).parquet(path).select(*cols)

