"""Streaming jobs over the log, each run to the end of the available input.

In production these queries run with a processing-time trigger; here each is started with
``availableNow`` so a run processes the whole log and stops, then its output table is read back.
The log table stands for traffic that arrives after the monitor's first start, so the monitor
queries subscribe from the earliest message of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.plans.common import log_stream
from vitalwatch.session import run_folder
from vitalwatch.sources.tables import read_table
from vitalwatch.sources.topic_log import DERIVED_LOG_SCHEMA, read_log
from vitalwatch.streaming import aggregates as agg
from vitalwatch.streaming import archive as arch
from vitalwatch.streaming import enrichment as enr
from vitalwatch.streaming import monitor as mon
from vitalwatch.streaming.sinks import run_to_end

RUN_ONCE = {"availableNow": True}


def _run_store(spark: SparkSession, tables: str) -> str:
    root = run_folder(spark, "monitor")
    query = mon.start_monitor_store(
        log_stream(spark, tables), f"{root}/store", f"{root}/checkpoints/store", RUN_ONCE, starting="earliest"
    )
    run_to_end(query)
    return f"{root}/store"


def monitor_store_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monitor's storage query over the log; return the history table."""
    return mon.read_history(spark, _run_store(spark, tables))


def alerts_history(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monitor's storage query over the log; return the alerts table."""
    return mon.read_alerts(spark, _run_store(spark, tables))


def batch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monitor's storage query; return its per-micro-batch reading and alert counts."""
    return mon.read_summaries(spark, _run_store(spark, tables))


def monitor_alert_publish_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monitor's alert publisher; return the published messages with their source id."""
    root = run_folder(spark, "alert-publisher")
    query = mon.start_alert_publisher(
        log_stream(spark, tables), f"{root}/log", f"{root}/checkpoints/publish", RUN_ONCE, starting="earliest"
    )
    run_to_end(query)
    published = read_log(spark, f"{root}/log", DERIVED_LOG_SCHEMA)
    return published.selectExpr("source_id as publish_id", "topic", "cast(payload as string) as message")


def _run_update_table(spark: SparkSession, aggregate: DataFrame, name: str, keys: list[str]) -> DataFrame:
    root = run_folder(spark, name)
    query = agg.start_update_table(aggregate, f"{root}/table", f"{root}/checkpoint", name, RUN_ONCE)
    run_to_end(query)
    return agg.read_current(spark, f"{root}/table", keys, aggregate.schema)


def alert_counts_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per patient in ten-minute event-time windows, kept as streaming state."""
    result = _run_update_table(
        spark, agg.alert_window_counts(log_stream(spark, tables)), "alert-windows", ["patientId", "window_start"]
    )
    return result.select("patientId", "window_start", "window_end", "warnings", "criticals")


def topic_rates_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and payload bytes per topic per broker minute, kept as streaming state."""
    result = _run_update_table(
        spark, agg.topic_minute_rates(log_stream(spark, tables)), "topic-rates", ["topic", "minute_start"]
    )
    return result.select("topic", "minute_start", "messages", "payload_bytes")


def running_level_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals of graded readings per level, kept as streaming state."""
    result = _run_update_table(spark, agg.level_totals(log_stream(spark, tables)), "level-totals", ["alertLevel"])
    return result.select("alertLevel", "readings")


def metric_config_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Join the log to the metric catalog as a stream; return the readings with their units and bands."""
    root = run_folder(spark, "metric-config")
    log, catalog = log_stream(spark, tables), read_table(spark, tables, "metric_catalog")
    run_to_end(enr.start_readings_with_config(log, catalog, f"{root}/table", f"{root}/checkpoint", RUN_ONCE))
    return enr.read_readings_with_config(spark, f"{root}/table", enr.readings_with_config(log, catalog).schema)


def archive_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the archive over the whole log; return the stored documents."""
    root = run_folder(spark, "archive")
    run_to_end(arch.start_archive(log_stream(spark, tables), root, group="archive", trigger=RUN_ONCE))
    return arch.read_documents(spark, root).select(
        "publish_id", "collection", "kafka_topic", "raw", "is_object", "received_at"
    )
