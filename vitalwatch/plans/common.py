"""Shared inputs of the jobs: the message log and the readings parsed and graded from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.operators.envelopes import grade_readings, parse_metric_envelopes, with_event_time
from vitalwatch.sources.tables import LOG_SCHEMA, read_table, spread, stream_table

LOG_TABLE = "telemetry_log"


def log_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The whole message log as a batch."""
    return spread(read_table(spark, tables, LOG_TABLE))


def log_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The message log as a stream: every log file is new input once."""
    return stream_table(spark, tables, LOG_TABLE, LOG_SCHEMA)


def parsed_readings(spark: SparkSession, tables: str, keep: tuple[str, ...] = ("publish_id", "topic")) -> DataFrame:
    """Metric-topic messages parsed into reading fields."""
    return parse_metric_envelopes(log_batch(spark, tables), keep=keep)


def graded_readings(spark: SparkSession, tables: str, keep: tuple[str, ...] = ("publish_id", "topic")) -> DataFrame:
    """Parsed readings with the graded level in place of the incoming label."""
    return grade_readings(parsed_readings(spark, tables, keep))


def graded_with_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Graded readings with ``event_time`` from their timestamp text."""
    return with_event_time(graded_readings(spark, tables))
