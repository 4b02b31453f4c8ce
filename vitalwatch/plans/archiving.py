"""Batch jobs over the raw log for the archive: documents, routing, quarantine and hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.operators import archive as arc
from vitalwatch.plans.common import log_batch
from vitalwatch.session import run_folder
from vitalwatch.streaming.archive import archive_documents


def parse_archive_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Schemaless parse of every message, exposing the fields the archive reports on."""
    docs = arc.parse_documents(log_batch(spark, tables))
    return docs.select("publish_id", "is_object", "field_names", "patientId", "metric", "value_text", "alertLevel")


def route_archive_collections(spark: SparkSession, tables: str) -> DataFrame:
    """The archive collection of each routable message."""
    return arc.route_archive(log_batch(spark, tables).select("publish_id", "topic")).select(
        "publish_id", "topic", "collection"
    )


def archive_collection_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Documents per collection after archiving the whole log."""
    return arc.collection_counts(arc.route_archive(log_batch(spark, tables).select("topic")))


def unrouted_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Topics the archive drops, with their volume and time span."""
    return arc.unrouted_topics(log_batch(spark, tables).select("topic", "publish_ts"))


def archive_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The archive's audit line for each stored message."""
    docs = archive_documents(log_batch(spark, tables))
    return docs.select("publish_id", arc.archive_log_line(F.col("kafka_topic")).alias("line"))


def malformed_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine unreadable payloads: written apart from the stores, returned as written."""
    path = f"{run_folder(spark, 'quarantine')}/malformed_payloads"
    arc.malformed_payloads(log_batch(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("publish_id", "topic", "reason", "raw")


def repeated_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages delivered more than once on the same topic."""
    return arc.repeated_messages(log_batch(spark, tables))
