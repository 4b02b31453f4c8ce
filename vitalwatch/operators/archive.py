"""The raw-message archive: routing topics to collections, schemaless documents, audit lines,
quarantine of unreadable payloads and log hygiene reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.payloads import (
    decode_payload,
    field_names,
    json_object,
    payload_problem,
)
from vitalwatch.vocabulary import ARCHIVE_ROUTES

# Payload fields the archive reports on, with the output column names.
REPORTED_FIELDS = (("patientId", "patientId"), ("metric", "metric"), ("value", "value_text"), ("alertLevel", "alertLevel"))
# Ingest metadata added to every stored document; it replaces payload fields of the same name.
INGEST_FIELDS = ("received_at", "kafka_topic")


def archive_collection(topic: Column) -> Column:
    """The collection of the first route whose substring the topic contains (case-sensitive)."""
    out = F.lit(None).cast("string")
    for needle, collection in reversed(ARCHIVE_ROUTES):
        out = F.when(topic.contains(needle), F.lit(collection)).otherwise(out)
    return out


def route_archive(log: DataFrame) -> DataFrame:
    """Add ``collection`` and keep only messages that have one."""
    return log.withColumn("collection", archive_collection(F.col("topic"))).filter(
        F.col("collection").isNotNull()
    )


def parse_documents(log: DataFrame) -> DataFrame:
    """Schemaless parse of every message: all fields as a text map plus the reported fields."""
    text = decode_payload(F.col("payload"))
    parsed = log.select("*", text.alias("raw")).select("*", json_object(F.col("raw")).alias("fields"))
    return parsed.select(
        "*",
        F.coalesce(F.col("fields").isNotNull(), F.lit(False)).alias("is_object"),
        field_names(F.col("fields")).alias("field_names"),
        *[F.try_element_at("fields", F.lit(key)).alias(name) for key, name in REPORTED_FIELDS],
    )


def tag_ingest(documents: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``received_at`` and ``kafka_topic``; they override payload fields of those names."""
    clock = F.current_timestamp() if clock is None else clock
    # Payloads rarely carry these keys, so the filtering lambda only runs when one is present.
    has_ingest_key = F.map_contains_key("fields", INGEST_FIELDS[0]) | F.map_contains_key("fields", INGEST_FIELDS[1])
    fields = F.when(
        has_ingest_key, F.map_filter("fields", lambda k, _v: ~k.isin(list(INGEST_FIELDS)))
    ).otherwise(F.col("fields"))
    return documents.withColumn("fields", fields).withColumns(
        {"received_at": clock, "kafka_topic": F.col("topic")}
    )


def archive_log_line(topic: Column) -> Column:
    """The audit line ``[<topic>] Patient <p> - <metric>: <value> (<level>)``, ``?`` for absent."""

    def shown(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("?"))

    return F.concat(
        F.lit("["), topic, F.lit("] Patient "), shown("patientId"), F.lit(" - "), shown("metric"),
        F.lit(": "), shown("value_text"), F.lit(" ("), shown("alertLevel"), F.lit(")"),
    )


def malformed_payloads(log: DataFrame) -> DataFrame:
    """Messages whose payload is not a readable JSON object, with the first reason that applies."""
    return (
        log.select(
            "publish_id",
            "topic",
            payload_problem(F.col("payload")).alias("reason"),
            decode_payload(F.col("payload")).alias("raw"),
        )
        .filter(F.col("reason").isNotNull())
    )


def repeated_messages(log: DataFrame) -> DataFrame:
    """Groups of identical payload bytes on one topic delivered at least twice.

    Most payloads are unique, so shuffling every payload's bytes to group them would move the
    whole log. Instead a first aggregate shuffles only (topic, 64-bit hash, length) per message
    to find candidate groups; only messages in a candidate group are then grouped by their exact
    bytes. A hash collision can only add candidates, never lose a repeat, so the result is exact.
    Counts and minima combine map-side in both steps, so a payload repeated a million times costs
    one row per map task in each shuffle.
    """
    rows = log.filter(F.col("payload").isNotNull() & (F.length("payload") > 0)).select(
        "publish_id", "topic", "payload",
        F.xxhash64("payload").alias("_hash"), F.length("payload").alias("_bytes"),
    )
    candidates = (
        rows.groupBy("topic", "_hash", "_bytes")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") >= 2)
        .drop("_copies")
    )
    repeated = rows.join(candidates, ["topic", "_hash", "_bytes"], "left_semi")
    return (
        repeated.groupBy("topic", "payload")
        .agg(F.min("publish_id").alias("first_publish_id"), F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") >= 2)
        .select("first_publish_id", "topic", decode_payload(F.col("payload")).alias("message"), "deliveries")
    )


def unrouted_topics(log: DataFrame) -> DataFrame:
    """Topics the archive drops, with their message count and first and last broker time."""
    return (
        log.filter(archive_collection(F.col("topic")).isNull())
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("publish_ts").alias("first_publish_ts"),
            F.max("publish_ts").alias("last_publish_ts"),
        )
    )


def collection_counts(routed: DataFrame) -> DataFrame:
    """Documents per collection."""
    return routed.groupBy("collection").agg(F.count(F.lit(1)).alias("documents"))
