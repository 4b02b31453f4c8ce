"""From raw log messages to parsed and graded readings, and from graded readings to alerts.

Every operator here is a narrow transform, so it serves batch and streaming DataFrames alike and
adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.json_text import encode_json
from vitalwatch.functions.payloads import decode_payload
from vitalwatch.functions.readings import (
    ALERT_FIELDS,
    ALERT_SCHEMA,
    READING_SCHEMA,
    grade,
    parse_json_struct,
)
from vitalwatch.functions.times import parse_iso_utc
from vitalwatch.vocabulary import (
    ALERT_LEVELS,
    ALERT_TOPICS,
    CRITICAL,
    CRITICAL_TOPIC,
    METRIC_TOPICS,
    WARNING_TOPIC,
)


def parse_once(struct: F.Column) -> F.Column:
    """Lift a parsed struct's fields into columns, evaluating the parse once per row.

    Selecting ``struct.field`` for each field lets the optimizer push later filters below the
    projection and inline the JSON parse into them, once per field reference. Emitting the struct
    through a one-element ``inline`` makes it a generator output, which filters cannot be pushed
    beneath, so the payload is parsed exactly once. A null struct gives a row of nulls.
    """
    return F.inline(F.array(struct))


def parse_metric_envelopes(
    log: DataFrame,
    topics: Iterable[str] = tuple(METRIC_TOPICS.values()),
    keep: Sequence[str] = ("publish_id", "topic"),
) -> DataFrame:
    """Messages of the metric topics as readings: ``keep`` columns, then the seven fields.

    The payload is decoded as UTF-8 (invalid bytes become U+FFFD) and parsed as one JSON object.
    Bad payloads give all-null fields; no row is dropped.
    """
    parsed = parse_json_struct(decode_payload(F.col("payload")), READING_SCHEMA)
    return log.filter(F.col("topic").isin(list(topics))).select(*keep, parse_once(parsed))


def parse_alert_messages(log: DataFrame, keep: Sequence[str] = ("publish_id", "topic")) -> DataFrame:
    """Messages of the two alert topics as alert records, not regraded."""
    parsed = parse_json_struct(decode_payload(F.col("payload")), ALERT_SCHEMA)
    return log.filter(F.col("topic").isin(list(ALERT_TOPICS))).select(*keep, parse_once(parsed))


def grade_readings(readings: DataFrame, column: str = "alertLevel") -> DataFrame:
    """Replace ``alertLevel`` by the grading rule's level; the incoming label never matters."""
    return readings.withColumn(column, grade(F.col("metric"), F.col("value")))


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time``: the reading's ISO-8601 timestamp as an instant, null when not valid."""
    return readings.withColumn("event_time", parse_iso_utc(F.col("timestamp")))


def filter_alerts(graded: DataFrame) -> DataFrame:
    """Keep readings graded warning or critical."""
    return graded.filter(F.col("alertLevel").isin(list(ALERT_LEVELS)))


def alert_topic(level: F.Column) -> F.Column:
    """The alert topic of a level: critical to the critical topic, anything else to warning."""
    return F.when(level == F.lit(CRITICAL), F.lit(CRITICAL_TOPIC)).otherwise(F.lit(WARNING_TOPIC))


def encode_alert_message() -> F.Column:
    """The compact JSON alert message of a graded reading, fields in alert order."""
    return encode_json([F.col(name) for name in ALERT_FIELDS])


def alert_messages(graded: DataFrame, keep: Sequence[str] = ("publish_id",)) -> DataFrame:
    """One message per alert, routed to its severity topic: ``keep`` columns, topic, message."""
    return filter_alerts(graded).select(
        *keep, alert_topic(F.col("alertLevel")).alias("topic"), encode_alert_message().alias("message")
    )
