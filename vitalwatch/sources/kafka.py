"""A message broker as the topic log: read topics as log rows, write messages to topics.

The jobs take any DataFrame with the log schema, so a broker subscription plugs in through
``stream_topics`` in place of the file-backed log. This needs Spark's Kafka connector on the
class path (``spark.jars.packages``); the functions only build reader and writer plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_log_rows(records: DataFrame) -> DataFrame:
    """Broker records (topic, partition, offset, timestamp, value) in the log schema.

    A broker has no global message id; ``publish_id`` is a 64-bit hash of (topic, partition,
    offset), which names each delivery.
    """
    return records.select(
        F.xxhash64("topic", "partition", "offset").alias("publish_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value").alias("payload"),
    )


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` as one stream of log rows.

    ``starting`` applies to a first start only; a restart resumes from its checkpoint.
    ``min_partitions`` splits large topic partitions across more tasks per micro-batch. The stream fails
    when messages expired before they were read, unless ``options`` has ``failOnDataLoss`` as ``false``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_log_rows(reader.load())


def publish_to_topics(
    messages: DataFrame,
    bootstrap_servers: str,
    options: dict[str, str] | None = None,
) -> None:
    """Send ``topic`` and ``message`` rows, unkeyed, as UTF-8 values (a batch write)."""
    writer = (
        messages.select("topic", F.encode(F.col("message"), "UTF-8").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
