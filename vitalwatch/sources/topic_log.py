"""A file-backed topic log: a Parquet folder of messages partitioned by topic.

It stands in for a message broker: producers append batches of messages, consumers read them as a
batch or as a stream. Rows have the log schema (publish id, topic, partition, offset, broker time,
payload bytes). Only batch writers append to the folder, so batch and stream readers both see
every file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.sources.files import path_exists
from vitalwatch.sources.tables import LOG_SCHEMA, file_stream, stream_folder, write_by_folder

# Partitions per topic: metric topics have three, alert topics one.
DEFAULT_PARTITIONS = 3
ALERT_TOPIC_PARTITIONS = 1

#: Log rows that name the message they were made from.
DERIVED_LOG_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("source_id", T.LongType())])


def publish(messages: DataFrame, path: str, id_col: str = "publish_id", clock: Column | None = None) -> None:
    """Append ``messages`` (``topic``, ``message`` text, an id column) to the log at ``path``.

    Messages carry no key, so each lands on a partition chosen from its id. The offset is the id
    itself: unique within a partition, not dense. A ``source_id`` column is kept beside the message.
    """
    clock = F.current_timestamp() if clock is None else clock
    parts = F.when(F.col("topic").startswith("patient.alerts."), F.lit(ALERT_TOPIC_PARTITIONS)).otherwise(
        F.lit(DEFAULT_PARTITIONS)
    )
    rows = messages.select(
        F.col(id_col).cast("bigint").alias("publish_id"),
        "topic",
        F.pmod(F.xxhash64(F.col(id_col)), parts).cast("int").alias("partition_no"),
        F.col(id_col).cast("bigint").alias("log_offset"),
        clock.alias("publish_ts"),
        F.encode(F.col("message"), "UTF-8").alias("payload"),
        *[c for c in messages.columns if c == "source_id"],
    )
    write_by_folder(rows, path, ["topic"], "append")


#: Sends rows that hold at least ``topic`` and ``message``.
Send = Callable[[DataFrame], None]


def sender(target: str | Send) -> Send:
    """``target`` itself, or a function that appends to the log folder of that name."""
    return target if callable(target) else lambda messages: publish(messages, target)


def read_log(spark: SparkSession, path: str, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """Batch read of the whole log; a log nothing was published to yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_log(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    topics: Iterable[str] | None = None,
) -> DataFrame:
    """Streaming read of the log; each appended file is read once.

    With ``topics``, only those topics' folders are listed and read (a subscription), instead of
    reading every topic and filtering afterwards.
    """
    if not topics:
        return stream_folder(spark, path, LOG_SCHEMA, max_files_per_trigger)
    reader = file_stream(spark, LOG_SCHEMA).option("basePath", path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path}/topic={{{','.join(sorted(topics))}}}")
