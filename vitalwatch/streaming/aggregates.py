"""Stateful streaming tallies kept across restarts: alerts per patient window, topic load per
minute and running totals per level.

Late rows must still count, so there is no watermark: state lives in RocksDB, beside the checkpoint. Each micro-batch emits only the groups it changed
(update mode) into its own retry-safe partition, and the current table is the latest update of
each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalwatch.operators.envelopes import filter_alerts, with_event_time
from vitalwatch.streaming.monitor import graded_stream
from vitalwatch.streaming.sinks import DEFAULT_TRIGGER, read_latest_updates, write_batch, writer_id
from vitalwatch.vocabulary import CRITICAL, WARNING

#: Setting that names the state store, and the one kept on disk.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def alert_window_counts(log: DataFrame, minutes: int = 10) -> DataFrame:
    """Warnings and criticals per patient and event-time window aligned to whole UTC marks."""
    alerts = with_event_time(filter_alerts(graded_stream(log))).filter(
        F.col("patientId").isNotNull() & F.col("event_time").isNotNull()
    )
    return (
        alerts.groupBy("patientId", F.window("event_time", f"{minutes} minutes").alias("w"))
        .agg(
            F.count_if(F.col("alertLevel") == F.lit(WARNING)).alias("warnings"),
            F.count_if(F.col("alertLevel") == F.lit(CRITICAL)).alias("criticals"),
        )
        .select(
            "patientId",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "warnings",
            "criticals",
        )
    )


def topic_minute_rates(log: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic and UTC minute of broker time."""
    return (
        log.groupBy("topic", F.date_trunc("minute", "publish_ts").alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        )
    )


def level_totals(log: DataFrame) -> DataFrame:
    """Graded readings per level."""
    return graded_stream(log).groupBy("alertLevel").agg(F.count(F.lit(1)).alias("readings"))


def start_update_table(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, each batch's changed groups to its own folder.

    Its state is kept by RocksDB on the executors' disks, since tallies without a watermark outgrow the heap. A
    query that resumes keeps the store that its checkpoint began with.
    """
    spark = aggregate.sparkSession
    writer = writer_id(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, writer, batch_id)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # read when the query starts
    try:
        return (
            aggregate.writeStream.queryName(name)
            .outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)


def read_current(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The current table of an update-mode aggregate written by ``start_update_table``.

    ``schema`` (the aggregate's) makes a table that no batch has written yet read as empty.
    """
    return read_latest_updates(spark, path, keys, schema)
