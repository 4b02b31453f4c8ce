"""The streaming monitor: parse, grade and stamp readings from the metric topics, keep the full
history and an alerts table, and republish alerts on their severity topics.

Two queries run side by side, as in the original design: storage and alert publishing advance
independently, each from its own checkpoint. Both are stateless projections of the log.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalwatch.operators.envelopes import (
    alert_messages,
    filter_alerts,
    grade_readings,
    parse_metric_envelopes,
)
from vitalwatch.functions.readings import READING_SCHEMA
from vitalwatch.operators.history import HISTORY_COLUMNS, alert_preview
from vitalwatch.sources.files import path_exists, read_marker, write_marker
from vitalwatch.sources.tables import spread
from vitalwatch.sources.topic_log import Send, sender
from vitalwatch.streaming.sinks import (
    DEFAULT_TRIGGER,
    CopyTo,
    compact_table,
    read_batches,
    read_one_batch,
    run_to_end,
    write_batch,
    writer_id,
)
from vitalwatch.vocabulary import ALERT_LEVELS, METRIC_TOPICS

log = logging.getLogger(__name__)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("publish_id", T.LongType())]
    + list(READING_SCHEMA.fields)
    + [T.StructField("topic", T.StringType()), T.StructField("processed_at", T.TimestampType())]
)
SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("batch_id", "readings", "alerts")]
)


@dataclass(frozen=True)
class MonitorStore:
    """Folder layout of the monitor's tables."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/sensor_readings"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def summaries(self) -> str:
        return f"{self.root}/batch_summary"


def graded_stream(log_stream: DataFrame) -> DataFrame:
    """Metric-topic messages parsed and graded, with the source publish id and topic.

    The handlers below parse inside each micro-batch rather than in the streaming plan, so an
    under-split batch can first be spread over every core.
    """
    return grade_readings(parse_metric_envelopes(log_stream))


def skip_earlier_messages(log_stream: DataFrame, checkpoint: str, starting: str) -> None:
    """Apply the starting position of a subscription before its query starts.

    ``earliest`` reads the whole log. ``latest`` lets the first start commit everything already there
    to the checkpoint without storing it. What arrives later is read whatever its time stamps say,
    and a restart never skips messages that arrived while the query was down.
    """
    if starting == "earliest":
        return
    if starting != "latest":
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    spark, marker = log_stream.sparkSession, f"{checkpoint}.start"
    # A start that stopped before it left its mark has skipped them too, and what came since must count.
    if read_marker(spark, marker) is None and not path_exists(spark, f"{checkpoint}/commits/0"):
        skipping = log_stream.writeStream.foreachBatch(lambda batch, batch_id: None)
        run_to_end(skipping.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        write_marker(spark, marker, "earlier messages skipped")


def store_batch(
    batch: DataFrame, batch_id: int, store: MonitorStore, writer: str, preview_rows: int = 20, nonempty: bool = False,
    copy_to: CopyTo | None = None,
) -> None:
    """Handle one micro-batch of graded readings: history, alerts, summary and console preview.

    The history is written once, stamped with one processing time. The alerts and the counts are
    then read back from that written folder, so the batch is parsed once, nothing is cached,
    and the alerts table holds exactly the history's alert rows even if an executor is lost. An
    empty batch writes nothing (``nonempty`` says the caller has already checked); a batch
    without alerts leaves the alerts table alone. ``copy_to`` then gets the written rows of each table.
    """
    if not nonempty and batch.isEmpty():
        return
    spark = batch.sparkSession
    stamped = batch.withColumn("processed_at", F.current_timestamp()).select(*HISTORY_COLUMNS)
    write_batch(stamped, store.history, writer, batch_id)
    written = read_one_batch(spark, store.history, writer, batch_id, HISTORY_SCHEMA)
    # A retry may find its history merged with older batches, and its alerts still missing.
    written = stamped if written is None else written.select(*HISTORY_COLUMNS)
    if copy_to:
        copy_to("sensor_readings", written, batch_id)
    counts = written.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("alertLevel").isin(list(ALERT_LEVELS))).alias("alerts"),
    ).first()
    readings, alerts = int(counts["readings"]), int(counts["alerts"])
    if alerts:
        alert_rows = filter_alerts(written)
        write_batch(alert_rows, store.alerts, writer, batch_id)
        if copy_to:
            copy_to("alerts", alert_rows, batch_id)
        print(f"batch {batch_id}: first alerts")
        alert_preview(alert_rows, preview_rows).show(preview_rows, truncate=False)
    summary = spark.createDataFrame([(batch_id, readings, alerts)], "batch_id bigint, readings bigint, alerts bigint")
    write_batch(summary, store.summaries, writer, batch_id)
    print(f"batch {batch_id}: {readings} readings, {alerts} alerts")


def store_raw_batch(
    raw: DataFrame, batch_id: int, store: MonitorStore, writer: str, preview_rows: int = 20, copy_to: CopyTo | None = None
) -> None:
    """Handle one micro-batch of log rows: skip it cheaply when it holds no metric message, else
    spread, parse, grade and store it."""
    if raw.filter(F.col("topic").isin(list(METRIC_TOPICS.values()))).isEmpty():
        return
    store_batch(graded_stream(spread(raw)), batch_id, store, writer, preview_rows, nonempty=True, copy_to=copy_to)


def start_monitor_store(
    log_stream: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    starting: str = "latest",
    preview_rows: int = 20,
    copy_to: CopyTo | None = None,
) -> StreamingQuery:
    """Start the storage query: every graded reading to history, alerts to the alerts table.

    ``copy_to(table, rows, batch_id)`` can write each batch to another store as well, such as a
    database. A batch retried after a crash comes again under the same id.
    """
    spark = log_stream.sparkSession
    store = MonitorStore(store_root)
    writer = writer_id(spark, checkpoint)
    skip_earlier_messages(log_stream, checkpoint, starting)
    return (
        log_stream.writeStream.queryName(f"monitor-store-{writer}")
        .foreachBatch(lambda raw, batch_id: store_raw_batch(raw, batch_id, store, writer, preview_rows, copy_to))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def publish_batch(raw: DataFrame, batch_id: int, send: Send) -> None:
    """Grade one micro-batch of log rows and send its alerts; without alerts, send nothing.

    An alert gets an id of its own, the same on every retry, and names its reading as ``source_id``.
    """
    if raw.filter(F.col("topic").isin(list(METRIC_TOPICS.values()))).isEmpty():
        return
    own_id = F.shiftrightunsigned(F.xxhash64("topic", "publish_id"), 1)
    messages = alert_messages(graded_stream(spread(raw))).select(
        own_id.alias("publish_id"), F.col("publish_id").alias("source_id"), "topic", "message"
    ).persist()
    try:
        # One parallel pass fills the cache; the publish below then reads it.
        if messages.count() == 0:
            return
        send(messages)
    finally:
        messages.unpersist()


def start_alert_publisher(
    log_stream: DataFrame,
    target: str | Send,
    checkpoint: str,
    trigger: dict | None = None,
    starting: str = "latest",
) -> StreamingQuery:
    """Start the publishing query: each warning or critical reading as JSON on its alert topic.

    ``target`` is the folder of a file-backed log, or a function that sends rows with ``topic`` and
    ``message``, such as to a broker. Delivery is at least once: a batch retried after a crash may publish its messages again.
    """
    spark = log_stream.sparkSession
    send = sender(target)
    skip_earlier_messages(log_stream, checkpoint, starting)
    return (
        log_stream.writeStream.queryName(f"monitor-alert-publisher-{writer_id(spark, checkpoint)}")
        .foreachBatch(lambda df, batch_id: publish_batch(df, batch_id, send))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def run_monitor(
    log_stream: DataFrame,
    store_root: str,
    target: str | Send,
    checkpoint_root: str,
    trigger: dict | None = None,
    starting: str = "latest",
    copy_to: CopyTo | None = None,
) -> list[StreamingQuery]:
    """Start both monitor queries and wait until either stops; then stop the other too."""
    spark = log_stream.sparkSession
    # Forget queries that ended earlier in this session, so only these two can end the wait.
    spark.streams.resetTerminated()
    queries = [
        start_monitor_store(log_stream, store_root, f"{checkpoint_root}/store", trigger, starting, copy_to=copy_to),
        start_alert_publisher(log_stream, target, f"{checkpoint_root}/publish", trigger, starting),
    ]
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def read_history(spark: SparkSession, store_root: str) -> DataFrame:
    """The monitor's history table."""
    return read_batches(spark, MonitorStore(store_root).history, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def read_alerts(spark: SparkSession, store_root: str) -> DataFrame:
    """The monitor's alerts table."""
    return read_batches(spark, MonitorStore(store_root).alerts, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def read_summaries(spark: SparkSession, store_root: str) -> DataFrame:
    """Per non-empty micro-batch: its id, readings and alerts."""
    return read_batches(spark, MonitorStore(store_root).summaries, SUMMARY_SCHEMA).select("batch_id", "readings", "alerts")


def compact_store(spark: SparkSession, store_root: str) -> None:
    """Rewrite the history and alerts tables into few, large files; the monitor can go on afterwards."""
    for path in (MonitorStore(store_root).history, MonitorStore(store_root).alerts):
        compact_table(spark, path, HISTORY_SCHEMA)
