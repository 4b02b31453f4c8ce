"""The archive job: copy every message of the seven topics into its collection with ingest
metadata, without regrading, as one streaming query per consumer group."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalwatch.operators.archive import archive_log_line, parse_documents, route_archive, tag_ingest
from vitalwatch.sources.tables import spread
from vitalwatch.streaming.sinks import DEFAULT_TRIGGER, CopyTo, read_batches, read_one_batch, write_batch, writer_id

DOCUMENT_COLUMNS = ("publish_id", "collection", "kafka_topic", "raw", "is_object", "fields", "received_at")
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("publish_id", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)
STORED_SCHEMA = T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField("line", T.StringType())])


@dataclass(frozen=True)
class ArchiveStore:
    """Folder layout of the archive: one document table partitioned by collection.

    Each stored document carries its audit line, so the audit log is a projection of the table
    and needs no second write.
    """

    root: str

    @property
    def documents(self) -> str:
        return f"{self.root}/documents"

    def checkpoint(self, group: str) -> str:
        """Each consumer group keeps its own position."""
        return f"{self.root}/_groups/{group}"


def archive_documents(log: DataFrame) -> DataFrame:
    """Stored documents of a log (batch or stream): routed, parsed without schema, tagged."""
    return tag_ingest(parse_documents(route_archive(log)))


def store_batch(raw: DataFrame, batch_id: int, store: ArchiveStore, writer: str, copy_to: CopyTo | None = None) -> None:
    """Route, parse and tag one micro-batch of log rows; write its documents with audit lines.

    One write, one parse: nothing is cached and nothing is computed twice. ``copy_to`` then gets the
    written documents.
    """
    if raw.isEmpty():
        return
    docs = archive_documents(spread(raw)).withColumn("line", archive_log_line(F.col("kafka_topic")))
    write_batch(docs.select(*DOCUMENT_COLUMNS, "line"), store.documents, writer, batch_id, partition_by=("collection",))
    if copy_to:
        written = read_one_batch(raw.sparkSession, store.documents, writer, batch_id, STORED_SCHEMA)
        copy_to("documents", docs if written is None else written, batch_id)


def start_archive(
    log_stream: DataFrame,
    store_root: str,
    group: str = "archive",
    trigger: dict | None = None,
    copy_to: CopyTo | None = None,
) -> StreamingQuery:
    """Start archiving from the earliest message; a named group resumes from its own position.

    ``copy_to(table, rows, batch_id)`` can write each batch to another store as well.
    """
    spark = log_stream.sparkSession
    store = ArchiveStore(store_root)
    checkpoint = store.checkpoint(group)
    writer = writer_id(spark, checkpoint)
    return (
        log_stream.writeStream.queryName(f"archive-{group}")
        .foreachBatch(lambda df, batch_id: store_batch(df, batch_id, store, writer, copy_to))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_documents(spark: SparkSession, store_root: str) -> DataFrame:
    """The archived documents."""
    return read_batches(spark, ArchiveStore(store_root).documents, STORED_SCHEMA).select(*DOCUMENT_COLUMNS)


def read_audit_lines(spark: SparkSession, store_root: str) -> DataFrame:
    """The archive's audit lines."""
    return read_batches(spark, ArchiveStore(store_root).documents, STORED_SCHEMA).select("publish_id", "line")
