"""Readings joined to the metric catalog as they arrive, so that charts need no join of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalwatch.operators.envelopes import parse_metric_envelopes
from vitalwatch.operators.reports import attach_metric_config
from vitalwatch.streaming.sinks import DEFAULT_TRIGGER, read_batches, write_batch, writer_id

COLUMNS = ("publish_id", "metric", "unit", "catalog_unit", "normal_bands", "warning_bands", "critical_bands")


def readings_with_config(log_stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each reading of a stream with its catalog unit and bands; those of unknown metrics have nulls."""
    return attach_metric_config(parse_metric_envelopes(log_stream), catalog).select(*COLUMNS)


def start_readings_with_config(
    log_stream: DataFrame, catalog: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start a query that adds each reading with its catalog entry to the table at ``path``.

    The catalog is a fixed side of the join: no state is kept, and its files are read anew for each micro-batch.
    """
    writer = writer_id(log_stream.sparkSession, checkpoint)
    return (
        readings_with_config(log_stream, catalog)
        .writeStream.queryName(f"readings-with-config-{writer}")
        .foreachBatch(lambda rows, batch_id: write_batch(rows, path, writer, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_readings_with_config(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``start_readings_with_config`` fills."""
    return read_batches(spark, path, schema).select(*COLUMNS)
