"""Retry-safe table writes from micro-batches, and the shared pieces of every streaming job.

Each micro-batch writes a folder of its own, which counts once the table's manifest names it. A batch that
is retried after a crash takes the place of its earlier folder instead of duplicating it. The writer
id is fixed per checkpoint, so a fresh checkpoint never replaces an older run's rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.sources.files import read_marker, write_marker
from vitalwatch.sources.manifests import (
    BATCH_COLUMN,
    Manifest,
    read_folders,
    read_live,
    read_manifest,
    write_folder,
    write_manifest,
)

#: Gets a table's name, the rows that a micro-batch added to it, and the batch's id.
CopyTo = Callable[[str, DataFrame, int], None]

# The monitor's trigger: a micro-batch every ten seconds.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def writer_id(spark: SparkSession, checkpoint: str) -> str:
    """The writer id tied to ``checkpoint``: created on first start, reused on every restart."""
    marker = f"{checkpoint}.writer"
    found = read_marker(spark, marker)
    if found:
        return found
    made = uuid.uuid4().hex[:12]
    write_marker(spark, marker, made)
    return made


def batch_tag(writer: str, batch_id: int) -> str:
    """Name of one micro-batch of one writer."""
    return f"{writer}_{batch_id:012d}"


def write_batch(rows: DataFrame, path: str, writer: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, replacing whatever an earlier attempt of it wrote.

    A batch that has since been merged with others is there already, and stays as it is.
    """
    spark, tag = rows.sparkSession, batch_tag(writer, batch_id)
    if batch_id <= read_manifest(spark, path).merged.get(writer, -1):
        return
    folder = write_folder(rows, path, tag, partition_by)
    before = read_manifest(spark, path)
    write_manifest(spark, path, Manifest(before.folders | {tag: folder}, before.merged))


def _merged(manifest: Manifest, name: str, folder: str) -> Manifest:
    """The manifest of a table whose batches one folder replaces; none of them is written again."""
    merged = dict(manifest.merged)
    for writer, _, batch_id in (tag.rpartition("_") for tag in manifest.folders):
        if writer:
            merged[writer] = max(merged.get(writer, -1), int(batch_id))
    return Manifest({name: folder}, merged)


def replace_table(rows: DataFrame, path: str) -> None:
    """Replace all batches at ``path`` by one that holds ``rows``; later batches are added beside it."""
    folder = write_folder(rows, path, "backfill")
    write_manifest(rows.sparkSession, path, _merged(read_manifest(rows.sparkSession, path), "backfill", folder))


def read_one_batch(spark: SparkSession, path: str, writer: str, batch_id: int, schema: T.StructType | None = None) -> DataFrame | None:
    """The rows one micro-batch wrote at ``path``, or None once they were merged with those of others."""
    folder = read_manifest(spark, path).folders.get(batch_tag(writer, batch_id))
    return read_folders(spark, path, [folder], schema).drop(BATCH_COLUMN) if folder else None


def compact_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Rewrite all batches at ``path`` as one folder of few, large files (``advisoryPartitionSizeInBytes`` each).

    Readers turn to it when the manifest does, so a compaction that stops midway changes nothing. The replaced
    folders stay until you delete them.
    """
    before = read_manifest(spark, path)
    if len(before.folders) < 2:
        return
    rows = read_folders(spark, path, list(before.folders.values()), schema).drop(BATCH_COLUMN)
    folder = write_folder(rows.hint("rebalance"), path, "compacted")
    write_manifest(spark, path, _merged(before, "compacted", folder))


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by ``write_batch`` at ``path``; with a ``schema``, a table without any batch reads as empty."""
    return read_live(spark, path, schema)


def read_latest_updates(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None
) -> DataFrame:
    """Current values of an aggregate written as per-batch updates: the latest batch per key.

    Batch tags sort in batch order, and ``max_by`` combines map-side, so a key updated in many
    batches never gathers in one task.
    """
    updates = read_folders(spark, path, list(read_manifest(spark, path).folders.values()), schema)
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
