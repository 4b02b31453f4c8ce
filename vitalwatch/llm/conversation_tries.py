"""The tree of shared beginnings of conversations: which are common, where they part, what reuse would save.

Equal conversations collapse into one weighted sequence first. Sequences that go on in others aren't leaves.
Each sequence then adds its weight to all of its beginnings. Texts are only read once, to name each
beginning by a hash; everything after that moves short rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.workspace import stored

_ROOT = b""
_BEGINNINGS = "conv_id long, depth long, beginning binary, parent binary, n_bytes long, total long, ends boolean"
_SEQUENCES = "beginning binary, conv_id long, depth long, total long, weight long, ends_sha256 string"


def _arrow(schema) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(f.name, kinds[f.dataType.typeName()]) for f in schema])


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _name_beginnings(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per beginning of each conversation; a row waits until it is known whether another turn follows."""
    waiting = None
    for batch in batches:
        out = []
        for conv_id, opens, turn, n_bytes in zip(*[column.to_pylist() for column in batch.columns]):
            if opens:
                if waiting:
                    out.append((*waiting, True))
                waiting = (conv_id, 0, _ROOT, None, 0, 0)
                continue
            out.append((*waiting, False))
            _, depth, parent, _, _, total = waiting
            waiting = (conv_id, depth + 1, hashlib.sha256(parent + turn).digest()[:16], parent, n_bytes, total + n_bytes)
        yield _batch(out, schema)
    if waiting:
        yield _batch([(*waiting, True)], schema)


def _collapse(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, with the hash of its sorted ids, however many there are."""
    first, weight, digest = None, 0, None
    for batch in batches:
        out = []
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if first is None or row[0] != first[0]:
                if first:
                    out.append((*first, weight, digest.hexdigest()))
                first, weight, digest = row, 0, hashlib.sha256()
            digest.update(f"{',' * (weight > 0)}{row[1]}".encode())
            weight += 1
        yield _batch(out, schema)
    if first:
        yield _batch([(*first, weight, digest.hexdigest())], schema)


def conversation_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one to whole conversations.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are read by number,
    those without one first, equal numbers in a fixed order; null roles and texts count as empty, and rows
    without a conv_id don't count. ``ids`` (``conv_id``) may add conversations without a turn. Returns:

    - conv_id: the smallest conversation that begins so; depth: its number of turns; parent_conv_id: conv_id of
      the beginning one turn shorter
    - n_convs: conversations that begin so; n_children: different next turns; n_leaves: beginnings below (or
      this one) that nothing continues
    - saved_tokens: UTF-8 bytes of last turns below and here that need not be read again, once their beginning is kept
    - ends_sha256: hash of the comma-joined ids, in order, of the conversations that end here
    """
    spark = conversations.sparkSession
    text = lambda name: F.coalesce(F.col(name), F.lit("")).cast("binary")
    # The role's length keeps "ab" + "c" apart from "a" + "bc".
    turn = F.unhex(F.sha2(F.concat(F.length(text("role")).cast("string").cast("binary"), F.lit(b":"), text("role"), text("text")), 256))
    known = conversations.where("conv_id IS NOT NULL")
    turns = known.select(
        "conv_id", F.lit(False).alias("opens"), turn.alias("turn_hash"), F.octet_length(text("text")).cast("long").alias("n_bytes"),
        F.col("turn").alias("place"),
    )
    every = known.select("conv_id") if ids is None else known.select("conv_id").union(ids.select("conv_id").dropna())
    opening = every.distinct().select(
        "conv_id", F.lit(True).alias("opens"), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.lit(None).cast("long")
    )
    rows = turns.union(opening).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("opens"), F.col("place").asc_nulls_first(), "turn_hash"
    ).drop("place")
    schema = spark.createDataFrame([], _BEGINNINGS).schema
    arrow = _arrow(schema)
    beginnings = stored(rows.mapInArrow(lambda batches: _name_beginnings(batches, arrow), schema), "trie-beginnings")

    whole = beginnings.where("ends").select("beginning", "conv_id", "depth", "total")
    schema = spark.createDataFrame([], _SEQUENCES).schema
    arrow_sequences = _arrow(schema)
    collapsed = whole.repartition("beginning", "depth").sortWithinPartitions("beginning", "conv_id")
    sequences = stored(collapsed.mapInArrow(lambda batches: _collapse(batches, arrow_sequences), schema), "trie-sequences")

    longer = beginnings.where("NOT ends").select("beginning").distinct()
    leaves = sequences.join(longer, "beginning", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    one_each = sequences.select(
        F.col("conv_id").alias("id"), F.col("depth").alias("length"), F.col("total").alias("whole"), "weight"
    ).join(leaves.withColumnRenamed("conv_id", "leaf_id"), F.expr("id = leaf_id"), "left").drop("leaf_id")
    paths = stored(beginnings.drop("ends").join(one_each, F.expr("conv_id = id")).drop("id"), "trie-paths")

    # A beginning belongs to the smallest conversation that has it, and with it everything that this one alone adds.
    smallest = paths.groupBy("beginning").agg(F.min(F.struct("conv_id", "depth", (F.col("total") - F.col("n_bytes")).alias("before"))).alias("own"))
    own = smallest.select("own.*").groupBy(F.col("conv_id").alias("id")).agg(F.min(F.struct("depth", "before")).alias("own"))
    counted = paths.join(own, F.expr("conv_id = id"), "left")
    before = F.col("total") - F.col("n_bytes")
    read = F.col("weight") * (F.col("whole") - before)
    kept = F.when(F.col("own").isNull(), 0).otherwise(F.col("whole") - F.greatest(before, F.col("own.before")))
    goes_on = (F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("own.depth"))
    nodes = counted.groupBy("beginning").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count_if(goes_on).alias("n_children"), F.count("leaf").alias("n_leaves"),
        F.sum(read - kept).alias("saved_tokens"),
    )
    parents = smallest.select(F.col("beginning").alias("parent"), F.col("own.conv_id").alias("parent_conv_id"))
    ends = sequences.select("beginning", "ends_sha256")
    return nodes.join(parents, "parent", "left").join(ends, "beginning", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
