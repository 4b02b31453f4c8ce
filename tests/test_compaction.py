"""Compaction of batch tables, and quoted numbers that aren't."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.functions.readings import parse_json_struct
from vitalwatch.sources.manifests import unused_folders
from vitalwatch.streaming import sinks

SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def ids(spark, path):
    return sorted(r["id"] for r in sinks.read_batches(spark, path, SCHEMA).collect())


def test_compaction_keeps_every_row_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    sinks.compact_table(spark, path, SCHEMA)
    for batch in range(4):
        sinks.write_batch(spark.range(batch * 10, batch * 10 + 10, numPartitions=3), path, "w", batch)

    # Stopped after the new files are written, but before they count.
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_manifest", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sinks.compact_table(spark, path, SCHEMA)
    unused = unused_folders(spark, path)
    assert [p.name for p in tmp_path.glob("table/batch=compacted-*")] == [os.path.basename(u) for u in unused]
    assert ids(spark, path) == list(range(40))

    sinks.compact_table(spark, path, SCHEMA)
    assert ids(spark, path) == list(range(40))
    assert sinks.read_batches(spark, path, SCHEMA).select(F.input_file_name()).distinct().count() == 1
    sinks.write_batch(spark.range(30, 40), path, "w", 3)  # a retry of a batch that was compacted
    sinks.write_batch(spark.range(40, 50), path, "w", 4)
    assert ids(spark, path) == list(range(50))
    sinks.compact_table(spark, path, SCHEMA)
    assert ids(spark, path) == list(range(50))
    sinks.replace_table(spark.range(5), path)
    assert ids(spark, path) == list(range(5))
    for folder in unused_folders(spark, path):
        shutil.rmtree(folder)
    sinks.write_batch(spark.range(5, 7), path, "w", 5)
    assert ids(spark, path) == list(range(7)) and unused_folders(spark, path) == []


def test_quoted_non_finite_values_are_text(spark):
    texts = ['{"value":"NaN"}', '{"value":"-Infinity","unit":"x"}', '{"value":NaN}', '{"value":7.5}', '{"value":"7.5"}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.select("i", parse_json_struct(F.col("t")).alias("p")).orderBy("i").select("p.value").collect()]
    assert got[:2] == [None, None] and math.isnan(got[2]) and got[3:] == [7.5, None]
