"""Reading Parquet tables as batches or as streams.

A folder of tables holds one ``<name>.parquet`` per table. Streams read new files of a table as
they appear; on a real deployment the log would be a Kafka topic set instead (see ``topic_log``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

INPUT_PARTITIONS = "spark.vitalwatch.inputPartitions"

#: Setting for how many files a task writes side by side, and the number that covers all topics and collections.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 16

# Raw message log: one row per delivered message.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("publish_id", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition_no", T.IntegerType(), False),
        T.StructField("log_offset", T.LongType(), False),
        T.StructField("publish_ts", T.TimestampType(), False),
        T.StructField("payload", T.BinaryType()),
    ]
)

# The readings file as read with a header: every column text except the line number and value.
READINGS_FILE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("timestamp", T.StringType()),
        T.StructField("patientId", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("alertLevel", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(root, name))


def file_stream(spark: SparkSession, schema: T.StructType) -> DataStreamReader:
    """A stream reader that takes new files whatever their age, such as restored or copied ones."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: every file of it becomes input once.

    A table stored as a folder of files is streamed as that folder; a table stored as one file is
    picked out of the folder of tables by its name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return stream_folder(spark, path, schema, max_files_per_trigger)
    reader = file_stream(spark, schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a folder of Parquet files, including ``key=value`` partition folders."""
    reader = file_stream(spark, schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many partitions as the session's ``spark.vitalwatch.inputPartitions`` says.

    Unset, the input keeps the splits it was read in, which suits any log of many files. The setting
    helps where a log is one row group, which a single core would otherwise parse.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def write_by_folder(rows: DataFrame, path: str, columns: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``rows`` as Parquet with a folder for each value of ``columns``.

    Each task keeps a file open per folder and writes its rows as they come. By default Spark sorts them by
    folder first, and so holds all rows of a task in memory.
    """
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(max(int(before), MOST_OPEN_FILES)))
    try:
        rows.write.mode(mode).partitionBy(*columns).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)
