"""Text files read with a header (readings, patients, devices) and small markers on the shared
file system, all through Spark and Hadoop so they work on any cluster storage."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.operators.positions import number_rows
from vitalwatch.sources.csv_records import csv_records
from vitalwatch.sources.tables import READINGS_FILE_SCHEMA

log = logging.getLogger(__name__)

PATIENT_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("patientId", "name", "dateOfBirth", "gender", "ward", "medicalHistory", "assignedDevices")]
)
DEVICE_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("deviceId", "type", "manufacturer", "capabilities", "patientId", "installedAt")]
)
# The readings file on disk has no line numbers; they come from the reader.
READINGS_CSV_SCHEMA = T.StructType([f for f in READINGS_FILE_SCHEMA.fields if f.name != "line_no"])


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that holds ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it is absent."""
    if not path_exists(spark, path):
        return None
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file beside ``path``, then put it in place of the old one in a single rename."""
    sc = spark.sparkContext
    fs, part = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex[:12]}")
    stream = fs.create(part)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    rename = sc._jvm.org.apache.hadoop.fs.Options.Rename
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(part.toUri(), sc._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(part), fs.makeQualified(_fs_and_path(spark, path)[1]), options)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file (a folder holding one text file)."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker written by ``write_marker``, or None when absent."""
    if not path_exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return None if row is None else row[0]


def csv_cells(spark: SparkSession, path: str, schema: T.StructType, line_no: str | None = None) -> DataFrame:
    """The cells of a CSV file or folder with a header, after each record's position from 0 on as ``line_no``.

    Quoted cells keep commas, quotes, line breaks and outer spaces. An empty cell is null, and one of two
    quotes is empty text: the parser would take both for null unless null had a name that no cell has.
    Files follow each other by their part number, then by name; one without a number comes first.
    """
    options = {
        "quote": '"', "escape": '"', "multiLine": "true", "nullValue": uuid.uuid4().hex, "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE",
    }
    records = csv_records(spark, path)
    if line_no:
        part = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).try_cast("bigint")
        records = number_rows(records, [], F.struct(part, "file", "block"), [F.col("line").asc()], name=line_no, start=0)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    cells = records.withColumn("cells", F.from_csv("record", fields, options))
    return cells.select(*([line_no] if line_no else []), "cells.*")


def read_csv_text(
    spark: SparkSession, path: str, schema: T.StructType, line_no: str | None = None
) -> DataFrame | None:
    """Read a CSV file with a header, every cell as text; quoted cells keep commas and quotes.

    A missing file is reported and gives None, so a caller can keep its previous table.
    """
    if not path_exists(spark, path):
        log.warning("file not found, nothing loaded: %s", path)
        return None
    return csv_cells(spark, path, schema, line_no)


def read_patients_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """The patient file as text rows, or None when it is missing."""
    return read_csv_text(spark, path, PATIENT_FILE_SCHEMA)


def read_devices_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """The device file as text rows, or None when it is missing."""
    return read_csv_text(spark, path, DEVICE_FILE_SCHEMA)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """The readings file with a fixed schema, or None when it is missing.

    ``line_no`` is each reading's position in the file, or in the folder of part files that
    ``export_readings_csv`` writes. A large file is read by many tasks.
    """
    return read_csv_text(spark, path, READINGS_CSV_SCHEMA, "line_no")
