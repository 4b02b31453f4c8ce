"""Tables made of folders, with one small file that lists which of them count.

A write makes a new folder, and the table changes only when its manifest does, in one rename. So readers see
all of a write or nothing, and a write that stops midway leaves the table as it was. Folders that the
manifest no longer lists are left for the table's owner to delete (``unused_folders``).

Two writers must not change the same table at the same moment.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalwatch.sources.files import path_exists, read_text_file, replace_text_file
from vitalwatch.sources.tables import write_by_folder

MANIFEST = "_manifest.json"

#: Column that names the folder of a row, as Spark reads it from the folder's own name.
BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class Manifest:
    """The live folders of a table by the name of their batch, and each writer's last batch within merged ones."""

    folders: dict[str, str] = field(default_factory=dict)
    merged: dict[str, int] = field(default_factory=dict)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """The manifest of the table at ``path``; empty before its first write."""
    text = read_text_file(spark, f"{path}/{MANIFEST}")
    return Manifest() if text is None else Manifest(**json.loads(text))


def write_manifest(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Let the table consist of the manifest's folders from now on."""
    replace_text_file(spark, f"{path}/{MANIFEST}", json.dumps(asdict(manifest)))


def write_folder(rows: DataFrame, path: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``rows`` to a new folder of the table, which doesn't count yet; return the folder's name."""
    folder = f"{BATCH_COLUMN}={name}-{uuid.uuid4().hex[:12]}"
    write_by_folder(rows, f"{path}/{folder}", partition_by)
    return folder


def delete_folder(spark: SparkSession, path: str, folder: str) -> None:
    """Delete a folder that ``write_folder`` has just made and that won't count."""
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}")
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def read_folders(spark: SparkSession, path: str, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of some folders, with BATCH_COLUMN; with a ``schema``, no folders read as an empty table."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        schema = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType())])
        if not folders:
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(*[f"{path}/{folder}" for folder in folders])


def read_live(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of the table."""
    return read_folders(spark, path, list(read_manifest(spark, path).folders.values()), schema).drop(BATCH_COLUMN)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table that no longer count, or whose write never finished.

    They can be deleted while nobody writes to the table or still reads an earlier state of it.
    """
    if not path_exists(spark, path):
        return []
    live = set(read_manifest(spark, path).folders.values())
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
    return sorted(f"{path}/{name}" for name in names if name not in live)
