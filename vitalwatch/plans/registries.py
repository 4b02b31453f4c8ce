"""Registry jobs: load, validate, derive, merge and export the patient and device tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.functions.times import parse_iso_utc
from vitalwatch.operators import registry as reg
from vitalwatch.operators.envelopes import parse_metric_envelopes
from vitalwatch.plans.common import log_batch
from vitalwatch.session import run_folder
from vitalwatch.sources.files import csv_cells, read_devices_csv, read_patients_csv
from vitalwatch.sources.manifests import Manifest, delete_folder, read_folders, read_live, write_folder, write_manifest
from vitalwatch.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Outcome of one registry load."""

    table: str
    rows: int
    repeated_keys: int
    written: bool


def replace_registry(typed: DataFrame, key: str, path: str, name: str) -> LoadReport:
    """Write the rows to a new folder of the registry at ``path``, and let it replace the old one if all keys are unique.

    The rows are counted as they are written, and their keys are checked where they were written, so the source
    is read once and nothing is cached. With repeated keys, or when the load stops midway, the old
    registry stays; the repeated keys then are in ``<path>_rejected``. Read it with ``read_registry``.
    """
    spark, seen = typed.sparkSession, Observation()
    folder = write_folder(typed.observe(seen, F.count(F.lit(1)).alias("rows")), path, name)
    n = seen.get["rows"]
    repeated = reg.duplicate_keys(read_folders(spark, path, [folder], typed.schema), key)
    n_repeated = repeated.count()
    if n_repeated:
        rejected = write_folder(repeated, f"{path}_rejected", name)
        write_manifest(spark, f"{path}_rejected", Manifest({name: rejected}))
        delete_folder(spark, path, folder)
        log.error("%s: %d repeated %s values, registry left unchanged, see %s_rejected", name, n_repeated, key, path)
        return LoadReport(name, n, n_repeated, False)
    write_manifest(spark, path, Manifest({name: folder}))
    log.info("%s: loaded %d rows", name, n)
    return LoadReport(name, n, 0, True)


def read_registry(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The registry at ``path`` as its last good load left it."""
    return read_live(spark, path, schema)


def load_patient_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Type the patient file and replace the patient registry when its keys are unique."""
    typed = reg.type_patients(read_table(spark, tables, "patient_roster"))
    replace_registry(typed, "patientId", f"{run_folder(spark, 'registry')}/patients", "patients")
    return typed


def load_device_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Type the device file and replace the device registry when its keys are unique."""
    typed = reg.type_devices(read_table(spark, tables, "device_roster"))
    replace_registry(typed, "deviceId", f"{run_folder(spark, 'registry')}/devices", "devices")
    return typed


def start_registries(patients: DataFrame | None, devices: DataFrame | None, store: str) -> list[LoadReport]:
    """Load both registries under ``store``, each from its file's rows as text; report on those that were given.

    Neither load depends on the other: without a file, or with repeated keys, a registry stays as it was.
    """
    loads = [("patients", patients, reg.type_patients, "patientId"), ("devices", devices, reg.type_devices, "deviceId")]
    return [replace_registry(typed(rows), key, f"{store}/{name}", name) for name, rows, typed, key in loads if rows is not None]


def initialize_registries(spark: SparkSession, tables: str) -> DataFrame:
    """Load the patient and the device file into new registries, and report how each load went."""
    store = run_folder(spark, "registries")
    reports = start_registries(read_table(spark, tables, "patient_roster"), read_table(spark, tables, "device_roster"), store)
    rows = [(r.table, r.rows, r.repeated_keys, r.written, read_registry(spark, f"{store}/{r.table}").count() if r.written else 0) for r in reports]
    return spark.createDataFrame(rows, "registry string, rows_read bigint, repeated_keys bigint, loaded boolean, rows_stored bigint")


def duplicate_patient_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Patient ids occurring more than once in the patient file."""
    return reg.duplicate_keys(read_table(spark, tables, "patient_roster"), "patientId")


def duplicate_device_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Device ids occurring more than once in the device file."""
    return reg.duplicate_keys(read_table(spark, tables, "device_roster"), "deviceId")


def invalid_patient_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine patient rows that break the registry's domains, with their reasons."""
    path = f"{run_folder(spark, 'quarantine')}/invalid_patients"
    reg.invalid_patient_rows(read_table(spark, tables, "patient_roster")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def device_roster_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Device rows naming a patient that the patient file lacks."""
    return reg.orphan_devices(read_table(spark, tables, "device_roster"), read_table(spark, tables, "patient_roster"))


def derive_device_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Build the device registry from the readings file's last line per device and write it.

    The manufacturer is unknown from readings (null); the install time is the source line's own
    reading time.
    """
    readings = read_table(spark, tables, "replay_readings")
    devices = reg.derive_devices(readings, F.lit(None).cast("string"), parse_iso_utc(F.col("timestamp")))
    path = f"{run_folder(spark, 'registry')}/devices"
    devices.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def device_updates_from_log(log_rows: DataFrame) -> DataFrame:
    """Registry rows from the latest reading of each device in the log (by broker time, then id)."""
    parsed = parse_metric_envelopes(log_rows, keep=("publish_id", "topic", "publish_ts"))
    last = reg.latest_per_device(
        parsed.select("deviceId", "publish_ts", "publish_id", "metric", "patientId"), ["publish_ts", "publish_id"]
    )
    derived = reg.device_row_from_reading(F.col("metric"))
    return last.select(
        "deviceId",
        derived["type"].alias("type"),
        F.lit(None).cast("string").alias("manufacturer"),
        derived["capabilities"].alias("capabilities"),
        "patientId",
        F.col("publish_ts").alias("installedAt"),
    )


def upsert_device_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each device's latest log reading into the loaded device registry and write it."""
    existing = reg.type_devices(read_table(spark, tables, "device_roster"))
    merged = reg.upsert_devices(existing, device_updates_from_log(log_batch(spark, tables)))
    path = f"{run_folder(spark, 'registry')}/devices_merged"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header and no index column; cells with commas, quotes or line breaks are quoted.

    Text is written exactly: the writer's default trimming of surrounding spaces is turned off.
    An existing ``path`` is an error unless ``mode`` says to overwrite it.
    """
    (
        rows.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_back(spark: SparkSession, path: str, columns: list[str], line_no: str | None = None) -> DataFrame:
    """A written CSV read back with every cell as text, after its position as ``line_no``."""
    return csv_cells(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in columns]), line_no)


def export_patients_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the loaded patients as CSV with bracketed list cells; return the file read back."""
    text = reg.patients_as_text(reg.type_patients(read_table(spark, tables, "patient_roster")))
    path = f"{run_folder(spark, 'export')}/patients_csv"
    write_csv(text, path)
    return read_csv_back(spark, path, list(reg.PATIENT_COLUMNS))


def export_devices_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the loaded devices as CSV with bracketed list cells; return the file read back."""
    text = reg.devices_as_text(reg.type_devices(read_table(spark, tables, "device_roster")))
    path = f"{run_folder(spark, 'export')}/devices_csv"
    write_csv(text, path)
    return read_csv_back(spark, path, list(reg.DEVICE_COLUMNS))


def load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows read by each registry load and by the replay."""
    names = ("patient_roster", "device_roster", "replay_readings")
    counts = [
        read_table(spark, tables, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_registry_file(spark: SparkSession, csv_path: str, registry_path: str, kind: str) -> LoadReport | None:
    """Load a patient or device CSV file into its registry table.

    ``kind`` is ``patients`` or ``devices``. A missing file is reported and leaves the registry as
    it was (returns None); repeated keys leave it as it was too; otherwise the table is replaced
    whole by the file's rows.
    """
    if kind == "patients":
        rows = read_patients_csv(spark, csv_path)
        typed, key = (None, "patientId") if rows is None else (reg.type_patients(rows), "patientId")
    elif kind == "devices":
        rows = read_devices_csv(spark, csv_path)
        typed, key = (None, "deviceId") if rows is None else (reg.type_devices(rows), "deviceId")
    else:
        raise ValueError(f"kind must be 'patients' or 'devices', not {kind!r}")
    if typed is None:
        log.warning("%s: %s not found, registry left unchanged", kind, csv_path)
        return None
    return replace_registry(typed, key, registry_path, kind)
