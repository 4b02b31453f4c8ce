"""Patient and device registries: typing the text files, validation, derivation from readings,
merging updates, and CSV export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.lists import format_list_text, is_list_text, parse_list_text
from vitalwatch.functions.times import format_iso_utc_micros, parse_iso_date, parse_iso_utc
from vitalwatch.vocabulary import GENDERS, MEDICAL_HISTORY_ITEMS, WARDS

PATIENT_COLUMNS = ("patientId", "name", "dateOfBirth", "gender", "ward", "medicalHistory", "assignedDevices")
DEVICE_COLUMNS = ("deviceId", "type", "manufacturer", "capabilities", "patientId", "installedAt")


def type_patients(text_rows: DataFrame) -> DataFrame:
    """Patient file rows (all text) typed: real ``yyyy-MM-dd`` dates, list cells as arrays."""
    return text_rows.select(
        "patientId",
        "name",
        parse_iso_date(F.col("dateOfBirth")).alias("dateOfBirth"),
        "gender",
        "ward",
        parse_list_text(F.col("medicalHistory")).alias("medicalHistory"),
        parse_list_text(F.col("assignedDevices")).alias("assignedDevices"),
    )


def type_devices(text_rows: DataFrame) -> DataFrame:
    """Device file rows (all text) typed: list cells as arrays, install time as a UTC instant."""
    return text_rows.select(
        "deviceId",
        "type",
        "manufacturer",
        parse_list_text(F.col("capabilities")).alias("capabilities"),
        "patientId",
        parse_iso_utc(F.col("installedAt")).alias("installedAt"),
    )


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Key values occurring in two or more rows (exact text), with their row counts."""
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") >= 2)
    )


def patient_problems(text_rows: DataFrame) -> Column:
    """The list of domain problems of a patient file row, in a fixed order; empty when valid."""
    items = parse_list_text(F.col("medicalHistory"))
    bad_item = F.exists(items, lambda x: ~F.coalesce(x.isin(list(MEDICAL_HISTORY_ITEMS)), F.lit(False)))
    checks = [
        ("bad_date", parse_iso_date(F.col("dateOfBirth")).isNull()),
        ("bad_gender", ~F.coalesce(F.col("gender").isin(list(GENDERS)), F.lit(False))),
        ("bad_ward", ~F.coalesce(F.col("ward").isin(list(WARDS)), F.lit(False))),
        ("bad_history", ~is_list_text(F.col("medicalHistory")) | F.coalesce(bad_item, F.lit(False))),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def invalid_patient_rows(text_rows: DataFrame) -> DataFrame:
    """Patient file rows with at least one problem, each with its reasons."""
    return (
        text_rows.select("patientId", patient_problems(text_rows).alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def orphan_devices(device_rows: DataFrame, patient_rows: DataFrame) -> DataFrame:
    """Device rows naming a patient that the patient file does not hold (left anti join)."""
    patients = patient_rows.select("patientId").distinct()
    return (
        device_rows.filter(F.col("patientId").isNotNull())
        .join(patients, "patientId", "left_anti")
        .select("deviceId", "patientId")
    )


def device_row_from_reading(metric: Column) -> dict[str, Column]:
    """Registry fields that a reading determines: type and capabilities from its metric."""
    return {
        "type": F.concat(metric, F.lit("Monitor")),
        "capabilities": F.array(metric),
    }


def latest_per_device(readings: DataFrame, order: list[str]) -> DataFrame:
    """The whole row of each non-null device's last reading by ``order`` (largest wins).

    ``max_by`` over a struct combines map-side, so a busy device costs one row per task.
    """
    cols = [c for c in readings.columns if c != "deviceId"]
    latest = F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    return (
        readings.filter(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(latest)
        .select("deviceId", "_last.*")
    )


def derive_devices(readings: DataFrame, manufacturer: Column, installed_at: Column) -> DataFrame:
    """One registry row per device from its last line in the readings file (largest ``line_no``)."""
    last = latest_per_device(readings.select("deviceId", "line_no", "metric", "patientId", "timestamp"), ["line_no"])
    derived = device_row_from_reading(F.col("metric"))
    return last.select(
        "deviceId",
        derived["type"].alias("type"),
        manufacturer.alias("manufacturer"),
        derived["capabilities"].alias("capabilities"),
        "patientId",
        installed_at.alias("installedAt"),
    )


def upsert_devices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge: each updated device once (source ``log``); untouched existing rows stay (``roster``).

    ``updates`` holds one row per device with the registry columns. Existing rows of an updated
    device are replaced however many there are. The merge is an anti join plus a union, so no
    group of repeated keys is ever gathered in one place.
    """
    kept = existing.join(updates.select("deviceId"), "deviceId", "left_anti").withColumn("source", F.lit("roster"))
    fresh = updates.withColumn("source", F.lit("log"))
    return kept.select(*DEVICE_COLUMNS, "source").unionByName(fresh.select(*DEVICE_COLUMNS, "source"))


def patients_as_text(patients: DataFrame) -> DataFrame:
    """Typed patients back to CSV cells: ISO dates and bracketed list text."""
    return patients.select(
        "patientId",
        "name",
        F.date_format("dateOfBirth", "yyyy-MM-dd").alias("dateOfBirth"),
        "gender",
        "ward",
        format_list_text(F.col("medicalHistory")).alias("medicalHistory"),
        format_list_text(F.col("assignedDevices")).alias("assignedDevices"),
    )


def devices_as_text(devices: DataFrame) -> DataFrame:
    """Typed devices back to CSV cells: bracketed list text and UTC microsecond times."""
    return devices.select(
        "deviceId",
        "type",
        "manufacturer",
        format_list_text(F.col("capabilities")).alias("capabilities"),
        "patientId",
        format_iso_utc_micros(F.col("installedAt")).alias("installedAt"),
    )
