"""Registry loading, validation, merging and CSV round trips on small hand-built files."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vitalwatch.functions.lists import format_list_text, parse_list_text
from vitalwatch.operators import registry as reg
from vitalwatch.plans.registries import read_csv_back, read_registry, replace_registry, write_csv
from vitalwatch.sources.files import read_devices_csv, read_patients_csv
from vitalwatch.sources.manifests import unused_folders

# Made-up patient file for the test, with quoted commas, a double-quoted list and a bad date.
PATIENTS_CSV = """patientId,name,dateOfBirth,gender,ward,medicalHistory,assignedDevices
P-0001,"Doe, Jane",1950-02-28,F,ICU,"['hypertension', 'asthma']",[]
P-0002,O'Brien,1960-02-30,M, icu,"[""diabetes""]",[]
P-0003,,unknown,X,General,['flu'],[]
"""


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="vitalwatch-csv-")
    path = os.path.join(folder, "file.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_patient_csv_is_read_and_typed(spark):
    rows = read_patients_csv(spark, _write(PATIENTS_CSV))
    typed = {r.patientId: r for r in reg.type_patients(rows).collect()}
    assert typed["P-0001"].name == "Doe, Jane"
    assert typed["P-0001"].dateOfBirth == date(1950, 2, 28)
    assert typed["P-0001"].medicalHistory == ["hypertension", "asthma"]
    assert typed["P-0001"].assignedDevices == []
    assert typed["P-0002"].dateOfBirth is None
    assert typed["P-0002"].medicalHistory == ["diabetes"]
    reasons = {r.patientId: r.reasons for r in reg.invalid_patient_rows(rows).collect()}
    assert reasons == {"P-0002": ["bad_date", "bad_ward"], "P-0003": ["bad_date", "bad_gender", "bad_history"]}


def test_missing_file_is_reported_and_nothing_loaded(spark):
    assert read_patients_csv(spark, "/nonexistent/patients.csv") is None
    assert read_devices_csv(spark, "/nonexistent/devices.csv") is None


def test_list_text_round_trip(spark):
    df = spark.createDataFrame([("[]",), ("['a']",), ("['a', 'b']",), ('["x","y"]',), ("[a]",), (None,), ("['a',]",)], "t string")
    got = [r.items for r in df.select(parse_list_text(F.col("t")).alias("items")).collect()]
    assert got == [[], ["a"], ["a", "b"], ["x", "y"], None, None, None]
    back = df.select(format_list_text(parse_list_text(F.col("t"))).alias("t")).collect()
    assert [r.t for r in back] == ["[]", "['a']", "['a', 'b']", "['x', 'y']", None, None, None]


def test_duplicate_keys_keep_the_old_registry(spark):
    folder = tempfile.mkdtemp(prefix="vitalwatch-reg-")
    path = os.path.join(folder, "patients")
    good = reg.type_patients(read_patients_csv(spark, _write(PATIENTS_CSV)))
    assert replace_registry(good, "patientId", path, "patients").written
    dup = good.unionByName(good.limit(1))
    report = replace_registry(dup, "patientId", path, "patients")
    assert not report.written and report.repeated_keys == 1
    assert read_registry(spark, path).count() == 3
    assert [r.row_count for r in read_registry(spark, f"{path}_rejected").collect()] == [2]
    smaller = good.filter("patientId = 'P-0001'")
    assert replace_registry(smaller, "patientId", path, "patients").written
    assert [r.patientId for r in read_registry(spark, path).collect()] == ["P-0001"]


def test_a_load_that_stops_midway_keeps_the_old_registry(spark, tmp_path):
    path, stop = str(tmp_path / "devices"), F.raise_error(F.lit("disk full"))
    assert replace_registry(spark.range(5).withColumnRenamed("id", "deviceId"), "deviceId", path, "devices").rows == 5
    broken = spark.range(100, numPartitions=8).select(F.when(F.col("id") < 90, F.col("id")).otherwise(stop).alias("deviceId"))
    with pytest.raises(Exception, match="disk full"):
        replace_registry(broken, "deviceId", path, "devices")
    assert read_registry(spark, path).count() == 5 and len(unused_folders(spark, path)) == 1


def test_device_typing_and_export_round_trip(spark):
    # Made-up device rows for the test.
    rows = spark.createDataFrame(
        [("DEV-HE-001", "HeartRateMonitor", "Acme, Inc.", "['HeartRate']", "P-0001", "2025-03-01T10:00:00.5Z"),
         ("DEV-TE-002", "TemperatureMonitor", None, "['Temperature']", None, "2025-03-01 10:00:00"),
         ("DEV-OX-003", "OxygenLevelMonitor", 'Say "hi"', "['OxygenLevel']", "P-9", "2025-13-01T10:00:00Z")],
        "deviceId string, type string, manufacturer string, capabilities string, patientId string, installedAt string")
    typed = reg.type_devices(rows)
    got = {r.deviceId: r for r in typed.collect()}
    assert got["DEV-HE-001"].installedAt == datetime(2025, 3, 1, 10, 0, 0, 500000)
    assert got["DEV-TE-002"].installedAt is None and got["DEV-OX-003"].installedAt is None
    path = os.path.join(tempfile.mkdtemp(prefix="vitalwatch-export-"), "devices")
    write_csv(reg.devices_as_text(typed), path)
    back = {r.deviceId: r for r in read_csv_back(spark, path, list(reg.DEVICE_COLUMNS)).collect()}
    assert back["DEV-HE-001"].manufacturer == "Acme, Inc."
    assert back["DEV-OX-003"].manufacturer == 'Say "hi"'
    assert back["DEV-HE-001"].installedAt == "2025-03-01T10:00:00.500000Z"
    assert back["DEV-HE-001"].capabilities == "['HeartRate']"
    assert back["DEV-TE-002"].manufacturer is None and back["DEV-TE-002"].patientId is None


def test_upsert_replaces_every_existing_row_of_an_updated_device(spark):
    cols = "deviceId string, type string, manufacturer string, capabilities array<string>, patientId string, installedAt timestamp"
    existing = spark.createDataFrame(
        [("D1", "HeartRateMonitor", "A", ["HeartRate"], "P1", None),
         ("D1", "HeartRateMonitor", "B", ["HeartRate"], "P2", None),
         ("D2", "TemperatureMonitor", "C", ["Temperature"], "P3", None),
         ("D2", "TemperatureMonitor", "C", ["Temperature"], "P3", None)], cols)
    updates = spark.createDataFrame([("D1", "OxygenLevelMonitor", None, ["OxygenLevel"], "P9", None)], cols)
    merged = sorted((r.deviceId, r.patientId, r.source) for r in reg.upsert_devices(existing, updates).collect())
    assert merged == [("D1", "P9", "log"), ("D2", "P3", "roster"), ("D2", "P3", "roster")]


def test_last_line_wins_when_deriving_devices(spark):
    readings = spark.createDataFrame(
        [(1, "D1", "HeartRate", "A", "t1"), (5, "D1", "HeartRate", "B", "t2"), (3, "D2", None, "C", "t3"),
         (4, None, "HeartRate", "Z", "t4")],
        "line_no bigint, deviceId string, metric string, patientId string, timestamp string")
    out = {r.deviceId: r for r in reg.derive_devices(readings, F.lit("M"), F.lit(None).cast("timestamp")).collect()}
    assert set(out) == {"D1", "D2"}
    assert out["D1"].patientId == "B" and out["D1"].type == "HeartRateMonitor"
    assert out["D2"].type is None and out["D2"].capabilities == [None]
