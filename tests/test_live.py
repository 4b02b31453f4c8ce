"""The long-running jobs from the command line, and with functions that stand in for a broker or a database."""

from __future__ import annotations

from vitalwatch import live
from vitalwatch.plans.registries import read_registry
from vitalwatch.sources.files import read_readings_csv
from vitalwatch.sources.topic_log import read_log
from vitalwatch.streaming import archive, monitor

ONCE = {"availableNow": True}
HEADER = "timestamp,patientId,deviceId,metric,value,unit,alertLevel\n"


def reading(patient: str, value: float) -> str:
    return f'2025-03-01T00:00:00Z,"{patient}",DEV-HR-001,HeartRate,{value},bpm,normal\n'


def test_replay_monitor_and_archive_commands(spark, tmp_path):
    csv, log = tmp_path / "readings.csv", f"{tmp_path}/log"
    csv.write_text(HEADER + reading("P-0001", 70.0) + reading("P-0002", 200.0))
    live.main(["replay", str(csv), "--log", log])
    live.main(["monitor", "--log", log, "--store", f"{tmp_path}/store", "--checkpoint", f"{tmp_path}/position",
               "--starting", "earliest", "--once"])
    live.main(["archive", "--log", log, "--store", f"{tmp_path}/archive", "--once"])
    assert monitor.read_history(spark, f"{tmp_path}/store").count() == 2
    ids = [r.publish_id for r in read_log(spark, log).collect()]
    assert len(ids) == len(set(ids)) == 3  # two readings and one alert
    assert archive.read_documents(spark, f"{tmp_path}/archive").count() == 3


COPIED = []


def copy_rows(table, rows, batch_id):
    COPIED.append((table, rows.count()))


def test_registries_command_and_a_copy_function_by_name(spark, tmp_path, capsys):
    # Made-up registry files.
    patients, devices, store = tmp_path / "patients.csv", tmp_path / "devices.csv", f"{tmp_path}/registries"
    patients.write_text("patientId,name,dateOfBirth,gender,ward,medicalHistory,assignedDevices\nP-1,A,1950-02-28,F,ICU,[],[]\nP-2,,,M,ICU,[],[]\n")
    devices.write_text("deviceId,type,manufacturer,capabilities,patientId,installedAt\nD-1,x,y,[],P-1,\nD-1,x,y,[],P-2,\n")
    live.main(["registries", "--patients", str(patients), "--devices", str(devices), "--store", store])
    assert capsys.readouterr().out.splitlines()[-2:] == ["patients: 2 rows, loaded", "devices: 2 rows, refused, 1 repeated keys"]
    live.main(["registries", "--patients", f"{tmp_path}/missing.csv", "--store", store])
    assert read_registry(spark, f"{store}/patients").count() == 2

    csv, log = tmp_path / "readings.csv", f"{tmp_path}/log"
    csv.write_text(HEADER + reading("P-0001", 200.0))
    live.main(["replay", str(csv), "--log", log])
    live.main(["archive", "--log", log, "--store", f"{tmp_path}/archive", "--once", "--copy-to", f"{__name__}:copy_rows"])
    assert COPIED == [("documents", 1)]


def test_line_breaks_and_part_numbers_of_readings_files(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "part-100000-x.csv").write_text(HEADER + reading("last", 3.0))
    (folder / "part-99999-x.csv").write_text(HEADER + reading("two\nlines", 1.0) + reading("next", 2.0))
    rows = read_readings_csv(spark, str(folder)).orderBy("line_no").collect()
    assert [(r.line_no, r.patientId, r.value) for r in rows] == [(0, "two\nlines", 1.0), (1, "next", 2.0), (2, "last", 3.0)]
