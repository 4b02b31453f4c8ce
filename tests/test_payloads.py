"""Strict reading of JSON payloads: all readers agree on what is one JSON object. All payloads are made up."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from vitalwatch.functions.payloads import json_object, payload_problem
from vitalwatch.functions.readings import parse_json_struct
from vitalwatch.plans.registries import read_csv_back, write_csv


def read(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(
        "i", parse_json_struct(F.col("t")).alias("reading"), json_object(F.col("t")).alias("fields"),
        payload_problem(F.col("t").cast("binary")).alias("problem"),
    )
    return [(r.reading, r.fields, r.problem) for r in rows.orderBy("i").collect()]


def test_anything_but_one_object_is_refused_by_every_reader(spark):
    good = '{"metric":"HeartRate","value":200}'
    own_hash = hashlib.md5(good.encode()).hexdigest()
    texts = [
        f"{good}]", f"{good},{{}}] junk", f'{good},{{"timestamp":"{own_hash}"}}] junk', f"{good}{good}", f"{good} x", f"[{good}",
        '{"value":Infinity}', '{"value":-Infinity}', '{"value":-INF}', '{"value":+INF}', '{"value":01}', '{"value":1.}',
        '{"value":--1}', '{"value" 1}', '{1:2}', '{NaN:2}', '{"value":1 2}', "{'value':1}", '{"value":"a',
    ]
    for text, (reading, fields, problem) in zip(texts, read(spark, texts)):
        assert (not any(reading or ()), fields, problem) == (True, None, "bad_json"), text


def test_numbers_stay_as_written_and_keys_stand_once(spark):
    texts = [
        '{"value":12.50,"patientId":1e3,"unit":"12.50"}', '{"value":1,"value":-2.0E+1 , "b":null}', '{"value":NaN,"unit":"NaN"}',
        '{"unit":"say \\"1, 2\\", 3","value":"7.5"}', '{"value":[1.50, {"x": 2e3, "y":"3, 4"}],"unit":true}', ' {} ',
    ]
    found = read(spark, texts)
    assert [fields for _, fields, _ in found] == [
        {"value": "12.50", "patientId": "1e3", "unit": "12.50"}, {"value": "-2.0E+1", "b": None}, {"value": "NaN", "unit": "NaN"},
        {"unit": 'say "1, 2", 3', "value": "7.5"}, {"value": '[1.50,{"x":2e3,"y":"3, 4"}]', "unit": "true"}, {},
    ]
    assert [reading.value for reading, *_ in found[:2]] == [12.5, -20.0] and math.isnan(found[2][0].value)
    assert [reading.value for reading, *_ in found[3:]] == [None] * 3 and found[0][0].patientId == "1e3"
    assert {problem for *_, problem in found} == {None}


def test_long_payloads_with_many_numbers_and_escapes(spark):
    many = '{"unit":"' + "\\n1," * 50_000 + '","list":[' + "1.0," * 50_000 + '2],"value":5}'
    (reading, fields, problem), = read(spark, [many])
    assert (reading.value, len(reading.unit), len(fields["list"]), problem) == (5.0, 150_000, 200_003, None)


def test_empty_text_and_null_come_back_from_csv_as_written(spark, tmp_path):
    rows = [("", None, "a"), (None, "", ' "b",\n'), ("null", " ", "")]
    write_csv(spark.createDataFrame(rows, "x string, y string, z string").coalesce(1), f"{tmp_path}/csv")
    assert [tuple(r) for r in read_csv_back(spark, f"{tmp_path}/csv", ["x", "y", "z"]).collect()] == rows
