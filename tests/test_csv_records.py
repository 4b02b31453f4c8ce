"""CSV records with line breaks in their cells, from files that many tasks read."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from vitalwatch.sources.csv_records import csv_records
from vitalwatch.sources.files import csv_cells

COLUMNS = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_file_read_by_many_tasks(spark, tmp_path, small_splits, seed):
    # Made-up cells full of quotes, commas and line breaks; some records are longer than several splits.
    draw = random.Random(seed)
    pieces = ["x", "yz", '"', '""', ",", "\n", "\r\n", " ", '",', ',"', '"\n"', "é", "word " * 20]
    rows = [["".join(draw.choices(pieces, k=draw.randrange(1, 9))) for _ in "abc"] for _ in range(150)]
    rows[40][1] = "line\n" * 120
    path = tmp_path / "rows.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=draw.choice(["\n", "\r\n"])).writerows([list("abc"), *rows])
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
    found = csv_cells(spark, str(path), COLUMNS, "n").orderBy("n").collect()
    assert [list(r) for r in found] == [[i, *row] for i, row in enumerate(rows)]


def test_quotes_in_plain_cells_blank_lines_and_short_rows(spark, tmp_path, small_splits):
    path = tmp_path / "odd.csv"
    path.write_text('a,b,c\n5" tube,x,\n\n"",y\n"open\n\nline",5"",z\n' 'last,"a ""b""",', encoding="utf-8")
    found = [tuple(r) for r in csv_cells(spark, str(path), COLUMNS, "n").orderBy("n").collect()]
    assert found == [
        (0, '5" tube', "x", None), (1, "", "y", None), (2, "open\n\nline", '5""', "z"), (3, "last", 'a "b"', None),
    ]


def test_files_without_records(spark, tmp_path):
    (tmp_path / "header.csv").write_text("a,b,c\n")
    (tmp_path / "empty.csv").write_text("")
    assert csv_records(spark, str(tmp_path)).count() == 0
