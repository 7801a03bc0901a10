"""Reading delimited text: quoted line breaks, splits, places, and tables that come back unchanged."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from cohortwise.sources.csv import read_exact, read_student_csv, write_exact
from cohortwise.sources.text_rows import read_rows


def write_files(rows, cuts, ending="\n", header=("a", "b;b", "c")):
    folder = tempfile.mkdtemp(prefix="text-rows-")
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        with open(os.path.join(folder, f"part-{i:03d}.csv"), "w", newline="") as f:
            writer = csv.writer(f, delimiter=";", lineterminator=ending)
            writer.writerow(header)
            for k, row in enumerate(rows[low:high]):
                writer.writerow(row)
                if k % 7 == 3:
                    f.write(ending)
    return folder


@pytest.fixture
def small_splits(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in old:
        spark.conf.set(k, "300")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("cuts, ending", [([], "\n"), ([0, 5, 100], "\r\n"), ([199, 200], "\n")])
def test_places_follow_the_files_across_splits(spark, small_splits, cuts, ending):
    dice = random.Random(4)
    texts = ["x", "two\nlines", "\n\nmany\n\nbreaks;\n", 'a "quoted" word', "  spaces ", "é\r\nü", ";", "\"\n\"", "long " * 90 + "\nend"]
    rows = [(str(i), dice.choice(texts), dice.choice(texts)) for i in range(200)]
    found = read_rows(spark, write_files(rows, cuts, ending), ";", "place")
    assert found.columns == ["place", "a", "b;b", "c"]
    assert found.rdd.getNumPartitions() > 1
    assert [tuple(r) for r in found.orderBy("place").collect()] == [(i + 1, *row) for i, row in enumerate(rows)]


def test_faulty_files_are_errors(spark):
    folder = write_files([("1", "2", "3")], [])
    with open(os.path.join(folder, "z.csv"), "w") as f:
        f.write("other;header;here\n1;2;3\n")
    with pytest.raises(ValueError, match="different headers"):
        read_rows(spark, folder, ";", "place")
    with open(os.path.join(folder, "z.csv"), "w") as f:
        f.write('a;"b;b";c\n1;"2;3\n')
    with pytest.raises(ValueError, match="never closed"):
        read_rows(spark, folder, ";", "place")
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_rows(spark, os.path.join(folder, "none"), ";", "place")


def test_files_without_rows(spark):
    found = read_student_csv(spark, write_files([], []))
    assert found.columns == ["a", "b;b", "c"] and found.count() == 0


def test_written_tables_come_back_unchanged(spark):
    texts = [None, "", " ", "NA", "null", "a,b", 'say "x"', '"', "two\nlines", "\r\n", "\r", " outer ", "\\", "\\\"", "é\t🙂", "#", "'", "x\\"]
    doubles = [None, 0.1, 1 / 3, 1e-300, 1.7976931348623157e308, -0.0, float("inf"), float("-inf"), 5e-324]
    rows = [(i, t, doubles[i % len(doubles)], i % 2 == 0) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id bigint, text string, value double, flag boolean")
    path = os.path.join(tempfile.mkdtemp(prefix="exact-"), "table")
    write_exact(table.drop("flag"), path)
    found = read_exact(spark, path)
    assert found.dtypes == table.drop("flag").dtypes
    assert sorted(map(tuple, found.collect())) == [r[:3] for r in rows]


def test_rows_are_taken_apart_once(spark, tmp_path):
    """What is returned are columns, so that expressions on them don't read the text of the row again."""
    (tmp_path / "a.csv").write_text("a;b\n1;x\n2;\n")
    rows = read_rows(spark, str(tmp_path), ";", "place")
    assert "from_csv" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, rows.collect())) == [(1, "1", "x"), (2, "2", None)]
