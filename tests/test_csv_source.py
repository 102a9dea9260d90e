"""The CSV source numbers lines in file order, across files in path order."""

import os
import tempfile

import pytest

from starlens.jobs import award_lines
from starlens.sources.award_csv import DeliveryRejected, read_award_csv, write_award_csv
from starlens.sources.award_lines import DATA_COLUMNS

HEADER = "name,birth_year,birth_date,birthplace,race_ethnicity,religion,sexual_orientation,year_edition,category,movie\n"


def test_src_row_follows_files_and_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-files-")
    # made-up lines: a person per line, numbered in the name so order can be checked
    for part, first in (("b.csv", 100), ("a.csv", 0)):
        with open(os.path.join(folder, part), "w", encoding="utf-8") as fh:
            fh.write(HEADER)
            for i in range(first, first + 40):
                fh.write(f'P{i:03d},1900,1900-01-01,"Town, Land",White,,O1,1950,Best Actor,"Film ""{i}"""\n')
    got = read_award_csv(spark, folder).orderBy("src_row").collect()
    assert [r.src_row for r in got] == list(range(1, 81))
    assert [r.name for r in got] == [f"P{i:03d}" for i in list(range(0, 40)) + list(range(100, 140))]
    assert got[0].movie == 'Film "0"' and got[0].birthplace == "Town, Land"
    assert got[0].src_file.endswith("a.csv") and got[-1].src_file.endswith("b.csv")


#: Made-up values that a careless reader or writer changes.
ODD = ["plain", "two\nlines", "carriage\r\nreturn", "  outer spaces ", 'say "hi", twice', '"', ",", "\\", "\\\"", "é ü 中", "a\rb", "\t", None, "NA", "#x", "x\r"]


def _records(spark):
    rows = [tuple(ODD[(i + k) % len(ODD)] for k in range(10)) + (i,) for i in range(len(ODD))]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DATA_COLUMNS) + ", place int"), [r[:10] for r in rows]


def test_odd_values_survive_writing_and_reading(spark):
    records, rows = _records(spark)
    for files in (1, 3):
        folder = os.path.join(tempfile.mkdtemp(prefix="csv-files-"), "delivery")
        write_award_csv(records.repartitionByRange(files, "place").sortWithinPartitions("place"), folder)
        got = read_award_csv(spark, folder).orderBy("src_row").collect()
        assert [r.src_row for r in got] == list(range(1, len(rows) + 1))
        assert [tuple(r[c] for c in DATA_COLUMNS) for r in got] == rows


def _delivery(**files):
    folder = tempfile.mkdtemp(prefix="csv-files-")
    for name, text in files.items():
        with open(os.path.join(folder, name + ".csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_columns_are_found_by_name(spark):
    turned = ["extra", *reversed(DATA_COLUMNS)]
    folder = _delivery(a=HEADER + "Ann,1900,,,White,,,1950,Best Actor,Film\n",
                       b="﻿" + ",".join(turned) + '\r\n"x\r\ny",Film B,Best Actor,1951,,,White,,,1901,Bob\r\n,Film C\r\n')
    got = read_award_csv(spark, folder).orderBy("src_row").collect()
    assert [(r.name, r.birth_year, r.year_edition, r.movie) for r in got] == [
        ("Ann", "1900", "1950", "Film"), ("Bob", "1901", "1951", "Film B"), (None, None, None, "Film C")]


@pytest.mark.parametrize("text", [
    HEADER.replace("movie", "film") + "Ann,1900,,,White,,,1950,Best Actor,Film\n",
    HEADER + "Ann,1900,,,White,,,1950,Best Actor,Film,\n",
    HEADER + '"Ann, A",1900,"x\ny",,White,,,1950,Best Actor,Film,extra,more\n'])
def test_wrong_files_stop_the_load(spark, text):
    good = HEADER + "Ann,1900,,,White,,,1950,Best Actor,Film\n"
    with pytest.raises(DeliveryRejected):
        read_award_csv(spark, _delivery(a=good, b=text))


def test_records_are_numbered_where_they_are_read(spark, tmp_path):
    write_award_csv(award_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).repartition(3), str(tmp_path / "csv"))
    read = read_award_csv(spark, str(tmp_path / "csv"))
    assert "partitioning(" not in read._jdf.queryExecution().executedPlan().toString()
    numbers = [r.src_row for r in read.orderBy("src_row").collect()]
    assert numbers == list(range(1, len(numbers) + 1))
