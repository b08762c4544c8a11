"""Reading CSV exports with faulty lines. All files are made up for the tests."""

from __future__ import annotations

import random

import pytest

from stocklens.plans.storage import run_dir
from stocklens.sources.csv import load_csv_tables, read_csv_table, records, write_csv_table
from stocklens.sources.tables import TABLE_NAMES, ddl

FAULTY = """category_id,category_name
1,Skin care
2,"Hair, ""dry"" care "
3,"never closed
4,Soap
x5,Bad number
6
7,too,many
8,"two
lines"
9,""
10,
11,stray " quote
12,"text" after quote
99999999999999999999,too large

13,é 
14,"open to the end
15,Last
"""


def test_good_lines_load_and_bad_ones_are_set_aside(spark, tmp_path):
    (tmp_path / "a.csv").write_text(FAULTY, "utf-8", newline="")
    (tmp_path / "b.csv").write_text("category_id,category_name\r\n20,Windows\r\n21,\"a\r\nb\"\r\n", "utf-8", newline="")
    good, rejected = read_csv_table(spark, str(tmp_path), "categories")
    assert {tuple(r) for r in good.collect()} == {
        (1, "Skin care"), (2, 'Hair, "dry" care '), (4, "Soap"), (8, "two\nlines"), (9, ""), (10, None), (11, 'stray " quote'), (13, "é "), (15, "Last"),
        (20, "Windows"), (21, "a\r\nb"),
    }
    assert {(r.line, r.reason) for r in rejected.collect()} == {
        ('3,"never closed', "malformed line"), ("x5,Bad number", "value does not parse"), ("6", "malformed line"), ("7,too,many", "malformed line"),
        ('12,"text" after quote', "malformed line"), ("99999999999999999999,too large", "value does not parse"), ('14,"open to the end', "malformed line"),
    }


def test_load_reports_bad_lines_without_a_shuffle(spark, tmp_path, capsys):
    paths = {t: str(tmp_path / t) for t in TABLE_NAMES}
    for t in TABLE_NAMES:
        write_csv_table(spark.createDataFrame([], ddl(t)), paths[t])
    (tmp_path / "categories" / "more.csv").write_text(FAULTY, "utf-8", newline="")
    out = str(tmp_path / "out")
    report = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in load_csv_tables(spark, paths, out).collect()}
    assert report == {t: (9, 7) if t == "categories" else (0, 0) for t in TABLE_NAMES}
    assert spark.read.parquet(f"{out}/rejected/categories").count() == 7
    capsys.readouterr()
    read_csv_table(spark, paths["categories"], "categories")[0].explain()
    assert "Exchange" not in capsys.readouterr().out


def test_round_trip_of_any_text(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "", *("".join(rng.choices('a ",\n\r\\é', k=rng.randint(1, 12))) for _ in range(9))])) for i in range(800)]
    path = run_dir(spark, "csv-test")
    write_csv_table(spark.createDataFrame(rows, "category_id long, category_name string").repartition(3), path)
    good, rejected = read_csv_table(spark, path, "categories")
    assert rejected.collect() == []
    assert sorted(tuple(r) for r in good.collect()) == sorted(rows)


@pytest.mark.parametrize("after", [5, 3000])
def test_open_quote_costs_one_line(after):
    lines = ['1,"open', *(f"{i},x" for i in range(after)), '7,"closed"']
    found = list(records(iter(lines), 2))
    assert [line for line, fields in found if fields is None] == ['1,"open']
    assert len(found) == after + 2
