"""Reading and writing plain text files, and event times taken from a column."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.sources.sinks import write_table, write_text
from tessera.sources.tables import load_jsonl, read_lines


def test_lines_keep_quotes_and_commas_and_lose_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"x, y"\n2,\\z\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("id,name\n3,é\n", encoding="utf-8")
    every = read_lines(spark, str(tmp_path / "*.csv"))
    assert sorted(r.line for r in every.collect()) == ['1,"x, y"', "2,\\z", "3,é", "id,name", "id,name"]
    rows = read_lines(spark, str(tmp_path / "*.csv"), skip_header=True).collect()
    assert sorted((r.file_name[-5:], r.line) for r in rows) == [("a.csv", '1,"x, y"'), ("a.csv", "2,\\z"), ("b.csv", "3,é")]


def test_json_lines_round_trip_with_nulls(spark, tmp_path):
    rows = [(1, "a"), (2, None), (None, "line\nbreak")]
    path = write_text(spark.createDataFrame(rows, "k long, v string"), str(tmp_path / "out"), "json")
    assert {tuple(r) for r in load_jsonl(spark, path, "k long, v string").collect()} == set(rows)
    assert set(load_jsonl(spark, path).columns) == {"k", "v"}
    assert load_jsonl(spark, path, "v string").columns == ["v"]
    with pytest.raises(ValueError):
        write_text(spark.range(1), str(tmp_path / "other"), "xml")


def test_a_table_must_exist_when_it_may_not_be_created(spark, tmp_path):
    table = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        write_table(spark.range(2), table, create="never")
    write_table(spark.range(2), table)
    write_table(spark.range(3), table, create="never")
    assert spark.read.parquet(table).count() == 5
    # an overwrite that stopped after emptying the table left only its working folder
    stopped = tmp_path / "stopped"
    (stopped / "_temporary").mkdir(parents=True)
    write_table(spark.range(4), str(stopped), mode="overwrite", create="never")
    assert spark.read.parquet(str(stopped)).count() == 4
