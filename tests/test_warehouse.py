"""CSV files loaded into typed tables, and the profile of their columns."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.plans import warehouse
from tessera.plans.warehouse import load_tables, profile_columns
from tessera.sources.sinks import write_table


def test_typed_load_keeps_odd_text_and_sets_misfits_aside(spark, tmp_path):
    # Made up for the test: quotes, commas, a line break, outer spaces, and a misfit.
    (tmp_path / "in.csv").write_text('n,t\n1,"a ""b"", c"\n2,"two\nlines"\n3," x "\n,\nsix,y\n3,""\n')
    schema = StructType([StructField("n", LongType()), StructField("t", StringType())])
    empty = tmp_path / "empty.csv"
    empty.write_text("n,t\n")
    tables = load_tables(spark, {"some": (str(tmp_path / "in.csv"), schema), "none": (str(empty), schema)}, str(tmp_path / "out"))
    rows = [tuple(r) for r in tables["some"].collect()]
    assert sorted(rows, key=str) == sorted([(1, 'a "b", c'), (2, "two\nlines"), (3, " x "), (None, None), (3, None)], key=str)
    assert [r.line.strip() for r in spark.read.parquet(str(tmp_path / "out" / "some_rejects")).collect()] == ["six,y"]
    profile = {tuple(r)[:3]: tuple(r)[3:] for r in profile_columns(tables).collect()}
    assert profile == {("some", "n", "bigint"): (5, 1, 3), ("some", "t", "string"): (5, 2, 3), ("none", "n", "bigint"): (0, 0, 0), ("none", "t", "string"): (0, 0, 0)}


def test_only_tables_with_misfits_are_parsed_again(spark, tmp_path, monkeypatch):
    # Made up for the test: a line that doesn't fit, twice, in one of two files.
    for name, text in {"some/a.csv": "n,t\n1,x\nsix,y\nsix,y\n", "some/c.csv": "n,t\n2,\n", "clean/d.csv": "n,t\n3,z\n", "blank/e.csv": ""}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    (tmp_path / "without_files").mkdir()
    schema = StructType([StructField("n", LongType()), StructField("t", StringType())])
    plans = {}

    def write(df, path, **options):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        return write_table(df, path, **options)

    monkeypatch.setattr(warehouse, "write_table", write)
    names = ("some", "clean", "blank", "without_files")
    tables = load_tables(spark, {name: (str(tmp_path / name), schema) for name in names}, str(tmp_path / "out"))
    assert {name: sorted(map(tuple, df.collect())) for name, df in tables.items()} == {"some": [(1, "x"), (2, None)], "clean": [(3, "z")], "blank": [], "without_files": []}
    rejects = {name: spark.read.parquet(str(tmp_path / "out" / f"{name}_rejects")) for name in names}
    assert {name: [r.line.strip() for r in df.collect()] for name, df in rejects.items()} == {"some": ["six,y", "six,y"], "clean": [], "blank": [], "without_files": []}
    assert all(df.columns == ["n", "t", "line"] for df in rejects.values())
    assert {name for name in names if "csv" in plans[f"{name}_rejects"]} == {"some"}
