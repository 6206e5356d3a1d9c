"""Loading CSV files into typed tables, and profiling every loaded column."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import run_folder
from tessera.sources.sinks import write_table
from tessera.sources.tables import load_csv


def load_tables(spark: SparkSession, files: dict[str, tuple[str, StructType]], out: str) -> dict[str, DataFrame]:
    """Load each table's CSV files into ``<out>/<table>`` under its declared schema.

    ``files`` has (path, schema) by table name. A line with a value that doesn't fit its
    type goes to ``<out>/<table>_rejects`` as it was read. Files are parsed a second time
    only for a table that has such lines.
    """
    loaded = {}
    for name, (path, schema) in files.items():
        misfits = Observation()
        good, rejected = load_csv(spark, path, schema, misfits=misfits)
        loaded[name] = spark.read.schema(schema).parquet(write_table(good, os.path.join(out, name), schema=schema))
        write_table(rejected if misfits.get["lines"] else rejected.limit(0), os.path.join(out, f"{name}_rejects"))
    return loaded


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: type, and exact row, null and distinct counts.

    Every table becomes rows (column, value) that are counted per value first, so one
    shuffle serves all columns and a frequent value arrives as a few partial counts.
    """
    cells, columns = [], []
    for name, df in tables.items():
        values = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
        cells.append(df.select(F.lit(name).alias("table_name"), F.explode(F.array(*values)).alias("cell")).select("table_name", "cell.*"))
        columns += [(name, c, t) for c, t in df.dtypes]
    counted = reduce(DataFrame.unionAll, cells).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    profile = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"), F.count("value").alias("distinct_count")
    )
    declared = cells[0].sparkSession.createDataFrame(columns, "table_name string, column_name string, data_type string")
    return declared.join(profile, ["table_name", "column_name"], "left").fillna(0)


def load_and_profile(spark: SparkSession, files: dict[str, tuple[str, StructType]]) -> DataFrame:
    """Load CSV files into tables of a new run folder and return the columns' profile."""
    return profile_columns(load_tables(spark, files, run_folder(spark, "warehouse")))
