"""Sinks: managed-style Parquet tables in a folder, text and CSV reports, manifests.

Parquet tables cannot be updated in place, so every "next state" of a table is
written to a new folder and the caller repoints to it. Writers never delete what
they did not create.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import matching_paths, path_exists


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column descriptions (stored in the Parquet schema metadata)."""
    return df.select(
        *[
            F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
            for c in df.columns
        ]
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto a declared schema: by name, cast, missing columns as typed nulls."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in schema.fields
        ]
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """A folder table exists when its Parquet files were committed."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "append",
    create: str = "if_needed",
    schema: StructType | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to the Parquet table at ``path``.

    ``mode`` is ``append`` or ``overwrite`` (truncate then write); ``create`` is
    ``if_needed`` or ``never`` (fail when the table is absent). A table whose last write was
    cut short is still there, so that write can be repeated. A declared ``schema`` is
    enforced by name before writing.
    """
    spark = df.sparkSession
    if create == "never" and not path_exists(spark, path):
        raise FileNotFoundError(f"table {path} does not exist and create='never'")
    if schema is not None:
        df = conform(df, schema)
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version}"


def latest_version(spark: SparkSession, table: str) -> int | None:
    """The newest complete version of a versioned table; None if it has none."""
    done = matching_paths(spark, f"{table.rstrip('/')}/version=*/_SUCCESS")
    return max((int(p.split("/")[-2].split("=")[1]) for p in done), default=None)


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write the whole next state of a versioned table.

    Readers see it once its success marker is there, so a write that stops halfway
    leaves the version before it in force; writing the same version again replaces it.
    """
    df.write.mode("overwrite").parquet(version_path(table, version))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    version = latest_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"table {table} does not exist")
    return spark.read.parquet(version_path(table, version))


def write_text(df: DataFrame, path: str, fmt: str = "csv", header: bool = True) -> str:
    """Results as CSV with a header, JSON lines or plain text lines."""
    if fmt == "csv":
        df.write.mode("overwrite").option("header", header).csv(path)
    elif fmt == "json":
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    elif fmt == "text":
        df.write.mode("overwrite").text(path)
    else:
        raise ValueError(fmt)
    return path


def append_evolving(batch: DataFrame, path: str) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path`` even when it brings new
    columns, nested fields included; old rows read the new columns as null.

    The table's schema grows by addition only: a column whose type changes raises.
    Returns the table as read after the append, with the merged schema.
    """
    spark = batch.sparkSession
    if table_exists(spark, path):
        current = spark.read.option("mergeSchema", "true").parquet(path).schema
        _check_additive(current, batch.schema, "")
    batch.write.mode("append").option("compression", "snappy").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def _check_additive(old: StructType, new: StructType, prefix: str) -> None:
    from pyspark.sql.types import ArrayType

    new_fields = {f.name: f.dataType for f in new.fields}
    for f in old.fields:
        if f.name not in new_fields:
            continue
        a, b = f.dataType, new_fields[f.name]
        while isinstance(a, ArrayType) and isinstance(b, ArrayType):
            a, b = a.elementType, b.elementType
        if isinstance(a, StructType) and isinstance(b, StructType):
            _check_additive(a, b, f"{prefix}{f.name}.")
        elif a != b:
            raise TypeError(f"column {prefix}{f.name} changes type from {a.simpleString()} to {b.simpleString()}")
