"""Helpers that the corpus operators share: reading tables, cutting lineage, hot joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder

#: A table of at most this many short rows may be sent to every executor.
SMALL_ROWS = 200_000
#: Makes Spark delete a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written since each enclosing :func:`table_of` began, innermost last.
_SCRATCH: list[list[str]] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then neither repeat its work nor depend on the executors that did it, so
    its shuffle files are deleted at once.
    """
    folder = run_folder(df.sparkSession, name)
    with _shuffles_deleted(df.sparkSession):
        df.write.parquet(f"{folder}/rows")
    if _SCRATCH:
        _SCRATCH[-1].append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def table_of(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``build`` written as a table; tables written on the way are deleted."""
    _SCRATCH.append([])
    try:
        result = build()
        made = _SCRATCH.pop()
    except BaseException:
        _SCRATCH.pop()
        raise
    table = written(result, name)
    context = table.sparkSession.sparkContext
    for folder in made:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return table


def if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when a count shows that it is small, else unchanged.

    Meant for written tables of a few short columns; larger ones are joined by shuffle.
    """
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df
