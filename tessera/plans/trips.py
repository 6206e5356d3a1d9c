"""Bike-trip jobs: typed trip table from raw lines, and landing-folder ingestion."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.trips import TRIP_SCHEMA, split_trips, station_surplus
from tessera.session import matching_paths, run_folder, use_utc
from tessera.sources.sinks import latest_version, version_path, write_table, write_version
from tessera.sources.tables import read_table


def bike_trips_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the trip table with the typed rows of every line; rejects aside."""
    use_utc(spark)
    good, bad = split_trips(read_table(spark, root, "trip_lines"))
    run = run_folder(spark, "bike_trips_to_table")
    table = os.path.join(run, "trips")
    write_table(good, table, mode="overwrite")
    write_table(bad, os.path.join(run, "trip_rejects"), mode="overwrite")
    return spark.read.schema(TRIP_SCHEMA).parquet(table)


def station_bike_surplus(spark: SparkSession, root: str) -> DataFrame:
    """Daily departures, arrivals and running surplus of every station, from the raw lines."""
    use_utc(spark)
    good, _ = split_trips(read_table(spark, root, "trip_lines"))
    return station_surplus(good)


def _move_all(spark: SparkSession, src: str, dst: str, pattern: str) -> None:
    """Rename every file of ``src`` matching ``pattern`` into ``dst``, a metadata move on
    the cluster's file system. A name that is taken there gets a suffix."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for source in matching_paths(spark, os.path.join(src, pattern)):
        fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(path(dst))
        name, end = os.path.splitext(os.path.basename(source))
        target = path(dst, name + end)
        if fs.exists(target):
            target = path(dst, f"{name}-{uuid.uuid4().hex[:8]}{end}")
        if not fs.rename(path(source), target):
            raise OSError(f"cannot move {source} to {target}")


def ingest_landing(spark: SparkSession, landing: str, interim: str, archive: str, table: str) -> bool:
    """Claim ``*.csv`` from ``landing``, make their typed rows the next version of the
    trip ``table``, then move them to ``archive``.

    Returns False (and leaves the table alone) when there is no file to claim. A claim is
    a folder in ``interim`` named after the version that it becomes. A run that follows a
    stopped one therefore knows what is left to do: files of a committed version are only
    archived, others are read again. The table must have a first version; see
    :func:`tessera.sources.sinks.write_version`.
    """
    use_utc(spark)
    current = latest_version(spark, table)
    if current is None:
        raise FileNotFoundError(f"trip table {table} does not exist")
    for claim in matching_paths(spark, os.path.join(interim, "version=*")):
        if int(claim.rsplit("=", 1)[1]) <= current:
            _move_all(spark, claim, archive, "*.csv")
    claim = version_path(interim, current + 1)
    _move_all(spark, landing, claim, "*.csv")
    if not matching_paths(spark, os.path.join(claim, "*.csv")):
        return False
    lines = spark.read.text(os.path.join(claim, "*.csv")).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    good, bad = split_trips(lines)
    write_version(bad, table.rstrip("/") + "_rejects", current + 1)
    write_version(good, table, current + 1)
    _move_all(spark, claim, archive, "*.csv")
    return True


# Reference SQL (DuckDB dialect) for the typed trip table. Integers are digits only
# (an optional sign, surrounding blanks ignored), as in the job's casts.

def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def _ts(x: str) -> str:
    return f"coalesce(try_strptime({x}, '%m/%d/%Y %H:%M'), try_strptime({x}, '%Y-%m-%d %H:%M:%S'))"


BIKE_TRIPS_SQL = f"""
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS s FROM trip_lines WHERE NOT starts_with(line, 'Trip Id')),
r AS (
  SELECT CASE WHEN contains(substr(s, 1, 10), ',') THEN s
              WHEN starts_with(s, '9') THEN substr(s, 1, 7) || ',' || substr(s, 8)
              WHEN starts_with(s, '1') THEN substr(s, 1, 8) || ',' || substr(s, 9)
              ELSE s END AS s
  FROM l),
p AS (SELECT string_split(replace(s, '"', ''), ',') AS f FROM r),
g AS (SELECT len(f) AS n, list_transform(f, lambda x: CASE WHEN x = 'NULL' THEN NULL ELSE x END) AS f FROM p),
t AS (
  SELECT n, f,
    {_int("f[1]")} AS Trip_Id, {_int("f[2]")} AS Trip__Duration, {_int("f[3]")} AS Start_Station_Id,
    {_ts("f[4]")} AS Start_Time, f[5] AS Start_Station_Name, {_int("f[6]")} AS End_Station_Id,
    {_ts("f[7]")} AS End_Time, f[8] AS End_Station_Name, {_int("f[9]")} AS Bike_Id, f[10] AS User_Type
  FROM g)
SELECT Trip_Id, Trip__Duration, Start_Station_Id, Start_Time, Start_Station_Name, End_Station_Id, End_Time,
  End_Station_Name, Bike_Id, User_Type
FROM t
WHERE n >= 10
  AND (f[1] IS NULL OR Trip_Id IS NOT NULL) AND (f[2] IS NULL OR Trip__Duration IS NOT NULL)
  AND (f[3] IS NULL OR Start_Station_Id IS NOT NULL) AND (f[4] IS NULL OR Start_Time IS NOT NULL)
  AND (f[6] IS NULL OR End_Station_Id IS NOT NULL) AND (f[7] IS NULL OR End_Time IS NOT NULL)
  AND (f[9] IS NULL OR Bike_Id IS NOT NULL)
"""

STATION_SURPLUS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({BIKE_TRIPS_SQL})),
halves AS (
  SELECT Start_Station_Id AS station_id, CAST(Start_Time AS DATE) AS day, 1 AS departed, 0 AS arrived FROM t
  UNION ALL
  SELECT End_Station_Id, CAST(End_Time AS DATE), 0, 1 FROM t),
days AS (
  SELECT station_id, day, CAST(sum(departed) AS BIGINT) AS departures, CAST(sum(arrived) AS BIGINT) AS arrivals
  FROM halves WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY station_id, day)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY day) AS BIGINT) AS surplus FROM days
"""

TRIPS_REFERENCE_SQL = {"bike_trips_to_table": BIKE_TRIPS_SQL, "station_bike_surplus": STATION_SURPLUS_SQL}
