"""Bike-share CSV lines to a typed trip table with rejected lines kept aside.

All steps are column expressions over one line at a time, so the whole job is a
single narrow stage: repair a fused key, drop quotes, split, null the ``NULL``
tokens, parse times, then route each line to the table or to the rejects by one
``errors`` array (see :mod:`tessera.operators.deadletter`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.barrier import evaluate_once
from tessera.functions.cleaning import normalize_datetimes, repair_fused_key

HEADER_PREFIX = "Trip Id"
NULL_TOKEN = "NULL"
# Target columns in file order with their types.
TRIP_COLUMNS = [
    ("Trip_Id", "bigint"),
    ("Trip__Duration", "bigint"),
    ("Start_Station_Id", "bigint"),
    ("Start_Time", "timestamp_ntz"),
    ("Start_Station_Name", "string"),
    ("End_Station_Id", "bigint"),
    ("End_Time", "timestamp_ntz"),
    ("End_Station_Name", "string"),
    ("Bike_Id", "bigint"),
    ("User_Type", "string"),
]
TRIP_SCHEMA = ", ".join(f"{n} {t}" for n, t in TRIP_COLUMNS)
# Accepted datetime layouts: month first with optional padding, or ISO.
TIME_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")


def parse_time(text: Column) -> Column:
    return normalize_datetimes(text, TIME_FORMATS)


def trip_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-header lines -> typed trip columns plus ``errors`` (keeps other input columns)."""
    body = lines.where(~F.col(line_col).startswith(HEADER_PREFIX))
    staged = body.withColumn("__line", F.regexp_replace(F.col(line_col), "\r$", ""))
    staged = staged.withColumn("__line", repair_fused_key(F.col("__line")))
    staged = staged.withColumn("__fields", F.split(F.regexp_replace("__line", '"', ""), ","))
    raw = {
        name: F.when(F.get(F.col("__fields"), i) != NULL_TOKEN, F.get(F.col("__fields"), i))
        for i, (name, _) in enumerate(TRIP_COLUMNS)
    }
    typed, checks = {}, [(F.size("__fields") < len(TRIP_COLUMNS), "fewer than 10 fields")]
    for name, dtype in TRIP_COLUMNS:
        text = raw[name]
        if dtype == "bigint":
            value = text.try_cast("bigint")
        elif dtype == "timestamp_ntz":
            value = parse_time(text)
        else:
            value = text
        typed[name] = value
        if dtype != "string":
            checks.append((text.isNotNull() & value.isNull(), f"{name} is not a valid {dtype}"))
    errors = F.filter(F.array(*[F.when(c, F.lit(m)) for c, m in checks]), lambda e: e.isNotNull())
    keep = [c for c in lines.columns if c != line_col]
    return evaluate_once(
        staged.select(*keep, F.col(line_col).alias("line"), *[v.alias(n) for n, v in typed.items()], errors.alias("errors"))
    )


def split_trips(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(typed trips, rejected lines with their other columns, the line and a reason)."""
    recs = trip_records(lines, line_col)
    good = recs.where(F.size("errors") == 0).select(*[n for n, _ in TRIP_COLUMNS])
    keep = [c for c in lines.columns if c != line_col]
    bad = recs.where(F.size("errors") > 0).select(*keep, "line", F.concat_ws("; ", "errors").alias("reason"))
    return good, bad


def station_surplus(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and date, and the bikes gained since its first date.

    Repeated trips count once. A half of a trip without its station or time is left out.
    The running sum is over a station's dates, never over its trips.
    """
    half = lambda end, leaves: F.struct(
        F.col(f"{end}_Station_Id").alias("station_id"),
        F.to_date(f"{end}_Time").alias("day"),
        F.lit(leaves).alias("departures"),
        F.lit(1 - leaves).alias("arrivals"),
    )
    halves = trips.distinct().select(F.inline(F.array(half("Start", 1), half("End", 0)))).where("station_id IS NOT NULL AND day IS NOT NULL")
    days = halves.groupBy("station_id", "day").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    so_far = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("surplus", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
