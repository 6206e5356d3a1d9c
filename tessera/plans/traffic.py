"""CDN traffic jobs: daily series, regular grid, per-code ARIMA models, forecasts,
coefficients, anomalies and the plotting table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import timeseries as ts
from tessera.operators.star import key_to_date, load_fact
from tessera.session import run_folder, use_utc, work_root
from tessera.sources.bus import bus_batch
from tessera.sources.tables import read_table, table_path


def _daily(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ts.daily_series(read_table(spark, root, "cdn_traffic"))


def _models(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(daily, regular series, fitted models) with the models stored under the run folder."""
    daily = _daily(spark, root)
    series = ts.regularize(daily)
    out = os.path.join(run_folder(spark, "traffic_models"), "models")
    ts.fit_models(series).write.mode("overwrite").parquet(out)
    return daily, series, spark.read.parquet(out)


def daily_traffic_series(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


def regularize_traffic_series(spark: SparkSession, root: str) -> DataFrame:
    return ts.regularize(_daily(spark, root))


def forecast_traffic(spark: SparkSession, root: str) -> DataFrame:
    _, _, models = _models(spark, root)
    return ts.forecast(models, horizon=30, confidence=0.9)


def traffic_series_coefficients(spark: SparkSession, root: str) -> DataFrame:
    _, _, models = _models(spark, root)
    return ts.coefficients(models)


def detect_traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    daily, series, models = _models(spark, root)
    return ts.detect_anomalies(series, daily, models, threshold=0.95)


def traffic_history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    daily, _, models = _models(spark, root)
    return ts.history_with_forecast(daily, ts.forecast(models, horizon=30, confidence=0.9))


def backtest_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Error of the forecast over each code's last 30 days, against repeating the last value."""
    work_root(spark)
    return ts.backtest(_daily(spark, root))


def regularize_mixed_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly message sizes, daily traffic and weekly merchant amounts, each on its own regular grid."""
    named = lambda kind, key: F.concat(F.lit(f"{kind}:"), F.col(key)).alias("series_id")
    daily = _daily(spark, root).select(named("cpcode", "cpcode"), F.col("dt").alias("ts"), F.col("originhits").cast("double").alias("value"))
    records = bus_batch(spark, table_path(root, "bus_records")).select("topic", "partition_id", "record_offset", "record_time", F.octet_length("value").alias("bytes")).distinct()
    hourly = records.groupBy(named("topic", "topic"), F.date_trunc("hour", "record_time").alias("ts")).agg(F.avg("bytes").alias("value"))
    fact = load_fact(spark, table_path(root, "fin_transactions")).where(F.col("merchant_id").isNotNull())
    sales = fact.select("transaction_id", "transaction_date_key", "merchant_id", "amount").distinct()
    weekly = sales.groupBy(named("merchant", "merchant_id"), F.date_trunc("week", key_to_date()).alias("ts")).agg(F.avg("amount").alias("value"))
    return ts.regularize_by_gaps(hourly.union(daily).union(weekly))


# Reference SQL (DuckDB dialect) for the jobs above that SQL can state exactly.

DAILY_TRAFFIC_SERIES_SQL = """
SELECT CAST(dt AS TIMESTAMP) AS dt, cpcode, sum(originhits) AS originhits FROM cdn_traffic GROUP BY ALL
"""

REGULARIZE_TRAFFIC_SERIES_SQL = f"""
WITH daily AS ({DAILY_TRAFFIC_SERIES_SQL}),
known AS (SELECT * FROM daily WHERE originhits IS NOT NULL),
bounds AS (SELECT cpcode, min(dt) AS lo, max(dt) AS hi FROM known GROUP BY cpcode),
grid AS (SELECT cpcode, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS dt FROM bounds),
j AS (
  SELECT g.cpcode, g.dt, k.originhits AS v,
    last_value(k.originhits IGNORE NULLS) OVER w1 AS pv, last_value(CASE WHEN k.originhits IS NOT NULL THEN g.dt END IGNORE NULLS) OVER w1 AS pt,
    first_value(k.originhits IGNORE NULLS) OVER w2 AS nv, first_value(CASE WHEN k.originhits IS NOT NULL THEN g.dt END IGNORE NULLS) OVER w2 AS nt
  FROM grid g LEFT JOIN known k ON g.cpcode = k.cpcode AND g.dt = k.dt
  WINDOW w1 AS (PARTITION BY g.cpcode ORDER BY g.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY g.cpcode ORDER BY g.dt ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT cpcode, dt,
  CASE WHEN v IS NOT NULL THEN CAST(v AS DOUBLE)
       ELSE pv + (nv - pv) * (epoch(dt) - epoch(pt)) / (epoch(nt) - epoch(pt)) END AS originhits,
  v IS NULL AS filled
FROM j
"""

MIXED_SERIES_SQL = f"""
WITH sales AS (SELECT DISTINCT transaction_id, transaction_date_key, merchant_id, amount FROM fin_transactions WHERE merchant_id IS NOT NULL),
records AS (SELECT DISTINCT topic, partition_id, record_offset, record_time, octet_length(value) AS bytes FROM bus_records),
series AS (
  SELECT 'topic:' || topic AS series_id, CAST(date_trunc('hour', record_time) AS TIMESTAMP) AS ts, avg(bytes) AS value FROM records GROUP BY ALL
  UNION ALL
  SELECT 'cpcode:' || cpcode, dt, CAST(originhits AS DOUBLE) FROM ({DAILY_TRAFFIC_SERIES_SQL})
  UNION ALL
  SELECT 'merchant:' || merchant_id, CAST(date_trunc('week', strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d')) AS TIMESTAMP), avg(amount)
  FROM sales GROUP BY ALL),
known AS (
  SELECT *, lead(value) OVER w AS next, CAST(epoch(lead(ts) OVER w) - epoch(ts) AS BIGINT) AS gap
  FROM series WHERE value IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
steps AS (
  SELECT series_id, CASE WHEN bool_and(gap % 604800 = 0) THEN 604800 WHEN bool_and(gap % 86400 = 0) THEN 86400 WHEN bool_and(gap % 3600 = 0) THEN 3600 END AS size
  FROM known GROUP BY series_id),
grid AS (SELECT k.*, size, unnest(range(0, coalesce(gap // size, 1))) AS i FROM known k JOIN steps USING (series_id))
SELECT series_id, CASE size WHEN 604800 THEN 'week' WHEN 86400 THEN 'day' WHEN 3600 THEN 'hour' END AS step,
  ts + to_seconds(i * coalesce(size, 0)) AS ts, CASE WHEN i = 0 THEN value ELSE value + (next - value) * i * size / gap END AS value, i > 0 AS filled
FROM grid
"""

TRAFFIC_REFERENCE_SQL = {
    "regularize_mixed_series": MIXED_SERIES_SQL,
    "daily_traffic_series": DAILY_TRAFFIC_SERIES_SQL,
    "regularize_traffic_series": REGULARIZE_TRAFFIC_SERIES_SQL,
}
