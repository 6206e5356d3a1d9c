"""Time-series laws: grids, interval widths, constant series, planted spikes."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import timeseries as ts


def _daily(spark, series: dict[int, list[float | None]]):
    start = dt.datetime(2023, 1, 1)
    rows = [(start + dt.timedelta(days=i), code, None if v is None else int(v)) for code, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "dt timestamp, cpcode bigint, originhits bigint")


def test_regularize_fills_linearly(spark):
    daily = _daily(spark, {1: [10, None, None, 40]}).where(F.col("originhits").isNotNull() | (F.dayofmonth("dt") == 2))
    rows = {r.dt.day: (r.originhits, r.filled) for r in ts.regularize(daily).collect()}
    assert rows == {1: (10.0, False), 2: (20.0, True), 3: (30.0, True), 4: (40.0, False)}


def test_forecast_laws(spark):
    rng = np.random.default_rng(1)
    trend = [1000 + 5 * i + rng.normal(0, 20) for i in range(120)]
    daily = _daily(spark, {1: trend, 2: [500.0] * 60, 3: [1.0, 2.0]})
    models = ts.fit_models(ts.regularize(daily))
    fc = ts.forecast(models, horizon=30, confidence=0.9).orderBy("cpcode", "forecast_timestamp").collect()
    by = {}
    for r in fc:
        by.setdefault(r.cpcode, []).append(r)
    assert set(by) == {1, 2}
    widths = [r.prediction_interval_upper_bound - r.prediction_interval_lower_bound for r in by[1]]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))
    assert all(r.prediction_interval_lower_bound <= r.forecast_value <= r.prediction_interval_upper_bound for r in fc)
    assert all(r.forecast_value == 500.0 and r.prediction_interval_upper_bound == 500.0 for r in by[2])


def test_spike_is_flagged(spark):
    rng = np.random.default_rng(2)
    vals = [1000 + rng.normal(0, 30) for _ in range(90)]
    vals[60] = 20000
    daily = _daily(spark, {1: vals})
    series = ts.regularize(daily)
    models = ts.fit_models(series)
    out = {r.dt.date(): r for r in ts.detect_anomalies(series, daily, models).collect()}
    spike = out[dt.date(2023, 3, 2)]
    assert spike.is_anomaly and 0.95 < spike.anomaly_probability <= 1.0
    assert all(r.anomaly_probability is None or 0.0 <= r.anomaly_probability <= 1.0 for r in out.values())


def test_backtest_never_sees_the_days_it_is_tested_on(spark):
    import datetime as dt

    from tessera.operators.timeseries import backtest

    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    start = dt.datetime(2023, 1, 1)
    rows = [(start + dt.timedelta(days=i), 1, 500) for i in range(80) if i != 44]
    rows += [(start + dt.timedelta(days=i), 2, None if i == 75 else 100 + 3 * i + i % 2) for i in range(80)]
    rows += [(start + dt.timedelta(days=i), 3, i) for i in range(32)]
    schema = "dt timestamp, cpcode long, originhits long"
    found = {r.cpcode: r for r in backtest(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {1, 2} and tuple(found[1]) == (1, 30, 0.0, 0.0, 1.0)
    assert found[2].test_days == 29 and found[2].model_mae < found[2].naive_mae and 0 <= found[2].coverage <= 1
    # Raising every tested value by a large step raises the mean error by just that step.
    moved = [(d, c, v + 10**6 if c == 2 and v is not None and (d - start).days >= 50 else v) for d, c, v in rows]
    after = {r.cpcode: r for r in backtest(spark.createDataFrame(moved, schema)).collect()}
    actual = [v for d, c, v in rows if c == 2 and v is not None and (d - start).days >= 50]
    naive = 100 + 3 * 49 + 1
    assert abs(after[2].naive_mae - (sum(actual) / len(actual) + 10**6 - naive)) < 1e-6
    assert abs(after[2].model_mae - 10**6) <= found[2].model_mae + 1e-6
