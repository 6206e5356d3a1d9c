"""Edge values of JSON parsing, event times, correlation and anomaly scores."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tessera.operators import timeseries as ts


@pytest.mark.parametrize("spike", [0, 1, 30, 59])
def test_a_spike_on_any_day_is_flagged_and_every_day_has_a_row(spark, spike):
    start = dt.datetime(2024, 1, 1)
    hits = [(1, start + dt.timedelta(days=i), 2000 if i == spike else 100 + i % 5) for i in range(60)] + [(1, start - dt.timedelta(days=1), None), (2, start, None)]
    daily = spark.createDataFrame(hits, "cpcode bigint, dt timestamp, originhits bigint")
    series = ts.regularize(daily)
    rows = ts.detect_anomalies(series, daily, ts.fit_models(series)).collect()
    assert len(rows) == 62 and all(0 <= r.anomaly_probability <= 1 for r in rows)
    assert [r.is_anomaly for r in rows if r.dt == start + dt.timedelta(days=spike) and r.cpcode == 1] == [True]
