"""Per-key daily series, regular grids, ARIMA forecasting and anomaly detection.

Spark does the data work: the daily sums are a grouped aggregation, the regular
grid is a ``sequence`` explode per key, and gap filling is a window over one key's
days (a calendar-bounded partition, never the raw rows). Model fitting needs
sequential arithmetic on one short series, so it runs per key in
``groupBy(key).applyInPandas`` with NumPy; many keys fit in parallel across tasks.

Models: the differencing order d (0 to 2) is picked from the lag-1 autocorrelation,
then every (p, q) with p <= 3, q <= 2 is estimated by the Hannan-Rissanen two-stage
regression (a long autoregression estimates the innovations, then least squares on
lagged values and lagged innovations). Unstable or non-invertible fits are rejected
and the lowest AICc wins (search after Hyndman and Khandakar 2008). Short series fall
back to a random walk with drift. Prediction intervals use the psi weights of the
integrated model, so their width never shrinks with the horizon.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL_SCHEMA = (
    "cpcode bigint, p int, d int, q int, ar array<double>, ma array<double>, drift double, sigma2 double, "
    "aicc double, n_obs int, last_dt timestamp, level_tail array<double>, resid_tail array<double>"
)
FORECAST_SCHEMA = (
    "cpcode bigint, forecast_timestamp timestamp, forecast_value double, "
    "prediction_interval_lower_bound double, prediction_interval_upper_bound double"
)
ANOMALY_SCHEMA = "cpcode bigint, dt timestamp, originhits bigint, is_anomaly boolean, anomaly_probability double"

MAX_P, MAX_Q, MAX_D = 3, 2, 2
MIN_ARIMA_POINTS = 12


def daily_series(df: DataFrame, key: str = "cpcode", day: str = "dt", value: str = "originhits") -> DataFrame:
    """Sum per (day, key), repeated rows included; the day as a UTC midnight timestamp."""
    return df.groupBy(F.col(day).cast("timestamp").alias("dt"), F.col(key).alias(key)).agg(
        F.sum(value).alias(value)
    )


def regularize(daily: DataFrame, key: str = "cpcode", value: str = "originhits") -> DataFrame:
    """Daily grid per key from its first to its last known day; unknown days filled on
    the straight line between the nearest known days (``filled`` marks them)."""
    known = daily.where(F.col(value).isNotNull())
    bounds = known.groupBy(key).agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    grid = bounds.select(key, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("dt"))
    values = known.groupBy(key, "dt").agg(F.sum(value).alias("__v"))
    joined = grid.join(values, [key, "dt"], "left")
    before = Window.partitionBy(key).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy("dt").rowsBetween(0, Window.unboundedFollowing)
    secs = F.unix_timestamp("dt")
    known_t = F.when(F.col("__v").isNotNull(), secs)
    prev_v = F.last("__v", ignorenulls=True).over(before)
    prev_t = F.last(known_t, ignorenulls=True).over(before)
    next_v = F.first("__v", ignorenulls=True).over(after)
    next_t = F.first(known_t, ignorenulls=True).over(after)
    frac = F.try_divide((secs - prev_t).cast("double"), (next_t - prev_t).cast("double"))
    line = prev_v + (next_v - prev_v) * F.coalesce(frac, F.lit(0.0))
    return joined.select(
        key,
        "dt",
        F.when(F.col("__v").isNotNull(), F.col("__v").cast("double")).otherwise(line.cast("double")).alias(value),
        F.col("__v").isNull().alias("filled"),
    )


# ---------------------------------------------------------------------------
# Estimation (NumPy, one series per call)


def _lstsq(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y, rcond=None)[0]


def _stable(coef: np.ndarray, sign: float) -> bool:
    if len(coef) == 0:
        return True
    roots = np.roots(np.r_[1.0, sign * coef])
    return bool(np.all(np.abs(roots) < 0.999))


def _recursion(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-step predictions and innovations of an ARMA on a demeaned series."""
    n = len(x)
    pred = np.zeros(n)
    err = np.zeros(n)
    for t in range(n):
        s = 0.0
        for i, a in enumerate(ar):
            if t - i - 1 >= 0:
                s += a * x[t - i - 1]
        for j, b in enumerate(ma):
            if t - j - 1 >= 0:
                s += b * err[t - j - 1]
        pred[t] = s
        err[t] = x[t] - s
    return pred, err


def _fit_arma(w: np.ndarray, p: int, q: int, with_mean: bool):
    n = len(w)
    mu = float(w.mean()) if with_mean else 0.0
    x = w - mu
    e = np.zeros(n)
    start = p
    if q > 0:
        m = min(max(p + q + 2, int(math.ceil(math.log(max(n, 2)) ** 1.5))), n // 3)
        if m < 1:
            return None
        lagged = np.column_stack([x[m - i - 1 : n - i - 1] for i in range(m)])
        e[m:] = x[m:] - lagged @ _lstsq(lagged, x[m:])
        start = m + q
    if n - start < p + q + 3:
        return None
    cols = [x[start - i - 1 : n - i - 1] for i in range(p)] + [e[start - j - 1 : n - j - 1] for j in range(q)]
    beta = _lstsq(np.column_stack(cols), x[start:]) if cols else np.zeros(0)
    ar, ma = beta[:p], beta[p:]
    if not (_stable(ar, -1.0) and _stable(ma, 1.0)):
        return None
    _, err = _recursion(x, ar, ma)
    burn = max(p, q)
    resid = err[burn:]
    sigma2 = float(np.mean(resid**2)) if len(resid) else 0.0
    k = p + q + (1 if with_mean else 0) + 1
    n_eff = len(resid)
    if n_eff - k - 1 <= 0:
        return None
    aicc = n_eff * math.log(max(sigma2, 1e-12)) + 2 * k + 2 * k * (k + 1) / (n_eff - k - 1)
    return {"ar": ar, "ma": ma, "mu": mu, "sigma2": sigma2, "aicc": aicc, "err": err}


def _choose_d(y: np.ndarray) -> int:
    d = 0
    z = y.copy()
    while d < MAX_D and len(z) > 3:
        if np.std(z) == 0:
            break
        r1 = np.corrcoef(z[:-1], z[1:])[0, 1] if np.std(z[:-1]) > 0 and np.std(z[1:]) > 0 else 0.0
        if not np.isfinite(r1) or r1 < 0.8:
            break
        z = np.diff(z)
        d += 1
    return d


def fit_series(y: np.ndarray) -> dict:
    """Automatic ARIMA order search; a random walk with drift for short series."""
    n = len(y)
    if n < MIN_ARIMA_POINTS or np.std(y) == 0:
        if np.std(y) == 0:
            return {"p": 0, "d": 0, "q": 0, "ar": [], "ma": [], "mu": float(y[-1]), "sigma2": 0.0, "aicc": float("nan"), "err": np.zeros(n)}
        w = np.diff(y)
        mu = float(w.mean()) if len(w) else 0.0
        sigma2 = float(np.mean((w - mu) ** 2)) if len(w) else 0.0
        return {"p": 0, "d": 1, "q": 0, "ar": [], "ma": [], "mu": mu, "sigma2": sigma2, "aicc": float("nan"), "err": np.r_[0.0, w - mu]}
    d = _choose_d(y)
    w = np.diff(y, n=d) if d else y
    best = None
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            fit = _fit_arma(w, p, q, with_mean=d < 2)
            if fit is not None and (best is None or fit["aicc"] < best["aicc"]):
                best = dict(fit, p=p, q=q)
    if best is None:
        mu = float(w.mean())
        best = {"p": 0, "q": 0, "ar": np.zeros(0), "ma": np.zeros(0), "mu": mu, "sigma2": float(np.var(w)), "aicc": float("nan"), "err": w - mu}
    best["d"] = d
    # innovations aligned with the level series (the first d points have none)
    best["err"] = np.r_[np.zeros(d), best["err"]]
    return best


def fit_models(series: DataFrame, key: str = "cpcode", value: str = "originhits", min_known: int = 3) -> DataFrame:
    """One fitted model row per key with at least ``min_known`` known days, from its
    regularised series."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt")
        if int((~pdf["filled"]).sum()) < min_known:
            return pd.DataFrame(columns=[c.split(" ")[0] for c in MODEL_SCHEMA.split(", ")])
        y = pdf[value].to_numpy(dtype=float)
        m = fit_series(y)
        p, d, q = m["p"], m["d"], m["q"]
        tail = max(p + d, d, 1)
        return pd.DataFrame(
            {
                "cpcode": [int(pdf[key].iloc[0])],
                "p": [p],
                "d": [d],
                "q": [q],
                "ar": [list(map(float, m["ar"]))],
                "ma": [list(map(float, m["ma"]))],
                "drift": [float(m["mu"])],
                "sigma2": [float(m["sigma2"])],
                "aicc": [float(m["aicc"])],
                "n_obs": [len(y)],
                "last_dt": [pdf["dt"].iloc[-1]],
                "level_tail": [list(map(float, y[-tail:]))],
                "resid_tail": [list(map(float, m["err"][-q:])) if q else []],
            }
        )

    return series.select(F.col(key).alias("cpcode"), "dt", F.col(value).alias(value), "filled").groupBy("cpcode").applyInPandas(
        fit, MODEL_SCHEMA
    )


def _psi(ar: np.ndarray, ma: np.ndarray, d: int, h: int) -> np.ndarray:
    phi = np.r_[1.0, -np.asarray(ar, dtype=float)]
    for _ in range(d):
        phi = np.convolve(phi, [1.0, -1.0])
    star = -phi[1:]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        s = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i in range(1, min(j, len(star)) + 1):
            s += star[i - 1] * psi[j - i]
        psi[j] = s
    return psi


# Two-sided standard normal quantile for a 90% interval.
Z_90 = 1.6448536269514722


def forecast_model(row: dict, horizon: int, z: float) -> list[tuple]:
    ar = np.asarray(row["ar"], dtype=float)
    ma = np.asarray(row["ma"], dtype=float)
    d, mu = int(row["d"]), float(row["drift"])
    level = list(map(float, row["level_tail"]))
    # differenced, demeaned history needed by the AR part
    w = np.diff(np.asarray(level), n=d) if d else np.asarray(level)
    x = list(w - mu)
    e = list(map(float, row["resid_tail"]))
    fx = []
    for h in range(horizon):
        s = sum(a * (x[-i - 1] if i < len(x) else 0.0) for i, a in enumerate(ar))
        # past innovations for lags that reach back before the forecast origin
        s += sum(b * e[-(j - h) - 1] for j, b in enumerate(ma) if j >= h and (j - h) < len(e))
        x.append(s)
        fx.append(s + mu)
    # integrate back to levels
    values = np.asarray(fx)
    tails = [np.asarray(level)]
    for _ in range(d):
        tails.append(np.diff(tails[-1]))
    for k in range(d, 0, -1):
        values = tails[k - 1][-1] + np.cumsum(values)
    psi = _psi(ar, ma, d, horizon)
    se = np.sqrt(max(float(row["sigma2"]), 0.0) * np.cumsum(psi**2))
    last = pd.Timestamp(row["last_dt"])
    return [
        (int(row["cpcode"]), last + pd.Timedelta(days=h + 1), float(values[h]), float(values[h] - z * se[h]), float(values[h] + z * se[h]))
        for h in range(horizon)
    ]


def forecast(models: DataFrame, horizon: int = 30, confidence: float = 0.9) -> DataFrame:
    """Future value and interval per key and step, from the model rows."""
    z = _normal_quantile(0.5 + confidence / 2)

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                rows.extend(forecast_model(rec, horizon, z))
            yield pd.DataFrame(rows, columns=[c.split(" ")[0] for c in FORECAST_SCHEMA.split(", ")])

    return models.mapInPandas(run, FORECAST_SCHEMA)


def _normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def _normal_quantile(p: float) -> float:
    if abs(p - 0.95) < 1e-12:
        return Z_90
    lo, hi = -10.0, 10.0
    for _ in range(100):
        mid = (lo + hi) / 2
        if _normal_cdf(mid) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _robust_scores(values: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """|z| of each value under the median and median absolute deviation of the trusted ones."""
    center = np.median(values[trusted])
    scale = 1.4826 * np.median(np.abs(values[trusted] - center))
    off = np.abs(values - center)
    return off / scale if scale > 0 else np.where(off > 0, np.inf, 0.0)


def detect_anomalies(
    series: DataFrame, daily: DataFrame, models: DataFrame, threshold: float = 0.95, value: str = "originhits"
) -> DataFrame:
    """One row per day of ``daily``: the anomaly probability ``2 * Phi(|z|) - 1`` of its
    one-step-ahead residual under its key's model.

    Location and scale of the residuals are robust, so spikes do not hide themselves, and
    come from measured days only, not from filled ones. The first days, which the model
    can't predict, are held against the series' own median; days without a value have
    probability 0.
    """

    def score(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt").reset_index(drop=True)
        known = pdf.index[pdf[value].notna()].to_numpy()
        prob = np.zeros(len(pdf))
        if len(known):
            y = pdf[value].to_numpy(dtype=float)[known]
            measured = pdf["__raw"].notna().to_numpy()[known]
            measured = measured if measured.any() else np.ones(len(y), bool)
            z = _robust_scores(y, measured)
            if not mdf.empty:
                m = mdf.iloc[0]
                d, ar, ma = int(m["d"]), np.asarray(m["ar"], dtype=float), np.asarray(m["ma"], dtype=float)
                burn = d + max(len(ar), len(ma))
                if len(y) > burn and measured[burn:].any():
                    _, err = _recursion((np.diff(y, n=d) if d else y) - float(m["drift"]), ar, ma)
                    z[burn:] = _robust_scores(np.nan_to_num(err[burn - d :]), measured[burn:])
            prob[known] = [2.0 * _normal_cdf(min(x, 40.0)) - 1.0 for x in z]
        out = pdf[["cpcode", "dt"]].assign(originhits=pdf["__raw"].astype("Int64"), anomaly_probability=np.clip(prob, 0.0, 1.0))
        out["is_anomaly"] = out["anomaly_probability"] > threshold
        return out.loc[pdf["__in_daily"].fillna(False).astype(bool), [c.split(" ")[0] for c in ANOMALY_SCHEMA.split(", ")]]

    keys = daily.select("cpcode", "dt", F.col(value).alias("__raw"), F.lit(True).alias("__in_daily"))
    hist = series.select("cpcode", "dt", F.col(value).cast("double").alias(value)).join(keys, ["cpcode", "dt"], "full")
    return hist.groupBy("cpcode").cogroup(models.groupBy("cpcode")).applyInPandas(score, ANOMALY_SCHEMA)


def history_with_forecast(daily: DataFrame, forecasts: DataFrame, value: str = "originhits") -> DataFrame:
    """History and forecast stacked, each side padded with nulls."""
    hist = daily.select("dt", "cpcode", F.col(value).alias("history_value"))
    fut = forecasts.select(
        F.col("forecast_timestamp").alias("dt"),
        "cpcode",
        "forecast_value",
        "prediction_interval_lower_bound",
        "prediction_interval_upper_bound",
    )
    return hist.unionByName(fut, allowMissingColumns=True).select(
        "dt", "cpcode", "history_value", "forecast_value", "prediction_interval_lower_bound", "prediction_interval_upper_bound"
    )


def coefficients(models: DataFrame) -> DataFrame:
    """Fitted coefficients per key: order, AR and MA arrays, drift (mean of the
    differenced series), innovation variance and AICc."""
    return models.select("cpcode", "p", "d", "q", "ar", "ma", "drift", "sigma2", "aicc")


def backtest(daily: DataFrame, test_days: int = 30, confidence: float = 0.9, value: str = "originhits") -> DataFrame:
    """How well each key's last ``test_days`` days are forecast from the days before them.

    The period ends with the key's last known day. Errors are means over its known days:
    ``model_mae`` for the fitted model, ``naive_mae`` for repeating the last value before
    the period; ``coverage`` is the share of values inside the forecast interval. Keys with
    fewer than three known days before the period are left out.
    """
    known = daily.where(F.col(value).isNotNull())
    ends = known.groupBy("cpcode").agg(F.max("dt").alias("end"))
    dated = known.join(ends, "cpcode").withColumn("is_test", F.datediff("end", "dt") < test_days)
    models = fit_models(regularize(dated.where("not is_test").select("dt", "cpcode", value))).checkpoint()
    # Days may be missing before the period, so that forecasts start earlier.
    horizon = models.join(ends, "cpcode").agg(F.max(F.datediff("end", "last_dt"))).first()[0] or test_days
    tests = dated.where("is_test").select("cpcode", F.col("dt").alias("forecast_timestamp"), F.col(value).cast("double").alias("actual"))
    last = models.select("cpcode", F.element_at("level_tail", -1).alias("naive"))
    inside = F.col("actual").between(F.col("prediction_interval_lower_bound"), F.col("prediction_interval_upper_bound"))
    return tests.join(forecast(models, horizon, confidence), ["cpcode", "forecast_timestamp"]).join(last, "cpcode").groupBy("cpcode").agg(
        F.count("*").cast("int").alias("test_days"),
        F.avg(F.abs(F.col("actual") - F.col("forecast_value"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"),
        F.avg(inside.cast("double")).alias("coverage"),
    )


#: Steps that a series may have, longest first, in seconds.
STEPS = {"week": 604_800, "day": 86_400, "hour": 3_600}


def regularize_by_gaps(series: DataFrame) -> DataFrame:
    """Series (series_id, ts, value) on regular grids, each by the step that its own gaps show.

    The step is the longest of week, day and hour of which every gap between neighbouring
    known times is a whole multiple. Missing times between two known ones lie on the
    straight line between them and are marked ``filled``. A series with one known time,
    or with gaps that no step fits, has a null step and keeps its known rows only. A time
    may occur once in a series; null values are unknown.
    """
    order = Window.partitionBy("series_id").orderBy("ts")
    whole = Window.partitionBy("series_id")
    known = series.where("ts IS NOT NULL AND value IS NOT NULL").withColumn("value", F.col("value").cast("double"))
    ahead = known.withColumn("next", F.lead("value").over(order)).withColumn("gap", F.unix_micros(F.lead("ts").over(order)) - F.unix_micros("ts"))
    fits = [F.when(F.min(F.col("gap") % (seconds * 1_000_000) == 0).over(whole), F.struct(F.lit(name).alias("name"), F.lit(seconds * 1_000_000).cast("bigint").alias("micros"))) for name, seconds in STEPS.items()]
    stepped = ahead.withColumn("step", F.coalesce(*fits))
    steps = F.coalesce(F.call_function("div", F.col("gap"), F.col("step.micros")), F.lit(1))
    at = stepped.withColumn("steps", steps).withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("steps") - 1)))
    line = F.col("value") + (F.col("next") - F.col("value")) * F.col("i") / F.col("steps")
    return at.select(
        "series_id",
        F.col("step.name").alias("step"),
        F.when(F.col("i") == 0, F.col("ts")).otherwise(F.timestamp_micros(F.unix_micros("ts") + F.col("i") * F.col("step.micros"))).alias("ts"),
        F.when(F.col("i") == 0, F.col("value")).otherwise(line).alias("value"),
        (F.col("i") > 0).alias("filled"),
    )
