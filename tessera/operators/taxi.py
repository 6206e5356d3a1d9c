"""Tip regression on taxi trips: feature preparation, tuning, attribution, scoring.

Features: the string columns are one-hot encoded (unknown values kept as their own
level), the two datetimes become pickup hour, pickup weekday and trip minutes, and
numeric columns are used as they are with nulls read as 0 so that every row can be
scored. Ten trials differ in regularisation. One pass over the training rows adds up the
products of all pairs of features, from which every trial is solved, and one pass over
the held-out rows scores them all; only the trial worth publishing becomes a model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.models import linear_regression, mixed_feature_pipeline, regression_metrics
from tessera.operators.sampling import hash_split

CATEGORICAL = ["vendor_id", "rate_code", "store_and_fwd_flag", "payment_type", "pickup_location_id", "dropoff_location_id"]
NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tolls_amount", "imp_surcharge"]
DERIVED = ["pickup_hour", "pickup_weekday", "trip_minutes"]
# Input column that each derived term is computed from (minutes need the dropoff time).
DERIVED_SOURCE = {"pickup_hour": "pickup_datetime", "pickup_weekday": "pickup_datetime", "trip_minutes": "dropoff_datetime"}
# Regularisation strength of each of the ten trials.
TRIAL_REG = [0.0, 0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0]


def training_sample_columns(df: DataFrame, drop: list[str], target: str = "tip_amount") -> DataFrame:
    """Rows with a target, listed columns dropped, the target last and renamed ``label``."""
    kept = [c for c in df.columns if c not in drop and c != target]
    return df.where(F.col(target).isNotNull()).select(*kept, F.col(target).alias("label"))


def prepare(df: DataFrame) -> DataFrame:
    """Model inputs: numeric nulls as 0, datetimes as hour, weekday and minutes."""
    minutes = (F.unix_timestamp(F.col("dropoff_datetime").cast("timestamp")) - F.unix_timestamp(F.col("pickup_datetime").cast("timestamp"))) / 60.0
    return df.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}__x") for c in NUMERIC],
        F.coalesce(F.hour("pickup_datetime").cast("double"), F.lit(0.0)).alias("pickup_hour__x"),
        F.coalesce(F.weekday("pickup_datetime").cast("double"), F.lit(0.0)).alias("pickup_weekday__x"),
        F.coalesce(minutes, F.lit(0.0)).alias("trip_minutes__x"),
    )


NUMERIC_INPUTS = [f"{c}__x" for c in NUMERIC + DERIVED]


def _trial_rows(sample: DataFrame) -> DataFrame:
    return hash_split(prepare(sample), {"train": 0.8, "holdout": 0.2}, seed_text="tip-trials")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's features, its label and a column of ones."""
    features = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return np.column_stack([features, batch["label"].to_numpy(zero_copy_only=False), np.ones(batch.num_rows)])


def product_sums(rows: DataFrame) -> np.ndarray:
    """Sums over ``rows`` of the products of every two of: the features, the label, 1.

    Each task sends one row per feature, however many rows it reads, and the driver gets
    a square matrix as wide as the encoded features (a few hundred to a few thousand)."""

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                m = _matrix(batch)
                total = m.T @ m if total is None else total + m.T @ m
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["place", "sums"])

    parts = rows.select("features", "label").mapInArrow(add, "place int, sums array<double>")
    found = parts.groupBy("place").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("place").collect()
    return np.array([r.sums.toArray() for r in found])


def solve_ridge(sums: np.ndarray, reg: float) -> np.ndarray:
    """Weights per feature and the intercept that minimise half the mean squared error plus
    ``reg`` / 2 times the squared weights of the features scaled to deviation 1, as MLlib's
    ``LinearRegression`` does. Constant features get weight 0."""
    n = sums[-1, -1]
    mean = sums[-1, :-1] / n
    spread = sums[:-1, :-1] / n - np.outer(mean, mean)
    deviation = np.sqrt(np.clip(np.diag(spread), 0, None))
    used = np.flatnonzero(deviation[:-1] > 1e-9 * np.maximum(1, np.abs(mean[:-1])))
    weights = np.zeros(len(mean))
    if deviation[-1] > 0 and len(used):
        scale = deviation[used]
        left = spread[np.ix_(used, used)] / np.outer(scale, scale) + np.eye(len(used)) * reg / deviation[-1]
        weights[used] = np.linalg.lstsq(left, spread[used, -1] / scale, rcond=1e-10)[0] / scale
    weights[-1] = mean[-1] - weights[:-1] @ mean[:-1]
    return weights


def tune(sample: DataFrame) -> DataFrame:
    """Error of the ten trials, each solved on 80% of the sample and scored on the other 20%."""
    split = _trial_rows(sample).withColumn("label", F.col("label").cast("double")).persist()
    encoder = mixed_feature_pipeline(CATEGORICAL, NUMERIC_INPUTS).fit(split.where(F.col("split") == "train"))
    rows = encoder.transform(split).select("split", "label", vector_to_array("features").alias("features"))
    sums = product_sums(rows.where(F.col("split") == "train"))
    trials = np.column_stack([solve_ridge(sums, reg) for reg in TRIAL_REG])

    def predict(batches):
        for batch in batches:
            if batch.num_rows:
                m = _matrix(batch)
                predictions = np.delete(m, -2, axis=1) @ trials
                yield pa.record_batch([batch["label"], pa.array(list(predictions), pa.list_(pa.float64()))], names=["label", "predictions"])

    scored = rows.where(F.col("split") == "holdout").select("features", "label").mapInArrow(predict, "label double, predictions array<double>")
    metrics = regression_metrics(scored.select("label", F.posexplode("predictions").alias("trial", "prediction")), by=["trial"])
    found = metrics.select((F.col("trial") + 1).alias("trial_id"), "mean_absolute_error", "mean_squared_error", "r2_score")
    # Ten rows, brought over before the cached sample goes.
    result = sample.sparkSession.createDataFrame(found.collect(), found.schema)
    split.unpersist()
    return result


def fit_trial(sample: DataFrame, trial: int) -> PipelineModel:
    """The model of one trial (counted from 1), fitted on the rows that the trials learned from."""
    train = _trial_rows(sample).where(F.col("split") == "train")
    return mixed_feature_pipeline(CATEGORICAL, NUMERIC_INPUTS, linear_regression(reg=TRIAL_REG[trial - 1])).fit(train)


def mark_best(metrics: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``is_best`` for the highest R² (ties: lowest trial id), ``promoted`` when it is
    also strictly above ``threshold``. Ten rows: ranked in one small task."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc_nulls_last("r2_score"), F.asc("trial_id"))
    ranked = metrics.withColumn("__r", F.row_number().over(w))
    return ranked.select(
        F.col("trial_id").cast("int").alias("trial_id"),
        "mean_absolute_error",
        "mean_squared_error",
        "r2_score",
        (F.col("__r") == 1).alias("is_best"),
        ((F.col("__r") == 1) & (F.col("r2_score") > threshold)).alias("promoted"),
    )


def score(model: PipelineModel, trips: DataFrame) -> DataFrame:
    return model.transform(prepare(trips)).withColumnRenamed("prediction", "predicted_tip")


def attribution(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Mean over rows of |w * (x - mean x)|, summed over a column's encoded terms.

    The mean feature vector is one ``Summarizer`` aggregation; each row's contribution
    per input column is then an array expression over its slice of the feature vector.
    """
    lr = model.stages[-1]
    weights = lr.coefficients.toArray().tolist()
    transformed = model.transform(prepare(rows))
    mean_vec = transformed.select(Summarizer.mean(F.col("features")).alias("m")).first().m.toArray().tolist()
    sizes = []
    first = transformed.select(*[F.size(vector_to_array(f"{c}__vec")).alias(c) for c in CATEGORICAL]).first() if CATEGORICAL else None
    for c in CATEGORICAL:
        sizes.append((c, int(first[c])))
    for c in NUMERIC:
        sizes.append((c, 1))
    for c in DERIVED:
        source = DERIVED_SOURCE[c]
        if sizes and sizes[-1][0] == source:
            sizes[-1] = (source, sizes[-1][1] + 1)
        else:
            sizes.append((source, 1))
    arr = vector_to_array(F.col("features"))
    contribs = []
    start = 0
    for name, size in sizes:
        w = weights[start : start + size]
        m = mean_vec[start : start + size]
        terms = F.zip_with(
            F.slice(arr, start + 1, size),
            F.array(*[F.struct(F.lit(float(wi)).alias("w"), F.lit(float(mi)).alias("m")) for wi, mi in zip(w, m)]),
            lambda x, term: F.abs(term["w"] * (x - term["m"])),
        )
        contribs.append(F.avg(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)).alias(name))
        start += size
    wide = transformed.agg(*contribs)
    names = [n for n, _ in sizes]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    out = wide.selectExpr(f"stack({len(names)}, {stack}) as (feature, attribution)")
    return out
