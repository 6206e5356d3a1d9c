"""Learning jobs: web-session labels and the return-buyer model, taxi tip regression,
penguin examples and classifier.

Every fit writes its model into a folder of its own. The versioned table
``<work root>/models/<name>-<input key>`` names the one in force, so a new model never
changes files that an earlier result still reads. Scoring and attribution jobs load the
published model and only train it when none exists.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import models, taxi, visits
from tessera.operators.sampling import hash_split, repeatable_sample
from tessera.session import run_folder, use_utc, work_root
from tessera.sources.sinks import latest_version, read_latest, write_version
from tessera.sources.tables import read_table

TRAIN_RANGE = ("20160801", "20170430")
EVAL_RANGE = ("20170501", "20170630")


def _model_table(spark: SparkSession, name: str, root: str) -> str:
    """The table that names the published model of the tables in ``root``."""
    place = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return os.path.join(work_root(spark), "models", f"{name}-{hashlib.sha1(place.encode()).hexdigest()[:16]}")


def _publish(spark: SparkSession, model: PipelineModel, name: str, root: str) -> None:
    path, table = os.path.join(run_folder(spark, name), "model"), _model_table(spark, name, root)
    model.write().save(path)
    last = latest_version(spark, table)
    write_version(spark.createDataFrame([(path,)], "path string"), table, 0 if last is None else last + 1)


def _published(spark: SparkSession, name: str, root: str) -> PipelineModel | None:
    table = _model_table(spark, name, root)
    return None if latest_version(spark, table) is None else PipelineModel.load(read_latest(spark, table).first().path)


# ---------------------------------------------------------------------------
# Web sessions


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "web_sessions")


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return visits.conversion_rate(_sessions(spark, root))


def purchase_source_credit(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per traffic source: of the buying visit, and shared along the path to it."""
    use_utc(spark)
    return visits.source_credit(read_table(spark, root, "web_sessions"))


def return_buyer_label(spark: SparkSession, root: str) -> DataFrame:
    return visits.return_buyer_label(_sessions(spark, root))


def return_buyer_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return visits.label_distribution(visits.return_buyer_label(_sessions(spark, root)))


def first_visit_training_set(spark: SparkSession, root: str) -> DataFrame:
    return visits.first_visits(_sessions(spark, root), *TRAIN_RANGE)


def _return_buyer_model(spark: SparkSession, root: str, retrain: bool = False) -> PipelineModel:
    if not retrain and (model := _published(spark, "return_buyer", root)):
        return model
    train = visits.first_visits(_sessions(spark, root), *TRAIN_RANGE)
    model = models.train_logistic(train, ["bounces", "time_on_site"], visits.LABEL)
    _publish(spark, model, "return_buyer", root)
    return model


def train_return_buyer_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training months, save the model, grade ROC AUC on the next two."""
    model = _return_buyer_model(spark, root, retrain=True)
    evaluation = visits.first_visits(_sessions(spark, root), *EVAL_RANGE)
    auc = models.roc_auc(model.transform(evaluation), visits.LABEL)
    return spark.createDataFrame([(auc,)], "roc_auc double").select("roc_auc", models.grade_auc(F.col("roc_auc")).alias("model_quality"))


def predict_return_buyers(spark: SparkSession, root: str) -> DataFrame:
    model = _return_buyer_model(spark, root)
    rows = visits.first_visits(_sessions(spark, root), *EVAL_RANGE, keep_id=True)
    scored = model.transform(rows)
    p = models.positive_probability(scored)
    return scored.select(
        visits.VISITOR, "bounces", "time_on_site", (p >= 0.5).cast("int").alias("predicted_label"), p.alias("probability")
    )


# ---------------------------------------------------------------------------
# Taxi tips

TIP_SAMPLE_ROWS = 100_000
TIP_DROP = ["total_amount"]


def tip_training_sample(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    trips = read_table(spark, root, "taxi_trips")
    return repeatable_sample(taxi.training_sample_columns(trips, TIP_DROP), TIP_SAMPLE_ROWS, "tip-sample")


def tune_tip_regression(spark: SparkSession, root: str) -> DataFrame:
    """Run the trials, keep all their metrics, publish the promoted model (if any)."""
    sample = tip_training_sample(spark, root)
    trials = os.path.join(run_folder(spark, "tip_trials"), "trials")
    taxi.mark_best(taxi.tune(sample)).write.parquet(trials)
    marked = spark.read.parquet(trials)
    for best in marked.where("promoted").collect():
        _publish(spark, taxi.fit_trial(sample, best.trial_id), "tip", root)
    return marked


def _promoted_tip_model(spark: SparkSession, root: str) -> PipelineModel:
    if (model := _published(spark, "tip", root)) is None:
        tune_tip_regression(spark, root)
        model = _published(spark, "tip", root)
    if model is None:
        raise RuntimeError("no tip model passed the promotion threshold")
    return model


def tip_feature_attribution(spark: SparkSession, root: str) -> DataFrame:
    model = _promoted_tip_model(spark, root)
    return taxi.attribution(model, tip_training_sample(spark, root))


def score_taxi_tips(spark: SparkSession, root: str) -> DataFrame:
    model = _promoted_tip_model(spark, root)
    trips = read_table(spark, root, "taxi_trips")
    return taxi.score(model, trips).select(
        "vendor_id", "pickup_datetime", "fare_amount", "payment_type", "tip_amount", "predicted_tip"
    )


# ---------------------------------------------------------------------------
# Penguins

PENGUIN_SPLITS = {"train": 0.8, "validation": 0.1, "test": 0.1}


def _clean_penguins(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return feat.drop_missing(read_table(spark, root, "penguins"))


def penguin_drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return _clean_penguins(spark, root)


def penguin_split(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with their split; also written as three tables."""
    split = hash_split(_clean_penguins(spark, root), PENGUIN_SPLITS, seed_text="penguins")
    out = os.path.join(run_folder(spark, "penguin_split"), "penguins")
    split.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(*split.columns)


def _penguin_stats(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    split = hash_split(_clean_penguins(spark, root), PENGUIN_SPLITS, seed_text="penguins")
    stats = feat.column_stats(split.where(F.col("split") == "train"), feat.PENGUIN_NUMERIC)
    path = os.path.join(run_folder(spark, "penguin_stats"), "column_stats")
    return feat.save_stats(spark, stats, path), path


def penguin_column_stats(spark: SparkSession, root: str) -> DataFrame:
    stats, _ = _penguin_stats(spark, root)
    return stats


def penguin_examples(spark: SparkSession, root: str) -> DataFrame:
    stats, _ = _penguin_stats(spark, root)
    clean = _clean_penguins(spark, root)
    return feat.penguin_examples(clean, feat.load_stats(stats))


def train_penguin_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the 100-75-50-25 network on train examples, save it with the statistics
    and vocabularies, report argmax accuracy on the test split."""
    stats, _ = _penguin_stats(spark, root)
    split = hash_split(_clean_penguins(spark, root), PENGUIN_SPLITS, seed_text="penguins")
    stat_map = feat.load_stats(stats)
    z = feat.standardize(split, {c: stat_map[c] for c in feat.PENGUIN_NUMERIC})
    rows = z.select(
        array_to_vector(
            F.array(
                *[F.col(c).cast("double") for c in feat.PENGUIN_NUMERIC],
                feat.category_code("island", feat.ISLANDS).cast("double"),
                feat.category_code("sex", feat.SEXES).cast("double"),
            )
        ).alias("features"),
        feat.category_code("species", feat.SPECIES).cast("double").alias("label"),
        "split",
    )
    train = rows.where((F.col("split") == "train") & (F.col("label") >= 0))
    test = rows.where(F.col("split") == "test")
    layers = [len(feat.PENGUIN_NUMERIC) + 2, 100, 75, 50, 25, len(feat.SPECIES)]
    model = models.train_mlp(train, "features", "label", layers)
    home = run_folder(spark, "penguin_classifier")
    model.write().save(os.path.join(home, "classifier"))
    stats.write.parquet(os.path.join(home, "column_stats"))
    spark.createDataFrame(
        [("island", v, i) for i, v in enumerate(feat.ISLANDS)]
        + [("sex", v, i) for i, v in enumerate(feat.SEXES)]
        + [("species", v, i) for i, v in enumerate(feat.SPECIES)],
        "vocabulary string, value string, code int",
    ).write.parquet(os.path.join(home, "vocabularies"))
    scored = model.transform(test).withColumn("__p", vector_to_array("probability"))
    predicted = scored.select(models.argmax_class(F.col("__p")).alias("predicted"), F.col("label").cast("int").alias("truth"))
    return models.argmax_accuracy(predicted, "predicted", "truth")



# Reference SQL (DuckDB dialect) for the jobs above that SQL can state exactly.

CONVERSION_RATE_SQL = """
SELECT count(DISTINCT fullVisitorId) AS total_visitors,
  count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions IS NOT NULL) AS total_purchasers,
  CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions IS NOT NULL) AS DOUBLE)
    / NULLIF(count(DISTINCT fullVisitorId), 0) AS conversion_rate
FROM web_sessions
"""

RETURN_BUYER_LABEL_SQL = """
SELECT fullVisitorId,
  CAST(count(*) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) > 0 AS INTEGER) AS will_buy_on_return_visit
FROM web_sessions GROUP BY fullVisitorId
"""

RETURN_BUYER_LABEL_DISTRIBUTION_SQL = f"""
SELECT will_buy_on_return_visit, count(DISTINCT fullVisitorId) AS total_visitors
FROM ({RETURN_BUYER_LABEL_SQL}) GROUP BY will_buy_on_return_visit
"""

FIRST_VISIT_TRAINING_SET_SQL = f"""
SELECT CAST(coalesce(s.totals.bounces, 0) AS BIGINT) AS bounces, CAST(coalesce(s.totals.timeOnSite, 0) AS BIGINT) AS time_on_site,
  l.will_buy_on_return_visit
FROM web_sessions s JOIN ({RETURN_BUYER_LABEL_SQL}) l ON s.fullVisitorId = l.fullVisitorId
WHERE s.totals.newVisits = 1 AND s.date BETWEEN '{TRAIN_RANGE[0]}' AND '{TRAIN_RANGE[1]}'
"""

PENGUIN_DROP_MISSING_SQL = """
SELECT * FROM penguins
WHERE species IS NOT NULL AND species NOT IN ('NA', '.') AND island IS NOT NULL AND island NOT IN ('NA', '.')
  AND sex IS NOT NULL AND sex NOT IN ('NA', '.')
  AND culmen_length_mm IS NOT NULL AND culmen_depth_mm IS NOT NULL AND flipper_length_mm IS NOT NULL AND body_mass_g IS NOT NULL
"""

PURCHASE_SOURCE_CREDIT_SQL = """
WITH visits AS (
  SELECT fullVisitorId AS visitor, visitStartTime AS seen, trafficSource.source AS source, trafficSource.medium AS medium,
    CASE WHEN totals.transactions > 0 THEN coalesce(totals.transactionRevenue, 0) END AS revenue
  FROM (SELECT DISTINCT * FROM web_sessions)),
purchases AS (SELECT visitor, seen AS path, sum(revenue) AS paid FROM visits WHERE revenue IS NOT NULL GROUP BY ALL),
led AS (
  SELECT v.visitor, v.seen, v.source, v.medium, v.revenue, min(p.path) AS path
  FROM (SELECT *, row_number() OVER () AS n FROM visits) v LEFT JOIN purchases p ON p.visitor = v.visitor AND p.path >= v.seen
  GROUP BY v.n, v.visitor, v.seen, v.source, v.medium, v.revenue),
lengths AS (SELECT visitor, path, count(*) AS steps FROM led WHERE path IS NOT NULL GROUP BY ALL)
SELECT source, medium, count(*) AS sessions, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS last_revenue,
  CAST(coalesce(sum(paid / steps), 0) AS DOUBLE) AS credited_revenue
FROM led LEFT JOIN lengths USING (visitor, path) LEFT JOIN purchases USING (visitor, path)
GROUP BY source, medium
"""

LEARNING_REFERENCE_SQL = {
    "purchase_source_credit": PURCHASE_SOURCE_CREDIT_SQL,
    "conversion_rate": CONVERSION_RATE_SQL,
    "return_buyer_label": RETURN_BUYER_LABEL_SQL,
    "return_buyer_label_distribution": RETURN_BUYER_LABEL_DISTRIBUTION_SQL,
    "first_visit_training_set": FIRST_VISIT_TRAINING_SET_SQL,
    "penguin_drop_missing": PENGUIN_DROP_MISSING_SQL,
}
