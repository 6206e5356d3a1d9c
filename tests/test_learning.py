"""Models: what they learn, how they are graded, and what their jobs return."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models, taxi
from tessera.plans import learning


def test_all_trials_from_one_pass_equal_separate_fits(spark, small_root):
    sample = learning.tip_training_sample(spark, small_root).limit(4000).persist()
    found = {r.trial_id: r for r in taxi.tune(sample).collect()}
    assert sorted(found) == list(range(1, 11))
    holdout = taxi._trial_rows(sample).where("split = 'holdout'")
    for trial in (2, 7, 10):
        alone = models.regression_metrics(taxi.fit_trial(sample, trial).transform(holdout)).first()
        for name in ("mean_absolute_error", "mean_squared_error", "r2_score"):
            assert found[trial][name] == pytest.approx(alone[name], rel=1e-5)
    sample.unpersist()


def test_ridge_weights_equal_mllib(spark):
    r = np.random.default_rng(2)
    x = np.column_stack([r.normal(5, 3, 300), r.normal(0, 0.1, 300), np.full(300, 7.0)])
    y = 2 * x[:, 0] - 4 * x[:, 1] + 3 + r.normal(0, 0.5, 300)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    sums = taxi.product_sums(rows.repartition(5))
    both = np.column_stack([x, y, np.ones(300)])
    assert np.allclose(sums, both.T @ both)
    for reg in (0.0, 0.3):
        fitted = models.linear_regression(reg=reg).fit(rows.withColumn("features", models.array_to_vector("features")))
        assert np.allclose(taxi.solve_ridge(sums, reg), [*fitted.coefficients.toArray(), fitted.intercept], atol=1e-6)


def test_tip_jobs(spark, small_root):
    trials = learning.tune_tip_regression(spark, small_root)
    best = trials.where("is_best").collect()
    assert len(best) == 1 and best[0].promoted and best[0].r2_score == trials.agg(F.max("r2_score")).first()[0] > 0.5
    scored = learning.score_taxi_tips(spark, small_root)
    assert scored.count() == spark.read.parquet(f"{small_root}/taxi_trips.parquet").count()
    assert scored.where("predicted_tip is null or isnan(predicted_tip)").isEmpty()
    # What a feature adds to a prediction on average is never negative; the fare leads the numbers.
    shares = {r.feature: r.attribution for r in learning.tip_feature_attribution(spark, small_root).collect()}
    assert min(shares.values()) >= 0 and shares["fare_amount"] == max(shares[c] for c in taxi.NUMERIC)
    # A later tuning leaves the files of an earlier result readable.
    learning.tune_tip_regression(spark, small_root)
    assert trials.count() == 10


def test_area_under_the_curve_equals_pair_counting(spark):
    r = np.random.default_rng(1)
    rows = [(float(r.integers(0, 9)), int(r.random() < 0.4)) for _ in range(200)]
    scored = spark.createDataFrame(rows, "s double, y int")
    pairs = [(a > b) + (a == b) / 2 for a, u in rows if u for b, v in rows if not v]
    assert models.roc_auc(scored, "y", "s") == pytest.approx(np.mean(pairs))
    assert models.roc_auc(scored.where("y = 1"), "y", "s") is None


def test_return_buyer_jobs(spark, small_root):
    graded = learning.train_return_buyer_model(spark, small_root).collect()
    assert len(graded) == 1 and (graded[0].roc_auc is None or 0 <= graded[0].roc_auc <= 1)
    scored = learning.predict_return_buyers(spark, small_root)
    assert scored.count() == learning.visits.first_visits(learning._sessions(spark, small_root), *learning.EVAL_RANGE).count()
    assert scored.where("probability is null or probability not between 0 and 1 or predicted_label != int(probability >= 0.5)").isEmpty()


def test_penguin_classifier_names_most_held_out_birds(spark, small_root):
    row = learning.train_penguin_classifier(spark, small_root).first()
    assert row.total == learning.penguin_split(spark, small_root).where("split = 'test'").count()
    assert row.accuracy == row.correct / row.total >= 0.8
