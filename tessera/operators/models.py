"""Training, grading, promotion and scoring with Spark MLlib.

Models are fitted as ``PipelineModel``s on DataFrames and saved next to the job's
outputs; scoring is ``model.transform`` on a table or stream. Metrics are computed
with DataFrame aggregations so that they scale with the scored rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_logistic(df: DataFrame, features: list[str], label: str, max_iter: int = 100) -> PipelineModel:
    """Binary logistic regression on numeric ``features``."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter),
        ]
    )
    return pipeline.fit(df.withColumn(label, F.col(label).cast("double")))


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability")).getItem(1)


def roc_auc(scored: DataFrame, label: str, score: str = "rawPrediction") -> float | None:
    """Exact ROC AUC (no binning; tied scores share their rank); None when the rows
    hold only one class, where the area is undefined."""
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).first()
    if not counts.pos or not counts.neg:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.withColumn(label, F.col(label).cast("double"))))


def grade_auc(auc: F.Column) -> F.Column:
    """Quality grade of a ROC AUC: strictly above .9 good, .8 fair, .7 decent, .6 not great."""
    return (
        F.when(auc > 0.9, "good")
        .when(auc > 0.8, "fair")
        .when(auc > 0.7, "decent")
        .when(auc > 0.6, "not great")
        .otherwise("poor")
    )


def mixed_feature_pipeline(categorical: list[str], numeric: list[str], estimator=None) -> Pipeline:
    """Index and one-hot encode strings (unknowns kept as their own level), then
    assemble them with numeric columns (nulls kept, not rejected); then ``estimator``, if any."""
    indexed = [f"{c}__idx" for c in categorical]
    encoded = [f"{c}__vec" for c in categorical]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True))
    stages.append(VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"))
    if estimator is not None:
        stages.append(estimator)
    return Pipeline(stages=stages)


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """MAE, MSE and R² per group, from one aggregation over the scored rows."""
    err = F.col(label) - F.col(prediction)
    grouped = scored.groupBy(*by) if by else scored
    agg = grouped.agg(
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.sum(err * err).alias("__sse"),
        F.var_pop(label).alias("__var"),
        F.count(F.lit(1)).alias("__n"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__var") * F.col("__n"))
    return agg.withColumn("r2_score", r2).drop("__sse", "__var", "__n")


def linear_regression(features_col: str = "features", label: str = "label", reg: float = 0.0, elastic: float = 0.0) -> LinearRegression:
    return LinearRegression(featuresCol=features_col, labelCol=label, regParam=reg, elasticNetParam=elastic, maxIter=100)


def train_mlp(df: DataFrame, features: str, label: str, layers: list[int], seed: int = 7, max_iter: int = 200):
    """Dense network (sigmoid hidden layers, softmax output, L-BFGS)."""
    mlp = MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=layers, seed=seed, maxIter=max_iter, blockSize=128
    )
    return mlp.fit(df)


def argmax_class(probabilities: F.Column) -> F.Column:
    """0-based position of the first highest probability."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def argmax_accuracy(scored: DataFrame, predicted: str, truth: str) -> DataFrame:
    """Correct, total and accuracy of predicted classes (one row)."""
    return scored.agg(
        F.count_if(F.col(predicted) == F.col(truth)).alias("correct"), F.count(F.lit(1)).alias("total")
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")))


__all__ = [
    "array_to_vector",
    "vector_to_array",
    "train_logistic",
    "roc_auc",
    "grade_auc",
    "mixed_feature_pipeline",
    "regression_metrics",
    "linear_regression",
    "train_mlp",
    "argmax_class",
    "argmax_accuracy",
    "positive_probability",
]
