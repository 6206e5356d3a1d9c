"""Feature preparation: missing-value cleaning, saved column statistics, z-scores,
category codes and example assembly.

Statistics are one aggregation over the training rows (a handful of numbers per
column); they are saved as a small table and applied to any later rows as literals,
so training and scoring standardise identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

MISSING_TOKENS = ("NA", ".")

# Penguin vocabularies: category -> code by list position; anything else is -1.
ISLANDS = ["Dream", "Biscoe", "Torgersen"]
SEXES = ["FEMALE", "MALE"]
SPECIES = [
    "Adelie Penguin (Pygoscelis adeliae)",
    "Chinstrap penguin (Pygoscelis antarctica)",
    "Gentoo penguin (Pygoscelis papua)",
]
PENGUIN_NUMERIC = ["culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]


def drop_missing(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Whole-cell ``tokens`` in string columns count as missing; rows with any missing
    or null cell are dropped."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    cleaned = df
    if string_cols:
        cleaned = df.select(
            *[
                F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) if c in string_cols else F.col(c)
                for c in df.columns
            ]
        )
    return cleaned.dropna(how="any").select(*df.columns)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def column_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per numeric column: mean and sample standard deviation (n - 1)."""
    columns = columns or numeric_columns(df)
    wide = df.agg(
        *[F.avg(c).alias(f"{c}__mean") for c in columns], *[F.stddev_samp(c).alias(f"{c}__sd") for c in columns]
    )
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__sd`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, mean, stddev)")


def load_stats(stats: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Saved statistics as {column: (mean, stddev)}; one row per column."""
    return {r.column_name: (r.mean, r.stddev) for r in stats.collect()}


def standardize(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / stddev for every column in ``stats``; null when stddev is 0 or null."""
    out = df
    for c, (mean, sd) in stats.items():
        if sd is None or sd == 0 or mean is None:
            out = out.withColumn(c, F.lit(None).cast("double"))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(sd))
    return out


def category_code(col: str, vocabulary: list[str]) -> F.Column:
    """0-based position in ``vocabulary``; unknown or null gives -1."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in vocabulary]), F.col(col)) - 1, F.lit(-1)).cast(
        "int"
    )


def one_hot(col: str, classes: list[str]) -> F.Column:
    """Float indicator per class, in class order; an unknown value gives all zeros."""
    return F.array(*[F.when(F.col(col) == F.lit(c), 1.0).otherwise(0.0).cast("float") for c in classes])


def penguin_examples(clean: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """features = standardised measurements, island code, sex code (as floats);
    label_onehot over the three species; species kept."""
    z = standardize(clean, {c: stats[c] for c in PENGUIN_NUMERIC})
    features = F.array(
        *[F.col(c).cast("float") for c in PENGUIN_NUMERIC],
        category_code("island", ISLANDS).cast("float"),
        category_code("sex", SEXES).cast("float"),
    )
    return z.select(features.alias("features"), one_hot("species", SPECIES).alias("label_onehot"), "species")


def save_stats(spark: SparkSession, stats: DataFrame, path: str) -> DataFrame:
    stats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
