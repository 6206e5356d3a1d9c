"""Finance jobs: read the fact and dimension tables from a folder and answer one question."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import finance as fin
from tessera.operators.star import Star, audit_keys, key_usage, load_fact, rows_of_transactions_with, transactions_with_unknown_keys, unknown_keys
from tessera.session import run_folder, use_utc
from tessera.sources.sinks import write_table
from tessera.sources.tables import table_path


def load_star(spark: SparkSession, root: str) -> Star:
    use_utc(spark)
    return Star.load(spark, table_path(root, "fin_transactions"), table_path(root, "fin_dims"))


def finance_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Denormalise the star and write it as a table; return the written table."""
    view = fin.finance_star_view(load_star(spark, root))
    out = os.path.join(run_folder(spark, "finance_star_view"), "star_view")
    write_table(view, out, mode="overwrite")
    return spark.read.parquet(out)


def finance_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check every key of the fact against its dimension; transactions whose keys lead nowhere
    are written to the table ``unknown_keys`` of the run folder."""
    star = load_star(spark, root)
    run = run_folder(spark, "finance_key_audit")
    columns = "dimension string, key string, transactions bigint, member boolean"
    usage = spark.read.schema(columns).parquet(write_table(key_usage(star.fact, star.dims), os.path.join(run, "key_usage")))
    # A table of their own tells Spark how few these keys are before it plans the join with all keys in use.
    unknown = spark.read.schema(columns).parquet(write_table(unknown_keys(usage), os.path.join(run, "keys_without_member")))
    # Only the few transactions to set aside are cleared of copies, not the whole fact again.
    rows = load_fact(spark, write_table(rows_of_transactions_with(star.fact, unknown), os.path.join(run, "rows_with_unknown_keys")))
    write_table(transactions_with_unknown_keys(rows, unknown), os.path.join(run, "unknown_keys"))
    return audit_keys(usage)


def segment_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fin.segment_monthly_revenue(load_star(spark, root))


def segment_category_value(spark: SparkSession, root: str) -> DataFrame:
    return fin.segment_category_value(load_star(spark, root))


def channel_cohort_churn(spark: SparkSession, root: str) -> DataFrame:
    return fin.channel_cohort_churn(load_star(spark, root))


def high_risk_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fin.high_risk_region_revenue(load_star(spark, root))


def branch_volume_value(spark: SparkSession, root: str) -> DataFrame:
    return fin.branch_volume_value(load_star(spark, root))


def urban_rural_fraud(spark: SparkSession, root: str) -> DataFrame:
    return fin.urban_rural_fraud(load_star(spark, root))


def employee_high_value(spark: SparkSession, root: str) -> DataFrame:
    return fin.employee_high_value(load_star(spark, root))


def employee_fraud_correlation(spark: SparkSession, root: str) -> DataFrame:
    return fin.employee_fraud_correlation(load_star(spark, root))


def merchant_top_products(spark: SparkSession, root: str) -> DataFrame:
    return fin.merchant_top_products(load_star(spark, root))


def loan_type_top_merchants(spark: SparkSession, root: str) -> DataFrame:
    return fin.loan_type_top_merchants(load_star(spark, root))


def rating_risk_value(spark: SparkSession, root: str) -> DataFrame:
    return fin.rating_risk_value(load_star(spark, root))


def vulnerable_payment_modes(spark: SparkSession, root: str) -> DataFrame:
    return fin.vulnerable_payment_modes(load_star(spark, root))


def fraud_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return fin.fraud_status_breakdown(load_star(spark, root))


def hour_weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    return fin.hour_weekday_pattern(load_star(spark, root))


def quarterly_growth(spark: SparkSession, root: str) -> DataFrame:
    return fin.quarterly_growth(load_star(spark, root))


def tax_region_amounts(spark: SparkSession, root: str) -> DataFrame:
    return fin.tax_region_amounts(load_star(spark, root))


def policy_adoption(spark: SparkSession, root: str) -> DataFrame:
    return fin.policy_adoption(load_star(spark, root))


def revenue_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return fin.revenue_drilldown(load_star(spark, root))


def high_risk_mix(spark: SparkSession, root: str) -> DataFrame:
    return fin.high_risk_mix(load_star(spark, root))


def policy_plan_fraud(spark: SparkSession, root: str) -> DataFrame:
    return fin.policy_plan_fraud(load_star(spark, root))
