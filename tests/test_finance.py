"""Finance questions against their DuckDB reference SQL, on the small tables and on
the odd tables (nulls, repeated rows, unknown keys)."""

from __future__ import annotations

import os

import pytest

from helpers import duckdb_rows, same_rows, spark_rows
from tessera.plans import finance as finance_jobs
from tessera.plans.finance_sql import FINANCE_REFERENCE_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FINANCE_REFERENCE_SQL))
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cols, rows = spark_rows(getattr(finance_jobs, name)(spark, root))
    ref_cols, ref_rows = duckdb_rows(root, FINANCE_REFERENCE_SQL[name])
    assert cols == ref_cols
    ok, msg = same_rows(rows, ref_rows)
    assert ok, msg


def test_dedup_and_money_are_exact(spark):
    """Loaded-twice transactions count once and money sums are exact decimals."""
    from pyspark.sql import Row

    from tessera.operators import finance as fin
    from tessera.operators.star import Star

    fact = spark.createDataFrame(
        [
            Row(transaction_id="T1", transaction_date_key=20240105, customer_id="C1", amount=0.1),
            Row(transaction_id="T1", transaction_date_key=20240105, customer_id="C1", amount=0.1),
            Row(transaction_id="T2", transaction_date_key=20240106, customer_id="C1", amount=0.2),
            Row(transaction_id="T3", transaction_date_key=20240106, customer_id="C9", amount=None),
        ]
    )
    dims = spark.createDataFrame(
        [("customer", "C1", "segment", "Retail")], "dimension string, dim_key string, attribute string, value string"
    )
    rows = fin.segment_monthly_revenue(Star(fact, dims)).collect()
    by_segment = {r.segment: r.revenue for r in rows}
    assert str(by_segment["Retail"]) == "0.30"
    assert by_segment[None] is None
