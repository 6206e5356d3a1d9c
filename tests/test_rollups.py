"""Audits, rollups and streams on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.inventory import usage_below
from tessera.operators.star import DIMS_SCHEMA, FACT_SCHEMA, audit_keys, key_usage, rows_of_transactions_with, transactions_with_unknown_keys, unknown_keys
from tessera.operators.timeseries import regularize_by_gaps
from tessera.operators.visits import source_credit
from tessera.plans import finance

ASSETS = "asset_id string, parent_id string, asset_type string, size_bytes bigint"


def test_usage_below_loops_and_missing_parents(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rows = [("org", None, "Organization", None), ("top", "org", "Folder", None), ("deep", "top", "Folder", None), ("p", "deep", "Project", None)]
    rows += [("o1", "p", "StorageObject", 5), ("o2", "p", "StorageObject", None), ("in_object", "o1", "Instance", None), ("o1", "p", "StorageObject", 5)]
    rows += [("a", "b", "Folder", None), ("b", "c", "Folder", None), ("c", "a", "Folder", None), ("q", "a", "Project", None)]
    rows += [("self", "self", "Folder", None), ("lost", "gone", "Folder", None), ("cert", "lost", "SslCertificate", None)]
    found = {r.asset_id: tuple(r)[2:] for r in usage_below(spark.createDataFrame(rows, ASSETS)).collect()}
    held = (0, 0, 1, 2, 5)
    assert found == {"org": (1, *held[1:]), "top": (1, *held[1:]), "deep": (1, *held[1:]), "p": held} | {x: (1, 0, 0, 0, 0) for x in "abc"} | {
        "q": (0,) * 5, "self": (0,) * 5, "lost": (0, 1, 0, 0, 0)
    }
    chain = spark.range(300).select(F.col("id").cast("string").alias("asset_id"), (F.col("id") - 1).cast("string").alias("parent_id"), F.lit("Folder").alias("asset_type"), F.lit(1).cast("bigint").alias("size_bytes"))
    assert usage_below(chain.withColumn("asset_type", F.when(F.col("asset_id") == "299", "Project").otherwise("Folder"))).where("projects = 1").count() == 299
    assert usage_below(spark.createDataFrame([], ASSETS)).count() == 0


def test_each_series_gets_the_step_of_its_gaps(spark):
    start = dt.datetime(2024, 1, 1)
    at = lambda name, hours: [(name, start + dt.timedelta(hours=h), float(h)) for h in hours]
    rows = at("hourly", [0, 24, 27]) + at("daily", [0, 48, 72]) + at("weekly", [0, 336]) + at("once", [5]) + at("odd", [0, 0.5, 3]) + [("daily", start + dt.timedelta(hours=24), None)]
    found = {}
    for r in regularize_by_gaps(spark.createDataFrame(rows, "series_id string, ts timestamp, value double")).collect():
        hours = (r.ts - start).total_seconds() / 3600
        # All values lie on one line, so filled ones do too.
        assert abs(r.value - hours) < 1e-9
        found.setdefault((r.series_id, r.step), []).append((hours, r.filled))
    assert {k: len(v) for k, v in found.items()} == {("hourly", "hour"): 28, ("daily", "day"): 4, ("weekly", "week"): 3, ("once", None): 1, ("odd", None): 3}
    assert sorted(found["daily", "day"]) == [(0, False), (24, True), (48, False), (72, False)]


def test_revenue_is_shared_along_the_path_to_a_purchase(spark):
    schema = "fullVisitorId string, visitStartTime bigint, totals struct<transactions: bigint, transactionRevenue: bigint>, trafficSource struct<source: string, medium: string>"
    day, visit = 86_400, lambda at, source, revenue=None, who="v": (who, at, (1 if revenue else None, revenue), source and (source, "m"))
    rows = [visit(5, "ad"), visit(9, "mail"), visit(3 * day, "ad"), visit(3 * day + 1, "shop", 90), visit(3 * day + 1, "ad", 30), visit(4 * day, "mail"), visit(1, None, 7, "w")]
    found = {r.source: tuple(r)[2:] for r in source_credit(spark.createDataFrame(rows + rows[:3], schema)).collect()}
    # Five sessions lead to 120 in revenue, 24 each; the last visit leads to nothing.
    assert found == {"ad": (3, 30, 72.0), "mail": (2, 0, 24.0), "shop": (1, 90, 24.0), None: (1, 7, 7.0)}


def test_unknown_keys_are_counted_and_their_transactions_set_aside(spark):
    row = lambda i, customer, merchant: {"transaction_id": i, "transaction_date_key": 20240101, "customer_id": customer, "merchant_id": merchant}
    fact = spark.createDataFrame([row("1", "C1", "M0"), row("1", "C1", "M0"), row("2", "", "M0"), row("3", None, "M1")], FACT_SCHEMA)
    dims = spark.createDataFrame([("customer", "C1", "name", "x"), ("customer", "C2", "name", "x"), ("merchant", "M1", "name", "x"), ("merchant", "M1", "city", "x"), ("date", "20240101", "day", "1")], "dimension string, dim_key string, attribute string, value string")
    usage = key_usage(fact, dims)
    found = {r.key_column: tuple(r)[2:] for r in audit_keys(usage).collect()}
    assert len(found) == 20 and found["customer_id"] == (3, 1, 1, 1, 1) and found["merchant_id"] == (3, 0, 2, 1, 0) and found["policy_id"] == (3, 3, 0, 0, 0)
    aside = {r.transaction_id: r.unknown_keys for r in transactions_with_unknown_keys(fact, usage).collect()}
    assert aside == {"1": ["merchant_id"], "2": ["customer_id", "merchant_id"]}
    assert [tuple(r)[2:] for r in audit_keys(key_usage(fact.limit(0), dims.limit(0))).collect()] == [(0,) * 5] * 20


def test_the_key_audit_clears_only_transactions_to_set_aside_of_copies(spark, tmp_path, monkeypatch):
    row = lambda i, customer, merchant, amount=1.0: {"transaction_id": i, "transaction_date_key": 20240101, "customer_id": customer, "merchant_id": merchant, "amount": amount}
    # "1" comes as a copy, "2" in versions that differ in a key or only in the amount, one of them without fault.
    rows = [row("1", "C9", "M1"), row("1", "C9", "M1"), row("2", "", "M9"), row("2", "", "M1"), row("2", "", "M1", None), row("2", "C1", "M1"), row("3", None, None), row("4", "C1", "M1"), row("4", "C1", "M1")]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    dims = spark.createDataFrame([("customer", "C1", "name", "x"), ("merchant", "M1", "name", "x"), ("date", "20240101", "day", "1")], DIMS_SCHEMA)
    fact.write.parquet(str(tmp_path / "fin_transactions.parquet"))
    dims.write.parquet(str(tmp_path / "fin_dims.parquet"))
    monkeypatch.setattr(finance, "run_folder", lambda spark, job: str(tmp_path / job))
    found = {r.key_column: tuple(r)[2:] for r in finance.finance_key_audit(spark, str(tmp_path)).collect()}
    assert found["customer_id"] == (6, 1, 3, 2, 0)
    aside = spark.read.parquet(str(tmp_path / "finance_key_audit" / "unknown_keys"))
    usage = key_usage(fact, dims)
    whole = transactions_with_unknown_keys(fact, usage)
    assert aside.columns == whole.columns and sorted(map(str, aside.collect())) == sorted(map(str, whole.collect()))
    assert sorted((r.transaction_id, r.customer_id, r.amount, r.unknown_keys) for r in aside.where("merchant_id = 'M1' AND amount = 1").collect()) == [
        ("1", "C9", 1.0, ["customer_id"]), ("2", "", 1.0, ["customer_id", "customer_id", "merchant_id"]), ("2", "C1", 1.0, ["customer_id", "customer_id", "merchant_id"])
    ]
    picked = rows_of_transactions_with(fact, unknown_keys(usage))
    assert sorted(r.transaction_id for r in picked.collect()) == ["1", "1", "2", "2", "2", "2"]
    assert spark.read.parquet(str(tmp_path / "finance_key_audit" / "rows_with_unknown_keys")).count() == 6
