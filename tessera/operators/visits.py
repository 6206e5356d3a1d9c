"""Web-shop session analytics: conversion, the return-purchase label and the
first-visit training set.

Per-visitor work is a grouped aggregation on the visitor id, partially aggregated
before the shuffle, so a crawler with a huge number of sessions costs one partial row
per map task, never one huge group. Joins go from first visits (one row per such
session) to the per-visitor label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISITOR = "fullVisitorId"
LABEL = "will_buy_on_return_visit"


def conversion_rate(sessions: DataFrame) -> DataFrame:
    """Distinct visitors, distinct visitors with any transaction, and their ratio (one row)."""
    return sessions.agg(
        F.count_distinct(VISITOR).alias("total_visitors"),
        F.count_distinct(F.when(F.col("totals.transactions").isNotNull(), F.col(VISITOR))).alias("total_purchasers"),
    ).withColumn("conversion_rate", F.try_divide(F.col("total_purchasers").cast("double"), F.col("total_visitors").cast("double")))


def return_buyer_label(sessions: DataFrame) -> DataFrame:
    """1 when any session of the visitor bought (transactions > 0) on a return visit
    (newVisits null), else 0; one row per visitor, over all dates."""
    bought_on_return = (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()
    return sessions.groupBy(VISITOR).agg((F.count_if(bought_on_return) > 0).cast("int").alias(LABEL))


def label_distribution(labels: DataFrame) -> DataFrame:
    """Distinct visitors per label value."""
    return labels.groupBy(LABEL).agg(F.count_distinct(VISITOR).alias("total_visitors"))


def first_visits(sessions: DataFrame, start: str, end: str, keep_id: bool = False) -> DataFrame:
    """First-visit sessions in [start, end] (``yyyyMMdd`` text) with their features and
    the visitor's label; repeated sessions and second first visits included."""
    firsts = sessions.where((F.col("totals.newVisits") == 1) & F.col("date").between(start, end)).select(
        VISITOR,
        F.coalesce(F.col("totals.bounces"), F.lit(0)).cast("bigint").alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).cast("bigint").alias("time_on_site"),
    )
    joined = firsts.join(return_buyer_label(sessions), VISITOR, "inner")
    cols = [VISITOR] if keep_id else []
    return joined.select(*cols, "bounces", "time_on_site", LABEL)


def source_credit(sessions: DataFrame) -> DataFrame:
    """Sessions and revenue per traffic source: of the buying visit, and shared along the path to it.

    A purchase's path is the visitor's sessions since their previous purchase. To find
    the purchase a session leads to, its own day is searched first and then the first
    purchases of later days, so that a visitor with very many sessions is spread by day.
    """
    bought = F.when(F.col("totals.transactions") > 0, F.coalesce("totals.transactionRevenue", F.lit(0)))
    source = [F.col("trafficSource.source").alias("source"), F.col("trafficSource.medium").alias("medium")]
    visits = sessions.distinct().groupBy(VISITOR, F.col("visitStartTime").alias("at"), *source).agg(F.count("*").alias("sessions"), F.sum(bought).alias("revenue"))
    visits = visits.withColumn("day", F.floor(F.col("at") / 86400)).withColumn("purchase", F.when(F.col("revenue").isNotNull(), F.col("at")))
    from_here = Window.partitionBy(VISITOR, "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy(VISITOR).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = visits.groupBy(VISITOR, "day").agg(F.min("purchase").alias("first")).select(VISITOR, "day", F.min("first").over(later_days).alias("later"))
    led = visits.withColumn("today", F.min("purchase").over(from_here)).join(days, [VISITOR, "day"]).withColumn("path", F.coalesce("today", "later"))
    steps = led.groupBy(VISITOR, "path", "source", "medium").agg(F.sum("sessions").alias("sessions"), F.sum("revenue").alias("revenue"))
    path = Window.partitionBy(VISITOR, "path")
    share = F.when(F.col("path").isNotNull(), F.sum("revenue").over(path) * F.col("sessions") / F.sum("sessions").over(path))
    return steps.withColumn("credit", share).groupBy("source", "medium").agg(
        F.sum("sessions").alias("sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("last_revenue"),
        F.coalesce(F.sum("credit"), F.lit(0.0)).alias("credited_revenue"),
    )
