"""Business questions over the finance star.

Every function takes a :class:`~tessera.operators.star.Star` and returns one
DataFrame. Shared rules:

- a transaction counts once, whatever the number of loaded copies;
- revenue is ``sum(amount)`` as ``decimal(18,2)``, volume the transaction count, and a
  null amount is left out of sums and means but still counts in volume;
- ``as_of`` is the latest transaction date unless given; calendar parts come from
  the transaction date key; date windows are turned into key bounds so that the
  filter reaches the Parquet scan;
- fraud is fraud status ``Confirmed``; high risk is risk level ``High`` or ``Critical``.

Aggregations are written so the wide fact is reduced by a partial (map-side)
aggregation before any shuffle; window functions only ever run over the aggregated
rows, whose number is bounded by dimension sizes, not by the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.money import cents, cents_to_money, money_sum
from tessera.functions.quantile import exact_percentile
from tessera.operators.star import FRAUD_CONFIRMED, HIGH_RISK_LEVELS, Star

DEFAULT_URBAN_CITIES = ("NY", "LA", "CHI")


def _key_date(key: int) -> dt.date:
    return dt.datetime.strptime(str(key), "%Y%m%d").date()


def _date_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _add_months(d: dt.date, months: int) -> dt.date:
    idx = d.year * 12 + (d.month - 1) + months
    year, month = divmod(idx, 12)
    month += 1
    # clamp the day to the month length, as SQL add_months does
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(d.day, day))
        except ValueError:
            continue
    raise ValueError(d)


def _quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def _as_of(star: Star, as_of: int | None) -> dt.date:
    return _key_date(as_of if as_of is not None else star.as_of())


def _is_fraud() -> F.Column:
    return F.col("fraud_status") == FRAUD_CONFIRMED


def _is_high_risk() -> F.Column:
    return F.col("risk_level").isin(*HIGH_RISK_LEVELS)


def _ratio(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def segment_monthly_revenue(star: Star, as_of: int | None = None, months: int = 24) -> DataFrame:
    """Monthly revenue per customer segment over the ``months`` calendar months ending
    with the as_of month, and the change from the same segment's previous month."""
    end = _as_of(star, as_of)
    first_month = _add_months(end.replace(day=1), -(months - 1))
    tx = star.view(
        ["segment"], ("amount",), where=F.col("transaction_date_key").between(_date_key(first_month), _date_key(end))
    )
    monthly = tx.groupBy("segment", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum(cents("amount")).alias("c")
    )
    w = Window.partitionBy("segment").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_c = F.lag("c").over(w)
    change = F.when(prev_month == F.add_months("month", -1), F.col("c") - prev_c)
    return monthly.select(
        "segment",
        "month",
        cents_to_money("c").alias("revenue"),
        cents_to_money(change).alias("revenue_change"),
    )


def segment_category_value(star: Star) -> DataFrame:
    """Mean amount per segment, overall (``is_total``) and per product category, with
    segments dense-ranked by mean amount within each split."""
    tx = star.view(["segment", "product_category"], ("amount",))
    grouped = (
        tx.groupingSets([["product_category", "segment"], ["segment"]], "product_category", "segment")
        .agg(F.avg("amount").alias("mean_amount"), F.grouping("product_category").alias("g"))
        .withColumn("is_total", F.col("g") == 1)
    )
    w = Window.partitionBy("product_category", "is_total").orderBy(F.desc_nulls_last("mean_amount"))
    return grouped.select(
        "product_category",
        "is_total",
        "segment",
        "mean_amount",
        F.dense_rank().over(w).cast("int").alias("segment_rank"),
    )


def channel_cohort_churn(star: Star, as_of: int | None = None, churn_days: int = 90) -> DataFrame:
    """Churn rate of mobile-only against multi-channel customers. A customer churned
    when none of their transactions falls in the ``churn_days`` days ending at as_of."""
    end = _as_of(star, as_of)
    active_from = _date_key(end - dt.timedelta(days=churn_days - 1))
    tx = star.view(["segment", "channel"]).where(F.col("segment").isNotNull())
    per_customer = tx.groupBy("customer_id").agg(
        F.collect_set("channel").alias("channels"),
        F.max("transaction_date_key").alias("last_key"),
    )
    cohort = (
        F.when((F.size("channels") == 1) & (F.element_at("channels", 1) == "Mobile"), F.lit("mobile_only"))
        .when(F.size("channels") >= 2, F.lit("multi_channel"))
    )
    return (
        per_customer.select(cohort.alias("cohort"), (F.col("last_key") < active_from).alias("churned"))
        .where(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("churned"))
        .withColumn("churn_rate", _ratio("churned", "customers"))
    )


def high_risk_region_revenue(star: Star) -> DataFrame:
    """Regions ranked by revenue from known customers with any high-risk transaction."""
    tx = star.view(["segment", "risk_level", "region"], ("amount",)).where(F.col("segment").isNotNull())
    # Reduce the fact to (customer, region) before looking at customers at all.
    per_customer_region = tx.groupBy("customer_id", "region").agg(
        F.sum(cents("amount")).alias("c"), F.max(_is_high_risk()).alias("any_high")
    )
    flagged = per_customer_region.where("any_high").select("customer_id").distinct()
    kept = per_customer_region.join(flagged, "customer_id", "left_semi")
    by_region = kept.groupBy("region").agg(F.sum("c").alias("c"))
    w = Window.orderBy(F.desc_nulls_last("c"))
    return by_region.select(
        "region", cents_to_money("c").alias("revenue"), F.dense_rank().over(w).cast("int").alias("revenue_rank")
    )


def branch_volume_value(star: Star) -> DataFrame:
    """Volume, volume per active day and mean amount by branch, product category and loan type."""
    tx = star.view(["branch_city", "product_category", "loan_type"], ("branch_id", "amount"))
    keys = ["branch_id", "branch_city", "product_category", "loan_type"]
    # Two aggregation levels instead of a distinct count: per day first, then per group.
    per_day = tx.groupBy(*keys, "transaction_date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.count("amount").alias("m")
    )
    return (
        per_day.groupBy(*keys)
        .agg(
            F.sum("n").alias("volume"),
            F.count(F.lit(1)).alias("active_days"),
            F.try_divide(F.sum("s"), F.sum("m").cast("double")).alias("mean_amount"),
        )
        .select(
            "branch_id",
            "branch_city",
            "product_category",
            "loan_type",
            "volume",
            "active_days",
            _ratio("volume", "active_days").alias("volume_per_active_day"),
            "mean_amount",
        )
    )


def urban_rural_fraud(
    star: Star, as_of: int | None = None, urban_cities: tuple[str, ...] = DEFAULT_URBAN_CITIES
) -> DataFrame:
    """Fraud rate of urban against rural branches in Q1 and Q4 of the year before as_of's."""
    year = _as_of(star, as_of).year - 1
    tx = star.view(
        ["branch_city", "fraud_status"], where=F.col("transaction_date_key").between(year * 10000 + 101, year * 10000 + 1231)
    ).where(F.col("branch_city").isNotNull())
    quarter = F.concat(F.lit("Q"), F.quarter("transaction_date").cast("string"))
    branch_class = F.when(F.col("branch_city").isin(*urban_cities), "urban").otherwise("rural")
    return (
        tx.select(branch_class.alias("branch_class"), quarter.alias("quarter"), _is_fraud().alias("fraud"))
        .where(F.col("quarter").isin("Q1", "Q4"))
        .groupBy("branch_class", "quarter")
        .agg(F.count(F.lit(1)).alias("volume"), F.count_if("fraud").alias("fraud_count"))
        .withColumn("fraud_rate", _ratio("fraud_count", "volume"))
    )


def employee_high_value(star: Star, as_of: int | None = None, percentile: float = 0.9) -> DataFrame:
    """Employees ranked by their count of high-value transactions in the last full
    quarter; high value is an amount at or above the exact percentile of all amounts."""
    end = _as_of(star, as_of)
    this_q = _quarter_start(end)
    last_q = _add_months(this_q, -3)
    threshold = exact_percentile(star.transactions("amount"), "amount", percentile)
    tx = star.view(
        ["employee_name"],
        ("employee_id", "amount"),
        where=F.col("transaction_date_key").between(_date_key(last_q), _date_key(this_q - dt.timedelta(days=1))),
    ).where(F.col("employee_name").isNotNull())
    if threshold is None:
        tx = tx.where(F.lit(False))
    else:
        tx = tx.where(F.col("amount") >= F.lit(threshold))
    counts = tx.groupBy("employee_id", "employee_name").agg(F.count(F.lit(1)).alias("high_value_count"))
    # Ranks come from the few distinct counts, so no task sorts all employees.
    above = F.sum("employees").over(Window.orderBy(F.desc("high_value_count")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.groupBy("high_value_count").agg(F.count("*").alias("employees")).select(
        "high_value_count", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("employee_rank")
    )
    return counts.join(ranks, "high_value_count").select("employee_id", "employee_name", "high_value_count", "employee_rank")


def employee_fraud_correlation(star: Star) -> DataFrame:
    """Pearson correlation across known employees of revenue handled and fraud count; null
    when either is the same for all."""
    tx = star.view(["employee_name", "fraud_status"], ("employee_id", "amount")).where(
        F.col("employee_name").isNotNull()
    )
    per_employee = tx.groupBy("employee_id").agg(
        F.sum(cents("amount")).alias("c"), F.count_if(_is_fraud()).alias("fraud_count")
    )
    varies = (F.min("c") < F.max("c")) & (F.min("fraud_count") < F.max("fraud_count"))
    revenue, frauds = (F.col("c") / 100).cast("double"), F.col("fraud_count").cast("double")
    spread = F.stddev_pop(revenue) * F.stddev_pop(frauds)
    return per_employee.agg(
        F.count(F.lit(1)).alias("employees"),
        F.when(varies, F.try_divide(F.covar_pop(revenue, frauds), spread)).alias("correlation"),
    )


def merchant_top_products(star: Star, n: int = 3) -> DataFrame:
    """Per known merchant, the ``n`` products with the highest revenue and their share."""
    tx = star.view(["merchant_name"], ("merchant_id", "product_id", "amount")).where(
        F.col("merchant_name").isNotNull()
    )
    per_product = tx.groupBy("merchant_id", "product_id").agg(F.sum(cents("amount")).alias("c"))
    by_merchant = Window.partitionBy("merchant_id")
    ranked = Window.partitionBy("merchant_id").orderBy(F.desc_nulls_last("c"), F.asc_nulls_last("product_id"))
    return (
        per_product.select(
            "merchant_id",
            "product_id",
            cents_to_money("c").alias("revenue"),
            F.try_divide(F.col("c").cast("double"), F.sum("c").over(by_merchant).cast("double")).alias(
                "revenue_share"
            ),
            F.row_number().over(ranked).cast("int").alias("product_rank"),
        )
        .where(F.col("product_rank") <= n)
    )


def loan_type_top_merchants(star: Star, as_of: int | None = None, n: int = 5) -> DataFrame:
    """Per loan type, the merchants with the most transactions over the last twelve
    months (ties share a rank, so more than ``n`` rows can come back)."""
    end = _as_of(star, as_of)
    start = _add_months(end, -12)
    tx = star.view(
        ["merchant_name", "loan_type"],
        ("merchant_id",),
        where=(F.col("transaction_date_key") > _date_key(start)) & (F.col("transaction_date_key") <= _date_key(end)),
    ).where(F.col("merchant_name").isNotNull())
    volume = tx.groupBy("loan_type", "merchant_id").agg(F.count(F.lit(1)).alias("volume"))
    w = Window.partitionBy("loan_type").orderBy(F.desc("volume"))
    return volume.withColumn("merchant_rank", F.rank().over(w).cast("int")).where(F.col("merchant_rank") <= n)


def rating_risk_value(star: Star) -> DataFrame:
    """Volume and mean amount for each credit rating and risk level combination."""
    tx = star.view(["credit_rating", "risk_level"], ("amount",))
    return tx.groupBy("credit_rating", "risk_level").agg(
        F.count(F.lit(1)).alias("volume"), F.avg("amount").alias("mean_amount")
    )


def vulnerable_payment_modes(star: Star, top: int = 3) -> DataFrame:
    """The ``top`` payment modes with the highest fraud rate (ties by mode name)."""
    tx = star.view(["payment_mode", "fraud_status"]).where(F.col("payment_mode").isNotNull())
    per_mode = (
        tx.groupBy("payment_mode")
        .agg(F.count(F.lit(1)).alias("volume"), F.count_if(_is_fraud()).alias("fraud_count"))
        .withColumn("fraud_rate", _ratio("fraud_count", "volume"))
    )
    # One row per payment mode: a dimension-sized set, ranked in one small task.
    w = Window.orderBy(F.desc_nulls_last("fraud_rate"), F.asc("payment_mode"))
    return per_mode.withColumn("mode_rank", F.row_number().over(w).cast("int")).where(F.col("mode_rank") <= top)


def fraud_status_breakdown(star: Star) -> DataFrame:
    """Count and share of each fraud status within every investment plan and policy pair."""
    tx = star.view(["plan", "policy_name", "fraud_status"])
    counts = tx.groupBy("plan", "policy_name", F.col("fraud_status").alias("status")).agg(
        F.count(F.lit(1)).alias("volume")
    )
    pair = Window.partitionBy("plan", "policy_name")
    return counts.withColumn("share", F.col("volume") / F.sum("volume").over(pair))


def hour_weekday_pattern(star: Star) -> DataFrame:
    """Volume and revenue by weekday (1 Monday .. 7 Sunday) and hour of day."""
    tx = star.view(["hour"], ("amount",))
    return tx.groupBy((F.weekday("transaction_date") + 1).cast("int").alias("weekday"), "hour").agg(
        F.count(F.lit(1)).alias("volume"), money_sum("amount").alias("revenue")
    )


def quarterly_growth(star: Star, as_of: int | None = None, quarters: int = 12) -> DataFrame:
    """Quarter-on-quarter revenue growth by transaction type and channel over the
    ``quarters`` calendar quarters ending with as_of's quarter."""
    end = _as_of(star, as_of)
    first_q = _add_months(_quarter_start(end), -3 * (quarters - 1))
    tx = star.view(
        ["transaction_type", "channel"],
        ("amount",),
        where=F.col("transaction_date_key").between(_date_key(first_q), _date_key(end)),
    )
    per_q = tx.groupBy("transaction_type", "channel", F.trunc("transaction_date", "quarter").alias("quarter_start")).agg(
        F.sum(cents("amount")).alias("c")
    )
    w = Window.partitionBy("transaction_type", "channel").orderBy("quarter_start")
    prev_q = F.lag("quarter_start").over(w)
    prev_c = F.lag("c").over(w)
    growth = F.when(
        (prev_q == F.add_months("quarter_start", -3)) & (prev_c != 0),
        (F.col("c") - prev_c).cast("double") / prev_c.cast("double"),
    )
    return per_q.select(
        "transaction_type", "channel", "quarter_start", cents_to_money("c").alias("revenue"), growth.alias("growth")
    )


def tax_region_amounts(star: Star) -> DataFrame:
    """Tax codes dense-ranked by total amount, and regions dense-ranked within each."""
    tx = star.view(["tax_code", "region"], ("amount",))
    per_pair = tx.groupBy("tax_code", "region").agg(F.sum(cents("amount")).alias("rc"))
    with_total = per_pair.withColumn("tc", F.sum("rc").over(Window.partitionBy("tax_code")))
    # Tax codes and regions are dimension-sized: these windows rank a few hundred rows.
    return with_total.select(
        "tax_code",
        cents_to_money("tc").alias("tax_amount"),
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("tc"))).cast("int").alias("tax_rank"),
        "region",
        cents_to_money("rc").alias("region_amount"),
        F.dense_rank()
        .over(Window.partitionBy("tax_code").orderBy(F.desc_nulls_last("rc")))
        .cast("int")
        .alias("region_rank"),
    )


def policy_adoption(star: Star) -> DataFrame:
    """Share and lift of each policy within every account type and segment pair."""
    tx = star.view(["account_type", "segment", "policy_name"])
    counts = tx.groupBy("account_type", "segment", "policy_name").agg(F.count(F.lit(1)).alias("volume"))
    pair_total = F.sum("volume").over(Window.partitionBy("account_type", "segment"))
    policy_total = F.sum("volume").over(Window.partitionBy("policy_name"))
    all_total = F.sum("volume").over(Window.partitionBy(F.lit(0)))
    share = F.col("volume") / pair_total
    overall = policy_total / all_total
    return counts.select(
        "account_type", "segment", "policy_name", "volume", share.alias("share"), (share / overall).alias("lift")
    )


def revenue_drilldown(star: Star) -> DataFrame:
    """Grand total, then product, region, branch and channel, each nested in the previous."""
    keys = ["product_id", "region_id", "branch_id", "channel_id"]
    tx = star.transactions(*keys, "amount")
    # Aggregate at the finest level first so the rollup expands aggregated rows only.
    finest = tx.groupBy(*keys).agg(F.sum(cents("amount")).alias("c"), F.count(F.lit(1)).alias("n"))
    rolled = finest.rollup(*keys).agg(
        F.sum("c").alias("c"), F.sum("n").alias("volume"), F.grouping_id().alias("gid")
    )
    level = (F.lit(len(keys)) - F.bit_count("gid")).cast("int")
    return rolled.select(level.alias("level"), *keys, cents_to_money("c").alias("revenue"), "volume")


def high_risk_mix(star: Star) -> DataFrame:
    """High-risk count, rate and share by channel, by payment mode and by employee."""
    tx = star.view(["risk_level"], ("channel_id", "payment_mode_id", "employee_id"))
    finest = tx.groupBy("channel_id", "payment_mode_id", "employee_id").agg(
        F.count(F.lit(1)).alias("v"), F.count_if(_is_high_risk()).alias("h")
    )
    sets = finest.groupingSets(
        [["channel_id"], ["payment_mode_id"], ["employee_id"]], "channel_id", "payment_mode_id", "employee_id"
    ).agg(
        F.sum("v").alias("volume"),
        F.sum("h").alias("high_risk_count"),
        F.grouping_id().alias("gid"),
    )
    dimension = (
        F.when(F.col("gid") == 3, "channel").when(F.col("gid") == 5, "payment_mode").otherwise("employee")
    )
    member = F.coalesce(
        F.when(F.col("gid") == 3, F.col("channel_id")),
        F.when(F.col("gid") == 5, F.col("payment_mode_id")),
        F.when(F.col("gid") == 6, F.col("employee_id")),
    )
    out = sets.select(dimension.alias("dimension"), member.alias("member"), "volume", "high_risk_count")
    totals = out.groupBy("dimension").agg(F.sum("high_risk_count").alias("total"))
    return out.join(F.broadcast(totals), "dimension").select(
        "dimension",
        "member",
        F.col("volume").cast("long").alias("volume"),
        F.col("high_risk_count").cast("long").alias("high_risk_count"),
        _ratio("high_risk_count", "volume").alias("high_risk_rate"),
        F.try_divide(F.col("high_risk_count").cast("double"), F.col("total").cast("double")).alias("high_risk_share"),
    )


def policy_plan_fraud(star: Star) -> DataFrame:
    """Fraud ratio and mean amount for every policy and investment plan pair."""
    tx = star.view(["policy_name", "plan", "fraud_status"], ("amount",))
    return (
        tx.groupBy("policy_name", "plan")
        .agg(
            F.count(F.lit(1)).alias("volume"),
            F.count_if(_is_fraud()).alias("fraud_count"),
            F.avg("amount").alias("mean_amount"),
        )
        .select(
            "policy_name", "plan", "volume", "fraud_count", _ratio("fraud_count", "volume").alias("fraud_ratio"), "mean_amount"
        )
    )


STAR_VIEW_ATTRIBUTES = [
    "segment",
    "product_category",
    "branch_city",
    "channel",
    "region",
    "risk_level",
    "fraud_status",
    "payment_mode",
    "loan_type",
    "hour",
]


def finance_star_view(star: Star) -> DataFrame:
    """One denormalised row per transaction with its date, amount and readable attributes."""
    tx = star.view(STAR_VIEW_ATTRIBUTES, ("amount",))
    return tx.select("transaction_id", "transaction_date", "amount", *STAR_VIEW_ATTRIBUTES)
