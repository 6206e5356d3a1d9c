"""Reference SQL (DuckDB dialect) for the finance questions.

Each constant states what the matching job in :mod:`tessera.plans.finance` returns,
over tables registered as views named ``fin_transactions`` and ``fin_dims``. The
tests run both and compare.
"""

from __future__ import annotations

from tessera.operators.star import ATTRIBUTES, AUDITED_KEYS, DIMENSION_OF_KEY


def _star(attributes: list[str]) -> str:
    """CTE ``star``: distinct transactions with their date and readable attributes."""
    joins, cols = [], []
    for i, name in enumerate(attributes):
        key, attribute, dtype = ATTRIBUTES[name]
        alias = f"a{i}"
        joins.append(
            f"LEFT JOIN (SELECT dim_key, value FROM fin_dims WHERE dimension = '{DIMENSION_OF_KEY[key]}' "
            f"AND attribute = '{attribute}') {alias} ON {alias}.dim_key = t.{key}"
        )
        cast = "INTEGER" if dtype == "int" else "VARCHAR"
        cols.append(f"CAST({alias}.value AS {cast}) AS {name}")
    select_cols = ", ".join(["t.*", "strptime(CAST(t.transaction_date_key AS VARCHAR), '%Y%m%d')::DATE AS transaction_date", *cols])
    return (
        "WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM fin_transactions), "
        "ref_date AS (SELECT strptime(CAST(max(transaction_date_key) AS VARCHAR), '%Y%m%d')::DATE AS as_of FROM fin_transactions), "
        f"star AS (SELECT {select_cols} FROM tx t {' '.join(joins)})"
    )


MONEY = "CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2))"

SEGMENT_MONTHLY_REVENUE_SQL = _star(["segment"]) + f""",
m AS (
  SELECT segment, date_trunc('month', transaction_date)::DATE AS month, {MONEY} AS revenue
  FROM star, ref_date
  WHERE transaction_date >= (date_trunc('month', as_of) - INTERVAL 23 MONTH)::DATE AND transaction_date <= as_of
  GROUP BY ALL)
SELECT a.segment, a.month, a.revenue, CAST(a.revenue - b.revenue AS DECIMAL(18,2)) AS revenue_change
FROM m a LEFT JOIN m b
  ON a.segment IS NOT DISTINCT FROM b.segment AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

SEGMENT_CATEGORY_VALUE_SQL = _star(["segment", "product_category"]) + """,
g AS (
  SELECT product_category, false AS is_total, segment, avg(amount) AS mean_amount FROM star GROUP BY product_category, segment
  UNION ALL
  SELECT NULL, true, segment, avg(amount) FROM star GROUP BY segment)
SELECT product_category, is_total, segment, mean_amount,
  CAST(dense_rank() OVER (PARTITION BY product_category, is_total ORDER BY mean_amount DESC NULLS LAST) AS INTEGER) AS segment_rank
FROM g
"""

CHANNEL_COHORT_CHURN_SQL = _star(["segment", "channel"]) + """,
c AS (
  SELECT customer_id, list_distinct(list(channel) FILTER (WHERE channel IS NOT NULL)) AS channels, max(transaction_date) AS last_date
  FROM star WHERE segment IS NOT NULL GROUP BY customer_id),
k AS (
  SELECT CASE WHEN len(channels) = 1 AND channels[1] = 'Mobile' THEN 'mobile_only'
              WHEN len(channels) >= 2 THEN 'multi_channel' END AS cohort,
         last_date < (SELECT as_of FROM ref_date) - INTERVAL 89 DAY AS churned
  FROM c)
SELECT cohort, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned,
  CAST(count(*) FILTER (WHERE churned) AS DOUBLE) / count(*) AS churn_rate
FROM k WHERE cohort IS NOT NULL GROUP BY cohort
"""

HIGH_RISK_REGION_REVENUE_SQL = _star(["segment", "risk_level", "region"]) + f""",
hr AS (SELECT DISTINCT customer_id FROM star WHERE segment IS NOT NULL AND risk_level IN ('High', 'Critical')),
r AS (SELECT region, {MONEY} AS revenue FROM star WHERE customer_id IN (SELECT customer_id FROM hr) GROUP BY region)
SELECT region, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM r
"""

BRANCH_VOLUME_VALUE_SQL = _star(["branch_city", "product_category", "loan_type"]) + """
SELECT branch_id, any_value(branch_city) AS branch_city, product_category, loan_type, count(*) AS volume,
  count(DISTINCT transaction_date) AS active_days,
  CAST(count(*) AS DOUBLE) / count(DISTINCT transaction_date) AS volume_per_active_day,
  avg(amount) AS mean_amount
FROM star GROUP BY branch_id, product_category, loan_type
"""

URBAN_RURAL_FRAUD_SQL = _star(["branch_city", "fraud_status"]) + """,
y AS (SELECT year(as_of) - 1 AS y FROM ref_date),
k AS (
  SELECT CASE WHEN branch_city IN ('NY', 'LA', 'CHI') THEN 'urban' ELSE 'rural' END AS branch_class,
         'Q' || quarter(transaction_date) AS quarter, fraud_status = 'Confirmed' AS fraud
  FROM star, y WHERE branch_city IS NOT NULL AND year(transaction_date) = y.y)
SELECT branch_class, quarter, count(*) AS volume, count(*) FILTER (WHERE fraud) AS fraud_count,
  CAST(count(*) FILTER (WHERE fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM k WHERE quarter IN ('Q1', 'Q4') GROUP BY ALL
"""

EMPLOYEE_HIGH_VALUE_SQL = _star(["employee_name"]) + """,
p AS (SELECT quantile_cont(amount, 0.9) AS threshold FROM star),
q AS (SELECT (date_trunc('quarter', as_of) - INTERVAL 3 MONTH)::DATE AS q_start, date_trunc('quarter', as_of)::DATE AS q_end FROM ref_date),
c AS (
  SELECT employee_id, employee_name, count(*) AS high_value_count
  FROM star, p, q
  WHERE employee_name IS NOT NULL AND transaction_date >= q_start AND transaction_date < q_end AND amount >= threshold
  GROUP BY ALL)
SELECT employee_id, employee_name, high_value_count,
  CAST(rank() OVER (ORDER BY high_value_count DESC) AS INTEGER) AS employee_rank FROM c
"""

EMPLOYEE_FRAUD_CORRELATION_SQL = _star(["employee_name", "fraud_status"]) + """,
e AS (
  SELECT employee_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(count(*) FILTER (WHERE fraud_status = 'Confirmed') AS DOUBLE) AS fraud_count
  FROM star WHERE employee_name IS NOT NULL GROUP BY employee_id)
SELECT count(*) AS employees,
  CASE WHEN count(*) >= 2 AND var_pop(revenue) > 0 AND var_pop(fraud_count) > 0 THEN corr(revenue, fraud_count) END AS correlation
FROM e
"""

MERCHANT_TOP_PRODUCTS_SQL = _star(["merchant_name"]) + f""",
p AS (SELECT merchant_id, product_id, {MONEY} AS revenue FROM star WHERE merchant_name IS NOT NULL GROUP BY ALL),
r AS (
  SELECT merchant_id, product_id, revenue,
    CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY merchant_id) AS DOUBLE), 0) AS revenue_share,
    CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS product_rank
  FROM p)
SELECT * FROM r WHERE product_rank <= 3
"""

LOAN_TYPE_TOP_MERCHANTS_SQL = _star(["merchant_name", "loan_type"]) + """,
v AS (
  SELECT loan_type, merchant_id, count(*) AS volume FROM star, ref_date
  WHERE merchant_name IS NOT NULL AND transaction_date > (as_of - INTERVAL 12 MONTH)::DATE AND transaction_date <= as_of
  GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY loan_type ORDER BY volume DESC) AS INTEGER) AS merchant_rank FROM v)
SELECT * FROM r WHERE merchant_rank <= 5
"""

RATING_RISK_VALUE_SQL = _star(["credit_rating", "risk_level"]) + """
SELECT credit_rating, risk_level, count(*) AS volume, avg(amount) AS mean_amount FROM star GROUP BY ALL
"""

VULNERABLE_PAYMENT_MODES_SQL = _star(["payment_mode", "fraud_status"]) + """,
m AS (
  SELECT payment_mode, count(*) AS volume, count(*) FILTER (WHERE fraud_status = 'Confirmed') AS fraud_count
  FROM star WHERE payment_mode IS NOT NULL GROUP BY payment_mode),
r AS (
  SELECT *, CAST(fraud_count AS DOUBLE) / volume AS fraud_rate,
    CAST(row_number() OVER (ORDER BY CAST(fraud_count AS DOUBLE) / volume DESC, payment_mode) AS INTEGER) AS mode_rank
  FROM m)
SELECT payment_mode, volume, fraud_count, fraud_rate, mode_rank FROM r WHERE mode_rank <= 3
"""

FRAUD_STATUS_BREAKDOWN_SQL = _star(["plan", "policy_name", "fraud_status"]) + """,
c AS (SELECT plan, policy_name, fraud_status AS status, count(*) AS volume FROM star GROUP BY ALL)
SELECT *, CAST(volume AS DOUBLE) / sum(volume) OVER (PARTITION BY plan, policy_name) AS share FROM c
"""

HOUR_WEEKDAY_PATTERN_SQL = _star(["hour"]) + f"""
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday, hour, count(*) AS volume, {MONEY} AS revenue
FROM star GROUP BY ALL
"""

QUARTERLY_GROWTH_SQL = _star(["transaction_type", "channel"]) + f""",
q AS (
  SELECT transaction_type, channel, date_trunc('quarter', transaction_date)::DATE AS quarter_start, {MONEY} AS revenue
  FROM star, ref_date
  WHERE transaction_date >= (date_trunc('quarter', as_of) - INTERVAL 33 MONTH)::DATE AND transaction_date <= as_of
  GROUP BY ALL)
SELECT a.transaction_type, a.channel, a.quarter_start, a.revenue,
  CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
       THEN (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) END AS growth
FROM q a LEFT JOIN q b
  ON a.transaction_type IS NOT DISTINCT FROM b.transaction_type AND a.channel IS NOT DISTINCT FROM b.channel
 AND b.quarter_start = (a.quarter_start - INTERVAL 3 MONTH)::DATE
"""

TAX_REGION_AMOUNTS_SQL = _star(["tax_code", "region"]) + f""",
r AS (SELECT tax_code, region, {MONEY} AS region_amount FROM star GROUP BY ALL),
t AS (SELECT tax_code, {MONEY} AS tax_amount FROM star GROUP BY ALL)
SELECT r.tax_code, t.tax_amount,
  CAST(dense_rank() OVER (ORDER BY t.tax_amount DESC NULLS LAST) AS INTEGER) AS tax_rank,
  r.region, r.region_amount,
  CAST(dense_rank() OVER (PARTITION BY r.tax_code ORDER BY r.region_amount DESC NULLS LAST) AS INTEGER) AS region_rank
FROM r JOIN t ON r.tax_code IS NOT DISTINCT FROM t.tax_code
"""

POLICY_ADOPTION_SQL = _star(["account_type", "segment", "policy_name"]) + """,
c AS (SELECT account_type, segment, policy_name, count(*) AS volume FROM star GROUP BY ALL),
s AS (
  SELECT *, CAST(volume AS DOUBLE) / sum(volume) OVER (PARTITION BY account_type, segment) AS share,
    CAST(sum(volume) OVER (PARTITION BY policy_name) AS DOUBLE) / sum(volume) OVER () AS overall_share
  FROM c)
SELECT account_type, segment, policy_name, volume, share, share / overall_share AS lift FROM s
"""

REVENUE_DRILLDOWN_SQL = _star([]) + f"""
SELECT CAST(4 - (grouping(product_id) + grouping(region_id) + grouping(branch_id) + grouping(channel_id)) AS INTEGER) AS level,
  product_id, region_id, branch_id, channel_id, {MONEY} AS revenue, count(*) AS volume
FROM star GROUP BY ROLLUP (product_id, region_id, branch_id, channel_id)
"""

HIGH_RISK_MIX_SQL = _star(["risk_level"]) + """,
g AS (
  SELECT 'channel' AS dimension, channel_id AS member, count(*) AS volume,
    count(*) FILTER (WHERE risk_level IN ('High', 'Critical')) AS high_risk_count FROM star GROUP BY channel_id
  UNION ALL
  SELECT 'payment_mode', payment_mode_id, count(*), count(*) FILTER (WHERE risk_level IN ('High', 'Critical')) FROM star GROUP BY payment_mode_id
  UNION ALL
  SELECT 'employee', employee_id, count(*), count(*) FILTER (WHERE risk_level IN ('High', 'Critical')) FROM star GROUP BY employee_id)
SELECT dimension, member, volume, high_risk_count, CAST(high_risk_count AS DOUBLE) / volume AS high_risk_rate,
  CAST(high_risk_count AS DOUBLE) / NULLIF(sum(high_risk_count) OVER (PARTITION BY dimension), 0) AS high_risk_share
FROM g
"""

POLICY_PLAN_FRAUD_SQL = _star(["policy_name", "plan", "fraud_status"]) + """
SELECT policy_name, plan, count(*) AS volume, count(*) FILTER (WHERE fraud_status = 'Confirmed') AS fraud_count,
  CAST(count(*) FILTER (WHERE fraud_status = 'Confirmed') AS DOUBLE) / count(*) AS fraud_ratio, avg(amount) AS mean_amount
FROM star GROUP BY ALL
"""

FINANCE_STAR_VIEW_SQL = _star(
    ["segment", "product_category", "branch_city", "channel", "region", "risk_level", "fraud_status", "payment_mode", "loan_type", "hour"]
) + """
SELECT transaction_id, transaction_date, amount, segment, product_category, branch_city, channel, region, risk_level,
  fraud_status, payment_mode, loan_type, hour FROM star
"""

def _key_audit(column: str, dimension: str) -> str:
    """The audit row of one key column."""
    return f"""
SELECT '{column}' AS key_column, '{dimension}' AS dimension, count(*) AS transactions, count(*) FILTER (key IS NULL) AS null_keys,
  count(*) FILTER (key IS NOT NULL AND member IS NULL) AS unknown_keys, count(DISTINCT key) FILTER (member IS NULL) AS distinct_unknown,
  (SELECT count(DISTINCT dim_key) FROM fin_dims WHERE dimension = '{dimension}') - count(DISTINCT member) AS unused_members
FROM (SELECT DISTINCT transaction_id, CAST({column} AS VARCHAR) AS key FROM fin_transactions)
LEFT JOIN (SELECT DISTINCT dim_key AS member FROM fin_dims WHERE dimension = '{dimension}') ON member = key"""


FINANCE_KEY_AUDIT_SQL = "UNION ALL".join(_key_audit(c, d) + "\n" for c, d in AUDITED_KEYS.items())

# Query name -> reference SQL.
FINANCE_REFERENCE_SQL = {
    "finance_key_audit": FINANCE_KEY_AUDIT_SQL,
    "finance_star_view": FINANCE_STAR_VIEW_SQL,
    "segment_monthly_revenue": SEGMENT_MONTHLY_REVENUE_SQL,
    "segment_category_value": SEGMENT_CATEGORY_VALUE_SQL,
    "channel_cohort_churn": CHANNEL_COHORT_CHURN_SQL,
    "high_risk_region_revenue": HIGH_RISK_REGION_REVENUE_SQL,
    "branch_volume_value": BRANCH_VOLUME_VALUE_SQL,
    "urban_rural_fraud": URBAN_RURAL_FRAUD_SQL,
    "employee_high_value": EMPLOYEE_HIGH_VALUE_SQL,
    "employee_fraud_correlation": EMPLOYEE_FRAUD_CORRELATION_SQL,
    "merchant_top_products": MERCHANT_TOP_PRODUCTS_SQL,
    "loan_type_top_merchants": LOAN_TYPE_TOP_MERCHANTS_SQL,
    "rating_risk_value": RATING_RISK_VALUE_SQL,
    "vulnerable_payment_modes": VULNERABLE_PAYMENT_MODES_SQL,
    "fraud_status_breakdown": FRAUD_STATUS_BREAKDOWN_SQL,
    "hour_weekday_pattern": HOUR_WEEKDAY_PATTERN_SQL,
    "quarterly_growth": QUARTERLY_GROWTH_SQL,
    "tax_region_amounts": TAX_REGION_AMOUNTS_SQL,
    "policy_adoption": POLICY_ADOPTION_SQL,
    "revenue_drilldown": REVENUE_DRILLDOWN_SQL,
    "high_risk_mix": HIGH_RISK_MIX_SQL,
    "policy_plan_fraud": POLICY_PLAN_FRAUD_SQL,
}
