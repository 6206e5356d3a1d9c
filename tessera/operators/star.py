"""The finance star: one transaction fact, every dimension attribute in one long table.

The fact carries 19 string foreign keys. ``fin_dims`` stores each dimension attribute
as a row (dimension, dim_key, attribute, value). A question asks for a handful of
attributes, so the star join resolves only those: each requested attribute is one
left join of the fact to the (dim_key, value) rows of that (dimension, attribute).
Dimension keys are unique per (dimension, attribute), so a join never multiplies fact
rows. The dimension side is tiny next to the fact; Spark's size-checked broadcast
threshold turns these joins into map-side hash lookups, and a dimension that outgrows
the threshold falls back to a sort-merge join on its own.

Duplicate fact rows (the same transaction loaded twice) are exact copies, so they are
removed with a ``distinct`` over the projected columns (a hash aggregation that first
dedups inside each map task), before any join. Row filters such as date windows are
applied to the fact before that, where Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Foreign-key column of the fact -> dimension name in fin_dims, in fact column order.
DIMENSION_OF_KEY = {
    "customer_id": "customer",
    "account_id": "account",
    "product_id": "product",
    "branch_id": "branch",
    "transaction_type_id": "transaction_type",
    "currency_id": "currency",
    "channel_id": "channel",
    "region_id": "region",
    "employee_id": "employee",
    "risk_score_id": "risk_score",
    "merchant_id": "merchant",
    "loan_type_id": "loan_type",
    "fraud_status_id": "fraud_status",
    "payment_mode_id": "payment_mode",
    "time_id": "time",
    "tax_code_id": "tax_code",
    "credit_rating_id": "credit_rating",
    "investment_plan_id": "investment_plan",
    "policy_id": "policy",
}

# Readable attribute name -> (fact key column, fin_dims attribute, Spark type).
ATTRIBUTES = {
    "customer_name": ("customer_id", "name", "string"),
    "segment": ("customer_id", "segment", "string"),
    "account_type": ("account_id", "type", "string"),
    "product_name": ("product_id", "name", "string"),
    "product_category": ("product_id", "category", "string"),
    "branch_city": ("branch_id", "city", "string"),
    "transaction_type": ("transaction_type_id", "description", "string"),
    "currency": ("currency_id", "code", "string"),
    "channel": ("channel_id", "name", "string"),
    "region": ("region_id", "name", "string"),
    "employee_name": ("employee_id", "name", "string"),
    "risk_level": ("risk_score_id", "level", "string"),
    "merchant_name": ("merchant_id", "name", "string"),
    "loan_type": ("loan_type_id", "type", "string"),
    "fraud_status": ("fraud_status_id", "status", "string"),
    "payment_mode": ("payment_mode_id", "mode", "string"),
    "hour": ("time_id", "hour", "int"),
    "tax_code": ("tax_code_id", "code", "string"),
    "credit_rating": ("credit_rating_id", "rating", "string"),
    "plan": ("investment_plan_id", "plan", "string"),
    "policy_name": ("policy_id", "policy_name", "string"),
}


def _field(name: str, dtype, comment: str, nullable: bool = True) -> StructField:
    return StructField(name, dtype, nullable, metadata={"comment": comment})


FACT_SCHEMA = StructType(
    [
        _field("transaction_id", StringType(), "Transaction identifier; a reloaded row repeats it", False),
        _field("transaction_date_key", LongType(), "Transaction date as yyyyMMdd", False),
        *[
            _field(key, StringType(), f"Foreign key into the {dim.replace('_', ' ')} dimension")
            for key, dim in DIMENSION_OF_KEY.items()
        ],
        _field("amount", DoubleType(), "Transaction amount in its own currency, two decimals"),
    ]
)

DIMS_SCHEMA = StructType(
    [
        _field("dimension", StringType(), "Dimension name", False),
        _field("dim_key", StringType(), "Key of the dimension member", False),
        _field("attribute", StringType(), "Attribute name", False),
        _field("value", StringType(), "Attribute value as text", False),
    ]
)

FRAUD_CONFIRMED = "Confirmed"
HIGH_RISK_LEVELS = ("High", "Critical")


def load_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def load_dims(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DIMS_SCHEMA).parquet(path)


def key_to_date(key: str = "transaction_date_key"):
    """``yyyyMMdd`` integer key -> date. Calendar parts always come from the key."""
    return F.to_date(F.col(key).cast("string"), "yyyyMMdd")


def attribute_lookup(dims: DataFrame, name: str) -> DataFrame:
    """(key, value) rows of one readable attribute, typed."""
    key_col, attribute, dtype = ATTRIBUTES[name]
    return dims.where(
        (F.col("dimension") == DIMENSION_OF_KEY[key_col]) & (F.col("attribute") == attribute)
    ).select(F.col("dim_key").alias(f"__key_{name}"), F.col("value").cast(dtype).alias(name))


@dataclass
class Star:
    """A fact and its dimensions, resolved on demand."""

    fact: DataFrame
    dims: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, fact_path: str, dims_path: str) -> "Star":
        return cls(load_fact(spark, fact_path), load_dims(spark, dims_path))

    def transactions(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Distinct transactions projected to the fact columns asked for (plus id and
        date), optionally filtered on fact columns first."""
        cols = list(dict.fromkeys(["transaction_id", "transaction_date_key", *columns]))
        fact = self.fact if where is None else self.fact.where(where)
        return fact.select(*cols).distinct()

    def view(self, attributes: list[str], columns: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
        """Distinct transactions with ``transaction_date``, the fact ``columns`` and the
        readable ``attributes`` (null when the key is null or unknown). ``where`` filters
        fact columns before deduplication."""
        keys = [ATTRIBUTES[a][0] for a in attributes]
        tx = self.transactions(*columns, *keys, where=where)
        for name in attributes:
            lookup = attribute_lookup(self.dims, name)
            tx = tx.join(lookup, tx[ATTRIBUTES[name][0]] == lookup[f"__key_{name}"], "left").drop(f"__key_{name}")
        keep = ["transaction_id", "transaction_date_key", *dict.fromkeys([*columns, *keys]), *attributes]
        return tx.select(*dict.fromkeys(keep)).withColumn("transaction_date", key_to_date())

    def as_of(self) -> int:
        """The latest transaction date key (one scalar aggregate, partially aggregated)."""
        return int(self.fact.agg(F.max("transaction_date_key")).first()[0])


def star_join(fact: DataFrame, dims: DataFrame, attributes: list[str], columns: tuple[str, ...] = ()) -> DataFrame:
    """Functional form of :meth:`Star.view`."""
    return Star(fact, dims).view(attributes, columns)


#: Every key column of the fact and its dimension.
AUDITED_KEYS = {"transaction_date_key": "date", **DIMENSION_OF_KEY}


def _keys_by_row(fact: DataFrame) -> DataFrame:
    """(transaction_id, dimension, key): every row's keys as text."""
    each = F.array(*(F.struct(F.lit(dim).alias("dimension"), F.col(c).cast("string").alias("key")) for c, dim in AUDITED_KEYS.items()))
    return fact.select("transaction_id", F.inline(each))


def _keys(fact: DataFrame) -> DataFrame:
    """(transaction_id, dimension, key): each transaction's keys as text, copies left out."""
    return _keys_by_row(fact.select("transaction_id", *AUDITED_KEYS).distinct())


def key_usage(fact: DataFrame, dims: DataFrame) -> DataFrame:
    """(dimension, key, transactions, member) for every key in use and every dimension member.

    ``transactions`` is null for members that no transaction refers to, ``member`` for
    keys that lead nowhere. Hot keys are counted before the shuffle.
    """
    used = _keys(fact).groupBy("dimension", "key").agg(F.count("*").alias("transactions"))
    members = dims.select("dimension", F.col("dim_key").alias("key")).distinct().withColumn("member", F.lit(True))
    return used.join(members, ["dimension", "key"], "full")


def audit_keys(usage: DataFrame) -> DataFrame:
    """One row per key column of the fact, from :func:`key_usage`."""
    count = F.col("transactions")
    unknown = F.col("key").isNotNull() & F.col("member").isNull()
    found = usage.groupBy("dimension").agg(
        F.sum(count).alias("transactions"),
        F.sum(F.when(F.col("key").isNull(), count)).alias("null_keys"),
        F.sum(F.when(unknown, count)).alias("unknown_keys"),
        F.count_if(unknown).alias("distinct_unknown"),
        F.count_if(count.isNull()).alias("unused_members"),
    )
    columns = usage.sparkSession.createDataFrame(list(AUDITED_KEYS.items()), "key_column string, dimension string")
    return columns.join(found, "dimension", "left").fillna(0).select("key_column", "dimension", *found.columns[1:])


def unknown_keys(usage: DataFrame) -> DataFrame:
    """The rows of :func:`key_usage` whose keys lead nowhere."""
    return usage.where("key IS NOT NULL AND member IS NULL")


def rows_of_transactions_with(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """All fact rows, copies included, of the transactions that refer to one of ``keys`` (dimension, key)."""
    ids = _keys_by_row(fact).join(keys, ["dimension", "key"], "left_semi").select("transaction_id")
    return fact.join(ids, "transaction_id", "left_semi")


def transactions_with_unknown_keys(fact: DataFrame, usage: DataFrame) -> DataFrame:
    """Each transaction with a key that leads nowhere, once, and those key columns (``unknown_keys``)."""
    unknown = unknown_keys(usage).select("dimension", "key")
    column_of = F.create_map(*(F.lit(x) for c, dim in AUDITED_KEYS.items() for x in (dim, c)))
    failed = _keys(fact).join(unknown, ["dimension", "key"]).groupBy("transaction_id").agg(F.array_sort(F.collect_list(column_of[F.col("dimension")])).alias("unknown_keys"))
    return fact.distinct().join(failed, "transaction_id")
