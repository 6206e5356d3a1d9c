"""Sampling documents so that sources, languages and topics reach target token shares.

Tokens are summed per cell (source, language, topic). Iterative proportional fitting
scales the cells' sampling probabilities to one marginal after another until all agree;
documents are then drawn by a hash of their id. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import if_small, read_table, written

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the present ones to this power, which lifts small groups.
FLATTEN = 0.8
#: The part of all tokens that the sample should hold.
BUDGET = 0.7
TOLERANCE = 0.01
MAX_SWEEPS = 40
#: A document's topic is the first whose pattern its text contains, else "prose".
TOPICS = {"legal": r"(?i)licen[cs]e|copyright", "contact": r"[\w.]+@[\w.]+\.\w+", "web": r"https?://", "table": r"\|", "code": r"[{};]\s*\n"}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    rest = F.lit("prose")
    for name, pattern in reversed(topics.items()):
        rest = F.when(text.rlike(pattern), F.lit(name)).otherwise(rest)
    return rest


def flattened_targets(cells: DataFrame, dimension: str, power: float = FLATTEN) -> DataFrame:
    """Rows (dimension, share): each value's share of all tokens, raised to ``power`` and rescaled."""
    tokens = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("part"))
    return tokens.select(dimension, (F.col("part") / F.sum("part").over(Window.partitionBy())).alias("share"))


def attainable_tokens(cells: DataFrame, target: DataFrame, name: str, wanted: float) -> DataFrame:
    """Rows (value, want): tokens per value of ``name`` that add up to ``wanted``.

    They follow the target's shares, but no value is asked for more than it has: what small
    groups cannot give is shared out among the others. Values without a target get no row.
    """
    shares = target.select(F.col(name).alias("value"), "share")
    held = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("held"))
    groups = written(held.join(shares, held[name].eqNullSafe(shares["value"])).select("value", "share", "held"), "targets")
    # From the group that runs out first: the scale that fits if all before it are taken whole.
    order = Window.partitionBy(F.lit(0)).orderBy("room", "value")
    before = F.coalesce(F.sum("held").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    scales = groups.where("share > 0").withColumn("room", F.col("held") / F.col("share")).withColumn("scale", (F.lit(float(wanted)) - before) / rest)
    scale = scales.where("scale <= room").agg(F.min_by("scale", F.struct("room", "value"))).first()[0]
    want = F.col("held") if scale is None else F.least("held", F.col("share") * scale)
    return groups.select("value", F.when(F.col("share") > 0, want).otherwise(0.0).alias("want"))


def _held_by(name: str) -> Column:
    return F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(name))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float = BUDGET) -> DataFrame:
    """``cells`` (the dimensions and ``tokens``) with ``probability`` and ``deviation``.

    ``targets`` has rows (value, share) per dimension; a value without a target gets
    nothing. Targets are first made attainable (:func:`attainable_tokens`), so that the
    dimensions ask for the same total. Fitting ends when every group is within
    ``TOLERANCE`` of its target, or after ``MAX_SWEEPS`` sweeps; ``deviation`` is the
    largest part by which a group of the cell still misses its target.
    """
    total = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    start = F.lit(float(budget))
    for name, target in targets.items():
        wanted = attainable_tokens(cells, target, name, total * budget).withColumnRenamed("want", f"want_{name}")
        cells = cells.join(wanted, cells[name].eqNullSafe(wanted["value"]), "left").drop("value")
        start = F.when(F.col(f"want_{name}").isNotNull(), start).otherwise(0.0)
    cells = written(cells.withColumn("probability", start).fillna(0.0, [f"want_{name}" for name in targets]), "cells")
    missed = F.greatest(F.lit(0.0), *(F.when(F.col(f"want_{name}") > 0, F.abs(_held_by(name) / F.col(f"want_{name}") - 1)).otherwise(0.0) for name in targets))
    for _ in range(MAX_SWEEPS):
        for name in targets:
            factor = F.when(_held_by(name) > 0, F.col(f"want_{name}") / _held_by(name)).otherwise(1.0)
            cells = cells.withColumn("probability", F.least(F.lit(1.0), F.col("probability") * factor))
        cells = written(cells.withColumn("deviation", missed), "cells")
        if (cells.agg(F.max("deviation")).first()[0] or 0.0) <= TOLERANCE:
            break
    return cells.select(*targets, "tokens", "probability", "deviation")


def sampling_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: float = BUDGET) -> DataFrame:
    """One row per document: id, source, lang, topic, tokens, probability, sampled and deviation.

    ``tokens`` is the number of words. A document is sampled if the hash of its id, as a
    number from 0 to 1, lies below its cell's probability, so reruns and repeated rows
    agree. Null sources and languages form groups of their own; null and empty texts have
    no tokens and are sampled like the rest of their cell; an empty table gives no rows.
    ``deviation`` says how far the cell's groups end from their targets, see :func:`rake`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(F.col(id_col).alias("id"), "source", "lang", topic_of(text).alias("topic"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens")), "mixing")
    cells = written(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    fitted = rake(cells, {name: flattened_targets(cells, name) for name in DIMENSIONS}, budget)
    fitted = if_small(fitted.select(*(F.col(d).alias(f"cell_{d}") for d in DIMENSIONS), "probability", "deviation"))
    same = [F.col(d).eqNullSafe(F.col(f"cell_{d}")) for d in DIMENSIONS]
    chance = F.pmod(F.xxhash64(F.lit("mixing"), "id"), F.lit(2**31)) / F.lit(float(2**31))
    joined = rows.join(fitted, same[0] & same[1] & same[2], "left")
    return joined.select(F.col("id").alias(id_col), *DIMENSIONS, "tokens", "probability", (chance < F.col("probability")).alias("sampled"), "deviation")


def sample_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sampled documents, columns unchanged."""
    return docs.join(sampling_plan(docs, id_col, text_col).where("not sampled").select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document under flattened source, language and topic shares."""
    return sampling_plan(read_table(spark, folder, "documents"))
