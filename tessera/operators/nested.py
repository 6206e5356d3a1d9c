"""Change application on flat and nested tables.

A target is a DataFrame; every operator returns the target's next state, which the
caller writes to a new table folder. Parents carry a repeated child column
``contact_details array<struct<type, phone>>``.

Scale: change tables are small next to the target. Every operator first reduces the
changes to one row per parent key (a partial aggregation), then joins the target to
that reduced side once. Spark broadcasts the reduced side when its estimated size is
under the broadcast threshold and falls back to a sort-merge join otherwise; skewed
parents are split by AQE. Children are never exploded on the target side except to
find the (parent, phone) pairs that changes can touch, and those are pre-filtered to
the parents that occur in the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHILD = "contact_details"
CHILD_TYPE = "array<struct<type:string,phone:bigint>>"


def _empty_children() -> Column:
    return F.array().cast(CHILD_TYPE)


def explode_children(df: DataFrame, key: str = "id", col: str = CHILD, parent_cols: tuple[str, ...] = ("name", "company")) -> DataFrame:
    """One row per child with its parent's columns and its 0-based ``child_pos``;
    parents with a null or empty array give no row."""
    return df.select(key, *parent_cols, F.posexplode(col).alias("child_pos", "child")).select(
        key, *parent_cols, F.col("child_pos").cast("int").alias("child_pos"), "child.type", "child.phone"
    )


def classify_children(
    master: DataFrame, changes: DataFrame, key: str = "id", col: str = CHILD, time_col: str = "change_time"
) -> DataFrame:
    """Every child of every change row with ``status``: ``U`` when the master has a
    child with the same parent key and phone, else ``I`` (a null phone never matches).
    Keeps ``change_time`` so later steps can order competing changes."""
    change_children = changes.select(
        key, "name", "company", F.col(time_col).alias("change_time"), F.explode(col).alias("child")
    ).select(key, "name", "company", "change_time", "child.type", "child.phone")
    # Only parents named by the changes can match: cut the master before exploding it.
    touched = changes.select(key).distinct()
    master_phones = (
        master.join(touched, key, "left_semi")
        .select(key, F.explode(col).alias("child"))
        .select(key, F.col("child.phone").alias("phone"))
        .where(F.col("phone").isNotNull())
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    return change_children.join(master_phones, [key, "phone"], "left").select(
        key,
        "name",
        "company",
        "type",
        "phone",
        "change_time",
        F.when(F.col("__known"), F.lit("U")).otherwise(F.lit("I")).alias("status"),
    )


def nest_children(df: DataFrame, keys: list[str], child_cols: tuple[str, ...] = ("type", "phone"), col: str = CHILD) -> DataFrame:
    """Regroup child rows into one array of structs per ``keys`` group."""
    return df.groupBy(*keys).agg(F.collect_list(F.struct(*child_cols)).alias(col))


def classify_child_changes(master: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Change children regrouped per (parent, name, company, status)."""
    classified = classify_children(master, changes, key)
    return nest_children(classified, [key, "name", "company", "status"]).select(
        key, "name", "company", CHILD, "status"
    )


def insert_new_parents(master: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Master rows unchanged plus one row per (id, name, company) of change rows whose
    id the master lacks and that carry at least one child."""
    new_rows = changes.join(master.select(key), key, "left_anti")
    children = new_rows.select(key, "name", "company", F.explode(CHILD).alias("c")).select(
        key, "name", "company", "c.type", "c.phone"
    )
    inserted = nest_children(children, [key, "name", "company"])
    return master.unionByName(inserted.select(*master.columns))


def _append(existing: Column, added: Column) -> Column:
    """Existing children followed by the added ones; untouched when nothing is added."""
    return F.when(added.isNull(), existing).otherwise(F.concat(F.coalesce(existing, _empty_children()), added))


def append_children(master: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Every child of every change row appended to the matching master parent, repeats kept."""
    added = changes.select(key, F.explode(CHILD).alias("c")).groupBy(key).agg(F.collect_list("c").alias("__added"))
    joined = master.join(added, key, "left")
    return joined.select(
        *[_append(F.col(CHILD), F.col("__added")).alias(CHILD) if c == CHILD else F.col(c) for c in master.columns]
    )


def upsert_classified(master: DataFrame, classified: DataFrame, key: str = "id") -> DataFrame:
    """Insert unknown parents and append new (``I``) children to known ones; parent
    attributes never change. ``classified`` is the output of :func:`classify_child_changes`."""
    inserts = classified.where(F.col("status") == "I")
    per_parent = inserts.groupBy(key).agg(F.flatten(F.collect_list(CHILD)).alias("__added"))
    known = master.join(per_parent, key, "left").select(
        *[_append(F.col(CHILD), F.col("__added")).alias(CHILD) if c == CHILD else F.col(c) for c in master.columns]
    )
    unknown = inserts.join(master.select(key), key, "left_anti").select(*master.columns)
    return known.unionByName(unknown)


def _type_updates(classified_children: DataFrame, key: str = "id") -> DataFrame:
    """Per parent, a phone -> type map of the winning update: latest change, then greatest type."""
    winners = (
        classified_children.where(F.col("status") == "U")
        .groupBy(key, "phone")
        .agg(F.max(F.struct("change_time", "type")).getField("type").alias("type"))
    )
    return winners.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("phone", "type"))).alias("__types"))


def _retype(children: Column, types: Column) -> Column:
    return F.when(types.isNull(), children).otherwise(
        F.transform(
            children,
            lambda c: F.struct(
                F.when(F.map_contains_key(types, c["phone"]), F.element_at(types, c["phone"]))
                .otherwise(c["type"])
                .alias("type"),
                c["phone"].alias("phone"),
            ),
        )
    )


def update_children(master: DataFrame, classified_children: DataFrame, key: str = "id") -> DataFrame:
    """Replace the type of master children whose (id, phone) matches an update child.
    ``classified_children`` is the output of :func:`classify_children`."""
    types = _type_updates(classified_children, key)
    joined = master.join(types, key, "left")
    return joined.select(
        *[_retype(F.col(CHILD), F.col("__types")).alias(CHILD) if c == CHILD else F.col(c) for c in master.columns]
    )


def apply_nested_changes(master: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Whole flow in one join: classify change children against the master, update
    the types of known phones, append new children, insert unknown parents.
    Equal to :func:`upsert_classified` followed by :func:`update_children`."""
    children = classify_children(master, changes, key)
    inserts = nest_children(children.where(F.col("status") == "I"), [key, "name", "company"])
    added = inserts.groupBy(key).agg(F.flatten(F.collect_list(CHILD)).alias("__added"))
    per_parent = added.join(_type_updates(children, key), key, "full")
    joined = master.join(per_parent, key, "left")
    next_children = _append(_retype(F.col(CHILD), F.col("__types")), F.col("__added"))
    known = joined.select(*[next_children.alias(CHILD) if c == CHILD else F.col(c) for c in master.columns])
    unknown = inserts.join(master.select(key), key, "left_anti").select(*master.columns)
    return known.unionByName(unknown)


def _latest_non_null(col: str, order_by_text: bool = False) -> Column:
    """The non-null value from the latest change; ties go to the greatest value
    (arrays compare by their JSON text)."""
    tie = F.to_json(F.col(col)) if order_by_text else F.col(col)
    picked = F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("change_time"), tie.alias("__tie"), F.col(col).alias("__v"))))
    return picked.getField("__v")


def patch_rows(
    target: DataFrame, changes: DataFrame, key: str = "id", cols: list[str] | None = None, time_col: str = "change_time"
) -> DataFrame:
    """Matched rows take each non-null change value (latest change wins, then the
    greatest value); a null keeps the target value; unmatched changes are ignored."""
    cols = cols if cols is not None else [c for c in target.columns if c != key and c in changes.columns]
    complex_cols = {f.name for f in changes.schema.fields if f.dataType.typeName() in ("array", "map", "struct")}
    ch = changes.withColumnRenamed(time_col, "change_time") if time_col != "change_time" else changes
    patch = ch.groupBy(key).agg(*[_latest_non_null(c, c in complex_cols).alias(f"__p_{c}") for c in cols])
    joined = target.join(patch, key, "left")
    return joined.select(
        *[F.coalesce(F.col(f"__p_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in target.columns]
    )


def patch_rows_dynamic(target: DataFrame, changes: DataFrame, key: str = "id", time_col: str = "change_time") -> DataFrame:
    """:func:`patch_rows` over every non-key column the two tables share, found at run time."""
    shared = [c for c in target.columns if c != key and c in changes.columns and c != time_col]
    return patch_rows(target, changes, key, shared, time_col)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; false or null keeps them."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def delete_matching(target: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Remove target rows whose ``key`` occurs in ``keys`` (the set form of a predicate)."""
    return target.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def version_history(
    target: DataFrame, changes: DataFrame, key: str = "id", cols: tuple[str, ...] = ("name", "company"), time_col: str = "change_time"
) -> DataFrame:
    """All versions of each key's ``cols``: version, valid_from, valid_to and is_current.

    The target's row is version 1 with no start. A null change value keeps the value
    before it; changes of one key at one time act as one, the greatest value winning; a
    change that alters nothing opens no version.
    """
    merged = changes.groupBy(key, F.col(time_col).alias("valid_from")).agg(*[F.max(c).alias(c) for c in cols])
    first = target.select(key, F.lit(None).cast(changes.schema[time_col].dataType).alias("valid_from"), *cols)
    in_order = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    filled = first.unionByName(merged).select(key, "valid_from", *[F.last(c, ignorenulls=True).over(in_order).alias(c) for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    opened = filled.withColumn("__new", (F.row_number().over(in_order) == 1) | ~same).where("__new")
    end = F.lead("valid_from").over(in_order)
    return opened.select(
        key, F.row_number().over(in_order).alias("version"), *cols, "valid_from", end.alias("valid_to"), end.isNull().alias("is_current")
    )


def insert_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append ``source`` to ``target`` by column position, repeats kept."""
    return target.union(source.select(*source.columns[: len(target.columns)]))
