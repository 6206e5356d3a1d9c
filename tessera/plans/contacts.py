"""Contact jobs: apply incoming changes to the nested customer master.

Each job reads ``contact_master`` and ``contact_updates`` from a folder, computes the
master's next state, writes it to a new table folder under the work root and returns
the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from tessera.operators import nested
from tessera.session import run_folder, use_utc
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "contact_master"), read_table(spark, root, "contact_updates")


def _write_next_state(spark: SparkSession, job: str, state: DataFrame) -> DataFrame:
    out = os.path.join(run_folder(spark, job), "contact_master")
    write_table(state, out, mode="overwrite")
    return spark.read.parquet(out)


def contact_change_classification(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    return nested.classify_child_changes(master, changes)


def contacts_insert_new_parents(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    return _write_next_state(spark, "contacts_insert_new_parents", nested.insert_new_parents(master, changes))


def contacts_append_children(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    return _write_next_state(spark, "contacts_append_children", nested.append_children(master, changes))


def contacts_upsert_classified(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    classified = nested.classify_child_changes(master, changes)
    return _write_next_state(spark, "contacts_upsert_classified", nested.upsert_classified(master, classified))


def contacts_update_children(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    children = nested.classify_children(master, changes)
    return _write_next_state(spark, "contacts_update_children", nested.update_children(master, children))


def contacts_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    return _write_next_state(spark, "contacts_apply_changes", nested.apply_nested_changes(master, changes))


def contacts_patch_rows(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    patched = nested.patch_rows(master, changes, cols=["name", "company"])
    return _write_next_state(spark, "contacts_patch_rows", patched)


def contacts_patch_rows_dynamic(spark: SparkSession, root: str) -> DataFrame:
    master, changes = _inputs(spark, root)
    return _write_next_state(spark, "contacts_patch_rows_dynamic", nested.patch_rows_dynamic(master, changes))


def contacts_delete_where(spark: SparkSession, root: str, predicate: Column | None = None) -> DataFrame:
    """The master without the rows where ``predicate`` is true; by default, without the
    ids that the change table names."""
    master, changes = _inputs(spark, root)
    kept = nested.delete_matching(master, changes) if predicate is None else nested.delete_where(master, predicate)
    return _write_next_state(spark, "contacts_delete_where", kept)


def contacts_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's name and company, with the time it was valid."""
    master, changes = _inputs(spark, root)
    out = os.path.join(run_folder(spark, "contacts_history"), "contact_versions")
    write_table(nested.version_history(master, changes), out, mode="overwrite")
    return spark.read.parquet(out)


def contacts_insert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the master, then append the change rows to it by position."""
    master, changes = _inputs(spark, root)
    out = os.path.join(run_folder(spark, "contacts_insert_rows"), "contact_master")
    write_table(master, out, mode="overwrite")
    current = spark.read.parquet(out)
    write_table(nested.insert_rows(current.limit(0), changes).toDF(*current.columns), out, mode="append")
    return spark.read.parquet(out)


def contacts_explode_children(spark: SparkSession, root: str) -> DataFrame:
    master, _ = _inputs(spark, root)
    return nested.explode_children(master)


# Reference SQL (DuckDB dialect) for the jobs above that SQL can state exactly.

EXPLODED_CHILDREN_SQL = """
SELECT id, name, company, CAST(pos - 1 AS INTEGER) AS child_pos, c.type AS type, c.phone AS phone
FROM (SELECT id, name, company, unnest(contact_details) AS c, unnest(range(1, len(contact_details) + 1)) AS pos
      FROM contact_master WHERE len(contact_details) > 0)
"""

INSERTED_ROWS_SQL = """
SELECT id, name, company, contact_details FROM contact_master
UNION ALL
SELECT id, name, company, contact_details FROM contact_updates
"""

DELETED_MATCHING_SQL = """
SELECT * FROM contact_master WHERE id NOT IN (SELECT id FROM contact_updates WHERE id IS NOT NULL)
"""

PATCHED_ROWS_SQL = """
WITH n AS (
  SELECT id, arg_max(name, (change_time, name)) AS name FROM contact_updates WHERE name IS NOT NULL GROUP BY id),
c AS (
  SELECT id, arg_max(company, (change_time, company)) AS company FROM contact_updates WHERE company IS NOT NULL GROUP BY id)
SELECT m.id, coalesce(n.name, m.name) AS name, coalesce(c.company, m.company) AS company, m.contact_details
FROM contact_master m LEFT JOIN n ON m.id = n.id LEFT JOIN c ON m.id = c.id
"""

PATCHED_ROWS_DYNAMIC_SQL = """
WITH n AS (
  SELECT id, arg_max(name, (change_time, name)) AS name FROM contact_updates WHERE name IS NOT NULL GROUP BY id),
c AS (
  SELECT id, arg_max(company, (change_time, company)) AS company FROM contact_updates WHERE company IS NOT NULL GROUP BY id),
d AS (
  SELECT id, arg_max(contact_details, (change_time, to_json(contact_details)::VARCHAR)) AS contact_details
  FROM contact_updates WHERE contact_details IS NOT NULL GROUP BY id)
SELECT m.id, coalesce(n.name, m.name) AS name, coalesce(c.company, m.company) AS company,
  CASE WHEN d.id IS NOT NULL THEN d.contact_details ELSE m.contact_details END AS contact_details
FROM contact_master m LEFT JOIN n ON m.id = n.id LEFT JOIN c ON m.id = c.id LEFT JOIN d ON m.id = d.id
"""

# Child arrays below compare as multisets: the jobs promise the children, not their order.

CHANGE_CLASSIFICATION_SQL = """
WITH mp AS (
  SELECT DISTINCT m.id, c.phone FROM contact_master m, unnest(m.contact_details) AS t(c)
  WHERE c.phone IS NOT NULL),
uc AS (SELECT u.id, u.name, u.company, c.type AS type, c.phone AS phone FROM contact_updates u, unnest(u.contact_details) AS t(c)),
k AS (
  SELECT uc.*, CASE WHEN mp.id IS NOT NULL THEN 'U' ELSE 'I' END AS status
  FROM uc LEFT JOIN mp ON uc.id = mp.id AND uc.phone = mp.phone)
SELECT id, name, company, list(struct_pack(type := type, phone := phone)) AS contact_details, status
FROM k GROUP BY id, name, company, status
"""

INSERTED_PARENTS_SQL = """
WITH nu AS (SELECT * FROM contact_updates WHERE id NOT IN (SELECT id FROM contact_master)),
ch AS (SELECT nu.id, nu.name, nu.company, c FROM nu, unnest(nu.contact_details) AS t(c))
SELECT id, name, company, contact_details FROM contact_master
UNION ALL
SELECT id, name, company, list(c) FROM ch GROUP BY id, name, company
"""

APPENDED_CHILDREN_SQL = """
WITH ch AS (SELECT u.id, list(c) AS added FROM contact_updates u, unnest(u.contact_details) AS t(c) GROUP BY u.id)
SELECT m.id, m.name, m.company,
  CASE WHEN ch.added IS NULL THEN m.contact_details
       ELSE list_concat(coalesce(m.contact_details, []::STRUCT(type VARCHAR, phone BIGINT)[]), ch.added) END AS contact_details
FROM contact_master m LEFT JOIN ch ON m.id = ch.id
"""

_CLASSIFIED_CHILDREN = """
mp AS (
  SELECT DISTINCT m.id, c.phone FROM contact_master m, unnest(m.contact_details) AS t(c) WHERE c.phone IS NOT NULL),
uc AS (
  SELECT u.id, u.name, u.company, u.change_time, c.type AS type, c.phone AS phone
  FROM contact_updates u, unnest(u.contact_details) AS t(c)),
k AS (
  SELECT uc.*, CASE WHEN mp.id IS NOT NULL THEN 'U' ELSE 'I' END AS status
  FROM uc LEFT JOIN mp ON uc.id = mp.id AND uc.phone = mp.phone),
ins AS (
  SELECT id, name, company, list(struct_pack(type := type, phone := phone)) AS contact_details
  FROM k WHERE status = 'I' GROUP BY id, name, company),
added AS (SELECT id, flatten(list(contact_details)) AS added FROM ins GROUP BY id),
winners AS (SELECT id, phone, arg_max(type, (change_time, type)) AS type FROM k WHERE status = 'U' GROUP BY id, phone),
pairs AS (SELECT id, list(struct_pack(phone := phone, type := type)) AS pairs FROM winners GROUP BY id)"""

_RETYPED = """CASE WHEN p.id IS NULL THEN m.contact_details ELSE list_transform(m.contact_details, lambda c: struct_pack(
    type := CASE WHEN len(list_filter(p.pairs, lambda x: x.phone = c.phone)) > 0
                 THEN list_filter(p.pairs, lambda x: x.phone = c.phone)[1].type ELSE c.type END,
    phone := c.phone)) END"""

_EMPTY_CHILDREN = "[]::STRUCT(type VARCHAR, phone BIGINT)[]"

UPSERTED_SQL = f"""
WITH {_CLASSIFIED_CHILDREN}
SELECT m.id, m.name, m.company,
  CASE WHEN a.added IS NULL THEN m.contact_details
       ELSE list_concat(coalesce(m.contact_details, {_EMPTY_CHILDREN}), a.added) END AS contact_details
FROM contact_master m LEFT JOIN added a ON m.id = a.id
UNION ALL
SELECT id, name, company, contact_details FROM ins WHERE id NOT IN (SELECT id FROM contact_master)
"""

UPDATED_CHILDREN_SQL = f"""
WITH {_CLASSIFIED_CHILDREN}
SELECT m.id, m.name, m.company, {_RETYPED} AS contact_details
FROM contact_master m LEFT JOIN pairs p ON m.id = p.id
"""

APPLIED_CHANGES_SQL = f"""
WITH {_CLASSIFIED_CHILDREN},
retyped AS (SELECT m.id, m.name, m.company, {_RETYPED} AS contact_details FROM contact_master m LEFT JOIN pairs p ON m.id = p.id)
SELECT r.id, r.name, r.company,
  CASE WHEN a.added IS NULL THEN r.contact_details
       ELSE list_concat(coalesce(r.contact_details, {_EMPTY_CHILDREN}), a.added) END AS contact_details
FROM retyped r LEFT JOIN added a ON r.id = a.id
UNION ALL
SELECT id, name, company, contact_details FROM ins WHERE id NOT IN (SELECT id FROM contact_master)
"""

# Every column is carried forward by counting its non-null values so far: rows with the
# same count share the value that opened the count.
VERSION_HISTORY_SQL = """
WITH m AS (SELECT id, change_time AS t, max(name) AS name, max(company) AS company FROM contact_updates GROUP BY ALL),
a AS (SELECT id, NULL AS t, name, company FROM contact_master UNION ALL SELECT * FROM m),
g AS (
  SELECT *, count(name) OVER w AS gn, count(company) OVER w AS gc, row_number() OVER w AS n
  FROM a WINDOW w AS (PARTITION BY id ORDER BY t NULLS FIRST)),
f AS (
  SELECT id, t, n, max(name) OVER (PARTITION BY id, gn) AS name, max(company) OVER (PARTITION BY id, gc) AS company FROM g),
o AS (
  SELECT f.id, f.name, f.company, f.t FROM f LEFT JOIN f AS p ON p.id = f.id AND p.n = f.n - 1
  WHERE f.n = 1 OR f.name IS DISTINCT FROM p.name OR f.company IS DISTINCT FROM p.company)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, company, t AS valid_from, lead(t) OVER w AS valid_to,
  lead(t) OVER w IS NULL AS is_current
FROM o WINDOW w AS (PARTITION BY id ORDER BY t NULLS FIRST)
"""

CONTACTS_REFERENCE_SQL = {
    "contacts_history": VERSION_HISTORY_SQL,
    "contacts_upsert_classified": UPSERTED_SQL,
    "contacts_update_children": UPDATED_CHILDREN_SQL,
    "contacts_apply_changes": APPLIED_CHANGES_SQL,
    "contact_change_classification": CHANGE_CLASSIFICATION_SQL,
    "contacts_insert_new_parents": INSERTED_PARENTS_SQL,
    "contacts_append_children": APPENDED_CHILDREN_SQL,
    "contacts_patch_rows_dynamic": PATCHED_ROWS_DYNAMIC_SQL,
    "contacts_explode_children": EXPLODED_CHILDREN_SQL,
    "contacts_insert_rows": INSERTED_ROWS_SQL,
    "contacts_delete_where": DELETED_MATCHING_SQL,
    "contacts_patch_rows": PATCHED_ROWS_SQL,
}
