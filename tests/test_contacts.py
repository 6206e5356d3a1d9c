"""Nested change application on hand-made parents with repeated children."""

from __future__ import annotations

import datetime as dt

from tessera.operators import nested

SCHEMA = "id bigint, name string, company string, contact_details array<struct<type:string,phone:bigint>>"
CHANGE_SCHEMA = SCHEMA + ", change_time timestamp"


def _master(spark):
    rows = [
        (i, f"n{i}", f"c{i}", [("home", 1000000000 + i * 10), ("mobile", 1000000000 + i * 10 + 1)]) for i in range(1, 7)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _changes(spark):
    t = dt.datetime(2024, 6, 1)
    return spark.createDataFrame(
        [
            (7, "Ines", "Quarry Ltd", [("desk", 3055512340), ("pager", 3055512341)], t),
            (7, "Ines", "Quarry Ltd", [("lab", 3055512342)], t),
            (8, "Tor", "Weaver & Co", [("reception", 4420794600)], t),
            (1, None, "c1b", [("work", 1000000010)], t),
            (1, "n1b", None, [("fax", 1000000010)], t + dt.timedelta(hours=1)),
            (2, None, None, [], t),
            (9, "n9", "c9", None, t),
        ],
        CHANGE_SCHEMA,
    )


def _norm(rows):
    return sorted(
        (r.id, r.name, r.company, tuple(sorted((c.type, c.phone) for c in (r.contact_details or [])))) for r in rows
    )


def test_classification(spark):
    out = nested.classify_child_changes(_master(spark), _changes(spark)).collect()
    got = sorted((r.id, r.status, len(r.contact_details)) for r in out)
    assert got == [(1, "U", 1), (1, "U", 1), (7, "I", 3), (8, "I", 1)]


def test_apply_equals_upsert_then_update(spark):
    master, changes = _master(spark), _changes(spark)
    classified = nested.classify_child_changes(master, changes)
    children = nested.classify_children(master, changes)
    stepwise = nested.update_children(nested.upsert_classified(master, classified), children)
    whole = nested.apply_nested_changes(master, changes)
    assert _norm(stepwise.collect()) == _norm(whole.collect())
    by_id = {r.id: r for r in whole.collect()}
    # latest change wins for a phone updated twice
    assert ("fax", 1000000010) in [(c.type, c.phone) for c in by_id[1].contact_details]
    assert 9 not in by_id and len(by_id[7].contact_details) == 3


def test_append_twice_appends_twice_and_patch_is_idempotent(spark):
    master, changes = _master(spark), _changes(spark)
    once = nested.append_children(master, changes)
    twice = nested.append_children(once, changes)
    n1 = {r.id: len(r.contact_details or []) for r in once.collect()}
    n2 = {r.id: len(r.contact_details or []) for r in twice.collect()}
    assert n1[1] == 4 and n2[1] == 6 and n2[2] == 2
    p1 = nested.patch_rows(master, changes, cols=["name", "company"])
    p2 = nested.patch_rows(p1, changes, cols=["name", "company"])
    assert _norm(p1.collect()) == _norm(p2.collect())
    row1 = [r for r in p1.collect() if r.id == 1][0]
    assert (row1.name, row1.company) == ("n1b", "c1b")


def test_explode_and_delete(spark):
    master = _master(spark)
    exploded = nested.explode_children(master).collect()
    assert len(exploded) == 12 and {r.child_pos for r in exploded} == {0, 1}
    kept = nested.delete_matching(master, _changes(spark))
    assert sorted(r.id for r in kept.collect()) == [3, 4, 5, 6]
