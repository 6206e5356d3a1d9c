"""Hierarchy walk with a cycle, a missing parent and duplicate listing rows."""

from __future__ import annotations

from tessera.operators import inventory as inv

SCHEMA = (
    "asset_id string, parent_id string, asset_type string, state string, display_name string, create_time string, "
    "expire_time string, zone string, machine_type string, size_bytes bigint"
)


def _row(aid, parent, kind, state="ACTIVE", **kw):
    return (aid, parent, kind, state, kw.get("name"), kw.get("created"), kw.get("expiry"), None, None, kw.get("size"))


def test_descendants_and_certificates(spark):
    rows = [
        _row("org1", None, "Organization"),
        _row("f1", "org1", "Folder"),
        _row("f2", "f1", "Folder"),
        _row("f3", "f4", "Folder"),
        _row("f4", "f3", "Folder"),
        _row("p0", "org1", "Project"),
        _row("p1", "f2", "Project"),
        _row("p1", "f2", "Project"),
        _row("p2", "f2", "Project", state="DELETE_REQUESTED"),
        _row("p3", "missing", "Project"),
        _row("p4", "f3", "Project"),
        _row("c1", "p1", "SslCertificate", name="one", created="2024-01-01T00:00:00Z"),
        _row("c2", "p0", "SslCertificate", name="two", created="2024-01-01T00:00:00.5Z", expiry="2025-01-01T00:00:00Z"),
    ]
    assets = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.root_id, r.project_id, r.depth) for r in inv.descendants(assets).collect())
    assert got == [("org1", "p0", 0), ("org1", "p1", 2)]
    report = {r.certificate_id: r for r in inv.certificate_report(assets, inv.descendants(assets), ignore=["p0"]).collect()}
    assert set(report) == {"c1"} and report["c1"].expiry == inv.NOT_AVAILABLE
