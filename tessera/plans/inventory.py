"""Inventory jobs over the cloud asset listing and the table catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import inventory as inv
from tessera.session import run_folder, stream_folder, use_utc, work_root
from tessera.sources.bus import bus_stream, utf8_text
from tessera.sources.tables import read_table, table_path
from tessera.streaming.jobs import read_batches, run_until_caught_up, write_batch_folder

# The raw tables of this project, registered together as one dataset.
RAW_TABLES = [
    "trip_lines",
    "bus_records",
    "contact_master",
    "contact_updates",
    "fin_transactions",
    "fin_dims",
    "cdn_traffic",
    "web_sessions",
    "taxi_trips",
    "penguins",
    "face_vectors",
    "cloud_assets",
]


def _assets(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "cloud_assets")


def project_descendants(spark: SparkSession, root: str) -> DataFrame:
    return inv.descendants(_assets(spark, root))


def certificate_expiry_report(spark: SparkSession, root: str, ignore: list[str] | None = None) -> DataFrame:
    """Certificate report, also written as CSV with a header."""
    assets = _assets(spark, root)
    report = inv.certificate_report(assets, inv.descendants(assets), ignore)
    out = os.path.join(run_folder(spark, "certificate_expiry_report"), "report_csv")
    report.write.mode("overwrite").option("header", True).csv(out)
    return report


def transfer_manifest(spark: SparkSession, root: str, base_url: str = inv.DEFAULT_BASE_URL) -> DataFrame:
    manifest = inv.transfer_manifest(_assets(spark, root), base_url)
    inv.write_manifest(manifest, os.path.join(run_folder(spark, "transfer_manifest"), "manifest"))
    return manifest


def enrich_preemption_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream alerts from the bus and join each to the static instance inventory."""
    use_utc(spark)
    run = stream_folder(spark, "enrich_preemption_alerts", table_path(root, "bus_records"))
    alerts = bus_stream(spark, table_path(root, "bus_records"), "preemption-alerts").select(utf8_text("value").alias("text"))
    enriched = inv.enrich_alerts(inv.parse_alerts(alerts), _assets(spark, root))
    table = os.path.join(run, "enriched_alerts")
    run_until_caught_up(enriched, lambda b, i: write_batch_folder(b, table, i), os.path.join(run, "_checkpoint"))
    schema = "incident_id string, project_id string, zone string, instance_id string, instance_name string, machine_type string"
    return read_batches(spark, table, schema)


def folder_usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """What every organization, folder and project holds at any depth."""
    work_root(spark)
    return inv.usage_below(_assets(spark, root))


def table_inventory(spark: SparkSession, root: str, dataset: str = "raw") -> DataFrame:
    """Register the raw tables as one dataset, then list (dataset, table, rows, bytes)."""
    use_utc(spark)
    location = os.path.join(work_root(spark), "catalog", f"{dataset}.db")
    for name in RAW_TABLES:
        if spark.catalog.tableExists(f"{dataset}.{name}"):
            # Only a pointer to files may be replaced; dropping any other table deletes its rows.
            if spark.catalog.getTable(f"{dataset}.{name}").tableType != "EXTERNAL":
                raise ValueError(f"{dataset}.{name} exists and holds its own rows")
            spark.sql(f"DROP TABLE `{dataset}`.`{name}`")
    inv.register_tables(spark, dataset, {n: table_path(root, n) for n in RAW_TABLES}, location)
    return inv.table_inventory(spark, [dataset])



# Reference SQL (DuckDB dialect) for the jobs above that SQL can state exactly.

PROJECT_DESCENDANTS_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT ON (asset_id) * FROM cloud_assets),
walk(root_id, node, depth) AS (
  SELECT asset_id, asset_id, 0 FROM a WHERE asset_type = 'Organization'
  UNION
  SELECT w.root_id, f.asset_id, w.depth + 1 FROM walk w JOIN a f ON f.parent_id = w.node AND f.asset_type = 'Folder'
  WHERE w.depth < 10000)
SELECT w.root_id, p.asset_id AS project_id, CAST(min(w.depth) AS INTEGER) AS depth
FROM walk w JOIN a p ON p.parent_id = w.node AND p.asset_type = 'Project' AND p.state = 'ACTIVE'
GROUP BY w.root_id, p.asset_id
"""

TRANSFER_MANIFEST_SQL = f"""
SELECT '{inv.DEFAULT_BASE_URL}' || display_name AS url, size_bytes
FROM (SELECT DISTINCT ON (asset_id) * FROM cloud_assets) WHERE asset_type = 'StorageObject' AND size_bytes > 0
"""

CERTIFICATE_EXPIRY_REPORT_SQL = f"""
WITH d AS ({PROJECT_DESCENDANTS_SQL}),
a AS (SELECT DISTINCT ON (asset_id) * FROM cloud_assets)
SELECT p.project_id, c.asset_id AS certificate_id, c.display_name AS name, c.create_time AS created,
  coalesce(c.expire_time, '{inv.NOT_AVAILABLE}') AS expiry
FROM a c JOIN (SELECT DISTINCT project_id FROM d) p ON c.parent_id = p.project_id
WHERE c.asset_type = 'SslCertificate'
"""

ENRICHED_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT ON (asset_id) * FROM cloud_assets),
al AS (SELECT TRY(decode(value)) AS s FROM bus_records WHERE topic = 'preemption-alerts'),
p AS (
  SELECT json_extract_string(s, '$.incident.incident_id') AS incident_id,
    json_extract_string(s, '$.incident.resource.labels.project_id') AS project_id,
    json_extract_string(s, '$.incident.resource.labels.zone') AS zone,
    json_extract_string(s, '$.incident.resource.labels.instance_id') AS instance_id
  FROM al WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT')
SELECT p.incident_id, p.project_id, p.zone, p.instance_id, i.display_name AS instance_name, i.machine_type
FROM p LEFT JOIN (SELECT * FROM a WHERE asset_type = 'Instance') i
  ON i.asset_id = p.instance_id AND i.parent_id = p.project_id AND i.zone = p.zone
"""

FOLDER_USAGE_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT ON (asset_id) * FROM cloud_assets),
edges AS (SELECT c.asset_id, p.asset_id AS above FROM a c JOIN a p ON c.parent_id = p.asset_id),
below(asset_id, above) AS (
  SELECT asset_id, above FROM edges
  UNION
  SELECT b.asset_id, e.above FROM below b JOIN edges e ON e.asset_id = b.above)
SELECT f.asset_id, f.asset_type, count(*) FILTER (x.asset_type = 'Project') AS projects,
  count(*) FILTER (x.asset_type = 'SslCertificate') AS certificates, count(*) FILTER (x.asset_type = 'Instance') AS instances,
  count(*) FILTER (x.asset_type = 'StorageObject') AS objects,
  CAST(coalesce(sum(x.size_bytes) FILTER (x.asset_type = 'StorageObject'), 0) AS BIGINT) AS storage_bytes
FROM a f LEFT JOIN below b ON b.above = f.asset_id AND b.asset_id <> f.asset_id LEFT JOIN a x ON x.asset_id = b.asset_id
WHERE f.asset_type IN ('Organization', 'Folder', 'Project')
GROUP BY f.asset_id, f.asset_type
"""

INVENTORY_REFERENCE_SQL = {
    "folder_usage_rollup": FOLDER_USAGE_SQL,
    "enrich_preemption_alerts": ENRICHED_ALERTS_SQL,
    "project_descendants": PROJECT_DESCENDANTS_SQL,
    "transfer_manifest": TRANSFER_MANIFEST_SQL,
    "certificate_expiry_report": CERTIFICATE_EXPIRY_REPORT_SQL,
}
