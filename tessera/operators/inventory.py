"""Cloud inventory jobs: hierarchy traversal, certificate expiry, transfer manifests,
alert enrichment and a table inventory of the catalog.

The asset listing is an edge table (asset_id, parent_id, asset_type, state, ...).
Traversal is pointer jumping over the folder table: a logarithmic number of
self-joins, each checkpointed (to the shared checkpoint folder) so lineage stays short
and a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import is_json_object

NOT_AVAILABLE = "not Available"
DEFAULT_BASE_URL = "https://storage.example.com/"
MANIFEST_HEADER = "TsvHttpData-1.0"


def distinct_assets(assets: DataFrame) -> DataFrame:
    """A row listed twice counts once (rows with the same asset_id are copies)."""
    return assets.dropDuplicates(["asset_id"])


def descendants(assets: DataFrame, root_type: str = "Organization") -> DataFrame:
    """(root_id, project_id, depth) for every ACTIVE project under each root, through
    folders of any depth; depth counts the folders in between. Nodes whose parent is
    missing are unreachable, and so are folders on a cycle.

    Pointer jumping: every folder keeps (folder, ancestor, hops); each round replaces
    the ancestor by the ancestor's ancestor and adds its hops, so after r rounds every
    folder points 2^r levels up. Rounds grow with log2(depth), each one equi-join of the
    folder table with itself, checkpointed to cut lineage. Folders on a cycle keep
    pointing at folders; the round cap (log2 of the folder count, plus one) stops them.
    """
    hierarchy = assets.where(F.col("asset_type").isin("Folder", "Project", root_type))
    nodes = distinct_assets(hierarchy).select("asset_id", "parent_id", "asset_type", "state").persist(StorageLevel.MEMORY_AND_DISK)
    folders = nodes.where(F.col("asset_type") == "Folder").select(
        F.col("asset_id").alias("node"), F.col("parent_id").alias("up"), F.lit(1).alias("hops")
    )
    n_folders = folders.count()
    max_rounds = max(1, math.ceil(math.log2(max(n_folders, 1))) + 1)
    current = folders.checkpoint()
    for _ in range(max_rounds):
        ahead = current.select(F.col("node").alias("up"), F.col("up").alias("up2"), F.col("hops").alias("hops2"))
        pending = current.join(current.select(F.col("node").alias("up")), "up", "left_semi")
        if pending.isEmpty():
            break
        current = (
            current.join(ahead, "up", "left")
            .select(
                "node",
                F.coalesce(F.col("up2"), F.col("up")).alias("up"),
                (F.col("hops") + F.coalesce(F.col("hops2"), F.lit(0))).alias("hops"),
            )
            .checkpoint()
        )
    roots = nodes.where(F.col("asset_type") == root_type).select(F.col("asset_id").alias("root_id"))
    # folder -> (root, folders from the root down to and including this folder)
    placed = current.join(roots, current["up"] == roots["root_id"]).select("node", "root_id", "hops")
    projects = nodes.where((F.col("asset_type") == "Project") & (F.col("state") == "ACTIVE")).select(
        F.col("asset_id").alias("project_id"), F.col("parent_id").alias("node")
    )
    under_root = projects.join(roots, projects["node"] == roots["root_id"]).select(
        "root_id", "project_id", F.lit(0).alias("depth")
    )
    under_folder = projects.join(placed, "node").select("root_id", "project_id", F.col("hops").alias("depth"))
    result = under_root.unionByName(under_folder).select("root_id", "project_id", F.col("depth").cast("int")).checkpoint()
    nodes.unpersist()
    return result


#: Counted columns of a usage report, and the asset type that each counts.
USAGE_TYPES = {"projects": "Project", "certificates": "SslCertificate", "instances": "Instance", "objects": "StorageObject"}


def _pairs_above(parents: DataFrame) -> DataFrame:
    """(node, above) for every node and everything above it, from (node, up) rows.

    Each round doubles how far the pairs and the jumps reach, so the number of rounds is
    the logarithm of the depth. Loops end with the round that covers all nodes.
    """
    jumps = parents.checkpoint()
    pairs = jumps.withColumnRenamed("up", "above")
    for _ in range(math.ceil(math.log2(max(jumps.count(), 1))) + 1):
        if jumps.isEmpty():
            break
        farther = jumps.join(pairs.select(F.col("node").alias("up"), "above"), "up").select("node", "above")
        pairs = pairs.union(farther).distinct().checkpoint()
        jumps = jumps.join(jumps.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", F.col("next").alias("up")).checkpoint()
    return pairs


def usage_below(assets: DataFrame) -> DataFrame:
    """Per organization, folder and project: counts of the assets below it, at any depth, and their bytes.

    Assets of every type and state lead on to what is below them. On a loop of parents
    each asset counts once and none is below itself. Only assets that have children are
    paired with what is above them; all others are first summed up by their parent.
    """
    rows = distinct_assets(assets.select("asset_id", "parent_id", "asset_type", "size_bytes"))
    is_type = lambda kind: F.col("asset_type") == kind
    own = {name: is_type(kind).cast("bigint") for name, kind in USAGE_TYPES.items()}
    own["storage_bytes"] = F.when(is_type("StorageObject"), F.coalesce("size_bytes", F.lit(0))).otherwise(0).cast("bigint")
    counted = rows.select("asset_id", "parent_id", "asset_type", *(c.alias(name) for name, c in own.items())).checkpoint()
    sums = [F.sum(name).alias(name) for name in own]
    nodes = counted.join(counted.select(F.col("parent_id").alias("asset_id")).distinct(), "asset_id", "left_semi")
    leaves = counted.join(nodes.select("asset_id"), "asset_id", "left_anti")
    direct = leaves.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("node")).agg(*sums).checkpoint()
    known = nodes.select(F.col("asset_id").alias("parent_id"))
    above = _pairs_above(nodes.join(known, "parent_id", "left_semi").select(F.col("asset_id").alias("node"), F.col("parent_id").alias("up")))
    inside = nodes.select(F.col("asset_id").alias("node"), *own).union(direct).groupBy("node").agg(*sums)
    held = above.where("node != above").join(inside, "node").drop("node").withColumnRenamed("above", "asset_id")
    totals = held.union(direct.withColumnRenamed("node", "asset_id")).groupBy("asset_id").agg(*sums)
    reported = counted.where(F.col("asset_type").isin("Organization", "Folder", "Project")).select("asset_id", "asset_type")
    return reported.join(totals, "asset_id", "left").fillna(0, list(own))


def certificate_report(assets: DataFrame, projects: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """SSL certificates whose parent is one of ``projects`` (minus ``ignore``)."""
    kept = projects.select("project_id").distinct()
    if ignore:
        kept = kept.where(~F.col("project_id").isin(*ignore))
    certs = distinct_assets(assets.where(F.col("asset_type") == "SslCertificate"))
    return certs.join(kept, certs["parent_id"] == kept["project_id"]).select(
        "project_id",
        F.col("asset_id").alias("certificate_id"),
        F.col("display_name").alias("name"),
        F.col("create_time").alias("created"),
        F.coalesce(F.col("expire_time"), F.lit(NOT_AVAILABLE)).alias("expiry"),
    )


def transfer_manifest(assets: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """(url, size_bytes) of every non-empty storage object."""
    objects = distinct_assets(assets.where((F.col("asset_type") == "StorageObject") & (F.col("size_bytes") > 0)))
    return objects.select(F.concat(F.lit(base_url), F.col("display_name")).alias("url"), "size_bytes")


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Tab-separated ``url<TAB>size`` lines under the header line in every shard."""
    lines = manifest.select(F.concat_ws("\t", "url", F.col("size_bytes").cast("string")).alias(MANIFEST_HEADER))
    (
        lines.write.mode("overwrite")
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .csv(path)
    )


ALERT_SCHEMA = (
    "incident struct<incident_id:string, policy_name:string, state:string, started_at:bigint, "
    "resource:struct<type:string, labels:struct<project_id:string, zone:string, instance_id:string>>>"
)


def parse_alerts(alert_text: DataFrame, text_col: str = "text") -> DataFrame:
    doc = F.from_json(F.col(text_col), ALERT_SCHEMA)
    return alert_text.where(is_json_object(F.col(text_col))).select(
        doc["incident"]["incident_id"].alias("incident_id"),
        doc["incident"]["resource"]["labels"]["project_id"].alias("project_id"),
        doc["incident"]["resource"]["labels"]["zone"].alias("zone"),
        doc["incident"]["resource"]["labels"]["instance_id"].alias("instance_id"),
    )


def enrich_alerts(alerts: DataFrame, assets: DataFrame) -> DataFrame:
    """Alerts left-joined to the instance with the same id, project and zone. Works
    on a stream of alerts (a stream-static join) as well as on a batch."""
    instances = distinct_assets(assets.where(F.col("asset_type") == "Instance")).select(
        F.col("asset_id").alias("instance_id"),
        F.col("parent_id").alias("project_id"),
        "zone",
        F.col("display_name").alias("instance_name"),
        "machine_type",
    )
    return alerts.join(instances, ["instance_id", "project_id", "zone"], "left").select(
        "incident_id", "project_id", "zone", "instance_id", "instance_name", "machine_type"
    )


def register_tables(spark: SparkSession, database: str, tables: dict[str, str], location: str | None = None) -> None:
    """Register Parquet tables (name -> path) as external tables of ``database``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    for name, path in tables.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")


def table_inventory(spark: SparkSession, databases: list[str]) -> DataFrame:
    """(dataset, table_name, row_count, size_bytes) for every table of every dataset:
    one union of per-table aggregations; size from the distinct files read."""
    parts = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            per_file = spark.table(f"`{db}`.`{t.name}`").select(
                F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
            ).groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
            parts.append(
                per_file.agg(F.sum("n").alias("row_count"), F.sum("s").alias("size_bytes")).select(
                    F.lit(db).alias("dataset"),
                    F.lit(t.name.lower()).alias("table_name"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
                )
            )
    if not parts:
        return spark.createDataFrame([], "dataset string, table_name string, row_count bigint, size_bytes bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
