"""Session settings and the shared work folder.

Every job in this package runs in UTC and keeps intermediate tables (checkpoints,
streaming state, written outputs) under the folder that the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tessera") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew handling, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every timestamp rule in the jobs is stated in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from ``spark.checkpoint.dir``.

    Without that setting, a local session gets one private folder; a cluster session
    fails, because executors could not see a folder of this machine.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    context = spark.sparkContext
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all executors share")
        if context.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="tessera-")
        root = _LOCAL_ROOTS[context.applicationId]
    context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job under the work root."""
    path = os.path.join(work_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system the cluster can reach (local,
    HDFS, object stores), asked through Hadoop's FileSystem API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob, on any file system the cluster can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()) for f in found or []]


def files_stamp(spark: SparkSession, path: str) -> str:
    """A short name for the present state of a file or table folder: other files, sizes or
    times of change give another one."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f for pattern in (path, path.rstrip("/") + "/*") for f in fs.globStatus(hadoop_path(pattern)) or []]
    state = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found)
    return hashlib.sha1("\n".join(state).encode()).hexdigest()[:16]


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of a job's stream over ``source``: its checkpoint and its tables.

    A later call finds what earlier ones have read and only adds what is new. A folder is
    one source for good, as files are added to it; a single file is a new source whenever
    it changes.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = files_stamp(spark, source) if fs.exists(path) and fs.getFileStatus(path).isFile() else ""
    name = hashlib.sha1(f"{fs.makeQualified(path)} {state}".encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "streams", f"{job}-{name}")
