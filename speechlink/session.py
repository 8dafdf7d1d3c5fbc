"""Session helpers: a local session for tests and where jobs keep their outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.speechlink.output.dir"


def local_session(cores: int = 8, app: str = "speechlink") -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes.

    ``spark.speechlink.output.dir`` wins; otherwise the checkpoint folder the
    cluster names in ``spark.checkpoint.dir``; last the SQL warehouse folder.
    All live on shared storage on a cluster, so written tables survive lost
    executors.
    """
    root = spark.conf.get(OUTPUT_CONF, None)  # explicit job output folder
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)  # the same for every session, unlike the session's own folder below it
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            root = warehouse.rstrip("/") + "/speechlink"
    if not root:
        raise RuntimeError(
            f"no output folder: set {OUTPUT_CONF} or spark.checkpoint.dir to a shared path"
        )
    return root.rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the output root for one run of one job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """A stable location under the output root (incremental tables)."""
    return f"{output_root(spark)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def source_path(spark: SparkSession, name: str, folder: str) -> str:
    """The location of an incremental table over ``folder``; every run over the same folder finds it again."""
    return table_path(spark, f"{name}/{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:12]}")


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of the Hadoop file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
