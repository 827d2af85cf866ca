"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "carestar", driver_memory: str = "8g",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local-mode session configured like the production one.

    Adaptive execution stays on so that small shuffles coalesce, skewed join
    partitions split and joins whose measured side is small turn into
    broadcasts at run time.  The UI is off: batch jobs need no web server.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below it, so that a lost
    executor never takes state with it.  Raises when the session names none.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit folder")
    return root.rstrip("/")


def run_token() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{purpose}/{run_token()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
