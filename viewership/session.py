"""Session settings and the shared folder jobs write their tables under."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "viewership.store.dir"


def build_session(master: str | None = None, app_name: str = "viewership",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way every job expects: UTC, AQE, Arrow."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming dedup state (viewers x minutes x methods over the 12 h
               # watermark) lives in RocksDB, off the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pins the session time zone to UTC; all times in the tables are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables or "
            "stream checkpoints need a shared folder")
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder for job-owned tables: viewership.store.dir, else a new run
    folder under the shared checkpoint directory."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/viewership-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder that a job keeps for one input, so that a later run goes on
    where an earlier one stopped. Across applications this needs
    viewership.store.dir."""
    base = spark.conf.get(STORE_CONF, None) or f"{checkpoint_root(spark)}/viewership"
    return f"{base.rstrip('/')}/{name}-{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, so reruns never collide."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"
