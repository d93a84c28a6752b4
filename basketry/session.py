"""Session settings and shared storage locations.

The library never invents machine-local folders: durable state (checkpoints,
models, bundles, tables) lives under locations the session names, so that a
job survives the loss of any executor.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; AQE re-plans joins and splits skewed
# partitions at run time, RocksDB keeps streaming state off the JVM heap, and
# the cleaner removes lineage checkpoints once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "basketry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A session in one process (master ``local``) that names none gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="checkpoints-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), *parts)


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path below the session's warehouse folder (shared storage on a cluster)."""
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new folder of this run below a warehouse path, so that jobs that write the same
    table, model or export at once never touch each other's files."""
    return warehouse_path(spark, *parts, f"run-{uuid.uuid4().hex}")
