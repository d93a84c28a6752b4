"""Versioned recommender bundles: artifacts as Parquet tables, a fitted model,
and a manifest written last.

A version folder without a manifest is incomplete and is never loaded. The
latest complete version is found by reading all manifests with one glob.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "manifest"


def _manifests(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version string, artifact string, row_count bigint, rank int, created timestamp") \
            .json(posixpath.join(root, "*", MANIFEST))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def version_name(spark: SparkSession, root: str, style: str = "timestamp", prefix: str = "model") -> str:
    """Folder name of a new version: no suffix, a UTC timestamp, 8 hex digits of
    a UUID, or the next free incremental number."""
    if style == "none":
        return prefix
    if style == "timestamp":
        return f"{prefix}_{datetime.now(timezone.utc).strftime('%Y%m%d_%H%M%S_%f')}"
    if style == "uuid":
        return f"{prefix}_{uuid.uuid4().hex[:8]}"
    if style == "incremental":
        found = _manifests(spark, root)
        last = 0
        if found is not None:
            nums = found.select(F.regexp_extract("version", rf"^{prefix}_v(\d+)$", 1).alias("n")) \
                .filter(F.col("n") != "").agg(F.max(F.col("n").cast("int"))).first()[0]
            last = nums or 0
        return f"{prefix}_v{last + 1}"
    raise ValueError(f"unknown version style {style!r}")


def export_bundle(spark: SparkSession, root: str, artifacts: dict[str, DataFrame],
                  model: ALSModel | None = None, rank: int | None = None,
                  style: str = "timestamp") -> DataFrame:
    """Write each artifact as a Parquet table in a new version folder, save the
    model, then write the manifest. Returns (artifact, row_count)."""
    version = version_name(spark, root, style)
    folder = posixpath.join(root, version)
    created, rows = datetime.now(timezone.utc), []
    for name, df in artifacts.items():
        path = posixpath.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((version, name, spark.read.parquet(path).count(), rank, created))
    if model is not None:
        model.write().overwrite().save(posixpath.join(folder, "als_model"))
    manifest = spark.createDataFrame(rows, "version string, artifact string, row_count bigint, rank int, created timestamp")
    manifest.coalesce(1).write.mode("overwrite").json(posixpath.join(folder, MANIFEST))
    return spark.read.json(posixpath.join(folder, MANIFEST), schema=manifest.schema) \
        .select("artifact", "row_count")


def latest_version(spark: SparkSession, root: str) -> str:
    """Name of the version folder with a manifest that was made last."""
    found = _manifests(spark, root)
    latest = None if found is None else found.agg(F.max_by("version", "created")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no complete bundle below {root}")
    return latest


def load_bundle(spark: SparkSession, root: str, version: str | None = None) -> dict:
    """Artifacts of a named or the latest complete version, plus the model, or None if none was saved."""
    version = version or latest_version(spark, root)
    folder = posixpath.join(root, version)
    names = [r["artifact"] for r in spark.read.json(posixpath.join(folder, MANIFEST)).collect()]
    out: dict = {name: spark.read.parquet(posixpath.join(folder, name)) for name in names}
    out["version"] = version
    saved = posixpath.join(folder, "als_model")
    path = spark._jvm.org.apache.hadoop.fs.Path(saved)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    out["als_model"] = ALSModel.load(saved) if exists else None
    return out
