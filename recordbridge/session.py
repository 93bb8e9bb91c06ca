"""Session helpers: the shared work folder and fresh run folders inside it."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is never
    replaced by a machine-local folder there. Only a local-mode session
    with the setting absent gets a private folder, so that a laptop run
    still works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    folder = tempfile.mkdtemp(prefix="recordbridge-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/recordbridge/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
    return path
