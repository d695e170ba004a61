"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Stored times are UTC text; parse and render them in a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job wants: UTC, adaptive execution and skew-join splitting."""
    use_utc(spark)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
    ):
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary
    folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="reviewlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run's table."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_shipped: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (once per Spark context).

    Grouped pandas functions import their NumPy helpers on the executors;
    the package is zipped on the Spark driver and handed to ``addPyFile``, which
    sends it to every executor.
    """
    import zipfile

    import reviewlens

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    root = os.path.dirname(os.path.abspath(reviewlens.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="reviewlens-py-"), "reviewlens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(out)
    _shipped.add(key)
