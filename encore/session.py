"""Session settings and shared-storage locations the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so calendar parts are those of UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there with ``DataFrame.checkpoint()`` so
    that a lost executor never forces a replay of every earlier iteration.
    Where the setting is absent, a folder below the warehouse is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark).rstrip('/')}/checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint root, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the session's managed tables."""
    return spark.conf.get("spark.sql.warehouse.dir")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through the data source API.

    Resolving a file source fails with a path-not-found error for a missing
    path; the glob filter keeps it from opening any file.
    """
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "\u0000").load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise
    return True
