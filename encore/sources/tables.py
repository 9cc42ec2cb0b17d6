"""Access to a folder of raw tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import path_exists


class RawTables:
    """A raw-zone folder: one Parquet dataset per source, named after it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def version(self, name: str) -> str:
        """A name for the files a source consists of now; it changes when one is added, removed or written again."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.path(name))
        each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        count, digest = files.agg(F.count("*"), F.sum(each)).first()
        return f"{count}_{digest}"
