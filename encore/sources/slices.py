"""Tables whose slices are replaced one by one, while others read them.

A slice is whatever one load replaces: an hour of a log, a batch of a stream, a
range of keys. Each change writes its rows to a folder of its own and then
enters the slices it covers in the table's log. A slice's newest entry says
where its rows are, so readers see a change whole or not at all, a change that
stops half-way counts for nothing, and the files of other slices stay as they
are. Loads of different slices can run at the same time, also beside ``merge``.

Files of replaced slices stay where they are, since someone may still be
reading them; ``unused_parts`` names them for the owner's clean-up.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.session import checkpoint_root, path_exists

#: File size that merging aims at.
TARGET_BYTES = 128 << 20


@dataclass(frozen=True)
class SliceTable:
    """A table below ``root`` with the columns of ``schema``; ``slice`` names are text."""

    spark: SparkSession
    root: str
    schema: StructType

    def _log(self) -> DataFrame:
        """slice, part that holds it, when it was loaded, and how often it was merged since."""
        columns = "slice string, loaded_at long, merges int, part string"
        there = path_exists(self.spark, f"{self.root}/log")
        return self.spark.read.schema(columns).parquet(f"{self.root}/log") if there else self.spark.createDataFrame([], columns)

    def slices(self) -> DataFrame:
        """The newest entry of every slice, as of now."""
        newest = F.max(F.struct("loaded_at", "merges", "part")).alias("newest")
        return self.spark.createDataFrame(self._log().groupBy("slice").agg(newest).select("slice", "newest.*").toArrow())

    def _parts(self, slices: DataFrame) -> list[str]:
        return [r.part for r in slices.select("part").distinct().orderBy("part").collect()]

    def _data(self, parts: Sequence[str]) -> DataFrame:
        """All rows in ``parts``, also of slices that are elsewhere by now, with the file they are in.

        Only the parts in question are named to Spark, which takes two reads of
        the same folders for equal, also if files were added in between.
        """
        columns = StructType([*self.schema]).add("slice", "string").add("part", "string").add("files", "string")
        if not parts:
            return self.spark.createDataFrame([], columns.add("file", "string").add("size", "long"))
        file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
        folders = [f"{self.root}/data/part={part}" for part in parts]
        return self.spark.read.schema(columns).option("basePath", f"{self.root}/data").parquet(*folders).select("*", *file)

    def _stored(self, slices: DataFrame) -> DataFrame:
        """Rows of ``slices`` with their slice, its entry, and the file they are in."""
        return self._data(self._parts(slices)).join(slices, ["slice", "part"])

    def read(self, *names: str) -> DataFrame:
        """The table, or only the named slices."""
        slices = self.slices()
        return self._stored(slices.where(F.col("slice").isin(*names)) if names else slices).select(*self.schema.names)

    def _write(self, rows: DataFrame, entries: Callable[[DataFrame], DataFrame]) -> None:
        part = f"p{uuid.uuid4().hex}"
        rows.write.partitionBy("files").parquet(f"{self.root}/data/part={part}")
        written = self.spark.read.schema(StructType().add("slice", "string")).parquet(f"{self.root}/data/part={part}")
        entries(written.select("slice").distinct()).select("slice", "loaded_at", "merges").coalesce(1).write.parquet(f"{self.root}/log/part={part}")

    def replace(self, rows: DataFrame, slice_of: Column, slices: DataFrame | None = None, apart: bool = False) -> None:
        """Put ``rows`` in place of the slices they belong to, and of ``slices``, a one-column table, also if no row is left for them.

        With ``apart`` each slice gets files of its own, as if it had been loaded alone.
        """
        loaded_at = time.time_ns()
        named = rows.select(*self.schema.names, slice_of.cast("string").alias("slice"))
        spread = named.withColumn("files", F.col("slice") if apart else F.lit("all"))

        def entries(written: DataFrame) -> DataFrame:
            covered = written if slices is None else written.union(slices.select(F.col(slices.columns[0]).cast("string"))).distinct()
            return covered.withColumns({"loaded_at": F.lit(loaded_at), "merges": F.lit(0)})

        writers = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._write(spread.repartition(writers, "slice") if apart else spread, entries)

    def files(self, group_of: Callable[[Column], Column]) -> DataFrame:
        """For each group of slices: slices that hold rows, files, their bytes, the rows, and whether all slices are merged."""
        return self._files(self._stored(self.slices()), group_of)

    def _files(self, stored: DataFrame, group_of: Callable[[Column], Column]) -> DataFrame:
        checkpoint_root(self.spark)
        placed = stored.groupBy("slice", "merges", "file", "size").count().checkpoint()  # counted once, for both uses below
        grouped = placed.withColumn("group", group_of(F.col("slice")).cast("string"))
        by_file = grouped.groupBy("group", "file", "size").agg(F.sum("count").alias("rows"), F.min("merges").alias("merges"))
        files = by_file.groupBy("group").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("rows").alias("rows"), (F.min("merges") > 0).alias("merged"))
        return grouped.groupBy("group").agg(F.count_distinct("slice").alias("slices")).join(files, "group")

    def merge(self, group_of: Callable[[Column], Column], target_bytes: int = TARGET_BYTES) -> None:
        """Join the small files of each group of slices into files of about ``target_bytes``.

        Groups that are merged already, or have no more files than their size
        asks for, are left alone. A slice that is loaded again meanwhile keeps
        its newer rows.
        """
        pieces = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("int")
        found = self.slices()
        data = self._data(self._parts(found))  # looked up once: there may be very many small files
        due = self._files(data.join(found, ["slice", "part"]), group_of).withColumn("pieces", pieces).where(~F.col("merged") & (F.col("files") > F.col("pieces")))
        grouped = found.withColumn("group", group_of(F.col("slice")).cast("string"))
        entries = grouped.join(due.select("group", "pieces"), "group").checkpoint()
        if entries.isEmpty():
            return
        rows = data.where(F.col("part").isin(self._parts(entries))).join(entries, ["slice", "part"]).select(*self.schema.names, "slice", F.col("group").alias("files"), "pieces")
        piece = F.pmod(F.xxhash64(*self.schema.names), F.col("pieces"))
        again = entries.select("slice", "loaded_at", (F.col("merges") + 1).alias("merges"))
        self._write(rows.repartition("files", piece).drop("pieces"), lambda _: again)

    def unused_parts(self) -> DataFrame:
        """Parts that no slice refers to any more."""
        return self._log().select("part").distinct().join(self.slices(), "part", "left_anti")
