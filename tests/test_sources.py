import datetime as dt
import glob
import gzip
import json
import os

from pyspark.sql import functions as F

from encore.operators.relational import run_select
from encore.schemas import Conversion
from encore.sources.sinks import reset_tables, write_small_folders
from encore.sources.staging import conform


def _write(path, text, opener=open):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wt") as f:
        f.write(text)


def test_reasons_are_put_together_once_and_only_for_failed_rows(spark, capsys):
    texts = spark.range(3).select(F.when(F.col("id") > 0, F.col("id").cast("string")).otherwise("x").alias("n"))
    staged = conform(texts, [Conversion("n", "int_text", "int")])
    assert [(r.n, [tuple(e) for e in r.load_errors]) for r in staged.orderBy("n").collect()] == [
        (None, [("n", "not an integer in range")]), (1, []), (2, [])]
    staged.explain()
    assert capsys.readouterr().out.count("filter(array(") == 1


def test_run_select_and_reset(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    out = run_select(spark, "WITH t AS (SELECT * FROM {src}) SELECT v FROM t WHERE k > 1", src=df)
    assert [r.v for r in out.collect()] == ["b"]
    reset_tables(spark, "reset_test", {"t": "a INT, b STRING"})
    spark.sql("INSERT INTO reset_test.t VALUES (1, 'x')")
    spark.sql("CREATE TABLE reset_test.keep (z INT) USING parquet")
    reset_tables(spark, "reset_test", {"t": "c BIGINT"})
    assert spark.table("reset_test.t").columns == ["c"] and spark.table("reset_test.t").count() == 0
    assert spark.catalog.tableExists("reset_test.keep")


def test_small_folders_are_those_of_sparks_writer(spark, tmp_path):
    # Made-up values that need escaping, are empty or missing.
    values = ["a/b", "é ☃ %=", "", None, "it's", 'A:{[^]}#"*?\\', "a/b"]
    rows = [(i, year, k, None if i % 2 else "x") for i, k in enumerate(values) for year in (1990, None)]
    df = spark.createDataFrame(rows, "id int, year int, k string, v string")
    ours, sparks = str(tmp_path / "ours 1"), str(tmp_path / "sparks")
    df.withColumn("k", F.lit("old")).write.partitionBy("year", "k").parquet(ours)
    write_small_folders(df, f"file:{ours}", ["year", "k"], 3)
    df.write.partitionBy("year", "k").parquet(sparks)

    def folders(root):
        return sorted(os.path.relpath(os.path.dirname(f), root) for f in glob.glob(f"{root}/*/*/*.parquet"))

    assert folders(ours) == sorted(set(folders(sparks))) and len(folders(ours)) == 10
    assert not [f for f in os.listdir(ours) if f.startswith("_new")]
    # Spark's writer sets the permissions of each file and its checksum file one by one.
    assert not glob.glob(f"{ours}/*/*/.*.crc")
    stored = spark.read.parquet(ours)
    assert stored.schema == spark.read.parquet(sparks).schema
    assert sorted(map(str, stored.collect())) == sorted(map(str, spark.read.parquet(sparks).collect()))
