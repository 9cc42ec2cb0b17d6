from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.functions import (
    fold_case, hash_key, id_to_number, leading_year, list_item, number_to_id, split_literal, to_long,
    truncate_decimal,
)
from encore.functions.time import epoch_ms_to_second, weekday_name, weekday_number
from encore.operators.relational import number_rows, top_k_per_group, truncated_mean, upsert_by_key


def test_keys_and_numbers(spark):
    df = spark.createDataFrame([(42, "tt0000042"), (12345678, "tt12345678"), (None, "nm0000001"), (None, "ttx1")],
                               "n long, k string")
    rows = df.select(number_to_id("n").alias("id"), id_to_number("k").alias("num")).collect()
    assert [r.id for r in rows] == ["tt0000042", "tt12345678", None, None]
    assert [r.num for r in rows] == [42, 12345678, None, None]


def test_text_helpers(spark):
    df = spark.createDataFrame([("Drama|Crime", "2001-05-01", "a,b"), (None, "x", "")], "g string, d string, l string")
    rows = df.select(
        split_literal("g", "|").alias("parts"), leading_year("d").alias("y"), list_item("l", ",", 3).alias("third"),
        fold_case(F.lit("İSTANBUL")).alias("lower"),
    ).collect()
    assert rows[0].parts == ["Drama", "Crime"] and rows[1].parts is None
    assert [r.y for r in rows] == [2001, None]
    assert [r.third for r in rows] == ["", ""]
    assert rows[0].lower.startswith("i")


def test_strict_cast_and_truncation(spark):
    ok = spark.createDataFrame([("1999",), (None,)], "y string").select(to_long("y").alias("v")).collect()
    assert [r.v for r in ok] == [1999, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("19x9",)], "y string").select(to_long("y")).collect()
    vals = spark.createDataFrame([(152.92036,), (-3.999,), (1e20,)], "x double").select(
        truncate_decimal("x", 18, 0).alias("w"), truncate_decimal("x", 8, 2).alias("c")).collect()
    assert [str(r.w) for r in vals[:2]] == ["152", "-3"] and vals[2].c is None
    mean = spark.createDataFrame([(Decimal("15.5"), 4)], "s decimal(38,9), n long").select(
        truncated_mean(F.col("s"), F.col("n")).alias("m")).first().m
    assert float(mean) == 3.8


def test_time_parts(spark):
    df = spark.createDataFrame([(1541105830796, 38)], "ts long, s long")
    r = df.select(
        epoch_ms_to_second("ts").alias("t"),
        weekday_number(epoch_ms_to_second("ts")).alias("wd"),
        weekday_name(epoch_ms_to_second("ts")).alias("name"),
        hash_key(F.col("s"), epoch_ms_to_second("ts")).alias("h"),
        hash_key(F.lit(None).cast("long"), epoch_ms_to_second("ts")).alias("none"),
    ).first()
    assert str(r.t) == "2018-11-01 20:57:10" and r.wd == "4" and r.name == "Thursday"
    assert r.h == "87f90d1c720fc951da3ad45570d70cf9" and r.none is None


def test_row_numbers_top_k_and_upsert(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    numbered = number_rows(df, ["v"], "pos").collect()
    assert sorted((r.v, r.pos) for r in numbered) == [(i, i + 1) for i in range(5000)]
    groups = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.col("id").alias("x"))
    for salt in (None, "x"):
        top = top_k_per_group(groups, ["g"], [F.desc("x")], 2, salt_column=salt).collect()
        assert sorted((r.g, r.rank, r.x) for r in top) == [
            (0, 1, 2997), (0, 2, 2994), (1, 1, 2998), (1, 2, 2995), (2, 1, 2999), (2, 2, 2996)]
    stored = spark.createDataFrame([("a", 1, "old"), ("b", 2, "keep")], "k string, n int, v string")
    incoming = spark.createDataFrame([("a", 1, "new"), ("c", 3, "add")], "k string, n int, v string")
    merged = {(r.k, r.n): r.v for r in upsert_by_key(stored, incoming, ["k", "n"]).collect()}
    assert merged == {("a", 1): "new", ("b", 2): "keep", ("c", 3): "add"}
    again = {(r.k, r.n): r.v for r in upsert_by_key(
        upsert_by_key(stored, incoming, ["k", "n"]), incoming, ["k", "n"]).collect()}
    assert again == merged
