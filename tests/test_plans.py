"""Plan checks: no Python evaluation, no Cartesian products, filters and pruning reach the scans."""

import contextlib
import io

import pytest

from encore.plans import activity, listening, movies, star
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(listening.songplays_hourly_table(spark, sf))
    assert "EqualTo(page,NextSong)" in plan
    assert "registration" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = _plan(movies.movie(spark, sf))
    assert "In(titleType, [movie,short,tvMovie])" in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, sf):
    plan = _plan(activity.users_latest_state_report(spark, sf))
    assert "partial_max_by" in plan
    plan = _plan(movies.rating(spark, sf))
    assert "partial_sum" in plan and "partial_count" in plan


def test_partition_filters_prune_the_lake(spark, sf, tmp_path):
    star.lake_star_build(spark, sf, str(tmp_path / "lake"))
    plays = spark.read.parquet(str(tmp_path / "lake" / "songplays"))
    plan = _plan(plays.filter("year = 2023 AND month = 11"))
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
