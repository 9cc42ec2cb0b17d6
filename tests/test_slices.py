from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.sources.slices import SliceTable


@pytest.fixture
def table(spark, tmp_path):
    return SliceTable(spark, str(tmp_path / "t"), StructType.fromDDL("day int, value string"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def put(table, rows, slices=None, **options):
    spark = table.spark
    covered = spark.createDataFrame([(s,) for s in slices], "slice int") if slices else None
    table.replace(spark.createDataFrame(rows, table.schema), F.col("day"), covered, **options)


def files_below(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if p.is_file()}


def test_a_slice_is_replaced_and_all_other_files_stay(table, tmp_path):
    assert table.read().count() == 0
    put(table, [(1, "a"), (1, "a"), (2, "b"), (3, None)])
    before, old = files_below(tmp_path), table.read()
    put(table, [(2, "new")])
    assert before.items() <= files_below(tmp_path).items()
    after = table.read()
    assert rows_of(after) == [(1, "a"), (1, "a"), (2, "new"), (3, None)]
    assert rows_of(after.exceptAll(old)) == [(2, "new")] and rows_of(old.exceptAll(after)) == [(2, "b")]
    put(table, [], slices=[1])
    assert rows_of(table.read()) == [(2, "new"), (3, None)] and rows_of(table.read("2")) == [(2, "new")]
    assert table.unused_parts().count() == 0  # the first part still holds day 3
    put(table, [], slices=[3])
    assert table.unused_parts().count() == 1


def test_an_unfinished_change_counts_for_nothing(table, tmp_path, monkeypatch):
    put(table, [(1, "a")])

    def stopped(_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table._write(table.spark.createDataFrame([(1, "lost", "1", "all")], "day int, value string, slice string, files string"), stopped)
    assert rows_of(table.read()) == [(1, "a")]


def test_loads_at_the_same_time(table):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda day: put(table, [(day, "x")] * 3), range(8)))
    assert rows_of(table.read()) == [(day, "x") for day in range(8) for _ in range(3)]


def test_merging_keeps_rows_readers_and_newer_loads(table, tmp_path):
    put(table, [(day, f"v{day}") for day in range(40)] * 2, apart=True)

    def tens(day):
        return F.floor(day.cast("int") / 10)

    before, reader = rows_of(table.read()), table.read()
    assert {(r["group"], r.slices, r.files, r.rows) for r in table.files(tens).collect()} == {(str(g), 10, 10, 20) for g in range(4)}
    table.merge(tens)
    assert {(r["group"], r.slices, r.files, r.rows) for r in table.files(tens).collect()} == {(str(g), 10, 1, 20) for g in range(4)}
    assert rows_of(table.read()) == rows_of(reader) == before
    written = files_below(tmp_path)
    table.merge(tens)
    assert files_below(tmp_path) == written
    put(table, [(3, "again")])
    table.merge(tens)
    assert rows_of(table.read("3")) == [(3, "again")] and table.read().count() == 79
    assert {r["group"]: r.files for r in table.files(tens).collect()} == {str(g): 1 for g in range(4)}


def test_a_load_during_a_merge_wins(table, monkeypatch):
    put(table, [(1, "old"), (2, "old")], apart=True)
    write = SliceTable._write

    def load_first(self, rows, entries):
        monkeypatch.setattr(SliceTable, "_write", write)
        put(self, [(1, "new"), (3, "new")])
        write(self, rows, entries)

    monkeypatch.setattr(SliceTable, "_write", load_first)
    table.merge(lambda _: F.lit("all"))
    assert rows_of(table.read()) == [(1, "new"), (2, "old"), (3, "new")]


def test_merging_looks_up_the_small_files_once(table, monkeypatch):
    put(table, [(day, "a") for day in range(5)], apart=True)
    [small], looked_up, parquet = [r.part for r in table.slices().select("part").distinct().collect()], [], DataFrameReader.parquet

    def noted(self, *paths, **options):
        looked_up.extend(paths)
        return parquet(self, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", noted)
    table.merge(lambda _: F.lit("all"))
    assert looked_up.count(f"{table.root}/data/part={small}") == 1
    assert rows_of(table.read()) == [(day, "a") for day in range(5)]
