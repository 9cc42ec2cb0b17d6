import pytest


def test_csv_keeps_quotes_spaces_blanks_and_nulls(spark, tmp_path):
    # Made-up awkward values: embedded quotes, surrounding spaces, blank and NULL.
    rows = [(' a "b" ', "", None), ("x,y", "  ", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    from encore.sources.sinks import read_csv_quoted, write_csv_quoted

    write_csv_quoted(df, str(tmp_path / "t"))
    back = read_csv_quoted(spark, str(tmp_path / "t"), "a string, b string, c string").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


def test_quoted_extract_keeps_line_breaks_and_marker_like_text(spark, tmp_path):
    from encore.sources.sinks import read_csv_quoted, write_csv_quoted

    rows = [(1, "a\nb"), (2, "\\N"), (3, None), (4, ""), (5, '"q", \\\\x'), (6, " s \r\n"), (7, "\\")]
    write_csv_quoted(spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in read_csv_quoted(spark, str(tmp_path / "csv"), "id int, text string").collect()) == rows
