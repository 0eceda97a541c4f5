"""Integrity checks and dense numbering, compared with brute force on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators.integrity import (
    IntegrityError,
    check_foreign_key,
    check_primary_key,
    check_unique,
    check_widths,
    dense_number,
    pad_fixed_width,
    profile_columns,
    raise_if_any,
    require_columns,
)


def test_widths_count_characters_after_trailing_blanks(spark):
    df = spark.createDataFrame([("é" * 3,), ("abcd  ",), ("abcde",), (None,), ("  abcd",)], "c string")
    rows = check_widths(df, "raw", "t", {"c": 4}).collect()
    assert [(r["column_name"], r["width"], r["violations"], r["max_length"]) for r in rows] == [("c", 4, 2, 6)]


def test_primary_key_reports_nulls_and_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = sorted((r["key_value"] or "", r["rows"]) for r in check_primary_key(df, "k", "t").collect())
    assert got == [("", 1), ("a", 2)]


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), (" a",), (None,), (None,)], "k string")
    assert check_unique(df, "k", "t").count() == 0


def test_foreign_key_ignores_null_children(spark):
    child = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("y",), (None,)], "p string")
    got = [(r["key_value"], r["rows"]) for r in check_foreign_key(child, "k", parent, "p", "c.k").collect()]
    assert got == [("x", 2)]


def test_raise_if_any(spark):
    raise_if_any(spark.createDataFrame([], "k string"), "nothing")
    with pytest.raises(IntegrityError, match="keys"):
        raise_if_any(spark.createDataFrame([("a",)], "k string"), "keys")


def test_require_columns_names_the_missing_one(spark):
    with pytest.raises(KeyError, match="iata"):
        require_columns(spark.createDataFrame([], "icao string"), ["iata"], "the type input")


@pytest.mark.parametrize("bucket_width", [1, 3, 1 << 20])
def test_dense_number_is_gapless_in_order(spark, bucket_width):
    lines = [5, 6, 9, 17, 18, 40, 41, 42, 99, 1000]
    df = spark.createDataFrame([(n, f"r{n}") for n in lines], "line_no bigint, v string").repartition(4)
    got = sorted((r["line_no"], r["customer_id"]) for r in dense_number(df, "line_no", "customer_id", bucket_width).collect())
    assert got == [(n, i + 1) for i, n in enumerate(lines)]


def test_pad_fixed_width(spark):
    df = spark.createDataFrame([("ab",), (None,)], "c string")
    assert [r[0] for r in pad_fixed_width(df, {"c": 4}).collect()] == ["ab  ", None]


def test_profile_counts_non_null(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    got = sorted(tuple(r) for r in profile_columns({"t": df}).collect())
    assert got == [("t", "a", "int", 2, 2), ("t", "b", "string", 1, 2)]


def test_dense_number_on_larger_input_matches_row_number(spark):
    df = spark.range(0, 50000, 3).select(F.col("id").alias("line_no"))
    numbered = dense_number(df, "line_no", "n", bucket_width=1000)
    bad = numbered.filter(F.col("n") != F.col("line_no") / 3 + 1).count()
    assert bad == 0 and numbered.count() == df.count()
