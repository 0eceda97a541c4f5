"""Column expressions: NA tokens, stripping, strict and lenient parsing."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tarmac.functions import casts, text


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_null_tokens_are_whole_cell_and_case_sensitive(spark):
    values = ["", "n/a", "N/A", "NULL", "nan", "\\N", " n/a", "na", "Null", "  ", "x"]
    got = [r[0] for r in one_column(spark, values).select(text.null_tokens("v")).collect()]
    assert got == [None, None, None, None, None, "\\N", " n/a", "na", "Null", "  ", "x"]


def test_strip_removes_any_white_space_at_both_ends(spark):
    values = [" AB ", "\tAB\t", " AB ", "A B", None, "   "]
    got = [r[0] for r in one_column(spark, values).select(text.strip("v")).collect()]
    assert got == ["AB", "AB", "AB", "A B", None, ""]


def test_rtrim_keeps_leading_blanks(spark):
    got = one_column(spark, ["  12 "]).select(text.rtrim_spaces("v")).first()[0]
    assert got == "  12"


def test_score_rounds_half_up_and_overflows_above_9_9(spark):
    values = ["7.25", "7.5", "9.94", "9.96", "10", "10.0", "x", None]
    got = [r[0] for r in one_column(spark, values).select(casts.decimal_or_null("v", 2, 1)).collect()]
    assert got == [decimal.Decimal("7.3"), decimal.Decimal("7.5"), decimal.Decimal("9.9"), None, None, None, None, None]


def test_twelve_hour_clock(spark):
    values = ["2:10 PM", "12:05 AM", "12:00 PM", "11:59 pm", "1:00 AM", "25:99 PM", "tbd", "0:30 AM", "2:10:30 PM", "2:10PM", None]
    got = [r[0] for r in one_column(spark, values).select(casts.time_of_day_or_null("v")).collect()]
    assert got == ["14:10:00", "00:05:00", "12:00:00", "23:59:00", "01:00:00", None, None, None, None, None, None]


def test_timestamp_rejects_impossible_dates_and_other_formats(spark):
    values = ["2015-02-28 10:11:12", "2015-02-30 10:00:00", "soon", "2015-02-28", "2015-02-28T10:11:12", "2015-01-01 10:00:60"]
    got = [r[0] for r in one_column(spark, values).select(casts.timestamp_or_null("v")).collect()]
    assert got == [dt.datetime(2015, 2, 28, 10, 11, 12), None, None, None, None, None]


def test_plain_number_rejects_suffixes(spark):
    values = [" 180 ", "12.5", "-3", "many", "180+", "1d", "1e3", ".5", None]
    got = [r[0] for r in one_column(spark, values).select(casts.plain_number_or_null("v")).collect()]
    assert got == [180.0, 12.5, -3.0, None, None, None, None, 0.5, None]


def test_smallint_range(spark):
    values = ["32767", "32768", "-5", " 7 ", "7.0", None]
    got = [r[0] for r in one_column(spark, values).select(casts.integer_or_null("v")).collect()]
    assert got == [32767, None, -5, 7, None, None]


def test_strict_cast_fails_only_on_bad_text(spark):
    df = one_column(spark, ["12", None])
    ok = df.select(casts.strict("v", casts.integer_or_null("v"), "smallint", "t.v")).collect()
    assert [r[0] for r in ok] == [12, None]
    bad = one_column(spark, ["12", "many"]).select(casts.strict("v", casts.integer_or_null("v"), "smallint", "t.v"))
    with pytest.raises(Exception, match="not a valid smallint"):
        bad.collect()


def test_required_cast_fails_on_null(spark):
    df = one_column(spark, ["12", None]).select(casts.required("v", casts.integer_or_null("v"), "smallint", "t.v"))
    with pytest.raises(Exception, match="not a valid smallint"):
        df.collect()


def test_concat_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(" Acme ", "T1 "), (None, "T1"), ("Acme", None)], "a string, b string")
    got = [r[0] for r in df.select(text.concat_label("a", "b")).collect()]
    assert got == ["Acme - T1", None, None]


def test_date_key_keeps_null(spark):
    df = spark.createDataFrame([(dt.datetime(2014, 1, 2, 23, 59),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(text.date_key(F.col("t"))).collect()] == ["2014-01-02", None]
