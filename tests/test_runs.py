"""Runs that go on after a stop, publications that are whole or not at all, and fixed-width records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.functions import casts
from tarmac.plans.fixed_width import read_records, with_records, write_records
from tarmac.sources.store import publish_lake, register_lake


def test_a_failed_publication_changes_nothing_and_a_new_root_takes_over(spark, fresh_dir):
    def tables(n: int) -> dict:
        return {"one": spark.range(n), "two": spark.range(2 * n)}

    spark.sql("CREATE DATABASE IF NOT EXISTS lake_turns_test")
    counts = lambda: [spark.table(f"lake_turns_test.{t}").count() for t in ("one", "two")]
    old, new = f"{fresh_dir}/old", f"{fresh_dir}/new it's"
    register_lake(spark, old, list(publish_lake(spark, tables(3), old)), "lake_turns_test")
    broken = tables(5) | {"two": spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))}
    with pytest.raises(Exception, match="stop"):
        publish_lake(spark, broken, old)
    assert counts() == [3, 6]
    register_lake(spark, new, list(publish_lake(spark, tables(4), new)), "lake_turns_test")
    assert counts() == [4, 8] and spark.read.parquet(f"{old}/one").count() == 3
    register_lake(spark, new, list(publish_lake(spark, tables(7), new)), "lake_turns_test")
    assert counts() == [7, 14]


def test_records_read_back_by_position(spark, fresh_dir):
    widths = {"a": 3, "b": 5}
    rows = [("ab ", "x\ny"), (None, "é漢"), ("abc   ", None), ("  c", "12345"), ("abcd", "1"), ("a", "123456")]
    df = with_records(spark.createDataFrame(rows, "a string, b string"), widths)
    assert [(r.record, r.too_long) for r in df.collect()] == [
        ("ab x\ny  ", None), ("   é漢   ", None), ("abc     ", None), ("  c12345", None), (None, "a"), (None, "b")]
    write_records(df, f"{fresh_dir}/records")
    want = {("ab", "x\ny"), (None, "é漢"), ("abc", None), ("  c", "12345")}
    assert set(map(tuple, read_records(spark, f"{fresh_dir}/records", widths).collect())) == want


def test_a_line_feed_at_the_end_is_no_part_of_a_time(spark):
    row = spark.createDataFrame([("2:10 PM\n", "2015-01-01 10:00:00\n", "2015-01-01\n")], "a string, b string, c string").select(
        casts.time_of_day_or_null("a"), casts.timestamp_or_null("b"), casts.date_or_null("c")).first()
    assert tuple(row) == (None, None, None)
