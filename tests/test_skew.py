"""Hot keys: a key holding a third of the rows, and the null group, never land in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators.integrity import dense_number
from tarmac.operators.quarantine import KeepLastPerKey, Recipe


def partition_sizes(df):
    return df.rdd.glom().map(len).collect()


def test_dedup_spreads_a_hot_key_and_the_null_group(spark):
    n = 60000
    # Made-up arrivals: a third share one flight id, a third have no id, the rest are unique.
    df = spark.range(n).select(
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 3 == 1, F.lit(None))
        .otherwise(F.col("id").cast("string")).alias("vluchtid"),
    ).repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tagged = Recipe((KeepLastPerKey(("vluchtid",)),)).tag(df)
        sizes = partition_sizes(tagged)
        kept = tagged.filter(F.col("_reason").isNull())
        survivors = sorted((r["vluchtid"] or "", r["line_no"]) for r in kept.filter("vluchtid = 'HOT' OR vluchtid IS NULL").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == n
    assert max(sizes) <= 2 * n / len(sizes)
    hot_last = max(i for i in range(n) if i % 3 == 0)
    null_last = max(i for i in range(n) if i % 3 == 1)
    assert survivors == [("", null_last), ("HOT", hot_last)]


def test_dense_numbering_never_gathers_all_rows(spark):
    df = spark.range(0, 200000).select(F.col("id").alias("line_no")).repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = dense_number(df, "line_no", "n", bucket_width=10000)
        sizes = partition_sizes(numbered)
        wrong = numbered.filter(F.col("n") != F.col("line_no") + 1).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert wrong == 0
    assert max(sizes) < 200000 / 2
