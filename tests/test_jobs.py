"""Stage jobs: failures stop before writing, reruns are idempotent, empty loads keep tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tarmac.plans.tables import TABLE_NAMES
from tarmac.sources.store import TableStore


def copy_exports(spark, source, target, change=None):
    """Parquet exports copied from ``source``, with ``change[name](df)`` applied to some tables."""
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if change and name in change:
            df = change[name](df)
        df.write.parquet(f"{target}/{name}.parquet")
    return target


def test_empty_reload_keeps_the_previous_table(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    store.write("warehouse", "t", spark.createDataFrame([(1,)], "a int"))
    assert store.reload("warehouse", "t", spark.createDataFrame([], "a int")) is False
    assert store.rows("warehouse", "t") == 1


def test_append_binds_columns_by_name(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    store.write("raw", "t", spark.createDataFrame([(1, "a")], "line_no bigint, v string"))
    store.append("raw", "t", spark.createDataFrame([("b", 2)], "v string, line_no bigint"))
    assert sorted(map(tuple, store.read("raw", "t").collect())) == [(1, "a"), (2, "b")]


def test_lake_registration_skips_staging_folders(spark, fresh_dir):
    from tarmac.sources.store import publish_lake, register_lake

    frames = {"kept_folder": spark.createDataFrame([(1,)], "a int"), "staging": spark.createDataFrame([(2,)], "a int")}
    publish_lake(spark, frames, fresh_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS lake_register_test")
    registered = register_lake(spark, fresh_dir, list(frames), "lake_register_test")
    assert registered == ["`lake_register_test`.`kept_folder`"]
    tables = {t.name for t in spark.catalog.listTables("lake_register_test")}
    assert tables == {"kept_folder"}
    assert spark.table("lake_register_test.kept_folder").first()["a"] == 1


def test_a_failing_concurrent_write_is_raised(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    good = spark.createDataFrame([("1",)], "v string")
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("v"))
    with pytest.raises(Exception):
        store.write_many([("raw", "good", good), ("raw", "bad", bad)])
    assert store.rows("raw", "good") == 1


def test_stored_tables_are_written_with_the_compact_codec(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    store.write("raw", "days", spark.range(3))
    store.append("raw", "days", spark.range(3))
    files = [f for f in os.listdir(store.path("raw", "days")) if f.startswith("part-")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
