"""Delimited exports: header binding, file-order line numbers, Windows-1252 and round trips."""

from __future__ import annotations

import os

import pytest
from tarmac.sources.store import export_csv, read_csv_text, register_lake


def test_snapshots_keep_blanks_quotes_and_backslashes(spark, fresh_dir):
    values = ["  lead", "trail  ", 'say "hi"', "back\\slash", "a,b"]
    export_csv(spark.createDataFrame([(v,) for v in values], "v string").coalesce(1), f"{fresh_dir}/csv")
    assert sorted(r.v for r in read_csv_text(spark, f"{fresh_dir}/csv", ["v"]).collect()) == sorted(values)


def test_registering_leaves_other_tables_alone(spark, fresh_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS lake_foreign_test")
    spark.range(3).write.mode("overwrite").saveAsTable("lake_foreign_test.klant")
    spark.range(5).write.parquet(f"{fresh_dir}/klant")
    with pytest.raises(ValueError, match="not a registration"):
        register_lake(spark, fresh_dir, ["klant"], "lake_foreign_test")
    assert spark.table("lake_foreign_test.klant").count() == 3
