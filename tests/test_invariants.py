"""Invariants: results do not depend on partitioning, and survey numbers are exactly 1..n."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import audits, cleanse, reports, warehouse


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("query", [warehouse.fact_flight, warehouse.dim_survey, cleanse.archived_aankomst,
                                   reports.occupancy_per_airline, audits.duplicate_keys])
def test_results_do_not_depend_on_partitioning(spark, small, query):
    results = []
    for partitions, split_bytes in (("1", "134217728"), ("7", "65536"), ("31", "16384")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            results.append(rows(query(spark, small)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1] == results[2]


def test_survey_numbers_are_one_to_n_in_file_order(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    survey = warehouse.dim_survey(spark, sf)
    stats = survey.agg(F.count(F.lit(1)), F.countDistinct("customer_id"), F.min("customer_id"),
                       F.max("customer_id")).first()
    n = stats[0]
    assert n > 0 and stats[1] == n and stats[2] == 1 and stats[3] == n
    kept = cleanse.cleansed_klant(spark, sf).select("line_no", "vluchtid")
    numbered = survey.join(kept, on="vluchtid").select("customer_id", "line_no").distinct()
    ordered = [r["customer_id"] for r in numbered.orderBy("line_no").collect()]
    assert ordered == sorted(ordered)


def test_kept_plus_archived_is_the_input(spark, small):
    for name in ("aankomst", "vertrek", "klant", "planning", "luchthavens", "maatschappijen", "vliegtuig", "weer"):
        kept = cleanse.cleansed_table(spark, small, name).select("line_no")
        gone = cleanse.archived_table(spark, small, name).select("line_no")
        raw = spark.read.parquet(f"{small}/{name}.parquet").select("line_no")
        both = kept.unionByName(gone)
        assert both.count() == raw.count() and both.exceptAll(raw).count() == 0, name
