"""Approximate distinct counts and quantiles stay within their promised error of exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tarmac.plans.reports import approx_destinations_per_airline_from, approx_occupancy_quantiles_from
from tarmac.plans.warehouse import star_from_exports


def test_distinct_destinations_within_five_percent(spark, data_root):
    fact = star_from_exports(spark, os.path.join(data_root, "sf0.01")).vlucht_fct.cache()
    approx = {r[0]: r[1] for r in approx_destinations_per_airline_from(fact).collect()}
    exact = {r[0]: r[1] for r in fact.groupBy("maatschappij_id").agg(F.countDistinct("destcode")).collect()}
    assert approx.keys() == exact.keys()
    for airline, n in exact.items():
        assert abs(approx[airline] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, data_root):
    fact = star_from_exports(spark, os.path.join(data_root, "sf0.01")).vlucht_fct.cache()
    got = {r["maatschappij_id"]: (r["p50"], r["p90"]) for r in approx_occupancy_quantiles_from(fact).collect()}
    values = {}
    for r in fact.filter(F.col("bezetting").isNotNull()).select("maatschappij_id", "bezetting").collect():
        values.setdefault(r[0], []).append(r[1])
    assert got.keys() == values.keys()
    for airline, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = math.ceil(0.01 * n)
        for q, v in zip((0.5, 0.9), got[airline]):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (airline, v)
            assert min(abs(r - q * n) for r in ranks) <= slack, (airline, q, v)


def test_skewed_quantiles_on_invented_rows(spark):
    # Made-up occupancies: one airline holds most rows, with a long tail of values.
    rows = [("HA", i % 300) for i in range(30000)] + [("XX", 7)] * 5
    df = spark.createDataFrame(rows, "maatschappij_id string, bezetting smallint").withColumn("destcode", F.lit("D"))
    got = {r[0]: (r[1], r[2]) for r in approx_occupancy_quantiles_from(df).collect()}
    assert got["XX"] == (7, 7)
    assert abs(got["HA"][0] - 150) <= 3 and abs(got["HA"][1] - 270) <= 3
