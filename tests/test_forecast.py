"""The occupancy forecast learns planted structure and beats a mean-only baseline on held-out rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tarmac.plans import forecast
from tarmac.plans.forecast import WEATHER_FEATURES, daily_weather, train


def invented_flights(spark, n, seed):
    # Made-up flights whose occupancy depends on airline, hour and the day's temperature.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        airline = rng.choice(["AA", "BB", "CC", "DD"])
        dest = rng.choice(["XXX", "YYY", "ZZZ"])
        hour = rng.randrange(5, 23)
        day = f"2014-01-{rng.randrange(1, 29):02d}"
        occupancy = 100 + (80 if airline == "AA" else 0) + (40 if hour >= 15 else 0) + int(day[-2:]) + rng.gauss(0, 10)
        rows.append((f"{seed}-{i}", airline, dest, day, hour, float(occupancy)))
    return spark.createDataFrame(rows, "vluchtid string, maatschappij_id string, destcode string, datum string, "
                                       "hour int, label double")


def invented_weather(spark):
    rows = []
    for d in range(1, 29):
        values = {c: str(d * 3) if c == "tg" else "1" for c in WEATHER_FEATURES}
        rows.append(tuple([f"2014-01-{d:02d}"] + [values[c] for c in WEATHER_FEATURES]))
    return spark.createDataFrame(rows, "datum string, " + ", ".join(f"{c} string" for c in WEATHER_FEATURES))


def test_forecast_beats_the_mean_on_held_out_flights(spark):
    training = invented_flights(spark, 3000, 1)
    held_out = invented_flights(spark, 600, 2)
    model = train(training, daily_weather(invented_weather(spark)), max_iter=30, max_depth=4, min_per_leaf=20)
    scored = model.predict(held_out)
    err = F.col("forecast_occupancy") - F.col("label")
    base = F.lit(model.encodings.overall) - F.col("label")
    rmse, baseline = scored.agg(F.sqrt(F.avg(err * err)), F.sqrt(F.avg(base * base))).first()
    assert scored.count() == 600
    assert rmse < 0.5 * baseline


def test_unknown_codes_and_days_still_get_a_forecast(spark):
    model = train(invented_flights(spark, 1000, 3), daily_weather(invented_weather(spark)), max_iter=5)
    unseen = spark.createDataFrame([("n1", "QQ", "NEW", "2015-06-01", 9, 0.0), ("n2", None, None, None, None, 0.0)],
                                   "vluchtid string, maatschappij_id string, destcode string, datum string, "
                                   "hour int, label double")
    got = [r["forecast_occupancy"] for r in model.predict(unseen).collect()]
    assert len(got) == 2 and all(g is not None for g in got)


def test_forecast_covers_every_scheduled_flight(spark, data_root):
    import os

    from tarmac.plans.cleanse import cleansed_table
    from tarmac.plans.forecast import forecast_accuracy, forecast_occupancy, scheduled_flights

    sf = os.path.join(data_root, "sf0.01")
    forecast = forecast_occupancy(spark, sf)
    scheduled = scheduled_flights(cleansed_table(spark, sf, "vlucht"), cleansed_table(spark, sf, "maatschappijen"),
                                  cleansed_table(spark, sf, "planning"))
    assert forecast.count() == scheduled.count()
    assert forecast.filter(F.col("forecast_occupancy").isNull()).count() == 0
    accuracy = forecast_accuracy(spark, sf).first()
    assert accuracy["rmse"] <= 1.02 * accuracy["baseline_rmse"]


def test_many_examples_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(forecast, "EXAMPLES_PER_TASK", 10)
    features = ["cast(id as double) " + f for f in forecast.FEATURES]
    data = spark.range(0, 95, 1, 1).selectExpr("cast(id as string) vluchtid", "1.0 label", *features)
    dealt = forecast.spread_examples(data, 95)
    assert dealt.rdd.getNumPartitions() == 10 and dealt.count() == 95


def test_a_task_never_holds_more_than_some_hundred_thousand_examples(spark):
    features = ["cast(id as double) " + f for f in forecast.FEATURES]
    data = spark.range(0, 900_000, 1, 1).selectExpr("cast(id as string) vluchtid", "1.0 label", *features)
    sizes = forecast.spread_examples(data, 900_000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 900_000 and max(r["count"] for r in sizes) < 250_000
