"""Forecast arrival occupancy for scheduled flights.

The model learns occupancy from the flights that actually arrived: airline and
destination (as smoothed mean occupancies, so thousands of codes cost two numbers
each), weekday, month and hour of arrival, and that day's weather. A gradient-boosted
tree ensemble (Spark ML, trained on the executors) maps these to occupancy.

Scale notes: the two code encodings are one partially aggregated ``groupBy`` each (a
hot airline is folded map-side) and hold one row per code, so they join back without
a second shuffle of the flights. Weather is one row per day. Scheduled flights get the
same features from their flight date and their schedule line's planned hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.casts import date_or_null, integer_or_null
from tarmac.plans.cleanse import cleansed_table
from tarmac.plans.warehouse import accepted_flights, stored_star_from_exports

# Daily weather measures used as features (tenths of degrees, mm, m/s, hours, octants, %, hPa).
WEATHER_FEATURES = ("tg", "tn", "tx", "rh", "dr", "fg", "fhx", "sq", "ng", "ug", "pg", "vvn")
CALENDAR_FEATURES = ("weekday", "month", "hour")
ENCODED_FEATURES = ("airline_mean", "dest_mean", "airline_flights", "dest_flights")
FEATURES = ENCODED_FEATURES + CALENDAR_FEATURES + WEATHER_FEATURES
# Stands for a missing measure or date: far below any real value, so trees split it apart.
MISSING = -1.0e6
FORECAST_COLUMNS = ["vluchtid", "vluchtnr", "maatschappij_id", "destcode", "datum", "plan_hour", "forecast_occupancy",
                    "actual_occupancy"]


def daily_weather(weather_dim: DataFrame) -> DataFrame:
    """One row per valid day with numeric weather measures; repeated days are averaged."""
    measures = [integer_or_null(c, "int").cast("double").alias(c) for c in WEATHER_FEATURES]
    rows = weather_dim.filter(F.col("datum").isNotNull()).select("datum", *measures)
    return rows.groupBy("datum").agg(*[F.avg(c).alias(c) for c in WEATHER_FEATURES])


def arrived_flights(fact_cases: DataFrame) -> DataFrame:
    """Flights with a real arrival row and occupancy: the labelled examples."""
    return fact_cases.filter(F.col("has_arrival") & F.col("bezetting").isNotNull()).select(
        "vluchtid", "maatschappij_id", "destcode",
        F.date_format("aankomsttijd", "yyyy-MM-dd").alias("datum"),
        F.hour("aankomsttijd").alias("hour"),
        F.col("bezetting").cast("double").alias("label"),
    )


FOLDS = 5
#: The tree ensemble keeps its examples unpacked and reads them in every pass, so their number per task is bounded.
EXAMPLES_PER_TASK = 200_000


def _fold(seed: int = 11) -> F.Column:
    return (F.abs(F.xxhash64("vluchtid", F.lit(seed))) % FOLDS).cast("int")


@dataclass
class Encodings:
    """Smoothed mean occupancy per airline and per destination, learned from examples.

    Rows used to fit the model get out-of-fold means (their own fold left out), so a
    code's mean never contains the row's own label; new rows get the full means.
    """

    totals: dict[str, DataFrame]
    folds: dict[str, DataFrame]
    overall: float
    smoothing: float
    examples: int

    CODES = (("maatschappij_id", "airline"), ("destcode", "dest"))

    @staticmethod
    def learn(examples: DataFrame, smoothing: float = 50.0) -> Encodings:
        overall, rows = examples.agg(F.avg("label"), F.count(F.lit(1))).first()
        stamped = examples.withColumn("_fold", _fold())
        totals, folds = {}, {}
        for column, prefix in Encodings.CODES:
            per_fold = stamped.groupBy(column, "_fold").agg(F.count(F.lit(1)).alias("_nf"), F.sum("label").alias("_sf"))
            folds[prefix] = per_fold
            totals[prefix] = per_fold.groupBy(column).agg(F.sum("_nf").alias("_n"), F.sum("_sf").alias("_s"))
        return Encodings(totals, folds, float(overall or 0.0), smoothing, rows)

    def _features(self, n: F.Column, s: F.Column, total: F.Column, prefix: str) -> list[F.Column]:
        """The smoothed mean of ``s / n`` and the code's total number of flights."""
        n = F.coalesce(n, F.lit(0)).cast("double")
        s = F.coalesce(s, F.lit(0)).cast("double")
        mean = (s + F.lit(self.smoothing * self.overall)) / (n + F.lit(self.smoothing))
        return [mean.alias(f"{prefix}_mean"), F.coalesce(total, F.lit(0)).cast("double").alias(f"{prefix}_flights")]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Full-data means, for rows the model has not seen."""
        out = rows
        for column, prefix in self.CODES:
            out = out.join(self.totals[prefix], on=column, how="left")
            kept = [c for c in out.columns if c not in ("_n", "_s")]
            out = out.select(*kept, *self._features(F.col("_n"), F.col("_s"), F.col("_n"), prefix))
        return out

    def apply_out_of_fold(self, rows: DataFrame) -> DataFrame:
        """Means without each row's own fold, for the rows the model is fitted on."""
        out = rows.withColumn("_fold", _fold())
        for column, prefix in self.CODES:
            out = out.join(self.totals[prefix], on=column, how="left").join(
                self.folds[prefix], on=[column, "_fold"], how="left"
            )
            kept = [c for c in out.columns if c not in ("_n", "_s", "_nf", "_sf")]
            n = F.col("_n") - F.coalesce(F.col("_nf"), F.lit(0))
            s = F.col("_s") - F.coalesce(F.col("_sf"), F.lit(0))
            out = out.select(*kept, *self._features(n, s, F.col("_n"), prefix))
        return out.drop("_fold")


def with_features(rows: DataFrame, weather: DataFrame, encodings: Encodings, out_of_fold: bool = False) -> DataFrame:
    """Add calendar, weather and code features to rows carrying datum, hour and the codes."""
    day = date_or_null("datum")
    dated = rows.withColumn("weekday", F.dayofweek(day).cast("double")).withColumn(
        "month", F.month(day).cast("double")
    ).withColumn("hour", F.col("hour").cast("double"))
    with_weather = dated.join(weather, on="datum", how="left")
    featured = encodings.apply_out_of_fold(with_weather) if out_of_fold else encodings.apply(with_weather)
    return featured.fillna(MISSING, subset=list(CALENDAR_FEATURES + WEATHER_FEATURES))


@dataclass
class OccupancyModel:
    """Fitted encodings, daily weather and tree ensemble that together score flights."""

    encodings: Encodings
    weather: DataFrame
    pipeline: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(with_features(rows, self.weather, self.encodings))
        return scored.withColumnRenamed("prediction", "forecast_occupancy").drop("features")


def spread_examples(data: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` examples with their features, dealt out to tasks of about ``EXAMPLES_PER_TASK``."""
    tasks = -(-rows // EXAMPLES_PER_TASK)
    return data.select("vluchtid", "label", *FEATURES).repartition(tasks, "vluchtid") if tasks > 1 else data


def train(examples: DataFrame, weather: DataFrame, max_iter: int = 20, max_depth: int = 3, seed: int = 7,
          min_per_leaf: int = 200) -> OccupancyModel:
    """Fit encodings and a gradient-boosted tree ensemble on labelled examples."""
    encodings = Encodings.learn(examples)
    data = spread_examples(with_features(examples, weather, encodings, out_of_fold=True), encodings.examples)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                         minInstancesPerNode=min_per_leaf, stepSize=0.1, subsamplingRate=1.0, seed=seed)
    return OccupancyModel(encodings, weather, Pipeline(stages=[assembler, trees]).fit(data))


def scheduled_flights(vlucht: DataFrame, maatschappijen: DataFrame, planning: DataFrame) -> DataFrame:
    """Accepted flights with their schedule line: date from the flight, hour from the plan."""
    flights = accepted_flights(vlucht, maatschappijen).join(
        vlucht.select("line_no", "datum"), on="line_no", how="inner"
    )
    plans = planning.select("vluchtnr", F.substring("plantijd", 1, 2).cast("int").alias("plan_hour"))
    return flights.join(plans, on="vluchtnr", how="inner").select(
        "vluchtid", "vluchtnr", "maatschappij_id", "destcode", "datum", "plan_hour", F.col("plan_hour").alias("hour")
    )


def forecast_from(star, vlucht: DataFrame, maatschappijen: DataFrame, planning: DataFrame) -> DataFrame:
    """Train on every arrived flight and forecast every scheduled flight, with its actual occupancy."""
    weather = daily_weather(star.weer_dim)
    model = train(arrived_flights(star.fact_cases), weather)
    scheduled = scheduled_flights(vlucht, maatschappijen, planning)
    actual = star.fact_cases.filter(F.col("has_arrival")).groupBy("vluchtid").agg(
        F.max("bezetting").alias("actual_occupancy")
    )
    return model.predict(scheduled).join(actual, on="vluchtid", how="left").select(*FORECAST_COLUMNS)


def holdout_accuracy(star, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on most arrived flights and score the held-out rest against a mean-only baseline.

    Flights are assigned to the held-out set by a hash of their id, so the split is the
    same on every run and every cluster. Returns one row: train_rows, test_rows,
    rmse, mae, baseline_rmse and baseline_mae.
    """
    examples = arrived_flights(star.fact_cases)
    bucket = F.abs(F.xxhash64("vluchtid", F.lit(seed))) % 1000
    held = bucket < int(test_share * 1000)
    training, test = examples.filter(~held), examples.filter(held)
    weather = daily_weather(star.weer_dim)
    model = train(training, weather, seed=seed)
    scored = model.predict(test)
    err = F.col("forecast_occupancy") - F.col("label")
    base = F.lit(model.encodings.overall) - F.col("label")
    return scored.agg(
        F.lit(training.count()).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.avg(F.abs(base)).alias("baseline_mae"),
    )


def forecast_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast arrival occupancy for every scheduled flight, trained on all arrived flights."""
    star = stored_star_from_exports(spark, source_dir)
    return forecast_from(
        star, cleansed_table(spark, source_dir, "vlucht"), cleansed_table(spark, source_dir, "maatschappijen"),
        cleansed_table(spark, source_dir, "planning"),
    )


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of the occupancy forecast against a mean-only baseline."""
    return holdout_accuracy(stored_star_from_exports(spark, source_dir))

