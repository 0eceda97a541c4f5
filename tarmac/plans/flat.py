"""One flat table for dashboards: each flight with everything the star schema knows of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import strip
from tarmac.operators.relational import sent_if_small
from tarmac.plans.sqlparts import strip as sql_strip
from tarmac.plans.sqlparts import with_star
from tarmac.plans.warehouse import build_star, compared_inputs, dim_survey_from, with_movements
from tarmac.session import shared_scratch
from tarmac.sources.store import publish_lake

FLAT_FOLDER = "vlucht_plat"
FLAT_COLUMNS = ["vluchtid", "vluchtnr", "airline", "airport", "country", "merk", "type", "capaciteit", "bezetting",
                "aankomsttijd", "vertrektijd", "tg", "operatie", "faciliteiten", "shops"]


def flat_flights_from(
    fact: DataFrame, airlines: DataFrame, airports: DataFrame, aircraft: DataFrame, weather: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Every fact row with its airline, destination, aircraft, weather day and surveys; nulls where none matches.

    A key that stands on several rows of a dimension gives one row per combination. Aircraft
    codes match without the blanks around them, all other keys as exact text.
    """
    flights = with_movements(fact, surveys.select("vluchtid", "operatie", "faciliteiten", "shops"))
    return (
        flights.withColumn("_plane", strip("vliegtuigcode"))
        .join(airlines.select(F.col("iata").alias("maatschappij_id"), F.col("name").alias("airline")), "maatschappij_id", "left")
        .join(airports.select(F.col("iata").alias("dest_luchthaven_id"), "airport", "country"), "dest_luchthaven_id", "left")
        .join(aircraft.select(strip("vliegtuigcode").alias("_plane"), "merk", "type", "capaciteit"), "_plane", "left")
        .join(weather.select(F.col("datum").alias("weer_id"), "tg"), "weer_id", "left")
        .select(*FLAT_COLUMNS)
    )


def publish_flat_flights(spark: SparkSession, lake_root: str) -> DataFrame:
    """Build the flat table from the lake's six folders and replace its own folder there; the rows read back."""
    fact, *dimensions, surveys = [
        spark.read.parquet(f"{lake_root.rstrip('/')}/{n}") for n in ("vlucht", "maatschappij", "luchthaven", "vliegtuig", "weer", "klant")]
    flat = flat_flights_from(fact, *[sent_if_small(d) for d in dimensions], surveys)
    return spark.read.parquet(publish_lake(spark, {FLAT_FOLDER: flat}, lake_root)[FLAT_FOLDER])


def job_flat_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from the exports into a fresh lake, then its flat table."""
    lake = shared_scratch(spark, "lake")
    cleansed = compared_inputs(spark, source_dir)
    star = build_star(cleansed)
    # The surveys are chosen by the fact, which is read back for them instead of built twice.
    fact = spark.read.parquet(publish_lake(spark, {"vlucht": star.vlucht_fct}, lake)["vlucht"])
    publish_lake(spark, {
        "maatschappij": star.maatschappij_dim, "luchthaven": star.luchthaven_dim, "vliegtuig": star.vliegtuig_dim,
        "weer": star.weer_dim, "klant": dim_survey_from(cleansed["klant"], fact),
    }, lake)
    return publish_flat_flights(spark, lake)


# Reference SQL (DuckDB, over the raw exports registered as views) ---------------------

FLAT_FLIGHTS_SQL = with_star(
    "SELECT v.vluchtid, v.vluchtnr, m.name AS airline, l.airport, l.country, a.merk, a.type, a.capaciteit, v.bezetting, "
    "v.aankomsttijd, v.vertrektijd, w.tg, k.operatie, k.faciliteiten, k.shops FROM vlucht_fct v "
    "LEFT JOIN dim_airline m ON v.maatschappij_id = m.iata LEFT JOIN dim_airport l ON v.dest_luchthaven_id = l.iata "
    "LEFT JOIN dim_aircraft a ON " + sql_strip("v.vliegtuigcode") + " = " + sql_strip("a.vliegtuigcode")
    + " LEFT JOIN dim_weather w ON v.weer_id = w.datum LEFT JOIN klant_dim k ON v.vluchtid = k.vluchtid"
)
