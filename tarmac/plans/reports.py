"""Reports over the star schema: the three dashboard reports and operational analytics.

Every report pre-aggregates the fact on its join key before joining a dimension, so
only one partial-aggregate row per key and task crosses the shuffle, and a hot key
(one airline holding a tenth of all flights) is folded map-side. Counting per key and
then summing per label gives exactly the counts of the plain join, dimension keys that
repeat included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import concat_label, strip
from tarmac.operators.relational import ranked
from tarmac.plans.cleanse import cleansed_table
from tarmac.plans.sqlparts import strip as sql_strip
from tarmac.plans.sqlparts import with_layers, with_star
from tarmac.plans.warehouse import Star, star_from_exports, stored_star_from_exports


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count)


# Report 1 ------------------------------------------------------------------------------

def flights_per_country_order() -> list[Column]:
    """Most flights first, ties by country with null last."""
    return [F.desc("flight_count"), F.asc_nulls_last("country")]


def flights_per_country_from(fact: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Report 1: fact flights per destination country, counted per code before the airport join."""
    per_code = (
        fact.filter(F.col("dest_luchthaven_id").isNotNull())
        .groupBy("dest_luchthaven_id")
        .agg(F.count("dest_luchthaven_id").alias("_n"))
    )
    joined = per_code.join(airport_dim, per_code["dest_luchthaven_id"] == airport_dim["iata"], "inner")
    return (
        joined.groupBy("country")
        .agg(F.sum("_n").cast("bigint").alias("flight_count"))
        .orderBy(*flights_per_country_order())
    )


# Report 2 ------------------------------------------------------------------------------

def occupancy_per_airline_order() -> list[Column]:
    """Highest average first (nulls last), ties by name."""
    return [F.desc_nulls_last("avg_occupancy"), F.asc_nulls_last("name")]


def occupancy_per_airline_from(fact: DataFrame, airline_dim: DataFrame) -> DataFrame:
    """Report 2: mean occupancy per airline name, from per-code sums and counts."""
    per_code = fact.groupBy("maatschappij_id").agg(
        F.sum("bezetting").alias("_sum"), F.count("bezetting").alias("_n")
    )
    joined = per_code.join(airline_dim, per_code["maatschappij_id"] == airline_dim["iata"], "inner")
    return (
        joined.groupBy("name")
        .agg(_mean(F.sum("_sum"), F.sum("_n")).alias("avg_occupancy"))
        .orderBy(*occupancy_per_airline_order())
    )


# Report 3 ------------------------------------------------------------------------------

def flights_per_type_order() -> list[Column]:
    """Most flights first, ties by label with null last."""
    return [F.desc("flight_count"), F.asc_nulls_last("merk_vliegtuigtype")]


def flights_per_aircraft_type_from(fact: DataFrame, aircraft_dim: DataFrame) -> DataFrame:
    """Report 3: flights per make and type label, joined on trimmed aircraft codes."""
    per_code = fact.groupBy(F.trim("vliegtuigcode").alias("_code")).agg(F.count("vluchtid").alias("_n"))
    aircraft = aircraft_dim.select(
        F.trim("vliegtuigcode").alias("_code"),
        concat_label("merk", "vliegtuigtype").alias("merk_vliegtuigtype"),
    )
    joined = per_code.filter(F.col("_code").isNotNull()).join(aircraft, on="_code", how="inner")
    return (
        joined.groupBy("merk_vliegtuigtype")
        .agg(F.sum("_n").cast("bigint").alias("flight_count"))
        .orderBy(*flights_per_type_order())
    )


def report_top5_from(star: Star, k: int = 5) -> DataFrame:
    """The first ``k`` rows of each report in its own order, as a dashboard shows them."""
    r1 = ranked(flights_per_country_from(star.vlucht_fct, star.luchthaven_dim), flights_per_country_order(), k)
    r2 = ranked(occupancy_per_airline_from(star.vlucht_fct, star.maatschappij_dim), occupancy_per_airline_order(), k)
    r3 = ranked(flights_per_aircraft_type_from(star.vlucht_fct, star.vliegtuig_dim), flights_per_type_order(), k)
    return (
        r1.select(F.lit("flights_per_country").alias("report"), "position", F.col("country").alias("label"),
                  F.col("flight_count").cast("double").alias("value"))
        .unionByName(r2.select(F.lit("occupancy_per_airline").alias("report"), "position",
                               F.col("name").alias("label"), F.col("avg_occupancy").alias("value")))
        .unionByName(r3.select(F.lit("flights_per_aircraft_type").alias("report"), "position",
                               F.col("merk_vliegtuigtype").alias("label"),
                               F.col("flight_count").cast("double").alias("value")))
    )


def dashboard_reports_from(fact: DataFrame, airport_dim, airline_dim, aircraft_dim) -> DataFrame:
    """All rows of the three reports as (report, label, value)."""
    r1 = flights_per_country_from(fact, airport_dim)
    r2 = occupancy_per_airline_from(fact, airline_dim)
    r3 = flights_per_aircraft_type_from(fact, aircraft_dim)
    return (
        r1.select(F.lit("flights_per_country").alias("report"), F.col("country").alias("label"),
                  F.col("flight_count").cast("double").alias("value"))
        .unionByName(r2.select(F.lit("occupancy_per_airline").alias("report"), F.col("name").alias("label"),
                               F.col("avg_occupancy").alias("value")))
        .unionByName(r3.select(F.lit("flights_per_aircraft_type").alias("report"),
                               F.col("merk_vliegtuigtype").alias("label"),
                               F.col("flight_count").cast("double").alias("value")))
    )


# The three reports over the published lake tables. Flights are counted per key before they
# meet a dimension, so that each join has one row a key.
DASHBOARD_SQL = """
WITH to_airport AS (
    SELECT dest_luchthaven_id AS iata, count(*) AS flights FROM {lake}vlucht GROUP BY dest_luchthaven_id
), by_airline AS (
    SELECT maatschappij_id AS iata, sum(bezetting) AS seats, count(bezetting) AS known FROM {lake}vlucht GROUP BY maatschappij_id
), by_aircraft AS (
    SELECT trim(vliegtuigcode) AS code, count(vluchtid) AS flights FROM {lake}vlucht GROUP BY trim(vliegtuigcode)
)
SELECT 'flights_per_country' AS report, country AS label, CAST(sum(flights) AS DOUBLE) AS value
FROM to_airport JOIN {lake}luchthaven USING (iata) GROUP BY country
UNION ALL
SELECT 'occupancy_per_airline', name, CAST(sum(seats) AS DOUBLE) / nullif(sum(known), 0)
FROM by_airline JOIN {lake}maatschappij USING (iata) GROUP BY name
UNION ALL
SELECT 'flights_per_aircraft_type', concat(trim(merk), ' - ', trim(vliegtuigtype)) AS label, CAST(sum(flights) AS DOUBLE)
FROM by_aircraft JOIN {lake}vliegtuig ON code = trim({lake}vliegtuig.vliegtuigcode) GROUP BY label
"""


def query_lake(spark: SparkSession, sql: str, database: str | None = None) -> DataFrame:
    """Run SQL over the registered lake tables; ``{lake}`` before a table's name stands for their database."""
    return spark.sql(sql.replace("{lake}", f"`{database}`." if database else ""))


# Analytics -----------------------------------------------------------------------------


def flights_per_day_from(fact: DataFrame) -> DataFrame:
    """Flights and mean occupancy per calendar day of the (filled) arrival time."""
    return (
        fact.filter(F.col("aankomsttijd").isNotNull())
        .groupBy(F.to_date("aankomsttijd").alias("day"))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(F.col("bezetting").cast("double")).alias("avg_occupancy"))
    )


def occupancy_per_destination_from(fact: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Flights and mean occupancy per destination airport found in the airport dimension."""
    per_code = (
        fact.filter(F.col("dest_luchthaven_id").isNotNull())
        .groupBy("dest_luchthaven_id")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("bezetting").alias("_sum"), F.count("bezetting").alias("_n"))
    )
    joined = per_code.join(airport_dim, per_code["dest_luchthaven_id"] == airport_dim["iata"], "inner")
    return joined.select(
        "iata", "airport", "country", F.col("flights").cast("bigint").alias("flights"),
        _mean(F.col("_sum"), F.col("_n")).alias("avg_occupancy"),
    )


def survey_scores_per_airline_from(survey: DataFrame, fact: DataFrame, airline_dim: DataFrame) -> DataFrame:
    """Survey count and mean scores per airline, surveys joined to flights then airlines."""
    flights = fact.select("vluchtid", "maatschappij_id")
    per_code = (
        survey.join(flights, on="vluchtid", how="inner")
        .groupBy("maatschappij_id")
        .agg(
            F.count(F.lit(1)).alias("surveys"),
            *[agg for s in ("operatie", "faciliteiten", "shops")
              for agg in (F.sum(F.col(s).cast("double")).alias(f"_s_{s}"), F.count(s).alias(f"_n_{s}"))],
        )
    )
    joined = per_code.join(airline_dim, per_code["maatschappij_id"] == airline_dim["iata"], "inner")
    return joined.groupBy("iata", "name").agg(
        F.sum("surveys").cast("bigint").alias("surveys"),
        *[_mean(F.sum(f"_s_{s}"), F.sum(f"_n_{s}")).alias(f"avg_{s}") for s in ("operatie", "faciliteiten", "shops")],
    )


def landings_per_runway_from(arrivals: DataFrame, runways: DataFrame) -> DataFrame:
    """Cleansed arrivals per runway row, 0 for runways without arrivals."""
    per_runway = arrivals.filter(F.col("baan").isNotNull()).groupBy(F.col("baan").alias("baannummer")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = runways.join(per_runway, on="baannummer", how="left")
    return joined.select("baannummer", "code", "naam", F.coalesce("_n", F.lit(0)).cast("bigint").alias("landings"))


def arrivals_per_hour_from(arrivals: DataFrame) -> DataFrame:
    """Cleansed arrivals and mean occupancy per clock hour of the arrival time."""
    return arrivals.groupBy(F.hour("aankomsttijd").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg(F.col("bezetting").cast("double")).alias("avg_occupancy")
    )


def airline_fleet_from(aircraft_dim: DataFrame) -> DataFrame:
    """Aircraft, seats and aircraft of unknown capacity per operator code."""
    return aircraft_dim.groupBy("airlinecode").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.sum("capaciteit").alias("seats"),
        (F.count(F.lit(1)) - F.count("capaciteit")).alias("unknown_capacity"),
    )


def arrival_delay_vs_schedule_from(arrivals: DataFrame, flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """Minutes from planned time to actual arrival time of day, wrapped into -720..719."""
    arr = arrivals.select("line_no", strip("vluchtid").alias("vluchtid"), "aankomsttijd")
    fl = flights.select(strip("vluchtid").alias("vluchtid"), "vluchtnr").filter(F.col("vluchtid").isNotNull())
    sched = schedule.select("vluchtnr", "plantijd")
    joined = arr.join(fl, on="vluchtid", how="inner").join(sched, on="vluchtnr", how="inner")
    arr_seconds = F.hour("aankomsttijd") * 3600 + F.minute("aankomsttijd") * 60 + F.second("aankomsttijd")
    plan_seconds = (
        F.substring("plantijd", 1, 2).cast("int") * 3600
        + F.substring("plantijd", 4, 2).cast("int") * 60
        + F.substring("plantijd", 7, 2).cast("int")
    )
    minutes = F.floor((arr_seconds - plan_seconds) / 60).cast("int")
    delay = (F.pmod(minutes + F.lit(720), F.lit(1440)) - F.lit(720)).cast("int")
    return joined.select("line_no", "vluchtid", "vluchtnr", "plantijd", "aankomsttijd", delay.alias("delay_minutes"))


def occupancy_per_weather_day_from(fact: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """Flights and mean occupancy per weather day, with that day's mean temperature."""
    per_day = (
        fact.filter(F.col("weer_id").isNotNull())
        .groupBy("weer_id")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("bezetting").alias("_sum"), F.count("bezetting").alias("_n"))
    )
    weather = weather_dim.select("datum", "tg")
    joined = per_day.join(weather, per_day["weer_id"] == weather["datum"], "inner")
    return joined.select(
        "datum", "tg", F.col("flights").cast("bigint").alias("flights"),
        _mean(F.col("_sum"), F.col("_n")).alias("avg_occupancy"),
    )


def load_factor_per_airline_from(fact: DataFrame, aircraft_dim: DataFrame, airline_dim: DataFrame) -> DataFrame:
    """Mean of occupancy over seat capacity per airline, over flights with a known capacity."""
    per_pair = (
        fact.filter(F.col("bezetting").isNotNull())
        .groupBy("maatschappij_id", "vliegtuigcode")
        .agg(F.sum("bezetting").alias("_sum"), F.count("bezetting").alias("_n"))
    )
    seats = aircraft_dim.select("vliegtuigcode", "capaciteit").filter(F.col("capaciteit") > 0)
    with_seats = per_pair.join(seats, on="vliegtuigcode", how="inner").select(
        "maatschappij_id", "_n", (F.col("_sum").cast("double") / F.col("capaciteit")).alias("_lf_sum")
    )
    joined = with_seats.join(airline_dim, with_seats["maatschappij_id"] == airline_dim["iata"], "inner")
    return (
        joined.groupBy("iata", "name")
        .agg(F.sum("_n").cast("bigint").alias("flights"), (F.sum("_lf_sum") / F.sum("_n")).alias("load_factor"))
        .filter(F.col("flights") > 0)
    )


def approx_destinations_per_airline_from(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct destinations per airline (partial aggregation, sketch merge).

    A relative standard deviation of 1% keeps every airline's estimate within 5% of the exact
    count with a wide margin; each group's sketch is a fixed 16 KB of registers.
    """
    return fact.groupBy("maatschappij_id").agg(
        F.approx_count_distinct("destcode", rsd=relative_error).cast("double").alias("destinations")
    )


def approx_occupancy_quantiles_from(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch per airline; rank error at most n / accuracy.

    The sketch of a group holds O(accuracy) entries whatever the group's size, and partial
    sketches merge map-side, so an airline with a tenth of all flights costs one small
    sketch per task in the shuffle. 1000 keeps the rank within 0.1% of n.
    """
    q = F.percentile_approx("bezetting", [0.5, 0.9], accuracy)
    return (
        fact.filter(F.col("bezetting").isNotNull())
        .groupBy("maatschappij_id")
        .agg(q.alias("_q"))
        .select(
            "maatschappij_id",
            F.col("_q")[0].cast("smallint").alias("p50"),
            F.col("_q")[1].cast("smallint").alias("p90"),
        )
    )


# Query entry points --------------------------------------------------------------------


def flights_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 1: flights per destination country, most flights first."""
    star = star_from_exports(spark, source_dir)
    return flights_per_country_from(star.vlucht_fct, star.luchthaven_dim)


def occupancy_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 2: mean occupancy per airline name, highest first."""
    star = star_from_exports(spark, source_dir)
    return occupancy_per_airline_from(star.vlucht_fct, star.maatschappij_dim)


def flights_per_aircraft_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 3: flights per aircraft make and type code, most flights first."""
    star = star_from_exports(spark, source_dir)
    return flights_per_aircraft_type_from(star.vlucht_fct, star.vliegtuig_dim)


def report_top5(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five rows of each of the three reports."""
    return report_top5_from(stored_star_from_exports(spark, source_dir))


def flights_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights and mean occupancy per arrival day."""
    return flights_per_day_from(star_from_exports(spark, source_dir).vlucht_fct)


def occupancy_per_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights and mean occupancy per destination airport."""
    star = star_from_exports(spark, source_dir)
    return occupancy_per_destination_from(star.vlucht_fct, star.luchthaven_dim)


def survey_scores_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surveys and mean scores per airline."""
    star = star_from_exports(spark, source_dir)
    return survey_scores_per_airline_from(star.klant_dim, star.vlucht_fct, star.maatschappij_dim)


def landings_per_runway(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed arrivals per runway."""
    return landings_per_runway_from(
        cleansed_table(spark, source_dir, "aankomst"), cleansed_table(spark, source_dir, "banen")
    )


def arrivals_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed arrivals and mean occupancy per clock hour."""
    return arrivals_per_hour_from(cleansed_table(spark, source_dir, "aankomst"))


def airline_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft count and seats per operator in the aircraft dimension."""
    return airline_fleet_from(star_from_exports(spark, source_dir).vliegtuig_dim)


def arrival_delay_vs_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes between each flight's scheduled time and its actual arrival time of day."""
    return arrival_delay_vs_schedule_from(
        cleansed_table(spark, source_dir, "aankomst"),
        cleansed_table(spark, source_dir, "vlucht"),
        cleansed_table(spark, source_dir, "planning"),
    )


def occupancy_per_weather_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, mean occupancy and mean temperature per weather day."""
    star = star_from_exports(spark, source_dir)
    return occupancy_per_weather_day_from(star.vlucht_fct, star.weer_dim)


def load_factor_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean occupancy over seat capacity per airline."""
    star = star_from_exports(spark, source_dir)
    return load_factor_per_airline_from(star.vlucht_fct, star.vliegtuig_dim, star.maatschappij_dim)


def approx_destinations_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct destinations per airline."""
    return approx_destinations_per_airline_from(star_from_exports(spark, source_dir).vlucht_fct)


def approx_occupancy_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of occupancy per airline."""
    return approx_occupancy_quantiles_from(star_from_exports(spark, source_dir).vlucht_fct)


# Reference SQL (DuckDB, over the raw exports registered as views) ---------------------

_REPORT1 = (
    "SELECT l.country, COUNT(v.dest_luchthaven_id) AS flight_count FROM vlucht_fct v "
    "JOIN dim_airport l ON v.dest_luchthaven_id = l.iata GROUP BY l.country"
)
_REPORT2 = (
    "SELECT m.name, CAST(AVG(v.bezetting) AS DOUBLE) AS avg_occupancy FROM vlucht_fct v "
    "JOIN dim_airline m ON v.maatschappij_id = m.iata GROUP BY m.name"
)
_REPORT3 = (
    "SELECT TRIM(a.merk) || ' - ' || TRIM(a.vliegtuigtype) AS merk_vliegtuigtype, COUNT(v.vluchtid) AS flight_count "
    "FROM vlucht_fct v JOIN dim_aircraft a ON TRIM(v.vliegtuigcode) = TRIM(a.vliegtuigcode) "
    "GROUP BY TRIM(a.merk) || ' - ' || TRIM(a.vliegtuigtype)"
)
FLIGHTS_PER_COUNTRY_SQL = with_star(_REPORT1 + " ORDER BY flight_count DESC, country NULLS LAST")
OCCUPANCY_PER_AIRLINE_SQL = with_star(_REPORT2 + " ORDER BY avg_occupancy DESC NULLS LAST, name NULLS LAST")
FLIGHTS_PER_AIRCRAFT_TYPE_SQL = with_star(_REPORT3 + " ORDER BY flight_count DESC, merk_vliegtuigtype NULLS LAST")
REPORT_TOP5_SQL = with_star(
    "SELECT 'flights_per_country' AS report, CAST(row_number() OVER (ORDER BY flight_count DESC, country "
    "NULLS LAST) AS INTEGER) AS position, "
    "country AS label, CAST(flight_count AS DOUBLE) AS value FROM (" + _REPORT1 + ") QUALIFY position <= 5 "
    "UNION ALL SELECT 'occupancy_per_airline', CAST(row_number() OVER (ORDER BY avg_occupancy DESC NULLS "
    "LAST, name NULLS LAST) AS INTEGER), "
    "name, avg_occupancy FROM (" + _REPORT2 + ") QUALIFY row_number() OVER (ORDER BY avg_occupancy DESC NULLS LAST, name NULLS LAST) <= 5 "
    "UNION ALL SELECT 'flights_per_aircraft_type', CAST(row_number() OVER (ORDER BY flight_count DESC, "
    "merk_vliegtuigtype NULLS LAST) AS INTEGER), "
    "merk_vliegtuigtype, CAST(flight_count AS DOUBLE) FROM (" + _REPORT3 + ") "
    "QUALIFY row_number() OVER (ORDER BY flight_count DESC, merk_vliegtuigtype NULLS LAST) <= 5"
)
FLIGHTS_PER_DAY_SQL = with_star(
    "SELECT CAST(aankomsttijd AS DATE) AS day, count(*) AS flights, CAST(AVG(bezetting) AS DOUBLE) AS avg_occupancy "
    "FROM vlucht_fct WHERE aankomsttijd IS NOT NULL GROUP BY 1"
)
OCCUPANCY_PER_DESTINATION_SQL = with_star(
    "SELECT l.iata, l.airport, l.country, v.flights, v.avg_occupancy FROM (SELECT dest_luchthaven_id, "
    "count(*) AS flights, CAST(AVG(bezetting) AS DOUBLE) AS avg_occupancy FROM vlucht_fct "
    "WHERE dest_luchthaven_id IS NOT NULL GROUP BY 1) v JOIN dim_airport l ON v.dest_luchthaven_id = l.iata"
)
SURVEY_SCORES_PER_AIRLINE_SQL = with_star(
    "SELECT m.iata, m.name, count(*) AS surveys, CAST(AVG(k.operatie) AS DOUBLE) AS avg_operatie, "
    "CAST(AVG(k.faciliteiten) AS DOUBLE) AS avg_faciliteiten, CAST(AVG(k.shops) AS DOUBLE) AS avg_shops "
    "FROM klant_dim k JOIN vlucht_fct v ON k.vluchtid = v.vluchtid JOIN dim_airline m ON v.maatschappij_id = m.iata "
    "GROUP BY m.iata, m.name"
)
LANDINGS_PER_RUNWAY_SQL = with_layers(
    ["aankomst", "banen"],
    "SELECT b.baannummer, b.code, b.naam, (SELECT count(*) FROM cleansed_aankomst a WHERE a.baan = b.baannummer) "
    "AS landings FROM cleansed_banen b",
)
ARRIVALS_PER_HOUR_SQL = with_layers(
    ["aankomst"],
    "SELECT CAST(hour(aankomsttijd) AS INTEGER) AS hour, count(*) AS arrivals, "
    "CAST(AVG(bezetting) AS DOUBLE) AS avg_occupancy FROM cleansed_aankomst GROUP BY 1",
)
AIRLINE_FLEET_SQL = with_star(
    "SELECT airlinecode, count(*) AS aircraft, SUM(capaciteit) AS seats, count(*) - count(capaciteit) AS unknown_capacity "
    "FROM dim_aircraft GROUP BY airlinecode"
)
ARRIVAL_DELAY_VS_SCHEDULE_BODY = (
    "SELECT a.line_no, " + sql_strip("a.vluchtid") + " AS vluchtid, f.vluchtnr, p.plantijd, a.aankomsttijd, "
    "CAST(((CAST(floor((epoch(CAST(a.aankomsttijd AS TIME)) - epoch(CAST(p.plantijd AS TIME))) / 60) AS INTEGER) "
    "+ 720) % 1440 + 1440) % 1440 - 720 AS INTEGER) AS delay_minutes "
    "FROM cleansed_aankomst a JOIN cleansed_vlucht f ON " + sql_strip("a.vluchtid") + " = " + sql_strip("f.vluchtid")
    + " JOIN cleansed_planning p ON f.vluchtnr = p.vluchtnr"
)
ARRIVAL_DELAY_VS_SCHEDULE_SQL = with_layers(["aankomst", "vlucht", "planning"], ARRIVAL_DELAY_VS_SCHEDULE_BODY)
OCCUPANCY_PER_WEATHER_DAY_SQL = with_star(
    "SELECT w.datum, w.tg, v.flights, v.avg_occupancy FROM (SELECT weer_id, count(*) AS flights, "
    "CAST(AVG(bezetting) AS DOUBLE) AS avg_occupancy FROM vlucht_fct WHERE weer_id IS NOT NULL GROUP BY 1) v "
    "JOIN dim_weather w ON v.weer_id = w.datum"
)
LOAD_FACTOR_PER_AIRLINE_SQL = with_star(
    "SELECT m.iata, m.name, count(*) AS flights, AVG(v.bezetting / a.capaciteit) AS load_factor "
    "FROM vlucht_fct v JOIN dim_aircraft a ON v.vliegtuigcode = a.vliegtuigcode "
    "JOIN dim_airline m ON v.maatschappij_id = m.iata WHERE v.bezetting IS NOT NULL AND a.capaciteit > 0 "
    "GROUP BY m.iata, m.name"
)
