"""Operational analyses: how full gates and runways get, aircraft in two places, and which weather goes with delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.text import date_key, strip
from tarmac.plans.cleanse import cleansed_table
from tarmac.plans.reports import ARRIVAL_DELAY_VS_SCHEDULE_BODY, arrival_delay_vs_schedule_from
from tarmac.plans.sqlparts import q, with_layers, with_star
from tarmac.plans.sqlparts import strip as sql_strip
from tarmac.plans.tables import WEATHER_COLUMNS
from tarmac.plans.warehouse import dim_weather_from

MEASURES = WEATHER_COLUMNS[1:]


def gate_stays(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """(gate, arrived, left): an aircraft stands at its arrival's gate until its flight's later departure."""
    came = arrivals.filter(F.col("gate").isNotNull()).select(
        strip("vluchtid").alias("vluchtid"), "gate", F.col("aankomsttijd").alias("arrived")
    )
    went = departures.select(strip("vluchtid").alias("vluchtid"), F.col("vertrektijd").alias("left"))
    return came.join(went, on="vluchtid").filter(F.col("left") > F.col("arrived")).select("gate", "arrived", "left")


def peak_aircraft_per_gate_from(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Per gate and day: the stays that begin, and the most aircraft there at once as one of them begins.

    Arrivals and departures are first folded to one change per gate and second, then summed up
    within each day. What stood there overnight is added from the days' totals, so a busy
    gate's history never has to be sorted in one task.
    """
    changes = gate_stays(arrivals, departures).select("gate", F.explode(F.array(
        F.struct(F.col("arrived").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("begins")),
        F.struct(F.col("left").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("begins")),
    )).alias("e"))
    moments = changes.groupBy("gate", "e.moment").agg(F.sum("e.change").alias("change"), F.sum("e.begins").alias("begins"))
    today = Window.partitionBy("gate", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        moments.withColumn("day", F.to_date("moment"))
        .withColumn("standing", F.sum("change").over(today))
        .groupBy("gate", "day")
        .agg(
            F.sum("begins").alias("stays"),
            F.max(F.when(F.col("begins") > 0, F.col("standing"))).alias("most"),
            F.sum("change").alias("change"),
        )
    )
    earlier = Window.partitionBy("gate").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    overnight = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return days.select("gate", "day", "stays", (F.col("most") + overnight).alias("peak")).filter(F.col("stays") > 0)


HOUR, DAY = 3600, 86400


def runway_peak_hour_from(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Per runway and day: its movements, the most of them within 60 minutes, and when that hour begins.

    Movements are first counted per second since 1970. A second's count goes to its own clock
    hour and to the one before, so that each window lies within one hour's rows, and no runway's
    history meets in one task. Of a day's windows the fullest wins, then the earliest; both stand
    in one number, which a hash aggregate can hold, so that the days need no sort.
    """
    moved = arrivals.select("baan", F.col("aankomsttijd").alias("moment")).unionByName(departures.select("baan", F.col("vertrektijd").alias("moment")))
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "moment")
    known = moved.filter(F.col("baan").isNotNull() & F.col("moment").isNotNull())
    seconds = known.groupBy("baan", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    own_hour = F.floor(F.col("second") / HOUR)
    hours = seconds.withColumn("hour", F.explode(F.array(own_hour, own_hour - 1)))
    next_hour = Window.partitionBy("baan", "hour").orderBy("second").rangeBetween(0, HOUR - 1)
    counted = hours.withColumn("within", F.sum("n").over(next_hour)).filter(F.col("hour") == own_hour)
    left_of_day = DAY - 1 - F.pmod("second", F.lit(DAY))
    days = counted.groupBy("baan", F.floor(F.col("second") / DAY).alias("number")).agg(
        F.sum("n").alias("movements"), F.max(F.col("within") * DAY + left_of_day).alias("best"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("number").cast("int"))
    start = (DAY - 1 - F.col("best") % DAY).cast("int")
    return days.select("baan", day.alias("day"), "movements", F.floor(F.col("best") / DAY).alias("peak"),
                       F.timestamp_add("SECOND", start, day.cast("timestamp_ntz")).alias("peak_start"))


def aircraft_in_two_places_from(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Pairs of stays of one aircraft that share some time although they belong to different flights.

    A stay meets later ones on the days that it covers, and each stay has one day on which it
    begins, so every pair is found once and only stays of the same days are compared.
    """
    came = arrivals.select(strip("vluchtid").alias("vluchtid"), strip("vliegtuigcode").alias("vliegtuigcode"), F.col("aankomsttijd").alias("arrived"))
    went = departures.select(strip("vluchtid").alias("vluchtid"), F.col("vertrektijd").alias("left"))
    stays = came.filter(F.col("vliegtuigcode") != "").join(went, on="vluchtid").filter(F.col("left") > F.col("arrived"))
    days = F.sequence(F.to_date("arrived"), F.to_date("left"))
    first = stays.select("vliegtuigcode", F.col("vluchtid").alias("first_vluchtid"), F.col("arrived").alias("_from"), F.col("left").alias("_until"),
                         F.explode(days).alias("_day"))
    second = stays.select("vliegtuigcode", F.col("vluchtid").alias("second_vluchtid"), "arrived", "left", F.to_date("arrived").alias("_day"))
    later = (F.col("arrived") > F.col("_from")) | ((F.col("arrived") == F.col("_from")) & (F.col("second_vluchtid") > F.col("first_vluchtid")))
    met = first.join(second, on=["vliegtuigcode", "_day"]).filter(
        later & (F.col("arrived") < F.col("_until")) & (F.col("first_vluchtid") != F.col("second_vluchtid")))
    return met.select("vliegtuigcode", "first_vluchtid", "second_vluchtid", F.col("arrived").alias("overlap_start"),
                      F.least("_until", "left").alias("overlap_end"))


def weather_delay_correlation_from(delays: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """Per weather measure: the days on which it is a whole number, and its correlation with the mean arrival delay.

    ``delays`` has ``aankomsttijd`` and ``delay_minutes``. The correlation is null when there
    are fewer than two days or when either side never changes.
    """
    per_day = delays.groupBy(date_key("aankomsttijd").alias("datum")).agg(F.avg("delay_minutes").alias("delay"))
    cells = weather_dim.join(per_day, on="datum").select("delay", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), strip(m).alias("value")) for m in MEASURES
    ])).alias("cell"))
    pairs = cells.filter(F.col("cell.value").rlike(r"\A-?[0-9]+\z")).select(
        "cell.measure", F.col("cell.value").cast("double").alias("value"), "delay"
    )
    varies = (F.min("value") < F.max("value")) & (F.min("delay") < F.max("delay"))
    found = pairs.groupBy("measure").agg(
        F.count(F.lit(1)).alias("days"), F.when(varies, F.corr("value", "delay")).alias("correlation")
    )
    measures = weather_dim.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    return measures.join(found, on="measure", how="left").select(
        "measure", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "correlation"
    )


def runway_peak_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most landings and take-offs within any 60 minutes, per runway and day."""
    return runway_peak_hour_from(cleansed_table(spark, source_dir, "aankomst"), cleansed_table(spark, source_dir, "vertrek"))


def aircraft_in_two_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft that two flights place at the airport at the same time, to find wrong codes or times."""
    return aircraft_in_two_places_from(cleansed_table(spark, source_dir, "aankomst"), cleansed_table(spark, source_dir, "vertrek"))


def peak_aircraft_per_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most aircraft that stood at each gate at the same time, per day."""
    return peak_aircraft_per_gate_from(
        cleansed_table(spark, source_dir, "aankomst"), cleansed_table(spark, source_dir, "vertrek")
    )


def weather_delay_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each daily weather measure with that day's mean arrival delay."""
    delays = arrival_delay_vs_schedule_from(
        cleansed_table(spark, source_dir, "aankomst"),
        cleansed_table(spark, source_dir, "vlucht"),
        cleansed_table(spark, source_dir, "planning"),
    )
    return weather_delay_correlation_from(delays, dim_weather_from(cleansed_table(spark, source_dir, "weer")))


# Reference SQL (DuckDB, over the raw exports registered as views) ---------------------

PEAK_AIRCRAFT_PER_GATE_SQL = with_layers(
    ["aankomst", "vertrek"],
    ", stays AS (SELECT a.gate, a.aankomsttijd AS arrived, d.vertrektijd AS gone FROM cleansed_aankomst a "
    "JOIN cleansed_vertrek d ON " + sql_strip("a.vluchtid") + " = " + sql_strip("d.vluchtid")
    + " WHERE a.gate IS NOT NULL AND d.vertrektijd > a.aankomsttijd), "
    "moments AS (SELECT gate, arrived, count(*) AS begins FROM stays GROUP BY ALL), "
    "standing AS (SELECT m.gate, m.arrived, m.begins, count(*) AS n FROM moments m JOIN stays s ON s.gate = m.gate "
    "AND s.arrived <= m.arrived AND s.gone > m.arrived GROUP BY ALL) "
    "SELECT gate, CAST(arrived AS DATE) AS day, CAST(sum(begins) AS BIGINT) AS stays, max(n) AS peak FROM standing GROUP BY ALL",
)
WEATHER_DELAY_CORRELATION_SQL = with_star(
    ", delays AS (" + ARRIVAL_DELAY_VS_SCHEDULE_BODY + "), "
    "per_day AS (SELECT strftime(aankomsttijd, '%Y-%m-%d') AS datum, avg(delay_minutes) AS delay FROM delays GROUP BY 1), "
    + "cells AS (" + " UNION ALL ".join(
        f"SELECT '{m}' AS measure, datum, {sql_strip(q(m))} AS value FROM dim_weather" for m in MEASURES
    ) + "), names AS (SELECT unnest([" + ", ".join(f"'{m}'" for m in MEASURES) + "]) AS measure), "
    "pairs AS (SELECT measure, CAST(value AS DOUBLE) AS value, delay FROM cells JOIN per_day USING (datum) "
    "WHERE regexp_full_match(value, '-?[0-9]+')) "
    "SELECT n.measure, count(p.measure) AS days, CASE WHEN min(value) < max(value) AND min(delay) < max(delay) "
    "THEN corr(value, delay) END AS correlation FROM names n LEFT JOIN pairs p ON n.measure = p.measure GROUP BY n.measure",
    extra_layers=["planning"],
)

RUNWAY_PEAK_HOUR_SQL = with_layers(["aankomst", "vertrek"], """
SELECT m.baan, CAST(m.t AS DATE) AS day, count(*) AS movements, max(m.n) AS peak, arg_min(m.t, (-m.n, m.t)) AS peak_start
FROM (SELECT a.baan, a.t, (SELECT count(*) FROM moved b WHERE b.baan = a.baan AND b.t >= a.t AND b.t < a.t + INTERVAL 60 MINUTE) AS n
      FROM moved a) m
GROUP BY m.baan, CAST(m.t AS DATE)""".replace("moved", """(
    SELECT baan, aankomsttijd AS t FROM cleansed_aankomst WHERE baan IS NOT NULL
    UNION ALL SELECT baan, vertrektijd FROM cleansed_vertrek WHERE baan IS NOT NULL)"""))
AIRCRAFT_IN_TWO_PLACES_SQL = with_layers(["aankomst", "vertrek"], f"""
SELECT a.code AS vliegtuigcode, a.id AS first_vluchtid, b.id AS second_vluchtid, b.came AS overlap_start, least(a.went, b.went) AS overlap_end
FROM stays a JOIN stays b ON a.code = b.code AND a.id <> b.id AND (a.came, a.id) < (b.came, b.id) AND b.came < a.went
""".replace("stays", f"""(
    SELECT {sql_strip('a.vluchtid')} AS id, {sql_strip('a.vliegtuigcode')} AS code, aankomsttijd AS came, vertrektijd AS went
    FROM cleansed_aankomst a JOIN cleansed_vertrek v ON {sql_strip('a.vluchtid')} = {sql_strip('v.vluchtid')}
    WHERE vertrektijd > aankomsttijd AND {sql_strip('a.vliegtuigcode')} <> '')"""))
