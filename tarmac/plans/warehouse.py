"""The star schema: four dimensions, the flight fact and the numbered survey table.

Everything is a lazy plan over the cleansed tables, so a report that needs only the
fact and one dimension reads only the exports those depend on.

Scale notes:
* "First row per key" is a partially aggregated ``min(line_no)`` plus a semi join on
  the unique ``line_no``; no window ever holds a whole key group.
* The fact's three large inputs (flights, arrivals, departures) are joined on the same
  stripped ``vluchtid``, so the second join reuses the first one's partitioning.
* Lookups into the weather and airport dimensions use their distinct key sets, so a
  repeated dimension key never multiplies fact rows. These sets (two-character airline codes,
  days, airport codes) stay small however many flights there are, so they are sent to every
  task and the flights are not shuffled for them. No other join carries a broadcast hint:
  Spark sends a side whole only when it is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.casts import date_or_null, plain_number_or_null
from tarmac.functions.text import date_key, strip
from tarmac.operators.integrity import (
    Reference,
    check_primary_key,
    check_unique,
    check_widths,
    dense_number,
    missing_parents,
    require_columns,
)
from tarmac.operators.quarantine import MAX_SENT_BLOCKS, Store, keep_one_per_group, line_bits, mark_lines
from tarmac.operators.relational import sent_if_small
from tarmac.plans.cleanse import cleansed_table
from tarmac.plans.sqlparts import plain_number, with_star
from tarmac.plans.sqlparts import strip as sql_strip
from tarmac.plans.tables import WAREHOUSE_WIDTHS, WEATHER_COLUMNS
from tarmac.session import shared_scratch
from tarmac.sources.store import run_concurrently, stored_under

AIRPORT_COLUMNS = ["airport", "city", "country", "iata", "icao", "lat", "lon", "alt", "tz", "dst", "tzname"]
AIRCRAFT_COLUMNS = ["airlinecode", "vliegtuigcode", "vliegtuigtype", "bouwjaar", "merk", "type", "wake", "cat",
                    "capaciteit", "vracht"]
FACT_COLUMNS = ["vluchtid", "vluchtnr", "maatschappij_id", "destcode", "vliegtuigcode", "bezetting", "aankomsttijd",
                "vertrektijd", "weer_id", "dest_luchthaven_id"]
SURVEY_COLUMNS = ["customer_id", "vluchtid", "operatie", "faciliteiten", "shops"]

STAR_SOURCES = ("luchthavens", "maatschappijen", "vliegtuig", "vliegtuigtype", "weer", "vlucht", "aankomst",
                "vertrek", "klant")


def cleansed_inputs(spark: SparkSession, source_dir: str, names=STAR_SOURCES) -> dict[str, DataFrame]:
    """Lazy cleansed tables straight from the exports in ``source_dir``."""
    return {n: cleansed_table(spark, source_dir, n) for n in names}


def compared_inputs(spark: SparkSession, source_dir: str, names=STAR_SOURCES) -> dict[str, DataFrame]:
    """``cleansed_inputs`` with the rows of each key compared now, so that whole rows are not shuffled to set them apart."""
    folder = shared_scratch(spark, "cleanse")
    return dict(zip(names, run_concurrently(
        [lambda n=n: cleansed_table(spark, source_dir, n, stored_under(spark, f"{folder}/{n}")) for n in names]), strict=True))


def dim_airport_from(luchthavens: DataFrame) -> DataFrame:
    """First cleansed airport per code (null codes one group), code stripped afterwards."""
    first = keep_one_per_group(luchthavens, ["iata"], "line_no", keep="first")
    return first.withColumn("iata", strip("iata")).select(*AIRPORT_COLUMNS)


def dim_airline_from(maatschappijen: DataFrame) -> DataFrame:
    """Code stripped first, then the first cleansed airline per code (null codes one group)."""
    stripped = maatschappijen.withColumn("iata", strip("iata"))
    first = keep_one_per_group(stripped, ["iata"], "line_no", keep="first")
    return first.select("name", "iata", "icao")


def dim_aircraft_from(vliegtuig: DataFrame, vliegtuigtype: DataFrame) -> DataFrame:
    """Each aircraft code's first cleansed aircraft, with the attributes of its first type.

    Taking the first aircraft per code and then its first matching type equals ordering
    the full left join by (aircraft line, type line) and keeping the first row per code,
    without ever materialising the many-to-many join.
    """
    require_columns(vliegtuig, ["vliegtuigcode", "vliegtuigtype", "line_no"], "the aircraft input")
    require_columns(vliegtuigtype, ["iata", "line_no"], "the aircraft type input")
    aircraft = vliegtuig.withColumn("vliegtuigtype", strip("vliegtuigtype"))
    first_aircraft = keep_one_per_group(aircraft, ["vliegtuigcode"], "line_no", keep="first")
    types = vliegtuigtype.withColumn("_type_key", strip("iata"))
    first_type = keep_one_per_group(types, ["_type_key"], "line_no", keep="first").select(
        "_type_key", "merk", "type", "wake", "cat",
        F.col("capaciteit").alias("_capaciteit"), F.col("vracht").alias("_vracht"),
    )
    joined = first_aircraft.join(
        first_type, first_aircraft["vliegtuigtype"].eqNullSafe(first_type["_type_key"]), "left"
    )
    return joined.select(
        "airlinecode", "vliegtuigcode", "vliegtuigtype", "bouwjaar", "merk", "type", "wake", "cat",
        plain_number_or_null("_capaciteit").alias("capaciteit"),
        plain_number_or_null("_vracht").alias("vracht"),
    )


def dim_weather_from(weer: DataFrame) -> DataFrame:
    """Every cleansed weather row; a datum that is not a valid yyyy-MM-dd date becomes null."""
    return weer.withColumn("datum", F.date_format(date_or_null("datum"), "yyyy-MM-dd")).select(*WEATHER_COLUMNS)


def stripped_flights(vlucht: DataFrame) -> DataFrame:
    """Cleansed flights with stripped ids and codes; the airline code is ``maatschappij_id``."""
    return vlucht.select(
        "line_no",
        strip("vluchtid").alias("vluchtid"),
        "vluchtnr",
        strip("airlinecode").alias("maatschappij_id"),
        strip("destcode").alias("destcode"),
        "vliegtuigcode",
    )


def accepted_flights(vlucht: DataFrame, maatschappijen: DataFrame) -> DataFrame:
    """Flights with stripped ids and codes whose two-character airline code is a cleansed airline's.

    Carries ``line_no`` and the stripped ``airlinecode`` as ``maatschappij_id``.
    """
    flights = stripped_flights(vlucht).filter(F.length("maatschappij_id") == 2)
    codes = airline_codes(maatschappijen).withColumnRenamed("iata", "maatschappij_id")
    return flights.join(F.broadcast(codes), on="maatschappij_id", how="left_semi")


def airline_codes(maatschappijen: DataFrame) -> DataFrame:
    """Distinct stripped two-character codes of the cleansed airlines."""
    codes = maatschappijen.select(strip("iata").alias("iata"))
    return codes.filter(F.length("iata") == 2).distinct()


def _weather_days(weather_dim: DataFrame) -> DataFrame:
    return F.broadcast(weather_dim.select(F.col("datum").alias("weer_id")).filter(F.col("weer_id").isNotNull()).distinct())


def _airport_codes(airport_dim: DataFrame) -> DataFrame:
    return F.broadcast(
        airport_dim.select(F.col("iata").alias("dest_luchthaven_id"))
        .filter(F.col("dest_luchthaven_id").isNotNull())
        .distinct()
    )


def with_movements(flights: DataFrame, *movements: DataFrame) -> DataFrame:
    """Left-join flights to each table of movements on ``vluchtid``.

    Flights without an id match nothing. They are added afterwards, so that they stay spread
    over the tasks instead of meeting in the one that holds the null key.
    """
    joined = flights.filter(F.col("vluchtid").isNotNull())
    for rows in movements:
        joined = joined.join(rows, on="vluchtid", how="left")
    return joined.unionByName(flights.filter(F.col("vluchtid").isNull()), allowMissingColumns=True)


def joined_movements(flights: DataFrame, aankomst: DataFrame, vertrek: DataFrame) -> DataFrame:
    """Flights (see ``stripped_flights``) left-joined to their cleansed arrivals and departures on the stripped id.

    Columns: the flight's line_no, vluchtid, vluchtnr, maatschappij_id, destcode,
    vliegtuigcode, and _arr_bezetting, _arr_time, has_arrival, _dep_time, has_departure.
    """
    arrivals = aankomst.select(
        strip("vluchtid").alias("vluchtid"),
        F.col("bezetting").alias("_arr_bezetting"),
        F.col("aankomsttijd").alias("_arr_time"),
        F.lit(True).alias("has_arrival"),
    )
    departures = vertrek.select(
        strip("vluchtid").alias("vluchtid"),
        F.col("vertrektijd").alias("_dep_time"),
        F.lit(True).alias("has_departure"),
    )
    return with_movements(flights, arrivals, departures)


def fill_times(joined: DataFrame) -> DataFrame:
    """Fill the times and occupancy of joined flights.

    A departure-only flight gets occupancy 0 and a midnight arrival on the departure day;
    an arrival-only flight a midnight departure on the arrival day.
    """
    return joined.select(
        "line_no", "vluchtid", "vluchtnr", "maatschappij_id", "destcode", "vliegtuigcode",
        F.coalesce(
            F.col("_arr_bezetting"), F.when(F.col("_dep_time").isNotNull(), F.lit(0))
        ).cast("smallint").alias("bezetting"),
        F.coalesce(F.col("_arr_time"), F.to_date("_dep_time").cast("timestamp_ntz")).alias("aankomsttijd"),
        F.coalesce(F.col("_dep_time"), F.to_date("_arr_time").cast("timestamp_ntz")).alias("vertrektijd"),
        F.coalesce(F.col("has_arrival"), F.lit(False)).alias("has_arrival"),
        F.coalesce(F.col("has_departure"), F.lit(False)).alias("has_departure"),
    )


def add_weather_day(filled: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """``weer_id``: the arrival's day when the weather dimension has it, else null."""
    with_day = filled.withColumn("_day", date_key("aankomsttijd"))
    days = _weather_days(weather_dim)
    return with_day.join(days, with_day["_day"] == days["weer_id"], "left").drop("_day")


def add_destination(flights: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """``dest_luchthaven_id``: the destination code when the airport dimension has it, else null."""
    airports = _airport_codes(airport_dim)
    return flights.join(airports, flights["destcode"] == airports["dest_luchthaven_id"], "left")


def fill_and_look_up(joined: DataFrame, weather_dim: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Fill times and occupancy, then resolve the weather day and the destination airport."""
    return add_destination(add_weather_day(fill_times(joined), weather_dim), airport_dim)


def fact_with_cases(
    vlucht: DataFrame,
    aankomst: DataFrame,
    vertrek: DataFrame,
    maatschappijen: DataFrame,
    weather_dim: DataFrame,
    airport_dim: DataFrame,
) -> DataFrame:
    """The fact's columns plus ``has_arrival``, ``has_departure`` and the flight's ``line_no``."""
    return fill_and_look_up(joined_movements(accepted_flights(vlucht, maatschappijen), aankomst, vertrek), weather_dim, airport_dim)


def fact_cargo_from(
    vlucht: DataFrame,
    aankomst: DataFrame,
    vertrek: DataFrame,
    maatschappijen: DataFrame,
    weather_dim: DataFrame,
    airport_dim: DataFrame,
) -> DataFrame:
    """Variant fact: arrival cargo added, the arrival cut to a date, nothing filled."""
    flights = accepted_flights(vlucht, maatschappijen)
    arrivals = aankomst.select(
        strip("vluchtid").alias("vluchtid"),
        F.col("bezetting").cast("double").alias("bezetting"),
        plain_number_or_null("vracht").alias("vracht"),
        F.to_date("aankomsttijd").alias("aankomsttijd"),
    )
    departures = vertrek.select(strip("vluchtid").alias("vluchtid"), "vertrektijd")
    joined = with_movements(flights, arrivals, departures)
    with_day = joined.withColumn("_day", F.date_format("aankomsttijd", "yyyy-MM-dd"))
    days = _weather_days(weather_dim)
    with_weather = with_day.join(days, with_day["_day"] == days["weer_id"], "left").drop("_day")
    airports = _airport_codes(airport_dim)
    out = with_weather.join(airports, with_weather["destcode"] == airports["dest_luchthaven_id"], "left")
    return out.select(
        "vluchtid", "vluchtnr", "maatschappij_id", "destcode", "vliegtuigcode", "bezetting", "vracht",
        "aankomsttijd", "vertrektijd", "weer_id", "dest_luchthaven_id",
    )


def dim_survey_from(klant: DataFrame, fact: DataFrame, store: Store | None = None) -> DataFrame:
    """Surveys whose unstripped id is a fact flight id, numbered 1..n in file order.

    Numbering reads the surveys twice. With ``store`` they meet the flights only once, now: a
    stored bit per line tells which of them stay.
    """
    flight_ids = fact.select("vluchtid").filter(F.col("vluchtid").isNotNull()).distinct()
    kept = klant.join(flight_ids, on="vluchtid", how="left_semi")
    if store is not None:
        bits = sent_if_small(store(line_bits(kept, "line_no")), MAX_SENT_BLOCKS)
        kept = mark_lines(klant, bits, "line_no", "_kept").filter("_kept").drop("_kept")
    return dense_number(kept, "line_no", "customer_id").select(*SURVEY_COLUMNS)


@dataclass
class Star:
    """The six warehouse tables (lazy), plus the fact with its fill flags."""

    luchthaven_dim: DataFrame
    maatschappij_dim: DataFrame
    vliegtuig_dim: DataFrame
    weer_dim: DataFrame
    vlucht_fct: DataFrame
    klant_dim: DataFrame
    fact_cases: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Parents before children, the order in which they load."""
        return {
            "luchthaven_dim": self.luchthaven_dim,
            "maatschappij_dim": self.maatschappij_dim,
            "vliegtuig_dim": self.vliegtuig_dim,
            "weer_dim": self.weer_dim,
            "vlucht_fct": self.vlucht_fct,
            "klant_dim": self.klant_dim,
        }


def build_star(cleansed: Mapping[str, DataFrame]) -> Star:
    """All six warehouse tables from the cleansed tables."""
    airport = dim_airport_from(cleansed["luchthavens"])
    airline = dim_airline_from(cleansed["maatschappijen"])
    aircraft = dim_aircraft_from(cleansed["vliegtuig"], cleansed["vliegtuigtype"])
    weather = dim_weather_from(cleansed["weer"])
    cases = fact_with_cases(
        cleansed["vlucht"], cleansed["aankomst"], cleansed["vertrek"], cleansed["maatschappijen"], weather, airport
    )
    fact = cases.select(*FACT_COLUMNS)
    survey = dim_survey_from(cleansed["klant"], fact)
    return Star(airport, airline, aircraft, weather, fact, survey, cases)


def star_from_exports(spark: SparkSession, source_dir: str) -> Star:
    """The star schema computed from the Parquet exports in ``source_dir``."""
    return build_star(cleansed_inputs(spark, source_dir))


def with_fact(star: Star, klant: DataFrame, cases: DataFrame, store: Store | None = None) -> Star:
    """``star`` with ``cases`` as its fact and the surveys of these flights; ``store`` as for ``dim_survey_from``."""
    fact = cases.select(*FACT_COLUMNS)
    return replace(star, vlucht_fct=fact, klant_dim=dim_survey_from(klant, fact, store), fact_cases=cases)


def with_stored_fact(star: Star, klant: DataFrame) -> Star:
    """``star`` with its fact written once as Parquet under the shared checkpoint folder, for plans that read it several times.

    Each of them then reads only the columns that it needs, in splits of bounded size.
    """
    spark = klant.sparkSession
    return with_fact(star, klant, stored_under(spark, shared_scratch(spark, "fact"))(star.fact_cases))


def stored_star_from_exports(spark: SparkSession, source_dir: str) -> Star:
    """``star_from_exports`` with the fact computed once, now."""
    cleansed = compared_inputs(spark, source_dir)
    return with_stored_fact(build_star(cleansed), cleansed["klant"])


def primary_key_violations(star: Star) -> DataFrame:
    """Null or repeated keys of the weather, fact and survey tables."""
    return (
        check_primary_key(star.weer_dim, "datum", "weer_dim")
        .unionByName(check_primary_key(star.vlucht_fct, "vluchtid", "vlucht_fct"))
        .unionByName(check_primary_key(star.klant_dim, "customer_id", "klant_dim"))
    )


def unique_key_violations(star: Star) -> DataFrame:
    """Repeated non-null keys of the airport, airline and aircraft dimensions."""
    return (
        check_unique(star.luchthaven_dim, "iata", "luchthaven_dim")
        .unionByName(check_unique(star.maatschappij_dim, "iata", "maatschappij_dim"))
        .unionByName(check_unique(star.vliegtuig_dim, "vliegtuigcode", "vliegtuig_dim"))
    )


def foreign_key_violations(star: Star) -> DataFrame:
    """Fact and survey keys that point to no parent row."""
    fact, survey = star.vlucht_fct, star.klant_dim
    return missing_parents([
        Reference("vlucht_fct.maatschappij_id", fact, "maatschappij_id", star.maatschappij_dim, "iata"),
        Reference("vlucht_fct.vliegtuigcode", fact, "vliegtuigcode", star.vliegtuig_dim, "vliegtuigcode"),
        Reference("vlucht_fct.weer_id", fact, "weer_id", star.weer_dim, "datum"),
        Reference("vlucht_fct.dest_luchthaven_id", fact, "dest_luchthaven_id", star.luchthaven_dim, "iata"),
        Reference("klant_dim.vluchtid", survey, "vluchtid", fact, "vluchtid"),
    ])


def warehouse_width_violations(star: Star) -> DataFrame:
    """Warehouse text longer than its declared width."""
    frames = [check_widths(df, "warehouse", name, WAREHOUSE_WIDTHS[name]) for name, df in star.tables().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Query entry points: each reads the exports in ``source_dir``.


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport dimension: first cleansed airport per code, code stripped."""
    return dim_airport_from(cleansed_table(spark, source_dir, "luchthavens"))


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline dimension: code stripped, then first cleansed airline per code."""
    return dim_airline_from(cleansed_table(spark, source_dir, "maatschappijen"))


def dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft dimension with type attributes and numeric capacity and cargo."""
    return dim_aircraft_from(
        cleansed_table(spark, source_dir, "vliegtuig"), cleansed_table(spark, source_dir, "vliegtuigtype")
    )


def dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather dimension: every cleansed weather row, datum normalised."""
    return dim_weather_from(cleansed_table(spark, source_dir, "weer"))


def fact_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight fact: accepted flights with occupancy, times, weather day and destination airport."""
    return star_from_exports(spark, source_dir).vlucht_fct


def fact_flight_cargo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variant fact with arrival cargo, arrival date only and no filling."""
    c = cleansed_inputs(spark, source_dir, ("luchthavens", "maatschappijen", "weer", "vlucht", "aankomst", "vertrek"))
    return fact_cargo_from(
        c["vlucht"], c["aankomst"], c["vertrek"], c["maatschappijen"],
        dim_weather_from(c["weer"]), dim_airport_from(c["luchthavens"]),
    )


def dim_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surveys of fact flights, numbered 1..n as customer_id in file order."""
    return star_from_exports(spark, source_dir).klant_dim


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated primary keys in the built weather, fact and survey tables."""
    return primary_key_violations(stored_star_from_exports(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated non-null unique keys in the built airport, airline and aircraft dimensions."""
    return unique_key_violations(star_from_exports(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse keys that point to no parent row."""
    return foreign_key_violations(stored_star_from_exports(spark, source_dir))


# Reference SQL (DuckDB, over the raw exports registered as views) ---------------------

DIM_AIRPORT_SQL = with_star("SELECT * FROM dim_airport")
DIM_AIRLINE_SQL = with_star("SELECT * FROM dim_airline")
DIM_AIRCRAFT_SQL = with_star("SELECT * FROM dim_aircraft")
DIM_WEATHER_SQL = with_star("SELECT * FROM dim_weather")
FACT_FLIGHT_SQL = with_star("SELECT * FROM vlucht_fct")
DIM_SURVEY_SQL = with_star("SELECT * FROM klant_dim")
FACT_FLIGHT_CARGO_SQL = with_star(
    "SELECT fl.vluchtid, fl.vluchtnr, fl.maatschappij_id, fl.destcode, fl.vliegtuigcode, "
    "CAST(a.bezetting AS DOUBLE) AS bezetting, " + plain_number("a.vracht") + " AS vracht, "
    "CAST(a.aankomsttijd AS DATE) AS aankomsttijd, d.vertrektijd, "
    "CASE WHEN strftime(CAST(a.aankomsttijd AS DATE), '%Y-%m-%d') IN (SELECT datum FROM dim_weather "
    "WHERE datum IS NOT NULL) "
    "THEN strftime(CAST(a.aankomsttijd AS DATE), '%Y-%m-%d') END AS weer_id, "
    "CASE WHEN fl.destcode IN (SELECT iata FROM dim_airport WHERE iata IS NOT NULL) THEN fl.destcode END "
    "AS dest_luchthaven_id "
    "FROM fl LEFT JOIN (SELECT " + sql_strip("vluchtid") + " AS vluchtid, bezetting, vracht, aankomsttijd FROM cleansed_aankomst) a "
    "ON fl.vluchtid = a.vluchtid LEFT JOIN dep d ON fl.vluchtid = d.vluchtid"
)
CHECK_PRIMARY_KEYS_SQL = with_star(
    "SELECT 'weer_dim' AS table_name, datum AS key_value, count(*) AS rows FROM dim_weather GROUP BY datum "
    "HAVING datum IS NULL OR count(*) > 1 "
    "UNION ALL SELECT 'vlucht_fct', vluchtid, count(*) FROM vlucht_fct GROUP BY vluchtid "
    "HAVING vluchtid IS NULL OR count(*) > 1 "
    "UNION ALL SELECT 'klant_dim', CAST(customer_id AS VARCHAR), count(*) FROM klant_dim GROUP BY customer_id "
    "HAVING customer_id IS NULL OR count(*) > 1"
)
CHECK_UNIQUE_KEYS_SQL = with_star(
    "SELECT 'luchthaven_dim' AS table_name, iata AS key_value, count(*) AS rows FROM dim_airport "
    "WHERE iata IS NOT NULL GROUP BY iata HAVING count(*) > 1 "
    "UNION ALL SELECT 'maatschappij_dim', iata, count(*) FROM dim_airline WHERE iata IS NOT NULL GROUP BY iata "
    "HAVING count(*) > 1 "
    "UNION ALL SELECT 'vliegtuig_dim', vliegtuigcode, count(*) FROM dim_aircraft WHERE vliegtuigcode IS NOT NULL "
    "GROUP BY vliegtuigcode HAVING count(*) > 1"
)
CHECK_FOREIGN_KEYS_SQL = with_star(
    "SELECT 'vlucht_fct.maatschappij_id' AS child, maatschappij_id AS key_value, count(*) AS rows FROM vlucht_fct "
    "WHERE maatschappij_id IS NOT NULL AND maatschappij_id NOT IN (SELECT iata FROM dim_airline WHERE iata IS NOT NULL) "
    "GROUP BY maatschappij_id "
    "UNION ALL SELECT 'vlucht_fct.vliegtuigcode', vliegtuigcode, count(*) FROM vlucht_fct WHERE vliegtuigcode IS NOT NULL "
    "AND vliegtuigcode NOT IN (SELECT vliegtuigcode FROM dim_aircraft WHERE vliegtuigcode IS NOT NULL) "
    "GROUP BY vliegtuigcode "
    "UNION ALL SELECT 'vlucht_fct.weer_id', weer_id, count(*) FROM vlucht_fct WHERE weer_id IS NOT NULL "
    "AND weer_id NOT IN (SELECT datum FROM dim_weather WHERE datum IS NOT NULL) GROUP BY weer_id "
    "UNION ALL SELECT 'vlucht_fct.dest_luchthaven_id', dest_luchthaven_id, count(*) FROM vlucht_fct "
    "WHERE dest_luchthaven_id IS NOT NULL AND dest_luchthaven_id NOT IN (SELECT iata FROM dim_airport "
    "WHERE iata IS NOT NULL) "
    "GROUP BY dest_luchthaven_id "
    "UNION ALL SELECT 'klant_dim.vluchtid', vluchtid, count(*) FROM klant_dim WHERE vluchtid IS NOT NULL "
    "AND vluchtid NOT IN (SELECT vluchtid FROM vlucht_fct WHERE vluchtid IS NOT NULL) GROUP BY vluchtid"
)
