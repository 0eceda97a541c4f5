"""Flights that the fact leaves out because their airline code has three letters.

The fact takes two-character airline codes only. Where such a flight's code is the ICAO code
of a known airline, the flight is loaded into a table beside the fact, which stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import strip
from tarmac.plans.sqlparts import strip as sql_strip
from tarmac.plans.sqlparts import with_star
from tarmac.plans.warehouse import (
    FACT_COLUMNS,
    cleansed_inputs,
    dim_airport_from,
    dim_weather_from,
    fill_and_look_up,
    joined_movements,
    stripped_flights,
)
from tarmac.session import shared_scratch
from tarmac.sources.store import TableStore

TABLE = "vlucht_icao_fct"


def icao_flights_from(
    vlucht: DataFrame, aankomst: DataFrame, vertrek: DataFrame, maatschappijen: DataFrame, weather_dim: DataFrame, airport_dim: DataFrame
) -> DataFrame:
    """The fact's columns and the airline's name for flights with the ICAO code of a cleansed airline.

    Of airlines that share a code, the first in file order gives the name.
    """
    codes = maatschappijen.select(strip("icao").alias("maatschappij_id"), "name", "line_no").filter(F.length("maatschappij_id") == 3)
    airlines = codes.groupBy("maatschappij_id").agg(F.min_by("name", "line_no").alias("airline"))
    flights = stripped_flights(vlucht).filter(F.length("maatschappij_id") == 3).join(airlines, "maatschappij_id", "left_semi")
    filled = fill_and_look_up(joined_movements(flights, aankomst, vertrek), weather_dim, airport_dim)
    return filled.join(airlines, "maatschappij_id").select(*FACT_COLUMNS, "airline")


def load_icao_flights(store: TableStore, cleansed: dict[str, DataFrame]) -> DataFrame:
    """Replace the warehouse table of recovered flights and return it."""
    rows = icao_flights_from(cleansed["vlucht"], cleansed["aankomst"], cleansed["vertrek"], cleansed["maatschappijen"],
                             dim_weather_from(cleansed["weer"]), dim_airport_from(cleansed["luchthavens"]))
    store.write("warehouse", TABLE, rows)
    return store.read("warehouse", TABLE)


def job_recover_icao_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the flights with three-letter airline codes into a table beside the fact."""
    names = ("vlucht", "aankomst", "vertrek", "weer", "luchthavens", "maatschappijen")
    return load_icao_flights(TableStore(spark, shared_scratch(spark, "icao-flights")), cleansed_inputs(spark, source_dir, names))


_TWO_LETTERS = f"length({sql_strip('airlinecode')}) = 2 AND {sql_strip('airlinecode')} IN (SELECT {sql_strip('iata')}"
_THREE_LETTERS = f"length({sql_strip('airlinecode')}) = 3 AND {sql_strip('airlinecode')} IN (SELECT {sql_strip('icao')}"
RECOVER_ICAO_FLIGHTS_SQL = with_star(f"""
SELECT f.*, (SELECT arg_min(m.name, m.line_no) FROM cleansed_maatschappijen m WHERE {sql_strip('m.icao')} = f.maatschappij_id) AS airline
FROM vlucht_fct f""").replace(_TWO_LETTERS, _THREE_LETTERS).replace("WHERE iata IS NOT NULL))", "WHERE icao IS NOT NULL))", 1)
