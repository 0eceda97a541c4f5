"""The eleven airport exports: formats, declared widths, cleansing recipes and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.quarantine import (
    AssignFrom,
    BlockValues,
    FillNull,
    KeepLastCopy,
    KeepLastPerKey,
    Recipe,
    RejectEqual,
    RequireNotNull,
)
from tarmac.spec import (
    DOUBLE,
    RTRIM,
    SCORE,
    SMALLINT,
    SMALLINT_REQUIRED,
    TEXT,
    TIME_12H,
    TIMESTAMP,
    TableSpec,
)

# Junk placeholders that mark an airline code as unusable. ";;" blocks only the IATA code.
BLOCKED_IATA = (";", ";;", "+", "??", "-+", "--", "^^", "--+", "\\N")
BLOCKED_ICAO = (";", "+", "??", "-+", "--", "^^", "--+", "\\N")

WEATHER_MEASURES = (
    "ddvec", "fhvec", "fg", "fhx", "fhxh", "fhn", "fhnh", "fxx", "fxxh", "tg", "tn", "tnh", "tx", "txh",
    "t10n", "t10nh", "sq", "sp", "q", "dr", "rh", "rhx", "rhxh", "pg", "px", "pxh", "pn", "pnh", "vvn",
    "vvnh", "vvx", "vvxh", "ng", "ug", "ux", "uxh", "un", "unh", "ev2",
)
WEATHER_COLUMNS = ("datum",) + WEATHER_MEASURES

AANKOMST = TableSpec(
    name="aankomst",
    file_name="export_aankomst.txt",
    separator="\t",
    encoding="UTF-8",
    columns=(
        ("vluchtid", TEXT), ("vliegtuigcode", TEXT), ("terminal", RTRIM), ("gate", TEXT),
        ("baan", RTRIM), ("bezetting", SMALLINT), ("vracht", RTRIM), ("aankomsttijd", TIMESTAMP),
    ),
    raw_widths={"vluchtid": 10, "vliegtuigcode": 8, "terminal": 1, "gate": 2, "baan": 1, "bezetting": 3,
                "vracht": 3, "aankomsttijd": 19},
    recipe=Recipe((KeepLastPerKey(("vluchtid",)), FillNull("bezetting", "0"), RequireNotNull("aankomsttijd"))),
)

VERTREK = TableSpec(
    name="vertrek",
    file_name="export_vertrek.txt",
    separator="\t",
    encoding="UTF-8",
    columns=(
        ("vluchtid", TEXT), ("vliegtuigcode", TEXT), ("terminal", RTRIM), ("gate", TEXT),
        ("baan", RTRIM), ("bezetting", SMALLINT), ("vracht", RTRIM), ("vertrektijd", TIMESTAMP),
    ),
    raw_widths={"vluchtid": 15, "vliegtuigcode": 15, "terminal": 5, "gate": 5, "baan": 5, "bezetting": 55,
                "vracht": 5, "vertrektijd": 20},
    # Departure occupancy is overwritten with the cargo figure; the warehouse reads only the time.
    recipe=Recipe(
        (KeepLastPerKey(("vluchtid",)), AssignFrom("bezetting", "vracht", "0"), RequireNotNull("vertrektijd"))
    ),
)

KLANT = TableSpec(
    name="klant",
    file_name="export_klant.csv",
    separator=";",
    encoding="UTF-8",
    columns=(("vluchtid", TEXT), ("operatie", SCORE), ("faciliteiten", SCORE), ("shops", SCORE)),
    raw_widths={"vluchtid": 7, "operatie": 3, "faciliteiten": 3, "shops": 3},
    recipe=Recipe((KeepLastPerKey(("vluchtid",)), RequireNotNull("shops"))),
)

PLANNING = TableSpec(
    name="planning",
    file_name="export_planning.txt",
    separator="\t",
    encoding="UTF-8",
    columns=(
        ("vluchtnr", TEXT), ("airlinecode", RTRIM), ("destcode", RTRIM), ("planterminal", RTRIM),
        ("plangate", TEXT), ("plantijd", TIME_12H),
    ),
    raw_widths={"vluchtnr": 15, "airlinecode": 5, "destcode": 3, "planterminal": 1, "plangate": 5, "plantijd": 8},
    recipe=Recipe((KeepLastPerKey(("vluchtnr",)), RequireNotNull("plantijd"))),
)

LUCHTHAVENS = TableSpec(
    name="luchthavens",
    file_name="export_luchthavens.txt",
    separator="\t",
    encoding="windows-1252",
    columns=(
        ("airport", TEXT), ("city", TEXT), ("country", TEXT), ("iata", RTRIM), ("icao", RTRIM),
        ("lat", DOUBLE), ("lon", DOUBLE), ("alt", SMALLINT_REQUIRED), ("tz", TEXT), ("dst", RTRIM),
        ("tzname", TEXT),
    ),
    raw_widths={"airport": 150, "city": 150, "country": 150, "iata": 10, "icao": 10, "lat": 15, "lon": 15,
                "alt": 15, "tz": 15, "dst": 15, "tzname": 50},
    recipe=Recipe((KeepLastPerKey(("airport",)),)),
    # The export heads the time-zone name "Tz" next to the offset "TZ"; rename it before lower-casing.
    header_renames=(("Tz", "tzname"),),
)

MAATSCHAPPIJEN = TableSpec(
    name="maatschappijen",
    file_name="export_maatschappijen.txt",
    separator="\t",
    encoding="windows-1252",
    columns=(("name", TEXT), ("iata", TEXT), ("icao", TEXT)),
    raw_widths={"name": 50, "iata": 3, "icao": 3},
    recipe=Recipe((BlockValues((("iata", BLOCKED_IATA), ("icao", BLOCKED_ICAO))),)),
)

VLIEGTUIG = TableSpec(
    name="vliegtuig",
    file_name="export_vliegtuig.txt",
    separator="\t",
    encoding="UTF-8",
    columns=(("airlinecode", RTRIM), ("vliegtuigcode", RTRIM), ("vliegtuigtype", RTRIM), ("bouwjaar", RTRIM)),
    raw_widths={"airlinecode": 10, "vliegtuigcode": 10, "vliegtuigtype": 10, "bouwjaar": 10},
    recipe=Recipe((RejectEqual("airlinecode", "-"),)),
)

VLIEGTUIGTYPE = TableSpec(
    name="vliegtuigtype",
    file_name="export_vliegtuigtype.csv",
    separator=";",
    encoding="UTF-8",
    columns=tuple((c, RTRIM) for c in ("iata", "icao", "merk", "type", "wake", "cat", "capaciteit", "vracht")),
    raw_widths={"iata": 15, "icao": 15, "merk": 100, "type": 150, "wake": 20, "cat": 20, "capaciteit": 5,
                "vracht": 5},
)

VLUCHT = TableSpec(
    name="vlucht",
    file_name="export_vlucht.txt",
    separator="\t",
    encoding="UTF-8",
    columns=tuple((c, RTRIM) for c in ("vluchtid", "vluchtnr", "airlinecode", "destcode", "vliegtuigcode", "datum")),
    raw_widths={"vluchtid": 10, "vluchtnr": 10, "airlinecode": 5, "destcode": 5, "vliegtuigcode": 15, "datum": 10},
)

WEER = TableSpec(
    name="weer",
    file_name="export_weer.txt",
    separator="\t",
    encoding="UTF-8",
    columns=tuple((c, RTRIM) for c in WEATHER_COLUMNS),
    raw_widths={c: 10 for c in WEATHER_COLUMNS},
    recipe=Recipe((KeepLastCopy(WEATHER_COLUMNS),)),
)

BANEN = TableSpec(
    name="banen",
    file_name="export_banen.csv",
    separator=";",
    encoding="UTF-8",
    columns=(("baannummer", RTRIM), ("code", TEXT), ("naam", TEXT), ("lengte", SMALLINT_REQUIRED)),
    raw_widths={"baannummer": 1, "code": 7, "naam": 30, "lengte": 4},
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (AANKOMST, BANEN, KLANT, LUCHTHAVENS, MAATSCHAPPIJEN, PLANNING, VERTREK, VLIEGTUIG, VLIEGTUIGTYPE,
              VLUCHT, WEER)
}
TABLE_NAMES = tuple(SPECS)

# Declared widths of the warehouse tables' text columns.
WAREHOUSE_WIDTHS: dict[str, dict[str, int]] = {
    "luchthaven_dim": {"airport": 150, "city": 150, "country": 150, "iata": 10, "icao": 10, "tz": 15, "dst": 15,
                       "tzname": 50},
    "maatschappij_dim": {"name": 50, "iata": 3, "icao": 3},
    "vliegtuig_dim": {"airlinecode": 10, "vliegtuigcode": 10, "vliegtuigtype": 10, "bouwjaar": 10, "merk": 100,
                      "type": 150, "wake": 20, "cat": 20},
    "weer_dim": {c: 10 for c in WEATHER_COLUMNS},
    "vlucht_fct": {"vluchtid": 10, "vluchtnr": 20, "maatschappij_id": 3, "destcode": 3, "vliegtuigcode": 15,
                   "weer_id": 10, "dest_luchthaven_id": 10},
    "klant_dim": {"vluchtid": 10},
}


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet export ``<source_dir>/<name>.parquet``: ``line_no`` plus text columns."""
    spec = SPECS[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select("line_no", *spec.data_columns)


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw layer of one export: NA tokens null, nothing else changed."""
    return SPECS[name].raw_layer(read_export(spark, source_dir, name))
