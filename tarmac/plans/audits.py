"""Audits: what the load turns into null, what cleansing drops and why, which keys
repeat, which values would fail a cast, and which flights never reach the fact.

Each audit is a single pass per table; cell-level audits explode only the offending
cells, so their output grows with the dirt, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.casts import timestamp_or_null
from tarmac.functions.text import NA_TOKENS, strip
from tarmac.operators.integrity import check_widths as width_violations
from tarmac.operators.integrity import profile_columns as profile
from tarmac.operators.quarantine import REASON
from tarmac.plans.cleanse import cleansed_table, tag, violations_from_tagged
from tarmac.plans.sqlparts import strip as sql_strip
from tarmac.plans.sqlparts import with_layers, with_star
from tarmac.plans.tables import SPECS, TABLE_NAMES, WAREHOUSE_WIDTHS, WEATHER_COLUMNS, raw_table, read_export
from tarmac.plans.warehouse import (
    airline_codes,
    star_from_exports,
    stored_star_from_exports,
    warehouse_width_violations,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_cells_from_export(export: DataFrame, name: str) -> DataFrame:
    """Cells of one export that are null after the NA-token pass, with their original text."""
    spec = SPECS[name]
    entries = F.array(
        *[
            F.when(
                F.col(c).isNull() | F.col(c).isin(*NA_TOKENS),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
            )
            for c in spec.data_columns
        ]
    )
    cells = export.select("line_no", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return cells.select(F.lit(name).alias("table_name"), "line_no", "e.column_name", "e.raw_value")


def raw_null_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell that the raw load turns into null, with the text it held."""
    return _union([null_cells_from_export(read_export(spark, source_dir, n), n) for n in TABLE_NAMES])


DEDUP_KEYS = (("aankomst", "vluchtid"), ("vertrek", "vluchtid"), ("klant", "vluchtid"), ("planning", "vluchtnr"),
              ("luchthavens", "airport"))


def duplicate_keys_from(raw: DataFrame, name: str, key: str) -> DataFrame:
    """Keys of one raw table held by more than one row, with the kept and first line numbers."""
    groups = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.max("line_no").alias("kept_line_no"), F.min("line_no").alias("first_line_no")
    )
    return groups.filter(F.col("rows") > 1).select(
        F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "rows", "kept_line_no", "first_line_no"
    )


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table, the keys that cleansing deduplicates and how many rows each carried."""
    return _union([duplicate_keys_from(raw_table(spark, source_dir, n), n, k) for n, k in DEDUP_KEYS])


# Tables with at least one column whose cleansed value is parsed, not kept as text.
CAST_CHECKED = tuple(n for n in TABLE_NAMES if any(kind not in ("text", "rtrim") for _, kind in SPECS[n].columns))


def cast_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept cells whose strict cast would fail the cleansing job."""
    return _union([violations_from_tagged(tag(raw_table(spark, source_dir, n), n), n) for n in CAST_CHECKED])


def reject_counts_from_tagged(tagged: DataFrame, name: str) -> DataFrame:
    """Rejected rows of one tagged table, counted per reason."""
    return (
        tagged.filter(F.col(REASON).isNotNull())
        .groupBy(F.col(REASON).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rejected"))
        .select(F.lit(name).alias("table_name"), "reason", "rejected")
    )


def reject_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows rejected by cleansing, per table and reason."""
    return _union([reject_counts_from_tagged(tag(raw_table(spark, source_dir, n), n), n) for n in TABLE_NAMES])


MOVEMENT_TIMES = (("aankomst", "aankomsttijd"), ("vertrek", "vertrektijd"))


def rejects_per_day_from(tagged: DataFrame, name: str, time_column: str) -> DataFrame:
    """Rows, kept rows and rejects by reason per day of a movement's time (null when the
    time is missing or does not parse)."""
    reason = F.col(REASON)
    return (
        tagged.groupBy(F.to_date(timestamp_or_null(time_column)).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(reason.isNull(), True)).alias("kept"),
            F.count(F.when(reason == "duplicate_key", True)).alias("duplicate_key"),
            F.count(F.when(reason == "null_required", True)).alias("null_required"),
        )
        .select(F.lit(name).alias("table_name"), "day", "rows", "kept", "duplicate_key", "null_required")
    )


def reject_rate_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival and departure rows per day: how many cleansing keeps and rejects, by reason."""
    return _union([
        rejects_per_day_from(tag(raw_table(spark, source_dir, n), n), n, t) for n, t in MOVEMENT_TIMES
    ])


def orphan_movements_from(vlucht: DataFrame, movements: dict[str, DataFrame]) -> DataFrame:
    """Movement rows whose stripped flight id is null or names no cleansed flight."""
    flight_ids = vlucht.select(strip("vluchtid").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    frames = []
    for name, df in movements.items():
        rows = df.select("line_no", "vluchtid", strip("vluchtid").alias("_id"))
        orphans = rows.join(flight_ids, on="_id", how="left_anti")
        frames.append(orphans.select(F.lit(name).alias("table_name"), "line_no", "vluchtid"))
    return _union(frames)


def orphan_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed arrivals, departures and surveys that name no known flight."""
    return orphan_movements_from(
        cleansed_table(spark, source_dir, "vlucht"),
        {n: cleansed_table(spark, source_dir, n) for n in ("aankomst", "vertrek", "klant")},
    )


def flights_not_loaded_from(vlucht: DataFrame, maatschappijen: DataFrame) -> DataFrame:
    """Cleansed flights the fact leaves out, with the reason (code length or unknown airline)."""
    flights = vlucht.select("line_no", strip("vluchtid").alias("vluchtid"), strip("airlinecode").alias("airlinecode"))
    codes = airline_codes(maatschappijen).select(F.col("iata").alias("airlinecode"), F.lit(True).alias("_known"))
    joined = flights.join(codes, on="airlinecode", how="left")
    reason = (
        F.when(F.col("airlinecode").isNull() | (F.length("airlinecode") != 2), F.lit("code_length"))
        .when(F.col("_known").isNull(), F.lit("unknown_airline"))
    )
    return joined.select("line_no", "vluchtid", "airlinecode", reason.alias("reason")).filter(F.col("reason").isNotNull())


def flights_not_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed flights the fact leaves out without archiving them, with the reason."""
    return flights_not_loaded_from(
        cleansed_table(spark, source_dir, "vlucht"), cleansed_table(spark, source_dir, "maatschappijen")
    )


def fact_fill_cases_from(fact_cases: DataFrame) -> DataFrame:
    """Fact rows per combination of matched arrival and departure, with zero occupancies."""
    return fact_cases.groupBy("has_arrival", "has_departure").agg(
        F.count(F.lit(1)).alias("flights"), F.count(F.when(F.col("bezetting") == 0, True)).alias("zero_occupancy")
    )


def fact_fill_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact flights per combination of matched arrival and departure, with zero occupancies."""
    return fact_fill_cases_from(star_from_exports(spark, source_dir).fact_cases)


def raw_width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer text longer than its declared width, per table and column."""
    return _union([width_violations(raw_table(spark, source_dir, n), "raw", n, SPECS[n].raw_widths) for n in TABLE_NAMES])


def check_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text longer than its declared width, in the raw layer and in the built warehouse tables."""
    return raw_width_violations(spark, source_dir).unionByName(
        warehouse_width_violations(stored_star_from_exports(spark, source_dir))
    )


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, and each column's type and non-null count, for the six warehouse tables."""
    return profile(stored_star_from_exports(spark, source_dir).tables())


# Reference SQL (DuckDB, over the raw exports registered as views) ---------------------


def _raw_null_cells_sql() -> str:
    parts = []
    for n in TABLE_NAMES:
        for c in SPECS[n].data_columns:
            parts.append(
                f"SELECT '{n}' AS table_name, line_no, '{c}' AS column_name, \"{c}\" AS raw_value FROM \"{n}\" "
                f"WHERE \"{c}\" IS NULL OR \"{c}\" IN ({_NA_SQL})"
            )
    return " UNION ALL ".join(parts)


_NA_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
RAW_NULL_CELLS_SQL = _raw_null_cells_sql()
DUPLICATE_KEYS_SQL = with_layers(
    [n for n, _ in DEDUP_KEYS],
    " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, \"{k}\" AS key_value, count(*) AS rows, max(line_no) AS kept_line_no, "
        f"min(line_no) AS first_line_no FROM raw_{n} GROUP BY \"{k}\" HAVING count(*) > 1"
        for n, k in DEDUP_KEYS
    ),
)
REJECT_REASONS_SQL = with_layers(
    TABLE_NAMES,
    " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, reason, count(*) AS rejected FROM tag_{n} WHERE reason IS NOT NULL GROUP BY reason"
        for n in TABLE_NAMES
    ),
)
ORPHAN_MOVEMENTS_SQL = with_layers(
    ["vlucht", "aankomst", "vertrek", "klant"],
    " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, line_no, vluchtid FROM cleansed_{n} WHERE {sql_strip('vluchtid')} IS NULL OR "
        f"{sql_strip('vluchtid')} NOT IN (SELECT {sql_strip('vluchtid')} FROM cleansed_vlucht WHERE vluchtid IS NOT NULL)"
        for n in ("aankomst", "vertrek", "klant")
    ),
)
FLIGHTS_NOT_LOADED_SQL = with_layers(
    ["vlucht", "maatschappijen"],
    "SELECT line_no, " + sql_strip("vluchtid") + " AS vluchtid, " + sql_strip("airlinecode") + " AS airlinecode, "
    "CASE WHEN airlinecode IS NULL OR length(" + sql_strip("airlinecode") + ") <> 2 THEN 'code_length' "
    "ELSE 'unknown_airline' END AS reason FROM cleansed_vlucht WHERE airlinecode IS NULL OR length("
    + sql_strip("airlinecode") + ") <> 2 OR " + sql_strip("airlinecode") + " NOT IN (SELECT " + sql_strip("iata")
    + " FROM cleansed_maatschappijen WHERE iata IS NOT NULL)",
)
def _cast_failure_sql(kind: str, c: str) -> str | None:
    """DuckDB condition: the strict cast of column ``c`` for ``kind`` fails."""
    v = f'"{c}"'
    number = "'\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*'"
    integer = "'\\s*[+-]?\\d+\\s*'"
    clock = "'(0?[1-9]|1[0-2]):[0-5]\\d [AaPp][Mm]'"
    if kind in ("smallint", "smallint!"):
        bad = f"(NOT regexp_full_match({v}, {integer}) OR try_cast(trim({v}) AS SMALLINT) IS NULL)"
        return f"({v} IS NULL OR {bad})" if kind == "smallint!" else f"({v} IS NOT NULL AND {bad})"
    if kind == "double":
        return f"({v} IS NOT NULL AND NOT regexp_full_match({v}, {number}))"
    if kind == "decimal(2,1)":
        return (f"({v} IS NOT NULL AND (NOT regexp_full_match({v}, {number}) "
                f"OR try_cast(trim({v}) AS DECIMAL(2,1)) IS NULL))")
    if kind == "timestamp":
        return (f"({v} IS NOT NULL AND (NOT regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} "
                f"\\d{{2}}:\\d{{2}}:\\d{{2}}') OR try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NULL))")
    if kind == "time12":
        return f"({v} IS NOT NULL AND NOT regexp_full_match({v}, {clock}))"
    return None


def _cast_violations_sql() -> str:
    parts = []
    for n in CAST_CHECKED:
        for c, kind in SPECS[n].columns:
            cond = _cast_failure_sql(kind, c)
            if cond:
                parts.append(
                    f"SELECT '{n}' AS table_name, line_no, '{c}' AS column_name, \"{c}\" AS value FROM tag_{n} "
                    f"WHERE reason IS NULL AND {cond}"
                )
    return with_layers(CAST_CHECKED, " UNION ALL ".join(parts))


CAST_VIOLATIONS_SQL = _cast_violations_sql()
REJECT_RATE_PER_DAY_SQL = with_layers(
    [n for n, _ in MOVEMENT_TIMES],
    " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} "
        f"\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, "
        "count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS kept, "
        "count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicate_key, "
        "count(*) FILTER (WHERE reason = 'null_required') AS null_required "
        f"FROM tag_{n} GROUP BY 2"
        for n, t in MOVEMENT_TIMES
    ),
)
# The warehouse tables' columns with the types their build gives them.
WAREHOUSE_COLUMN_TYPES = {
    "luchthaven_dim": [("airport", "string"), ("city", "string"), ("country", "string"), ("iata", "string"),
                       ("icao", "string"), ("lat", "double"), ("lon", "double"), ("alt", "smallint"),
                       ("tz", "string"), ("dst", "string"), ("tzname", "string")],
    "maatschappij_dim": [("name", "string"), ("iata", "string"), ("icao", "string")],
    "vliegtuig_dim": [("airlinecode", "string"), ("vliegtuigcode", "string"), ("vliegtuigtype", "string"),
                      ("bouwjaar", "string"), ("merk", "string"), ("type", "string"), ("wake", "string"),
                      ("cat", "string"), ("capaciteit", "double"), ("vracht", "double")],
    "weer_dim": [(c, "string") for c in WEATHER_COLUMNS],
    "vlucht_fct": [("vluchtid", "string"), ("vluchtnr", "string"), ("maatschappij_id", "string"),
                   ("destcode", "string"), ("vliegtuigcode", "string"), ("bezetting", "smallint"),
                   ("aankomsttijd", "timestamp_ntz"), ("vertrektijd", "timestamp_ntz"), ("weer_id", "string"),
                   ("dest_luchthaven_id", "string")],
    "klant_dim": [("customer_id", "bigint"), ("vluchtid", "string"), ("operatie", "decimal(2,1)"),
                  ("faciliteiten", "decimal(2,1)"), ("shops", "decimal(2,1)")],
}
_WAREHOUSE_CTES = {"luchthaven_dim": "dim_airport", "maatschappij_dim": "dim_airline", "vliegtuig_dim": "dim_aircraft",
                   "weer_dim": "dim_weather", "vlucht_fct": "vlucht_fct", "klant_dim": "klant_dim"}
PROFILE_COLUMNS_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS data_type, "
        f"count(\"{column}\") AS non_null, count(*) AS row_count FROM {_WAREHOUSE_CTES[table]}"
        for table, columns in WAREHOUSE_COLUMN_TYPES.items()
        for column, kind in columns
    )
)
FACT_FILL_CASES_SQL = with_star(
    "SELECT has_arrival, has_departure, count(*) AS flights, count(*) FILTER (WHERE bezetting = 0) AS zero_occupancy "
    "FROM fact_cases GROUP BY 1, 2"
)


def _width_sql(layer: str, table: str, source: str, widths: dict[str, int]) -> list[str]:
    return [
        f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{c}' AS column_name, CAST({w} AS INTEGER) AS width, "
        f"count(*) AS violations, CAST(max(length(rtrim(\"{c}\", ' '))) AS INTEGER) AS max_length FROM {source} "
        f"WHERE length(rtrim(\"{c}\", ' ')) > {w} HAVING count(*) > 0"
        for c, w in widths.items()
    ]


CHECK_WIDTHS_SQL = with_star(
    " UNION ALL ".join(
        [s for n in TABLE_NAMES for s in _width_sql("raw", n, f"raw_{n}", SPECS[n].raw_widths)]
        + [
            s
            for t, src in (("luchthaven_dim", "dim_airport"), ("maatschappij_dim", "dim_airline"),
                           ("vliegtuig_dim", "dim_aircraft"), ("weer_dim", "dim_weather"), ("vlucht_fct", "vlucht_fct"),
                           ("klant_dim", "klant_dim"))
            for s in _width_sql("warehouse", t, src, WAREHOUSE_WIDTHS[t])
        ]
    ),
    extra_layers=("banen", "planning"),
)
