"""Fragments for writing each query's reference SQL (DuckDB dialect) over the raw
export tables, registered as views under their own names.

The reference SQL states what a query returns in plain relational terms (windows,
IN-lists, brute-force joins); tests run it in DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

from tarmac.functions.text import NA_TOKENS
from tarmac.plans.tables import SPECS, WEATHER_COLUMNS
from tarmac.spec import DOUBLE, RTRIM, SCORE, SMALLINT, SMALLINT_REQUIRED, TEXT, TIME_12H, TIMESTAMP

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def q(c: str) -> str:
    """A quoted SQL identifier."""
    return f'"{c}"'


def na(c: str) -> str:
    """SQL turning a cell equal to an NA token into null."""
    return f"CASE WHEN {q(c)} IN ({_NA_LIST}) THEN NULL ELSE {q(c)} END"


def strip(e: str) -> str:
    """SQL removing white space from both ends."""
    return f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"


def plain_number(e: str) -> str:
    """SQL for a stripped plain decimal number as double, else null."""
    s = strip(e)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN CAST({s} AS DOUBLE) END"


def _typed(kind: str, c: str) -> str:
    col = q(c)
    return {
        TEXT: col,
        RTRIM: f"rtrim({col}, ' ')",
        SMALLINT: f"CAST(trim({col}) AS SMALLINT)",
        SMALLINT_REQUIRED: f"CAST(trim({col}) AS SMALLINT)",
        DOUBLE: f"CAST(trim({col}) AS DOUBLE)",
        SCORE: f"CAST(trim({col}) AS DECIMAL(2,1))",
        TIMESTAMP: f"strptime({col}, '%Y-%m-%d %H:%M:%S')",
        TIME_12H: f"strftime(strptime(trim({col}), '%I:%M %p'), '%H:%M:%S')",
    }[kind]


def _dedup_last(source: str, keys: list[str], reason: str) -> str:
    part = ", ".join(q(k) for k in keys)
    return (
        f"SELECT *, CASE WHEN line_no = max(line_no) OVER (PARTITION BY {part}) THEN NULL "
        f"ELSE '{reason}' END AS reason FROM {source}"
    )


def _tag_steps(name: str) -> list[str]:
    """The recipe of table ``name`` as a chain of SELECTs over the previous step ``{prev}``."""
    if name in ("aankomst", "vertrek", "klant", "planning", "luchthavens"):
        key = {"planning": "vluchtnr", "luchthavens": "airport"}.get(name, "vluchtid")
        steps = [_dedup_last("{prev}", [key], "duplicate_key")]
        if name == "aankomst":
            steps.append(
                "SELECT * REPLACE (CASE WHEN reason IS NULL THEN coalesce(bezetting, '0') ELSE bezetting END "
                "AS bezetting) FROM {prev}"
            )
        if name == "vertrek":
            steps.append(
                "SELECT * REPLACE (CASE WHEN reason IS NULL THEN coalesce(vracht, '0') ELSE bezetting END "
                "AS bezetting) FROM {prev}"
            )
        required = {"aankomst": "aankomsttijd", "vertrek": "vertrektijd", "klant": "shops", "planning": "plantijd"}
        if name in required:
            steps.append(
                f"SELECT * REPLACE (CASE WHEN reason IS NULL AND {q(required[name])} IS NULL THEN 'null_required' "
                "ELSE reason END AS reason) FROM {prev}"
            )
        return steps
    if name == "maatschappijen":
        return [
            "SELECT *, CASE WHEN iata IN (';', ';;', '+', '??', '-+', '--', '^^', '--+', '\\N') "
            "OR icao IN (';', '+', '??', '-+', '--', '^^', '--+', '\\N') THEN 'blocked_code' END AS reason FROM {prev}"
        ]
    if name == "vliegtuig":
        return ["SELECT *, CASE WHEN airlinecode = '-' THEN 'placeholder_code' END AS reason FROM {prev}"]
    if name == "weer":
        return [_dedup_last("{prev}", list(WEATHER_COLUMNS), "duplicate_row")]
    return ["SELECT *, CAST(NULL AS VARCHAR) AS reason FROM {prev}"]


def layer_ctes(name: str) -> list[str]:
    """CTEs raw_<name>, tag_<name>, cleansed_<name> and archived_<name>."""
    spec = SPECS[name]
    raw_cols = ", ".join(f"{na(c)} AS {q(c)}" for c in spec.data_columns)
    ctes = [f"raw_{name} AS (SELECT line_no, {raw_cols} FROM {q(name)})"]
    prev = f"raw_{name}"
    for i, step in enumerate(_tag_steps(name)):
        ctes.append(f"tag{i}_{name} AS ({step.format(prev=prev)})")
        prev = f"tag{i}_{name}"
    ctes.append(f"tag_{name} AS (SELECT * FROM {prev})")
    typed = ", ".join(f"{_typed(kind, c)} AS {q(c)}" for c, kind in spec.columns)
    ctes.append(f"cleansed_{name} AS (SELECT line_no, {typed} FROM tag_{name} WHERE reason IS NULL)")
    cols = ", ".join(q(c) for c in spec.data_columns)
    ctes.append(f"archived_{name} AS (SELECT line_no, reason, {cols} FROM tag_{name} WHERE reason IS NOT NULL)")
    return ctes


_MEASURES = ", ".join(q(c) for c in WEATHER_COLUMNS[1:])


def star_ctes() -> list[str]:
    """CTEs for the six warehouse tables plus fact_cases, over the cleansed CTEs."""
    ctes: list[str] = []
    for n in ("luchthavens", "maatschappijen", "vliegtuig", "vliegtuigtype", "weer", "vlucht", "aankomst", "vertrek",
              "klant"):
        ctes += layer_ctes(n)
    ctes += [
        "dim_airport AS (SELECT airport, city, country, " + strip("iata") + " AS iata, icao, lat, lon, alt, tz, dst, "
        "tzname FROM cleansed_luchthavens WHERE line_no IN (SELECT min(line_no) FROM cleansed_luchthavens "
        "GROUP BY iata))",
        "airline_stripped AS (SELECT line_no, name, " + strip("iata") + " AS iata, icao FROM cleansed_maatschappijen)",
        "dim_airline AS (SELECT name, iata, icao FROM airline_stripped WHERE line_no IN "
        "(SELECT min(line_no) FROM airline_stripped GROUP BY iata))",
        "aircraft_joined AS (SELECT a.airlinecode, a.vliegtuigcode, " + strip("a.vliegtuigtype") + " AS vliegtuigtype, "
        "a.bouwjaar, t.merk, t.type, t.wake, t.cat, " + plain_number("t.capaciteit") + " AS capaciteit, "
        + plain_number("t.vracht") + " AS vracht, row_number() OVER (PARTITION BY a.vliegtuigcode "
        "ORDER BY a.line_no, t.line_no) AS rn FROM cleansed_vliegtuig a LEFT JOIN cleansed_vliegtuigtype t "
        "ON " + strip("a.vliegtuigtype") + " IS NOT DISTINCT FROM " + strip("t.iata") + ")",
        "dim_aircraft AS (SELECT airlinecode, vliegtuigcode, vliegtuigtype, bouwjaar, merk, type, wake, cat, "
        "capaciteit, vracht FROM aircraft_joined WHERE rn = 1)",
        "dim_weather AS (SELECT CASE WHEN regexp_full_match(datum, '\\d{4}-\\d{2}-\\d{2}') "
        "THEN strftime(try_strptime(datum, '%Y-%m-%d'), '%Y-%m-%d') END AS datum, " + _MEASURES + " FROM cleansed_weer)",
        "fl AS (SELECT line_no, " + strip("vluchtid") + " AS vluchtid, vluchtnr, " + strip("airlinecode")
        + " AS maatschappij_id, " + strip("destcode") + " AS destcode, vliegtuigcode FROM cleansed_vlucht "
        "WHERE length(" + strip("airlinecode") + ") = 2 AND " + strip("airlinecode") + " IN (SELECT "
        + strip("iata") + " FROM cleansed_maatschappijen WHERE iata IS NOT NULL))",
        "arr AS (SELECT " + strip("vluchtid") + " AS vluchtid, bezetting, aankomsttijd FROM cleansed_aankomst)",
        "dep AS (SELECT " + strip("vluchtid") + " AS vluchtid, vertrektijd FROM cleansed_vertrek)",
        "joined AS (SELECT fl.*, arr.vluchtid IS NOT NULL AS has_arrival, dep.vluchtid IS NOT NULL AS has_departure, "
        "arr.bezetting AS a_bez, arr.aankomsttijd AS a_time, dep.vertrektijd AS d_time FROM fl "
        "LEFT JOIN arr ON fl.vluchtid = arr.vluchtid LEFT JOIN dep ON fl.vluchtid = dep.vluchtid)",
        "filled AS (SELECT line_no, vluchtid, vluchtnr, maatschappij_id, destcode, vliegtuigcode, "
        "CAST(CASE WHEN has_arrival THEN a_bez WHEN has_departure THEN 0 END AS SMALLINT) AS bezetting, "
        "CASE WHEN has_arrival THEN a_time WHEN has_departure THEN CAST(CAST(d_time AS DATE) AS TIMESTAMP) END "
        "AS aankomsttijd, CASE WHEN has_departure THEN d_time WHEN has_arrival THEN "
        "CAST(CAST(a_time AS DATE) AS TIMESTAMP) END AS vertrektijd, has_arrival, has_departure FROM joined)",
        "fact_cases AS (SELECT *, CASE WHEN strftime(aankomsttijd, '%Y-%m-%d') IN (SELECT datum FROM dim_weather "
        "WHERE datum IS NOT NULL) THEN strftime(aankomsttijd, '%Y-%m-%d') END AS weer_id, CASE WHEN destcode IN "
        "(SELECT iata FROM dim_airport WHERE iata IS NOT NULL) THEN destcode END AS dest_luchthaven_id FROM filled)",
        "vlucht_fct AS (SELECT vluchtid, vluchtnr, maatschappij_id, destcode, vliegtuigcode, bezetting, aankomsttijd, "
        "vertrektijd, weer_id, dest_luchthaven_id FROM fact_cases)",
        "klant_dim AS (SELECT row_number() OVER (ORDER BY line_no) AS customer_id, vluchtid, operatie, faciliteiten, "
        "shops FROM cleansed_klant WHERE vluchtid IN (SELECT vluchtid FROM vlucht_fct WHERE vluchtid IS NOT NULL))",
    ]
    return ctes


def with_layers(names, body: str) -> str:
    """``body`` preceded by the raw, tagged, cleansed and archived CTEs of ``names``."""
    ctes = []
    for n in names:
        ctes += layer_ctes(n)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def with_star(body: str, extra_layers=()) -> str:
    """``body`` preceded by the CTEs of the whole star schema (and of ``extra_layers``)."""
    ctes = star_ctes()
    for n in extra_layers:
        ctes += layer_ctes(n)
    return "WITH " + ",\n".join(ctes) + "\n" + body
