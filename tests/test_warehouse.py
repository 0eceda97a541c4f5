"""The star schema on a tiny invented airport: fills, lookups, dedup order and checks."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.plans.cleanse import cleansed
from tarmac.plans.tables import SPECS
from tarmac.plans.warehouse import (
    build_star,
    dim_aircraft_from,
    dim_survey_from,
    fact_flight,
    foreign_key_violations,
    primary_key_violations,
    stored_star_from_exports,
    unique_key_violations,
)
from tarmac.sources.store import stored_under


def raw(spark, name, rows):
    """Raw rows of ``name`` from dicts; line_no is the row's position, missing columns null."""
    cols = SPECS[name].data_columns
    data = [tuple([i + 1] + [r.get(c) for c in cols]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SPECS[name].raw_schema)


def weather_row(day, tg="10"):
    row = {c: "1" for c in SPECS["weer"].data_columns}
    row.update(datum=day, tg=tg)
    return row


@pytest.fixture(scope="module")
def star(spark):
    # A made-up airport: two airlines, one unknown, three destinations and five flights.
    tables = {
        "maatschappijen": raw(spark, "maatschappijen", [
            {"name": "Home Air", "iata": "HA ", "icao": "HAA"},
            {"name": "Other", "iata": "OT", "icao": "OTH"},
            {"name": "Later Home", "iata": "HA", "icao": "HAB"},
            {"name": "No Code", "iata": None, "icao": None},
        ]),
        "luchthavens": raw(spark, "luchthavens", [
            {"airport": "Alpha", "country": "Nowhere", "iata": "AAA", "alt": "5", "lat": "1.5", "lon": "2"},
            {"airport": "Beta", "country": "Elsewhere", "iata": " BBB", "alt": "7"},
            {"airport": "Beta 2", "country": "Elsewhere", "iata": "BBB", "alt": "8"},
            {"airport": "Gamma", "country": None, "iata": None, "alt": "9"},
        ]),
        "weer": raw(spark, "weer", [weather_row("2014-01-01"), weather_row("2014-01-02", "20")]),
        "vlucht": raw(spark, "vlucht", [
            {"vluchtid": "1 ", "vluchtnr": "HA1", "airlinecode": "HA", "destcode": "AAA", "vliegtuigcode": "V1"},
            {"vluchtid": "2", "vluchtnr": "HA2", "airlinecode": " HA", "destcode": "BBB ", "vliegtuigcode": "V1"},
            {"vluchtid": "3", "vluchtnr": "OT3", "airlinecode": "OT", "destcode": "ZZZ", "vliegtuigcode": "V2"},
            {"vluchtid": "4", "vluchtnr": "OT4", "airlinecode": "OT", "destcode": "AAA", "vliegtuigcode": None},
            {"vluchtid": "5", "vluchtnr": "XX5", "airlinecode": "XX", "destcode": "AAA", "vliegtuigcode": "V1"},
            {"vluchtid": "6", "vluchtnr": "HAX6", "airlinecode": "HAX", "destcode": "AAA", "vliegtuigcode": "V1"},
        ]),
        "aankomst": raw(spark, "aankomst", [
            {"vluchtid": "1", "bezetting": "120", "aankomsttijd": "2014-01-01 10:00:00"},
            {"vluchtid": "2", "bezetting": None, "aankomsttijd": "2014-01-02 23:30:00"},
        ]),
        "vertrek": raw(spark, "vertrek", [
            {"vluchtid": "1", "vracht": "3", "vertrektijd": "2014-01-01 12:00:00"},
            {"vluchtid": "3 ", "vertrektijd": "2014-01-05 08:15:00"},
        ]),
        "klant": raw(spark, "klant", [
            {"vluchtid": "1", "operatie": "7.25", "faciliteiten": "5", "shops": "6"},
            {"vluchtid": "1 ", "operatie": "1", "faciliteiten": "1", "shops": "1"},
            {"vluchtid": "3", "operatie": None, "faciliteiten": "2", "shops": "9.9"},
        ]),
        "vliegtuig": raw(spark, "vliegtuig", [
            {"airlinecode": "HA", "vliegtuigcode": "V1", "vliegtuigtype": " 320 ", "bouwjaar": "2001"},
            {"airlinecode": "OT", "vliegtuigcode": "V2", "vliegtuigtype": None},
            {"airlinecode": "HA", "vliegtuigcode": "V1", "vliegtuigtype": "777"},
        ]),
        "vliegtuigtype": raw(spark, "vliegtuigtype", [
            {"iata": "320", "merk": "Airbus ", "capaciteit": "180", "vracht": "1d"},
            {"iata": "320 ", "merk": "Second", "capaciteit": "1"},
            {"iata": None, "merk": "Nameless", "capaciteit": "many"},
        ]),
    }
    return build_star({n: cleansed(df, n) for n, df in tables.items()})


def by_id(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fact_keeps_two_character_known_airlines(star):
    assert sorted(by_id(star.vlucht_fct, "vluchtid")) == ["1", "2", "3", "4"]


def test_fact_fills(star):
    fact = by_id(star.vlucht_fct, "vluchtid")
    assert fact["1"]["bezetting"] == 120 and fact["1"]["vertrektijd"] == dt.datetime(2014, 1, 1, 12)
    assert fact["2"]["bezetting"] == 0  # filled to 0 by the arrivals cleansing
    assert fact["2"]["vertrektijd"] == dt.datetime(2014, 1, 2)  # midnight of the arrival day
    assert fact["3"]["bezetting"] == 0 and fact["3"]["aankomsttijd"] == dt.datetime(2014, 1, 5)
    assert fact["4"]["bezetting"] is None and fact["4"]["aankomsttijd"] is None


def test_fact_lookups(star):
    fact = by_id(star.vlucht_fct, "vluchtid")
    assert [fact[k]["weer_id"] for k in "1234"] == ["2014-01-01", "2014-01-02", None, None]
    assert [fact[k]["dest_luchthaven_id"] for k in "1234"] == ["AAA", "BBB", None, "AAA"]
    assert fact["2"]["maatschappij_id"] == "HA"


def test_airline_dimension_strips_then_keeps_first(star):
    rows = by_id(star.maatschappij_dim, "iata")
    assert rows["HA"]["name"] == "Home Air" and None in rows and len(rows) == 3


def test_airport_dimension_keeps_first_then_strips(star):
    rows = sorted((r["iata"] or "", r["airport"]) for r in star.luchthaven_dim.collect())
    assert rows == [("", "Gamma"), ("AAA", "Alpha"), ("BBB", "Beta"), ("BBB", "Beta 2")]
    assert [r["table_name"] for r in unique_key_violations(star).collect()] == ["luchthaven_dim"]


def test_aircraft_dimension_first_aircraft_then_first_type(star):
    rows = by_id(star.vliegtuig_dim, "vliegtuigcode")
    assert rows["V1"]["vliegtuigtype"] == "320" and rows["V1"]["merk"] == "Airbus"
    assert rows["V1"]["capaciteit"] == 180.0 and rows["V1"]["vracht"] is None
    assert rows["V2"]["merk"] == "Nameless" and rows["V2"]["capaciteit"] is None  # null type matches null code


def test_survey_numbering_uses_unstripped_ids(star):
    rows = [(r["customer_id"], r["vluchtid"], float(r["operatie"] or 0)) for r in star.klant_dim.collect()]
    assert sorted(rows) == [(1, "1", 7.3), (2, "3", 0.0)]


def test_checks_pass_except_planted(star):
    assert primary_key_violations(star).count() == 0
    fk = sorted((r["child"], r["key_value"]) for r in foreign_key_violations(star).collect())
    assert fk == []


def test_aircraft_requires_key_columns(spark):
    planes = spark.createDataFrame([], "line_no bigint, vliegtuigcode string")
    types = spark.createDataFrame([], "line_no bigint, iata string")
    with pytest.raises(KeyError, match="vliegtuigtype"):
        dim_aircraft_from(planes, types)


def test_the_stored_fact_is_read_by_column(spark, small):
    star = stored_star_from_exports(spark, small)
    assert star.fact_cases.inputFiles() and star.fact_cases.count() == fact_flight(spark, small).count()


def test_lookups_do_not_shuffle_the_flights(spark, small, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        fact_flight(spark, small).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and not [j for j in joins if any(key in j for key in ("maatschappij_id", "_day", "weer_id", "destcode"))]


def test_surveys_meet_the_flights_once_and_are_numbered_alike(spark, fresh_dir):
    # Made-up surveys, some of them of flights that were not loaded.
    surveys = spark.createDataFrame([(3 * i, str(i % 7), 1, 2, 3) for i in range(40)] + [(500, None, 1, 2, 3)],
                                    "line_no bigint, vluchtid string, operatie int, faciliteiten int, shops int")
    flights = spark.createDataFrame([("1",), ("4",), ("4",), (None,)], "vluchtid string")
    stored = dim_survey_from(surveys, flights, stored_under(spark, f"{fresh_dir}/lines"))
    assert sorted(stored.collect()) == sorted(dim_survey_from(surveys, flights).collect())
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and stored.count() == 12
