"""Gate and runway peaks and overlapping stays, on made-up movements."""

from __future__ import annotations

import datetime as dt

from tarmac.plans.operations import (
    aircraft_in_two_places_from,
    peak_aircraft_per_gate_from,
    runway_peak_hour_from,
)

# Made up for the test: flight, gate, arrival and departure.
STAYS = [
    ("1", "A1", "2020-01-01 10:00:00", "2020-01-02 12:00:00"),
    (" 2", "A1", "2020-01-01 11:00:00", "2020-01-01 12:00:00"),
    ("3", "A1", "2020-01-01 12:00:00", "2020-01-01 13:00:00"),
    ("4", "A1", "2020-01-02 09:00:00", "2020-01-02 10:00:00"),
    ("5", "A1", "2020-01-02 12:00:00", "2020-01-04 12:00:00"),
    ("6", "B1", "2020-01-01 08:00:00", "2020-01-01 09:00:00"),
    ("7", "B1", "2020-01-01 08:00:00", "2020-01-01 08:30:00"),
    ("8", "B1", "2020-01-01 08:00:00", "2020-01-01 08:00:00"),
    ("9", None, "2020-01-01 08:00:00", "2020-01-01 09:00:00"),
    (None, "B1", "2020-01-01 08:00:00", "2020-01-01 09:00:00"),
]


def test_peaks_count_overnight_stays_and_not_those_that_end_at_that_moment(spark):
    rows = spark.createDataFrame(STAYS, "vluchtid string, gate string, came string, went string")
    arrivals = rows.selectExpr("vluchtid", "gate", "cast(came as timestamp_ntz) aankomsttijd")
    departures = rows.selectExpr("trim(vluchtid) vluchtid", "cast(went as timestamp_ntz) vertrektijd")
    got = {(r.gate, r.day): (r.stays, r.peak) for r in peak_aircraft_per_gate_from(arrivals, departures).collect()}
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    assert got == {("A1", first): (3, 2), ("A1", second): (2, 2), ("B1", first): (2, 2)}


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_busiest_hour_may_cross_the_clock_and_midnight(spark):
    landed = [("1", "2020-01-01 10:30:00"), ("1", "2020-01-01 11:29:59"), ("1", "2020-01-01 11:30:00"), ("1", "2020-01-01 23:50:00"), (None, "2020-01-01 10:30:00"),
              ("2", "2020-01-01 09:00:00"), ("2", "2020-01-01 09:00:00")]
    left = [("1", "2020-01-02 00:10:00"), ("1", "2020-01-02 00:49:00"), ("1 ", "2020-01-01 10:31:00")]
    arrivals = spark.createDataFrame(landed, "baan string, t string").selectExpr("baan", "cast(t as timestamp_ntz) aankomsttijd")
    departures = spark.createDataFrame(left, "baan string, t string").selectExpr("baan", "cast(t as timestamp_ntz) vertrektijd")
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    assert sorted(map(tuple, runway_peak_hour_from(arrivals, departures).collect())) == [
        ("1", first, 4, 3, at("2020-01-01 23:50:00")), ("1", second, 2, 2, at("2020-01-02 00:10:00")),
        ("1 ", first, 1, 1, at("2020-01-01 10:31:00")), ("2", first, 2, 2, at("2020-01-01 09:00:00"))]


def test_stays_of_one_aircraft_that_share_time(spark):
    stays = [("1", "VX", "2020-01-01 10:00:00", "2020-01-03 12:00:00"), ("2", " VX", "2020-01-02 11:00:00", "2020-01-02 12:00:00"),
             ("3", "VX", "2020-01-03 12:00:00", "2020-01-03 13:00:00"), ("5", "VX", "2020-01-02 11:00:00", "2020-01-04 12:00:00"),
             ("6", "vx", "2020-01-01 10:00:00", "2020-01-03 12:00:00"), ("7", "", "2020-01-01 10:00:00", "2020-01-03 12:00:00"),
             ("8", "", "2020-01-01 10:00:00", "2020-01-03 12:00:00"), (None, "VX", "2020-01-01 10:00:00", "2020-01-03 12:00:00")]
    rows = spark.createDataFrame(stays, "vluchtid string, vliegtuigcode string, came string, went string")
    arrivals = rows.selectExpr("vluchtid", "vliegtuigcode", "cast(came as timestamp_ntz) aankomsttijd")
    departures = rows.selectExpr("vluchtid", "cast(went as timestamp_ntz) vertrektijd")
    found = aircraft_in_two_places_from(arrivals, departures).selectExpr("first_vluchtid", "second_vluchtid", "overlap_start", "overlap_end")
    assert sorted(map(tuple, found.collect())) == [
        ("1", "2", at("2020-01-02 11:00:00"), at("2020-01-02 12:00:00")), ("1", "5", at("2020-01-02 11:00:00"), at("2020-01-03 12:00:00")),
        ("2", "5", at("2020-01-02 11:00:00"), at("2020-01-02 12:00:00")), ("5", "3", at("2020-01-03 12:00:00"), at("2020-01-03 13:00:00"))]


def test_runway_days_are_folded_without_a_sort(spark):
    moved = spark.createDataFrame([("1", "1969-12-31 23:30:00"), ("1", "2100-02-28 10:00:00")], "baan string, t string")
    arrivals = moved.selectExpr("baan", "cast(t as timestamp_ntz) aankomsttijd")
    peaks = runway_peak_hour_from(arrivals, moved.selectExpr("baan", "cast(t as timestamp_ntz) vertrektijd"))
    assert "SortAggregate" not in peaks._jdf.queryExecution().executedPlan().toString()
    assert sorted((str(r["day"]), r["movements"], r["peak"], str(r["peak_start"])) for r in peaks.collect()) == [
        ("1969-12-31", 2, 2, "1969-12-31 23:30:00"), ("2100-02-28", 2, 2, "2100-02-28 10:00:00")]
