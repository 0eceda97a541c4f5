"""Every query that has reference SQL returns the same rows as DuckDB running that SQL
over the same Parquet exports."""

from __future__ import annotations

import os

import pytest
from oracle import differences

from tarmac.plans import audits, cleanse, fixed_width, flat, operations, recover, reports, restore, warehouse

CASES = {
    "cleansed_aankomst": (cleanse.cleansed_aankomst, cleanse.CLEANSED_AANKOMST_SQL),
    "archived_aankomst": (cleanse.archived_aankomst, cleanse.ARCHIVED_AANKOMST_SQL),
    "cleansed_vertrek": (cleanse.cleansed_vertrek, cleanse.CLEANSED_VERTREK_SQL),
    "archived_vertrek": (cleanse.archived_vertrek, cleanse.ARCHIVED_VERTREK_SQL),
    "cleansed_klant": (cleanse.cleansed_klant, cleanse.CLEANSED_KLANT_SQL),
    "archived_klant": (cleanse.archived_klant, cleanse.ARCHIVED_KLANT_SQL),
    "cleansed_planning": (cleanse.cleansed_planning, cleanse.CLEANSED_PLANNING_SQL),
    "archived_planning": (cleanse.archived_planning, cleanse.ARCHIVED_PLANNING_SQL),
    "cleansed_luchthavens": (cleanse.cleansed_luchthavens, cleanse.CLEANSED_LUCHTHAVENS_SQL),
    "archived_luchthavens": (cleanse.archived_luchthavens, cleanse.ARCHIVED_LUCHTHAVENS_SQL),
    "cleansed_maatschappijen": (cleanse.cleansed_maatschappijen, cleanse.CLEANSED_MAATSCHAPPIJEN_SQL),
    "archived_maatschappijen": (cleanse.archived_maatschappijen, cleanse.ARCHIVED_MAATSCHAPPIJEN_SQL),
    "cleansed_vliegtuig": (cleanse.cleansed_vliegtuig, cleanse.CLEANSED_VLIEGTUIG_SQL),
    "archived_vliegtuig": (cleanse.archived_vliegtuig, cleanse.ARCHIVED_VLIEGTUIG_SQL),
    "cleansed_weer": (cleanse.cleansed_weer, cleanse.CLEANSED_WEER_SQL),
    "archived_weer": (cleanse.archived_weer, cleanse.ARCHIVED_WEER_SQL),
    "cleansed_vliegtuigtype": (cleanse.cleansed_vliegtuigtype, cleanse.CLEANSED_VLIEGTUIGTYPE_SQL),
    "cleansed_vlucht": (cleanse.cleansed_vlucht, cleanse.CLEANSED_VLUCHT_SQL),
    "cleansed_banen": (cleanse.cleansed_banen, cleanse.CLEANSED_BANEN_SQL),
    "dim_airport": (warehouse.dim_airport, warehouse.DIM_AIRPORT_SQL),
    "dim_airline": (warehouse.dim_airline, warehouse.DIM_AIRLINE_SQL),
    "dim_aircraft": (warehouse.dim_aircraft, warehouse.DIM_AIRCRAFT_SQL),
    "dim_weather": (warehouse.dim_weather, warehouse.DIM_WEATHER_SQL),
    "fact_flight": (warehouse.fact_flight, warehouse.FACT_FLIGHT_SQL),
    "fact_flight_cargo": (warehouse.fact_flight_cargo, warehouse.FACT_FLIGHT_CARGO_SQL),
    "dim_survey": (warehouse.dim_survey, warehouse.DIM_SURVEY_SQL),
    "check_primary_keys": (warehouse.check_primary_keys, warehouse.CHECK_PRIMARY_KEYS_SQL),
    "check_unique_keys": (warehouse.check_unique_keys, warehouse.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (warehouse.check_foreign_keys, warehouse.CHECK_FOREIGN_KEYS_SQL),
    "flights_per_country": (reports.flights_per_country, reports.FLIGHTS_PER_COUNTRY_SQL),
    "occupancy_per_airline": (reports.occupancy_per_airline, reports.OCCUPANCY_PER_AIRLINE_SQL),
    "flights_per_aircraft_type": (reports.flights_per_aircraft_type, reports.FLIGHTS_PER_AIRCRAFT_TYPE_SQL),
    "report_top5": (reports.report_top5, reports.REPORT_TOP5_SQL),
    "flights_per_day": (reports.flights_per_day, reports.FLIGHTS_PER_DAY_SQL),
    "occupancy_per_destination": (reports.occupancy_per_destination, reports.OCCUPANCY_PER_DESTINATION_SQL),
    "survey_scores_per_airline": (reports.survey_scores_per_airline, reports.SURVEY_SCORES_PER_AIRLINE_SQL),
    "landings_per_runway": (reports.landings_per_runway, reports.LANDINGS_PER_RUNWAY_SQL),
    "arrivals_per_hour": (reports.arrivals_per_hour, reports.ARRIVALS_PER_HOUR_SQL),
    "airline_fleet": (reports.airline_fleet, reports.AIRLINE_FLEET_SQL),
    "arrival_delay_vs_schedule": (reports.arrival_delay_vs_schedule, reports.ARRIVAL_DELAY_VS_SCHEDULE_SQL),
    "occupancy_per_weather_day": (reports.occupancy_per_weather_day, reports.OCCUPANCY_PER_WEATHER_DAY_SQL),
    "load_factor_per_airline": (reports.load_factor_per_airline, reports.LOAD_FACTOR_PER_AIRLINE_SQL),
    "peak_aircraft_per_gate": (operations.peak_aircraft_per_gate, operations.PEAK_AIRCRAFT_PER_GATE_SQL),
    "weather_delay_correlation": (operations.weather_delay_correlation, operations.WEATHER_DELAY_CORRELATION_SQL),
    "runway_peak_hour": (operations.runway_peak_hour, operations.RUNWAY_PEAK_HOUR_SQL),
    "aircraft_in_two_places": (operations.aircraft_in_two_places, operations.AIRCRAFT_IN_TWO_PLACES_SQL),
    "job_recover_icao_flights": (recover.job_recover_icao_flights, recover.RECOVER_ICAO_FLIGHTS_SQL),
    "job_export_fixed_width": (fixed_width.job_export_fixed_width, fixed_width.EXPORT_FIXED_WIDTH_SQL),
    "job_flat_flights": (flat.job_flat_flights, flat.FLAT_FLIGHTS_SQL),
    "job_restore_archived": (restore.job_restore_archived, restore.RESTORE_ARCHIVED_SQL),
    "raw_null_cells": (audits.raw_null_cells, audits.RAW_NULL_CELLS_SQL),
    "duplicate_keys": (audits.duplicate_keys, audits.DUPLICATE_KEYS_SQL),
    "cast_violations": (audits.cast_violations, audits.CAST_VIOLATIONS_SQL),
    "reject_reasons": (audits.reject_reasons, audits.REJECT_REASONS_SQL),
    "reject_rate_per_day": (audits.reject_rate_per_day, audits.REJECT_RATE_PER_DAY_SQL),
    "orphan_movements": (audits.orphan_movements, audits.ORPHAN_MOVEMENTS_SQL),
    "flights_not_loaded": (audits.flights_not_loaded, audits.FLIGHTS_NOT_LOADED_SQL),
    "fact_fill_cases": (audits.fact_fill_cases, audits.FACT_FILL_CASES_SQL),
    "check_widths": (audits.check_widths, audits.CHECK_WIDTHS_SQL),
    "profile_columns": (audits.profile_columns, audits.PROFILE_COLUMNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small, name):
    query, sql = CASES[name]
    assert differences(query(spark, small), small, sql) == []


@pytest.mark.parametrize("name", ["flights_per_country", "occupancy_per_airline", "flights_per_aircraft_type"])
def test_report_order(spark, small, name):
    query, sql = CASES[name]
    assert differences(query(spark, small), small, sql, ordered=True) == []


# On the odd tables (nulls, repeated rows, repeated keys) these queries succeed; the others
# meet kept values that do not cast (a score of 10, an airport without altitude, a time 'tbd').
ODD_SAFE = [
    "cleansed_aankomst", "archived_aankomst", "archived_vertrek", "archived_klant", "cleansed_planning",
    "archived_planning", "archived_luchthavens", "cleansed_maatschappijen", "archived_maatschappijen",
    "cleansed_vliegtuig", "archived_vliegtuig", "cleansed_weer", "archived_weer", "cleansed_vliegtuigtype",
    "cleansed_vlucht", "cleansed_banen", "dim_airline", "dim_aircraft", "dim_weather", "check_unique_keys",
    "landings_per_runway", "arrivals_per_hour", "weather_delay_correlation", "arrival_delay_vs_schedule", "airline_fleet", "raw_null_cells",
    "duplicate_keys", "cast_violations", "reject_reasons", "reject_rate_per_day", "orphan_movements", "flights_not_loaded",
]
ODD_FAILING = {
    "cleansed_klant": "operatie",
    "cleansed_luchthavens": "alt",
    "cleansed_vertrek": "vertrektijd",
    "fact_flight": "vertrektijd|alt",
}


@pytest.fixture(scope="module")
def odd(data_root):
    """The odd tables, kept beside the scale-factor folders."""
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", ODD_SAFE)
def test_odd_tables_match_reference_sql(spark, odd, name):
    query, sql = CASES[name]
    assert differences(query(spark, odd), odd, sql) == []


@pytest.mark.parametrize("name", sorted(ODD_FAILING))
def test_odd_tables_fail_where_kept_values_do_not_cast(spark, odd, name):
    query, _ = CASES[name]
    with pytest.raises(Exception, match=ODD_FAILING[name]):
        query(spark, odd).collect()
