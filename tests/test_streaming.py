"""Streams over invented exports that grow file by file end equal to the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.plans.cleanse import cleansed, cleansed_table
from tarmac.plans.tables import SPECS
from tarmac.plans.warehouse import build_star, dim_airport_from, dim_weather_from
from tarmac.streaming import arrivals, fact, upserts


def rows_of(spark, name, rows):
    cols = SPECS[name].data_columns
    data = [tuple([line] + [r.get(c) for c in cols]) for line, r in rows]
    return spark.createDataFrame(data, SPECS[name].raw_schema)


def append_chunks(spark, name, chunks, folder):
    for chunk in chunks:
        rows_of(spark, name, chunk).coalesce(1).write.mode("append").parquet(folder)


# Made-up arrival rows in three deliveries: a late correction for flight 1 in the last one,
# a blank-padded id, null ids, a correction without a time, and a row older than one seen.
ARRIVAL_CHUNKS = [
    [(1, {"vluchtid": "1", "bezetting": "10", "aankomsttijd": "2020-01-01 08:00:00"}),
     (2, {"vluchtid": "2", "bezetting": None, "aankomsttijd": "2020-01-02 09:00:00"}),
     (3, {"vluchtid": None, "bezetting": "5", "aankomsttijd": "2020-01-02 10:00:00"})],
    [(7, {"vluchtid": "3", "bezetting": "30", "aankomsttijd": "2020-01-03 11:00:00"}),
     (8, {"vluchtid": "2 ", "bezetting": "22", "aankomsttijd": "2020-01-02 12:00:00"}),
     (9, {"vluchtid": None, "bezetting": "6", "aankomsttijd": "2020-01-04 13:00:00"})],
    [(5, {"vluchtid": "3", "bezetting": "31", "aankomsttijd": "2020-01-03 07:00:00"}),
     (12, {"vluchtid": "1", "bezetting": "90", "aankomsttijd": "2020-01-05 14:00:00"}),
     (13, {"vluchtid": "4", "bezetting": "40", "aankomsttijd": "2020-01-05 15:00:00"}),
     (14, {"vluchtid": "4", "bezetting": "41", "aankomsttijd": None})],
]


def all_rows(chunks):
    return [row for chunk in chunks for row in chunk]


def test_arrival_stream_equals_batch_cleansing(spark, fresh_dir):
    export = os.path.join(fresh_dir, "export")
    append_chunks(spark, "aankomst", ARRIVAL_CHUNKS, export)
    arrivals.start_arrivals(spark, export, f"{fresh_dir}/tables", f"{fresh_dir}/ckpt", files_per_batch=1).awaitTermination()
    kept, archived = arrivals.cleansed_and_archived(spark, f"{fresh_dir}/tables")
    raw = rows_of(spark, "aankomst", all_rows(ARRIVAL_CHUNKS))
    batch_kept = cleansed(SPECS["aankomst"].raw_layer(raw), "aankomst")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, batch_kept.collect()))
    # "2" and "2 " are different ids, so both survive; line 13 loses to 14, which has no time.
    reasons = {r["line_no"]: r["reason"] for r in archived.collect()}
    assert reasons == {1: "duplicate_key", 3: "duplicate_key", 5: "duplicate_key", 13: "duplicate_key",
                       14: "null_required"}


def test_day_counts_follow_the_current_rows(spark, fresh_dir):
    export = os.path.join(fresh_dir, "export")
    append_chunks(spark, "aankomst", ARRIVAL_CHUNKS, export)
    arrivals.start_arrivals(spark, export, f"{fresh_dir}/tables", f"{fresh_dir}/ckpt", files_per_batch=1).awaitTermination()
    got = {str(r["day"]): r["arrivals"] for r in arrivals.arrivals_per_day(spark, f"{fresh_dir}/tables").collect()}
    # Kept rows: line 12 (day 5), lines 2 and 8 (day 2), line 7 (day 3), the null id's line 9 (day 4).
    assert got == {"2020-01-02": 2, "2020-01-03": 1, "2020-01-04": 1, "2020-01-05": 1}


def test_current_rows_over_whole_tables_and_retries(spark, fresh_dir, monkeypatch):
    monkeypatch.setattr(upserts, "FULL_EVERY", 2)
    table = upserts.CurrentRows(f"{fresh_dir}/table", ("id",), "id string, line_no bigint, value string")
    assert table.current(spark).count() == 0
    batches = [
        [("a", 1, "a1"), ("b", 2, "b2"), (None, 3, "n3")],
        [("a", 5, "a5"), (None, 4, "n4")],
        [("b", 1, "late")],
        [("c", 6, "c6"), ("a", 2, "late")],
        [("a", 9, None)],
    ]
    became_current = []
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, table.schema)
        table.merge(frame, number)
        # The same batch again, as after a failure.
        became_current.append({r["line_no"] for r in table.merge(frame, number).collect()})
    assert became_current == [{1, 2, 3}, {4, 5}, set(), {6}, {9}]
    got = {(r["id"], r["line_no"], r["value"]) for r in table.current(spark).collect()}
    assert got == {("a", 9, None), ("b", 2, "b2"), (None, 4, "n4"), ("c", 6, "c6")}


def test_fact_stream_equals_batch_fact(spark, fresh_dir, small):
    export = os.path.join(fresh_dir, "export")
    # Made-up flights of the small tables' airlines, with a repeated id and a blank-padded one.
    airline = spark.read.parquet(f"{small}/maatschappijen.parquet").filter(F.length(F.trim("iata")) == 2)
    code = cleansed(SPECS["maatschappijen"].raw_layer(airline.select("line_no", "name", "iata", "icao")),
                    "maatschappijen").first()["iata"].strip()
    flights = [
        [(1, {"vluchtid": "1", "vluchtnr": "F1", "airlinecode": code, "destcode": "AAA", "vliegtuigcode": "V1"}),
         (2, {"vluchtid": "2 ", "vluchtnr": "F2", "airlinecode": f" {code}", "destcode": "BBB", "vliegtuigcode": "V2"})],
        [(3, {"vluchtid": "3", "vluchtnr": "F3", "airlinecode": code, "destcode": None, "vliegtuigcode": None}),
         (4, {"vluchtid": "4", "vluchtnr": "F4", "airlinecode": "ZZZ", "destcode": "AAA", "vliegtuigcode": "V1"})],
        [(5, {"vluchtid": "1", "vluchtnr": "F1b", "airlinecode": code, "destcode": "AAA", "vliegtuigcode": "V1"})],
    ]
    departures = [
        [(1, {"vluchtid": "3", "vracht": "2", "vertrektijd": "2020-01-02 14:00:00"})],
        [(2, {"vluchtid": "1", "vertrektijd": "2020-01-05 18:00:00"}), (3, {"vluchtid": "2", "vertrektijd": None})],
        [],
    ]
    log, snapshots = f"{fresh_dir}/log", f"{fresh_dir}/snapshots"
    # First delivery, then a compaction, then the remaining deliveries.
    append_chunks(spark, "vlucht", flights[:1], f"{export}/vlucht")
    append_chunks(spark, "aankomst", ARRIVAL_CHUNKS[:1], f"{export}/aankomst")
    append_chunks(spark, "vertrek", departures[:1], f"{export}/vertrek")
    fact.start_fact_stream(spark, export, small, log, f"{fresh_dir}/ckpt", files_per_batch=1).awaitTermination()
    upto = fact.compact_fact_log(spark, log, snapshots)
    assert upto >= 0
    append_chunks(spark, "vlucht", flights[1:], f"{export}/vlucht")
    append_chunks(spark, "aankomst", ARRIVAL_CHUNKS[1:], f"{export}/aankomst")
    append_chunks(spark, "vertrek", [c for c in departures[1:] if c], f"{export}/vertrek")
    fact.start_fact_stream(spark, export, small, log, f"{fresh_dir}/ckpt", files_per_batch=1).awaitTermination()
    weather = dim_weather_from(cleansed_table(spark, small, "weer"))
    airports = dim_airport_from(cleansed_table(spark, small, "luchthavens"))
    streamed = fact.current_fact(fact.read_fact_log(spark, log, snapshots), weather, airports)
    from_log_only = fact.current_fact(fact.read_fact_log(spark, log), weather, airports)
    assert sorted(map(tuple, from_log_only.collect()), key=str) == sorted(map(tuple, streamed.collect()), key=str)
    newer = fact.read_fact_log(spark, log, snapshots).filter(f"batch_id > {upto}").count()
    assert newer > 0

    def batch(name, chunks):
        return cleansed(SPECS[name].raw_layer(rows_of(spark, name, all_rows(chunks))), name)

    star = build_star({
        "vlucht": batch("vlucht", flights), "aankomst": batch("aankomst", ARRIVAL_CHUNKS),
        "vertrek": batch("vertrek", departures), "maatschappijen": cleansed_table(spark, small, "maatschappijen"),
        "weer": cleansed_table(spark, small, "weer"), "luchthavens": cleansed_table(spark, small, "luchthavens"),
        "vliegtuig": cleansed_table(spark, small, "vliegtuig"), "vliegtuigtype": cleansed_table(spark, small, "vliegtuigtype"),
        "klant": cleansed_table(spark, small, "klant"),
    })
    expected = sorted(map(tuple, star.vlucht_fct.collect()), key=str)
    assert sorted(map(tuple, streamed.collect()), key=str) == expected
    assert len(expected) == 5


def test_a_batch_keeps_the_rows_that_it_replaced(spark, fresh_dir):
    schema = "line_no bigint, id string, v string"
    table = upserts.CurrentRows(f"{fresh_dir}/current", ("id",), schema)
    table.merge(spark.createDataFrame([(1, "a", "x"), (2, None, "n"), (3, "c", "c")], schema), 0)
    table.merge(spark.createDataFrame([(5, "a", "y"), (6, "b", "z"), (7, None, "m"), (0, "c", "late")], schema), 1)
    rows = lambda df: sorted((r["line_no"], r["id"], r["v"]) for r in df.collect())
    assert rows(table.replaced(spark, 0)) == []
    assert rows(table.replaced(spark, 1)) == [(1, "a", "x"), (2, None, "n")]
    among = spark.createDataFrame([("a",)], "id string")
    assert rows(table.before(spark, 2, among)) == [(5, "a", "y")]


def test_a_batch_reads_only_the_earlier_rows_of_its_keys(spark, fresh_dir):
    schema = "id string, line_no bigint, value string"
    tables = [upserts.CurrentRows(f"{fresh_dir}/{n}", ("id",), schema, numbered=n) for n in (True, False)]
    batches = [[("a", 1, "a1"), ("b", 2, "b2"), ("c", 3, "c3"), (None, 4, "n4")], [("a", 6, "a6"), ("c", 7, "c7")],
               [("a", 8, "a8"), ("b", 0, "late"), (None, 9, "n9"), ("d", 5, "d5")]]
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, schema)
        if number == 2:
            assert {r["line_no"] for r in tables[0]._met_by(frame, 2).collect()} == {6, 2, 4}
        results = [sorted(map(str, t.merge(frame, number).collect())) for t in tables]
        assert results[0] == results[1]
        results = [sorted(map(str, t.replaced(spark, number).collect())) for t in tables]
        assert results[0] == results[1]
    assert sorted(map(str, tables[0].current(spark).collect())) == sorted(map(str, tables[1].current(spark).collect()))
