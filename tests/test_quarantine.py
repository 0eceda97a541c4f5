"""Ordered quarantine rules: dedup, fills, rejects; both sides always cover the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators.quarantine import (
    AssignFrom,
    BlockValues,
    FillNull,
    KeepLastCopy,
    KeepLastPerKey,
    Recipe,
    RejectEqual,
    RequireNotNull,
    keep_one_per_group,
    rejected,
    union_rejects,
)

ARRIVALS = "line_no bigint, vluchtid string, bezetting string, aankomsttijd string"


def reasons(tagged):
    return {r["line_no"]: (r["_reason"], r["bezetting"]) for r in tagged.collect()}


def test_dedup_before_null_check_loses_the_key(spark):
    # Made-up arrival rows: flight 1's last row has no time, so flight 1 vanishes entirely.
    rows = [
        (1, "1", "100", "2014-01-01 10:00:00"),
        (2, "2", None, "2014-01-01 11:00:00"),
        (3, "1", None, None),
        (4, "3", None, None),
    ]
    df = spark.createDataFrame(rows, ARRIVALS)
    recipe = Recipe((KeepLastPerKey(("vluchtid",)), FillNull("bezetting", "0"), RequireNotNull("aankomsttijd")))
    got = reasons(recipe.tag(df))
    assert got == {
        1: ("duplicate_key", "100"),
        2: (None, "0"),
        3: ("null_required", "0"),
        4: ("null_required", "0"),
    }


def test_null_keys_form_one_group_and_keys_are_exact_text(spark):
    rows = [(1, None, "1", "t"), (2, None, "2", "t"), (3, "7 ", "3", "t"), (4, "7", "4", "t"), (5, "7", "5", "t")]
    df = spark.createDataFrame(rows, ARRIVALS)
    got = reasons(Recipe((KeepLastPerKey(("vluchtid",)),)).tag(df))
    assert {k for k, (r, _) in got.items() if r is None} == {2, 3, 5}


def test_fill_touches_only_live_rows(spark):
    rows = [(1, "1", None, "t"), (2, "1", None, "t")]
    df = spark.createDataFrame(rows, ARRIVALS)
    got = reasons(Recipe((KeepLastPerKey(("vluchtid",)), FillNull("bezetting", "0"))).tag(df))
    assert got == {1: ("duplicate_key", None), 2: (None, "0")}


def test_assign_from_copies_cargo_with_default(spark):
    df = spark.createDataFrame([(1, "5", "80"), (2, None, "80")], "line_no bigint, vracht string, bezetting string")
    out = Recipe((AssignFrom("bezetting", "vracht", "0"),)).tag(df)
    assert sorted((r["line_no"], r["bezetting"]) for r in out.collect()) == [(1, "5"), (2, "0")]


def test_blocked_codes_never_block_null_and_match_exactly(spark):
    rows = [(1, ";", "X"), (2, None, None), (3, " ??", "Y"), (4, "AB", "--"), (5, "\\n", "Z"), (6, ";;", "Q"),
            (7, "CD", ";;")]
    df = spark.createDataFrame(rows, "line_no bigint, iata string, icao string")
    rule = BlockValues((("iata", (";", ";;", "--")), ("icao", (";", "--"))))
    kept, rejected = Recipe((rule,)).split(df)
    assert sorted(r["line_no"] for r in kept.collect()) == [2, 3, 5, 7]
    assert sorted(r["line_no"] for r in rejected.collect()) == [1, 4, 6]


def test_reject_equal_is_null_safe(spark):
    df = spark.createDataFrame([(1, "-"), (2, None), (3, " -")], "line_no bigint, airlinecode string")
    kept, rejected = Recipe((RejectEqual("airlinecode", "-"),)).split(df)
    assert sorted(r["line_no"] for r in kept.collect()) == [2, 3]
    assert [r["reason"] for r in rejected.collect()] == ["placeholder_code"]


def test_copies_equal_with_nulls_keep_the_last(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", "x"), (4, "b", None)]
    df = spark.createDataFrame(rows, "line_no bigint, c1 string, c2 string")
    kept, rejected = Recipe((KeepLastCopy(("c1", "c2")),)).split(df)
    assert sorted(r["line_no"] for r in kept.collect()) == [2, 3, 4]
    assert [(r["line_no"], r["reason"]) for r in rejected.collect()] == [(1, "duplicate_row")]


def test_split_covers_every_row_once(spark):
    df = spark.range(0, 2000).select(
        F.col("id").alias("line_no"),
        (F.col("id") % 37).cast("string").alias("vluchtid"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.lit("9")).alias("bezetting"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.lit("t")).alias("aankomsttijd"),
    )
    recipe = Recipe((KeepLastPerKey(("vluchtid",)), FillNull("bezetting", "0"), RequireNotNull("aankomsttijd")))
    kept, rejected = recipe.split(df)
    ids = [r["line_no"] for r in kept.select("line_no").collect()] + [r["line_no"] for r in rejected.collect()]
    assert sorted(ids) == list(range(2000))
    assert kept.count() == len({i % 37 for i in range(2000) if max(j for j in range(2000) if j % 37 == i % 37) % 7})


def test_keep_first_matches_brute_force(spark):
    rows = [(i, None if i % 11 == 0 else str(i % 4)) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "line_no bigint, k string")
    got = sorted(r["line_no"] for r in keep_one_per_group(df, ["k"], "line_no", keep="first").collect())
    firsts = {}
    for line, k in rows:
        firsts.setdefault(k, line)
    assert got == sorted(firsts.values())


def test_union_of_rejects_keeps_duplicates_and_binds_by_name(spark):
    first = spark.createDataFrame([(1, "a", "duplicate_key")], "line_no bigint, v string, reason string")
    second = spark.createDataFrame([("null_required", 1, "a"), ("null_required", 2, "b")],
                                   "reason string, line_no bigint, v string")
    got = sorted(tuple(r) for r in union_rejects([first, second]).collect())
    assert got == [(1, "a", "duplicate_key"), (1, "a", "null_required"), (2, "b", "null_required")]


def test_rejected_side_names_the_reason(spark):
    df = spark.createDataFrame([(1, None)], "line_no bigint, airlinecode string")
    tagged = Recipe((RejectEqual("airlinecode", "-"),)).tag(df)
    assert rejected(tagged).count() == 0 and "reason" in rejected(tagged).columns


def test_stored_survivors_tag_rows_as_the_join_does(spark, fresh_dir):
    # Made-up arrivals: repeated and missing ids, line numbers with gaps over several blocks, at zero and without a number.
    rows = [(i * 977 if i != 50 else None, None if i % 13 == 0 else str(i % 29), None, None if i % 7 == 0 else "t") for i in range(400)]
    df = spark.createDataFrame(rows, ARRIVALS)
    recipe = Recipe((KeepLastPerKey(("vluchtid",)), FillNull("bezetting", "0"), RequireNotNull("aankomsttijd")))

    def store(bits):
        bits.write.parquet(f"{fresh_dir}/bits")
        return spark.read.parquet(f"{fresh_dir}/bits")

    tagged = recipe.tag(df, store)
    assert tagged.columns == recipe.tag(df).columns
    assert reasons(tagged) == reasons(recipe.tag(df))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan  # the rows stay where they are
