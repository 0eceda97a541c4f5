"""Put back rows that cleansing lost although an earlier, complete row was there.

Cleansing keeps the last row of each key and then rejects it when its required value is
missing, so the key ends up with no row at all. The archive still holds the earlier rows:
the last one that passes the table's other rules and its strict casts is restored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quarantine import REASON, Recipe, kept
from tarmac.plans.jobs import cleanse, ingest
from tarmac.plans.sqlparts import na, q, with_layers
from tarmac.plans.tables import SPECS
from tarmac.session import shared_scratch
from tarmac.sources.store import TableStore, run_concurrently, stored_under
from tarmac.spec import ORDER_COLUMN, cast_fails

#: Per table, its key and the value that a kept row must have.
RESTORED = {
    "aankomst": ("vluchtid", "aankomsttijd"),
    "vertrek": ("vluchtid", "vertrektijd"),
    "klant": ("vluchtid", "shops"),
    "planning": ("vluchtnr", "plantijd"),
}


def restorable(archived: DataFrame, name: str) -> DataFrame:
    """The archived rows of table ``name`` to put back, as text, filled as cleansing fills them.

    At most one per key whose last row was rejected for a missing value. Null is a key too.
    The choice is one partially aggregated maximum per key, so a key with very many rows
    costs one row per task.
    """
    spec, (key, _) = SPECS[name], RESTORED[name]
    earlier = archived.filter(F.col("reason") == "duplicate_key").drop("reason")
    complete = kept(Recipe(spec.recipe.rules[1:]).tag(earlier))
    fails = reduce(lambda a, b: a | b, [cast_fails(kind, F.col(c)) for c, kind in spec.columns])
    complete = complete.filter(~fails)
    rejected = archived.filter(F.col("reason") == "null_required")
    chosen = (
        complete.select(key, ORDER_COLUMN, F.lit(False).alias("lost"))
        .union(rejected.select(key, F.lit(None).cast("bigint"), F.lit(True)))
        .groupBy(key)
        .agg(F.max(ORDER_COLUMN).alias(ORDER_COLUMN), F.max("lost").alias("lost"))
        .filter(F.col("lost") & F.col(ORDER_COLUMN).isNotNull())
    )
    return complete.join(chosen.select(ORDER_COLUMN), on=ORDER_COLUMN, how="left_semi")


def restore_archived(spark: SparkSession, root: str) -> DataFrame:
    """Move the restorable rows of the store at ``root`` from its archived to its cleansed tables.

    Returns table_name, line_no, key_value and required_value of the rows restored now. A key
    that has a cleansed row gets no other, however many complete rows the archive holds. The
    cleansed table gets its rows first, and only rows that it has leave the archive; so a run
    after a stop finishes the move, and a run after a finished one restores nothing.
    """
    store, folder = TableStore(spark, root), shared_scratch(spark, "restore")

    def move(name: str) -> None:
        spec, (key, _) = SPECS[name], RESTORED[name]
        archived = store.read("archived", name)
        present = store.read("cleansed", name).select(F.col(key).alias("present_key"))
        rows = restorable(archived, name)
        rows = rows.join(present, rows[key].eqNullSafe(present["present_key"]), "left_anti")
        restored = stored_under(spark, f"{folder}/{name}/restored")(rows)
        store.append("cleansed", name, spec.typed_select(restored))
        present = store.read("cleansed", name).select(ORDER_COLUMN)
        # A table cannot be replaced while it is read: the rest is written aside first.
        rest = archived.join(present, on=ORDER_COLUMN, how="left_anti")
        store.write("archived", name, stored_under(spark, f"{folder}/{name}/archived")(rest))

    run_concurrently([lambda n=n: move(n) for n in RESTORED])
    moved = [
        spark.read.parquet(f"{folder}/{name}/restored").select(
            F.lit(name).alias("table_name"), ORDER_COLUMN, F.col(key).alias("key_value"), F.col(required).alias("required_value")
        )
        for name, (key, required) in RESTORED.items()
    ]
    return reduce(DataFrame.unionByName, moved)


def job_restore_archived(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest and cleanse the exports, then restore what cleansing lost; the restored rows."""
    root = shared_scratch(spark, "warehouse")
    ingest(spark, source_dir, root, "parquet")
    cleanse(spark, root)
    return restore_archived(spark, root)


# Reference SQL (DuckDB, over the raw exports registered as views) ---------------------

_SMALL = "coalesce(TRY_CAST(trim({0}) AS SMALLINT) IS NOT NULL AND regexp_full_match(trim({0}), '[+-]?[0-9]+'), {0} IS NULL)"
_SCORE = "({0} IS NULL OR TRY_CAST(trim({0}) AS DECIMAL(2,1)) IS NOT NULL)"
_MOMENT = "try_strptime({0}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
_VALID = {
    "aankomst": [_SMALL.format("bezetting"), _MOMENT.format("aankomsttijd")],
    "vertrek": [_SMALL.format("vracht"), _MOMENT.format("vertrektijd")],
    "klant": [_SCORE.format(c) for c in ("operatie", "faciliteiten", "shops")],
    "planning": ["try_strptime(trim(plantijd), '%I:%M %p') IS NOT NULL"],
}
RESTORE_ARCHIVED_SQL = with_layers(
    list(RESTORED),
    " UNION ALL ".join(
        f"(SELECT '{name}' AS table_name, line_no, {q(key)} AS key_value, {q(required)} AS required_value "
        f"FROM archived_{name} a WHERE reason = 'duplicate_key' AND {q(required)} IS NOT NULL AND {' AND '.join(_VALID[name])} "
        f"AND EXISTS (SELECT 1 FROM archived_{name} l WHERE l.reason = 'null_required' AND l.{q(key)} IS NOT DISTINCT FROM a.{q(key)}) "
        f"QUALIFY row_number() OVER (PARTITION BY {q(key)} ORDER BY line_no DESC) = 1)"
        for name, (key, required) in RESTORED.items()
    ),
)
