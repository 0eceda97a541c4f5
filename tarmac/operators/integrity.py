"""Integrity checks that a relational store would enforce on load.

Each check returns its violations as a DataFrame (empty when the data is clean), so
a job can run every check before its first write and fail with the full list. All
checks are a single aggregation pass: partial aggregation runs map-side, so a key
repeated a billion times costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDTH_COLUMNS = ["layer", "table_name", "column_name", "width", "violations", "max_length"]
KEY_COLUMNS = ["table_name", "key_value", "rows"]
FK_COLUMNS = ["child", "key_value", "rows"]


class IntegrityError(RuntimeError):
    """Raised by a load when a check finds violations."""


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Fail, naming the column, when ``df`` lacks one of ``columns``."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise KeyError(f"{what} lacks the required column '{c}'")


def check_widths(df: DataFrame, layer: str, table_name: str, widths: Mapping[str, int]) -> DataFrame:
    """Text longer than its declared width, trailing blanks aside, counted in characters.

    One row per column with at least one violation: layer, table_name, column_name,
    width, violations and max_length.
    """
    cols = [c for c in widths if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "layer string, table_name string, column_name string, width int, violations bigint, max_length int"
        )
    aggs = []
    for i, c in enumerate(cols):
        length = F.length(F.rtrim(F.col(c)))
        over = F.when(length > F.lit(widths[c]), length)
        aggs += [F.count(over).alias(f"n{i}"), F.max(over).alias(f"m{i}")]
    summary = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(widths[c]).cast("int").alias("width"),
                F.col(f"n{i}").cast("bigint").alias("violations"),
                F.col(f"m{i}").cast("int").alias("max_length"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return (
        summary.select(F.inline(entries))
        .filter(F.col("violations") > 0)
        .select(
            F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"),
            "column_name", "width", "violations", "max_length",
        )
    )


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or held by more than one row."""
    counts = _key_counts(df, key)
    bad = counts.filter(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows")


def check_unique(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-null key values held by more than one row."""
    counts = _key_counts(df.filter(F.col(key).isNotNull()), key)
    bad = counts.filter(F.col("rows") > 1)
    return bad.select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows")


@dataclass(frozen=True)
class Reference:
    """A column of a table whose values must occur in a column of another."""

    label: str
    child: DataFrame
    child_column: str
    parent: DataFrame
    parent_column: str


def missing_parents(references: Sequence[Reference]) -> DataFrame:
    """Non-null child values without a parent: one row per reference and value, with its row count.

    Child values are counted before they meet those of the parent, so partial aggregation leaves
    one row per value and task for the shuffle. Each reference reads only its own two columns;
    tables that take much work should be stored before.
    """

    def values(table: DataFrame, column: str) -> DataFrame:
        return table.select(F.col(column).cast("string").alias("key_value")).filter(F.col("key_value").isNotNull())

    missing = [
        _key_counts(values(r.child, r.child_column), "key_value")
        .join(values(r.parent, r.parent_column).distinct(), "key_value", "left_anti")
        .select(F.lit(r.label).alias("child"), "key_value", "rows")
        for r in references
    ]
    return reduce(DataFrame.unionByName, missing)


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, label: str) -> DataFrame:
    """``missing_parents`` for a single reference."""
    return missing_parents([Reference(label, child, child_col, parent, parent_col)])


def raise_if_any(violations: DataFrame, what: str, sample: int = 20) -> None:
    """Fail with a sample of the violations when there are any."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise IntegrityError(f"{what} failed: {shown}")


def raise_if_any_of(checks: Mapping[str, DataFrame], what: str, sample: int = 20) -> None:
    """Run several checks as one job and fail with a sample of all their violations.

    Each violation is shown with the name of its check and its columns as JSON.
    """
    frames = [
        df.select(F.lit(name).alias("check"), F.to_json(F.struct(*df.columns)).alias("detail"))
        for name, df in checks.items()
    ]
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f)
    rows = combined.limit(sample).collect()
    if rows:
        failed = sorted({r["check"] for r in rows})
        shown = "; ".join(f"{r['check']}: {r['detail']}" for r in rows)
        raise IntegrityError(f"{what} failed ({', '.join(failed)}): {shown}")


def pad_fixed_width(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Blank-pad text columns to their width, as a fixed-width CHAR column stores them.

    Run ``check_widths`` first: ``rpad`` would silently cut longer values.
    """
    out = df
    for c, w in widths.items():
        if c in df.columns:
            out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.rpad(F.col(c), w, " ")))
    return out


def dense_number(df: DataFrame, order: str, name: str, bucket_width: int = 1 << 20, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending integral ``order``.

    A global ``row_number`` would move every row into one task. Instead rows are cut
    into buckets of ``bucket_width`` consecutive ``order`` values (at most that many
    rows each, since ``order`` is unique), each bucket is numbered on its own, and the
    running total of the bucket sizes, computed over the small table of bucket counts,
    is added as an offset.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("bigint")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order)
    numbered = with_bucket.join(offsets, on="_bucket").withColumn(
        name, (F.col("_offset") + F.row_number().over(within) + F.lit(start - 1)).cast("bigint")
    )
    return numbered.drop("_bucket", "_offset")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: data_type, non_null and row_count, one aggregation per table."""
    frames = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
        summary = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"c{i}").cast("bigint").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(
            summary.select(F.col("_rows").cast("bigint").alias("row_count"), F.inline(entries)).select(
                F.lit(table_name).alias("table_name"), "column_name", "data_type", "non_null", "row_count"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
