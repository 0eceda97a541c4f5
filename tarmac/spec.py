"""Table specifications: one object per source table drives the reader, the
null-token pass, the cleansing recipe, the typing of survivors and the width checks."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import casts
from tarmac.functions.text import null_tokens, rtrim_spaces
from tarmac.operators.quarantine import REASON, Recipe

ORDER_COLUMN = "line_no"

# How a kept text cell becomes its cleansed value.
TEXT = "text"  # unchanged
RTRIM = "rtrim"  # trailing blanks removed (fixed-width CHAR semantics)
SMALLINT = "smallint"  # whole number in smallint range; null allowed
SMALLINT_REQUIRED = "smallint!"  # as SMALLINT, and a null fails the job
DOUBLE = "double"  # decimal or scientific number; null allowed
SCORE = "decimal(2,1)"  # rounded half up to one decimal, at most 9.9
TIMESTAMP = "timestamp"  # yyyy-MM-dd HH:mm:ss
TIME_12H = "time12"  # "2:10 PM" as "14:10:00"

_TYPE_NAMES = {
    TEXT: "string",
    RTRIM: "string",
    SMALLINT: "smallint",
    SMALLINT_REQUIRED: "smallint",
    DOUBLE: "double",
    SCORE: "decimal(2,1)",
    TIMESTAMP: "timestamp_ntz",
    TIME_12H: "string",
}


def lenient(kind: str, c: Column) -> Column:
    """The parsed value of text ``c`` for ``kind``, or null when it does not parse."""
    if kind == TEXT:
        return c
    if kind == RTRIM:
        return rtrim_spaces(c)
    if kind in (SMALLINT, SMALLINT_REQUIRED):
        return casts.integer_or_null(c, "smallint")
    if kind == DOUBLE:
        return casts.double_or_null(c)
    if kind == SCORE:
        return casts.decimal_or_null(c, 2, 1)
    if kind == TIMESTAMP:
        return casts.timestamp_or_null(c)
    if kind == TIME_12H:
        return casts.time_of_day_or_null(c)
    raise ValueError(f"unknown cast kind {kind}")


def cast_fails(kind: str, c: Column) -> Column:
    """True where the strict cast of ``c`` would fail the job."""
    if kind in (TEXT, RTRIM):
        return F.lit(False)
    parsed = lenient(kind, c)
    if kind == SMALLINT_REQUIRED:
        return parsed.isNull()
    return c.isNotNull() & parsed.isNull()


def typed(kind: str, c: Column, label: str, live: Column | None = None) -> Column:
    """The strict cast: like ``lenient`` but failing the job on text that does not parse (in ``live`` rows, if given)."""
    parsed = lenient(kind, c)
    if kind in (TEXT, RTRIM):
        return parsed
    what = _TYPE_NAMES[kind] if kind != TIME_12H else "12-hour time"
    if kind == SMALLINT_REQUIRED:
        return casts.required(c, parsed, what, label, live)
    return casts.strict(c, parsed, what, label, live)


@dataclass(frozen=True)
class TableSpec:
    """A source table: its columns, export format, declared widths and cleansing rules."""

    name: str
    file_name: str
    separator: str
    encoding: str
    columns: tuple[tuple[str, str], ...]  # (column, cast kind) in export order
    raw_widths: dict[str, int]
    recipe: Recipe = field(default_factory=Recipe)
    header_renames: tuple[tuple[str, str], ...] = ()  # case-sensitive, applied before lower-casing

    @property
    def data_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def raw_schema(self) -> str:
        cols = ", ".join(f"`{c}` string" for c in self.data_columns)
        return f"{ORDER_COLUMN} bigint, {cols}"

    def raw_layer(self, export: DataFrame) -> DataFrame:
        """The export with every NA token turned into null; nothing else changes."""
        return export.select(
            F.col(ORDER_COLUMN).cast("bigint").alias(ORDER_COLUMN),
            *[null_tokens(F.col(c)).alias(c) for c in self.data_columns],
        )

    def typed_select(self, kept: DataFrame) -> DataFrame:
        """Kept rows cast to their cleansed types; a value that does not cast fails the job."""
        live = F.col(REASON).isNull() if REASON in kept.columns else None
        return kept.select(
            ORDER_COLUMN,
            *[typed(kind, F.col(c), f"{self.name}.{c}", live).alias(c) for c, kind in self.columns],
        )

    def text_select(self, rows: DataFrame, reason: str = "reason") -> DataFrame:
        """Rejected rows as text, with their reason."""
        return rows.select(ORDER_COLUMN, reason, *self.data_columns)
