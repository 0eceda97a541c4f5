"""Lenient parsers that return null for bad text, and ``strict`` to turn them into
casts that fail the job.

Every parser is a regular-expression guard plus a built-in ``try_*`` expression, so
the result does not depend on ANSI mode or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^\s*[+-]?\d+\s*\z"
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_TIME_12H = r"^(0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(col: Column | str, type_name: str = "smallint") -> Column:
    """Whole-number text as ``type_name``; null when not an integer or out of range."""
    c = _col(col)
    return F.when(c.rlike(_INTEGER), F.trim(c).try_cast(type_name))


def double_or_null(col: Column | str) -> Column:
    """Decimal or scientific number text as double; null otherwise (``1d`` included)."""
    c = _col(col)
    return F.when(c.rlike(_DECIMAL), F.trim(c).try_cast("double"))


def plain_number_or_null(col: Column | str) -> Column:
    """Optional sign, digits, optional fraction, as double; ``many``, ``180+`` and ``1d``
    give null. Surrounding white space is removed first."""
    from tarmac.functions.text import strip

    s = strip(_col(col))
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


def decimal_or_null(col: Column | str, precision: int = 2, scale: int = 1) -> Column:
    """Number text rounded half up to ``scale`` places; null when it does not fit."""
    c = _col(col)
    return F.when(c.rlike(_DECIMAL), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def timestamp_or_null(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz; null for other text or impossible dates."""
    c = _col(col)
    return F.when(c.rlike(_TIMESTAMP), c.try_cast("timestamp_ntz"))


def date_or_null(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; null for other text or impossible dates (2015-02-30)."""
    c = _col(col)
    return F.when(c.rlike(_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def time_of_day_or_null(col: Column | str) -> Column:
    """12-hour clock text such as ``2:10 PM`` as 24-hour ``HH:mm:ss`` text; null for any other form."""
    c = _col(col)
    hour = F.substring_index(c, ":", 1).try_cast("int") % 12 + F.when(F.upper(F.right(c, F.lit(2))) == "PM", 12).otherwise(0)
    minute = F.substring(F.substring_index(c, ":", -1), 1, 2)
    return F.when(c.rlike(_TIME_12H), F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), minute, F.lit(":00")))


def _refused(parsed: Column, live: Column | None) -> Column:
    return parsed.isNull() if live is None else live & parsed.isNull()


def strict(raw: Column | str, parsed: Column, what: str, label: str, live: Column | None = None) -> Column:
    """Fail the job when non-null ``raw`` text does not parse; null text stays null.

    ``parsed`` is a lenient parse of ``raw`` (one of the ``*_or_null`` functions). Where
    ``live`` is given, only its rows can fail: Spark may test a value for null before it
    applies an earlier filter, and must not fail there on rows that the filter removes.
    """
    r = _col(raw)
    message = F.concat(
        F.lit(f"{label}: value '"), F.coalesce(r, F.lit("")), F.lit(f"' is not a valid {what}")
    )
    return F.when(r.isNull(), parsed).when(_refused(parsed, live), F.raise_error(message)).otherwise(parsed)


def required(raw: Column | str, parsed: Column, what: str, label: str, live: Column | None = None) -> Column:
    """Like ``strict`` but a null value fails the job too."""
    r = _col(raw)
    message = F.concat(
        F.lit(f"{label}: value '"), F.coalesce(r, F.lit("<null>")), F.lit(f"' is not a valid {what}")
    )
    return F.when(_refused(parsed, live), F.raise_error(message)).otherwise(parsed)
