"""Ordering helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k; the limit runs before the window."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


#: Rows of a dimension that are sent to every task; at up to some 200 bytes each they take 100 MB.
MAX_SENT_ROWS = 500_000


def sent_if_small(stored: DataFrame, most: int = MAX_SENT_ROWS) -> DataFrame:
    """A stored table, to be sent whole to every task of a join if it has at most ``most`` rows, so that the other side is not shuffled."""
    return F.broadcast(stored) if stored.count() <= most else stored
