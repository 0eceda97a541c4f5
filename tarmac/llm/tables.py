"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpoint_dir, shared_scratch

DOCUMENTS = "documents"


def ship(*modules: ModuleType) -> None:
    """Send these modules' code along with the functions that run in Python workers."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def read_table(spark, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows as a Parquet table in the shared scratch folder, smaller than a checkpoint, and go on from there."""
    path = shared_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def column(df: DataFrame, name: str) -> Column:
    """The column of exactly this name, dots and blanks in names included."""
    return df["`" + name.replace("`", "``") + "`"]


def content_key(id_column: Column, text: Column) -> Column:
    """A key of a row's id and text; equal only for rows that repeat both."""
    return F.sha2(F.concat(F.coalesce(id_column.cast("string"), F.lit("null")), F.lit(":"),
                           F.coalesce(text, F.lit(""))), 256)


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose ``content_key`` is in ``kept`` (column ``key``), one for each key."""
    key = free_name(docs, "content_key")
    keyed = docs.withColumn(key, content_key(column(docs, id_col), column(docs, text_col)))
    joined = keyed.join(kept.select(F.col("key").alias(key)).distinct(), key, "left_semi")
    repeated = kept.groupBy("key").agg(F.sum("rows").alias("n")).where("n > 1").limit(1).count()
    return (joined.dropDuplicates([key]) if repeated else joined).select(*[column(joined, c) for c in docs.columns])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never part a group; the rows come sorted by ``key``, a column of numbers."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*kept, batch])
        value = table[key].to_numpy()
        last = int(np.flatnonzero(np.r_[True, value[1:] != value[:-1]])[-1]) if len(value) else 0
        if last:
            yield table.slice(0, last)
        kept = table.slice(last).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as one binary value."""
    rows, width = len(matrix), matrix.itemsize * (matrix.shape[1] if matrix.ndim > 1 else 1)
    offsets = np.arange(rows + 1, dtype=np.int32) * np.int32(width)
    data = np.ascontiguousarray(matrix)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


ship(sys.modules[__name__])
