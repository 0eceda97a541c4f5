"""Labelled training rows of a document table, and scoring of whole tables."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import column, free_name, ship

#: A classifier learns from at most this many labelled documents.
TRAINING_ROWS = 20_000
HELD_OUT_FOLDS = 5


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out fifth, chosen by a hash of the id.

    Of documents that share an id, the one with the first text in sort order is taken.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min(F.struct("text")).alias("first")).select("doc_id", "first.text", "label")


def feature_table(texts: DataFrame, features: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded training table, in a fixed order."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = features(batch.column(1))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), rows], ["doc_id", "label", "features"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(measure, f"doc_id {id_type}, label int, features array<double>").toArrow().sort_by("doc_id")
    labels = rows["label"].to_numpy().astype(float)
    return np.array(rows["features"].to_pylist(), float), labels


def add_score(docs: DataFrame, text_col: str, score_col: str, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``docs`` with a score of every whole text; a column that already has the name is replaced."""
    text = free_name(docs, "text_to_score")
    source = docs.select(*[column(docs, c) for c in docs.columns if c.lower() != score_col.lower()],
                         column(docs, text_col).alias(text))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(batch.column(batch.num_columns - 1)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], score_col])

    return source.mapInArrow(apply, source.drop(text).schema.add(score_col, "double"))


ship(sys.modules[__name__])
