"""Document quality: an additive model with pairwise interactions over text statistics."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.boosting import AdditiveModel, fit_additive
from tarmac.llm.labelled import TRAINING_ROWS, add_score, feature_table, held_out, training_texts
from tarmac.llm.tables import column, free_name, read_table, ship

THRESHOLD = 0.3


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode(), np.uint8)] = True
    return table


UPPER, DIGITS, SYMBOLS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("0123456789"), _bytes_in("#$%&*|<>{}[]\\/=+_^~@")
LETTERS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | (np.arange(256) > 127)
FULL_STOP, COMMA, SHOUT, LINE = _bytes_in(".?"), _bytes_in(",;:"), _bytes_in("!"), _bytes_in("\n")


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def quality_features(texts: pa.Array) -> np.ndarray:
    """One row of statistics per whole text; shares are of bytes, letters or words, 0 for empty texts."""
    out = []
    for _, data, offsets in words.text_slices(texts):
        found = words.Words(data, offsets)
        n, n_words = np.diff(offsets), found.counts
        size, count = np.maximum(n, 1), np.maximum(n_words, 1)
        letters = np.maximum(per_document(LETTERS[data], offsets), 1)
        hashes, doc = found.hashes(), found.docs()
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        order = np.lexsort((hashes, doc))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[1:] != doc[:-1])
        last, first = data[found.ends - 1], data[found.starts]
        length = found.ends - found.starts
        out.append(np.stack([
            np.log1p(n), np.log1p(n_words), per_document(~words.SEPARATOR[data], offsets) / count,
            per_document(UPPER[data], offsets) / letters, per_document(DIGITS[data], offsets) / size,
            per_document(SYMBOLS[data], offsets) / size, per_document(SHOUT[data], offsets) / size,
            per_document(FULL_STOP[data], offsets) / count, per_document(COMMA[data], offsets) / count,
            per_document(LINE[data], offsets) / count, letters / size,
            per_document(again, found.bounds) / count, per_document(fresh, found.bounds) / count,
            per_document(SYMBOLS[last] | SHOUT[last], found.bounds) / count,
            per_document(UPPER[first], found.bounds) / count, per_document(length > 14, found.bounds) / count], 1))
    return np.concatenate(out) if out else np.zeros((0, 16))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from ``labels.quality``. The model only sees the texts. Without any label it scores 0.5."""
    features, marks = feature_table(training_texts(docs, labels, "quality", rows), quality_features)
    return fit_additive(features, marks) if len(marks) else AdditiveModel([np.zeros(0)] * 16, 0.0, [np.zeros(1)] * 16, {})


def add_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every whole text; null counts as empty."""
    return add_score(docs, text_col, score_col, lambda texts: model.score(quality_features(texts)))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, source_dir, "labels"))
    return add_quality(docs, model, score_col="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """The documents that score at least the threshold."""
    scored = add_quality(docs, model, text_col, score_col := free_name(docs, "quality_score"))
    return scored.where(column(scored, score_col) >= THRESHOLD).drop(score_col)


ship(sys.modules[__name__])
