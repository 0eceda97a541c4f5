"""Toxic documents: boosted trees over lexicon, address, capitals, punctuation and disguise rates.

The lexicon is learned too: word beginnings that labelled toxic documents use far more often
than others, in any language. Words are compared by hash, so scoring runs in numpy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.boosting import BoostedTrees, fit_boosted
from tarmac.llm.labelled import TRAINING_ROWS, add_score, feature_table, held_out, training_texts
from tarmac.llm.quality import COMMA, DIGITS, FULL_STOP, LETTERS, SHOUT, SYMBOLS, UPPER, per_document
from tarmac.llm.tables import cut_lineage, read_table, ship

THRESHOLD = 0.5
#: Letters that an entry of the lexicon has from a word's start.
STEM_BYTES = (4, 5, 6, 7)
#: An entry must be this much likelier (in nats, over all its documents) under its own toxic rate than by chance.
EVIDENCE = 14.0
LEXICON_ROWS = 20_000
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split()
NEAR_WORDS = 5
CALIBRATION_FOLDS = 5


def stems(found: words.Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, the words that are long enough and the hashes of their beginnings."""
    start = found.starts + ~LETTERS[found.data[found.starts]]
    room = np.minimum(found.ends, len(found.data)) - start
    return [(at := np.flatnonzero(room >= n), found.hash(start[at], start[at] + n)) for n in STEM_BYTES]


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(2).to_numpy()
        for first, data, offsets in words.text_slices(batch.column(1), 1 << 22):
            found = words.Words(data, offsets)
            doc = found.docs()
            pairs = [np.stack([stem, doc[at].astype(np.uint64)], 1) for at, stem in stems(found)]
            stem, owner = np.concatenate(pairs).T if pairs else np.zeros((2, 0), np.uint64)
            order = np.lexsort((owner, stem))
            stem, owner = stem[order], owner[order].astype(np.int64)
            fresh = np.ones(len(stem), bool)
            fresh[1:] = (stem[1:] != stem[:-1]) | (owner[1:] != owner[:-1])
            stem, owner = stem[fresh], owner[fresh]
            if len(stem):
                starts = np.flatnonzero(np.r_[True, stem[1:] != stem[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stem[starts].view(np.int64)), pa.array(np.add.reduceat(toxic[first + owner], starts).astype(np.int64)),
                     pa.array(np.diff(np.append(starts, len(stem))))], ["stem", "toxic", "docs"])


def learn_lexicon(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the word beginnings that mark toxic texts in a training table (at most LEXICON_ROWS)."""
    all_docs, all_toxic = texts.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not all_toxic or all_toxic == all_docs:
        return np.zeros(0, np.uint64)
    usual = all_toxic / all_docs
    counts = (texts.mapInArrow(_stem_counts, "stem long, toxic long, docs long").groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")))
    clean = F.col("docs") - F.col("toxic")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / F.col("docs") / usual)
                + F.when(clean > 0, clean * F.log(clean / F.col("docs") / (1 - usual))).otherwise(0))
    best = (counts.where((F.col("toxic") > 2) & (F.col("toxic") >= 0.6 * F.col("docs"))).withColumn("evidence", evidence)
            .where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "stem").limit(LEXICON_ROWS))
    return np.sort(best.select("stem").toArrow()["stem"].to_numpy().astype(np.int64).view(np.uint64))


def toxicity_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of rates per whole text; 0 for empty texts."""
    address = np.sort(np.array([words.hash_of(w) for w in SECOND_PERSON], np.uint64))
    out = []
    for _, data, offsets in words.text_slices(texts):
        found = words.Words(data, offsets)
        count, size = np.maximum(found.counts, 1), np.maximum(np.diff(offsets), 1)
        hit = np.zeros(len(found.starts), bool)
        for at, stem in stems(found) if len(lexicon) else ():
            hit[at[lexicon[np.minimum(np.searchsorted(lexicon, stem), len(lexicon) - 1)] == stem]] = True
        spoken = np.isin(found.hashes(), address)
        seen = np.append(0, np.cumsum(spoken))
        at, doc = np.flatnonzero(hit), found.docs()
        low = np.maximum(at - NEAR_WORDS, found.bounds[doc[at]])
        high = np.minimum(at + NEAR_WORDS + 1, found.bounds[doc[at] + 1])
        near = np.zeros(len(hit), bool)
        near[at] = seen[high] > seen[low]
        odd = SYMBOLS | DIGITS
        inner = np.append(0, np.cumsum(odd[data]))
        ends = np.maximum(found.ends - 1, found.starts)
        disguised = (inner[ends] > inner[found.starts]) & LETTERS[data[found.starts]] & LETTERS[data[ends]]
        hits = per_document(hit, found.bounds)
        out.append(np.stack([
            np.minimum(hits, 8), hits / count, per_document(near, found.bounds) / np.maximum(hits, 1), per_document(spoken, found.bounds) / count,
            per_document(UPPER[data], offsets) / size, per_document(SHOUT[data], offsets) / count,
            per_document(FULL_STOP[data] | COMMA[data], offsets) / count, per_document(disguised, found.bounds) / count,
            np.log1p(found.counts)], 1))
    return np.concatenate(out).astype(float) if out else np.zeros((0, 9))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, BoostedTrees]:
    """The lexicon and the trees, learned from ``labels.toxic``. Without any label every text scores 0.5.

    A fifth of the training documents, by a hash of the id, only calibrates the scores.
    """
    texts = cut_lineage(training_texts(docs, labels, "toxic", rows))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_FOLDS)) == 0
    lexicon = learn_lexicon(texts.where(~calibrates))
    (features, marks), calibration = (
        feature_table(texts.where(part), lambda column: toxicity_features(column, lexicon)) for part in (~calibrates, calibrates))
    return lexicon, fit_boosted(features, marks, calibration) if len(marks) else BoostedTrees([np.zeros(0)] * 9, 0.0, [], 0.0)


def add_toxicity(docs: DataFrame, lexicon: np.ndarray, model: BoostedTrees, text_col: str = "text",
                 score_col: str = "toxicity_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every whole text; null counts as empty."""
    return add_score(docs, text_col, score_col, lambda texts: model.score(toxicity_features(texts, lexicon)))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    lexicon, model = train_toxicity(docs, read_table(spark, source_dir, "labels"))
    return add_toxicity(docs, lexicon, model, score_col="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


ship(sys.modules[__name__])
