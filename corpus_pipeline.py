"""From raw documents to token ids: the corpus stages in order.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before left and
``sf_dir`` holds the other tables, and returns the rows that go on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, quality
from tarmac.llm.tables import read_table
from tarmac.session import shared_scratch

#: Documents whose shingle sets are so similar, or more, are near duplicates.
SIMILARITY_PERCENT = 80


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model on the labelled documents and drop what it rejects."""
    return quality.drop_low_quality(docs, quality.train_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, percent=SIMILARITY_PERCENT)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that mixes the sources to their target weights."""
    return mixing.in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids; ``mix_file``, then ``mix_row`` sort the rows in mixed order."""
    return byte_bpe.encode_documents(mixing.with_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)).drop("text")


STAGES = [
    ("quality", drop_poor_texts),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table. Each result is a Parquet table in the shared scratch folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_scratch(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
