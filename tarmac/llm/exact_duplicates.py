"""Exact duplicates by sorting the contents.

Sampled splitters deal the normalised texts out by range, each range is sorted (spilling to
disk as needed), and every text is compared in full with its neighbour. Equal neighbours form
a run. The range key ends with the id, so a text with very many copies spreads over several
ranges; its runs, one per range, are put together afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import column, content_key, cut_lineage, keep_rows, read_table, ship

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts, and within a run the rows that repeat an id."""
    part = TaskContext.get().partitionId()
    run, turn, last_text, last_id = part << 36, 0, None, None
    for batch in batches:
        runs, turns = [], []
        for text, row_id in zip(batch.column("text"), batch.column("doc_id").to_pylist(), strict=True):
            text = text.as_buffer()
            if last_text is None or not text.equals(last_text):
                run, turn = run + 1, 0
            else:
                turn = turn + 1 if row_id == last_id else 0
            last_text, last_id = text, row_id
            runs.append(run)
            turns.append(turn)
        last_text = pa.py_buffer(last_text.to_pybytes()) if last_text is not None else None
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("key"), batch.column("text_sha256"),
             pa.array(np.array(runs, np.int64)), pa.array(np.array(turns, np.int64))],
            ["doc_id", "key", "text_sha256", "run", "turn"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept, text_sha256, and ``key`` (see ``content_key``).

    Texts are equal when they are identical after lower-casing A to Z; null counts as empty, and
    all empty texts are one group. ``keep`` names the id that stays, "smallest" or "largest".
    Null ids never win over others. Of rows that repeat both id and text one stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    chosen = F.min if keep == "smallest" else F.max
    source = docs.select(column(docs, id_col).alias("doc_id"), F.coalesce(column(docs, text_col), F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    texts = (source.withColumn("key", content_key(F.col("doc_id"), F.col("text")))
             .withColumn("text", F.translate("text", UPPER, LOWER))
             .withColumn("text_sha256", F.sha2("text", 256))
             .withColumn("head", F.substring("text", 1, 12)).withColumn("hash", F.xxhash64("text")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (texts.repartitionByRange(partitions, "head", "hash", "doc_id")
               .sortWithinPartitions("head", "hash", "text", "doc_id")
               .select("doc_id", "key", "text_sha256", F.col("text").cast("binary").alias("text")))
    rows = cut_lineage(ordered.mapInArrow(_runs, f"doc_id {id_type}, key string, text_sha256 string, run long, turn long"))
    runs = rows.groupBy("run").agg(F.first("text_sha256").alias("digest"), F.count(F.lit(1)).alias("size"),
                                   chosen("doc_id").alias("keep_id"))
    same = Window.partitionBy("digest")
    groups = runs.select("run", F.sum("size").over(same).alias("group_size"), chosen("keep_id").over(same).alias("keep_id"))
    return rows.join(groups, "run").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 0)).alias("kept"), "text_sha256", "key")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table; the largest id of a group stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"), keep="largest").drop("key")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest id."""
    rows = exact_duplicates(docs, id_col, text_col)
    repeats = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept")).where("kept")
    return keep_rows(docs, cut_lineage(repeats.select("key", "rows")), id_col, text_col)


ship(sys.modules[__name__])
