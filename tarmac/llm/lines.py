"""Lines that repeat across documents, with an index that can take documents back.

The index is a log of references, each saying that a document holds a line or no longer does,
and sharded cuckoo filters over the lines. A filter holds a line once if one document has it
and twice if more do. So most lines of a new delivery, and most lines of a text to clean, are
settled by the filters; only those that may repeat are looked up in the references, which are
exact. Nothing is deleted from texts for good: what repeats follows from the references at
that time, so lines come back when the documents that shared them are removed.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import cuckoo
from tarmac.llm.tables import column, read_table, ship, stored
from tarmac.session import shared_scratch

#: Shorter lines, in code points without the blanks around them, may repeat.
MIN_CHARS = 10
BLANKS = b" \t\n\x0b\x0c\r"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def line_key(line: bytes) -> bytes | None:
    """A digest of the line without blanks around it and with A to Z lower-cased; None if it is short."""
    text = line.strip(BLANKS).translate(LOWER)
    if len(text) < MIN_CHARS or not text.isascii() and len(text.decode()) < MIN_CHARS:
        return None
    return hashlib.md5(text, usedforsecurity=False).digest()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, nameless, key) for each distinct key of each (doc_id, nameless, text)."""
    for batch in batches:
        for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
            keys = [{line_key(x) for x in t.as_buffer().to_pybytes().split(b"\n")} - {None} if t.is_valid else () for t in part.column(2)]
            row = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(row), part.column(1).take(row), pa.array([k for own in keys for k in own], pa.binary())], ["doc_id", "nameless", "key"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_lines, n_dropped, kept) for each (doc_id, text, keys to drop)."""
    for batch in batches:
        for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
            sizes, dropped, kept = [], [], []
            for text, keys in zip(part.column(1), part.column(2), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                lines = left = data.split(b"\n")
                if keys.is_valid:
                    gone = set(keys.as_py())
                    left = [x for x in lines if line_key(x) not in gone]
                    data = b"\n".join(left)
                sizes.append(len(lines))
                dropped.append(len(lines) - len(left))
                kept.append(data)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_lines", "n_dropped", "kept"])


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _updated(filters: pa.Table, changes: pa.Table) -> pa.Table:
    """The filter of one shard after entries of keys were added or taken out; a change without a key does nothing."""
    held = cuckoo.CuckooFilter(filters["slots"][0].as_py() if filters.num_rows else None)
    shard = changes["shard"][0].as_py()
    changes = changes.filter(pa.compute.is_valid(changes["key"]))
    change, hashes = changes["change"].to_numpy(), _hashes(changes["key"])
    for size in (1, 2):
        held.remove(hashes[change <= -size])
    for size in (1, 2):
        held.insert(hashes[change >= size])
    return pa.table({"shard": pa.array([shard], pa.int64()), "entries": pa.array([len(held)], pa.int64()), "slots": pa.array([held.tobytes()], pa.binary())})


def _asked(filters: pa.Table, keys: pa.Table, least: int) -> pa.Table:
    """The keys that the filter of their shard holds ``least`` times or more."""
    if not filters.num_rows or not keys.num_rows:
        return keys.slice(0, 0).select(["key"])
    held = cuckoo.CuckooFilter(filters["slots"][0].as_py())
    return keys.filter(pa.array(held.count(_hashes(keys["key"])) >= least)).select(["key"])


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, nameless, text); ``nameless`` tells documents without an id apart."""
    source = docs.select(column(docs, id_col).alias("doc_id"), column(docs, text_col).cast("binary").alias("text"))
    nameless = F.when(F.col("doc_id").isNull(), F.md5(F.coalesce("text", F.lit(b""))))
    return source.select("doc_id", nameless.alias("nameless"), "text")


def _doc() -> Column:
    """A document as one value; those without an id sort last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id"), F.col("nameless").alias("text")).alias("doc")


class LineIndex:
    """Which documents hold which lines, in a folder on shared storage; a folder without an index gives an empty one.

    One writer at a time. A change that stops half-way leaves the index as it was before. Each
    change writes the filters anew, about three bytes for each distinct line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.version = self._last_version()

    def _last_version(self) -> int:
        try:
            return self.spark.read.parquet(f"{self.folder}/filters").agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no filters were ever finished
                return 0
            raise

    def _filters(self) -> DataFrame:
        """(shard, entries, slots) of the present version."""
        if not self.version:
            return self.spark.createDataFrame([], "shard long, entries long, slots binary")
        return self.spark.read.parquet(f"{self.folder}/filters/version={self.version}")

    def references(self) -> DataFrame:
        """(key, doc, change): the log up to the present version."""
        return self.spark.read.parquet(*[f"{self.folder}/references/batch={i}" for i in range(1, self.version + 1)])

    def _held(self, references: DataFrame) -> DataFrame:
        """(key, documents, first): by how many documents each line is held, and by which first."""
        live = references.groupBy("key", "doc").agg(F.sum("change").alias("n")).where("n > 0")
        return live.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("doc").alias("first"))

    def _in_filters(self, keys: DataFrame, least: int) -> DataFrame:
        """The keys that the filters hold ``least`` times or more."""
        filters = self._filters()
        shards = max(filters.count(), 1)
        dealt = keys.select("key", _shard(shards).alias("shard"))
        return filters.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(lambda f, k: _asked(f, k, least), "key binary")

    def _commit(self, log: DataFrame) -> None:
        """Write references (key, doc, change) and the filters that go with them."""
        version = self.version + 1
        path = f"{self.folder}/references/batch={version}"
        log.write.mode("overwrite").parquet(path)
        log = self.spark.read.parquet(path)
        touched = log.groupBy("key").agg(F.sum("change").alias("change"))
        if self.version:
            # The exact counts before and after; a line that the filters do not know is new.
            known = stored(self._in_filters(touched, 1), "known-lines")
            before = self._held(self.references().join(known, "key", "left_semi")).select("key", F.col("documents").alias("before"))
            after = self._held(self.references().union(log).join(known, "key", "left_semi")).select("key", F.col("documents").alias("after"))
            changed = (touched.join(known.withColumn("known", F.lit(True)), "key", "left").join(before, "key", "left").join(after, "key", "left")
                       .select("key", F.coalesce("before", F.lit(0)).alias("before"),
                               F.when(F.col("known"), F.coalesce("after", F.lit(0))).otherwise(F.col("change")).alias("after")))
        else:
            changed = touched.select("key", F.lit(0).alias("before"), F.col("change").alias("after"))
        two = F.lit(2)
        changes = stored(changed.select("key", (F.least("after", two) - F.least("before", two)).cast("long").alias("change")).where("change <> 0"), "line-changes")
        filters = self._filters()
        shards, entries = filters.agg(F.count(F.lit(1)), F.coalesce(F.sum("entries"), F.lit(0))).first()
        entries += changes.agg(F.coalesce(F.sum("change"), F.lit(0))).first()[0]
        needed = 1 << max(0, (max(entries, 1) - 1) // cuckoo.FILL).bit_length()
        if needed > shards:  # more lines than the filters have room for: fill new ones from the references
            everything = self.references().union(log) if self.version else log
            changes = self._held(everything).select("key", F.least("documents", two).cast("long").alias("change"))
            filters, shards = filters.limit(0), needed
        nothing = self.spark.range(shards).selectExpr("cast(null as binary) as key", "0L as change", "id as shard")  # each shard gets a filter
        dealt = changes.select("key", "change", _shard(shards).alias("shard")).union(nothing)
        updated = filters.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(_updated, "shard long, entries long, slots binary")
        updated.write.mode("overwrite").parquet(f"{self.folder}/filters/version={version}")
        self.version = version

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take in documents. A null text holds no line; rows that repeat an id are one document."""
        rows = _documents(docs, id_col, text_col)
        id_type = rows.schema["doc_id"].dataType.simpleString()
        keys = rows.mapInArrow(_keys, f"doc_id {id_type}, nameless string, key binary").select("key", _doc())
        log = stored(keys, "line-references")
        if self.version:
            live = self.references().join(log, ["key", "doc"], "left_semi").groupBy("key", "doc").agg(F.sum("change").alias("n")).where("n > 0")
            log = log.join(live, ["key", "doc"], "left_anti")
        self._commit(log.distinct().select("key", "doc", F.lit(1).cast("long").alias("change")))

    def remove(self, ids: DataFrame, id_col: str = "doc_id") -> None:
        """Take documents out again, by id. Ids that the index does not know, and null ids, change nothing."""
        if not self.version:
            return
        gone = ids.select(column(ids, id_col).alias("_id")).distinct()
        references = self.references()
        own = references.join(gone, references["doc.doc_id"] == gone["_id"], "left_semi")
        self._commit(own.groupBy("key", "doc").agg((-F.sum("change")).alias("change")).where("change < 0"))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Per row: doc_id, n_lines, n_dropped, kept (the text without the lines that an earlier document holds too).

        Lines are compared without the blanks around them and with A to Z lower-cased. A line of
        ``MIN_CHARS`` or more that several documents of the index hold stays only in that with the
        smallest id; documents without an id come last. Null and empty texts are one empty line.
        """
        rows = _documents(docs, id_col, text_col)
        id_type = rows.schema["doc_id"].dataType.simpleString()
        own = stored(rows.mapInArrow(_keys, f"doc_id {id_type}, nameless string, key binary").select("key", _doc()), "own-lines")
        if self.version:
            maybe = stored(self._in_filters(own.select("key").distinct(), 2), "lines-to-check")
            repeated = stored(self._held(self.references().join(maybe, "key", "left_semi")).where("documents > 1").select("key", "first"), "repeated-lines")
            gone = own.join(repeated, "key").where("doc <> first").groupBy("doc").agg(F.collect_set("key").alias("keys"))
        else:
            gone = own.limit(0).groupBy("doc").agg(F.collect_set("key").alias("keys"))
        joined = rows.select("doc_id", "text", _doc()).join(gone, "doc", "left").select("doc_id", "text", "keys")
        return joined.mapInArrow(_cut, f"doc_id {id_type}, n_lines long, n_dropped long, kept string")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("long")


def lines_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document when lines that several documents hold stay only in the first: counts and a digest."""
    docs = read_table(spark, source_dir, "documents")
    index = LineIndex(spark, shared_scratch(spark, "line-index"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


ship(sys.modules[__name__])
