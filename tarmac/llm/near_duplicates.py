"""Near-duplicate documents by HyperMinHash registers over word shingles.

A document's shingles are hashed to 64 bits. The top bits choose a register, and a register
keeps the smallest of its hashes as a leading-zero count and a few mantissa bits. Documents
that agree in a band of registers become candidates; the collision-corrected Jaccard estimate
of the registers drops the loose ones; whatever is left is compared on the full shingle sets.

Documents with equal sets are one node from the start, so groups of copies cost nothing.
Neither candidates nor links are ever listed as all pairs of a group: tasks compare the
members of a block in memory and return a spanning forest of what they link. Blocks bound what
one task holds; a group larger than a block is compared block against block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.components import Forest, connected_components
from tarmac.llm.tables import binary_rows, column, content_key, cut_lineage, keep_rows, read_table, ship, whole_groups

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
INDEX_BITS, MANTISSA_BITS = 6, 10
REGISTERS = 1 << INDEX_BITS
#: At most this share of the pairs that are just similar enough may agree in no band.
MISSED_PAIRS = 1e-5
#: Pairs whose estimate is so many standard errors below the similarity are dropped.
ESTIMATE_ERRORS = 5.2
BUCKET_BLOCK, SET_BLOCK = 2048, 512


def band_registers(percent: int) -> int:
    """The most registers a band can have without missing more than ``MISSED_PAIRS``: 4 at 85 percent, 3 at 80."""
    fits = [n for n in range(1, REGISTERS + 1) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED_PAIRS]
    return max(fits, default=1)


def registers(doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
    """One row of 64 registers for each document from its sorted (document, hash) shingles.

    0 is an empty register; else 1 + leading zeros * 2**10 + the 10 bits after the leading one.
    """
    cell = doc * REGISTERS + (value >> np.uint64(64 - INDEX_BITS)).astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    least = (value[first] << np.uint64(INDEX_BITS)) | np.uint64(1 << INDEX_BITS - 1)
    zeros = np.uint64(64) - np.frexp((least >> np.uint64(11)).astype(np.float64))[1].astype(np.uint64) - np.uint64(11)
    zeros = np.minimum(zeros, np.uint64(62))
    mantissa = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(docs * REGISTERS, np.uint16)
    out[cell[first]] = (zeros << np.uint64(MANTISSA_BITS)) + mantissa + np.uint64(1)
    return out.reshape(docs, REGISTERS)


def set_keys(doc: np.ndarray, value: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 128-bit key of each document's shingle set, as two columns."""
    out = np.zeros((len(counts), 2), np.uint64)
    some = counts > 0
    if some.any():
        starts = (np.cumsum(counts) - counts)[some]
        for k, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
            out[some, k] = np.add.reduceat(words.mix(value ^ np.uint64(salt)), starts)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in words.text_slices(batch.column(1)):
            n = len(offsets) - 1
            doc, value = words.shingles(words.Words(data, offsets), SHINGLE_WORDS)
            counts = np.bincount(doc, minlength=n)
            keys = binary_rows(set_keys(doc, value, counts))
            keys = pa.compute.if_else(pa.array(counts > 0), keys, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), batch.column(2).slice(first, n), pa.array(counts.astype(np.int64)),
                 keys, binary_rows(registers(doc, value, n))], ["doc_id", "key", "n_shingles", "set_key", "registers"])


def estimated_links(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of register rows may reach a similarity of ``percent``.

    The estimate is the share of equal registers less the equalities expected by chance. Small
    sets pass as well while no more registers differ than shingles may.
    """
    share = percent / 100
    slack = ESTIMATE_ERRORS * (share * (1 - share) / REGISTERS) ** 0.5
    used = ((left | right) != 0).sum(1)
    equal = ((left == right) & (left != 0)).sum(1)
    less, more = np.minimum(n_left, n_right), np.maximum(n_left, n_right)
    ratio = more / less
    by_chance = 0.169919487159739 * 2.0 ** (INDEX_BITS - MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    close = (equal - by_chance >= (share - slack) * used) | (used - equal <= (1 - share) / share * less)
    return close & (less >= share * more - 1e-9)


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning forests of the candidates in each bucket; rows come sorted by bucket."""
    schema = pa.schema([("node", pa.binary()), ("other", pa.binary())])

    def forest(table: pa.Table) -> pa.RecordBatch:
        bucket, keys = table["bucket"].to_numpy(), table["set_key"].combine_chunks()
        size = table["n_shingles"].to_numpy()
        rows = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        trees, step = Forest(len(bucket)), 1
        while (near := np.flatnonzero(bucket[step:] == bucket[:-step])).size:
            root = trees.roots()
            near = near[root[near] != root[near + step]]
            for part in np.array_split(near, len(near) // 8192 + 1):
                good = part[estimated_links(rows[part], rows[part + step], size[part], size[part + step], percent)]
                trees.link(good, good + step)
            step += 1
        root = trees.roots()
        child = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([keys.take(pa.array(child)), keys.take(pa.array(root[child]))], schema=schema)

    for table in whole_groups(batches, "bucket"):
        yield forest(table)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of each representative, as bytes; rows that repeat one in the same task are left out."""
    seen: set[bytes] = set()
    for batch in batches:
        for first, data, offsets in words.text_slices(batch.column("text")):
            n = len(offsets) - 1
            doc, value = words.shingles(words.Words(data, offsets), SHINGLE_WORDS)
            counts = np.bincount(doc, minlength=n)
            ends = np.cumsum(counts)
            sets = [value[e - c:e].tobytes() for e, c in zip(ends.tolist(), counts.tolist(), strict=True)]
            own = binary_rows(set_keys(doc, value, counts))
            part = batch.slice(first, n)
            right = pa.compute.equal(own, part.column("set_key")).to_pylist()
            for i, key in enumerate(part.column("set_key").to_pylist()):
                right[i] = bool(right[i]) and key not in seen
                if right[i]:
                    seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [part.column("set_key"), part.column("component"), part.column("blocks"), pa.array(sets, pa.binary())],
                ["set_key", "component", "blocks", "hashes"]).filter(pa.array(right, pa.bool_()))


def _verified(table: pa.Table, percent: int) -> pa.Table:
    """A spanning forest of the links between the shingle sets of one block pair."""
    keys = table["set_key"].combine_chunks()
    sets = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    size = np.array([len(x) for x in sets])
    value, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    _, code, times = np.unique(value, return_inverse=True, return_counts=True)
    doc, code = doc[times[code] > 1], code[times[code] > 1]
    _, code = np.unique(code, return_inverse=True)
    order = np.argsort(code, kind="stable")
    doc, code = doc[order], code[order]
    both = np.zeros((len(sets), len(sets)))
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        a, b = np.searchsorted(code, [low, low + 4096])
        has = np.zeros((len(sets), min(4096, int(code[-1]) + 1 - low)), np.float32)
        has[doc[a:b], code[a:b] - low] = 1
        both += has @ has.T
    either = size[:, None] + size[None, :] - both
    left, right = np.nonzero(np.triu(100 * both >= percent * either, 1))
    trees = Forest(len(sets))
    trees.link(left, right)
    root = trees.roots()
    child = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"node": keys.take(pa.array(child)), "other": keys.take(pa.array(root[child]))})


def _dealt(df: DataFrame, size: str, block: int) -> DataFrame:
    """Each row once for every pair of blocks that its block is in (column ``pair``); one pair for groups of one block."""
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    return df.withColumn("pair", F.explode(F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda i: F.least(i, own) * blocks.cast("long") + F.greatest(i, own))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept, and ``key`` (see ``content_key``).

    Words are runs of bytes other than space and tab to carriage return, lower-cased from A to
    Z. Documents are linked when their sets of distinct 5-word shingles have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest id reachable over links, and
    ``kept`` is true for the document that has it. A document of fewer than five words has its
    whole sequence as only shingle. Null and empty texts and texts of separators have no
    shingle and stay alone. Rows with a null id take part; when no id is reachable, the one with
    the smallest ``key`` is kept, as among rows that repeat the smallest id with other texts.
    """
    source = docs.select(column(docs, id_col).alias("doc_id"), column(docs, text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    keyed = source.select("doc_id", "text", content_key(F.col("doc_id"), F.col("text")).alias("key"))
    sketches = cut_lineage(keyed.mapInArrow(_sketch, f"doc_id {id_type}, key string, n_shingles long, set_key binary, registers binary"))
    nodes = (sketches.where("set_key is not null").groupBy("set_key")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")))
    size = band_registers(percent)
    width = 2 * size
    bands = F.array(*[F.substring("registers", 1 + width * k, width) for k in range(REGISTERS // size)])
    members = (nodes.select("set_key", F.posexplode(bands).alias("band", "value")).where(F.col("value") != F.lit(bytes(width)))
               .select("set_key", F.xxhash64("band", "value").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = (_dealt(members.join(shared, "bucket"), "size", BUCKET_BLOCK)
               .select("set_key", F.xxhash64("bucket", "pair").alias("bucket"))
               .join(nodes.select("set_key", "n_shingles", "registers"), "set_key"))
    loose = connected_components(buckets.repartition("bucket").sortWithinPartitions("bucket")
                                 .mapInArrow(lambda batches: _candidates(batches, percent), "node binary, other binary"))
    sizes = loose.groupBy("component").agg(F.count(F.lit(1)).alias("blocks"))
    wanted = (loose.join(sizes, "component").join(nodes.select(F.col("set_key").alias("node"), "least.key"), "node")
              .select(F.col("node").alias("set_key"), "component", "blocks", "key"))
    sets = (keyed.join(wanted, "key").select("set_key", "component", "blocks", "text")
            .mapInArrow(_shingle_sets, "set_key binary, component binary, blocks long, hashes binary"))
    links = (_dealt(sets, "blocks", SET_BLOCK).groupBy("component", "pair")
             .applyInArrow(lambda table: _verified(table, percent), "node binary, other binary"))
    groups = connected_components(links)
    named = nodes.select("set_key", "least").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    kept = named.groupBy("component").agg(F.min("least").alias("kept"))
    named = named.join(kept, "component").select("set_key", F.col("kept.doc_id").alias("component_id"), F.col("kept.key").alias("kept_key"))
    return (sketches.drop("registers").join(named, "set_key", "left")
            .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("set_key").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("key") == F.col("kept_key"))).alias("kept"), "key"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, source_dir, "documents")).drop("key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    kept = near_duplicates(docs, id_col, text_col, percent).where("kept")
    return keep_rows(docs, cut_lineage(kept.select("key", F.lit(1).alias("rows"))), id_col, text_col)


ship(sys.modules[__name__])
