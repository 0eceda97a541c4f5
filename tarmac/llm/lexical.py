"""Ranked lexical search over a length-stratified index.

Documents whose lengths give the same normaliser form a stratum; a stratum is cut into
segments of bounded size. A segment keeps, for each of its terms, the places of the documents
that hold it, grouped by how often they do. All documents of such a group get the same impact
from a term, so it is computed once. A segment's highest counts bound what any of its documents
can score: segments are visited in the order of their normaliser, which orders those bounds,
and a query skips a segment that cannot reach its best scores so far.

All scores are whole numbers, so results do not depend on how the work is dealt out.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import column, read_table, ship, stored, whole_groups

TOP = 50
#: Documents of one segment at most, on average; bounds the memory of a task.
SEGMENT_DOCS = 1024
#: Terms of the queries that one pass over the index answers; bounds what goes to every task.
BLOCK_TERMS = 20_000
#: Term bytes: digits, letters (lower-cased from A to Z) and everything beyond ASCII. The rest parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_PLACES = pa.list_(pa.int32())


def terms_of(text: str | bytes) -> Counter:
    """How often each term (UTF-8 bytes) occurs in the text."""
    return Counter((text.encode() if isinstance(text, str) else text).translate(TERM_BYTES).split())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) that have terms, with their number ``n``."""
    for batch in batches:
        sizes = [len(t.as_buffer().to_pybytes().translate(TERM_BYTES).split()) if t.is_valid else 0 for t in batch.column(1)]
        rows = pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], ["doc_id", "text", "n"])
        yield rows.filter(pa.array(np.array(sizes) > 0, pa.bool_()))


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of neighbouring keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of each segment, a row for each term, and a row without a term that lists its documents."""
    for table in whole_groups(batches, "segment"):
        segments = table["segment"].to_numpy()
        for start, end in zip(heads := runs(segments), [*heads[1:], len(segments)], strict=True):
            docs = table.slice(start, end - start).combine_chunks()
            segment, m, ids = (docs[c].chunk(0) for c in ("segment", "m", "doc_id"))
            counts = [terms_of(t.as_buffer().to_pybytes()) for t in docs["text"]]
            terms = pa.array(chain.from_iterable(counts), pa.binary()).dictionary_encode()
            place = np.repeat(np.arange(len(ids), dtype=np.int32), [len(c) for c in counts])
            code, times = terms.indices.to_numpy(), np.fromiter(chain.from_iterable(c.values() for c in counts), np.int32)
            order = np.lexsort((place, -times, code))
            code, times, place = code[order], times[order], place[order]
            groups = runs(code, times)  # documents with equal counts of a term
            firsts = runs(code)
            ends = np.append(groups[1:], len(code))
            bounds = np.append(np.searchsorted(groups, firsts), len(groups)).astype(np.int32)
            until = ends - np.repeat(firsts, np.diff(bounds))
            n = len(firsts)

            def lists(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values.astype(np.int32)))

            yield pa.RecordBatch.from_arrays(
                [pa.repeat(segment[0], n), pa.repeat(m[0], n), terms.dictionary.take(pa.array(code[firsts])),
                 lists(bounds, times[groups]), lists(bounds, until), lists(np.append(firsts, len(code)), place), pa.nulls(n, pa.list_(ids.type))],
                ["segment", "m", "term", "times", "until", "places", "doc_ids"])
            whole = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            yield pa.RecordBatch.from_arrays(
                [segment[:1], m[:1], pa.nulls(1, pa.binary()), *(pa.nulls(1, _PLACES) for _ in range(3)), whole],
                ["segment", "m", "term", "times", "until", "places", "doc_ids"])


@dataclass(frozen=True)
class LexicalIndex:
    """The index of a corpus: its table, and how many documents and terms it holds."""

    postings: DataFrame
    documents: int
    terms: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LexicalIndex:
    """Index every row with at least one term. Rows may repeat ids; null ids sort last."""
    source = docs.select(column(docs, id_col).alias("doc_id"), column(docs, text_col).cast("binary").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    counted = source.mapInArrow(_counted, f"doc_id {id_type}, text binary, n long")
    lengths = stored(counted.groupBy("n").agg(F.count(F.lit(1)).alias("docs")), "lengths")
    total = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("docs")), F.lit(0))).first()
    documents, terms = int(total[0]), int(total[1])
    m = F.expr(f"50 + 50 * n * {documents}L div {max(terms, 1)}L")
    strata = lengths.groupBy(m.alias("m")).agg(F.ceil(F.sum("docs") / SEGMENT_DOCS).alias("parts"))
    segment = F.shiftleft("m", 24) + F.pmod(F.xxhash64("doc_id", "text"), "parts")
    dealt = counted.withColumn("m", m).join(strata, "m").select(segment.alias("segment"), "m", "doc_id", "text")
    table = (dealt.repartition("segment").sortWithinPartitions("segment", F.asc_nulls_last("doc_id"))
             .mapInArrow(_post, "segment long, m long, term binary, times array<int>, until array<int>, places array<int>, "
                                f"doc_ids array<{id_type}>"))
    return LexicalIndex(stored(table, "lexical-index"), documents, terms)


def spread(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For groups that begin at ``values``, the positions of all their members."""
    return np.arange(sizes.sum()) + np.repeat(values - np.cumsum(sizes) + sizes, sizes)


class Visit:
    """Scores the queries of a block in one segment after another."""

    def __init__(self, queries: int, query: np.ndarray, code: np.ndarray, weight: np.ndarray, k: int):
        """``query``, ``code`` and ``weight`` list the terms of each query, sorted by code."""
        self.query, self.code, self.weight, self.k = query, code, weight, k
        self.best = np.zeros((queries, k))  # best scores so far, rising

    def segment(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, place, score) of the documents of the segment that may be among the best."""
        m, codes = rows["m"][0].as_py(), rows["code"].to_numpy()
        times, until, places = (rows[c].combine_chunks() for c in ("times", "until", "places"))
        groups, sizes = (pa.compute.list_value_length(x).to_numpy() for x in (times, places))
        count = times.flatten().to_numpy().astype(np.int64)
        impact = 1_000_000_000 * count // (1000 * count + 20 * m)
        ends, firsts = until.flatten().to_numpy(), np.cumsum(groups) - groups
        in_group = np.diff(ends, prepend=0)
        in_group[firsts] = ends[firsts]
        impact_of, places = np.repeat(impact, in_group), places.flatten().to_numpy()
        # Every (query, row of a term in this segment).
        low, high = (np.searchsorted(self.code, codes, side) for side in ("left", "right"))
        row = np.repeat(np.arange(len(codes)), high - low)
        use = spread(low, high - low)
        query, weight = self.query[use], self.weight[use]
        reach = np.bincount(query, weight * impact[firsts][row], len(self.best))  # counts fall, so the first impact is the highest
        going = reach[query] >= np.maximum(self.best[query, 0], 1)
        row, query, weight = row[going], query[going], weight[going]
        if not len(row):
            return (np.zeros(0, np.int64),) * 3
        asked, query = np.unique(query, return_inverse=True)
        docs = int(places.max()) + 1
        starts = np.cumsum(sizes) - sizes
        at = spread(starts[row], sizes[row])
        score = np.bincount(np.repeat(query, sizes[row]) * docs + places[at], np.repeat(weight, sizes[row]) * impact_of[at],
                            len(asked) * docs).reshape(len(asked), docs)
        top = np.argsort(-score, 1, "stable")[:, :self.k]  # places follow the ids, so ties go to the smaller id
        values = np.take_along_axis(score, top, 1)
        fits = (values > 0) & (values >= self.best[asked, :1])
        self.best[asked] = np.sort(np.hstack([self.best[asked], values]), 1)[:, -self.k:]
        which, turn = np.nonzero(fits)
        return asked[which], top[which, turn], values[which, turn].astype(np.int64)


def search_block(index: LexicalIndex, queries: list[Counter], k: int) -> DataFrame:
    """(query, doc_id, score): candidates for the k best documents of each query, its position in the list."""
    spark = index.postings.sparkSession
    codes = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
    wanted = spark.createDataFrame([(i, t) for t, i in codes.items()], "code int, term binary")
    hits = index.postings.join(F.broadcast(wanted), "term", "left").where("code is not null or term is null")
    held = {r["code"]: r["docs"] for r in hits.where("code is not null").groupBy("code").agg(F.sum(F.size("places")).alias("docs")).collect()}
    weights = np.zeros(len(codes))
    for c, df in held.items():
        weights[c] = math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1)))
    pairs = sorted((codes[t], q) for q, terms in enumerate(queries) for t in terms)
    code, query = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visit = Visit(len(queries), query, code, weights[code], k)
        for table in whole_groups(batches, "segment"):
            segments = table["segment"].to_numpy()
            for start, end in zip(heads := runs(segments), [*heads[1:], len(segments)], strict=True):
                rows = table.slice(start, end - start)
                terms = rows.filter(pa.compute.is_valid(rows["code"]))
                if terms.num_rows:
                    who, place, value = visit.segment(terms)
                    ids = rows.filter(pa.compute.is_null(rows["code"]))["doc_ids"].combine_chunks().flatten()
                    yield pa.RecordBatch.from_arrays([pa.array(who, pa.int64()), ids.take(pa.array(place)), pa.array(value)], ["query", "doc_id", "score"])

    id_type = index.postings.schema["doc_ids"].dataType.elementType.simpleString()
    dealt = hits.select("segment", "m", "code", "times", "until", "places", "doc_ids").repartition("segment").sortWithinPartitions("segment")
    return dealt.mapInArrow(score, f"query long, doc_id {id_type}, score long")


def search(index: LexicalIndex, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): each query's k highest-scoring documents with a score above 0.

    A document's score sums w * ((10**9 * tf) div (1000 * tf + 20 * m)) over the query's distinct
    terms. m grows with the document's length, w = floor(1000 * ln((2N + 2) / (2 df + 1))) with
    a term's rarity. Ties go to the smaller id, null ids last. Queries that repeat both id and text
    count once, those that repeat only the id are answered one by one; a null text finds nothing.
    Queries come to the Spark driver in blocks of about ``BLOCK_TERMS`` terms, each answered by one pass over the index.
    """
    asked = queries.select(column(queries, id_col).alias("item_id"), column(queries, text_col).alias("text")).distinct()
    id_type = asked.schema["item_id"].dataType.simpleString()
    spark, found, block = index.postings.sparkSession, [], []
    doc_type = index.postings.schema["doc_ids"].dataType.elementType.simpleString()

    def answer() -> None:
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, item_id {id_type}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = search_block(index, [terms for _, terms in block], k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.append(stored(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"), "search-results"))

    size = 0
    for row in asked.toLocalIterator():
        terms = terms_of(row["text"] or "")
        if terms:
            block.append((row["item_id"], terms))
            size += len(terms)
        if size >= BLOCK_TERMS:
            answer()
            block, size = [], 0
    if block:
        answer()
    if not found:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id {doc_type}, score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by terms."""
    return search(build_index(read_table(spark, source_dir, "documents")), read_table(spark, source_dir, "benchmark"))


ship(sys.modules[__name__])
