"""Exact top-k inner products with pivot tables.

Every vector's distances to a few pivots are computed once. By the triangle inequality they
bound the distance, and so the inner product, of any two vectors. Candidates near the same
pivot form blocks, so that such bounds hold for whole stretches of them. A query first meets
the block of its own pivot; its k-th best score there goes along to all other blocks, where it
meets stretches in the order of their bounds and skips those that cannot enter its top k. What
is left is evaluated as matrix products. No task holds more than two blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import column, cut_lineage, read_table, ship

TOP, PIVOTS = 20, 24
SCALE = 64
QUERY_EVERY = 20
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
#: Candidates that share a bound.
STRETCH = 256


def matrix(column_: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, short ones padded with 0."""
    sizes = pa.compute.list_value_length(column_).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column_.flatten().to_numpy()
    return out


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The candidates of the block that may be among the k best of each query; ties go to the smaller id.

    ``least`` of a query is a score that its k best reach.
    """
    width = max([0, *(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() or 0 for t in (queries, candidates))])
    q, c = (matrix(t["vector"].combine_chunks(), width) for t in (queries, candidates))
    pivots = max([0, *(pa.compute.max(pa.compute.list_value_length(t["pivots"])).as_py() or 0 for t in (queries, candidates))])
    q_pivots, c_pivots = (matrix(t["pivots"].combine_chunks(), pivots) for t in (queries, candidates))
    ids, own, least = candidates["vec_id"].to_numpy(), queries["query_id"].to_numpy(), queries["least"].to_numpy().copy()
    # Neighbours in this order lie at like distances from the pivot that is nearest to them.
    near = c_pivots.argmin(1) if pivots else np.zeros(len(c), np.int64)
    order = np.lexsort((c_pivots[np.arange(len(c)), near] if pivots else ids, near))
    ids, c, c_pivots = ids[order], c[order], c_pivots[order]
    starts = np.arange(0, len(c), STRETCH)
    q_norms, norms = (q ** 2).sum(1), (c ** 2).sum(1)
    most = np.empty((len(starts), len(q)))
    for i, start in enumerate(starts):
        inside = c_pivots[start:start + STRETCH]
        gap = np.maximum(q_pivots - inside.max(0), inside.min(0) - q_pivots).max(1, initial=0) if pivots else 0
        size = q_norms + norms[start:start + STRETCH].max()
        most[i] = (size - gap ** 2) / 2 + 1e-9 * size + 0.5  # products are whole numbers; rounding must not cut one off
    row, vec, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for i in np.argsort(-most.max(1, initial=-np.inf), kind="stable"):
        asked = np.flatnonzero(most[i] >= least)
        if not len(asked):
            continue
        some = slice(starts[i], starts[i] + STRETCH)
        found = q[asked] @ c[some].T
        hit, place = np.nonzero((found >= least[asked, None]) & (ids[some] != own[asked, None]))
        row, vec, score = np.append(row, asked[hit]), np.append(vec, ids[some][place]), np.append(score, found[hit, place])
        order = np.lexsort((vec, -score, row))
        row, vec, score = row[order], vec[order], score[order]
        turn = np.arange(len(row)) - np.searchsorted(row, row)
        full = turn == k - 1
        least[row[full]] = np.maximum(least[row[full]], score[full])
        row, vec, score = (x[turn < k] for x in (row, vec, score))
    return pa.table({"query_id": own[row], "query_hash": queries["query_hash"].to_numpy()[row], "vec_id": vec, "score": score.astype(np.int64)})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products with all other rows.

    ``vectors`` has vec_id and vector (whole numbers); ``is_query`` selects the queries. Rows
    that share the query's id are not its candidates; queries that repeat both id and vector
    count once. Rows without an id or vector take no part; a missing component counts as 0.
    Products are exact below 2**53.
    """
    usable = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    pivots = [r["vector"] for r in usable.select("vector", F.xxhash64("vector").alias("h")).distinct().orderBy("h").limit(PIVOTS).collect()]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(1))
            width = max([pa.compute.max(sizes).as_py() or 0, *map(len, pivots)])
            rows = matrix(batch.column(1), width)
            apart = [np.sqrt(((rows - np.pad(np.array(p, float), (0, width - len(p)))) ** 2).sum(1)) for p in pivots]
            lists = pa.array(list(np.stack(apart, 1)) if apart else [[]] * len(rows), pa.list_(pa.float64()))
            near = pa.array(np.stack(apart).argmin(0) if apart else np.zeros(len(rows), np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists, near], ["vec_id", "vector", "pivots", "near"])

    table = cut_lineage(usable.mapInArrow(distances, "vec_id long, vector array<long>, pivots array<double>, near long"))
    queries = table.where(is_query).select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query_hash"), "vector", "pivots", "near")
    queries = queries.dropDuplicates(["query_id", "query_hash"])
    # Blocks by nearest pivot; a pivot with many vectors near it has several.
    sizes = {r["near"]: r["count"] for r in table.groupBy("near").count().collect()}
    parts = [sizes.get(i, 0) // CANDIDATE_BLOCK + 1 for i in range(max(len(pivots), 1))]
    blocks, query_blocks = sum(parts), queries.count() // QUERY_BLOCK + 1

    def of_pivot(values: list[int]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.col("near") + 1).cast("int"))

    first_block = of_pivot([sum(parts[:i]) for i in range(len(parts))])
    placed = table.withColumn("block", (first_block + F.pmod(F.xxhash64("vec_id", F.lit("block")), of_pivot(parts))).cast("int"))
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        left = left.select(*[F.col(c).alias(c) for c in left.columns])  # both sides come from one table; this tells their columns apart
        pairs = left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block"))
        return pairs.applyInArrow(lambda q, c: best_of_block(q, c, k), "query_id long, query_hash long, vec_id long, score long")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    right = placed.withColumn("query_block", every(query_blocks))
    nothing = F.lit(float("-inf"))
    at_home = queries.withColumn("least", nothing).withColumn("block", first_block.cast("int"))
    homes = at_home.select("query_block", "block").distinct()
    known = meet(at_home, right.join(homes, ["query_block", "block"], "left_semi")).groupBy("query_id", "query_hash").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("least"))
    left = cut_lineage(at_home.drop("least", "block").join(known, ["query_id", "query_hash"], "left").withColumn("least", F.coalesce("least", nothing)))
    best = meet(left.withColumn("block", every(blocks)), right)
    rank = F.row_number().over(Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding, components scaled by 64 and rounded down."""
    rows = read_table(spark, source_dir, "embeddings")
    value = column(rows, "embedding")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (rows.where(value.isNotNull() & ~odd)
               .select("vec_id", F.transform(value, lambda x: F.floor(SCALE * x.cast("double"))).alias("vector")))
    return top_inner_products(vectors, F.col("vec_id") % QUERY_EVERY == 0)


ship(sys.modules[__name__])
