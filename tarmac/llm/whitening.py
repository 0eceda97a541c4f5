"""Whitening of embeddings along their leading components, without a covariance matrix.

The leading eigenvectors of the covariance come from a Jacobi-Davidson iteration. It only
needs products of the covariance with a few vectors, and each product is one distributed pass
over the centred embeddings. Corrections solve a projected equation by a few MINRES steps,
Rayleigh-Ritz picks the best vectors of the subspace so far, and a pair whose residual has
reached double precision is locked. The Spark driver holds a few vectors of an embedding's
width, never the embeddings.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.nearest import matrix
from tarmac.llm.tables import column, read_table, ship, stored

COMPONENTS, SCALE = 4, 256
BLOCK_ROWS = 4096
#: Partial sums that the Spark driver adds up; more than that are first added up by tasks.
PARTIALS = 64
MINRES_STEPS = 10
#: Vectors kept when the subspace is full, and vectors of a full one, for each pair still wanted.
RESTART, FULL = 3, 12
#: A residual of so many times the largest eigenvalue is the rounding error of the products.
PRECISION = 2e-15
ROUNDS = 300

Product = Callable[[np.ndarray], np.ndarray]


def whole_matrix(column_: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of 64-bit integers, short ones padded with 0."""
    sizes = pa.compute.list_value_length(column_).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column_.flatten().to_numpy()
    return out


def add_exactly(total: np.ndarray, lost: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``total + value``, and what rounding has lost so far."""
    new = total + value
    part = new - total
    return new, lost + ((total - (new - part)) + (value - part))


class Blocks:
    """Rows of whole numbers, packed into blocks that tasks read as matrices."""

    def __init__(self, vectors: DataFrame, width: int):
        """``vectors`` has one column, ``vector``."""
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    rows = whole_matrix(batch.column(0).slice(start, BLOCK_ROWS), width)
                    size = next(t for t in (np.int16, np.int32, np.int64)
                                if np.iinfo(t).min <= rows.min(initial=0) and rows.max(initial=0) <= np.iinfo(t).max)
                    yield pa.RecordBatch.from_pydict({"bytes": pa.array([np.dtype(size).itemsize], pa.int32()),
                                                      "data": pa.array([rows.astype(size).tobytes()], pa.binary())})

        self.width = width
        self.table = stored(vectors.mapInArrow(pack, "bytes int, data binary"), "embedding-blocks").persist()
        self.tasks = self.table.rdd.getNumPartitions()

    def sum(self, part: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The sum of ``part(rows)`` over all blocks in twice double precision: (sum, what its rounding lost)."""
        width = self.width

        def one_row(total: np.ndarray, lost: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"total": pa.array([total.ravel()], pa.list_(pa.float64())),
                                               "lost": pa.array([lost.ravel()], pa.list_(pa.float64()))})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = lost = None
            for batch in batches:
                for size, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    value = part(np.frombuffer(data.as_buffer(), f"i{size}").reshape(-1, width).astype(np.int64))
                    if total is None:
                        total, lost = np.zeros(value.shape), np.zeros(value.shape)
                    total, lost = add_exactly(total, lost, value)
            if total is not None:
                yield one_row(total, lost)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = lost = None
            for batch in batches:
                for value, rest in zip(*(matrix(c, len(c[0])) for c in batch.columns), strict=True):
                    total, lost = (value, rest) if total is None else add_exactly(total, lost + rest, value)
            if total is not None:
                yield one_row(total, lost)

        schema = "total array<double>, lost array<double>"
        partials, tasks = self.table.mapInArrow(add, schema), self.tasks
        while tasks > PARTIALS:
            tasks = -(-tasks // PARTIALS)
            partials = partials.repartition(tasks).mapInArrow(merge, schema)
        total = lost = np.zeros(1)
        for row in partials.collect():
            total, lost = add_exactly(total, lost + np.array(row["lost"]), np.array(row["total"]))
        return total, lost


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(x) = right`` for a symmetric operator, all columns at once."""
    x, before, w, w_before = (np.zeros_like(right) for _ in range(4))
    size = np.linalg.norm(right, axis=0)
    v, rest, tiny = right, size.copy(), size * 1e-14
    cos = cos_before = np.ones_like(size)
    sin = sin_before = np.zeros_like(size)
    for _ in range(steps):
        going = size > tiny
        if not going.any():
            break
        v = np.where(going, v / np.where(going, size, 1), 0)
        image = apply(v)
        along = (v * image).sum(0)
        after = image - along * v - size * before
        size_after = np.linalg.norm(after, axis=0)
        first = cos * along - cos_before * sin * size
        length = np.hypot(first, size_after)
        going &= length > 0
        length = np.where(going, length, 1)
        w_before, w = w, (v - sin_before * size * w_before - (sin * along + cos_before * cos * size) * w) / length
        cos_before, sin_before = cos, sin
        cos, sin = first / length, size_after / length
        x += np.where(going, cos * rest * w, 0)
        rest = -sin * rest
        before, v, size = v, after, np.where(going, size_after, 0)
    return x


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the (orthonormal) columns known."""
    for _ in range(2):
        for basis in known:
            new = new - basis @ (basis.T @ new)
        sizes = np.linalg.norm(new, axis=0)
        new = new[:, sizes > 0] / sizes[sizes > 0]
        left, strength, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, strength > 1e-10]
    return new


def leading_pairs(apply: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator without negative ones, falling, and their eigenvectors."""
    wanted = min(wanted, width)
    noise = np.random.default_rng(0)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = orthonormal(noise.standard_normal((width, min(width, RESTART * wanted))))
    images = apply(basis)
    for _ in range(ROUNDS):
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        rest = images - basis * ritz
        rest -= locked @ (locked.T @ rest)
        left = wanted - len(values)
        limit = PRECISION * max(values.max(initial=0), ritz[0]) * math.sqrt(width)
        done = 0  # pairs are locked in the order of their values
        while done < min(left, len(ritz)) and np.linalg.norm(rest[:, done]) <= limit:
            done += 1
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        basis, images, rest, ritz, left = basis[:, done:], images[:, done:], rest[:, done:], ritz[done:], left - done
        if not left:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if basis.shape[1] > FULL * wanted:
            basis, images = basis[:, :RESTART * wanted], images[:, :RESTART * wanted]
        open_ = slice(0, min(left, basis.shape[1]))
        near, fixed = ritz[open_], np.hstack([locked, basis[:, open_]])

        def away(x: np.ndarray, fixed: np.ndarray = fixed) -> np.ndarray:
            return x - fixed @ (fixed.T @ x)

        def shifted(x: np.ndarray, near: np.ndarray = near, away: Product = away) -> np.ndarray:
            return away(apply(x) - near * x)

        new = orthonormal(minres(shifted, -away(rest[:, open_]), MINRES_STEPS), locked, basis)
        if not new.shape[1] and basis.shape[1] + locked.shape[1] < width:
            new = orthonormal(noise.standard_normal((width, left)), locked, basis)
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, apply(new)])
        else:  # the subspace is everything there is; fresh products remove what rounding has added up
            basis = orthonormal(basis, locked)
            images = apply(basis)
    raise RuntimeError(f"eigenvectors not found to double precision within {ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row with its coordinates along the leading components, scaled to unit variance.

    ``vectors`` has a column ``vector`` of whole numbers (short vectors count as padded with 0)
    and any others, which are kept; rows without a vector go. Mean, covariance (divisor n) and
    components come from the distinct vectors. One row for each row and component: ``component``
    (from 1, by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (the sum over
    dimensions of (n*x - S)**2 with S the sums over the distinct vectors; null from 10**38),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (largest difference between the covariance of ``whitened`` and the identity). Components
    without variance are left out, so vectors that are all equal give no rows.
    """
    usable = vectors.where(F.col("vector").isNotNull())
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    others = [c for c in vectors.columns if c != "vector"]
    results = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    schema = ", ".join([*(f"`{c.replace('`', '``')}` {vectors.schema[c].dataType.simpleString()}" for c in others), results])
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = Blocks(usable.select("vector").distinct(), width)
    halves, rest = blocks.sum(lambda x: np.concatenate([(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), [len(x)]]).astype(float))
    exact = [int(a) + int(b) for a, b in zip(halves, rest, strict=True)]
    n = exact[-1]
    sums = [(high << 32) + low for high, low in zip(exact[:width], exact[width:-1], strict=True)]
    mean = np.array([s / n for s in sums])

    def product(x: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ x)
        return blocks.sum(part)[0].reshape(x.shape) / n

    variance = float(blocks.sum(lambda rows: np.array([((rows - mean) ** 2).sum()]))[0][0]) / n
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    values, found = leading_pairs(product, width, components)
    varied = values > variance * 1e-12
    values, found = values[varied], found[:, varied]
    k, scaled = len(values), found / np.sqrt(values)

    def spread(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ scaled
        return np.vstack([white.T @ white, white.sum(0)])

    moments = blocks.sum(spread)[0].reshape(k + 1, k) / n
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())
    blocks.table.unpersist()
    shares, large = values / variance, max(map(abs, sums))

    def deviations(rows: np.ndarray) -> pa.Array:
        most = n * max(int(rows.max(initial=0)), -int(rows.min(initial=0))) + large
        if width * most ** 2 < 2 ** 63:
            return pa.array(((n * rows - np.array(sums)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        whole = ((n * rows.astype(object) - np.array(sums, object)) ** 2).sum(1)
        return pa.array([Decimal(v) if v < 10 ** 38 else None for v in whole], pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_matrix(batch.column(len(others)), width)
            white = (rows - mean) @ scaled
            each = np.repeat(np.arange(len(rows)), k)
            kept = [c.take(pa.array(each)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(each), n)),
                 deviations(rows).take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(shares, len(rows))),
                 pa.array(np.full(len(each), error))],
                [*others, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.select(*[column(usable, c) for c in others], "vector").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates of every embedding along the four leading components; entries are scaled by 256 and rounded down."""
    rows = read_table(spark, source_dir, "embeddings")
    value = column(rows, "embedding")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (rows.where(value.isNotNull() & ~odd)
               .select("vec_id", F.transform(value, lambda x: F.floor(SCALE * x.cast("double"))).alias("vector")))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


ship(sys.modules[__name__])
