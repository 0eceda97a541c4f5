"""Tables of current rows that micro-batches keep up to date.

A row replaces the earlier rows of its key. Each micro-batch writes the rows that became
current into its own folder, and every ``FULL_EVERY``-th one the whole table, so a read takes
at most that many folders however long the stream has run. A batch only reads the folders of
the batches before it: repeated after a failure, it writes the same rows again.

Rows fold to one per key before they are shuffled, so a key with very many rows is no burden
to any task. Where the order column numbers the rows, a batch first compares keys and numbers
alone; of the earlier rows, only the last ones of its own keys are then read whole. Folders older than the last whole table are never read again and may be deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quarantine import MAX_SENT_BLOCKS, line_bits, mark_lines
from tarmac.operators.relational import sent_if_small

BATCH = "batch_id"
SINCE = "since_batch"
FULL_EVERY = 20
REPLACED = "replaced_row"


def latest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the highest ``order`` of each key; null keys are one key."""
    others = [c for c in rows.columns if c != order and c not in keys]
    return rows.groupBy(*keys).agg(F.max(F.struct(order, *others)).alias("_row")).select(*keys, "_row.*")


def with_number_among(rows: DataFrame, numbers: DataFrame, order: str, path: str, found: bool = True) -> DataFrame:
    """The rows whose ``order`` is among those of ``numbers``, or the others if not ``found``.

    The numbers are stored as bits in the folder ``path``, so that the rows are not shuffled.
    """
    bits = line_bits(numbers, order)
    bits.write.mode("overwrite").parquet(path)
    stored = sent_if_small(rows.sparkSession.read.schema(bits.schema).parquet(path), MAX_SENT_BLOCKS)
    return mark_lines(rows, stored, order, "_found").filter(F.col("_found") == found).drop("_found")


@dataclass(frozen=True)
class CurrentRows:
    """The current row per key under ``path``; ``schema`` is the DDL of all columns.

    The table belongs to one stream checkpoint, whose batch ids name its folders. ``numbered``
    says that ``order`` tells rows apart, as file line numbers do.
    """

    path: str
    keys: tuple[str, ...]
    schema: str
    order: str = "line_no"
    numbered: bool = False

    def _folder(self, batch_id: int) -> str:
        return f"{self.path.rstrip('/')}/{BATCH}={batch_id}"

    def _stored(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {SINCE} bigint"
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        whole = max(batch_id - 1, 0) // FULL_EVERY * FULL_EVERY
        return self._stored(spark, [self._folder(n) for n in range(whole, batch_id)])

    def before(self, spark: SparkSession, batch_id: int, among: DataFrame | None = None) -> DataFrame:
        """The table as it was before a batch; only the rows that match ``among`` in its columns, if given.

        These must be key columns. The rows are chosen before they fold to one per key, so that
        one shuffle serves both.
        """
        rows = self._before(spark, batch_id)
        if among is not None:
            rows = rows.join(among, on=among.columns, how="left_semi")
        return latest(rows, self.keys, self.order)

    def replaced(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that those of a merged batch replaced."""
        fields = spark.createDataFrame([], f"{self.schema}, {SINCE} bigint").schema
        held = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in fields if f.name not in self.keys)
        keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields if f.name in self.keys)
        rows = spark.read.schema(f"{keys}, {REPLACED} struct<{held}>").parquet(self._folder(batch_id))
        return rows.filter(F.col(REPLACED).isNotNull()).select(*self.keys, f"{REPLACED}.*")

    def current(self, spark: SparkSession) -> DataFrame:
        """The table after the last batch; empty when no batch has run."""
        try:
            last = spark.read.parquet(self.path).agg(F.max(BATCH)).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return self.before(spark, 0 if last is None else int(last) + 1)

    def _met_by(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The rows before a batch that its rows ``new`` may replace: the last one of each of their keys."""
        before = self._before(new.sparkSession, batch_id)
        numbers = before.select(*self.keys, F.col(self.order), F.lit(False).alias("_new")).unionByName(
            new.select(*self.keys, F.lit(None).cast("bigint").alias(self.order), F.lit(True).alias("_new")))
        last = numbers.groupBy(*self.keys).agg(F.max(self.order).alias(self.order), F.max("_new").alias("_new"))
        met = last.filter(F.col("_new") & F.col(self.order).isNotNull())
        return with_number_among(before, met, self.order, f"{self.path.rstrip('/')}-met/{BATCH}={batch_id}")

    def merge(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Merge the rows of a batch; returns those that became current.

        Each is stored together with the row that it replaced, see ``replaced``.
        """
        spark = rows.sparkSession
        new = rows.withColumn(SINCE, F.lit(batch_id).cast("bigint"))
        whole = batch_id % FULL_EVERY == 0
        before = self._met_by(new, batch_id) if self.numbered and not whole else self._before(spark, batch_id)
        every = before.unionByName(new)
        row = F.struct(self.order, *[c for c in every.columns if c != self.order and c not in self.keys])
        changed = F.col(SINCE) == batch_id
        merged = every.groupBy(*self.keys).agg(F.max(row).alias("_row"), F.max(F.when(~changed, row)).alias(REPLACED)).select(
            *self.keys, "_row.*", REPLACED).withColumn(REPLACED, F.when(changed, F.col(REPLACED)))
        written = merged if whole else merged.filter(changed)
        written.write.mode("overwrite").parquet(self._folder(batch_id))
        return self._stored(spark, [self._folder(batch_id)]).filter(changed)
