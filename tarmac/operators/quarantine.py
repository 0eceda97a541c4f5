"""Ordered quarantine rules that split a table into kept and rejected rows.

A recipe is a list of rules applied in order to a frame that carries a nullable
``_reason`` column. A rule only looks at rows that are still live (``_reason`` null):
it may reject some of them, or fill values in them. Rejected rows keep the values
they had when they were rejected, so the archive shows each row as it was refused.

Tagging happens in a single plan; ``split`` then returns both sides. Deduplication
never uses a window over the key: the survivor of each group is found with a
partially aggregated ``max``/``min`` of the unique order column and joined back on
that column, so one hot key holding a third of the rows neither lands in a single
task nor changes the shuffle size. Where the caller can store a small table (``Store``),
the survivors are stored as one bit per line and looked up from there, so that the rows
themselves are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import sent_if_small

REASON = "_reason"
_WINNER = "_survivor"
_BLOCK, _BITS = "_block", "_bits"
#: Blocks of 32,768 lines (4 KB each) whose bits are sent to every task; more of them are joined as Spark sees fit.
MAX_SENT_BLOCKS = 1 << 16

#: Writes a small table and returns it as read back.
Store = Callable[[DataFrame], DataFrame]


def _live() -> Column:
    return F.col(REASON).isNull()


def _reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    hit = _live() & F.coalesce(condition, F.lit(False))
    return df.withColumn(REASON, F.when(hit, F.lit(reason)).otherwise(F.col(REASON)))


def survivors(df: DataFrame, keys: Sequence[str], order: str, keep: str = "last") -> DataFrame:
    """One ``order`` value per key group: the highest (``last``) or lowest (``first``).

    Null keys form one group. ``order`` must be unique, as a file line number is.
    """
    pick = F.max if keep == "last" else F.min
    return df.groupBy(*keys).agg(pick(order).alias(order)).select(order)


def keep_one_per_group(df: DataFrame, keys: Sequence[str], order: str, keep: str = "first") -> DataFrame:
    """Rows that are the first (or last) of their key group in ``order``; the rest are dropped."""
    winners = survivors(df, keys, order, keep)
    return df.join(winners, on=order, how="left_semi")


def line_bits(lines: DataFrame, order: str) -> DataFrame:
    """The numbers in column ``order`` as a bit each: one row per block of 32,768 consecutive numbers that holds any.

    A block is an array of 4,096 bytes, each less 128, of which a lookup reads one.
    """
    blocks = lines.groupBy(F.bitmap_bucket_number(order).alias(_BLOCK)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(order)).alias("_map")
    )

    def byte(i: Column) -> Column:
        return (F.conv(F.hex(F.substring(F.col("_map"), i, F.lit(1))), 16, 10).cast("int") - 128).cast("tinyint")

    return blocks.select(_BLOCK, F.transform(F.sequence(F.lit(1), F.lit(4096)), byte).alias(_BITS))


def mark_lines(df: DataFrame, bits: DataFrame, order: str, name: str) -> DataFrame:
    """Add the boolean ``name``: whether the row's ``order`` is among the numbers in ``bits`` (see ``line_bits``)."""
    place = F.bitmap_bit_position(order)
    byte = F.get(_BITS, F.shiftright(place, 3).cast("int")).cast("int") + 128
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    joined = df.join(bits, F.bitmap_bucket_number(df[order]) == bits[_BLOCK], "left")
    return joined.withColumn(name, found).drop(_BLOCK, _BITS)


@dataclass(frozen=True)
class Rule:
    """Base class: a step of a recipe."""

    def apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class KeepLastPerKey(Rule):
    """Among live rows, keep the highest ``order`` per key group; reject the others."""

    keys: tuple[str, ...]
    order: str = "line_no"
    reason: str = "duplicate_key"
    keep: str = "last"

    def apply(self, df: DataFrame, store: Store | None = None) -> DataFrame:
        winners = survivors(df.filter(_live()), self.keys, self.order, self.keep)
        if store is None:
            tagged = df.join(winners.withColumn(_WINNER, F.lit(True)), on=self.order, how="left")
            return _reject_where(tagged, F.col(_WINNER).isNull(), self.reason).drop(_WINNER)
        bits = store(line_bits(winners, self.order))
        return _reject_where(mark_lines(df, sent_if_small(bits, MAX_SENT_BLOCKS), self.order, _WINNER), ~F.col(_WINNER), self.reason).drop(_WINNER)


@dataclass(frozen=True)
class KeepLastCopy(KeepLastPerKey):
    """Rows equal in every listed column (nulls equal) are copies; keep the last copy."""

    reason: str = "duplicate_row"


@dataclass(frozen=True)
class FillNull(Rule):
    """In live rows, replace a null ``column`` by ``value`` (a literal or a column)."""

    column: str
    value: object

    def apply(self, df: DataFrame) -> DataFrame:
        value = self.value if isinstance(self.value, Column) else F.lit(self.value)
        filled = F.coalesce(F.col(self.column), value)
        return df.withColumn(self.column, F.when(_live(), filled).otherwise(F.col(self.column)))


@dataclass(frozen=True)
class AssignFrom(Rule):
    """In live rows, set ``column`` to ``source`` (or ``default`` where it is null)."""

    column: str
    source: str
    default: object = None

    def apply(self, df: DataFrame) -> DataFrame:
        value = F.col(self.source)
        if self.default is not None:
            value = F.coalesce(value, F.lit(self.default))
        return df.withColumn(self.column, F.when(_live(), value).otherwise(F.col(self.column)))


@dataclass(frozen=True)
class RequireNotNull(Rule):
    """Reject live rows where ``column`` is null."""

    column: str
    reason: str = "null_required"

    def apply(self, df: DataFrame) -> DataFrame:
        return _reject_where(df, F.col(self.column).isNull(), self.reason)


@dataclass(frozen=True)
class BlockValues(Rule):
    """Reject live rows where any listed column holds one of its blocked values.

    Matching is exact on the whole cell; a null never matches, so it never blocks.
    """

    blocked: tuple[tuple[str, tuple[str, ...]], ...]
    reason: str = "blocked_code"

    def apply(self, df: DataFrame) -> DataFrame:
        hits = [F.coalesce(F.col(c).isin(*values), F.lit(False)) for c, values in self.blocked]
        condition = hits[0]
        for h in hits[1:]:
            condition = condition | h
        return _reject_where(df, condition, self.reason)


@dataclass(frozen=True)
class RejectEqual(Rule):
    """Reject live rows whose ``column`` equals ``value`` exactly (null-safe)."""

    column: str
    value: str
    reason: str = "placeholder_code"

    def apply(self, df: DataFrame) -> DataFrame:
        return _reject_where(df, F.col(self.column).eqNullSafe(self.value), self.reason)


@dataclass(frozen=True)
class Recipe:
    """An ordered list of rules."""

    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def tag(self, df: DataFrame, store: Store | None = None) -> DataFrame:
        """Add ``_reason``: null for kept rows, the first rejecting rule's reason otherwise.

        With ``store``, rules that compare rows are worked out now and leave a small stored table,
        so that the result can be read several times without comparing again.
        """
        tagged = df.withColumn(REASON, F.lit(None).cast("string"))
        for rule in self.rules:
            tagged = rule.apply(tagged, store) if isinstance(rule, KeepLastPerKey) else rule.apply(tagged)
        return tagged

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        tagged = self.tag(df)
        return kept(tagged), rejected(tagged)


def kept(tagged: DataFrame) -> DataFrame:
    """Rows of a tagged frame that no rule rejected."""
    return tagged.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(tagged: DataFrame, reason_name: str = "reason") -> DataFrame:
    """Rows of a tagged frame that a rule rejected, with the reason column renamed."""
    return tagged.filter(F.col(REASON).isNotNull()).withColumnRenamed(REASON, reason_name)


def union_rejects(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack reject frames by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
