"""Mixing sources to target weights with a Pfair schedule.

A source of weight w owns the fraction w of all slots, and a slot takes one block of documents.
The i-th block of a source is released in slot floor(i / w) and due by slot ceil((i + 1) / w);
each slot goes to the released block with the earliest deadline. So after any number of slots a
source has had its share of blocks to within less than one block. Weights are rounded to whole
slots of a cycle, hence one cycle's schedule, a small table, places every block of every source.
Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import column, free_name, read_table

BLOCK_ROWS = 16
CYCLE_SLOTS = 1000
#: Sources without a given weight weigh this power of their number of documents.
SIZE_EXPONENT = 0.5
#: Rows of a source that one task numbers, on average.
STRETCH_ROWS = 500

#: Spark names the files of a table part-<task>-<id>-c<file of the task>, with fewer than FILES_OF_A_TASK files each.
FILE_NUMBERS = r"^part-(\d+)-.*-c(\d+)\."
FILES_OF_A_TASK = 1_000_000

#: Earliest deadline first over the slots of a cycle; ``shares`` is an array of (slots, source).
#: The fold's state holds the blocks that each source has had and the source of each slot so far.
SCHEDULE = """
aggregate(sequence(1L, cycle), named_struct('had', transform(shares, x -> 0L), 'slots', cast(array() as array<int>)),
  (state, slot) -> transform(array(array_min(filter(
      transform(shares, (x, j) -> named_struct(
        'due', ceil((state.had[j] + 1) * cycle / x.slots), 'pick', j, 'released', floor(state.had[j] * cycle / x.slots))),
      x -> x.released < slot)).pick),
    pick -> named_struct('had', transform(state.had, (n, j) -> n + if(j = pick, 1L, 0L)),
                         'slots', concat(state.slots, array(pick))))[0]).slots
"""


def source_shares(counts: DataFrame, weights: Mapping[str, float] | None) -> DataFrame:
    """(source, slots) from (source, rows): whole slots of a cycle, at least one each; the largest remainders round up."""
    weight = F.pow(F.col("rows").cast("double"), F.lit(SIZE_EXPONENT))
    if weights:
        given = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (f"={name}", float(w))])
        weight = F.coalesce(given[F.col("source")], F.lit(0.0))
    every = Window.partitionBy()
    free = F.col("cycle") - F.col("sources")
    return (counts.withColumn("weight", weight).withColumn("total", F.sum("weight").over(every))
            .withColumn("sources", F.count(F.lit(1)).over(every))
            .withColumn("cycle", F.greatest(F.lit(CYCLE_SLOTS).cast("long"), 10 * F.col("sources")))
            .withColumn("exact", F.when(F.col("total") > 0, free * F.col("weight") / F.col("total")).otherwise(free / F.col("sources")))
            .withColumn("left", free - F.sum(F.floor("exact")).over(every))
            .withColumn("place", F.row_number().over(Window.orderBy(F.desc(F.col("exact") - F.floor("exact")), "source")))
            .select("source", "cycle", (1 + F.floor("exact") + F.when(F.col("place") <= F.col("left"), 1).otherwise(0)).alias("slots")))


def cycle_schedule(shares: DataFrame) -> DataFrame:
    """(source, turn, slot, slots, cycle): in which slot of a cycle a source's block number ``turn`` stands."""
    picked = (shares.groupBy().agg(F.sort_array(F.collect_list(F.struct("slots", "source"))).alias("shares"), F.max("cycle").alias("cycle"))
              .where("cycle is not null")
              .select("shares", "cycle", F.posexplode(F.expr(SCHEDULE)).alias("slot", "pick")))
    turn = F.row_number().over(Window.partitionBy("pick").orderBy("slot")) - 1
    return picked.select(F.expr("shares[pick].source").alias("source"), turn.cast("long").alias("turn"), F.col("slot").cast("long").alias("slot"),
                         F.expr("shares[pick].slots").alias("slots"), "cycle")


def file_position(docs: DataFrame) -> Column:
    """A hash of a row's place in the Parquet files that ``docs`` reads; null for rows that come from elsewhere."""
    try:
        at = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(None).cast("long")
    if "row_index" not in docs.select(at).schema[0].dataType.names:
        return F.lit(None).cast("long")
    return F.xxhash64(at["file_path"], at["row_index"])


def dealt_part(docs: DataFrame, id_col: str, parts: int) -> Column:
    """Which of ``parts`` a row belongs to: by its id, or by its place in the files if it has none."""
    own_id = column(docs, id_col)
    return F.pmod(F.xxhash64(own_id, F.lit(17), F.when(own_id.isNull(), file_position(docs))), F.lit(parts))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
                slot_col: str = "slot", place_col: str = "place") -> DataFrame:
    """``docs`` with its place in the mix: sort by ``slot_col``, then ``place_col`` (the row in its block).

    ``weights`` gives each source's target weight; sources that it leaves out get the least
    share. Without it a source weighs the square root of its size. Every row has a place, once;
    when a source has run out its slots are skipped, and the others keep their weights among
    each other. Rows without a source are a source of their own. Rows go by id within a source,
    dealt out by a hash first; rows without an id are dealt out by their position in the files
    that they come from. Existing columns named as the new ones are replaced.
    """
    kept = [column(docs, c) for c in docs.columns if c.lower() not in (slot_col.lower(), place_col.lower())]
    own, part, at, start, slots, cycle, block, turn, slot = (free_name(docs, f"mix_{n}") for n in (
        "source", "part", "at", "start", "slots", "cycle", "block", "turn", "slot"))
    parts = docs.count() // STRETCH_ROWS + 1
    keyed = docs.select(*kept, F.coalesce(F.concat(F.lit("="), column(docs, source_col).cast("string")), F.lit("")).alias(own),
                        dealt_part(docs, id_col, parts).alias(part))
    stretches = keyed.groupBy(F.col(own).alias("source"), F.col(part).alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.select(F.col("source").alias(own), F.col("part").alias(part), F.coalesce(before, F.lit(0)).alias(start))
    schedule = cycle_schedule(source_shares(stretches.groupBy("source").agg(F.sum("rows").alias("rows")), weights))
    shares = schedule.groupBy(F.col("source").alias(own)).agg(F.first("slots").alias(slots), F.first("cycle").alias(cycle))
    order = F.row_number().over(Window.partitionBy(own, part).orderBy(column(keyed, id_col))) - 1
    numbered = (keyed.withColumn(at, order).join(starts.join(shares, own), [own, part])
                .withColumn(at, F.col(at) + F.col(start))
                .withColumn(block, F.floor(F.col(at) / BLOCK_ROWS)))
    turns = schedule.select(F.col("source").alias(own), F.col("turn").alias(turn), F.col("slot").alias(slot))
    placed = numbered.withColumn(turn, F.col(block) % F.col(slots)).join(turns, [own, turn])
    return placed.select(*[column(placed, c) for c in docs.columns if c.lower() not in (slot_col.lower(), place_col.lower())],
                         (F.floor(F.col(block) / F.col(slots)) * F.col(cycle) + F.col(slot)).alias(slot_col),
                         (F.col(at) % BLOCK_ROWS).cast("int").alias(place_col))


def mixed_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in the mix: doc_id, source, slot, place."""
    return mix_sources(read_table(spark, source_dir, "documents").select("doc_id", "source"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
                   source_col: str = "source") -> DataFrame:
    """``docs`` sorted by their place in the mix."""
    slot, place = free_name(docs, "mix_slot"), free_name(docs, "mix_place")
    return mix_sources(docs, weights, id_col, source_col, slot, place).orderBy(slot, place).drop(slot, place)


def with_written_order(docs: DataFrame, file_col: str = "mix_file", row_col: str = "mix_row") -> DataFrame:
    """``docs``, as read from a Parquet table that Spark wrote, with the order in which it was written.

    Sort by ``file_col``, then ``row_col``. Spark reads files in an order of its own, so a table
    written in mixed order needs these columns to get it back. Existing columns of these names are replaced.
    """
    at = docs.metadataColumn("_metadata")
    task, file = (F.regexp_extract(at["file_name"], FILE_NUMBERS, k).cast("long") for k in (1, 2))
    kept = [column(docs, c) for c in docs.columns if c.lower() not in (file_col.lower(), row_col.lower())]
    return docs.select(*kept, (task * FILES_OF_A_TASK + file).alias(file_col), at["row_index"].alias(row_col))
