"""Cleanse arrivals as their export grows.

Each micro-batch merges into the table of current arrivals, one row per ``vluchtid``: the one
with the highest ``line_no`` so far. Rows that lose, whenever either came, go to the archive.
The arrivals per day follow: a batch adds the days of the rows that became current and takes
off the days of those they replaced.

The cleansed table is the current rows after the remaining recipe steps (fill the occupancy,
reject rows without a time) and the strict casts; the archive is every superseded row plus the
current rows without a time. Batch boundaries and the order of arrival do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.casts import timestamp_or_null
from tarmac.operators.quarantine import REASON, Recipe
from tarmac.plans.tables import AANKOMST
from tarmac.streaming.upserts import BATCH, SINCE, CurrentRows, with_number_among

ROW_SCHEMA = "line_no bigint, " + ", ".join(f"{c} string" for c in AANKOMST.data_columns)


def current_arrivals(tables_dir: str) -> CurrentRows:
    """The latest arrival row of every flight id."""
    return CurrentRows(f"{tables_dir}/current", ("vluchtid",), ROW_SCHEMA, numbered=True)


def day_totals(tables_dir: str) -> CurrentRows:
    """The latest number of arrivals of every day."""
    return CurrentRows(f"{tables_dir}/days", ("day",), "day date, updated bigint, arrivals bigint", order="updated")


def _day_changes(rows: DataFrame, change: int) -> DataFrame:
    return rows.select(F.to_date(timestamp_or_null("aankomsttijd")).alias("day"), F.lit(change).alias("change"))


def merge_arrivals(batch: DataFrame, batch_id: int, tables_dir: str) -> None:
    """Merge one batch of raw arrivals into the current rows, the superseded rows and the day totals."""
    spark = batch.sparkSession
    changed = current_arrivals(tables_dir).merge(batch, batch_id)
    replaced = current_arrivals(tables_dir).replaced(spark, batch_id).drop(SINCE)
    lost = with_number_among(batch, changed, "line_no", f"{tables_dir}/became-current/{BATCH}={batch_id}", found=False)
    lost.unionByName(replaced).write.mode("overwrite").parquet(f"{tables_dir}/superseded/{BATCH}={batch_id}")

    days = day_totals(tables_dir)
    changes = _day_changes(changed, 1).unionByName(_day_changes(replaced, -1)).filter(F.col("day").isNotNull())
    touched = changes.groupBy("day").agg(F.sum("change").alias("change"))
    totals = touched.join(days.before(spark, batch_id).select("day", "arrivals"), on="day", how="left").select(
        "day",
        F.lit(batch_id).cast("bigint").alias("updated"),
        (F.coalesce("arrivals", F.lit(0)) + F.col("change")).alias("arrivals"),
    )
    days.merge(totals, batch_id)


def start_arrivals(
    spark: SparkSession, export_dir: str, tables_dir: str, checkpoint: str, files_per_batch: int = 1000
):
    """Start the stream over the arrival export folder; runs until the folder is drained."""
    source = (
        spark.readStream.schema(AANKOMST.raw_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(export_dir)
    )
    return (
        AANKOMST.raw_layer(source)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_arrivals(batch, batch_id, tables_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def cleansed_and_archived(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(cleansed, archived) arrivals as of the last batch."""
    rest = Recipe(AANKOMST.recipe.rules[1:]).tag(current_arrivals(tables_dir).current(spark).drop(SINCE))
    cleansed = AANKOMST.typed_select(rest.filter(F.col(REASON).isNull()))
    null_time = rest.filter(F.col(REASON).isNotNull()).withColumnRenamed(REASON, "reason")
    superseded = spark.read.schema(ROW_SCHEMA).parquet(f"{tables_dir}/superseded").withColumn("reason", F.lit("duplicate_key"))
    return cleansed, AANKOMST.text_select(superseded).unionByName(AANKOMST.text_select(null_time))


def arrivals_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per day as of the last batch, days at zero left out."""
    return day_totals(tables_dir).current(spark).filter(F.col("arrivals") > 0).select("day", "arrivals")


def stream_cleanse_arrivals(spark: SparkSession, export_dir: str, work_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Run the arrival stream over ``export_dir`` to the end and return the cleansed rows."""
    start_arrivals(spark, export_dir, f"{work_dir}/tables", f"{work_dir}/checkpoint", files_per_batch).awaitTermination()
    return cleansed_and_archived(spark, f"{work_dir}/tables")[0]


def stream_arrivals_per_day(spark: SparkSession, export_dir: str, work_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Run the arrival stream over ``export_dir`` to the end and return the arrivals per day."""
    start_arrivals(spark, export_dir, f"{work_dir}/tables", f"{work_dir}/checkpoint", files_per_batch).awaitTermination()
    return arrivals_per_day(spark, f"{work_dir}/tables")
