"""Keep the flight fact current as the flight, arrival and departure exports grow.

The three exports are read as one stream. Flights are filtered to accepted airlines
(a stream-static semi join against the cleansed airline codes) and every row is keyed
by its stripped flight id. Each batch merges into a table of current rows: every flight
row and, per exact id text, the latest arrival and departure row, the same survivors that
batch cleansing keeps, whatever the batch boundaries. Then the flights that the batch
touches are joined again, and all their rows go into the batch's own ``batch_id`` partition
of a Parquet log (rewritten, not duplicated, when a batch is retried).

The fact is the latest version of every flight id (merge on read), typed, filled and
looked up with the same code as the batch fact, so the two agree row for row. A
compaction job writes the current rows as a snapshot; reads then take the newest
snapshot plus only the log partitions written after it, so a read does not grow with
the stream's history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import rtrim_spaces, strip
from tarmac.plans.cleanse import cleansed_table
from tarmac.plans.tables import AANKOMST, SPECS, VERTREK
from tarmac.plans.warehouse import (
    FACT_COLUMNS,
    airline_codes,
    dim_airport_from,
    dim_weather_from,
    fill_and_look_up,
    with_movements,
)
from tarmac.spec import typed
from tarmac.streaming.upserts import BATCH, CurrentRows

MOVEMENT_SCHEMA = (
    "source string, line_no bigint, key string, exact_id string, flight_line bigint, vluchtnr string, "
    "maatschappij_id string, destcode string, vliegtuigcode string, bezetting string, moment string"
)
JOINED_SCHEMA = (
    "key string, version bigint, line_no bigint, vluchtnr string, maatschappij_id string, destcode string, "
    "vliegtuigcode string, arr_bezetting string, arr_time string, dep_time string"
)
_JOINED_COLUMNS = [f.split(" ")[0] for f in JOINED_SCHEMA.split(", ")]


def _movements(spark: SparkSession, export_dir: str, lookup_dir: str, files_per_batch: int) -> DataFrame:
    def stream(name: str) -> DataFrame:
        spec = SPECS[name]
        source = (
            spark.readStream.schema(spec.raw_schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{export_dir.rstrip('/')}/{name}")
        )
        return spec.raw_layer(source)

    # The static side is planned from its file statistics: broadcast when under the
    # threshold, a shuffled join beyond it.
    codes = airline_codes(cleansed_table(spark, lookup_dir, "maatschappijen"))
    flights = stream("vlucht").select(
        F.lit("f").alias("source"),
        "line_no",
        strip(rtrim_spaces("vluchtid")).alias("key"),
        F.lit(None).cast("string").alias("exact_id"),
        F.col("line_no").alias("flight_line"),
        rtrim_spaces("vluchtnr").alias("vluchtnr"),
        strip(rtrim_spaces("airlinecode")).alias("maatschappij_id"),
        strip(rtrim_spaces("destcode")).alias("destcode"),
        rtrim_spaces("vliegtuigcode").alias("vliegtuigcode"),
        F.lit(None).cast("string").alias("bezetting"),
        F.lit(None).cast("string").alias("moment"),
    ).filter(F.length("maatschappij_id") == 2)
    accepted = flights.join(codes.withColumnRenamed("iata", "maatschappij_id"), on="maatschappij_id", how="left_semi")

    def movement(name: str, tag: str, occupancy, moment: str) -> DataFrame:
        return stream(name).select(
            F.lit(tag).alias("source"),
            "line_no",
            strip("vluchtid").alias("key"),
            F.col("vluchtid").alias("exact_id"),
            F.lit(None).cast("bigint").alias("flight_line"),
            *[F.lit(None).cast("string").alias(c) for c in ("vluchtnr", "maatschappij_id", "destcode", "vliegtuigcode")],
            occupancy.alias("bezetting"),
            F.col(moment).alias("moment"),
        ).filter(F.col("key").isNotNull())

    arrivals = movement("aankomst", "a", F.coalesce(F.col("bezetting"), F.lit("0")), "aankomsttijd")
    departures = movement("vertrek", "d", F.lit(None).cast("string"), "vertrektijd")
    return accepted.select(*[c.split(" ")[0] for c in MOVEMENT_SCHEMA.split(", ")]).unionByName(arrivals).unionByName(
        departures
    )


SNAPSHOT = "upto_batch"


def merge_movements(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Merge one batch of flights, arrivals and departures, and log the flights that it touches.

    An arrival or departure counts only when its latest row has a time, as cleansing rejects a
    latest row without one. Flights without an id match no movement and are logged once.
    """
    spark = batch.sparkSession
    keys = ("source", "key", "exact_id", "flight_line")
    movements = CurrentRows(f"{log_path.rstrip('/')}-movements", keys, MOVEMENT_SCHEMA)
    changed = movements.merge(batch, batch_id)
    touched = changed.select("key").filter(F.col("key").isNotNull()).distinct()
    held = movements.before(spark, batch_id + 1, touched)
    flights = held.unionByName(changed.filter(F.col("key").isNull())).filter(F.col("source") == "f").select(
        F.col("key").alias("vluchtid"), "line_no", "vluchtnr", "maatschappij_id", "destcode", "vliegtuigcode"
    )
    timed = held.filter(F.col("moment").isNotNull())
    arrivals = timed.filter(F.col("source") == "a").select(
        F.col("key").alias("vluchtid"), F.col("bezetting").alias("arr_bezetting"), F.col("moment").alias("arr_time")
    )
    departures = timed.filter(F.col("source") == "d").select(
        F.col("key").alias("vluchtid"), F.col("moment").alias("dep_time")
    )
    joined = with_movements(flights, arrivals, departures).withColumnRenamed("vluchtid", "key")
    versioned = joined.withColumn("version", F.lit(batch_id).cast("bigint")).select(*_JOINED_COLUMNS)
    versioned.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/{BATCH}={batch_id}")


def start_fact_stream(
    spark: SparkSession, export_dir: str, lookup_dir: str, log_path: str, checkpoint: str, files_per_batch: int = 1000
):
    """Start the merging stream over ``<export_dir>/{vlucht,aankomst,vertrek}``; runs until drained.

    Each micro-batch lands in its own ``batch_id`` partition of the log at ``log_path``; the
    current rows that it merges with are kept beside it, in ``<log_path>-movements``.
    """
    return (
        _movements(spark, export_dir, lookup_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_movements(batch, batch_id, log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """The newest version of every flight id (a partially aggregated max, joined back),
    plus the unversioned rows of flights without an id."""
    keyed = rows.filter(F.col("key").isNotNull())
    latest = keyed.groupBy("key").agg(F.max("version").alias("version"))
    return keyed.join(latest, on=["key", "version"], how="left_semi").unionByName(rows.filter(F.col("key").isNull()))


def _latest_snapshot(spark: SparkSession, snapshot_root: str | None) -> tuple[DataFrame | None, int]:
    if snapshot_root is None:
        return None, -1
    try:
        snapshots = spark.read.parquet(snapshot_root)
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max(SNAPSHOT)).first()[0]
    if upto is None:
        return None, -1
    return snapshots.filter(F.col(SNAPSHOT) == upto).drop(SNAPSHOT), int(upto)


def _logged(spark: SparkSession, log_path: str, snapshot_root: str | None = None) -> DataFrame:
    """Every version since the newest compacted snapshot, and that snapshot's rows (the
    batch-id filter prunes the older partitions unread)."""
    base, upto = _latest_snapshot(spark, snapshot_root)
    try:
        newer = spark.read.parquet(log_path).filter(F.col(BATCH) > upto)
    except AnalysisException:
        newer = None
    if base is None and newer is None:
        return spark.createDataFrame([], JOINED_SCHEMA + ", batch_id bigint")
    if base is None or newer is None:
        return newer if base is None else base
    return base.unionByName(newer)


def read_fact_log(spark: SparkSession, log_path: str, snapshot_root: str | None = None) -> DataFrame:
    """The fact's current rows: those of the newest compacted snapshot and of the log partitions written after it."""
    return latest_versions(_logged(spark, log_path, snapshot_root))


def compact_fact_log(spark: SparkSession, log_path: str, snapshot_root: str) -> int:
    """Write the current rows as a new snapshot ``<snapshot_root>/upto_batch=<n>``, where
    n is the newest batch it includes, so later reads skip every older log partition.

    Older snapshots and log partitions are left in place. Returns n (-1 for an empty log).
    """
    rows = read_fact_log(spark, log_path, snapshot_root)
    upto = rows.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return -1
    rows.write.mode("errorifexists").parquet(f"{snapshot_root.rstrip('/')}/{SNAPSHOT}={int(upto)}")
    return int(upto)


def current_fact(log: DataFrame, weather_dim: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """The fact from log rows: the latest version of each flight id, typed and filled."""
    rows = latest_versions(log)
    joined = rows.select(
        "line_no",
        F.col("key").alias("vluchtid"),
        "vluchtnr", "maatschappij_id", "destcode", "vliegtuigcode",
        typed(dict(AANKOMST.columns)["bezetting"], F.col("arr_bezetting"), "aankomst.bezetting").alias("_arr_bezetting"),
        typed(dict(AANKOMST.columns)["aankomsttijd"], F.col("arr_time"), "aankomst.aankomsttijd").alias("_arr_time"),
        typed(dict(VERTREK.columns)["vertrektijd"], F.col("dep_time"), "vertrek.vertrektijd").alias("_dep_time"),
        F.when(F.col("arr_time").isNotNull(), F.lit(True)).alias("has_arrival"),
        F.when(F.col("dep_time").isNotNull(), F.lit(True)).alias("has_departure"),
    )
    return fill_and_look_up(joined, weather_dim, airport_dim).select(*FACT_COLUMNS)


def stream_fact_upsert(
    spark: SparkSession, export_dir: str, lookup_dir: str, work_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Run the merging stream to the end and return the current fact."""
    query = start_fact_stream(
        spark, export_dir, lookup_dir, f"{work_dir}/fact-log", f"{work_dir}/checkpoints/fact", files_per_batch
    )
    query.awaitTermination()
    weather = dim_weather_from(cleansed_table(spark, lookup_dir, "weer"))
    airports = dim_airport_from(cleansed_table(spark, lookup_dir, "luchthavens"))
    return current_fact(_logged(spark, f"{work_dir}/fact-log"), weather, airports)
