"""Archived rows as fixed-width text records, for systems that read columns by position."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.integrity import IntegrityError
from tarmac.plans.cleanse import archived_from_tagged, tag
from tarmac.plans.sqlparts import q, with_layers
from tarmac.plans.tables import SPECS, read_export
from tarmac.session import shared_scratch
from tarmac.sources.store import run_concurrently

#: Declared widths of the archive's columns, in order; those of the raw layer but for the survey scores.
ARCHIVE_WIDTHS: dict[str, dict[str, int]] = {
    name: dict(SPECS[name].raw_widths)
    for name in ("aankomst", "klant", "luchthavens", "maatschappijen", "planning", "vertrek", "vliegtuig", "weer")
}
ARCHIVE_WIDTHS["klant"] |= {"faciliteiten": 4, "shops": 4}

#: Ends a record. Cells may hold line breaks, so a line feed alone does not.
RECORD_END = "\x1e\n"


def with_records(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Add ``record``, the columns of ``widths`` padded with blanks to their width, and ``too_long``.

    Widths count characters; blanks at the end of a value do not matter. Where a value does not
    fit, ``record`` is null and ``too_long`` names the first such column. Null becomes blanks.
    """
    text = {c: F.coalesce(F.rtrim(F.col(c)), F.lit("")) for c in widths}
    too_long = F.coalesce(*[F.when(F.char_length(text[c]) > w, F.lit(c)) for c, w in widths.items()])
    record = F.concat(*[F.rpad(text[c], w, " ") for c, w in widths.items()])
    return df.withColumn("too_long", too_long).withColumn("record", F.when(F.col("too_long").isNull(), record))


def write_records(df: DataFrame, path: str) -> None:
    """Write the column ``record`` as text files; rows without a record are left out."""
    clash = F.raise_error(F.concat(F.lit(f"{path}: record holds the end mark of records: "), F.col("record")))
    safe = F.when(F.contains("record", F.lit(RECORD_END)), clash).otherwise(F.col("record"))
    df.filter(F.col("record").isNotNull()).select(safe.alias("value")).write.option("lineSep", RECORD_END).text(path)


def read_records(spark: SparkSession, path: str, widths: Mapping[str, int]) -> DataFrame:
    """Records read back by position: values without blanks at their end, null where only blanks were."""
    lines, start, columns = spark.read.option("lineSep", RECORD_END).text(path), 1, []
    for c, w in widths.items():
        value = F.rtrim(F.substring("value", start, w))
        columns.append(F.when(value != "", value).alias(c))
        start += w
    return lines.select(*columns)


def _digest(df: DataFrame, widths: Mapping[str, int]) -> tuple[int, int]:
    """Row count and an order-free sum over the values without blanks at their end."""
    values = [F.when(F.rtrim(F.col(c)) != "", F.rtrim(F.col(c))) for c in widths]
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64(*values).cast("decimal(20,0)")), F.lit(0))).first()
    return int(row[0]), int(row[1])


def export_archive(spark: SparkSession, archived: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the archived tables as record files ``<folder>/<table>`` and check them by reading them back.

    Returns table_name, line_no, record and too_long for each archived row; rows that do not
    fit their widths are not in the files.
    """

    def export(name: str) -> DataFrame:
        widths, kept = ARCHIVE_WIDTHS[name], f"{folder}/_rows/{name}"
        with_records(archived[name], widths).write.parquet(kept)
        rows = spark.read.parquet(kept)
        write_records(rows, f"{folder}/{name}")
        if _digest(read_records(spark, f"{folder}/{name}", widths), widths) != _digest(rows.filter("record is not null"), widths):
            raise IntegrityError(f"records of {name} do not read back as they were written")
        return rows.select(F.lit(name).alias("table_name"), "line_no", "record", "too_long")

    return reduce(DataFrame.unionByName, run_concurrently([lambda n=n: export(n) for n in archived]))


def job_export_fixed_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand over all archived rows as fixed-width records."""
    archived = {n: archived_from_tagged(tag(SPECS[n].raw_layer(read_export(spark, source_dir, n)), n), n) for n in ARCHIVE_WIDTHS}
    return export_archive(spark, archived, shared_scratch(spark, "fixed-width"))


def _record_sql(name: str) -> str:
    cells = {c: f"rtrim(coalesce({q(c)}, ''), ' ')" for c in ARCHIVE_WIDTHS[name]}
    long = " ".join(f"WHEN length({cells[c]}) > {w} THEN '{c}'" for c, w in ARCHIVE_WIDTHS[name].items())
    record = " || ".join(f"rpad({cells[c]}, {w}, ' ')" for c, w in ARCHIVE_WIDTHS[name].items())
    return (f"SELECT '{name}' AS table_name, line_no, CASE WHEN too_long IS NULL THEN whole END AS record, too_long "
            f"FROM (SELECT line_no, {record} AS whole, CASE {long} END AS too_long FROM archived_{name})")


EXPORT_FIXED_WIDTH_SQL = with_layers(list(ARCHIVE_WIDTHS), " UNION ALL ".join(_record_sql(n) for n in ARCHIVE_WIDTHS))
