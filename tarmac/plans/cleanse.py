"""Cleansing: split each raw table into typed survivors and an archive of rejects.

Each table's recipe (in ``tables.py``) tags every raw row once with a nullable reason.
The survivors are cast to their cleansed types, failing the job on a value that does
not cast; rejected rows stay text, exactly as they looked when a rule refused them.
Kept plus rejected is always the whole raw table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quarantine import REASON, Store
from tarmac.plans.sqlparts import with_layers
from tarmac.plans.tables import SPECS, raw_table
from tarmac.spec import ORDER_COLUMN, cast_fails


def tag(raw: DataFrame, name: str, store: Store | None = None) -> DataFrame:
    """The raw rows of table ``name`` with ``_reason`` (null for kept rows); ``store`` as for ``Recipe.tag``."""
    return SPECS[name].recipe.tag(raw, store)


def cleansed_from_tagged(tagged: DataFrame, name: str) -> DataFrame:
    """Kept rows of a tagged table, cast strictly to their cleansed types."""
    return SPECS[name].typed_select(tagged.filter(F.col(REASON).isNull()))


def archived_from_tagged(tagged: DataFrame, name: str) -> DataFrame:
    """Rejected rows of a tagged table as text, with their reason."""
    rows = tagged.filter(F.col(REASON).isNotNull()).withColumnRenamed(REASON, "reason")
    return SPECS[name].text_select(rows)


def cleansed(raw: DataFrame, name: str, store: Store | None = None) -> DataFrame:
    """Typed survivors of table ``name``'s recipe; ``store`` as for ``Recipe.tag``."""
    return cleansed_from_tagged(tag(raw, name, store), name)


def archived(raw: DataFrame, name: str) -> DataFrame:
    """Rejected rows of table ``name``: line_no, reason and the text columns."""
    return archived_from_tagged(tag(raw, name), name)


def violations_from_tagged(tagged: DataFrame, name: str) -> DataFrame:
    """Kept cells whose strict cast would fail: table_name, line_no, column_name, value.

    One pass over the kept rows; cells are only listed for the rows in which a test fails.
    """
    spec = SPECS[name]
    checks = [(c, kind) for c, kind in spec.columns if kind not in ("text", "rtrim")]
    if not checks:
        return tagged.sparkSession.createDataFrame([], "table_name string, line_no bigint, column_name string, value string")
    fails = reduce(or_, [cast_fails(kind, F.col(c)) for c, kind in checks])
    live = tagged.filter(F.col(REASON).isNull() & fails)
    entries = F.array(
        *[
            F.when(cast_fails(kind, F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, kind in checks
        ]
    )
    bad = live.select(ORDER_COLUMN, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return bad.select(F.lit(name).alias("table_name"), ORDER_COLUMN, "e.column_name", "e.value")


def cleansed_table(spark: SparkSession, source_dir: str, name: str, store: Store | None = None) -> DataFrame:
    """The cleansed table ``name`` computed from the Parquet exports in ``source_dir``; ``store`` as for ``Recipe.tag``."""
    return cleansed(raw_table(spark, source_dir, name), name, store)


def archived_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The archived rejects of ``name`` computed from the Parquet exports in ``source_dir``."""
    return archived(raw_table(spark, source_dir, name), name)


def cleansed_aankomst(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last arrival row per flight id, missing occupancy 0, rows without a time removed, typed."""
    return cleansed_table(spark, source_dir, "aankomst")


def archived_aankomst(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected arrival rows as they looked when rejected, with the reason."""
    return archived_table(spark, source_dir, "aankomst")


def cleansed_vertrek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last departure row per flight id, occupancy taken from cargo, rows without a time removed, typed."""
    return cleansed_table(spark, source_dir, "vertrek")


def archived_vertrek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected departure rows as they looked when rejected, with the reason."""
    return archived_table(spark, source_dir, "vertrek")


def cleansed_klant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last survey per flight id, surveys without a shops score removed, scores as decimal(2,1)."""
    return cleansed_table(spark, source_dir, "klant")


def archived_klant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected survey rows, text as input, with the reason."""
    return archived_table(spark, source_dir, "klant")


def cleansed_planning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last schedule line per flight number, lines without a time removed, times as HH:mm:ss."""
    return cleansed_table(spark, source_dir, "planning")


def archived_planning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected schedule lines, text as input, with the reason."""
    return archived_table(spark, source_dir, "planning")


def cleansed_luchthavens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last airport row per airport name, typed."""
    return cleansed_table(spark, source_dir, "luchthavens")


def archived_luchthavens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport rows rejected as earlier rows of a repeated name."""
    return archived_table(spark, source_dir, "luchthavens")


def cleansed_maatschappijen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airlines without junk placeholder codes, text as input."""
    return cleansed_table(spark, source_dir, "maatschappijen")


def archived_maatschappijen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline rows rejected for junk codes."""
    return archived_table(spark, source_dir, "maatschappijen")


def cleansed_vliegtuig(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft whose operator is not the placeholder '-', trailing blanks removed."""
    return cleansed_table(spark, source_dir, "vliegtuig")


def archived_vliegtuig(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft rows rejected for the placeholder operator '-'."""
    return archived_table(spark, source_dir, "vliegtuig")


def cleansed_weer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy (the last) of each identical weather row, trailing blanks removed."""
    return cleansed_table(spark, source_dir, "weer")


def archived_weer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather rows rejected as exact copies of a later row."""
    return archived_table(spark, source_dir, "weer")


def cleansed_vliegtuigtype(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every aircraft type row, trailing blanks removed."""
    return cleansed_table(spark, source_dir, "vliegtuigtype")


def cleansed_vlucht(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flight row, trailing blanks removed."""
    return cleansed_table(spark, source_dir, "vlucht")


def cleansed_banen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every runway row, typed."""
    return cleansed_table(spark, source_dir, "banen")


# Reference SQL (DuckDB, over the raw exports registered as views) ---------------------

CLEANSED_AANKOMST_SQL = with_layers(["aankomst"], "SELECT * FROM cleansed_aankomst")
ARCHIVED_AANKOMST_SQL = with_layers(["aankomst"], "SELECT * FROM archived_aankomst")
CLEANSED_VERTREK_SQL = with_layers(["vertrek"], "SELECT * FROM cleansed_vertrek")
ARCHIVED_VERTREK_SQL = with_layers(["vertrek"], "SELECT * FROM archived_vertrek")
CLEANSED_KLANT_SQL = with_layers(["klant"], "SELECT * FROM cleansed_klant")
ARCHIVED_KLANT_SQL = with_layers(["klant"], "SELECT * FROM archived_klant")
CLEANSED_PLANNING_SQL = with_layers(["planning"], "SELECT * FROM cleansed_planning")
ARCHIVED_PLANNING_SQL = with_layers(["planning"], "SELECT * FROM archived_planning")
CLEANSED_LUCHTHAVENS_SQL = with_layers(["luchthavens"], "SELECT * FROM cleansed_luchthavens")
ARCHIVED_LUCHTHAVENS_SQL = with_layers(["luchthavens"], "SELECT * FROM archived_luchthavens")
CLEANSED_MAATSCHAPPIJEN_SQL = with_layers(["maatschappijen"], "SELECT * FROM cleansed_maatschappijen")
ARCHIVED_MAATSCHAPPIJEN_SQL = with_layers(["maatschappijen"], "SELECT * FROM archived_maatschappijen")
CLEANSED_VLIEGTUIG_SQL = with_layers(["vliegtuig"], "SELECT * FROM cleansed_vliegtuig")
ARCHIVED_VLIEGTUIG_SQL = with_layers(["vliegtuig"], "SELECT * FROM archived_vliegtuig")
CLEANSED_WEER_SQL = with_layers(["weer"], "SELECT * FROM cleansed_weer")
ARCHIVED_WEER_SQL = with_layers(["weer"], "SELECT * FROM archived_weer")
CLEANSED_VLIEGTUIGTYPE_SQL = with_layers(["vliegtuigtype"], "SELECT * FROM cleansed_vliegtuigtype")
CLEANSED_VLUCHT_SQL = with_layers(["vlucht"], "SELECT * FROM cleansed_vlucht")
CLEANSED_BANEN_SQL = with_layers(["banen"], "SELECT * FROM cleansed_banen")
