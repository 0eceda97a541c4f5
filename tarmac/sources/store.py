"""Layered table storage, the Parquet lake and CSV snapshots.

Every table is a Parquet folder ``<root>/<layer>/<table>``. A write replaces the
folder's contents through Spark's overwrite save mode, so rerunning a job after a
crash leaves exactly the rows of the rerun, never leftovers of the stopped one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("raw", "cleansed", "archived", "warehouse")
# Independent table writes of one stage run as concurrent Spark jobs, so small tables do
# not leave the cluster idle between jobs; large ones share the executors.
CONCURRENT_JOBS = 8
#: Codec of every stored table: a run keeps each row in up to five layers, and these texts take less room than with Spark's default.
COMPRESSION = "zstd"

T = TypeVar("T")


def run_concurrently(actions: Iterable[Callable[[], T]], workers: int = CONCURRENT_JOBS) -> list[T]:
    """Run independent Spark actions from a pool of driver threads; results in input order.

    The first failure is raised once every action has finished or failed.
    """
    actions = list(actions)
    if len(actions) <= 1 or workers <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def stored_under(spark: SparkSession, path: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table to the new folder ``path`` and returns it as read back."""

    def stored(df: DataFrame) -> DataFrame:
        df.write.parquet(path, compression=COMPRESSION)
        return spark.read.schema(df.schema).parquet(path)

    return stored


class TableStore:
    """Parquet tables under one root folder, one subfolder per layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, layer: str, name: str, df: DataFrame) -> None:
        """Replace the table with ``df``."""
        df.write.mode("overwrite").parquet(self.path(layer, name), compression=COMPRESSION)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Add ``df``'s rows to the table, binding columns by name."""
        existing = self.read(layer, name).columns
        df.select(*existing).write.mode("append").parquet(self.path(layer, name), compression=COMPRESSION)

    def reload(self, layer: str, name: str, df: DataFrame) -> bool:
        """Replace the table with ``df`` unless ``df`` is empty; an empty input keeps the old table."""
        if df.isEmpty():
            return False
        self.write(layer, name, df)
        return True

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def rows(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    def reset(self, tables: Mapping[str, Sequence[tuple[str, StructType | str]]]) -> None:
        """Recreate every layer's tables empty, with their schemas.

        ``tables`` maps a layer to (table, schema) pairs; a schema is a ``StructType`` or
        a DDL string.
        """
        empty = [
            (layer, name, self.spark.createDataFrame([], schema))
            for layer, entries in tables.items()
            for name, schema in entries
        ]
        self.write_many(empty)

    def write_many(self, tables: Iterable[tuple[str, str, DataFrame]]) -> None:
        """Replace several independent tables, as concurrent jobs."""
        run_concurrently([lambda t=t: self.write(*t) for t in tables])

    def rows_many(self, tables: Iterable[tuple[str, str]]) -> list[int]:
        """Row counts of several tables, as concurrent jobs."""
        return run_concurrently([lambda t=t: self.rows(*t) for t in tables])


def _files_of(spark: SparkSession, root: str) -> tuple:
    """Hadoop's path type and the file system of ``root``."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path, path(root).getFileSystem(spark._jsc.hadoopConfiguration())


def exchange(spark: SparkSession, root: str, aside: str, folders: Iterable[str], added: Iterable[str] = ()) -> None:
    """Put the Parquet folders written under ``aside`` in their places under ``root``, all of them or none.

    Each of ``folders`` takes the place of the folder of its name; the files of each of ``added``
    join those already there. Everything goes by renaming; if that fails, what has moved goes
    back. The replaced folders stay under ``<root>/_replaced-...`` until someone deletes them.
    """
    path, files = _files_of(spark, root)
    replaced = f"{root}/_replaced-{uuid.uuid4().hex[:12]}"
    moves = []
    for folder in folders:
        if files.exists(path(f"{root}/{folder}")):
            moves.append((f"{root}/{folder}", f"{replaced}/{folder}"))
        moves.append((f"{aside}/{folder}", f"{root}/{folder}"))
    for folder in added:
        names = [f.getPath().getName() for f in files.listStatus(path(f"{aside}/{folder}"))]
        moves += [(f"{aside}/{folder}/{n}", f"{root}/{folder}/{n}") for n in names if n.startswith("part-")]
    moved: list[tuple[str, str]] = []
    try:
        for source, target in moves:
            files.mkdirs(path(target).getParent())
            if not files.rename(path(source), path(target)):
                raise OSError(f"could not rename {source} to {target}")
            moved.append((source, target))
    except Exception:
        for source, target in reversed(moved):
            files.rename(path(target), path(source))
        raise
    files.delete(path(aside), True)


def publish_lake(spark: SparkSession, tables: Mapping[str, DataFrame], lake_root: str) -> dict[str, str]:
    """Replace the Parquet folders ``<lake_root>/<folder>`` by these tables, all of them or none.

    Everything is first written aside, so a write that fails leaves the previous export as it
    was. Then the folders change places, see ``exchange``.
    Readers that open folders during the renames may meet old and new ones side by side. On
    stores without an atomic rename (most object stores) that moment lasts as long as a copy.
    Returns the folder paths by folder name.
    """
    root = lake_root.rstrip("/")
    aside = f"{root}/_new-{uuid.uuid4().hex[:12]}"
    run_concurrently([lambda f=f: tables[f].write.parquet(f"{aside}/{f}", compression=COMPRESSION) for f in tables])
    exchange(spark, root, aside, tables)
    return {folder: f"{root}/{folder}" for folder in tables}


#: Marks a catalog table as a registration that a later one may replace.
OWNER = "tarmac.lake"


def _registered_here(spark: SparkSession, name: str) -> bool:
    """Whether the catalog table is one that ``register_lake`` made."""
    return any(r["key"] == OWNER for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def register_lake(
    spark: SparkSession,
    lake_root: str,
    folders: Sequence[str],
    database: str | None = None,
    exclude: Sequence[str] = ("query-results", "staging"),
) -> list[str]:
    """Expose lake folders as catalog tables named after the folders; staging folders are skipped.

    Registrations that an earlier call made are replaced, wherever their data lies; the data
    stays. Any other table of the same name is left alone and fails the call before anything is registered.
    """
    root = lake_root.rstrip("/").replace("\\", "\\\\").replace("'", "\\'")
    names = {f: f"`{database}`.`{f}`" if database else f"`{f}`" for f in folders if f not in exclude}
    for name in names.values():
        if spark.catalog.tableExists(name) and not _registered_here(spark, name):
            raise ValueError(f"table {name} exists and is not a registration of a lake")
    for folder, name in names.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{root}/{folder}' TBLPROPERTIES ('{OWNER}' = '{root}')")
    return list(names.values())


def export_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Snapshot ``df`` as CSV with a header line; nulls are written as empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A CSV snapshot read back as text; empty fields come back as empty strings."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
