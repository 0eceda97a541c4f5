"""Compare a Spark DataFrame with a DuckDB reference query over the same Parquet exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("aankomst", "banen", "klant", "luchthavens", "maatschappijen", "planning", "vertrek", "vliegtuig",
          "vliegtuigtype", "vlucht", "weer")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def differences(spark_df, source_dir: str, sql: str, ordered: bool = False, tol: float = 1e-9) -> list[str]:
    """Human-readable differences between the Spark result and the reference SQL (empty when equal)."""
    cols, ref = duckdb_rows(source_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        return problems
    a = [tuple(_norm(v) for v in r) for r in got_rows] if ordered else normalised(got_rows)
    b = [tuple(_norm(v) for v in r) for r in ref] if ordered else normalised(ref)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            same = u == v or (
                isinstance(u, float) and isinstance(v, (float, int)) and abs(u - v) <= tol * max(1.0, abs(v))
            ) or (isinstance(v, float) and isinstance(u, int) and abs(u - v) <= tol * max(1.0, abs(v)))
            if not same:
                problems.append(f"row {i} column {c}: spark {u!r} vs sql {v!r}")
                break
        if len(problems) > 10:
            break
    return problems
