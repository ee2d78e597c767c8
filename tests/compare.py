"""Comparison of Spark results with DuckDB results or hand-computed rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_frame(df: DataFrame) -> pd.DataFrame:
    """Collect with timestamps as epoch microseconds and binaries as bytes."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    rows = df.select(*cols).collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        if "TIMESTAMP" in str(typ).upper():
            cols.append(f'epoch_us("{name}") AS "{name}"')
        else:
            cols.append(f'"{name}"')
    out = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return pd.DataFrame(out, columns=rel.columns)


def _same(a, b, tol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a) and False):
        return b is None
    if b is None:
        return a is None
    if isinstance(a, (bytes, bytearray, memoryview)) or isinstance(b, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol or abs(a - b) <= tol * max(abs(a), abs(b))
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, (str, bool)):
        return float(a) == float(b)
    return a == b


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None,
                        tol: float = 1e-9, tols: dict[str, float] | None = None,
                        ordered: bool = False) -> None:
    """Same rows (by ``key``, or in order when ``ordered``), floats within ``tol``."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    tols = tols or {}
    g_rows = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    w_rows = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False)]
    cols = list(got.columns)
    if not ordered:
        if key:
            idx = [cols.index(k) for k in key]
            sort_key = lambda r: tuple((v is None, str(v)) for v in (r[i] for i in idx))
        else:
            sort_key = lambda r: tuple((v is None, str(v)) for v in r)
        g_rows.sort(key=sort_key)
        w_rows.sort(key=sort_key)
    bad = []
    for g, w in zip(g_rows, w_rows):
        for c, a, b in zip(cols, g, w):
            if not _same(a, b, tols.get(c, tol)):
                bad.append((c, a, b, g))
                break
        if len(bad) >= 5:
            break
    assert not bad, f"mismatches (column, got, want, row): {bad}"
