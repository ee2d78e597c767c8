"""Intermediate tables on shared storage, and joins that broadcast only what has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.session import fresh_dir

BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return a reader of it.

    What reads the result neither recomputes ``df`` nor depends on the
    executors that made it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a narrow, written table only if it has at most ``most_rows`` rows.

    A larger one is returned as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
