"""Small hand-built inputs for tests: topic records, result rows, price rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.sources.topic import RECORD_SCHEMA

EPOCH_2024 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def parse_case(case: str) -> list[list[tuple[float, float]]]:
    """'0..9:100; 10:500' -> batches of (seconds after 2024-01-01, price)."""
    batches = []
    for part in case.split(";"):
        ticks = []
        for item in part.split():
            when, price = item.split(":")
            if ".." in when:
                lo, hi = when.split("..")
                ticks += [(float(t), float(price)) for t in range(int(lo), int(hi) + 1)]
            else:
                ticks.append((float(when), float(price)))
        batches.append(ticks)
    return batches


def records_from_case(spark: SparkSession, case: str, symbol: str = "AAA",
                      batch_s: float = 2.0) -> DataFrame:
    """Topic records for a case: batch i arrives in broker-time period i (2 s each)."""
    rows = []
    offset = 0
    base = EPOCH_2024 + timedelta(days=10)
    for b, ticks in enumerate(parse_case(case)):
        for t, price in ticks:
            ts = EPOCH_2024.timestamp() + t
            payload = json.dumps({"symbol": symbol, "price": price, "timestamp": ts})
            broker = base + timedelta(seconds=b * batch_s + 0.5)
            rows.append((offset, 0, None, payload.encode(), broker))
            offset += 1
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def raw_records(spark: SparkSession, payloads: list, start: datetime | None = None) -> DataFrame:
    """Topic records with the given raw payloads (bytes or str), one per second."""
    start = start or EPOCH_2024
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode() if isinstance(p, str) else p
        rows.append((i, 0, None, value, start + timedelta(seconds=i)))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


RESULT_FILES_SCHEMA = ("file_id bigint, file_path string, modified_at timestamp, "
                       "size_bytes bigint, batch_id bigint, committed boolean")
RESULT_ROWS_SCHEMA = ("file_id bigint, line_no int, symbol string, price double, "
                      "timestamp string, average_price double, std_dev double, z_score double, "
                      "is_anomaly string")


def result_tables(spark: SparkSession, lines: list[tuple], file_id: int = 1):
    """One committed data file holding ``lines`` of (symbol, price, timestamp, is_anomaly)."""
    files = spark.createDataFrame(
        [(file_id, "raw_ticks/part-00000-a-c000.csv", datetime(2024, 1, 1, 0, 10), 100, 1, True)],
        RESULT_FILES_SCHEMA)
    rows = spark.createDataFrame(
        [(file_id, i + 1, s, p, t, None, None, None, f) for i, (s, p, t, f) in enumerate(lines)],
        RESULT_ROWS_SCHEMA)
    return files, rows


def write_replay(df: DataFrame, path: str, order_col: str, parts: int = 4) -> None:
    """Write ``df`` as ``parts`` files in ascending ranges of ``order_col``, one after another.

    A file stream source takes files in modification order, so reading the
    folder one file per trigger replays the ranges in order: every micro-batch
    sees one contiguous range.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds["lo"] is None:
        df.limit(0).coalesce(1).write.mode("append").parquet(path)
        return
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = (hi - lo) // parts + 1
    for i in range(parts):
        start, stop = lo + i * step, lo + (i + 1) * step
        part = df.where((F.col(order_col) >= start) & (F.col(order_col) < stop))
        part.sortWithinPartitions(order_col).coalesce(1).write.mode("append").parquet(path)
