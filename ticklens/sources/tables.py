"""Parquet tables of the tick pipeline.

A data folder holds one Parquet file (or folder) per table:

* ``quote_rows``    - the price file a feed replays (``row_seq``, ``symbol``, ``price``).
* ``tick_messages`` - raw records of the tick topic (partition, offset, key, value, broker time).
* ``spike_labels``  - per topic record, whether the feed injected a spike.
* ``tick_writes``   - which result file holds a topic record's line, and when it was written.
* ``result_files``  - listing of the scorer's output folder.
* ``result_rows``   - data lines of the scorer's CSV files, as text was parsed.
* ``watch_picks``   - viewers' watchlists.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE_COLUMNS = ("row_seq", "symbol", "price")
TOPIC_COLUMNS = ("kafka_partition", "msg_offset", "msg_key", "value", "broker_ts")
LABEL_COLUMNS = ("kafka_partition", "msg_offset", "injected")
WRITE_COLUMNS = ("kafka_partition", "msg_offset", "file_no", "written_at", "committed")
FILE_COLUMNS = ("file_id", "file_path", "modified_at", "size_bytes", "batch_id", "committed")
ROW_COLUMNS = ("file_id", "line_no", "symbol", "price", "timestamp", "average_price",
               "std_dev", "z_score", "is_anomaly")
PICK_COLUMNS = ("viewer_id", "position", "symbol")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table that earlier runs wrote to ``path``; empty if there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, key: list[str], path: str, *folders: str) -> None:
    """Append the rows whose ``key`` the Parquet table at ``path`` does not hold, in folders by ``folders``."""
    known = read_written(rows.sparkSession, path, rows.schema).select(*key)
    new = rows.join(known, key, "left_anti").select(*rows.columns)
    new.write.mode("append").partitionBy(*folders).parquet(path)


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_rows", QUOTE_COLUMNS)


def topic_records(spark: SparkSession, data_dir: str,
                  columns: tuple[str, ...] = TOPIC_COLUMNS) -> DataFrame:
    return read_table(spark, data_dir, "tick_messages", columns)


def spike_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injection labels, one row per topic record (landed copies collapsed)."""
    labels = read_table(spark, data_dir, "spike_labels", LABEL_COLUMNS)
    return labels.dropDuplicates(["kafka_partition", "msg_offset"])


def tick_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_writes", WRITE_COLUMNS)


def result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_files", FILE_COLUMNS)


def result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_rows", ROW_COLUMNS)


def watch_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_picks", PICK_COLUMNS)
