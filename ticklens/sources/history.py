"""The full past of scored ticks as one typed table, compacted from the scorer's small files.

A history folder holds:

* ``history/run=<n>/hour=<h>`` - the rows of hour ``h`` as of run ``n``; the newest run of an hour counts,
* ``unparsed/run=<n>``         - lines whose time does not parse, as they were stored,
* ``files/run=<n>``            - the result files that run ``n`` took in,
* ``commits``                  - the runs that finished; what other runs left behind is ignored.

Nothing is ever overwritten, so readers are not disturbed by a running
compaction and a run that failed can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import hour_of, parse_flag, parse_stored_time
from ..session import materialize
from .tables import read_written

VALUES = ["symbol", "price", "ts", "average_price", "std_dev", "z_score", "is_anomaly"]
_HISTORY_SCHEMA = ("file_id bigint, line_no int, symbol string, price double, ts timestamp, average_price double, "
                   "std_dev double, z_score double, is_anomaly boolean, run bigint, hour timestamp")


def _finished(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    commits = read_written(spark, f"{path}/commits", "run bigint")
    return read_written(spark, f"{path}/{name}", schema).join(commits, "run", "left_semi")


def without_copies(rows: DataFrame) -> DataFrame:
    """One row per group of rows equal in all values, under the smallest (file_id, line_no)."""
    first = F.min(F.struct("file_id", "line_no")).alias("_first")
    return (rows.groupBy(*VALUES).agg(first)
            .select("_first.file_id", "_first.line_no", *VALUES, hour_of(F.col("ts")).alias("hour")))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The compacted rows; a filter on ``hour`` reads only those hours."""
    rows = _finished(spark, path, "history", _HISTORY_SCHEMA)
    newest = rows.groupBy("hour").agg(F.max("run").alias("run"))
    return rows.join(newest, ["hour", "run"]).select("file_id", "line_no", *VALUES, "hour")


def compact(files: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Take the files that are new into the history at ``path`` and return the whole history.

    ``files`` lists the files that count (``file_id``), ``lines`` holds their
    lines as stored. Equal rows have equal times, so only the hours that the
    new lines touch are merged and written again.
    """
    spark = files.sparkSession
    taken = _finished(spark, path, "files", "file_id bigint, run bigint")
    new_files = materialize(files.select("file_id").join(taken, "file_id", "left_anti"))
    if new_files.isEmpty():
        return read_history(spark, path)
    last = read_written(spark, f"{path}/files", "file_id bigint, run bigint").agg(F.max("run")).first()[0]
    run = 0 if last is None else last + 1

    stored = lines.join(new_files, "file_id", "left_semi").withColumn("ts", parse_stored_time(F.col("timestamp")))
    stored = materialize(stored)
    rows = stored.where("ts is not null").withColumn("is_anomaly", parse_flag(F.col("is_anomaly")))
    hours = rows.select(hour_of(F.col("ts")).alias("hour")).distinct()
    earlier = read_history(spark, path).join(hours, "hour", "left_semi")
    columns = ["file_id", "line_no", *VALUES]
    merged = without_copies(rows.select(*columns).unionByName(earlier.select(*columns)))

    # The list of files comes first: it reserves the run's number.
    new_files.write.parquet(f"{path}/files/run={run}")
    stored.where("ts is null").drop("ts").write.parquet(f"{path}/unparsed/run={run}")
    # Few files per hour, yet a large hour is split.
    merged.hint("rebalance", "hour").write.partitionBy("hour").parquet(f"{path}/history/run={run}")
    spark.range(run, run + 1).select(F.col("id").alias("run")).coalesce(1).write.mode("append").parquet(
        f"{path}/commits")
    return read_history(spark, path)
