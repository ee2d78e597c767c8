"""The scorer's result store: an append-only folder of headered CSV files.

The store is read either from its listing and parsed lines (the
``result_files`` and ``result_rows`` tables) or straight from the folder.
Only data files in the sink's commit log count: ``*.csv`` files whose name
starts with neither ``.`` nor ``_`` (not checksums, not sink metadata).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a scored result line as the scorer writes them.
RESULT_LINE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("average_price", T.DoubleType()),
    T.StructField("std_dev", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("is_anomaly", T.StringType()),
])

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# How result files are written: text verbatim, null as nothing and an empty text as "".
FILE_OPTIONS = {"header": True, "timestampFormat": TIME_FORMAT, "escape": '"', "emptyValue": '""',
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def file_name(path: Column) -> Column:
    """Last segment of a '/'-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def is_data_file(path: Column) -> Column:
    name = file_name(path)
    return name.endswith(".csv") & ~name.startswith(".") & ~name.startswith("_")


def data_files(files: DataFrame) -> DataFrame:
    """Committed data files of a store listing."""
    return files.where(F.col("committed") & is_data_file(F.col("file_path")))


def rows_of(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines of the given files (a semi join on file_id)."""
    return rows.join(files.select("file_id"), "file_id", "left_semi")


def store_clock(files: DataFrame) -> Column:
    """When the newest committed micro-batch was written: the latest modification
    time among the data files of the highest batch id (a scalar subquery).

    Files touched long after their batch do not move this clock.
    """
    data = data_files(files)
    newest_batch = data.agg(F.max("batch_id")).scalar()
    return data.where(F.col("batch_id") == newest_batch).agg(F.max("modified_at")).scalar()


def recent_files(files: DataFrame, now: datetime | Column | None = None,
                 max_age_s: float = 1800, max_files: int = 500) -> DataFrame:
    """Data files modified strictly after ``now - max_age_s``, at most the newest ``max_files``.

    ``now`` defaults to the store's own clock, ``store_clock``, so a rerun
    over an archived store picks what a refresh picked right after the last
    commit. Ties in time are broken by file_id; ``recency_rank`` 1 is newest.
    """
    data = data_files(files)
    if now is None:
        now_col = store_clock(files)
    elif isinstance(now, Column):
        now_col = now
    else:
        now_col = F.lit(now).cast("timestamp")
    cutoff = F.unix_micros(now_col) - F.lit(int(round(max_age_s * 1_000_000)))
    fresh = data.where(F.unix_micros("modified_at") > cutoff)
    newest = fresh.orderBy(F.desc("modified_at"), F.asc("file_id")).limit(max_files)
    rank = F.row_number().over(Window.orderBy(F.desc("modified_at"), F.asc("file_id")))
    return newest.select("file_id", "file_path", "modified_at", rank.cast("int").alias("recency_rank"))


def bind_by_header(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn lines read without a header into typed rows, each by the header of its own file.

    ``lines`` has the text columns ``c0``, ``c1``, ... and ``file_path``. A file's
    header is its first line with at least two names of ``schema``, or with one
    if there is only one; other columns of the file are ignored. A column that
    the file lacks is null, and so is a value that does not parse. A file with
    lines but no header is an error.
    """
    values = [F.col(c) for c in lines.columns if c not in ("file_path", "modified_at")]
    known = F.array(*(F.lit(f.name) for f in schema))
    cells = lines.select("file_path", "modified_at", F.array(*values).alias("cells"))
    is_header = F.size(F.array_intersect("cells", known)) >= min(2, len(schema))
    # One task reads a file from start to end, so the ids of its lines rise.
    headers = (cells.withColumn("place", F.monotonically_increasing_id()).where(is_header)
               .groupBy(F.col("file_path").alias("of")).agg(F.min_by("cells", "place").alias("header")))
    no_header = F.raise_error(F.concat(F.lit("No header with known columns in "), "file_path"))
    # One short row per file, as in the file listing: the lines need not be moved to their headers.
    rows = (cells.join(F.broadcast(headers), F.col("file_path") == F.col("of"), "left")
            .where(F.when(F.col("of").isNull(), no_header.cast("boolean"))
                   .otherwise(~F.col("cells").eqNullSafe(F.col("header")))))

    def value(field: T.StructField) -> Column:
        at = F.array_position("header", F.lit(field.name))
        text = F.when(at > 0, F.get("cells", (at - 1).cast("int")))
        return text.try_cast(field.dataType).alias(field.name)

    return rows.select(*(value(f) for f in schema), "file_path", "modified_at")


def _most_columns(texts: DataFrame, schema: T.StructType) -> int:
    """The most columns that a header among the text lines can have, and one at least."""
    names = sum((F.col("value").contains(f.name).cast("int") for f in schema), F.lit(0))
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    return (texts.where(names >= min(2, len(schema))).agg(F.max(commas)).first()[0] or 0) + 1


def read_store(spark: SparkSession, path: str | list[str], schema: T.StructType = RESULT_LINE_SCHEMA,
               modified_after: datetime | None = None) -> DataFrame:
    """Read the data lines of a store folder or of listed files, with their file path.

    Reading the folder (not a glob) honours the file sink's commit log, so
    files of an unfinished micro-batch are ignored. Vanished files are
    skipped; empty and header-only files yield no rows. Files may differ in
    their columns and column order: each is read by its own header, and columns
    outside ``schema`` are ignored. A file with lines but no header is an error.
    A symbol may be empty or hold a line break. The headers are looked through
    at once for the widest; the lines are read when the result is used.
    """
    def files() -> DataFrameReader:
        reader = spark.read.option("pathGlobFilter", "*.csv").option("ignoreMissingFiles", True)
        if modified_after is not None:
            reader = reader.option("modifiedAfter", modified_after.strftime("%Y-%m-%dT%H:%M:%S"))
        return reader

    width = _most_columns(files().format("text").load(path), schema)
    line = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(width)])
    reader = (files().schema(line).option("header", False).option("multiLine", True).option("mode", "PERMISSIVE")
              .option("maxColumns", max(width, 20480))
              # Only an unquoted empty value is null; a quoted one is an empty text.
              .option("nullValue", "\0").option("emptyValue", "").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    lines = reader.csv(path).select("*", F.col("_metadata.file_path").alias("file_path"),
                                    F.col("_metadata.file_modification_time").alias("modified_at"))
    return bind_by_header(lines, schema)


def write_store_stream(scored: DataFrame, path: str, checkpoint: str,
                       trigger_s: float | None = 2.0, available_now: bool = False):
    """Append every scored row to the store as headered CSV with microsecond times.

    Symbols are written verbatim: white space around them is kept.
    """
    writer = (scored.writeStream.format("csv").options(**FILE_OPTIONS).option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_s:
        writer = writer.trigger(processingTime=f"{trigger_s} seconds")
    return writer.start()


def recent_store_files(spark: SparkSession, path: str, now: datetime, max_age_s: float = 1800,
                       max_files: int = 500) -> DataFrame:
    """List a store folder's data files modified strictly after ``now - max_age_s``,
    keeping the newest ``max_files`` (file contents are not read)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .option("recursiveFileLookup", True).load(path)
               .select(F.col("path").alias("file_path"),
                       F.col("modificationTime").alias("modified_at"), "length"))
    listing = listing.where(is_data_file(F.col("file_path")))
    cutoff = F.lit(now).cast("timestamp") - F.make_interval(secs=F.lit(float(max_age_s)))
    fresh = listing.where(F.col("modified_at") > cutoff)
    return fresh.orderBy(F.desc("modified_at"), F.asc("file_path")).limit(max_files)


def read_recent_store(spark: SparkSession, path: str, now: datetime, max_age_s: float = 1800,
                      max_files: int = 500, schema: T.StructType = RESULT_LINE_SCHEMA) -> DataFrame:
    """The lines of the files ``recent_store_files`` picks; no files gives no rows."""
    files = [r["file_path"] for r in
             recent_store_files(spark, path, now, max_age_s, max_files).collect()]
    if not files:
        return spark.createDataFrame([], schema)
    return read_store(spark, files, schema).select(*schema.names)


def union_results(*parts: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from a part is null there."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def default_z_score(rows: DataFrame) -> DataFrame:
    """Add ``z_score = 0.0`` when an older file layout lacks the column."""
    if "z_score" in rows.columns:
        return rows
    return rows.withColumn("z_score", F.lit(0.0))
