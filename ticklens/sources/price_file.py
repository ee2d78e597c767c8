"""The price file a feed replays: a headered CSV where row position matters.

Spark reads a CSV in splits and packs splits into partitions (largest
first), so neither partition order nor ``monotonically_increasing_id`` gives
the line number. ``read_price_csv`` numbers rows inside each split (rows of
a split stay contiguous and in file order), counts the rows of every split,
and adds the counts of all earlier splits of the file (ordered by file and
byte offset). Only the per-split counts, one row per split, are combined. A
file that numbers its rows in a column ``row_seq`` needs none of this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_SCHEMA = T.StructType([T.StructField("row_seq", T.LongType()),
                             T.StructField("symbol", T.StringType()),
                             T.StructField("price", T.DoubleType())])


def read_price_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """``row_seq`` (0-based line position within its file), ``symbol``, ``price``.

    Columns are bound by header name, whatever their order, and read with the
    types of ``PRICE_SCHEMA``; other columns are ignored. Symbols stay text
    (the ticker ``NA`` is not a missing value); prices that do not parse
    become null. Set ``multi_line`` if quoted symbols may hold line breaks;
    each file is then read by one task.
    """
    reader = (spark.read.option("header", True).option("enforceSchema", False).option("multiLine", multi_line)
              # Only an unquoted empty value is null; a quoted one is an empty text.
              .option("nullValue", "\0").option("emptyValue", "").option("escape", '"'))
    declared = {f.name: f.dataType for f in PRICE_SCHEMA}
    header = reader.csv(path).columns
    raw = reader.schema(T.StructType([T.StructField(c, declared.get(c.lower(), T.StringType()))
                                      for c in header])).csv(path)
    names = {c.lower(): c for c in header}
    symbol, price = (F.col(f"`{names[c]}`") if c in names else F.lit(None).cast(declared[c])
                     for c in ("symbol", "price"))
    if "row_seq" in names:
        return raw.select(F.col(f"`{names['row_seq']}`").alias("row_seq"), symbol.alias("symbol"),
                          price.alias("price"))
    rows = raw.select(symbol.alias("symbol"), price.alias("price"),
                      F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_mid"))
    splits = rows.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"),
                                                 F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (rows.join(offsets, ["_file", "_block"])
            .select((F.col("_before") + F.col("_mid") - F.col("_first")).alias("row_seq"),
                    "symbol", "price"))
