"""Global positions in sorted order without funnelling rows into one task.

``row_number() OVER (ORDER BY x)`` has no partition key, so Spark moves every
row into a single task. ``positions`` instead range-partitions the rows,
freezes that layout with a reliable checkpoint (so a recomputed partition can
never land in a different range), numbers rows inside each partition, and
adds the row counts of all earlier partitions. Only one count per partition
is combined globally, a table whose size is the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize as materialize_rows

_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def positions(df: DataFrame, order_col: str, out: str = "position",
              materialize: bool = True) -> DataFrame:
    """Add ``out``: the 1-based rank of each row by ``order_col`` ascending.

    Values of ``order_col`` should be unique (ties get distinct, arbitrary
    positions) and non-null. Strings compare by Unicode code point.
    """
    ranged = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    if materialize:
        ranged = materialize_rows(ranged)
    numbered = ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), _SHIFT)).alias("_local"))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_before") + F.col("_local") + 1).alias(out)))
