"""One-minute price bars per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import minute_of


def price_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close per symbol and minute of event time, and the change since the last bar.

    Ticks equal in symbol, price and event time are one tick sent again and
    count once, as the copy that arrived first; that also collapses landed
    copies. Both groupings combine map-side, and only the finished bars, one
    row per symbol and minute, are put in order per symbol.
    """
    arrival = F.struct("broker_ts", "kafka_partition", "msg_offset")
    sent = ticks.groupBy("symbol", "price", "event_ts").agg(F.min(arrival).alias("_arrival"))
    tick = F.struct("event_ts", "_arrival", "price")
    bars = sent.groupBy("symbol", minute_of(F.col("event_ts")).alias("minute")).agg(
        F.min(tick).alias("_first"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.max(tick).alias("_last"),
        F.count(F.lit(1)).alias("tick_count"))
    close = F.col("_last.price")
    before = F.lag(close).over(Window.partitionBy("symbol").orderBy("minute"))
    return bars.select("symbol", "minute", F.col("_first.price").alias("open_price"), "high_price",
                       "low_price", close.alias("close_price"), "tick_count",
                       (close - before).alias("price_change"))
