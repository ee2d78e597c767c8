"""Cheap activity figures over the whole topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import hour_of


def hourly_active_symbols(ticks: DataFrame) -> DataFrame:
    """Per UTC hour of event time: distinct symbols and ticks.

    Ticks are first counted per hour and symbol, combined map-side; an hour
    has no more of those rows than there are symbols. So the count is exact
    for the price of a sketch, whose error is large in hours of few symbols.
    """
    return (ticks.groupBy(hour_of(F.col("event_ts")).alias("event_hour"), "symbol")
            .agg(F.count(F.lit(1)).alias("ticks")).groupBy("event_hour")
            .agg(F.count("symbol").alias("approx_symbols"), F.sum("ticks").alias("tick_count")))
