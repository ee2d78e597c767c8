"""What came of an alert: did the price stay at its new level, or was it a passing spike?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import MICROS
from .decode import RECORD_KEY


# Alerts are looked at in blocks of so many spans of time.
BLOCK_SPANS = 4
_MEDIANS = ("kafka_partition int, msg_offset long, symbol string, event_ts timestamp, price double, "
            "before_price double, after_price double")


def smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
    """For each range ``values[start:end]``, its ``k``-th smallest value, from 0.

    The values' ranks are sorted bit by bit, the highest first. Each step
    narrows all ranges at once to the half that holds the value sought, so
    neither long nor overlapping ranges are gone through one by one.
    """
    sorted_values, ranks = np.unique(values, return_inverse=True)
    found = np.zeros(len(k), np.int64)
    for bit in reversed(range(len(sorted_values).bit_length())):
        high = (ranks >> bit & 1).astype(bool)
        low_before = np.concatenate([[0], np.cumsum(~high)])
        low_start, low_end = low_before[start], low_before[end]
        upper = k >= low_end - low_start
        k = np.where(upper, k - (low_end - low_start), k)
        start = np.where(upper, low_before[-1] + start - low_start, low_start)
        end = np.where(upper, low_before[-1] + end - low_end, low_end)
        found |= upper.astype(np.int64) << bit
        ranks = np.concatenate([ranks[~high], ranks[high]])
    return sorted_values[found]


def range_medians(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The median of each range ``values[start:end]``; NaN if it is empty."""
    medians, some = np.full(len(start), np.nan), end > start
    start, end = start[some], end[some]
    if len(start):
        size = end - start
        medians[some] = (smallest(values, start, end, (size - 1) // 2) + smallest(values, start, end, size // 2)) / 2
    return medians


def alert_outcomes(alerts: DataFrame, ticks: DataFrame, span_s: float = 300) -> DataFrame:
    """Compare each alert's price with the median prices of its symbol before and after it.

    ``alerts`` are rows of ``ticks`` (record key, symbol, event_ts, price).
    Ticks at most ``span_s`` seconds away count, but none of the alert's own
    time. ``outcome`` is 'passing' if the later median is closer to the earlier
    one than to the alert's price, else 'lasting'; without ticks on one side it
    is 'unknown'. A task looks up the medians of all alerts of a symbol and a
    block of time at once, so the work grows with the ticks and the alerts, not
    with their product.
    """
    span_us = int(round(span_s * MICROS))
    at = F.unix_micros("event_ts")

    def block(time: Column) -> Column:
        return F.floor(time / F.lit(BLOCK_SPANS * span_us))

    own = [*RECORD_KEY, "symbol", "event_ts", "price"]
    alerts = alerts.select(*own, at.alias("at"), block(at).alias("block"))
    # A tick near the border of a block also counts for the alerts beyond it.
    reached = F.explode(F.array_distinct(F.array(block(at - span_us), block(at), block(at + span_us))))
    # New names, since the alerts may come from the same table.
    near = (ticks.select(F.col("symbol").alias("symbol"), at.alias("at"), F.col("price").alias("near_price"),
                         reached.alias("block"))
            .join(alerts.select("symbol", "block").distinct(), ["symbol", "block"], "left_semi"))

    def look_up(key: tuple, alerts: pd.DataFrame, ticks: pd.DataFrame) -> pd.DataFrame:
        ticks = ticks.sort_values("at")
        times, prices, when = ticks["at"].to_numpy(), ticks["near_price"].to_numpy(), alerts["at"].to_numpy()
        return alerts[own].assign(
            before_price=range_medians(prices, np.searchsorted(times, when - span_us), np.searchsorted(times, when)),
            after_price=range_medians(prices, np.searchsorted(times, when, side="right"),
                                      np.searchsorted(times, when + span_us, side="right")))

    place = ["symbol", "block"]
    medians = alerts.groupBy(*place).cogroup(near.groupBy(*place)).applyInPandas(look_up, _MEDIANS)
    before, after = F.col("before_price"), F.col("after_price")
    outcome = (F.when(before.isNull() | after.isNull(), "unknown")
               .when(F.abs(after - before) < F.abs(after - F.col("price")), "passing").otherwise("lasting"))
    return medians.select(*RECORD_KEY, "symbol", "event_ts", "price", "before_price", "after_price",
                          outcome.alias("outcome"))
