"""The tick feed: shard the price file, inject labelled spikes, stamp and encode ticks.

A feed replica replays the rows of the price file as ticks. Symbols are
dealt round-robin over replicas by their rank in sorted order; every
``every``-th row of the file (by position, whatever its shard) has its price
multiplied by ``factor`` so the detector has known spikes to find, and the
label stays beside the published rows.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away
from ..functions.times import MICROS
from .ranking import positions

DEFAULT_EVERY = 900  # one spike per 180 s of replay at 0.2 s per row
DEFAULT_FACTOR = 5.0
DEFAULT_STEP_S = 0.2
DEFAULT_START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def assign_shards(quotes: DataFrame, total: int = 1) -> DataFrame:
    """One row per distinct non-null symbol: symbol, symbol_rank (0-based), shard (1-based)."""
    symbols = quotes.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    ranked = positions(symbols, "symbol", out="_pos")
    rank = (F.col("_pos") - 1).cast("long")
    shard = (rank % F.lit(total) + 1) if total > 1 else F.lit(1)
    return ranked.select("symbol", rank.alias("symbol_rank"), shard.cast("int").alias("shard"))


def shard_sizes(quotes: DataFrame, total: int = 3) -> DataFrame:
    """Symbols and rows per shard, for shards 1..max(total, 1), empty ones included.

    Rows are counted per symbol before the join (combined map-side), so a
    symbol holding a large share of the file costs one row in the join.
    """
    shards = assign_shards(quotes, total)
    per_symbol = (quotes.where(F.col("symbol").isNotNull())
                  .groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows")))
    sized = (shards.join(per_symbol, "symbol")
             .groupBy("shard").agg(F.count(F.lit(1)).alias("symbol_count"),
                                   F.sum("_rows").alias("row_count")))
    spark = quotes.sparkSession
    every = spark.range(1, max(total, 1) + 1).select(F.col("id").cast("int").alias("shard"))
    return (every.join(sized, "shard", "left")
            .select("shard", F.coalesce("symbol_count", F.lit(0)).cast("long").alias("symbol_count"),
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def injected(row_seq: Column, every: int = DEFAULT_EVERY) -> Column:
    return (row_seq > 0) & (row_seq % F.lit(every) == 0)


def spiked_price(flag: Column, factor: float = DEFAULT_FACTOR) -> Column:
    """The price in cents, multiplied by ``factor`` first where ``flag`` is set.

    The factor is applied to the decimal price as quoted, so that no product
    of doubles falls on the wrong side of half a cent.
    """
    price, times = F.col("price"), F.lit(Decimal(repr(factor)).normalize())
    # From 1e14 on, a double has at most two decimal places.
    exact = [F.round(price.cast("string").try_cast(kind) * times, 2).cast("double")
             for kind in ("decimal(36,22)", "decimal(36,2)")]
    return F.when(flag, F.coalesce(*exact, price * F.lit(factor))).otherwise(round_half_away(price, 2))


def is_finite(price: Column) -> Column:
    return price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))


def unsendable(quotes: DataFrame, every: int = DEFAULT_EVERY, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """The price rows that ``build_feed`` leaves out: no symbol, or no finite price."""
    return quotes.where(F.col("symbol").isNull() | ~is_finite(F.col("price"))
                        | ~is_finite(spiked_price(injected(F.col("row_seq"), every), factor)))


def inject_spikes(quotes: DataFrame, every: int = DEFAULT_EVERY,
                  factor: float = DEFAULT_FACTOR) -> DataFrame:
    """A labelled copy of the price file: every ``every``-th price times ``factor``, in cents."""
    flag = injected(F.col("row_seq"), every)
    return quotes.select("row_seq", "symbol", F.col("price").alias("original_price"),
                         spiked_price(flag, factor).alias("price"), flag.alias("is_injected"))


def encode_tick(symbol: Column, price: Column, event_ts: Column) -> Column:
    """UTF-8 JSON payload ``{"symbol", "price", "timestamp"}`` with epoch seconds.

    Epoch seconds are written as a decimal with six places, so the time
    parses back to the microsecond.
    """
    seconds = (F.unix_micros(event_ts).cast("decimal(38,0)") / F.lit(MICROS)).cast("decimal(20,6)")
    body = F.struct(symbol.alias("symbol"), price.alias("price"), seconds.alias("timestamp"))
    return F.encode(F.to_json(body), "UTF-8")


def build_feed(quotes: DataFrame, total: int = 1, shard_index: int = 1,
               every: int = DEFAULT_EVERY, factor: float = DEFAULT_FACTOR,
               start: datetime = DEFAULT_START, step_s: float = DEFAULT_STEP_S) -> DataFrame:
    """The rows one replica sends, in file order, with labels and payloads.

    Rows without a symbol or a finite price, also after the spike, are not
    sent. The k-th sent row (by ``row_seq``) is stamped ``start + k * step_s``.
    """
    sendable = quotes.where(F.col("symbol").isNotNull() & is_finite(F.col("price")))
    if total > 1:
        shards = assign_shards(quotes, total).where(F.col("shard") == shard_index)
        sendable = sendable.join(shards.select("symbol", "shard"), "symbol", "left_semi")
    flag = injected(F.col("row_seq"), every)
    spiked = sendable.select(
        "row_seq", "symbol", flag.alias("is_injected"),
        spiked_price(flag, factor).alias("price")).where(is_finite(F.col("price")))
    ranked = positions(spiked, "row_seq", out="_k")
    start_us = int(start.timestamp() * MICROS)
    step_us = int(round(step_s * MICROS))
    event_ts = F.timestamp_micros(F.lit(start_us) + (F.col("_k") - 1) * F.lit(step_us))
    return ranked.select(
        "row_seq", F.lit(shard_index if total > 1 else 1).alias("shard"), "symbol", "price",
        event_ts.alias("event_ts"), "is_injected",
        encode_tick(F.col("symbol"), F.col("price"), event_ts).alias("payload"))
