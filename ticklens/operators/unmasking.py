"""Iterative unmasking: spikes that hide each other in a shared window.

A spike inflates the deviation of every window it sits in, so two spikes
close together can keep each other below the threshold. Round 1 scores all
ticks; each later round re-scores with the ticks flagged so far removed from
the windows, until a round flags nothing new.

A flag only changes the windows of its own symbol's ticks up to ``window``
later. So the time axis of each symbol is cut into blocks, and one task takes a
block through all its rounds, together with the last ticks of the block before,
which its first windows reach. The flags of those ticks come from their own
block: where they turn out different from what a block was told, it is done
again. Removals rarely carry on through a whole block, so few blocks are done
more than twice, however many rounds there are.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import DEFAULT_MIN_STD, DEFAULT_THRESHOLD, DEFAULT_WINDOW_S
from ..functions.times import MICROS
from ..session import materialize
from .decode import RECORD_KEY
from .events import fan_out
from .prefix import even_widths
from .price_arrays import centred_numbers, flagged, running_sums

UNMASKED_COLUMNS = ["kafka_partition", "msg_offset", "symbol", "event_ts", "price", "z_score",
                    "round"]
# A block holds about this many ticks, but spans several windows at least.
BLOCK_ROWS = 100_000
LEAST_WINDOWS = 4
MAX_BLOCK_US = 10 ** 15
BLOCK = ["symbol", "block"]
_FLAGS = ("symbol string, block long, kafka_partition int, msg_offset long, t_us long, price double, "
          "z_score double, round int")


def flag_rounds(t_us: np.ndarray, prices: np.ndarray, own: np.ndarray, given: np.ndarray, window_us: int,
                threshold: Fraction, min_std: Fraction, max_rounds: int | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """The round that flags each tick (0: none) and its z-score then, for ticks in order of time.

    Only ``own`` ticks are scored. The others were flagged in the round ``given``, or never (0).
    """
    numbers, decimals = centred_numbers(prices)
    first, end = np.searchsorted(t_us, t_us - window_us), np.searchsorted(t_us, t_us, side="right")
    # The ticks whose windows hold a tick: from the first of its own time to the last that looks back so far.
    heard_from, heard_to = np.searchsorted(t_us, t_us), np.searchsorted(t_us, t_us + window_us, side="right")
    n, s, q = (sums[end] - sums[first] for sums in running_sums(numbers))
    rounds, z = np.where(own, 0, given), np.zeros(len(t_us))
    pending, rnd = np.flatnonzero(own), 1
    while max_rounds is None or rnd <= max_rounds:
        found, scores = flagged(n[pending], s[pending], q[pending], numbers[pending], decimals, threshold, min_std)
        rounds[pending[found]], z[pending[found]] = rnd, scores
        later = rounds[rounds >= rnd]
        if not len(later):
            break
        # Nothing changes before the next round after which a tick leaves the windows.
        rnd = later.min()
        left = np.flatnonzero(rounds == rnd)
        low, high = heard_from[left], heard_to[left]
        low[1:] = np.maximum(low[1:], high[:-1])
        pending = np.concatenate([np.arange(*span) for span in zip(low, high)])
        since, until = np.searchsorted(left, first[pending]), np.searchsorted(left, end[pending])
        for own_sums, sums in zip((n, s, q), running_sums(numbers[left])):
            own_sums[pending] -= sums[until] - sums[since]
        pending = pending[own[pending] & (rounds[pending] == 0)]
        rnd += 1
    return rounds, z


def unmask_spikes(ticks: DataFrame, window_s: float = DEFAULT_WINDOW_S,
                  threshold: float = DEFAULT_THRESHOLD, min_std: float = DEFAULT_MIN_STD,
                  max_rounds: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Flag ticks round by round; ``round`` is the round that first flagged each tick.

    ``ticks`` are distinct valid ticks (``decode.scorable`` of ``decode_ticks``).
    ``max_rounds`` (default: until nothing new) only bounds a runaway input.
    The result does not depend on ``block_rows``, only the cost does.
    """
    window_us = int(round(window_s * MICROS))
    limit, floor = Fraction(str(threshold)), Fraction(str(min_std))
    base = materialize(ticks.select(*RECORD_KEY, "symbol", "t_us", "price"))
    widths = materialize(even_widths(base, "symbol", {"width": ("t_us", LEAST_WINDOWS * window_us, MAX_BLOCK_US)},
                                     block_rows))
    start = F.col("t_us") - F.pmod("t_us", "width")
    following = start + F.col("width")
    reaches_on = following - F.col("t_us") <= window_us
    rows = fan_out(base.join(widths, "symbol"),
                   [{"block": start, "own": F.lit(True), "_emit": F.lit(True)},
                    {"block": following, "own": F.lit(False), "_emit": reaches_on}], keep=base.columns)

    def unmask(key: tuple, block: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("t_us", ignore_index=True)
        given = block[RECORD_KEY].merge(told[[*RECORD_KEY, "round"]], "left", RECORD_KEY)["round"] if len(told) else 0
        given = np.zeros(len(block), np.int64) + np.nan_to_num(given).astype(np.int64)
        own = block["own"].to_numpy(bool)
        rounds, z = flag_rounds(block["t_us"].to_numpy(), block["price"].to_numpy(), own, given, window_us, limit,
                                floor, max_rounds)
        block = block.assign(z_score=z, round=rounds)[own & (rounds > 0)]
        return block[[field.split()[0] for field in _FLAGS.split(", ")]]

    def flags_of(blocks: DataFrame, told: DataFrame) -> DataFrame:
        return blocks.groupBy(*BLOCK).cogroup(told.groupBy(*BLOCK)).applyInPandas(unmask, _FLAGS)

    told = base.sparkSession.createDataFrame([], "symbol string, block long, kafka_partition int, msg_offset long, round int")
    flags = materialize(flags_of(rows, told))
    while True:
        # What each block has to know of the one before.
        news = materialize(flags.join(widths, "symbol").where(reaches_on)
                           .select("symbol", following.alias("block"), *RECORD_KEY, "round"))
        changed = materialize(news.exceptAll(told).unionByName(told.exceptAll(news)).select(*BLOCK).distinct())
        if changed.isEmpty():
            return flags.withColumn("event_ts", F.timestamp_micros("t_us")).select(*UNMASKED_COLUMNS)
        again = flags_of(rows.join(changed, BLOCK, "left_semi"), news.join(changed, BLOCK, "left_semi"))
        flags = materialize(flags.join(changed, BLOCK, "left_anti").unionByName(again))
        told = news
