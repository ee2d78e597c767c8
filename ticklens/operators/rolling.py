"""Trailing-window scoring of ticks in event time.

For every valid tick x of symbol s, the window H holds the ticks of s with
event time in [x - window, x] (both ends inclusive, ties and repeats
included). Each tick is scored against H's mean and population deviation.

Instead of a sliding RANGE frame (which Spark re-aggregates for every row, so
cost grows with ticks per window), every tick is turned into two events:
``+price`` at its own time and ``-price`` one microsecond after it leaves the
window. The window sums at x are then the running sums of all events up to
x, computed by ``running_aggregates`` chunk by chunk, so a hot symbol is
spread over many tasks and the window length does not change the cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away
from ..functions.scoring import DEFAULT_MIN_STD, DEFAULT_THRESHOLD, DEFAULT_WINDOW_S
from ..functions.times import MICROS
from ..session import materialize as materialize_rows
from .decode import RECORD_KEY
from .events import fan_out
from .running_scores import profiled, running_scores, sum_scores

SCORED_COLUMNS = ["kafka_partition", "msg_offset", "symbol", "price", "event_ts",
                  "average_price", "std_dev", "z_score", "is_anomaly", "window_count"]

# Event-time chunks for the running sums: about this many ticks per chunk, within
# these widths. The result does not depend on the chunking, only the cost does.
DEFAULT_CHUNK_ROWS = 20_000
MIN_CHUNK_US = 1_000
MAX_CHUNK_US = 6 * 3600 * MICROS


def rolling_stats(ticks: DataFrame, window_s: float = DEFAULT_WINDOW_S,
                  threshold: float = DEFAULT_THRESHOLD, min_std: float = DEFAULT_MIN_STD,
                  chunk_s: float | None = None, collapse_copies: bool = True,
                  materialize: bool = True, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Score each valid tick against its symbol's trailing ``window_s`` seconds.

    ``ticks`` is what ``decode.scorable`` returns. Landed copies of a record
    are collapsed first when ``collapse_copies`` is set. The event-time chunks
    of a symbol hold about ``chunk_rows`` ticks, so that a hot symbol is spread
    over many tasks and a sparse one adds few carry rows; ``chunk_s`` fixes
    their width instead. Each tick enters its window at its own time and
    leaves it a microsecond after the window's length.
    """
    distinct = ticks.distinct() if collapse_copies else ticks
    base = materialize_rows(distinct) if materialize else distinct
    sized, any_wide = profiled(base, {"_width": ("t_us", MIN_CHUNK_US, MAX_CHUNK_US)}, chunk_rows)
    if chunk_s is not None:
        sized = sized.withColumn("_width", F.lit(int(chunk_s * MICROS)).cast("long"))
    leaves = F.col("t_us") + F.lit(int(round(window_s * MICROS)) + 1)
    keep = [*RECORD_KEY, "symbol", "price", "event_ts"]
    events = fan_out(sized, [{"_at": F.col("t_us"), "_kind": F.lit(0), "_dn": F.lit(1)},
                             {"_at": leaves, "_kind": F.lit(1), "_dn": F.lit(-1)}],
                     keep=[*keep, "_width", "_decimals"])
    return running_scores(events, keep, "_width", threshold, min_std, any_wide)


def anomalies(scored: DataFrame) -> DataFrame:
    """The flagged rows of a scored table, without the flag column."""
    return scored.where(F.col("is_anomaly")).drop("is_anomaly")


def backlog_stats(ticks: DataFrame, window_s: float = DEFAULT_WINDOW_S,
                  threshold: float = DEFAULT_THRESHOLD,
                  min_std: float = DEFAULT_MIN_STD) -> DataFrame:
    """Scores when the whole backlog arrives as one micro-batch.

    Per symbol, the anchor is its latest event time and H its ticks within
    ``window_s`` of the anchor; every tick of the symbol is scored against H.
    Two grouped aggregates (combined map-side, so a hot symbol costs no more
    than any other) and two joins on symbol, where adaptive execution
    broadcasts the per-symbol tables when they are small and splits a skewed
    partition otherwise.
    """
    window_us = int(round(window_s * MICROS))
    # Read repeatedly below (anchors, window sums, scoring): written once.
    distinct = materialize_rows(ticks.distinct())
    sized, any_wide = profiled(distinct, {"_width": ("t_us", MIN_CHUNK_US, MAX_CHUNK_US)}, DEFAULT_CHUNK_ROWS,
                               {"_anchor": F.max("t_us")})
    inside = F.when(F.col("t_us") >= F.col("_anchor") - F.lit(window_us), 1).otherwise(0)
    events = sized.withColumns({"_at": F.col("t_us"), "_kind": F.lit(0), "_dn": inside})
    return sum_scores(events, [*RECORD_KEY, "symbol", "price", "event_ts"], "_width", threshold, min_std, any_wide)


def format_scores(scored: DataFrame) -> DataFrame:
    """The result-store layout of scored ticks: statistics rounded to 2 decimals
    (half away from zero), the flag as 'true'/'false' text decided before rounding."""
    return scored.select(
        "kafka_partition", "msg_offset", "symbol", "price", F.col("event_ts").alias("timestamp"),
        *[round_half_away(c, 2).alias(c) for c in ("average_price", "std_dev", "z_score")],
        F.when(F.col("is_anomaly"), F.lit("true")).otherwise(F.lit("false")).alias("is_anomaly"))
