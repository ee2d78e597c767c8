"""The streaming scorer's per-micro-batch statistics, reproduced on a table.

Micro-batch b of a record is ``floor(broker_ts / batch_s)``. For symbol s
and batch b, the anchor A(b) is the latest event time among s's ticks in
batches <= b, and the kept history is H(b) = {ticks of s in batches <= b with
event time >= A(b) - window}. Every tick of batch b is scored against H(b).

Because A(b) never decreases, a tick j (batch b_j, time t_j) is in H(b)
exactly for b_j <= b < x_j, where x_j is the first batch holding a tick of s
later than t_j + window. So:

1. ``x_j`` = min batch over ticks later than t_j + window: a running minimum
   in descending event time (``running_aggregates``, chunked, so a hot symbol
   is spread over many tasks);
2. each tick enters the history at b_j and leaves it at x_j, and H(b)'s sums
   are running sums over batches, chunked the same way.

No per-symbol state is involved; the result equals what the stateful stream
emits when each micro-batch holds one batch period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import DEFAULT_MIN_STD, DEFAULT_THRESHOLD, DEFAULT_WINDOW_S
from ..functions.times import MICROS, batch_of
from ..session import materialize
from .decode import RECORD_KEY
from .events import fan_out
from .prefix import running_aggregates
from .running_scores import profiled, running_scores

DEFAULT_BATCH_S = 2.0
WATERMARK_DELAY_S = 600
# Per-symbol chunks hold about this many ticks, within these widths (event time
# in microseconds, batches). The result does not depend on the chunking.
DEFAULT_CHUNK_ROWS = 20_000
MIN_TIME_CHUNK_US = 1_000
MAX_TIME_CHUNK_US = 6 * 3600 * MICROS
MAX_BATCH_CHUNK = 10_800
# Chunk of the batch axis for the global watermark scan (one row per batch).
BATCH_CHUNK = 300


def with_batches(ticks: DataFrame, batch_s: float = DEFAULT_BATCH_S) -> DataFrame:
    return ticks.withColumn("batch_id", batch_of(F.col("broker_ts"), batch_s))


def _exit_batches(ticks: DataFrame, window_s: float) -> DataFrame:
    """Add ``exit_batch``: the first batch whose anchor is later than t + window."""
    window_us = int(round(window_s * MICROS))
    # Descending time as an ascending key: tick i is later than t_j + window
    # exactly when -t_i <= -(t_j + window) - 1, an exclusive running minimum.
    probe = {"_key": -(F.col("t_us") + F.lit(window_us)), "_batch": F.lit(None).cast("long"),
             "_probe": F.lit(True)}
    mark = {"_key": -F.col("t_us"), "_batch": F.col("batch_id"), "_probe": F.lit(False)}
    rows = fan_out(ticks, [probe, mark], keep=ticks.columns)
    scanned = running_aggregates(rows, ["symbol"], "_key", "_tw", mins=["_batch"],
                                 exclusive=True, materialize=False)
    return (scanned.where(F.col("_probe"))
            .select(*ticks.columns, F.col("run_min__batch").alias("exit_batch")))


def history_events(ticks: DataFrame, window_s: float = DEFAULT_WINDOW_S, batch_s: float = DEFAULT_BATCH_S,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, bool]:
    """When each valid tick enters its symbol's kept history and when it leaves it, on the axis of batches.

    Landed copies are collapsed. Also returns whether any symbol's price sums
    need wide integers.
    """
    # Written once: read for the per-symbol widths and for both scans.
    distinct = materialize(with_batches(ticks, batch_s).select(
        *RECORD_KEY, "symbol", "price", "event_ts", "t_us", "batch_id").distinct())
    sized, any_wide = profiled(distinct, {"_tw": ("t_us", MIN_TIME_CHUNK_US, MAX_TIME_CHUNK_US),
                                          "_bw": ("batch_id", 1, MAX_BATCH_CHUNK)}, chunk_rows)
    exits = _exit_batches(sized, window_s)
    stays = F.col("exit_batch").isNull() | (F.col("exit_batch") > F.col("batch_id"))
    enter = {"_at": F.col("batch_id"), "_kind": F.lit(0), "_emit": F.lit(True), "_dn": F.when(stays, 1).otherwise(0)}
    leave = {"_at": F.col("exit_batch"), "_kind": F.lit(1), "_emit": stays & F.col("exit_batch").isNotNull(),
             "_dn": F.lit(-1)}
    events = fan_out(exits, [enter, leave], keep=[*RECORD_KEY, "batch_id", "symbol", "price", "event_ts", "t_us",
                                                  "_bw", "_decimals"])
    return materialize(events), any_wide


def microbatch_stats(ticks: DataFrame, window_s: float = DEFAULT_WINDOW_S,
                     threshold: float = DEFAULT_THRESHOLD, min_std: float = DEFAULT_MIN_STD,
                     batch_s: float = DEFAULT_BATCH_S,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every valid tick scored as the stateful stream scores it."""
    events, any_wide = history_events(ticks, window_s, batch_s, chunk_rows)
    return running_scores(events, [*RECORD_KEY, "batch_id", "symbol", "price", "event_ts"], "_bw", threshold, min_std,
                          any_wide)


def history_sizes(ticks: DataFrame, window_s: float = DEFAULT_WINDOW_S,
                  batch_s: float = DEFAULT_BATCH_S) -> DataFrame:
    """Per symbol and batch with ticks: anchor, kept history size and new ticks.

    Events are first combined per symbol and batch, so the running sums have
    one row for each of those.
    """
    events, _ = history_events(ticks, window_s, batch_s)
    entered = F.col("_kind") == 0
    batches = events.groupBy("symbol", F.col("_at").alias("batch_id"), "_bw").agg(
        F.sum("_dn").alias("_dn"), F.count_if(entered).alias("new_ticks"),
        F.max(F.when(entered, F.col("t_us"))).alias("_t"))
    run = running_aggregates(batches, ["symbol"], "batch_id", "_bw", sums=["_dn"], maxes=["_t"])
    return run.where("new_ticks > 0").select(
        "symbol", "batch_id", F.timestamp_micros("run_max__t").alias("anchor_ts"),
        F.col("run__dn").alias("history_size"), "new_ticks")


def late_ticks(ticks: DataFrame, delay_s: float = WATERMARK_DELAY_S,
               batch_s: float = DEFAULT_BATCH_S) -> DataFrame:
    """Valid ticks behind the event-time watermark of their micro-batch.

    The watermark of batch b is the latest event time over all batches
    before b, minus ``delay_s``. The running maximum runs over the per-batch
    maxima (one row per batch), not over the ticks.
    """
    # Read twice below (per-batch maxima, then the join): written once.
    batched = materialize(with_batches(ticks, batch_s).select(
        *RECORD_KEY, "symbol", "event_ts", "broker_ts", "t_us", "batch_id").distinct())
    per_batch = batched.groupBy("batch_id").agg(F.max("t_us").alias("t_max"))
    seen = running_aggregates(per_batch, [], "batch_id", BATCH_CHUNK * 100, maxes=["t_max"],
                              exclusive=True, materialize=False)
    delay_us = int(round(delay_s * MICROS))
    marks = seen.select("batch_id", (F.col("run_max_t_max") - F.lit(delay_us)).alias("wm_us"))
    return (batched.join(marks, "batch_id")
            .where(F.col("t_us") < F.col("wm_us"))
            .select(*RECORD_KEY, "symbol", "event_ts", "broker_ts",
                    F.timestamp_micros("wm_us").alias("watermark_ts"),
                    ((F.col("wm_us") + F.lit(delay_us) - F.col("t_us")) / F.lit(float(MICROS)))
                    .alias("lateness_s")))


def flag_rates(scored: DataFrame) -> DataFrame:
    """Per symbol: scored ticks, flagged ticks and the flagged share."""
    return (scored.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count(F.when(F.col("is_anomaly"), 1)).alias("anomalies"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("ticks")))
