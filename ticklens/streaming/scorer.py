"""The streaming scorer: per-symbol trailing windows kept in state across micro-batches.

Records are decoded with the same expressions as the batch jobs; records that
cannot be scored go to a quarantine sink instead of the detector. Ticks are
scored in three steps, of which only the second needs a symbol in one place:

1. where they arrive, the ticks of a symbol are packed into one row, whatever
   their batch, so that symbols with few ticks per batch are packed as well;
2. per symbol, they are added to the history in the state, which gives the
   exact sums of the kept history as of the batch of each tick;
3. the packages are dealt out again and their ticks are scored from these sums.

A symbol with a large backlog thus has its ticks packed and scored by many
tasks, and the step in between handles arrays, not rows.

Scoring follows the scorer's micro-batch rule: all new ticks of a symbol in
one batch share the statistics of the history as of that batch. The batch of
a record is derived from its broker time (``floor(broker_ts / batch_s)``).
When one Spark micro-batch holds several batch periods (catch-up), they are
processed in order. As long as no period is split over two triggers, as in a
replay, the batch job ``microbatch_stats`` gives the same numbers. A live
trigger may split a period; its first ticks are then scored without the later
ones.

The 10-minute event-time watermark is declared, but by default nothing is
timed by it, so no late tick is dropped; a late tick is scored against the
current window and joins it only if it falls inside.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.scoring import DEFAULT_MIN_STD, DEFAULT_THRESHOLD, DEFAULT_WINDOW_S
from ..functions.times import MICROS, batch_of
from ..operators.decode import decode_records
from ..operators.events import keep_rows
from ..operators.wide_prices import PriceSums, price_numbers

SCORED_SCHEMA = ("kafka_partition int, msg_offset bigint, symbol string, price double, "
                 "timestamp timestamp, average_price double, std_dev double, z_score double, "
                 "is_anomaly string")
WATERMARK_DELAY = "10 minutes"
# Where late ticks are dropped, those of different minutes are packed apart to tell them from others.
MINUTE_US = 60 * MICROS
# A task packs about this many ticks at a time.
PACKED_TICKS = 250_000

STATE_SCHEMA = "t_us array<bigint>, price array<double>"
_TICKS = f"symbol string, newest timestamp, kafka_partition array<int>, msg_offset array<bigint>, {STATE_SCHEMA}"
_PACKAGE = f"{_TICKS}, batch_id array<bigint>"
# Exact sums travel as decimal text, since they may have any number of digits.
_SUMMED = f"{_TICKS}, n array<bigint>, s array<string>, q array<string>, decimals int"


def round_half_up(values: np.ndarray) -> np.ndarray:
    """Two decimals, half away from zero on the shortest decimal form, as the batch jobs round.

    Values whose hundredths sit within rounding noise of a half are rounded
    from their decimal text; all others arithmetically.
    """
    scaled = np.abs(values) * 100.0
    out = np.where(scaled < 2.0 ** 52, np.sign(values) * np.floor(scaled + 0.5) / 100.0, values)
    frac = scaled - np.floor(scaled)
    for i in np.flatnonzero(np.isfinite(scaled) & (np.abs(frac - 0.5) < 1e-6)):
        out[i] = float(Decimal(repr(float(values[i]))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return out


def packages_of(ticks: pd.DataFrame, by_minute: bool) -> pd.DataFrame:
    """One row per symbol, and per minute if asked for, with its ticks as arrays."""
    keys = [pd.factorize(ticks["symbol"])[0]]
    if by_minute:
        keys.append(ticks["t_us"].to_numpy() // MINUTE_US)
    order = np.lexsort(keys)
    cuts = np.flatnonzero(np.diff(np.array(keys)[:, order]).any(axis=0)) + 1
    starts = np.concatenate([[0], cuts])
    columns = {name: ticks[name].to_numpy()[order]
               for name in ("kafka_partition", "msg_offset", "batch_id", "t_us", "price")}
    return pd.DataFrame({"symbol": ticks["symbol"].to_numpy()[order][starts],
                         "newest": pd.to_datetime(np.maximum.reduceat(columns["t_us"], starts), unit="us"),
                         **{name: np.split(values, cuts) for name, values in columns.items()}})


def packer(by_minute: bool = False):
    """Pack the ticks of a task, some ``PACKED_TICKS`` at a time; for ``mapInPandas``."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size >= PACKED_TICKS:
                yield packages_of(pd.concat(held, ignore_index=True), by_minute)
                held, size = [], 0
        if held:
            yield packages_of(pd.concat(held, ignore_index=True), by_minute)

    return pack


def history_sums(kept: tuple[np.ndarray, np.ndarray], batch_ids: np.ndarray, t_us: np.ndarray, price: np.ndarray,
                 window_us: int) -> tuple[list[np.ndarray], int, tuple[np.ndarray, np.ndarray]]:
    """The exact sums of a symbol's history as of the batch of each new tick, their decimals, and what is kept.

    A tick is in the history from its own batch until the first one whose
    newest time so far is more than the window later. Both are looked up for
    all ticks at once, and the sums follow from what enters and leaves.
    """
    batches, of = np.unique(batch_ids, return_inverse=True)
    times = np.concatenate([kept[0], t_us]).astype(np.int64)
    prices = np.concatenate([kept[1], price]).astype(np.float64)
    enters = np.concatenate([np.zeros(len(kept[0]), np.int64), of])

    newest = np.full(len(batches), times[:len(kept[0])].max(initial=np.iinfo(np.int64).min))
    np.maximum.at(newest, enters, times)
    leaves = np.searchsorted(np.maximum.accumulate(newest), times + window_us, side="right")
    numbers, decimals = price_numbers(prices)
    inside = leaves > enters
    sums = []
    for values in (np.ones(len(numbers), np.int64), numbers, numbers * numbers):
        change = np.zeros(len(batches) + 1, values.dtype)
        np.add.at(change, enters[inside], values[inside])
        np.subtract.at(change, leaves[inside], values[inside])
        sums.append(np.cumsum(change)[of])
    stays = leaves == len(batches)
    return sums, decimals, (times[stays], prices[stays])


def keep_history(window_us: int, idle_ms: int | None = None):
    """The per-symbol state function for ``applyInPandasWithState``."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        parts = [part for part in batches if len(part)]
        if not parts:
            return
        packages = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
        kept = state.get if state.exists else ([], [])
        (n, s, q), decimals, kept = history_sums(
            tuple(map(np.asarray, kept)),
            *(np.concatenate(packages[name].to_numpy()) for name in ("batch_id", "t_us", "price")), window_us)
        state.update(tuple(values.tolist() for values in kept))
        if idle_ms is not None:
            state.setTimeoutTimestamp(int(kept[0].max() // 1000) + idle_ms)
        cuts = np.cumsum(packages["t_us"].map(len).to_numpy())[:-1]
        texts = (np.array([str(x) for x in sums.tolist()], object) for sums in (s, q))
        yield packages.drop(columns="batch_id").assign(
            **{name: np.split(values, cuts) for name, values in zip("nsq", (n, *texts))}, decimals=decimals)

    return update


def window_figures(n: np.ndarray, s: np.ndarray, q: np.ndarray, decimals: np.ndarray, min_std: Fraction
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and deviation of many windows, and whether the deviation is above ``min_std``.

    ``s`` and ``q`` are decimal text. Doubles serve while they hold the sums
    exactly; a deviation near the floor or near half a hundredth, and larger
    sums, are worked out on integers.
    """
    total, squares, floor = s.astype(np.float64), q.astype(np.float64), float(min_std)
    with np.errstate(all="ignore"):
        size = n * 10.0 ** decimals
        root = np.sqrt(n * squares - total * total)
        means, deviations = total / size, root / size
        # The root of a square is exact, and so is then the rounding of the quotient.
        half = (np.abs(deviations * 100 % 1 - 0.5) < 1e-6) & (root % 1 != 0)
        sure = ((n * squares < 2.0 ** 50) & (size < 2.0 ** 53) & ~half
                & (np.abs(deviations - floor) > 1e-9 * floor))
    volatile = deviations > floor
    for k in np.flatnonzero(~sure):
        means[k], deviations[k], volatile[k] = PriceSums(
            int(n[k]), int(s[k]), int(q[k]), int(decimals[k])).figures(min_std)
    return means, deviations, volatile


def scorer(threshold: float, min_std: float):
    """Score the ticks of packages that carry the sums of their windows; for ``mapInPandas``."""
    limit, floor = Fraction(str(threshold)), Fraction(str(min_std))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = batch["price"].map(len).to_numpy()
            prices, n, s, q = (np.concatenate(batch[name].to_numpy()) for name in ("price", *"nsq"))
            decimals = np.repeat(batch["decimals"].to_numpy(), sizes)
            means, deviations, volatile = window_figures(n, s, q, decimals, floor)
            with np.errstate(all="ignore"):
                z = np.where(volatile, (prices - means) / deviations, 0.0)
                noise = 1e-15 * (np.abs(prices) + np.abs(means)) / deviations
                # Near the threshold, near half a hundredth and where doubles are too coarse, the score is exact.
                close = (~(noise < 1e-9) | (np.abs(np.abs(z) - threshold) < 1e-6)
                         | (np.abs(np.abs(z) * 100 % 1 - 0.5) < 1e-6))
            flags = np.abs(z) > threshold
            for k in np.flatnonzero(volatile & close):
                window = PriceSums(int(n[k]), int(s[k]), int(q[k]), int(decimals[k]))
                (_, _, z[k], flags[k]), = window.scores(prices[k:k + 1], limit, floor)
            yield pd.DataFrame({
                "kafka_partition": np.concatenate(batch["kafka_partition"].to_numpy()),
                "msg_offset": np.concatenate(batch["msg_offset"].to_numpy()),
                "symbol": np.repeat(batch["symbol"].to_numpy(), sizes),
                "price": prices,
                "timestamp": pd.to_datetime(np.concatenate(batch["t_us"].to_numpy()), unit="us"),
                "average_price": round_half_up(means), "std_dev": round_half_up(deviations),
                "z_score": round_half_up(z), "is_anomaly": np.where(flags, "true", "false")})

    return score


def scored_stream(records: DataFrame, window_s: float = DEFAULT_WINDOW_S,
                  threshold: float = DEFAULT_THRESHOLD, min_std: float = DEFAULT_MIN_STD,
                  batch_s: float = 2.0, drop_late: bool = False) -> DataFrame:
    """Valid ticks of a record stream, scored per symbol with state across micro-batches.

    By default no tick is dropped and idle symbols keep their state. With
    ``drop_late`` the state uses an event-time timeout instead: ticks behind
    the watermark, to the minute, are dropped before scoring, and a symbol's
    state is removed once the watermark passes its newest tick by the window
    length, which bounds the state at the price of losing late ticks.
    """
    ticks = (keep_rows(decode_records(records), F.col("reject_reason").isNull())
             .select("kafka_partition", "msg_offset", "symbol", "price", "event_ts",
                     F.unix_micros("event_ts").alias("t_us"),
                     batch_of(F.col("broker_ts"), batch_s).alias("batch_id")))
    idle_ms = int(round(window_s * 1000)) if drop_late else None
    timeout = GroupStateTimeout.EventTimeTimeout if drop_late else GroupStateTimeout.NoTimeout
    return (ticks.mapInPandas(packer(by_minute=drop_late), _PACKAGE).withWatermark("newest", WATERMARK_DELAY)
            .groupBy("symbol")
            .applyInPandasWithState(keep_history(int(round(window_s * MICROS)), idle_ms), _SUMMED, STATE_SCHEMA,
                                    "append", timeout)
            .withColumn("deal", F.xxhash64("symbol", "msg_offset"))
            .repartition(records.sparkSession.sparkContext.defaultParallelism, "deal").drop("deal")
            .mapInPandas(scorer(threshold, min_std), SCORED_SCHEMA))


def rejected_stream(records: DataFrame) -> DataFrame:
    """Records of a stream that cannot be scored, with reason and raw text."""
    return (keep_rows(decode_records(records, keep_value=True), F.col("reject_reason").isNotNull())
            .select("kafka_partition", "msg_offset", "broker_ts", "reject_reason",
                    F.make_valid_utf8(F.col("value").cast("string")).alias("payload_text")))
