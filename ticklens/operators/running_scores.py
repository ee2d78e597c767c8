"""Exact z-scores from running sums of window events.

A tick's window is described by events: each tick changes the window's count by
``_dn`` (1 when it enters, -1 when it leaves, 0 when it is only scored) at a
place ``_at`` on an axis. A tick is scored from the sums of all its symbol's
events up to its own place. Both steps are the same for every way of defining
the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import EXACT, WindowStats, exact_decimals, price_number, price_profile
from ..session import materialize
from .prefix import even_widths, running_aggregates
from .wide_prices import wide_scores


def profiled(ticks: DataFrame, axes: dict[str, tuple[str, int, int]], chunk_rows: int,
             extra: dict[str, Column] | None = None) -> tuple[DataFrame, bool]:
    """Add to each tick its symbol's chunk widths, price unit (``_decimals``) and ``extra`` aggregates.

    Also returns whether any symbol has no unit, so that its sums need wide
    integers. The profile has a row per symbol and is written once.
    """
    profile = even_widths(ticks, "symbol", axes, chunk_rows, price_profile(F.col("price")) | (extra or {}))
    profile = materialize(profile.select("symbol", *axes, *(extra or {}), exact_decimals().alias("_decimals")))
    return ticks.join(profile, "symbol"), not profile.where("_decimals is null").isEmpty()


def _with_sums(events: DataFrame) -> DataFrame:
    """Add the whole price number ``m`` and what the event changes in the window's sums."""
    m = price_number(F.col("price"), F.col("_decimals"))
    square = F.col("m").cast("decimal(19,0)") * F.col("m").cast("decimal(19,0)")
    return events.withColumn("m", m).withColumns({"_ds": F.col("_dn") * F.col("m"),
                                                  "_dq": (F.col("_dn") * square).cast(EXACT)})


def _scores(n: str, s: str, q: str, threshold: float, min_std: float) -> list[Column]:
    stats, m = WindowStats(F.col(n), F.col(s), F.col(q), F.col("_decimals")), F.col("m")
    return [stats.mean().alias("average_price"), stats.std().alias("std_dev"), stats.z(m, min_std).alias("z_score"),
            stats.z_exceeds(m, threshold, min_std).alias("is_anomaly"), stats.n.cast("long").alias("window_count")]


def running_scores(events: DataFrame, keep: list[str], width: str, threshold: float, min_std: float,
                   any_wide: bool) -> DataFrame:
    """Score every tick (an event with ``_kind`` 0) from its symbol's events up to its place.

    Returns ``keep`` and the columns average_price, std_dev, z_score,
    is_anomaly and window_count. Events carry the columns that ``profiled`` adds.
    """
    regular = _with_sums(events.where("_decimals is not null") if any_wide else events)
    run = running_aggregates(regular, ["symbol"], "_at", width, sums=["_dn", "_ds", "_dq"], materialize=False)
    scored = run.where("_kind = 0").select(*keep, *_scores("run__dn", "run__ds", "run__dq", threshold, min_std))
    if any_wide:
        scored = scored.unionByName(wide_scores(events.where("_decimals is null"), keep, width, threshold, min_std))
    return scored


def sum_scores(events: DataFrame, keep: list[str], width: str, threshold: float, min_std: float,
               any_wide: bool) -> DataFrame:
    """Like ``running_scores``, but every tick is scored from the sums over all events of its symbol."""
    regular = _with_sums(events.where("_decimals is not null") if any_wide else events)
    sums = regular.groupBy("symbol").agg(F.sum("_dn").alias("_n"), F.sum("_ds").alias("_s"), F.sum("_dq").alias("_q"))
    scored = regular.join(sums, "symbol").select(*keep, *_scores("_n", "_s", "_q", threshold, min_std))
    if any_wide:
        scored = scored.unionByName(wide_scores(events.where("_decimals is null"), keep, width, threshold, min_std,
                                                whole=True))
    return scored
