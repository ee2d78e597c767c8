"""Rounding, percent change and direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    ``2.675`` becomes ``2.68`` and ``-2.675`` becomes ``-2.68``; NaN, infinity
    and null pass through unchanged.
    """
    return F.round(F.col(col) if isinstance(col, str) else col, digits)


def pct_change(first: Column, latest: Column) -> Column:
    """Percent change from ``first`` to ``latest``.

    0/0 and a missing price give 0; any other division by zero gives an
    infinity with the sign of ``latest``.
    """
    return (F.when(first.isNull() | latest.isNull(), F.lit(0.0))
            .when(first == 0,
                  F.when(latest == 0, F.lit(0.0))
                  .when(latest > 0, F.lit(float("inf")))
                  .otherwise(F.lit(float("-inf"))))
            .otherwise((latest - first) / first * 100.0))


def direction(pct: Column) -> Column:
    """'up' for a change of zero or more, else 'down'."""
    return F.when(pct >= 0, F.lit("up")).otherwise(F.lit("down"))
