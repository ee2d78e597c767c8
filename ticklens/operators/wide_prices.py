"""Exact scores for symbols whose price sums outgrow 38 digits.

Prices of any size and with any number of decimals are summed as Python
integers. The running sums are cut into the same (symbol, time chunk) blocks as
all others: blocks are summed first, each block then gets the sum of the ones
before it, and its ticks are scored from there. No tick is joined with others,
and a symbol is scored by as many tasks as it has blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import LARGEST_NUMBER, PRICE_DECIMALS

# Every double has a shortest decimal form with at most so many decimals.
DECIMALS = 340
_UNIT = 10 ** DECIMALS
_BLOCK = "symbol string, _chunk long, n long, s string, q string"
SCORES = "average_price double, std_dev double, z_score double, is_anomaly boolean, window_count long"


def whole_number(price: float) -> int:
    """The price, as its shortest decimal form states it, in units of the last possible decimal."""
    return int(Decimal(repr(float(price))).scaleb(DECIMALS))


def exact_score(n: int, s: int, q: int, m: int, threshold: Fraction, min_std: Fraction, unit: int = _UNIT) -> tuple:
    """Mean, deviation, z-score and flag of the price number ``m`` in a window with the sums ``n``, ``s``, ``q``."""
    spread, offset = n * q - s * s, n * m - s
    root = isqrt(spread << 128)  # the root, times 2**64
    volatile = spread * min_std.denominator ** 2 > (min_std.numerator * n * unit) ** 2
    flagged = volatile and offset ** 2 * threshold.denominator ** 2 > threshold.numerator ** 2 * spread
    return s / (n * unit), root / (n * unit << 64), (offset << 64) / root if volatile else 0.0, flagged


def wide_scores(events: DataFrame, keep: list[str], width: str, threshold: float, min_std: float,
                whole: bool = False) -> DataFrame:
    """Score the ticks among ``events`` (``_kind`` 0) from the running sums over their symbol's events.

    Events have ``symbol``, ``price``, their place ``_at`` on the axis and the
    change ``_dn`` (1, 0 or -1) that they make to the window. ``width`` names
    the column with the symbol's chunk width. With ``whole``, every tick is
    scored from the sum over all events of its symbol.
    """
    limit, floor = Fraction(str(threshold)), Fraction(str(min_std))
    fields = [f"{name} {events.schema[name].dataType.simpleString()}" for name in keep]

    def changes(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        numbers = np.array([whole_number(p) for p in rows["price"]], object)
        sign = rows["_dn"].to_numpy().astype(object)
        return numbers, sign, sign * numbers, sign * numbers * numbers

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, n, s, q = changes(rows)
        return pd.DataFrame([[*key, int(n.sum()), str(s.sum()), str(q.sum())]])

    def carried(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("_chunk", ignore_index=True)
        for name in ("n", "s", "q"):
            own = np.array([int(x) for x in blocks[name]], object)
            sums = np.full(len(own), own.sum(), object) if whole else np.cumsum(own) - own
            blocks[name] = sums.astype(np.int64) if name == "n" else [str(x) for x in sums]
        return blocks

    def score(key: tuple, rows: pd.DataFrame, carry: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_at", kind="stable", ignore_index=True)
        numbers, *own = changes(rows)
        # Events at the same place see each other.
        last = np.searchsorted(rows["_at"], rows["_at"], side="right") - 1
        base = [int(carry[name].iloc[0]) for name in ("n", "s", "q")]
        n, s, q = (np.full(len(rows), b, object) if whole else np.cumsum(x)[last] + b for b, x in zip(base, own))
        ticks = np.flatnonzero(rows["_kind"] == 0)
        scores = [(*exact_score(n[k], s[k], q[k], numbers[k], limit, floor), n[k]) for k in ticks]
        names = [field.split()[0] for field in SCORES.split(", ")]
        return pd.concat([rows.loc[ticks, keep].reset_index(drop=True), pd.DataFrame(scores, columns=names)], axis=1)

    place = ["symbol", "_chunk"]
    chunked = events.withColumn("_chunk", F.floor(F.col("_at") / F.col(width)).cast("long"))
    blocks = chunked.select(*place, "price", "_dn").groupBy(*place).applyInPandas(block, _BLOCK)
    carries = blocks.groupBy("symbol").applyInPandas(carried, _BLOCK)
    return chunked.groupBy(*place).cogroup(carries.groupBy(*place)).applyInPandas(score, ", ".join([*fields, SCORES]))


def price_numbers(prices: np.ndarray) -> tuple[np.ndarray, int]:
    """All prices as whole numbers, and the decimals of their unit: the fewest that state every price.

    The numbers are machine integers if the sum of all their squares is one
    too, and Python integers otherwise.
    """
    for decimals in PRICE_DECIMALS:
        numbers = np.rint(prices * 10.0 ** decimals)
        largest = np.abs(numbers).max(initial=0)
        if largest <= LARGEST_NUMBER and (numbers / 10.0 ** decimals == prices).all():
            numbers = numbers.astype(np.int64)
            return (numbers if largest ** 2 * len(numbers) <= 2.0 ** 62 else numbers.astype(object)), decimals
    return np.array([whole_number(p) for p in prices], object), DECIMALS


@dataclass
class PriceSums:
    """Count, sum and sum of squares of some prices, as exact integers in a unit of ``decimals`` decimals."""

    n: int
    s: int
    q: int
    decimals: int

    def restated(self, decimals: int) -> PriceSums:
        factor = 10 ** (decimals - self.decimals)
        return PriceSums(self.n, self.s * factor, self.q * factor * factor, decimals)

    def figures(self, min_std: Fraction) -> tuple[float, float, bool]:
        """Mean and deviation of the prices, and whether the deviation is above ``min_std``."""
        spread, unit = self.n * self.q - self.s * self.s, 10 ** self.decimals
        return (self.s / (self.n * unit), isqrt(spread << 128) / (self.n * unit << 64),
                spread * min_std.denominator ** 2 > (min_std.numerator * self.n * unit) ** 2)

    def scores(self, prices: np.ndarray, threshold: Fraction, min_std: Fraction) -> list[tuple]:
        """Mean, deviation, z-score and flag of each of ``prices`` in the window that these sums describe."""
        numbers, decimals = price_numbers(prices)
        own = self.restated(max(decimals, self.decimals))
        factor = 10 ** (own.decimals - decimals)
        return [exact_score(own.n, own.s, own.q, m * factor, threshold, min_std, 10 ** own.decimals)
                for m in numbers.tolist()]
