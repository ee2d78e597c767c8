"""Exact z-score flags for many windows at once, over the ticks of one symbol as arrays.

Floating-point estimates with a bound on their error rule out nearly all ticks;
the few that may be flagged are decided on exact integers.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from .wide_prices import exact_score, price_numbers

# Far above the rounding error of a few operations on doubles, relative to their operands.
_NOISE = 1e-14


def centred_numbers(prices: np.ndarray) -> tuple[np.ndarray, int]:
    """Prices as whole numbers of a common unit, less their median, and the decimals of that unit.

    Deviations and distances from a mean do not change with the zero point, and
    smaller numbers have smaller sums.
    """
    numbers, decimals = price_numbers(prices)
    return (numbers - np.sort(numbers)[len(numbers) // 2] if len(numbers) else numbers), decimals


def running_sums(numbers: np.ndarray) -> list[np.ndarray]:
    """Count, sum and sum of squares of the numbers before each place, and of all at the end."""
    return [np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
            for values in (np.ones(len(numbers), np.int64), numbers, numbers * numbers)]


def flagged(n: np.ndarray, s: np.ndarray, q: np.ndarray, m: np.ndarray, decimals: int, threshold: Fraction,
            min_std: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Which of the numbers ``m`` are anomalies in the windows with the sums ``n``, ``s``, ``q``, and their z-scores."""
    unit = 10 ** decimals
    # Python integers of any size have a quotient; machine integers are divided by a double.
    total, squares, own = ((x / (y if x.dtype == object else float(y))).astype(np.float64)
                           for x, y in ((s, unit), (q, unit * unit), (m, unit)))
    spread = n * squares - total * total
    spread_noise = _NOISE * (n * squares + total * total)
    offset = np.abs(n * own - total) + _NOISE * (np.abs(n * own) + np.abs(total))
    possible = ((spread + spread_noise > (float(min_std) * n) ** 2 * (1 - _NOISE))
                & (offset ** 2 * (1 + _NOISE) >= float(threshold) ** 2 * (spread - spread_noise)))
    # A sum beyond the range of doubles rules nothing out.
    at = np.flatnonzero(possible | ~np.isfinite(spread + offset))
    scores = [exact_score(int(n[k]), int(s[k]), int(q[k]), int(m[k]), threshold, min_std, unit) for k in at]
    sure = np.array([score[3] for score in scores], bool)
    return at[sure], np.array([score[2] for score in scores], np.float64)[sure]
