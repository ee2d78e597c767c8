"""Z-score statistics of a price window, decided exactly.

Prices enter the window sums as whole numbers ``m`` of a price unit, a power of
ten that is chosen per symbol so that it states every price exactly. With ``n``
ticks, ``s`` the sum of those numbers and ``q`` the sum of their squares,
``D = n*q - s^2`` is exact, and

* mean      = s / n
* deviation = sqrt(D) / n                       (population deviation)
* z         = (n*m - s) / sqrt(D)
* deviation > floor  <=>  D > (floor * n)^2     (in price units)
* |z| > threshold    <=>  (n*m - s)^2 > threshold^2 * D

so the two comparisons are decided on exact integers rather than on rounded
doubles: nine ticks of 12.34 and one of 61.70 give z exactly 3, not flagged.

Symbols whose prices have no such unit, or whose sums could outgrow 38 digits,
are summed as Python integers instead (``operators.wide_prices``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"

# Price units, as numbers of decimals. Whole numbers below the first bound are exact as
# doubles; below the second, count times largest price keeps every product within 38 digits.
PRICE_DECIMALS = (2, 4, 6, 9, 12, 15)
LARGEST_NUMBER = 1e15
LARGEST_SUM = 1e17

DEFAULT_WINDOW_S = 300
DEFAULT_THRESHOLD = 3.0
DEFAULT_MIN_STD = 0.05


def price_decimals(price: Column) -> Column:
    """The fewest decimals of ``PRICE_DECIMALS`` that state the price exactly; null if none of them does."""
    found = F.lit(None).cast("int")
    for decimals in reversed(PRICE_DECIMALS):
        units = F.lit(10.0 ** decimals)
        number = F.rint(price * units)
        found = F.when((number / units == price) & (F.abs(number) <= LARGEST_NUMBER), decimals).otherwise(found)
    return found


def price_profile(price: Column) -> dict[str, Column]:
    """Aggregates over the ticks of a symbol from which ``exact_decimals`` picks its unit."""
    decimals = price_decimals(price)
    return {"_most_decimals": F.max(decimals), "_unstated": F.count_if(decimals.isNull()),
            "_most_price": F.max(F.abs(price)), "_ticks": F.count(F.lit(1))}


def exact_decimals() -> Column:
    """The decimals of a symbol's price unit, from its ``price_profile``; null if its sums need wide integers."""
    number = F.col("_most_price") * F.pow(F.lit(10.0), F.col("_most_decimals"))
    fits = (F.col("_unstated") == 0) & (number <= LARGEST_NUMBER) & (number * F.col("_ticks") <= LARGEST_SUM)
    return F.when(fits, F.col("_most_decimals"))


def price_number(price: Column, decimals: Column) -> Column:
    """The price as a whole number of units."""
    return F.rint(price * F.pow(F.lit(10.0), decimals)).cast("long")


class WindowStats:
    """Statistics of one window, from its count ``n``, its exact sums ``s`` and ``q``, and the unit's decimals."""

    def __init__(self, n: Column, s: Column, q: Column, decimals: Column):
        self.n = n
        self.s = s.cast(EXACT)
        self.units = F.pow(F.lit(10.0), decimals)
        self.spread = F.try_subtract(F.try_multiply(n.cast(EXACT), q), F.try_multiply(self.s, self.s))

    def mean(self) -> Column:
        return self.s.cast("double") / self.n / self.units

    def std(self) -> Column:
        return F.sqrt(self.spread.cast("double")) / self.n / self.units

    def deviation_above(self, min_std: float) -> Column:
        """Exactly: population deviation > ``min_std``."""
        floor = Fraction(str(min_std))
        bound = F.try_multiply(F.lit(floor.numerator).cast(EXACT) * self.n, self.units.cast(EXACT))
        exact = F.try_multiply(self.spread, F.lit(floor.denominator ** 2).cast(EXACT)) > F.try_multiply(bound, bound)
        return F.coalesce(exact, self.std() > F.lit(float(min_std)))

    def offset(self, m: Column) -> Column:
        """``n*m - s``: the tick's distance from the mean, times ``n``, in price units."""
        return F.try_subtract(F.try_multiply(self.n.cast(EXACT), m.cast(EXACT)), self.s)

    def z(self, m: Column, min_std: float = DEFAULT_MIN_STD) -> Column:
        raw = self.offset(m).cast("double") / F.sqrt(self.spread.cast("double"))
        return F.when(self.deviation_above(min_std), raw).otherwise(F.lit(0.0))

    def z_exceeds(self, m: Column, threshold: float = DEFAULT_THRESHOLD, min_std: float = DEFAULT_MIN_STD) -> Column:
        """Exactly: |z| > ``threshold`` (z being 0 when the deviation is at the floor)."""
        limit, offset = Fraction(str(threshold)), self.offset(m)
        exact = (F.try_multiply(F.try_multiply(offset, offset), F.lit(limit.denominator ** 2).cast(EXACT))
                 > F.try_multiply(self.spread, F.lit(limit.numerator ** 2).cast(EXACT)))
        return self.deviation_above(min_std) & F.coalesce(exact, F.abs(self.z(m, min_std)) > float(threshold))
