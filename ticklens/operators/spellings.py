"""Map the spellings of a ticker to one clean ticker.

Symbols are compared verbatim everywhere else, so ``ab``, `` AB`` and
full-width ``ＡＢ`` each have a history of their own. This report shows which
spellings belong together.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import materialize


def clean_ticker(symbol: str) -> str:
    """NFKC form without separators, control and invisible characters, in upper case."""
    folded = unicodedata.normalize("NFKC", symbol)
    return "".join(c for c in folded
                   if unicodedata.category(c) not in ("Zs", "Zl", "Zp", "Cc", "Cf")).upper()


@F.pandas_udf(StringType())
def _cleaned(symbols: pd.Series) -> pd.Series:
    return symbols.map(clean_ticker)


def with_ticker(rows: DataFrame) -> DataFrame:
    """Add the clean ``ticker`` of each row's ``symbol``; only distinct spellings are cleaned."""
    return rows.join(rows.select("symbol").distinct().withColumn("ticker", _cleaned("symbol")), "symbol")


def symbol_spellings(**sources: DataFrame) -> DataFrame:
    """One row per distinct non-null ``symbol`` of the sources, with its clean ticker.

    Each source ``x`` gives a column ``x_count``, its rows with that spelling.
    ``spellings`` is the number of spellings with the same ticker. Rows are
    counted per spelling first, so only distinct spellings are cleaned.
    """
    names = [f"{name}_count" for name in sources]
    counted = None
    for name, rows in zip(names, sources.values()):
        part = (rows.where(F.col("symbol").isNotNull()).groupBy("symbol")
                .agg(F.count(F.lit(1)).alias(name)))
        counted = part if counted is None else counted.unionByName(part, allowMissingColumns=True)
    totals = counted.groupBy("symbol").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))
    # Read twice below: written once.
    tickers = materialize(totals.select("symbol", _cleaned("symbol").alias("ticker"), *names))
    sizes = tickers.groupBy("ticker").agg(F.count(F.lit(1)).alias("spellings"))
    return tickers.join(sizes, "ticker").select("symbol", "ticker", *names, "spellings")
