"""Fan one row out into several event rows in a single pass.

Building events with ``a.union(b)`` where both sides derive from the same
input makes Spark plan (and run) that input twice. Exploding an array of
structs emits all events of a row from one read of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fan_out(df: DataFrame, variants: Sequence[dict[str, Column]],
            keep: Sequence[Column | str] = ()) -> DataFrame:
    """Emit one row per variant for every input row.

    Each variant maps output column names to expressions over the input row;
    all variants must name the same columns. A variant whose ``_emit`` entry
    is false is dropped. ``keep`` columns are copied to every output row.
    """
    names = list(variants[0].keys())
    structs = [F.struct(*[v[n].alias(n) for n in names]) for v in variants]
    exploded = df.select(*keep, F.explode(F.array(*structs)).alias("_ev"))
    out = exploded.select(*keep, *[F.col(f"_ev.{n}").alias(n) for n in names])
    if "_emit" in names:
        out = out.where(F.col("_emit")).drop("_emit")
    return out


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, without a Filter the optimizer can move.

    A Filter over computed columns is pushed below the projection that
    computes them, and the expression is then evaluated twice per row (once
    in the filter, once in the projection); for a JSON parse that doubles the
    cost. Exploding a one-element array only for matching rows keeps the
    test above the projection.
    """
    marker = "_keep"
    return (df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker))
            .drop(marker))
