"""Running (prefix) aggregates that stay parallel when one key is hot.

A window ``PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING`` sends all
rows of a key to one task; with one symbol holding a third of the ticks, that
task holds a third of the data. ``running_aggregates`` instead cuts the order
axis into chunks and computes, exactly:

1. a local running aggregate inside each (key, chunk) window partition,
2. per (key, chunk) totals, combined map-side before a small shuffle,
3. the carry-in of each chunk, a running aggregate over the totals of the
   key's earlier chunks (one row per chunk, so tiny even for a hot key),

and adds the carry-in to the local value with a join on (key, chunk). The
big side is already hash-partitioned on (key, chunk) by the window, so the
join only moves the small carry table. Sums, maxima and minima are
associative, so the result equals the unchunked running aggregate; with
exact (integer or decimal) inputs it is bit-for-bit the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize as materialize_rows

CHUNK = "_chunk"


def even_widths(df: DataFrame, key: str, axes: dict[str, tuple[str, int, int]], target_rows: int,
                profile: dict[str, Column] | None = None) -> DataFrame:
    """Per ``key``, chunk widths that hold about ``target_rows`` rows each, and the aggregates in ``profile``.

    ``axes`` maps the name of a width to its order column and the smallest and
    largest width. Density is measured where the rows are: the axis is cut at
    every tenth of the key's rows and the median of the ten spans counts, so
    a few rows with a wrong clock do not widen the chunks of all others. The
    quantiles are sketches that combine map-side.
    """
    tenths = [k / 10 for k in range(11)]
    cuts = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.percentile_approx(axis, tenths).alias(f"_cuts{name}") for name, (axis, _, _) in axes.items()),
        *(value.alias(name) for name, value in (profile or {}).items()))

    def width(name: str, least: int, most: int):
        cut = F.col(f"_cuts{name}")
        spans = F.zip_with(F.slice(cut, 2, 10), F.slice(cut, 1, 10), lambda upper, lower: upper - lower)
        span = F.get(F.array_sort(spans), F.lit(5)) * 10 + 1
        even = F.floor(span * F.lit(float(target_rows)) / F.col("_n"))
        return F.least(F.greatest(even, F.lit(least)), F.lit(most)).cast("long").alias(name)

    return cuts.select(key, *(width(name, least, most) for name, (_, least, most) in axes.items()), *(profile or {}))


def running_aggregates(df: DataFrame, keys: Sequence[str], order_col: str,
                       chunk_width: int | str,
                       sums: Sequence[str] = (), maxes: Sequence[str] = (),
                       mins: Sequence[str] = (), exclusive: bool = False,
                       distinct_on: Sequence[str] | None = None,
                       materialize: bool = True, out_prefix: str = "run_") -> DataFrame:
    """Add running aggregates over all rows with the same ``keys`` whose
    ``order_col`` is <= this row's (``<`` when ``exclusive``): ``run_<col>``
    for sums, ``run_max_<col>`` and ``run_min_<col>`` for maxima and minima.

    ``order_col`` must be integral. ``chunk_width`` is a number of order
    units, or the name of a column holding a width that is the same for all
    rows of a key (so chunk sizes can follow each key's density). Rows with
    equal ``order_col`` see each
    other (a RANGE frame). ``distinct_on`` names the columns that identify a
    row; rows that agree on them must agree on every column, and such copies
    are collapsed after the rows are partitioned, so de-duplication costs no
    extra shuffle: copies share keys and order value, hence a partition.

    The partitioned rows feed two branches (local windows and chunk totals)
    that need different columns, so Spark could not share their shuffle and
    would run the whole input twice. With ``materialize`` they are written
    once with a reliable ``checkpoint`` below ``spark.checkpoint.dir``, which
    keeps their partitioning and survives the loss of executors.
    """
    keys = list(keys)
    width = F.col(chunk_width) if isinstance(chunk_width, str) else F.lit(chunk_width)
    with_chunk = df.withColumn(CHUNK, F.floor(F.col(order_col) / width).cast("long"))
    chunked = with_chunk.repartition(*keys, CHUNK)
    if distinct_on is not None:
        # Copies agree in every column; a whole-row distinct is a hash
        # aggregate that needs no shuffle here (the keys are a superset of the
        # partitioning) and no sort.
        chunked = chunked.distinct()
    if materialize:
        chunked = materialize_rows(chunked)

    upper = -1 if exclusive else 0
    local_w = (Window.partitionBy(*keys, CHUNK).orderBy(order_col)
               .rangeBetween(Window.unboundedPreceding, upper))
    specs = ([("sum", c, F.sum) for c in sums] + [("max", c, F.max) for c in maxes]
             + [("min", c, F.min) for c in mins])
    local_cols = [fn(c).over(local_w).alias(f"_l_{kind}_{c}") for kind, c, fn in specs]
    local = chunked.select("*", *local_cols)

    # Chunk totals: from the partitioned rows when they are collapsed or written
    # anyway, else straight from the input, combined map-side before a small shuffle.
    source = chunked if (distinct_on is not None or materialize) else with_chunk
    totals = source.groupBy(*keys, CHUNK).agg(
        *[fn(c).alias(f"_t_{kind}_{c}") for kind, c, fn in specs])
    carry_w = (Window.partitionBy(*keys).orderBy(CHUNK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(
        *keys, CHUNK,
        *[fn(f"_t_{kind}_{c}").over(carry_w).alias(f"_c_{kind}_{c}") for kind, c, fn in specs])

    out = local.join(carry, on=[*keys, CHUNK], how="inner")
    combine = {
        "sum": lambda c, l: F.coalesce(c, F.lit(0)) + F.coalesce(l, F.lit(0)),
        "max": F.greatest,
        "min": F.least,
    }
    combined = [combine[kind](F.col(f"_c_{kind}_{c}"), F.col(f"_l_{kind}_{c}"))
                .alias(f"{out_prefix}{c}" if kind == "sum" else f"{out_prefix}{kind}_{c}")
                for kind, c, _ in specs]
    base_cols = [c for c in df.columns]
    return out.select(*base_cols, *combined)
