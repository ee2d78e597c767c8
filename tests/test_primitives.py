"""Chunked running aggregates and distributed positions against brute force."""

import random

from pyspark.sql import functions as F

from ticklens.operators.prefix import running_aggregates
from ticklens.operators.ranking import positions


def test_running_aggregates_match_brute_force(spark):
    rnd = random.Random(7)
    # One hot key holding most rows, some ties in the order column, nulls in values.
    rows = [(("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 4)}"), rnd.randint(0, 500),
             rnd.choice([None, rnd.randint(-50, 50)])) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    for exclusive in (False, True):
        got = running_aggregates(df, ["k"], "t", 37, sums=["v"], maxes=["v"], mins=["v"],
                                 exclusive=exclusive, materialize=False)
        for r in got.collect():
            seen = [v for k, t, v in rows if k == r["k"] and (t < r["t"] if exclusive else t <= r["t"])
                    and v is not None]
            assert r["run_v"] == sum(seen)
            assert r["run_max_v"] == (max(seen) if seen else None)
            assert r["run_min_v"] == (min(seen) if seen else None)


def test_running_aggregates_maxmin(spark):
    rows = [("a", t, v) for t, v in [(1, 5), (2, 3), (2, 9), (10, 1), (50, 7)]]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r["t"], r["v"]): (r["run_v"], r["run_max_w"], r["run_min_x"]) for r in running_aggregates(
        df.withColumn("w", F.col("v")).withColumn("x", F.col("v")), ["k"], "t", 3,
        sums=["v"], maxes=["w"], mins=["x"]).collect()}
    assert got[(2, 3)] == (17, 9, 3) and got[(2, 9)] == (17, 9, 3)
    assert got[(50, 7)] == (25, 9, 1)


def test_positions_are_sorted_ranks(spark):
    values = ["b", "a", "Z", "é", "\tx", " y", "ab", "ａ"]
    df = spark.createDataFrame([(v,) for v in values], "s string").repartition(3)
    got = {r["s"]: r["position"] for r in positions(df, "s").collect()}
    want = {s: i + 1 for i, s in enumerate(sorted(values))}
    assert got == want


def test_one_wrong_clock_does_not_widen_chunks(spark):
    from ticklens.operators.prefix import even_widths

    # One tick every 10 ms on a day in 2024, and one dated 1970.
    ticks = spark.range(20_001).selectExpr(
        "'AAA' AS symbol", "if(id = 0, 0, 1704067200000000 + id * 10000) AS t_us")
    chunked = ticks.join(even_widths(ticks, "symbol", {"_width": ("t_us", 1000, 10 ** 12)}, target_rows=200), "symbol")
    sizes = chunked.groupBy(F.expr("t_us div _width")).count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] <= 250 and sizes[1] <= 130
