"""The tick history and the correlations of tickers against plain Python."""

import math
import os
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklens.operators import decode, outcomes
from ticklens.operators.spellings import clean_ticker
from ticklens.plans import tick_history
from ticklens.session import fresh_dir
from ticklens.sources import tables
from tests.conftest import data_root


def test_several_runs_leave_the_same_history(spark):
    data_dir = os.path.join(data_root(), "odd")
    records = tables.topic_records(spark, data_dir)
    found = {tuple(r) for r in tick_history.build_tick_history(spark, data_dir).collect()}
    root = fresh_dir(spark, "history-runs")
    cuts = records.agg(F.percentile_approx("broker_ts", [0.3, 0.7])).first()[0]
    for last in [*cuts, None]:
        tick_history.take_in(records.where(F.col("broker_ts") < last) if last else records, root)
    assert {tuple(r) for r in tick_history.read_tick_history(spark, root).collect()} == found

    groups = defaultdict(list)
    for r in decode.scorable(decode.decode_ticks(records)).collect():
        groups[r.symbol, r.price, r.event_ts].append((r.broker_ts, r.kafka_partition, r.msg_offset))
    assert found == {(min(own)[1], min(own)[2], clean_ticker(symbol), symbol, price, at, min(own)[0], len(own),
                      at.replace(minute=0, second=0, microsecond=0)) for (symbol, price, at), own in groups.items()}
    rejected = spark.read.parquet(f"{root}/rejected")
    assert rejected.count() == rejected.select(*decode.RECORD_KEY).distinct().count() > 0


def test_correlations(spark):
    # Made-up prices: A and B move alike, C against them, D never moves, E has too few ticks.
    rows, levels = [], defaultdict(dict)
    for quarter in range(14):
        wave = 1 + 0.1 * math.sin(quarter * 1.7)
        for ticker, level in {"A": 10 * wave, "B": 50 * wave ** 2 + quarter % 3, "C": 7 / wave, "D": 5.0}.items():
            prices = [level * x for x in (0.99, 1.0, 1.01, 5.0)]
            rows += [(ticker, p, quarter * 900 + k) for k, p in enumerate(prices)]
            levels[ticker][quarter] = statistics.median(prices)
        rows.append(("E", 3.0 + quarter, quarter * 900))
    rows += [("", 1.0, 0), ("A", 0.0, 1), ("A", -1.0, 1)]
    ticks = spark.createDataFrame(rows, "ticker string, price double, t long").withColumn("event_ts", F.timestamp_seconds("t"))
    found = {(r.ticker_a, r.ticker_b): (r.common, r.correlation) for r in tick_history.price_correlations(ticks).collect()}
    changes = {t: [math.log(own[q] / own[q - 1]) for q in range(1, 14)] for t, own in levels.items()}
    expected = {}
    for a, b in combinations("ABCD", 2):
        value = None if "D" in (a, b) else pytest.approx(statistics.correlation(changes[a], changes[b]), abs=1e-9)
        expected[a, b] = (13, value)
    assert found == expected


def test_range_medians():
    chance = np.random.default_rng(5)
    for values in (chance.integers(0, 9, 200) / 4, chance.normal(size=257), np.ones(3)):
        start, end = np.sort(chance.integers(0, len(values) + 1, (2, 300)), axis=0)
        want = [statistics.median(values[a:b]) if b > a else math.nan for a, b in zip(start, end)]
        assert np.array_equal(outcomes.range_medians(values, start, end), want, equal_nan=True)


def test_alerts_are_not_paired_with_ticks(spark):
    # Made-up prices: every tick of a busy symbol is an alert.
    ticks = (spark.range(3000).selectExpr("0 kafka_partition", "id msg_offset", "'A' symbol",
                                          "timestamp_millis(id * 200) event_ts", "double(id * 37 % 101) price"))
    found = outcomes.alert_outcomes(ticks, ticks)
    assert found.count() == 3000
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString().replace("Join LeftSemi", "")
    one = found.where("msg_offset = 1700").first()
    prices = [float(k * 37 % 101) for k in range(3000)]
    assert one.before_price == statistics.median(prices[200:1700])
    assert one.after_price == statistics.median(prices[1701:])
