"""Scoring edge cases: micro-batch statistics, exact thresholds, late ticks."""

import math

import pytest
from pyspark.sql import functions as F

from ticklens.operators import decode, microbatch, rolling
from tests.builders import records_from_case

# (case, average_price, std_dev, z_score, is_anomaly) for the last tick listed.
CASES = [
    ("0:100", 100.00, 0.00, 0.00, False),
    ("0..9:100; 10:500", 136.36, 114.99, 3.16, True),
    ("0..8:100; 9:500", 140.00, 120.00, 3.00, False),
    ("0..9:100; 10:20", 92.73, 23.00, -3.16, True),
    ("0..19:100; 20:100.10", 100.00, 0.02, 0.00, False),
    ("0:10; 300:20", 15.00, 5.00, 1.00, False),
    ("0:10; 300.001:20", 20.00, 0.00, 0.00, False),
    ("1:102 0:100", 101.00, 1.00, -1.00, False),
    ("1000:100; 1001:102; 900:104", 102.00, 1.63, 1.22, False),
    ("1000:100; 1001:102; 10:200", 101.00, 1.00, 99.00, True),
    ("0..9:100; 10:500 11:500", 166.67, 149.07, 2.24, False),
    ("1000:100; 1001:120; 10:140.04", 110.00, 10.00, 3.00, True),
    ("0:10; 0:10; 0:40", 20.00, 14.14, 1.41, False),
    ("0..8:12.34; 9:61.70", 17.28, 14.81, 3.00, False),
]


def last_scored(spark, case):
    records = records_from_case(spark, case)
    ticks = decode.scorable(decode.decode_records(records))
    scored = microbatch.microbatch_stats(ticks).orderBy(F.desc("msg_offset")).first()
    return scored


@pytest.mark.parametrize("case,mean,std,z,flag", CASES)
def test_microbatch_case(spark, case, mean, std, z, flag):
    row = last_scored(spark, case)
    assert round(row["average_price"], 2) == pytest.approx(mean, abs=0.006)
    assert round(row["std_dev"], 2) == pytest.approx(std, abs=0.006)
    assert round(row["z_score"], 2) == pytest.approx(z, abs=0.006)
    assert row["is_anomaly"] is flag


def test_rolling_sees_only_the_past(spark):
    # In event time, the tick at 0 s has only itself in its window (z = 0).
    records = records_from_case(spark, "1:102 0:100")
    ticks = decode.scorable(decode.decode_records(records))
    rows = {r["msg_offset"]: r for r in rolling.rolling_stats(ticks).collect()}
    assert rows[1]["z_score"] == 0.0 and rows[1]["window_count"] == 1
    assert rows[0]["window_count"] == 2 and rows[0]["average_price"] == pytest.approx(101.0)


def test_rolling_bound_holds(spark, sf001):
    from ticklens.plans import ticks as plans
    scored = plans.rolling_price_stats(spark, sf001)
    worst = scored.select(
        F.max(F.abs("z_score") - F.sqrt(F.col("window_count") - 1)).alias("excess")).first()
    assert worst["excess"] <= 1e-9


def test_exact_threshold_is_not_flagged(spark):
    # Nine equal prices and one outlier give z exactly 3: not an anomaly.
    records = records_from_case(spark, "0..8:12.34 9:61.70")
    ticks = decode.scorable(decode.decode_records(records))
    last = rolling.rolling_stats(ticks).orderBy(F.desc("msg_offset")).first()
    assert last["z_score"] == pytest.approx(3.0, abs=1e-12)
    assert last["is_anomaly"] is False
    assert math.isfinite(last["std_dev"])
