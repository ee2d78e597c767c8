"""Scores stay right for prices that are very large, very small or finely divided."""

import math
import random
import statistics
from fractions import Fraction

import pytest

from pyspark.sql import functions as F

from ticklens.operators import decode, microbatch, rolling
from ticklens.sources.result_store import read_store


def ticks(spark, prices, symbol="AAA"):
    rows = [(0, k, symbol, float(p), 1_000_000_000 + k) for k, p in enumerate(prices)]
    frame = spark.createDataFrame(rows, "kafka_partition int, msg_offset long, symbol string, price double, t long")
    frame = frame.withColumn("event_ts", F.timestamp_seconds("t")).withColumn("broker_ts", F.col("event_ts"))
    return decode.scorable(frame.withColumn("reject_reason", F.lit(None).cast("string")))


def exact_z_three(decimals, times=1):
    """Nine equal prices to one outlier have z exactly 3, however large or finely divided they are."""
    low, high = (round(x, decimals) for x in (12 + 3.4567891234 / 10 ** (decimals > 20), 61.7654321987))
    return ([low] * 9 + [high]) * times


@pytest.mark.parametrize("score", [rolling.rolling_stats, microbatch.microbatch_stats, rolling.backlog_stats])
def test_z_of_exactly_three_is_never_flagged(spark, score):
    samples = [exact_z_three(d, t) for d in (1, 2, 5, 7, 9, 13) for t in (1, 3)]
    samples += [[x * 10.0 ** k for x in (1.0,) * 9 + (7.0,)] for k in (-1, 0, 9, 15, 22, 200)]
    samples += [[1e-300] * 9 + [0.7], [0.1 + 0.2] * 9 + [1e14], [-1e9] * 9 + [0.30000000000000004]]
    frames = [ticks(spark, prices, f"S{k}") for k, prices in enumerate(samples)]
    rows = frames[0]
    for k, frame in enumerate(frames[1:], 1):
        rows = rows.unionByName(frame.withColumn("kafka_partition", F.lit(k)))
    found = score(rows).where("abs(z_score) > 2.999").collect()
    assert len(found) >= len(samples) and not any(r.is_anomaly for r in found)


def test_flags_follow_exact_arithmetic_for_any_price(spark):
    rng = random.Random(8)
    prices = [rng.choice([1.5, 2.25, 1e16, 1e-9, 3.3333333333333335, 1e40, -7e8]) for _ in range(120)]
    for scored in (rolling.rolling_stats(ticks(spark, prices), window_s=11),
                   rolling.rolling_stats(ticks(spark, prices), window_s=11, chunk_rows=5)):
        for row in scored.collect():
            window = [Fraction(str(p)) for p in prices[max(0, row.msg_offset - 11):row.msg_offset + 1]]
            mean = sum(window) / len(window)
            variance = sum((p - mean) ** 2 for p in window) / len(window)
            assert row.window_count == len(window)
            assert math.isclose(row.average_price, mean, rel_tol=1e-12)
            assert row.is_anomaly is (variance > Fraction(1, 400) and (Fraction(str(row.price)) - mean) ** 2 > 9 * variance)


CASES = {
    "one huge": [100.0] * 14 + [1e14],
    "far beyond the sums": [100.0] * 11 + [1e33],
    "tiny": [1e-7, 3e-7],
    "mixed": [random.Random(5).choice([100.0, 101.5, 1e12, 0.1234567891]) for _ in range(40)],
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("score", [rolling.rolling_stats, microbatch.microbatch_stats, rolling.backlog_stats])
def test_scores_match_plain_statistics(spark, case, score):
    prices = CASES[case]
    found = {r.msg_offset: r for r in score(ticks(spark, prices)).collect()}
    for k, price in enumerate(prices):
        # A micro-batch holds the ticks of an even second and the next one.
        upto = {rolling.rolling_stats: k + 1, microbatch.microbatch_stats: min(len(prices), k // 2 * 2 + 2),
                rolling.backlog_stats: len(prices)}[score]
        window = prices[:upto]
        mean, std = statistics.fmean(window), statistics.pstdev(window)
        z = (price - mean) / std if std > 0.05 else 0.0
        row = found[k]
        assert math.isclose(row.average_price, mean, rel_tol=1e-9)
        assert math.isclose(row.std_dev, std, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row.z_score, z, rel_tol=1e-6, abs_tol=1e-6)
        assert row.is_anomaly is (abs(z) > 3)


def test_text_behind_the_object_is_not_json(spark):
    good = '{"symbol": "A", "price": 1.5, "timestamp": 1000}'
    values = [good, f" {good}\n", f"{good} junk", good + good, f"{good},{good}", "null", "", f"[{good}]", good[:-1],
              good + ',"x":2', good + ',"end":1} junk', f'{good},"tick":{good}', good + ",1]", good + ',"end":1}',
              good[:-1] + ', "more": {"a": 1}, "b": [{}, {}]}']
    records = spark.createDataFrame([(0, k, v.encode()) for k, v in enumerate(values)],
                                    "kafka_partition int, msg_offset long, value binary")
    found = decode.decode_records(records.withColumn("broker_ts", F.current_timestamp()))
    reasons = [r.reject_reason for r in found.orderBy("msg_offset").collect()]
    assert reasons == [None, None] + ["not_json"] * 12 + [None]


def test_store_files_are_read_by_their_own_header(spark, tmp_path):
    # Made-up result files of two layouts.
    (tmp_path / "a.csv").write_text(
        'symbol,price,timestamp,is_anomaly\n"",1.5,2026-03-02T00:00:00.000Z,true\n"A\nB",2.5,x,false\n,3.5,y,true\n')
    (tmp_path / "b.csv").write_text("timestamp,symbol,price,average_price,std_dev,z_score,is_anomaly\n"
                                    "t, C ,9.0,8.0,1.0,1.0,false\n")
    (tmp_path / "c.csv").write_text("symbol,price\n")
    (tmp_path / "d.csv").write_text("")
    rows = {(r.symbol, r.price, r.timestamp, r.average_price) for r in read_store(spark, str(tmp_path)).collect()}
    assert rows == {("", 1.5, "2026-03-02T00:00:00.000Z", None), ("A\nB", 2.5, "x", None), (None, 3.5, "y", None),
                    (" C ", 9.0, "t", 8.0)}
