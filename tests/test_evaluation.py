"""Threshold fitting and iterative unmasking against brute force."""

import os
from fractions import Fraction

import pytest

from ticklens.operators import decode, evaluation, rolling, unmasking
from ticklens.plans import evaluation as plans
from tests.builders import records_from_case
from tests.conftest import data_root


def exact_z(prices):
    """Mean and population variance of the prices, in exact fractions."""
    n = len(prices)
    q = [Fraction(str(p)) for p in prices]
    mean = sum(q) / n
    var = sum((x - mean) ** 2 for x in q) / n
    return mean, var


def test_fit_threshold_matches_brute_force(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    ticks = decode.scorable(decode.decode_records(
        spark.read.parquet(f"{data_dir}/tick_messages.parquet")))
    scored = rolling.rolling_stats(ticks)
    labels = spark.read.parquet(f"{data_dir}/spike_labels.parquet").dropDuplicates(
        ["kafka_partition", "msg_offset"])
    rows = scored.join(labels, ["kafka_partition", "msg_offset"]).select(
        "z_score", "injected").collect()
    best = None
    for i in range(41):
        c = (20 + i) / 10
        tp = sum(1 for r in rows if abs(r[0]) > c and r[1])
        fp = sum(1 for r in rows if abs(r[0]) > c and not r[1])
        fn = sum(1 for r in rows if not abs(r[0]) > c and r[1])
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
        if best is None or f1 > best[1] + 1e-15:
            best = (c, f1, tp, fp, fn)
    got = plans.fit_spike_threshold(spark, data_dir).first()
    assert got["threshold"] == pytest.approx(best[0])
    assert got["f1"] == pytest.approx(best[1])
    assert (got["tp"], got["fp"], got["fn"]) == best[2:]


def brute_unmask(ticks, window_us=300_000_000):
    """Rounds of flagging on (key, symbol, t_us, price) tuples, in exact arithmetic."""
    flagged, rnd = {}, 0
    while True:
        rnd += 1
        new = {}
        for key, sym, t, p in ticks:
            if key in flagged:
                continue
            window = [q for k, s, u, q in ticks if s == sym and t - window_us <= u <= t
                      and (k == key or k not in flagged)]
            mean, var = exact_z(window)
            if var > Fraction(1, 400) and (Fraction(str(p)) - mean) ** 2 > 9 * var:
                new[key] = rnd
        if not new:
            return flagged
        flagged.update(new)


def test_unmasking_finds_hidden_spikes(spark):
    # Two spikes side by side hide each other in round 1.
    case = "0..29:100 30:500 31:500 32..40:100"
    records = records_from_case(spark, case)
    ticks = decode.scorable(decode.decode_ticks(records))
    got = {r["msg_offset"]: r["round"] for r in unmasking.unmask_spikes(ticks).collect()}
    rows = [((r["kafka_partition"], r["msg_offset"]), r["symbol"], r["t_us"], r["price"])
            for r in ticks.collect()]
    want = {k[1]: v for k, v in brute_unmask(rows).items()}
    assert got == want and got


def test_long_cascades_take_few_jobs(spark):
    # Made-up prices: each spike hides the next, smaller one, across the borders of time blocks.
    quiet = " ".join(f"{t}:{100 + t // 5 % 2}" for t in range(0, 1800, 5))
    spikes = " ".join(f"{301 + 100 * k}:{200 * 4 ** (14 - k)}" for k in range(15))
    ticks = decode.scorable(decode.decode_ticks(records_from_case(spark, f"{quiet} {spikes}"))).cache()
    want = {k[1]: v for k, v in brute_unmask([((r["kafka_partition"], r["msg_offset"]), r["symbol"], r["t_us"],
                                               r["price"]) for r in ticks.collect()]).items()}
    spark.sparkContext.setJobGroup("cascade", "unmask a long cascade")
    found = unmasking.unmask_spikes(ticks)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("cascade"))
    spark.sparkContext.setJobGroup("others", "")
    assert {r["msg_offset"]: r["round"] for r in found.collect()} == want and max(want.values()) >= 15
    few = unmasking.unmask_spikes(ticks, block_rows=50)
    assert {r["msg_offset"]: r["round"] for r in few.collect()} == want
    assert jobs < 4 * max(want.values())


def test_confusion_counts(spark):
    flags = spark.createDataFrame([(0, 1, True), (0, 2, True), (0, 3, False), (0, 4, False),
                                   (0, 5, True)], "kafka_partition int, msg_offset bigint, is_anomaly boolean")
    labels = spark.createDataFrame([(0, 1, True), (0, 2, False), (0, 3, True), (0, 4, False)],
                                   "kafka_partition int, msg_offset bigint, injected boolean")
    r = evaluation.confusion(flags, labels).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (1, 1, 1, 1)
    assert r["precision"] == 0.5 and r["recall"] == 0.5
