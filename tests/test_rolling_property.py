"""The trailing-window scorer against an exact brute-force computation on random ticks."""

import json
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

from ticklens.operators import decode, rolling
from ticklens.sources.topic import RECORD_SCHEMA

WINDOW_US = 300_000_000


def brute(ticks):
    """Per tick: (n, mean, variance, flagged) over its symbol's trailing window, exactly."""
    out = {}
    for key, sym, t, p in ticks:
        win = [Fraction(str(q)) for k, s, u, q in ticks if s == sym and t - WINDOW_US <= u <= t]
        n = len(win)
        mean = sum(win) / n
        var = sum((x - mean) ** 2 for x in win) / n
        flagged = var > Fraction(1, 400) and (Fraction(str(p)) - mean) ** 2 > 9 * var
        out[key] = (n, mean, var, flagged)
    return out


def test_random_ticks_match_brute_force(spark):
    rnd = random.Random(11)
    base = datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp()
    rows, ticks = [], []
    for off in range(400):
        # Made-up ticks: one busy symbol, repeated times, spikes, zero and negative prices.
        sym = "HOT" if rnd.random() < 0.5 else rnd.choice(["A", "B", "C"])
        t_s = rnd.choice([rnd.randint(0, 2000), rnd.randint(0, 40)])
        price = rnd.choice([round(rnd.uniform(9, 11), 2), 50.0, 0.0, -1.25, 10.0])
        t_us = int(round((base + t_s) * 1_000_000))
        payload = json.dumps({"symbol": sym, "price": price, "timestamp": base + t_s})
        rows.append((off, 0, None, payload.encode(),
                     datetime.fromtimestamp(base + off, timezone.utc) + timedelta(days=1)))
        ticks.append((off, sym, t_us, price))
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    ticks_df = decode.scorable(decode.decode_records(records))
    want = brute(ticks)
    # Fixed 60 s chunks, and density-derived chunks of about 7 ticks.
    for scored in (rolling.rolling_stats(ticks_df, chunk_s=60),
                   rolling.rolling_stats(ticks_df, chunk_rows=7)):
        got = {r["msg_offset"]: r for r in scored.collect()}
        assert set(got) == set(want)
        for key, (n, mean, var, flagged) in want.items():
            r = got[key]
            assert r["window_count"] == n
            assert abs(r["average_price"] - float(mean)) <= 1e-9 * max(1.0, abs(float(mean)))
            assert abs(r["std_dev"] - float(var) ** 0.5) <= 1e-9 * max(1.0, float(var) ** 0.5)
            assert r["is_anomaly"] is flagged


def brute_batches(ticks):
    """Per tick (key, sym, t_us, price, batch): n of H at its batch, exactly as the rule states."""
    out = {}
    for key, sym, t, p, b in ticks:
        mine = [(u, q, c) for k, s, u, q, c in ticks if s == sym and c <= b]
        anchor = max(u for u, _, _ in mine)
        win = [Fraction(str(q)) for u, q, _ in mine if u >= anchor - WINDOW_US]
        n = len(win)
        mean = sum(win) / n
        var = sum((x - mean) ** 2 for x in win) / n
        flagged = var > Fraction(1, 400) and (Fraction(str(p)) - mean) ** 2 > 9 * var
        out[key] = (n, mean, flagged)
    return out


def test_random_batches_match_brute_force(spark):
    from ticklens.operators import microbatch
    rnd = random.Random(5)
    base = datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp()
    rows, ticks = [], []
    for off in range(300):
        # Made-up ticks arriving in order of broker time, with event times out of order.
        sym = "HOT" if rnd.random() < 0.6 else rnd.choice(["A", "B"])
        broker_s = off * 1.5
        event_s = broker_s - rnd.choice([0, 0, 0, 1, 5, 200, 400, 1000])
        price = rnd.choice([round(rnd.uniform(9, 11), 2), 60.0, 10.0])
        payload = json.dumps({"symbol": sym, "price": price, "timestamp": base + event_s})
        broker = datetime.fromtimestamp(base + broker_s, timezone.utc)
        rows.append((off, 0, None, payload.encode(), broker))
        batch = int((base + broker_s) * 1_000_000) // 2_000_000
        ticks.append((off, sym, int(round((base + event_s) * 1_000_000)), price, batch))
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    ticks_df = decode.scorable(decode.decode_records(records))
    want = brute_batches(ticks)
    # One chunk per symbol, and chunks of about 5 ticks on both scanned axes.
    for rows_per_chunk in (20_000, 5):
        scored = microbatch.microbatch_stats(ticks_df, chunk_rows=rows_per_chunk)
        got = {r["msg_offset"]: r for r in scored.collect()}
        assert set(got) == set(want)
        for key, (n, mean, flagged) in want.items():
            r = got[key]
            assert r["window_count"] == n
            assert abs(r["average_price"] - float(mean)) <= 1e-9 * max(1.0, abs(float(mean)))
            assert r["is_anomaly"] is flagged
