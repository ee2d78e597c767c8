"""Feed planning, spike injection and the encode/decode round trip."""

import json

import pytest
from pyspark.sql import functions as F

from ticklens.functions.numeric import pct_change
from ticklens.operators import decode, feed

QUOTES = "row_seq bigint, symbol string, price double"


def test_round_robin_shards(spark):
    quotes = spark.createDataFrame([(i, s, 1.0) for i, s in enumerate("EDCBA")] + [(9, None, 2.0)],
                                   QUOTES)
    got = {r["symbol"]: (r["symbol_rank"], r["shard"]) for r in feed.assign_shards(quotes, 3).collect()}
    assert got == {"A": (0, 1), "B": (1, 2), "C": (2, 3), "D": (3, 1), "E": (4, 2)}
    single = {r["shard"] for r in feed.assign_shards(quotes, 1).collect()}
    assert single == {1}


def test_shard_sizes_cover_everything(spark):
    rows = [(i, s, 1.0) for i, s in enumerate(["A", "B", "A", "C", "D", None, "A"])]
    quotes = spark.createDataFrame(rows, QUOTES)
    sizes = {r["shard"]: (r["symbol_count"], r["row_count"]) for r in
             feed.shard_sizes(quotes, 5).collect()}
    assert sizes == {1: (1, 3), 2: (1, 1), 3: (1, 1), 4: (1, 1), 5: (0, 0)}


def test_spikes_by_position(spark):
    quotes = spark.createDataFrame([(0, "A", 10.01), (899, "A", 10.01), (900, "B", 10.01),
                                    (1800, "C", 10.01), (1801, "C", None)], QUOTES)
    got = {r["row_seq"]: (r["price"], r["is_injected"]) for r in feed.inject_spikes(quotes).collect()}
    assert got == {0: (10.01, False), 899: (10.01, False), 900: (50.05, True),
                   1800: (50.05, True), 1801: (None, False)}


def test_feed_round_trip(spark):
    rows = [(i, s, p) for i, (s, p) in enumerate(
        [("A", 1.005), ("B", float("nan")), (None, 3.0), (" c\t", -2.5), ("Ａ", 100.0)])]
    quotes = spark.createDataFrame(rows, QUOTES)
    sent = feed.build_feed(quotes)
    assert [r["row_seq"] for r in sent.orderBy("row_seq").collect()] == [0, 3, 4]
    records = sent.select(F.col("row_seq").alias("msg_offset"), F.lit(0).alias("kafka_partition"),
                          F.lit(None).cast("binary").alias("msg_key"), F.col("payload").alias("value"),
                          F.col("event_ts").alias("broker_ts"))
    back = decode.decode_ticks(records).join(
        sent.select(F.col("row_seq").alias("msg_offset"), F.col("symbol").alias("s0"),
                    F.col("price").alias("p0"), F.col("event_ts").alias("t0")), "msg_offset")
    for r in back.collect():
        assert r["reject_reason"] is None
        assert (r["symbol"], r["price"], r["event_ts"]) == (r["s0"], r["p0"], r["t0"])
    stamps = [r["event_ts"] for r in sent.orderBy("row_seq").collect()]
    assert (stamps[1] - stamps[0]).total_seconds() == pytest.approx(0.2)
    payload = json.loads(sent.orderBy("row_seq").first()["payload"])
    assert set(payload) == {"symbol", "price", "timestamp"}


def test_feed_shard_filter_keeps_positions(spark):
    quotes = spark.createDataFrame([(i, s, 1.0) for i, s in enumerate("ABCDEABCDE")], QUOTES)
    one = feed.build_feed(quotes, total=3, shard_index=2).orderBy("row_seq").collect()
    assert [(r["row_seq"], r["symbol"]) for r in one] == [(1, "B"), (4, "E"), (6, "B"), (9, "E")]


def test_pct_change_zero_cases(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 5.0), (0.0, -1.0), (None, 3.0), (2.0, 3.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(pct_change(F.col("a"), F.col("b"))).collect()]
    assert got == [0.0, float("inf"), float("-inf"), 0.0, 50.0]
