"""A price CSV through the feed and through the whole platform."""

import json

import pytest

from ticklens.operators import feed
from ticklens.plans import streams
from ticklens.plans.feed import feed_publish_ticks

# Symbols and prices made up for the test; some rows cannot be sent.
SYMBOLS = ["NA", " pad ", "B", "", "\u4ef7"]


def write_prices(path, columns, n=1000):
    rows = [{"symbol": f'"{SYMBOLS[i % 5]}"', "price": f"{10 + i % 7}.001", "volume": str(i)} for i in range(n)]
    rows[3]["symbol"] = ""
    rows[4]["price"] = "oops"
    rows[5]["price"] = ""
    rows[900]["price"] = "1.001"
    lines = [",".join(columns)] + [",".join(row[c] for c in columns) for row in rows]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_feed_reads_a_csv(spark, tmp_path):
    path = write_prices(tmp_path / "prices.csv", ["volume", "price", "symbol"])
    sent = {r["row_seq"]: r for r in feed_publish_ticks(spark, "", total=2, shard_index=2, price_file=path).collect()}
    # Shards alternate over the sorted symbols "", " pad ", "B", "NA" and the last one.
    assert {r["symbol"] for r in sent.values()} == {" pad ", "NA"} and 5 not in sent
    assert [k for k, r in sent.items() if r["is_injected"]] == [900]
    assert json.loads(bytes(sent[900]["payload"]))["price"] == 5.01
    assert sent[10]["price"] == 13.0 and sent[10]["shard"] == 2


@pytest.mark.parametrize("price,want", [(1.001, 5.01), (-1.001, -5.01), (1e20, 5e20), (1e-9, 0.0), (2e300, 1e301),
                                        (123456789012345.67, 617283945061728.35)])
def test_spikes_multiply_the_decimal_price(spark, price, want):
    quotes = spark.createDataFrame([(900, "A", price)], "row_seq bigint, symbol string, price double")
    assert feed.inject_spikes(quotes).first()["price"] == want


def test_price_that_overflows_is_set_aside(spark):
    quotes = spark.createDataFrame([(900, "A", 1e308), (901, "A", 1e308), (902, None, 1.0), (903, "A", None)],
                                   "row_seq bigint, symbol string, price double")
    assert [r["row_seq"] for r in feed.build_feed(quotes).collect()] == [901]
    assert sorted(r["row_seq"] for r in feed.unsendable(quotes).collect()) == [900, 902, 903]


def test_replay_scores_every_sent_row_and_resumes(spark, tmp_path):
    root = str(tmp_path / "run")
    path = write_prices(tmp_path / "a.csv", ["symbol", "price", "volume"])
    first = sorted(streams.replay_price_file(spark, path, parts=2, root=root).collect())
    assert [r["row_seq"] for r in first] == [i for i in range(1000) if i not in (3, 4, 5)]
    assert sorted(r["row_seq"] for r in spark.read.parquet(f"{root}/unsendable").collect()) == [3, 4, 5]
    assert {r["symbol"] for r in first} == set(SYMBOLS)
    again = streams.replay_price_file(spark, path, parts=3, root=root)
    assert sorted(again.collect()) == first


def test_replay_reads_each_range_on_its_own(spark, tmp_path, monkeypatch):
    plans, catch_up = [], streams.catch_up

    def noted(ranges, key, path, start):
        if path.endswith("/topic"):
            plans.extend(rows._jdf.queryExecution().executedPlan().toString() for rows in ranges)
        catch_up(ranges, key, path, start)

    monkeypatch.setattr(streams, "catch_up", noted)
    path = write_prices(tmp_path / "a.csv", ["symbol", "price", "volume"], n=1000)
    assert streams.replay_price_file(spark, path, parts=2).count() == 997
    # The scan itself gets the bounds of the range, so it can skip the files of others.
    assert len(plans) == 2 and all("PushedFilters: [IsNotNull(sent_us)" in plan for plan in plans)
