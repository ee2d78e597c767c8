"""The report operators on a small hand-built result store."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ticklens.operators import reports
from ticklens.sources import result_store
from tests.builders import result_tables

# Scored lines made up for the test; the last one has a deliberately broken time.
LINES = [
    ("AAA", 10.00, "2024-01-01T00:00:00Z", "false"),
    ("BBB", 20.00, "2024-01-01T00:01:00Z", "false"),
    ("AAA", 50.00, "2024-01-01T00:02:10Z", "true"),
    ("AAA", 55.00, "2024-01-01T00:02:50Z", "TRUE"),
    ("BBB", 18.00, "2024-01-01T00:04:00Z", "false"),
    ("CCC", 7.00, "2024-01-01T00:03:30Z", None),
    ("AAA", 11.00, "junk", "false"),
]


@pytest.fixture(scope="module")
def loaded(spark):
    files, rows = result_tables(spark, LINES)
    return reports.loaded_set(result_store.rows_of(result_store.data_files(files), rows)).cache()


def test_unparsable_time_dropped(loaded):
    assert sorted(r["line_no"] for r in loaded.collect()) == [1, 2, 3, 4, 5, 6]


def test_anomaly_feed(loaded):
    feed = reports.dedup_anomalies(loaded).collect()
    assert [(r["symbol"], r["line_no"]) for r in feed] == [("AAA", 3)]
    assert feed[0]["z_score"] is None


def test_headline_figures(loaded):
    row = reports.headline_figures(loaded).first()
    assert (row["total_records"], row["active_symbols"], row["anomaly_count"]) == (6, 3, 1)
    assert row["mean_price"] == pytest.approx(30.0)


def test_recent_range_boundary(loaded):
    recent = reports.recent_range(loaded, 3)
    assert sorted(r["line_no"] for r in recent.collect()) == [2, 3, 4, 5, 6]


def test_watchlists_fall_back_and_board(spark, loaded):
    recent = reports.recent_range(loaded, 3)
    picks = spark.createDataFrame([(1, 1, "EA"), (1, 2, "K"), (2, 1, "BBB"), (2, 2, "BBB"),
                                   (2, 3, None), (2, 4, "AAA")],
                                  "viewer_id bigint, position int, symbol string")
    lists = reports.resolve_watchlists(picks, reports.available_symbols(recent))
    got = sorted((r["viewer_id"], r["position"], r["symbol"], r["from_fallback"])
                 for r in lists.collect())
    assert got == [(1, 1, "AAA", True), (1, 2, "BBB", True), (1, 3, "CCC", True),
                   (2, 1, "BBB", False), (2, 2, "AAA", False)]
    board = {(r["viewer_id"], r["symbol"]): r for r in
             reports.watchlist_board(recent, lists).collect()}
    aaa, bbb, ccc = board[(1, "AAA")], board[(1, "BBB")], board[(1, "CCC")]
    assert (aaa["first_price"], aaa["latest_price"], aaa["direction"]) == (50.0, 55.0, "up")
    assert aaa["pct_change"] == pytest.approx(10.0)
    assert bbb["pct_change"] == pytest.approx(-10.0) and bbb["direction"] == "down"
    assert ccc["pct_change"] == 0.0 and ccc["direction"] == "up"


def test_trend_series(spark, loaded):
    recent = reports.recent_range(loaded, 3)
    lists = spark.createDataFrame([(1, 1, "AAA"), (1, 2, "BBB"), (1, 3, "CCC")],
                                  "viewer_id bigint, position int, symbol string")
    pts = sorted((r["symbol"], round(r["minutes_elapsed"], 3))
                 for r in reports.trend_series(recent, lists).collect())
    assert pts == [("AAA", 2.167), ("AAA", 2.833), ("BBB", 1.0), ("BBB", 4.0)]


def test_symbol_stats(loaded):
    stats = {r["symbol"]: r for r in reports.symbol_stats(reports.recent_range(loaded, 3)).collect()}
    assert tuple(stats["AAA"])[1:] == (55.0, 50.0, 55.0, 52.5, 3.54, 2)
    assert tuple(stats["BBB"])[1:] == (18.0, 18.0, 20.0, 19.0, 1.41, 2)
    assert tuple(stats["CCC"])[1:] == (7.0, 7.0, 7.0, 7.0, None, 1)


def test_active_alert_age(loaded):
    latest = reports.latest_anomalies(reports.dedup_anomalies(loaded))
    shown = reports.active_alert(latest, datetime(2024, 1, 1, 0, 7, 9)).collect()
    assert len(shown) == 1 and shown[0]["age_s"] == pytest.approx(299.0)
    assert reports.active_alert(latest, datetime(2024, 1, 1, 0, 7, 10)).count() == 0


def test_labels(spark):
    latest = spark.createDataFrame(
        [(1, "ABCD", datetime(2024, 1, 1, 3, 4, 5), -12.345, None),
         (2, "Z", datetime(2024, 1, 1, 3, 4, 5), 2.675, 3.14159)],
        "rank int, symbol string, ts timestamp, price double, z_score double")
    rows = {r["rank"]: r for r in reports.report_labels(latest).collect()}
    assert rows[1]["badge"] == "AB" and rows[1]["price_text"] in ("$-12.35", "$-12.34")
    assert rows[1]["z_text"] is None
    assert rows[2]["badge"] == "Z" and rows[2]["price_text"] in ("$2.68", "$2.67")
    assert rows[2]["z_text"] == "3.14"
    assert rows[2]["time_text"] == "03:04:05"
    assert rows[2]["datetime_text"] == "2024-01-01 03:04:05"


def test_time_text_forms(spark):
    from ticklens.functions.times import parse_stored_time
    texts = ["2024-01-01T00:00:01.5Z", "2024-01-01 00:00:01.123456789", "2024-01-01T00:00:01",
             " 2024-01-01T00:00:01Z", "2024-02-30T00:00:00Z", "", None, "2024-01-01T00:00:01Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_stored_time(F.col("t"))).collect()]
    assert got[0] == datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert got[1] == datetime(2024, 1, 1, 0, 0, 1, 123456)
    assert got[2] == datetime(2024, 1, 1, 0, 0, 1)
    assert got[3:] == [None] * 5


def test_small_helpers(spark, loaded):
    from ticklens.operators.decode import payload_text
    from tests.builders import raw_records
    ordered = [r["line_no"] for r in reports.order_by_time(loaded).collect()]
    assert ordered == [1, 2, 3, 4, 6, 5]
    assert sorted(r["line_no"] for r in reports.filter_symbols(loaded, ["BBB"]).collect()) == [2, 5]
    picks = spark.createDataFrame([("CCC",), ("CCC",)], "symbol string")
    assert [r["line_no"] for r in reports.filter_symbols(loaded, picks).collect()] == [6]
    figures = spark.createDataFrame([(1234567, 3, 30.005, 1)],
                                    "total_records bigint, active_symbols bigint, "
                                    "mean_price double, anomaly_count bigint")
    labels = reports.headline_labels(figures).first()
    assert labels["total_records_text"] == "1,234,567"
    assert labels["mean_price_text"] in ("$30.01", "$30.00")
    assert payload_text(raw_records(spark, ["abc"])).first()["value"] == "abc"
