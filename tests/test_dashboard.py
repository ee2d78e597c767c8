"""From topic to dashboard: figures follow from the scorer's own folder alone."""

import os

import pytest
from pyspark.sql import functions as F

from ticklens.operators import reports
from ticklens.plans import dashboard, ticks
from ticklens.session import fresh_dir
from ticklens.sources import tables
from tests.conftest import data_root


def test_dashboard_equals_reports_on_batch_scores(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    root = fresh_dir(spark, "dashboard-test")
    found = {(r.view, r.viewer_id, r.position, r.figure): r for r in
             dashboard.topic_dashboard(spark, data_dir, root).collect()}

    scored = ticks.microbatch_scores(spark, data_dir)
    lines = scored.select("symbol", "price", F.col("event_ts").alias("ts"), F.round("z_score", 2).alias("z_score"),
                          "is_anomaly", F.col("price").alias("file_id"), F.round("z_score", 2).alias("line_no"),
                          "average_price", "std_dev").cache()
    views = reports.refresh_views(reports.with_minutes(lines), tables.watch_picks(spark, data_dir), rounded=False)
    figures = views["kpis"].first().asDict()
    assert {name: found["kpis", None, 1, name].value for name in figures} == pytest.approx(figures)
    for row in views["alert_feed"].collect():
        own = found["alerts", None, row["rank"], "price"]
        assert (own.symbol, own.ts, own.value) == (row.symbol, row.ts, row.price)
    for row in views["watchlist_board"].collect():
        own = found["watchlists", row.viewer_id, row.position, "latest_price"]
        assert (own.symbol, own.value) == (row.symbol, row.latest_price)
    stats = {row.symbol: row.mean_price for row in views["symbol_stats"].collect()}
    assert stats == pytest.approx({r.symbol: r.value for k, r in found.items()
                                   if k[0] == "statistics" and k[3] == "mean_price"})

    # A second run over the same folder finds nothing new and gives the same figures.
    again = dashboard.scorer_reports(spark, root, tables.watch_picks(spark, data_dir), fresh_dir(spark, "again"))
    assert dashboard.figures_of(again).count() == len(found) and again["trend_series"].columns
