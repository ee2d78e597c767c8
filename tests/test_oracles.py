"""Every job that has an equivalent SQL statement, against DuckDB on the same tables."""

import os

import pytest

from ticklens.plans import evaluation, feed, repairs, reports, tick_history, ticks
from tests.compare import assert_frames_match, duck, duck_frame, spark_frame
from tests.conftest import data_root

RECORD = ["kafka_partition", "msg_offset"]

CASES = {
    "decode": (ticks.decode_tick_messages, ticks.DECODED_TICKS_SQL, RECORD, {}),
    "landed": (ticks.dedupe_landed_messages, ticks.LANDED_COPIES_SQL, RECORD, {}),
    "quarantine": (lambda s, d: ticks.quarantine_bad_messages(s, d).drop("payload_text"),
                   ticks.QUARANTINE_SQL, RECORD, {}),
    "rolling": (ticks.rolling_price_stats, ticks.ROLLING_PRICE_STATS_SQL, RECORD, {}),
    "rolling_anomalies": (ticks.rolling_anomalies, ticks.ROLLING_ANOMALIES_SQL, RECORD, {}),
    "backlog": (ticks.catchup_backlog_scores, ticks.BACKLOG_SCORES_SQL, RECORD, {}),
    "microbatch": (ticks.microbatch_scores, ticks.MICROBATCH_SCORES_SQL, RECORD, {}),
    "history": (ticks.symbol_history_sizes, ticks.SYMBOL_HISTORY_SIZES_SQL,
                ["symbol", "batch_id"], {}),
    "late": (ticks.late_ticks, ticks.LATE_TICKS_SQL, RECORD, {}),
    "detector": (evaluation.detector_vs_injected, evaluation.DETECTOR_VS_INJECTED_SQL, None, {}),
    "scan": (reports.scan_result_store, reports.LOADED_SET_SQL, ["file_id", "line_no"], {}),
    "files": (reports.recent_result_files, reports.RECENT_RESULT_FILES_SQL, ["file_id"], {}),
    "load": (reports.load_result_set, reports.LOAD_RESULT_SET_SQL, ["file_id", "line_no"], {}),
    "kpis": (reports.dashboard_kpis, reports.DASHBOARD_KPIS_SQL, None, {}),
    "available": (reports.available_symbols, reports.AVAILABLE_SYMBOLS_SQL, ["symbol"], {}),
    "lists": (reports.resolve_watchlists, reports.RESOLVED_WATCHLISTS_SQL,
              ["viewer_id", "position"], {}),
    "board": (reports.watchlist_board, reports.WATCHLIST_BOARD_SQL, ["viewer_id", "position"], {}),
    "trend": (reports.price_trend_series, reports.PRICE_TREND_SERIES_SQL,
              ["viewer_id", "file_id", "line_no"], {}),
    "stats": (reports.symbol_stats, reports.SYMBOL_STATS_SQL, ["symbol"], {}),
    "top": (reports.symbol_stats_top, reports.SYMBOL_STATS_TOP_SQL, ["rank"], {}),
    "dedup": (reports.dedup_anomalies, reports.DEDUP_ANOMALIES_SQL, ["symbol", "minute"], {}),
    "latest": (reports.latest_anomalies, reports.LATEST_ANOMALIES_SQL, ["rank"], {}),
    "alert": (reports.active_alert, reports.ACTIVE_ALERT_SQL, None, {}),
    "labels": (reports.report_labels, reports.REPORT_LABELS_SQL, ["rank"], {}),
    "shards": (feed.assign_symbol_shards, feed.SYMBOL_SHARDS_SQL, ["symbol"], {}),
    "shard_sizes": (feed.shard_sizes, feed.SHARD_SIZES_SQL, ["shard"], {}),
    "spikes": (feed.inject_price_spikes, feed.INJECTED_SPIKES_SQL, ["row_seq"], {}),
    "rejects": (ticks.reject_summary, ticks.REJECT_SUMMARY_SQL, ["broker_hour", "reject_reason"], {}),
    "rates": (ticks.symbol_anomaly_rates, ticks.SYMBOL_ANOMALY_RATES_SQL, ["symbol"], {}),
    "bars": (ticks.price_bars, ticks.PRICE_BARS_SQL, ["symbol", "minute"], {}),
    "audit": (ticks.delivery_audit, ticks.DELIVERY_AUDIT_SQL, RECORD, {}),
    "latency": (ticks.alert_latency, ticks.ALERT_LATENCY_SQL, RECORD, {}),
    "outcomes": (tick_history.alert_outcomes, tick_history.ALERT_OUTCOMES_SQL, RECORD, {}),
    # A mean right at half a cent may round either way.
    "repairs": (repairs.repair_result_store, repairs.STORE_REPAIRS_SQL, [*RECORD, "file_no"],
                {c: 0.010001 for c in ("average_price", "std_dev", "z_score")}),
    "history_table": (reports.compact_result_store, reports.RESULT_HISTORY_SQL, ["file_id", "line_no"], {}),
    "duplicates": (reports.duplicate_result_rows, reports.DUPLICATE_RESULT_ROWS_SQL,
                   ["first_file_id", "first_line_no"], {}),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, folder, name):
    job, sql, key, tols = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    got = spark_frame(job(spark, data_dir))
    want = duck_frame(duck(data_dir), sql)
    assert_frames_match(got, want, key, tols=tols)


def test_hourly_symbols_within_five_percent(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = spark_frame(ticks.approx_active_symbols(spark, data_dir))
    want = duck_frame(duck(data_dir), ticks.HOURLY_ACTIVE_SYMBOLS_SQL)
    merged = got.merge(want, on="event_hour", suffixes=("", "_exact"))
    assert len(merged) == len(want) == len(got)
    assert (merged["tick_count"] == merged["tick_count_exact"]).all()
    err = (merged["approx_symbols"] - merged["approx_symbols_exact"]).abs()
    assert (err <= 0.05 * merged["approx_symbols_exact"]).all()
