"""Plan shape: batch jobs stay in the JVM and never funnel ticks into one task."""

import os

import pytest

from ticklens.plans import evaluation, reports, ticks
from tests.conftest import data_root

BATCH_JOBS = [ticks.decode_tick_messages, ticks.rolling_price_stats, ticks.microbatch_scores,
              ticks.catchup_backlog_scores, ticks.late_ticks, ticks.approx_active_symbols,
              evaluation.detector_vs_injected, reports.scan_result_store,
              reports.dashboard_kpis, reports.dedup_anomalies, reports.symbol_stats]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_batch_plans(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_scoring_windows_are_partitioned(spark):
    df = ticks.rolling_price_stats(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    windows = [line for line in text.splitlines() if line.strip().startswith(("Window", "+- Window"))]
    assert windows
    assert all("windowspecdefinition(symbol" in line for line in windows)


def test_scan_prunes_columns(spark):
    df = reports.symbol_stats(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "size_bytes" not in text
