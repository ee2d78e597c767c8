"""Streaming jobs: the scorer equals the batch rule, survives a restart, and the live views."""

import os
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ticklens.operators.wide_prices import PriceSums
from ticklens.plans import reports, streams, ticks
from ticklens.session import fresh_dir
from ticklens.sources.topic import read_file_topic_stream
from ticklens.functions.times import batch_of
from ticklens.streaming import scorer, views
from tests.builders import write_replay
from tests.compare import assert_frames_match, duck, duck_frame, spark_frame
from tests.conftest import data_root

KEY = ["kafka_partition", "msg_offset"]


def rounded_batch_scores(spark, data_dir):
    return ticks.microbatch_scores(spark, data_dir).select(
        "kafka_partition", "msg_offset", "symbol", "price", F.col("event_ts").alias("timestamp"),
        F.round("average_price", 2).alias("average_price"), F.round("std_dev", 2).alias("std_dev"),
        F.round("z_score", 2).alias("z_score"),
        F.when(F.col("is_anomaly"), "true").otherwise("false").alias("is_anomaly"))


def test_stream_equals_batch_rule(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    got = spark_frame(streams.score_tick_stream(spark, data_dir))
    assert_frames_match(got, spark_frame(rounded_batch_scores(spark, data_dir)), KEY)


def test_restart_keeps_every_row_once(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    root = fresh_dir(spark, "restart-test")
    records = (spark.read.parquet(f"{data_dir}/tick_messages.parquet")
               .dropDuplicates(KEY).withColumn("_batch", batch_of(F.col("broker_ts"))))
    cut = records.agg(F.percentile_approx("_batch", 0.5)).first()[0]
    # First run sees the early half, the second run (same checkpoint) the rest.
    write_replay(records.where(F.col("_batch") < cut), f"{root}/topic", "_batch", 2)
    for q in streams.run_scorer(spark, f"{root}/topic", root):
        q.awaitTermination()
    first = streams.read_scored(spark, root).count()
    write_replay(records.where(F.col("_batch") >= cut), f"{root}/topic", "_batch", 2)
    for q in streams.run_scorer(spark, f"{root}/topic", root):
        q.awaitTermination()
    got = spark_frame(streams.read_scored(spark, root))
    assert 0 < first < len(got)
    assert_frames_match(got, spark_frame(rounded_batch_scores(spark, data_dir)), KEY)
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == quarantined.dropDuplicates(KEY).count() > 0


def test_long_topic_arrives_in_more_ranges(spark, monkeypatch):
    data_dir = os.path.join(data_root(), "sf0.001")
    root = fresh_dir(spark, "long-topic")
    records = spark.read.parquet(f"{data_dir}/tick_messages.parquet")
    monkeypatch.setattr(streams, "RANGE_RECORDS", -(-records.count() // 3), raising=False)
    streams.run_topic(spark, records, root, parts=1)
    batches = spark.read.text(f"{root}/checkpoints/raw/commits").select("_metadata.file_name").distinct().count()
    assert batches == 3
    assert_frames_match(spark_frame(streams.read_scored(spark, root)), spark_frame(rounded_batch_scores(spark, data_dir)),
                        KEY)


def test_job_resumes_in_its_folder(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    root = fresh_dir(spark, "resume-test")
    first = streams.score_tick_stream(spark, data_dir, parts=2, root=root).count()
    assert streams.score_tick_stream(spark, data_dir, parts=3, root=root).count() == first > 0
    alerts = streams.stream_dedup_alerts(spark, data_dir, parts=2, root=f"{root}/alerts").count()
    assert streams.stream_dedup_alerts(spark, data_dir, parts=3, root=f"{root}/alerts").count() == alerts > 0
    figures = streams.live_dashboard_kpis(spark, data_dir, parts=2, root=f"{root}/kpis").first()
    assert streams.live_dashboard_kpis(spark, data_dir, parts=3, root=f"{root}/kpis").first() == figures


def test_lost_state_is_an_error(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    root = fresh_dir(spark, "lost-state")
    lines = spark.read.parquet(f"{data_dir}/result_rows.parquet")
    for view in (views.live_kpis, views.alert_feed):
        source, checkpoint = f"{root}/{view.__name__}/src", f"{root}/{view.__name__}/checkpoint"
        for folder in ("before", "after"):
            lines.write.mode("append").parquet(source)
            stream = spark.readStream.schema(lines.schema).parquet(source)
            # The second run looks for its state in another folder.
            query = view(stream, f"{root}/{view.__name__}/{folder}", checkpoint, available_now=True)
            if folder == "before":
                query.awaitTermination()
            else:
                with pytest.raises(StreamingQueryException):
                    query.awaitTermination()


def test_live_kpis_equal_batch(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = spark_frame(streams.live_dashboard_kpis(spark, data_dir))
    assert_frames_match(got, duck_frame(duck(data_dir), reports.DASHBOARD_KPIS_SQL), None)


def test_alert_upserts_equal_batch(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = spark_frame(streams.stream_dedup_alerts(spark, data_dir))
    want = duck_frame(duck(data_dir), reports.DEDUP_ANOMALIES_SQL)
    assert_frames_match(got, want, ["symbol", "minute"])


def test_views_write_additions_and_merge_them(spark):
    # Made-up lines: every batch brings one known and one new alert, an old row and two recent ones.
    root = fresh_dir(spark, "additions")
    lines = []
    for k in range(5):
        at = f"2024-01-01T10:{k:02d}:"
        lines += [(k, 1, "A", 10.0 + k, at + "30Z", "true"), (k, 2, f"S{k}", 1.0, at + "10Z", "true"),
                  (k, 3, None, 5.0, "2024-01-01T09:00:00Z", "true"), (k, 4, "A", 7.0, at + "05Z", "false")]
    schema = "file_id bigint, line_no int, symbol string, price double, timestamp string, is_anomaly string"
    rows = (spark.createDataFrame(lines, schema)
            .selectExpr("*", "0D average_price", "0D std_dev", "double(file_id) z_score"))
    write_replay(rows, f"{root}/src", "file_id", 5)
    for view in (views.live_kpis, views.alert_feed):
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
        view(stream, f"{root}/{view.__name__}", f"{root}/ck-{view.__name__}", available_now=True,
             merge_every=3).awaitTermination()

    def sizes(table):
        return [spark.read.parquet(views.version_path(f"{root}/{table}", v)).count() for v in range(5)]

    # The fourth version holds all rows until then.
    assert sizes("live_kpis/state/symbols") == [3, 1, 1, 6, 1]
    assert sizes("live_kpis/state/groups") == [3, 2, 2, 9, 2]
    assert sizes("live_kpis/state/recent") == [3, 3, 3, 10, 3]
    assert sizes("alert_feed") == [3, 3, 3, 9, 3]
    figures = spark.read.parquet(views.version_path(f"{root}/live_kpis/view", 4)).first()
    recent = [p for _, _, _, p, at, _ in lines if at >= "2024-01-01T10:01:30Z"]
    assert tuple(figures) == (20, 7, pytest.approx(sum(recent) / len(recent)), 11)
    alerts = views.read_alerts(spark, f"{root}/alert_feed", merge_every=3).collect()
    assert len(alerts) == 11 and {a.file_id for a in alerts if a.symbol is None} == {0}


def test_alert_order_independent(spark):
    # Lines arriving newest file first still keep the earliest row per group.
    data_dir = os.path.join(data_root(), "sf0.001")
    root = fresh_dir(spark, "alert-order")
    lines = spark.read.parquet(f"{data_dir}/result_rows.parquet").join(
        spark.read.parquet(f"{data_dir}/result_files.parquet")
        .where("committed AND file_path LIKE '%.csv'").select("file_id"), "file_id", "left_semi")
    write_replay(lines.withColumn("_rev", -F.col("file_id")), f"{root}/src", "_rev", 3)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
    views.alert_feed(stream, f"{root}/alerts", f"{root}/ck", available_now=True).awaitTermination()
    final = views.read_alerts(spark, f"{root}/alerts")
    want = duck_frame(duck(data_dir), reports.DEDUP_ANOMALIES_SQL)
    assert_frames_match(spark_frame(final.select(*want.columns)), want, ["symbol", "minute"])


def test_late_ticks_kept_or_dropped(spark):
    from tests.builders import records_from_case
    # Batch 2 holds a tick an hour behind the watermark.
    records = records_from_case(spark, "4000:100; 4001:102; 10:200")
    root = fresh_dir(spark, "late")
    write_replay(records.withColumn("_batch", batch_of(F.col("broker_ts"))), f"{root}/topic",
                 "_batch", 3)
    counts = {}
    for drop in (False, True):
        stream = read_file_topic_stream(spark, f"{root}/topic")
        name = f"late_{int(drop)}"
        q = (scorer.scored_stream(stream, drop_late=drop).writeStream.format("memory")
             .queryName(name).option("checkpointLocation", f"{root}/ck{int(drop)}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        counts[drop] = spark.sql(f"SELECT * FROM {name}").count()
    assert counts == {False: 3, True: 2}


def test_ticks_of_many_batches_are_packed_together():
    ticks = pd.DataFrame({"kafka_partition": 0, "msg_offset": range(600), "symbol": ["A", "B", "C"] * 200,
                          "price": 1.5, "t_us": np.arange(600) * 200_000, "batch_id": np.arange(600) // 10})
    packages = pd.concat(scorer.packer()(iter([ticks[:300], ticks[:0], ticks[300:]])))
    assert sorted(packages["symbol"]) == ["A", "B", "C"]
    assert sorted(np.concatenate(packages["msg_offset"].to_numpy())) == list(range(600))
    late_apart = pd.concat(scorer.packer(by_minute=True)(iter([ticks])))
    assert len(late_apart) == 6 and late_apart["newest"].nunique() == 6


def test_window_figures_equal_exact_ones():
    rng, floor = np.random.default_rng(5), Fraction("0.05")
    windows = []
    for k in range(3000):
        # Few and close prices often have figures on half a hundredth or on the floor; some sums outgrow doubles.
        spread = (3, 12, 500, 10 ** 9)[k % 4]
        numbers = [int(x) + 10 ** (k % 5 + 1) for x in rng.integers(0, spread, k % 7 + 1)]
        windows.append((len(numbers), sum(numbers), sum(x * x for x in numbers), (2, 2, 4, 340)[k % 11 % 4]))
    n, s, q, decimals = (np.array(column) for column in zip(*windows))
    got = scorer.window_figures(n, *(np.array([str(w[k]) for w in windows], object) for k in (1, 2)), decimals, floor)
    want = [np.array(column) for column in zip(*(PriceSums(*window).figures(floor) for window in windows))]
    for k in (0, 1):
        assert (scorer.round_half_up(got[k]) == scorer.round_half_up(want[k])).all()
        assert np.allclose(got[k], want[k], rtol=1e-15, atol=0)
    assert (got[2] == want[2]).all() and 0 < want[2].sum() < len(windows)
