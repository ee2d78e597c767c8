"""Streaming jobs run over archived tables.

Each job appends its table to a source folder in ranges that follow the order
the records arrived in (broker time for topic records, file id for result
lines). After each range the streaming query runs until it has caught up,
resuming from its checkpoint. ``root`` is the folder that holds source,
checkpoint and results: a job started again with the same ``root`` goes on
where it stopped and takes in only what is new. By default it is a new folder
below ``spark.checkpoint.dir``. The same query functions run against Kafka
and a live result folder in production.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import MICROS, parse_stored_time
from ..operators import feed
from ..operators.decode import RECORD_KEY
from ..operators.microbatch import DEFAULT_BATCH_S
from ..session import fresh_dir, use_utc
from ..sources import result_store, tables
from ..sources.price_file import read_price_csv
from ..sources.topic import read_file_topic_stream, replay_ranges
from ..streaming import scorer, views

SCORED_COLUMNS = ["kafka_partition", "msg_offset", "symbol", "price", "timestamp",
                  "average_price", "std_dev", "z_score", "is_anomaly"]

# A replayed range of the topic holds about this many records at most, if they arrive evenly.
RANGE_RECORDS = 5_000_000


def catch_up(ranges: list[DataFrame], key: Sequence[str], path: str, start: Callable[[], list]) -> None:
    """Append each range to the source folder ``path`` and let the queries that ``start`` returns process it.

    Rows whose ``key`` an earlier run has appended are left out.
    """
    appended = tables.read_written(ranges[0].sparkSession, path, ranges[0].schema).select(*key)
    for rows in ranges:
        rows.join(appended, list(key), "left_anti").select(*rows.columns).write.mode("append").parquet(path)
        for query in start():
            query.awaitTermination()


def start_scorer(records: DataFrame, root: str, available_now: bool = False) -> list:
    """Score a stream of topic records: start the scorer and the quarantine, and return both queries.

    Scored ticks go to ``root/store/raw_ticks``, records that cannot be scored
    to ``root/quarantine``. Start it again with the same ``root`` to resume.
    """
    scored = result_store.write_store_stream(
        scorer.scored_stream(records), f"{root}/store/raw_ticks", f"{root}/checkpoints/raw",
        available_now=available_now)
    quarantine = (scorer.rejected_stream(records).writeStream.format("parquet")
                  .option("path", f"{root}/quarantine")
                  .option("checkpointLocation", f"{root}/checkpoints/quarantine"))
    if available_now:
        quarantine = quarantine.trigger(availableNow=True)
    return [scored, quarantine.start()]


def run_scorer(spark: SparkSession, topic_path: str, root: str) -> list:
    """Start the scorer over what is new in an archived topic, as one micro-batch; returns its queries."""
    return start_scorer(read_file_topic_stream(spark, topic_path, files_per_trigger=None), root, available_now=True)


def read_scored(spark: SparkSession, root: str) -> DataFrame:
    """The scored rows in the result store, with the time parsed back."""
    lines = result_store.read_store(spark, f"{root}/store/raw_ticks")
    return lines.withColumn("timestamp", parse_stored_time(F.col("timestamp"))).select(
        *SCORED_COLUMNS)


def run_topic(spark: SparkSession, records: DataFrame, root: str, parts: int = 4, time: str = "broker_ts") -> None:
    """Replay archived topic records through the scorer, in ``parts`` ranges of broker time or more.

    A range becomes one micro-batch. A longer topic has more of them, so that
    what a worker holds at a time does not grow with the topic. Each range is
    read on its own: ``time`` may name a column with the broker time in
    microseconds, by which a scan can skip the Parquet files of other ranges
    even if their timestamps have no statistics.
    """
    parts = max(parts, -(-records.count() // RANGE_RECORDS))
    # No batch period is split over two ranges. Landed copies agree in every column.
    ranges = [rows.select(*tables.TOPIC_COLUMNS).distinct()
              for rows in replay_ranges(records, time, parts, int(DEFAULT_BATCH_S * MICROS))]
    catch_up(ranges, RECORD_KEY, f"{root}/topic", lambda: run_scorer(spark, f"{root}/topic", root))


def score_tick_stream(spark: SparkSession, data_dir: str, parts: int = 4, root: str | None = None) -> DataFrame:
    """The scorer as a stream: every valid tick scored and appended to the result store."""
    use_utc(spark)
    root = root or fresh_dir(spark, "score-tick-stream")
    run_topic(spark, tables.topic_records(spark, data_dir), root, parts)
    return read_scored(spark, root)


def replay_price_file(spark: SparkSession, path: str, parts: int = 4, root: str | None = None,
                      multi_line: bool = False) -> DataFrame:
    """Run a price CSV through the whole platform: feed it with injected spikes, score the ticks live, store them.

    One row per sent price row, with its spike label and its stored scores.
    Price rows that cannot be sent are set aside in ``root/unsendable``, and
    records that cannot be decoded in ``root/quarantine``. A record's offset
    in the topic is its ``row_seq``; its broker time is its event time.
    """
    use_utc(spark)
    root = root or fresh_dir(spark, "price-replay")
    quotes = read_price_csv(spark, path, multi_line)
    catch_up([feed.unsendable(quotes)], ["row_seq"], f"{root}/unsendable", list)
    path = fresh_dir(spark, "sent-ticks")
    feed.build_feed(quotes).withColumn("sent_us", F.unix_micros("event_ts")).write.parquet(path)
    sent = spark.read.parquet(path)
    records = sent.select(F.col("row_seq").alias("msg_offset"), F.lit(0).alias("kafka_partition"),
                          F.lit(None).cast("binary").alias("msg_key"), F.col("payload").alias("value"),
                          F.col("event_ts").alias("broker_ts"), "sent_us")
    run_topic(spark, records, root, parts, time="sent_us")
    scores = read_scored(spark, root).select(F.col("msg_offset").alias("row_seq"), "average_price", "std_dev",
                                             "z_score", "is_anomaly")
    return (sent.select("row_seq", "symbol", "price", F.col("event_ts").alias("timestamp"), "is_injected")
            .join(scores, "row_seq"))


def _replay_lines(spark: SparkSession, data_dir: str, root: str, parts: int, view: Callable) -> None:
    """Stream the lines of all committed result files through a live view."""
    files = result_store.data_files(tables.result_files(spark, data_dir))
    lines = result_store.rows_of(files, tables.result_rows(spark, data_dir))
    source = f"{root}/source"
    catch_up(replay_ranges(lines, "file_id", parts), ["file_id", "line_no"], source,
             lambda: [view(spark.readStream.schema(lines.schema).parquet(source))])


def live_dashboard_kpis(spark: SparkSession, data_dir: str, parts: int = 4, minutes: float = 3,
                        root: str | None = None) -> DataFrame:
    """Headline figures kept current while result lines stream in; the final view."""
    use_utc(spark)
    root = root or fresh_dir(spark, "live-kpis")
    _replay_lines(spark, data_dir, root, parts, lambda lines: views.live_kpis(
        lines, f"{root}/live", f"{root}/checkpoint", minutes, available_now=True))
    figures = spark.read.parquet(f"{root}/live/view")
    return figures.where(F.col("v") == figures.agg(F.max("v")).scalar()).drop("v")


def stream_dedup_alerts(spark: SparkSession, data_dir: str, parts: int = 4, root: str | None = None) -> DataFrame:
    """The de-duplicated alert table after all result lines streamed in."""
    use_utc(spark)
    root = root or fresh_dir(spark, "alert-feed")
    _replay_lines(spark, data_dir, root, parts, lambda lines: views.alert_feed(
        lines, f"{root}/alerts", f"{root}/checkpoint", available_now=True))
    return views.read_alerts(spark, f"{root}/alerts")
