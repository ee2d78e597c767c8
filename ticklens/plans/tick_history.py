"""A lasting, clean tick table built from the raw topic, and which tickers move together in it.

A history folder holds two growing tables: ``ticks`` (every valid tick, in
folders by hour of event time) and ``rejected`` (records that are no ticks).
Resends are collapsed when the history is read. A resend has the event time of
its original, so both lie in the same hour, whichever run brought them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import floor_time, hour_of
from ..operators import decode, outcomes, rolling
from ..operators.spellings import with_ticker
from ..session import fresh_dir, materialize, use_utc
from ..sources import tables
from .ticks import DECODED_TICKS_SQL, ROLLING_ANOMALIES_SQL

QUARTER_S = 900
LEAST_TICKS = 3
LEAST_COMMON = 10
_TICKS = ("kafka_partition int, msg_offset bigint, symbol string, price double, event_ts timestamp, "
          "broker_ts timestamp, hour timestamp")


def take_in(records: DataFrame, root: str) -> None:
    """Add the records that are new to the history in ``root``; a run that failed can be repeated."""
    # Decoded once for both tables; only rejected records keep their payload.
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    decoded = materialize(decode.decode_records(records, keep_value=True).withColumn("value", payload).distinct())
    rows = decode.scorable(decoded).withColumn("hour", hour_of(F.col("event_ts")))
    columns = [field.split()[0] for field in _TICKS.split(", ")]
    tables.append_new(rows.select(*columns), decode.RECORD_KEY, f"{root}/ticks", "hour")
    rejected = decode.with_payload_text(decoded.where("reject_reason is not null"))
    tables.append_new(rejected, decode.RECORD_KEY, f"{root}/rejected")


def read_tick_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per tick under its first arrival, with its clean ticker and how often it was sent.

    A filter on ``hour`` reads only those hours.
    """
    first = F.min(F.struct("broker_ts", "kafka_partition", "msg_offset")).alias("first")
    ticks = (tables.read_written(spark, f"{root}/ticks", _TICKS).groupBy("symbol", "price", "event_ts", "hour")
             .agg(first, F.count(F.lit(1)).alias("sends")))
    return with_ticker(ticks).select("first.kafka_partition", "first.msg_offset", "ticker", "symbol", "price",
                                     "event_ts", "first.broker_ts", "sends", "hour")


def build_tick_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take the topic into a clean tick history; run it again with the same ``root`` to add later records."""
    use_utc(spark)
    root = root or fresh_dir(spark, "tick-history")
    take_in(tables.topic_records(spark, data_dir), root)
    return read_tick_history(spark, root)


def price_correlations(ticks: DataFrame, least_common: int = LEAST_COMMON) -> DataFrame:
    """Correlate the price changes of every pair of tickers that have ``least_common`` quarter hours in common.

    A ticker's level in a quarter hour is the median of at least three prices,
    which one spike cannot move; its change is the logarithm of the ratio to the
    quarter hour before. Only these levels are paired, never the ticks.
    """
    priced = ticks.where("ticker <> '' and price > 0").withColumn("quarter", floor_time(F.col("event_ts"), QUARTER_S))
    levels = (priced.groupBy("ticker", "quarter").agg(F.median("price").alias("level"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= LEAST_TICKS))
    before = Window.partitionBy("ticker").orderBy("quarter")
    joined = F.unix_seconds("quarter") - F.unix_seconds(F.lag("quarter").over(before)) == QUARTER_S
    changes = levels.select("ticker", "quarter", F.when(joined, F.ln(F.col("level") / F.lag("level").over(before)))
                            .alias("change"))
    # A ticker with too few changes is in no pair.
    changes = materialize(changes.where("change is not null")
                          .withColumn("own", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
                          .where(F.col("own") >= least_common).drop("own"))
    a = changes.select("quarter", F.col("ticker").alias("ticker_a"), F.col("change").alias("a"))
    b = changes.select("quarter", F.col("ticker").alias("ticker_b"), F.col("change").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (a.join(b, "quarter").where("ticker_a < ticker_b").groupBy("ticker_a", "ticker_b")
            .agg(F.count(F.lit(1)).alias("common"), F.when(varies, correlation).alias("correlation"))
            .where(F.col("common") >= least_common))


def ticker_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tickers move together over the whole topic."""
    return price_correlations(build_tick_history(spark, data_dir))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert of the trailing-window detector, whether the price stayed at its new level or came back."""
    root = fresh_dir(spark, "tick-history")
    ticks = materialize(build_tick_history(spark, data_dir, root)
                        .select(*decode.RECORD_KEY, "symbol", "event_ts", "price"))
    # The detector scores every tick that was taken in, resends included.
    landed = tables.read_written(spark, f"{root}/ticks", _TICKS).withColumn("t_us", F.unix_micros("event_ts"))
    flagged = rolling.anomalies(rolling.rolling_stats(landed.drop("hour"))).select(*decode.RECORD_KEY)
    return outcomes.alert_outcomes(ticks.join(flagged, decode.RECORD_KEY, "left_semi"), ticks)


# --- Equivalent SQL (DuckDB) ------------------------------------------------

ALERT_OUTCOMES_SQL = f"""
WITH t AS (
  SELECT symbol, price, event_ts, min(struct_pack(b := broker_ts, p := kafka_partition, o := msg_offset)) AS sent
  FROM ({DECODED_TICKS_SQL}) WHERE reject_reason IS NULL GROUP BY symbol, price, event_ts
), a AS (
  SELECT t.*, f.kafka_partition, f.msg_offset
  FROM t JOIN ({ROLLING_ANOMALIES_SQL}) f ON f.kafka_partition = t.sent.p AND f.msg_offset = t.sent.o
), m AS (
  SELECT a.kafka_partition, a.msg_offset, a.symbol, a.event_ts, a.price,
         median(t.price) FILTER (WHERE t.event_ts < a.event_ts) AS before_price,
         median(t.price) FILTER (WHERE t.event_ts > a.event_ts) AS after_price
  FROM a JOIN t ON t.symbol = a.symbol AND t.event_ts BETWEEN a.event_ts - INTERVAL 300 SECONDS
                                                          AND a.event_ts + INTERVAL 300 SECONDS
  GROUP BY ALL
)
SELECT *, CASE WHEN before_price IS NULL OR after_price IS NULL THEN 'unknown'
               WHEN abs(after_price - before_price) < abs(after_price - price) THEN 'passing'
               ELSE 'lasting' END AS outcome
FROM m
"""
