"""Jobs over the tick topic: decoding, quarantine and trailing-window scoring.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame. Scoring jobs write intermediate tables while the plan is built. The SQL constants state the same results for DuckDB over the
same tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, bars, decode, delivery, microbatch, rolling, spellings
from ..session import fresh_dir, materialize, use_utc
from ..sources import tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.topic_records(spark, data_dir)


def decode_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct topic record as a typed tick, or the reason it cannot be scored."""
    return decode.decode_ticks(_records(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct records that cannot be scored, with reason and raw text, to a quarantine table.

    The table is written below ``out_dir``, by default a new folder on shared
    storage, and returned.
    """
    path = f"{out_dir or fresh_dir(spark, 'quarantine')}/quarantine"
    rejected = decode.quarantine(_records(spark, data_dir))
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def dedupe_landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (partition, offset) with the number of landed copies."""
    return decode.collapse_landed(_records(spark, data_dir))


def _landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks with landed copies still present (collapsed by the scorer's shuffle)."""
    return decode.scorable(decode.decode_records(_records(spark, data_dir)))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tick scored against its symbol's trailing 300 s of event time."""
    return rolling.rolling_stats(_landed_ticks(spark, data_dir))


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticks the trailing-window detector flags."""
    return rolling.anomalies(rolling_price_stats(spark, data_dir))


def catchup_backlog_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores when the scorer starts at the earliest offsets and the whole backlog is one batch."""
    return rolling.backlog_stats(_landed_ticks(spark, data_dir))


def microbatch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tick scored against its symbol's history as of its 2 s micro-batch."""
    return microbatch.microbatch_stats(_landed_ticks(spark, data_dir))


def symbol_history_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer's kept history per symbol and micro-batch."""
    return microbatch.history_sizes(_landed_ticks(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that arrive behind the scorer's ten-minute event-time watermark."""
    return microbatch.late_ticks(_landed_ticks(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols and exact valid ticks per hour of event time."""
    distinct = decode.decode_ticks(_records(spark, data_dir))
    return activity.hourly_active_symbols(distinct.where("reject_reason IS NULL"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed health: distinct rejected records per reason and hour of broker time."""
    return decode.reject_counts(decode.decode_ticks(_records(spark, data_dir)))


def symbol_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: ticks scored by the micro-batch scorer, ticks flagged and the flagged share."""
    return microbatch.flag_rates(microbatch.microbatch_stats(_landed_ticks(spark, data_dir)))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute price bars per symbol over the whole topic."""
    return bars.price_bars(_landed_ticks(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks that did not reach the result store exactly once, and what happened to them."""
    valid = decode.scorable(decode.decode_records(_records(spark, data_dir)))
    ticks = valid.select(*decode.RECORD_KEY, "symbol", "broker_ts").distinct()
    return delivery.delivery_faults(ticks, tables.tick_writes(spark, data_dir))


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick that the scorer flags, the delay to the broker and on to the result file."""
    flagged = microbatch_scores(spark, data_dir).where("is_anomaly")
    flagged = materialize(flagged.select(*decode.RECORD_KEY, "symbol", "event_ts"))
    arrivals = tables.topic_records(spark, data_dir, (*decode.RECORD_KEY, "broker_ts"))
    return delivery.alert_delays(flagged, arrivals, tables.tick_writes(spark, data_dir))


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a ticker in the price file, the topic and the result store, with one clean ticker."""
    ticks = decode_tick_messages(spark, data_dir).where("reject_reason IS NULL")
    return spellings.symbol_spellings(quote=tables.quotes(spark, data_dir), tick=ticks,
                                      result=tables.result_rows(spark, data_dir))


# --- Equivalent SQL (DuckDB) ------------------------------------------------

# Distinct records decoded with DuckDB's JSON functions.
DECODED_TICKS_SQL = """
WITH rec AS (
  SELECT kafka_partition, msg_offset, any_value(broker_ts) AS broker_ts,
         any_value(value) AS value
  FROM tick_messages GROUP BY kafka_partition, msg_offset
), txt AS (
  SELECT *, try(decode(value)) AS t FROM rec
), typed AS (
  SELECT *,
    CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) END AS doc_type
  FROM txt
), f AS (
  SELECT *,
    CASE WHEN doc_type = 'OBJECT' THEN json_type(t, '$.symbol') END AS sym_type,
    CASE WHEN doc_type = 'OBJECT' THEN json_type(t, '$.price') END AS price_type,
    CASE WHEN doc_type = 'OBJECT' THEN json_type(t, '$.timestamp') END AS ts_type,
    CASE WHEN doc_type = 'OBJECT' THEN try_cast(json_extract(t, '$.price') AS DOUBLE) END AS p,
    CASE WHEN doc_type = 'OBJECT'
         THEN try_cast(json_extract(t, '$.timestamp') AS DOUBLE) END AS ts_num
  FROM typed
), r AS (
  SELECT *,
    CASE
      WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'not_json'
      WHEN sym_type IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
      WHEN price_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR price_type IS NULL
           OR isnan(p) OR isinf(p) THEN 'bad_price'
      WHEN ts_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ts_type IS NULL
           OR isnan(ts_num) OR isinf(ts_num) THEN 'bad_timestamp'
    END AS reject_reason
  FROM f
)
SELECT kafka_partition, msg_offset, broker_ts,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(t, '$.symbol') END AS symbol,
  CASE WHEN reject_reason IS NULL THEN p END AS price,
  CASE WHEN reject_reason IS NULL THEN make_timestamp(CAST(round(
      CAST(json_extract(t, '$.timestamp') AS VARCHAR)::DECIMAL(38, 9) * 1000000) AS BIGINT)) END
    AS event_ts,
  reject_reason
FROM r
"""

# Rolling statistics on exact integer price units (millionths).
ROLLING_PRICE_STATS_SQL = f"""
WITH decoded AS ({DECODED_TICKS_SQL}),
w AS (
  SELECT kafka_partition, msg_offset, symbol, price, event_ts,
         CAST(round(price * 1000000) AS HUGEINT) AS m
  FROM decoded WHERE reject_reason IS NULL
), s AS (
  SELECT *, count(*) OVER win AS n, sum(m) OVER win AS sm, sum(m * m) OVER win AS sq
  FROM w
  WINDOW win AS (PARTITION BY symbol ORDER BY event_ts
                 RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND CURRENT ROW)
), d AS (
  SELECT *, n * sq - sm * sm AS spread, n * m - sm AS off FROM s
)
SELECT kafka_partition, msg_offset, symbol, price, event_ts,
  CAST(sm AS DOUBLE) / n / 1e6 AS average_price,
  sqrt(CAST(spread AS DOUBLE)) / n / 1e6 AS std_dev,
  CASE WHEN spread > 2500000000 * n * n
       THEN CAST(off AS DOUBLE) / sqrt(CAST(spread AS DOUBLE)) ELSE 0.0 END AS z_score,
  (spread > 2500000000 * n * n) AND (off * off > 9 * spread) AS is_anomaly,
  n AS window_count
FROM d
"""

ROLLING_ANOMALIES_SQL = f"""
SELECT kafka_partition, msg_offset, symbol, price, event_ts, average_price, std_dev,
       z_score, window_count
FROM ({ROLLING_PRICE_STATS_SQL}) WHERE is_anomaly
"""

QUARANTINE_SQL = f"""
SELECT d.kafka_partition, d.msg_offset, d.broker_ts, d.reject_reason
FROM ({DECODED_TICKS_SQL}) d WHERE d.reject_reason IS NOT NULL
"""

LANDED_COPIES_SQL = """
SELECT msg_offset, kafka_partition, any_value(msg_key) AS msg_key, any_value(value) AS value,
       any_value(broker_ts) AS broker_ts, count(*) AS copies
FROM tick_messages GROUP BY kafka_partition, msg_offset
"""

BACKLOG_SCORES_SQL = f"""
WITH decoded AS ({DECODED_TICKS_SQL}),
w AS (
  SELECT kafka_partition, msg_offset, symbol, price, event_ts,
         CAST(round(price * 1000000) AS HUGEINT) AS m
  FROM decoded WHERE reject_reason IS NULL
), a AS (
  SELECT symbol, max(event_ts) AS anchor FROM w GROUP BY symbol
), h AS (
  SELECT w.symbol, count(*) AS n, sum(m) AS sm, sum(m * m) AS sq
  FROM w JOIN a USING (symbol)
  WHERE w.event_ts >= a.anchor - INTERVAL 300 SECONDS GROUP BY w.symbol
), d AS (
  SELECT w.*, n, sm, n * sq - sm * sm AS spread, n * m - sm AS off
  FROM w JOIN h USING (symbol)
)
SELECT kafka_partition, msg_offset, symbol, price, event_ts,
  CAST(sm AS DOUBLE) / n / 1e6 AS average_price,
  sqrt(CAST(spread AS DOUBLE)) / n / 1e6 AS std_dev,
  CASE WHEN spread > 2500000000 * n * n
       THEN CAST(off AS DOUBLE) / sqrt(CAST(spread AS DOUBLE)) ELSE 0.0 END AS z_score,
  (spread > 2500000000 * n * n) AND (off * off > 9 * spread) AS is_anomaly,
  n AS window_count
FROM d
"""

# Valid ticks with their micro-batch (2 s of broker time) and exact price units.
BATCHED_TICKS_SQL = f"""
SELECT kafka_partition, msg_offset, symbol, price, event_ts, broker_ts,
       CAST(floor(epoch_us(broker_ts) / 2000000) AS BIGINT) AS batch_id,
       CAST(round(price * 1000000) AS HUGEINT) AS m
FROM ({DECODED_TICKS_SQL}) WHERE reject_reason IS NULL
"""

# Per symbol and batch: the anchor (latest event time so far) and the kept history H.
BATCH_HISTORY_SQL = f"""
WITH v AS ({BATCHED_TICKS_SQL}),
sb AS (SELECT symbol, batch_id, max(event_ts) AS bmax, count(*) AS new_ticks
       FROM v GROUP BY symbol, batch_id),
anch AS (SELECT symbol, batch_id, new_ticks,
                max(bmax) OVER (PARTITION BY symbol ORDER BY batch_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
         FROM sb)
SELECT a.symbol, a.batch_id, a.anchor, a.new_ticks, count(*) AS n, sum(v.m) AS sm,
       sum(v.m * v.m) AS sq
FROM anch a JOIN v ON v.symbol = a.symbol AND v.batch_id <= a.batch_id
                   AND v.event_ts >= a.anchor - INTERVAL 300 SECONDS
GROUP BY a.symbol, a.batch_id, a.anchor, a.new_ticks
"""

MICROBATCH_SCORES_SQL = f"""
WITH v AS ({BATCHED_TICKS_SQL}), h AS ({BATCH_HISTORY_SQL}),
d AS (
  SELECT v.*, h.n, h.sm, h.n * h.sq - h.sm * h.sm AS spread, h.n * v.m - h.sm AS off
  FROM v JOIN h ON v.symbol = h.symbol AND v.batch_id = h.batch_id
)
SELECT kafka_partition, msg_offset, batch_id, symbol, price, event_ts,
  CAST(sm AS DOUBLE) / n / 1e6 AS average_price,
  sqrt(CAST(spread AS DOUBLE)) / n / 1e6 AS std_dev,
  CASE WHEN spread > 2500000000 * n * n
       THEN CAST(off AS DOUBLE) / sqrt(CAST(spread AS DOUBLE)) ELSE 0.0 END AS z_score,
  (spread > 2500000000 * n * n) AND (off * off > 9 * spread) AS is_anomaly,
  n AS window_count
FROM d
"""

SYMBOL_HISTORY_SIZES_SQL = f"""
SELECT symbol, batch_id, anchor AS anchor_ts, n AS history_size, new_ticks
FROM ({BATCH_HISTORY_SQL})
"""

LATE_TICKS_SQL = f"""
WITH v AS ({BATCHED_TICKS_SQL}),
b AS (SELECT batch_id, max(event_ts) AS bmax FROM v GROUP BY batch_id),
w AS (SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) - INTERVAL 10 MINUTES AS watermark_ts
      FROM b)
SELECT v.kafka_partition, v.msg_offset, v.symbol, v.event_ts, v.broker_ts, w.watermark_ts,
       (epoch_us(w.watermark_ts) + 600000000 - epoch_us(v.event_ts)) / 1e6 AS lateness_s
FROM v JOIN w USING (batch_id)
WHERE w.watermark_ts IS NOT NULL AND v.event_ts < w.watermark_ts
"""

# Exact distinct counts: an acceptable answer for the estimate, and its yardstick.
HOURLY_ACTIVE_SYMBOLS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS event_hour, count(DISTINCT symbol) AS approx_symbols,
       count(*) AS tick_count
FROM ({DECODED_TICKS_SQL}) WHERE reject_reason IS NULL GROUP BY 1
"""

REJECT_SUMMARY_SQL = f"""
SELECT date_trunc('hour', broker_ts) AS broker_hour, reject_reason, count(*) AS records
FROM ({DECODED_TICKS_SQL}) WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

SYMBOL_ANOMALY_RATES_SQL = f"""
SELECT symbol, count(*) AS ticks, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate
FROM ({MICROBATCH_SCORES_SQL}) GROUP BY symbol
"""

PRICE_BARS_SQL = f"""
WITH sent AS (
  SELECT symbol, price, event_ts,
         min(struct_pack(b := broker_ts, p := kafka_partition, o := msg_offset)) AS arrival
  FROM ({DECODED_TICKS_SQL}) WHERE reject_reason IS NULL GROUP BY symbol, price, event_ts
), bars AS (
  SELECT symbol, date_trunc('minute', event_ts) AS minute,
         first(price ORDER BY event_ts, arrival) AS open_price, max(price) AS high_price,
         min(price) AS low_price, last(price ORDER BY event_ts, arrival) AS close_price,
         count(*) AS tick_count
  FROM sent GROUP BY 1, 2
)
SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY minute) AS price_change
FROM bars
"""

DELIVERY_AUDIT_SQL = f"""
WITH w AS (
  SELECT t.kafka_partition, t.msg_offset, any_value(t.symbol) AS symbol,
         any_value(t.broker_ts) AS broker_ts, count(w.file_no) AS writes,
         count(*) FILTER (WHERE w.committed) AS committed_writes
  FROM ({DECODED_TICKS_SQL}) t LEFT JOIN tick_writes w USING (kafka_partition, msg_offset)
  WHERE t.reject_reason IS NULL GROUP BY 1, 2
)
SELECT kafka_partition, msg_offset, symbol, broker_ts, committed_writes,
       CASE WHEN committed_writes > 1 THEN 'repeated' WHEN writes > 0 THEN 'uncommitted'
            ELSE 'lost' END AS status
FROM w WHERE committed_writes <> 1
"""

ALERT_LATENCY_SQL = f"""
WITH a AS (
  SELECT s.kafka_partition, s.msg_offset, s.symbol, s.event_ts, t.broker_ts,
         (SELECT min(w.written_at) FROM tick_writes w
          WHERE w.committed AND w.kafka_partition = s.kafka_partition AND w.msg_offset = s.msg_offset)
           AS written_at
  FROM ({MICROBATCH_SCORES_SQL}) s
  JOIN ({DECODED_TICKS_SQL}) t USING (kafka_partition, msg_offset)
  WHERE s.is_anomaly
)
SELECT *, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS to_broker_s,
       (epoch_us(written_at) - epoch_us(broker_ts)) / 1e6 AS to_file_s,
       (epoch_us(written_at) - epoch_us(event_ts)) / 1e6 AS total_s
FROM a
"""
