"""Jobs over the price file: shard planning, spike injection and the tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed
from ..session import fresh_dir, use_utc
from ..sources import tables
from ..sources.price_file import read_price_csv
from ..sources.topic import publish_kafka


def assign_symbol_shards(spark: SparkSession, data_dir: str, total: int = 3) -> DataFrame:
    """Which feed replica sends which symbol (three replicas by default)."""
    use_utc(spark)
    return feed.assign_shards(tables.quotes(spark, data_dir), total)


def shard_sizes(spark: SparkSession, data_dir: str, total: int = 3) -> DataFrame:
    """Symbols and rows per feed shard."""
    use_utc(spark)
    return feed.shard_sizes(tables.quotes(spark, data_dir), total)


def inject_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A labelled copy of the price file with every 900th price multiplied by five."""
    use_utc(spark)
    return feed.inject_spikes(tables.quotes(spark, data_dir))


def feed_publish_ticks(spark: SparkSession, data_dir: str, total: int = 1, shard_index: int = 1,
                       servers: str | None = None, topic: str = "ticks",
                       out_dir: str | None = None, price_file: str | None = None) -> DataFrame:
    """Replay the price file as a tick feed and publish it.

    Prices come from the headered CSV ``price_file`` if one is given, and else
    from the folder's price table.
    The sent rows, with their injection labels and payloads, are written once
    as a table; the topic messages are then published from that table, to
    Kafka when ``servers`` is given and otherwise as a file-backed topic
    beside it. Returns the written rows.
    """
    use_utc(spark)
    out_dir = out_dir or fresh_dir(spark, "feed")
    quotes = read_price_csv(spark, price_file) if price_file else tables.quotes(spark, data_dir)
    sent = feed.build_feed(quotes, total=total, shard_index=shard_index)
    sent.write.mode("errorifexists").parquet(f"{out_dir}/sent")
    written = spark.read.parquet(f"{out_dir}/sent")
    messages = written.select(F.col("payload").alias("value"))
    if servers:
        publish_kafka(messages, servers, topic)
    else:
        (messages.select(F.lit(None).cast("binary").alias("key"), "value")
         .write.mode("errorifexists").parquet(f"{out_dir}/topic"))
    return written


# --- Equivalent SQL (DuckDB) ------------------------------------------------

SYMBOL_SHARDS_SQL = """
SELECT symbol, CAST(rn - 1 AS BIGINT) AS symbol_rank, CAST((rn - 1) % 3 + 1 AS INTEGER) AS shard
FROM (SELECT symbol, row_number() OVER (ORDER BY symbol) AS rn
      FROM (SELECT DISTINCT symbol FROM quote_rows WHERE symbol IS NOT NULL))
"""

SHARD_SIZES_SQL = f"""
WITH s AS ({SYMBOL_SHARDS_SQL}),
r AS (SELECT symbol, count(*) AS n FROM quote_rows WHERE symbol IS NOT NULL GROUP BY symbol),
g AS (SELECT shard, count(*) AS symbol_count, sum(n) AS row_count FROM s JOIN r USING (symbol)
      GROUP BY shard)
SELECT CAST(k.shard AS INTEGER) AS shard, coalesce(g.symbol_count, 0) AS symbol_count,
       CAST(coalesce(g.row_count, 0) AS BIGINT) AS row_count
FROM (SELECT range + 1 AS shard FROM range(3)) k LEFT JOIN g ON g.shard = k.shard
"""

INJECTED_SPIKES_SQL = """
WITH q AS (
  SELECT row_seq, symbol, price AS original_price,
         row_seq > 0 AND row_seq % 900 = 0 AS is_injected,
         CASE WHEN row_seq > 0 AND row_seq % 900 = 0 AND isfinite(price)
              THEN CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(30, 12)) * 5 AS DOUBLE) ELSE price END AS p
  FROM quote_rows
)
SELECT row_seq, symbol, original_price,
       CASE WHEN isnan(p) OR isinf(p) THEN p
            ELSE CAST(round(CAST(CAST(p AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS price,
       is_injected
FROM q
"""
