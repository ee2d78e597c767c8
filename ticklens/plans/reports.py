"""Report jobs over the result store (listing plus parsed lines) and watchlists.

Every job reads the committed data files of the store, parses the lines into
the loaded set L and derives one report. The SQL constants state the same
results for DuckDB over the same tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..session import fresh_dir, materialize, use_utc
from ..sources import history, result_store, tables


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    files = result_store.data_files(tables.result_files(spark, data_dir))
    return reports.loaded_set(result_store.rows_of(files, tables.result_rows(spark, data_dir)))


def _recent(spark: SparkSession, data_dir: str, minutes: float) -> DataFrame:
    return reports.recent_range(_loaded(spark, data_dir), minutes)


def scan_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed scored row, with parsed time and flag and minutes since the first row."""
    return _loaded(spark, data_dir).select(*reports.LOADED_COLUMNS)


def recent_result_files(spark: SparkSession, data_dir: str, now: datetime | None = None,
                        max_age_s: float = 1800, max_files: int = 500) -> DataFrame:
    """The data files a refresh reads: modified in the last 30 minutes, at most the 500 newest."""
    use_utc(spark)
    return result_store.recent_files(tables.result_files(spark, data_dir), now, max_age_s,
                                     max_files)


def load_result_set(spark: SparkSession, data_dir: str, now: datetime | None = None,
                    max_age_s: float = 1800, max_files: int = 500) -> DataFrame:
    """The report loader: rows of the recent files only, cleaned, with minutes elapsed."""
    recent = recent_result_files(spark, data_dir, now, max_age_s, max_files)
    lines = result_store.rows_of(recent, tables.result_rows(spark, data_dir))
    return reports.loaded_set(lines).select(*reports.LOADED_COLUMNS)


def dashboard_kpis(spark: SparkSession, data_dir: str, minutes: float = 3) -> DataFrame:
    """Rows loaded, active symbols, mean recent price and de-duplicated anomaly count."""
    return reports.headline_figures(_loaded(spark, data_dir), minutes)


def available_symbols(spark: SparkSession, data_dir: str, minutes: float = 3) -> DataFrame:
    """The sorted symbols of the recent range."""
    return reports.available_symbols(_recent(spark, data_dir, minutes))


def _lists(spark: SparkSession, data_dir: str, recent: DataFrame) -> DataFrame:
    return reports.resolve_watchlists(tables.watch_picks(spark, data_dir),
                                      reports.available_symbols(recent))


def resolve_watchlists(spark: SparkSession, data_dir: str, minutes: float = 3) -> DataFrame:
    """Each viewer's watchlist resolved against the symbols available now."""
    return _lists(spark, data_dir, _recent(spark, data_dir, minutes))


def watchlist_board(spark: SparkSession, data_dir: str, minutes: float = 3) -> DataFrame:
    """Per viewer and watched symbol: first and latest recent price, change and direction."""
    recent = _recent(spark, data_dir, minutes)
    return reports.watchlist_board(recent, _lists(spark, data_dir, recent))


def price_trend_series(spark: SparkSession, data_dir: str, minutes: float = 3) -> DataFrame:
    """Per viewer, the recent price points of the first five watched symbols."""
    recent = _recent(spark, data_dir, minutes)
    return reports.trend_series(recent, _lists(spark, data_dir, recent))


def symbol_stats(spark: SparkSession, data_dir: str, minutes: float = 3) -> DataFrame:
    """Per symbol price statistics over the recent range."""
    return reports.symbol_stats(_recent(spark, data_dir, minutes))


def symbol_stats_top(spark: SparkSession, data_dir: str, minutes: float = 3,
                     k: int = 15) -> DataFrame:
    """The fifteen most-traded recent symbols with their statistics."""
    return reports.top_symbols(symbol_stats(spark, data_dir, minutes), k)


def dedup_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest flagged row per symbol and minute, over everything loaded."""
    return reports.dedup_anomalies(_loaded(spark, data_dir))


def latest_anomalies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty newest de-duplicated anomalies."""
    return reports.latest_anomalies(dedup_anomalies(spark, data_dir), k)


def active_alert(spark: SparkSession, data_dir: str, now: datetime | Column | None = None,
                 max_age_s: float = 300) -> DataFrame:
    """The banner alert, shown while the newest anomaly is under five minutes old.

    ``now`` defaults to the newest loaded row's time (the data's own clock).
    """
    loaded = _loaded(spark, data_dir)
    if now is None:
        now = loaded.agg(F.max("ts")).scalar()
    latest = reports.latest_anomalies(reports.dedup_anomalies(loaded))
    return reports.active_alert(latest, now, max_age_s)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text for the alert list."""
    return reports.report_labels(latest_anomalies(spark, data_dir))


def duplicate_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored ticks written to the store more than once."""
    return reports.duplicate_rows(_loaded(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str, now: datetime | None = None,
                      minutes: float = 3, out_dir: str | None = None) -> DataFrame:
    """One refresh of the whole report: reload the recent files once, derive every view.

    The loaded set is written once with a reliable checkpoint and every view
    reads it from there. With ``out_dir`` each view is also written as a
    Parquet table. Returns one row per view with its row count.
    """
    use_utc(spark)
    loaded = load_result_set(spark, data_dir, now)
    loaded = materialize(loaded)
    views = reports.refresh_views(loaded, tables.watch_picks(spark, data_dir), minutes)
    if out_dir:
        for name, view in views.items():
            view.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    counts = [view.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("view"), "row_count") for name, view in views.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def compact_result_store(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Take the committed result files that are new into one typed history without repeated rows.

    Run it again with the same ``history_dir`` to add later files; by default
    a new history is begun on shared storage.
    """
    use_utc(spark)
    files = result_store.data_files(tables.result_files(spark, data_dir))
    return history.compact(files, tables.result_rows(spark, data_dir),
                           history_dir or fresh_dir(spark, "history"))


# --- Equivalent SQL (DuckDB) ------------------------------------------------

# Rows of the recent files (store clock as above), cleaned as in the loaded set.
def _recent_lines_sql() -> str:
    return LOADED_SET_SQL.replace(
        "FROM result_rows r JOIN data USING (file_id)",
        f"FROM result_rows r JOIN (SELECT file_id FROM ({RECENT_RESULT_FILES_SQL})) USING (file_id)")


# The loaded set L: committed data files, parsed time and flag, minutes elapsed.
LOADED_SET_SQL = r"""
WITH files AS (
  SELECT file_id, regexp_extract(file_path, '[^/]*$') AS name FROM result_files WHERE committed
), data AS (
  SELECT file_id FROM files
  WHERE suffix(name, '.csv') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
), parsed AS (
  SELECT r.file_id, r.line_no, r.symbol, r.price,
    CASE WHEN regexp_matches(r.timestamp,
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
      THEN try_strptime(substr(r.timestamp, 1, 10) || ' ' || substr(r.timestamp, 12, 8) || '.'
             || rpad(substr(regexp_extract(r.timestamp, '\.(\d+)', 1), 1, 6), 6, '0'),
             '%Y-%m-%d %H:%M:%S.%f') END AS ts,
    r.average_price, r.std_dev, r.z_score,
    coalesce(lower(r.is_anomaly) = 'true', false) AS is_anomaly
  FROM result_rows r JOIN data USING (file_id)
)
SELECT file_id, line_no, symbol, price, ts, average_price, std_dev, z_score, is_anomaly,
       (epoch_us(ts) - min(epoch_us(ts)) OVER ()) / 60000000.0 AS minutes_elapsed
FROM parsed WHERE ts IS NOT NULL
"""

RECENT_RANGE_SQL = f"""
SELECT * FROM ({LOADED_SET_SQL})
WHERE ts >= (SELECT max(ts) FROM ({LOADED_SET_SQL})) - INTERVAL 3 MINUTES
"""

DEDUP_ANOMALIES_SQL = f"""
SELECT symbol, minute, ts, price, z_score, file_id, line_no FROM (
  SELECT *, date_trunc('minute', ts) AS minute,
         row_number() OVER (PARTITION BY symbol, date_trunc('minute', ts)
                            ORDER BY ts, file_id, line_no) AS rn
  FROM ({LOADED_SET_SQL}) WHERE is_anomaly
) WHERE rn = 1
"""

LATEST_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, symbol ASC NULLS LAST, file_id, line_no)
            AS INTEGER) AS rank, symbol, ts, price, z_score
FROM ({DEDUP_ANOMALIES_SQL})
ORDER BY ts DESC, symbol ASC NULLS LAST, file_id, line_no LIMIT 20
"""

DASHBOARD_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM ({LOADED_SET_SQL})) AS total_records,
       (SELECT count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END)
          FROM ({LOADED_SET_SQL})) AS active_symbols,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(price) END
          FROM ({RECENT_RANGE_SQL})) AS mean_price,
       (SELECT count(*) FROM ({DEDUP_ANOMALIES_SQL})) AS anomaly_count
"""

AVAILABLE_SYMBOLS_SQL = f"""
SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position
FROM (SELECT DISTINCT symbol FROM ({RECENT_RANGE_SQL}) WHERE symbol IS NOT NULL)
"""

RESOLVED_WATCHLISTS_SQL = f"""
WITH avail AS ({AVAILABLE_SYMBOLS_SQL}),
wanted AS (SELECT viewer_id, symbol, min(position) AS wanted_at FROM watch_picks
           WHERE symbol IS NOT NULL GROUP BY viewer_id, symbol),
matched AS (SELECT w.* FROM wanted w WHERE symbol IN (SELECT symbol FROM avail)),
viewers AS (SELECT DISTINCT viewer_id FROM watch_picks)
SELECT viewer_id, CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY wanted_at) AS INTEGER)
       AS position, symbol, false AS from_fallback
FROM matched
UNION ALL
SELECT v.viewer_id, a.position, a.symbol, true AS from_fallback
FROM viewers v, avail a
WHERE a.position <= 5 AND v.viewer_id NOT IN (SELECT viewer_id FROM matched)
"""

WATCHLIST_BOARD_SQL = f"""
WITH r AS ({RECENT_RANGE_SQL}),
p AS (SELECT symbol, arg_min(price, (ts, file_id, line_no)) AS first_price,
             arg_max(price, (ts, file_id, line_no)) AS latest_price
      FROM r WHERE price IS NOT NULL GROUP BY symbol),
j AS (SELECT l.viewer_id, l.position, l.symbol, p.first_price, p.latest_price
      FROM ({RESOLVED_WATCHLISTS_SQL}) l LEFT JOIN p USING (symbol)),
c AS (SELECT *, CASE WHEN first_price IS NULL OR latest_price IS NULL THEN 0.0
                     WHEN first_price = 0 THEN CASE WHEN latest_price = 0 THEN 0.0
                          WHEN latest_price > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END
                     ELSE (latest_price - first_price) / first_price * 100 END AS pct_change
      FROM j)
SELECT viewer_id, position, symbol, first_price, latest_price, pct_change,
       CASE WHEN pct_change >= 0 THEN 'up' ELSE 'down' END AS direction
FROM c
"""

PRICE_TREND_SERIES_SQL = f"""
WITH r AS ({RECENT_RANGE_SQL}),
n AS (SELECT symbol FROM r GROUP BY symbol HAVING count(*) >= 2),
l AS (SELECT * FROM ({RESOLVED_WATCHLISTS_SQL}) WHERE position <= 5
      AND symbol IN (SELECT symbol FROM n))
SELECT l.viewer_id, l.symbol, r.file_id, r.line_no, r.minutes_elapsed, r.price
FROM l JOIN r USING (symbol)
"""

def round2_sql(expr: str) -> str:
    """Half away from zero on the value's shortest decimal text, as Spark rounds."""
    return (f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} ELSE CAST(round(CAST(CAST("
            f"{expr} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END")


# The mean is rounded from its exact value: sum of prices in 1e-10 units over the count.
SYMBOL_STATS_SQL = f"""
SELECT symbol, {round2_sql("latest")} AS latest, {round2_sql("min_price")} AS min_price,
  {round2_sql("max_price")} AS max_price,
  CASE WHEN odd > 0 THEN {round2_sql("mean_price")}
       WHEN price_count = 0 THEN NULL
       ELSE sign(sx) * ((2 * abs(sx) + price_count * 100000000)
                        // (2 * price_count * 100000000)) / 100.0 END AS mean_price,
  {round2_sql("std_dev")} AS std_dev, price_count
FROM (
  SELECT symbol,
    arg_max(price, (ts, file_id, line_no)) FILTER (WHERE price IS NOT NULL) AS latest,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
    sum(CAST(round(CAST(price AS DECIMAL(38, 10)) * 10000000000) AS HUGEINT))
      FILTER (WHERE NOT (isnan(price) OR isinf(price))) AS sx,
    count(*) FILTER (WHERE isnan(price) OR isinf(price)) AS odd,
    stddev_samp(price) AS std_dev, count(price) AS price_count
  FROM ({RECENT_RANGE_SQL}) WHERE symbol IS NOT NULL GROUP BY symbol
)
"""

SYMBOL_STATS_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price_count DESC, symbol) AS INTEGER) AS rank, *
FROM ({SYMBOL_STATS_SQL}) ORDER BY price_count DESC, symbol LIMIT 15
"""

DUPLICATE_RESULT_ROWS_SQL = f"""
SELECT arg_min(file_id, (file_id, line_no)) AS first_file_id,
       arg_min(line_no, (file_id, line_no)) AS first_line_no, symbol, ts, price,
       count(*) AS copies
FROM ({LOADED_SET_SQL})
GROUP BY symbol, price, ts, average_price, std_dev, z_score, is_anomaly
HAVING count(*) >= 2
"""

RECENT_RESULT_FILES_SQL = r"""
WITH files AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM result_files WHERE committed
), data AS (
  SELECT * FROM files
  WHERE suffix(name, '.csv') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
)
SELECT file_id, file_path, modified_at,
       CAST(row_number() OVER (ORDER BY modified_at DESC, file_id) AS INTEGER) AS recency_rank
FROM data
WHERE modified_at > (SELECT max(modified_at) FROM data
                     WHERE batch_id = (SELECT max(batch_id) FROM data)) - INTERVAL 1800 SECONDS
ORDER BY modified_at DESC, file_id LIMIT 500
"""

LOAD_RESULT_SET_SQL = _recent_lines_sql()

ACTIVE_ALERT_SQL = f"""
SELECT symbol, ts, price, z_score,
       (epoch_us((SELECT max(ts) FROM ({LOADED_SET_SQL}))) - epoch_us(ts)) / 1e6 AS age_s
FROM ({LATEST_ANOMALIES_SQL})
WHERE rank = 1
  AND epoch_us((SELECT max(ts) FROM ({LOADED_SET_SQL}))) - epoch_us(ts) < 300000000
"""

REPORT_LABELS_SQL = f"""
SELECT rank, substr(symbol, 1, 2) AS badge, '$' || printf('%.2f', {round2_sql("price")}) AS price_text,
       CASE WHEN z_score IS NOT NULL THEN printf('%.2f', {round2_sql("z_score")}) END AS z_text,
       strftime(ts, '%H:%M:%S') AS time_text, strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime_text
FROM ({LATEST_ANOMALIES_SQL})
"""

RESULT_HISTORY_SQL = f"""
SELECT file_id, line_no, symbol, price, ts, average_price, std_dev, z_score, is_anomaly,
       date_trunc('hour', ts) AS hour
FROM ({LOADED_SET_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, price, ts, average_price, std_dev, z_score, is_anomaly
                           ORDER BY file_id, line_no) = 1
"""
