"""Report operators over the scored result rows.

``loaded_set`` turns stored lines into the cleaned row set L (parsed time
and flag, minutes since the first row). The reports derive from L:

* the recent range R: rows within N minutes of L's newest time,
* headline figures, available symbols, resolved watchlists, watchlist
  changes, trend series and per-symbol statistics over R,
* the de-duplicated anomaly feed over all of L, its newest entries, the
  banner alert and display labels.

Rows order by (ts, file_id, line_no) wherever "first" or "latest" matters.
Global figures (newest time, earliest time) are scalar subqueries, computed
once and handed to every task, never joined row by row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import direction, pct_change, round_half_away
from ..functions.times import minute_of, parse_flag, parse_stored_time, seconds_between
from .events import keep_rows
from .ranking import positions

LOADED_COLUMNS = ["file_id", "line_no", "symbol", "price", "ts", "average_price", "std_dev",
                  "z_score", "is_anomaly", "minutes_elapsed"]
DEFAULT_RECENT_MINUTES = 3


def loaded_set(lines: DataFrame) -> DataFrame:
    """Parse stored lines: drop rows whose time does not parse, read the flag,
    and add minutes since the earliest kept row."""
    parsed = lines.select(
        "file_id", "line_no", "symbol", "price", parse_stored_time(F.col("timestamp")).alias("ts"),
        "average_price", "std_dev", "z_score", parse_flag(F.col("is_anomaly")).alias("is_anomaly"))
    return with_minutes(keep_rows(parsed, F.col("ts").isNotNull()))


def with_minutes(rows: DataFrame) -> DataFrame:
    """Add the minutes since the earliest row."""
    first_us = rows.agg(F.min(F.unix_micros("ts"))).scalar()
    return rows.withColumn("minutes_elapsed", (F.unix_micros("ts") - first_us) / F.lit(60_000_000.0))


def order_by_time(rows: DataFrame) -> DataFrame:
    """Ascending time order (ties by file and line), for output only."""
    return rows.orderBy("ts", "file_id", "line_no")


def filter_symbols(rows: DataFrame, symbols: list[str] | DataFrame) -> DataFrame:
    """Rows of the given symbols: a list literal, or a DataFrame with a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return rows.where(F.col("symbol").isin(list(symbols)))


def recent_range(loaded: DataFrame, minutes: float = DEFAULT_RECENT_MINUTES) -> DataFrame:
    """Rows within ``minutes`` (inclusive) of the newest row of any symbol."""
    newest_us = loaded.agg(F.max(F.unix_micros("ts"))).scalar()
    return loaded.where(F.unix_micros("ts") >= newest_us - F.lit(int(minutes * 60_000_000)))


def _order_key() -> Column:
    return F.struct("ts", "file_id", "line_no")


def dedup_anomalies(loaded: DataFrame) -> DataFrame:
    """The earliest flagged row per symbol and calendar minute (null symbol is a group).

    A grouped minimum of (ts, file_id, line_no, ...) combined map-side; no
    sort of the anomaly set is needed.
    """
    flagged = loaded.where("is_anomaly").withColumn("minute", minute_of(F.col("ts")))
    first = F.min(F.struct("ts", "file_id", "line_no", "price", "z_score")).alias("_first")
    return (flagged.groupBy("symbol", "minute").agg(first)
            .select("symbol", "minute", "_first.ts", "_first.price", "_first.z_score",
                    "_first.file_id", "_first.line_no"))


def latest_anomalies(deduped: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest de-duplicated anomalies; rank 1 is the newest."""
    order = [F.desc("ts"), F.asc_nulls_last("symbol"), F.asc("file_id"), F.asc("line_no")]
    top = deduped.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "symbol", "ts", "price", "z_score")


def active_alert(latest: DataFrame, now: datetime | Column, max_age_s: float = 300) -> DataFrame:
    """The newest anomaly while it is under ``max_age_s`` old (future times pass)."""
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    age = seconds_between(now_col, F.col("ts"))
    return (latest.where(F.col("rank") == 1)
            .select("symbol", "ts", "price", "z_score", age.alias("age_s"))
            .where(F.col("age_s") < F.lit(float(max_age_s))))


def report_labels(latest: DataFrame) -> DataFrame:
    """Display text for the alert list: badge, dollar price, z-score and UTC times."""
    price_text = F.when(F.col("price").isNotNull(), F.concat(
        F.lit("$"), F.format_string("%.2f", round_half_away(F.col("price"), 2))))
    z_text = F.when(F.col("z_score").isNotNull(),
                    F.format_string("%.2f", round_half_away(F.col("z_score"), 2)))
    return latest.select(
        "rank", F.substring("symbol", 1, 2).alias("badge"), price_text.alias("price_text"),
        z_text.alias("z_text"), F.date_format("ts", "HH:mm:ss").alias("time_text"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("datetime_text"))


def headline_labels(figures: DataFrame) -> DataFrame:
    """Display text for the headline figures: grouped counts and a dollar mean."""
    return figures.select(
        F.format_number("total_records", 0).alias("total_records_text"),
        F.format_number("active_symbols", 0).alias("active_symbols_text"),
        F.concat(F.lit("$"), F.format_string("%.2f", round_half_away(F.col("mean_price"), 2)))
        .alias("mean_price_text"),
        F.format_number("anomaly_count", 0).alias("anomaly_count_text"))


def headline_figures(loaded: DataFrame, minutes: float = DEFAULT_RECENT_MINUTES) -> DataFrame:
    """Rows loaded, distinct symbols (null counts once), mean recent price, anomaly count."""
    newest_us = loaded.agg(F.max(F.unix_micros("ts"))).scalar()
    in_recent = F.unix_micros("ts") >= newest_us - F.lit(int(minutes * 60_000_000))
    totals = loaded.agg(
        F.count(F.lit(1)).alias("total_records"),
        (F.count_distinct("symbol") + F.max(F.col("symbol").isNull().cast("int")))
        .alias("active_symbols"),
        F.count(F.when(in_recent, F.lit(1))).alias("_recent_rows"),
        F.avg(F.when(in_recent, F.col("price"))).alias("_recent_mean"))
    anomaly_count = dedup_anomalies(loaded).agg(F.count(F.lit(1))).scalar()
    return totals.select(
        "total_records", F.coalesce("active_symbols", F.lit(0)).cast("long").alias("active_symbols"),
        F.when(F.col("_recent_rows") == 0, F.lit(0.0)).otherwise(F.col("_recent_mean"))
        .alias("mean_price"), anomaly_count.alias("anomaly_count"))


def available_symbols(recent: DataFrame) -> DataFrame:
    """Distinct non-null symbols of the recent range with their 1-based sorted position."""
    distinct = recent.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return positions(distinct, "symbol").select("symbol", F.col("position").cast("int"))


def resolve_watchlists(picks: DataFrame, available: DataFrame, fallback: int = 5) -> DataFrame:
    """Each viewer's wanted tickers that are available, in wanted order; if none is,
    the first ``fallback`` available symbols. Viewers get nothing when nothing is available."""
    wanted = (picks.where(F.col("symbol").isNotNull())
              .groupBy("viewer_id", "symbol").agg(F.min("position").alias("_wanted_at")))
    matched = wanted.join(available.select("symbol"), "symbol", "left_semi")
    by_viewer = Window.partitionBy("viewer_id").orderBy("_wanted_at")
    chosen = matched.select("viewer_id", F.row_number().over(by_viewer).cast("int").alias("position"),
                            "symbol", F.lit(False).alias("from_fallback"))
    viewers = picks.select("viewer_id").distinct()
    unmatched = viewers.join(matched.select("viewer_id").distinct(), "viewer_id", "left_anti")
    # At most ``fallback`` entries, handed to every task as one scalar array.
    first_few = (available.where(F.col("position") <= fallback)
                 .agg(F.array_sort(F.collect_list(F.struct("position", "symbol")))).scalar())
    fallen_back = (unmatched.select("viewer_id", F.explode(first_few).alias("_pick"))
                   .select("viewer_id", F.col("_pick.position").cast("int").alias("position"),
                           F.col("_pick.symbol").alias("symbol"),
                           F.lit(True).alias("from_fallback")))
    return chosen.unionByName(fallen_back)


def first_and_latest(recent: DataFrame) -> DataFrame:
    """Per symbol: price of its earliest and latest recent rows with a price."""
    key = F.when(F.col("price").isNotNull(), _order_key())
    return recent.groupBy("symbol").agg(F.min_by("price", key).alias("first_price"),
                                        F.max_by("price", key).alias("latest_price"))


def watchlist_board(recent: DataFrame, lists: DataFrame) -> DataFrame:
    """Per viewer and resolved symbol: first and latest price, percent change, direction."""
    prices = first_and_latest(recent.where(F.col("symbol").isNotNull()))
    joined = lists.join(prices, "symbol", "left")
    pct = pct_change(F.col("first_price"), F.col("latest_price"))
    return joined.select("viewer_id", "position", "symbol", "first_price", "latest_price",
                         pct.alias("pct_change"), direction(pct).alias("direction"))


def trend_series(recent: DataFrame, lists: DataFrame, max_symbols: int = 5,
                 min_points: int = 2) -> DataFrame:
    """Chart points per viewer: rows of the first ``max_symbols`` watched symbols that
    have at least ``min_points`` recent rows."""
    counts = recent.groupBy("symbol").agg(F.count(F.lit(1)).alias("_points"))
    charted = (lists.where(F.col("position") <= max_symbols)
               .join(counts.where(F.col("_points") >= min_points), "symbol", "left_semi"))
    return (charted.select("viewer_id", "symbol").join(recent, "symbol")
            .select("viewer_id", "symbol", "file_id", "line_no", "minutes_elapsed", "price"))


def symbol_stats(recent: DataFrame, rounded: bool = True) -> DataFrame:
    """Per non-null symbol over its non-null recent prices: latest, min, max, mean, sample
    deviation (null under two prices) and count; to 2 decimals unless ``rounded`` is off."""
    key = F.when(F.col("price").isNotNull(), _order_key())
    exact = F.col("price").try_cast("decimal(38,10)")
    stats = (recent.where(F.col("symbol").isNotNull()).groupBy("symbol")
             .agg(F.max_by("price", key).alias("latest"), F.min("price").alias("min_price"),
                  F.max("price").alias("max_price"), F.avg("price").alias("_mean"),
                  # The mean of decimal prices is exact, so a mean that is exactly a
                  # half cent rounds away from zero whatever the summation order.
                  F.avg(exact).alias("_exact_mean"),
                  F.count(F.when(exact.isNull() & F.col("price").isNotNull(), 1)).alias("_odd"),
                  F.stddev_samp("price").alias("std_dev"), F.count("price").alias("price_count")))
    if not rounded:
        return stats.select("symbol", "latest", "min_price", "max_price", F.col("_mean").alias("mean_price"), "std_dev",
                            "price_count")
    mean = (F.when(F.col("_odd") > 0, round_half_away("_mean", 2))
            .otherwise(F.round("_exact_mean", 2).cast("double")))
    return stats.select("symbol", *[round_half_away(c, 2).alias(c) for c in
                                    ("latest", "min_price", "max_price")],
                        mean.alias("mean_price"), round_half_away("std_dev", 2).alias("std_dev"),
                        "price_count")


def top_symbols(stats: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` symbols with the most prices (ties by symbol); rank 1 is the highest."""
    order = [F.desc("price_count"), F.asc("symbol")]
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return stats.orderBy(*order).limit(k).select(rank.alias("rank"), *stats.columns)


def duplicate_rows(loaded: DataFrame) -> DataFrame:
    """Scored ticks stored more than once (all scored values equal, nulls equal)."""
    same = ["symbol", "price", "ts", "average_price", "std_dev", "z_score", "is_anomaly"]
    groups = loaded.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"),
                                       F.min(F.struct("file_id", "line_no")).alias("_first"))
    return (groups.where(F.col("copies") >= 2)
            .select(F.col("_first.file_id").alias("first_file_id"),
                    F.col("_first.line_no").alias("first_line_no"), "symbol", "ts", "price",
                    "copies"))


def refresh_views(loaded: DataFrame, picks: DataFrame, minutes: float = DEFAULT_RECENT_MINUTES,
                  rounded: bool = True) -> dict[str, DataFrame]:
    """Every report view of one refresh, derived from one loaded set."""
    recent = recent_range(loaded, minutes)
    available = available_symbols(recent)
    lists = resolve_watchlists(picks, available)
    deduped = dedup_anomalies(loaded)
    latest = latest_anomalies(deduped)
    stats = symbol_stats(recent, rounded)
    newest = loaded.agg(F.max("ts")).scalar()
    return {
        "kpis": headline_figures(loaded, minutes),
        "available_symbols": available,
        "watchlists": lists,
        "watchlist_board": watchlist_board(recent, lists),
        "trend_series": trend_series(recent, lists),
        "symbol_stats": top_symbols(stats),
        "alert_feed": latest,
        "alert_labels": report_labels(latest),
        "active_alert": active_alert(latest, newest),
    }
