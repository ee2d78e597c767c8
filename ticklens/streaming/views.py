"""Report views kept current while scored rows stream in.

What a view remembers lies in growing tables. A micro-batch writes only what
it adds to them, as a version named by the batch id; every ``MERGE_EVERY``-th
version holds all that came before as well. A table is thus read from its last
merged version on, and a batch replayed after a failure rewrites its own
version and is never counted twice. Only the first batch starts from nothing:
if a version before any other batch is missing, the query fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import minute_of, parse_flag, parse_stored_time
from ..operators.events import keep_rows
from ..operators.reports import dedup_anomalies

PARSED_COLUMNS = ["file_id", "line_no", "symbol", "price", "ts", "average_price", "std_dev",
                  "z_score", "is_anomaly"]
MERGE_EVERY = 100
_ALERT = ("symbol string, minute timestamp, ts timestamp, price double, z_score double, file_id bigint, "
          "line_no int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Stored result lines with parsed time and flag; rows without a valid time dropped."""
    parsed = lines.select("file_id", "line_no", "symbol", "price",
                          parse_stored_time(F.col("timestamp")).alias("ts"), "average_price",
                          "std_dev", "z_score", parse_flag(F.col("is_anomaly")).alias("is_anomaly"))
    return keep_rows(parsed, F.col("ts").isNotNull())


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id:012d}"


def stored_before(spark: SparkSession, table: str, batch_id: int, schema: str, merge_every: int = MERGE_EVERY
                  ) -> DataFrame:
    """What a growing table held before a batch: its last merged version and the additions since."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    last = batch_id - 1
    versions = range(last - last % merge_every, batch_id)
    return spark.read.schema(schema).parquet(*(version_path(table, v) for v in versions))


def store_additions(new: DataFrame, before: DataFrame, table: str, batch_id: int, merge_every: int = MERGE_EVERY
                    ) -> None:
    """Write a batch's version of a growing table: its additions, or everything if it is a merged one."""
    rows = new if batch_id % merge_every else before.unionByName(new)
    rows.write.mode("overwrite").parquet(version_path(table, batch_id))


def _start(writer, checkpoint: str, available_now: bool, trigger_s: float):
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_s} seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def live_kpis(lines: DataFrame, root: str, checkpoint: str, minutes: float = 3,
              available_now: bool = False, trigger_s: float = 1.0, merge_every: int = MERGE_EVERY):
    """Start a stream that refreshes the headline figures after every micro-batch.

    The figures follow from growing tables below ``root/state``, not from all
    rows seen: the distinct symbols (null is one value), the (symbol, minute)
    groups of flagged rows, and the rows of the recent range (a row older than
    the newest time minus ``minutes`` can never come back into it). A batch
    looks up its groups among those of its own minutes only. The figures as of
    a batch are its version below ``root/view``.
    """
    window_us = int(minutes * 60_000_000)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = parse_lines(batch).persist()

        def state(name: str, schema: str, upto: int = batch_id) -> DataFrame:
            return stored_before(spark, f"{root}/state/{name}", upto, schema, merge_every)

        def add(name: str, new: DataFrame, before: DataFrame) -> None:
            store_additions(new, before, f"{root}/state/{name}", batch_id, merge_every)

        at, alert_at = F.unix_micros("ts"), F.when(F.col("is_anomaly"), F.unix_micros("ts"))
        count, newest, first, last = rows.agg(F.count(F.lit(1)), F.max(at), F.min(alert_at), F.max(alert_at)).first()
        totals = "total bigint, newest bigint"
        if batch_id:
            total, newest_before = spark.read.schema(totals).parquet(
                version_path(f"{root}/state/totals", batch_id - 1)).first()
            count += total
            newest = max((t for t in (newest, newest_before) if t is not None), default=None)
        spark.createDataFrame([(count, newest)], totals).coalesce(1).write.mode("overwrite").parquet(
            version_path(f"{root}/state/totals", batch_id))

        known = state("symbols", "symbol string")
        symbols = rows.select("symbol").distinct()
        add("symbols", symbols.join(known, symbols["symbol"].eqNullSafe(known["symbol"]), "left_anti"), known)

        known = state("groups", "symbol string, minute timestamp")
        span = [minute_of(F.timestamp_micros(F.lit(us).cast("long"))) for us in (first, last)]
        near = known.where(F.col("minute").between(*span))
        groups = dedup_anomalies(rows).select("symbol", "minute")
        same = groups["symbol"].eqNullSafe(near["symbol"]) & (groups["minute"] == near["minute"])
        add("groups", groups.join(near, same, "left_anti"), known)

        in_range = F.col("ts") >= F.timestamp_micros(F.lit(newest).cast("long") - F.lit(window_us))
        recent = "ts timestamp, price double"
        add("recent", rows.select("ts", "price").where(in_range), state("recent", recent).where(in_range))
        rows.unpersist()

        def size(name: str, schema: str):
            return F.lit(state(name, schema, batch_id + 1).count()).cast("long")

        figures = state("recent", recent, batch_id + 1).where(in_range).agg(
            F.lit(count).cast("long").alias("total_records"), size("symbols", "symbol string").alias("active_symbols"),
            F.when(F.count(F.lit(1)) == 0, F.lit(0.0)).otherwise(F.avg("price")).alias("mean_price"),
            size("groups", "symbol string, minute timestamp").alias("anomaly_count"))
        figures.coalesce(1).write.mode("overwrite").parquet(version_path(f"{root}/view", batch_id))

    return _start(lines.writeStream.foreachBatch(refresh), checkpoint, available_now, trigger_s)


def _earliest(alerts: DataFrame) -> DataFrame:
    return dedup_anomalies(alerts.withColumn("is_anomaly", F.lit(True)))


def alert_feed(lines: DataFrame, root: str, checkpoint: str, available_now: bool = False,
               trigger_s: float = 1.0, merge_every: int = MERGE_EVERY):
    """Start a stream that upserts de-duplicated alerts by (symbol, minute); ``read_alerts`` reads them.

    A streaming aggregation keeps, per group, the earliest flagged row by
    (ts, file_id, line_no) in the state store; in update mode each batch
    emits only the groups that its rows belong to. These are added to the growing table in
    ``root``, where the earliest row of a group counts.
    """
    firsts = dedup_anomalies(parse_lines(lines).where("is_anomaly"))

    def upsert(updates: DataFrame, batch_id: int) -> None:
        before = stored_before(updates.sparkSession, root, batch_id, _ALERT, merge_every)
        if batch_id % merge_every == 0:
            updates, before = _earliest(before.unionByName(updates)), before.limit(0)
        store_additions(updates, before, root, batch_id, merge_every)

    return _start(firsts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now, trigger_s)


def read_alerts(spark: SparkSession, root: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """The alerts that ``alert_feed`` has stored in ``root``, one per (symbol, minute)."""
    newest = spark.read.parquet(root).agg(F.max("v")).first()[0]
    return _earliest(stored_before(spark, root, 0 if newest is None else newest + 1, _ALERT, merge_every))
