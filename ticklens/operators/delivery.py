"""What became of each tick: whether and when it reached the result store.

``writes`` says which result file holds a record's line: kafka_partition,
msg_offset, written_at (when the file was written) and committed (whether the
file counts). Writes are counted per record before they meet the ticks, so a
record written many times is still one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import seconds_between
from .decode import RECORD_KEY


def delivery_faults(ticks: DataFrame, writes: DataFrame) -> DataFrame:
    """Valid ticks that were not stored exactly once.

    ``status`` is 'repeated' (several committed writes), 'uncommitted' (only
    writes that do not count) or 'lost' (no write at all).
    """
    counts = writes.groupBy(*RECORD_KEY).agg(F.count(F.when(F.col("committed"), 1)).alias("_committed"))
    stored = F.coalesce("_committed", F.lit(0))
    status = (F.when(stored > 1, "repeated").when(F.col("_committed").isNotNull(), "uncommitted")
              .otherwise("lost"))
    return (ticks.join(counts, RECORD_KEY, "left").where(stored != 1)
            .select(*RECORD_KEY, "symbol", "broker_ts", stored.alias("committed_writes"),
                    status.alias("status")))


def alert_delays(flagged: DataFrame, arrivals: DataFrame, writes: DataFrame) -> DataFrame:
    """Per flagged tick, the seconds from event to broker and from broker to result file.

    ``arrivals`` gives each record's ``broker_ts``; landed copies are welcome.
    The earliest committed write counts; without one, the delays that need it
    are null. Clocks may disagree, so delays can be negative. ``flagged`` is
    read repeatedly and should be a written table.
    """
    keys = flagged.select(*RECORD_KEY)
    arrived = arrivals.select(*RECORD_KEY, "broker_ts").join(keys, RECORD_KEY, "left_semi").distinct()
    written = (writes.where("committed").join(keys, RECORD_KEY, "left_semi")
               .groupBy(*RECORD_KEY).agg(F.min("written_at").alias("written_at")))
    event, broker, file = F.col("event_ts"), F.col("broker_ts"), F.col("written_at")
    return (flagged.join(arrived, RECORD_KEY).join(written, RECORD_KEY, "left")
            .select(*RECORD_KEY, "symbol", "event_ts", "broker_ts", "written_at",
                    seconds_between(broker, event).alias("to_broker_s"),
                    seconds_between(file, broker).alias("to_file_s"),
                    seconds_between(file, event).alias("total_s")))


def store_repairs(scored: DataFrame, writes: DataFrame) -> DataFrame:
    """What brings the result store back to one committed line per tick.

    ``scored`` holds every valid tick once, as the store would; ``writes`` also
    has the ``file_no`` of each line. A tick without a committed line gives an
    'add' row with its scores. Of several committed lines the earliest written
    stays (then the smallest ``file_no``), and every other gives a 'remove' row.
    """
    lines = (writes.where("committed").groupBy(*RECORD_KEY)
             .agg(F.array_sort(F.collect_set(F.struct("written_at", "file_no"))).alias("_lines")))
    no_file = F.lit(None).cast("long").alias("file_no")
    surplus = F.transform(F.slice("_lines", F.lit(2), F.size("_lines")),
                          lambda line: F.struct(F.lit("remove").alias("action"), line["file_no"].alias("file_no")))
    steps = F.when(F.col("_lines").isNull(), F.array(F.struct(F.lit("add").alias("action"), no_file))).otherwise(surplus)
    found = scored.join(lines, RECORD_KEY, "left").withColumn("_step", F.explode(steps))
    values = [c for c in scored.columns if c not in RECORD_KEY]
    return found.select("_step.action", *RECORD_KEY, "_step.file_no",
                        *(F.when(F.col("_step.action") == "add", F.col(c)).alias(c) for c in values))
