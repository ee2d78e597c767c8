"""Jobs that win back what went wrong between the topic and the result store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery, mending, rolling
from ..operators.decode import RECORD_KEY
from ..session import fresh_dir, use_utc
from ..sources import tables
from ..sources.result_store import FILE_OPTIONS, RESULT_LINE_SCHEMA
from ..sources.topic import publish_kafka
from .ticks import MICROBATCH_SCORES_SQL, microbatch_scores


def recover_rejected_ticks(spark: SparkSession, data_dir: str, root: str | None = None, servers: str | None = None,
                           topic: str = "ticks") -> DataFrame:
    """Publish rejected records whose meaning is clear again, as proper ticks.

    ``root/recovered`` lists every mended tick with its payload. Run it again
    with the same ``root`` and only ticks that aren't listed are published.
    With ``servers`` they go to Kafka, and without, the list itself serves as
    the topic. If a run fails between publishing and listing, the next one sends
    the same ticks again; readers see them as resends.
    """
    use_utc(spark)
    path = f"{root or fresh_dir(spark, 'recovered-ticks')}/recovered"
    mended = mending.mended_ticks(tables.topic_records(spark, data_dir))
    if servers:
        listed = tables.read_written(spark, path, mended.schema).select(*RECORD_KEY)
        publish_kafka(mended.join(listed, RECORD_KEY, "left_anti").select(F.col("payload").alias("value")), servers, topic)
    tables.append_new(mended, RECORD_KEY, path)
    return tables.read_written(spark, path, mended.schema)


def repair_result_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """List what brings the result store back to one committed line per tick, and write the missing lines.

    Missing ticks are scored with all ticks of the topic as history. Their lines
    are written to ``root/missing`` as result files that ``read_store`` reads;
    ``root/repairs`` holds the whole list.
    """
    use_utc(spark)
    root = root or fresh_dir(spark, "store-repairs")
    scored = rolling.format_scores(microbatch_scores(spark, data_dir))
    found = delivery.store_repairs(scored, tables.tick_writes(spark, data_dir))
    found.write.mode("errorifexists").parquet(f"{root}/repairs")
    repairs = spark.read.schema(found.schema).parquet(f"{root}/repairs")
    (repairs.where("action = 'add'").select(*RESULT_LINE_SCHEMA.names)
     .write.mode("errorifexists").options(**FILE_OPTIONS).csv(f"{root}/missing"))
    return repairs


# --- Equivalent SQL (DuckDB) ------------------------------------------------

STORE_REPAIRS_SQL = f"""
WITH lines AS (
  SELECT kafka_partition, msg_offset, file_no,
         row_number() OVER (PARTITION BY kafka_partition, msg_offset ORDER BY written_at, file_no) AS place
  FROM (SELECT DISTINCT * FROM tick_writes WHERE committed)
), scores AS ({MICROBATCH_SCORES_SQL})
SELECT 'add' AS action, kafka_partition, msg_offset, NULL::BIGINT AS file_no, symbol, price, event_ts AS timestamp,
       round(average_price, 2) AS average_price, round(std_dev, 2) AS std_dev, round(z_score, 2) AS z_score,
       CASE WHEN is_anomaly THEN 'true' ELSE 'false' END AS is_anomaly
FROM scores ANTI JOIN lines USING (kafka_partition, msg_offset)
UNION ALL
SELECT 'remove', kafka_partition, msg_offset, file_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM lines SEMI JOIN scores USING (kafka_partition, msg_offset) WHERE place > 1
"""
