"""Jobs that measure and tune the detector against the feed's injection labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import decode, evaluation, microbatch, rolling, unmasking
from ..session import use_utc
from ..sources import tables
from .ticks import MICROBATCH_SCORES_SQL


def _landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.scorable(decode.decode_records(tables.topic_records(spark, data_dir)))


def detector_vs_injected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caught spikes and false alarms of the micro-batch scorer against the labels."""
    flags = microbatch.microbatch_stats(_landed_ticks(spark, data_dir))
    return evaluation.confusion(flags, tables.spike_labels(spark, data_dir))


def fit_spike_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z threshold (2.0 to 6.0 by 0.1) that best separates injected spikes, by F1."""
    scored = rolling.rolling_stats(_landed_ticks(spark, data_dir))
    return evaluation.fit_threshold(scored, tables.spike_labels(spark, data_dir))


def iterative_spike_unmasking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spikes found by re-scoring with already flagged ticks removed, round by round."""
    use_utc(spark)
    distinct = decode.scorable(decode.decode_ticks(tables.topic_records(spark, data_dir)))
    return unmasking.unmask_spikes(distinct)


# --- Equivalent SQL (DuckDB) ------------------------------------------------

DETECTOR_VS_INJECTED_SQL = f"""
WITH f AS ({MICROBATCH_SCORES_SQL}),
l AS (SELECT DISTINCT kafka_partition, msg_offset, injected FROM spike_labels),
j AS (SELECT f.is_anomaly AS flag, l.injected AS inj FROM f JOIN l USING (kafka_partition, msg_offset)),
c AS (SELECT count(*) FILTER (WHERE flag AND inj) AS tp, count(*) FILTER (WHERE flag AND NOT inj) AS fp,
             count(*) FILTER (WHERE NOT flag AND inj) AS fn,
             count(*) FILTER (WHERE NOT flag AND NOT inj) AS tn FROM j)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""
