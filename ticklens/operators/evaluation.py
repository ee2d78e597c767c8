"""How well the detector finds the feed's injected spikes, and how to tune it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .decode import RECORD_KEY


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def confusion(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """tp, fp, fn, tn, precision and recall of ``is_anomaly`` against ``injected``.

    ``flags`` has one row per valid tick keyed by record; ticks without a label
    are left out (inner join on the record key).
    """
    joined = flags.select(*RECORD_KEY, "is_anomaly").join(labels, RECORD_KEY)
    flag, inj = F.col("is_anomaly"), F.col("injected")
    counts = joined.agg(F.count(F.when(flag & inj, 1)).alias("tp"),
                        F.count(F.when(flag & ~inj, 1)).alias("fp"),
                        F.count(F.when(~flag & inj, 1)).alias("fn"),
                        F.count(F.when(~flag & ~inj, 1)).alias("tn"))
    return counts.select("tp", "fp", "fn", "tn",
                         _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                         _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def fit_threshold(scored: DataFrame, labels: DataFrame, low_tenths: int = 20, high_tenths: int = 60) -> DataFrame:
    """The z threshold among low/10, ..., high/10 with the best F1 against the labels.

    ``scored`` has the unrounded ``z_score`` of each tick. Ticks are counted by
    how many candidates they exceed: at most one row per candidate and label,
    so choosing the best threshold never multiplies the ticks by the candidates.
    """
    # A score within rounding noise of a candidate equals it.
    tenths = F.abs("z_score") * 10
    nearest = F.rint(tenths)
    passed = F.when(F.abs(tenths - nearest) <= 1e-12 * tenths, nearest - 1).otherwise(F.floor(tenths))
    exceeded = F.greatest(F.lit(0), F.least(passed, F.lit(high_tenths)) - low_tenths + 1).cast("int")
    scored = scored.select(*RECORD_KEY, exceeded.alias("_exceeded")).join(labels, RECORD_KEY)
    hist = scored.groupBy("_exceeded").agg(
        F.count(F.when(F.col("injected"), 1)).alias("_pos"),
        F.count(F.when(~F.col("injected"), 1)).alias("_neg"))
    n_cand = high_tenths - low_tenths + 1
    spark = scored.sparkSession
    levels = spark.range(0, n_cand + 1).select(F.col("id").cast("int").alias("_exceeded"))
    full = levels.join(hist, "_exceeded", "left").fillna(0, ["_pos", "_neg"])
    # Candidate i (threshold (low + i) / 10) predicts a spike for ticks exceeding > i candidates.
    suffix = Window.orderBy(F.desc("_exceeded")).rowsBetween(Window.unboundedPreceding, 0)
    total_pos = Window.partitionBy()
    sums = full.select(
        "_exceeded", F.sum("_pos").over(suffix).alias("tp"), F.sum("_neg").over(suffix).alias("fp"),
        F.sum("_pos").over(total_pos).alias("_all_pos"))
    per_candidate = sums.where(F.col("_exceeded") >= 1).select(
        ((F.col("_exceeded") - 1 + F.lit(low_tenths)) / F.lit(10.0)).alias("threshold"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        (F.col("_all_pos") - F.col("tp")).cast("long").alias("fn"))
    f1_den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    rated = per_candidate.select(
        "threshold", F.when(f1_den > 0, 2 * F.col("tp") / f1_den).otherwise(F.lit(0.0)).alias("f1"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"), "tp", "fp", "fn")
    return rated.orderBy(F.desc("f1"), F.asc("threshold")).limit(1)
