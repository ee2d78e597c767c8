"""A model that recognises price spikes from how far a tick is from its ticker's going price.

The z-score rule misses spikes in windows with few ticks or with other spikes.
The model looks at the ratio of a tick's price to the median of the ticker's
latest earlier prices instead, which a few spikes cannot move. Only records
that the broker received before the tick are used, so ticks can be judged as
they arrive.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import floor_time
from .decode import RECORD_KEY
from .spellings import with_ticker

PERIOD_S = 600
PERIODS = 9
FEATURES = ("rise", "fall", "unknown")
# Ratios beyond this (as a logarithm) say no more than this one.
MOST_CHANGE = 3.0


def price_changes(ticks: DataFrame) -> DataFrame:
    """Add to each tick how far its price is above (``rise``) or below (``fall``) the going price.

    The going price is the median over the ticker's last ``PERIODS`` ten-minute
    periods of broker time before the tick's own, each with its median. Both
    columns are 0 and ``unknown`` is 1 where there is none, or where it or the
    price is not positive. Periods are summarised before anything is ordered,
    so a busy ticker costs no more than a quiet one.
    """
    ticks = with_ticker(ticks).withColumn("period", floor_time(F.col("broker_ts"), PERIOD_S))
    periods = ticks.groupBy("ticker", "period").agg(F.percentile_approx("price", 0.5, 1000).alias("median"))
    earlier = Window.partitionBy("ticker").orderBy("period").rowsBetween(-PERIODS, -1)
    going = periods.select("ticker", "period", F.array_sort(F.collect_list("median").over(earlier)).alias("medians"))
    price = F.get("medians", F.floor(F.size("medians") / 2).cast("int"))
    joined = ticks.join(going, ["ticker", "period"]).withColumn("going_price", price)
    change = F.when((F.col("price") > 0) & (F.col("going_price") > 0), F.ln(F.col("price") / F.col("going_price")))
    size = F.least(F.abs(F.coalesce("change", F.lit(0.0))), F.lit(MOST_CHANGE))
    return (joined.withColumn("change", change)
            .withColumns({"rise": F.when(F.col("change") > 0, size).otherwise(0.0),
                          "fall": F.when(F.col("change") < 0, size).otherwise(0.0),
                          "unknown": F.col("change").isNull().cast("double")})
            .drop("ticker", "period", "medians", "change"))


def _vectors(changes: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(changes)


def fit_spike_model(changes: DataFrame, labels: DataFrame) -> LogisticRegressionModel | None:
    """Learn from ticks with known ``injected`` label; None unless both labels occur.

    The decision threshold is the one with the best F1 on the training ticks.
    """
    rows = changes.join(labels, RECORD_KEY).withColumn("label", F.col("injected").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(regParam=1e-6, maxIter=50).fit(_vectors(rows.select("label", *FEATURES)))
    # At most about a thousand thresholds. The best one is the score of some spike; leave room below it.
    rated = model.summary.fMeasureByThreshold
    best = rated.orderBy(F.desc("F-Measure"), "threshold").first()["threshold"]
    below = rated.where(F.col("threshold") < best).agg(F.max("threshold")).first()[0] or 0.0
    return model.setThreshold((best + below) / 2)


def spike_scores(changes: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``spike_score`` (0 to 1) and the decision ``is_spike``; without a model nothing is a spike."""
    if model is None:
        return changes.withColumns({"spike_score": F.lit(0.0), "is_spike": F.lit(False)})
    scored = model.transform(_vectors(changes)).withColumn("spike_score", F.get(vector_to_array("probability"), F.lit(1)))
    return (scored.withColumn("is_spike", F.col("spike_score") >= model.getThreshold())
            .drop("features", "rawPrediction", "probability", "prediction"))
