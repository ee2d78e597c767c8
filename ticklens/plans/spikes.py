"""Train the spike model on labelled ticks and judge later ones with it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, spikes
from ..session import fresh_dir, materialize, use_utc
from ..sources import tables

TRAINING_HOURS = 18


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    ticks = decode.scorable(decode.decode_ticks(tables.topic_records(spark, data_dir)))
    return spikes.price_changes(materialize(ticks))


def train_spike_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn spikes from the ticks before 18:00 of each day and predict them on those after.

    The model is saved in ``model_dir``, by default a new folder on shared
    storage; ``find_spikes`` judges ticks with it. Nothing is saved when the
    training ticks do not hold both labels.
    """
    changes = materialize(_changes(spark, data_dir))
    labels = tables.spike_labels(spark, data_dir)
    early = F.hour("event_ts") < TRAINING_HOURS
    model = spikes.fit_spike_model(changes.where(early), labels)
    if model is not None:
        model.save(model_dir or fresh_dir(spark, "spike-model"))
    return (spikes.spike_scores(changes.where(~early), model).join(labels, decode.RECORD_KEY)
            .select(*decode.RECORD_KEY, "injected", "spike_score", "is_spike"))


def find_spikes(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Judge every valid tick of the topic with a saved model."""
    scored = spikes.spike_scores(_changes(spark, data_dir), LogisticRegressionModel.load(model_dir))
    return scored.select(*decode.RECORD_KEY, "symbol", "event_ts", "price", "going_price", "spike_score", "is_spike")
