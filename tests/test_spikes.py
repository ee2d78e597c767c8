"""The spike model: it finds spikes on later ticks, and held-out labels change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from ticklens.plans import spikes
from tests.conftest import data_root


def test_model_finds_held_out_spikes(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = spikes.train_spike_model(spark, data_dir).collect()
    assert len({(r.kafka_partition, r.msg_offset) for r in rows}) == len(rows)
    assert all(0 <= r.spike_score <= 1 for r in rows)
    hits = sum(r.is_spike and r.injected for r in rows)
    assert 2 * hits / (sum(r.is_spike for r in rows) + sum(r.injected for r in rows)) > 0.8


def test_held_out_labels_and_saved_model(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.01")
    before = spikes.train_spike_model(spark, data_dir, str(tmp_path / "model"))
    held_out = before.select("kafka_partition", "msg_offset", F.lit(True).alias("late"))
    labels = spark.read.parquet(f"{data_dir}/spike_labels.parquet")
    # Made-up labels: those of all held-out ticks are turned around.
    turned = (labels.join(held_out, ["kafka_partition", "msg_offset"], "left")
              .withColumn("injected", F.when(F.col("late"), ~F.col("injected")).otherwise(F.col("injected"))).drop("late"))
    turned.write.parquet(str(tmp_path / "spike_labels.parquet"))
    spark.read.parquet(f"{data_dir}/tick_messages.parquet").write.parquet(str(tmp_path / "tick_messages.parquet"))
    after = spikes.train_spike_model(spark, str(tmp_path))

    def predictions(rows):
        return {(r.kafka_partition, r.msg_offset): (pytest.approx(r.spike_score, abs=1e-9), r.is_spike)
                for r in rows.collect()}

    found = predictions(before)
    assert found and predictions(after) == found
    loaded = predictions(spikes.find_spikes(spark, data_dir, str(tmp_path / "model")))
    assert {key: loaded[key] for key in found} == found

    labels.withColumn("injected", F.lit(False)).write.mode("append").parquet(str(tmp_path / "plain" / "spike_labels.parquet"))
    spark.read.parquet(f"{data_dir}/tick_messages.parquet").write.parquet(str(tmp_path / "plain" / "tick_messages.parquet"))
    assert spikes.train_spike_model(spark, str(tmp_path / "plain")).where("is_spike").count() == 0
