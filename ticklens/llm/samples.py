"""Bounded, repeatable samples of labelled rows, brought to the driver to fit small models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 256


def held_out(folds: int, fold: int):
    """Whether a row's ``doc_id`` falls into the fold that is kept from training; null ids do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer.

    Rows are chosen by a hash of ``doc_id``, so reruns agree. The label counts
    are a small table: one row per label.
    """
    counts = rows.groupBy(label).count()
    share = F.lit(float(per_label)) / F.col("count")
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return rows.join(F.broadcast(counts), label).where(place < share).drop("count")


def collected_vectors(rows: DataFrame, label: str, vectors: Callable[[list], np.ndarray]
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``vectors`` of the texts on the executors; return them with their labels.

    Only vectors of fixed width reach the driver, so long texts do not enlarge
    what it holds. Rows are sorted, so that reruns fit the same model.
    """
    def compute(batches):
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[start:start + CHUNK_ROWS]
                yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"],
                                    "vector": [v.tobytes() for v in vectors(part["text"].tolist())]})

    kind = rows.schema[label].dataType.simpleString()
    found = (rows.select("doc_id", F.col(label).alias("label"), "text")
             .mapInPandas(compute, f"doc_id long, label {kind}, vector binary").toPandas())
    found = found.sort_values(["doc_id", "vector"])
    width = len(vectors([""])[0])
    return (np.array([np.frombuffer(v, np.float32) for v in found["vector"]]).reshape(-1, width),
            found["label"].to_numpy())
