"""Text quality by nearest-neighbour voting in a latent semantic space.

Trigrams of a text, with case and marks kept, and the number of words that
repeat the word before them are reduced to a few latent
dimensions by a truncated singular value decomposition. Each document is
compared with every labelled sample vector, in blocks, and its most similar
neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.bytehash import trigram_counts, word_hashes
from ticklens.llm.samples import CHUNK_ROWS, collected_vectors, labelled_sample

DIMENSIONS = 4096
LATENT = 48
NEIGHBOURS = 15
SAMPLE_PER_LABEL = 1500
# Similarity enters a vote with this power, so that close neighbours decide.
SHARPNESS = 8
# A repeated word counts as much as so many trigrams.
REPEAT_WEIGHT = 20


def _features(texts: list) -> np.ndarray:
    """Trigram counts with the weighted number of repeated words in an added last column."""
    repeats = np.zeros((len(texts), 1), np.float32)
    for row, text in enumerate(texts):
        words = word_hashes(text)
        repeats[row] = REPEAT_WEIGHT * (words[1:] == words[:-1]).sum()
    return np.hstack([trigram_counts(texts, DIMENSIONS), repeats])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """``projection`` maps weighted features to the latent space; ``sample`` holds labelled vectors there."""
    projection: np.ndarray
    sample: np.ndarray
    labels: np.ndarray
    prior: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.sqrt(counts)) @ self.projection)

    def score(self, texts: list) -> np.ndarray:
        """Weighted share of good neighbours of each text; the prior where there is nothing to compare."""
        if not len(self.sample):
            return np.full(len(texts), self.prior)
        cosine = self.latent(_features(texts)) @ self.sample.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(cosine, near, axis=1), 0, 1).astype(float) ** SHARPNESS
        return (weight * self.labels[near] + 1e-6 * self.prior).sum(axis=1) / (weight + 1e-6).sum(axis=1)


def _leading_directions(rows: np.ndarray, k: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration from a fixed start."""
    basis = rows.T @ np.random.default_rng(0).standard_normal((len(rows), k + 16)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :k]


def fit_quality(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on about ``per_label`` rows of each ``quality`` (0 or 1); others are left out."""
    rows = labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("quality").cast("int"))
    rows = labelled_sample(rows.where("quality in (0, 1)"), "quality", per_label)
    counts, labels = collected_vectors(rows, "quality", _features)
    some = counts.any(axis=1)
    prior = float(labels.mean()) if len(labels) else 0.5
    weighted, labels = _unit(np.sqrt(counts[some])), labels[some].astype(float)
    if not len(weighted):
        return QualityModel(np.zeros((DIMENSIONS + 1, 1), np.float32), np.empty((0, 1), np.float32), labels, prior)
    projection = _leading_directions(weighted - weighted.mean(axis=0), min(LATENT, len(weighted)))
    return QualityModel(projection, _unit(weighted @ projection), labels, prior)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    A text that is null or too short for a trigram scores low confidence: the
    share of good rows in the training sample. Repeated rows score alike, and
    other columns are ignored.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(texts.iloc[i:i + CHUNK_ROWS].tolist()) for i in range(0, len(texts), CHUNK_ROWS)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.select(F.col("doc_id").cast("long"), score(F.col("text").cast("string")).alias("score"))
