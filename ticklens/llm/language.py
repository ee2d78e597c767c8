"""Language identification by nearest centroid.

A text's letter trigrams give a normalised TF-IDF vector. Each language has a
few centroids, found by clustering its sample texts, and a text gets the
language of the centroid with the largest cosine.

A text that is far from all centroids is rejected. A short text has few
trigrams and so a small cosine in any language, and a long text of random
letters has some of every trigram. Distance is therefore judged by likeness:
where the cosine lies between that of as many random trigrams, 0, and the most
that so many trigrams can reach, 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.bytehash import trigram_counts
from ticklens.llm.samples import CHUNK_ROWS, collected_vectors, labelled_sample

DIMENSIONS = 4096
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"
# A centroid needs this share of its language's sample.
CLUSTER_SHARE = 0.02
# A text is rejected below this share of the likeness that all but the oddest sample texts of its language have.
REJECTED_SHARE = 0.15
ODDEST_SHARE = 0.05


def _trigrams(texts: list) -> np.ndarray:
    return trigram_counts(texts, DIMENSIONS, letters_only=True)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _reach(centroids: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosine with each centroid of 0, 1, 2, ... distinct trigrams: at random, and at most."""
    some = np.sqrt(np.arange(DIMENSIONS + 1))
    chance = np.outer((centroids * idf).mean(axis=1) / np.sqrt((idf ** 2).mean()), some)
    most = np.sqrt(np.cumsum(np.sort(centroids ** 2, axis=1)[:, ::-1], axis=1))
    return chance.astype(np.float32), np.pad(most, ((0, 0), (1, 0))).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages; ``limits`` has the least likeness to each that is not rejected."""
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    limits: np.ndarray
    chance: np.ndarray
    most: np.ndarray

    def nearest(self, texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language and cosine of the nearest centroid of each text, and whether it is too far away."""
        if not len(self.centroids):
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        counts = _trigrams(texts)
        cosine = _unit(np.sqrt(counts) * self.idf) @ self.centroids.T
        own, cosine = cosine.argmax(axis=1), cosine.max(axis=1)
        far = _likeness(counts, cosine, self.chance[own], self.most[own]) < self.limits[own]
        return self.languages[own], np.clip(cosine, 0, 1).astype(float), far


def _likeness(counts: np.ndarray, cosine: np.ndarray, chance: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Place of each cosine between chance and the most possible for the text's number of distinct trigrams."""
    at = np.arange(len(counts)), np.count_nonzero(counts, axis=1)
    return (cosine - chance[at]) / np.maximum(most[at] - chance[at], 1e-6)


def _clustered(vectors: np.ndarray, k: int, passes: int = 15) -> np.ndarray:
    """Spherical k-means with up to ``k`` centroids.

    A further centroid starts at a text that has enough others closer to it
    than any centroid is, and stays if enough texts then belong to it. Odd
    texts thus never hold a centroid of their own.
    """
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    enough = max(2, math.ceil(CLUSTER_SHARE * len(vectors)))
    if len(vectors) < 2 * enough:
        return centres
    around = np.partition(vectors @ vectors.T, -enough, axis=1)[:, -enough]
    untried = np.ones(len(vectors), bool)
    while len(centres) < k:
        gain = np.where(untried, around - (vectors @ centres.T).max(axis=1), 0)
        if gain.max() < 1e-6:
            break
        tried = np.vstack([centres, vectors[gain.argmax()]])
        untried[gain.argmax()] = False
        for _ in range(passes):
            own = (vectors @ tried.T).argmax(axis=1)
            tried = _unit(np.array([vectors[own == c].mean(axis=0) if (own == c).any() else tried[c]
                                    for c in range(len(tried))]))
        if np.bincount((vectors @ tried.T).argmax(axis=1), minlength=len(tried)).min() >= enough:
            centres = tried
    return centres


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit centroids on about ``per_language`` rows of each ``lang``; rows without one are left out."""
    rows = labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    rows = labelled_sample(rows.where("lang is not null and text is not null"), "lang", per_language)
    counts, labels = collected_vectors(rows, "lang", _trigrams)
    some = counts.any(axis=1)
    counts, labels = counts[some], labels[some]
    idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 1
    vectors = _unit(np.sqrt(counts) * idf)
    centres, names, limits = [np.empty((0, DIMENSIONS), np.float32)], [], []
    for language in sorted(set(labels)):
        own = vectors[labels == language]
        found = _clustered(own, CENTROIDS)
        cosine = own @ found.T
        chance, most = (reach[cosine.argmax(axis=1)] for reach in _reach(found, idf))
        typical = np.quantile(_likeness(counts[labels == language], cosine.max(axis=1), chance, most), ODDEST_SHARE)
        centres.append(found)
        names += [language] * len(found)
        limits += [REJECTED_SHARE * typical] * len(found)
    centroids = np.vstack(centres).astype(np.float32)
    return LanguageModel(idf, centroids, np.array(names, object), np.array(limits), *_reach(centroids, idf))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to ``docs``.

    ``lang_score`` is the cosine to the nearest centroid, from 0 to 1. A text
    that is null or has no letter is ``und`` with score 0, and rejected. All
    rows and columns of ``docs`` are kept; columns that already have one of
    these names are replaced.
    """
    @F.pandas_udf("lang string, score double, far boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for start in range(0, len(texts), CHUNK_ROWS):
            part = texts.iloc[start:start + CHUNK_ROWS].tolist()
            language, score, far = model.nearest(part)
            letters = np.array([bool(t) and any(map(str.isalpha, t)) for t in part], bool)
            found.append(pd.DataFrame({"lang": np.where(letters, language, UNDETERMINED),
                                       "score": np.where(letters, score, 0.0), "far": far | ~letters}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang": [], "score": [], "far": []})

    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_rejected")]
    found = docs.select(*(F.col(f"`{c}`") for c in columns),
                        predict(F.col("text").cast("string")).alias("lang_pred"))
    return found.select(*(F.col(f"`{c}`") for c in columns), F.col("lang_pred.lang").alias("lang_pred"),
                        F.col("lang_pred.score").alias("lang_score"),
                        F.col("lang_pred.far").alias("lang_rejected"))
