"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees which marked
words a text has and, in addition, how likely the earlier categories are. For
training, those earlier likelihoods come from models that did not see the row,
so that later models do not learn to trust them more than they deserve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.bytehash import word_hashes
from ticklens.llm.samples import labelled_sample

# Words that tell two categories apart among texts labelled toxic: abuse of a person's wits or
# standing, and contempt for worth.
INSULT_WORDS = ("idiot", "moron", "stupid", "loser", "clown", "fool", "dumb", "imbecile")
CONTEMPT_WORDS = ("trash", "scum", "worthless", "pathetic", "disgusting", "garbage", "filth", "vermin")
CATEGORIES = ("insult", "contempt", "toxic")
SAMPLE_PER_LABEL = 3000
VOCABULARY = 256
FOLDS = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the constant, in the last place, is not shrunk."""
    x = np.column_stack([x, np.ones(len(x))])
    shrink = np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    weight = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ weight)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink), x.T @ (p - y) + shrink * weight)
        weight -= step
        if np.abs(step).max() < 1e-4:
            break
    return weight


def _apply(weight: np.ndarray, x: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weight[:-1] + weight[-1])


def fit_chain(x: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Weights of one model per column of ``targets``, each also fed the columns before it."""
    weights = []
    fold = np.arange(len(x)) % FOLDS
    for target in targets.T:
        weights.append(_fit_linear(x, target))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = _apply(_fit_linear(x[fold != k], target[fold != k]), x[fold == k])
        x = np.column_stack([x, unseen])
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def presence(self, words: list[np.ndarray]) -> np.ndarray:
        """Which vocabulary words each text has."""
        out = np.zeros((len(words), len(self.vocabulary)))
        for row, own in enumerate(words):
            if len(self.vocabulary):
                at = np.searchsorted(self.vocabulary, own).clip(max=len(self.vocabulary) - 1)
                out[row, at[self.vocabulary[at] == own]] = 1
        return out

    def likelihoods(self, words: list[np.ndarray]) -> np.ndarray:
        x = self.presence(words)
        for weight in self.weights:
            x = np.column_stack([x, _apply(weight, x)])
        return x[:, len(self.vocabulary):]


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                            "words": [np.unique(word_hashes(t, bare=True)).tobytes() for t in batch["text"]]})


def _telling_words(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between the labels, by the chi-square statistic."""
    every, inverse = np.unique(np.concatenate(words), return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    with_word = np.bincount(inverse, minlength=len(every))
    hits = np.bincount(inverse, weights=toxic[row], minlength=len(every))
    expected = with_word * toxic.mean()
    score = np.where(with_word >= 3, (hits - expected) ** 2 / np.maximum(expected, 1e-9), 0)
    return np.sort(every[np.argsort(-score, kind="stable")[:VOCABULARY]])


def fit_toxicity(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit the chain on about ``per_label`` rows of each ``toxic`` (0 or 1); others are left out."""
    rows = labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    rows = labelled_sample(rows.where("toxic in (0, 1)"), "toxic", per_label)
    found = (rows.mapInPandas(_distinct_words, "doc_id long, toxic int, words binary").toPandas()
             .sort_values(["doc_id", "words"]))
    words = [np.frombuffer(w, np.uint64) for w in found["words"]]
    toxic = found["toxic"].to_numpy(float)
    if not words or not len(np.concatenate(words)) or toxic.min() == toxic.max():
        constant = np.array([20.0 if len(toxic) and toxic.min() == 1 else -20.0])
        return ToxicityModel(np.empty(0, np.uint64), [np.append(np.zeros(k), constant) for k in range(len(CATEGORIES))])
    has = [np.array([np.isin(word_hashes(" ".join(listed)), own).any() for own in words])
           for listed in (INSULT_WORDS, CONTEMPT_WORDS)]
    model = ToxicityModel(_telling_words(words, toxic), [])
    targets = np.column_stack([toxic * has[0], toxic * has[1], toxic])
    return ToxicityModel(model.vocabulary, fit_chain(model.presence(words), targets))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the likelihoods ``insult``, ``contempt`` and ``toxic`` of every row of ``docs``.

    A null or empty text has no words and gets the likelihoods of a text
    without telling words. Repeated rows score alike; other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.unique(word_hashes(t.as_py(), bare=True)) for t in batch.column("text")]
            found = model.likelihoods(words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in found.T)],
                                             names=["doc_id", *CATEGORIES])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(predict, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES)))
