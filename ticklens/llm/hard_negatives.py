"""Hard negatives for contrastive training, found by angular triangle filtering.

Every vector stores its angles to a few reference directions. If a and x have
the angles s and t to one direction, their own angle lies between |s - t| and
s + t, so its cosine lies between cos(s + t) and cos(s - t). The narrowest of
these intervals, times both norms, bounds the score of the pair. Only pairs
whose bounds overlap a window of wanted scores get an exact integer score.

All vectors are dealt into stripes that fit a task, and every anchor visits
every stripe: a task holds one stripe and streams the anchors past it. No task
holds a whole label, and equal vectors are spread like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.llm.scratch import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
DIRECTIONS = 8
SAMPLE_VECTORS = 512
# A stripe holds at most so many vectors. Smaller ones spread the work better, but each sees all anchors.
STRIPE_VECTORS = 65_536
LEAST_STRIPE_VECTORS = 4_096
BLOCK_VECTORS = 2_048
ANCHORS_AT_ONCE = 512
# The bounds come from rounded angles; this share of the product of norms covers their error.
SLACK = 1e-6
_LARGEST_EXACT = 2.0 ** 53


def quantized(embeddings: pd.Series) -> np.ndarray:
    """Components as ``floor(SCALE * x)``: doubles while all products are exact in them, else Python integers."""
    found = np.floor(SCALE * np.stack(embeddings.to_numpy()).astype(np.float64))
    if found.size and found.shape[1] * np.abs(found).max() ** 2 >= _LARGEST_EXACT:
        return np.vectorize(int, otypes=[object])(found)
    return found


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors.astype(np.float64), axis=1)


def reference_directions(rows: DataFrame) -> dict[int, np.ndarray]:
    """Unit directions per vector length, far apart, from a sample of ``SAMPLE_VECTORS`` vectors.

    Any directions give right results; those near the data skip more.
    """
    found = {}
    sample = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    for width, own in sample.groupby(sample["embedding"].map(len)):
        vectors = quantized(own["embedding"]).astype(np.float64)
        norms = _norms(vectors)
        unit = vectors[norms > 0] / norms[norms > 0, None]
        chosen = list(unit[:1])
        while chosen and len(chosen) < min(DIRECTIONS, len(unit)):
            chosen.append(unit[np.argmin(np.max(unit @ np.array(chosen).T, axis=1))])
        if chosen:
            found[width] = np.array(chosen)
    return found


def _with_angles(rows: DataFrame) -> DataFrame:
    """Add ``angles``: the norm of each quantized vector and its angles to the reference directions."""
    directions = reference_directions(rows)

    @F.pandas_udf("array<double>")
    def angles(embeddings: pd.Series) -> pd.Series:
        out = pd.Series(index=embeddings.index, dtype=object)
        for width, own in embeddings.groupby(embeddings.map(len)):
            vectors = quantized(own).astype(np.float64)
            norms = _norms(vectors)
            along = directions.get(width, np.eye(1, width))
            cosines = np.clip((vectors / np.where(norms > 0, norms, 1)[:, None]) @ along.T, -1, 1)
            for at, values in zip(own.index, np.column_stack([norms, np.arccos(cosines)])):
                out[at] = values
        return out

    return rows.withColumn("angles", angles("embedding"))


class _Vectors:
    """Some vectors with what their score bounds need: norm times cosine and sine of each stored angle."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["vec_id"].to_numpy(np.int64)
        self.labels = rows["label"].to_numpy()
        self.values = quantized(rows["embedding"])
        stored = np.stack(rows["angles"].to_numpy())
        self.norms = stored[:, 0]
        self.cosines = self.norms[:, None] * np.cos(stored[:, 1:])
        self.sines = self.norms[:, None] * np.sin(stored[:, 1:])

    def bounds(self, other: _Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of every pair."""
        low, high = -np.inf, np.inf
        for k in range(self.cosines.shape[1]):
            along = np.outer(self.cosines[:, k], other.cosines[:, k])
            aside = np.outer(self.sines[:, k], other.sines[:, k])
            low, high = np.maximum(low, along - aside), np.minimum(high, along + aside)
        slack = SLACK * np.outer(self.norms, other.norms) + 1
        return low - slack, high + slack

    def scores(self, other: _Vectors, columns: np.ndarray) -> np.ndarray:
        """Exact integer scores with some of the other vectors."""
        a, b = self.values, other.values[columns]
        if a.dtype != object and b.dtype != object and a.shape[1] * np.abs(a).max() * np.abs(b).max() < _LARGEST_EXACT:
            return a @ b.T
        whole = np.vectorize(int, otypes=[object])
        return whole(a) @ whole(b).T


def _first(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best rows per anchor and window: higher scores first, then smaller ids."""
    found = found.sort_values(["anchor", "window", "score", "vec_id"], ascending=[True, True, False, True])
    return found[found.groupby(["anchor", "window"]).cumcount() < most]


def _search(anchors: _Vectors, least: np.ndarray, greatest: np.ndarray, blocks: list[_Vectors], same_label: bool,
            most: int) -> pd.DataFrame:
    """Per anchor and window of scores, its ``most`` best vectors of the same label, or of other labels."""
    found = pd.DataFrame({"anchor": np.empty(0, np.int64), "window": np.empty(0, np.int64),
                          "vec_id": np.empty(0, np.int64), "score": np.empty(0, object)})
    least = least.copy()
    for block in blocks:
        wanted = (anchors.labels[:, None] == block.labels) == same_label
        wanted &= anchors.ids[:, None] != block.ids
        if not wanted.any():
            continue
        low, high = anchors.bounds(block)
        overlaps = np.zeros_like(wanted)
        for window in range(least.shape[1]):
            overlaps |= (high >= least[:, window, None]) & (low <= greatest[:, window, None])
        wanted &= overlaps
        columns = np.flatnonzero(wanted.any(axis=0))
        if not len(columns):
            continue
        scores, wanted = anchors.scores(block, columns), wanted[:, columns]
        parts = [found]
        for window in range(least.shape[1]):
            inside = wanted & (scores >= least[:, window, None]) & (scores <= greatest[:, window, None])
            if len(columns) > most and scores.dtype != object:
                ranked = np.where(inside, scores, -np.inf)
                inside &= scores >= np.partition(ranked, -most, axis=1)[:, -most, None]
            row, column = np.nonzero(inside)
            parts.append(pd.DataFrame({"anchor": row, "window": window, "vec_id": block.ids[columns[column]],
                                       "score": scores[row, column].astype(object)}))
        found = _first(pd.concat([p for p in parts if len(p)] or [found]), most)
        # What a full list ends with is the least that a further vector must reach.
        full = found[found.groupby(["anchor", "window"]).cumcount() == most - 1]
        least[full["anchor"], full["window"]] = full["score"]
    return found


def _best_in_windows(rows: DataFrame, anchors: DataFrame, stripes: int, same_label: bool, most: int) -> DataFrame:
    """Search all ``rows`` for every anchor; the best ``most`` per anchor and entry of its ``windows``.

    ``windows`` holds the greatest wanted scores; the least is ``LEAST_PERCENT``
    of each. A null there stands for one window without bounds.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, parts, blocks = None, [], []
        for batch in batches:
            for key, own in batch.groupby(["width", "stripe"]):
                if key != at:
                    at, parts, blocks = key, [], []
                parts.append(own[own["role"] == 0])
                queries = own[own["role"] == 1]
                if not len(queries):
                    continue
                if not blocks:
                    stripe = pd.concat(parts, ignore_index=True)
                    blocks = [_Vectors(stripe.iloc[k:k + BLOCK_VECTORS]) for k in range(0, len(stripe), BLOCK_VECTORS)]
                for start in range(0, len(queries), ANCHORS_AT_ONCE):
                    some = queries.iloc[start:start + ANCHORS_AT_ONCE]
                    width = max(1 if w is None else len(w) for w in some["windows"])
                    # Missing windows stay empty: nothing is at least infinite.
                    least = np.full((len(some), width), np.inf, object)
                    greatest = np.full((len(some), width), -np.inf, object)
                    for k, tops in enumerate(some["windows"]):
                        if tops is None:
                            least[k], greatest[k] = -np.inf, np.inf
                        else:
                            greatest[k, :len(tops)] = [int(top) for top in tops]
                            least[k, :len(tops)] = [-(-LEAST_PERCENT * int(top) // 100) for top in tops]
                    if all(abs(v) < _LARGEST_EXACT or np.isinf(v) for v in greatest.flat):
                        least, greatest = least.astype(np.float64), greatest.astype(np.float64)
                    found = _search(_Vectors(some), least, greatest, blocks, same_label, most)
                    limit = 2 ** 63 - 1
                    yield pd.DataFrame({"anchor_id": some["vec_id"].to_numpy()[found["anchor"].astype(int)],
                                        "window": found["window"].astype(np.int32), "vec_id": found["vec_id"],
                                        "score": [min(max(int(s), -limit), limit) for s in found["score"]]})

    columns = ["vec_id", "label", "embedding", "angles", F.size("embedding").alias("width")]
    held = rows.select(*columns, F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int").alias("stripe"),
                       F.lit(0).alias("role"), F.lit(None).cast("array<bigint>").alias("windows"))
    sent = anchors.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"),
                          F.lit(1).alias("role"), "windows")
    # Adaptive execution would merge the stripes by their size, not by their work.
    found = (held.unionByName(sent).repartition(3 * stripes, "width", "stripe")
             .sortWithinPartitions("width", "stripe", "role", "label")
             .mapInPandas(search, "anchor_id long, window int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, is_anchor: str, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """For every anchor and positive, the vectors of other labels that score closest below the positive.

    Reads ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is an SQL
    condition on them. The score of two vectors is the inner product of their
    components after ``floor(256 * x)``; higher scores come first, ties by
    smaller ``vec_id``. An anchor's positives are its first ``positives`` other
    vectors of the same label, and its negatives have 80% to 100% of a
    positive's score. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    * Rows without ``vec_id`` or label take no part, and neither do vectors that
      are null or empty or hold a null, infinite or NaN component.
    * Vectors of different length are not compared.
    * Of several rows with one ``vec_id``, that with the smallest label and vector counts.
    * A positive with a negative score has no negatives; an empty table gives an empty result.
    * Scores beyond 64 bits are compared exactly and returned as the largest such number.
    """
    fit = F.expr("vec_id is not null and label is not null and size(embedding) > 0 and "
                 "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    one_each = (embeddings.where(fit).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                .agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding"))
    distinct = written(one_each, "vectors")
    rows = written(_with_angles(distinct), "vector-angles")
    total, asking = rows.agg(F.count("*"), F.count_if(F.expr(is_anchor))).first()
    # Small stripes as long as no more anchors than vectors are sent around.
    stripes = max(1, ceil(total / STRIPE_VECTORS), min(ceil(total / LEAST_STRIPE_VECTORS), total // max(1, asking)))
    anchors = rows.where(is_anchor)

    found = _best_in_windows(rows, anchors.withColumn("windows", F.lit(None).cast("array<bigint>")), stripes, True,
                             positives)
    # At most ``positives`` rows per anchor.
    chosen = written(found.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives")),
        "positives")
    asked = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).withColumn("windows", F.col("positives.score"))
    found = _best_in_windows(rows, asked, stripes, False, negatives)
    positive = F.get("positives", F.col("window"))
    return (found.join(chosen, "anchor_id")
            .select("anchor_id", positive["id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    positive["score"].alias("positive_score"), F.col("score").alias("negative_score")))
