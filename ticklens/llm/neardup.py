"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct five-word shingles. Two documents are linked
if the Jaccard similarity of their sets is at least 0.75, and a group is what
links connect.

Candidates come from a table of 64 keys per document that needs only 32
MinHash values: eight *left* and eight *right* collections of two values each
are computed, and every pair of a left and a right collection is a key. The
same number of independent keys would take 256 values. Two documents of
similarity 0.75 miss all keys with a probability of 0.3%; at 0.85 it is under
0.01%. Every candidate is confirmed on the full sets.

Groups of copies may be large, so pairs within a key are never listed
wholesale:

1. Equal sets are collapsed to one node.
2. In each key, every node is compared with the key's smallest node. That
   already joins most of a group of near copies.
3. Keys whose nodes are still apart are searched for further pairs, in blocks
   of bounded size, with a 512-bin sample of each set. Only pairs that lie in
   different groups and look similar enough are confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.bytehash import mix64, shingle_hashes, word_hashes
from ticklens.llm.components import connected_components
from ticklens.llm.scratch import small_side, written

PERCENT = 75
SIDE = 8
VALUES_PER_COLLECTION = 2
BINS = 512
# Candidates may look less similar than the limit by so many deviations of the estimate.
DEVIATIONS = 3.5
BLOCK_NODES = 2048

SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, "
          "collections array<long>, bins binary")
_FACTORS = mix64(np.arange(1, 2 * SIDE * VALUES_PER_COLLECTION + 1, dtype=np.uint64)) | np.uint64(1)


def _minhash(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[None, start:start + 2048] * _FACTORS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def _collections(shingles: np.ndarray) -> np.ndarray:
    values = mix64(_minhash(shingles)).reshape(-1, VALUES_PER_COLLECTION)
    combined = np.zeros(len(values), np.uint64)
    for k in range(VALUES_PER_COLLECTION):
        combined = mix64(combined ^ values[:, k])
    return combined.view(np.int64)


def _bins(shingles: np.ndarray) -> bytes:
    """One byte of the smallest shingle hash in each of 512 equal ranges; 0 where there is none."""
    ranges = (shingles >> np.uint64(55)).astype(np.int64)
    used, first = np.unique(ranges, return_index=True)
    out = np.zeros(BINS, np.uint8)
    out[used] = (shingles[first] >> np.uint64(16)).astype(np.uint8) | np.uint8(1)
    return out.tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            shingles = shingle_hashes(word_hashes(text.as_py()))
            if not len(shingles):
                rows.append((0, None, None, None, None))
                continue
            marks = np.array([shingles.sum(), mix64(shingles).sum()], np.uint64).view(np.int64)
            rows.append((len(shingles), marks[0], marks[1], _collections(shingles), _bins(shingles)))
        n, a, b, collections, bins = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
             pa.array(collections, pa.list_(pa.int64())), pa.array(bins, pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "collections", "bins"])


def shared_keys(nodes: DataFrame) -> DataFrame:
    """The keys that at least two nodes have, with their smallest node as ``pivot``.

    A key can be shared only if its left and its right collection both are,
    so only such collections are paired.
    """
    single = nodes.select("node", F.posexplode("collections").alias("slot", "value"))
    shared = single.groupBy("slot", "value").count().where("count > 1").drop("count")
    sides = (single.join(shared, ["slot", "value"]).groupBy("node")
             .agg(F.collect_set(F.struct("slot", "value")).alias("slots")))
    keys = sides.select("node", F.inline(F.expr(
        f"flatten(transform(filter(slots, s -> s.slot < {SIDE}), l -> "
        f"transform(filter(slots, s -> s.slot >= {SIDE}), r -> "
        "struct(xxhash64(l, r) as key, l.slot as left_slot, r.slot as right_slot))))")))
    keys = written(keys, "keys")
    pivots = (keys.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
              .where("members > 1"))
    return written(keys.join(pivots, "key"), "shared-keys")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep, last, left = [], None, None
        for a, text_a, text_b in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
            if a != last:
                last, left = a, shingle_hashes(word_hashes(text_a.as_py()))
            right = shingle_hashes(word_hashes(text_b.as_py()))
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    size = lambda side: sizes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"))
    pairs = written(pairs.join(size("a"), "a").join(size("b"), "b")
                    .where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
                    .select("a", "b"), "pairs")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    texts = written(texts.join(small_side(wanted), "doc_id"), "pair-texts")
    text = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return written(pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
                   .mapInArrow(_similar, "a long, b long"), "confirmed")


def _least_alike(n_bins: np.ndarray, n_both: np.ndarray) -> np.ndarray:
    """The sampled similarity below which two sets cannot plausibly reach the limit.

    ``n_bins`` bins were filled by sets of ``n_both`` shingles together. The
    bins sample the union without replacement, so for short texts, whose bins
    hold nearly every shingle, the estimate is nearly exact.
    """
    limit = PERCENT / 100
    union = n_both / (1 + limit)
    unseen = np.clip(1 - n_bins / union, 0.05, 1)
    return limit - DEVIATIONS * np.sqrt(limit * (1 - limit) * unseen / n_bins)


def _apart(rows: pd.DataFrame) -> pd.DataFrame:
    """Similar-looking pairs of a key whose nodes are in different groups.

    A pair that shares several keys is given for the first of them only.
    """
    found = []
    for _, key in rows.groupby(["key", "low", "high"], sort=False):
        if key["component"].nunique() < 2:
            continue
        node, component, n = (key[c].to_numpy() for c in ("node", "component", "n_shingles"))
        part, low, high = key["part"].to_numpy(), key["low"].iloc[0], key["high"].iloc[0]
        collections, bins = np.stack(key["collections"]), np.stack([np.frombuffer(b, np.uint8) for b in key["bins"]])
        used = bins > 0
        own = key[["left_slot", "right_slot"]].iloc[0].to_numpy()
        for i in np.flatnonzero(part == low):
            other = (component != component[i]) & (part == high) & (
                100 * np.minimum(n, n[i]) >= PERCENT * np.maximum(n, n[i]))
            if low == high:
                other[:i + 1] = False
            j = np.flatnonzero(other)
            if not len(j):
                continue
            filled = (used[j] | used[i]).sum(axis=1)
            alike = ((bins[j] == bins[i]) & used[i]).sum(axis=1) / filled
            j = j[alike >= _least_alike(filled, n[j] + n[i])]
            same = collections[j] == collections[i]
            first = (same[:, :SIDE].argmax(axis=1) == own[0]) & (same[:, SIDE:].argmax(axis=1) + SIDE == own[1])
            j = j[first]
            found.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])], axis=1))
    found = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})


def pairs_apart(keys: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Similar-looking pairs that share a key but are in different groups so far."""
    keys = keys.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (keys.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"))
             .where("one <> other").select("key"))
    parts = F.ceil(F.col("members") / BLOCK_NODES).cast("int")
    spread = (keys.join(mixed, "key")
              .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("key", "left_slot", "right_slot", "node", "component", "part",
                      F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))
    spread = written(spread, "mixed-keys")
    tasks = max(1, spread.count() // BLOCK_NODES)
    return (spread.join(nodes.select("node", "n_shingles", "collections", "bins"), "node")
            .groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)).alias("task"))
            .applyInPandas(_apart, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents; one row per row of ``docs``.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``n_shingles`` (size
    of the shingle set), ``component_id`` (the smallest ``doc_id`` of the
    group) and ``kept`` (this row's id is that smallest one).

    * A text without words (null, empty, white space) has no shingles and is
      in a group of its own; one of fewer than five words is a single shingle.
    * A repeated row gets the same result as its twin.
    * A row without ``doc_id`` takes the group of an equal text that has one,
      and otherwise has a null ``component_id`` and is kept.
    * An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = written(texts.mapInArrow(_sketches, SKETCH), "sketches")
    sets = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("node")).where("node is not null"))
    sets = written(sets, "sets")
    nodes = written(sketches.join(sets, ["set_a", "set_b"]).where("doc_id = node")
                    .select("node", "n_shingles", "collections", "bins").dropDuplicates(["node"]), "nodes")
    keys = shared_keys(nodes)
    stars = keys.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = confirmed(stars, nodes, texts)
    groups = connected_components(links)
    late = confirmed(pairs_apart(keys, nodes, groups), nodes, texts)
    if not late.isEmpty():
        groups = connected_components(late.unionByName(groups.select(F.col("node").alias("a"),
                                                                     F.col("component").alias("b"))))
    found = sets.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("found"))
    component = F.coalesce("found", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
