"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least 0.93 lie within a fixed distance of
each other, and so do their projections on any direction. Vectors are put on a
grid of that distance over their leading principal directions and sorted by
label and grid cell. Stretches of this sequence have small bounding boxes, and
two stretches whose boxes are further apart than the distance hold no pair.
Stretches are joined recursively: whole partitions first, then their blocks,
then halves of blocks inside a task, and only what remains is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.components import connected_components
from ticklens.llm.scratch import written

LEAST_COSINE = 0.93
GRID_DIRECTIONS = 4
BOX_DIRECTIONS = 8
BLOCK_VECTORS = 512
COMPARED_AT_ONCE = 128
SAMPLE_VECTORS = 20_000

_BLOCK = ("label string, part int, block long, " + ", ".join(f"{side}{d} double" for side in ("lo", "hi")
                                                             for d in range(BOX_DIRECTIONS))
          + ", size int, nodes binary, copies binary, vectors binary")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _directions(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions per vector length, from a bounded sample.

    Any orthonormal directions give right results; good ones skip more.
    """
    share = min(1.0, SAMPLE_VECTORS / max(1, nodes.count()))
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < share * 1_000_003).select("embedding").toPandas()
    found = {}
    for width, rows in sample.groupby(sample["embedding"].map(len)):
        if len(rows) < 2:
            continue
        unit = _unit(np.stack(rows["embedding"]))
        _, vectors = np.linalg.eigh(np.cov(unit.T).reshape(width, width))
        found[width] = vectors[:, ::-1][:, :BOX_DIRECTIONS]
    return found


def _project(vectors: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    own = directions.get(vectors.shape[1], np.eye(vectors.shape[1])[:, :BOX_DIRECTIONS])
    out = np.zeros((len(vectors), BOX_DIRECTIONS))
    out[:, :own.shape[1]] = vectors @ own
    return out


def _join(a: tuple, b: tuple, reach: float, same: bool, least: float, links: list) -> None:
    """Compare two stretches; halve them and skip distant halves while they are large.

    A stretch is (positions, unit vectors, projections).
    """
    gap = np.maximum(0, np.maximum(a[2].min(axis=0) - b[2].max(axis=0), b[2].min(axis=0) - a[2].max(axis=0)))
    if (gap ** 2).sum() > reach ** 2:
        return
    if max(len(a[0]), len(b[0])) > COMPARED_AT_ONCE:
        halves = [[tuple(x[:len(s[0]) // 2] for x in s), tuple(x[len(s[0]) // 2:] for x in s)]
                  if len(s[0]) > 1 else [s] for s in (a, b)]
        for i, left in enumerate(halves[0]):
            for j, right in enumerate(halves[1]):
                if not same or i <= j:
                    _join(left, right, reach, same and i == j, least, links)
        return
    near = a[1] @ b[1].T >= least
    i, j = np.nonzero(np.triu(near, 1) if same else near)
    links.append((a[0][i], b[0][j]))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Positions of links that already connect what all links connect."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    used = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            used.append(k)
    return used


def vector_groups(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of equal label by cosine; one row per row of ``embeddings``.

    Reads ``vec_id``, ``label`` and ``embedding``; returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links) and ``kept`` (``vec_id`` is that one).

    * A null label links with nothing, and neither does a vector that is null,
      empty or zero or has a null, infinite or NaN component.
    * Vectors of different length are never linked.
    * Equal vectors are compared once, as one node, and count as links.
    * Rows without ``vec_id`` are left out of the links and have none.
    * An empty table gives an empty result; other columns are ignored.
    """
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-9
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    fit = F.expr("vec_id is not null and label is not null and exists(embedding, x -> x <> 0) and "
                 "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    nodes = written(rows.where(fit).groupBy("label", "embedding")
                    .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    directions = _directions(nodes)

    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        found = [np.floor(_project(_unit(v[None, :]), directions)[0, :GRID_DIRECTIONS] / reach) for v in vectors]
        return pd.Series([c.astype(np.int32) for c in found])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            batch["width"] = batch["embedding"].map(len)
            for (label, _), own in batch.groupby(["label", "width"], sort=False):
                for start in range(0, len(own), BLOCK_VECTORS):
                    some = own.iloc[start:start + BLOCK_VECTORS]
                    vectors = np.stack(some["embedding"])
                    box = _project(_unit(vectors), directions)
                    yield pd.DataFrame([[label, part, part * 2 ** 32 + number, *box.min(axis=0), *box.max(axis=0),
                                         len(some), some["node"].to_numpy().tobytes(),
                                         some["copies"].to_numpy().tobytes(), vectors.tobytes()]])
                    number += 1

    order = nodes.withColumn("cell", cells("embedding"))
    keys = ["label", F.size("embedding"), *(F.get("cell", F.lit(d)) for d in range(GRID_DIRECTIONS)), "node"]
    packed = written(order.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .select("label", "node", "copies", "embedding").mapInPandas(blocks, _BLOCK), "vector-blocks")

    pairs = written(_near_blocks(packed, reach), "block-pairs")
    content = lambda side: packed.select(F.col("block").alias(side), *(F.col(c).alias(f"{c}_{side}")
                                                                       for c in ("nodes", "copies", "vectors")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                same = row.a == row.b
                node = [np.frombuffer(x, np.int64) for x in (row.nodes_a, row.nodes_b)]
                vector = [_unit(np.frombuffer(x).reshape(len(n), -1))
                          for x, n in zip((row.vectors_a, row.vectors_b), node)]
                if vector[0].shape[1] != vector[1].shape[1]:
                    continue
                first, second = ((np.arange(len(n)), v, _project(v, directions)) for n, v in zip(node, vector))
                links: list = []
                _join(first, second, reach, same, least_cosine, links)
                if not links:
                    continue
                i, j = (np.concatenate(x) for x in zip(*links))
                weight = [np.frombuffer(x, np.int64) for x in (row.copies_a, row.copies_b)]
                count = [np.bincount(i, weight[1][j], len(node[0])), np.bincount(j, weight[0][i], len(node[1]))]
                used = _forest(i, j if same else j + len(node[0]), len(node[0]) + len(node[1]))
                yield pd.DataFrame({"a": np.concatenate([node[0][i[used]], *node]),
                                    "b": np.concatenate([node[1][j[used]], *node]),
                                    "links": np.concatenate([np.zeros(len(used)), *count]).astype(np.int64)})

    found = written(pairs.join(content("a"), "a").join(content("b"), "b")
                    .mapInPandas(compare, "a long, b long, links long").where("a <> b or links > 0"), "vector-links")
    groups = connected_components(found.select("a", "b"))
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (nodes.join(counts, "node", "left").join(groups, "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    own = F.when(F.col("vec_id").isNotNull(), F.col("component"))
    return (rows.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.when(own.isNotNull(), F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
                    F.coalesce(own, "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (``a`` <= ``b``) of one label whose boxes are near enough, found through their partitions."""
    sides = [f"{side}{d}" for side in ("lo", "hi") for d in range(BOX_DIRECTIONS)]
    stretches = blocks.groupBy("label", "part").agg(
        *((F.min if c.startswith("lo") else F.max)(c).alias(c) for c in sides))

    def named(frame: DataFrame, suffix: str, *keys: str) -> DataFrame:
        return frame.select("label", *(F.col(c).alias(f"{c}_{suffix}") for c in (*keys, *sides)))

    gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"lo{d}_a") - F.col(f"hi{d}_b"), F.col(f"lo{d}_b") - F.col(f"hi{d}_a")), 2)
              for d in range(BOX_DIRECTIONS))
    near = gap <= reach ** 2
    parts = (named(stretches, "a", "part").join(named(stretches, "b", "part"), "label")
             .where(near & (F.col("part_a") <= F.col("part_b"))).select("label", "part_a", "part_b"))
    return (parts.join(named(blocks, "a", "part", "block"), ["label", "part_a"])
            .join(named(blocks, "b", "part", "block"), ["label", "part_b"])
            .where(near & (F.col("block_a") <= F.col("block_b")))
            .select(F.col("block_a").alias("a"), F.col("block_b").alias("b")))
