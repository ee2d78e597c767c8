"""Near-duplicate documents, vectors and components against brute force on small made-up rows."""

import random

import numpy as np
import pytest

from ticklens.llm import neardup
from ticklens.llm.components import connected_components
from ticklens.llm.neardup import near_duplicates
from ticklens.llm.vectors import vector_groups


def lowest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    ids = {x for link in links for x in link}
    truth = lowest_reachable(ids, links)
    assert {r.node: r.component for r in found} == {i: c for i, c in truth.items() if i != c}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [neardup.BLOCK_NODES, 7])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_NODES", block)
    rng = random.Random(3)
    base = [f"word{k}" for k in range(120)]
    texts = [edited(rng, base, rng.choice([0, 1, 1, 2, 3, 6])) for _ in range(60)]
    texts += [" ".join(f"own{k}x{i}" for i in range(30)) for k in range(20)]
    texts += [None, "", " \n\t ", "a b", "A  b", "one two three four five", "x " * 20000, "x " * 20000]
    docs = spark.createDataFrame([(k * 3, t, "extra") for k, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string")
    sets = {k * 3: shingles(t) for k, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    truth = lowest_reachable(sets, links)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), c, i == c) for i, c in truth.items()}


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, "alone here"), (9, None)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (9, 9)]


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    vectors = np.repeat(centres, 20, axis=0) + rng.standard_normal((800, 16)) * rng.choice([0.0, 0.1, 0.3], (800, 1))
    vectors = vectors.astype(np.float32)
    labels = rng.integers(0, 3, 800)
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, vectors[0][:8].tolist()]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near))]
    truth = lowest_reachable([r[0] for r in rows], links)
    found = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    counts = {r[0]: int(near[r[0]].sum()) if r[0] < 800 else 0 for r in rows}
    assert len(links) > 1000
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (counts[i], truth[i], truth[i] == i) for i in counts}
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
