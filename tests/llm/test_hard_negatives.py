"""Hard negatives against scoring every pair, on made-up vectors."""

import math

import numpy as np
import pytest

from ticklens.llm import hard_negatives as module
from ticklens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score int, windows string"


def every_pair(rows, is_anchor):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in filter(is_anchor, rows):
        label, own = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in rows.items()
                        if i != a and len(v) == len(own))
        for top, positive in [s for s in scores if rows[s[1]][0] == label][:5]:
            near = [(s, i) for s, i in scores if rows[i][0] != label and 80 * -top <= 100 * -s <= 100 * -top][:5]
            found |= {(a, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(near, 1)}
    return found


def clustered(seed, n, width, labels):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    return [(i, int(rng.integers(labels)), (centres[rng.integers(6)] + 0.3 * rng.normal(size=width)).tolist())
            for i in range(n)]


def check(spark, rows):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    found = [tuple(r) for r in hard_negatives(table, "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found))
    assert set(found) == every_pair(rows, lambda i: i % 10 == 0)
    return found


@pytest.mark.parametrize("stripe", [module.STRIPE_VECTORS, 40])
def test_matches_scoring_every_pair(spark, monkeypatch, stripe):
    monkeypatch.setattr(module, "STRIPE_VECTORS", stripe)
    monkeypatch.setattr(module, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 7)
    assert len(check(spark, clustered(3, 300, 8, 4))) > 200


def test_ties_and_odd_vectors(spark):
    same = [(i, i % 2, [0.5, 0.25, 0.0]) for i in range(60)]
    odd = [(100, 1, None), (101, 1, []), (110, None, [1.0, 1.0, 1.0]), (120, 1, [0.0, 0.0, 0.0]),
           (130, 0, [math.nan, 1.0, 1.0]), (140, 0, [math.inf, 1.0, 1.0]), (150, 0, [None, 1.0, 1.0]),
           (160, 0, [1.0, 2.0]), (161, 0, [1.0, 2.0]), (162, 3, [1.0, 1.9]), (None, 1, [0.5, 0.25, 0.0]),
           (170, 7, [-1.0, 0.0, 0.0]), (171, 7, [1.0, 0.0, 0.0])]
    check(spark, same + odd)


def test_products_beyond_doubles_are_exact(spark):
    near = [(i, i % 2, [3e5 + i / 256, 2e5, 1.0]) for i in range(40)]
    assert check(spark, near)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0
