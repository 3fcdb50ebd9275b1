"""Hard negatives against all pairs, and exact products by remainders."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchscope.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, positive_id string"


def all_pairs(rows, positives, negatives):
    usable = [(i, label, [math.floor(256 * x) for x in e]) for i, e, label, *_ in rows
              if None not in (i, label, e) and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(anchor, positive, n, i, -p, -score) for n, (score, i, _) in enumerate(window[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Vectors made up for the test: few different values, so that scores tie, and odd rows."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 5, 6).astype(float).tolist(), int(i % 3), 1, "x") for i in range(200)]
    odd = [None, [], [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [3.0, 3.0], [1.5] * 9]
    rows += [(200 + n, e, 0, None, None) for n, e in enumerate(odd)]
    return rows + [(300, [1.0] * 6, None, None, None), (None, [1.0] * 6, 1, None, None)]


def test_same_as_all_pairs(spark, vectors, monkeypatch):
    df = spark.createDataFrame(vectors, SCHEMA).repartition(5)
    expected = all_pairs(vectors, 5, 10)
    assert len(expected) > 500
    assert sorted(map(tuple, h.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == expected
    monkeypatch.setattr(h, "ANCHORS_PER_PASS", 7)
    assert sorted(map(tuple, h.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == expected


def test_nothing_to_mine(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA)
    assert h.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert h.mine_hard_negatives(df, F.lit(False)).count() == 0
    assert h.mine_hard_negatives(df.where("label = 1"), F.lit(True)).count() == 0


@pytest.mark.parametrize("dimensions, largest", [(1, 3), (64, 300), (300, 5000), (700, 1 << 24)])
def test_products_are_exact(dimensions, largest):
    rng = np.random.default_rng(dimensions)
    a, b = (rng.integers(-largest, largest + 1, (20, dimensions)) for _ in "ab")
    a[0], b[0], b[1] = largest, largest, -largest
    product = h.ResidueProduct(a, h.primes_for(dimensions * largest**2, dimensions))
    assert (product(b) == a @ b.T).all()
