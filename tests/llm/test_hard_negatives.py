"""Hard negatives against a search through all pairs. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.llm import hard_negatives


def expected(rows, anchors, positives=5, negatives=3):
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(anchors, sound):
        label, v = sound[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in sound.items() if i != a and len(w) == len(v))
        for p, positive in [(p, i) for p, i in scores if sound[i][0] == label][:positives]:
            found = [(s, i) for s, i in scores if sound[i][0] != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(found, 1)}
    return out


def clusters(seed, n, dims, spread):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    return [(i, rng.randrange(4), [c + rng.gauss(0, spread) for c in rng.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "SHARES", 3)
    rows = clusters(5, 700, 8, spread)
    same = rows[0][2]
    rows += [(1000 + i, i % 2, same) for i in range(60)]
    rows += [(2000, None, same), (2007, 1, None), (2010, 1, [None] + same[1:]), (2020, 1, [float("nan")] + same[1:]),
             (2030, 1, [float("inf")] + same[1:]), (None, 1, same), (2040, 1, [0.0] * 8), (2050, 1, [1.0, 2.0]), (2060, 1, [1.0, 1.9]), (2061, 2, [1.0, 1.5])]
    vectors = spark.createDataFrame([(*row, "extra") for row in rows], "vec_id long, label int, embedding array<double>, score string")
    got = {tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()}
    assert got == expected(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0


def test_ranges_leave_out_rows_but_no_hit():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 16)) / 20
    vectors = np.floor(300 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000, int), vectors)
    for query in vectors[:50]:
        least = 0.99 * (query @ query)
        found = bucket.candidates(query, least)
        assert found is not None and len(found) < 500
        assert set(np.flatnonzero(vectors @ query >= least)) <= set(found)
