"""Hard negatives against a plain loop over all pairs, with repeated, broken and uneven rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"


def plain(rows, anchors):
    known = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab, *_ in rows
             if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, label, v in known:
        if not anchors(a):
            continue
        ranked = sorted((-score(v, w), i, lab) for i, lab, w in known)
        for s, p, _ in [r for r in ranked if r[2] == label and r[1] != a][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(near)]
    return Counter(out)


def test_matches_a_plain_loop(spark, monkeypatch):
    rng = random.Random(4)
    point = lambda n=6: [rng.gauss(0.3, 0.4) for _ in range(n)]
    rows = [(k, point(), rng.choice([0, 0, 0, 1, 2])) for k in range(300)]
    rows += [(k, [0.5] * 6, k % 3) for k in range(300, 340)]  # many equal scores
    rows += [rows[10], rows[20], rows[20]]  # repeated rows, anchors among them
    rows += [(None, point(), 1), (400, None, 1), (410, point(), None), (420, [1.0, None], 0), (430, [float("nan")] * 6, 0),
             (440, [float("inf")] * 6, 1), (450, point(3), 1), (460, [], 0), (470, [40.0, -30.0, 0.0, 9.0, 1.0, 7.0], 2)]
    monkeypatch.setattr(hn, "WAVE", 100)
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 100 and Counter(map(tuple, got)) == want


def test_without_anchors_or_partners(spark):
    one = spark.createDataFrame([(1, [0.5], 1, "x")], SCHEMA)
    for df in (one, one.limit(0)):
        for anchors in (F.col("vec_id") == 1, F.lit(False)):
            assert hn.hard_negatives(df, anchors).count() == 0


@pytest.mark.parametrize("depth, size", [(1, 5), (64, 300), (3000, 40), (8, 1 << 25)])
def test_scores_from_remainders_are_exact(depth, size):
    rng = np.random.default_rng(depth)
    a, b = (rng.integers(-size, size + 1, (n, depth)) for n in (7, 9))
    a[0], b[0], b[1] = size, size, -size
    primes = hn.primes_for(min(depth, hn.DEPTH), depth * size * size)
    planes = [[hn.remainders(x, p).astype(np.float32) for p in primes] for x in (a, b)]
    assert np.array_equal(hn.exact_scores(*planes, primes), a @ b.T)
