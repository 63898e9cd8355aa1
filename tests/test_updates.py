"""Updates from received ratings: equal to starting over, in any portions, repeated or stopped midway."""

import numpy as np
import pytest

from reelrank.operators import factorization as fz

STATISTICS = ("most_rated", "monthly_most_rated", "average_scores", "genre_top_movies")


def test_folded_in_vectors_solve_their_least_squares(spark):
    rng = np.random.default_rng(3)
    items = {m: rng.normal(size=4) for m in range(30)}
    scores = [(u, int(m), float(rng.integers(1, 6))) for u in range(20) for m in rng.integers(0, 35, 1 + 3 * u)]
    factors = spark.createDataFrame([(m, v.tolist()) for m, v in items.items()], "id long, vec array<double>")
    got = {r.id: np.array(r.vec) for r in fz.fold_in(
        spark.createDataFrame(scores, "uid long, mid long, score double"), factors, rank=4, reg_param=0.1).collect()}
    known = [(u, items[m], s) for u, m, s in scores if m in items]
    assert set(got) == {u for u, *_ in known}
    for u, x in got.items():
        own = [(v, s) for k, v, s in known if k == u]
        assert np.abs(sum(v * (v @ x - s) for v, s in own) + 0.1 * len(own) * x).max() < 1e-8
