import math

import pytest

from reelrank.plans import offline as op
from tests.oracle import assert_same, duck

CASES = [
    ("predict_ratings", op.predict_ratings, op.PREDICT_RATINGS_SQL),
    ("model_rmse", op.model_rmse, op.MODEL_RMSE_SQL),
    ("model_rmse_pair_join", op.model_rmse_pair_join, op.MODEL_RMSE_PAIR_JOIN_SQL),
    ("user_recommendations", op.user_recommendations, op.USER_RECOMMENDATIONS_SQL),
    ("user_recommendations_unseen", op.user_recommendations_unseen, op.USER_RECOMMENDATIONS_UNSEEN_SQL),
    ("item_similarity", op.item_similarity, op.ITEM_SIMILARITY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_root, name, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd), sql)


def test_item_similarity_approx_recall(spark, small_dir):
    exact = {(r[0], r[1]): r[2] for r in duck(small_dir).execute(op.ITEM_SIMILARITY_SQL).fetchall()}
    got = op.item_similarity_approx(spark, small_dir).collect()
    pairs = [(r.mid, r.neighbor) for r in got]
    assert len(pairs) == len(set(pairs))
    assert all(p in exact and math.isclose(r.sim, exact[p], rel_tol=1e-9) for p, r in zip(pairs, got))
    assert len(pairs) >= 0.95 * len(exact)


def test_user_recommendations_approx_recall(spark, small_dir):
    exact = {(r[0], r[2]): r[3] for r in duck(small_dir).execute(op.USER_RECOMMENDATIONS_SQL).fetchall()}
    got = op.user_recommendations_approx(spark, small_dir).collect()
    found = 0
    per_user = {}
    for r in got:
        assert r.r > 0
        per_user.setdefault(r.uid, []).append((r.rank, r.r, r.mid))
        if (r.uid, r.mid) in exact:
            assert math.isclose(r.r, exact[(r.uid, r.mid)], rel_tol=1e-9)
            found += 1
    for rows in per_user.values():
        rows.sort()
        assert len(rows) <= 10 and len({m for _, _, m in rows}) == len(rows)
        assert [x[0] for x in rows] == list(range(1, len(rows) + 1))
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
    assert found >= 0.9 * len(exact)


def test_zero_and_nan_vectors_have_no_neighbours(spark):
    from reelrank.operators import factorization as fz
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 0.0]), (4, [float("nan"), 1.0])],
                               "id long, vec array<double>")
    got = sorted(map(tuple, fz.similar_items(df, rank=2).select("mid", "neighbor").collect()))
    assert got == [(1, 2), (2, 1)]
