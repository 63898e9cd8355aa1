"""Learned-factor jobs: no fixed values, so check shapes, invariants and fit quality."""

import math
import time

import numpy as np
from pyspark.sql import functions as F

from reelrank.operators import factorization as fz
from reelrank.plans import offline as op
from reelrank.sources.tables import read_table
from tests.oracle import shuffled_bytes


def _with_vectors(ratings, factors):
    u = factors.where("side = 'user'").select(F.col("id").alias("uid"), F.col("features").alias("u"))
    i = factors.where("side = 'item'").select(F.col("id").alias("mid"), F.col("features").alias("i"))
    return ratings.join(u, "uid").join(i, "mid").select("uid", "mid", "score", "u", "i").toPandas()


def test_als_factors_cover_every_id_and_fit_the_users(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    f = op.als_factors(spark, small_dir).cache()
    users = {r.id for r in f.where("side = 'user'").collect()}
    items = {r.id for r in f.where("side = 'item'").collect()}
    assert users == {r.uid for r in ratings.select("uid").distinct().collect()}
    assert items == {r.mid for r in ratings.select("mid").distinct().collect()}
    assert f.count() == len(users) + len(items)
    assert all(len(r.features) == 10 and all(math.isfinite(x) for x in r.features) for r in f.collect())
    # Each user vector solves its regularised least squares: the gradient of the loss vanishes.
    for _, rows in _with_vectors(ratings.where("uid % 50 = 3"), f).groupby("uid"):
        u, i = rows["u"].iloc[0], np.stack(rows["i"])
        gradient = i.T @ (i @ u - rows["score"].to_numpy()) + 0.01 * len(rows) * np.asarray(u)
        assert np.abs(gradient).max() < 1e-3 * len(rows) * (1 + np.abs(i).max()) ** 2


def test_five_passes_beat_the_mean_score(spark, small_dir):
    rows = _with_vectors(read_table(spark, small_dir, "ratings"), op.als_factors(spark, small_dir, iterations=5))
    predicted = (np.stack(rows["u"]) * np.stack(rows["i"])).sum(axis=1)
    assert ((rows["score"] - predicted) ** 2).mean() < rows["score"].var()


def test_factors_of_ids_beyond_32_bits(spark):
    far = 1 << 40
    rows = [(far + u, -far - m, float(1 + (u + m) % 5), 0) for u in range(12) for m in range(8)]
    users, items = fz.fit_factors(spark.createDataFrame(rows, "uid long, mid long, score double, timestamp long"))
    assert {r.id for r in users.collect()} == {r[0] for r in rows}
    assert {r.id for r in items.collect()} == {r[1] for r in rows}


def test_the_newest_rating_is_held_out(spark):
    rows = [(1, 5, 3.0, 10), (1, 6, 4.0, 20), (1, 4, 2.0, 20), (1, 4, 1.5, 20), (2, 5, 3.0, 10), (2, 5, 1.0, 30)]
    held = fz.held_out_ratings(spark.createDataFrame(rows, "uid long, mid long, score double, timestamp long"))
    assert [tuple(r) for r in held.collect()] == [(1, 4, 1.5)]


def test_holdout_errors(spark, tiny_dir):
    served, tuned = op.als_holdout_error(spark, tiny_dir).orderBy("rank").collect()
    assert (served.rank, served.iterations, tuned.rank, tuned.iterations) == (10, 1, 50, 5)
    assert served.test_rows == tuned.test_rows > 0 and served.mean_rmse == tuned.mean_rmse
    assert tuned.train_rmse < served.train_rmse
    assert all(r.train_rmse < r.test_rmse < math.inf for r in (served, tuned))


def test_als_item_similarity_is_symmetric_and_bounded(spark, small_dir):
    rows = op.als_item_similarity(spark, small_dir).collect()
    rated = {r.mid for r in read_table(spark, small_dir, "ratings").select("mid").distinct().collect()}
    sims = {(r.mid, r.neighbor): r.sim for r in rows}
    assert len(sims) == len(rows) and rows
    assert len(rows) < 0.3 * len(rated) ** 2
    for (a, b), s in sims.items():
        assert a != b and a in rated and b in rated
        assert 0.6 < s <= 1 + 1e-9
        assert sims[(b, a)] == s


def test_offline_recommendations_lists(spark, small_dir):
    rows = op.offline_recommendations(spark, small_dir).collect()
    catalog = {r.mid for r in read_table(spark, small_dir, "movies").select("mid").collect()}
    per_user = {}
    for r in rows:
        assert r.mid in catalog and r.r > 0
        per_user.setdefault(r.uid, []).append((r.rank, r.r, r.mid))
    assert per_user
    for lst in per_user.values():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, len(lst) + 1)) and len(lst) <= 10
        assert len({x[2] for x in lst}) == len(lst)
        assert all(a[1] >= b[1] for a, b in zip(lst, lst[1:]))


def test_als_tuning_grid(spark, tiny_dir):
    rows = op.als_tuning(spark, tiny_dir).collect()
    assert len(rows) == 15
    assert sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.rmse == min(r.rmse for r in rows)
    by = {(r.rank, r.reg_param): r.rmse for r in rows}
    for rank in (30, 40, 50, 60, 70):
        assert math.isfinite(by[(rank, 1.0)]) and by[(rank, 0.01)] < by[(rank, 1.0)]


def test_training_keeps_the_shuffled_vectors_of_no_earlier_pass(spark):
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(4000) for m in range(u % 7, 40, 7)]
    data = fz.training_input(spark.createDataFrame(rows, "uid long, mid long, score double"))[0].persist()
    data.count()
    start = shuffled_bytes(spark)
    fz.als(40, 6, 0.1).fit(data)
    vectors = 4000 * 40 * 4
    time.sleep(2)  # files are deleted in the background
    assert shuffled_bytes(spark) - start < vectors


def test_error_of_a_model_is_the_same_in_several_waves(spark, monkeypatch):
    vectors = lambda n: spark.createDataFrame([(k, [1.0, float(k)]) for k in range(n)], "id long, vec array<double>")
    scores = spark.createDataFrame([(u, m, 3.0) for u in range(4) for m in range(9)], "uid long, mid long, score double")
    expected = math.sqrt(sum((3 - 1 - u * m) ** 2 for u in range(4) for m in range(8)) / 32)
    for size in (1 << 20, 60):
        monkeypatch.setattr(fz.blocked, "BROADCAST_BYTES", size)
        assert math.isclose(fz.model_error(scores, vectors(4), vectors(8), 2), expected)


def test_more_ratings_are_trained_in_more_blocks(spark):
    assert fz.als(5, 1, 0.1).getNumUserBlocks() == 10
    model = fz.als(5, 1, 0.1, ratings=30 * fz.BLOCK_RATINGS)
    assert (model.getNumUserBlocks(), model.getNumItemBlocks()) == (30, 30)
