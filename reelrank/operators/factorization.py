"""Explicit-feedback matrix factorisation (ALS) and everything computed from factor tables.

Factor tables are ``(id, vec array<double>)``; the same downstream operators score learned
factors from :func:`fit_factors` and the deterministic stand-in factors of
:mod:`reelrank.functions.factors`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.factors import item_vector, user_vector
from reelrank.functions.vectors import dot, dot_fixed
from reelrank.operators import blocked, pruned
from reelrank.operators.topk import nest_neighbours, top_k
from reelrank.session import shared_dir

RANK = 10
ITERATIONS = 1
REG_PARAM = 0.01
SEED = 42
TOP_K = 10
# Tuning grid: ranks, then regularisation values in the order they are tried.
TUNING_RANKS = (30, 40, 50, 60, 70)
TUNING_REG_PARAMS = (1.0, 0.1, 0.01)
TUNING_ITERATIONS = 5
# (rank, iterations) compared on held-out ratings: the served model, then a tuned one.
HOLDOUT_SETTINGS = ((RANK, ITERATIONS), (50, TUNING_ITERATIONS))
#: Ratings that one task of training holds, about.
BLOCK_RATINGS = 5_000_000


def stand_in_user_factors(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.col("uid").alias("id")).distinct().withColumn("vec", user_vector("id"))


def stand_in_item_factors(ids: DataFrame) -> DataFrame:
    return ids.select(F.col("mid").alias("id")).distinct().withColumn("vec", item_vector("id"))


def short_ids(ratings: DataFrame, column: str, short: str) -> DataFrame:
    """Each distinct id of ``column`` with its own 32-bit number ``short``: the only ids that Spark ML's ALS takes.

    Row ``k`` of partition ``p`` gets ``k * partitions + p``, so numbering needs no sort. The numbers are
    checkpointed, as a recomputed partition could hold its ids in another order.
    """
    shared_dir(ratings.sparkSession)
    ids = ratings.select(column).distinct().withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33)
    partitions = ids.agg(F.max(part)).first()[0] or 0
    return ids.select(column, ((F.col("_row") % (1 << 33)) * (partitions + 1) + part).cast("int").alias(short))


def training_input(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(user, item, score)`` of every rating row with 32-bit ids, and the tables ``(uid, user)`` and ``(mid, item)``."""
    users, items = short_ids(ratings, "uid", "user"), short_ids(ratings, "mid", "item")
    data = ratings.select("uid", "mid", F.col("score").cast("float").alias("score")).join(items, "mid").join(users, "uid")
    return data.select("user", "item", "score"), users, items


def training_blocks(ratings: int) -> int:
    """Blocks of users, and of items, to train on so many ratings; a task reads one block, so more ratings need more of them."""
    return max(10, math.ceil(ratings / BLOCK_RATINGS))


def als(rank: int, iterations: int, reg_param: float, seed: int = SEED, ratings: int = 0) -> ALS:
    """The estimator for a number of ``ratings``. It stores the item vectors after each pass, which deletes the user vectors shuffled for it: several
    copies of each. Otherwise those of all passes stay on disk."""
    blocks = training_blocks(ratings)
    return ALS(rank=rank, maxIter=iterations, regParam=reg_param, seed=seed, userCol="user", itemCol="item",
               ratingCol="score", coldStartStrategy="drop", checkpointInterval=1, numUserBlocks=blocks, numItemBlocks=blocks)


def fit_factors(ratings: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, reg_param: float = REG_PARAM,
                seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Train explicit ALS on every rating row, repeats too: ``(user_factors, item_factors)`` as ``(id, vec)``.

    Training starts from random vectors; a single pass need not predict better than the mean score does.
    """
    data, users, items = training_input(ratings)
    model = als(rank, iterations, reg_param, seed, ratings.count()).fit(data)

    def by_id(factors: DataFrame, ids: DataFrame, column: str, short: str) -> DataFrame:
        return (factors.withColumnRenamed("id", short).join(ids, short)
                .select(F.col(column).alias("id"), F.col("features").cast("array<double>").alias("vec")))
    return by_id(model.userFactors, users, "uid", "user"), by_id(model.itemFactors, items, "mid", "item")


def fold_in(scores: DataFrame, item_factors: DataFrame, rank: int = RANK, reg_param: float = REG_PARAM) -> DataFrame:
    """User vectors ``(id, vec)`` that fit ``(uid, mid, score)`` rows best while the item vectors stay as they are.

    Each vector minimises the sum over a user's scores of squared error plus ``reg_param`` times its squared length:
    the least squares that training solves for its users. Scores of items without a vector are left out, and so are users
    who have no others. A user's equations are sums, so they are added up in parallel however many scores there are.
    """
    items = item_factors.select(F.col("id").alias("mid"), F.col("vec").alias("v"))
    cells = [(i, j) for i in range(rank) for j in range(i, rank)]
    v = [F.col("v")[i] for i in range(rank)]
    sums = (scores.join(items, "mid").groupBy("uid")
            .agg(F.array(*[F.sum(v[i] * v[j]) for i, j in cells]).alias("a"),
                 F.array(*[F.sum(v[i] * F.col("score")) for i in range(rank)]).alias("b"), F.count(F.lit(1)).alias("n")))
    return sums.mapInArrow(_solver(rank, reg_param), "id long, vec array<double>")


def _solver(rank: int, reg_param: float):
    def solve(batches):
        import numpy as np
        import pyarrow as pa

        upper = np.triu_indices(rank)
        for batch in batches:
            a = np.zeros((len(batch), rank, rank))
            a[:, upper[0], upper[1]] = batch["a"].flatten().to_numpy().reshape(len(batch), -1)
            a[:, upper[1], upper[0]] = a[:, upper[0], upper[1]]
            a[:, range(rank), range(rank)] += reg_param * batch["n"].to_numpy()[:, None]
            vectors = np.linalg.solve(a, batch["b"].flatten().to_numpy().reshape(-1, rank, 1))
            yield pa.RecordBatch.from_arrays([batch["uid"], pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * rank, vectors.ravel())], ["id", "vec"])
    return solve


def held_out_ratings(ratings: DataFrame) -> DataFrame:
    """``(uid, mid, score)`` of the newest row of each user with two movies or more; ties go to the smaller mid, then score."""
    newest = F.max(F.struct("timestamp", F.bitwise_not("mid").alias("m"), (-F.col("score")).alias("s"))).alias("_n")
    return (ratings.groupBy("uid").agg(newest, F.min("mid").alias("_a"), F.max("mid").alias("_b")).where("_a <> _b")
            .select("uid", F.bitwise_not("_n.m").alias("mid"), (-F.col("_n.s")).alias("score")))


def holdout_error(ratings: DataFrame, settings: Sequence[tuple[int, int]] = HOLDOUT_SETTINGS,
                  reg_param: float = REG_PARAM) -> list[tuple]:
    """Errors on each user's newest rating for models that never saw that user and movie together.

    One tuple per ``(rank, iterations)`` of ``settings``: rank, iterations, reg_param, test_rows, train_rmse,
    test_rmse, mean_rmse (predicting the mean training score). Movies without training rows aren't tested.
    """
    held = held_out_ratings(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    train = ratings.join(held, ["uid", "mid"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tested = held.join(train.select("mid").distinct(), "mid", "left_semi")
        mean = train.agg(F.avg("score")).first()[0]
        n, mean_rmse = rmse(tested.withColumn("err", F.col("score") - F.lit(mean))).first()
        rows = []
        for rank, iterations in settings:
            users, items = fit_factors(train, rank, iterations, reg_param)
            train_rmse, test_rmse = (model_error(part, users, items, rank) for part in (train, tested))
            rows.append((rank, iterations, reg_param, n, train_rmse, test_rmse, mean_rmse))
        return rows
    finally:
        train.unpersist()
        held.unpersist()


def factor_table(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Both sides in one long table: ``(side, id, features)``."""
    return (user_factors.select(F.lit("user").alias("side"), "id", F.col("vec").alias("features"))
            .unionByName(item_factors.select(F.lit("item").alias("side"), "id", F.col("vec").alias("features"))))


def predict(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``(uid, mid, prediction)`` for each pair; pairs without both factors vanish."""
    u = user_factors.select(F.col("id").alias("uid"), F.col("vec").alias("_u"))
    i = item_factors.select(F.col("id").alias("mid"), F.col("vec").alias("_i"))
    return pairs.join(u, "uid").join(i, "mid").withColumn("prediction", dot(F.col("_u"), F.col("_i"))).drop("_u", "_i")


def model_error(scores: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int) -> float:
    """RMSE of a model's predictions of ``(uid, mid, score)`` rows, without those that lack a factor.

    Item vectors are broadcast, a bounded number at a time, so that no rating is shuffled together with a vector.
    """
    waves = max(1, math.ceil(item_factors.count() * (rank + 1) * 8 / blocked.BROADCAST_BYTES))
    n, total = 0, 0.0
    for wave in range(waves):
        items = F.broadcast(item_factors.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave))
        error = F.col("score") - F.col("prediction")
        part = predict(scores, user_factors, items).agg(F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("total")).first()
        n, total = n + part.n, total + (part.total or 0.0)
    return math.sqrt(total / n) if n else math.nan


def stand_in_prediction(uid: str = "uid", mid: str = "mid"):
    return dot_fixed(user_vector(uid), item_vector(mid), RANK)


def rmse(errors: DataFrame, weight: str | None = None) -> DataFrame:
    """One row ``(n, rmse)`` from ``err`` (and an optional row weight)."""
    if weight is None:
        return errors.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"))
    w = F.col(weight)
    return errors.agg(F.sum(w).cast("long").alias("n"),
                      F.sqrt(F.sum(w * F.col("err") * F.col("err")) / F.sum(w)).alias("rmse"))


def pair_join_errors(ratings: DataFrame, prediction) -> DataFrame:
    """Errors as a self-join on (uid, mid) would give them, without materialising the join.

    A pair rated ``d`` times joins into ``d x d`` rows, each carrying the left row's score, so
    each stored row's squared error is counted ``d`` times: aggregate per pair, weight by ``d``.
    """
    per_pair = (ratings.withColumn("_e", F.col("score") - prediction)
                .groupBy("uid", "mid")
                .agg(F.count(F.lit(1)).alias("d"), F.sum(F.col("_e") * F.col("_e")).alias("sse")))
    return per_pair.agg(F.sum(F.col("d") * F.col("d")).cast("long").alias("n"),
                        F.sqrt(F.sum(F.col("d") * F.col("sse")) / F.sum(F.col("d") * F.col("d"))).alias("rmse"))


def recommend(user_factors: DataFrame, item_factors: DataFrame, k: int = TOP_K, floor: float = 0.0,
              exclude: DataFrame | None = None, rank: int = RANK) -> DataFrame:
    """Exact per-user top-``k`` items by predicted score above ``floor``: ``(uid, rank, mid, r)``.

    Restrict ``item_factors`` to the candidate items (e.g. the catalog) *before* calling, so
    every user gets a full list from the candidates. ``exclude`` removes ``(uid, mid)`` pairs.
    """
    users = blocked.vector_rows(user_factors, "id", "vec", rank)
    items = blocked.vector_rows(item_factors, "id", "vec", rank)
    partial = pruned.top_products(users, items, k, rank, floor, exclude)
    ranked = top_k(partial, ["uid"], [F.desc("r"), F.asc("mid")], k)
    return ranked.select("uid", F.col("rank").cast("int"), "mid", "r")


def similar_items(item_factors: DataFrame, threshold: float = 0.6, rank: int = RANK) -> DataFrame:
    """All ordered pairs of distinct items with factor cosine above ``threshold``; zero or
    non-finite vectors take no part. Returns ``(mid, neighbor, sim)``."""
    items = blocked.vector_rows(item_factors, "id", "vec", rank)
    return pruned.similar_pairs(items, threshold, rank)


def similar_lists(item_factors: DataFrame, threshold: float = 0.6, rank: int = RANK) -> DataFrame:
    """The pairs of :func:`similar_items` as one row per item, ``(mid, recs)``: its neighbours ``(mid, r)``, highest ``r`` first.

    Items without neighbours have no row. Lists are made without shuffling pairs, unless there are too many items to
    broadcast or an id has several vectors.
    """
    items = blocked.vector_rows(item_factors, "id", "vec", rank)
    large = items.count() * (rank + 1) * 8 > blocked.BROADCAST_BYTES
    if large or not items.groupBy("id").count().where("count > 1").isEmpty():
        return nest_neighbours(pruned.similar_pairs(items, threshold, rank))
    return pruned.similar_lists(items, threshold, rank)


def tune_als(ratings: DataFrame, ranks: Sequence[int] = TUNING_RANKS,
             reg_params: Sequence[float] = TUNING_REG_PARAMS, max_iter: int = TUNING_ITERATIONS,
             seed: int = SEED, parallelism: int = 4) -> list[tuple[int, float, float]]:
    """Fit one Spark ML ALS model per (rank, reg_param) and score each by training RMSE.

    The training input is persisted once and shared by every fit; up to ``parallelism`` fits run
    as concurrent Spark jobs (as ``CrossValidator(parallelism=...)`` does), which keeps the cluster
    busy while each fit waits on its many small stages. Results come back in grid order.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark import inheritable_thread_target

    data = training_input(ratings)[0].repartition("user").persist(StorageLevel.MEMORY_AND_DISK)
    scores = data.select(F.col("user").alias("uid"), F.col("item").alias("mid"), "score")
    grid, total = [(int(r), float(reg)) for r in ranks for reg in reg_params], data.count()

    def fit_one(setting: tuple[int, float]) -> tuple[int, float, float]:
        r, reg = setting
        model = als(r, max_iter, reg, seed, total).fit(data)
        users, items = (factors.select("id", F.col("features").cast("array<double>").alias("vec"))
                        for factors in (model.userFactors, model.itemFactors))
        return r, reg, model_error(scores, users, items, r)

    try:
        with ThreadPool(max(1, min(parallelism, len(grid)))) as pool:
            return pool.map(inheritable_thread_target(data.sparkSession)(fit_one), grid)
    finally:
        data.unpersist()
