"""Offline recommendation jobs: factor training and tuning, prediction error, user lists, neighbours."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.factors import ITEM_MULTIPLIERS, MODULUS, USER_MULTIPLIERS
from reelrank.operators import approximate
from reelrank.operators import factorization as fz
from reelrank.operators.topk import nest_ranked
from reelrank.session import run_dir
from reelrank.sources.store import nest_and_store, replace_table, store_neighbour_lists, write_and_read
from reelrank.sources.tables import read_table


def _vector_sql(id_col: str, mults: tuple[int, ...], prefix: str) -> str:
    x = f"((({id_col}) % {MODULUS} + {MODULUS}) % {MODULUS})"
    return ", ".join(f"CAST(({x} * {x} * {c} + {x} * {c + 7}) % {MODULUS} AS DOUBLE) / {MODULUS} - 0.5 AS {prefix}{j}"
                     for j, c in enumerate(mults, 1))


def _dot_sql(a: str, b: str, n: int = 10) -> str:
    return " + ".join(f"{a}{j} * {b}{j}" for j in range(1, n + 1))


_UF = f"SELECT uid, {_vector_sql('uid', USER_MULTIPLIERS, 'g')} FROM (SELECT DISTINCT uid FROM ratings)"
_MF_CATALOG = f"SELECT mid, {_vector_sql('mid', ITEM_MULTIPLIERS, 'f')} FROM (SELECT DISTINCT mid FROM movies)"
_MF_RATED = f"SELECT mid, {_vector_sql('mid', ITEM_MULTIPLIERS, 'f')} FROM (SELECT DISTINCT mid FROM ratings)"
_PRED_ROW = (f"SELECT r.*, {_vector_sql('r.uid', USER_MULTIPLIERS, 'g')}, {_vector_sql('r.mid', ITEM_MULTIPLIERS, 'f')} "
             "FROM ratings r")

PREDICT_RATINGS_SQL = (f"SELECT uid, mid, {_dot_sql('g', 'f')} AS prediction FROM ("
                       f"SELECT DISTINCT uid, mid, {_vector_sql('uid', USER_MULTIPLIERS, 'g')}, "
                       f"{_vector_sql('mid', ITEM_MULTIPLIERS, 'f')} FROM ratings)")
MODEL_RMSE_SQL = (f"SELECT count(*) AS n, sqrt(avg((score - ({_dot_sql('g', 'f')})) ** 2)) AS rmse "
                  f"FROM ({_PRED_ROW})")
MODEL_RMSE_PAIR_JOIN_SQL = (
    f"WITH p AS ({_PRED_ROW}) SELECT count(*) AS n, sqrt(avg((a.score - ({_dot_sql('a.g', 'a.f')})) ** 2)) AS rmse "
    "FROM p a JOIN ratings b ON a.uid = b.uid AND a.mid = b.mid")


def _top_sql(items: str, unseen: bool = False) -> str:
    cond = ("AND NOT EXISTS (SELECT 1 FROM ratings x WHERE x.uid = u.uid AND x.mid = m.mid)" if unseen else "")
    return (f"WITH u AS ({_UF}), m AS ({items}), p AS (SELECT u.uid, m.mid, {_dot_sql('u.g', 'm.f')} AS r "
            f"FROM u CROSS JOIN m WHERE true {cond}) "
            "SELECT uid, CAST(rank AS INTEGER) AS rank, mid, r FROM (SELECT uid, row_number() OVER "
            "(PARTITION BY uid ORDER BY r DESC, mid) AS rank, mid, r FROM p WHERE r > 0) WHERE rank <= 10")


USER_RECOMMENDATIONS_SQL = _top_sql(_MF_CATALOG)
USER_RECOMMENDATIONS_UNSEEN_SQL = _top_sql(_MF_CATALOG, unseen=True)
ITEM_SIMILARITY_SQL = (
    f"WITH m AS ({_MF_RATED}), n AS (SELECT *, sqrt({_dot_sql('f', 'f')}) AS nrm FROM m), "
    f"s AS (SELECT a.mid, b.mid AS neighbor, ({_dot_sql('a.f', 'b.f')}) / (a.nrm * b.nrm) AS sim "
    "FROM n a JOIN n b ON a.mid <> b.mid) SELECT * FROM s WHERE sim > 0.6")


# ---- stand-in factor jobs ------------------------------------------------------------------
def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted score of every distinct rated (uid, mid) pair."""
    pairs = read_table(spark, data_dir, "ratings").select("uid", "mid").distinct()
    return pairs.withColumn("prediction", fz.stand_in_prediction())


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predictions against every stored rating row."""
    ratings = read_table(spark, data_dir, "ratings")
    return fz.rmse(ratings.withColumn("err", F.col("score") - fz.stand_in_prediction()))


def model_rmse_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error with actual and predicted ratings joined on (uid, mid), repeats multiplying."""
    return fz.pair_join_errors(read_table(spark, data_dir, "ratings"), fz.stand_in_prediction())


def user_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top ten catalog movies per rating user by predicted score (rated movies included).

    Writes one row per uid with its ordered ``(mid, r)`` list and returns the long form.
    """
    ratings = read_table(spark, data_dir, "ratings")
    top = fz.recommend(fz.stand_in_user_factors(ratings), fz.stand_in_item_factors(read_table(spark, data_dir, "movies")))
    return nest_and_store(top, out_dir or run_dir(spark, "user-recs"), "uid", ("mid", "r"))


def user_recommendations_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten catalog movies per user by predicted score, leaving out movies they rated."""
    ratings = read_table(spark, data_dir, "ratings")
    return fz.recommend(fz.stand_in_user_factors(ratings),
                        fz.stand_in_item_factors(read_table(spark, data_dir, "movies")),
                        exclude=ratings.select("uid", "mid"))


def user_recommendations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user top ten catalog movies found within shared LSH buckets (for very large catalogs)."""
    ratings = read_table(spark, data_dir, "ratings")
    return approximate.recommend_approx(fz.stand_in_user_factors(ratings),
                                        fz.stand_in_item_factors(read_table(spark, data_dir, "movies")))


def item_similarity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All ordered pairs of rated movies whose factor cosine exceeds 0.6.

    Writes one row per movie with its neighbour list (none for movies without neighbours).
    """
    lists = fz.similar_lists(fz.stand_in_item_factors(read_table(spark, data_dir, "ratings")))
    return store_neighbour_lists(lists, out_dir or run_dir(spark, "movie-recs"))


def item_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie neighbour pairs above 0.6 found within shared LSH buckets."""
    return approximate.similar_items_approx(fz.stand_in_item_factors(read_table(spark, data_dir, "ratings")))


# ---- learned factor jobs -------------------------------------------------------------------
def als_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                iterations: int = fz.ITERATIONS) -> DataFrame:
    """User and movie factor vectors of rank-10 ALS trained on all ratings with a fixed seed.

    The factor table is stored for the downstream scoring jobs and returned from storage.
    """
    users, items = fz.fit_factors(read_table(spark, data_dir, "ratings"), iterations=iterations)
    return write_and_read(fz.factor_table(users, items), out_dir or run_dir(spark, "factors"))


def als_item_similarity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movie neighbour table from learned factors: pairs with cosine above 0.6, stored one row per movie."""
    root = out_dir or run_dir(spark, "als-similarity")
    _, items = fz.fit_factors(read_table(spark, data_dir, "ratings"))
    stored = write_and_read(items, os.path.join(root, "item_factors"))
    return store_neighbour_lists(fz.similar_lists(stored), os.path.join(root, "movie_recs"))


def offline_tables(ratings: DataFrame, movies: DataFrame, out_dir: str, k: int = fz.TOP_K,
                   threshold: float = 0.6, fmt: str = "parquet", **options: str) -> dict[str, str]:
    """The offline job: train, then replace the user-list, neighbour and factor tables.

    * ``user_recs``: one row per uid with its ordered ``(mid, r)`` list over catalog movies;
    * ``movie_recs``: one row per mid with its neighbours above ``threshold`` (both directions);
    * ``factors``: the learned factor table, kept for downstream scoring.
    """
    spark = ratings.sparkSession
    users, items = fz.fit_factors(ratings)
    p = {n: os.path.join(out_dir, n) for n in ("factors", "user_recs", "movie_recs")}
    replace_table(fz.factor_table(users, items), p["factors"], fmt, **options)
    stored = spark.read.format(fmt).load(p["factors"])
    users = stored.where("side = 'user'").select("id", F.col("features").alias("vec"))
    items = stored.where("side = 'item'").select("id", F.col("features").alias("vec"))
    catalog = movies.select(F.col("mid").alias("id")).distinct()
    top = fz.recommend(users, items.join(catalog, "id"), k)
    replace_table(nest_ranked(top, "uid"), p["user_recs"], fmt, **options)
    store_neighbour_lists(fz.similar_lists(items, threshold), p["movie_recs"], fmt, **options)
    return p


def offline_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the offline job and return the per-user top-ten lists in long form."""
    paths = offline_tables(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"),
                           out_dir or run_dir(spark, "offline"))
    nested = spark.read.parquet(paths["user_recs"])
    return (nested.select("uid", F.posexplode("recs").alias("pos", "e"))
            .select("uid", (F.col("pos") + 1).cast("int").alias("rank"), "e.mid", "e.r"))


def als_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE of the fifteen grid settings and the best one (ties to the earlier setting)."""
    results = fz.tune_als(read_table(spark, data_dir, "ratings"))
    best = min(range(len(results)), key=lambda i: (results[i][2], i))
    rows = [(r, reg, err, i == best) for i, (r, reg, err) in enumerate(results)]
    return spark.createDataFrame(rows, "rank int, reg_param double, rmse double, best boolean")


def als_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the served and of a tuned model on each user's newest rating, which training leaves out."""
    return spark.createDataFrame(fz.holdout_error(read_table(spark, data_dir, "ratings")),
                                 "rank int, iterations int, reg_param double, test_rows long, train_rmse double, "
                                 "test_rmse double, mean_rmse double")
