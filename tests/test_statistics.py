import pytest

from reelrank.operators import stats
from reelrank.plans import statistics as st
from tests.oracle import assert_same, duck

CASES = [
    ("most_rated", st.most_rated, st.MOST_RATED_SQL),
    ("monthly_most_rated", st.monthly_most_rated, st.MONTHLY_MOST_RATED_SQL),
    ("rating_year_month", st.rating_year_month, st.RATING_YEAR_MONTH_SQL),
    ("monthly_top_movies", st.monthly_top_movies, st.MONTHLY_TOP_MOVIES_SQL),
    ("average_scores", st.average_scores, st.AVERAGE_SCORES_SQL),
    ("genre_top_movies", st.genre_top_movies, st.GENRE_TOP_MOVIES_SQL),
    ("genre_rating_counts", st.genre_rating_counts, st.GENRE_RATING_COUNTS_SQL),
    ("rating_users", st.rating_users, st.RATING_USERS_SQL),
    ("statistics_refresh", st.statistics_refresh, st.GENRE_TOP_MOVIES_SQL),
    ("movie_rating_histogram", st.movie_rating_histogram, st.MOVIE_RATING_HISTOGRAM_SQL),
    ("user_activity_months", st.user_activity_months, st.USER_ACTIVITY_MONTHS_SQL),
    ("genre_monthly_trend", st.genre_monthly_trend, st.GENRE_MONTHLY_TREND_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), duck(small_dir), sql) > 0


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_root, name, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd), sql)


def test_genre_top_movies_plan_limits_before_shuffle(spark, small_dir):
    plan = st.genre_top_movies(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_distinct_raters_within_five_percent(spark, small_dir):
    from pyspark.sql import functions as F
    from reelrank.sources.tables import read_table
    exact = read_table(spark, small_dir, "ratings").groupBy("mid").agg(F.count_distinct("uid").alias("exact"))
    got = st.movie_distinct_raters_approx(spark, small_dir).join(exact, "mid", "full")
    rows = got.collect()
    assert rows and all(abs(r.raters - r.exact) <= 0.05 * r.exact for r in rows)


def test_small_groups_of_raters_are_counted_exactly(spark):
    from reelrank.operators.stats import distinct_raters_approx
    rows = spark.range(200_000).selectExpr("id % 20000 AS mid", "id * 7919 AS uid")
    assert distinct_raters_approx(rows).where("abs(raters - 10) > 0.5").count() == 0


def test_activity_months_by_hand(spark):
    from reelrank.operators.stats import user_activity_months
    rows = spark.createDataFrame([(1, 0), (1, 0), (1, 1260759179), (2, 1260759179)], "uid long, timestamp long")
    got = sorted(map(tuple, user_activity_months(rows).collect()))
    assert got == [(1, 197001, 200912, 2), (2, 200912, 200912, 1)]


def test_grouping_by_user_takes_more_tasks_for_more_ratings(spark, monkeypatch):
    monkeypatch.setattr(stats, "PART_ROWS", 10)
    ratings = spark.createDataFrame([(k % 40, k % 7, 3.0, k * 10_000_000) for k in range(300)], "uid long, mid long, score double, timestamp long")
    assert stats.by_user(ratings).rdd.getNumPartitions() == 30
    assert stats.user_activity_months(ratings).rdd.getNumPartitions() == 30


def test_genre_raters_with_more_labels_than_bits(spark, monkeypatch):
    monkeypatch.setattr(stats, "LABEL_BITS", 2)
    ratings = spark.createDataFrame([(1, 1, 0), (1, 2, 0), (1, 2, 0), (2, 2, 0), (None, 3, 0), (3, 9, 0)], "uid long, mid long, timestamp long")
    movies = spark.createDataFrame([(1, "Drama"), (2, "drama|War"), (3, "Crime"), (4, None)], "mid long, genres string")
    labels = ("Drama", "War", "Crime", "Drama")
    assert {tuple(r) for r in stats.genre_monthly_trend(ratings, movies, labels).select("genre", "ratings", "raters").collect()} == {
        ("Drama", 4, 2), ("War", 3, 2), ("Crime", 1, 0)}
    assert {tuple(r) for r in stats.genre_rating_counts(ratings, movies, labels[:3]).collect()} == {
        ("Drama", 2, 4, 2), ("War", 1, 3, 2), ("Crime", 1, 1, 0)}
