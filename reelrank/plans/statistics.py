"""Statistics jobs over stored movies and ratings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import register_year_month
from reelrank.operators import stats
from reelrank.operators.topk import nest_ranked
from reelrank.session import run_dir
from reelrank.sources.store import nest_and_store, replace_table, write_and_read
from reelrank.sources.tables import read_table

_LABEL_ROWS = ", ".join(f"('{label}')" for label in stats.GENRE_LABELS)
_YEAR_MONTH = "CAST(strftime(make_timestamp(CAST(timestamp AS BIGINT) * 1000000), '%Y%m') AS BIGINT)"

MOST_RATED_SQL = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"

MONTHLY_MOST_RATED_SQL = f"""
SELECT {_YEAR_MONTH} AS yearmonth, mid, count(*) AS count
FROM ratings GROUP BY ALL
"""

RATING_YEAR_MONTH_SQL = f"SELECT uid, mid, score, timestamp, {_YEAR_MONTH} AS yearmonth FROM ratings"

MONTHLY_TOP_MOVIES_SQL = f"""
WITH c AS (SELECT {_YEAR_MONTH} AS yearmonth, mid, count(*) AS count FROM ratings GROUP BY ALL),
r AS (SELECT yearmonth, CAST(row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid)
             AS INTEGER) AS rank, mid, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""

AVERAGE_SCORES_SQL = """
WITH a AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid)
SELECT DISTINCT m.mid, m.genres, a.avg FROM movies m JOIN a ON m.mid = a.mid
"""

GENRE_TOP_MOVIES_SQL = f"""
WITH labels(genre) AS (VALUES {_LABEL_ROWS}),
a AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid),
g AS (SELECT DISTINCT l.genre, m.mid FROM movies m JOIN labels l
      ON contains(lower(m.genres), lower(l.genre))),
r AS (SELECT g.genre, CAST(row_number() OVER (PARTITION BY g.genre ORDER BY a.avg DESC, g.mid)
             AS INTEGER) AS rank, g.mid, a.avg FROM g JOIN a ON g.mid = a.mid)
SELECT * FROM r WHERE rank <= 10
"""

GENRE_RATING_COUNTS_SQL = f"""
WITH labels(genre) AS (VALUES {_LABEL_ROWS}),
g AS (SELECT DISTINCT l.genre, m.mid FROM movies m JOIN labels l
      ON contains(lower(m.genres), lower(l.genre))),
mv AS (SELECT genre, count(DISTINCT mid) AS movies FROM g GROUP BY genre),
rt AS (SELECT g.genre, count(*) AS ratings, count(DISTINCT r.uid) AS raters
       FROM g JOIN ratings r ON g.mid = r.mid GROUP BY g.genre)
SELECT l.genre, coalesce(mv.movies, 0) AS movies, coalesce(rt.ratings, 0) AS ratings,
       coalesce(rt.raters, 0) AS raters
FROM labels l LEFT JOIN mv ON l.genre = mv.genre LEFT JOIN rt ON l.genre = rt.genre
"""

RATING_USERS_SQL = "SELECT DISTINCT uid FROM ratings"

MOVIE_RATING_HISTOGRAM_SQL = "SELECT mid, score, count(*) AS count FROM ratings GROUP BY mid, score"

GENRE_MONTHLY_TREND_SQL = f"""
WITH labels(genre) AS (VALUES {_LABEL_ROWS}),
g AS (SELECT DISTINCT l.genre, m.mid FROM movies m JOIN labels l
      ON contains(lower(m.genres), lower(l.genre)))
SELECT g.genre, {_YEAR_MONTH} AS yearmonth, count(*) AS ratings, count(DISTINCT r.uid) AS raters
FROM g JOIN ratings r ON g.mid = r.mid GROUP BY ALL
"""


def most_rated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating rows per movie over all time; writes the table ordered by count descending, then mid."""
    counts = stats.most_rated(read_table(spark, data_dir, "ratings")).orderBy(F.desc("count"), "mid")
    return write_and_read(counts, out_dir or run_dir(spark, "most-rated"))


def monthly_most_rated(spark: SparkSession, data_dir: str, zone: str = "UTC", out_dir: str | None = None
                       ) -> DataFrame:
    """Rating rows per calendar month and movie, every month included; writes the table ordered
    by month descending."""
    counts = stats.monthly_most_rated(read_table(spark, data_dir, "ratings"), zone)
    ordered = counts.orderBy(F.desc("yearmonth"), F.desc("count"), "mid")
    return write_and_read(ordered, out_dir or run_dir(spark, "monthly-most-rated"))


USER_ACTIVITY_MONTHS_SQL = f"""
WITH m AS (SELECT uid, {_YEAR_MONTH} AS ym FROM ratings)
SELECT uid, min(ym) AS first_month, max(ym) AS last_month, count(DISTINCT ym) AS active_months FROM m GROUP BY uid
"""


def user_activity_months(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Each user's first, last and number of months with ratings, to pick users for refreshes."""
    return stats.user_activity_months(read_table(spark, data_dir, "ratings"), zone)


def rating_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating tagged with its month through the SQL-registered ``year_month`` function."""
    read_table(spark, data_dir, "ratings").createOrReplaceTempView("ratings")
    register_year_month(spark)
    return spark.sql("SELECT uid, mid, score, timestamp, year_month(timestamp) AS yearmonth FROM ratings")


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated movies of every month."""
    return stats.monthly_top_movies(read_table(spark, data_dir, "ratings"))


def average_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean score of each rated catalog movie, carried with its genres; writes the table."""
    avgs = stats.average_scores(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))
    return write_and_read(avgs, out_dir or run_dir(spark, "average-scores"))


def genre_top_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top ten rated catalog movies per genre label by mean score.

    Writes one row per label with its ordered ``(mid, avg)`` list and returns the long form.
    """
    top = stats.genre_top_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))
    return nest_and_store(top, out_dir or run_dir(spark, "genre-top-movies"), "genre", ("mid", "avg"))


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre label: matching movies, their rating rows and distinct raters."""
    return stats.genre_rating_counts(read_table(spark, data_dir, "ratings"),
                                     read_table(spark, data_dir, "movies"))


def rating_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users who rated anything."""
    return stats.rating_users(read_table(spark, data_dir, "ratings"))


def movie_distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raters per movie (HyperLogLog, under 1% standard error)."""
    return stats.distinct_raters_approx(read_table(spark, data_dir, "ratings"))


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each movie received each score: the spread behind its mean."""
    return stats.rating_histogram(read_table(spark, data_dir, "ratings"))


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and raters per genre label and month: genre popularity over time."""
    return stats.genre_monthly_trend(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def refresh_statistics(ratings: DataFrame, movies: DataFrame, out_dir: str, zone: str = "UTC",
                       fmt: str = "parquet", **options: str) -> dict[str, str]:
    """Replace the four statistics tables under ``out_dir``; returns their paths.

    * ``most_rated``: count per movie, ordered by count descending, then mid.
    * ``monthly_most_rated``: count per month and movie, ordered by month descending.
    * ``average_scores``: mean score per catalog movie with its genres.
    * ``genre_top_movies``: one row per label with its ordered ``(mid, avg)`` list.
    """
    paths = {name: os.path.join(out_dir, name) for name in
             ("most_rated", "monthly_most_rated", "average_scores", "genre_top_movies")}
    replace_table(stats.most_rated(ratings).orderBy(F.desc("count"), "mid"), paths["most_rated"], fmt, **options)
    replace_table(stats.monthly_most_rated(ratings, zone).orderBy(F.desc("yearmonth"), F.desc("count"), "mid"),
                  paths["monthly_most_rated"], fmt, **options)
    replace_table(stats.average_scores(ratings, movies), paths["average_scores"], fmt, **options)
    top = stats.genre_top_movies(ratings, movies)
    replace_table(nest_ranked(top, "genre", fields=("mid", "avg")), paths["genre_top_movies"], fmt, **options)
    return paths


def statistics_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The statistics job: refresh all four tables, then return the genre top ten in long form."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    paths = refresh_statistics(ratings, movies, out_dir or run_dir(spark, "statistics"))
    nested = spark.read.parquet(paths["genre_top_movies"])
    return (nested.select("genre", F.posexplode("recs").alias("pos", "e"))
            .select("genre", (F.col("pos") + 1).cast("int").alias("rank"), "e.mid", "e.avg"))
