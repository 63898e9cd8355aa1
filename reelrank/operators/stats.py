"""Rating statistics: counts, monthly counts, averages and per-genre rankings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.dates import year_month
from reelrank.operators.topk import top_k

# Genre labels a movie is ranked under; a label matches when it is a case-insensitive substring
# of the movie's pipe-joined genres (so Music matches Musical and Tv matches TV Movie).
GENRE_LABELS = ("Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
                "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery", "Romance",
                "Science", "Tv", "Thriller", "War", "Western")
#: Labels that fit into one number.
LABEL_BITS = 63
#: Ratings that one task groups by user, about.
PART_ROWS = 500_000


def most_rated(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie over all time (repeats count), catalog member or not."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def with_year_month(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    return ratings.withColumn("yearmonth", year_month("timestamp", zone))


def monthly_most_rated(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rating rows per (calendar month, movie), over every month."""
    return (with_year_month(ratings.select("mid", "timestamp"), zone)
            .groupBy("yearmonth", "mid").agg(F.count(F.lit(1)).alias("count")))


def monthly_top_movies(ratings: DataFrame, k: int = 10, zone: str = "UTC") -> DataFrame:
    """The ``k`` most-rated movies of each month, ties to the smaller mid."""
    counts = monthly_most_rated(ratings, zone)
    ranked = top_k(counts, ["yearmonth"], [F.desc("count"), F.asc("mid")], k)
    return ranked.select("yearmonth", F.col("rank").cast("int"), "mid", "count")


def movie_means(ratings: DataFrame) -> DataFrame:
    """Mean score per movie over all its rating rows (partial aggregation before the shuffle)."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def average_scores(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean score of each rated catalog movie, one row per distinct (mid, genres) of the catalog."""
    return catalog_means(movie_means(ratings), movies)


def catalog_means(means: DataFrame, movies: DataFrame) -> DataFrame:
    """``average_scores`` from the mean score ``avg`` of each ``mid``."""
    return movies.select("mid", "genres").distinct().join(means, "mid").select("mid", "genres", "avg")


def movie_totals(ratings: DataFrame) -> DataFrame:
    """``mid, count, total`` (sum of scores): what counts and means are made of, and can be added up later."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("total"))


def added_up(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sums of two tables of partial aggregates with the same columns, one row per ``keys``."""
    sums = [F.sum(c).alias(c) for c in stored.columns if c not in keys]
    return stored.unionByName(new).groupBy(*keys).agg(*sums)


def genre_matches(movies: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """Distinct (genre, mid) pairs: labels that are case-insensitive substrings of the genres.

    The labels are literals inside one row expression, so matching needs no join.
    """
    low = F.lower(F.col("genres"))
    hits = F.filter(F.array(*[F.lit(l) for l in labels]),
                    lambda l: F.coalesce(low.contains(F.lower(l)), F.lit(False)))
    return (movies.select("mid", F.explode(hits).alias("genre"))
                  .distinct())


def genre_top_movies(ratings: DataFrame, movies: DataFrame, labels: Sequence[str] = GENRE_LABELS,
                     k: int = 10) -> DataFrame:
    """Per genre label, the ``k`` rated catalog movies with the highest mean score."""
    return genre_top_means(movie_means(ratings), movies, labels, k)


def genre_top_means(means: DataFrame, movies: DataFrame, labels: Sequence[str] = GENRE_LABELS, k: int = 10) -> DataFrame:
    """``genre_top_movies`` from the mean score ``avg`` of each ``mid``."""
    scored = genre_matches(movies, labels).join(means, "mid")
    ranked = top_k(scored, ["genre"], [F.desc("avg"), F.asc("mid")], k)
    return ranked.select("genre", F.col("rank").cast("int"), "mid", "avg")


def by_user(ratings: DataFrame) -> DataFrame:
    """The rows dealt out by user, about ``PART_ROWS`` to a task: grouping them by user takes bounded memory, however many there are."""
    return ratings.repartition(max(1, math.ceil(ratings.count() / PART_ROWS)), "uid")


def genre_ratings(ratings: DataFrame, movies: DataFrame, labels: Sequence[str] = GENRE_LABELS, keys: Sequence[str] = ()) -> DataFrame:
    """``genre, *keys, ratings, raters``: rows of ``uid, mid, *keys`` that matching catalog movies drew, and their distinct users.

    A movie's labels are the bits of one number. So a user's labels are the OR of their movies', and no user is stored once per
    label or movie.
    """
    labels = list(dict.fromkeys(labels))
    if len(labels) > LABEL_BITS:
        parts = (genre_ratings(ratings, movies, labels[at:at + LABEL_BITS], keys) for at in range(0, len(labels), LABEL_BITS))
        return reduce(DataFrame.unionByName, parts)
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("genre")).cast("int") - 1
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at)
    bits = genre_matches(movies, labels).groupBy("mid").agg(F.bit_or(bit(place)).alias("bits"))
    count, none = F.count(F.lit(1)), F.lit(0).cast("long")
    with_bits = lambda rows: rows.join(F.broadcast(bits), "mid")
    drawn = with_bits(ratings).groupBy(*keys, "bits").agg(count.alias("ratings")).withColumn("raters", none)
    users = with_bits(by_user(ratings.where("uid is not null"))).groupBy("uid", *keys).agg(F.bit_or("bits").alias("bits"))
    met = users.groupBy(*keys, "bits").agg(count.alias("raters")).withColumn("ratings", none)
    held = F.filter(F.array(*map(F.lit, labels)), lambda label, at: F.col("bits").bitwiseAND(bit(at)) != 0)
    return (drawn.unionByName(met).withColumn("genre", F.explode(held)).groupBy("genre", *keys)
            .agg(F.sum("ratings").alias("ratings"), F.sum("raters").alias("raters")))


def genre_rating_counts(ratings: DataFrame, movies: DataFrame, labels: Sequence[str] = GENRE_LABELS
                        ) -> DataFrame:
    """Per label: matching catalog movies, the rating rows they drew and their distinct raters."""
    spark = ratings.sparkSession
    matches, drawn = genre_matches(movies, labels), genre_ratings(ratings.select("uid", "mid"), movies, labels)
    titles = matches.groupBy("genre").agg(F.count_distinct("mid").alias("movies"))
    all_labels = spark.createDataFrame([(l,) for l in labels], "genre string")
    return (all_labels.join(titles, "genre", "left").join(drawn, "genre", "left")
            .select("genre",
                    F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
                    F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
                    F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters")))


def rating_users(ratings: DataFrame) -> DataFrame:
    """Distinct users with at least one rating."""
    return ratings.select("uid").distinct()


def distinct_raters_approx(ratings: DataFrame, registers_log2: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie. The sketch is exact for small groups, merges during
    aggregation and has a size limit however many raters a movie has."""
    return (ratings.groupBy("mid")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", F.lit(registers_log2))).cast("double").alias("raters")))


def user_activity_months(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per user: first and last month with a rating, as year x 100 + month, and the number of such months."""
    months = with_year_month(by_user(ratings.select("uid", "timestamp")), zone).select(
        "uid", F.col("yearmonth").cast("long").alias("m")).distinct()
    return months.groupBy("uid").agg(F.min("m").alias("first_month"), F.max("m").alias("last_month"),
                                     F.count("m").alias("active_months"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie and stored score value: ``(mid, score, count)``."""
    return ratings.groupBy("mid", "score").agg(F.count(F.lit(1)).alias("count"))


def genre_monthly_trend(ratings: DataFrame, movies: DataFrame, labels: Sequence[str] = GENRE_LABELS,
                        zone: str = "UTC") -> DataFrame:
    """Per genre label and month: rating rows drawn by matching catalog movies and their raters."""
    return genre_ratings(with_year_month(ratings.select("uid", "mid", "timestamp"), zone).drop("timestamp"), movies, labels, ["yearmonth"])
