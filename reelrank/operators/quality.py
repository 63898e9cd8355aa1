"""Data-quality checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.schemas import MOVIE_FIELDS

# The half-star scale: 0.5, 1.0, ..., 5.0.
HALF_STAR_SCORES = tuple(i / 2 for i in range(1, 11))


def catalog_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Catalog ids with two or more rows, and how many distinct versions those rows hold."""
    versions = F.count_distinct(F.struct("mid", *MOVIE_FIELDS))
    return (movies.groupBy("mid")
            .agg(F.count(F.lit(1)).alias("rows"), versions.alias("versions"))
            .where(F.col("rows") >= 2))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie missing from the catalog: its rating rows and distinct raters."""
    orphans = ratings.join(movies.select("mid"), "mid", "left_anti")
    return orphans.groupBy("mid").agg(F.count(F.lit(1)).alias("ratings"),
                                      F.count_distinct("uid").alias("raters"))


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(uid, mid) pairs rated more than once, with score variety and time span."""
    return (ratings.groupBy("uid", "mid")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("score").alias("scores"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .where(F.col("rows") >= 2))


def invalid_rating_scores(ratings: DataFrame) -> DataFrame:
    """Rating rows whose score is off the half-star scale or whose timestamp is not positive."""
    bad_score = ~F.coalesce(F.col("score").isin(*HALF_STAR_SCORES), F.lit(False))
    bad_time = ~F.coalesce(F.col("timestamp") > 0, F.lit(False))
    problem = (F.when(bad_score & bad_time, "both").when(bad_score, "score")
               .when(bad_time, "timestamp"))
    return (ratings.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("uid", "mid", "score", "timestamp", "problem"))
