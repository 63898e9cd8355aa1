"""Tag strings and search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.schemas import MOVIE_FIELDS


def movie_tags(tags: DataFrame, sep: str = "|") -> DataFrame:
    """Each movie's distinct non-null tags, sorted by code point and joined with ``sep``.

    Tags compare exactly (case, padding and Unicode form matter). De-duplicating (mid, tag) first
    spreads a movie with very many tag rows over the whole shuffle before the per-movie list.
    """
    distinct = tags.where(F.col("tag").isNotNull()).select("mid", "tag").distinct()
    return (distinct.groupBy("mid")
            .agg(F.array_join(F.array_sort(F.collect_list("tag")), sep).alias("tags")))


def version_key(*cols: str) -> "F.Column":
    """Sort key of a row's text fields: byte order of the fields, NULL before every string."""
    return F.concat_ws("\x01", *[F.coalesce(F.concat(F.lit("1"), F.col(c)), F.lit("0")) for c in cols])


def one_row_per_movie(movies: DataFrame) -> DataFrame:
    """One catalog row per mid; when its copies differ, the one with the smallest version key.

    ``min_by`` is a partial aggregate, so repeated ids are reduced before the shuffle.
    """
    chosen = F.min_by(F.struct(*MOVIE_FIELDS), version_key(*MOVIE_FIELDS)).alias("f")
    return movies.groupBy("mid").agg(chosen).select("mid", *[F.col("f")[c].alias(c) for c in MOVIE_FIELDS])


def search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """One document per catalog mid: the movie's fields plus its tag string (NULL when untagged)."""
    return (one_row_per_movie(movies).join(movie_tags(tags), "mid", "left")
            .select("mid", *MOVIE_FIELDS, "tags"))


def movie_profile(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per catalog mid: rating rows, mean score and tag string."""
    stats = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg_score"))
    return (movies.select("mid").distinct()
            .join(stats, "mid", "left").join(movie_tags(tags), "mid", "left")
            .select("mid", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
                    "avg_score", "tags"))
