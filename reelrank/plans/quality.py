"""Data-quality reports over the stored tables and the neighbour snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import events, quality
from reelrank.sources.schemas import MOVIE_FIELDS
from reelrank.sources.tables import read_table

_ALL = ", ".join(["mid"] + MOVIE_FIELDS)

CATALOG_DUPLICATE_IDS_SQL = f"""
SELECT mid, count(*) AS rows, count(DISTINCT struct_pack({_ALL})) AS versions
FROM movies GROUP BY mid HAVING count(*) >= 2
"""

ORPHAN_RATINGS_SQL = """
SELECT mid, count(*) AS ratings, count(DISTINCT uid) AS raters
FROM ratings WHERE mid NOT IN (SELECT mid FROM movies) GROUP BY mid
"""

REPEATED_RATING_PAIRS_SQL = """
SELECT uid, mid, count(*) AS rows, count(DISTINCT score) AS scores, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts
FROM ratings GROUP BY uid, mid HAVING count(*) >= 2
"""

INVALID_RATING_SCORES_SQL = """
WITH f AS (SELECT *, NOT coalesce(score IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS bs,
                  NOT coalesce(timestamp > 0, false) AS bt FROM ratings)
SELECT uid, mid, score, timestamp,
       CASE WHEN bs AND bt THEN 'both' WHEN bs THEN 'score' ELSE 'timestamp' END AS problem
FROM f WHERE bs OR bt
"""

NEIGHBOR_SNAPSHOT_ISSUES_SQL = """
WITH e AS (SELECT s.mid, u.e.mid AS neighbor, u.e.r AS r FROM movie_sims s, unnest(s.recs) AS u(e)),
back AS (SELECT DISTINCT neighbor AS mid, mid AS neighbor FROM e),
f AS (SELECT e.*,
        CASE WHEN e.neighbor = e.mid THEN 'self'
             WHEN NOT coalesce(e.r > 0.6 AND NOT isnan(e.r), false) THEN 'low'
             WHEN e.neighbor NOT IN (SELECT mid FROM movies) THEN 'unknown'
             WHEN NOT EXISTS (SELECT 1 FROM back b WHERE b.mid = e.mid AND b.neighbor = e.neighbor)
               THEN 'one_way' END AS issue
      FROM e)
SELECT mid, neighbor, r, issue FROM f WHERE issue IS NOT NULL
"""


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids delivered more than once, with the number of distinct versions."""
    return quality.catalog_duplicate_ids(read_table(spark, data_dir, "movies"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of movies missing from the catalog, per missing movie."""
    return quality.orphan_ratings(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-movie pairs rated more than once."""
    return quality.repeated_rating_pairs(read_table(spark, data_dir, "ratings"))


def invalid_rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings off the half-star scale or without a positive timestamp."""
    return quality.invalid_rating_scores(read_table(spark, data_dir, "ratings"))


def neighbor_snapshot_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self, weak, unknown and one-way entries of the stored neighbour lists."""
    return events.neighbor_snapshot_issues(read_table(spark, data_dir, "movie_sims"),
                                           read_table(spark, data_dir, "movies"))
