"""Catalog jobs: tag strings, search documents and movie profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog
from reelrank.operators.content import content_neighbours
from reelrank.sources.schemas import MOVIE_FIELDS
from reelrank.session import run_dir
from reelrank.sources.store import nest_and_store, write_and_read
from reelrank.sources.tables import read_table

_TAG_LIST = "string_agg(tag, '|' ORDER BY tag)"
_VERSION_KEY = " || chr(1) || ".join(f"coalesce('1' || {c}, '0')" for c in MOVIE_FIELDS)
_FIELDS = ", ".join(MOVIE_FIELDS)

MOVIE_TAGS_SQL = f"""
SELECT mid, {_TAG_LIST} AS tags
FROM (SELECT DISTINCT mid, tag FROM tags WHERE tag IS NOT NULL) GROUP BY mid
"""

SEARCH_DOCUMENTS_SQL = f"""
WITH one AS (SELECT mid, arg_min(struct_pack({_FIELDS}), {_VERSION_KEY}) AS f FROM movies GROUP BY mid),
t AS ({MOVIE_TAGS_SQL})
SELECT one.mid, {", ".join(f"f.{c} AS {c}" for c in MOVIE_FIELDS)}, t.tags
FROM one LEFT JOIN t ON one.mid = t.mid
"""

MOVIE_PROFILE_SQL = f"""
WITH s AS (SELECT mid, count(*) AS ratings, avg(score) AS avg_score FROM ratings GROUP BY mid),
t AS ({MOVIE_TAGS_SQL})
SELECT m.mid, coalesce(s.ratings, 0) AS ratings, s.avg_score, t.tags
FROM (SELECT DISTINCT mid FROM movies) m LEFT JOIN s ON m.mid = s.mid LEFT JOIN t ON m.mid = t.mid
"""

CONTENT_NEIGHBORS_SQL = r"""
WITH listed AS (
  SELECT mid, unnest(string_split(genres, '|')) AS t FROM movies
  UNION ALL SELECT mid, unnest(string_split(actors, '|')) FROM movies
  UNION ALL SELECT mid, unnest(string_split(directors, '|')) FROM movies
  UNION ALL SELECT mid, tag FROM tags WHERE mid IN (SELECT mid FROM movies)),
terms AS (SELECT DISTINCT mid, lower(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term FROM listed),
weights AS (SELECT term, ln((SELECT count(DISTINCT mid) FROM movies) / count(*)) AS w FROM terms
            WHERE term <> '' GROUP BY term),
vectors AS (SELECT mid, term, w / sqrt(sum(w * w) OVER (PARTITION BY mid)) AS x FROM terms JOIN weights USING (term)
            WHERE w > 0),
sims AS (SELECT a.mid, b.mid AS neighbor, sum(a.x * b.x) AS sim FROM vectors a JOIN vectors b USING (term)
         WHERE a.mid <> b.mid GROUP BY ALL)
SELECT mid, CAST(rank AS INTEGER) AS rank, neighbor, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY round(sim, 9) DESC, neighbor) AS rank FROM sims)
WHERE rank <= 20
"""


def movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's distinct tags joined by pipes."""
    return catalog.movie_tags(read_table(spark, data_dir, "tags"))


def search_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet",
                     **options: str) -> DataFrame:
    """One search document per catalog movie (its fields and tag string), written as the search index
    keyed by mid, replacing the previous index. ``fmt``/``options`` can target a search engine."""
    docs = catalog.search_documents(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "tags"))
    if fmt != "parquet":
        options = {"es.mapping.id": "mid", **options}
    return write_and_read(docs, out_dir or run_dir(spark, "search-index"), fmt, **options)


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog movie: rating count, mean score and tag string."""
    return catalog.movie_profile(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings"),
                                 read_table(spark, data_dir, "tags"))


def content_neighbors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 movies most like each catalog movie by genres, people and tags, so that movies with few ratings
    can be recommended too. Stored as one row per movie with its ordered list."""
    ranked = content_neighbours(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "tags"))
    return nest_and_store(ranked, out_dir or run_dir(spark, "content-neighbors"), "mid", ("neighbor", "sim"))
