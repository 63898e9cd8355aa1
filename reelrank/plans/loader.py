"""The loader: parse the raw deliveries, store typed tables, publish search documents."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog
from reelrank.operators.events import new_ratings, parse_rating_events
from reelrank.session import run_dir
from reelrank.sources import raw_files
from reelrank.sources.schemas import MOVIE_FIELDS
from reelrank.sources.store import lookup, replace_table, stored_table, write_and_read, write_clustered
from reelrank.sources.tables import read_table

_TRIM = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
_DEC = (r"(regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        " AND isfinite(TRY_CAST({f} AS DOUBLE)))")


def _fields(table: str, sep: str) -> str:
    return (f"SELECT line_no, value, list_transform(string_split(value, '{sep}'), lambda x: {_TRIM}) AS f "
            f"FROM {table}")


_MOVIE_OK = "len(f) >= 10 AND " + _INT.format(f="f[1]")
_RATING_OK = ("len(f) >= 4 AND " + _INT.format(f="f[1]") + " AND " + _INT.format(f="f[2]") + " AND "
              + _DEC.format(f="f[3]") + " AND " + _INT.format(f="f[4]"))
_TAG_OK = ("len(f) >= 4 AND " + _INT.format(f="f[1]") + " AND " + _INT.format(f="f[2]") + " AND "
           + _INT.format(f="f[4]"))

PARSE_MOVIE_LINES_SQL = (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS mid, "
    + ", ".join(f"f[{i + 2}] AS {c}" for i, c in enumerate(MOVIE_FIELDS))
    + f" FROM ({_fields('catalog_lines', '^')}) WHERE {_MOVIE_OK}")

PARSE_RATING_LINES_SQL = (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS uid, CAST(f[2] AS BIGINT) AS mid, "
    "CAST(f[3] AS DOUBLE) AS score, CAST(f[4] AS BIGINT) AS timestamp "
    f"FROM ({_fields('rating_lines', ',')}) WHERE {_RATING_OK}")

PARSE_TAG_LINES_SQL = (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS uid, CAST(f[2] AS BIGINT) AS mid, f[3] AS tag, "
    "CAST(f[4] AS BIGINT) AS timestamp "
    f"FROM ({_fields('tag_lines', ',')}) WHERE {_TAG_OK}")

REJECTED_INPUT_LINES_SQL = (
    f"SELECT 'movies' AS file, line_no, value FROM ({_fields('catalog_lines', '^')}) "
    f"WHERE NOT coalesce({_MOVIE_OK}, false) UNION ALL "
    f"SELECT 'ratings', line_no, value FROM ({_fields('rating_lines', ',')}) "
    f"WHERE NOT coalesce({_RATING_OK}, false) UNION ALL "
    f"SELECT 'tags', line_no, value FROM ({_fields('tag_lines', ',')}) "
    f"WHERE NOT coalesce({_TAG_OK}, false)")

_VERSION_KEY = " || chr(1) || ".join(f"coalesce('1' || {c}, '0')" for c in MOVIE_FIELDS)
CATALOG_LOAD_SQL = f"""
WITH mv AS ({PARSE_MOVIE_LINES_SQL}),
tg AS ({PARSE_TAG_LINES_SQL}),
one AS (SELECT mid, arg_min(struct_pack({", ".join(MOVIE_FIELDS)}), {_VERSION_KEY}) AS f FROM mv GROUP BY mid),
t AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags
      FROM (SELECT DISTINCT mid, tag FROM tg WHERE tag IS NOT NULL) GROUP BY mid)
SELECT one.mid, {", ".join(f"f.{c} AS {c}" for c in MOVIE_FIELDS)}, t.tags
FROM one LEFT JOIN t ON one.mid = t.mid
"""

RATINGS_FOR_USERS_SQL = "SELECT uid, mid, score, timestamp FROM ratings WHERE uid IN (3)"
TAGS_FOR_MOVIES_SQL = "SELECT uid, mid, tag, timestamp FROM tags WHERE mid IN (7)"


def parse_movie_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed catalog rows from the raw caret-separated movie file; rejected lines are quarantined with their line_no.

    Both are written to ``out_dir`` in one pass, as ``outcome=valid`` and ``outcome=rejected``.
    """
    parsed = raw_files.movie_lines(read_table(spark, data_dir, "catalog_lines"))
    return raw_files.store_outcomes(parsed, out_dir or run_dir(spark, "parsed-movie-lines"))[0]


def parse_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rating rows from the raw comma-separated ratings file; rejected lines are quarantined with their line_no.

    Both are written to ``out_dir`` in one pass, as ``outcome=valid`` and ``outcome=rejected``.
    """
    parsed = raw_files.rating_lines(read_table(spark, data_dir, "rating_lines"))
    return raw_files.store_outcomes(parsed, out_dir or run_dir(spark, "parsed-rating-lines"))[0]


def parse_tag_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed tag rows from the raw comma-separated tags file; rejected lines are quarantined with their line_no.

    Both are written to ``out_dir`` in one pass, as ``outcome=valid`` and ``outcome=rejected``.
    """
    parsed = raw_files.tag_lines(read_table(spark, data_dir, "tag_lines"))
    return raw_files.store_outcomes(parsed, out_dir or run_dir(spark, "parsed-tag-lines"))[0]


def rejected_input_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw line of the three deliveries that fails validation; writes the quarantine table."""
    rejected = raw_files.rejected_lines(read_table(spark, data_dir, "catalog_lines"),
                                        read_table(spark, data_dir, "rating_lines"),
                                        read_table(spark, data_dir, "tag_lines"))
    return write_and_read(rejected, out_dir or run_dir(spark, "quarantine"))


def load_catalog(catalog_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame, out_dir: str,
                 fmt: str = "parquet", index_format: str = "parquet", **index_options: str) -> dict[str, str]:
    """The loader job; replaces every table under ``out_dir`` and returns their paths.

    Writes typed ``movies``, ``ratings`` and ``tags``; a ``rejected_lines`` quarantine with
    file and line_no; ``ratings`` and ``tags`` copies clustered by mid and by uid for lookups; and
    the ``search_index`` with one document per mid (``index_format`` and its options let the same
    write target a search engine connector, keyed by ``mid``).
    """
    p = {n: os.path.join(out_dir, n) for n in (
        "movies", "ratings", "tags", "rejected_lines", "ratings_by_mid", "ratings_by_uid",
        "tags_by_mid", "tags_by_uid", "search_index")}
    parsed = {"movies": raw_files.movie_lines(catalog_lines), "ratings": raw_files.rating_lines(rating_lines),
              "tags": raw_files.tag_lines(tag_lines)}
    for k, (name, lines) in enumerate(parsed.items()):
        lines.persist(StorageLevel.DISK_ONLY)  # each file is read and parsed once for both tables
        try:
            valid, rejected = raw_files.outcomes(lines)
            replace_table(valid.drop("line_no"), p[name], fmt)
            (rejected.select(F.lit(name).alias("file"), "line_no", "value").write.format(fmt)
             .mode("append" if k else "overwrite").save(p["rejected_lines"]))
        finally:
            lines.unpersist()
    spark = catalog_lines.sparkSession
    stored_ratings = spark.read.format(fmt).load(p["ratings"])
    stored_tags = spark.read.format(fmt).load(p["tags"])
    write_clustered(stored_ratings, p["ratings_by_mid"], "mid", fmt=fmt)
    write_clustered(stored_ratings, p["ratings_by_uid"], "uid", fmt=fmt)
    write_clustered(stored_tags, p["tags_by_mid"], "mid", fmt=fmt)
    write_clustered(stored_tags, p["tags_by_uid"], "uid", fmt=fmt)
    docs = catalog.search_documents(spark.read.format(fmt).load(p["movies"]), stored_tags)
    options = {"es.mapping.id": "mid", **index_options} if index_format != "parquet" else index_options
    replace_table(docs, p["search_index"], index_format, **options)
    return p


def catalog_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the loader on the three raw files and return the published search documents."""
    paths = load_catalog(read_table(spark, data_dir, "catalog_lines"), read_table(spark, data_dir, "rating_lines"),
                         read_table(spark, data_dir, "tag_lines"), out_dir or run_dir(spark, "catalog-load"))
    return spark.read.parquet(paths["search_index"])


def store_for_lookups(df: DataFrame, out_dir: str, keys: Iterable[str]) -> dict[str, str]:
    """Replace one key-clustered copy of ``df`` per key under ``out_dir``."""
    paths = {}
    for key in keys:
        paths[key] = os.path.join(out_dir, f"by_{key}")
        write_clustered(df, paths[key], key)
    return paths


def ratings_for_users(spark: SparkSession, data_dir: str, users: Iterable[int] = (3,),
                      out_dir: str | None = None) -> DataFrame:
    """Store ratings clustered by uid and by mid, and answer with the given users' from that copy.

    Later lookups need no new copy: ``sources.store.lookup`` reads ``by_uid`` or ``by_mid`` under ``out_dir``.
    """
    paths = store_for_lookups(read_table(spark, data_dir, "ratings"),
                              out_dir or run_dir(spark, "ratings-store"), ("uid", "mid"))
    return lookup(spark, paths["uid"], "uid", users).select("uid", "mid", "score", "timestamp")


def tags_for_movies(spark: SparkSession, data_dir: str, movies: Iterable[int] = (7,),
                    out_dir: str | None = None) -> DataFrame:
    """All stored tags of the given movies, answered from the copy clustered by mid."""
    paths = store_for_lookups(read_table(spark, data_dir, "tags"), out_dir or run_dir(spark, "tags-store"),
                              ("mid", "uid"))
    return lookup(spark, paths["mid"], "mid", movies).select("uid", "mid", "tag", "timestamp")


def merge_events(events: DataFrame, stored: str, added: str, rejected: str) -> DataFrame:
    """Append the ratings that ``events`` bring to the table at ``stored``; returns the rows added.

    They are written to ``added`` first, and payloads that don't parse to ``rejected``. Ratings already stored are
    left out, so a run repeated after a failure or a replay adds nothing twice.
    """
    spark = events.sparkSession
    valid, invalid = parse_rating_events(events)
    replace_table(invalid, rejected)
    fresh = write_and_read(new_ratings(valid, spark.read.parquet(stored)), added)
    fresh.drop("event_seq").write.mode("append").parquet(stored)
    return fresh


def merge_rating_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring streamed ratings into the ratings table under ``out_dir``, a copy of the stored one at first."""
    root = out_dir or run_dir(spark, "merged-ratings")
    stored = os.path.join(root, "ratings")
    if stored_table(spark, stored) is None:
        replace_table(read_table(spark, data_dir, "ratings"), stored)
    return merge_events(read_table(spark, data_dir, "rating_events"), stored, os.path.join(root, "added"),
                        os.path.join(root, "rejected_events"))
