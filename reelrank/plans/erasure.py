"""Erasing users from all that is kept about them, and from all that was computed from their ratings."""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.erasure import rows_of_users
from reelrank.operators.events import parse_rating_events
from reelrank.plans.offline import offline_tables
from reelrank.plans.realtime import replay_recommendations
from reelrank.plans.updates import statistics_tables
from reelrank.session import drop_folder, own_folder, run_dir, table_path
from reelrank.sources import raw_files
from reelrank.sources.published import PublishedTables
from reelrank.sources.store import replace_table, write_and_read
from reelrank.sources.tables import read_table

_LINE = r"coalesce(TRY_CAST(regexp_extract({text}, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*({end}|$)', 1) AS BIGINT) = 3, false)"
_LOG = (r"list_contains(list_transform(regexp_extract_all(line, '(?i)(?:movie_rating_prefix:|user |/user/)"
        r"[\x00-\x20]*([+-]?[0-9]+)', 1), lambda x: TRY_CAST(x AS BIGINT)), 3)")
_MINE = {"ratings": "uid = 3", "tags": "uid = 3", "user_history": "uid = 3", "app_log": _LOG,
         "rating_lines": _LINE.format(text="value", end=","), "tag_lines": _LINE.format(text="value", end=","),
         "rating_events": _LINE.format(text="payload", end="[|]")}
ERASE_USERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER ({mine}) AS removed, count(*) FILTER (({mine}) IS NOT TRUE) AS kept FROM {name}"
    for name, mine in _MINE.items())


def _rejected_lines(kept: dict[str, DataFrame]) -> DataFrame:
    """The kept rating and tag lines that fail validation."""
    ratings, tags = (raw_files.outcomes(parse(kept[f"{kind}_lines"]))[1].select(F.lit(f"{kind}s").alias("file"), "line_no", "value")
                     for kind, parse in (("rating", raw_files.rating_lines), ("tag", raw_files.tag_lines)))
    return ratings.unionByName(tags)


def erase_users(spark: SparkSession, data_dir: str, users: Collection[int] = (3,), out_dir: str | None = None) -> DataFrame:
    """Publish all tables under ``out_dir`` without the given users; returns ``table_name, removed, kept``.

    Tables already published there are taken from there, others from ``data_dir``. Raw lines, events and log lines go too,
    however broken they are. Quarantines, statistics, factors, lists and neighbours are made anew from the rows that stay.
    All become visible at once, and the stream of :func:`reelrank.plans.updates.daily_cycle` starts its state anew.

    The table ``superseded`` names every folder that held these users. Those that this process made are deleted once the
    new tables are published; the others, ``data_dir`` among them, are their owner's to delete. Running the job again
    removes nothing.
    """
    tables = PublishedTables(spark, out_dir or run_dir(spark, "erased"))
    own_folder(spark, tables.next_folder().rstrip("/"))
    old = {"stream": [os.path.join(tables.root, "stream")]} | tables.folders
    kept, counts = {}, []
    for name, mine in rows_of_users(users).items():
        source = tables.read(name) if name in old else read_table(spark, data_dir, name)
        old.setdefault(name, [table_path(data_dir, name)])
        kept[name] = write_and_read(source.where(~F.coalesce(mine, F.lit(False))), tables.next_folder(name))
        left = kept[name].count()
        counts.append((name, source.count() - left, left))

    movies = read_table(spark, data_dir, "movies")
    changed = statistics_tables(tables, kept["ratings"], movies, anew=True)
    changed |= {name: [path] for name, path in offline_tables(kept["ratings"], movies, tables.next_folder()).items()}
    events, rejected = parse_rating_events(kept["rating_events"])
    lists = replay_recommendations(events, kept["ratings"], kept["user_history"], spark.read.parquet(*changed["movie_recs"]))
    anew = {"rejected_lines": _rejected_lines(kept), "rejected_events": rejected, "stream_recs": lists}
    for name, table in anew.items():
        replace_table(table, tables.next_folder(name))

    changed |= {name: [tables.next_folder(name)] for name in (*kept, *anew, "stream", "superseded")}
    gone = sorted({folder for name in changed for folder in old.get(name, [])})
    replace_table(spark.createDataFrame([(folder,) for folder in gone], "folder string"), tables.next_folder("superseded"))
    tables.publish(changed)
    for folder in gone:
        drop_folder(spark, folder)
    return spark.createDataFrame(counts, "table_name string, removed long, kept long")
