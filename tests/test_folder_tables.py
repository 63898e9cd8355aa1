"""Streaming jobs over tables stored as folders of several files, as Spark writes them."""

import datetime

import pytest

from reelrank.plans import streams
from reelrank.sources.schemas import TABLES

# All rows are made up for these tests.
TIME = datetime.datetime(2026, 7, 1)
PAYLOADS = ["1|20|5.0|1000", "3|20|4.0|1001"]
SCORES = [(u, m, 1.0 + (u * m) % 5) for u in range(1, 6) for m in (20, 21, 22) if (u, m) not in ((1, 20), (3, 20), (1, 21))]
ROWS = {
    "ratings": [(1, 10, 4.0, 100), (2, 11, 3.0, 100)],
    "user_history": [(1, ["10:4.0"])],
    "movie_sims": [(20, [(21, 0.9)]), (21, [(20, 0.9), (10, 0.8)]), (10, [(21, 0.8)])],
    "rating_events": [(k, TIME, p) for k, p in enumerate(PAYLOADS)],
    "app_log": [(0, "h", TIME, "started"), *((k, "h", TIME, f"x MOVIE_RATING_PREFIX:{p}") for k, p in enumerate(PAYLOADS, 1))],
    "catalog_lines": [(m, f"{m}^name^^^^^^Drama^^") for m in (20, 21, 22)],
    "rating_lines": [(k, f"{u},{m},{s},100") for k, (u, m, s) in enumerate(SCORES)],
    "tag_lines": [(0, "1,20,funny,100")],
}
#: What each job returns, in the named columns.
CASES = {
    "compact_stream_state": (("uid", "seen"), {(1, 2), (2, 1), (3, 1)}),
    "event_ingest_time": (("log_id",), {(0,), (1,), (2,)}),
    "log_to_stream_recs": (("uid",), {(1,), (3,)}),
    "rating_log_forwarding": (("log_id", "payload"), {(k, p) for k, p in enumerate(PAYLOADS, 1)}),
    "load_to_stream_recs": (("uid",), {(1,), (3,)}),
    "stream_recommendations": (("uid",), {(1,), (3,)}),
    "stream_recommendations_arrival_order": (("uid",), {(1,), (3,)}),
    "stream_user_history": (("uid", "pos", "mid"), {(1, 1, 20), (1, 2, 10), (3, 1, 20)}),
    "stream_seen_pairs": (("uid", "mid", "source"), {(1, 10, "stored"), (2, 11, "stored"), (1, 20, "stream"), (3, 20, "stream")}),
}


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("folders")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLES[name]).repartition(2).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", CASES)
def test_reads_every_file_of_a_table(spark, folder_tables, name):
    columns, expected = CASES[name]
    assert {tuple(r) for r in getattr(streams, name)(spark, folder_tables).select(*columns).collect()} == expected
