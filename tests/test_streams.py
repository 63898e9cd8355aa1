"""Streaming jobs: final tables equal the batch definitions, for any micro-batch split and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.plans import streams as sp
from reelrank.plans.realtime import PARSE_RATING_EVENTS_SQL
from reelrank.sources.schemas import RATING_EVENTS
from reelrank.sources.tables import read_table
from reelrank.streaming import recommender as rec
from reelrank.streaming.sources import file_stream, trigger_options
from tests.oracle import assert_same, duck

CASES = [
    ("rating_log_forwarding", sp.rating_log_forwarding, sp.RATING_LOG_FORWARDING_SQL),
    ("stream_recommendations", sp.stream_recommendations, sp.STREAM_RECOMMENDATIONS_SQL),
    ("stream_user_history", sp.stream_user_history, sp.STREAM_USER_HISTORY_SQL),
    ("stream_seen_pairs", sp.stream_seen_pairs, sp.STREAM_SEEN_PAIRS_SQL),
    ("stream_recommendations_arrival_order", sp.stream_recommendations_arrival_order,
     sp.STREAM_RECOMMENDATIONS_ARRIVAL_ORDER_SQL),
    ("log_to_stream_recs", sp.log_to_stream_recs, sp.LOG_TO_STREAM_RECS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), duck(small_dir), sql)


def test_event_ingest_time_stamps_every_record(spark, tiny_dir):
    out = sp.event_ingest_time(spark, tiny_dir)
    assert out.count() == read_table(spark, tiny_dir, "app_log").count()
    assert out.where(F.col("ingested_at").isNull()).count() == 0


def _split_events(spark, data_dir, parts):
    folder = tempfile.mkdtemp(prefix="events-", dir="/tmp")
    ev = read_table(spark, data_dir, "rating_events").withColumn("_part", F.pmod("event_seq", F.lit(parts)))
    for p in range(parts):
        ev.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{p}"))
    return folder


def test_any_micro_batch_split_and_restart_give_the_same_lists(spark, tiny_dir):
    base = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    src = _split_events(spark, tiny_dir, 4)
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    root = os.path.join(base, "recommender")
    ratings, hist, sims = (read_table(spark, tiny_dir, t) for t in ("ratings", "user_history", "movie_sims"))
    # First run sees two files, one per micro-batch; the restart picks up the other two.
    for round_files in (("p0", "p1"), ("p2", "p3")):
        for name in round_files:
            files = [f for f in os.listdir(os.path.join(src, name)) if f.endswith(".parquet")]
            os.link(os.path.join(src, name, files[0]), os.path.join(inbox, f"{name}.parquet"))
        stream = file_stream(spark, inbox, RATING_EVENTS, max_files_per_trigger=1)
        for q in rec.start_recommender(stream, ratings, hist, sims, root, trigger_options(), snapshot_every=2):
            q.awaitTermination()
    assert rec.latest_snapshot(spark, rec.RecommenderTables(root), 3) == 1
    got = rec.final_recommendations(spark, root)
    assert spark.read.parquet(os.path.join(root, "recs")).select("batch").distinct().count() == 4
    assert_same(got, duck(tiny_dir), sp.STREAM_RECOMMENDATIONS_SQL)


def test_storage_stays_bounded(spark, tiny_dir):
    base = tempfile.mkdtemp(prefix="bounded-", dir="/tmp")
    src, inbox, root = _split_events(spark, tiny_dir, 11), os.path.join(base, "inbox"), os.path.join(base, "recommender")
    os.makedirs(inbox)
    ratings, hist, sims = (read_table(spark, tiny_dir, t) for t in ("ratings", "user_history", "movie_sims"))
    for names in (["p0", "p1"], [f"p{k}" for k in range(2, 11)]):
        _link_parts(src, inbox, names)
        stream = file_stream(spark, inbox, RATING_EVENTS, max_files_per_trigger=1)
        for q in rec.start_recommender(stream, ratings, hist, sims, root, trigger_options(), user_buckets=3, snapshot_every=2):
            q.awaitTermination()
    # The newest snapshot holds batches 0 to 9, the one before it 0 to 7; batch 10 is in the log alone.
    for table in ("events", "recs"):
        assert {f for f in os.listdir(os.path.join(root, table)) if f[0] not in "._"} == {f"batch={k}" for k in (8, 9, 10)}
    for table in ("users", "seen", "recs"):
        assert {f for f in os.listdir(os.path.join(root, "snapshots", table))} == {"upto=7", "upto=9"}
    assert_same(rec.final_recommendations(spark, root), duck(tiny_dir), sp.STREAM_RECOMMENDATIONS_SQL)
    rec.compact_state(spark, root, 10)
    assert_same(rec.seen_pairs(spark, root, 10), duck(tiny_dir), sp.STREAM_SEEN_PAIRS_SQL)


def test_buckets_without_events_stay_where_they_are(spark):
    root = tempfile.mkdtemp(prefix="buckets-", dir="/tmp")
    tables = rec.RecommenderTables(root)
    ratings = spark.createDataFrame([(u, 1) for u in range(40)], "uid long, mid long")
    rec.first_snapshot(ratings, spark.createDataFrame([], "uid long, entries array<string>"), tables, buckets=8)
    event = spark.createDataFrame([(3, 2, 4.0, 5, 1)], "uid long, mid long, score double, timestamp long, event_seq long")
    rec._write_batch(event.withColumn("ub", rec.user_bucket("uid", 8)), tables.batch_path(tables.events, 0), partition="ub")
    rec.compact_state(spark, root, 0)
    assert sorted(rec.complete_snapshots(spark, tables, 0)[0].versions) == [-1] * 7 + [0]
    assert {r.uid: r.seen for r in rec.compacted_users(spark, root, 0).collect()} == {u: 1 + (u == 3) for u in range(40)}


def _link_parts(src, inbox, names):
    for name in names:
        files = [f for f in os.listdir(os.path.join(src, name)) if f.endswith(".parquet")]
        os.link(os.path.join(src, name, files[0]), os.path.join(inbox, f"{name}.parquet"))


def test_replayed_batch_leaves_the_lists_unchanged(spark, tiny_dir):
    base = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    src = _split_events(spark, tiny_dir, 2)
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    _link_parts(src, inbox, ("p0", "p1"))
    root = os.path.join(base, "recommender")
    ratings, hist, sims = (read_table(spark, tiny_dir, t) for t in ("ratings", "user_history", "movie_sims"))

    def run():
        stream = file_stream(spark, inbox, RATING_EVENTS, max_files_per_trigger=1)
        for q in rec.start_recommender(stream, ratings, hist, sims, root, trigger_options()):
            q.awaitTermination()

    run()
    # Simulate a crash after the last batch wrote its tables but before it committed: this run's
    # own commit marker for batch 1 is removed, so the restart executes batch 1 again.
    batch_one = os.path.join(root, "recs", "batch=1", "_SUCCESS")
    first_write = os.stat(batch_one).st_mtime_ns
    commits = os.path.join(root, "checkpoint", "commits")
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert os.stat(batch_one).st_mtime_ns > first_write
    assert_same(rec.final_recommendations(spark, root), duck(tiny_dir), sp.STREAM_RECOMMENDATIONS_SQL)


def test_log_forwarding_survives_a_restart(spark, tiny_dir):
    from reelrank.sources.schemas import APP_LOG
    from reelrank.streaming import log_forwarding as lf

    base = tempfile.mkdtemp(prefix="forward-", dir="/tmp")
    src = os.path.join(base, "src")
    log = read_table(spark, tiny_dir, "app_log").withColumn("_p", F.pmod("log_id", F.lit(3)))
    for p in range(3):
        log.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(src, f"p{p}"))
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    sink, ck = os.path.join(base, "topic"), os.path.join(base, "checkpoint")
    for names in (("p0",), ("p1", "p2")):
        _link_parts(src, inbox, names)
        stream = file_stream(spark, inbox, APP_LOG, max_files_per_trigger=1)
        lf.start_log_forwarding(stream, sink, ck, trigger_options()).awaitTermination()
    got = spark.read.parquet(sink).select("log_id", "payload")
    assert_same(got, duck(tiny_dir), sp.RATING_LOG_FORWARDING_SQL)


def test_a_batch_sent_twice_is_received_once(spark, tiny_dir):
    from reelrank.sources.schemas import APP_LOG
    from reelrank.streaming import log_forwarding as lf
    from reelrank.streaming.sources import each_once, topic_records

    # Files stand for the topic: the broker adds a place and a time to each record.
    base = tempfile.mkdtemp(prefix="twice-", dir="/tmp")
    sent = lf.broker_records(lf.forwarded_payloads(read_table(spark, tiny_dir, "app_log")))
    topic = sent.select("*", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp"))
    half = F.pmod(F.xxhash64("headers"), F.lit(2)) == 0
    for k, part in enumerate((topic.where(half), topic.where(half), topic)):
        part.coalesce(1).write.parquet(os.path.join(base, "topic", f"p{k}"))
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    _link_parts(os.path.join(base, "topic"), inbox, ("p0", "p1", "p2"))
    records = topic_records(file_stream(spark, inbox, topic.schema, max_files_per_trigger=1))
    (each_once(records, within="60 days").writeStream.format("parquet").option("path", os.path.join(base, "out"))
     .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(os.path.join(base, "out"))
    want = lf.forwarded_payloads(read_table(spark, tiny_dir, "app_log"))
    order = lambda df, *c: sorted(map(tuple, df.select(*c).collect()))
    assert order(got, "event_seq", "arrived_at", "payload") == order(want, "log_id", "logged_at", "payload")


def test_compacted_state_holds_each_user_once(spark, tiny_dir):
    state = sp.compact_stream_state(spark, tiny_dir)
    rows = {r.uid: r for r in state.collect()}
    assert len(rows) == state.count()
    con = duck(tiny_dir)
    history = con.sql(f"SELECT uid, list(mid ORDER BY pos) FROM ({sp.STREAM_USER_HISTORY_SQL}) GROUP BY uid").fetchall()
    seen = dict(con.sql(f"SELECT uid, count(*) FROM ({sp.STREAM_SEEN_PAIRS_SQL}) GROUP BY uid").fetchall())
    listed = {r[0] for r in con.sql("SELECT uid FROM user_history").fetchall()}
    assert set(rows) == set(seen) | listed
    assert {u: [e.mid for e in r.recent] for u, r in rows.items() if r.recent} == dict(history)
    assert {u: r.seen for u, r in rows.items() if r.seen} == seen


def test_the_whole_system_twice_into_one_folder(spark, tiny_dir, tmp_path):
    for _ in range(2):
        lists = {r.uid: r.recs for r in sp.load_to_stream_recs(spark, tiny_dir, str(tmp_path)).collect()}
    events = duck(tiny_dir).sql(f"SELECT uid, mid FROM ({PARSE_RATING_EVENTS_SQL})").fetchall()
    ratings = spark.read.parquet(str(tmp_path / "ratings")).collect()
    rated = {(r.uid, r.mid) for r in ratings} | set(events)
    movies = {r.mid for r in ratings}
    assert set(lists) == {uid for uid, _ in events}
    assert any(lists.values())
    for uid, recs in lists.items():
        mids = [r.mid for r in recs]
        assert len(set(mids)) == len(mids) <= 20 and set(mids) <= movies
        assert not any((uid, mid) in rated for mid in mids)
        assert [(-r.r, r.mid) for r in recs] == sorted((-r.r, r.mid) for r in recs)
