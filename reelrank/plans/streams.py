"""Streaming jobs run to completion over the stored tables (``availableNow`` replays).

Each job starts its queries with checkpoints under a fresh folder of the shared checkpoint
directory, drains the source, stops, and returns the table the stream maintains.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans import realtime as rsql
from reelrank.plans.loader import load_catalog
from reelrank.plans.offline import offline_tables
from reelrank.session import run_dir
from reelrank.sources.store import write_and_read
from reelrank.sources.tables import read_table
from reelrank.streaming import log_forwarding as lf
from reelrank.streaming import recommender as rec
from reelrank.streaming.sources import table_stream, trigger_options


RATING_LOG_FORWARDING_SQL = f"SELECT log_id, payload FROM ({rsql.PAYLOADS_SQL})"
STREAM_RECOMMENDATIONS_SQL = rsql.replay_sql(rsql.PARSE_RATING_EVENTS_SQL)
LOG_TO_STREAM_RECS_SQL = rsql.replay_sql(rsql.valid_events_sql(
    f"(SELECT log_id AS event_seq, logged_at AS arrived_at, payload FROM ({rsql.PAYLOADS_SQL}))"))

STREAM_RECOMMENDATIONS_ARRIVAL_ORDER_SQL = (
    f"WITH ev AS ({rsql.PARSE_RATING_EVENTS_SQL}), "
    "trig AS (SELECT uid, mid, event_seq FROM (SELECT *, row_number() OVER (PARTITION BY uid "
    "ORDER BY arrived_at DESC, event_seq DESC) AS rn FROM ev) WHERE rn = 1), "
    f"nb AS ({rsql.NEIGHBOURS_SQL}), lk AS ({rsql.LOOKUP_SQL}), h AS ({rsql.history_sql(20)}), "
    f"cr AS ({rsql.candidates_sql('ratings')}), sc AS ({rsql.scores_sql()}) "
    "SELECT t.uid, coalesce((SELECT list({'mid': sc.mid, 'r': sc.score} ORDER BY sc.score DESC, sc.mid) "
    f"FROM sc WHERE sc.uid = t.uid), {rsql.EMPTY_RECS_SQL}) AS recs FROM trig t")

STREAM_USER_HISTORY_SQL = (
    f"WITH ev AS ({rsql.PARSE_RATING_EVENTS_SQL}), hist AS ({rsql.history_sql(1000000)}), "
    "hu AS (SELECT uid, mid, score, 0 AS src, -timestamp AS k1, -event_seq AS k2 FROM ev UNION ALL "
    "SELECT uid, mid, score, 1, pos, 0 FROM hist) "
    "SELECT uid, CAST(pos AS INTEGER) AS pos, mid, score FROM (SELECT uid, row_number() OVER (PARTITION BY uid "
    "ORDER BY src, k1, k2) AS pos, mid, score FROM hu) WHERE pos <= 20")

STREAM_SEEN_PAIRS_SQL = (
    f"WITH ev AS ({rsql.PARSE_RATING_EVENTS_SQL}), a AS (SELECT DISTINCT uid, mid FROM ratings), "
    "b AS (SELECT DISTINCT uid, mid FROM ev) "
    "SELECT coalesce(a.uid, b.uid) AS uid, coalesce(a.mid, b.mid) AS mid, "
    "CASE WHEN b.uid IS NULL THEN 'stored' WHEN a.uid IS NULL THEN 'stream' ELSE 'both' END AS source "
    "FROM a FULL JOIN b ON a.uid = b.uid AND a.mid = b.mid")


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def rating_log_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward rating payloads from the application log stream; returns ``(log_id, payload)``."""
    root = run_dir(spark, "log-forwarding")
    sink = os.path.join(root, "topic")
    _await([lf.start_log_forwarding(table_stream(spark, data_dir, "app_log"), sink,
                                    os.path.join(root, "checkpoint"), trigger_options())])
    return spark.read.parquet(sink).select("log_id", "payload")


def event_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log record stamped with the wall-clock time it was processed (``ingested_at``)."""
    root = run_dir(spark, "ingest-time")
    sink = os.path.join(root, "stamped")
    _await([lf.start_ingest_stamping(table_stream(spark, data_dir, "app_log"), sink,
                                     os.path.join(root, "checkpoint"), trigger_options())])
    return spark.read.parquet(sink).select("log_id", "host", "logged_at", "ingested_at")


def _replay(spark: SparkSession, data_dir: str, events: DataFrame, outputs: tuple[str, ...], label: str) -> str:
    root = run_dir(spark, label)
    _await(rec.start_recommender(events, read_table(spark, data_dir, "ratings"),
                                 read_table(spark, data_dir, "user_history"),
                                 read_table(spark, data_dir, "movie_sims"), root, trigger_options(), outputs))
    return root


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rating-event stream through the recommender; each user's final list."""
    root = _replay(spark, data_dir, table_stream(spark, data_dir, "rating_events"), ("recs",),
                   "stream-recs")
    return rec.final_recommendations(spark, root)


def _compacted(spark: SparkSession, data_dir: str, label: str) -> tuple[str, int]:
    """Replay the rating events and compact the state; returns its folder and the last batch."""
    root = _replay(spark, data_dir, table_stream(spark, data_dir, "rating_events"), (), label)
    last = spark.read.parquet(os.path.join(root, "events")).agg(F.max("batch")).first()[0]
    last = -1 if last is None else int(last)
    rec.compact_state(spark, root, last)
    return root, last


def compact_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's state after the event stream, one row per user: newest ratings and number of movies seen."""
    return rec.compacted_users(spark, *_compacted(spark, data_dir, "stream-state"))


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-user recent-rating state after the event stream: ``(uid, pos, mid, score)``."""
    users = rec.compacted_users(spark, *_compacted(spark, data_dir, "stream-history"))
    return (users.select("uid", F.posexplode("recent").alias("pos", "e"))
            .select("uid", (F.col("pos") + 1).cast("int").alias("pos"), "e.mid", "e.score"))


def stream_seen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final seen set after the event stream, with each pair's source."""
    return rec.seen_pairs(spark, *_compacted(spark, data_dir, "stream-seen"))


def stream_recommendations_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender as originally coded: last arrival wins, the stream updates no state."""
    root = run_dir(spark, "stream-arrival")
    _await([rec.start_arrival_order_recommender(
        table_stream(spark, data_dir, "rating_events"), read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "user_history"), read_table(spark, data_dir, "movie_sims"), root,
        trigger_options())])
    return rec.final_arrival_order(spark, root)


def log_to_stream_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: log lines -> forwarded payloads (stage 1) -> recommender (stage 2)."""
    root = run_dir(spark, "log-to-recs")
    topic = os.path.join(root, "topic")
    _await([lf.start_log_forwarding(table_stream(spark, data_dir, "app_log"), topic,
                                    os.path.join(root, "checkpoints", "forwarding"), trigger_options())])
    topic_schema = "log_id long, logged_at timestamp_ntz, payload string, key string"
    forwarded = spark.readStream.schema(topic_schema).parquet(topic)
    events = forwarded.select(F.col("log_id").alias("event_seq"), F.col("logged_at").alias("arrived_at"), "payload")
    root2 = _replay(spark, data_dir, events, ("recs",), "log-to-recs-stage2")
    return rec.final_recommendations(spark, root2)


def load_to_stream_recs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw files, train on them, and let the event stream recommend from the learned neighbour table.

    Every table lies under ``out_dir`` and a further run replaces it; each run's stream keeps its own state.
    """
    root = out_dir or run_dir(spark, "system")
    loaded = load_catalog(*(read_table(spark, data_dir, t) for t in ("catalog_lines", "rating_lines", "tag_lines")), root)
    ratings = spark.read.parquet(loaded["ratings"])
    learned = offline_tables(ratings, spark.read.parquet(loaded["movies"]), root)
    state = os.path.join(root, "streams", uuid.uuid4().hex[:12])
    _await(rec.start_recommender(table_stream(spark, data_dir, "rating_events"), ratings,
                                 read_table(spark, data_dir, "user_history"), spark.read.parquet(learned["movie_recs"]),
                                 state, trigger_options()))
    return write_and_read(rec.final_recommendations(spark, state), os.path.join(root, "stream_recs"))
