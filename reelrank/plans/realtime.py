"""Real-time jobs in batch form: payload extraction, event parsing, history, candidates, scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import events as ev
from reelrank.operators import realtime as rt
from reelrank.operators.topk import top_k
from reelrank.session import run_dir
from reelrank.sources.store import replace_table, write_and_read
from reelrank.sources.tables import read_table

# ---- reference SQL fragments (DuckDB) -------------------------------------------------------
_TRIM = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
_DEC = (r"(regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        " AND isfinite(TRY_CAST({f} AS DOUBLE)))")
_MARKER = ev.RATING_MARKER


def valid_events_sql(source: str) -> str:
    ok = ("len(f) >= 4 AND " + _INT.format(f="f[1]") + " AND " + _INT.format(f="f[2]") + " AND "
          + _DEC.format(f="f[3]") + " AND " + _INT.format(f="f[4]"))
    return (f"SELECT event_seq, arrived_at, CAST(f[1] AS BIGINT) AS uid, CAST(f[2] AS BIGINT) AS mid, "
            f"CAST(f[3] AS DOUBLE) AS score, CAST(f[4] AS BIGINT) AS timestamp FROM "
            f"(SELECT event_seq, arrived_at, list_transform(string_split(payload, '|'), lambda x: {_TRIM}) AS f "
            f"FROM {source}) WHERE coalesce({ok}, false)")


PAYLOADS_SQL = (
    f"SELECT log_id, logged_at, payload FROM (SELECT log_id, logged_at, "
    f"regexp_replace(split_part(line, '{_MARKER}', 2), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS payload "
    f"FROM app_log WHERE contains(line, '{_MARKER}')) WHERE length(payload) > 0")


def history_sql(n: int) -> str:
    ok = "len(f) >= 2 AND " + _INT.format(f="f[1]") + " AND " + _DEC.format(f="f[2]")
    return (
        "SELECT uid, pos, mid, score FROM (SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY i) AS pos, "
        "CAST(f[1] AS BIGINT) AS mid, CAST(f[2] AS DOUBLE) AS score FROM ("
        f"SELECT uid, i, list_transform(string_split(e, ':'), lambda x: {_TRIM}) AS f FROM ("
        "SELECT uid, unnest(entries) AS e, generate_subscripts(entries, 1) AS i FROM user_history)) "
        f"WHERE coalesce({ok}, false)) WHERE pos <= {n}")


NEIGHBOURS_SQL = ("SELECT s.mid, u.e.mid AS neighbor, max(u.e.r) AS r FROM movie_sims s, unnest(s.recs) AS u(e) "
               "GROUP BY ALL")
LOOKUP_SQL = ("SELECT s.mid AS c, u.e.mid AS h, max(u.e.r) AS sim FROM movie_sims s, unnest(s.recs) AS u(e) "
           "WHERE NOT isnan(u.e.r) GROUP BY ALL HAVING max(u.e.r) > 0.6")
_TRIGGERS = ("SELECT uid, mid, event_seq, timestamp FROM (SELECT *, row_number() OVER (PARTITION BY uid "
             "ORDER BY timestamp DESC, event_seq DESC) AS rn FROM ev) WHERE rn = 1")
EMPTY_RECS_SQL = "CAST([] AS STRUCT(mid BIGINT, r DOUBLE)[])"


def candidates_sql(seen: str, n: int = 20, exists: str = "NOT EXISTS") -> str:
    return (f"SELECT uid, rank, c, r FROM (SELECT t.uid, row_number() OVER (PARTITION BY t.uid ORDER BY nb.r DESC, "
            f"nb.neighbor) AS rank, nb.neighbor AS c, nb.r FROM trig t JOIN nb ON nb.mid = t.mid WHERE {exists} "
            f"(SELECT 1 FROM {seen} x WHERE x.uid = t.uid AND x.mid = nb.neighbor)) WHERE rank <= {n}")


def scores_sql(adjust: bool = True) -> str:
    score = "base + log2(greatest(up, 1)) - log2(greatest(down, 1))" if adjust else "base"
    return (f"SELECT uid, c AS mid, {score} AS score, CAST(up AS INTEGER) AS up, CAST(down AS INTEGER) AS down "
            "FROM (SELECT cr.uid, cr.c, avg(lk.sim * h.score) AS base, count(*) FILTER (WHERE h.score > 3) AS up, "
            "count(*) FILTER (WHERE NOT h.score > 3) AS down FROM cr JOIN h ON cr.uid = h.uid "
            "JOIN lk ON lk.c = cr.c AND lk.h = h.mid GROUP BY cr.uid, cr.c)")


EXTRACT_RATING_PAYLOADS_SQL = PAYLOADS_SQL
PARSE_RATING_EVENTS_SQL = valid_events_sql("rating_events")
RECENT_RATINGS_SQL = history_sql(20)
SEED_USER_HISTORY_SQL = """
SELECT uid, CAST(pos AS INTEGER) AS pos, mid, score FROM (
  SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, mid, score) AS pos, mid, score
  FROM ratings) WHERE pos <= 20
"""
NEIGHBOR_EDGES_SQL = ("SELECT s.mid, u.e.mid AS neighbor, u.e.r AS sim FROM movie_sims s, unnest(s.recs) AS u(e) "
                      "WHERE u.e.r > 0.6 AND NOT isnan(u.e.r)")
SIMILAR_CANDIDATES_SQL = (
    f"WITH ev AS ({PARSE_RATING_EVENTS_SQL}), trig AS ({_TRIGGERS}), nb AS ({NEIGHBOURS_SQL}), "
    f"cr AS ({candidates_sql('ratings')}) SELECT uid, CAST(rank AS INTEGER) AS rank, c AS mid, r AS sim FROM cr")
CANDIDATE_SCORES_SQL = (
    f"WITH ev AS ({PARSE_RATING_EVENTS_SQL}), trig AS ({_TRIGGERS}), nb AS ({NEIGHBOURS_SQL}), lk AS ({LOOKUP_SQL}), "
    f"cr AS ({candidates_sql('ratings')}), h AS ({history_sql(20)}) {scores_sql()}")
CANDIDATE_SCORES_AS_WRITTEN_SQL = (
    f"WITH ev AS ({PARSE_RATING_EVENTS_SQL}), trig AS ({_TRIGGERS}), nb AS ({NEIGHBOURS_SQL}), lk AS ({LOOKUP_SQL}), "
    f"cr AS ({candidates_sql('ratings', exists='EXISTS')}), h AS ({history_sql(21)}) {scores_sql(False)}")


def replay_sql(events_sql: str) -> str:
    """Final per-user lists after all events update history and the seen set."""
    return (
        f"WITH ev AS ({events_sql}), trig AS ({_TRIGGERS}), nb AS ({NEIGHBOURS_SQL}), lk AS ({LOOKUP_SQL}), "
        f"hist AS ({history_sql(20)}), "
        "hu AS (SELECT uid, mid, score, 0 AS src, -timestamp AS k1, -event_seq AS k2 FROM ev UNION ALL "
        "SELECT uid, mid, score, 1, pos, 0 FROM hist), "
        "h AS (SELECT uid, mid, score FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY src, k1, k2) "
        "AS rn FROM hu) WHERE rn <= 20), "
        "seen AS (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM ev), "
        f"cr AS ({candidates_sql('seen')}), sc AS ({scores_sql()}) "
        "SELECT t.uid, coalesce((SELECT list({'mid': sc.mid, 'r': sc.score} ORDER BY sc.score DESC, sc.mid) "
        f"FROM sc WHERE sc.uid = t.uid), {EMPTY_RECS_SQL}) AS recs FROM trig t")


PER_EVENT_RECOMMENDATIONS_SQL = (
    f"WITH ev AS ({PARSE_RATING_EVENTS_SQL}), nb AS ({NEIGHBOURS_SQL}), lk AS ({LOOKUP_SQL}), "
    f"hist AS ({history_sql(20)}), "
    "hu AS (SELECT e.event_seq AS k, e2.mid, e2.score, 0 AS src, -e2.timestamp AS k1, -e2.event_seq AS k2 "
    "FROM ev e JOIN ev e2 ON e.uid = e2.uid AND (e2.timestamp < e.timestamp OR "
    "(e2.timestamp = e.timestamp AND e2.event_seq <= e.event_seq)) UNION ALL "
    "SELECT e.event_seq, x.mid, x.score, 1, x.pos, 0 FROM ev e JOIN hist x ON e.uid = x.uid), "
    "h AS (SELECT k, mid, score FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY src, k1, k2) AS rn "
    "FROM hu) WHERE rn <= 20), "
    "cand AS (SELECT e.event_seq AS k, nb.neighbor AS c, nb.r FROM ev e JOIN nb ON nb.mid = e.mid "
    "WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.uid = e.uid AND x.mid = nb.neighbor) "
    "AND NOT EXISTS (SELECT 1 FROM ev e2 WHERE e2.uid = e.uid AND e2.mid = nb.neighbor AND "
    "(e2.timestamp < e.timestamp OR (e2.timestamp = e.timestamp AND e2.event_seq <= e.event_seq)))), "
    "cr AS (SELECT k, c FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY r DESC, c) AS rn FROM cand) "
    "WHERE rn <= 20), "
    "sc AS (SELECT cr.k, cr.c AS mid, avg(lk.sim * h.score) + log2(greatest(count(*) FILTER (WHERE h.score > 3), 1)) "
    "- log2(greatest(count(*) FILTER (WHERE NOT h.score > 3), 1)) AS score FROM cr JOIN h ON cr.k = h.k "
    "JOIN lk ON lk.c = cr.c AND lk.h = h.mid GROUP BY cr.k, cr.c) "
    "SELECT e.event_seq, e.uid, coalesce((SELECT list({'mid': sc.mid, 'r': sc.score} ORDER BY sc.score DESC, sc.mid) "
    f"FROM sc WHERE sc.k = e.event_seq), {EMPTY_RECS_SQL}) AS recs FROM ev e")


# ---- jobs ----------------------------------------------------------------------------------
def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_rating_events(read_table(spark, data_dir, "rating_events"))[0]


def extract_rating_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating payloads pulled out of application log lines carrying the marker."""
    return ev.extract_rating_payloads(read_table(spark, data_dir, "app_log"))


def parse_rating_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rating events from the pipe-separated topic records; invalid records are written to a
    quarantine table with their event_seq."""
    valid, invalid = ev.parse_rating_events(read_table(spark, data_dir, "rating_events"))
    replace_table(invalid, os.path.join(out_dir or run_dir(spark, "event-quarantine"), "rejected_events"))
    return valid


def recent_ratings(spark: SparkSession, data_dir: str, n: int = rt.HISTORY, out_dir: str | None = None
                   ) -> DataFrame:
    """Each user's newest ``n`` valid entries of their stored recent-rating list; invalid entries
    are set aside with uid and list position."""
    history = read_table(spark, data_dir, "user_history")
    replace_table(ev.rejected_history_entries(history),
                  os.path.join(out_dir or run_dir(spark, "history-quarantine"), "rejected_entries"))
    return ev.recent_ratings(history, n)


def seed_history(ratings: DataFrame, n: int = rt.HISTORY) -> DataFrame:
    """Newest ``n`` ratings per user (timestamp desc, then mid, then score): ``(uid, pos, mid, score)``."""
    ranked = top_k(ratings, ["uid"], [F.desc("timestamp"), F.asc("mid"), F.asc("score")], n, "pos")
    return ranked.select("uid", F.col("pos").cast("int"), "mid", "score")


def seed_user_history(spark: SparkSession, data_dir: str, n: int = rt.HISTORY, out_dir: str | None = None
                      ) -> DataFrame:
    """Seed each user's recent-rating history from the stored ratings; writes the history table
    clustered by uid and returns it."""
    seeded = seed_history(read_table(spark, data_dir, "ratings"), n)
    ordered = seeded.repartitionByRange("uid", "pos").sortWithinPartitions("uid", "pos")
    return write_and_read(ordered, out_dir or run_dir(spark, "seed-history"))


def neighbor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored neighbour entries above the similarity threshold, as edges."""
    return ev.neighbor_edges(read_table(spark, data_dir, "movie_sims"))


def similar_candidates(spark: SparkSession, data_dir: str, n: int = rt.CANDIDATES) -> DataFrame:
    """For each user's latest event, the ``n`` most similar movies they have not rated."""
    triggers = rt.latest_event(valid_events(spark, data_dir))
    cands = rt.candidates(triggers, rt.neighbour_lists(read_table(spark, data_dir, "movie_sims")),
                          read_table(spark, data_dir, "ratings"), n=n)
    return cands.select("uid", "rank", F.col("c").alias("mid"), F.col("r").alias("sim"))


def score_latest_events(spark: SparkSession, data_dir: str, seen: str = "drop", history: int = rt.HISTORY,
                        adjust: bool = True) -> DataFrame:
    """Scores of each user's candidates for their latest event against their stored history."""
    sims = read_table(spark, data_dir, "movie_sims")
    triggers = rt.latest_event(valid_events(spark, data_dir))
    cands = rt.candidates(triggers, rt.neighbour_lists(sims), read_table(spark, data_dir, "ratings"), seen=seen)
    hist = rt.history_rows(ev.recent_ratings(read_table(spark, data_dir, "user_history"), history))
    return rt.score_candidates(cands, hist, rt.similarity_lookup(sims), adjust=adjust)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time priority scores of each user's unseen candidates."""
    return score_latest_events(spark, data_dir)


def candidate_scores_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores as the original code computes them: rated candidates, 21 history entries, plain mean."""
    return score_latest_events(spark, data_dir, seen="keep", history=rt.HISTORY + 1, adjust=False)


def replay_recommendations(events: DataFrame, ratings: DataFrame, history: DataFrame, sims: DataFrame,
                           n_history: int = rt.HISTORY, n_candidates: int = rt.CANDIDATES) -> DataFrame:
    """Final per-user lists once every valid event has updated history and the seen set.

    ``events`` are valid events ``(event_seq, uid, mid, score, timestamp)``; ``history`` the stored
    lists. This is the table the streaming recommender converges to.
    """
    triggers = rt.latest_event(events)
    seen = ratings.select("uid", "mid").unionByName(events.select("uid", "mid"))
    cands = rt.candidates(triggers, rt.neighbour_lists(sims), seen, n=n_candidates)
    hist = rt.merged_history(events, ev.recent_ratings(history, n_history), n_history)
    scored = rt.score_candidates(cands, rt.history_rows(hist), rt.similarity_lookup(sims))
    return rt.ranked_lists(scored, triggers.select("uid"))


def per_event_lists(events: DataFrame, ratings: DataFrame, history: DataFrame, sims: DataFrame,
                    n_history: int = rt.HISTORY, n_candidates: int = rt.CANDIDATES) -> DataFrame:
    """The list each valid event produces when events update history and seen set in event-time order.

    Each event's history is the user's newest events up to it, then their stored entries
    (:func:`reelrank.operators.realtime.history_per_event`, which never sorts one user's events in
    a single task); "seen by then" is the stored ratings plus each (user, movie)'s first event.
    """
    positioned = rt.event_positions(events)
    hist = rt.history_per_event(positioned, ev.recent_ratings(history, n_history), n_history)
    first_seen = events.groupBy("uid", "mid").agg(F.min(F.struct("timestamp", "event_seq")).alias("_first"))
    # By then a user has seen at most their stored ratings and the events so far, so no list is needed further.
    lost = ratings.groupBy("uid").agg(F.count(F.lit(1)).alias("_lost"))
    triggers = positioned.join(lost, "uid", "left").select(
        "event_seq", "uid", "mid", F.struct("timestamp", "event_seq").alias("_at"),
        (n_candidates + F.col("position") + F.coalesce("_lost", F.lit(0))).alias("depth"))
    listed = rt.first_neighbours(triggers, rt.neighbour_lists(sims))
    unseen = (listed.join(ratings.select("uid", F.col("mid").alias("c")).distinct(), ["uid", "c"], "left_anti")
              .join(first_seen.withColumnRenamed("mid", "c"), ["uid", "c"], "left")
              .where(F.col("_first").isNull() | (F.col("_first") > F.col("_at"))))
    cands = top_k(unseen, ["event_seq"], [F.desc("r"), F.asc("c")], n_candidates)
    scored = rt.score_candidates(cands, hist, rt.similarity_lookup(sims), keys=["event_seq"])
    return rt.ranked_lists(scored, events.select("event_seq", "uid"), keys=["event_seq"])


def stream_recommendations_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming recommender's final table (for checks and backfills)."""
    return replay_recommendations(valid_events(spark, data_dir), read_table(spark, data_dir, "ratings"),
                                  read_table(spark, data_dir, "user_history"),
                                  read_table(spark, data_dir, "movie_sims"))


def per_event_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail: the list every valid event produces, in event-time order."""
    return per_event_lists(valid_events(spark, data_dir).select("event_seq", "uid", "mid", "score", "timestamp"),
                           read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "user_history"),
                           read_table(spark, data_dir, "movie_sims"))
