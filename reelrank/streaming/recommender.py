"""The streaming recommender.

Rating events arrive as ``uid|mid|score|timestamp`` payloads. One streaming query runs
``foreachBatch`` over each micro-batch:

1. invalid payloads go to a quarantine table;
2. valid events are appended to the *event log*, partitioned by batch id and by user bucket
   (``pmod(xxhash64(uid), user_buckets)``) and sorted by uid inside each file;
3. the state of the users in the batch is read back: the newest snapshot plus the log since then,
   only the buckets that hold these users. Each user's history, newest event, seen set and new list
   come from the batch operators of :mod:`reelrank.operators.realtime`; the list is upserted under
   the batch id.

A *snapshot* holds each user's newest ratings, every seen pair and every user's list. The first one comes from
the stored ratings and history lists. Every ``snapshot_every`` batches the log is merged into the next, but only in
the user buckets that got events; the others stay where an earlier snapshot wrote them. A snapshot counts once it is
listed in ``snapshots/complete``, which is written last and says which version holds each bucket.

What the snapshot before the newest one has superseded is deleted then: readers of that one can still finish, and the
number of folders stays bounded however long the stream runs. Folders of an earlier process are left to the storage's own
expiry rules, and rejected payloads are kept.

Every write replaces a folder named by the batch id and every read takes batch ids up to the
current one, so a replayed batch rewrites the same files and events are never applied twice. A
user's final list is computed after their last event from all their events, so it does not depend
on how the stream was cut into micro-batches. Everything runs in the JVM; no per-user Python.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import events as ev
from reelrank.operators import realtime as rt
from reelrank.operators.topk import nest_ranked
from reelrank.session import drop_folder, folder_exists, own_folder
from reelrank.sources.store import latest_per_key, stored_table, write_and_read

USER_BUCKETS = 64
SNAPSHOT_EVERY = 100
EVENT_LOG_SCHEMA = ("uid long, mid long, score double, timestamp long, event_seq long, "
                    "batch long, ub int")
USERS_SCHEMA = ("uid long, recent array<struct<mid: long, score: double, timestamp: long, event_seq: long>>, "
                "ub int")
SEEN_SCHEMA = "uid long, mid long, stored boolean, streamed boolean, ub int"
RECS_SCHEMA = "uid long, recs string, batch long, ub int"
SNAPSHOT_SCHEMAS = {"users": USERS_SCHEMA, "seen": SEEN_SCHEMA, "recs": RECS_SCHEMA}


def user_bucket(uid: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(uid)), F.lit(buckets)).cast("int")


class RecommenderTables:
    """Folder layout of one recommender deployment under ``root``."""

    def __init__(self, root: str):
        self.root = root
        self.quarantine = os.path.join(root, "quarantine")
        self.events = os.path.join(root, "events")
        self.snapshots = os.path.join(root, "snapshots", "complete")
        self.recs = os.path.join(root, "recs")
        self.neighbours = os.path.join(root, "neighbours")
        self.lookup = os.path.join(root, "lookup")
        self.checkpoint = os.path.join(root, "checkpoint")

    @staticmethod
    def batch_path(table: str, batch_id: int) -> str:
        return os.path.join(table, f"batch={batch_id}")

    def snapshot_path(self, table: str, batch_id: int) -> str:
        return os.path.join(self.root, "snapshots", table, f"upto={batch_id}")


def snapshot_similarity(sims: DataFrame, tables: RecommenderTables) -> None:
    """Write the neighbour lists and the similarity lookup once, at start-up (stream-static joins)."""
    rt.neighbour_lists(sims).write.mode("overwrite").parquet(tables.neighbours)
    rt.similarity_lookup(sims).write.mode("overwrite").parquet(tables.lookup)


def _write_batch(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Replace one batch folder; with ``partition``, rows are range-split by (partition, uid, ...)
    so a very active user spreads over several files of their bucket."""
    own_folder(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if partition:
        df = df.repartitionByRange(partition, "uid", "event_seq").sortWithinPartitions(partition, "uid")
        writer = df.write.mode("overwrite").partitionBy(partition)
    writer.parquet(path)


def event_log(spark: SparkSession, tables: RecommenderTables, after: int, upto: int) -> DataFrame:
    """Valid events of the batches ``after + 1`` to ``upto``; other batches' folders aren't even listed."""
    return _batches(spark, tables.events, EVENT_LOG_SCHEMA, after, upto)


def _batches(spark: SparkSession, table: str, schema: str, after: int, upto: int) -> DataFrame:
    paths = [RecommenderTables.batch_path(table, b) for b in range(after + 1, upto + 1)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*paths)


def complete_snapshots(spark: SparkSession, tables: RecommenderTables, upto: int, n: int = 1) -> list:
    """``upto, versions`` of the newest ``n`` complete snapshots that hold no batch after ``upto``, newest first.

    ``versions[b]`` is the snapshot that last wrote bucket ``b``; -1 is the first snapshot.
    """
    complete = stored_table(spark, tables.snapshots)
    return [] if complete is None else complete.where(F.col("upto") <= upto).orderBy(F.desc("upto")).limit(n).collect()


def latest_snapshot(spark: SparkSession, tables: RecommenderTables, upto: int) -> int | None:
    """The last batch of the newest complete snapshot that holds no batch after ``upto``."""
    return next((row.upto for row in complete_snapshots(spark, tables, upto)), None)


def snapshot_table(spark: SparkSession, tables: RecommenderTables, name: str, versions: list[int],
                   buckets: list[int] | None = None) -> DataFrame:
    """Table ``users``, ``seen`` or ``recs`` of a snapshot, of all its buckets or of some."""
    paths = [tables.snapshot_path(name, v) for v in sorted(set(versions)) if name != "recs" or v >= 0]
    if not paths:
        return spark.createDataFrame([], SNAPSHOT_SCHEMAS[name])
    stored = (spark.read.schema(f"{SNAPSHOT_SCHEMAS[name]}, upto long")
              .option("basePath", os.path.dirname(paths[0])).parquet(*paths))
    current = F.array(*[F.lit(v).cast("long") for v in versions])[F.col("ub")] == F.col("upto")
    return stored.where(current if buckets is None else current & F.col("ub").isin(buckets)).drop("upto")


def _write_buckets(table: DataFrame, path: str, buckets: int, order: list[str]) -> None:
    own_folder(table.sparkSession, path)
    (table.withColumn("ub", user_bucket("uid", buckets)).repartitionByRange("ub", *order)
     .sortWithinPartitions("ub", *order).write.mode("overwrite").partitionBy("ub").parquet(path))


def _write_snapshot(tables: RecommenderTables, upto: int, users: DataFrame, recent: DataFrame, seen: DataFrame,
                    versions: list[int]) -> None:
    """Store the state of ``users``: their ``recent`` ratings (``uid, pos, ...``) and ``seen`` pairs."""
    fields = ("mid", "score", "timestamp", "event_seq")
    nested = nest_ranked(recent, "uid", "pos", fields, "recent")
    full = users.join(nested, "uid", "left").withColumn(
        "recent", F.coalesce("recent", F.array().cast(nested.schema["recent"].dataType)))
    for name, table, order in (("users", full, ["uid"]), ("seen", seen, ["uid", "mid"])):
        _write_buckets(table, tables.snapshot_path(name, upto), len(versions), order)
    _complete(users.sparkSession, tables, upto, versions)


def _complete(spark: SparkSession, tables: RecommenderTables, upto: int, versions: list[int]) -> None:
    row = spark.createDataFrame([(upto, versions)], "upto long, versions array<long>")
    row.coalesce(1).write.mode("append").parquet(tables.snapshots)


def drop_superseded(spark: SparkSession, tables: RecommenderTables, upto: int) -> None:
    """Delete this process's folders that neither of the two newest snapshots up to batch ``upto`` needs."""
    newest = complete_snapshots(spark, tables, upto, 3)
    if len(newest) < 2:
        return
    oldest = newest[2].upto if len(newest) > 2 else -1
    for batch in range(oldest + 1, newest[1].upto + 1):
        for table in (tables.events, tables.recs):
            drop_folder(spark, tables.batch_path(table, batch))
    if len(newest) > 2:
        kept = {*newest[0].versions, *newest[1].versions}
        for bucket, (old, new) in enumerate(zip(newest[2].versions, newest[1].versions)):
            for name in SNAPSHOT_SCHEMAS if old != new else ():
                path = tables.snapshot_path(name, old)
                drop_folder(spark, os.path.join(path, f"ub={bucket}") if old in kept else path)


def first_snapshot(ratings: DataFrame, stored_history: DataFrame, tables: RecommenderTables, n: int = rt.HISTORY,
                   buckets: int = USER_BUCKETS) -> None:
    """Start the state from the stored ratings and history lists, unless the deployment has a state already."""
    if latest_snapshot(ratings.sparkSession, tables, -1) is not None:
        return
    seen = ratings.select("uid", "mid").distinct().select("uid", "mid", F.lit(True).alias("stored"),
                                                          F.lit(False).alias("streamed"))
    recent = ev.recent_ratings(stored_history, n).withColumns(
        {"timestamp": F.lit(None).cast("long"), "event_seq": F.lit(None).cast("long")})
    users = ratings.select("uid").unionByName(stored_history.select("uid")).distinct()
    _write_snapshot(tables, -1, users, recent, seen, [-1] * buckets)


def user_state(spark: SparkSession, tables: RecommenderTables, upto: int, buckets: list[int] | None = None
               ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """State after batch ``upto``, of all users or those in ``buckets``: ``(users, events, stored, seen)``.

    ``events`` are those that can still be among a user's newest; ``stored`` are history-list entries
    ``(uid, pos, mid, score)``; ``seen`` has ``(uid, mid, stored, streamed)``, a pair once or more.
    """
    base = complete_snapshots(spark, tables, upto)[0]
    users, seen = (snapshot_table(spark, tables, name, base.versions, buckets) for name in ("users", "seen"))
    log = event_log(spark, tables, base.upto, upto)
    if buckets is not None:
        log = log.where(F.col("ub").isin(buckets))
    entries = users.select("uid", F.posexplode("recent").alias("pos", "e")).select("uid", "pos", "e.*")
    fields = ["uid", "mid", "score", "timestamp", "event_seq"]
    events = entries.where("event_seq is not null").select(*fields).unionByName(log.select(*fields))
    stored = entries.where("event_seq is null").select("uid", "pos", "mid", "score")
    streamed = log.select("uid", "mid", F.lit(False).alias("stored"), F.lit(True).alias("streamed"))
    return (users.select("uid").unionByName(log.select("uid")).distinct(), events, stored,
            seen.drop("ub").unionByName(streamed))


def compact_state(spark: SparkSession, root: str, upto: int, n: int = rt.HISTORY) -> None:
    """Write the snapshot after batch ``upto``, which must be committed; nothing to do where it exists.

    Only buckets with events since the last snapshot are merged. Keeping the newest ``n`` ratings loses nothing: a
    late event either is newer than one of them or could not enter the history anyway.
    """
    tables = RecommenderTables(root)
    base = complete_snapshots(spark, tables, upto)[0]
    if base.upto == upto:
        return
    changed = [r.ub for r in event_log(spark, tables, base.upto, upto).select("ub").distinct().collect()]
    if not changed:
        _complete(spark, tables, upto, base.versions)
        return
    versions = [upto if bucket in changed else v for bucket, v in enumerate(base.versions)]
    lists = current_lists(spark, tables, base, upto).where(F.col("ub").isin(changed))
    _write_buckets(lists, tables.snapshot_path("recs", upto), len(versions), ["uid"])
    users, events, stored, seen = user_state(spark, tables, upto, changed)
    pairs = seen.groupBy("uid", "mid").agg(F.bool_or("stored").alias("stored"), F.bool_or("streamed").alias("streamed"))
    _write_snapshot(tables, upto, users, rt.newest_ratings(events, stored, n), pairs, versions)


def current_lists(spark: SparkSession, tables: RecommenderTables, base, upto: int) -> DataFrame:
    """Each user's newest list up to batch ``upto``: those in the snapshot ``base`` and those written since."""
    stored = snapshot_table(spark, tables, "recs", base.versions)
    if folder_exists(spark, tables.recs):
        stored = stored.unionByName(_batches(spark, tables.recs, RECS_SCHEMA, base.upto, upto))
    return latest_per_key(stored.withColumn("made", F.col("batch")), "uid", "batch", ["recs", "ub", "made"]).select(
        "uid", "recs", F.col("made").alias("batch"), "ub")


def score_users(touched: DataFrame, events: DataFrame, stored: DataFrame, seen: DataFrame,
                neighbours: DataFrame, lookup: DataFrame, n_history: int = rt.HISTORY,
                n_candidates: int = rt.CANDIDATES) -> DataFrame:
    """New lists for ``touched`` users from all their events: ``(uid, recs array<struct<mid, r>>)``.

    ``events``, ``stored`` (history-list entries) and ``seen`` (rated pairs) cover these users only.
    """
    triggers = rt.latest_event(events)
    hist = rt.merged_history(events, stored, n_history)
    cands = rt.candidates(triggers, neighbours, seen, n=n_candidates)
    scored = rt.score_candidates(cands, rt.history_rows(hist), lookup)
    return rt.ranked_lists(scored, touched)


def start_recommender(events: DataFrame, ratings: DataFrame, stored_history: DataFrame, sims: DataFrame,
                      root: str, trigger: dict, outputs: tuple[str, ...] = ("recs",),
                      n_history: int = rt.HISTORY, n_candidates: int = rt.CANDIDATES,
                      user_buckets: int = USER_BUCKETS, snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Start the recommender over a stream of raw ``(event_seq, arrived_at, payload)`` records.

    The state and the quarantine are always kept; ``outputs`` containing ``'recs'`` also maintains
    the per-user lists. A restart under the same ``root`` goes on from the state kept there;
    ``ratings`` and ``stored_history`` count at the first start only.
    """
    tables = RecommenderTables(root)
    first_snapshot(ratings, stored_history, tables, n_history, user_buckets)
    if "recs" in outputs:
        snapshot_similarity(sims, tables)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Earlier batches are committed by now, so they may enter a snapshot.
        if batch_id and batch_id % snapshot_every == 0:
            compact_state(session, root, batch_id - 1, n_history)
            drop_superseded(session, tables, batch_id - 1)
        batch.persist()
        try:
            valid, invalid = ev.parse_rating_events(batch)
            if not invalid.isEmpty():
                _write_batch(invalid, tables.batch_path(tables.quarantine, batch_id))
            fresh = valid.select("uid", "mid", "score", "timestamp", "event_seq",
                                 user_bucket("uid", user_buckets).alias("ub"))
            _write_batch(fresh, tables.batch_path(tables.events, batch_id), partition="ub")
            if "recs" in outputs:
                touched = fresh.select("uid").distinct()
                buckets = [row["ub"] for row in fresh.select("ub").distinct().collect()]
                _, *state = user_state(session, tables, batch_id, buckets)
                lists = score_users(touched, *(part.join(touched, "uid", "left_semi") for part in state),
                                    session.read.parquet(tables.neighbours), session.read.parquet(tables.lookup),
                                    n_history, n_candidates)
                _write_batch(lists.select("uid", rt.recs_text(F.col("recs")).alias("recs"),
                                          user_bucket("uid", user_buckets).alias("ub")), tables.batch_path(tables.recs, batch_id))
        finally:
            batch.unpersist()

    query = (events.writeStream.foreachBatch(each_batch).option("checkpointLocation", tables.checkpoint)
             .trigger(**trigger).start())
    return [query]


def final_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's current list: ``(uid, recs array<struct<mid, r>>)`` from their latest batch."""
    tables = RecommenderTables(root)
    base = complete_snapshots(spark, tables, (1 << 63) - 1)[0]
    written = spark.read.schema(RECS_SCHEMA).parquet(tables.recs).agg(F.max("batch")).first()[0]
    latest = current_lists(spark, tables, base, base.upto if written is None else max(written, base.upto))
    return latest.select("uid", rt.parse_recs_text(F.col("recs")).alias("recs"))


def compacted_users(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """Every user after the snapshot of batch ``upto``: ``(uid, recent, seen)``, ``seen`` being the number of movies rated."""
    tables = RecommenderTables(root)
    users, seen = (snapshot_table(spark, tables, name, complete_snapshots(spark, tables, upto)[0].versions)
                   for name in ("users", "seen"))
    counts = seen.groupBy("uid").agg(F.count(F.lit(1)).alias("seen"))
    return users.join(counts, "uid", "left").select("uid", "recent", F.coalesce("seen", F.lit(0)).cast("long").alias("seen"))


def seen_pairs(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """Every rated (uid, mid) in the snapshot of batch ``upto`` with its source: 'stored', 'stream' or 'both'."""
    source = F.when(~F.col("streamed"), "stored").when(~F.col("stored"), "stream").otherwise("both")
    tables = RecommenderTables(root)
    return (snapshot_table(spark, tables, "seen", complete_snapshots(spark, tables, upto)[0].versions)
            .select("uid", "mid", source.alias("source")))


def start_arrival_order_recommender(events: DataFrame, ratings: DataFrame, stored_history: DataFrame,
                                    sims: DataFrame, root: str, trigger: dict,
                                    n_history: int = rt.HISTORY, n_candidates: int = rt.CANDIDATES
                                    ) -> StreamingQuery:
    """The recommender as originally coded: per batch, each user's last-arrived event is scored
    against the stored history and stored ratings only; the stream updates neither. Lists are
    versioned by the trigger's (arrived_at, event_seq), so the last arrival wins on any replay."""
    tables = RecommenderTables(root)
    snapshot_similarity(sims, tables)
    rated = write_and_read(ratings.select("uid", "mid").distinct(), os.path.join(root, "rated"))
    valid, _ = ev.parse_rating_events(events)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        triggers = rt.latest_event(batch, order=("arrived_at", "event_seq"))
        hist = ev.recent_ratings(stored_history.join(triggers.select("uid"), "uid", "left_semi"), n_history)
        cands = rt.candidates(triggers, session.read.parquet(tables.neighbours), rated, n=n_candidates)
        scored = rt.score_candidates(cands, rt.history_rows(hist), session.read.parquet(tables.lookup))
        lists = rt.ranked_lists(scored, triggers.select("uid", "arrived_at", "event_seq"))
        _write_batch(lists.select("uid", "arrived_at", "event_seq", rt.recs_text(F.col("recs")).alias("recs")),
                     tables.batch_path(tables.recs, batch_id))

    return (valid.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", tables.checkpoint)
            .trigger(**trigger).start())


def final_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    stored = spark.read.parquet(RecommenderTables(root).recs)
    latest = (stored.groupBy("uid").agg(F.max_by("recs", F.struct("arrived_at", "event_seq")).alias("recs")))
    return latest.select("uid", rt.parse_recs_text(F.col("recs")).alias("recs"))

