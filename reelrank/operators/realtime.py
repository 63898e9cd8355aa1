"""Real-time recommendation scoring as DataFrame operators.

For a user's trigger event (they rated movie ``m``):

1. candidates ``C``: entries of ``m``'s neighbour list the user has not rated, best ``n`` by
   similarity (ties to the smaller mid);
2. history ``H``: the user's newest ratings, newest first;
3. for each candidate ``c``, ``Q`` = entries ``(h, s)`` of ``H`` with ``sim(c, h)`` above the
   threshold, where ``sim(c, h)`` is ``h``'s similarity in ``c``'s list; ``c`` is dropped when
   ``Q`` is empty;
4. ``score = mean(sim x s over Q) + log2(max(up, 1)) - log2(max(down, 1))`` with ``up`` the
   entries rated above 3 and ``down`` the rest.

Everything is joins and aggregates keyed by user (or by event), so the same code scores one
micro-batch of a stream or a whole table. Work per key is bounded by ``n x history``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.events import SIMILARITY_THRESHOLD, above_threshold, flatten_neighbours
from reelrank.operators.topk import top_k
from reelrank.session import shared_dir

CANDIDATES = 20
#: Neighbours in one row of a stored list.
BLOCK = 64
HISTORY = 20
LIKED_ABOVE = 3.0


def neighbour_lists(sims: DataFrame) -> DataFrame:
    """Each movie's neighbours, best first (ties to the smaller mid), in blocks of ``BLOCK``: ``(mid, block, entries)``.

    ``entries`` is an ``array<struct<at, neighbor, r>>``, ``at`` being the place in the whole list, from 0. A neighbour
    listed twice keeps its highest r.

    Whole lists are dealt out by movie, which serves all further steps: no single pair is shuffled.
    """
    best = flatten_neighbours(sims.repartition("mid")).groupBy("mid", "neighbor").agg(F.max("r").alias("r"))
    at = F.row_number().over(Window.partitionBy("mid").orderBy(F.desc("r"), "neighbor")) - 1
    return (best.withColumn("at", at).groupBy("mid", F.floor(F.col("at") / BLOCK).cast("int").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "neighbor", "r"))).alias("entries")))


def first_neighbours(triggers: DataFrame, lists: DataFrame) -> DataFrame:
    """The columns of ``triggers`` but ``mid`` and ``depth``, with ``c, r``: the first ``depth`` neighbours of ``mid``.

    A trigger meets only the blocks that it needs, so a popular movie with a long list costs its events no more
    than others do.
    """
    blocks = lists.select(F.col("mid").alias("_mid"), F.col("block").alias("_block"), "entries")
    met = triggers.join(blocks, (F.col("mid") == F.col("_mid")) & (F.col("_block") * BLOCK < F.col("depth")))
    kept = [c for c in triggers.columns if c not in ("mid", "depth")]
    return (met.select(*kept, "depth", F.inline("entries")).where("at < depth")
            .select(*kept, F.col("neighbor").alias("c"), "r"))


def similarity_lookup(sims: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """``(c, h, sim)``: similarity of ``h`` in ``c``'s list, kept only above the threshold.

    Absent pairs count as 0, which never passes, so an inner join with this table is enough. Whole lists are shuffled, not pairs.
    """
    entries = flatten_neighbours(sims.repartition("mid")).where(F.col("r").isNotNull() & ~F.isnan("r"))
    best = entries.groupBy("mid", "neighbor").agg(F.max("r").alias("sim"))
    return (best.where(above_threshold(F.col("sim"), threshold))
                .select(F.col("mid").alias("c"), F.col("neighbor").alias("h"), "sim"))


def latest_event(events: DataFrame, order: Sequence[str] = ("timestamp", "event_seq"),
                 key: str = "uid") -> DataFrame:
    """Per user, the event with the greatest ``order`` tuple: ``(uid, event_seq, mid, ...order)``.

    ``max_by`` aggregates partially on each map task, so a user with very many events costs one
    row per task in the shuffle.
    """
    cols = list(dict.fromkeys(["event_seq", "mid", *order]))
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("_e")
    return events.groupBy(key).agg(best).select(key, *[F.col("_e")[c].alias(c) for c in cols])


def candidates(triggers: DataFrame, neighbours: DataFrame, rated: DataFrame, keys: Sequence[str] = ("uid",),
               n: int = CANDIDATES, seen: str = "drop") -> DataFrame:
    """Top-``n`` neighbours of each trigger movie, filtered by the user's rated set.

    ``triggers`` has ``keys`` plus ``uid`` and ``mid``; ``neighbours`` comes from ``neighbour_lists``; ``rated`` has
    ``(uid, mid)``. With ``seen='drop'`` rated movies are removed (the intent): a user who has rated ``s`` movies loses at
    most ``s`` entries of a list, so its first ``n + s`` hold the answer. ``seen='keep'`` keeps only rated ones, looked
    up one by one. Returns ``keys`` + ``(rank, c, r)``.
    """
    keys = list(keys)
    triggers = triggers.select(*dict.fromkeys([*keys, "uid", "mid"]))
    if seen == "drop":
        lost = rated.groupBy("uid").agg(F.count(F.lit(1)).alias("_lost"))
        deep = triggers.join(lost, "uid", "left").withColumn("depth", n + F.coalesce("_lost", F.lit(0))).drop("_lost")
        filtered = first_neighbours(deep, neighbours).join(rated.select("uid", F.col("mid").alias("c")), ["uid", "c"], "left_anti")
    else:
        rated_pairs = rated.select("uid", F.col("mid").alias("c")).distinct()
        entries = neighbours.select("mid", F.inline("entries")).select("mid", F.col("neighbor").alias("c"), "r")
        filtered = triggers.join(rated_pairs, "uid").join(entries, ["mid", "c"]).drop("mid")
    ranked = top_k(filtered, keys, [F.desc("r"), F.asc("c")], n)
    return ranked.select(*dict.fromkeys([*keys, "uid"]), F.col("rank").cast("int"), "c", "r")


def score_candidates(cands: DataFrame, history: DataFrame, lookup: DataFrame, keys: Sequence[str] = ("uid",),
                     adjust: bool = True, liked_above: float = LIKED_ABOVE) -> DataFrame:
    """Score each candidate against the key's history entries.

    ``cands``: ``keys + (c)``; ``history``: ``keys + (h, s)`` (repeats allowed and counted);
    ``lookup``: ``(c, h, sim)`` above the threshold. Returns ``keys + (mid, score, up, down)``.
    ``adjust=False`` gives the plain mean without the up/down terms.
    """
    keys = list(keys)
    pairs = (cands.select(*keys, "c").join(history.select(*keys, "h", "s"), keys)
             .join(lookup, ["c", "h"]))
    agg = pairs.groupBy(*keys, "c").agg(
        F.avg(F.col("sim") * F.col("s")).alias("base"),
        F.count_if(F.col("s") > liked_above).cast("int").alias("up"),
        F.count_if(~(F.col("s") > liked_above)).cast("int").alias("down"))
    score = F.col("base")
    if adjust:
        score = score + F.log2(F.greatest("up", F.lit(1))) - F.log2(F.greatest("down", F.lit(1)))
    return agg.select(*keys, F.col("c").alias("mid"), score.alias("score"), "up", "down")


def ranked_lists(scored: DataFrame, owners: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """One row per owner key with ``recs`` = ``array<struct<mid, r>>`` by r descending, then mid.

    Owners without a surviving candidate get an empty list.
    """
    keys = list(keys)
    nested = (scored.groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("k"), "mid",
                                                        F.col("score").alias("r")))).alias("_l")))
    recs = F.transform(F.coalesce("_l", F.array().cast(nested.schema["_l"].dataType)),
                       lambda x: F.struct(x["mid"].alias("mid"), x["r"].alias("r")))
    return owners.join(nested, keys, "left").select(*owners.columns, recs.alias("recs"))


def history_rows(entries: DataFrame) -> DataFrame:
    """``(uid, pos, mid, score)`` history rows as ``(uid, h, s)`` for the scorer."""
    return entries.select("uid", F.col("mid").alias("h"), F.col("score").alias("s"))


def newest_ratings(events: DataFrame, stored: DataFrame, n: int = HISTORY) -> DataFrame:
    """A user's newest ``n`` ratings: their events by (timestamp, event_seq) descending, then the
    stored history entries in list order. Returns ``(uid, pos, mid, score, timestamp, event_seq)``;
    the last two are null for stored entries.
    """
    ev = events.select("uid", F.lit(0).alias("_src"), F.col("timestamp").alias("_k1"),
                       F.col("event_seq").alias("_k2"), "mid", "score")
    st = stored.select("uid", F.lit(1).alias("_src"), (-F.col("pos").cast("long")).alias("_k1"),
                       F.lit(0).cast("long").alias("_k2"), "mid", "score")
    ranked = top_k(ev.unionByName(st), ["uid"], [F.asc("_src"), F.desc("_k1"), F.desc("_k2")], n, "pos")
    of_event = F.col("_src") == 0
    return ranked.select("uid", F.col("pos").cast("int"), "mid", "score", F.when(of_event, F.col("_k1")).alias("timestamp"),
                         F.when(of_event, F.col("_k2")).alias("event_seq"))


def merged_history(events: DataFrame, stored: DataFrame, n: int = HISTORY) -> DataFrame:
    """:func:`newest_ratings` as ``(uid, pos, mid, score)``."""
    return newest_ratings(events, stored, n).select("uid", "pos", "mid", "score")


def event_positions(events: DataFrame, order: Sequence[str] = ("timestamp", "event_seq")) -> DataFrame:
    """Add ``position``: each event's 1-based place among its user's events by ``order``.

    A user's events are never sorted in a single task: a range shuffle on ``(uid, *order)`` splits
    even a user holding a third of all events over many partitions; positions are row numbers
    within each (partition, user) piece plus the user's event count in earlier partitions, a
    running sum over a table with one row per (partition, user). The ranged rows are checkpointed
    so both uses see the same partitioning.
    """
    ranged = events.repartitionByRange("uid", *order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", "uid").orderBy(*order)))
    shared_dir(events.sparkSession)
    local = local.checkpoint()
    pieces = local.groupBy("_pid", "uid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = pieces.withColumn("_before", F.sum("_n").over(Window.partitionBy("uid").orderBy("_pid")) - F.col("_n"))
    return (local.join(earlier.select("_pid", "uid", "_before"), ["_pid", "uid"])
            .withColumn("position", F.col("_before") + F.col("_local")).drop("_pid", "_local", "_before"))


def history_per_event(positioned: DataFrame, stored: DataFrame, n: int = HISTORY) -> DataFrame:
    """For every event, its user's ``n`` newest ratings at that moment: ``(event_seq, pos, h, s)``.

    The newest come from the user's events up to and including this one (an equi-join on
    ``(uid, position // n)`` that pairs each event with at most ``2n`` candidates), followed by
    the stored history entries ``(uid, pos, mid, score)`` in list order.
    """
    block = F.floor((F.col("position") - 1) / n)
    probe = positioned.select("event_seq", "uid", F.col("position").alias("_at"),
                              F.explode(F.array(block, block - 1)).alias("_b"))
    build = positioned.select("uid", block.alias("_b"), F.col("position").alias("_p"),
                              F.col("mid").alias("h"), F.col("score").alias("s"))
    recent = (probe.join(build, ["uid", "_b"])
              .where((F.col("_p") <= F.col("_at")) & (F.col("_p") > F.col("_at") - n))
              .select("event_seq", (F.col("_at") - F.col("_p") + 1).cast("int").alias("pos"), "h", "s"))
    # From a user's n-th event on, their events fill the history and no stored entry is left in it.
    older = (positioned.where(F.col("position") < n).select("event_seq", "uid", F.col("position").alias("_k"))
             .join(stored.select("uid", F.col("pos").alias("_sp"), F.col("mid").alias("h"), F.col("score").alias("s")),
                   "uid")
             .where(F.col("_sp") <= n - F.col("_k"))
             .select("event_seq", (F.col("_k") + F.col("_sp")).cast("int").alias("pos"), "h", "s"))
    return recent.unionByName(older)


def recs_text(recs: Column) -> Column:
    """Serialise a list as pipe-joined ``mid:score`` text (empty list -> empty string)."""
    return F.array_join(F.transform(recs, lambda x: F.concat(x["mid"].cast("string"), F.lit(":"),
                                                             x["r"].cast("string"))), "|")


def parse_recs_text(text: Column) -> Column:
    """Inverse of :func:`recs_text`."""
    items = F.filter(F.split(text, "[|]"), lambda s: F.length(s) > 0)
    return F.transform(items, lambda s: F.struct(F.split(s, ":")[0].cast("bigint").alias("mid"),
                                                 F.split(s, ":")[1].cast("double").alias("r")))
