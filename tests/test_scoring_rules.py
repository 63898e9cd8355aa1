"""Hand-computed cases for the real-time scoring rules."""

import math

from reelrank.operators import realtime as rt
from reelrank.sources.schemas import MOVIE_SIMS


def _sims(spark, lists):
    rows = [(m, [(n, r) for n, r in nbrs]) for m, nbrs in lists.items()]
    return spark.createDataFrame(rows, MOVIE_SIMS)


def _worked_example(spark):
    edges = {10: {20: 0.9, 30: 0.8, 40: 0.7}, 20: {1: 0.8, 2: 0.7, 3: 0.65}, 30: {3: 0.9, 4: 0.7}, 40: {1: 0.7}}
    sym = {}
    for a, nb in edges.items():
        for b, r in nb.items():
            sym.setdefault(a, {})[b] = r
            sym.setdefault(b, {})[a] = r
    sims = _sims(spark, {m: list(nb.items()) for m, nb in sym.items()})
    trig = spark.createDataFrame([(1, 10)], "uid long, mid long")
    seen = spark.createDataFrame([(1, m) for m in (1, 2, 3, 4, 40)], "uid long, mid long")
    hist = spark.createDataFrame([(1, 1, 5.0), (1, 2, 4.0), (1, 3, 3.0), (1, 4, 1.0)], "uid long, h long, s double")
    return sims, trig, seen, hist


def test_worked_example_default_reading(spark):
    sims, trig, seen, hist = _worked_example(spark)
    cands = rt.candidates(trig, rt.neighbour_lists(sims), seen)
    got = {r.mid: (r.score, r.up, r.down) for r in
           rt.score_candidates(cands, hist, rt.similarity_lookup(sims)).collect()}
    assert set(got) == {20, 30}
    assert math.isclose(got[20][0], (4.0 + 2.8 + 1.95) / 3 + 1.0, rel_tol=1e-12) and got[20][1:] == (2, 1)
    assert math.isclose(got[30][0], 0.7, rel_tol=1e-12) and got[30][1:] == (0, 2)


def test_worked_example_as_written(spark):
    sims, trig, seen, hist = _worked_example(spark)
    cands = rt.candidates(trig, rt.neighbour_lists(sims), seen, seen="keep")
    got = {r.mid: r.score for r in rt.score_candidates(cands, hist, rt.similarity_lookup(sims), adjust=False).collect()}
    assert got == {40: 3.5}


def test_threshold_is_strict_and_nan_never_passes(spark):
    sims = _sims(spark, {5: [(6, 0.6), (7, float("nan")), (8, 0.6000001), (8, 0.7)]})
    got = {(r.c, r.h): r.sim for r in rt.similarity_lookup(sims).collect()}
    assert got == {(5, 8): 0.7}


def test_movie_without_neighbours_gives_empty_list(spark):
    sims = _sims(spark, {5: [(6, 0.9)]})
    trig = spark.createDataFrame([(1, 99)], "uid long, mid long")
    seen = spark.createDataFrame([], "uid long, mid long")
    hist = spark.createDataFrame([(1, 6, 4.0)], "uid long, h long, s double")
    cands = rt.candidates(trig, rt.neighbour_lists(sims), seen)
    lists = rt.ranked_lists(rt.score_candidates(cands, hist, rt.similarity_lookup(sims)), trig.select("uid"))
    assert [(r.uid, r.recs) for r in lists.collect()] == [(1, [])]


def test_candidates_are_a_prefix_of_the_full_ranking(spark):
    nbrs = [(100 + i, 0.5 + (i % 7) / 20) for i in range(40)]
    sims = _sims(spark, {1: nbrs})
    trig = spark.createDataFrame([(9, 1)], "uid long, mid long")
    seen = spark.createDataFrame([(9, 100 + i) for i in range(0, 40, 3)], "uid long, mid long")
    got = [(r.c, r.r) for r in rt.candidates(trig, rt.neighbour_lists(sims), seen).orderBy("rank").collect()]
    rated = {100 + i for i in range(0, 40, 3)}
    full = sorted(((m, r) for m, r in nbrs if m not in rated), key=lambda x: (-x[1], x[0]))
    assert got == full[:20]


def test_recs_text_round_trip(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, [(3, 0.1 + 0.2), (4, -1e-5)]), (2, [])], "uid long, recs array<struct<mid:bigint,r:double>>")
    back = df.select("uid", rt.parse_recs_text(rt.recs_text(F.col("recs"))).alias("recs"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_event_positions_and_history_with_a_hot_user(spark):
    import random

    rnd = random.Random(5)
    rows, seq = [], 0
    # One user with most of the events (ties in time included), a few light users.
    for uid, count in [(1, 600), (2, 5), (3, 1), (4, 30)]:
        for _ in range(count):
            seq += 1
            rows.append((seq, uid, rnd.randint(1, 50), float(rnd.randint(1, 10)) / 2, rnd.randint(0, 200)))
    rnd.shuffle(rows)
    events = spark.createDataFrame(rows, "event_seq long, uid long, mid long, score double, timestamp long")
    stored = spark.createDataFrame([(1, 1, 99, 4.0), (1, 2, 98, 3.0), (3, 1, 97, 5.0)],
                                   "uid long, pos int, mid long, score double")
    positioned = rt.event_positions(events.repartition(7))
    got = {r.event_seq: r.position for r in positioned.collect()}
    by_user = {}
    for s, u, m, sc, t in rows:
        by_user.setdefault(u, []).append((t, s, m, sc))
    want, hist_want = {}, {}
    stored_rows = {1: [(99, 4.0), (98, 3.0)], 3: [(97, 5.0)]}
    for u, evs in by_user.items():
        evs.sort()
        for i, (t, s, m, sc) in enumerate(evs, 1):
            want[s] = i
            newest = [(mm, ss) for _, _, mm, ss in reversed(evs[:i])][:20]
            hist_want[s] = (newest + stored_rows.get(u, []))[:20]
    assert got == want
    hist = rt.history_per_event(positioned, stored, 20).collect()
    got_hist = {}
    for r in hist:
        got_hist.setdefault(r.event_seq, []).append((r.pos, r.h, r.s))
    assert {k: [(h, s) for _, h, s in sorted(v)] for k, v in got_hist.items()} == hist_want


def test_newest_first_with_the_smallest_possible_timestamp(spark):
    from reelrank.operators.realtime import merged_history
    events = spark.createDataFrame([(1, 10, 4.0, -2**63, 1), (1, 11, 4.0, 2**63 - 1, 2), (1, 12, 4.0, -2**63, 3)],
                                   "uid long, mid long, score double, timestamp long, event_seq long")
    stored = spark.createDataFrame([(1, 2, 21, 3.0), (1, 1, 20, 3.0)], "uid long, pos int, mid long, score double")
    got = merged_history(events, stored).orderBy("pos").collect()
    assert [r.mid for r in got] == [11, 12, 10, 20, 21]


def test_long_lists_are_read_no_further_than_needed(spark):
    neighbours = {7: [(m, 0.5 + (m * 37 % 1000) / 4000) for m in range(100, 5100)], 8: [(100, 0.9)]}
    rated = {u: [m for m in range(100, 5100) if m * u % 97 == 1][:u % 40] for u in range(1, 301)}
    rated[5] = list(range(100, 5000))  # an account that has rated nearly everything
    lists = rt.neighbour_lists(_sims(spark, neighbours))
    trig = spark.createDataFrame([(u, 7) for u in rated], "uid long, mid long")
    pairs = spark.createDataFrame([(u, m) for u, ms in rated.items() for m in ms], "uid long, mid long")
    got = {}
    for r in rt.candidates(trig, lists, pairs).orderBy("uid", "rank").collect():
        got.setdefault(r.uid, []).append(r.c)
    ranked = [m for m, _ in sorted(neighbours[7], key=lambda e: (-e[1], e[0]))]
    assert got == {u: [m for m in ranked if m not in set(ms)][:20] for u, ms in rated.items()}
    deep = spark.createDataFrame([(u, 7, 20 + len(ms)) for u, ms in rated.items()], "uid long, mid long, depth long")
    assert rt.first_neighbours(deep, lists).count() == sum(20 + len(ms) for ms in rated.values())
