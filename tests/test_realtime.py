import pytest

from reelrank.operators import realtime as rt
from reelrank.plans import realtime as rp
from reelrank.plans import streams as sp
from tests.oracle import assert_same, duck

CASES = [
    ("extract_rating_payloads", rp.extract_rating_payloads, rp.EXTRACT_RATING_PAYLOADS_SQL),
    ("parse_rating_events", rp.parse_rating_events, rp.PARSE_RATING_EVENTS_SQL),
    ("recent_ratings", rp.recent_ratings, rp.RECENT_RATINGS_SQL),
    ("seed_user_history", rp.seed_user_history, rp.SEED_USER_HISTORY_SQL),
    ("neighbor_edges", rp.neighbor_edges, rp.NEIGHBOR_EDGES_SQL),
    ("similar_candidates", rp.similar_candidates, rp.SIMILAR_CANDIDATES_SQL),
    ("candidate_scores", rp.candidate_scores, rp.CANDIDATE_SCORES_SQL),
    ("candidate_scores_as_written", rp.candidate_scores_as_written, rp.CANDIDATE_SCORES_AS_WRITTEN_SQL),
    ("stream_recommendations_batch", rp.stream_recommendations_batch, sp.STREAM_RECOMMENDATIONS_SQL),
    ("per_event_recommendations", rp.per_event_recommendations, rp.PER_EVENT_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_root, name, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd), sql)


def test_neighbour_lists_are_shuffled_whole(spark):
    sims = spark.createDataFrame([(1, [(2, 0.9), (3, 0.7), (2, 0.8)]), (2, [(1, 0.9)])],
                                 "mid long, recs array<struct<mid: long, r: double>>")
    for table, rows in ((rt.neighbour_lists(sims), 2), (rt.similarity_lookup(sims), 3)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.index("Exchange hashpartitioning") > plan.index("Generate explode")
        assert table.count() == rows
