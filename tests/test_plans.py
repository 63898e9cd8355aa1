"""Physical-plan checks: no row-at-a-time Python, no unblocked pair products, top-k limited early."""

import pytest

from reelrank.operators import catalog as cat_ops
from reelrank.operators import factorization as fz
from reelrank.operators import stats as stat_ops
from reelrank.plans import catalog, offline, quality, realtime, statistics
from reelrank.sources.tables import read_table


def genre_top_movies(spark, d):
    return stat_ops.genre_top_movies(read_table(spark, d, "ratings"), read_table(spark, d, "movies"))


def average_scores(spark, d):
    return stat_ops.average_scores(read_table(spark, d, "ratings"), read_table(spark, d, "movies"))


def search_documents(spark, d):
    return cat_ops.search_documents(read_table(spark, d, "movies"), read_table(spark, d, "tags"))


def seed_user_history(spark, d):
    return realtime.seed_history(read_table(spark, d, "ratings"))


def user_recommendations(spark, d):
    ratings = read_table(spark, d, "ratings")
    return fz.recommend(fz.stand_in_user_factors(ratings), fz.stand_in_item_factors(read_table(spark, d, "movies")))


def item_similarity(spark, d):
    return fz.similar_items(fz.stand_in_item_factors(read_table(spark, d, "ratings")))


ALL = [genre_top_movies, statistics.genre_rating_counts, statistics.monthly_top_movies, average_scores,
       search_documents, catalog.movie_profile, quality.orphan_ratings, quality.neighbor_snapshot_issues,
       realtime.candidate_scores, realtime.similar_candidates, seed_user_history, user_recommendations,
       offline.user_recommendations_unseen, item_similarity, offline.predict_ratings]
TOP_K = [genre_top_movies, statistics.monthly_top_movies, seed_user_history, realtime.similar_candidates,
         user_recommendations]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ALL, ids=[q.__name__ for q in ALL])
def test_no_row_python_and_no_pair_products(spark, tiny_dir, query):
    plan = _plan(query(spark, tiny_dir))
    for node in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("query", TOP_K, ids=[q.__name__ for q in TOP_K])
def test_top_k_is_limited_per_group(spark, tiny_dir, query):
    assert "WindowGroupLimit" in _plan(query(spark, tiny_dir))


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(genre_top_movies(spark, tiny_dir))
    assert "ReadSchema: struct<mid:bigint,score:double>" in plan
    assert "ReadSchema: struct<mid:bigint,genres:string>" in plan


def test_lookup_filter_reaches_the_scan(spark, tiny_dir):
    df = loader_lookup(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(uid), EqualTo(uid,3)]" in plan or "In(uid, [3])" in plan


def loader_lookup(spark, d):
    from reelrank.plans import loader
    return loader.ratings_for_users(spark, d)


def test_each_raw_line_is_split_once(spark, tiny_dir):
    from reelrank.operators.events import parse_rating_events
    from reelrank.sources import raw_files

    for parse, table in ((raw_files.parse_rating_lines, "rating_lines"), (raw_files.parse_tag_lines, "tag_lines"),
                         (raw_files.parse_movie_lines, "catalog_lines"), (parse_rating_events, "rating_events")):
        for part in parse(read_table(spark, tiny_dir, table)):
            assert part._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
