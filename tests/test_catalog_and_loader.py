import pytest

from reelrank.plans import catalog as ca
from reelrank.plans import loader as ld
from reelrank.plans import quality as qu
from reelrank.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("movie_tags", ca.movie_tags, ca.MOVIE_TAGS_SQL),
    ("search_documents", ca.search_documents, ca.SEARCH_DOCUMENTS_SQL),
    ("movie_profile", ca.movie_profile, ca.MOVIE_PROFILE_SQL),
    ("content_neighbors", ca.content_neighbors, ca.CONTENT_NEIGHBORS_SQL),
    ("catalog_duplicate_ids", qu.catalog_duplicate_ids, qu.CATALOG_DUPLICATE_IDS_SQL),
    ("orphan_ratings", qu.orphan_ratings, qu.ORPHAN_RATINGS_SQL),
    ("repeated_rating_pairs", qu.repeated_rating_pairs, qu.REPEATED_RATING_PAIRS_SQL),
    ("invalid_rating_scores", qu.invalid_rating_scores, qu.INVALID_RATING_SCORES_SQL),
    ("neighbor_snapshot_issues", qu.neighbor_snapshot_issues, qu.NEIGHBOR_SNAPSHOT_ISSUES_SQL),
    ("parse_movie_lines", ld.parse_movie_lines, ld.PARSE_MOVIE_LINES_SQL),
    ("parse_rating_lines", ld.parse_rating_lines, ld.PARSE_RATING_LINES_SQL),
    ("parse_tag_lines", ld.parse_tag_lines, ld.PARSE_TAG_LINES_SQL),
    ("rejected_input_lines", ld.rejected_input_lines, ld.REJECTED_INPUT_LINES_SQL),
    ("catalog_load", ld.catalog_load, ld.CATALOG_LOAD_SQL),
    ("ratings_for_users", ld.ratings_for_users, ld.RATINGS_FOR_USERS_SQL),
    ("tags_for_movies", ld.tags_for_movies, ld.TAGS_FOR_MOVIES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_root, name, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd), sql)


def test_every_line_is_parsed_or_rejected(spark, small_dir):
    from reelrank.sources.tables import read_table
    total = sum(read_table(spark, small_dir, t).count() for t in ("catalog_lines", "rating_lines", "tag_lines"))
    parsed = sum(f(spark, small_dir).count() for f in (ld.parse_movie_lines, ld.parse_rating_lines,
                                                       ld.parse_tag_lines))
    assert parsed + ld.rejected_input_lines(spark, small_dir).count() == total


def test_parser_edge_cases(spark):
    from reelrank.sources import raw_files
    # Made-up raw lines for the test: padding, header, short row, decimal comma, comma in a tag.
    ratings = spark.createDataFrame([
        (1, " 1 ,\t2,4.0,1260759179\r"), (2, "uid,mid,score,timestamp"), (3, "1,2,3"),
        (4, "1,2,4,5,1260759179"), (5, "1,2,4,1260759179,extra"), (6, "1,2,NULL,5"), (7, "1,2,1e,5"),
        (8, "1,2,5e0,1260759179000")], "line_no long, value string")
    ok, bad = raw_files.parse_rating_lines(ratings)
    # A decimal comma shifts the fields: line 4 reads as score 4, timestamp 5 and passes.
    assert sorted(r.line_no for r in ok.collect()) == [1, 4, 5, 8]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 6, 7]
    tags = spark.createDataFrame([(1, "1,2,based on a book, 1984"), (2, "1,2,a, b,5"), (3, "1,2,,7")],
                                 "line_no long, value string")
    ok, _ = raw_files.parse_tag_lines(tags)
    assert [(r.line_no, r.tag, r.timestamp) for r in ok.orderBy("line_no").collect()] == [
        (1, "based on a book", 1984), (3, "", 7)]
    movies = spark.createDataFrame([(1, "5^A\tB^^^^^^^^"), (2, "x^a^b^c^d^e^f^g^h^i"), (3, "5^a")],
                                   "line_no long, value string")
    ok, _ = raw_files.parse_movie_lines(movies)
    rows = ok.collect()
    assert len(rows) == 1 and rows[0].name == "A\tB" and rows[0].directors == ""


def test_fail_mode_stops_at_the_first_bad_line(spark):
    import pytest as _pytest

    from reelrank.sources import raw_files
    # Made-up raw lines for the test: one good rating and a header.
    lines = spark.createDataFrame([(1, "1,2,4.0,5"), (2, "uid,mid,score,timestamp")], "line_no long, value string")
    with _pytest.raises(raw_files.RejectedInput, match="line 2"):
        raw_files.parse_rating_lines(lines, on_error="fail")
    ok, _ = raw_files.parse_rating_lines(lines.where("line_no = 1"), on_error="fail")
    assert ok.count() == 1


def test_merging_events_adds_each_new_rating_once(spark, tiny_dir, tmp_path):
    from reelrank.plans.realtime import PARSE_RATING_EVENTS_SQL

    expected = (f"SELECT min(event_seq) AS event_seq, uid, mid, score, timestamp FROM ({PARSE_RATING_EVENTS_SQL}) e "
                "WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = e.uid AND r.mid = e.mid AND r.score = e.score "
                "AND r.timestamp = e.timestamp) GROUP BY uid, mid, score, timestamp")
    added = ld.merge_rating_events(spark, tiny_dir, str(tmp_path))
    assert_same(added, duck(tiny_dir), expected)
    n_added = added.count()
    stored = spark.read.parquet(str(tmp_path / "ratings")).count()
    assert stored == read_table(spark, tiny_dir, "ratings").count() + n_added
    assert spark.read.parquet(str(tmp_path / "rejected_events")).count() > 0
    assert ld.merge_rating_events(spark, tiny_dir, str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "ratings")).count() == stored


def test_one_pass_stores_both_outcomes(spark, small_dir, tmp_path):
    from reelrank.sources import raw_files

    lines = read_table(spark, small_dir, "rating_lines")
    for part in (lines.limit(50), lines):  # the second run replaces the first
        valid, rejected, counts = raw_files.store_outcomes(raw_files.rating_lines(part), str(tmp_path / "ratings"))
    assert_same(valid, duck(small_dir), ld.PARSE_RATING_LINES_SQL)
    assert counts == {"lines": lines.count(), "valid": valid.count(), "rejected": rejected.count()}
    assert rejected.where("value is null").count() == 0 < counts["rejected"]
    valid, rejected, counts = raw_files.store_outcomes(raw_files.rating_lines(lines.limit(0)), str(tmp_path / "none"))
    assert valid.count() == rejected.count() == counts["lines"] == 0


def test_loader_replaces_what_an_earlier_run_wrote(spark, tiny_dir, tmp_path):
    tables = [read_table(spark, tiny_dir, t) for t in ("catalog_lines", "rating_lines", "tag_lines")]
    ld.load_catalog(*tables, str(tmp_path))
    half = [t.where("line_no % 2 = 0") for t in tables]
    paths = ld.load_catalog(*half, str(tmp_path))
    stored = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert sum(stored[t] for t in ("movies", "ratings", "tags", "rejected_lines")) == sum(t.count() for t in half)
    assert stored["ratings_by_uid"] == stored["ratings_by_mid"] == stored["ratings"]


def test_lookups_skip_row_groups_and_write_nothing(spark, tmp_path):
    import os

    from pyspark.sql import functions as F
    from reelrank.sources.store import lookup, write_clustered

    path, table = str(tmp_path / "by_k"), spark.range(20_000).select((F.col("id") * 2).alias("k"), F.col("id").alias("v"))
    write_clustered(table, path, "k", 4, **{"parquet.enable.dictionary": "false"})
    files = sorted(os.listdir(path))

    def rows_read(key):
        found = lookup(spark, path, "k", [key])
        rows, plan = found.collect(), found._jdf.queryExecution().executedPlan()
        while plan.children().size():
            plan = plan.children().apply(0)
        return len(rows), plan.metrics().apply("numOutputRows").value()

    assert rows_read(10_001) == (0, 0)  # within a file's range, but in no file
    found, read = rows_read(10_000)
    assert found == 1 and read <= 5_500
    assert sorted(os.listdir(path)) == files
