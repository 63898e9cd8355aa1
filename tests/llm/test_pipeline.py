"""The whole corpus pipeline, on stored, odd and empty tables."""

import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_stored_tables(spark, tiny_dir):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    rows = pipeline.run(spark, tiny_dir).collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at and r.n_tokens > 0
        at += r.n_tokens


@pytest.mark.parametrize("empty", [True, False])
def test_odd_and_empty_tables(spark, tiny_dir, tmp_path, empty):
    schema = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).schema
    long = "A quiet morning by the river brought the boats home before the rain set in. " * 8
    rows = [] if empty else [(k, t, "en", s, None) for k, t, s in (
        (1, long, "a"), (1, long, "a"), (2, long + "Then it rained.", None), (None, long, "a"), (None, None, None), (3, "", "b"), (4, None, "b"))]
    tables = {"documents": (rows, schema), "benchmark": ([], "item_id string, text string"),
              "labels": ([(None, None, None), (9, 1, 0)] * (not empty), "doc_id long, quality int, toxic int")}
    for name, (content, kind) in tables.items():
        spark.createDataFrame(content, kind).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = pipeline.run(spark, str(tmp_path))
    assert got.columns == COLUMNS
    assert (got.count() == 0) == empty
