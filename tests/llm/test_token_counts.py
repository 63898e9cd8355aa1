"""Token counts against the tokenizer library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from reelrank.llm import token_counts as tc


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tc.MODEL), "rb") as file:
        return file.read()


def test_equals_the_library(model, monkeypatch):
    rng, library = random.Random(2), SentencePieceProcessor(model_proto=model)
    parts = ["▁", " ", "  ", "\n", "the", "a", "th", "he", "é", "½", "漢", "字", "😀", "\x00", "<s>", "</s>", "<0x41>", "<unk>", "1", "==",
             "​", "ﬁ", "ing", "Ａ", "\r\n", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(1500)]
    texts += ["".join(rng.choices("theandigs▁ ", k=rng.randint(0, 300))) for _ in range(1500)]
    texts += ["", " ", " " * 3000, "a" * 3000, "=" * 3001, "ab" * 20_000, "".join(rng.choices("abcdefgABCDEFG", k=20_000))]
    want = [len(ids) for ids in library.encode(texts)]
    monkeypatch.setattr(tc, "REMEMBERED", 500)
    counter = tc.PieceCounter(model)
    for size in (len(texts), 97):
        got = [n for k in range(0, len(texts), size) for n in counter.count(texts[k:k + size]).tolist()]
        assert got == want
    assert counter.count([]).tolist() == []


def test_table_with_odd_rows(spark, model):
    rows = [(1, "some words here", "x"), (None, None, "x"), (2, "", "x"), (1, "some words here", "x"), (3, "naïve ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = SentencePieceProcessor(model_proto=model)
    got = sorted(tc.with_token_counts(docs, limit=2).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect(), key=str)
    want = [(k, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 2) for k, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert tc.with_token_counts(docs.limit(0)).count() == 0


def test_stored_documents(spark, tiny_dir, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = dict(spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = tc.document_token_counts(spark, tiny_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r.doc_id] or ""))
        assert tuple(r) == (r.doc_id, len((texts[r.doc_id] or "").encode()), n, n > 4096)
