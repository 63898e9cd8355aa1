"""Fill-in-the-middle examples against a version that cuts and joins strings, and the way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from reelrank.llm import fill_in_middle as fim


def plain(key, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_the_way_back(spark, monkeypatch):
    rng = random.Random(8)
    monkeypatch.setattr(fim, "BLOCK", 64)
    parts = [" ", "a", "bc", "é", "😀", "\n\t", "<", "P", ">", "<P", "S>", "M", "\x1f", "\x00", " ", " "]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 2, 5, 50, 300]))) for _ in range(600)]
    texts += [None, "", " ", "x", "<M>", "a <P> b", "wörd " * 50_000]
    rows = [(k, t, "kept") for k, t in enumerate(texts)] + [(None, "a b c d", "kept"), (3, texts[3], "kept"), (5, "other text", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fim.fill_in_middle(docs).withColumn("back", fim.original_text("example.output", "example.form"))
    got = made.collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"kept"}
    for r in got:
        assert tuple(r.example) == plain(r.doc_id, r.text) and r.back == (r.text or "")
    assert {r.example.form for r in got} == set(fim.FORMS)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_stored_documents(spark, tiny_dir):
    texts = dict(spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect())
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    rows = fim.document_examples(spark, tiny_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *numbers, output = plain(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, *numbers, sha(output), sha(texts[r.doc_id]))


def test_rate_of_rearranged_texts(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    forms = dict(fim.fill_in_middle(docs, rate=100, suffix_first=25).groupBy("example.form").count().collect())
    assert set(forms) == {"psm", "spm"} and abs(forms["spm"] - 1000) < 150
