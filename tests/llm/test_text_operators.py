"""Texts, words and models: small rows with odd cases, compared with plain Python or held-out accuracy."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import (boilerplate, decontamination, fingerprints, language, personal_data, quality, token_shards,
                          words)

ODD = [None, "", " ", "\n\n", "One", "a  b\n\n c\t d <|endoftext|> x", "don't  stop \xa0 x", "\n a", "\x1c b",
       "１２ é ñ\r\n z", "naïve Straße, 12 km! " * 400, "no-break" * 3000]


def test_word_hashes_follow_words_across_blocks():
    texts = ODD + ["same words Here", "SAME  words here\n", "y" * (words.BLOCK + 9) + " same"]
    data, offsets = words.text_buffers(pa.array(texts))
    hashes, starts, ends, rows = words.hashed_words(data, offsets, words.BLANKS)
    seen = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode().lower()
        want = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", raw)]
        own = slice(rows[i], rows[i + 1])
        assert [(a - offsets[i], b - offsets[i]) for a, b in zip(starts[own], ends[own])] == want
        for (a, b), h in zip(want, hashes[own].tolist()):
            assert seen.setdefault(raw[a:b], h) == h
    assert len(set(seen.values())) == len(seen)


def test_small_batches_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(ODD)], ["text"])
    parts = list(words.small_batches([batch], size=100))
    assert [t for p in parts for t in p["text"].to_pylist()] == ODD and len(parts) > 1


# Token shards

@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def test_encoder_equals_encoding_whole_texts(vocabulary):
    encoder = token_shards.Encoder(vocabulary, 2)
    for text in ODD + ["it's 'quoted'x's", "a.b ,c!! ***\nThe\n\nend \n", "x1y2 ²½ªº ×÷ éa", "日本語 текст"]:
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == [*want, 2]


def test_key_index_numbers_every_key_once_and_knows_strangers():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 20_000)
    index = token_shards.KeyIndex.from_bytes(token_shards.KeyIndex.build(keys, np.arange(20_000, dtype=np.uint32)).to_bytes())
    assert index.find(keys).tolist() == list(range(20_000))
    assert sorted(index._number(keys.view(np.uint64)).tolist()) == list(range(20_000))
    assert (index.find(keys + 1) == -1).mean() > 0.999
    assert token_shards.KeyIndex.build(keys[:0], keys[:0]).find(keys[:2]).tolist() == [-1, -1]


def test_shards_round_trip(spark, vocabulary, tmp_path):
    rows = [(i * 7 - 20, t) for i, t in enumerate(ODD)] + [(None, "no key"), (2, "again"), (2, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    token_shards.write_token_shards(docs, str(tmp_path / "s"), vocabulary, shard_bytes=2000)
    got = sorted(token_shards.token_table(spark, str(tmp_path / "s")).collect(), key=lambda r: r.start)
    encoder, at = token_shards.Encoder(vocabulary, 2), 0
    for row, (key, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.frombuffer(encoder.encode(text), encoder.kind).astype("<u4")
        assert tuple(row) == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    found = token_shards.read_documents(spark, str(tmp_path / "s"), [2, 8, 12345]).collect()
    assert {r.key: r.ids for r in found} == {k: np.frombuffer(encoder.encode(t), encoder.kind).tolist()
                                             for k, t in ((2, "again"), (8, "One"))}


# Benchmark decontamination

def test_contamination_matches_sliding_windows(spark):
    item = "The quick brown fox, jumps over the lazy dog and runs far away from here today"
    items = [("q1", item), ("q2", "Short one"), ("q3", item.upper()), (None, "x"), ("q4", None), ("q5", "?!")]
    texts = ODD + [f"É before. {item.replace(' ', '-')}! After", "a short  ONE b " + "w " * 20, "a short  ONE b " + "w " * 60,
                   " ".join(item.split()[:12]), item + " " + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        own = split(text) if name else []
        for k in range(max(len(own) - 12, min(len(own), 1))):
            windows.setdefault(tuple(own[k:k + 13]), set()).add(name)
    for row in docs.select("doc_id", "text", decontamination.contamination(bench, "text").alias("f")).collect():
        own, hit, names = split(row.text), set(), set()
        for window, owners in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        assert (row.f.n_words, row.f.n_hit, row.f["items"]) == (len(own), len(hit), sorted(names))
        assert row.f.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
        assert sum(len(split(row.text[s.start:s.end])) for s in row.f.spans) == len(hit)
    kept = decontamination.drop_contaminated(docs.withColumn("row", F.lit(1)), bench)
    assert kept.columns == ["doc_id", "text", "row"] and kept.count() == len(texts) - 3
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(texts)


# Fingerprints

def test_next_row_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    ids = [None, *range(0, 300, 3), 3]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = fingerprints.with_next(rows, "doc_id", ["text"]).collect()
    order = sorted(ids, key=lambda i: (i is not None, i))
    want = sorted((f"t{a}", f"t{b}") for a, b in zip(order, order[1:] + order[:1]))
    assert sorted((r.text, r.next_text) for r in got) == want
    assert fingerprints.with_next(rows.limit(0), "doc_id", ["text"]).count() == 0


def test_fingerprints_tell_equality_and_locate_edits(spark):
    long = "".join(f"Sentence number {k} says something. " + "\n" * (k % 4 == 0) for k in range(300))
    texts = ODD + [long, long, long.replace("number 150 ", "no 150 "), "New start.\n" + long, "same line\n" * 5000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    print_ = lambda c: fingerprints.fingerprint(fingerprints.paragraph_digests(F.col(c)))
    got = {r.doc_id: r.p for r in rows.select("doc_id", print_("text").alias("p")).collect()}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert (got[i] == got[j]) == ((a or "") == (b or ""))
            assert (got[i].split(":")[0] == got[j].split(":")[0]) == ((a or "") == (b or ""))
    n = len(ODD)
    assert len(got[n]) < 64 + 6 * 375  # a root and 375 paragraphs
    pair = spark.createDataFrame([(got[n], got[n + 2]), (got[n], got[n + 3])], "a string, b string")
    assert [len(r[0]) for r in pair.select(fingerprints.changed_paragraphs(F.col("a"), F.col("b"))).collect()] == [1, 0]


# Boilerplate lines

def test_widespread_lines_are_cut_from_all_but_one_document(spark):
    notice, rare = "All rights reserved by the publisher.", "This line stands on a few sites only."
    rows = [(k, f"Own text {k} is here for good\n {notice}\nok", f"s{k % 12}", "c") for k in range(48)]
    rows += [(100 + k, f"{rare}\nok", f"s{k % 9}", None) for k in range(30)]
    rows += [(200, None, "s1", None), (201, "", None, None), (0, rows[0][1], "s0", "c"), (None, notice, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cut string")
    got = boilerplate.without_boilerplate(docs).collect()
    assert len(got) == len(rows)
    assert sum(notice in (r.text or "") for r in got) == 1 and sum(rare in (r.text or "") for r in got) == 30
    assert all(r.text == f"Own text {r.doc_id} is here for good" for r in got if r.doc_id and r.doc_id < 100)
    assert {r.doc_id for r in got if "ok" in (r.text or "").split("\n")} == {0}
    assert boilerplate.without_boilerplate(docs.limit(0)).count() == 0


def test_line_ends_of_any_system_are_alike(spark):
    rows = [(k, "\r\n".join([f"own {k}", "", "All rights reserved\t"]) if k % 2 else f"own {k}\n\nAll rights reserved", f"s{k}")
            for k in range(20)]
    got = boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if "rights" in r.text} == {0}
    assert {r.text for r in got if r.doc_id} == {f"own {k}\r\n\r" if k % 2 else f"own {k}\n" for k in range(1, 20)}


# Language

def test_language_of_held_out_and_odd_texts(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    part = F.col("doc_id") % 4 == 0
    profiles = language.language_profiles(docs.where(~part))
    right = docs.where(part & (F.length("text") > 60)).select((language.language_of("text", profiles)["lang"] == F.col("lang"))
                                                             .cast("int").alias("r")).agg(F.avg("r")).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(t,) for t in ODD + ["12 34", "½ ²", "½ cup"]], "text string")
    for text, guess in odd.select("text", language.language_of("text", profiles)).collect():
        assert (guess.lang == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= guess.score <= 1
    assert {r[0].lang for r in odd.select(language.language_of("text", {})).collect()} == {"und"}


# Personal data: all names, numbers and addresses here are made up for the test

def test_strict_formats():
    text = ("Mail a.b@mail.example.com, c@d or x@y.z%w@v.u; hosts 10.0.0.255 1.2.3.256 1.2.3.4.5; "
            "cards 4111 1111-1111 1111, 4111111111111112; call +1 (555) 010-7788 or +12.")
    found = [(personal_data.STRICT[k], text[a:b]) for k, a, b in personal_data.find_strict(text)]
    assert found == [("email", "a.b@mail.example.com"), ("email", "x@y.z"), ("email", "%w@v.u"), ("ip", "10.0.0.255"),
                     ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-7788")]
    assert personal_data.find_strict("a" * 200_000 + "1" * 200_000 + "@ +") == []


def test_spans_of_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(50, "é mail a@b.example now", "x")] * 2 + [(None, "+1 (555) 010-7788", "x")]
    got = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    assert sorted(str([tuple(s) for s in r.spans]) for r in got if r.spans) == [
        "[('email', 7, 18)]", "[('email', 7, 18)]", "[('phone', 0, 17)]"]


def test_look_alikes_are_selected_by_format_and_context(spark):
    strict = [(k, f"call +1 (555) 010-{k:04d} or not, at {k}.5 percent and {k} of {k * 3} in 2001-2{k:03d}") for k in range(400)]
    alike = [(1000 + k, f"call 1 (555) 010-{k:04d} or not") for k in range(5)]
    got = personal_data.personal_spans(spark.createDataFrame(strict + alike, "doc_id long, text string")).collect()
    added = [r for r in got if r.doc_id >= 1000 and any(s.kind == "contact" for s in r.spans)]
    assert len(added) == 5 and not any(len(r.spans) > 1 for r in got)


def test_secrets_are_found_with_and_without_a_name(spark):
    rng = np.random.default_rng(6)
    key = lambda n=40: "".join(rng.choice(list("0123456789abcdef"), n))
    named = [(k, f'set token = "{key()}" and go on, order {k}-{k + 7} of the year 20{k % 90 + 10}') for k in range(300)]
    bare = [(1000 + k, f"it said '{key()}' again") for k in range(50)]
    plain = [(2000 + k, f"Donaudampfschifffahrtsgesellschaft-und-so-weiter in room {k} from 10 to 12") for k in range(50)]
    got = {r.doc_id: [(s.kind, s.end - s.start) for s in r.spans] for r in personal_data.personal_spans(
        spark.createDataFrame(named + bare + plain, "doc_id long, text string")).collect()}
    found = [k for k, spans in got.items() if ("secret", 40) in spans]
    assert sum(k < 1000 for k in found) >= 290 and sum(1000 <= k < 2000 for k in found) >= 45
    assert not any(spans for k, spans in got.items() if k >= 2000)


def test_look_alikes_are_learned_from_every_proposal(spark, monkeypatch):
    from pyspark.ml.classification import GBTClassifier

    fitted, fit = [], GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, rows: fitted.append(rows.count()) or fit(self, rows))
    x = F.array(*[(F.col("row") % (k + 2)).cast("double") for k in range(len(personal_data.FEATURES))])
    found = spark.range(12_000).select(F.col("id").alias("row"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("start"),
                                       F.lit(9).cast("long").alias("end"), (F.col("id") % 3 == 0).alias("strict"), F.lit(False).alias("named"))
    personal_data.select_proposals(found.withColumn("x", x)).count()
    assert 9_300 < fitted[0] < 9_900


def test_threshold_is_the_lowest_precise_score(spark):
    rows = [(float((k * 7) % 11 > p), p / 20) for p in range(20) for k in range(5)] + [(1.0, 0.9)] * 30
    right = lambda p: [label for label, q in rows if q >= p]
    for precision in (0.5, 0.8, 1.0):
        expected = min((p for _, p in rows if sum(right(p)) >= precision * len(right(p))), default=None)
        assert personal_data.precise_threshold(spark.createDataFrame(rows, "label double, p double"), precision) == expected


def test_look_alikes_apart_from_those_kept_stay(spark, monkeypatch):
    chain = spark.createDataFrame([(3, 0, 10, 0.9), (3, 8, 20, 0.8), (2, 18, 30, 0.7), (3, 29, 33, 0.7)],
                                  "kind int, start bigint, end bigint, p double")
    monkeypatch.setattr(personal_data, "select_proposals", lambda found: found.select("row").distinct().crossJoin(chain))
    docs = spark.createDataFrame([(1, "call 1 (555) 010-7788 or not at all")], "doc_id long, text string")
    assert [tuple(s) for s in personal_data.personal_spans(docs).first().spans] == [("account", 18, 30), ("contact", 0, 10)]


def test_redaction(spark):
    row = spark.createDataFrame([("é a@b.example, bye", [("email", 2, 13)]), ("none", []), (None, [])],
                                "text string, spans array<struct<kind: string, start: bigint, end: bigint>>")
    got = [r[0] for r in row.select(personal_data.redacted(F.col("text"), F.col("spans"))).collect()]
    assert got == ["é [email], bye", "none", None]


# Quality

def test_quality_of_held_out_texts(spark, small_dir):
    docs, labels = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    part = F.col("doc_id") % 4 == 0
    model = quality.fit_quality(docs, labels.where(~part))
    right = docs.join(labels, "doc_id").where(part).select(
        ((quality.quality_score("text", model) >= 0.3).cast("int") == F.col("quality")).cast("int").alias("r")).agg(F.avg("r"))
    assert right.first()[0] > 0.95
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(quality.quality_score("text", model)).collect()
    assert all(0 <= r[0] <= 1 for r in odd) and odd[0][0] == odd[1][0]


def test_scoring_equals_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    model = quality.QualityModel(0.1, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=6)
    pairs = sum(x[i] * x[j] * model.factors[i] @ model.factors[j] for i in range(6) for j in range(i))
    assert model.score(x[None])[0] == pytest.approx(1 / (1 + np.exp(-(0.1 + x @ model.weights + pairs))))


def test_quality_without_both_labels(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, None, 1)], "doc_id long, text string, quality int")
    assert quality.fit_quality(rows, rows).score(np.zeros((1, quality.WIDTH)))[0] > 0.99
    assert quality.fit_quality(rows, rows.limit(0)).score(np.zeros((1, quality.WIDTH)))[0] == pytest.approx(0.5)
