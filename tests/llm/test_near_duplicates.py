"""The near-duplicate join against a brute-force comparison of all pairs."""

import random
import re

import pytest

from reelrank.llm import near_duplicates as module
from reelrank.llm.components import connected_components
from reelrank.llm.near_duplicates import near_duplicates, one_of_each

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, percent=80):
    sets, parent, links = [], {}, [0] * len(rows)
    for doc, text, *_ in rows:
        words = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        n = max(len(words) - 4, min(len(words), 1))
        sets.append({tuple(words[k:k + 5]) for k in range(n)})
        parent.setdefault(doc, doc)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                x, y = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[y] = x
                links[i] += 1
                links[j] += 1
    return sorted((r[0], len(s), root(r[0]), n) for r, s, n in zip(rows, sets, links))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 4)
    texts = []
    for length, copies in ((200, 60), (60, 25), (30, 20), (12, 15), (7, 10), (5, 4), (3, 3)):
        base = [word() for _ in range(length)]
        texts += [" ".join(edited(rng, base, rng.choice((0, 0, 1, 2, 3, 5)) if length > 7 else k % 2)) for k in range(copies)]
        texts += [" ".join(base[:length - rng.randint(0, length // 4)]) for _ in range(3)]
    passage = [word() for _ in range(40)]  # quoted by many texts that share nothing else
    texts += [" ".join([*passage, *[f"own{k}-{i}" for i in range(60)]]) for k in range(40)]
    texts += ["", " \n\t", None, "One", "one", "ONE  \v", "É é", "é é", "x " * 3000, "x " * 2000]
    rng.shuffle(texts)
    return [(i * 3, t, "extra") for i, t in enumerate(texts)]


@pytest.mark.parametrize("tiles", [(512, 8192), (7, 50)])
def test_components_and_links_match_brute_force(spark, rows, monkeypatch, tiles):
    monkeypatch.setattr(module, "TILE_SETS", tiles[0])
    monkeypatch.setattr(module, "TILE_SHINGLES", tiles[1])
    monkeypatch.setattr(module, "BLOCK_SHINGLES", (tiles[1] * 20, 1 << 20))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_repeated_and_null_ids(spark):
    rows = [(5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (5, "q r s t u v", "x"), (9, "q r s t u v", "y"),
            (2, "a b c d e f", None), (None, "a b c d e f", None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (2, 2), (5, 2), (5, 2), (5, 2), (9, 2)]


def test_each_text_of_a_repeated_id_is_compared(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(2, "a b c d e f", None), (5, "a b c d e f", None), (5, long, None), (9, f"{long} end", None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in got) == [(2, 2, 1), (5, 2, 1), (5, 2, 1), (9, 2, 1)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0 and one_of_each(empty).columns == empty.columns


def test_one_of_each_keeps_columns_and_the_smallest_id(spark, rows):
    kept = one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c, _ in brute_force(rows)})


def test_one_row_of_each_group_stays(spark):
    a, b, c = ("a b c d e f", " ".join(f"w{k}" for k in range(60)), "g h i j k")
    rows = [(5, a, "x"), (5, a, "y"), (5, a, "y"), (2, a, "x"), (2, a, "z"), (7, b, "x"), (7, f"{b} end", "x"), (8, b, None),
            (None, a, "x"), (None, c, "x"), (None, c, "x"), (None, None, "x"), (3, "", "x"), (3, "", "x"), (4, None, "x")]
    kept = one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in kept if r.text) == [(0, len(c)), (2, len(a)), (7, max(
        len(r.text) for r in kept if r.doc_id == 7))]
    assert sum(not r.text for r in kept) == 4


def test_components_of_long_paths(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert dict(map(tuple, got)) == {**{k: 0 for k in range(41)}, 90: 90, 95: 90, 100: 90}
