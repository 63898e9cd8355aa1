"""Running totals, sharding and mixing on small rows with ties, nulls and hot groups."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import mixing, sharding
from reelrank.llm.running import with_total_before


def test_total_before_matches_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["b", None]), k, rng.randint(0, 9)) for k in range(500)]
    df = spark.createDataFrame(rows, "g string, k long, v long").repartition(7)
    want, sums = {}, defaultdict(int)
    for g, k, v in rows:
        want[k] = sums[g]
        sums[g] += v
    assert {r.k: r.before for r in with_total_before(df, "v", ["k"], ("g",)).collect()} == want
    assert [r.before for r in with_total_before(df, "v", ["k"]).orderBy("k").collect()] == np.cumsum([0] + [v for *_, v in rows])[:-1].tolist()
    assert with_total_before(df.limit(0), "v", ["k"], ("g",)).count() == 0


def test_one_more_shard_takes_rows_only_into_itself():
    hashes = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 40_000)
    for n in (1, 2, 7, 16):
        old, new = sharding.jump(hashes, n), sharding.jump(hashes, n + 1)
        assert set(new[old != new].tolist()) <= {n} and abs((old != new).mean() - 1 / (n + 1)) < 0.02
        assert np.bincount(old, minlength=n).min() > 0.9 * len(hashes) / n


def test_slots_are_gapless(spark, small_dir):
    placed = sharding.sharded_documents(spark, small_dir)
    assert dict(placed.dtypes)["slot"] == "bigint"
    rows = placed.collect()
    for shard in {r.shard for r in rows}:
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and [d for _, d in own] == sorted(d for _, d in own)


def test_shards_written_to_their_own_folders(spark, tmp_path):
    docs = spark.range(100).withColumnRenamed("id", "doc_id").unionByName(spark.sql("select cast(null as bigint) doc_id"))
    sharding.write_shards(docs, str(tmp_path / "s"), shards=4)
    assert spark.read.parquet(str(tmp_path / "s")).groupBy("shard").count().count() == 4
    with pytest.raises(ValueError):
        sharding.shard_of("doc_id", 0)


def by_hand(sizes, weights, budget, repeats):
    """Share the budget by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), budget * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_resharing_by_hand(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 50, 400, 9000]) for s in ["a", "B", "é", "src10", "src9", "", None][:rng.randint(1, 7)]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(by_hand(sizes, mixing.WEIGHTS, mixing.BUDGET, mixing.REPEATS))


def test_one_very_long_document_at_the_cut(spark):
    rows = [(k, "w " * (4000 if k == 5 else 10), "ab"[k % 2]) for k in range(2000)]
    plan = mixing.fair_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {k: s for k, _, s in rows}
    for name in "ab":
        own = [r for r in plan if source[r.id] == name]
        assert abs(sum(r.size * r.times for r in own) - own[0].target) <= 2000 + 20


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["hot"] * 6 + ["a", "b", None]), k % 5) for k in range(900)]
    rows += [(None, None, None, 1), (3, rows[3][1], rows[3][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times long")
    plan = mixing.fair_mix(docs).collect()
    taken, target = Counter(), {}
    for r in plan:
        target[r.source_size] = r.target
        taken[r.source_size] += r.size * r.times
        assert r.times in (0, 1, 2)
    assert len(plan) == len(rows) and all(abs(taken[s] - t) <= 80 for s, t in target.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies == Counter(r.doc_id for r in mixing.mixed_documents(docs.orderBy(F.rand())).collect())
    assert sum(copies.values()) == sum(r.times for r in plan)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
