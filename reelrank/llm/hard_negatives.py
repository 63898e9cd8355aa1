"""Hard negatives: for an anchor and a positive, rows of other labels that score almost as high as the positive.

Scores are exact integers, so a row never changes place for a rounding error. The matrix product runs in
single precision, where hardware is fastest, once for each of several small primes: remainders are so small that no sum
of products exceeds 24 bits. The Chinese remainder theorem then gives back the full signed score.

Anchors are taken in waves of bounded size. Each wave is sent to all rows, which stay where they are, and every
task keeps only its best few rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import run_dir, ship_with_tasks
from reelrank.sources.store import write_and_read

ship_with_tasks(__name__)

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative's score lies between these percentages of the positive's.
WINDOW = (80, 100)
#: Components of the anchors in one wave.
WAVE = 1 << 21
#: Dimensions whose products are summed before a remainder is taken, and the sides of one matrix product.
DEPTH, TILE = 1024, (512, 2048)
#: Longer vectors (squared, after scaling) would have scores beyond 64-bit integers.
LONGEST = 2.0 ** 56
NONE = np.iinfo(np.int64).min


def primes_for(depth: int, bound: int) -> list[int]:
    """Odd primes, largest first, whose product exceeds twice ``bound``, and whose remainders keep a sum of ``depth``
    products below 2**24."""
    top = int(2 * math.sqrt(((1 << 24) - 1) / max(depth, 1)))
    chosen = []
    while math.prod(chosen) <= 2 * bound:
        top = next(p for p in range(top, 2, -1) if p % 2 and all(p % q for q in range(3, math.isqrt(p) + 1, 2)))
        chosen.append(top)
        top -= 1
    return chosen


def remainders(x: np.ndarray, prime: int) -> np.ndarray:
    """Signed remainders, at most half the prime."""
    half = prime // 2
    return (x + half) % prime - half


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two integer matrices, given as their single-precision remainders by prime."""
    score, unit = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, p in zip(a, b, primes):
        product = np.zeros(score.shape, np.int64)
        for k in range(0, x.shape[1], DEPTH):
            product += (x[:, k:k + DEPTH] @ y[:, k:k + DEPTH].T).astype(np.int32)
        # What is still missing from the score is a multiple of all earlier primes.
        score += remainders((product - score) % p * pow(unit, -1, p), p) * unit
        unit *= p
    return score


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` highest scores of each row, equal ones by id; ``scores`` is used up, ``ids`` ascend."""
    rows = np.arange(len(scores))
    found, names = np.full((len(scores), k), NONE), np.zeros((len(scores), k), np.int64)
    for i in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)  # the first of equal ones
        found[:, i], names[:, i] = scores[rows, at], ids[at]
        scores[rows, at] = NONE
        if (found[:, i] == NONE).all():
            break
    return found, names


def merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], k: int):
    """The ``k`` best of two lists for each row."""
    scores, ids = (np.concatenate(x, axis=-1) for x in zip(one, other))
    order = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=-1)[..., :k]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Scaled and floored components; shorter vectors are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def search(rows: DataFrame, wave: dict, primes: list[int], width: int, scale: float, k: int) -> DataFrame:
    """``anchor, at, id, score``: each task's ``k`` best rows for each anchor of a wave.

    Without ``limits`` these are other rows of the anchor's label, and ``at`` is 0. With them they are rows of other
    labels whose score lies between ``limits[anchor, at]``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(wave)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, limits = (shared.value[x] for x in ("id", "label", "limits"))
        planes = [remainders(shared.value["x"], p).astype(np.float32) for p in primes]
        lists = 1 if limits is None else limits.shape[1]
        top = np.full((len(ids), lists, k), NONE), np.zeros((len(ids), lists, k), np.int64)
        for whole in batches:
            for start in range(0, len(whole), TILE[1]):
                batch = whole.slice(start, TILE[1])
                order = np.argsort(batch["id"].to_numpy(), kind="stable")
                own, label = batch["id"].to_numpy()[order], batch["label"].to_numpy()[order]
                x = matrix(batch["x"], width, scale)[order]
                other = [remainders(x, p).astype(np.float32) for p in primes]
                for a in range(0, len(ids), TILE[0]):
                    tile = slice(a, a + TILE[0])
                    scores = exact_scores([plane[tile] for plane in planes], other, primes)
                    same = labels[tile, None] == label
                    for j in range(lists):
                        fits = same & (ids[tile, None] != own) if limits is None else (
                            ~same & (scores >= limits[tile, j, :1]) & (scores <= limits[tile, j, 1:]))
                        new = best(np.where(fits, scores, NONE), own, k)
                        top[0][tile, j], top[1][tile, j] = merged((top[0][tile, j], top[1][tile, j]), new, k)
        anchor, at, i = np.nonzero(top[0] > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in (
            anchor, at, top[1][anchor, at, i], top[0][anchor, at, i])], ["anchor", "at", "id", "score"])

    found = rows.mapInArrow(scan, "anchor long, at long, id long, score long")
    order = Window.partitionBy("anchor", "at").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: float = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of the rows for which ``anchors`` holds.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and floored. An anchor's
    positives are its ``positives`` best rows of the same label and another id. Each has up to ``negatives`` rows of
    other labels, the best whose scores are ``window`` per cent of the positive's. Equal scores go by id.

    Rows without id, label or vector take no part, nor do those with a component that is null, not finite or too large
    for 64-bit scores. Shorter vectors are filled up with zeros. Labels are whole numbers. Repeated rows count
    each: a repeated anchor has its results as often. Without anchors or partners the result is empty.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard-negatives")
    vector, value = F.col(f"`{vector_col}`"), lambda v: F.floor(v.cast("double") * scale)
    usable = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    square = F.aggregate(vector, F.lit(0.0), lambda sum_, v: sum_ + value(v) * value(v))
    rows = (vectors.where(usable & (square < LONGEST)).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
        vector.alias("x"), anchors.alias("anchor"), square.alias("square")).dropna(subset=["id", "label"]))
    width, longest = rows.agg(F.max(F.size("x")), F.max("square")).first()
    named = write_and_read(rows.where("anchor").select(F.monotonically_increasing_id().alias("number"), "id", "label", "x"),
                           f"{folder}/anchors")
    waves = -(-named.count() * max(width or 0, 1) // WAVE)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not waves:
        return spark.createDataFrame([], out)
    primes = primes_for(min(width, DEPTH), int(longest))
    rows = rows.select("id", "label", "x")
    for k in range(waves):
        held = named.where(F.pmod(F.xxhash64("number"), F.lit(waves)) == k).orderBy("number").toArrow().combine_chunks()
        if not len(held):
            continue
        wave = {"id": held["id"].to_numpy(), "label": held["label"].to_numpy(), "limits": None,
                "x": matrix(held["x"].combine_chunks(), width, scale)}
        near = search(rows, wave, primes, width, scale, positives).toArrow()
        anchor, rank, names, score = (near[c].to_numpy() for c in ("anchor", "rank", "id", "score"))
        chosen, limits = np.zeros((2, len(held), positives), np.int64), np.zeros((len(held), positives, 2), np.int64)
        limits[..., 0] = 1  # no score lies between 1 and 0
        chosen[:, anchor, rank - 1] = names, score
        limits[anchor, rank - 1] = np.stack([-(-score * window[0] // 100), score * window[1] // 100], axis=1)
        pairs = spark.createDataFrame(pa.table({
            "anchor": anchor, "at": rank.astype(np.int64) - 1, "anchor_id": wave["id"][anchor], "positive_id": names,
            "positive_score": score}))
        found = search(rows, wave | {"limits": limits}, primes, width, scale, negatives)
        (found.join(F.broadcast(pairs), ["anchor", "at"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/wave={k}"))
    return spark.read.schema(out).parquet(f"{folder}/found").select(*[c.split()[0] for c in out.split(", ")])
