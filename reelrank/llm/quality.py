"""Document quality by a factorisation machine (Rendle, 2010).

Features are a text's words, hashed, and its structure: statistics of length, repetition, symbols and
case, each as one of a few levels. The machine adds a weight per feature and one per pair of features,
where a pair's weight is the product of two short vectors. Scoring needs no pairs: the sum over them is
half of (sum of vectors) squared minus the sum of squared vectors.

Spark ML fits the model on a bounded sample of labelled texts. Labels, languages, sources and ids are
never features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import BLANKS, hashed_words, mix, text_buffers
from reelrank.session import run_dir, ship_with_tasks, table_path
from reelrank.sources.store import write_and_read

ship_with_tasks(__name__)

WORDS = 1 << 11
LEVELS = 8
#: At most so many labelled texts are fitted.
SAMPLE = 12_000
THRESHOLD = 0.3
#: Upper ends of each statistic's levels; the last level has none.
STATISTICS = {
    "words": (3, 10, 30, 100, 300, 1000, 3000),
    "word_bytes": (2, 3, 4, 5, 6, 8, 12),
    "capital_share": (0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7),
    "symbol_share": (0.002, 0.005, 0.01, 0.03, 0.06, 0.12, 0.25),
    "digit_share": (0.002, 0.005, 0.01, 0.03, 0.06, 0.12, 0.25),
    "distinct_words": (0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9),
    "top_word": (0.02, 0.05, 0.08, 0.12, 0.2, 0.35, 0.6),
    "same_as_before": (0.002, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5),
}
WIDTH = WORDS + LEVELS * len(STATISTICS)
BLOCK = 512


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` numbers per text: root word shares, then levels."""
    data, offsets = text_buffers(texts)
    hashes, _, _, rows = hashed_words(data, offsets, BLANKS)
    count, size = np.diff(rows), np.diff(offsets)
    row = np.repeat(np.arange(len(texts)), count)
    bucket = (hashes & np.uint64(WORDS - 1)).astype(np.int64)
    words = np.bincount(row * WORDS + bucket, minlength=len(texts) * WORDS).reshape(len(texts), WORDS)
    kind = np.zeros(256, np.int8)
    kind[33:127] = 3
    for k, (a, b) in enumerate(((65, 91), (48, 58)), 1):
        kind[a:b] = k
    kind[97:123] = 0
    kind[[ord(c) for c in ".,;:?'\"()-"]] = 0
    part = kind[data[offsets[0]:offsets[-1]]]
    total = [np.append(0, np.cumsum(part == k))[offsets - offsets[0]] for k in (1, 2, 3)]
    share = [np.diff(t) / np.maximum(size, 1) for t in total]
    again = np.append(False, hashes[1:] == hashes[:-1]) if len(hashes) else np.zeros(0, bool)
    again[rows[:-1][count > 0]] = False
    known = np.maximum(count, 1)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1], rows[1:])]) if len(texts) else count
    values = {"words": count, "word_bytes": size / known, "capital_share": share[0], "digit_share": share[1],
              "symbol_share": share[2], "distinct_words": distinct / known, "top_word": words.max(axis=1) / known,
              "same_as_before": np.bincount(row, again, minlength=len(texts)) / known}
    out = np.zeros((len(texts), WIDTH))
    out[:, :WORDS] = np.sqrt(words / known[:, None]) / 2  # structure weighs more than single words
    for k, (name, ends) in enumerate(STATISTICS.items()):
        out[np.arange(len(texts)), WORDS + k * LEVELS + np.searchsorted(ends, values[name], side="right")] = 1
    return out


@dataclass
class QualityModel:
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features, in time linear in the row."""
        pairs = ((x @ self.factors) ** 2).sum(axis=1) - (x ** 2) @ (self.factors ** 2).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.intercept + x @ self.weights + pairs / 2, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit the model to the texts that ``labels`` marks 0 or 1; other labels teach nothing.

    At most ``sample`` labels are used, those with the smallest id hashes, so a rerun fits the same model; an id
    with several labels has the lowest. Only the sampled ids are sent to the texts, which stay where they are.
    Without both labels, every text scores the share of label 1 (0.5 without any label).
    """
    from pyspark.ml.classification import FMClassifier
    from pyspark.ml.linalg import Vectors, VectorUDT

    def sparse(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), BLOCK):
            for x in features(texts.slice(at, BLOCK)):
                on = np.flatnonzero(x)
                out.append({"at": on, "value": x[on]})
        return pa.array(out, pa.struct([("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float64()))]))

    chosen = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
              .agg(F.min(label_col).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    vector = F.udf(lambda x: Vectors.sparse(WIDTH, x.at, x.value), VectorUDT())
    numbers = F.arrow_udf(sparse, "struct<at: array<int>, value: array<double>>")("text")
    # Stored between the two functions: chained in one task, they would keep two Python workers a core.
    sampled = write_and_read(texts.select("label", numbers.alias("x")), run_dir(docs.sparkSession, "quality-sample"))
    taught = sampled.select("label", vector("x").alias("features")).coalesce(8)
    n, mean = taught.agg(F.count("*"), F.avg("label")).first()
    if not n or mean in (0.0, 1.0):
        share = min(max(mean if n else 0.5, 1e-6), 1 - 1e-6)
        return QualityModel(float(np.log(share / (1 - share))), np.zeros(WIDTH), np.zeros((WIDTH, 1)))
    model = FMClassifier(factorSize=4, maxIter=40, stepSize=0.1, regParam=1e-4, seed=7).fit(taught)
    return QualityModel(model.intercept, model.linear.toArray(), model.factors.toArray())


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text has label 1. A null text is an empty one; both have a score."""
    shared = SparkSession.active().sparkContext.broadcast((model.intercept, model.weights, model.factors))

    def score(texts: pa.Array) -> pa.Array:
        own = QualityModel(*shared.value)
        return pa.array(np.concatenate([own.score(features(texts.slice(at, BLOCK)))
                                        for at in range(0, len(texts), BLOCK)] or [np.zeros(0)]), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)  # evaluated once, not per use


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def stored_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Model of the labels of four fifths of the documents."""
    return fit_quality(docs, labels.where(~_held_out()))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns unchanged."""
    row = docs.select(F.struct(*docs.columns).alias("row"), quality_score("text", stored_model(docs, labels)).alias("score"))
    return row.where(F.col("score") >= threshold).select(*[F.col(f"row.`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every stored document, and whether it is kept."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return docs.select("doc_id", _held_out().alias("held_out"), quality_score("text", stored_model(docs, labels))
                       .alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
