"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile is a list of the most frequent n-grams, most frequent first. A document gets the language whose
profile is nearest to its own by out-of-place distance: how far each n-gram's rank is from its rank there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.words import text_buffers
from reelrank.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

PROFILE = 400
UNKNOWN = "und"
GUESS = "struct<lang: string, score: double>"


def ngrams(text: np.ndarray) -> np.ndarray:
    """Codes of all runs of one to three bytes of a UTF-8 text, A-Z as a-z, other ASCII as single blanks."""
    letters = np.arange(256, dtype=np.uint32)
    letters[65:91] += 32
    letters[[b for b in range(128) if not chr(b).isalpha()]] = 32
    x = letters[text]
    x = x[(x != 32) | (np.append(0, x[:-1]) != 32)] if len(x) else x
    pairs = (x[:-1] << 8 | x[1:]) if len(x) > 1 else x[:0]
    return np.concatenate([x | 2 << 24, pairs | 1 << 24, pairs[:-1] << 8 | x[2:]]).astype(np.uint32)


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
    return codes[first], np.diff(np.append(first, len(codes)))


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      length: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``length`` most frequent n-grams of each language, counted over all texts that name one.

    Rows without text or language teach nothing. The result has a few kilobytes a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            langs = batch["lang"].to_pylist()
            for lang in sorted(set(langs)):
                rows = [i for i, x in enumerate(langs) if x == lang]
                codes, n = counted(np.concatenate([ngrams(data[offsets[i]:offsets[i + 1]]) for i in rows]))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()),
                                                  pa.array(codes.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
           .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
           .orderBy("lang", "rank").select("lang", "gram").toPandas())
    return {lang: rows.to_numpy(np.int64) for lang, rows in top.groupby("lang")["gram"]}


def language_of(text: str | Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct column ``lang, score`` of a text column.

    The score is 1 for a text whose n-grams stand at the same ranks as in the profile and 0 if the profile has
    none of them. Equally near languages go to the first by name. A text that is null or has no letter, or any
    text if no profile was learned, is ``und`` with score 0.
    """
    langs = sorted(profiles)
    grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
    worst = max(map(len, profiles.values()), default=0)
    ranks = np.full((len(langs), len(grams) + 1), -1, np.int32)
    for row, lang in zip(ranks, langs):
        row[np.searchsorted(grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def guess(texts: pa.Array) -> pa.Array:
        data, offsets = text_buffers(texts)
        letter, names, scores = re.compile(r"[^\W\d_]"), [], []  # besides letters this finds signs such as ½
        for i, text in enumerate(texts):
            if not langs or not any(m.group().isalpha() for m in letter.finditer(text.as_py() or "")):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            codes, n = counted(ngrams(data[offsets[i]:offsets[i + 1]]))
            codes = codes[np.argsort(-n, kind="stable")[:worst]].astype(np.int64)
            at = np.searchsorted(grams, codes)
            at[grams[np.minimum(at, len(grams) - 1)] != codes] = len(grams)
            there = ranks[:, at]
            apart = np.where(there < 0, worst, np.abs(there - np.arange(len(codes)))).sum(axis=1)
            best = int(np.argmin(apart))
            names.append(langs[best])
            scores.append(1 - float(apart[best]) / (worst * len(codes)))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(guess, GUESS).asNondeterministic()(text)  # evaluated once, not per use


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document, learned from four fifths of those that name one."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of("text", profiles).alias("g")).select(
        "doc_id", "held_out", F.col("g.lang").alias("lang_pred"), "g.score")
