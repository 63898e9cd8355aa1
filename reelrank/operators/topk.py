"""Top-k rows per group.

``row_number() <= k`` over a window plans as a partial ``WindowGroupLimit`` before the shuffle and
a final one after it, so each map task forwards at most ``k`` rows per group: a group holding a
third of all rows is cut down before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``keys`` group by ``order``, numbered 1..k in ``rank_col``.

    ``order`` must end with a unique tie-break so the result is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def nest_ranked(df: DataFrame, key: str, rank_col: str = "rank", fields: Sequence[str] = ("mid", "r"),
                out: str = "recs") -> DataFrame:
    """Nest long-form ranked rows into one ordered ``array<struct>`` per key (for sinks)."""
    return (df.groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct(rank_col, *fields))).alias("_ranked"))
              .select(key, F.transform("_ranked", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
                      .alias(out)))


def nest_neighbours(pairs: DataFrame) -> DataFrame:
    """Nest ``(mid, neighbor, sim)`` pairs into one ``recs`` list of ``(mid, r)`` per mid, highest ``r`` first."""
    entry = F.struct((-F.col("sim")).alias("k"), F.col("neighbor").alias("n"), F.col("sim").alias("r"))
    return (pairs.groupBy("mid").agg(F.sort_array(F.collect_list(entry)).alias("_l"))
            .select("mid", F.transform("_l", lambda x: F.struct(x["n"].alias("mid"), x["r"].alias("r"))).alias("recs")))
