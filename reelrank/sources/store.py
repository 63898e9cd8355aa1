"""Table storage: whole-table replacement, key-clustered layouts and lookups by key.

Format and options pass through, so a connector-backed store (a document store, a search index)
is configured the same way as the default Parquet files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` as the new whole content of the table at ``path``."""
    df.write.format(fmt).mode("overwrite").options(**options).save(path)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where none has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_clustered(df: DataFrame, path: str, key: str, partitions: int | None = None,
                    fmt: str = "parquet", **options: str) -> None:
    """Replace the table at ``path`` with rows range-partitioned and sorted by ``key``.

    Each file then covers a narrow key range and its row groups carry tight min/max statistics,
    so an equality or IN filter on ``key`` skips almost every file and row group. A row hash is the
    secondary range key, so a key holding a large share of the rows is spread over several
    consecutive files instead of one task. Parquet files also get a Bloom filter of their keys, which rules out row
    groups whose range holds a key that they lack.
    """
    if fmt == "parquet":
        options = {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"} | options
    parts = [partitions] if partitions else []
    spread = F.xxhash64(*df.columns)
    clustered = df.repartitionByRange(*parts, F.col(key), spread).sortWithinPartitions(key)
    replace_table(clustered, path, fmt, **options)


def lookup(spark: SparkSession, path: str, key: str, values: Iterable, fmt: str = "parquet",
           **options: str) -> DataFrame:
    """Rows of the stored table whose ``key`` is in ``values``; the filter is pushed to the scan."""
    return spark.read.format(fmt).options(**options).load(path).where(F.col(key).isin(list(values)))


def latest_per_key(df: DataFrame, key: str, version: str, value_cols: list[str]) -> DataFrame:
    """For each key, the value columns of its row with the greatest ``version`` (partial aggregation)."""
    latest = F.max_by(F.struct(*value_cols), F.col(version)).alias("_v")
    return df.groupBy(key).agg(latest).select(key, *[F.col("_v")[c].alias(c) for c in value_cols])


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table (lineage ends here)."""
    replace_table(df, path, fmt, **options)
    return df.sparkSession.read.format(fmt).options(**options).load(path)


def nest_and_store(ranked: DataFrame, path: str, key: str, fields: tuple[str, ...], rank_col: str = "rank",
                   fmt: str = "parquet", **options: str) -> DataFrame:
    """Store one row per ``key`` with its ordered ``recs`` list; return the long form read back."""
    from reelrank.operators.topk import nest_ranked

    replace_table(nest_ranked(ranked, key, rank_col, fields), path, fmt, **options)
    stored = ranked.sparkSession.read.format(fmt).options(**options).load(path)
    return (stored.select(key, F.posexplode("recs").alias("_pos", "_e"))
            .select(key, (F.col("_pos") + 1).cast("int").alias(rank_col), *[F.col("_e")[f].alias(f) for f in fields]))


def store_neighbour_lists(lists: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Store one row per mid with its ``recs`` list of ``(mid, r)``. Returns ``(mid, neighbor, sim)`` pairs read back."""
    stored = write_and_read(lists, path, fmt, **options)
    return stored.select("mid", F.explode("recs").alias("_e")).select(
        "mid", F.col("_e.mid").alias("neighbor"), F.col("_e.r").alias("sim"))
