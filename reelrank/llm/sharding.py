"""Sharding by key with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards. There is no ring table to keep, and when
shards are appended, rows move only into the new ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.running import with_total_before
from reelrank.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

SHARDS = 16


def jump(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit hash: every key jumps ahead through shard counts until it passes ``shards``."""
    state, shard = hashes.astype(np.int64).view(np.uint64), np.zeros(len(hashes), np.int64)
    ahead, going = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    while len(going):
        shard[going] = ahead[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[going] >> np.uint64(33)).astype(np.float64) + 1
        ahead[going] = np.minimum((shard[going] + 1) * (float(1 << 31) / draw), shards).astype(np.int64)
        going = going[ahead[going] < shards]
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard number 0 to ``shards`` - 1 of any key column. Null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def place(hashes: pa.Array) -> pa.Array:
        return pa.array(jump(hashes.to_numpy(zero_copy_only=False).copy(), shards).astype(np.int32))

    return F.arrow_udf(place, "int")(F.xxhash64(key))


def write_shards(docs: DataFrame, folder: str, key: str = "doc_id", shards: int = SHARDS, files: int = 8) -> None:
    """Write ``docs`` to one sub-folder per shard, each shard by ``files`` tasks, whatever its size."""
    rows = docs.withColumn("shard", shard_of(key, shards))
    rows.repartition("shard", F.abs(F.xxhash64(*docs.columns)) % files).write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Place of every stored document: its shard, its slot there in ascending id order, and its shard if one
    more is appended. A null text has one byte, its end mark, and the checksum of an empty text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       F.lit("key").alias("law"), shard_of("doc_id", shards).alias("shard"),
                       shard_of("doc_id", shards + 1).alias("grown_shard"), F.lit(1).alias("one"))
    return with_total_before(rows, "one", ["doc_id"], ("shard",), "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
