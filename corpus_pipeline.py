"""From raw documents to token ids: filter, de-duplicate, decontaminate, mix, encode.

Every stage takes all documents that its predecessor kept. Its result is written to the shared folder and
read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import decontamination, mixing, near_duplicates, quality, token_shards
from reelrank.session import run_dir, table_path
from reelrank.sources.store import write_and_read


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target share, some of them twice."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token shards; one row per document with its place there."""
    return token_shards.tokenized(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
