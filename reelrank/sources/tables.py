"""Typed scans of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import table_path
from reelrank.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``fmt`` and ``options`` pass through to the reader, so a connector-backed store works the
    same way as the default Parquet files.
    """
    reader = spark.read.format(fmt).schema(TABLES[name]).options(**options)
    return reader.load(table_path(data_dir, name))
