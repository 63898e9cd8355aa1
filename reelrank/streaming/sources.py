"""Stream sources and sinks over files (or a message-broker connector, configured by format)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources.schemas import TABLES


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder`` matching ``glob``; each new file is picked up once."""
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream a stored table ``<data_dir>/<name>.parquet``, a file or a folder of files, with its declared schema.

    The path is given as a pattern that only this table matches: a stream takes a single file in no other way.
    """
    return file_stream(spark, os.path.join(data_dir, f"{{{name}.parquet}}"), TABLES[name], "*", max_files_per_trigger)


def each_once(records: DataFrame, key: str = "event_seq", time: str = "arrived_at", within: str = "1 hour") -> DataFrame:
    """Drop records whose ``key`` came before, if they follow within this time; keys are forgotten after that."""
    timed = records.withColumn("_time", F.col(time).cast("timestamp")).withWatermark("_time", within)
    return timed.dropDuplicatesWithinWatermark([key]).drop("_time")


def topic_records(raw: DataFrame) -> DataFrame:
    """Broker records as ``(event_seq, arrived_at, payload)``.

    ``event_seq`` and ``arrived_at`` are the log id and time in the headers, which a record sent twice carries twice.
    Records without these headers have ``offset * 4096 + partition`` (unique for topics with fewer than 4096
    partitions) and the broker's timestamp.
    """
    header = lambda name: F.get(F.filter("headers", lambda h: h.key == name), F.lit(0)).value.cast("string")
    return raw.select(F.coalesce(header("log_id").try_cast("long"), F.col("offset").cast("long") * 4096 + F.col("partition")).alias("event_seq"),
                      F.coalesce(header("logged_at").try_cast("timestamp_ntz"),
                                 F.col("timestamp").cast("timestamp_ntz")).alias("arrived_at"),
                      F.col("value").cast("string").alias("payload"))


def topic_stream(spark: SparkSession, fmt: str = "kafka", within: str = "1 hour", **options: str) -> DataFrame:
    """Subscribe to a message-broker topic as ``topic_records``, each once even if its sender repeated a batch ``within`` this time.

    ``options`` pass through, e.g. ``subscribe`` and ``kafka.bootstrap.servers``; the connector must be on the classpath.
    """
    return each_once(topic_records(spark.readStream.format(fmt).options(includeHeaders="true", **options).load()), within=within)


def trigger_options(mode: str = "availableNow", interval: str = "2 seconds") -> dict:
    """``availableNow`` drains what is there and stops (replays, tests); ``processingTime`` runs on."""
    if mode == "availableNow":
        return {"availableNow": True}
    return {"processingTime": interval}
