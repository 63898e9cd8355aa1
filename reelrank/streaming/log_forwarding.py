"""The log filter: forward rating payloads from the application log stream to the rating topic.

A stateless streaming query: lines carrying the rating marker yield the text after it, keyed by
the payload's user id text. With a checkpoint and the file sink, every payload is written exactly once across restarts
and whatever the micro-batch boundaries. A message broker may get a batch twice after a failure; there the log id
travels with each payload as a header, by which :func:`reelrank.streaming.sources.topic_stream` drops repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.text import trim_field
from reelrank.operators.events import RATING_MARKER, extract_rating_payloads


def forwarded_payloads(log: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """``(log_id, logged_at, key, payload)``: the key is the payload's first field (user id text)."""
    found = extract_rating_payloads(log, marker, keep=("log_id", "logged_at"))
    return found.withColumn("key", trim_field(F.split_part(F.col("payload"), F.lit("|"), F.lit(1))))


def broker_records(payloads: DataFrame) -> DataFrame:
    """``key, value, headers`` of forwarded payloads; the headers name the log record and its time."""
    header = lambda name, value: F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))
    return payloads.select("key", F.col("payload").alias("value"), F.array(
        header("log_id", F.col("log_id")), header("logged_at", F.col("logged_at"))).alias("headers"))


def start_log_forwarding(log: DataFrame, sink: str, checkpoint: str, trigger: dict, fmt: str = "parquet",
                         marker: str = RATING_MARKER, **options: str) -> StreamingQuery:
    """Start the forwarding query. With ``fmt='kafka'`` the rows go out as ``broker_records``."""
    out = forwarded_payloads(log, marker)
    if fmt == "kafka":
        out = broker_records(out)
    writer = (out.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
              .options(**options).trigger(**trigger))
    if fmt != "kafka":
        writer = writer.option("path", sink)
    return writer.start()


def start_ingest_stamping(log: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Stamp each log record with the wall-clock time its micro-batch was processed."""
    stamped = log.withColumn("ingested_at", F.current_timestamp())
    return (stamped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .option("path", sink).trigger(**trigger).start())
