"""Real-time inputs: log payload extraction, rating-event parsing, history entries, neighbour edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import as_finite_decimal, as_integer, split_fields, trim_field, trimmed_fields

# Marker that precedes a rating payload in an application log line.
RATING_MARKER = "MOVIE_RATING_PREFIX:"
EVENT_SEPARATOR = "|"
HISTORY_SEPARATOR = ":"
SIMILARITY_THRESHOLD = 0.6


def rating_payload(line: Column, marker: str = RATING_MARKER) -> Column:
    """Trimmed text after the first marker up to the next marker or the end; NULL when absent/empty.

    The marker is case-sensitive and matched literally.
    """
    after = F.when(line.contains(marker), F.split_part(line, F.lit(marker), F.lit(2)))
    payload = trim_field(after)
    return F.when(F.length(payload) > 0, payload)


def extract_rating_payloads(log: DataFrame, marker: str = RATING_MARKER,
                            keep: tuple[str, ...] = ("log_id", "logged_at")) -> DataFrame:
    """Rows of ``keep`` columns plus ``payload`` for every log line carrying a non-empty payload.

    The ``contains`` test is evaluated first, so lines without the marker are dropped cheaply.
    """
    return (log.where(F.col("line").contains(marker))
               .select(*keep, rating_payload(F.col("line"), marker).alias("payload"))
               .where(F.col("payload").isNotNull()))


def parse_rating_events(events: DataFrame, keep: tuple[str, ...] = ("event_seq", "arrived_at")
                        ) -> tuple[DataFrame, DataFrame]:
    """Payload records -> ``(valid, invalid)``.

    Valid rows carry ``keep`` plus ``uid, mid, score, timestamp``; a record needs at least 4 fields
    with integer uid, mid and timestamp and a finite decimal score. Extra fields are ignored.
    Invalid rows carry ``keep`` plus the raw ``payload``. Works on streaming DataFrames too.
    """
    df = events.withColumn("_p", trimmed_fields("payload", EVENT_SEPARATOR))
    values = {"uid": as_integer(F.get("_p", 0)), "mid": as_integer(F.get("_p", 1)),
              "score": as_finite_decimal(F.get("_p", 2)), "timestamp": as_integer(F.get("_p", 3))}
    ok = F.coalesce(F.size("_p") >= 4, F.lit(False))
    for value in values.values():
        ok &= value.isNotNull()
    df = df.withColumn("_ok", ok)
    valid = df.where("_ok").select(*keep, *[value.alias(name) for name, value in values.items()])
    invalid = df.where(~F.col("_ok")).select(*keep, "payload")
    return valid, invalid


def new_ratings(valid: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(event_seq, uid, mid, score, timestamp)`` of valid events that ``ratings`` lacks, each rating once.

    A rating sent again counts once, under its smallest ``event_seq``; another score or time makes another rating.
    """
    rating = ["uid", "mid", "score", "timestamp"]
    return (valid.groupBy(*rating).agg(F.min("event_seq").alias("event_seq")).join(ratings, rating, "left_anti")
            .select("event_seq", *rating))


def _entry_struct(entry: Column, pos: Column) -> Column:
    parts = split_fields(entry, HISTORY_SEPARATOR)
    mid = as_integer(trim_field(F.get(parts, 0)))
    score = as_finite_decimal(trim_field(F.get(parts, 1)))
    ok = F.coalesce((F.size(parts) >= 2) & mid.isNotNull() & score.isNotNull(), F.lit(False))
    return F.struct(pos.alias("entry_pos"), mid.alias("mid"), score.alias("score"), ok.alias("ok"),
                    entry.alias("entry"))


def history_entries(history: DataFrame) -> DataFrame:
    """Every stored ``mid:score`` history entry with its 1-based list position and validity."""
    entries = F.transform(F.coalesce(F.col("entries"), F.array().cast("array<string>")),
                          lambda e, i: _entry_struct(e, i + 1))
    return history.select("uid", F.inline(entries))


def recent_ratings(history: DataFrame, n: int = 20) -> DataFrame:
    """Each user's first ``n`` valid history entries (newest first): ``(uid, pos, mid, score)``.

    Filtering and slicing happen inside each row's array, so no shuffle is needed.
    """
    parsed = F.transform(F.coalesce(F.col("entries"), F.array().cast("array<string>")),
                         lambda e, i: _entry_struct(e, i + 1))
    kept = F.slice(F.filter(parsed, lambda s: s["ok"]), 1, n)
    return (history.select("uid", F.posexplode(kept).alias("p", "e"))
                   .select("uid", (F.col("p") + 1).cast("int").alias("pos"), "e.mid", "e.score"))


def rejected_history_entries(history: DataFrame) -> DataFrame:
    """Invalid history entries, with uid and list position, for a quarantine table."""
    return (history_entries(history).where(~F.col("ok"))
            .select("uid", F.col("entry_pos").cast("int").alias("pos"), "entry"))


def flatten_neighbours(sims: DataFrame) -> DataFrame:
    """Every stored neighbour-list entry as ``(mid, neighbor, r)``."""
    e = F.explode("recs").alias("e")
    return sims.select(F.col("mid"), e).select("mid", F.col("e.mid").alias("neighbor"), F.col("e.r").alias("r"))


def above_threshold(sim: Column, threshold: float = SIMILARITY_THRESHOLD) -> Column:
    """``sim > threshold`` that is false for NULL and NaN (Spark orders NaN above every number)."""
    return F.coalesce((sim > threshold) & ~F.isnan(sim), F.lit(False))


def neighbor_edges(sims: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Stored neighbour entries with similarity strictly above the threshold: ``(mid, neighbor, sim)``."""
    return (flatten_neighbours(sims).where(above_threshold(F.col("r"), threshold))
            .select("mid", "neighbor", F.col("r").alias("sim")))


def neighbor_snapshot_issues(sims: DataFrame, movies: DataFrame,
                             threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Problem entries of the neighbour snapshot: 'self', 'low', 'unknown' or 'one_way' (first that applies)."""
    entries = flatten_neighbours(sims)
    reverse = entries.select(F.col("neighbor").alias("mid"), F.col("mid").alias("neighbor")).distinct() \
        .withColumn("_back", F.lit(True))
    catalog = movies.select(F.col("mid").alias("neighbor")).distinct().withColumn("_known", F.lit(True))
    j = entries.join(reverse, ["mid", "neighbor"], "left").join(catalog, "neighbor", "left")
    issue = (F.when(F.col("neighbor") == F.col("mid"), "self")
             .when(~above_threshold(F.col("r"), threshold), "low")
             .when(F.col("_known").isNull(), "unknown")
             .when(F.col("_back").isNull(), "one_way"))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("mid", "neighbor", "r", "issue"))
