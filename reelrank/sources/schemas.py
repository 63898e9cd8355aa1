"""Declared schemas of the stored tables and of the raw deliveries (never inferred)."""

from pyspark.sql import types as T

MOVIE_FIELDS = ["name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors",
                "directors"]

MOVIES = T.StructType([T.StructField("mid", T.LongType())]
                      + [T.StructField(c, T.StringType()) for c in MOVIE_FIELDS])

RATINGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

APP_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

USER_HISTORY = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("entries", T.ArrayType(T.StringType())),
])

NEIGHBOUR = T.StructType([T.StructField("mid", T.LongType()), T.StructField("r", T.DoubleType())])

MOVIE_SIMS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("recs", T.ArrayType(NEIGHBOUR)),
])

RECS = T.ArrayType(NEIGHBOUR)

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "catalog_lines": TEXT_LINES,
    "rating_lines": TEXT_LINES,
    "tag_lines": TEXT_LINES,
    "app_log": APP_LOG,
    "rating_events": RATING_EVENTS,
    "user_history": USER_HISTORY,
    "movie_sims": MOVIE_SIMS,
}
