"""Parsing of the three raw loader deliveries (one text line per row).

``movie_lines``, ``rating_lines`` and ``tag_lines`` split a line at a literal separator (no quoting), trim every field of
characters up to U+0020 and validate the numeric fields. Each line gives one row: ``line_no``, the typed columns,
``value`` (the untouched line) and ``outcome``, ``valid`` or ``rejected``. ``store_outcomes`` writes both outcomes in a
single pass over a file. The ``parse_*`` functions return them as two tables, so bad lines are quarantined instead of
failing the job (``on_error='fail'`` instead raises :class:`RejectedInput` on the first bad line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelrank.functions.text import as_finite_decimal, as_integer, trimmed_fields
from reelrank.sources.schemas import MOVIE_FIELDS

MOVIE_SEPARATOR = "^"
RATING_SEPARATOR = ","
TAG_SEPARATOR = ","


def _split(lines: DataFrame, separator: str, min_fields: int) -> DataFrame:
    split = lines.select("line_no", "value", trimmed_fields("value", separator).alias("_p"))
    return split.withColumn("_long_enough", F.size("_p") >= min_fields)


class RejectedInput(ValueError):
    """Raised in ``on_error='fail'`` mode when a delivery holds a line that fails validation."""


def _parsed(df: DataFrame, ok: Column, typed: list[Column]) -> DataFrame:
    outcome = F.when(F.coalesce(ok, F.lit(False)), "valid").otherwise("rejected")
    return df.select("line_no", *typed, "value", outcome.alias("outcome"))


def outcomes(parsed: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """The valid rows with their typed columns, and the rejected lines as they came."""
    valid = parsed.where("outcome = 'valid'").drop("value", "outcome")
    rejected = parsed.where("outcome = 'rejected'").select("line_no", "value")
    if on_error == "fail":
        first = rejected.orderBy("line_no").limit(1).collect()
        if first:
            raise RejectedInput(f"line {first[0]['line_no']} fails validation: {first[0]['value']!r}")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return valid, rejected


def store_outcomes(parsed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write parsed lines to one sub-folder per outcome and read them back as ``outcomes`` does.

    The input is read once. Also returns the numbers of ``lines``, ``valid`` and ``rejected`` ones, counted on the way.
    A valid row's line is not stored again.
    """
    seen, is_valid = Observation(), F.col("outcome") == "valid"
    counted = parsed.observe(seen, F.count(F.lit(1)).alias("lines"), F.count_if(is_valid).alias("valid"))
    (counted.withColumn("value", F.when(~is_valid, F.col("value")))
     .write.mode("overwrite").partitionBy("outcome").parquet(folder))
    counts = seen.get
    stored = parsed.sparkSession.read.schema(parsed.schema).parquet(folder)
    return *outcomes(stored), counts | {"rejected": counts["lines"] - counts["valid"]}


def movie_lines(lines: DataFrame) -> DataFrame:
    """Caret-separated catalog lines -> ``line_no, mid, name, ..., directors, value, outcome``.

    Valid: at least 10 fields and an integer first field; later fields are ignored and an empty
    field gives an empty string.
    """
    df = _split(lines, MOVIE_SEPARATOR, 10).withColumn("mid", as_integer(F.get("_p", 0)))
    typed = [F.col("mid")] + [F.get("_p", i + 1).alias(c) for i, c in enumerate(MOVIE_FIELDS)]
    return _parsed(df, F.col("_long_enough") & F.col("mid").isNotNull(), typed)


def parse_movie_lines(lines: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Typed catalog rows and rejected lines; see ``movie_lines``."""
    return outcomes(movie_lines(lines), on_error)


def rating_lines(lines: DataFrame) -> DataFrame:
    """``uid,mid,score,timestamp`` lines -> typed ratings with ``line_no``, ``value`` and ``outcome``.

    Values are kept as written: scores are not range-checked and millisecond timestamps stay.
    """
    df = (_split(lines, RATING_SEPARATOR, 4)
          .withColumn("uid", as_integer(F.get("_p", 0)))
          .withColumn("mid", as_integer(F.get("_p", 1)))
          .withColumn("score", as_finite_decimal(F.get("_p", 2)))
          .withColumn("timestamp", as_integer(F.get("_p", 3))))
    ok = (F.col("_long_enough") & F.col("uid").isNotNull() & F.col("mid").isNotNull()
          & F.col("score").isNotNull() & F.col("timestamp").isNotNull())
    return _parsed(df, ok, [F.col("uid"), F.col("mid"), F.col("score"), F.col("timestamp")])


def parse_rating_lines(lines: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Typed ratings and rejected lines; see ``rating_lines``."""
    return outcomes(rating_lines(lines), on_error)


def tag_lines(lines: DataFrame) -> DataFrame:
    """``uid,mid,tag,timestamp`` lines -> typed tags with ``line_no``, ``value`` and ``outcome``.

    A tag holding a comma shifts the fields: the line is accepted only when the text after that
    comma is an integer, which then becomes the timestamp.
    """
    df = (_split(lines, TAG_SEPARATOR, 4)
          .withColumn("uid", as_integer(F.get("_p", 0)))
          .withColumn("mid", as_integer(F.get("_p", 1)))
          .withColumn("tag", F.get("_p", 2))
          .withColumn("timestamp", as_integer(F.get("_p", 3))))
    ok = (F.col("_long_enough") & F.col("uid").isNotNull() & F.col("mid").isNotNull()
          & F.col("timestamp").isNotNull())
    return _parsed(df, ok, [F.col("uid"), F.col("mid"), F.col("tag"), F.col("timestamp")])


def parse_tag_lines(lines: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Typed tags and rejected lines; see ``tag_lines``."""
    return outcomes(tag_lines(lines), on_error)


def rejected_lines(catalog_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Every line of the three deliveries that fails validation: ``(file, line_no, value)``."""
    parts = [("movies", parse_movie_lines(catalog_lines)[1]),
             ("ratings", parse_rating_lines(rating_lines)[1]),
             ("tags", parse_tag_lines(tag_lines)[1])]
    out = None
    for name, rejects in parts:
        df = rejects.select(F.lit(name).alias("file"), "line_no", "value")
        out = df if out is None else out.unionByName(df)
    return out
