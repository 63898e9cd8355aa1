"""Cross-site boilerplate: lines that many different sites carry.

Counting the sites of every line exactly would shuffle every pair of line and site. A HyperLogLog sketch per
line merges during aggregation instead; only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import trim_field
from reelrank.session import run_dir, table_path
from reelrank.sources.store import write_and_read

SITES = 10
#: Sketches of 2**9 registers err by about 5 %; estimates within this share of the threshold are recounted.
REGISTERS_LOG2 = 9
NEAR = 0.25


def line_occurrences(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """``id, body, site, line, pos`` of every line that is not blank; ``body`` tells rows of one id apart."""
    lines = F.posexplode(F.split(F.col(text_col), "\n", -1))
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.col(site_col).alias("site"),
                        lines.alias("pos", "value"))
            .select("id", "body", "site", trim_field(F.col("value")).alias("value"), "pos").where("value != ''")
            .select("id", "body", "site", F.xxhash64("value").alias("line"), "pos"))


def widespread_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """``line, first`` of each line on at least ``sites`` distinct sites; ``first`` is its smallest id and body.

    Null sites don't count as a site.
    """
    sketched = write_and_read(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS_LOG2))).alias("about"),
                                  F.min(F.struct("id", "body")).alias("first"))
        .where(F.col("about") >= sites * (1 - NEAR)), run_dir(lines.sparkSession, "line-sites"))
    near = sketched.where(F.col("about") <= sites * (1 + NEAR))
    exact = (lines.join(near.select("line"), "line", "left_semi").where("site is not null").groupBy("line", "site").count()
             .groupBy("line").agg(F.count("*").alias("exact")))
    return (sketched.join(exact, "line", "left").where(F.coalesce("exact", "about") >= sites).select("line", "first"))


def without_boilerplate(docs: DataFrame, sites: int = SITES, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source") -> DataFrame:
    """``docs`` with widespread lines cut from their texts, and ``n_removed``, the number of lines cut.

    The document with the smallest id keeps its copy, so no line vanishes from the corpus. Lines are compared
    without white space around them (so line ends of any system are alike), whatever their length; blank lines stay. Null texts stay null. Rows of one id and text are cut alike.
    """
    lines = line_occurrences(docs.where(F.col(text_col).isNotNull()), id_col, text_col, site_col)
    spread = write_and_read(widespread_lines(lines, sites), run_dir(docs.sparkSession, "widespread-lines"))
    cut = (lines.join(spread, "line").where(~F.struct("id", "body").eqNullSafe(F.col("first")))
           .groupBy("id", "body").agg(F.collect_set("pos").alias("cut")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_body"))
    joined = rows.join(cut, rows["_id"].eqNullSafe(cut["id"]) & (rows["_body"] == cut["body"]), "left")
    kept = F.filter(F.split(F.col(f"row.`{text_col}`"), "\n", -1), lambda line, pos: ~F.array_contains("cut", pos))
    text = F.when(F.col("cut").isNull(), F.col(f"row.`{text_col}`")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != "n_removed"],
                         F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_removed"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the lines that ten or more sources carry."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return without_boilerplate(docs)
