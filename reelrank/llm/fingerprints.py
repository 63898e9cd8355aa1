"""Document fingerprints: a Merkle tree over paragraphs and sections, in DataFrame functions only.

A paragraph is a stretch up to a line break or sentence end, or ``PARAGRAPH`` characters if none comes.
Its digest has 64 bits. A section ends after a paragraph whose digest ends in 0 or 1 (or after 64), so an
insertion moves no later border. The root hashes the section digests, each of which hashes its paragraphs'.

A fingerprint reads ``root:section:section...``, some 13 characters for 100 of prose. A section has 8 characters of its own
digest and then 4 of each paragraph's. Equal texts have equal roots. Where roots differ, sections that differ lead to the
paragraphs that do. Only the printed digests are short: roots and sections hash the whole ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.session import table_path

PARAGRAPH = 96
STRETCH = rf"(?s)[^\n.!?]{{1,{PARAGRAPH}}}[\n.!?]*|[\n.!?]+"
SECTION = "(?:[0-9a-f]{15}[2-9a-f]){0,63}+(?:[0-9a-f]{16})?"
#: Documents are put in order in ranges of about so many, in at most ``MOST_RANGES`` ranges.
RANGE_ROWS = 2000
MOST_RANGES = 4096


def paragraph_digests(text: Column) -> Column:
    """64-bit digest of each paragraph, in order; a null or empty text has none."""
    stretches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(STRETCH), F.lit(0))
    return F.transform(stretches, lambda p: F.xxhash64(p))


def fingerprint(digests: Column) -> Column:
    """The tree of a text's paragraph digests as a string."""
    leaves = F.array_join(F.transform(digests, lambda d: F.lpad(F.lower(F.hex(d)), 16, "0")), "")
    sections = F.filter(F.regexp_extract_all(leaves, F.lit(SECTION), F.lit(0)), lambda s: s != "")
    short = lambda digits: F.base64(F.unhex(digits))
    branches = F.transform(sections, lambda s: F.concat(short(F.substring(F.sha2(s, 256), 1, 12)), short(
        F.regexp_replace(s, "([0-9a-f]{6})[0-9a-f]{10}", "$1"))))
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.substring(F.sha2(s, 256), 1, 16)), ""), 256)
    return F.concat_ws(":", root, F.array_join(branches, ":"))


def likeness(a: Column, b: Column) -> Column:
    """Share, 0 to 1, of two texts' distinct paragraphs that the other has too; 1 for two empty texts."""
    both, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(2 * both / (both + either))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Printed digests of the paragraphs of fingerprint ``old`` that ``new`` lacks, found through differing sections."""
    branches = lambda f: F.slice(F.split(f, ":"), 2, 1 << 30)
    paragraphs = lambda s: F.regexp_extract_all(F.substring(s, 9, 1 << 30), F.lit(".{4}"), F.lit(0))
    differing = F.array_except(branches(old), branches(new))
    return F.array_except(F.flatten(F.transform(differing, paragraphs)), F.flatten(F.transform(branches(new), paragraphs)))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the next row in ascending id order; the last row is followed by the first.

    Ids are cut into ranges at their quantiles. The first row of each range is copied to the end of the range
    before it, so each range finds its followers alone and no task holds more than a range. Null ids come first;
    rows with equal ids are ordered by their content.
    """
    rows = docs.count()
    cuts = min(MOST_RANGES, rows // RANGE_ROWS + 1)
    ends = docs.agg(F.percentile_approx(id_col, [k / cuts for k in range(1, cuts)], 20 * cuts)).first()[0] if cuts > 1 else []
    ends = sorted(set(ends or []))
    place = F.size(F.filter(F.array(*[F.lit(e) for e in ends]).cast("array<bigint>"), lambda e: e < F.col(id_col)))
    ranged = docs.withColumn("_range", F.greatest(place, F.lit(0))).withColumn("_tie", F.xxhash64(*docs.columns))
    heads = ranged.groupBy("_range").agg(F.min(F.struct(F.col(id_col).isNotNull().alias("known"), F.col(id_col).alias("id"),
                                                        F.col("_tie").alias("tie"))).alias("h"))
    before = F.lag("_range").over(Window.orderBy("_range"))
    last = F.max("_range").over(Window.partitionBy(F.lit(1)))
    heads = heads.select(F.col("h.id").alias("_id"), F.col("h.tie").alias("_t"), F.coalesce(before, last).alias("_to"))
    followers = (ranged.join(F.broadcast(heads), F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_tie") == F.col("_t")))
                 .select(*docs.columns, F.col("_to").alias("_range"), "_tie", F.lit(1).alias("_copy")))
    order = Window.partitionBy("_range").orderBy("_copy", F.col(id_col).asc_nulls_first(), "_tie")
    return (ranged.withColumn("_copy", F.lit(0)).unionByName(followers)
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("_copy = 0").drop("_range", "_tie", "_copy"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every stored document and of an edited copy, whose last quarter comes from the start of the
    next document, and how alike the fingerprints are. Null texts count as empty."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, "doc_id", ["text"])
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - quarter),
                      F.substring(F.col("next_text"), F.lit(1), quarter))
    return (rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), paragraph_digests(F.col("text")).alias("own"),
                    paragraph_digests(F.col("edited")).alias("new"), paragraph_digests(F.col("next_text")).alias("next"))
            .select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                    fingerprint(F.col("new")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("new")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))
