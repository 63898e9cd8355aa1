"""Mixing sources to target weights by weighted fair queueing.

Each source's documents wait in a shuffled queue. A document's virtual time is its source's cumulative words,
up to the document's middle, divided by the source's target, so all sources reach their targets at the same virtual
time. The mix is the global order by that time, cut where the word budget is used up. Counting to the middle, not
the end, leaves a source off by about half a document, however long the one at the cut is. A queue may go round
again, up to ``repeats`` times, if a source is smaller than its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.running import with_total_before
from reelrank.session import run_dir, table_path
from reelrank.sources.store import write_and_read

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
REPEATS = 2
SEED = 17


def word_count(text: str | Column) -> Column:
    """Number of stretches without white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   repeats: int = REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share ``budget`` times all words. A
    target stops at ``repeats`` times its source's size; what is over is shared again by weight. In the end
    every target is the smaller of that limit and weight times one common level, found in a single pass over
    the sources in the order in which they reach their limits: the highest level that the next one bears.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    done = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * min(budget, repeats)
              - F.coalesce(F.sum("source_size").over(done), F.lit(0)) * repeats) / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", weight).withColumn("full_at", F.col("source_size") * repeats / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(F.col("source_size") * float(repeats), F.coalesce(
                F.col("weight") * F.col("level"), F.col("source_size") * float(repeats))).alias("target")))


def fair_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS,
             text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``id, size, source_size, target, times``: how often the mix takes each row. See ``source_targets``.

    The shuffle is a hash of id and text, so a rerun takes the same documents, and equal rows are taken alike.
    Null texts have no words; null sources are a source of their own. The order of the queue decides where each
    source is cut, so texts are never moved: only sizes are sorted.
    """
    spark = docs.sparkSession
    rows = write_and_read(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                      word_count(text_col).alias("size"), _place(id_col, text_col).alias("place")),
                          run_dir(spark, "mix-sizes"))
    cuts = _cuts(rows, weights, budget, repeats)
    return rows.join(cuts, rows["source"].eqNullSafe(cuts["of"])).select(
        "id", "size", "source_size", "target", _times().alias("times"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                    repeats: int = REPEATS) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their columns, each as often as the mix takes it."""
    rows = docs.select("source", word_count("text").alias("size"), _place("doc_id", "text").alias("place"))
    cuts = _cuts(write_and_read(rows, run_dir(docs.sparkSession, "mix-sizes")), weights, budget, repeats)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("by"),
                      _place("doc_id", "text").alias("place"))
    names = [F.col(f"row.`{c}`") for c in docs.columns]
    return (row.join(cuts, row["by"].eqNullSafe(cuts["of"]))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), _times().cast("int")))).select(*names))


def _place(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(SEED), id_col, text_col)


def _times() -> Column:
    """Full rounds of the source's queue, and one more for places up to the cut."""
    return F.coalesce(F.col("cut.round") + (F.col("place") <= F.col("cut.place")).cast("int"), F.lit(0))


def _cuts(rows: DataFrame, weights: tuple[float, ...], budget: float, repeats: int) -> DataFrame:
    """Per source ``of``: ``source_size, target`` and ``cut``, the last round and place that the mix takes."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = write_and_read(source_targets(sizes, weights, budget, repeats).withColumnRenamed("source", "of"),
                             run_dir(rows.sparkSession, "mix-targets"))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    queued = with_total_before(rows.select("source", "size", "place"), "size", ["place"], ("source",))
    waiting = (queued.join(targets, queued["source"].eqNullSafe(targets["of"]))
               .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
               .withColumn("time", (F.col("round") * F.col("source_size") + F.col("before") + F.col("size") / 2)
                           / F.greatest("target", F.lit(1e-9)))
               .select("of", "size", "place", "round", "time"))
    order = [F.col("time"), F.col("of"), F.col("round"), F.col("place")]
    taken = (with_total_before(waiting, "size", order).where(F.col("before") + F.col("size") / 2 <= total)
             .groupBy("of").agg(F.max(F.struct("round", "place")).alias("cut")).withColumnRenamed("of", "_of"))
    return targets.join(taken, targets["of"].eqNullSafe(taken["_of"]), "left").drop("_of")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every stored document the mix takes, repeats counted."""
    return fair_mix(spark.read.parquet(table_path(data_dir, "documents"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
