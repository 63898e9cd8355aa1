"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import run_dir
from reelrank.sources.store import write_and_read


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest reachable node.

    Alternates two steps until links stop changing: every node's larger neighbours move to its smallest
    neighbour, then its smaller ones do. The link count never grows and the number of steps is
    logarithmic in the longest path (Kiveris et al., 2014). Each step reads a stored table, so a lost
    executor costs one step.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    ends = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = write_and_read(links.where(F.col(a) != F.col(b)).select(*ends).distinct(), f"{folder}/0")
    before, step = None, 0
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
                                               .alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        step += 1
        links = write_and_read(small, f"{folder}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    heads = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(heads)
