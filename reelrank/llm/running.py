"""Running totals over a whole table in a global order, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import run_dir
from reelrank.sources.store import write_and_read


def with_total_before(df: DataFrame, value: str, order: list[str | Column], groups: tuple[str, ...] = (),
                      name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same group, 0 for the first.

    Rows are range-partitioned by group and order, so a group of any size spreads over many tasks. Each part
    is summed alone, and the few part totals say what lies before each part. The partitioned rows are stored
    first: a task that runs again then finds the same parts. Rows equal in order and group take any order.
    """
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    parts = write_and_read(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()),
                           run_dir(df.sparkSession, "running-totals"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (parts.groupBy("_part", *groups).agg(F.sum(value).alias("_sum"))
             .withColumn("_base", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    inside = (Window.partitionBy("_part", *groups).orderBy(*[k for k in keys[len(groups):]])
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = parts.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = rows.alias("_r").join(bases.alias("_b"), [F.col(f"_r.{c}").eqNullSafe(F.col(f"_b.{c}"))
                                                       for c in ("_part", *groups)])
    return joined.select(*[F.col(f"_r.`{c}`") for c in df.columns if c != name],
                         (F.col(f"_r.{name}") + F.col("_b._base")).alias(name))
