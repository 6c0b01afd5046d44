"""Row numbering and top-k without funnelling a whole table through one task.

A window with ``orderBy`` and no ``partitionBy`` sorts every row in a single
task. ``number_rows`` instead range-partitions the rows on the sort key, writes
them so that every later step sees the same ranges, numbers them inside each
range, and adds the row count of all earlier ranges
(one small row per range, so broadcasting those offsets is bounded by the
number of partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.sources.scratch import written


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must be total (end with a unique key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(df.repartitionByRange(n, *order)
                     .withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; Spark keeps a k-row heap per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
