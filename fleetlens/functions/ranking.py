"""Ranking within groups without putting a whole group into one task.

``row_number()`` over a window partitioned by a cluster puts all of that
cluster's rows into one task. ``rank_within`` gives the same numbers but
range-partitions the rows by (group, order) first: each partition ranks its
slice, and the slice offsets come from a small table of per-partition
counts (one row per partition and group), so a group holding a large share
of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, groups: list[str], order: list[str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row in its group by ``order``.

    ``order`` must make rows unique within a group, as for ``row_number``.
    The range-partitioned copy is checkpointed so its partition numbers do
    not change between the two uses below.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n, *groups, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = sliced.groupBy(*groups, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy("_part", *groups).orderBy(*order)
    return (sliced.join(offsets, on=[*groups, "_part"])
            .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("int"))
            .drop("_part", "_offset"))
