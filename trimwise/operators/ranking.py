"""Row numbers within groups that stay balanced when one group holds most of the rows.

``row_number`` over a window partitioned by the group puts a whole group into one task. Here the
rows are range-partitioned on (group, order) instead, so a large group is split across many
tasks; each task numbers its slice, and a small table of per-slice counts gives every slice the
offset of the slices before it. The offsets table has at most one row per (task, group) present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.session import cut_lineage


def running_total_in_groups(df: DataFrame, group: list[str], order: list[str], weight: str,
                            partitions: int | None = None) -> DataFrame:
    """``df`` with ``__running``: the sum of ``weight`` over the rows of the same group up to and
    including each row in ``order``, computed without putting a whole group in one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *group, *order).withColumn("__slice", F.spark_partition_id())
    local = Window.partitionBy("__slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = cut_lineage(sliced.withColumn("__local", F.sum(weight).over(local)))
    totals = numbered.groupBy("__slice", *group).agg(F.sum(weight).alias("__tot"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__slice", *group, F.coalesce(F.sum("__tot").over(before), F.lit(0)).alias("__off"))
    out = numbered.join(offsets, ["__slice", *group])
    return out.withColumn("__running", F.col("__off") + F.col("__local")).drop("__slice", "__local", "__off")


def rank_in_groups(df: DataFrame, group: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``__rank``: 1-based position of each row within its group by ``order``.

    ``order`` should make rows unique within a group, or tied rows are numbered arbitrarily.
    """
    ranked = running_total_in_groups(df.withColumn("__one", F.lit(1)), group, order, "__one", partitions)
    return ranked.withColumnRenamed("__running", "__rank").drop("__one")
