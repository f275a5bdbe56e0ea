"""Global ranks and running totals without funnelling data into one task.

A plain ``Window.orderBy`` without ``partitionBy`` moves every row into a single
task.  The helpers here keep the work spread out:

* :func:`global_rank` sorts with a range-partitioned ``orderBy``, counts rows per
  sorted partition, and adds each partition's offset (a table with one row per
  partition, broadcast) to the row's position inside its partition.
* :func:`running_totals` adds up equal values first, sorts what is left the same
  way, and adds the totals of a group's earlier partitions (a small table) to a
  running sum inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.session import cut_lineage


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order`` across the whole DataFrame.

    The sorted, partition-tagged rows are checkpointed once so the per-partition
    counts and the positions are read from the same materialised partitions.
    With ``limit`` only ranks up to it are kept.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    # Position inside the partition: the id's low 33 bits count rows in order.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(rank_col, F.col("_offset") + local + 1)
    if limit is not None:
        ranked = ranked.where(F.col(rank_col) <= limit)
    return ranked.drop("_part", "_mono", "_offset")


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str], suffix: str = "_below"
) -> DataFrame:
    """One row per group and distinct ``order_col`` value with, per value
    column, its sum at that value (``<col>``) and the sum over the group's
    smaller values (``<col><suffix>``).

    The values are dealt to as many tasks as the sort of their number needs, so
    neither a large group nor many groups end up in one task.
    """
    per_value = df.groupBy(*group_cols, order_col).agg(*[F.sum(v).alias(v) for v in value_cols])
    tagged = cut_lineage(per_value.orderBy(*group_cols, order_col).withColumn("_part", F.spark_partition_id()))
    # One row per group and partition that holds some of it.
    totals = tagged.groupBy(*group_cols, "_part").agg(*[F.sum(v).alias(f"_all_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_part", *[F.sum(f"_all_{v}").over(earlier).alias(f"_off_{v}") for v in value_cols])
    inside = Window.partitionBy(*group_cols, "_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select("*", *[F.sum(v).over(inside).alias(f"_in_{v}") for v in value_cols])
    return local.join(F.broadcast(offsets), [*group_cols, "_part"]).select(
        *group_cols,
        order_col,
        *value_cols,
        *[(F.coalesce(f"_off_{v}", F.lit(0)) + F.coalesce(f"_in_{v}", F.lit(0))).alias(f"{v}{suffix}") for v in value_cols],
    )
