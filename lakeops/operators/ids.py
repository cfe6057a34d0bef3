"""Dense, repeatable row numbering without funnelling rows into one task.

A window with no partition would move every row into a single task. Instead
the rows are range-partitioned by the order keys (a distributed sort) and
checkpointed with their partition index, each partition counts its rows, and
the running total of those per-partition counts (one row per partition, so
its size is bounded by the partition count) gives every partition its
starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "id",
    start: int | Column = 0,
    step: int = 1,
) -> DataFrame:
    """Number rows ``start + step, start + 2*step, ...`` in ``order_by`` order.

    ``order_by`` should be a total order (add tie-breakers); rows that tie on
    every key receive consecutive ids in an arbitrary order. ``start`` may be a
    literal or a column from a one-row aggregate (e.g. the current maximum id).
    """
    cols = list(df.columns)
    # The sorted, tagged rows are checkpointed once: the partition sizes and the
    # numbering must see the same range partitioning, and two evaluations of a
    # range-partitioned sort may sample different bounds.
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_lk_part", F.spark_partition_id())
        .withColumn("_lk_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_lk_part").agg(
        F.count(F.lit(1)).alias("_lk_n"), F.min("_lk_mono").alias("_lk_first")
    )
    running = Window.orderBy("_lk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_lk_before", F.coalesce(F.sum("_lk_n").over(running), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ordered.join(F.broadcast(offsets), "_lk_part").withColumn(
        id_col,
        (start_col + (F.col("_lk_before") + (F.col("_lk_mono") - F.col("_lk_first")) + F.lit(1)) * F.lit(step)).cast(
            "bigint"
        ),
    )
    return numbered.select(id_col, *[c for c in cols if c != id_col])
