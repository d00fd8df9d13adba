"""Row numbers within groups that stay balanced when one group is huge.

``row_number() over (partition by g order by o)`` sends a whole group to one
task.  Here rows are range-partitioned on ``(g, o)`` instead, so even a single
group is spread over many slices in order.  Each slice numbers its own rows per
group; a small table with one count per (slice, group) gives each slice the
number of rows of that group in earlier slices.

The sliced rows are stored once.  Range boundaries come from a sample, so two
evaluations of the same plan may cut differently; everything that refers to a
slice must read the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgtrace.session import cut_lineage


def in_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """``df`` cut into ranges of ``order_cols``, stored, with the range number as ``_slice``."""
    return cut_lineage(df.repartitionByRange(*order_cols).withColumn("_slice", F.spark_partition_id()))


def group_ordinal(df: DataFrame, group_cols, order_cols, out_col: str = "ordinal") -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group in
    ``order_cols`` order (which should make the order total).  With no group
    columns this is a dense global ordinal, computed without a single-task
    sort."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    sliced = in_slices(df, *group_cols, *order_cols)
    w = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    local = sliced.withColumn("_local_n", F.row_number().over(w))
    counts = sliced.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.struct("_slice", *group_cols).alias("_at"),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, F.struct("_slice", *group_cols).eqNullSafe(F.col("_at")))
            .withColumn(out_col, F.col("_local_n") + F.col("_offset"))
            .drop("_slice", "_local_n", "_offset", "_at"))
