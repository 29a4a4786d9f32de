"""Numbering rows within groups in order, with the previous row's value, under any skew.

``row_number`` and ``lag`` over ``Window.partitionBy(group)`` put a whole group in
one task. Here Spark first range-partitions the rows by ``(group, order...)``, so a
group holding a large share of the rows spans several ranges, and stores them with
their range. Per (range, group) a small aggregate gives the row count and the last
order key; a window over each group's ranges turns them into the group's offset and
previous value at the start of each range. The final window runs per (range, group),
whose size is bounded by the range size.

When all rows fit one task's bound, a single range is used and this is the
plain partitioned window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.storage import materialize


def number_within_groups(
    df: DataFrame,
    group: str,
    order: list[str],
    carry: str,
    max_task_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``seq`` (1-based position in the group by ``order``) and ``prev_<carry>``.

    ``order`` must make rows unique within a group; ``carry`` is the column whose
    previous-row value is wanted (null for the first row of a group).
    """
    ranges = max(1, math.ceil(df.count() / max_task_rows))
    if ranges == 1:
        w = Window.partitionBy(group).orderBy(*order)
        return df.withColumn("seq", F.row_number().over(w)).withColumn(f"prev_{carry}", F.lag(carry).over(w))
    # Stored, because a range's number is only known where the rows were partitioned.
    ranged = materialize(df.repartitionByRange(ranges, group, *order).withColumn("_range", F.spark_partition_id()))
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(carry).alias("_carry")))
    per = ranged.groupBy("_range", group).agg(F.count(F.lit(1)).alias("_c"), last.alias("_last"))
    wg = Window.partitionBy(group).orderBy("_range")
    starts = per.select(
        "_range",
        group,
        F.coalesce(F.sum("_c").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag(F.col("_last._carry")).over(wg).alias("_prev_start"),
    )
    w = Window.partitionBy("_range", group).orderBy(*order)
    return (
        ranged.join(starts, ["_range", group])
        .withColumn("seq", F.col("_offset") + F.row_number().over(w))
        .withColumn(f"prev_{carry}", F.coalesce(F.lag(carry).over(w), F.col("_prev_start")))
        .drop("_range", "_offset", "_prev_start")
    )
