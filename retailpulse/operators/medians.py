"""Exact per-group medians that stay bounded when one group holds a large share of the rows.

Spark's exact ``median`` keeps every distinct value of a group in one buffer,
which is fine for groups of bounded size but not for a group holding a third
of a very large table. Groups are therefore split by size:

* groups with at most ``max_group_rows`` rows use ``median`` directly;
* larger groups are cut into value bins at approximate quantiles of the group
  (a fixed-size sketch per group), rows are counted per bin, the bins holding
  the two middle ranks are found from cumulative counts over the (few) bins of
  the group, and only the distinct values of those bins, with their counts,
  are ranked exactly.

Both paths give the interpolated median ``0.5 * lo + 0.5 * hi`` of the two
middle values (the same value twice for odd counts), the form Spark's own
``median`` uses, so results do not depend on which path a group takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_GROUP_ROWS = 1_000_000
BINS = 128


def _bin_of(bounds: Column, v: Column, n: int) -> Column:
    """Number of bin edges strictly below ``v`` (binary search over a sorted array of ``n`` edges)."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(v > F.element_at(bounds, mid + 1), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, n)


def _large_group_medians(rows: DataFrame, key: str, bins: int) -> DataFrame:
    """Exact medians of ``v`` for groups of ``rows`` (key, v), via value bins."""
    qs = [i / bins for i in range(1, bins)]
    edges = rows.groupBy(key).agg(F.percentile_approx("v", qs, 10 * bins).alias("edges"))
    binned = rows.join(edges, key).select(key, "v", _bin_of(F.col("edges"), F.col("v"), bins - 1).alias("bin"))
    per_bin = binned.groupBy(key, "bin").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy("bin")
    cum = per_bin.select(
        key,
        "bin",
        F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.sum("c").over(Window.partitionBy(key)).alias("n"),
    )
    lo_rank = F.floor((F.col("n") - 1) / 2) + 1
    hi_rank = F.floor(F.col("n") / 2) + 1
    holds_lo = (F.col("before") < lo_rank) & (lo_rank <= F.col("upto"))
    holds_hi = (F.col("before") < hi_rank) & (hi_rank <= F.col("upto"))
    target = cum.where(holds_lo | holds_hi).select(key, "bin", "before", "n")
    # Inside the chosen bins, rank distinct values with their counts, so repeated
    # values never crowd one task.
    values = binned.join(target, [key, "bin"]).groupBy(key, "bin", "v", "before", "n").agg(
        F.count(F.lit(1)).alias("c")
    )
    wv = Window.partitionBy(key, "bin").orderBy("v")
    spans = values.select(
        key,
        "v",
        "n",
        (F.col("before") + F.coalesce(F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias(
            "before"
        ),
        (F.col("before") + F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("upto"),
    )
    two = spans.groupBy(key).agg(
        F.max(F.when(holds_lo, F.col("v"))).alias("lo"), F.max(F.when(holds_hi, F.col("v"))).alias("hi")
    )
    return two.select(key, (F.col("lo") * F.lit(0.5) + F.col("hi") * F.lit(0.5)).alias("median"))


def exact_medians(
    df: DataFrame, key: str, cols: list[str], max_group_rows: int = MAX_GROUP_ROWS, bins: int = BINS
) -> DataFrame:
    """One row per ``key`` with the exact median of each column in ``cols`` (nulls ignored).

    One small aggregation first measures the largest group; only when some
    group exceeds ``max_group_rows`` is the binned path planned for it.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0]
    plain = df.groupBy(key).agg(*[F.median(c).cast("double").alias(c) for c in cols])
    if largest is None or largest <= max_group_rows:
        return plain
    small_keys = sizes.where(F.col("_n") <= max_group_rows).select(key)
    large_keys = sizes.where(F.col("_n") > max_group_rows).select(key)
    small = df.join(small_keys, key, "left_semi").groupBy(key).agg(*[F.median(c).alias(c) for c in cols])
    large_rows = df.join(large_keys, key, "left_semi")
    large = None
    for c in cols:
        med = _large_group_medians(
            large_rows.select(key, F.col(c).cast("double").alias("v")).where(F.col("v").isNotNull()), key, bins
        ).withColumnRenamed("median", c)
        large = med if large is None else large.join(med, key, "full")
    large = large_keys.join(large, key, "left").select(key, *cols)
    return small.select(key, *[F.col(c).cast("double") for c in cols]).unionByName(
        large.select(key, *[F.col(c).cast("double") for c in cols])
    )
