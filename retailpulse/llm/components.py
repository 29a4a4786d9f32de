"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.plans.storage import materialize


def _is_done(links: DataFrame) -> bool:
    """Whether every node hangs directly under one node that hangs under none."""
    nodes = links.select(F.col("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("root", F.lit(0), F.lit(1))
    )
    found = nodes.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return found.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``root``, for all but the roots.

    ``links`` has columns ``a`` and ``b``. Each round hangs the larger neighbours of every
    node under its smallest neighbour, then the smaller ones likewise (alternating stars),
    until each component is one star. A round only ever holds a row per link, and is stored.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while not _is_done(stars):
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "root")
        large = materialize(large.distinct())
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node")
        stars = materialize(
            small.where("root <> least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(smallest.select("node", "least"))
            .distinct()
        )
    return stars
