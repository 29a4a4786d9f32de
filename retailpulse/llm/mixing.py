"""Mix document sources to target weights by repeating or thinning their documents.

Sizes are counted in words. Each source gets a target number of words from its
weight; its repetition rate is that target over its own size. A document is
taken ``floor(rate)`` times, plus once more with a probability equal to the
fraction, drawn from a hash of its id, so that reruns take the same copies.

Defined results: a null text has no words; documents without a source form a
source of their own; documents without an id draw by their size alone; rows that
repeat an id draw alike; an empty input, or one without words, takes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.plans.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float
) -> DataFrame:
    """Target words per source, from ``sizes`` with columns source and size.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``total_share`` times all words by weight. No target exceeds ``max_repeats``
    times its source; what it can't take is shared again among the rest. With
    sources sorted by how soon they fill up, a source is full exactly if its
    share of what the sources before it leave reaches its limit, so two running
    sums replace repeated sharing.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on: the windows below sort sources, not documents.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = per_source.select(
        "source",
        "source_size",
        F.element_at(cycle, (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("limit"),
    ).withColumn("fills_at", F.col("limit") / F.col("weight"))
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everyone = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * float(total_share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", left / weight_left).withColumn("full", F.col("fills_at") <= F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    return levels.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: bool = False,
) -> DataFrame:
    """Per document: ``id``, ``size``, its source's ``source_size`` and ``target``, and ``copies`` to take.

    With ``carry`` the document's own row comes along as struct ``row``.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        *([F.struct("*").alias("row")] if carry else []),
    )
    # Stored first: its measured size (a row per source) lets Spark send it to the documents instead of shuffling them.
    targets = materialize(source_targets(rows.select("source", "size"), weights, total_share, max_repeats))
    targets = targets.withColumnRenamed("source", "target_source")
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("id", "size"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return joined.select(
        "id", "source", "size", "source_size", "target", copies.alias("copies"), *(["row"] if carry else [])
    )


def mix_sources(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` says, in the columns of ``docs``."""
    planned = plan_mix(docs, weights, carry=True, **options)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
