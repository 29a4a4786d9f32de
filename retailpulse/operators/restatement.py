"""Monthly sales as they were known when: orders that arrive late restate a month that was closed before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_money, month_label, parse_timestamp
from .customers import valid_sales

MONTH, KNOWN = "order_year_month", "known_month"
VERSIONS = (
    "order_year_month string, known_month string, version int, new_orders bigint, new_sales decimal(18,2), total_sales decimal(18,2)"
)


def sales_by_arrival(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Valid orders and their sales per purchase month and the month in which they arrived.

    An order arrives with the earliest readable entry of its id in ``arrivals``. Without one, or with one before its
    purchase month, it counts as arrived in its purchase month.
    """
    read = arrivals.select("order_id", parse_timestamp("arrived_at").alias("at")).where("at is not null")
    first = read.groupBy("order_id").agg(month_label(F.min("at")).alias("arrived"))
    known = F.greatest(MONTH, "arrived")  # skips nulls
    # Added up per order first, where the facts already lie together by order: only sums of months move after that.
    orders = valid_sales(fact).groupBy("order_id", MONTH).agg(F.sum("order_revenue").alias("sales"))
    return (
        orders.join(first, "order_id", "left")
        .groupBy(MONTH, known.alias(KNOWN))
        .agg(F.count(F.lit(1)).alias("new_orders"), as_money(F.sum("sales")).alias("new_sales"))
    )


def next_versions(arrived: DataFrame, published: DataFrame, through: str | None = None) -> DataFrame:
    """Versions of monthly sales to publish after those in ``published``, for known months up to ``through``.

    There is a version for each month in which orders arrived. Published ones stay as they are: whatever turns up
    later for a month that is closed already comes with the first version after it. Both tables hold one row per
    pair of months.
    """
    counts = ("new_orders", "new_sales")
    known = arrived if through is None else arrived.where(F.col(KNOWN) <= through)
    closed = F.coalesce(published.select(F.max(KNOWN)).scalar(), F.lit(""))
    bounds = known.where(F.col(KNOWN) > closed).agg(F.min(KNOWN).alias("open"))
    counted = published.select(MONTH, KNOWN, *[(-F.col(c)).alias(c) for c in counts])
    cells = (
        known.unionByName(counted)
        .crossJoin(bounds)  # one row
        .groupBy(MONTH, F.greatest(KNOWN, "open").alias(KNOWN), "open")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .where("open is not null and (new_orders != 0 or new_sales != 0)")
    )
    before = published.groupBy(MONTH).agg(F.max("version").alias("version"), F.sum("new_sales").alias("total"))
    so_far = Window.partitionBy(MONTH).orderBy(KNOWN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.join(before, MONTH, "left").select(
        MONTH,
        KNOWN,
        (F.coalesce("version", F.lit(0)) + F.row_number().over(so_far)).cast("int").alias("version"),
        "new_orders",
        as_money(F.col("new_sales")).alias("new_sales"),
        as_money(F.coalesce("total", F.lit(0)) + F.sum("new_sales").over(so_far)).alias("total_sales"),
    )


def sales_as_known(versions: DataFrame, month: str) -> DataFrame:
    """Sales of each purchase month as they were known at the end of ``month`` (``yyyy-MM``)."""
    return versions.where(F.col(KNOWN) <= month).groupBy(MONTH).agg(F.max_by("total_sales", "version").alias("total_sales"))
