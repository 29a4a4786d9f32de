"""Reports at the grain of order lines: revenue per line, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import as_money, money_or_zero
from .fulfilment import valid_orders
from .orders import clean_orders, order_revenue

#: Different lines of one order that a task puts in sequence.
LINES_IN_SEQUENCE = 10_000
#: Products of one order that a task pairs with as many others.
PRODUCTS_TO_PAIR = 500


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Category of each product: its English name, else its code, else ``unknown``."""
    named = products.select("product_id", "product_category_name").join(translation, "product_category_name", "left")
    return named.select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")).alias("category"),
    )


def order_line_facts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    config: AnalyticsConfig = DEFAULT_CONFIG,
    lines_in_sequence: int = LINES_IN_SEQUENCE,
) -> DataFrame:
    """One row per order line with its share of the order's revenue, so that lines add up to headline sales.

    Revenue is split in proportion to price plus freight, or in equal parts when these sum to 0.
    The lines of an order are put in sequence, and each gets the difference between the rounded
    revenue up to it and up to the line before. So no cent is lost and no line is a cent off its share.
    Equal lines are put in sequence as one, and a very large order in several parts, each of which starts from
    the sums of the parts before it.
    """
    line = ["order_id", "order_item_id", "product_id", "seller_id", "amount"]
    amount = (money_or_zero("price") + money_or_zero("freight_value")).alias("amount")
    different = items.select(*line[:-1], amount).groupBy(*line).agg(F.count(F.lit(1)).alias("copies"))
    revenue = order_revenue(items, payments).select("order_id", "order_revenue")
    valid = F.coalesce(F.col("order_status").isin(*config.valid_statuses), F.lit(False))
    bought = clean_orders(orders).groupBy("order_id").agg(
        F.min(F.struct("order_purchase_timestamp", valid.alias("is_valid_sale"))).alias("o")
    )
    sums = different.groupBy("order_id").agg(
        F.sum(F.col("amount") * F.col("copies")).alias("total"),
        F.sum("copies").alias("n_lines"),
        F.count(F.lit(1)).alias("n_different"),
    )
    whole = bought.join(revenue, "order_id").join(sums, "order_id").select(
        "order_id", "o.*", "order_revenue", "total", "n_lines",
        F.ceil(F.col("n_different") / lines_in_sequence).alias("parts"),
    )
    even = F.col("total") == 0
    weighed = (
        different.join(whole, "order_id")
        .withColumn("weight", F.when(even, F.lit(1)).otherwise(F.col("amount")))
        .withColumn("all", F.when(even, F.col("n_lines")).otherwise(F.col("total")))
        .withColumn("part", F.pmod(F.xxhash64(*line[1:]), "parts"))
    )
    # Only orders of several parts need the sums of the parts before.
    parts = weighed.where("parts > 1").groupBy("order_id", "part").agg(F.sum(F.col("weight") * F.col("copies")).alias("sum"))
    earlier = Window.partitionBy("order_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("order_id", "part", F.sum("sum").over(earlier).alias("start"))
    before = Window.partitionBy("order_id", "part").orderBy(*line[1:]).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,10)")
    placed = weighed.join(starts, ["order_id", "part"], "left").withColumn(
        "start", F.coalesce("start", zero) + F.coalesce(F.sum(F.col("weight") * F.col("copies")).over(before), zero)
    )
    each = placed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))

    def revenue_up_to(copy):
        reached = F.col("start") + F.col("weight") * copy
        share = F.col("order_revenue").cast("double") * reached.cast("double") / F.col("all").cast("double")
        return F.when(reached == F.col("all"), F.col("order_revenue")).otherwise(as_money(F.round(share, 2)))

    return each.join(product_categories(products, translation), "product_id", "left").select(
        *line[:-1],
        F.coalesce("category", F.lit("unknown")).alias("category"),
        "order_purchase_timestamp",
        "is_valid_sale",
        as_money(revenue_up_to(F.col("copy")) - revenue_up_to(F.col("copy") - 1)).alias("line_revenue"),
    )


def products_bought_together(
    orders: DataFrame,
    items: DataFrame,
    config: AnalyticsConfig = DEFAULT_CONFIG,
    products_to_pair: int = PRODUCTS_TO_PAIR,
) -> DataFrame:
    """Pairs of products that valid orders hold together, and how much more often than chance (``lift``).

    A pair is counted once per order. The products of a very large order are dealt into
    blocks, and each two blocks meet in a task of their own.
    """
    held = (
        items.where(F.col("product_id").isNotNull())
        .join(valid_orders(orders, config), "order_id", "left_semi")
        .select("order_id", "product_id")
        .distinct()
    )
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_orders = held.select(F.count_distinct("order_id")).scalar()
    several = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_products")).where("n_products > 1")
    dealt = held.join(several, "order_id").withColumn("blocks", F.ceil(F.col("n_products") / products_to_pair))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks")).select(
        "order_id", "product_id", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    meeting = dealt.select(
        "order_id", "product_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    a, b = meeting.alias("a"), meeting.alias("b")
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("order_id", "low", "high")]
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.block") != F.col("b.block"))
    pairs = (
        a.join(b, [*same_place, once, F.col("a.product_id") < F.col("b.product_id")])
        .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("n_together"))
    )
    count_of = lambda side: single.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.join(count_of("a"), "product_a").join(count_of("b"), "product_b").select(
        "product_a", "product_b", "n_together", "n_a", "n_b",
        (F.col("n_together").cast("double") * n_orders / expected).alias("lift"),
    )
