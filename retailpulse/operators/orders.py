"""Order-grain operators: clean orders, zip points, order revenue and the order fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import MONEY, as_money, money_or_zero, month_label, pad_zip, parse_timestamp
from .medians import exact_medians

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "order_status",
    "is_valid_sale",
    "order_purchase_timestamp",
    "order_year_month",
    "order_year",
    "order_month",
    "order_revenue",
    "n_items",
    "customer_city",
    "customer_state",
    "lat",
    "lng",
)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five order time texts; drop orders whose purchase time does not count.

    Ids and status pass through unchanged; repeated rows stay repeated.
    """
    parsed = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIME_COLUMNS],
    )
    return parsed.where(F.col("order_purchase_timestamp").isNotNull())


def cleaning_counts(orders: DataFrame) -> DataFrame:
    """One row: order rows read and rows dropped by :func:`clean_orders` (one column scanned)."""
    return orders.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count_if(parse_timestamp("order_purchase_timestamp").isNull()).cast("bigint").alias("rows_dropped"),
    )


def zip_centroids(geolocation: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One median point per padded zip prefix; latitude and longitude independently.

    Repeated points count every time. Medians are exact; a zip with very many
    points is handled by binned selection rather than one in-memory buffer
    (see :mod:`retailpulse.operators.medians`).
    """
    points = geolocation.select(
        pad_zip("geolocation_zip_code_prefix", config.zip_width).alias("zip"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    ).where(F.col("zip").isNotNull())
    # With an exchange of their own, the few zips are measured without the many points that they come from:
    # a join then broadcasts them, or splits busy zips over several tasks.
    return exact_medians(points, "zip", ["lat", "lng"]).hint("rebalance")


def known_zips(geolocation: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The zips that have a point, without the points."""
    zips = geolocation.select(pad_zip("geolocation_zip_code_prefix", config.zip_width).alias("zip"))
    return zips.where(F.col("zip").isNotNull()).distinct()


def revenue_components(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: paid and billed totals with payment and line counts.

    Both sides are aggregated to one row per order before the full outer join,
    so the join never fans out; unreadable money counts as 0.
    """
    billed = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(money_or_zero("price") + money_or_zero("freight_value")).alias("billed_total"),
            F.count(F.lit(1)).alias("n_items"),
        )
    )
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(money_or_zero("payment_value")).alias("paid_total"),
            F.count(F.lit(1)).alias("n_payments"),
        )
    )
    zero = F.lit(0).cast(MONEY)
    return billed.join(paid, "order_id", "full").select(
        "order_id",
        F.coalesce(as_money(F.col("paid_total")), zero).alias("paid_total"),
        F.coalesce(as_money(F.col("billed_total")), zero).alias("billed_total"),
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("bigint").alias("n_payments"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
    )


def preferred_total(paid: str, billed: str) -> Column:
    """The paid total when above 0, else the billed one."""
    return F.when(F.col(paid) > 0, F.col(paid)).otherwise(F.col(billed))


def order_revenue(items: DataFrame, payments: DataFrame) -> DataFrame:
    """One revenue figure per order: the paid total when above 0, else price plus freight."""
    comp = revenue_components(items, payments)
    return comp.select("order_id", preferred_total("paid_total", "billed_total").alias("order_revenue"), "n_items")


def account_places(customers: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Account rows with the padded zip used to look up a point."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        pad_zip("customer_zip_code_prefix", config.zip_width).alias("zip"),
        "customer_city",
        "customer_state",
    )


def build_fact_orders(
    orders_clean: DataFrame,
    customers: DataFrame,
    revenue: DataFrame,
    zips: DataFrame | None,
    config: AnalyticsConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Join clean orders with accounts, revenue and zip points into the order fact table.

    Every account row with the order's ``customer_id`` is attached (a repeated
    account multiplies the order); nothing is de-duplicated. The zip table is
    one row per zip; adaptive execution broadcasts it when its measured size
    is under the broadcast threshold and otherwise shuffles with skew splitting.
    Without ``zips``, the facts have no ``lat`` and ``lng``.
    """
    accounts = account_places(customers, config)
    fact = orders_clean.join(accounts, "customer_id", "left").join(revenue, "order_id", "left")
    if zips is not None:
        fact = fact.join(zips, "zip", "left")
    point = [] if zips is None else [F.col(c).cast("double").alias(c) for c in ("lat", "lng")]
    ts = F.col("order_purchase_timestamp")
    unknown = F.lit(config.unknown_place)
    return fact.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        F.coalesce(F.col("order_status").isin(*config.valid_statuses), F.lit(False)).alias("is_valid_sale"),
        ts.alias("order_purchase_timestamp"),
        month_label(ts).alias("order_year_month"),
        F.year(ts).alias("order_year"),
        F.month(ts).alias("order_month"),
        F.coalesce(F.col("order_revenue"), F.lit(0)).cast(MONEY).alias("order_revenue"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.col("customer_city"), unknown).alias("customer_city"),
        F.coalesce(F.col("customer_state"), unknown).alias("customer_state"),
        *point,
    )


def fact_orders_from_raw(tables, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The order fact table straight from the raw tables."""
    return build_fact_orders(
        clean_orders(tables.shop_orders),
        tables.shop_customers,
        order_revenue(tables.order_items, tables.order_payments),
        zip_centroids(tables.geolocation, config),
        config,
    )
