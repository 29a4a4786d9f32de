"""Sellers' and payments' share of valid orders, and how long deliveries take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import as_money, money_or_zero, month_label, parse_timestamp
from .orders import clean_orders


def valid_orders(orders: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per valid order with the time its carrier took it; repeated order rows count once."""
    valid = clean_orders(orders).where(F.col("order_status").isin(*config.valid_statuses))
    return valid.groupBy("order_id").agg(F.max("order_delivered_carrier_date").alias("handed_over"))


def seller_performance(orders: DataFrame, items: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per seller: lines, orders, sales and freight of valid orders, and the share of lines handed over late."""
    lines = items.join(valid_orders(orders, config), "order_id").select(
        "seller_id",
        "order_id",
        money_or_zero("price").alias("price"),
        money_or_zero("freight_value").alias("freight"),
        (F.col("handed_over") > parse_timestamp("shipping_limit_date")).alias("late"),
    )
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        as_money(F.sum("price")).alias("items_value"),
        as_money(F.sum("freight")).alias("freight_value"),
        F.count("late").alias("n_handovers"),
        F.count_if("late").alias("n_late"),
        F.avg(F.col("late").cast("int")).alias("late_share"),
    )


def payment_mix(orders: DataFrame, payments: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments, orders and amount of valid orders per payment type and instalment band."""
    count = F.col("payment_installments")
    band = F.when(count <= 1, "1").when(count <= 6, "2-6").when(count <= 12, "7-12").otherwise("13+")
    paid = payments.join(valid_orders(orders, config), "order_id", "left_semi")
    return paid.groupBy("payment_type", band.alias("installment_band")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct("order_id").alias("n_orders"),
        as_money(F.sum(money_or_zero("payment_value"))).alias("amount"),
    )


def _days(later: str, earlier: str) -> F.Column:
    """Whole 24-hour periods between two times, rounded down: an hour too early is -1."""
    seconds = F.timestamp_diff("SECOND", F.col(earlier), F.col(later))
    return F.floor(seconds / 86_400)


def delivery_delays(orders: DataFrame, customers: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region and purchase month: delivered orders, days taken and promised, and the share that came late.

    Repeated order rows count once, and an order whose account lies in several regions once in each.
    Days and shares cover the orders with both times readable. Late is a later calendar day than promised.
    """
    places = customers.select("customer_id", "customer_state").distinct()
    bought, came, promised = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    delivered = (
        clean_orders(orders)
        .where(F.col("order_status") == "delivered")
        .join(places, "customer_id", "left")
        .withColumn("customer_state", F.coalesce("customer_state", F.lit(config.unknown_place)))
        .groupBy("order_id", "customer_state")
        .agg(F.min(F.struct(bought, came, promised)).alias("o"))
        .select("customer_state", "o.*")
    )
    timed = F.col(came).isNotNull() & F.col(promised).isNotNull()
    late = F.to_date(came) > F.to_date(promised)
    return delivered.groupBy("customer_state", month_label(bought).alias("order_year_month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(timed).alias("n_timed"),
        F.avg(F.when(timed, _days(came, bought))).alias("avg_delivery_days"),
        F.avg(F.when(timed, _days(promised, bought))).alias("avg_promised_days"),
        F.count_if(late).alias("n_late"),
        F.avg(F.when(timed, late.cast("int"))).alias("late_share"),
    )
