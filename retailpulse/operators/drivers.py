"""Which traits of a first order go with customers coming back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import ntz_literal, whole_days
from ..plans.storage import materialize
from .customers import PERSON
from .lines import product_categories
from .orders import clean_orders


def first_orders(
    intervals: DataFrame, metrics: DataFrame, snapshot: dt.datetime, config: AnalyticsConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each person's first order and home region, and whether they bought again within the churn window.

    Only orders older than that window count, as later ones may still be followed by another. ``intervals`` comes from
    :func:`retailpulse.operators.customers.repeat_purchase_intervals`.
    """
    second = F.col("order_number") == 2
    firsts = intervals.where("order_number <= 2").groupBy(PERSON).agg(
        F.max(F.when(~second, F.col("order_id"))).alias("order_id"),
        F.min("order_purchase_timestamp").alias("bought"),
        F.coalesce(F.max(F.when(second, F.col("days_since_previous") <= config.churn_window_days)), F.lit(False)).alias("returned"),
    )
    old = whole_days(ntz_literal(snapshot), F.col("bought")) > config.churn_window_days
    return firsts.where(old).join(metrics.select(PERSON, "customer_state"), PERSON).drop("bought")


def churn_drivers(
    firsts: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    translation: DataFrame,
) -> DataFrame:
    """Return rate of persons by region, payment type, product category and delivery of their first order.

    ``firsts`` comes from :func:`first_orders`. A person counts once in each value that the order has, so one
    who paid in two ways is in both.
    """
    firsts = materialize(firsts)
    came, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = F.when(F.to_date(came) > F.to_date(promised), "late").when(came.isNotNull() & promised.isNotNull(), "on_time")
    values = {
        "payment_type": payments.select("order_id", F.col("payment_type").alias("value")),
        "category": items.select("order_id", "product_id")
        .join(product_categories(products, translation), "product_id", "left")
        .select("order_id", F.coalesce("category", F.lit("unknown")).alias("value")),
        "delivery": clean_orders(orders).select("order_id", F.when(F.col("order_status") == "delivered", late).alias("value")),
    }
    # The values of the orders that count, each once per order, before they meet the persons.
    counted = firsts.select("order_id").distinct()
    of_order = None
    for driver, rows in values.items():
        found = rows.join(counted, "order_id", "left_semi").where("value is not null").distinct()
        missing = F.lit("unknown" if driver == "delivery" else "none")
        part = firsts.join(found, "order_id", "left").select(
            F.lit(driver).alias("driver"), F.coalesce("value", missing).alias("value"), "returned"
        )
        of_order = part if of_order is None else of_order.unionByName(part)
    regions = firsts.select(F.lit("region").alias("driver"), F.col("customer_state").alias("value"), "returned")
    return regions.unionByName(of_order).groupBy("driver", "value").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if("returned").alias("n_returned"),
        F.avg(F.col("returned").cast("int")).alias("return_rate"),
    )
