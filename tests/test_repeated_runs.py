"""Jobs run again on changed input, and reports on small made-up orders."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from retailpulse.functions.columns import parse_money, parse_timestamp
from retailpulse.operators import cohorts, fulfilment
from retailpulse.plans import jobs
from retailpulse.plans import queries as reports
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.sources.readers import RawTables, read_raw_tables


def _with_orders(spark, orders):
    given = read_raw_tables(spark, data_dir("sf0.001")).present()
    return OrderAnalytics(spark, RawTables({**given, "shop_orders": orders}))


def test_full_export_drops_months_that_are_gone(spark, scratch):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/shop_orders.parquet")
    jobs.partitioned_fact_export(_with_orders(spark, orders), scratch)
    fewer = orders.where(F.col("order_purchase_timestamp").startswith("2018-0"))
    months = [r.order_year_month for r in jobs.partitioned_fact_export(_with_orders(spark, fewer), scratch).collect()]
    assert months and all(m.startswith("2018-0") for m in months)


def test_input_replaced_in_place_is_noticed(spark, scratch):
    spark.range(5).selectExpr("cast(id as string) order_id").coalesce(1).write.parquet(f"{scratch}/t")
    run = OrderAnalytics(spark, RawTables({"shop_orders": spark.read.parquet(f"{scratch}/t")}, names=["shop_orders"]))
    before = jobs.input_fingerprint(run)
    assert jobs.input_fingerprint(run) == before
    path = run.tables.shop_orders.inputFiles()[0].removeprefix("file://")
    with open(path, "ab") as file:
        file.write(b" ")
    assert jobs.input_fingerprint(run) != before


def test_offset_without_buyers_has_rate_zero(spark):
    rows = [("2018-01", 0, 4, 4), ("2018-01", 2, 1, 4), ("2018-03", 0, 2, 2)]
    frame = spark.createDataFrame(rows, "cohort_month string, cohort_index int, n_customers long, cohort_size long")
    found = {r.cohort_index: r.retention_rate for r in cohorts.retention_curve(frame).collect()}
    assert found == {0: 1.0, 1: 0.0, 2: 0.25}


def test_text_ending_in_a_line_break_is_unreadable(spark):
    frame = spark.createDataFrame([("2018-01-01 00:00:00\n", "1.50\n")], "t string, m string")
    assert frame.select(parse_timestamp("t"), parse_money("m")).first() == (None, None)


def test_sellers_and_payments(spark):
    day = "2018-01-0{} 00:00:00".format
    orders = spark.createDataFrame(
        [("o1", "c", "delivered", day(1), None, day(3), None, None)] * 2
        + [("o2", "c", "shipped", day(1), None, None, None, None), ("o3", "c", "canceled", day(1), None, None, None, None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string,"
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    items = spark.createDataFrame(
        [("o1", "s", day(2), "1.50", "0.10"), ("o1", "s", day(3), "2.00", None), ("o2", "s", day(2), "x", "1"),
         ("o3", "s", day(2), "9", "9")],
        "order_id string, seller_id string, shipping_limit_date string, price string, freight_value string",
    )
    (seller,) = fulfilment.seller_performance(orders, items).collect()
    assert (seller.n_lines, seller.n_orders, float(seller.items_value), float(seller.freight_value)) == (3, 2, 3.5, 1.1)
    assert (seller.n_handovers, seller.n_late, seller.late_share) == (2, 1, pytest.approx(0.5))
    payments = spark.createDataFrame(
        [("o1", "card", 0, "3"), ("o1", "card", 1, "-1"), ("o2", "card", 7, "5"), ("o3", "card", 1, "9")],
        "order_id string, payment_type string, payment_installments int, payment_value string",
    )
    found = {r.installment_band: (r.n_payments, r.n_orders, float(r.amount)) for r in fulfilment.payment_mix(orders, payments).collect()}
    assert found == {"1": (2, 1, 2.0), "7-12": (1, 1, 5.0)}
