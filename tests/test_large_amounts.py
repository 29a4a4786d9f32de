"""Absurd amounts, made up for the tests, stop no report and change no other order."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_worked_examples import raw

from retailpulse.operators import fulfilment, lines, orders, quality, sales
from retailpulse.plans import jobs
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.sources.readers import RawTables

ABSURD = ["9" * 16, "1" * 17, "1" * 19, "1" * 40, "-" + "1" * 17, "9" * 16 + ".999", "0" * 40 + "5.00"]


@pytest.fixture(scope="module")
def tables(spark):
    names = [f"o{i}" for i in range(len(ABSURD))]
    bought = [{"order_id": n, "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": "2018-01-05 10:00:00"}
              for n in [*names, "x", "y"]]
    line = lambda name, price: {"order_id": name, "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": price, "freight_value": "1.00"}
    return RawTables({
        "shop_orders": raw(spark, "shop_orders", *bought),
        "shop_customers": raw(spark, "shop_customers", {"customer_id": "c", "customer_unique_id": "u", "customer_state": "SP"}),
        "order_items": raw(spark, "order_items", *map(line, names, ABSURD), line("x", "2.00"), line("y", "4.00")),
        "order_payments": raw(spark, "order_payments", *[{"order_id": n, "payment_value": v} for n, v in zip(names, ABSURD)],
                              {"order_id": "x", "payment_value": "2.50"}),
        "geolocation": raw(spark, "geolocation"), "products": raw(spark, "products"), "category_translation": raw(spark, "category_translation"),
    })


def test_other_orders_keep_their_revenue(tables):
    found = {r.order_id: r.order_revenue for r in orders.order_revenue(tables.order_items, tables.order_payments).collect()}
    assert (found["x"], found["y"]) == (Decimal("2.50"), Decimal("5.00"))
    assert found["o0"] == Decimal("9" * 16)  # the largest whole amount that the column holds
    assert [found[f"o{i}"] for i in range(1, 7)] == [1, 1, 1, 1, Decimal("9999999999999999.99"), 5]


def test_no_report_stops(spark, tables, scratch):
    run = OrderAnalytics(spark, tables)
    assert jobs.run_order_analytics(run, f"{scratch}/reports").count() == 5
    assert jobs.export_tables(run, f"{scratch}/export").count() == 5
    assert jobs.refresh_dashboard_tables(run, f"{scratch}/dashboard").count() == 10
    t = tables
    for report in (
        sales.revenue_reconciliation(run.revenue_components),
        sales.category_sales(run.fact, t.order_items, t.products, t.category_translation),
        sales.repeated_row_impact(t.shop_orders, t.shop_customers, t.order_items, t.order_payments),
        sales.monthly_sales_growth(sales.monthly_sales(run.fact)),
        sales.sales_rollup(run.fact),
        sales.clv_deciles(run.customer_values),
        fulfilment.seller_performance(t.shop_orders, t.order_items),
        fulfilment.payment_mix(t.shop_orders, t.order_payments),
        lines.order_line_facts(t.shop_orders, t.order_items, t.order_payments, t.products, t.category_translation),
    ):
        assert report.collect()


def test_signs_are_read_from_the_text(spark, tables):
    amounts = ["-" + "1" * 25, "-0.00000000001", "-0.00", "0.00000000001", "1" * 25, "0", "-x"]
    items = raw(spark, "order_items", *[{"order_id": "x", "order_item_id": i, "price": a, "freight_value": "0"} for i, a in enumerate(amounts)])
    found = quality.validate_order_lines(items, tables.shop_orders).quarantined
    assert {r.order_item_id for r in found.where(F.col("reason") == "negative_amount").collect()} == {0, 1}
    paid = raw(spark, "order_payments", *[{"order_id": "x", "payment_sequential": i, "payment_type": "boleto", "payment_value": a}
                                         for i, a in enumerate(amounts)])
    found = quality.validate_payments(paid, tables.shop_orders).quarantined
    assert {r.payment_sequential for r in found.where(F.col("reason") == "non_positive_value").collect()} == {0, 1, 2, 5}
