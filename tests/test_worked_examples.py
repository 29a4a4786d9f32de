"""Small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retailpulse.config import UNKNOWN_PLACE
from retailpulse.operators import cohorts, customers, fulfilment, orders, quality, sales
from retailpulse.sources.readers import RawTables
from retailpulse.sources.schemas import RAW_SCHEMAS
from retailpulse.sources.writers import read_csv_folder, write_csv_folder


def raw(spark, table, *rows):
    """Rows of a raw table; columns that a row leaves out are null."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_parts_of_cents_count_until_the_sum(spark):
    pay = [{"order_id": "a", "payment_value": "1.005"}] * 2
    got = orders.order_revenue(raw(spark, "order_items"), raw(spark, "order_payments", *pay)).collect()
    assert [tuple(r) for r in got] == [("a", Decimal("2.01"), 0)]


def test_small_amounts_keep_their_sign_and_long_ones_are_readable(spark):
    lines = raw(
        spark, "order_items",
        {"order_id": "a", "price": "-0.004", "freight_value": "0"},
        {"order_id": "b", "price": "1" * 40, "freight_value": "0"},
    )
    found = quality.validate_order_lines(lines, raw(spark, "shop_orders", {"order_id": "a"}, {"order_id": "b"}))
    assert [(r.order_id, r.reason) for r in found.quarantined.collect()] == [("a", "negative_amount")]
    paid = raw(spark, "order_payments", {"order_id": "a", "payment_type": "boleto", "payment_value": "0.004"})
    assert quality.validate_payments(paid, raw(spark, "shop_orders", {"order_id": "a"})).quarantined.count() == 0


def test_an_empty_table_has_a_profile(spark):
    got = quality.column_profile({"order_payments": raw(spark, "order_payments")}).collect()
    assert {r.column_name for r in got} == set(RAW_SCHEMAS["order_payments"].names)
    assert {(r.n_rows, r.n_nulls, r.n_distinct) for r in got} == {(0, 0, 0)}


def test_text_survives_a_csv_folder(spark, scratch):
    texts = ["two\nlines", "", None, 'a "quoted" word', " spaces ", "a,b", "back\\slash"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    assert write_csv_folder(df, f"{scratch}/t") == len(texts)
    assert dict(read_csv_folder(spark, f"{scratch}/t", df.schema).collect()) == dict(enumerate(texts))


def test_metrics_are_written_without_exponent(spark, scratch):
    df = spark.createDataFrame([("total_sales", 15738592.37), ("total_orders", 2e7), ("churn_rate", 0.5871)], "metric string, value double")
    write_csv_folder(df, f"{scratch}/k")
    lines = {r.value for r in spark.read.text(f"{scratch}/k").collect()}
    assert lines == {"metric,value", "total_sales,15738592.37", "total_orders,20000000", "churn_rate,0.5871"}


def test_delivery_delays(spark):
    def order(name, bought, came, promised):
        return {
            "order_id": name, "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": bought,
            "order_delivered_customer_date": came, "order_estimated_delivery_date": promised,
        }

    rows = [
        order("on time", "2018-01-01 10:00:00", "2018-01-05 23:00:00", "2018-01-05 00:00:00"),  # 4 and 3 days
        order("late", "2018-01-01 10:00:00", "2018-01-03 09:00:00", "2018-01-02 10:00:00"),  # 1 and 1
        order("early", "2018-01-01 10:00:00", "2018-01-01 09:00:00", "2018-01-02 10:00:00"),  # -1 and 1
        order("unknown", "2018-01-01 10:00:00", None, "2018-01-02 10:00:00"),
    ]
    accounts = raw(spark, "shop_customers", {"customer_id": "c", "customer_state": "SP"})
    (got,) = fulfilment.delivery_delays(raw(spark, "shop_orders", *rows, rows[0]), accounts).collect()
    assert tuple(got) == ("SP", "2018-01", 4, 3, pytest.approx(4 / 3), pytest.approx(5 / 3), 1, pytest.approx(1 / 3))


def test_repurchase_curve(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    rows = [("p", day(1), None), ("p", day(3), 2), ("q", day(4), None)]  # p waits 7 days, q 6
    intervals = spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz, days_since_previous int")
    got = sorted(tuple(r) for r in customers.repurchase_curve(intervals, day(10)).collect())
    assert got == [(2, 3, 1, 0, pytest.approx(2 / 3)), (6, 2, 0, 1, pytest.approx(2 / 3)), (7, 1, 0, 1, pytest.approx(2 / 3))]


def test_category_sales(spark):
    fact = spark.createDataFrame([("o1", True), ("o1", True), ("o2", True), ("o3", False)], "order_id string, is_valid_sale boolean")
    lines = raw(
        spark, "order_items",
        {"order_id": "o1", "product_id": "toy", "price": "10.00", "freight_value": "1.50"},
        {"order_id": "o1", "product_id": "toy", "price": "5.00"},
        {"order_id": "o2", "product_id": "odd", "price": "n/a", "freight_value": "2.00"},
        {"order_id": "o2", "product_id": "gone", "price": "3.00", "freight_value": "0"},
        {"order_id": "o3", "product_id": "toy", "price": "99.00", "freight_value": "9.00"},
    )
    products = raw(
        spark, "products",
        {"product_id": "toy", "product_category_name": "brinquedos"}, {"product_id": "odd", "product_category_name": "outros"},
    )
    names = raw(spark, "category_translation", {"product_category_name": "brinquedos", "product_category_name_english": "toys"})
    got = {r.category: (r.n_lines, r.n_orders, float(r.items_value), float(r.freight_value))
           for r in sales.category_sales(fact, lines, products, names).collect()}
    assert got == {"toys": (2, 1, 15.0, 1.5), "outros": (1, 1, 0.0, 2.0), "unknown": (1, 1, 3.0, 0.0)}


def test_person_accounts(spark):
    account = lambda person, name, state: {"customer_unique_id": person, "customer_id": name, "customer_state": state}
    accounts = raw(
        spark, "shop_customers",
        account("p", "c1", "SP"), account("p", "c1", "SP"), account("p", "c2", "RJ"), account("q", "c3", None),
    )
    bought = spark.createDataFrame([("c1", "o1"), ("c1", "o1"), ("c2", "o2"), ("c9", "o3")], "customer_id string, order_id string")
    got = {tuple(r) for r in quality.person_accounts(accounts, bought).collect()}
    assert got == {("p", 2, 2, 2), ("q", 1, 0, 0)}


def test_zip_coverage(spark):
    account = lambda name, state, zip_: {"customer_id": name, "customer_state": state, "customer_zip_code_prefix": zip_}
    accounts = raw(
        spark, "shop_customers",
        account("c1", "SP", "7197"), account("c1", "SP", "99999"), account("c2", "SP", "99999"), account("c3", None, None),
    )
    zips = spark.createDataFrame([("07197",)], "zip string")
    got = {tuple(r) for r in quality.zip_coverage(accounts, zips).collect()}
    assert got == {("SP", 2, 1, 1, 0.5), (UNKNOWN_PLACE, 1, 0, 1, 0.0)}


def test_referential_integrity(spark):
    order = lambda name, account: {"order_id": name, "customer_id": account}
    tables = RawTables({
        "shop_customers": raw(spark, "shop_customers", {"customer_id": "c", "customer_zip_code_prefix": "7197"}),
        "shop_orders": raw(spark, "shop_orders", order("o1", "c"), order("o2", "x"), order("o3", "x"), order("o4", None)),
        "order_items": raw(
            spark, "order_items",
            {"order_id": "o1", "product_id": "p"}, {"order_id": "y", "product_id": "p"}, {"order_id": "z"},
        ),
        "order_payments": raw(spark, "order_payments", {"order_id": "y"}, {"order_id": "y"}),
    })
    found = quality.referential_integrity(tables, spark.createDataFrame([("07197",)], "zip string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "orders_to_customers": (3, 2, 1),
        "items_to_orders": (3, 2, 2),
        "payments_to_orders": (2, 2, 1),
        "items_to_products": (2, 2, 1),
        "customers_to_geolocation": (1, 0, 0),
        "products_to_translation": (0, 0, 0),
    }


def test_cumulative_retention(spark):
    bought = [("a", 1), ("a", 3), ("b", 1), ("b", 2), ("b", 3), ("c", 1), ("d", 3)]  # person and month
    fact = spark.createDataFrame(
        [(person, dt.datetime(2018, month, 5), True) for person, month in bought],
        "customer_unique_id string, order_purchase_timestamp timestamp_ntz, is_valid_sale boolean",
    )
    got = sorted(tuple(r) for r in cohorts.cumulative_retention(fact).collect())
    assert got == [("2018-01", 1, 1, 3, 0.3333), ("2018-01", 2, 2, 3, 0.6667)]
