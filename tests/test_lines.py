"""Revenue per order line and products bought together, on real tables and on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from conftest import data_dir
from test_worked_examples import raw

from retailpulse.operators import lines, orders
from retailpulse.plans import queries as reports
from retailpulse.sources.readers import read_raw_tables


def order(name, status="delivered", bought="2018-01-05 10:00:00"):
    return {"order_id": name, "customer_id": "c", "order_status": status, "order_purchase_timestamp": bought}


def line(order_id, number, product, price, freight="0"):
    return {"order_id": order_id, "order_item_id": number, "product_id": product, "seller_id": "s", "price": price, "freight_value": freight}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lines_add_up_to_orders(spark, folder):
    t = read_raw_tables(spark, data_dir(folder))
    found = reports.order_line_facts(spark, data_dir(folder)).collect()
    bought = {r.order_id for r in orders.clean_orders(t.shop_orders).select("order_id").collect()}
    items = [r for r in t.order_items.collect() if r.order_id in bought]
    key = lambda r: (r.order_id, r.order_item_id, r.product_id, r.seller_id)
    assert sorted(map(key, found), key=repr) == sorted(map(key, items), key=repr)
    revenue = {r.order_id: r.order_revenue for r in orders.order_revenue(t.order_items, t.order_payments).collect()}
    total = defaultdict(Decimal)
    for r in found:
        total[r.order_id] += r.line_revenue
    assert total == {name: revenue[name] for name in total}


@pytest.mark.parametrize("in_sequence", [1, 3, 10_000])  # in very many parts, in some, and in one
def test_lines_get_their_share(spark, in_sequence):
    prices = ["1.00", "2.00", "0.01", "-3.00", "7.77", "n/a", "5.005"]
    bought = {"a": prices * 5, "even": ["0.00"] * 7, "negative": ["5.00", "-5.00", "0"], "one": ["9.99"], "billed": ["1.10", "2.20"]}
    items = [line(name, i % 4, "p", price, "0.10" if name == "a" else "0") for name, found in bought.items() for i, price in enumerate(found)]
    paid = {"a": "100.00", "even": "1.00", "negative": "0.02", "one": "3.33"}
    payments = [{"order_id": name, "payment_value": value} for name, value in paid.items()]
    rows = [order(name) for name in bought] + [order("a"), order("no lines")]
    found = lines.order_line_facts(
        raw(spark, "shop_orders", *rows), raw(spark, "order_items", *items, line("no order", 1, "p", "1")),
        raw(spark, "order_payments", *payments), raw(spark, "products"), raw(spark, "category_translation"),
        lines_in_sequence=in_sequence,
    ).collect()
    got = defaultdict(list)
    for r in found:
        assert (r.category, r.is_valid_sale) == ("unknown", True)
        got[r.order_id].append(r.line_revenue)
    assert set(got) == set(bought)
    number = lambda text: Decimal(0) if text == "n/a" else Decimal(text)
    for name, texts in bought.items():
        amounts = [number(text) + (Decimal("0.10") if name == "a" else 0) for text in texts]
        total, revenue = sum(amounts), Decimal(paid.get(name, "3.30"))
        shares = [revenue * amount / total if total else revenue / len(amounts) for amount in amounts]
        assert sum(got[name]) == revenue
        assert all(abs(x - y) <= Decimal("0.010001") for x, y in zip(sorted(got[name]), sorted(shares)))


@pytest.mark.parametrize("to_pair", [2, 500])  # the large order in blocks, and whole
def test_pairs_of_a_large_order(spark, to_pair):
    baskets = {"large": [f"p{i:02}" for i in range(30)], "two": ["p01", "p02", "p02"], "one": ["p01"]}
    items = [line(name, i, product, "1") for name, products in baskets.items() for i, product in enumerate(products)]
    rows = [order(name) for name in baskets] + [order("two"), order("gone", "canceled")]
    found = lines.products_bought_together(
        raw(spark, "shop_orders", *rows), raw(spark, "order_items", *items, line("gone", 1, "p01", "1"), line("gone", 2, "p03", "1")),
        products_to_pair=to_pair,
    ).collect()
    held = {p: sum(p in products for products in baskets.values()) for p in baskets["large"]}
    expected = dict.fromkeys(combinations(baskets["large"], 2), 1)
    expected["p01", "p02"] = 2
    assert {(r.product_a, r.product_b): r.n_together for r in found} == expected and len(found) == len(expected)
    assert all((r.n_a, r.n_b) == (held[r.product_a], held[r.product_b]) for r in found)
    assert all(r.lift == pytest.approx(r.n_together * 3 / (r.n_a * r.n_b)) for r in found)


def test_repeating_rows_leaves_net_sales(spark):
    from retailpulse.operators.sales import repeated_row_impact

    t = read_raw_tables(spark, data_dir("odd"))
    tables = [t.shop_orders, t.shop_customers, t.order_items, t.order_payments]
    net = lambda frames: {r.order_year_month: r.net_sales for r in repeated_row_impact(*frames).collect()}
    plain = net(tables)
    assert plain
    for i, table in enumerate(tables):
        assert net([*tables[:i], table.union(table.limit(500)), *tables[i + 1 :]]) == plain
    for r in repeated_row_impact(*tables).collect():
        assert r.reported_sales == r.net_sales + r.from_orders + r.from_amounts
