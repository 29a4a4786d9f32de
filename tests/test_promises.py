"""Promised delivery times: nine in ten orders keep them, and nothing that happened later is used."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from retailpulse.operators.promises import delivery_promise_model, known_at_purchase
from retailpulse.sources.readers import read_raw_tables

CUTOFF = dt.datetime(2018, 4, 1)


def inputs(spark, folder):
    t = read_raw_tables(spark, data_dir(folder))
    return t.shop_orders, t.shop_customers, t.order_items, t.products


def loss(actual, promised):
    return float(np.mean(np.where(actual > promised, 0.9 * (actual - promised), 0.1 * (promised - actual))))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_nine_in_ten_promises_are_kept(spark, folder):
    tables = inputs(spark, folder)
    found = delivery_promise_model(*tables, CUTOFF).toPandas()
    assert found.order_id.is_unique and (found.promised_days >= 0).all()
    everything = known_at_purchase(*tables).toPandas()
    assert len(found) == (everything.bought >= CUTOFF).sum()
    timed = found[found.actual_days.notna()]
    before = everything[everything.actual_days.notna() & (everything.bought + everything.actual_days * dt.timedelta(days=1) < CUTOFF)]
    plain = loss(timed.actual_days.values, np.full(len(timed), before.actual_days.quantile(0.9)))
    if min(len(before), len(timed)) >= 1000:
        assert 0.86 <= (timed.actual_days <= timed.promised_days).mean() <= 0.94
        assert loss(timed.actual_days.values, timed.promised_days.values) <= 1.05 * plain


def test_slow_regions_are_promised_more(spark):
    """Made-up orders: region ``far`` takes 20 to 30 days, region ``near`` 2 to 3."""
    orders, customers = [], []
    for i in range(600):
        bought = dt.datetime(2018, 1, 1) + dt.timedelta(hours=5 * i)
        days = (20 if i % 2 else 2) * (1 + (i // 2 % 11) / 20)
        customers.append((f"c{i}", f"p{i}", "1", "x", "far" if i % 2 else "near"))
        orders.append((f"o{i}", f"c{i}", "delivered", str(bought), None, None, str(bought + dt.timedelta(seconds=int(days * 86400))), None))
    _, _, items, products = inputs(spark, "sf0.001")
    t = read_raw_tables(spark, data_dir("sf0.001"))
    made = spark.createDataFrame(orders, t.shop_orders.schema), spark.createDataFrame(customers, t.shop_customers.schema)
    found = delivery_promise_model(*made, items, products, CUTOFF).toPandas()
    far = found.order_id.str[1:].astype(int) % 2 == 1
    assert found[far].promised_days.min() > 2 * found[~far].promised_days.max()


def test_later_events_change_no_promise(spark):
    orders, *others = inputs(spark, "sf0.01")
    promises = lambda rows: {r.order_id: round(r.promised_days, 6) for r in delivery_promise_model(rows, *others, CUTOFF).collect()}
    came = F.col("order_delivered_customer_date")
    changed = orders.withColumn("order_delivered_customer_date", F.when(came < "2018-04-01", came).otherwise("2019-12-31 00:00:00"))
    new = F.col("order_purchase_timestamp") >= "2018-04-01"
    changed = changed.withColumn("order_status", F.when(new, "created").otherwise(F.col("order_status")))
    assert promises(orders) == promises(changed)


def test_nobody_to_learn_from(spark):
    orders, *others = inputs(spark, "sf0.001")
    assert delivery_promise_model(orders, *others, dt.datetime(2010, 1, 1)).where("promised_days >= 0").count() > 0
    assert delivery_promise_model(orders.where("false"), *others, CUTOFF).count() == 0
