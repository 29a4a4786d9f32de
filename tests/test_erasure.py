"""Erased persons are gone from every table, and nothing else is."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from retailpulse.plans import jobs
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.plans.erasure import erase_persons, read_erased
from retailpulse.sources.readers import RawTables, read_raw_tables

RAW = ("shop_customers", "shop_orders", "order_items", "order_payments")


def test_persons_are_erased_from_all_tables(spark, scratch):
    tables = read_raw_tables(spark, data_dir("odd"))
    wanted = tables.shop_customers.where(F.col("customer_unique_id").rlike("[05]$")).select("customer_unique_id", F.lit(1).alias("customer_id"))
    counts = {r.table_name: r for r in erase_persons(tables, wanted, scratch).collect()}
    persons = {r[0] for r in wanted.collect()}
    rows = {name: getattr(tables, name).collect() for name in RAW}
    accounts = {r.customer_id for r in rows["shop_customers"] if r.customer_unique_id in persons}
    orders = {r.order_id for r in rows["shop_orders"] if r.customer_id in accounts}
    assert accounts and orders
    kept = {name: Counter(r for r in found if getattr(r, "customer_id", None) not in accounts
                          and (name in ("shop_customers", "shop_orders") or r.order_id not in orders)) for name, found in rows.items()}
    for name in RAW:
        stored = read_erased(spark, scratch, name)
        assert Counter(stored.collect()) == kept[name] and stored.schema == getattr(tables, name).schema
        assert (counts[name].n_read, counts[name].n_kept) == (len(rows[name]), kept[name].total())
        assert counts[name].n_removed == counts[name].n_read - counts[name].n_kept > 0

    left = RawTables({name: read_erased(spark, scratch, name) for name in RAW}, geolocation=tables.geolocation)
    for name, df in jobs.report_tables(OrderAnalytics(spark, left)).items():
        report = read_erased(spark, scratch, name)
        assert report.count() == df.count()
        if "customer_unique_id" in report.columns:
            assert not persons & {r.customer_unique_id for r in report.select("customer_unique_id").collect()}

    again = erase_persons(left, wanted, scratch).collect()  # reads what the first run wrote
    assert {r.table_name: (r.n_removed, r.n_kept) for r in again} == {name: (0, kept[name].total()) for name in RAW}


def test_a_stopped_erasure_leaves_the_version_before(spark, scratch, monkeypatch):
    tables = read_raw_tables(spark, data_dir("sf0.001"))
    nobody = spark.createDataFrame([("nobody",)], "customer_unique_id string")
    with pytest.raises(FileNotFoundError):
        read_erased(spark, scratch, "shop_orders")
    erase_persons(tables, nobody, scratch)
    before = read_erased(spark, scratch, "shop_orders").count()
    monkeypatch.setattr(jobs, "run_order_analytics", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erase_persons(tables, tables.shop_customers, scratch)
    assert read_erased(spark, scratch, "shop_orders").count() == before == tables.shop_orders.count()
