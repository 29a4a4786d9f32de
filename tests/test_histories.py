"""Month-end histories: published versions stay, later orders change nothing before them, and large months are split."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from retailpulse.operators import history
from retailpulse.operators.history import churn_history, segment_history
from retailpulse.operators.restatement import sales_as_known
from retailpulse.operators.sales import monthly_sales
from retailpulse.plans import jobs
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.plans.storage import materialize
from retailpulse.sources.readers import read_raw_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_closing_in_steps_gives_the_same_versions(spark, scratch):
    fact = materialize(OrderAnalytics.from_folder(spark, data_dir("sf0.01"), points=False).fact)
    arrivals = spark.read.parquet(f"{data_dir('sf0.01')}/order_arrivals.parquet")
    once = rows(jobs.restate_monthly_sales(fact, arrivals, f"{scratch}/once"))
    spring = jobs.restate_monthly_sales(fact, arrivals, f"{scratch}/steps", "2018-03")
    assert rows(spring) == [r for r in once if r[1] <= "2018-03"]
    again = jobs.restate_monthly_sales(fact, arrivals, f"{scratch}/steps", "2018-03")
    assert rows(again) == rows(spring)
    final = jobs.restate_monthly_sales(fact, arrivals, f"{scratch}/steps")
    assert rows(final) == once
    assert rows(sales_as_known(final, "2018-03")) == rows(sales_as_known(spring, "9999-12"))
    assert rows(sales_as_known(final, "9999-12")) == rows(monthly_sales(fact).select("order_year_month", "total_sales"))


def test_orders_found_after_their_month_was_closed(spark, scratch):
    """Made-up sales: an order bought and logged in January turns up only after January was closed."""
    schema = "order_id string, order_year_month string, order_revenue decimal(18,2), is_valid_sale boolean"
    log = spark.createDataFrame([("a", "2018-01-05 00:00:00"), ("b", "2018-01-06 00:00:00"), ("c", None)], "order_id string, arrived_at string")
    first = spark.createDataFrame([("a", "2018-01", 10, True)], "order_id string, order_year_month string, order_revenue int, is_valid_sale boolean")
    late = [("b", "2018-01", 5, True), ("c", "2018-02", 7, True), ("d", "2018-02", 9, False)]
    money = lambda df: df.withColumn("order_revenue", F.col("order_revenue").cast("decimal(18,2)"))
    jobs.restate_monthly_sales(money(first), log, scratch)
    second = money(first.union(spark.createDataFrame(late, first.schema)))
    assert second.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    found = [(r.order_year_month, r.known_month, r.version, r.new_orders, float(r.total_sales)) for r in jobs.restate_monthly_sales(second, log, scratch).collect()]
    assert sorted(found) == [("2018-01", "2018-01", 1, 1, 10.0), ("2018-01", "2018-02", 2, 1, 15.0), ("2018-02", "2018-02", 1, 1, 7.0)]


def test_segments_before_a_month_ignore_later_orders(spark):
    fact = materialize(OrderAnalytics.from_folder(spark, data_dir("sf0.01"), points=False).fact)

    def by_month(history, until):
        held = defaultdict(dict)
        months = [f"{y}-{m:02d}" for y in (2016, 2017, 2018) for m in range(1, 13)]
        for r in history.collect():
            for month in months:
                if r.valid_from <= month <= min(r.valid_to or until, until):
                    assert month not in held[r.customer_unique_id]
                    held[r.customer_unique_id][month] = r.RFM_segment
        return held

    whole = by_month(segment_history(fact), "2017-12")
    assert whole == by_month(segment_history(fact.where("order_year_month <= '2017-12'")), "2017-12")
    split = segment_history(fact, max_task_rows=5_000)  # each month in several ranges
    assert rows(split) == rows(segment_history(fact))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_churn_history_adds_up(spark, folder):
    t = read_raw_tables(spark, data_dir(folder))
    history = [r.asDict() for r in churn_history(t.shop_orders, t.shop_customers).orderBy("order_year_month").collect()]
    assert sum(r["won_back"] for r in history) > 0
    for before, now in zip(history, history[1:]):
        assert now["churned_customers"] == before["churned_customers"] + now["newly_churned"] - now["won_back"]
        assert now["n_customers"] >= before["n_customers"]
    earlier = churn_history(t.shop_orders.where("order_purchase_timestamp < '2018-02'"), t.shop_customers).orderBy("order_year_month")
    found = [r.asDict() for r in earlier.collect()]
    assert found == history[: len(found)] and len(found) < len(history)
    twice = churn_history(t.shop_orders.union(t.shop_orders), t.shop_customers.union(t.shop_customers)).orderBy("order_year_month")
    assert [r.asDict() for r in twice.collect()] == history


def test_no_purchases(spark, scratch):
    run = OrderAnalytics.from_folder(spark, data_dir("sf0.001"), points=False)
    t = run.tables
    nothing = run.fact.where("false")
    arrivals = spark.read.parquet(f"{data_dir('sf0.001')}/order_arrivals.parquet")
    assert churn_history(t.shop_orders.where("false"), t.shop_customers).count() == 0
    assert segment_history(nothing).count() == 0
    assert jobs.restate_monthly_sales(nothing, arrivals, scratch).count() == 0


def test_months_are_ranked_without_the_text_of_ids(spark, monkeypatch):
    """Every person has a row for each month end, so these rows hold numbers only."""
    seen = []
    number = history.number_within_groups
    monkeypatch.setattr(history, "number_within_groups", lambda df, group, *args: seen.append((group, dict(df.dtypes))) or number(df, group, *args))
    fact = OrderAnalytics.from_folder(spark, data_dir("sf0.001"), points=False).fact
    assert segment_history(fact).count() > 0
    months = [types for group, types in seen if group == history.MONTH]
    assert len(months) == 3 and not any("string" in types.values() for types in months)
