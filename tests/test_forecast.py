"""Regional sales forecasts: better than the regional mean, and blind to what they forecast."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from retailpulse.operators.forecast import monthly_grid, sales_forecast_model
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.plans.storage import materialize

FIRST = "2018-08"


def error(pairs):
    return (sum((float(a) - float(b)) ** 2 for a, b in pairs) / len(pairs)) ** 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_regional_mean(spark, folder):
    fact = materialize(OrderAnalytics.from_folder(spark, data_dir(folder), points=False).fact)
    found = sales_forecast_model(fact, FIRST).collect()
    history = defaultdict(list)
    for r in monthly_grid(fact.where(F.col("order_year_month") < FIRST), 12 * 2018 + 6).collect():
        history[r.customer_state].append(float(r.sales))
    assert {len(months) for months in history.values()} == {23}
    assert len(found) == 3 * len(history) and all(r.predicted_sales >= 0 for r in found)
    mean = {region: sum(months) / len(months) for region, months in history.items()}
    learned, plain = error([(r.actual_sales, r.predicted_sales) for r in found]), error([(r.actual_sales, mean[r.customer_state]) for r in found])
    print(folder, learned, plain)
    assert learned <= plain


def test_later_orders_change_no_forecast(spark):
    fact = materialize(OrderAnalytics.from_folder(spark, data_dir("sf0.01"), points=False).fact)
    forecast = lambda frame: {(r.customer_state, r.order_year_month): r.predicted_sales for r in sales_forecast_model(frame, FIRST).collect()}
    later = F.col("order_year_month") >= FIRST
    changed = fact.withColumn("order_revenue", F.when(later, F.col("order_revenue") * 7).otherwise(F.col("order_revenue")).cast("decimal(18,2)"))
    plain = forecast(fact)
    assert forecast(changed) == plain == forecast(fact.where(~later))


def test_short_histories(spark):
    fact = materialize(OrderAnalytics.from_folder(spark, data_dir("sf0.001"), points=False).fact)
    early = sales_forecast_model(fact, "2016-11").collect()
    assert early and all(r.predicted_sales >= 0 for r in early)
    assert sales_forecast_model(fact, "2010-01").count() == sales_forecast_model(fact.where("false"), FIRST).count() == 0
