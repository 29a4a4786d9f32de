"""Cross-report laws that hold on any input."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from retailpulse.plans import queries as reports


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_sales_laws(spark, folder):
    monthly = reports.monthly_sales(spark, folder).collect()
    funnel = reports.order_status_funnel(spark, folder).collect()
    fact = reports.fact_orders(spark, folder).where("is_valid_sale")
    total = fact.agg({"order_revenue": "sum"}).first()[0]
    assert sum(r.total_sales for r in monthly) == total
    assert sum(r.revenue for r in funnel if r.is_valid_sale) == total
    geo = {r.customer_state: r for r in reports.geo_sales(spark, folder).collect()}
    per_state = defaultdict(int)
    for r in reports.state_monthly_sales(spark, folder).collect():
        per_state[r.customer_state] += r.total_sales
    assert per_state == {s: r.total_sales for s, r in geo.items()}
    cities = defaultdict(int)
    for r in reports.state_city_sales(spark, folder).collect():
        cities[r.customer_state] += r.total_sales
    assert cities == per_state
    rollup = reports.sales_rollup(spark, folder).collect()
    assert {r.customer_state: (r.total_sales, r.total_orders) for r in rollup if r.level == "state"} == {
        s: (r.total_sales, r.total_orders) for s, r in geo.items()
    }
    assert [r.total_sales for r in rollup if r.level == "all"] == [total]


def test_customer_laws(spark, folder):
    customers = reports.dim_customers_rfm(spark, folder).collect()
    n = len(customers)
    for col in ("F_score", "M_score"):
        sizes = Counter(getattr(r, col) for r in customers)
        for b in range(2, 6):
            assert sizes[b] in ((n - 1) // 5, -(-(n - 1) // 5))
    check = reports.churn_check(spark, folder).first()
    assert check.churned_customers + check.active_customers == check.total_customers == n
    shares = [r.clv_share for r in reports.segment_clv(spark, folder).collect()]
    assert sum(shares) == pytest.approx(1.0)
    assert sum(r.n_customers for r in reports.segment_counts(spark, folder).collect()) == n
    assert sum(r.n_customers for r in reports.recency_frequency(spark, folder).collect()) == n
    assert sum(r.n_customers for r in reports.segment_migration(spark, folder).collect()) == n
    assert sum(r.new_customers for r in reports.monthly_active_customers(spark, folder).collect()) == n


def test_cohort_laws(spark, folder):
    sizes = {r.cohort_month: r.cohort_size for r in reports.cohort_retention(spark, folder).collect() if r.cohort_index == 0}
    churn = {r.cohort_month: r.n_customers for r in reports.churn_by_cohort(spark, folder).collect()}
    assert churn == sizes
    last = {}
    for r in sorted(reports.cumulative_retention(spark, folder).collect(), key=lambda r: (r.cohort_month, r.cohort_index)):
        assert r.n_retained >= last.get(r.cohort_month, 0)
        last[r.cohort_month] = r.n_retained
    matrix = reports.cohort_matrix(spark, folder).collect()
    assert all(r.m0 == 1.0 for r in matrix)
