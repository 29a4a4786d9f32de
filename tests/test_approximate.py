"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from conftest import data_dir

from retailpulse.plans import queries as reports


def test_distinct_customers_per_month_within_bounds(spark):
    folder = data_dir("sf0.1")
    approx = {r.order_year_month: r.approx_customers for r in reports.approx_distinct_customers_monthly(spark, folder).collect()}
    exact = {r.order_year_month: r.active_customers for r in reports.monthly_active_customers(spark, folder).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n


def test_order_value_quantiles_are_group_values_near_their_positions(spark):
    folder = data_dir("odd")
    fact = reports.fact_orders(spark, folder).where("is_valid_sale").select("customer_state", "order_revenue").toPandas()
    got = reports.approx_order_value_quantiles(spark, folder).toPandas().set_index("customer_state")
    for state, grp in fact.groupby("customer_state"):
        values = sorted(float(v) for v in grp.order_revenue)
        n = len(values)
        row = got.loc[state]
        assert row.n_rows == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_zip_points_between_central_order_statistics(spark):
    folder = data_dir("sf0.01")
    exact = reports.zip_centroids(spark, folder).toPandas().set_index("zip")
    got = reports.approx_zip_centroids(spark, folder).toPandas().set_index("zip")
    geo = spark.read.parquet(f"{folder}/geolocation.parquet").toPandas()
    geo["zip"] = geo.geolocation_zip_code_prefix.map(lambda z: z if len(z) >= 5 else z.rjust(5, "0"))
    assert set(got.index) == set(exact.index)
    for z, grp in geo.groupby("zip"):
        n = len(grp)
        for col, out in (("geolocation_lat", "lat"), ("geolocation_lng", "lng")):
            if n < 50:
                assert got.loc[z, out] == exact.loc[z, out]
            else:
                s = sorted(grp[col])
                lo, hi = s[math.floor(0.49 * n)], s[math.ceil(0.51 * n) - 1]
                assert lo <= got.loc[z, out] <= hi


def test_approximate_scores_equal_exact_scores_on_small_inputs(spark):
    folder = data_dir("odd")
    exact = reports.rfm_scores(spark, folder).select("customer_unique_id", "R_score", "F_score", "M_score")
    approx = reports.approx_rfm_scores(spark, folder)
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, approx.collect()))


