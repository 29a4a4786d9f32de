"""Physical plans: no Python evaluation, no single-partition exchange in person-scale reports, pruned scans."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from retailpulse.operators import orders
from retailpulse.operators.orders import zip_centroids
from retailpulse.plans import queries as reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["fact_orders", "dim_customers_rfm", "cohort_retention", "geo_sales", "repeat_purchase_intervals", "validate_orders"]
)
def test_no_python_and_no_single_partition(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_order_scan_reads_only_needed_columns(spark):
    plan = reports.fact_orders(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line and "ReadSchema" in line]
    assert scan and "order_approved_at" not in scan[0] and "order_purchase_timestamp" in scan[0]


@pytest.mark.parametrize(
    "name",
    ["top_states", "kpi_summary", "kpi_cards", "churn_check", "recency_frequency", "churn_by_cohort", "monthly_sales"],
)
def test_reports_skip_scores_and_points_they_do_not_return(spark, monkeypatch, name):
    def unwanted(*args, **kwargs):
        raise AssertionError("computed for nothing")

    monkeypatch.setattr("retailpulse.operators.customers.rfm_scores", unwanted)
    monkeypatch.setattr("retailpulse.operators.orders.zip_centroids", unwanted)
    assert getattr(reports, name)(spark, data_dir("sf0.001")).count() > 0


@pytest.mark.parametrize(
    "name",
    ["zip_coverage", "referential_integrity", "category_sales", "refresh_dashboard_tables"
     ],
)
def test_jobs_without_coordinates_find_no_points(spark, monkeypatch, name):
    def unwanted(*args, **kwargs):
        raise AssertionError("computed for nothing")

    monkeypatch.setattr("retailpulse.operators.orders.zip_centroids", unwanted)
    assert getattr(reports, name)(spark, data_dir("sf0.001")).count() > 0


def test_clusters_need_no_scores(spark, monkeypatch):
    monkeypatch.setattr("retailpulse.operators.customers.rfm_scores", lambda *args, **kwargs: 1 / 0)
    assert reports.rfm_kmeans_segments(spark, data_dir("sf0.001")).count() > 0


def test_few_zips_with_many_points_are_broadcast(spark):
    """Otherwise the rows are dealt out by zip, and one task gets all rows of a busy one."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        points = spark.range(30_000).select(
            (F.col("id") % 3 + 10_000).cast("string").alias("geolocation_zip_code_prefix"),
            (F.col("id") / 7).alias("geolocation_lat"),
            (F.col("id") / 9).alias("geolocation_lng"),
        )
        rows = spark.range(20_000).select("id", (F.col("id") % 3 + 10_000).cast("string").alias("zip"))
        joined = rows.join(zip_centroids(points), "zip", "left")
        assert {r.lat is None for r in joined.collect()} == {False}
        final = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final
    finally:
        spark.conf.set(limit, before)


def test_rows_of_a_busy_zip_are_split_over_tasks(spark):
    """With too many zips to broadcast, rows are dealt out by zip, and no task may get all rows of a busy one."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
    }
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        points = spark.range(3_000).select(
            (F.col("id") % 300 + 10_000).cast("string").alias("geolocation_zip_code_prefix"),
            (F.col("id") / 7).alias("geolocation_lat"),
            (F.col("id") / 9).alias("geolocation_lng"),
        )
        rows = spark.range(0, 20_000, 1, 4).select("id", F.least(F.col("id") + 10_000, F.lit(10_007)).cast("string").alias("zip"))
        joined = rows.join(zip_centroids(points), "zip", "left")
        assert len({r.id for r in joined.collect() if r.lat is not None}) == 20_000
        final = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
