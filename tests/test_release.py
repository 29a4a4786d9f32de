"""Report tables are released only if they agree, and what was released before stays."""

from __future__ import annotations

import pytest
from conftest import data_dir

from retailpulse.plans import jobs
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.plans.release import read_released, release_report_tables
from retailpulse.sources.writers import write_table


def test_a_delivery_that_disagrees_is_not_released(spark, scratch):
    run = OrderAnalytics.from_folder(spark, data_dir("sf0.001"))
    first, second, released = (f"{scratch}/{name}" for name in ("first", "second", "released"))
    jobs.run_order_analytics(run, first)
    tables = {name: spark.read.parquet(f"{first}/{name}") for name in jobs.REPORT_TABLES}
    for name, df in tables.items():
        write_table(df.limit(df.count() - 1) if name == "geo_sales" else df, f"{second}/{name}")
    with pytest.raises(FileNotFoundError):
        read_released(spark, released, "geo_sales")

    assert not any(r.released for r in release_report_tables(spark, second, released).collect())
    with pytest.raises(FileNotFoundError):
        read_released(spark, released, "geo_sales")
    assert all(r.released for r in release_report_tables(spark, first, released).collect())
    checks = {r.check_name: r.passed for r in release_report_tables(spark, second, released).collect()}
    assert len(checks) == 8 and [name for name, passed in checks.items() if not passed] == ["region_sales"]
    regions = tables["geo_sales"].count()
    assert read_released(spark, released, "geo_sales").count() == regions

    write_table(tables["geo_sales"], f"{second}/geo_sales")
    assert all(r.released for r in release_report_tables(spark, second, released).collect())
    assert second in read_released(spark, released, "geo_sales").inputFiles()[0]


def test_no_orders(spark, scratch):
    run = OrderAnalytics.from_folder(spark, data_dir("sf0.001"))
    run.tables.shop_orders  # read before it is replaced
    run.tables._frames["shop_orders"] = run.tables.shop_orders.where("false")
    jobs.run_order_analytics(run, f"{scratch}/empty")
    assert all(r.passed for r in release_report_tables(spark, f"{scratch}/empty", f"{scratch}/released").collect())
