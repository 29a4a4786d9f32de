"""Jobs that write tables: inputs checks, CSV round trips, partial overwrites, restarts, quarantines."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from retailpulse.plans import jobs
from retailpulse.plans import queries as reports
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.sources.readers import MissingInputError, read_raw_tables
from retailpulse.sources.schemas import ALL_TABLES
from retailpulse.sources.writers import read_csv_folder


def _copy_tables(spark, src, dst, skip=(), drop_cols=None):
    for t in ALL_TABLES:
        if t in skip:
            continue
        df = spark.read.parquet(f"{src}/{t}.parquet")
        for c in (drop_cols or {}).get(t, ()):
            df = df.drop(c)
        df.write.parquet(f"{dst}/{t}.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_required_table_is_named(spark, scratch):
    _copy_tables(spark, data_dir("sf0.001"), scratch, skip=("order_payments",))
    with pytest.raises(MissingInputError, match="order_payments"):
        reports.load_inputs(spark, scratch)


def test_optional_tables_may_be_absent_and_missing_columns_are_reported(spark, scratch):
    _copy_tables(spark, data_dir("sf0.001"), scratch, skip=("products",), drop_cols={"shop_orders": ["order_approved_at"]})
    rows = {r.table_name: r for r in reports.load_inputs(spark, scratch).collect()}
    assert "products" not in rows
    assert rows["shop_orders"].missing_columns == "order_approved_at"
    assert rows["shop_customers"].missing_columns == ""
    with pytest.raises(jobs.InputCheckError):
        jobs.run_order_analytics(OrderAnalytics.from_folder(spark, scratch), f"{scratch}/out")


def test_csv_export_round_trip(spark, scratch):
    run = OrderAnalytics.from_folder(spark, data_dir("odd"))
    counts = {r.table_name: r.rows_written for r in jobs.export_tables(run, scratch).collect()}
    for name, df in jobs.report_tables(run).items():
        back = read_csv_folder(spark, f"{scratch}/{name}", df.schema)
        assert counts[name] == df.count()
        assert _rows(back) == _rows(df), name
        header = open(sorted(glob.glob(f"{scratch}/{name}/part-*.csv"))[0]).readline().strip()
        assert header == ",".join(df.columns)


def test_partitioned_export_replaces_only_written_months(spark, scratch):
    run = OrderAnalytics.from_folder(spark, data_dir("sf0.001"))
    first = {r.order_year_month: r.rows_written for r in jobs.partitioned_fact_export(run, scratch).collect()}
    months = sorted(first)
    keep_files = sorted(glob.glob(f"{scratch}/fact_orders_by_month/order_year_month={months[0]}/*.parquet"))
    again = jobs.partitioned_fact_export(run, scratch, months=[months[-1]]).collect()
    assert [r.order_year_month for r in again] == [months[-1]]
    assert sorted(glob.glob(f"{scratch}/fact_orders_by_month/order_year_month={months[0]}/*.parquet")) == keep_files
    stored = spark.read.parquet(f"{scratch}/fact_orders_by_month")
    assert stored.count() == run.fact.count() == sum(first.values())


def test_resume_after_stop_gives_complete_tables_without_duplicates(spark, scratch):
    run = OrderAnalytics.from_folder(spark, data_dir("sf0.001"))
    with pytest.raises(RuntimeError):
        jobs.resume_order_analytics(run, scratch, stop_after=2)
    # A stopped attempt may leave part files of a table it had started.
    spark.range(3).write.mode("overwrite").parquet(f"{scratch}/cohort_table")
    kept = sorted(os.listdir(f"{scratch}/fact_orders"))
    counts = {r.table_name: r.row_count for r in jobs.resume_order_analytics(run, scratch).collect()}
    assert sorted(os.listdir(f"{scratch}/fact_orders")) == kept
    for name, df in jobs.report_tables(run).items():
        stored = jobs.read_complete_table(spark, scratch, name)
        assert _rows(stored) == _rows(df), name
        assert counts[name] == df.count()
    again = {r.table_name: r.row_count for r in jobs.resume_order_analytics(run, scratch).collect()}
    assert again == counts


def test_dedupe_removes_exact_repeats_only(spark, scratch):
    tables = read_raw_tables(spark, data_dir("odd"))
    rows = {r.table_name: r for r in jobs.dedupe_raw_tables(tables, scratch).collect()}
    for name, df in tables.present().items():
        assert rows[name].n_rows == df.count()
        assert rows[name].n_distinct_rows == df.distinct().count()
        written = spark.read.parquet(f"{scratch}/{name}")
        assert written.count() == written.distinct().count() == rows[name].n_distinct_rows


def test_order_quarantine_counts_each_rule(spark, scratch):
    t = read_raw_tables(spark, data_dir("odd"))
    from retailpulse.operators.quality import validate_orders

    q = validate_orders(t.shop_orders, t.shop_customers)
    stored = jobs.write_quarantine(q, scratch, "shop_orders")
    by_reason = Counter(r.reason for r in stored.collect())
    orders = t.shop_orders
    assert by_reason["repeated_row"] == orders.count() - orders.distinct().count()
    known = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]
    assert by_reason["unknown_status"] == orders.where(~F.coalesce(F.col("order_status").isin(*known), F.lit(False))).count()
    clean = spark.read.parquet(f"{scratch}/shop_orders/clean")
    assert clean.count() == clean.distinct().count()
    counts = {r.reason: r.n_rows for r in spark.read.parquet(f"{scratch}/shop_orders/reason_counts").collect()}
    assert counts == dict(by_reason)


def test_raw_tables_read_from_csv(spark, scratch):
    src = data_dir("odd")
    for t in ALL_TABLES:
        (
            spark.read.parquet(f"{src}/{t}.parquet")
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{scratch}/{t}.csv")
        )
    from_csv = OrderAnalytics(spark, read_raw_tables(spark, scratch, fmt="csv")).fact
    from_parquet = OrderAnalytics.from_folder(spark, src).fact
    assert _rows(from_csv) == _rows(from_parquet)


def test_csv_export_writes_money_with_two_decimals(spark, scratch):
    run = OrderAnalytics.from_folder(spark, data_dir("sf0.001"))
    jobs.export_tables(run, scratch)
    line = open(sorted(glob.glob(f"{scratch}/dim_customers_rfm/part-*.csv"))[0]).readlines()[1].strip().split(",")
    header = open(sorted(glob.glob(f"{scratch}/dim_customers_rfm/part-*.csv"))[0]).readline().strip().split(",")
    row = dict(zip(header, line))
    for col in ("monetary", "avg_order_value", "CLV_historical", "CLV_projected"):
        assert len(row[col].split(".")[1]) == 2, (col, row[col])
    assert row["first_purchase_date"][10] == " " and len(row["first_purchase_date"]) == 19
    assert row["is_churned"] in ("true", "false")
