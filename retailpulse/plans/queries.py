"""Named report queries over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the report as a DataFrame. They are
the entry points a scheduler or notebook calls; the operators they compose
live in :mod:`retailpulse.operators`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts as cohort_ops
from ..operators import customers as customer_ops
from ..operators import drivers as driver_ops
from ..operators import fulfilment as fulfilment_ops
from ..operators import history as history_ops
from ..operators import lines as line_ops
from ..operators import orders as order_ops
from ..operators import approximate as approx_ops
from ..operators import places as place_ops
from ..operators import quality as quality_ops
from ..operators import sales as sales_ops
from ..sources.readers import load_inputs_report, read_raw_tables, table_path
from . import jobs
from .analytics import OrderAnalytics
from .storage import materialize, new_run_id, output_root

BACKTEST_SNAPSHOT = dt.datetime(2018, 1, 1)
log = logging.getLogger("retailpulse.queries")


def _run(spark: SparkSession, folder: str) -> OrderAnalytics:
    return OrderAnalytics.from_folder(spark, folder)


def _sales(spark: SparkSession, folder: str, share_fact: bool = False) -> OrderAnalytics:
    """A run for reports without coordinates; ``share_fact`` for those that read the fact table twice."""
    return OrderAnalytics.from_folder(spark, folder, share_fact=share_fact, points=False)


# -- inputs and order grain ---------------------------------------------------------------


def load_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and missing declared columns per raw table; fails on a missing required table."""
    return load_inputs_report(spark, read_raw_tables(spark, folder))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows with the five time texts parsed; rows without a readable purchase time dropped.

    Rows read and dropped are counted (one aggregate over the purchase time) and logged.
    """
    run = _run(spark, folder)
    counts = order_ops.cleaning_counts(run.tables.shop_orders).first()
    log.info("clean_orders: read %d rows, dropped %d", counts["rows_read"], counts["rows_dropped"])
    return run.clean_orders


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """One median point (latitude, longitude) per zero-padded zip prefix."""
    return _run(spark, folder).zip_centroids


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order: the paid total when above zero, else price plus freight of its lines."""
    return _run(spark, folder).order_revenue


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact table: each clean order with account, person, place, revenue, items and validity."""
    return _run(spark, folder).fact


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, paid against billed totals and the kind of difference between them."""
    return sales_ops.revenue_reconciliation(_run(spark, folder).revenue_components)


# -- person grain ---------------------------------------------------------------------------


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per person with a valid sale: purchases, frequency, monetary, home place, recency, tenure, order value."""
    return _sales(spark, folder).metrics


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exact equal-count 1-5 recency, frequency and monetary scores over all persons, and their code."""
    run = _sales(spark, folder)
    return customer_ops.rfm_scores(run.metrics, run.config, run.n_persons).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_score"
    )


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores from cut points estimated on a bounded sample, for very large person tables."""
    run = _sales(spark, folder)
    return customer_ops.approx_rfm_scores(run.metrics, run.config, run.n_persons).select(
        "customer_unique_id", "R_score", "F_score", "M_score"
    )


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's segment label from their three scores."""
    return _sales(spark, folder).customers.select(
        "customer_unique_id", "R_score", "F_score", "M_score", "RFM_segment"
    )


def churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose last valid purchase lies more than the churn window before the snapshot."""
    run = _sales(spark, folder)
    return customer_ops.churn_flags(run.metrics, run.config).select(
        "customer_unique_id", "last_purchase_date", "recency_days", "is_churned"
    )


def customer_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Historical and projected two-year lifetime value per person."""
    run = _sales(spark, folder)
    flagged = customer_ops.churn_flags(run.metrics, run.config)
    return customer_ops.customer_clv(flagged, run.config).select(
        "customer_unique_id", "CLV_historical", "CLV_projected"
    )


def dim_customers_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table: metrics, scores, segment, churn flag and lifetime values."""
    return _sales(spark, folder).customers


def rfm_at_snapshot(spark: SparkSession, folder: str, snapshot: dt.datetime = BACKTEST_SNAPSHOT) -> DataFrame:
    """The customer table as it stood at ``snapshot`` (later orders ignored)."""
    return _sales(spark, folder).at_snapshot(snapshot).customers.select(
        "customer_unique_id",
        "frequency",
        "monetary",
        "recency_days",
        "tenure_days",
        "R_score",
        "F_score",
        "M_score",
        "RFM_segment",
        "is_churned",
        "CLV_projected",
    )


def segment_migration(spark: SparkSession, folder: str, snapshot: dt.datetime = BACKTEST_SNAPSHOT) -> DataFrame:
    """Persons per (segment at an earlier snapshot, segment now); absent earlier means ``new``."""
    run = _sales(spark, folder, share_fact=True)
    before = run.at_snapshot(snapshot).customers.select(
        "customer_unique_id", F.col("RFM_segment").alias("segment_before")
    )
    now = run.customers.select("customer_unique_id", F.col("RFM_segment").alias("segment_after"))
    return (
        now.join(before, "customer_unique_id", "left")
        .groupBy(F.coalesce("segment_before", F.lit("new")).alias("segment_before"), "segment_after")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"))
    )


def person_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: accounts, clean orders placed through them and regions spanned."""
    run = _sales(spark, folder)
    return quality_ops.person_accounts(run.tables.shop_customers, run.clean_orders)


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's valid orders in sequence with whole days since the previous one."""
    return customer_ops.repeat_purchase_intervals(_sales(spark, folder).fact)


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders not yet followed by another, by days since the order; helps to choose the churn window."""
    run = _sales(spark, folder, share_fact=True)
    intervals = materialize(customer_ops.repeat_purchase_intervals(run.fact))
    latest = customer_ops.valid_sales(run.fact).agg(F.max("order_purchase_timestamp")).first()[0]
    if latest is None:
        latest = BACKTEST_SNAPSHOT  # nobody bought, so there is nothing to measure
    return customer_ops.repurchase_curve(intervals, latest)


# -- cohorts --------------------------------------------------------------------------------


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention per first-purchase cohort: buyers per month offset, size and rate."""
    return _sales(spark, folder).cohorts


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention pivoted to one row per cohort and one column per month offset."""
    return cohort_ops.cohort_matrix(_sales(spark, folder).cohorts, 25)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per month offset: active persons over the size of cohorts old enough to reach it."""
    return cohort_ops.retention_curve(_sales(spark, folder).cohorts)


def cumulative_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cohort that bought again within k months."""
    return cohort_ops.cumulative_retention(_sales(spark, folder).fact)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: buying persons, split into first-time and returning."""
    return cohort_ops.monthly_active_customers(_sales(spark, folder).fact)


def churn_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Churned share of each first-purchase cohort."""
    return cohort_ops.churn_by_cohort(_sales(spark, folder).customer_values)


def churn_history(spark: SparkSession, folder: str) -> DataFrame:
    """Churn trend: customers, churned share, newly churned and won back, per month end."""
    t = read_raw_tables(spark, folder)
    return history_ops.churn_history(t.shop_orders, t.shop_customers)


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Share of persons who bought again, by region, payment type, category and delivery of their first order."""
    run = _sales(spark, folder, share_fact=True)
    t = run.tables
    intervals = customer_ops.repeat_purchase_intervals(run.fact)
    firsts = driver_ops.first_orders(intervals, run.metrics, run.latest_purchase or BACKTEST_SNAPSHOT, run.config)
    products, names = t.or_empty("products"), t.or_empty("category_translation")
    return driver_ops.churn_drivers(firsts, t.shop_orders, t.order_items, t.order_payments, products, names)


# -- regions, months and KPIs -----------------------------------------------------------------


def geo_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: sales, orders, persons, median point, order value and churn, largest first."""
    run = OrderAnalytics.from_folder(spark, folder, share_fact=True)
    return sales_ops.geo_sales(run.fact, run.customer_values)


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The ten regions with the highest sales."""
    return sales_ops.top_states(_sales(spark, folder).fact, 10)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Eight headline metrics as (metric, value) rows."""
    run = _sales(spark, folder, share_fact=True)
    return sales_ops.kpi_summary(run.fact, run.customer_values, run.config)


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI-card values as one wide row."""
    run = _sales(spark, folder, share_fact=True)
    return sales_ops.kpi_cards(run.fact, run.customer_values, run.config)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: sales, orders, persons and average order value."""
    return sales_ops.monthly_sales(_sales(spark, folder).fact)


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change and running total of monthly sales."""
    return sales_ops.monthly_sales_growth(sales_ops.monthly_sales(_sales(spark, folder).fact))


def state_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, orders and persons per region and month."""
    return sales_ops.state_monthly_sales(_sales(spark, folder).fact)


def repeated_row_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how far repeated rows of the exports overstate valid sales, by cause."""
    t = read_raw_tables(spark, folder)
    return sales_ops.repeated_row_impact(t.shop_orders, t.shop_customers, t.order_items, t.order_payments)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales subtotals per region and month, per region, and overall, in one table."""
    return sales_ops.sales_rollup(_sales(spark, folder).fact)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per order status as written, valid or not."""
    return sales_ops.order_status_funnel(_sales(spark, folder).fact)


def state_city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per region and normalised city name."""
    return sales_ops.state_city_sales(_sales(spark, folder).fact)


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales by product category (English name when translated)."""
    run = _sales(spark, folder)
    t = run.tables
    return sales_ops.category_sales(run.fact, t.order_items, t.or_empty("products"), t.or_empty("category_translation"))


def order_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their share of the order's revenue, for drill-downs that add up to headline sales."""
    t = read_raw_tables(spark, folder)
    products, names = t.or_empty("products"), t.or_empty("category_translation")
    return line_ops.order_line_facts(t.shop_orders, t.order_items, t.order_payments, products, names)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same valid orders, and how much more often than chance."""
    t = read_raw_tables(spark, folder)
    return line_ops.products_bought_together(t.shop_orders, t.order_items)


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, sales and late hand-overs per seller, over valid orders."""
    t = read_raw_tables(spark, folder)
    return fulfilment_ops.seller_performance(t.shop_orders, t.order_items)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, orders and amount per payment type and instalment band, over valid orders."""
    t = read_raw_tables(spark, folder)
    return fulfilment_ops.payment_mix(t.shop_orders, t.order_payments)


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Days from purchase to delivery, days promised and the late share, per region and purchase month."""
    t = read_raw_tables(spark, folder)
    return fulfilment_ops.delivery_delays(t.shop_orders, t.shop_customers)


# -- customer-table reports -------------------------------------------------------------------


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per segment, largest first."""
    return sales_ops.segment_counts(_sales(spark, folder).customers)


def churn_check(spark: SparkSession, folder: str) -> DataFrame:
    """Churned, active and total persons with the unrounded churn rate."""
    return sales_ops.churn_check(_sales(spark, folder).customer_values)


def recency_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Person counts per (recency days, frequency) pair."""
    return sales_ops.recency_frequency(_sales(spark, folder).customer_values)


def segment_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: persons, CLV totals and means, and share of historical CLV."""
    return sales_ops.segment_clv(_sales(spark, folder).customers)


def rfm_score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per occurring score triple with its segment."""
    return sales_ops.rfm_score_matrix(_sales(spark, folder).customers)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten persons with the highest historical lifetime value."""
    return sales_ops.top_customers(_sales(spark, folder).customers, 10, "CLV_historical")


def clv_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten exact equal-count groups by historical CLV with size, range, total and share."""
    run = _sales(spark, folder)
    return sales_ops.clv_deciles(materialize(run.customer_values), run.n_persons, run.config.rank_selection_rows)


# -- approximate variants for very large inputs -----------------------------------------------


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying persons per month from a sketch (exact for small months)."""
    return approx_ops.approx_distinct_customers_monthly(_sales(spark, folder).fact)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: approximate median, 90th and 99th percentile of order revenue."""
    return approx_ops.approx_order_value_quantiles(_sales(spark, folder).fact)


def approx_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Median point per zip: exact for small zips, from a quantile summary for large ones."""
    run = _run(spark, folder)
    return approx_ops.approx_zip_centroids(run.tables.geolocation, run.config)


# -- data quality -------------------------------------------------------------------------------


def zip_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: accounts whose zip has a known point, and the coverage share."""
    t = read_raw_tables(spark, folder)
    return quality_ops.zip_coverage(t.shop_customers, order_ops.known_zips(t.geolocation))


def nearest_zip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Customer zips without a known point, with the point of the nearest known zip."""
    run = _run(spark, folder)
    return place_ops.nearest_zip_points(run.tables.shop_customers, run.zip_centroids)


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched rows and keys for each link between the raw tables."""
    t = read_raw_tables(spark, folder)
    return quality_ops.referential_integrity(t, order_ops.known_zips(t.geolocation))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and column: rows, nulls, distinct values and unreadable time or money texts."""
    return quality_ops.column_profile(read_raw_tables(spark, folder).present())


def _out(spark: SparkSession, name: str) -> str:
    """Output folder of a writing job run without an explicit location."""
    return f"{output_root(spark)}/{name}"


def _run_out(spark: SparkSession, name: str) -> str:
    """Output folder of one call, for jobs whose result reads what they wrote."""
    return f"{_out(spark, name)}/{new_run_id()}"


def dedupe_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes de-duplicated copies under the output folder; returns rows removed per table."""
    return jobs.dedupe_raw_tables(read_raw_tables(spark, folder), _out(spark, "dedupe_raw_tables"))


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows breaking a rule (bad purchase time, unknown status or account, repeats), one row per rule; writes quarantine, clean rows and counts per rule."""
    t = read_raw_tables(spark, folder)
    q = quality_ops.validate_orders(t.shop_orders, t.shop_customers)
    return jobs.write_quarantine(q, _run_out(spark, "validate"), "shop_orders")


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows with missing or malformed place data, conflicting copies or repeats; writes quarantine and clean rows."""
    t = read_raw_tables(spark, folder)
    q = quality_ops.validate_customers(t.shop_customers)
    return jobs.write_quarantine(q, _run_out(spark, "validate"), "shop_customers")


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with unreadable or negative money, unknown orders or repeats; writes quarantine and clean rows."""
    t = read_raw_tables(spark, folder)
    q = quality_ops.validate_order_lines(t.order_items, t.shop_orders)
    return jobs.write_quarantine(q, _run_out(spark, "validate"), "order_items")


def validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with unreadable or non-positive values, unknown types or orders, or repeats; writes quarantine and clean rows."""
    t = read_raw_tables(spark, folder)
    q = quality_ops.validate_payments(t.order_payments, t.shop_orders)
    return jobs.write_quarantine(q, _run_out(spark, "validate"), "order_payments")


# -- jobs that write report tables ----------------------------------------------------------------


def run_order_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job: write the five report tables; rows written per table."""
    return jobs.run_order_analytics(_run(spark, folder), _out(spark, "run_order_analytics"))


def resume_order_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job, restartable after a stop; rows per table."""
    return jobs.resume_order_analytics(_run(spark, folder), _out(spark, "resume_order_analytics"))


def export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five report tables as header-led CSV folders; rows written per table."""
    return jobs.export_tables(_run(spark, folder), _out(spark, "export_tables"))


def partitioned_fact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table partitioned by purchase month; rows per month."""
    return jobs.partitioned_fact_export(_run(spark, folder), _out(spark, "partitioned_fact_export"))


def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ten dashboard tables; rows per table."""
    return jobs.refresh_dashboard_tables(_sales(spark, folder), _out(spark, "refresh_dashboard_tables"))


def restate_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of monthly sales: at the month's end, and after each month in which orders of it arrived late."""
    arrivals = spark.read.parquet(table_path(folder, "order_arrivals"))
    return jobs.restate_monthly_sales(_sales(spark, folder).fact, arrivals, _run_out(spark, "restate_monthly_sales"))


def build_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each person has been in which RFM segment, from month-end scores; writes the history."""
    return jobs.build_segment_history(_sales(spark, folder).fact, _out(spark, "build_segment_history"))


# -- streaming ----------------------------------------------------------------------------------------

FACT_STREAM_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "order_status",
    "is_valid_sale",
    "order_purchase_timestamp",
    "order_year_month",
    "order_revenue",
    "n_items",
    "customer_city",
    "customer_state",
    "lat",
    "lng",
)


def _stream_dir(spark: SparkSession, name: str, folder: str, orders_folder: str | None = None) -> str:
    """Sink and checkpoint folder of one streaming job over one source.

    Calling the job again over the same source resumes from its checkpoint.
    """
    key = f"{folder}|{orders_folder or folder}"
    return f"{_out(spark, name)}/{hashlib.sha1(key.encode()).hexdigest()[:12]}"


# -- incremental maintenance ------------------------------------------------------------------------

REFRESH_CUTOFF = dt.datetime(2018, 6, 1)
MODEL_CUTOFF = dt.datetime(2018, 4, 1)
FORECAST_FROM = "2018-08"


# -- learned models -----------------------------------------------------------------------------------


def rfm_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Persons in four clusters of standardised log RFM features."""
    from ..operators.models import rfm_kmeans_segments as kmeans

    return kmeans(_sales(spark, folder).metrics)


def churn_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learned probability that an active person makes no valid purchase in the next 180 days."""
    from ..operators.models import churn_prediction_model as model

    return model(_sales(spark, folder).fact, MODEL_CUTOFF)


def clv_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learned forecast of each active person's valid revenue in the next 180 days."""
    from ..operators.models import clv_forecast_model as model

    return model(_sales(spark, folder).fact, MODEL_CUTOFF)


def sales_forecast_model(spark: SparkSession, folder: str, first_month: str = FORECAST_FROM) -> DataFrame:
    """Learned forecast of each region's sales in the three months from ``first_month``."""
    from ..operators.forecast import sales_forecast_model as model

    return model(_sales(spark, folder, share_fact=True).fact, first_month)


def delivery_promise_model(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time promised to each new order, learned so that nine in ten orders keep it."""
    from ..operators.promises import delivery_promise_model as model

    t = read_raw_tables(spark, folder)
    return model(t.shop_orders, t.shop_customers, t.order_items, t.or_empty("products"), MODEL_CUTOFF)
