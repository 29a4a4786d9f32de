"""Person-grain operators: metrics, RFM scores and segments, churn and lifetime value.

Everything keys on ``customer_unique_id`` (the person); ``customer_id`` is only an
account. Scores rank all persons together, exactly, without a global window
(see :mod:`retailpulse.operators.ranking`).

Note on ties: ranks break equal metric values by ``customer_unique_id``, so when
most persons share a frequency of 1, their F score mostly reflects the id order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import as_money, ntz_literal, round_half_even, whole_days
from ..functions.segments import segment_label
from ..plans.storage import materialize
from .ranking import approx_rank_buckets, exact_rank_buckets
from .sequences import number_within_groups

PERSON = "customer_unique_id"

METRIC_COLUMNS = (
    "customer_unique_id",
    "first_purchase_date",
    "last_purchase_date",
    "frequency",
    "monetary",
    "customer_state",
    "customer_city",
    "recency_days",
    "tenure_days",
    "avg_order_value",
)

DIM_COLUMNS = METRIC_COLUMNS + (
    "R_score",
    "F_score",
    "M_score",
    "RFM_score",
    "RFM_segment",
    "is_churned",
    "CLV_historical",
    "CLV_projected",
)


def valid_sales(fact: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    sales = fact.where(F.col("is_valid_sale"))
    if snapshot is not None:
        sales = sales.where(F.col("order_purchase_timestamp") <= ntz_literal(snapshot))
    return sales


def person_aggregates(fact: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """Per person over valid rows: first and last purchase, frequency, monetary and home place.

    Rows without a person form one group of their own (null id), so the
    latest purchase over *all* valid rows can be read from this table alone.
    Home place is the earliest row's (then smallest order id, state, city).
    One partially aggregated shuffle on the person; the single distinct count
    is planned as a pre-aggregation on (person, order).
    """
    return (
        valid_sales(fact, snapshot)
        .groupBy(PERSON)
        .agg(
            F.min("order_purchase_timestamp").alias("first_purchase_date"),
            F.max("order_purchase_timestamp").alias("last_purchase_date"),
            F.count_distinct("order_id").cast("bigint").alias("frequency"),
            as_money(F.sum("order_revenue")).alias("monetary"),
            F.min(
                F.struct(
                    F.col("order_purchase_timestamp").alias("ts"),
                    F.col("order_id").alias("oid"),
                    F.col("customer_state").alias("state"),
                    F.col("customer_city").alias("city"),
                )
            ).alias("home"),
        )
    )


def metrics_from_aggregates(per: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """Customer metrics from :func:`person_aggregates`, measured from the snapshot.

    Without a given snapshot, it is the latest purchase in ``per`` (the
    no-person group included), as a scalar subquery over that small table.
    """
    if snapshot is not None:
        snap = ntz_literal(snapshot)
    else:
        snap = per.select(F.max("last_purchase_date")).scalar()
    return per.where(F.col(PERSON).isNotNull()).select(
        PERSON,
        "first_purchase_date",
        "last_purchase_date",
        "frequency",
        "monetary",
        F.col("home.state").alias("customer_state"),
        F.col("home.city").alias("customer_city"),
        whole_days(snap, F.col("last_purchase_date")).alias("recency_days"),
        whole_days(F.col("last_purchase_date"), F.col("first_purchase_date")).alias("tenure_days"),
        round_half_even(_raw_order_value(), 2).alias("avg_order_value"),
    )


def customer_metrics(
    fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, snapshot: dt.datetime | None = None
) -> DataFrame:
    """First and last purchase, frequency, monetary, home place, recency, tenure, order value.

    The snapshot is the latest valid purchase over all valid rows (rows without
    a person included) unless one is given, in which case later rows are
    dropped first. One row per person with a valid sale.
    """
    return metrics_from_aggregates(person_aggregates(fact, snapshot), snapshot)


def _raw_order_value() -> Column:
    return F.col("monetary").cast("double") / F.col("frequency").cast("double")


def rfm_scores(metrics: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, n: int | None = None) -> DataFrame:
    """Exact equal-count scores: F and M ascending, R reversed (recent is best).

    ``metrics`` is read by a few passes; pass a materialised DataFrame.
    """
    b = config.score_buckets
    scored = exact_rank_buckets(
        metrics,
        PERSON,
        {"_r": "recency_days", "F_score": "frequency", "M_score": "monetary"},
        b,
        n=n,
        max_task_rows=config.rank_selection_rows,
    )
    return _with_codes(scored, b)


def approx_rfm_scores(metrics: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, n: int | None = None) -> DataFrame:
    """Scores from cut points close to the exact ones, found in one pass over the metrics."""
    b = config.score_buckets
    scored = approx_rank_buckets(
        metrics, PERSON, {"_r": "recency_days", "F_score": "frequency", "M_score": "monetary"}, b, n=n
    )
    return _with_codes(scored, b)


def _with_codes(scored: DataFrame, buckets: int) -> DataFrame:
    return scored.withColumn("R_score", (F.lit(buckets + 1) - F.col("_r")).cast("int")).drop("_r").withColumn(
        "RFM_score",
        F.concat(
            F.col("R_score").cast("string"), F.col("F_score").cast("string"), F.col("M_score").cast("string")
        ),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add the segment label of each (R, F, M) triple."""
    return scores.withColumn("RFM_segment", segment_label())


def churn_flags(metrics: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churned when the last valid purchase lies strictly more than the window before the snapshot."""
    return metrics.withColumn(
        "is_churned", F.coalesce(F.col("recency_days") > F.lit(config.churn_window_days), F.lit(False))
    )


def customer_clv(flagged: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Historical CLV (monetary) and projected CLV over the horizon; churned persons project 0.

    The projection uses the unrounded order value and rounds only the product:
    ``aov * (frequency / max(tenure_days / year, min_years)) * horizon``.
    """
    observed_years = F.greatest(
        F.col("tenure_days").cast("double") / F.lit(float(config.days_per_year)),
        F.lit(float(config.min_observed_years)),
    )
    projected = _raw_order_value() * (F.col("frequency").cast("double") / observed_years) * F.lit(
        float(config.clv_horizon_years)
    )
    return flagged.withColumn("CLV_historical", round_half_even(F.col("monetary"), 2)).withColumn(
        "CLV_projected", F.when(F.col("is_churned"), F.lit(0.0)).otherwise(round_half_even(projected, 2))
    )


def dim_customers_rfm(
    metrics: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, n: int | None = None, approximate: bool = False
) -> DataFrame:
    """The 18-column customer table from materialised customer metrics."""
    scored = (approx_rfm_scores if approximate else rfm_scores)(metrics, config, n)
    return (
        scored.transform(rfm_segments)
        .transform(lambda d: churn_flags(d, config))
        .transform(lambda d: customer_clv(d, config))
        .select(*DIM_COLUMNS)
    )


def repeat_purchase_intervals(fact: DataFrame, max_task_rows: int = 1_000_000) -> DataFrame:
    """Each person's valid orders in sequence with whole days since the previous order.

    The distinct (person, order) rows are stored once, then numbered per person
    by (purchase time, order id) with
    :func:`retailpulse.operators.sequences.number_within_groups`, which splits a
    very active person across ranges of the ordering key instead of one task.
    """
    orders = materialize(
        valid_sales(fact)
        .where(F.col(PERSON).isNotNull())
        .select(PERSON, "order_id", "order_purchase_timestamp")
        .distinct()
    )
    numbered = number_within_groups(
        orders, PERSON, ["order_purchase_timestamp", "order_id"], "order_purchase_timestamp", max_task_rows
    )
    return numbered.select(
        PERSON,
        "order_id",
        F.col("seq").cast("int").alias("order_number"),
        "order_purchase_timestamp",
        whole_days(F.col("order_purchase_timestamp"), F.col("prev_order_purchase_timestamp")).alias(
            "days_since_previous"
        ),
    )


def repurchase_curve(intervals: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Share of orders not yet followed by another, by whole days since the order.

    ``intervals`` comes from :func:`repeat_purchase_intervals`. A person's last order
    waits until ``snapshot`` and counts among those at risk up to that length only, so
    recent orders do not look like lost customers (a Kaplan-Meier estimate).
    """
    ended = intervals.where(F.col("days_since_previous").isNotNull()).select(
        F.col("days_since_previous").alias("days"), F.lit(1).alias("returned")
    )
    last = intervals.groupBy(PERSON).agg(F.max("order_purchase_timestamp").alias("last"))
    waiting = last.select(whole_days(ntz_literal(snapshot), F.col("last")).alias("days"), F.lit(0).alias("returned"))
    lengths = ended.unionByName(waiting).groupBy("days").agg(
        F.sum("returned").alias("n_returned"), F.count_if(F.col("returned") == 0).alias("n_open")
    )
    # One row per length in days, so few that one task orders them.
    longer = Window.orderBy(F.desc("days"))
    up_to = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lengths.withColumn("at_risk", F.sum(F.col("n_returned") + F.col("n_open")).over(longer)).select(
        "days",
        "at_risk",
        "n_returned",
        "n_open",
        F.product(1 - F.col("n_returned") / F.col("at_risk")).over(up_to).alias("still_away"),
    )
