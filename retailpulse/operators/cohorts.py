"""Cohort operators: monthly retention by first-purchase month and views built on it.

Each person's purchase months are gathered once (``collect_set`` of month
numbers: bounded by the calendar, not by the person's order count, and merged
map-side so a very active person never lands whole in one task). Everything
else works on the small (cohort, month offset) grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_label_from_number, month_number, month_number_from_label, round_half_even
from .customers import PERSON

COHORT_COLUMNS = ("cohort_month", "cohort_index", "n_customers", "cohort_size", "retention_rate")


def person_months(fact: DataFrame) -> DataFrame:
    """Per person with a valid purchase: the set of purchase month numbers and the cohort month."""
    return (
        fact.where(F.col("is_valid_sale") & F.col(PERSON).isNotNull())
        .groupBy(PERSON)
        .agg(F.collect_set(month_number("order_purchase_timestamp")).alias("months"))
        .select(PERSON, "months", F.array_min("months").alias("cohort"))
    )


def cohort_cells(months: DataFrame) -> DataFrame:
    """Distinct persons per (cohort, month offset), with cohort size and retention."""
    cells = (
        months.select("cohort", F.explode("months").alias("m"))
        .groupBy("cohort", (F.col("m") - F.col("cohort")).cast("int").alias("cohort_index"))
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly retention per first-purchase cohort; empty cells have no row."""
    cells = cohort_cells(person_months(fact))
    return cells.select(
        month_label_from_number("cohort").alias("cohort_month"),
        "cohort_index",
        F.col("n_customers").cast("bigint").alias("n_customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        round_half_even(F.col("n_customers") / F.col("cohort_size"), 4).alias("retention_rate"),
    )


def cohort_matrix(cohorts: DataFrame, max_index: int = 25) -> DataFrame:
    """One row per cohort, columns m0..m{max_index} holding retention, null where absent."""
    offsets = list(range(max_index + 1))
    wide = (
        cohorts.where(F.col("cohort_index") <= max_index)
        .groupBy("cohort_month", "cohort_size")
        .pivot("cohort_index", offsets)
        .agg(F.first("retention_rate"))
    )
    return wide.select(
        "cohort_month",
        F.col("cohort_size").cast("bigint"),
        *[F.col(str(k)).cast("double").alias(f"m{k}") for k in offsets],
    )


def _with_latest(cohorts: DataFrame) -> DataFrame:
    latest = cohorts.select(F.max(month_number_from_label("cohort_month"))).scalar()
    return cohorts.withColumn("c", month_number_from_label("cohort_month")).withColumn("latest", latest)


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Per offset k: active persons over the summed size of cohorts at least k months old."""
    base = _with_latest(cohorts)
    sizes = base.select("c", "cohort_size", "latest").distinct()
    eligible = (
        sizes.select("cohort_size", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("c"))).alias("k"))
        .groupBy("k")
        .agg(F.sum("cohort_size").alias("eligible_customers"))
    )
    active = base.groupBy(F.col("cohort_index").alias("k")).agg(F.sum("n_customers").alias("active_customers"))
    ks = base.agg(F.max("cohort_index").alias("mk")).select(F.explode(F.sequence(F.lit(0), "mk")).alias("k"))
    return (
        ks.join(active, "k", "left")
        .join(eligible, "k", "left")
        .select(
            F.col("k").cast("int").alias("cohort_index"),
            F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
            F.coalesce("eligible_customers", F.lit(0)).cast("bigint").alias("eligible_customers"),
            F.try_divide(
                F.coalesce("active_customers", F.lit(0)).cast("double"), F.col("eligible_customers").cast("double")
            ).alias("retention_rate"),
        )
    )


def cumulative_retention(fact: DataFrame) -> DataFrame:
    """Share of each cohort that bought again at some offset 1..k, for k up to the latest cohort."""
    months = person_months(fact)
    sizes = months.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    latest = sizes.select(F.max("cohort")).scalar()
    first_repeat = months.select(
        "cohort",
        (F.array_min(F.filter("months", lambda m: m > F.col("cohort"))) - F.col("cohort")).alias("k"),
    ).where(F.col("k").isNotNull())
    hist = first_repeat.groupBy("cohort", "k").agg(F.count(F.lit(1)).alias("n"))
    grid = sizes.withColumn("latest", latest).select(
        "cohort", "cohort_size", "latest", F.explode(F.sequence(F.lit(1), F.col("latest") - F.col("cohort"))).alias("k")
    ).where((F.col("k") >= 1) & (F.col("cohort") + F.col("k") <= F.col("latest")))
    running = F.sum("n").over(
        Window.partitionBy("cohort").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cells = (
        grid.select("cohort", "k", F.lit(0).cast("bigint").alias("n"))
        .unionByName(hist.select("cohort", "k", F.col("n").cast("bigint")))
        .groupBy("cohort", "k")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_retained", running)
    )
    return grid.join(cells, ["cohort", "k"], "inner").select(
        month_label_from_number("cohort").alias("cohort_month"),
        F.col("k").cast("int").alias("cohort_index"),
        F.col("n_retained").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        round_half_even(F.col("n_retained") / F.col("cohort_size"), 4).alias("cumulative_rate"),
    )


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Per month: distinct buying persons, those in their first month, and the returning rest."""
    months = person_months(fact)
    per = months.select("cohort", F.explode("months").alias("m"))
    return (
        per.groupBy("m")
        .agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("m") == F.col("cohort")).alias("new"))
        .select(
            month_label_from_number("m").alias("order_year_month"),
            F.col("active").cast("bigint").alias("active_customers"),
            F.col("new").cast("bigint").alias("new_customers"),
            (F.col("active") - F.col("new")).cast("bigint").alias("returning_customers"),
        )
    )


def churn_by_cohort(customers: DataFrame) -> DataFrame:
    """Churned share of each first-purchase cohort of the customer table."""
    ts = F.col("first_purchase_date")
    return (
        customers.groupBy(F.format_string("%04d-%02d", F.year(ts), F.month(ts)).alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_churned").alias("churned"))
        .select(
            "cohort_month",
            F.col("n").cast("bigint").alias("n_customers"),
            F.col("churned").cast("bigint").alias("churned_customers"),
            round_half_even(F.col("churned") / F.col("n"), 4).alias("churn_rate"),
        )
    )
