"""Sales reports over the order fact table and the customer table.

Money is summed exactly as DECIMAL(18,2); ratios are doubles rounded half to
even. Aggregations are partial-then-final, so a region holding a large share
of the orders is combined map-side before its shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import MONEY, as_money, money_or_zero, month_label, month_number_from_label, round_half_even, safe_ratio
from .customers import PERSON
from .orders import clean_orders, preferred_total
from .ranking import exact_rank_buckets

STATE = "customer_state"


def _valid(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_valid_sale"))


def _sales_measures():
    return [
        as_money(F.sum("order_revenue")).alias("total_sales"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.count_distinct(PERSON).cast("bigint").alias("unique_customers"),
    ]


def _order_value() -> F.Column:
    return round_half_even(safe_ratio("total_sales", "total_orders"), 2).alias("avg_order_value")


def geo_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per region: sales, orders, persons, median point, order value and churn, largest first.

    Sales follow each order's region; churn follows each person's home region.
    """
    sales = _valid(fact).groupBy(STATE).agg(*_sales_measures())
    # Orders share the few points of their zips, so medians weigh counted points instead of buffering orders.
    points = _valid(fact).groupBy(STATE, "lat", "lng").agg(F.count(F.lit(1)).alias("n"))
    middle = points.groupBy(STATE).agg(*[F.percentile(c, 0.5, F.col("n")).alias(f"avg_{c}") for c in ("lat", "lng")])
    geo = sales.join(middle, STATE)
    churn = customers.groupBy(STATE).agg(
        round_half_even(F.count_if("is_churned") / F.count(F.lit(1)), 4).alias("churn_rate")
    )
    return (
        geo.join(churn, STATE, "left")
        .select(
            STATE,
            "total_sales",
            "total_orders",
            "unique_customers",
            F.col("avg_lat").cast("double"),
            F.col("avg_lng").cast("double"),
            _order_value(),
            "churn_rate",
        )
        .orderBy(F.desc("total_sales"), STATE)
    )


def top_states(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` regions with the highest sales."""
    sales = _valid(fact).groupBy(STATE).agg(as_money(F.sum("order_revenue")).alias("total_sales"))
    return sales.orderBy(F.desc("total_sales"), STATE).limit(k).select(STATE, "total_sales")


def person_kpis(customers: DataFrame) -> DataFrame:
    """One row: persons in the customer table (``n``), their churn rate and mean lifetime values."""
    people = customers.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_churned").alias("churned"),
        F.sum(as_money(F.col("CLV_historical"))).alias("clv_h"),
        F.sum(as_money(F.col("CLV_projected"))).alias("clv_p"),
    )
    return people.select(
        "n",
        round_half_even(safe_ratio("churned", "n"), 4).alias("churn_rate"),
        round_half_even(safe_ratio("clv_h", "n"), 2).alias("avg_clv_historical"),
        round_half_even(safe_ratio("clv_p", "n"), 2).alias("avg_clv_projected"),
    )


def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row: total sales, orders, persons and mean order value of the valid fact rows."""
    sales = _valid(fact).agg(
        F.sum("order_revenue").alias("s"),
        F.count_distinct("order_id").alias("o"),
        F.count_distinct(PERSON).alias("u"),
    )
    return sales.select(
        round_half_even(F.col("s"), 2).alias("total_sales"),
        F.col("o").cast("bigint").alias("total_orders"),
        F.col("u").cast("bigint").alias("unique_customers"),
        round_half_even(safe_ratio("s", "o"), 2).alias("average_order_value"),
    )


def _kpi_values(fact: DataFrame, customers: DataFrame, config: AnalyticsConfig) -> DataFrame:
    names = ("churn_rate", "avg_clv_historical", "avg_clv_projected")
    persons = person_kpis(customers).select(F.struct(*names)).scalar()
    return sales_kpis(fact).select(
        "*", *[persons.getField(c).alias(c) for c in names], F.lit(config.churn_window_days).alias("churn_window_days")
    )


KPI_NAMES = (
    "total_sales",
    "total_orders",
    "unique_customers",
    "average_order_value",
    "churn_rate",
    "avg_clv_historical",
    "avg_clv_projected",
    "churn_window_days",
)


def kpi_summary(fact: DataFrame, customers: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eight headline metrics as (metric, value) rows, in a fixed order."""
    wide = _kpi_values(fact, customers, config)
    rows = F.array(
        *[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value")) for k in KPI_NAMES]
    )
    return wide.select(F.inline(rows))


def kpi_cards(fact: DataFrame, customers: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One wide row behind the KPI cards."""
    return _kpi_values(fact, customers, config).select(
        "total_sales",
        "churn_rate",
        "average_order_value",
        "unique_customers",
        "avg_clv_historical",
        "avg_clv_projected",
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    return (
        _valid(fact)
        .groupBy("order_year_month")
        .agg(*_sales_measures())
        .select("order_year_month", "total_sales", "total_orders", "unique_customers", _order_value())
    )


def state_monthly_sales(fact: DataFrame) -> DataFrame:
    return _valid(fact).groupBy(STATE, "order_year_month").agg(*_sales_measures())


def repeated_row_impact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    config: AnalyticsConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per month, how far repeated rows overstate valid sales: by orders and accounts, and by lines and payments.

    Equal rows are grouped once with their number of copies. Sums with and without
    the copies then come from the same pass.
    """
    copies = F.count(F.lit(1)).alias("copies")

    def totals(rows: DataFrame, name: str, *amounts: str) -> DataFrame:
        amount = reduce(add, map(money_or_zero, amounts))
        different = rows.where(F.col("order_id").isNotNull()).groupBy(*rows.columns).agg(copies)
        return different.groupBy("order_id").agg(
            as_money(F.sum(amount * F.col("copies"))).alias(f"{name}_all"), as_money(F.sum(amount)).alias(f"{name}_once")
        )

    both = totals(items, "billed", "price", "freight_value").join(totals(payments, "paid", "payment_value"), "order_id", "full")
    revenue = both.fillna(0).select(
        "order_id", preferred_total("paid_all", "billed_all").alias("all"), preferred_total("paid_once", "billed_once").alias("once")
    )
    accounts = customers.groupBy("customer_id").agg(copies)
    bought = (
        clean_orders(orders)
        .where(F.col("order_status").isin(*config.valid_statuses))
        .groupBy("order_id", "customer_id", month_label("order_purchase_timestamp").alias("order_year_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(accounts, "customer_id", "left")
        .groupBy("order_id")
        .agg(F.min("order_year_month").alias("order_year_month"), F.sum(F.col("rows") * F.coalesce("copies", F.lit(1))).alias("rows"))
    )
    zero = F.lit(0).cast(MONEY)
    sales = bought.join(revenue, "order_id", "left").groupBy("order_year_month").agg(
        F.sum(F.coalesce("all", zero) * F.col("rows")).alias("reported"),
        F.sum(F.coalesce("all", zero)).alias("counted_once"),
        F.sum(F.coalesce("once", zero)).alias("net"),
    )
    return sales.select(
        "order_year_month",
        as_money(F.col("reported")).alias("reported_sales"),
        as_money(F.col("reported") - F.col("counted_once")).alias("from_orders"),
        as_money(F.col("counted_once") - F.col("net")).alias("from_amounts"),
        as_money(F.col("net")).alias("net_sales"),
    )


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Region-month, region and grand-total sales in one grouping-sets table."""
    agg = (
        _valid(fact)
        .rollup(STATE, "order_year_month")
        .agg(
            as_money(F.sum("order_revenue")).alias("total_sales"),
            F.count_distinct("order_id").cast("bigint").alias("total_orders"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 0, "state_month").when(F.col("gid") == 1, "state").otherwise("all")
    return agg.select(level.alias("level"), STATE, "order_year_month", "total_sales", "total_orders")


def monthly_sales_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change and running total over the (small) monthly table."""
    m = monthly.select("order_year_month", "total_sales").withColumn(
        "mn", month_number_from_label("order_year_month")
    )
    prev = m.select((F.col("mn") + 1).alias("mn"), F.col("total_sales").alias("prev_sales"))
    running = F.sum("total_sales").over(
        Window.orderBy("mn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        m.join(prev, "mn", "left")
        .withColumn("running_sales", as_money(running))
        .select(
            "order_year_month",
            "total_sales",
            F.col("prev_sales").cast(MONEY),
            F.when(
                F.col("prev_sales") != 0,
                F.try_divide(
                    (F.col("total_sales") - F.col("prev_sales")).cast("double"), F.col("prev_sales").cast("double")
                ),
            ).alias("growth_rate"),
            "running_sales",
        )
    )


def order_status_funnel(fact: DataFrame) -> DataFrame:
    """Orders and revenue per status as written, valid or not (null status is its own row)."""
    return fact.groupBy("order_status").agg(
        F.bool_or("is_valid_sale").alias("is_valid_sale"),
        F.count_distinct("order_id").cast("bigint").alias("n_orders"),
        as_money(F.sum("order_revenue")).alias("revenue"),
    )


def normalized_city(c: str = "customer_city") -> F.Column:
    """City text trimmed, inner white space collapsed to one space, lower-cased."""
    trimmed = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def state_city_sales(fact: DataFrame) -> DataFrame:
    return _valid(fact).groupBy(STATE, normalized_city().alias("city")).agg(*_sales_measures())


def category_sales(fact: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Valid sales by English category name, from the lines of orders with a valid fact row."""
    valid_orders = _valid(fact).select("order_id").distinct()
    lines = items.join(valid_orders, "order_id", "left_semi")
    cat = (
        lines.join(products.select("product_id", "product_category_name"), "product_id", "left")
        .join(translation, "product_category_name", "left")
        .select(
            F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")).alias("category"),
            "order_id",
            money_or_zero("price").alias("p"),
            money_or_zero("freight_value").alias("f"),
        )
    )
    return cat.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("order_id").cast("bigint").alias("n_orders"),
        as_money(F.sum("p")).alias("items_value"),
        as_money(F.sum("f")).alias("freight_value"),
    )


def revenue_reconciliation(components: DataFrame) -> DataFrame:
    """Classify each order by how its paid total compares with its billed total."""
    kind = (
        F.when(F.col("n_items") == 0, "no_lines")
        .when(F.col("n_payments") == 0, "no_payment")
        .when(F.col("paid_total") == F.col("billed_total"), "match")
        .when(F.col("paid_total") > F.col("billed_total"), "paid_more")
        .otherwise("paid_less")
    )
    return components.select(
        "order_id",
        "paid_total",
        "billed_total",
        as_money(F.col("paid_total") - F.col("billed_total")).alias("difference"),
        "n_payments",
        "n_items",
        kind.alias("reconciliation"),
    )


# -- reports on the customer table ------------------------------------------------------


def segment_counts(customers: DataFrame) -> DataFrame:
    return (
        customers.groupBy("RFM_segment")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"))
        .orderBy(F.desc("n_customers"), "RFM_segment")
    )


def churn_check(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.count_if("is_churned").cast("bigint").alias("churned_customers"),
        F.count_if(~F.col("is_churned")).cast("bigint").alias("active_customers"),
        F.count(F.lit(1)).cast("bigint").alias("total_customers"),
    ).withColumn("churn_rate", safe_ratio("churned_customers", "total_customers"))


def recency_frequency(customers: DataFrame) -> DataFrame:
    return customers.groupBy("recency_days", "frequency").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers")
    )


def segment_clv(customers: DataFrame) -> DataFrame:
    """Per segment: persons, CLV totals and means, and share of all historical CLV."""
    seg = customers.groupBy("RFM_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.sum(as_money(F.col("CLV_historical"))).alias("h"),
        F.sum(as_money(F.col("CLV_projected"))).alias("p"),
    )
    grand = customers.select(F.sum(as_money(F.col("CLV_historical")))).scalar()
    return seg.select(
        "RFM_segment",
        "n_customers",
        F.col("h").cast("double").alias("clv_historical_total"),
        (F.col("h").cast("double") / F.col("n_customers")).alias("clv_historical_mean"),
        F.col("p").cast("double").alias("clv_projected_total"),
        (F.col("p").cast("double") / F.col("n_customers")).alias("clv_projected_mean"),
        F.when(grand != 0, F.col("h").cast("double") / grand.cast("double")).alias("clv_share"),
    )


def rfm_score_matrix(customers: DataFrame) -> DataFrame:
    return customers.groupBy("R_score", "F_score", "M_score", "RFM_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers")
    )


def top_customers(customers: DataFrame, k: int = 10, by: str = "CLV_historical") -> DataFrame:
    """The first ``k`` persons by ``by`` descending, then id; a distributed top-k."""
    top = customers.orderBy(F.desc(by), PERSON).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(by), PERSON)).alias("rank"),
        PERSON,
        "CLV_historical",
        "CLV_projected",
        "RFM_segment",
        STATE,
    )


def clv_deciles(customers: DataFrame, n: int | None = None, max_task_rows: int = 200_000) -> DataFrame:
    """Ten exact equal-count groups by historical CLV; ``customers`` should be materialised."""
    ranked = exact_rank_buckets(
        customers.select(PERSON, "CLV_historical"),
        PERSON,
        {"decile": "CLV_historical"},
        10,
        n=n,
        max_task_rows=max_task_rows,
    )
    grand = customers.select(F.sum(as_money(F.col("CLV_historical")))).scalar()
    return (
        ranked.groupBy("decile")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_customers"),
            F.min("CLV_historical").alias("min_clv"),
            F.max("CLV_historical").alias("max_clv"),
            F.sum(as_money(F.col("CLV_historical"))).alias("t"),
        )
        .select(
            "decile",
            "n_customers",
            "min_clv",
            "max_clv",
            F.col("t").cast("double").alias("total_clv"),
            F.when(grand != 0, F.col("t").cast("double") / grand.cast("double")).alias("clv_share"),
        )
    )
