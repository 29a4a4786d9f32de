"""How customers stood at the end of each month: churn over time, and the history of their segments.

A person's purchases are first brought to one row per month, so that everything after it handles
as many rows per person as there are months, however often they buy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import as_money, month_label_from_number, month_number, round_half_even, whole_days
from ..functions.segments import segment_label
from ..plans.storage import materialize
from .customers import PERSON, valid_sales
from .orders import clean_orders
from .sequences import number_within_groups

MONTH = "m"  # months since year 0
NUMBER = "person"  # a person's place in the order of all ids


def month_end(month: Column) -> Column:
    """The last second of a month."""
    first_day = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    return F.date_add(F.last_day(first_day), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")


def _buying_months(orders: DataFrame, customers: DataFrame, config: AnalyticsConfig) -> DataFrame:
    """Each person's months with a valid purchase, and the last purchase in each. Needs no amounts."""
    valid = clean_orders(orders).where(F.col("order_status").isin(*config.valid_statuses))
    bought = F.col("order_purchase_timestamp")
    return (
        valid.join(customers.where(F.col(PERSON).isNotNull()), "customer_id")
        .groupBy(PERSON, month_number(bought).alias(MONTH))
        .agg(F.max(bought).alias("last"))
    )


def churn_history(orders: DataFrame, customers: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month end: customers so far, those churned, and how many churned or were won back in the month.

    Between two purchases a person churns at the first month end that lies more than the churn window after the first
    of them, unless the second comes before it. So a month is the sum of the changes in it, and nobody is looked
    at again month by month.
    """
    of_person = Window.partitionBy(PERSON).orderBy(MONTH)
    churns = month_number(F.col("last") + F.make_dt_interval(F.lit(config.churn_window_days + 1)))
    bought = _buying_months(orders, customers, config).withColumn("churns", churns)
    bought = bought.withColumn("churned", F.lag("churns").over(of_person)).withColumn("next", F.lead(MONTH).over(of_person))
    counts = ("bought", "new", "newly_churned", "won_back")
    change = lambda month, *values: F.struct(month.alias(MONTH), *[F.lit(v).cast("int").alias(c) for c, v in zip(counts, values)])
    came_back = F.coalesce(F.col("churned") < F.col(MONTH), F.lit(False))
    stays = F.col("churns") >= F.col("next")  # null after the last purchase
    changes = bought.select(
        F.inline(F.array(change(F.col(MONTH), 1, F.col("churned").isNull(), 0, came_back), change(F.when(F.coalesce(~stays, F.lit(True)), F.col("churns")), 0, 0, 1, 0)))
    )
    # From here on there is one row per month.
    monthly = materialize(changes.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(*[F.sum(c).alias(c) for c in counts]))
    span = monthly.where("bought > 0").agg(F.min(MONTH).alias("a"), F.max(MONTH).alias("b")).where("a is not null")
    months = span.select(F.explode(F.sequence("a", "b")).alias(MONTH)).join(monthly, MONTH, "left").fillna(0)
    so_far = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.withColumn("n_customers", F.sum("new").over(so_far))
        .withColumn("churned_customers", F.sum(F.col("newly_churned") - F.col("won_back")).over(so_far))
        .select(
            month_label_from_number(MONTH).alias("order_year_month"),
            "n_customers",
            "churned_customers",
            round_half_even(F.col("churned_customers") / F.col("n_customers"), 4).alias("churn_rate"),
            "newly_churned",
            "won_back",
        )
    )


def _numbered_persons(active: DataFrame, max_task_rows: int) -> DataFrame:
    """Persons with a number that has the order of their ids and takes a fraction of the room."""
    persons = active.select(PERSON, F.lit(0).alias("all")).distinct()
    return number_within_groups(persons, "all", [PERSON], PERSON, max_task_rows).select(PERSON, F.col("seq").alias(NUMBER))


def _buying_amounts(fact: DataFrame) -> DataFrame:
    """Each person's months with a valid purchase: the last purchase, orders and revenue of each."""
    bought = F.col("order_purchase_timestamp")
    return (
        valid_sales(fact)
        .where(F.col(PERSON).isNotNull())
        .groupBy(PERSON, month_number(bought).alias(MONTH))
        .agg(F.max(bought).alias("last"), F.count_distinct("order_id").alias("orders"), F.sum("order_revenue").alias("spent"))
    )


def _month_end_metrics(active: DataFrame) -> DataFrame:
    """Every person's recency, frequency and monetary at each month end from their first purchase on."""
    latest = active.select(F.max(MONTH)).scalar()
    of_person = Window.partitionBy(NUMBER).orderBy(MONTH)
    so_far = of_person.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What holds after a purchase holds at every month end before the next one.
    until = F.coalesce(F.lead(MONTH).over(of_person) - 1, latest)
    standing = active.select(
        NUMBER,
        "last",
        F.sum("orders").over(so_far).alias("frequency"),
        as_money(F.sum("spent").over(so_far)).alias("monetary"),
        F.sequence(F.col(MONTH), until).alias("months"),
    )
    months = standing.select(NUMBER, "last", "frequency", "monetary", F.explode("months").alias(MONTH))
    return months.withColumn("recency_days", whole_days(month_end(F.col(MONTH)), F.col("last"))).drop("last")


def segment_history(fact: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG, max_task_rows: int = 1_000_000) -> DataFrame:
    """Since when each person has been in which RFM segment: one row per unbroken run of month ends.

    All persons are scored anew at every month end, among those who had bought by then. An order of a later month changes no
    segment before it. ``valid_to`` is null for the segment a person is in now.
    """
    active = materialize(_buying_amounts(fact))
    numbers = materialize(_numbered_persons(active, max_task_rows))
    scored = materialize(_month_end_metrics(active.join(numbers, PERSON).drop(PERSON)))
    persons = materialize(scored.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n")))  # one row per month
    buckets = config.score_buckets
    # The buckets of equal size that the customer table has, from ranks 1 to n.
    bucket = F.greatest(F.lit(1), F.ceil(F.coalesce(F.try_divide(buckets * (F.col("seq") - 1), F.col("n") - 1), F.lit(0))))
    for score, metric in (("R_score", "recency_days"), ("F_score", "frequency"), ("M_score", "monetary")):
        ranked = number_within_groups(scored, MONTH, [metric, NUMBER], metric, max_task_rows).join(F.broadcast(persons), MONTH)
        # A score takes the place of its metric, so rows get shorter from one exchange to the next.
        scored = ranked.withColumn(score, bucket.cast("tinyint")).drop("seq", "n", metric, f"prev_{metric}")
    segments = scored.select(NUMBER, MONTH, segment_label(buckets + 1 - F.col("R_score"), "F_score", "M_score").alias("RFM_segment"))
    of_person = Window.partitionBy(NUMBER).orderBy(MONTH)
    changed = F.lag("RFM_segment").over(of_person).eqNullSafe(F.col("RFM_segment"))
    starts = segments.withColumn("start", ~changed).withColumn("run", F.count_if("start").over(of_person))
    latest = persons.select(F.max(MONTH)).scalar()
    runs = starts.groupBy(NUMBER, "run", "RFM_segment").agg(F.min(MONTH).alias("a"), F.max(MONTH).alias("b"))
    return runs.join(numbers, NUMBER).select(
        PERSON,
        "RFM_segment",
        month_label_from_number("a").alias("valid_from"),
        F.when(F.col("b") < latest, month_label_from_number("b")).alias("valid_to"),
    )
