"""Forecast each region's monthly sales with a regression learned across regions and months."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_money, month_label_from_number, month_number_from_label
from .sales import STATE, state_monthly_sales

#: Months whose mean sales are the scale of a region, and the shorter and longer means compared with it.
SCALE_MONTHS, RECENT_MONTHS, YEAR = 6, 3, 12
INPUTS = ("recent", "year", "ahead")


def monthly_grid(fact: DataFrame, last_month: int) -> DataFrame:
    """``sales`` of every region in every month (``m``, months since year 0) from the first valid purchase on.

    A month without sales has 0. Regions and months are few, whatever the number of orders.
    """
    monthly = state_monthly_sales(fact).select(
        STATE, month_number_from_label("order_year_month").alias("m"), F.col("total_sales").alias("sales")
    )
    months = monthly.agg(F.min("m").alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", F.greatest("first", F.lit(last_month)))).alias("m")
    )
    every = monthly.select(STATE).distinct().join(months)
    return every.join(monthly, [STATE, "m"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)))


def _examples(grid: DataFrame, horizon: int) -> DataFrame:
    """What is known of each region at the end of each month ``m``, and the sales ``ahead`` months later.

    Means are relative to the region's scale, so that large and small regions teach the same.
    """
    past = Window.partitionBy(STATE).orderBy("m")
    mean = lambda months: F.avg(F.col("sales").cast("double")).over(past.rowsBetween(1 - months, 0))
    later = F.array(*[
        F.struct(F.lit(h).alias("ahead"), F.lead("sales", h).over(past).cast("double").alias("target")) for h in range(1, horizon + 1)
    ])
    known = grid.select(
        STATE, "m", F.greatest(mean(SCALE_MONTHS), F.lit(0.01)).alias("scale"),
        mean(RECENT_MONTHS).alias("recent"), mean(YEAR).alias("year"), F.row_number().over(past).alias("months"), later.alias("later"),
    )
    relative = [(F.col(c) / F.col("scale")).alias(c) for c in ("recent", "year")]
    return known.select(STATE, "m", "scale", "months", *relative, F.inline("later"))


def sales_forecast_model(fact: DataFrame, first_month: str, horizon: int = 3, penalty: float = 0.01) -> DataFrame:
    """Per region with sales before ``first_month`` (``yyyy-MM``) and each of ``horizon`` months from it: actual and forecast sales.

    Learned from orders before ``first_month`` alone: from each earlier month, what followed it. Where these are too few
    to learn from, the forecast is the region's mean of the last months. A forecast is never below 0.
    """
    year, month = map(int, first_month.split("-"))
    start = 12 * year + month - 1
    grid = monthly_grid(fact.where(F.col("order_year_month") < first_month), start - 1)
    examples = _examples(grid, horizon).withColumn("weight", F.col("scale") * F.col("scale"))
    # Regions times months: small enough to sort in one task, so that equal input gives equal forecasts.
    learn = examples.where(f"target is not null and months >= {SCALE_MONTHS}").withColumn("y", F.col("target") / F.col("scale"))
    learn = VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(learn.coalesce(1).sort(STATE, "m", "ahead"))
    now = examples.where(F.col("m") == start - 1)
    growth = F.lit(1.0)
    if learn.count() > 10 * len(INPUTS):
        model = LinearRegression(labelCol="y", weightCol="weight", regParam=penalty, solver="normal").fit(learn)
        growth = F.lit(float(model.intercept))
        for name, factor in zip(INPUTS, model.coefficients):
            growth += F.col(name) * float(factor)
    forecast = now.select(
        STATE, (F.lit(start - 1) + F.col("ahead")).alias("m"), F.round(F.greatest(growth * F.col("scale"), F.lit(0.0)), 2).alias("predicted_sales")
    )
    actual = state_monthly_sales(fact).select(STATE, F.col("order_year_month"), "total_sales")
    return forecast.select(STATE, month_label_from_number("m").alias("order_year_month"), "predicted_sales").join(
        actual, [STATE, "order_year_month"], "left"
    ).select(STATE, "order_year_month", as_money(F.coalesce("total_sales", F.lit(0))).alias("actual_sales"), "predicted_sales")
