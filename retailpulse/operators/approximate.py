"""Approximate variants for very large inputs: sketches and quantile summaries.

Each keeps the exact answer where it is cheap (small groups) and trades a
bounded, stated error for one-pass, fixed-size aggregation buffers elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import pad_zip
from .customers import PERSON

# The sketch keeps 2**14 persons a month: exact up to there, then with a relative standard deviation below 1%.
SKETCH_BITS = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(fact: DataFrame) -> DataFrame:
    """Distinct buying persons per month from a theta sketch, in one pass; exact for small months."""
    rows = fact.where(F.col("is_valid_sale") & F.col(PERSON).isNotNull())
    persons = F.theta_sketch_estimate(F.theta_sketch_agg(PERSON, SKETCH_BITS))
    return rows.groupBy("order_year_month").agg(persons.cast("bigint").alias("approx_customers"))


def approx_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Per region: exact row count and approximate 50th, 90th and 99th percentile of order revenue."""
    q = F.percentile_approx(F.col("order_revenue").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact.where(F.col("is_valid_sale"))
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("q"))
        .select(
            "customer_state",
            "n_rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_zip_centroids(geolocation: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median point per zip from quantile summaries, in one pass.

    The summary of a zip with few points holds them all. There the second position asked for is the
    upper of the two middle points, or the middle one again, so the mean of both is the exact median.
    """
    middle = [0.5, 0.5 + 1 / QUANTILE_ACCURACY]

    def median(column: str) -> Column:
        found = F.percentile_approx(column, middle, QUANTILE_ACCURACY)
        return ((found[0] + found[1]) / 2).cast("double")

    return (
        geolocation.groupBy(pad_zip("geolocation_zip_code_prefix", config.zip_width).alias("zip"))
        .agg(median("geolocation_lat").alias("lat"), median("geolocation_lng").alias("lng"))
        .where(F.col("zip").isNotNull())
    )
