"""Points for zips that no observed point belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..functions.columns import ZIP_PATTERN, pad_zip


def nearest_zip_points(customers: DataFrame, zips: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each customer zip that isn't among ``zips``, the point of the known zip with the closest number.

    Known and unknown zips are put in order together, so the closest known ones are the last before
    and the first after each zip. Five-digit zips are at most 100,000, whatever the number of accounts
    and points, so one task orders them all.
    """
    known = zips.where(F.col("zip").rlike(ZIP_PATTERN)).select("zip", F.struct("zip", "lat", "lng").alias("point"))
    wanted = (
        customers.select(pad_zip("customer_zip_code_prefix", config.zip_width).alias("zip"), "customer_id")
        .where(F.col("zip").rlike(ZIP_PATTERN))
        .groupBy("zip")
        .agg(F.count_distinct("customer_id").alias("n_accounts"))
    )
    in_order = Window.orderBy("zip")
    below = F.last("point", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first("point", ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    both = wanted.join(known, "zip", "full").select("*", below.alias("below"), above.alias("above"))
    gap = lambda side: F.abs(F.col("zip").cast("int") - F.col(f"{side}.zip").cast("int"))
    nearest = F.when(F.coalesce(gap("above") < gap("below"), F.col("below").isNull()), F.col("above")).otherwise(F.col("below"))
    return both.where("point is null").withColumn("nearest", nearest).select(
        "zip",
        "n_accounts",
        F.col("nearest.zip").alias("nearest_zip"),
        gap("nearest").alias("zip_gap"),
        F.col("nearest.lat").cast("double").alias("lat"),
        F.col("nearest.lng").cast("double").alias("lng"),
    )
