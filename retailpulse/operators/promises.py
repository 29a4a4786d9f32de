"""Promise delivery times that nine in ten orders keep, learned from orders delivered before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money_or_zero, ntz_literal
from ..plans.storage import materialize
from .orders import clean_orders

#: Days after which nearly every order has arrived. Of younger ones only the fast have, so none of them is learned from.
SETTLED_DAYS = 60
#: Orders whose weight the mean of all regions has in the mean of one.
PRIOR_ORDERS = 100
#: Promise for an order when none was delivered before.
DEFAULT_PROMISE = 30.0
INPUTS = ("region", "lines", "weight", "volume", "freight")


def known_at_purchase(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: what is known when it is placed, and the days that its delivery took.

    ``actual_days`` is null unless the order was delivered at a readable time; repeated rows count once.
    """
    came, bought = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    days = F.when(F.col("order_status") == "delivered", F.timestamp_diff("SECOND", bought, came) / 86_400)
    placed = clean_orders(orders).groupBy("order_id").agg(
        F.min(F.struct(bought.alias("bought"), F.col("customer_id"), days.alias("actual_days"))).alias("o")
    )
    places = customers.groupBy("customer_id").agg(F.min("customer_state").alias("state"))
    sizes = products.select(
        "product_id",
        F.col("product_weight_g").cast("double").alias("weight"),
        (F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"),
    )
    lines = items.select("order_id", "order_item_id", "product_id", "freight_value").distinct().join(sizes, "product_id", "left")
    size = lambda column: F.log1p(F.coalesce(F.greatest(column, F.lit(0)), F.lit(0)).cast("double"))
    parcels = lines.groupBy("order_id").agg(
        size(F.count(F.lit(1))).alias("lines"),
        size(F.sum("weight")).alias("weight"),
        size(F.sum("volume")).alias("volume"),
        size(F.sum(money_or_zero("freight_value"))).alias("freight"),
    )
    return (
        placed.select("order_id", "o.*")
        .join(places, "customer_id", "left")
        .join(parcels, "order_id", "left")
        .select("order_id", "bought", "actual_days", F.coalesce("state", F.lit("unknown")).alias("state"), *INPUTS[1:])
        .fillna(0.0, subset=list(INPUTS[1:]))
    )


def delivery_promise_model(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: dt.datetime,
    kept: float = 0.9,
    penalty: float = 0.1,
) -> DataFrame:
    """Per order placed from ``cutoff`` on: the days its delivery took, and those promised, which a share of ``kept`` keeps.

    A penalised regression learns how region, size and freight of an order lengthen its delivery. The promise multiplies the
    expected days by what it took to cover ``kept`` of the orders learned from. Only deliveries before ``cutoff`` count.
    """
    c = ntz_literal(cutoff)
    rows = materialize(known_at_purchase(orders, customers, items, products))
    before = (F.col("bought") < c) & (F.col("actual_days") >= 0)
    arrived = F.col("bought") + F.make_dt_interval(secs=F.round(F.col("actual_days") * 86_400)) < c
    delivered = rows.where(before & arrived).withColumn("y", F.log1p("actual_days"))
    settled = delivered.where(F.col("bought") < ntz_literal(cutoff - dt.timedelta(days=SETTLED_DAYS)))
    learn = settled if settled.limit(1).count() else delivered
    new = rows.where(F.col("bought") >= c)

    overall = learn.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.stddev_pop("y").alias("spread")).first()
    if not overall["n"]:
        return new.select("order_id", "actual_days", F.lit(DEFAULT_PROMISE).alias("promised_days"))
    mean = F.lit(overall["mean"])
    regions = learn.groupBy("state").agg(((F.sum("y") + mean * PRIOR_ORDERS) / (F.count("y") + PRIOR_ORDERS)).alias("region"))
    assemble = VectorAssembler(inputCols=list(INPUTS), outputCol="raw")
    with_inputs = lambda df: assemble.transform(df.join(regions, "state", "left").withColumn("region", F.coalesce("region", mean)))
    learn = materialize(with_inputs(learn))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(learn)
    regression = LinearRegression(labelCol="y", regParam=penalty * overall["spread"], solver="normal").fit(scaler.transform(learn))
    expect = lambda df: regression.transform(scaler.transform(df))
    margin = expect(learn).agg(F.percentile_approx(F.col("y") - F.col("prediction"), kept, 10_000)).first()[0]
    promised = F.greatest(F.expm1(F.col("prediction") + F.lit(margin)), F.lit(0.0))
    return expect(with_inputs(new)).select("order_id", "actual_days", promised.alias("promised_days"))
