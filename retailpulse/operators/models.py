"""Learned alternatives to the rule-based customer metrics, trained with Spark ML.

* ``rfm_kmeans_segments``: four clusters of standardised log RFM features,
  refined to an exact Lloyd fixed point with distributed aggregations;
* ``churn_prediction_model``: probability of no valid purchase in the window
  after a cutoff, from each person's history before it (logistic regression);
* ``clv_forecast_model``: valid revenue in the window after a cutoff
  (ridge regression, clipped at zero).

Models learn from persons outside a holdout (ids ending in 0-3). Both are penalised,
so the less a person's history says about what follows, the closer their forecast
stays to the average of the persons learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_money, ntz_literal, whole_days
from ..plans.storage import materialize

PERSON = "customer_unique_id"
FEATURES = ("f_recency", "f_frequency", "f_monetary")
#: Each round lowers the total distance, so it ends well before; a bound for ties in the last digit.
MOST_ROUNDS = 1000
HOLDOUT_DIGITS = ("0", "1", "2", "3")


# -- clustering -----------------------------------------------------------------------------------


def rfm_features(customers: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and non-negative monetary, standardised over persons."""
    raw = customers.select(
        PERSON,
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    stats = raw.select(
        F.struct(*[F.avg(c).alias(f"mu_{c}") for c in "rfm"], *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"])
    ).scalar()
    cols = []
    for c, name in zip("rfm", FEATURES):
        mu, sd = stats.getField(f"mu_{c}"), stats.getField(f"sd_{c}")
        cols.append(F.when(sd > 0, (F.col(c) - mu) / sd).otherwise(F.lit(0.0)).alias(name))
    return raw.select(PERSON, *cols)


def _sq_dist(center: list[float]) -> Column:
    total = F.lit(0.0)
    for name, v in zip(FEATURES, center):
        total = total + (F.col(name) - F.lit(float(v))) * (F.col(name) - F.lit(float(v)))
    return total


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center (first one on ties)."""
    best, best_d = F.lit(0), _sq_dist(centers[0])
    for i in range(1, len(centers)):
        d = _sq_dist(centers[i])
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def rfm_kmeans_segments(customers: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four clusters of persons at a Lloyd fixed point, numbered by ascending centroid recency.

    If there are no more than ``k`` different points, each is a cluster.
    """
    feats = materialize(rfm_features(customers))
    result = lambda centers: feats.select(PERSON, _nearest(centers).cast("int").alias("cluster"), *FEATURES)
    points = sorted(list(p) for p in feats.select(*FEATURES).distinct().limit(k + 1).collect())
    if len(points) <= k:
        return result(points or [[0.0] * len(FEATURES)])
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, initMode="k-means||").fit(vec)
    centers = sorted((list(map(float, c)) for c in model.clusterCenters()), key=lambda c: c[0])
    centers += [centers[-1]] * (k - len(centers))  # empty ones move to far points below
    for _ in range(MOST_ROUNDS):
        assigned = feats.withColumn("cluster", _nearest(centers))
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
        means = {r["cluster"]: [r[c] for c in FEATURES] for r in rows}
        empty = [i for i in range(len(centers)) if i not in means]
        new = [means[i] for i in range(len(centers)) if i in means]
        if empty:
            own = F.lit(0.0)
            for i, c in enumerate(centers):
                own = F.when(F.col("cluster") == i, _sq_dist(c)).otherwise(own)
            far = assigned.orderBy(F.desc(own), PERSON).limit(len(empty)).collect()
            new.extend([r[c] for c in FEATURES] for r in far)
        new = sorted(new, key=lambda c: c[0])
        moved = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
        centers = new
        if moved <= 1e-12:
            break
    return result(centers)


# -- supervised models ------------------------------------------------------------------------------


def history_features(fact: DataFrame, cutoff: dt.datetime, horizon_days: int = 180) -> DataFrame:
    """Per person with a valid purchase before ``cutoff``: features from that history and the outcome.

    Features use rows before the cutoff only, on a log scale; ``future_revenue`` and
    ``no_purchase`` tell of the valid rows in [cutoff, cutoff + horizon).
    """
    c = ntz_literal(cutoff)
    end = ntz_literal(cutoff + dt.timedelta(days=horizon_days))
    ts = F.col("order_purchase_timestamp")
    valid = fact.where(F.col("is_valid_sale") & F.col(PERSON).isNotNull())
    before = lambda column: F.when(ts < c, F.col(column))
    later = (ts >= c) & (ts < end)
    per = valid.where(ts < end).groupBy(PERSON).agg(
        F.min(before("order_purchase_timestamp")).alias("first_ts"),
        F.max(before("order_purchase_timestamp")).alias("last_ts"),
        F.greatest(F.count_distinct(before("order_id")), F.lit(1)).cast("double").alias("n_orders"),
        F.greatest(F.sum(before("order_revenue")), F.lit(0)).cast("double").alias("spend"),
        F.sum(before("n_items")).cast("double").alias("items"),
        as_money(F.coalesce(F.sum(F.when(later, F.col("order_revenue"))), F.lit(0))).alias("future_revenue"),
        (F.count_if(later) == 0).alias("no_purchase"),
    )
    return per.where(F.col("last_ts").isNotNull()).select(
        PERSON,
        F.log1p(whole_days(c, F.col("last_ts")).cast("double")).alias("recency"),
        F.log1p(whole_days(F.col("last_ts"), F.col("first_ts")).cast("double")).alias("tenure"),
        F.log("n_orders").alias("n_orders"),
        F.log1p("spend").alias("spend"),
        F.log1p(F.col("spend") / F.col("n_orders")).alias("order_value"),
        F.log1p("items").alias("items"),
        "future_revenue",
        "no_purchase",
    )


MODEL_INPUTS = ("recency", "tenure", "n_orders", "spend", "order_value", "items")


def _holdout() -> Column:
    return F.substring(F.col(PERSON), -1, 1).isin(*HOLDOUT_DIGITS)


def _inputs() -> list:
    return [
        VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]


def churn_prediction_model(fact: DataFrame, cutoff: dt.datetime, horizon_days: int = 180) -> DataFrame:
    """Per person active before ``cutoff``: label (no purchase in the window) and its learned probability.

    As if one more person had left and one had stayed, no probability is ever 0 or 1.
    With nobody to learn from it is one half.
    """
    data = materialize(history_features(fact, cutoff, horizon_days).withColumn("y", F.col("no_purchase").cast("double")))
    learn = data.where(~_holdout())
    n = learn.count()
    learned = F.lit(0.0)
    if n:
        regression = LogisticRegression(labelCol="y", featuresCol="features", regParam=0.01, maxIter=100)
        data = Pipeline(stages=[*_inputs(), regression]).fit(learn).transform(data)
        # One column even if all persons learned from stayed.
        learned = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    p = (learned * n + 1) / (n + 2)
    return data.select(PERSON, F.col("no_purchase").alias("label"), p.alias("churn_probability"))


def clv_forecast_model(fact: DataFrame, cutoff: dt.datetime, horizon_days: int = 180, penalty: float = 0.1) -> DataFrame:
    """Per person active before ``cutoff``: revenue in the window and its learned forecast (>= 0).

    ``penalty`` is that of standardised features and revenue. With nobody to learn from the forecast is 0.
    """
    data = materialize(history_features(fact, cutoff, horizon_days).withColumn("y", F.col("future_revenue").cast("double")))
    learn = data.where(~_holdout())
    spread = learn.select(F.stddev_pop("y")).first()[0]
    forecast = F.lit(0.0)
    if spread is not None:
        regression = LinearRegression(labelCol="y", featuresCol="features", regParam=penalty * spread, solver="normal")
        data = Pipeline(stages=[*_inputs(), regression]).fit(learn).transform(data)
        forecast = F.greatest(F.col("prediction"), F.lit(0.0))
    return data.select(PERSON, F.col("future_revenue").alias("actual_revenue"), forecast.alias("predicted_revenue"))
