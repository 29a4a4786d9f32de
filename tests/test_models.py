"""Learned models: held-out quality against constant baselines, and the clustering fixed point."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir

from retailpulse.operators.models import rfm_kmeans_segments
from retailpulse.plans import queries as reports


def _split(pdf):
    hold = pdf.customer_unique_id.str[-1].isin(list("0123"))
    return pdf[~hold], pdf[hold]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_churn_model_beats_the_base_rate(spark, folder):
    pdf = reports.churn_prediction_model(spark, data_dir(folder)).toPandas()
    assert pdf.churn_probability.between(0, 1).all() and pdf.customer_unique_id.is_unique
    learn, hold = _split(pdf)
    rate = learn.label.mean()

    def loss(y, p):
        p = np.clip(p, 1e-15, 1 - 1e-15)
        return float(-np.mean(np.where(y, np.log(p), np.log(1 - p))))

    assert loss(hold.label.values, hold.churn_probability.values) <= loss(hold.label.values, np.full(len(hold), rate)) + 1e-12


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_revenue_forecast_beats_the_mean(spark, folder):
    pdf = reports.clv_forecast_model(spark, data_dir(folder)).toPandas()
    assert (pdf.predicted_revenue >= 0).all()
    learn, hold = _split(pdf)
    actual = hold.actual_revenue.astype(float).values
    rmse = np.sqrt(np.mean((hold.predicted_revenue.values - actual) ** 2))
    base = np.sqrt(np.mean((learn.actual_revenue.astype(float).mean() - actual) ** 2))
    assert rmse <= base + 1e-9


def test_kmeans_is_a_fixed_point(spark):
    pdf = reports.rfm_kmeans_segments(spark, data_dir("odd")).toPandas()
    x = pdf[["f_recency", "f_frequency", "f_monetary"]].values
    k = pdf.cluster.values
    assert set(k) == {0, 1, 2, 3}
    centers = np.array([x[k == j].mean(axis=0) for j in range(4)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), k] <= d.min(axis=1) * (1 + 1e-6) + 1e-12).all()
    assert (np.diff(centers[:, 0]) >= 0).all()


@pytest.mark.parametrize("points", [[], [1], [1, 2], [1, 1, 1, 1, 1], [1, 2, 3, 3, 3, 3], [1, 2, 3, 4, 4, 5, 5]])
def test_clusters_of_few_persons(spark, points):
    rows = [(f"p{i}", n, n, float(n)) for i, n in enumerate(points)]
    persons = spark.createDataFrame(rows, "customer_unique_id string, recency_days int, frequency long, monetary double")
    found = {r.customer_unique_id: (r.cluster, r.f_recency) for r in rfm_kmeans_segments(persons).collect()}
    assert len(found) == len(points) and len({cluster for cluster, _ in found.values()}) == min(4, len(set(points)))
    by_recency = sorted(found.values(), key=lambda x: x[1])
    assert [cluster for cluster, _ in by_recency] == sorted(cluster for cluster, _ in by_recency)
