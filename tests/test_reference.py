"""Every report with a reference statement equals it, on the sample and on the odd tables."""

from __future__ import annotations

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark
from conftest import data_dir

from retailpulse.plans import queries as reports
from retailpulse.plans.reference import reference_names, reference_sql

NAMES = [n for n in reference_names() if hasattr(reports, n)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, name):
    path = data_dir(folder)
    df = getattr(reports, name)(spark, path)
    cols, expected = rows_of_duck(duck(path), reference_sql(name))
    assert df.columns == cols
    assert diff(rows_of_spark(df), expected) == ""


def test_scores_with_narrowed_ranges_match_reference(spark):
    """Force the sampled-range narrowing (tiny per-task bound) on real tables."""
    from retailpulse.config import AnalyticsConfig
    from retailpulse.operators import customers as customer_ops
    from retailpulse.plans.analytics import OrderAnalytics

    path = data_dir("sf0.01")
    config = AnalyticsConfig(rank_selection_rows=300)
    run = OrderAnalytics.from_folder(spark, path, config)
    df = customer_ops.rfm_scores(run.metrics, config, run.n_persons).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_score"
    )
    _, expected = rows_of_duck(duck(path), reference_sql("rfm_scores"))
    assert diff(rows_of_spark(df), expected) == ""
