"""Exact medians per group equal pandas' medians, whichever path a group takes."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from retailpulse.operators.medians import exact_medians


@pytest.mark.parametrize("limit,bins", [(10**9, 512), (50, 8), (7, 4)])
def test_medians_match_pandas(spark, limit, bins):
    rnd = random.Random(limit)
    rows = []
    for key, n in (("hot", 700), ("even", 40), ("odd", 41), ("one", 1), ("ties", 60)):
        for _ in range(n):
            a = rnd.choice([1.5, 2.0, 2.0, 3.25]) if key == "ties" else round(rnd.uniform(-50, 50), 3)
            rows.append((key, a, None if rnd.random() < 0.1 else rnd.gauss(0, 10)))
    rows.append(("nulls", None, None))
    df = spark.createDataFrame(rows, "k string, a double, b double")
    got = {r.k: (r.a, r.b) for r in exact_medians(df, "k", ["a", "b"], max_group_rows=limit, bins=bins).collect()}
    want = pd.DataFrame(rows, columns=["k", "a", "b"]).groupby("k")[["a", "b"]].median()
    assert set(got) == set(want.index)
    for k, (a, b) in got.items():
        for g, w in ((a, want.loc[k, "a"]), (b, want.loc[k, "b"])):
            if pd.isna(w):
                assert g is None
            else:
                assert g == pytest.approx(w, rel=0, abs=1e-12), k
