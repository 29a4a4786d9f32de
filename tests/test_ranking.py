"""Exact distributed buckets equal a brute-force global ranking, ties and odd sizes included."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from retailpulse.operators.ranking import approx_rank_buckets, bucket_of_rank, cut_ranks, exact_rank_buckets


def brute(values, buckets):
    """Brute force: sort by (value, id), bucket of each 1-based rank."""
    order = sorted(values, key=lambda t: (t[1], t[0]))
    n = len(order)
    return {ident: bucket_of_rank(r, n, buckets) for r, (ident, _) in enumerate(order, 1)}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 11, 50, 101])
def test_closed_form_matches_cut_count(n):
    for b in (5, 10):
        cuts = cut_ranks(n, b)
        for r in range(1, n + 1):
            assert bucket_of_rank(r, n, b) == 1 + sum(c < r for c in cuts)


@pytest.mark.parametrize("n,distinct,task_rows", [(7, 3, 2), (250, 2, 16), (1439, 40, 64), (1000, 1000, 200_000)])
def test_exact_buckets_match_brute_force(spark, n, distinct, task_rows):
    rnd = random.Random(n)
    ids = [f"{rnd.getrandbits(64):016x}" for _ in range(n)]
    vals = [(i, Decimal(rnd.randrange(distinct)) / 4) for i in ids]
    df = spark.createDataFrame(vals, "id string, v decimal(18,2)").repartition(4)
    got = {r.id: r.b for r in exact_rank_buckets(df, "id", {"b": "v"}, 5, max_task_rows=task_rows).collect()}
    assert got == brute(vals, 5)


def test_empty_input(spark):
    df = spark.createDataFrame([], "id string, v int")
    assert exact_rank_buckets(df, "id", {"b": "v"}, 5).collect() == []


def test_approximate_buckets_are_exact_when_sample_covers_input(spark):
    vals = [(f"p{i:04d}", i % 9) for i in range(300)]
    df = spark.createDataFrame(vals, "id string, v int")
    got = {r.id: r.b for r in approx_rank_buckets(df, "id", {"b": "v"}, 5).collect()}
    assert got == brute(vals, 5)


def test_approximate_buckets_stay_near_cuts(spark):
    rnd = random.Random(3)
    vals = [(f"{rnd.getrandbits(48):012x}", rnd.randrange(50)) for _ in range(20_000)]
    df = spark.createDataFrame(vals, "id string, v int")
    got = {r.id: r.b for r in approx_rank_buckets(df, "id", {"b": "v"}, 5, sample_rows=5_000).collect()}
    exact = brute(vals, 5)
    order = sorted(vals, key=lambda t: (t[1], t[0]))
    cuts = cut_ranks(len(vals), 5)
    prev = 0
    for r, (ident, _) in enumerate(order, 1):
        assert got[ident] >= prev
        prev = got[ident]
        if got[ident] != exact[ident]:
            assert min(abs(r - c) for c in cuts) <= 0.01 * len(vals)


def test_several_metrics_ranked_together(spark):
    rnd = random.Random(5)
    rows = [(f"{rnd.getrandbits(40):010x}", rnd.randrange(4), rnd.randrange(3), Decimal(rnd.randrange(30)) / 2) for _ in range(900)]
    df = spark.createDataFrame(rows, "id string, a int, b bigint, c decimal(18,2)")
    out = exact_rank_buckets(df, "id", {"ba": "a", "bb": "b", "bc": "c"}, 5, max_task_rows=40).collect()
    for col, idx in (("ba", 1), ("bb", 2), ("bc", 3)):
        want = brute([(r[0], r[idx]) for r in rows], 5)
        assert {r.id: r[col] for r in out} == want, col
