"""Segment rules over every score triple, quarantine expansion of heavy repeats, account rules."""

from __future__ import annotations

from collections import Counter

from retailpulse.functions.segments import segment_label
from retailpulse.operators.quality import REPLICATE_CHUNK, replicate, validate_customers
from retailpulse.sources.readers import bind_schema


def test_segments_over_all_125_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "R_score int, F_score int, M_score int")
    got = Counter(r.s for r in df.select(segment_label().alias("s")).collect())
    assert got == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New / Promising": 20,
        "At Risk (High Value)": 8,
        "At Risk": 22,
        "Lost / Hibernating": 8,
        "Needs Attention": 40,
    }


def test_replicate_is_exact_across_chunks(spark):
    n = 3 * REPLICATE_CHUNK + 17
    df = spark.createDataFrame([("hot", n), ("one", 1), ("none", 0)], "k string, _n long")
    got = Counter(r.k for r in replicate(df, "_n").collect())
    assert got == {"hot": n, "one": 1}


def test_account_rules(spark):
    # Made-up account rows, one per rule, plus a clean one and an exact repeat.
    rows = [
        ("a1", "p1", "1037", "alpha", "SP"),
        ("a2", "p2", None, "beta", "RJ"),
        ("a3", "p3", "123456", "gamma", "MG"),
        ("a4", "p4", "ABC12", "delta", "SP"),
        ("a5", "p5", "0", "   ", "SP"),
        ("a6", "p6", "20040", "eps", None),
        ("a7", "p7", "30100", "zeta", "MG"),
        ("a7", "p7", "30101", "zeta", "MG"),
        ("a8", "p8", "40000", "eta", "BA"),
        ("a8", "p8", "40000", "eta", "BA"),
    ]
    raw = spark.createDataFrame(
        rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    )
    q = validate_customers(bind_schema(raw, "shop_customers")[0])
    got = sorted((r.customer_id, r.reason) for r in q.quarantined.collect())
    assert got == sorted(
        [
            ("a2", "missing_zip"),
            ("a3", "malformed_zip"),
            ("a4", "malformed_zip"),
            ("a5", "missing_city"),
            ("a6", "missing_state"),
            ("a7", "conflicting_account"),
            ("a7", "conflicting_account"),
            ("a8", "repeated_row"),
        ]
    )
    clean = sorted(r.customer_id for r in q.clean.collect())
    assert clean == ["a1", "a8"]
