"""Numbering within groups equals a plain per-group sort, with hot groups split across ranges."""

from __future__ import annotations

import random

import pytest

from retailpulse.operators.sequences import number_within_groups


@pytest.mark.parametrize("task_rows", [10**9, 97, 13])
def test_numbering_matches_sorting(spark, task_rows):
    rnd = random.Random(task_rows)
    rows = []
    for g, n in (("hot", 600), ("a", 5), ("b", 1), ("c", 40)):
        for i in range(n):
            rows.append((g, rnd.randrange(200), f"o{i:04d}-{rnd.getrandbits(16):04x}"))
    df = spark.createDataFrame(rows, "g string, t int, oid string")
    out = number_within_groups(df, "g", ["t", "oid"], "t", max_task_rows=task_rows).collect()
    got = {(r.g, r.oid): (r.seq, r.prev_t) for r in out}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered):
            want[(g, r[2])] = (i + 1, ordered[i - 1][1] if i else None)
    assert got == want
