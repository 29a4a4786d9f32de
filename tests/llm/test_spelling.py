"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from retailpulse.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def made_up_words(n, letters, longest, seed=1):
    """Words of few letters, so that many are near each other and runs of one letter are common."""
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)}
    return {word: rng.choice([1, 2, 5, 20, 50, 300, 3000]) for word in sorted(words)}


def plain_groups(words, ratio=10):
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best is not None and words[best] >= ratio * words[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("aé÷z", 6)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, letters, longest):
    monkeypatch.setattr(spelling, "BLOCK", 16)  # several blocks in each task
    words = made_up_words(500, letters, longest)
    frame = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n long, key int")
    found = spelling.group_variants(frame).collect()
    assert len(found) == len(words) and set(map(tuple, found)) == plain_groups(words)
    assert spelling.group_variants(frame.where("false")).count() == 0


def test_words_are_counted_with_slips(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 20)  # counts leave the task in several parts
    rng = random.Random(2)
    words = ["Bücherei", "bücherei", "ÜBERMUT", "strasse", "Straßenbahn", "kurz", "exactly", "an×other", "naïveté"]
    rows = [(i % 90, " ".join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice(["", "_", "1", "中"]), 1) for i in range(300)]
    rows += [(5, None, 1), (6, "", 1), (None, "strasse strasse", 1)]
    expected = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c <= "Z" else c for c in run)
            h = crc32(f"{'' if i is None else i}:{run}".encode())
            expected[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    docs = spark.createDataFrame(rows, "doc_id int, text string, word int").repartition(3)
    found = dict(spelling.count_words(docs).select("word", F.col("n")).collect())
    assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
    assert "kurz" in dict(spelling.count_words(docs, least_letters=3, slip_every=None).collect())
    assert spelling.count_words(docs.where("false")).count() == 0
