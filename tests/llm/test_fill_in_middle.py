"""Texts rearranged for filling in the middle, against a plain version and back again."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from retailpulse.llm import fill_in_middle as fim


def made_up_texts(n=150, seed=3):
    rng = random.Random(seed)
    parts = ["a", "über", "中文 ", "🙂", "\n", "\n", "\n\n", "\r\n", "\x0b", "\x8a", "Ċ", "word " * 9, "<", "<P"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]
    return texts + [None, "", "\n", "no break", "one\n", "holds <M> itself\n\n", "\n" * 3000, "long " * 40_000 + "\nend"]


def plain_version(doc_id, text, rate, share):
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    a, b = sorted([h1 % (n + 1), h2 % (n + 1)])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    if h4 % 100 < share:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate, share", [(100, 50), (60, 20)])
def test_texts_are_cut_at_lines_and_restored(spark, rate, share):
    rows = [*enumerate(made_up_texts()), (None, "a\nb\nc"), (3, "a\nb\nc"), (3, "a\nb\nc")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, form string")
    moved = fim.rearrange(docs.repartition(3), rate, share)
    found = moved.withColumn("restored", fim.restored("text", "form")).collect()
    expected = [(i, *plain_version(i, t, rate, share), t or "") for i, t in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.rearrange(docs.where("false")).count() == 0


def test_other_names_and_types(spark):
    docs = spark.createDataFrame([("k", "a\nb")], "key string, body string")
    (row,) = fim.rearrange(docs, id_col="key", text_col="body").select("id", "n", fim.restored("text", "form")).collect()
    assert tuple(row) == ("k", 2, "a\nb")


def test_line_ends_by_number_and_place():
    rng = np.random.default_rng(1)
    text = rng.choice(np.array([0, 9, 10, 11, 127, 128, 138, 255], np.uint8), 999)
    ends = fim.LineEnds(text)
    places = np.flatnonzero(text == 10) + 1
    assert (ends.after(np.arange(1, len(places) + 1)) == places).all()
    assert (ends.up_to(np.arange(1000)) == [np.count_nonzero(text[:i] == 10) for i in range(1000)]).all()


def test_slices_of_a_batch_are_cut_alike():
    texts = pa.array([t or "" for t in made_up_texts(40)])
    draws = np.arange(len(texts)) * 7919
    whole = fim.cut_lines(texts, draws, draws // 3)
    part = fim.cut_lines(texts.slice(5, 20), draws[5:25], draws[5:25] // 3)
    assert all((a[5:25] == b).all() for a, b in zip(whole, part))
