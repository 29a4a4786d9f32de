"""Corpus jobs by name, on tables with nulls and repeated rows against plain versions, and on empty tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from conftest import data_dir
from test_fill_in_middle import plain_version
from test_spelling import one_edit_apart
from tokenizers import Tokenizer

from retailpulse.llm import lm_scoring, queries, simhash

JOBS = [
    queries.source_mix, queries.url_verdicts, queries.unigram_token_counts, queries.simhash_groups, queries.repeated_passages,
    queries.language_of_documents, queries.nearest_vectors, queries.text_probabilities, queries.bpe_round_trip, queries.exact_copies,
    queries.middles_moved_last, queries.main_texts, queries.spelling_variants,
]
digest = lambda text: sha256(text.encode()).hexdigest()
fold = lambda i, n: crc32(str(i).encode()) % n


def table(name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir('odd')}/{name}.parquet'").fetchall()


@pytest.fixture(scope="module")
def docs():
    return {i: text or "" for i, text in table("documents", "doc_id, text")}


def rows(spark, job):
    return job(spark, data_dir("odd")).collect()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, scratch, job):
    for name in ("documents", "pages", "embeddings"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0


def test_exact_copies(spark, docs):
    groups = {}
    for i, text in docs.items():
        groups.setdefault(text, []).append(i)
    expected = {(i, max(g), len(g), i == max(g), digest(text)) for text, g in groups.items() for i in g}
    found = rows(spark, queries.exact_copies)
    assert len(found) == len(docs) and set(map(tuple, found)) == expected


def test_simhash_groups(spark, docs):
    ids = sorted(docs)
    prints = np.array([simhash.fingerprint(docs[i].encode(), 3) for i in ids], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 3
    group = np.arange(len(ids))
    while True:
        least = np.where(close, group, len(ids)).min(axis=1)
        if (least == group).all():
            break
        group = least
    expected = {(i, f"{p:016x}", ids[g]) for i, p, g in zip(ids, prints.tolist(), group)}
    assert set(map(tuple, rows(spark, queries.simhash_groups))) == expected


def test_repeated_passages(spark, docs):
    words = {i: docs[i].encode().split() for i in sorted(docs)}  # ASCII white space only
    first = {}
    for i, found in words.items():
        for j in range(len(found) - 12):
            first.setdefault(tuple(found[j : j + 13]), i)
    expected = set()
    for i, found in words.items():
        gone = {k for j in range(len(found) - 12) if first[tuple(found[j : j + 13])] < i for k in range(j, j + 13)}
        expected.add((i, len(found), len(gone), digest(b" ".join(w for k, w in enumerate(found) if k not in gone).decode())))
    assert set(map(tuple, rows(spark, queries.repeated_passages))) == expected


def test_languages_of_held_out_documents(spark, docs):
    labels = dict(table("documents", "doc_id, lang"))
    found = {r.doc_id: r for r in rows(spark, queries.language_of_documents)}
    assert {i: r.held_out for i, r in found.items()} == {i: fold(i, 4) == 2 for i in docs}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {i for i, text in docs.items() if not any(map(str.isalpha, text))}
    judged = [i for i, r in found.items() if r.held_out and labels[i] and r.lang_pred != "und"]
    assert sum(found[i].lang_pred == labels[i] for i in judged) >= 0.99 * len(judged)


def test_nearest_vectors(spark):
    finite = lambda x: x is not None and all(c is not None and math.isfinite(c) for c in x)
    vectors = {i: np.array([math.floor(1024 * float(c)) for c in x]) for i, x in table("embeddings", "vec_id, embedding") if finite(x)}
    expected = set()
    for q in (i for i in vectors if i % 100 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, rows(spark, queries.nearest_vectors))) == expected


def test_text_probabilities(spark, docs):
    tokens = {i: [*text.encode().translate(lm_scoring.LOWER).split(), None] for i, text in docs.items()}
    known = Counter(word for i, found in tokens.items() if fold(i, 7) != 2 for word in found)
    total = known.total()
    scores = {r.doc_id: r for r in rows(spark, queries.text_probabilities)}
    assert scores.keys() == docs.keys()
    for i, found in tokens.items():
        r = scores[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 7) == 2, len(found), sum(w in known for w in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in found))
    held_out = [r for r in scores.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_bpe_round_trip(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in docs.items()}
    expected = {
        (i, len(x), sha256(np.array(x, "<u4").tobytes()).hexdigest(), digest(tokenizer.decode(x, skip_special_tokens=False))) for i, x in ids.items()
    }
    assert set(map(tuple, rows(spark, queries.bpe_round_trip))) == expected


def test_middles_moved_last(spark, docs):
    expected = {(i, *plain[:4], digest(plain[4]), digest(text)) for i, text in docs.items() for plain in [plain_version(i, text, 100, 50)]}
    assert set(map(tuple, rows(spark, queries.middles_moved_last))) == expected


def test_spelling_variants(spark):
    found = {r.word: r for r in rows(spark, queries.spelling_variants)}
    assert found and all(len(word) >= 7 and r.n >= 2 for word, r in found.items())
    for word in sorted(found)[::100]:  # each of these against all words
        near = [other for other in found.values() if one_edit_apart(word, other.word)]
        best = min(near, key=lambda r: (-r.n, r.word), default=None)
        form = best if best and best.n >= 10 * found[word].n else None
        assert found[word][1:] == (form and form.word, form.root if form else word, found[word].n, len(near), form and form.n)


def test_url_verdicts(spark):
    urls = dict(table("pages", "page_id, url"))
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def judged(url):
        if url is None or "://" not in url:
            return "", "", None
        rest = url.split("://", 1)[1]
        host = rest[: next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = lambda rule: ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        return host, path, max(filter(fits, rules), key=len, default=None)

    found = rows(spark, queries.url_verdicts)
    assert {r.page_id: (r.host, r.path, r.rule) for r in found} == {i: judged(url) for i, url in urls.items()}
    assert all(r.verdict == rules[r.rule] for r in found if r.rule)
