"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from retailpulse.llm import (
    bpe, exact_dedup, exchange, language_id, lm_scoring, mixing, simhash, substring_dedup, token_counts, topk_search, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int, row int"


def corpus(n=60, seed=5):
    """Made-up texts with copies, near copies, shared passages, runs of one word, nulls and odd white space.

    Columns id, size and row clash with names that the operators use inside.
    """
    rng = random.Random(seed)
    words = ["the", "of", "and", "Tree", "river", "stone", "cloud", "über", "don't", "42"] + [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    texts = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(1, 80)))
        kind = i % 10
        texts.append(
            passage if kind == 1 else text + "\n" + passage + " end" if kind == 2 else texts[-1] if kind == 3
            else None if kind == 4 else "" if kind == 5 else "spam " * rng.randint(12, 30) if kind == 6 else text
        )
    texts.append(" ".join(rng.choices(words, k=30_000)) + " <|endoftext|>  \t中文 🙂")
    return [(i, t, "en", f"s{i % 4}" if i % 7 else None, "x", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    rows = corpus()
    by_text = {}
    for i, text, *_ in rows:
        by_text.setdefault(text or "", []).append(i)
    found = {r.id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.label_copies(docs, filter_bits=16).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in by_text.values() for i in g}
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in by_text.values())
    assert exact_dedup.drop_copies(empty).count() == 0


def test_unique_texts_pass_the_filter(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), F.greatest(F.col("id") - 9_999, F.lit(0))).alias("text"))
    twice = rows.union(rows.where("doc_id >= 30000").selectExpr("doc_id + 10000", "text"))
    unique, grouped = exact_dedup._split(twice, "doc_id", "text", False, exact_dedup.FILTER_BITS)
    assert unique.count() + grouped.count() == 50_000
    assert 30_000 <= grouped.count() < 30_000 + 20_000 / 50  # 10,000 equal rows, 10,000 pairs and hardly any other
    small, most = exact_dedup._split(twice, "doc_id", "text", False, 15)  # a full filter sends more rows the other way
    assert small.count() + most.count() == 50_000 and most.count() > grouped.count()


def test_mix_meets_limits(docs, empty):
    plan = mixing.plan_mix(docs, (5, 2, 1), 1.5, 2).collect()
    sizes = {r.source: r.source_size for r in plan}
    targets = {r.source: r.target for r in plan}
    assert len(plan) == docs.count() and None in targets
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes) and all(0 <= r.copies <= 2 for r in plan)
    mixed = mixing.mix_sources(docs, (5, 2, 1), total_share=1.5)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix_sources(empty, (5, 2, 1)).count() == 0


def test_urls(spark):
    urls = ["https://WWW.example.com/en/1", "http://a.example.com/en/", "http://x.net/es/2", "http://x.org/free/bets",
            "http://alphabets.org/free", "http://adult-x.org", "no address", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"),
             url_filter.Rule("www.example.com", "/en/", "allow"), url_filter.Rule("net", "/es/", "block")]
    found = [(r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("www.example.com", "www.example.com/en/", "allow"), ("a.example.com", "example.com/en/", "block"),
        ("x.net", "net/es/", "block"), ("x.org", None, "block"), ("alphabets.org", None, "allow"),
        ("adult-x.org", None, "block"), ("", None, "allow"), ("", None, "allow"),
    ]


def plain_weight(address, vocabulary):
    """Different terms of an address, each looked for by itself."""
    address = unquote(address).lower()
    spots = lambda term: [m.start() for m in re.finditer(f"(?={re.escape(term)})", address)]
    word = lambda at, end: not (at and address[at - 1].isalnum()) and not address[end : end + 1].isalnum()
    return sum(weight for term, weight in vocabulary.items() if any(word(at, at + len(term)) for at in spots(term)))


def test_weights_equal_a_search_for_each_term(spark):
    rng = random.Random(6)
    parts = ["free", "bets", "bet", "s", "-", "/", ".", "%2D", "%22", "?q=", "porn", "PORN", "é", "%C3%A9", "2", "ads", "%61ds", "track", "_", "%"]
    urls = ["http://" + "".join(rng.choices(parts, k=8)) for _ in range(600)]
    table = spark.createDataFrame([("Free", 4), ("bets", 6), ("bet", 6), ("porn", 10), ("ads", 6), ("free-bet", 3), ("", 9), (None, 1), ("é", 4)], "term string, weight int")
    vocabulary = url_filter.read_vocabulary(table)
    assert vocabulary == {"free": 4, "bets": 6, "bet": 6, "porn": 10, "ads": 6, "free-bet": 3, "é": 4}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.weight, r.verdict) for r in url_filter.judge_urls(pages, vocabulary=vocabulary).collect()}
    weights = [plain_weight(url[7:], vocabulary) for url in urls]
    assert found == {i: (w, "block" if w >= 10 else "allow") for i, w in enumerate(weights)}
    assert 0 < sum(w >= 10 for w in weights) < len(urls)
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_ordinary_addresses_are_allowed(spark):
    """Addresses made up in the manner of ordinary sites, not used to choose the terms."""
    paths = """news.example/2021/05/free-track-day-for-schools essex.example/middlesex/farm-shop shop.example/cart?coupon=SPRING&track=1
    library.example/loans/renew?item=9 bank.example/student-loan/winner-stories run.example/track-and-field/results
    garden.example/how-to/grow-girls-love-tomatoes health.example/diet/mediterranean cinema.example/win-a-free-ticket
    docs.example/api/click-events code.example/issue-tracker/42 dairy.example/farm/visit-free music.example/track/7?autoplay=free
    town.example/pharmacy-opening-hours vet.example/cheap-tips recipes.example/poker-night-snacks museum.example/free-entry#track
    uni.example/admissions/loan-office blog.example/dating-the-rocks/geology sport.example/lottery-funding/athletes""".split()
    pages = spark.createDataFrame(list(enumerate("https://" + path for path in paths)), "page_id int, url string")
    assert [paths[r.page_id] for r in url_filter.judge_urls(pages).where("verdict = 'block'").collect()] == []


def test_vocabulary_is_searched_in_query_and_fragment(spark):
    urls = ["http://x.org/search?q=porn", "http://x.org/search?q=%22porn%22", "http://x.org#Casino", "http://x.org/free?a=1#bets", "http://x.org/free?q=alphabets",
            "http://x.org/?next=http://y.org/xxx", "http://x.com/?q=porn"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.judge_urls(pages, [url_filter.Rule("com", "/", "allow")]).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "block", "block", "allow", "block", "allow"]
    assert [r.path for r in found] == ["/search", "/search", "", "/free", "/free", "/", "/"]


def test_token_counts_are_best_cuts():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 3, b"abc": 300, b"bc": 1, b"cab": 40}
    counter = token_counts.UnigramCounter(ranks)

    def best(word):
        if not word:
            return 0.0, 0
        cuts = [(best(word[:i]), counter.scores.get(word[i:])) for i in range(len(word))]
        return max((s + p, n - 1) for (s, n), p in cuts if p is not None)

    rng = random.Random(1)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(200)]
    assert counter.count_texts(words + [""]) == [-best(w.encode())[1] for w in words] + [0]


def test_simhash_groups(docs, empty):
    prints = [simhash.fingerprint((t or "").encode(), 3) for _, t, *_ in corpus()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.id: (r.fingerprint, r.component) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_crowded_buckets_link_alike(spark, monkeypatch):
    rng = random.Random(2)
    prints = sorted({sum(1 << b for b in rng.sample(range(12), 5)) for _ in range(60)})
    frame = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, id long")
    plain = {frozenset(r) for r in simhash.connected_components(simhash.close_links(frame, 3)).collect()}
    monkeypatch.setattr(simhash, "BUCKET", 4)
    assert {frozenset(r) for r in simhash.connected_components(simhash.close_links(frame, 3)).collect()} == plain


@pytest.mark.parametrize("width", [5, 13])
def test_repeated_passages(docs, empty, width):
    first, texts = {}, {i: (t or "").encode().split() for i, t, *_ in corpus()}
    for i, words in texts.items():
        for j in range(len(words) - width + 1):
            first.setdefault(tuple(words[j : j + width]), i)
    found = {r.doc_id: (r.n_words, r.kept) for r in substring_dedup.remove_repeats(docs, width).collect()}
    for i, words in texts.items():
        gone = {k for j in range(len(words) - width + 1) if first[tuple(words[j : j + width])] < i for k in range(j, j + width)}
        assert found[i] == (len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_language(spark, empty):
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    rows = [(i, make(["th", "er", "on"] if i % 2 else ["ei", "sch", "un"]), "en" if i % 2 else "de") for i in range(80)]
    frame = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 -", None)], "doc_id int, text string, lang string")
    languages = language_id.learn_languages(frame.where("doc_id < 40"))
    found = {r.row.doc_id: r.lang_pred for r in language_id.identify_documents(frame, languages).collect()}
    assert found == {i: lang for i, _, lang in rows} | {90: "und", 91: "und"}
    assert language_id.keep_identified(empty, language_id.learn_languages(empty)).count() == 0


def test_phrases_are_the_longest_of_the_sample():
    rng = random.Random(8)
    words = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))
    samples = {"a": words("abcd", 80).encode(), "b": words("bcde", 300).encode()}
    texts = [words("abcdez", rng.randint(1, 200)).encode() for _ in range(40)] + [b"", b"z"]

    def phrases(text, sample):
        count = 0
        for block in (text[at : at + language_id.BLOCK] for at in range(0, len(text), language_id.BLOCK)):
            while block:
                size = next(n for n in range(len(block), -1, -1) if block[:n] in sample)
                block, count = block[max(1, size) :], count + 1
        return count

    found = language_id.phrase_counts(texts, language_id.build_languages(samples))
    plain = np.array([[phrases(text, sample) for sample in samples.values()] for text in texts])
    assert (found == plain).all()


def test_a_tiny_sample_takes_no_documents(spark):
    rng = random.Random(9)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    rows = [(i, make(["th", "er", "on"] if i % 2 else ["ei", "sch", "un"]), "en" if i % 2 else "de") for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    tiny = frame.union(spark.createDataFrame([(90, "ok", "xx")], frame.schema))
    identify = lambda labelled: {r.row.doc_id: r.lang_pred for r in language_id.identify_documents(frame, language_id.learn_languages(labelled)).collect()}
    assert identify(tiny) == identify(frame) == {i: lang for i, _, lang in rows}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-5, 6, (300, 40))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk_search.top_k(frame.where("vec_id % 50 = 0"), frame, 7).collect()
    expected = set()
    for q in range(0, 300, 50):
        ranked = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked)}
    assert set(map(tuple, found)) == expected


def test_text_probabilities(docs, empty):
    scores = {r.id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    known, sizes = {None: 0}, {}
    for i, text, *_ in corpus():
        sizes[i] = [*(text or "").encode().translate(lm_scoring.LOWER).split(), None]
        for word in sizes[i] if i % 3 else ():
            known[word] = known.get(word, 0) + 1
    total = sum(known.values())
    for i, words in sizes.items():
        base = sum(np.log10((known.get(w, 0) + 1) / (total + len(known) + 1)) for w in words)
        assert (scores[i].n_tokens, scores[i].n_known) == (len(words), sum(w in known for w in words))
        assert scores[i].base_score == pytest.approx(base) and scores[i].score <= 0
    assert lm_scoring.score_texts(empty, F.lit(True)).count() == 0


def test_large_corpora_are_dealt_to_more_partitions(docs, empty, monkeypatch):
    plain = sorted(lm_scoring.score_texts(docs, F.lit(True)).collect(), key=repr)
    kept = sorted(substring_dedup.remove_repeats(docs).collect())
    session = exchange.partitions_of(docs)
    size = sum(len((text or "").encode()) for _, text, *_ in corpus())
    monkeypatch.setattr(exchange, "PARTITION_BYTES", 10_000)
    with exchange.dealt_by_size(docs):
        assert exchange.partitions_of(docs) == -(-size // 10_000) > session
    with exchange.dealt_by_size(empty):
        assert exchange.partitions_of(docs) == session
    assert exchange.partitions_of(docs) == session
    assert sorted(substring_dedup.remove_repeats(docs).collect()) == kept
    again = sorted(lm_scoring.score_texts(docs, F.lit(True)).collect(), key=repr)
    assert [r[:4] for r in again] == [r[:4] for r in plain] and np.allclose([r.score for r in again], [r.score for r in plain])


def test_rows_that_share_an_id_are_scored_apart(spark):
    rows = [(1, "a b a"), (1, "b"), (1, "b"), (None, "a b a"), (None, "c"), (2, "b"), (3, "c")]
    scores = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert sorted((r.id or 0, r.n_tokens) for r in scores) == [(0, 2), (0, 4), (1, 2), (1, 2), (1, 4), (2, 2), (3, 2)]
    assert len({round(r.score, 9) for r in scores}) == len({text for _, text in rows})


@pytest.mark.parametrize("share", [18, 7])  # all words in every task's table, then most of them looked up
def test_scores_mix_counts_of_all_pairs(docs, share):
    training = F.col("doc_id") % 3 != 0
    scores = {r.id: r.score for r in lm_scoring.score_texts(docs, training, word_share=share, pair_share=share).collect()}
    text = F.coalesce("text", F.lit(""))
    rows = docs.where(training).select(text.cast("binary").alias("text"), (F.pmod(F.xxhash64(text), F.lit(8)) == 0).alias("deleted"))
    weights = lm_scoring.learn_model(rows, share, share)[0].weights
    assert np.allclose(weights.sum(axis=1), 1)
    assert np.allclose(weights, lm_scoring.learn_model(rows, 12, 12)[0].weights)
    texts = {i: [None, *(t or "").encode().translate(lm_scoring.LOWER).split(), None] for i, t, *_ in corpus()}
    words = Counter(w for i, t in texts.items() if i % 3 for w in t[1:])
    total = sum(words.values())
    pairs = Counter((v, w) for i, t in texts.items() if i % 3 for v, w in zip(t, t[1:]))
    for i, tokens in texts.items():
        score = 0
        for v, w in zip(tokens, tokens[1:]):
            estimates = pairs[v, w] / max(1, words[v]), words[w] / total, 1 / (len(words) + 1)
            score += np.log10(weights[words[v].bit_length()] @ estimates)
        assert scores[i] == pytest.approx(score)


def test_bpe_matches_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    content, tokenizer = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    tokens = bpe.decode_documents(bpe.encode_documents(docs, content), content)
    found = {r.doc_id: (list(np.frombuffer(r.token_ids, "<u4")), r.text) for r in tokens.collect()}
    assert found == {i: (tokenizer.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, *_ in corpus()}


def test_pipeline_stages(spark, docs, empty):
    for frame in (docs, empty):
        for name, stage in corpus_pipeline.STAGES:
            columns, frame = frame.columns, stage(spark, frame, "")
            assert name == "bpe_encoding" or frame.columns == columns
            frame = spark.createDataFrame(frame.collect(), frame.schema)
    assert frame.count() == 0
