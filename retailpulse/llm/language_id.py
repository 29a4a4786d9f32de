"""Identify the language of documents by cross-parsing against labelled text.

Each language is learned from a bounded sample of labelled passages, whose
suffix automaton recognises every substring of them. A document is read through
each automaton as a chain of phrases, each the longest that occurs in the
sample. Text in the sample's own language needs few, long phrases, so the
language with the fewest wins. A phrase counts the same in every language, and
so does a byte that the sample doesn't have, so a language with a tiny sample
takes no texts from others.

A phrase that can't go on begins the next one, so each automaton is completed to
a table of next states with a mark where a phrase ends. Texts are cut into
blocks of :data:`BLOCK` bytes, and all blocks of a batch take each step together.

Defined results: a text that is null, or has no letter, is ``und`` with score 0,
and so is every text if nothing was learned; equal costs go to the language that
sorts first; rows without a label, or with a text without letters, teach nothing;
copies of a text count once in the sample. Of very many labels only the most frequent are learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.plans.storage import materialize

UNKNOWN = "und"
#: Bound of the sample: passages per language, and characters per passage.
SAMPLE_PASSAGES = 32
SAMPLE_CHARS = 1000
#: Bounds of what every task holds: languages, and characters of all their samples.
MOST_LANGUAGES = 200
MOST_CHARS = 1_000_000
BLOCK = 512
#: Bytes of text that are parsed together.
TOGETHER = 1 << 20
LETTER = regex.compile(r"\p{L}")
#: ASCII other than lower-case letters separates words.
SPACES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


class Language(NamedTuple):
    name: str
    steps: np.ndarray  # by state and byte class: twice the next state's row, plus 1 where a phrase ends


class Languages(NamedTuple):
    classes: np.ndarray  # of each byte; 0 is padding, 1 any byte that no sample has
    known: list[Language]


def normalise(text: str) -> bytes:
    """Lower-case letters with single spaces between words."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(SPACES).split())


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``."""
    steps: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]
    last = 0
    for byte in text:
        state = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = state
            at = links[at]
        if at >= 0:
            after = steps[at][byte]
            if lengths[after] == lengths[at] + 1:
                links[state] = after
            else:
                copy = len(steps)
                steps.append(dict(steps[after]))
                lengths.append(lengths[at] + 1)
                links.append(links[after])
                links[after] = links[state] = copy
                while at >= 0 and steps[at].get(byte) == after:
                    steps[at][byte] = copy
                    at = links[at]
        last = state
    return steps


def _table(steps: list[dict[int, int]], classes: np.ndarray, width: int) -> np.ndarray:
    """Complete transitions: without a step, the phrase ends and the byte begins the next one.

    In the first state every byte begins a phrase. One that the sample doesn't have is a phrase of its own, and leads back there.
    """
    restart = np.ones(width, np.int32)
    restart[0] = 0
    for byte, state in steps[0].items():
        restart[classes[byte]] = 2 * state * width + 1
    table = np.tile(restart, (len(steps), 1))
    for state, arcs in enumerate(steps[1:], 1):
        for byte, after in arcs.items():
            table[state, classes[byte]] = 2 * after * width
    return table.ravel()


def build_languages(samples: dict[str, bytes]) -> Languages:
    """Automata of normalised sample texts by language."""
    seen = sorted(set(b"".join(samples.values())))
    classes = np.ones(256, np.int32)
    classes[seen] = np.arange(2, len(seen) + 2)
    known = [
        Language(name, _table(suffix_automaton(text), classes, len(seen) + 2))
        for name, text in sorted(samples.items())
    ]
    return Languages(classes, known)


def learn_languages(
    labelled: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    passages: int = SAMPLE_PASSAGES,
    chars: int = SAMPLE_CHARS,
) -> Languages:
    """Learn from at most ``passages`` passages of ``chars`` characters per language, fewer if there are very many languages.

    Each labelled text falls in one of ``passages`` cells by its hash, and each cell takes the
    text with the smallest hash, at a place that the hash picks: a random sample that reruns repeat.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("h", F.xxhash64("text"))
    start = F.pmod(F.xxhash64("h"), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    sample = materialize(
        rows.select("lang", F.pmod("h", F.lit(passages)).alias("cell"), "h",
                    F.substring("text", start.cast("int"), F.lit(chars)).alias("passage"))
        .groupBy("lang", "cell")
        .agg(F.min_by("passage", "h").alias("passage"), F.count("*").alias("n"))
    )
    frequent = sample.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES)
    texts: dict[str, list[str]] = {}
    for row in sample.join(frequent.select("lang"), "lang", "left_semi").orderBy("lang", "cell").collect():
        texts.setdefault(row.lang, []).append(row.passage)
    chars = min(chars, MOST_CHARS // (passages * max(1, len(texts))))
    texts = {lang: [passage[:chars] for passage in found] for lang, found in texts.items()}
    normal = {lang: normalise(" ".join(found)) for lang, found in texts.items()}
    return build_languages({lang: text for lang, text in normal.items() if text})


def phrase_counts(texts: list[bytes], languages: Languages) -> np.ndarray:
    """Phrases of each text in each language."""
    blocks = [text[at : at + BLOCK] for text in texts for at in range(0, len(text), BLOCK)]
    owners = np.repeat(np.arange(len(texts)), [-(-len(text) // BLOCK) for text in texts])
    counts = np.zeros((len(texts), len(languages.known)))
    if not blocks:
        return counts
    sizes = np.fromiter(map(len, blocks), np.int64, len(blocks))
    letters = np.zeros((len(blocks), BLOCK), np.int32)
    letters[np.arange(BLOCK) < sizes[:, None]] = languages.classes[np.frombuffer(b"".join(blocks), np.uint8)]
    steps = np.ascontiguousarray(letters[:, : sizes.max()].T)
    for k, language in enumerate(languages.known):
        at = np.zeros(len(blocks), np.int32)
        phrases = np.zeros(len(blocks), np.int32)
        for step in steps:
            at >>= 1
            at += step
            at = language.steps.take(at)
            phrases += at & 1
        counts[:, k] = np.bincount(owners, phrases, len(texts))
    return counts


def identify(texts: list[str | None], languages: Languages) -> list[tuple[str, float]]:
    """Language and score of each text; the score is the next best language's share of both their phrases, from 0.5 to 1."""
    found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
    if not languages.known:
        return found
    known = [i for i, text in enumerate(texts) if text and LETTER.search(text)]
    while known:
        part, size = [], 0
        while known and size < TOGETHER:
            part.append(known.pop())
            size += len(texts[part[-1]])
        costs = phrase_counts([normalise(texts[i]) or b" " for i in part], languages)
        for i, cost in zip(part, costs):
            best = int(cost.argmin())
            other = np.delete(cost, best).min(initial=np.inf)
            found[i] = languages.known[best].name, float(1 - cost[best] / (cost[best] + other))
    return found


def identify_documents(docs: DataFrame, languages: Languages, text_col: str = "text") -> DataFrame:
    """``docs`` as struct ``row``, with ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.where(batch.notna(), None).tolist()
            yield pd.DataFrame(identify(texts, shared.value), columns=["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("row"), run(F.col(text_col).cast("string")).alias("found"))
    return found.select("row", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame, languages: Languages, text_col: str = "text") -> DataFrame:
    """``docs`` without those that have no language."""
    return identify_documents(docs, languages, text_col).where(F.col("lang_pred") != UNKNOWN).select("row.*")
