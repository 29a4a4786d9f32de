"""Judge page addresses by host rules and by a weighted vocabulary.

An address that a rule fits gets the rule's verdict. All that follows ``://`` in an
address, with its query and fragment and with its percent signs decoded, is searched
for the vocabulary with an Aho-Corasick automaton. Different terms add up their weights:
one strict term, or several soft ones, block the address. A term counts only as a whole word, that is with
no letter or digit on either side, so ``bets`` is not found in ``alphabets``.

The vocabulary is a parameter, and :func:`read_vocabulary` takes it from a table. The one given here has
few terms, of three weights, and is meant as a start.

Defined results: a null address, or one without ``://``, has an empty host and
path, fits no rule and is allowed. Repeated rows are judged alike. An empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: An address is blocked from this weight on.
LIMIT = 10
#: Terms by weight: one strict term blocks; of the others, a telling one with a second term, or three that are common elsewhere too.
BY_WEIGHT = {
    10: "adult camgirls casino casinos escort escorts hentai nsfw porn porno viagra xxx",
    6: "ads adserver affiliate bets betting gambling jackpot payday pills popup replica sex slots spam warez",
    4: "bonus cheap click coupon dating diet farm free girls loan loans lottery pharmacy poker track tracker tracking win winner",
}
VOCABULARY = {term: weight for weight, terms in BY_WEIGHT.items() for term in terms.split()}
#: Terms that a vocabulary may have, as every task holds it.
MOST_TERMS = 1_000_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """All that follows the first ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


def fitting_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule for ``host`` or a parent domain whose path begins ``path``."""
    labels = host.split(".")
    found = (
        rule
        for i in range(len(labels))
        for rule in rules.get(".".join(labels[i:]), ())
        if path.startswith(rule.path)
    )
    return max(found, key=lambda rule: (len(rule.text), rule.text), default=None)


def read_vocabulary(terms: DataFrame) -> dict[str, int]:
    """A vocabulary from a table with columns ``term`` and ``weight``; the last weight in order counts if a term has several."""
    rows = terms.select(F.lower("term"), F.col("weight").cast("int")).where("term <> '' and weight is not null")
    found = rows.orderBy(*rows.columns).limit(MOST_TERMS + 1).collect()
    if len(found) > MOST_TERMS:
        raise ValueError(f"a vocabulary may have at most {MOST_TERMS} terms")
    return dict(map(tuple, found))


def build_automaton(vocabulary: Mapping[str, int]) -> ahocorasick.Automaton:
    """Automaton whose terms carry their weight."""
    terms = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        terms.add_word(term, (term, weight))
    terms.make_automaton()
    return terms


def vocabulary_weight(address: str, terms: ahocorasick.Automaton) -> int:
    """Summed weight of the different terms that stand in ``address`` as whole words."""
    if not len(terms):
        return 0
    address = unquote(address).lower()
    found = {}
    for end, (term, weight) in terms.iter(address):
        start = end + 1 - len(term)
        if not (start and address[start - 1].isalnum()) and not address[end + 1 : end + 2].isalnum():
            found[term] = weight
    return sum(found.values())


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Mapping[str, int] = VOCABULARY,
    limit: int = LIMIT,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Per page: its id, ``host``, ``path``, the ``rule`` that decided (else null), ``weight`` and ``verdict``."""
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    @F.pandas_udf("rule string, weight int, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        terms = build_automaton(vocabulary)
        for hosts, paths, addresses in batches:
            judged = []
            for host, path, address in zip(hosts, paths, addresses):
                rule = fitting_rule(host, path, by_host)
                weight = vocabulary_weight(address, terms)
                blocked = "block" if weight >= limit else "allow"
                judged.append((rule.text if rule else None, weight, rule.verdict if rule else blocked))
            yield pd.DataFrame(judged, columns=["rule", "weight", "verdict"])

    url = F.col(url_col).cast("string")
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    return parts.withColumn("judged", judge("host", "path", "address")).select(id_col, "host", "path", "judged.*")
