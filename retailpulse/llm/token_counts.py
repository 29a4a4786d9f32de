"""Count the tokens of documents under a unigram tokenizer.

A unigram tokenizer cuts each pre-token into the pieces with the highest summed
log probability. The different pre-tokens of a batch are walked as a trie, in
sorted order: the best score of each prefix stays on a stack while the walk is
below it, so a prefix that many words share is scored once. Only the number of
pieces is kept for each word, and a document's count is a sum of lookups.

Piece probabilities follow Zipf's law from the pieces' ranks in a vocabulary
file, so nothing is trained. Equal scores go to the cut with fewer pieces.

Defined results: a null or empty text has 0 tokens; repeated rows count alike.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.llm.pretokens import pieces, split

#: Words whose count a worker remembers; it starts afresh beyond that.
REMEMBERED = 500_000


def read_pieces(path: str) -> dict[bytes, int]:
    """Pieces and ranks of a vocabulary file with a base64 piece and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


class UnigramCounter:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        total = math.log(len(ranks)) + 0.5772156649  # the harmonic number of the vocabulary's size
        self.scores = {piece: -math.log((rank + 1) * total) for piece, rank in ranks.items()}
        lengths: dict[int, set[int]] = {}
        for piece in ranks:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {last: sorted(found) for last, found in lengths.items()}
        self.counts: dict[str, int] = {}

    def count_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
        """Each different word with its number of pieces, in the order of the trie."""
        scores, lengths = self.scores, self.lengths
        best = [(0.0, 0)]  # of each prefix of the current path: score and negated number of pieces
        path = b""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top = (-math.inf, 0)
                for length in lengths.get(word[end - 1], ()):
                    if length > end:
                        break
                    score = scores.get(word[end - length : end])
                    if score is not None:
                        before, pieces_ = best[end - length]
                        top = max(top, (before + score, pieces_ - 1))
                best.append(top)
            path = word
            yield word, -best[-1][1]

    def count_texts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        words = [split(piece) for text in texts for piece in pieces(text)]
        owners = [i for i, text in enumerate(texts) for _ in pieces(text)]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        new = set(chain.from_iterable(words)).difference(self.counts)
        self.counts.update((word.decode(), n) for word, n in self.count_words(word.encode() for word in new))
        totals = [0] * len(texts)
        for owner, found in zip(owners, words):
            totals[owner] += sum(map(self.counts.__getitem__, found))
        return totals


def slices(texts: list[str], chars: int = 1 << 22) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``n_tokens``. ``ranks`` comes from :func:`read_pieces`."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series([n for part in slices(texts) for n in counter.count_texts(part)], dtype="int64")

    return docs.select(F.col(id_col), count(F.col(text_col).cast("string")).alias("n_tokens"))
