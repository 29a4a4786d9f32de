"""Group spelling variants: lead each rare word to the frequent word that it is one letter away from.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such a pair is equal before and after the place of the edit. Each
word is therefore sent to a few groups, keyed by its letters without one of
:data:`PARTS` parts, and near words meet in the group whose left-out part holds
the edit. As a key fixes most letters of a word, groups stay small however large
the vocabulary is.

Within a task, the left-out parts of thousands of words at a time are indexed by bit: for
each position and letter, a whole number has the bits of the words with that
letter there. A word's near words come from one pass over its letters, which
keeps the sets of words that agree so far, that had one letter replaced, that
have one letter more and that have one letter less, all words at once.

Defined results: a null text has no words; repeated documents count every time; a word without near
words is its own root; of equally frequent near words the first in code-point
order is the form. An empty input gives an empty result, and other columns of the input aren't read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.plans.storage import materialize

RUN = "[A-Za-zÀ-ÿ]{%d,}"
UPPER = {letter: letter + 32 for letter in range(ord("A"), ord("Z") + 1)}
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form is.
FORM_RATIO = 10
#: One run in so many loses a letter before words are counted.
SLIP_EVERY = 31

PARTS = 3
#: Words that are indexed together.
BLOCK = 4096
#: Different words that a task counts before it passes their counts on.
COUNTED = 1 << 18


def slipped(run: str, seed: int, every: int) -> str:
    """``run``, without one letter if its hash, begun with ``seed``, says so."""
    h = crc32(run.encode(), seed)
    if h % every:
        return run
    gone = h % len(run)
    return run[:gone] + run[gone + 1 :]


def count_words(
    docs: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    slip_every: int | None = SLIP_EVERY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of enough letters and occurrences.

    With ``slip_every``, one run in so many loses a letter first, chosen by a hash of the
    document's id and the run, as if typed in haste. A rare word then has a frequent one nearby.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    runs = re.compile(RUN % least_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for id_, text in zip(batch.column(0), batch.column(1)):
                found = Counter(runs.findall((text.as_py() or "").translate(UPPER)))
                if slip_every:
                    seed = crc32(f"{id_.as_py() or ''}:".encode())
                    for word, n in found.items():
                        counts[slipped(word, seed, slip_every)] += n
                else:
                    counts.update(found)
                if len(counts) > COUNTED:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    parts = rows.mapInArrow(run, "word string, n long").where(F.length("word") >= least_letters)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _in_groups(words: DataFrame) -> DataFrame:
    """Each word in the groups where it may meet near words: ``key``, ``more``, ``later``, the left-out ``part``, ``word``, ``n``.

    A group is for words with some number of letters and for those with one ``more``. ``later`` tells
    whether the key leaves out another part than the first.
    """
    size = F.length("word")
    groups = []
    for more in (0, 1):
        shorter = size - more
        edge = lambda i: F.floor(shorter * i / PARTS).cast("int")
        for i in range(PARTS):
            before = F.substring("word", F.lit(1), edge(i))
            after = F.substring("word", size - (shorter - edge(i + 1)) + 1, shorter - edge(i + 1))
            part = F.substring("word", edge(i) + 1, edge(i + 1) - edge(i) + more)
            key = F.concat_ws(" ", shorter.cast("string"), F.lit(str(i)), before, after)
            groups.append(F.struct(key.alias("key"), F.lit(more).alias("more"), F.lit(i > 0).alias("later"), part.alias("part")))
    return words.select("word", "n", F.explode(F.array(*groups)).alias("g")).select("g.*", "word", "n")


class PositionIndex:
    """Bits of the words of a block, by position and letter."""

    def __init__(self, parts: list[str]) -> None:
        bits: dict[tuple[int, str], list[int]] = {}
        for number, part in enumerate(parts):
            for place, letter in enumerate(part):
                bits.setdefault((place, letter), []).append(number)
        self.bits = {key: _bit_set(numbers) for key, numbers in bits.items()}
        self.sizes = {size: _bit_set([i for i, p in enumerate(parts) if len(p) == size]) for size in set(map(len, parts))}

    def near(self, part: str, among: int, more: bool, later: bool) -> int:
        """Words of ``among`` one edit away from ``part``: with ``more``, those with one letter less, else the others.

        Words with one ``more`` letter meet their equals in another group. With ``later``, pairs are left
        out where the additional letter may as well stand first in its part: the part before finds them.
        """
        bits = self.bits.get
        same, replaced, longer, shorter = among, 0, 0, 0
        ahead = behind = among if later else 0
        for place, letter in enumerate(part):
            here, next_ = bits((place, letter), 0), bits((place + 1, letter), 0)
            shorter = same | shorter & bits((place - 1, letter), 0)
            replaced = replaced & here | same & ~here
            longer = (longer | same) & next_
            ahead &= next_
            if place:
                behind &= bits((place - 1, letter), 0)
            same &= here
        size, sizes = len(part), self.sizes.get
        if more:
            return shorter & ~behind & sizes(size - 1, 0)
        return replaced & sizes(size, 0) | (longer | same) & ~ahead & sizes(size + 1, 0)


def _bit_set(numbers: list[int]) -> int:
    found = bytearray((max(numbers, default=0) >> 3) + 1)
    for number in numbers:
        found[number >> 3] |= 1 << (number & 7)
    return int.from_bytes(found, "little")


def _members(bit_set: int, start: int) -> Iterator[int]:
    """Numbers in a set whose lowest is at least ``start``."""
    bit_set >>= start
    while bit_set:
        low = bit_set & -bit_set
        yield start + low.bit_length() - 1
        bit_set ^= low


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list]]]:
    """Blocks of sorted rows that hold whole groups of several words: where each group starts, and the columns but the key."""
    starts, rows, key, first = [], [[] for _ in range(5)], None, 0
    for batch in batches:
        for group, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if group != key:
                if len(rows[0]) - first == 1:  # the last group had a single word, which has no one to meet
                    for column in rows:
                        column.pop()
                elif rows[0]:
                    starts.append(first)
                    if len(rows[0]) >= BLOCK:
                        yield starts, rows
                        starts, rows = [], [[] for _ in range(5)]
                key, first = group, len(rows[0])
            for column, value in zip(rows, row):
                column.append(value)
    if len(rows[0]) > first:
        starts.append(first)
    yield starts, rows


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: ``word``, ``n_near``, and the most frequent of them as ``near`` with its count ``near_n``."""
    sent = _in_groups(words).repartition("key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for starts, (more, later, parts, names, counts) in _whole_groups(batches):
            index = PositionIndex(parts)
            found = []
            for start, end in zip(starts, [*starts[1:], len(parts)]):
                among = (1 << end) - (1 << start)
                for i in range(start, end):
                    near = index.near(parts[i], among, more[i], later[i])
                    if near:
                        n, word = min((-counts[j], names[j]) for j in _members(near, start))
                        found.append((names[i], near.bit_count(), -n, word))
            columns = list(zip(*found)) or [[]] * 4
            types = pa.string(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "n", "near"])

    found = sent.mapInArrow(run, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a form: where the chain of forms ends.

    Forms are ever more frequent, so chains are short; each round doubles the steps taken.
    """
    at = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = at.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        stepped = materialize(stepped)
        at = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return at


def group_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Per row of ``words`` (different ``word`` values, each with its count ``n``): ``form``, ``root``, ``n``, ``n_near``, ``form_n``."""
    words = materialize(words.select("word", "n"))
    frequent = F.col("near_n") >= form_ratio * F.col("n")
    judged = materialize(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(frequent, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("near_n")).alias("form_n"),
        )
    )
    roots = _with_roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
