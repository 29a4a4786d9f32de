"""Log probability of texts under a word model with deleted interpolation.

The probability of a word after another mixes three estimates:

* how often it followed that word, ``c(v, w) / c(v)``,
* how often it occurs at all, ``c(w) / N``,
* an equal share for each known word and for one unknown word, ``1 / (V + 1)``.

The mixture's weights depend on how frequent the preceding word is, by powers of two
of its count. They are learned by expectation-maximisation on an eighth of the training texts, with
counts from which these texts are deleted. Scores then use all training counts.
A text's tokens are its words, with A-Z in lower case, and an end, which also
stands before the first word.

All words and all pairs of neighbours are counted, so the counts grow with the
corpus. They stay spread over partitions. Every task also holds the frequent words
and pairs, in tables bounded by arithmetic: at most ``2**18`` words can have a share
of ``2**-18`` of all tokens. What a task does not find there it looks up in the
full counts by an exchange: where a pair's rarer word is counted, or, if both are
rare, first where the preceding word is and then where the word itself is.

Defined results: a null text is empty and has only its end; without training
texts every token has probability 1; every row gets the score of its own text, also
if it shares its id or has none; an empty input gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.llm.exchange import PACKED, Tally, dealt_by_size, deliver, pack, partitions_of, unpack
from retailpulse.llm.words import Words, mix, sliced_words
from retailpulse.plans.storage import materialize

#: Least share of all tokens, as a power of two, of the words and pairs that every task holds.
WORD_SHARE, PAIR_SHARE = 18, 20
#: One in so many training texts is deleted from the counts to learn the weights.
DELETED_EVERY = 8
ROUNDS = 50
#: The end of a text, among the words' keys.
END = np.uint64(0x656E64)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Counts of words, of pairs of frequent words, of pairs that end or start in a rarer word, and of pairs of rarer words.
WORDS, PAIRS, END_PAIRS, START_PAIRS, RARE_PAIRS = range(5)
#: Events of deleted texts, and those that still lack their word's count.
EVENTS, OPEN_EVENTS = 5, 6
#: Tasks that add up the events.
EVENT_PARTS = 8
#: Questions for each kind of pair, and for the word after a rarer one; sums by column.
ASK_PAIR, ASK_END, ASK_START, ASK_RARE, ASK_WORD, SUMS = range(7, 13)
#: Bits of a half-rare pair's name that hold the frequent word; the rest are the rarer word's own highest bits.
PLACE_BITS = np.uint64(20)
#: Two counts of a rarer word or pair share one number, the first in its upper half.
HALF = 32
#: One for each power of two of a preceding word's count.
BUCKETS = 64


class Counts(NamedTuple):
    """Sorted names with their count in all training texts and in the deleted ones."""

    names: np.ndarray
    all: np.ndarray
    deleted: np.ndarray

    def find(self, names: np.ndarray) -> np.ndarray:
        """Position of each name, or -1."""
        if not len(self.names):
            return np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, at, -1)

    def of(self, names: np.ndarray) -> np.ndarray:
        """Count of each name in all training texts."""
        return np.append(self.all, 0)[self.find(names)]


class Model(NamedTuple):
    tokens: int
    deleted_tokens: int
    distinct: int
    words: Counts
    pairs: Counts
    weights: np.ndarray  # by bucket: of pairs, words and the equal share

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all tokens: key, text, and position in ``words`` or -1."""
        keys, texts = with_ends(words)
        return keys, texts, self.words.find(keys)

    def pair_names(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A number for each pair of positions."""
        return (before * len(self.words.names) + words).astype(np.uint64)

    def log_probability(self, pair_counts: np.ndarray, before_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        weights = self.weights[bucket_of(before_counts)]
        follows = pair_counts / np.maximum(1, before_counts)
        alone = word_counts / max(1, self.tokens)
        return np.log10(weights[:, 0] * follows + weights[:, 1] * alone + weights[:, 2] / (self.distinct + 1))


def bucket_of(counts: np.ndarray) -> np.ndarray:
    """0 for 0, and from 1 on by powers of two."""
    return np.frexp(counts)[1]


def previous(tokens: np.ndarray) -> np.ndarray:
    """What stands before each token: before a text's first word an end, that of the text before it or the last one."""
    return np.roll(tokens, 1)


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, and the position of each one's text in ``words``."""
    ends = np.cumsum(words.sizes)
    return np.insert(words.keys, ends, END), np.repeat(np.arange(len(ends)), words.sizes + 1)


def half_rare_names(frequent: np.ndarray, rarer: np.ndarray) -> np.ndarray:
    """Names of pairs of a frequent word's position and the first 44 bits of a rarer word's key.

    From about ten million different words on, a few rarer words share these bits, and the counts of their pairs.
    """
    return rarer >> PLACE_BITS << PLACE_BITS | frequent.astype(np.uint64)


def rare_names(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """64-bit names of pairs of keys."""
    return mix(mix(before) + words)


def word_places(names: np.ndarray, partitions: np.uint64) -> np.ndarray:
    """Partitions of words' keys. Names of half-rare pairs go where their rarer word goes."""
    return mix(names >> PLACE_BITS) % partitions


def _word_counts(training: DataFrame) -> DataFrame:
    """Packed counts of all words, each at the partition that its key names."""
    partitions = np.uint64(partitions_of(training))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            deleted = np.asarray(batch.column(1).cast(pa.int64()))
            for words in sliced_words(batch.column(0), LOWER):
                keys, texts = with_ends(words)
                tally.add(keys, np.ones(len(keys), np.int64), deleted[words.rows][texts])
        names, all_, gone = tally.sums()
        yield pack(WORDS, word_places(names, partitions), names, all_, gone)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for _, *arrays in unpack(batches):
            tally.add(*arrays)
        names, all_, gone = tally.sums()
        yield pack(WORDS, word_places(names, partitions), names, all_, gone)

    return materialize(deliver(training.select("text", "deleted").mapInArrow(count, PACKED), add, PACKED))


def _collected(packed: DataFrame) -> Counts:
    """Bounded packed counts, in this process."""
    tally = Tally()
    for _, *arrays in unpack(packed.toArrow().to_batches()):
        tally.add(*arrays)
    return Counts(*tally.sums())


def _frequent(counts: DataFrame, least: float) -> Counts:
    """Those with a count of at least ``least``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, *arrays in unpack(batches):
            names, all_, gone = arrays
            chosen = all_ >= least
            yield pack(WORDS, np.zeros(int(chosen.sum()), np.int64), names[chosen], all_[chosen], gone[chosen])

    return _collected(counts.mapInArrow(choose, PACKED))


def _totals(counts: DataFrame) -> tuple[int, int, int]:
    """All tokens, deleted tokens and different words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, *arrays in unpack(batches):
            names, all_, gone = arrays
            yield pa.RecordBatch.from_pydict(
                {"tokens": [int(all_.sum())], "deleted": [int(gone.sum())], "words": [len(names)]}
            )

    sums = counts.mapInArrow(add, "tokens long, deleted long, words long").agg(F.sum("tokens"), F.sum("deleted"), F.sum("words"))
    return tuple(int(x or 0) for x in sums.first())


def _bins(values: np.ndarray) -> np.ndarray:
    """Quarter powers of two, from 1; 0 for 0."""
    return np.where(values > 0, np.ceil(4 * np.log2(np.maximum(values, 2.0**-60))) + 250, 0).astype(np.int64)


def _bin_value(bins: np.ndarray) -> np.ndarray:
    return np.where(bins > 0, 2.0 ** ((bins - 250.5) / 4), 0)


def _event_counts(pairs: np.ndarray, before: np.ndarray, words: np.ndarray, number: np.ndarray, tokens: int) -> pa.RecordBatch:
    """Message with ``number`` events for each row of counts outside the deleted texts."""
    events = Tally()
    names = (bucket_of(before) * 1024 + _bins(pairs / np.maximum(1, before))) * 1024 + _bins(words / max(1, tokens))
    events.add(names.astype(np.uint64), number, number)
    names, *sums = events.sums()
    return pack(EVENTS, names % np.uint64(EVENT_PARTS), names, *sums)


def _pair_counts(training: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Packed counts of all pairs, and the events of the deleted texts.

    An event is a token of a deleted text, with the bucket of its preceding word and the estimates that
    the other texts give it. Both follow from the counts, so the texts are not read again for them.
    Where both words are rare, the event is still open: its word is counted elsewhere.
    """
    shared = training.sparkSession.sparkContext.broadcast(model)
    partitions = np.uint64(partitions_of(training))

    def packed(tallies: dict[int, Tally]) -> Iterator[pa.RecordBatch]:
        for kind, tally in tallies.items():
            names, *sums = tally.sums()
            yield pack(kind, (mix(names) if kind == PAIRS else word_places(names, partitions)) % partitions, names, *sums)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tallies = shared.value, {kind: Tally() for kind in (PAIRS, END_PAIRS, START_PAIRS)}
        for batch in batches:
            deleted = np.asarray(batch.column(1).cast(pa.int64()))
            for words in sliced_words(batch.column(0), LOWER):
                keys, texts, at = model.read(words)
                key_before, before = previous(keys), previous(at)
                gone, one = deleted[words.rows][texts], np.ones(len(keys), np.int64)
                both, end, start, rare = _sorted_out(before, at)
                tallies[PAIRS].add(model.pair_names(before[both], at[both]), one[both], gone[both])
                tallies[END_PAIRS].add(half_rare_names(before[end], keys[end]), one[end], gone[end])
                tallies[START_PAIRS].add(half_rare_names(at[start], key_before[start]), one[start], gone[start])
                first = key_before[rare]
                yield pack(RARE_PAIRS, word_places(first, partitions), first, keys[rare], (one << HALF | gone)[rare])
                if any(tally.is_large for tally in tallies.values()):
                    yield from packed(tallies)
                    tallies = {kind: Tally() for kind in tallies}
        yield from packed(tallies)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tallies, rare = shared.value, {kind: Tally() for kind in (WORDS, PAIRS, END_PAIRS, START_PAIRS)}, []
        for kind, *arrays in unpack(batches):
            if kind == RARE_PAIRS:
                rare.append(arrays)
            else:
                tallies[kind].add(*arrays)
        words = Counts(*tallies.pop(WORDS).sums())
        yield from packed(tallies)
        pairs, ends, starts = (Counts(*tally.sums()) for tally in tallies.values())
        left, frequent_left, tokens = words.all - words.deleted, model.words.all - model.words.deleted, model.tokens - model.deleted_tokens

        seen = pairs.deleted > 0
        before, word = np.divmod(pairs.names[seen].astype(np.int64), max(1, len(model.words.names)))
        yield _event_counts((pairs.all - pairs.deleted)[seen], frequent_left[before], frequent_left[word], pairs.deleted[seen], tokens)
        for half, is_end in ((ends, True), (starts, False)):
            seen = half.deleted > 0
            # A rarer word's count, found by the bits that its pairs' names keep.
            rarer = left[np.searchsorted(words.names >> PLACE_BITS, half.names[seen] >> PLACE_BITS)]
            frequent = frequent_left[(half.names[seen] & np.uint64((1 << 20) - 1)).astype(np.int64)]
            before, word = (frequent, rarer) if is_end else (rarer, frequent)
            yield _event_counts((half.all - half.deleted)[seen], before, word, half.deleted[seen], tokens)
        if rare:
            first, second, number = map(np.concatenate, zip(*rare))
            second = second.view(np.uint64)
            _, at, pair = np.unique(rare_names(first, second), return_index=True, return_inverse=True)
            all_ = np.bincount(pair, number >> HALF).astype(np.int64)
            gone = np.bincount(pair, number & (1 << HALF) - 1).astype(np.int64)
            first, second = first[at], second[at]
            yield pack(RARE_PAIRS, word_places(first, partitions), first, second, all_ << HALF | gone)
            seen = gone > 0
            known = (all_ - gone)[seen] << HALF | left[words.find(first[seen])]
            yield pack(OPEN_EVENTS, word_places(second[seen], partitions), second[seen], known, gone[seen])

    messages = training.select("text", "deleted").mapInArrow(count, PACKED).union(counts)
    return materialize(deliver(messages, add, PACKED))


def _sorted_out(before: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which pairs of positions have two frequent words, end in a rarer one, start with one, and have two."""
    return (before >= 0) & (at >= 0), (before >= 0) & (at < 0), (before < 0) & (at >= 0), (before < 0) & (at < 0)


def _closed_events(pairs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """The open events of ``pairs``, with the counts of their words."""
    tokens = model.tokens - model.deleted_tokens

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, events = Tally(), []
        for kind, *arrays in unpack(batches):
            if kind == WORDS:
                tally.add(*arrays)
            else:
                events.append(arrays)
        if events:
            words = Counts(*tally.sums())
            keys, known, number = map(np.concatenate, zip(*events))
            left = (words.all - words.deleted)[words.find(keys)]
            yield _event_counts(known >> HALF, known & (1 << HALF) - 1, left, number, tokens)

    return deliver(pairs.where(F.col("kind") == OPEN_EVENTS).union(counts), close, PACKED)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The events of all tasks that have the same name, so that no more rows remain than there are names."""
    tally = Tally()
    for _, *arrays in unpack(batches):
        tally.add(*arrays)
    names, *sums = tally.sums()
    yield pack(EVENTS, names % np.uint64(EVENT_PARTS), names, *sums)


def learn_weights(events: Counts, equal_share: float) -> np.ndarray:
    """Mixture weights by bucket that make ``events`` most likely, by expectation-maximisation.

    Each estimate is given one more event than it has, so no weight becomes 0.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    names, number = events.names.astype(np.int64), events.all
    bucket, follows, alone = names >> 20, _bin_value(names >> 10 & 1023), _bin_value(names & 1023)
    estimates = np.column_stack([follows, alone, np.full(len(names), equal_share)])
    for _ in range(ROUNDS):
        parts = weights[bucket] * estimates
        parts *= (number / parts.sum(axis=1))[:, None]
        totals = np.column_stack([np.bincount(bucket, part, BUCKETS) for part in parts.T]) + 1
        weights = totals / totals.sum(axis=1, keepdims=True)
    return weights


def learn_model(training: DataFrame, word_share: int = WORD_SHARE, pair_share: int = PAIR_SHARE) -> tuple[Model, DataFrame]:
    """The model and the full counts, from a column ``text`` (binary) and a flag ``deleted``."""
    counts = _word_counts(training)
    tokens, deleted, distinct = _totals(counts)
    words = _frequent(counts, max(1, tokens / 2**word_share))
    model = Model(tokens, deleted, distinct, words, Counts(*Tally().sums()), np.tile([0.0, 0.0, 1.0], (BUCKETS, 1)))
    if not tokens:
        return model, counts
    pairs = _pair_counts(training, counts, model)
    frequent = _frequent(pairs.where(F.col("kind") == PAIRS), tokens / 2**pair_share)
    events = pairs.where(F.col("kind") == EVENTS).union(_closed_events(pairs, counts, model))
    weights = learn_weights(_collected(deliver(events, _added_up, PACKED, EVENT_PARTS)), 1 / (distinct + 1))
    return model._replace(pairs=frequent, weights=weights), counts.union(pairs.where(F.col("kind") <= RARE_PAIRS))


def _send_sums(columns: dict[int, list[tuple[np.ndarray, np.ndarray]]], partitions: np.uint64) -> Iterator[pa.RecordBatch]:
    """One message with the sums of each column's (owners, values), to the partitions of their rows' numbers."""
    sums = []
    for column, found in columns.items():
        owners, values = map(np.concatenate, zip(*found))
        rows, row = np.unique(owners, return_inverse=True)
        sums.append((np.bincount(row, values, len(rows)), np.full(len(rows), column), rows))
    if sums:
        values, column, rows = map(np.concatenate, zip(*sums))
        yield pack(SUMS, mix(rows.view(np.uint64)) % partitions, values.view(np.uint64), column, rows)


def _scores(texts: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Per row: ``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Sums are kept by each row's ``number``. Its id travels with them, as two halves and a flag.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    partitions = np.uint64(partitions_of(texts))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            numbers, has_id = np.asarray(batch.column(0)), np.asarray(batch.column(1).is_valid())
            ids = np.asarray(batch.column(1).fill_null(0))
            for words in sliced_words(batch.column(2), LOWER):
                keys, text, at = model.read(words)
                key_before, before = previous(keys), previous(at)
                owners, size = numbers[words.rows], len(words.sizes)
                owner, known = owners[text], at >= 0
                both, end, start, rare = _sorted_out(before, at)
                pairs = model.pair_names(before[both], at[both])
                pair = model.pairs.find(pairs)
                found = pair >= 0
                first, second = before[both][found], at[both][found]
                score = model.log_probability(model.pairs.all[pair[found]], model.words.all[first], model.words.all[second])
                sums = np.column_stack([
                    words.sizes + 1.0,
                    np.bincount(text[known], minlength=size),
                    np.bincount(text[known], np.log10(model.words.all[at[known]] + 1), size),
                    np.bincount(text[both][found], score, size),
                    ids[words.rows] >> HALF,
                    ids[words.rows] & (1 << HALF) - 1,
                    has_id[words.rows],
                ])
                yield from _send_sums({column: [(owners, values)] for column, values in enumerate(sums.T)}, partitions)
                asked = owner[both][~found]
                yield pack(ASK_PAIR, mix(pairs[~found]) % partitions, pairs[~found], asked, np.zeros_like(asked))
                yield pack(ASK_END, word_places(keys[end], partitions), keys[end], owner[end], before[end])
                yield pack(ASK_START, word_places(key_before[start], partitions), key_before[start], owner[start], at[start])
                yield pack(ASK_RARE, word_places(key_before[rare], partitions), key_before[rare], owner[rare], keys[rare])

    def receive(sums: dict[int, list], values: np.ndarray, column: np.ndarray, owners: np.ndarray) -> None:
        for at in np.unique(column):
            sums[int(at)].append((owners[column == at], values.view(float)[column == at]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer all questions but those for the word after a rarer one, which go on to that word."""
        model, tallies, asked = shared.value, {kind: Tally() for kind in range(RARE_PAIRS + 1)}, defaultdict(list)
        sums = defaultdict(list)
        for kind, *arrays in unpack(batches):
            if kind == RARE_PAIRS:
                first, second, number = arrays
                tallies[kind].add(rare_names(first, second.view(np.uint64)), number >> HALF, number)
            elif kind in tallies:
                tallies[kind].add(*arrays)
            elif kind < SUMS:
                asked[kind].append(arrays)
            else:
                receive(sums, *arrays)
        words, pairs, ends, starts, rare = (Counts(*tally.sums()) for tally in tallies.values())
        frequent = model.words.all
        for kind, questions in asked.items():
            names, owners, other = map(np.concatenate, zip(*questions))
            if kind == ASK_PAIR:
                before, word = np.divmod(names.astype(np.int64), len(frequent))
                sums[3].append((owners, model.log_probability(pairs.of(names), frequent[before], frequent[word])))
            elif kind == ASK_END:
                count = words.of(names)
                score = model.log_probability(ends.of(half_rare_names(other, names)), frequent[other], count)
                for column, values in (1, count > 0), (2, np.log10(count + 1)), (3, score):
                    sums[column].append((owners, values))
            elif kind == ASK_START:
                score = model.log_probability(starts.of(half_rare_names(other, names)), words.of(names), frequent[other])
                sums[3].append((owners, score))
            else:
                word = other.view(np.uint64)
                known = rare.of(rare_names(names, word)) << HALF | words.of(names)
                yield pack(ASK_WORD, word_places(word, partitions), word, owners, known)
        yield from _send_sums(sums, partitions)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer the questions that are left, and add up the sums that have come."""
        model, tally, asked, sums = shared.value, Tally(), [], defaultdict(list)
        for kind, *arrays in unpack(batches):
            if kind == WORDS:
                tally.add(*arrays)
            elif kind == ASK_WORD:
                asked.append(arrays)
            else:
                receive(sums, *arrays)
        if asked:
            keys, owners, known = map(np.concatenate, zip(*asked))
            count = Counts(*tally.sums()).of(keys)
            score = model.log_probability(known >> HALF, known & (1 << HALF) - 1, count)
            for column, values in (1, count > 0), (2, np.log10(count + 1)), (3, score):
                sums[column].append((owners, values))
        yield from _send_sums(sums, partitions)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrived = [arrays for _, *arrays in unpack(batches)]
        if arrived:
            values, column, owners = map(np.concatenate, zip(*arrived))
            rows, row = np.unique(owners, return_inverse=True)
            totals = np.bincount(row * 7 + column, values.view(float), 7 * len(rows)).reshape(-1, 7)
            high, low, has_id = totals[:, 4:].T.astype(np.int64)
            ids = pa.array(high << HALF | low, mask=has_id == 0)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, totals[:, :4].T.copy())], ["id", "tokens", "known", "base", "score"])

    numbered = texts.select(F.monotonically_increasing_id().alias("number"), "id", "text")
    messages = numbered.mapInArrow(look, PACKED).union(counts)
    answers = deliver(messages, answer, PACKED).union(counts.where(F.col("kind") == WORDS))
    sums = deliver(deliver(answers, finish, PACKED), add, "id long, tokens double, known double, base double, score double")
    every = float(np.log10(model.tokens + model.distinct + 1))
    return sums.select(
        "id",
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        (F.col("base") - F.col("tokens") * every).alias("base_score"),
        "score",
    )


def score_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    word_share: int = WORD_SHARE,
    pair_share: int = PAIR_SHARE,
) -> DataFrame:
    """Score all ``docs`` by a model of those for which ``training`` holds.

    Every task holds at most ``2**word_share`` words (18 at most) and ``2**pair_share`` pairs.

    Per row, with its ``id`` (a whole number): ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` of the
    model, ``base_score`` with every count raised by one, and ``score``, both as log10 of the probability.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        text.cast("binary").alias("text"),
        (F.pmod(F.xxhash64(text), F.lit(DELETED_EVERY)) == 0).alias("deleted"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    with dealt_by_size(rows):
        model, counts = learn_model(rows.where("training"), word_share, pair_share)
        scores = _scores(rows, model, counts)
    return scores.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
