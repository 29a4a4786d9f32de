"""Remove passages that repeat across documents, found by recompression.

A passage repeats if ``width`` consecutive words also stand, in the same order,
in a document with a smaller id. Every word that such a window covers goes.

Recompression rewrites the sequence of words in rounds. A round replaces runs of
one symbol, and pairs of a left and a right symbol, by new symbols. Which side a
symbol is on, and the new symbol's name, depend only on the symbols replaced, so
equal passages get equal symbols wherever they stand, but for a few at their ends.
Names are 64-bit mixes of their parts' names: all tasks agree on them without
exchanging a dictionary.

1. Each window picks one of the top symbols that lie so far inside it that
   nothing outside can have shaped them. Equal windows pick the same symbol, and
   neighbouring windows mostly share one, so there are about five times fewer
   symbols than words. A first exchange finds the symbols that several documents
   have. Windows too repetitive to hold such a symbol take part under their own name.
2. Only windows of shared symbols are verified: a second exchange compares the
   names of their whole word sequences and finds those that a document with a
   smaller id has.
3. The words that these windows cover are cut from the texts.

Both exchanges move packed arrays. What a task can settle among its own documents
is settled before, so a passage that very many documents share arrives once per
task and not once per document.

Defined results: null and wordless texts have no words and lose none; texts
shorter than a window lose none; repeats within one document stay; documents
without an id lose nothing and make nobody else lose anything; rows that share an
id count as one document; an empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.llm.exchange import PACKED, dealt_by_size, deliver, group_starts, pack, partitions_of, unpack
from retailpulse.llm.words import Words, mix, sliced_words, text_tag

WIDTH = 13
#: A span packs the first window's position, the number of windows and a tag of the text, which tells
#: rows with the same id apart.
START_BITS, COUNT_BITS = 40, 8


class Spans(NamedTuple):
    """Runs of windows under a name."""

    names: np.ndarray
    docs: np.ndarray
    spans: np.ndarray

    def take(self, chosen: np.ndarray) -> Spans:
        return Spans(*(x[chosen] for x in self))


def pack_spans(starts: np.ndarray, counts: np.ndarray | int, tags: np.ndarray) -> np.ndarray:
    return starts | (counts << START_BITS) | (tags << (START_BITS + COUNT_BITS))


def span_starts(spans: np.ndarray) -> np.ndarray:
    """Positions of all windows in ``spans``."""
    starts = spans & ((1 << START_BITS) - 1)
    counts = (spans >> START_BITS) & ((1 << COUNT_BITS) - 1)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(starts, counts) + place


class Symbols(NamedTuple):
    """Symbols of one round, in text order."""

    names: np.ndarray
    first: np.ndarray  # the words that settled a symbol's name and extent: from here
    last: np.ndarray  # to here
    opens: np.ndarray  # whether it begins a text


def rename(symbols: Symbols, number: int) -> tuple[Symbols, np.ndarray]:
    """One round: name runs and left-right pairs. Also each new symbol's name within its neighbours."""
    names, n = symbols.names, len(symbols.names)
    left = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
    joined = ((names[1:] == names[:-1]) | (left[:-1] & ~left[1:])) & ~symbols.opens[1:]
    starts = np.flatnonzero(np.concatenate(([True], ~joined)))
    ends = np.append(starts[1:], n) - 1
    place = (np.arange(n) - np.repeat(starts, ends - starts + 1)).astype(np.uint64)
    whole = np.add.reduceat(mix(names + (place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), starts)
    new = np.where(ends > starts, whole, names[starts])
    before, after = np.maximum(starts - 1, 0), np.minimum(ends + 1, n - 1)
    first = np.where(starts > 0, symbols.first[before], -1)
    last = np.where(ends < n - 1, symbols.last[after], symbols.last[-1] + 1)
    context = mix(names[before] * np.uint64(3) + mix(new) + names[after] * np.uint64(7))
    return Symbols(new, first, last, symbols.opens[starts]), context


def window_names(keys: np.ndarray, width: int) -> np.ndarray:
    """A name for the sequence of ``width`` words from each position on; the last positions hold no whole window."""
    if len(keys) < width:
        return np.empty(0, np.uint64)
    base, power = np.full(1, 0xD6E8FEB86659FD93, np.uint64), mix(keys)
    total, done = np.zeros(len(keys) - width + 1, np.uint64), 0
    size, step = 1, base
    while done < width:  # names of 1, 2, 4, ... words, joined as the width's binary digits say
        if width & size:
            total = total * step + power[done : done + len(total)]
            done += size
        power = power[: len(power) - size] * step + power[size:]
        size, step = size * 2, step * step
    return mix(total)


def rounds_for(width: int) -> int:
    """The most rounds after which every window without long runs still holds a settled symbol."""
    return ((width - 1) // 2 + 2).bit_length() - 2


def settled_symbols(words: Words, docs: np.ndarray, width: int) -> Spans:
    """For every window the settled symbol with the smallest name, as runs of windows that share one."""
    keys = words.keys
    n = len(keys)
    opens = np.zeros(n + 1, bool)
    opens[words.starts] = True
    at = np.arange(n)
    symbols, names = Symbols(keys, at, at, opens[:n]), keys
    for number in range(rounds_for(width)):
        symbols, names = rename(symbols, number)
    text = np.repeat(np.arange(len(words.sizes)), words.sizes)
    place = at - words.starts[text]
    windows = at[place <= words.sizes[text] - width]
    low = np.searchsorted(symbols.first, windows)
    high = np.searchsorted(symbols.last, windows + width - 1, "right") - 1
    best, chosen = names[np.minimum(low, len(names) - 1)], low.copy()
    for step in range(1, int((high - low).max(initial=0)) + 1):
        other = np.minimum(low + step, high)
        name = names[np.maximum(other, 0)]
        better = (name < best) & (other > low)
        best, chosen = np.where(better, name, best), np.where(better, other, chosen)
    bare = high < low
    if bare.any():
        best[bare] = window_names(keys, width)[windows[bare]]
        chosen[bare] = -1 - windows[bare]
    new = np.ones(len(windows), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[windows[1:]] != text[windows[:-1]])
    runs = np.flatnonzero(new)
    counts = np.diff(np.append(runs, len(windows)))
    owner = text[windows[runs]]
    return Spans(best[runs], docs[owner], pack_spans(place[windows[runs]], counts, words.tags[owner]))


#: Kinds of message: windows known to repeat, and windows that have to be compared.
SETTLED, OPEN = 0, 1


def _by_name(found: Spans) -> tuple[Spans, np.ndarray]:
    """Sorted by name and document, with the position where each row's name begins."""
    found = found.take(np.lexsort((found.docs, found.names)))
    cuts = group_starts(found.names)
    return found, np.repeat(cuts, np.diff(np.append(cuts, len(found.names))))


def known_repeats(found: Spans, any_other: bool) -> tuple[Spans, np.ndarray]:
    """``found`` in order, and which rows share their name with a smaller document, or with ``any_other`` one."""
    found, begin = _by_name(found)
    repeats = found.docs > found.docs[begin]
    if any_other:
        shared = np.zeros(len(begin), bool)
        shared[begin[repeats]] = True
        repeats = shared[begin]
    return found, repeats


def ask(found: Spans, any_other: bool, partitions: int) -> Iterator[pa.RecordBatch]:
    """Messages that settle which rows of all tasks' ``found`` repeat.

    Rows already known to repeat go where their document's number sends them. The others go where
    their name sends them, with one row without windows as evidence of each name settled here.
    """
    found, repeats = known_repeats(found, any_other)
    if not len(repeats):
        return
    evidence = found.take(repeats & np.append(True, found.names[1:] != found.names[:-1]))
    open_ = Spans(*(np.concatenate(x) for x in zip(found.take(~repeats), evidence._replace(spans=evidence.spans * 0))))
    yield pack(OPEN, mix(open_.names) % np.uint64(partitions), *open_)
    yield _send_settled(found.take(repeats), partitions)


def _send_settled(found: Spans, partitions: int) -> pa.RecordBatch:
    """Message of repeating rows to the partition of their document."""
    parts = mix(found.docs.astype(np.uint64)) % np.uint64(partitions)
    return pack(SETTLED, parts, found.names * np.uint64(0), found.docs, found.spans)


def _answers(messages: DataFrame, any_other: bool) -> DataFrame:
    """Per document (``id``) the packed ``spans`` that repeat."""
    partitions = partitions_of(messages)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled, open_ = [], []
        for kind, *arrays in unpack(batches):
            (open_ if kind == OPEN else settled).append(Spans(*arrays))
        if open_:
            found, repeats = known_repeats(Spans(*map(np.concatenate, zip(*open_))), any_other)
            settled.append(found.take(repeats & (found.spans != 0)))
        if settled:
            yield _send_settled(Spans(*map(np.concatenate, zip(*settled))), partitions)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrived = [(docs, spans) for _, _, docs, spans in unpack(batches)]
        if not arrived:
            return
        docs, spans = map(np.concatenate, zip(*arrived))
        order = np.argsort(docs, kind="stable")
        docs, spans = docs[order], spans[order]
        cuts = group_starts(docs)
        ends = np.append(cuts[1:], len(docs))
        for at in range(0, len(cuts), 10_000):
            part = slice(at, at + 10_000)
            values = [spans[a:b].tobytes() for a, b in zip(cuts[part], ends[part])]
            yield pa.RecordBatch.from_arrays([pa.array(docs[cuts[part]]), pa.array(values, pa.binary())], ["id", "spans"])

    return deliver(deliver(messages, compare, PACKED), gather, "id long, spans binary")


def _with_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(batch.column(0).is_valid())


def _spans_of(row: pa.Scalar, tag: int) -> np.ndarray:
    """The spans of one text."""
    spans = np.frombuffer(row.as_py() or b"", np.int64)
    return spans[spans >> (START_BITS + COUNT_BITS) == tag]


def repeated_windows(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document the packed spans of windows that a document with a smaller id has too.

    ``texts`` has columns ``id`` (long) and ``text`` (binary).
    """
    partitions = partitions_of(texts)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_with_ids, batches):
            ids = np.asarray(batch.column(0))
            for words in sliced_words(batch.column(1)):
                if len(words.keys):
                    yield from ask(settled_symbols(words, ids[words.rows], width), True, partitions)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_with_ids, batches):
            batch = batch.filter(batch.column(2).is_valid())
            ids = np.asarray(batch.column(0))
            for words in sliced_words(batch.column(1)):
                if not len(words.keys):
                    continue
                names = window_names(words.keys, width)
                found = []
                for row, start, tag in zip(words.rows, words.starts, words.tags):
                    places = span_starts(_spans_of(batch.column(2)[int(row)], tag))
                    docs = np.full(len(places), ids[row])
                    found.append(Spans(names[start + places], docs, pack_spans(places, 1, tag)))
                yield from ask(Spans(*map(np.concatenate, zip(*found))), False, partitions)

    shared = _answers(texts.mapInArrow(symbols, PACKED), True)
    # Left joins, here and in remove_repeats, read the shuffled texts alike, so that Spark moves them only once.
    candidates = texts.join(shared, "id", "left").select("id", "text", "spans").mapInArrow(windows, PACKED)
    return _answers(candidates, False)


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_words``, ``n_removed`` and the ``kept`` words, joined by single spaces.

    Ids must be whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                content = text.as_py() or b""
                words, gone = content.split(), 0
                if spans.is_valid and words:
                    places = span_starts(_spans_of(spans, text_tag(content)))
                    covers = np.bincount(places, minlength=len(words) + 1) - np.bincount(places + width, minlength=len(words) + 1)
                    stays = np.cumsum(covers)[: len(words)] == 0
                    gone = len(words) - int(stays.sum())
                    words = [word for word, stay in zip(words, stays) if stay]
                counts.append(len(words) + gone)
                removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "kept"],
            )

    with dealt_by_size(texts):
        repeats = repeated_windows(texts, width)
    found = texts.join(repeats, "id", "left").select("id", "text", "spans")
    return found.mapInArrow(cut, f"`{id_col}` long, n_words long, n_removed long, kept string")
