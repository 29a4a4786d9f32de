"""Byte-pair encoding with a deterministic automaton over tokens, and decoding.

The automaton has a state for each token, which stands for "this token came
last", and an arc for each token that may come next in a correct encoding. It
starts with free arcs between all bytes. Each merge ``u + v -> x``, in order,
adds a gadget:

* ``x`` leads where ``v`` led, so the state of ``x`` copies the arcs of ``v``;
* the arc of ``v`` out of state ``u`` is cut, since ``u v`` is now written ``x``;
* ``x`` may follow wherever ``u`` may, so the arcs of ``x`` copy those of ``u``.

Copies are kept as references with the merge's number, and an arc is worked out
when it is first used and stored in the transition table, because the full table
would have a row and a column for each of 50,000 tokens. A pre-split word has
exactly one path through the automaton, and each of its prefixes too, so one
pass over the word finds it. Decoding writes the labels of the arcs taken.

Defined results: a null text counts as empty and has no tokens; ids outside the
vocabulary decode to nothing; bytes that form no character decode to U+FFFD.
Repeated rows are encoded alike.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.llm.pretokens import pieces, split

#: Words and arcs that a worker remembers; it starts afresh beyond that.
REMEMBERED, REMEMBERED_ARCS = 100_000, 200_000
#: Texts whose ids are held at a time.
TOGETHER = 500


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file."""

    def __init__(self, content: str) -> None:
        model = json.loads(content)
        letters = byte_letters()
        as_bytes = lambda text: bytes(letters[c] for c in text)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        self.merges = []
        for merge in model["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.append((self.ids[as_bytes(left)], self.ids[as_bytes(right)], self.ids[as_bytes(left + right)]))
        self.labels = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}


class Remembered(dict):
    """Packed encodings by word. When full it starts afresh, but takes over what it held when that is used again."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = np.array(self.encode(word.encode()), "<u4").tobytes()
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class Automaton:
    """The tokenization automaton of a vocabulary; see the module's text for its construction."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ids, self.special = vocabulary.ids, vocabulary.special
        self.cut: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for number, (left, right, merged) in enumerate(vocabulary.merges):
            self.made_of[merged] = (left, right, number)
            self.cut[left, right] = number
        self.arcs: dict[int, bool] = {}
        lengths: dict[int, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-1], set()).add(len(token))
        self.lengths = {last: sorted(found) for last, found in lengths.items()}
        self.words = Remembered(self.encode_word)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: no cut reached this pair through the copies."""
        key = state << 32 | token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > REMEMBERED_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = not self._is_cut(state, token)
        return known

    def _is_cut(self, state: int, token: int) -> bool:
        copied_at = len(self.cut)
        while True:
            label, label_copied_at = token, len(self.cut)
            while True:
                number = self.cut.get((state, label))
                if number is not None and number < copied_at and number <= label_copied_at:
                    return True
                if label not in self.made_of:
                    break
                label, _, label_copied_at = self.made_of[label]
            if state not in self.made_of:
                return False
            _, state, copied_at = self.made_of[state]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word."""
        size = len(word)
        state = [-1] * (size + 1)
        start = [0] * (size + 1)
        ids, has_arc = self.ids, self.has_arc
        for end in range(1, size + 1):
            for length in self.lengths[word[end - 1]]:
                token = ids.get(word[end - length : end])
                if token is not None and (length == end or has_arc(state[end - length], token)):
                    state[end], start[end] = token, end - length
                    break
        path, end = [], size
        while end:
            path.append(state[end])
            end = start[end]
        return path[::-1]

    def _plain(self, text: str) -> bytes:
        return b"".join([b"".join(map(self.words.__getitem__, split(piece))) for piece in pieces(text)])

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers. Special tokens in the text get their own ids."""
        for content, token in self.special.items():
            if content in text:
                mark = np.array([token], "<u4").tobytes()
                return mark.join(self.encode(part) for part in text.split(content))
        return self._plain(text)


def decode(ids: bytes, labels: dict[int, bytes]) -> str:
    """The text that the tokens' labels spell."""
    tokens = np.frombuffer(ids, "<u4")
    parts = (
        b"".join([labels.get(i, b"") for i in tokens[at : at + (1 << 20)].tolist()])
        for at in range(0, len(tokens), 1 << 20)
    )
    return b"".join(parts).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content; read once where the job starts, so that executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_built: dict[int, tuple[Automaton, dict[int, bytes]]] = {}


def _automaton(content: str) -> tuple[Automaton, dict[int, bytes]]:
    """Built once per worker process."""
    key = hash(content)
    if key not in _built:
        vocabulary = Vocabulary(content)
        _built.clear()
        _built[key] = Automaton(vocabulary), vocabulary.labels
    return _built[key]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens`` and ``token_ids``, packed as little-endian 32-bit integers.

    ``vocabulary`` is the content of a byte-level BPE file, see :func:`read_vocabulary`.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, _ = _automaton(content.value)
        for batch in (batch.slice(at, TOGETHER) for batch in batches for at in range(0, batch.num_rows, TOGETHER)):
            ids = [automaton.encode(text.as_py() or "") for text in batch.column(1)]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), counts, pa.array(ids, pa.binary())], [id_col, "n_tokens", "token_ids"]
            )

    return rows.mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, token_ids binary")


def decode_documents(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with the decoded ``text`` of the packed ids in ``ids_col``."""
    content = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, labels = _automaton(content.value)
        for batch in batches:
            yield batch.map(lambda ids: decode(ids or b"", labels))

    return tokens.withColumn("text", spell(F.col(ids_col)))
