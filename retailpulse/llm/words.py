"""Words of texts as 64-bit keys in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

#: Bytes of text whose words are held at a time.
SLICE = 1 << 22


class Words(NamedTuple):
    """Keys of the words of several texts, one text after the other."""

    rows: np.ndarray  # position of each text in its batch
    keys: np.ndarray
    sizes: np.ndarray  # words of each text
    tags: np.ndarray  # text_tag of each text

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def text_tag(text: bytes) -> int:
    """15 bits that tell texts apart."""
    return crc32(text) & 0x7FFF


def word_keys(words: list[bytes]) -> np.ndarray:
    """A fixed 64-bit hash of each word."""
    return hash_array(np.fromiter(words, object, len(words)), categorize=False)


def sliced_words(texts: pa.Array, translate: bytes | None = None) -> Iterator[Words]:
    """Words (between ASCII white space) of a batch's binary ``texts``, a few megabytes of text at a time."""
    rows, found, tags, size = [], [], [], 0
    for row, text in enumerate(texts):
        content = text.as_py() or b""
        rows.append(row)
        tags.append(text_tag(content))
        found.append((content.translate(translate) if translate else content).split())
        size += len(content)
        if size >= SLICE or row == len(texts) - 1:
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            yield Words(np.array(rows), word_keys(list(chain.from_iterable(found))), sizes, np.array(tags))
            rows, found, tags, size = [], [], [], 0


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the SplitMix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
