"""Exchange of packed NumPy arrays between tasks.

A row holds everything that one batch sends to one partition, so that Spark
shuffles a few large rows instead of one for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "part int, kind int, names binary, first binary, second binary"


#: Text whose words are sent to one partition, as all that arrives there is held in a task's memory.
PARTITION_BYTES = 1 << 26

_needed: ContextVar[int] = ContextVar("needed", default=1)


def partitions_of(frame: DataFrame) -> int:
    """Partitions of an exchange: the session's number, or more if :func:`dealt_by_size` says so."""
    return max(_needed.get(), int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def dealt_by_size(texts: DataFrame, text_col: str = "text") -> Iterator[None]:
    """Exchanges planned within have enough partitions for all ``texts``, so a task's memory doesn't grow with the corpus."""
    size = texts.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    token = _needed.set(-(-size // PARTITION_BYTES))
    try:
        yield
    finally:
        _needed.reset(token)


def pack(kind: int, parts: np.ndarray, names: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """Rows of :data:`PACKED`, one for each value of ``parts``; the arrays have 8-byte elements.

    Rows are sorted and their numbers stored by byte, all lowest bytes first, as this compresses well.
    """
    order = np.lexsort((second, first, parts))
    parts = parts[order]
    cuts = group_starts(parts)
    ends = np.append(cuts[1:], len(parts))
    columns = [
        pa.array([values[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(cuts, ends)], pa.binary())
        for values in (names[order], first[order], second[order])
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[cuts].astype(np.int32)), pa.array([kind] * len(cuts), pa.int32()), *columns],
        ["part", "kind", "names", "first", "second"],
    )


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Kind of each row and its arrays: names as unsigned numbers, the others signed."""
    for batch in batches:
        for kind, *packed in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
            numbers = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0] for x in packed]
            yield kind, numbers[0], numbers[1].view(np.int64), numbers[2].view(np.int64)


def deliver(messages: DataFrame, run: Callable, schema: str, partitions: int | None = None) -> DataFrame:
    """Send packed rows to the partitions they name, and let ``run`` turn all rows of a partition into others."""
    return messages.repartitionById(partitions or partitions_of(messages), "part").mapInArrow(run, schema)


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(values):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


class Tally:
    """Sums of two numbers for each name, kept small by adding up as it grows."""

    def __init__(self) -> None:
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size, self.limit = 0, 1 << 21

    def add(self, names: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        self.waiting.append(_summed(names, first, second))
        self.size += len(self.waiting[-1][0])
        if self.size > self.limit:
            self.limit = max(self.limit, 2 * len(self.sums()[0]))

    @property
    def is_large(self) -> bool:
        """Whether more than a million names were left when it last added up."""
        return self.limit > 1 << 21

    def sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted names with their sums so far."""
        if not self.waiting:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        if len(self.waiting) > 1:
            self.waiting = [_summed(*map(np.concatenate, zip(*self.waiting)))]
            self.size = len(self.waiting[0][0])
        return self.waiting[0]


def _summed(names: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(names, kind="stable")
    names = names[order]
    cuts = group_starts(names)
    if not len(cuts):
        return names, first, second
    return names[cuts], np.add.reduceat(first[order], cuts), np.add.reduceat(second[order], cuts)
