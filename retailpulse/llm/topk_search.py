"""Exact search for the vectors with the highest inner products, by branch and bound.

Vectors are packed into blocks in vertical layout: all first components, then all
second ones, and so on. For each query, scores grow by a few dimensions at a
time. What the remaining dimensions can still add is at most the product of the
lengths of the two remainders, so candidates that can't reach the k-th best known
score drop out and the survivors are packed together before the next dimensions.
Every block of queries meets every block of vectors once, and only the best of
each meeting are kept for the final ranking.

Components must be whole numbers, so scores are exact and ties are real ties;
they go to the smaller id.

Defined results: a vector that is null or holds a null takes no part, neither as
query nor as candidate; missing components of shorter vectors count as 0; rows
that share the query's id are no candidates for it; with fewer than ``k``
candidates all are returned; without queries or vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.plans.storage import materialize

QUERY_ROWS = 512
VECTOR_ROWS = 8192
#: Dimensions added between two rounds of pruning.
DIMENSIONS = 16


def _packed(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Blocks of at most ``rows`` vectors: ``ids``, and ``parts`` with a component of all vectors after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                lists = part.column(1)
                sizes = np.diff(np.asarray(lists.offsets))
                block = np.zeros((part.num_rows, max(1, sizes.max())), np.int64)
                block[np.arange(block.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
                ids = np.asarray(part.column(0)).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids], pa.binary()), pa.array([block.T.tobytes()], pa.binary())],
                    [f"{prefix}_ids", f"{prefix}_parts"],
                )

    return materialize(vectors.mapInArrow(run, f"{prefix}_ids binary, {prefix}_parts binary"))


def _unpacked(ids: bytes, parts: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(parts, np.int64).reshape(-1, len(found))


def best_of_block(query: np.ndarray, parts: np.ndarray, rest: np.ndarray, alive: np.ndarray, k: int):
    """Positions and scores of the ``k`` best columns of ``parts`` among ``alive``, and of any that tie with them.

    ``rest[i]`` has the length of each column from dimension ``i * DIMENSIONS`` on.
    """
    scores = np.zeros(len(alive), parts.dtype)
    least = None
    for step, at in enumerate(range(0, len(query), DIMENSIONS)):
        scores = scores + query[at : at + DIMENSIONS] @ parts[at : at + DIMENSIONS, alive]
        if at + DIMENSIONS >= len(query) or len(alive) <= k:
            continue
        if least is None:  # the whole scores of the most promising candidates bound the k-th best from below
            first = alive[np.argpartition(scores, -k)[-k:]]
            least = (query @ parts[:, first]).min()
        after = query[at + DIMENSIONS :].astype(np.float64)
        most = rest[step + 1, alive] * np.sqrt(after @ after)
        stay = scores + most * (1 + 1e-9) + 1 >= least
        scores, alive = scores[stay], alive[stay]
    return alive, scores


def _search(batch: pa.RecordBatch, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    columns = [batch.column(name) for name in ("query_ids", "query_parts", "vector_ids", "vector_parts")]
    for row in zip(*columns):
        query_ids, queries = _unpacked(*(x.as_py() for x in row[:2]))
        ids, parts = _unpacked(*(x.as_py() for x in row[2:]))
        size = max(len(queries), len(parts))
        queries = np.pad(queries, ((0, size - len(queries)), (0, 0)))
        parts = np.pad(parts, ((0, size - len(parts)), (0, 0)))
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(parts).max(initial=0)) * size
        if largest < 2**52:  # then sums are exact in doubles, which are faster
            queries, parts = queries.astype(np.float64), parts.astype(np.float64)
        squares = parts.astype(np.float64) ** 2
        rest = np.sqrt([squares[at:].sum(axis=0) for at in range(0, size, DIMENSIONS)])
        for query_id, query in zip(query_ids, queries.T):
            alive, scores = best_of_block(query, parts, rest, np.flatnonzero(ids != query_id), k)
            order = np.lexsort((ids[alive], -scores))[:k]
            yield np.full(len(order), query_id), ids[alive[order]], scores[order].astype(np.int64)


def top_k(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query the ``k`` vectors with the highest scores: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a whole-number id and an array of whole numbers.
    """

    def valid(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
        return rows.where(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _search(batch, k):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    # A stated set of queries against all vectors, block by block.
    meetings = _packed(valid(vectors), VECTOR_ROWS, "vector").crossJoin(_packed(valid(queries), QUERY_ROWS, "query"))
    best = meetings.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
