"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, each set if more than half the hashes of the text's
word shingles have it set. Two fingerprints that differ in at most ``distance``
bits agree on all but that many of any set of blocks, so they meet in at least
one table that is keyed by the remaining blocks. Documents are first reduced to
their different fingerprints; each bucket then links its close pairs as a tree,
not as all pairs, and the links' connected components are the groups.

A bucket with more than ``BUCKET`` fingerprints (a large family of near copies)
is dealt out again by narrower blocks, which leave so few free bits that no
bucket can exceed that size.

Defined results: a null or wordless text has fingerprint zero and is linked like
any other; a text with fewer words than a shingle is one shingle; documents
without an id join their group but never name it, and a group with no id at all
has none; repeated rows share a fingerprint. An empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailpulse.llm.components import connected_components
from retailpulse.plans.storage import materialize

SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BUCKET = 4096
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text as an unsigned 64-bit number."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id`` and ``fingerprint`` (a signed long with the same bits)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def block_masks(blocks: int, distance: int) -> list[int]:
    """Masks of the kept blocks, for every choice of ``distance`` blocks to leave out, as signed longs."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def tree_of_close(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between positions of ``prints`` that join all fingerprints connected by close pairs."""
    links = []
    left = np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            links += [(at, other) for other in left[close]]
            queue += left[close].tolist()
            left = left[~close]
    return links


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    return prints.select("fingerprint", "id", F.explode(keys).alias("k")).select("fingerprint", "id", "k.*")


def _bucket_links(keyed: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of close fingerprints that share a bucket."""
    id_type = keyed.schema["id"].dataType.simpleString()
    buckets = keyed.groupBy("table", "key").agg(
        F.collect_list("fingerprint").alias("prints"), F.collect_list("id").alias("ids")
    ).where(F.size("ids") > 1).select("prints", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for prints, ids in zip(batch.column(0), batch.column(1)):
                found = np.asarray(prints.values).view(np.uint64)
                ids = ids.as_py()
                for x, y in tree_of_close(found, distance):
                    a.append(ids[x])
                    b.append(ids[y])
            kind = batch.schema.field(1).type.value_type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    return buckets.mapInArrow(run, f"a {id_type}, b {id_type}")


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all ``prints`` (different ``fingerprint`` values with an ``id`` each) within ``distance``."""
    keyed = _keyed(prints, block_masks(distance + 2, distance))
    crowded = materialize(keyed.groupBy("table", "key").count().where(F.col("count") > BUCKET).select("table", "key"))
    links = _bucket_links(keyed.join(crowded, ["table", "key"], "left_anti"), distance)
    narrow = 64 // (12 // distance) if distance else 1  # at most 12 bits stay free: 4,096 fingerprints
    again = keyed.join(crowded, ["table", "key"]).select("fingerprint", "id").distinct()
    return links.union(_bucket_links(_keyed(again, block_masks(narrow, distance)), distance))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id``, ``fingerprint`` (16 hex digits) and ``component``, the smallest id of its group."""
    prints = materialize(fingerprints(docs, shingle, id_col, text_col))
    different = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    roots = connected_components(close_links(different.where("id is not null"), distance))
    named = different.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component")
    )
    return prints.join(materialize(named), "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; documents without an id stay."""
    groups = near_duplicates(docs, shingle, distance, id_col, text_col)
    dropped = groups.where("id <> component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(materialize(dropped), id_col, "left_anti")
