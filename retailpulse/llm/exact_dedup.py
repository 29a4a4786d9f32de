"""Exact de-duplication of documents with a two-pass Bloom filter.

The first pass counts the hashes of all texts and puts those of several rows in a
Bloom filter, which has as many bits as they need. The second pass reads the
documents again: a row whose hash the filter doesn't know is certainly unique and
passes straight through; only the others are grouped by the SHA-256 of their text.

The filter is cut into pages of 32,768 bits. A hash picks its page and sets
:data:`HASHES` bits in it, so a row needs to see a single page. The filter never exceeds
``2**filter_bits`` bits, so it can be sent to every task whatever the size of the corpus. It is full
at about 70 million repeated texts; beyond, more and more unique rows take the grouped way, with the same result.

Defined results: a null text counts as empty; of equal texts the row with the
largest id stays (null ids only if the group has no other); rows equal in both
id and text are the same document, so all of them are labelled kept and
:func:`drop_copies` leaves one. An empty input gives an empty result, and other
columns of the input, whatever their names, are carried as they are.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.plans.storage import materialize

FILTER_BITS = 30  # at most 128 MiB of filter
PAGE_BITS = 15
#: Bits that each repeated text sets, and bits of filter for it: about 1 in 170 unique rows looks repeated.
HASHES = 3
BITS_EACH = 16


def _places(text_hash: Column, pages: int) -> list[Column]:
    """The filter bits of a text, from 1, all in one page."""
    page = F.pmod(text_hash, F.lit(pages)) * (1 << PAGE_BITS)
    return [page + F.pmod(F.xxhash64(text_hash, F.lit(i)), F.lit(1 << PAGE_BITS)) + 1 for i in range(HASHES)]


def _repeated_bits(texts: DataFrame, filter_bits: int) -> tuple[DataFrame, int]:
    """The filter, one bitmap for each page with bits, and its number of pages."""
    hashes = texts.groupBy(F.xxhash64("text").alias("hash")).count().where("count > 1").select("hash")
    repeated = materialize(hashes)
    pages = max(1, min(1 << (filter_bits - PAGE_BITS), -(-repeated.count() * BITS_EACH >> PAGE_BITS)))
    bits = repeated.select(F.explode(F.array(*_places(F.col("hash"), pages))).alias("place"))
    return bits.groupBy(F.bitmap_bucket_number("place").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    ), pages


def _is_set(place: Column) -> Column:
    """Whether the bitmap ``bits`` of a place's page has its bit."""
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def _split(docs: DataFrame, id_col: str, text_col: str, carry: bool, filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """Labelled rows that are certainly unique, and labelled rows that went through grouping."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), *([F.struct("*").alias("row")] if carry else [])
    )
    bits, pages = _repeated_bits(rows, filter_bits)
    # At most 2**filter_bits bits in all, so this side is always small enough to send to every task.
    filter_ = F.broadcast(materialize(bits))
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    places = _places(F.col("hash"), pages)
    tested = hashed.withColumn("page", F.bitmap_bucket_number(places[0])).join(filter_, "page", "left")
    tested = tested.withColumn("maybe", F.coalesce(reduce(and_, map(_is_set, places)), F.lit(False)))
    own = ["id", F.sha2("text", 256).alias("digest"), *(["row"] if carry else [])]
    unique = tested.where(~F.col("maybe")).select(
        *own, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    maybe = tested.where("maybe").select(*own)
    # Stored before the join, so that adaptive execution can split the rows of a very large group.
    groups = materialize(maybe.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    repeated = maybe.join(groups, "digest").withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))
    return unique, repeated.select(*unique.columns)


def label_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """One row per document: ``id``, ``digest`` of its text, ``keep_id``, ``group_size`` and ``kept``."""
    unique, repeated = _split(docs, id_col, text_col, False, filter_bits)
    return unique.unionByName(repeated)


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` without exact copies, in its own columns."""
    unique, repeated = _split(docs, id_col, text_col, True, filter_bits)
    one_each = repeated.where("kept").dropDuplicates(["digest"])
    return unique.unionByName(one_each).select("row.*")
