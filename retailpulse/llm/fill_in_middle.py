"""Rearrange documents so that a model learns to fill in the middle.

A text is cut at two places between its lines into a prefix, a middle and a
suffix, and written with the middle last, either as prefix, suffix, middle
(``psm``) or as suffix, prefix, middle (``spm``), each after its own mark. The
places and the form come from a hash of the id, so reruns agree.

Lines are found in the UTF-8 bytes of a whole batch at once, eight bytes to a
machine word: arithmetic on the words marks the bytes that end a line, counts of
marked bits add up to the number of lines before each word, a search in these
sums finds the word that a cut falls in, and clearing its lower marks finds the byte.

Defined results: a null or empty text, a text that holds one of the marks and a
text outside ``rate`` stay as they are (``plain``); a last line needs no line
break; a null id counts as empty text; repeated rows are cut alike. An empty input gives an empty result,
and other columns of the input aren't read.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percent of the texts that are rearranged, and percent of those that begin with the suffix.
RATE = 100
SPM_SHARE = 50

EACH = 0x0101010101010101
LINE_BREAKS = np.uint64(0x0A * EACH)
LOW_BITS = np.uint64(0x7F * EACH)
ONE = np.uint64(1)


class LineEnds:
    """Bytes that end a line in a run of UTF-8 text, by number and by place."""

    def __init__(self, text: np.ndarray) -> None:
        padded = np.zeros(len(text) // 8 + 1, "<u8")
        padded.view(np.uint8)[: len(text)] = text
        padded ^= LINE_BREAKS
        # The top bit of a byte is set in the sum unless the byte is zero, and no byte carries into the next.
        self.marks = ~(((padded & LOW_BITS) + LOW_BITS) | padded | LOW_BITS)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def up_to(self, place: np.ndarray) -> np.ndarray:
        """How many of the first ``place`` bytes end a line."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        lower = (ONE << (byte << np.uint64(3))) - ONE
        return self.before[word] + np.bitwise_count(self.marks[word] & lower)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The place after the line end with this number, from 1."""
        word = np.searchsorted(self.before, number) - 1
        marks, left = self.marks[word], number - self.before[word]
        for passed in range(1, 8):
            marks = np.where(left > passed, marks & (marks - ONE), marks)
        lowest = marks & (~marks + ONE)
        return 8 * word + (np.bitwise_count(lowest - ONE) >> 3) + 1


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, and the bytes before its two cuts, which ``first`` and ``second`` choose at random."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    start, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    ends = LineEnds(text)
    passed = ends.up_to(start)
    breaks = ends.up_to(end) - passed
    open_line = (end > start) & (ends.up_to(np.maximum(end - 1, start)) - passed == breaks)
    lines = breaks + open_line
    cuts = []
    for chosen in np.sort([first % (lines + 1), second % (lines + 1)], axis=0):
        place = np.where(chosen > breaks, end, start)
        inside = (chosen > 0) & (chosen <= breaks)
        place[inside] = ends.after((passed + chosen)[inside])
        cuts.append(place - start)
    return lines, *cuts


CUTS = T.StructType().add("n", T.LongType()).add("first", T.IntegerType()).add("second", T.IntegerType())


@F.arrow_udf(CUTS)
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    lines, a, b = cut_lines(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays(
        [pa.array(lines), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32))], ["n", "first", "second"]
    )


def _draws(id_: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(
    docs: DataFrame,
    rate: int = RATE,
    spm_share: int = SPM_SHARE,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``id``, its lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the new ``text``."""
    first, second, chance, order = _draws(F.col(id_col), seed)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), first.alias("h1"), second.alias("h2"),
                       (chance % 100 < rate).alias("chosen"), (order % 100 < spm_share).alias("suffix_first"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | ~F.col("chosen")
    content = F.col("text").cast("binary")
    part = lambda start, size: F.substring(content, start, size).cast("string")
    cut = rows.withColumn("cut", _cuts("text", "h1", "h2")).select(
        "id",
        "text",
        F.col("cut.n").alias("n"),
        F.when(plain, "plain").when(F.col("suffix_first"), "spm").otherwise("psm").alias("form"),
        part(F.lit(1), F.col("cut.first")).alias("prefix"),
        part(F.col("cut.first") + 1, F.col("cut.second") - F.col("cut.first")).alias("middle"),
        part(F.col("cut.second") + 1, F.octet_length("text")).alias("suffix"),
    )
    psm = F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle")
    spm = F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")
    moved = F.col("form") != "plain"
    return cut.select(
        "id",
        "n",
        "form",
        F.when(moved, F.length("prefix").cast("long")).alias("prefix_chars"),
        F.when(moved, F.length("middle").cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")).alias("text"),
    )


def restored(text: Column | str, form: Column | str) -> Column:
    """The document that :func:`rearrange` made ``text`` from."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    pattern = lambda *marks: "(?s)^" + "".join(re.escape(mark) + "(.*)" for mark in marks) + r"\z"
    return (
        F.when(form == "psm", F.regexp_replace(text, pattern(PREFIX, SUFFIX, MIDDLE), "$1$3$2"))
        .when(form == "spm", F.regexp_replace(text, pattern(SUFFIX, PREFIX, MIDDLE), "$2$3$1"))
        .otherwise(text)
    )
