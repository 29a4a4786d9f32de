"""Extract the main text of web pages by inducing a wrapper for each host.

Pages of a host share a template. Each page's tree of block elements is aligned
by simple tree matching with the host's most common layout, which gives equal
places on different pages the same slot. A text that fills a slot on nearly all
pages belongs to the template; texts that vary are content. Menus, adverts,
comments and the like may vary too, so texts in elements that say so by
their tag, class or role are left out as well, and on hosts with few pages only these are.

All pages take part in the counts, as hashes of their texts. Pages of a host with the same content count once,
so that copies of an article don't look like a template. Only hosts with a template have a wrapper,
and Spark sends the wrappers to every task only where their measured size is small.

Defined results: a page without html, or without an article, has an empty text; a page without an address has
no wrapper; repeated rows have equal texts. An empty input gives an empty result, and other columns of the
input aren't read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailpulse.llm.html_tree import read_page
from retailpulse.llm.url_filter import host_of
from retailpulse.plans.storage import materialize

#: A text is part of the template if it stands on this share of the pages with its slot, and on so many pages.
TEMPLATE_SHARE = 0.8
LEAST_PAGES = 3
#: Children of two elements are aligned in order up to this many pairs, and beyond it by equal shape.
ALIGNED = 1 << 18
#: Pages that a task reads at a time.
TOGETHER = 256


class Place:
    """An element of a layout."""

    __slots__ = ("name", "number", "path", "shape", "children")

    def __init__(self, name: str, number: int, path: str) -> None:
        self.name, self.number, self.path = name, number, f"{path}/{name}"
        self.children: list[Place] = []


def read_layout(layout: str) -> list[Place]:
    """Elements of a layout by number."""
    places, around, starts = [], [], []
    for sign in re.finditer(r"([^()]*)\(|\)", layout):
        if sign[1] is None:
            around.pop().shape = layout[starts.pop() : sign.end()]
        else:
            place = Place(sign[1], len(places), around[-1].path if around else "")
            if around:
                around[-1].children.append(place)
            places.append(place)
            around.append(place)
            starts.append(sign.start())
    return places


def match_trees(a: Place, b: Place) -> list[tuple[int, int]]:
    """Simple tree matching: the most pairs of equally named elements that keep order and descent."""
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def size(a: Place, b: Place) -> int:
        if a.name != b.name:
            return 0
        if a.shape == b.shape:
            return a.shape.count("(")
        if len(a.children) * len(b.children) > ALIGNED:
            return 1 + len({c.shape for c in a.children} & {c.shape for c in b.children})
        if (a.number, b.number) not in tables:
            table = [[0] * (len(b.children) + 1)]
            for x in a.children:
                above, row = table[-1], [0]
                for j, y in enumerate(b.children):
                    row.append(max(above[j + 1], row[j], above[j] + size(x, y)))
                table.append(row)
            tables[a.number, b.number] = table
        return 1 + tables[a.number, b.number][-1][-1]

    pairs, open_ = [], [(a, b)] if size(a, b) else []
    while open_:
        a, b = open_.pop()
        pairs.append((a.number, b.number))
        if a.shape == b.shape:
            open_ += zip(a.children, b.children)
        elif (a.number, b.number) not in tables:
            twins = {y.shape: y for y in b.children}
            open_ += [(x, twins[x.shape]) for x in a.children if x.shape in twins]
        else:
            table, i, j = tables[a.number, b.number], len(a.children), len(b.children)
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    open_.append((a.children[i], b.children[j]))
    return pairs


@lru_cache(1 << 12)
def slots_of(layout: str, reference: str) -> list[int]:
    """The slot of each element of a layout: its partner's number in the reference, else a number for its path."""
    places = read_layout(layout)
    slots = [crc32(place.path.encode()) + (1 << 32) for place in places]
    for number, partner in match_trees(places[0], read_layout(reference)[0]):
        slots[number] = partner
    return slots


def text_key(text: str) -> int:
    """A signed 64-bit hash."""
    key = xxh64_intdigest(text)
    return key - (1 << 64) if key >> 63 else key


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            yield list(zip(*(column.to_pylist() for column in batch.slice(at, TOGETHER).columns)))


SEEN = pa.schema([
    ("host", pa.string()), ("layout", pa.string()), ("content", pa.int64()),
    ("places", pa.list_(pa.int32())), ("texts", pa.list_(pa.int64())),
])


def _seen(pages: DataFrame) -> DataFrame:
    """Layout of each page, and the places and hashes of the texts that its elements don't mark as furniture."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            found = []
            for host, html in rows:
                layout, blocks = read_page(html)
                blocks = [block for block in blocks if not block.furniture]
                texts = [text_key(block.text) for block in blocks]
                content = text_key(" ".join(map(str, texts)))
                found.append((host, layout, content, [block.place for block in blocks], texts))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), SEEN.types)], schema=SEEN)

    return pages.select("host", "html").where("host <> '' and html is not null").mapInArrow(
        run, "host string, layout string, content long, places array<int>, texts array<long>"
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Per ``host`` with a template: its most common layout as ``reference``, and the ``template``'s slots and texts."""
    seen = materialize(_seen(pages))
    layouts = seen.groupBy("host", "layout").agg(F.count("*").alias("n"))
    references = layouts.groupBy("host").agg(F.max(F.struct("n", "layout")).getField("layout").alias("reference"))

    @F.arrow_udf("array<long>")
    def slots(layouts: pa.Array, references: pa.Array, places: pa.Array) -> pa.Array:
        rows = zip(layouts.to_pylist(), references.to_pylist(), places.to_pylist())
        return pa.array([[slots_of(a, b)[i] for i in found] for a, b, found in rows], pa.list_(pa.int64()))

    different = seen.dropDuplicates(["host", "content"]).join(references, "host")
    filled = different.select("host", slots("layout", "reference", "places").alias("slots"), "texts")
    page = F.transform(F.array_distinct("slots"), lambda slot: F.struct(slot.alias("slot"), F.lit(None).cast("long").alias("text")))
    each = F.array_distinct(F.zip_with("slots", "texts", lambda slot, text: F.struct(slot.alias("slot"), text.alias("text"))))
    counts = filled.select("host", F.inline(F.concat(page, each))).groupBy("host", "slot", "text").agg(F.count("*").alias("n"))
    counts = materialize(counts.where(F.col("n") >= LEAST_PAGES))
    having = counts.where("text is null").select("host", "slot", F.col("n").alias("pages"))
    constant = counts.where("text is not null").join(having, ["host", "slot"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    # At least 0.8 of a host's pages hold each of these texts, so they are no more than a page has.
    templates = constant.groupBy("host").agg(F.collect_list(F.struct("slot", "text")).alias("template"))
    return materialize(references.join(templates, "host"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: its id, address and main ``text``, with an empty line between blocks."""
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        host_of(F.col(url_col).cast("string")).alias("host"), F.col(html_col).cast("string").alias("html"),
    )
    joined = rows.join(induce_wrappers(rows), "host", "left").select("id", "url", "html", "reference", "template")
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                texts = [main_text(*row) for row in zip(*(part.column(i).to_pylist() for i in (2, 3, 4)))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    return joined.mapInArrow(run, f"id {id_type}, url string, text string")


def main_text(html: str | None, reference: str | None, template: list[dict] | None) -> str:
    """Texts of a page that are neither furniture nor in the template."""
    layout, blocks = read_page(html or "")
    kept = [block for block in blocks if not block.furniture]
    if template:
        slots, constant = slots_of(layout, reference), {(part["slot"], part["text"]) for part in template}
        kept = [block for block in kept if (slots[block.place], text_key(block.text)) not in constant]
    return "\n\n".join(block.text for block in kept)
