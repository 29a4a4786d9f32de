"""Split text into the pre-tokens of byte-level tokenizers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import regex

#: Words, contractions, numbers and other signs, the first and the last two with at most one leading
#: space, then white space. {L}, {N} and {S} are the members of the classes of letters, numbers and spaces.
PATTERN = (
    r" ?[{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)


def _pattern(**classes: str) -> str:
    pattern = PATTERN
    for name, members in classes.items():
        pattern = pattern.replace("{" + name + "}", members)
    return pattern


SPLIT = regex.compile(_pattern(L=r"\p{L}", N=r"\p{N}", S=r"\p{White_Space}"))
#: Latin letters are most of the text, and the standard module is faster for plain ranges.
LATIN_SPLIT = re.compile(
    _pattern(L="A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", N="0-9\xb2\xb3\xb9\xbc-\xbe", S=r"\t-\r \x85\xa0")
)
BEYOND_LATIN = re.compile("[^\0-\u024f]")
#: A lone space between letters always begins a pre-token.
SAFE_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
PIECE_CHARS = 1 << 20


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where pre-tokens end."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def split(text: str) -> list[str]:
    return (SPLIT if BEYOND_LATIN.search(text) else LATIN_SPLIT).findall(text)
