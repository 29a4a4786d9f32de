"""Read web pages as trees of block elements with their texts."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

#: A comment, a declaration, a tag with its attributes, or a tag that the page breaks off.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|</?[a-zA-Z][^>]*+\Z",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: Elements within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without text, and those whose content is no markup.
EMPTY = frozenset("area base col embed hr param source track".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements whose text isn't part of the page as read.
UNREAD = frozenset("audio button canvas datalist map noscript object select svg template video".split())
#: Open elements that a tag closes; any other block closes an open paragraph.
CLOSED_BY = {
    "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"), "th": ("p", "td", "th"), "tr": ("p", "td", "th", "tr"),
}
#: Elements that hold no article.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
#: Words in a class, id or role that say the same.
FURNITURE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus footer gdpr login menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))
#: Elements that may hold nothing but a link and still be text.
TEXT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements nested deeper count as part of the last one above.
DEPTH = 100


class Block(NamedTuple):
    """A run of text between block elements, with white space turned into single spaces."""

    place: int  # number of its element in the layout
    furniture: bool  # whether the elements around it say that it is no part of an article
    text: str


class Element:
    """An open or closed block element."""

    __slots__ = ("tag", "name", "words", "children", "holds_article", "in_article", "shape", "place", "furniture")

    def __init__(self, tag: str, name: str, words: frozenset[str]) -> None:
        self.tag, self.name, self.words = tag, name, words
        self.children: list[Element] = []
        self.holds_article = False

    def settle(self, place: int, furniture: bool, in_article: bool) -> None:
        """Number the element and those in it by their place in the layout, and mark furniture."""
        self.place, self.furniture = place, furniture or _is_furniture(self, in_article)
        self.in_article = in_article or self.tag in ("article", "main")
        places, place = {}, place + 1
        for child in self.children:
            if child.shape not in places:
                places[child.shape] = place
                place += child.shape.count("(")
            child.settle(places[child.shape], self.furniture, self.in_article)


@lru_cache(1 << 14)
def _described(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Name of an element for comparison (its tag and classes without numbers) and its words, ``popup`` if hidden."""
    found = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
    classes = re.sub("[^a-z-]+", ".", found.get("class", "").lower()).strip(".")
    words = WORD.findall(" ".join(found.get(name, "") for name in ("class", "id", "role")))
    if "hidden" in found or "display:none" in found.get("style", "").replace(" ", "").lower():
        words.append("popup")
    tag = re.sub("[^a-z0-9]", "-", tag)
    return f"{tag}.{classes}" if classes else tag, frozenset(map(str.lower, words))


def _is_furniture(element: Element, in_article: bool) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form or reader comments.

    Classes are often set on elements around the whole page, so one that holds the main heading is none.
    """
    if element.tag in FURNITURE and not (element.tag == "form" and element.holds_article):
        return True
    if element.tag == "header" or element.words & HEADER_WORDS:
        return not in_article and (element.tag == "header" or not element.holds_article)
    return bool(element.words & FURNITURE_WORDS) and not element.holds_article


def _shape(element: Element) -> str:
    """An element's name with the different shapes of its children: repeated parts, such as paragraphs, stand once."""
    shapes = dict.fromkeys(map(_shape, element.children))
    element.shape = f"{element.name}({''.join(shapes)})"
    return element.shape


def read_page(html: str) -> tuple[str, list[Block]]:
    """Layout of a page, see :func:`_shape`, and its blocks in page order."""
    root = Element("html", "html", frozenset())
    stack = [("html", root)]
    texts: list[tuple[Element, str, bool]] = []
    parts: list[str] = []
    linked = plain = 0
    in_link = False
    unread, at = 0, 0  # open elements that aren't read, and the place reached

    def close_block() -> None:
        nonlocal linked, plain
        text = " ".join("".join(parts).split())
        if text:
            texts.append((stack[-1][1], text, linked > 9 * plain))
        parts.clear()
        linked = plain = 0

    while at < len(html):
        markup = MARKUP.search(html, at)
        text = html[at : markup.start() if markup else len(html)]
        if text and not unread:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            size = len(text) - text.count(" ")
            linked, plain = linked + size * in_link, plain + size * (not in_link)
        if not markup:
            break
        at = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in UNREAD:
            unread = max(0, unread - 1) if closing else unread + (not attributes.endswith("/"))
        elif unread:
            continue
        elif tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
        elif closing:
            if any(tag == open_tag for open_tag, _ in stack[1:]):
                close_block()
                while stack.pop()[0] != tag:
                    pass
        else:
            close_block()
            if tag in ("html", "body") or tag in EMPTY:
                continue
            closed = CLOSED_BY.get(tag, ("p",))
            while stack[-1][0] in closed:
                stack.pop()
            above = element = stack[-1][1]
            if len(stack) <= DEPTH:
                element = Element(tag, *_described(tag, attributes))
                above.children.append(element)
            if tag in ("h1", "main"):
                for _, around in stack:
                    around.holds_article = True
            stack.append((tag, element))
    close_block()
    _shape(root)
    root.settle(0, False, False)
    return root.shape, [
        Block(element.place, element.furniture or only_links and not (element.in_article or element.tag in TEXT), text)
        for element, text, only_links in texts
    ]
