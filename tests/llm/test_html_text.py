"""Main texts of made-up web pages."""

from __future__ import annotations

import random
from functools import lru_cache
from html.parser import HTMLParser

import pytest

from retailpulse.llm import html_text
from retailpulse.llm.html_text import main_text, match_trees, read_layout
from retailpulse.llm.html_tree import read_page


def plain(html):
    return main_text(html, None, None)


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("no markup &amp; more", "no markup & more"),
    ("<p>one<p>two  \n three<br>four</p> tail", "one\n\ntwo three four\n\ntail"),
    ("<div>a<p>b</p>c</div>", "a\n\nb\n\nc"),
    ("<p>a &lt;b&gt; &eacute;&nbsp;&#x4e2d; 1 < 2 > 0</p>", "a <b> é 中 1 < 2 > 0"),
    ("<p>bo<b>ld</b> <a href='x>y'>link</a></p>", "bold link"),
    ("<script>var t='</p><p>no';</script><style>p{}</style><title>no</title><p>yes", "yes"),
    ("<!-- <p>no</p> --><p>yes</p><!-->a<!-- open <p>no", "yes\n\na"),
    ("<nav><ul><li>no</ul></nav><ul><li>one<li>two</ul><footer>no</footer>", "one\n\ntwo"),
    ("<header>no</header><article><header><h1>Title</h1></header><p>x</p><footer>no</footer></article>", "Title\n\nx"),
    ("<div class='siteSidebar-2'>no</div><div id=cookie-notice>no</div><div role='search'>no</div><p>yes", "yes"),
    ("<body class='has-sidebar'><div class='with-ads'><h1>T</h1>yes<div class=ads>no</div></div>", "T\n\nyes"),
    ("<main><p>yes</p><section class='comments'><article><p>no</p></article></section></main>", "yes"),
    ("<form><input value='no'>no<select><option>no</select></form><table><tr><td>a<td>b</table>", "a\n\nb"),
    ("<div hidden>no</div><div style='display: none'>no</div><p hidden-note=1 title='hidden gem'>yes", "yes"),
    ("<div><a href=/>no</a> <a href=/b>no</a></div><p><a href=/>yes</a></p>", "yes"),
    ("</p></div><p title=\"a'b>c\">yes<p class='open>still here", "yes\n\nstill here"),
    ("<p>cut off <a href='", "cut off"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\n\nafter"),
    ("<p>" + "long " * 300_000, ("long " * 300_000).strip()),
])
def test_blocks_of_a_page(html, text):
    assert plain(html) == text


def test_texts_agree_with_a_plain_parser():
    class Words(HTMLParser):
        def __init__(self):
            super().__init__()
            self.found = []

        def handle_data(self, data):
            self.found += data.split()

    rng = random.Random(1)
    parts = ["<div>", "</div>", "<p>", "</p>", "<b>", "</b>", "<ul><li>", "<li>", "</ul>", "<!-- x -->", " one ", " &amp; ", " é ", "<td class='a b'>"]
    for _ in range(300):
        html = "".join(rng.choices(parts, k=30))
        words = Words()
        words.feed(html)
        words.close()
        assert plain(html).split() == words.found


def test_simple_tree_matching_finds_most_pairs():
    @lru_cache(None)
    def most(a, b):
        return 1 + best(a.children, b.children) if a.name == b.name else 0

    def best(xs, ys):
        if not xs or not ys:
            return 0
        return max(best(xs[1:], ys), best(xs, ys[1:]), most(xs[0], ys[0]) + best(xs[1:], ys[1:]))

    rng = random.Random(4)

    def layout(depth=0):
        return rng.choice("abc") + "(" + "".join(layout(depth + 1) for _ in range(rng.randint(0, 3 - depth))) + ")"

    for _ in range(200):
        a, b = read_layout(f"r({layout()}{layout()})"), read_layout(f"r({layout()}{layout()})")
        pairs = match_trees(a[0], b[0])
        assert len(pairs) == most(a[0], b[0]) == len({x for x, _ in pairs}) == len({y for _, y in pairs})
        assert all(a[x].name == b[y].name for x, y in pairs)


def made_up_page(i, story, extra=""):
    return (
        f"<div>Daily Paper</div>{extra}<div><span>Sign up today</span></div><h2>Story {i}</h2><p>{story}</p>"
        f"<p>All rights reserved</p><div>Page {i}</div>"
    )


def test_what_all_pages_of_a_host_share_is_template(spark, monkeypatch):
    rows = [(i, f"http://Paper.example/{i}", made_up_page(i, f"Text {i}.", "<ul><li>new</li></ul>" * (i == 3))) for i in range(9)]
    rows += [(100 + i, f"http://copies.example/{i}", "<p>Same story</p><p>told again</p>") for i in range(9)]
    rows += [(200, "http://lone.example/", made_up_page(1, "x")), (201, None, "<p>y</p>"), (202, "http://paper.example", None), (202, "z", "")]
    pages = spark.createDataFrame([(*row, "n") for row in rows], "page_id long, url string, html string, host string")
    for aligned in (html_text.ALIGNED, 1):  # in order, and by shape as for very wide pages
        monkeypatch.setattr(html_text, "ALIGNED", aligned)
        found = {(r.id, r.url): r.text for r in html_text.extract_text(pages.repartition(3)).collect()}
        assert len(found) == len(rows)
        for i in range(9):
            expected = "new\n\n" * (i == 3) + f"Story {i}\n\nText {i}.\n\nPage {i}"
            assert found[i, f"http://Paper.example/{i}"] == expected
            assert found[100 + i, f"http://copies.example/{i}"] == "Same story\n\ntold again"
        assert found[200, "http://lone.example/"].startswith("Daily Paper\n\nSign up today\n\nStory 1")
        assert (found[201, None], found[202, "http://paper.example"], found[202, "z"]) == ("y", "", "")
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_places_follow_the_layout():
    layout, blocks = read_page("<div class='a1'>x<p>1</p><p>2</p></div><div>y</div>")
    assert layout == "html(div.a(p())div())"
    assert [(b.place, b.text) for b in blocks] == [(1, "x"), (2, "1"), (2, "2"), (3, "y")]
