"""Main text of pages, single and with a host's template. All pages are made up for the tests."""

import time
from collections import defaultdict

import pytest

from punctual.llm.page_text import LEAST_PAGES, article_blocks, extract_pages, main_text


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><p>one</p><div class='sidebar'>side</div></body>", "one"),
    ("<body class='sidebar'><p>one</p></body>", "one"),
    ("<div class='layout-with-sidebar'><p>one</p></div>", "one"),
    ("<h2 id='form-and-function'>Form</h2><p>one</p><h2 id='discussion'>Talk</h2>", "Form\none\nTalk"),
    ("<article><h2><a href=a>Linked</a></h2><p>one</p><ul><li><a href=b>Source</a></ul></article>", "Linked\none\nSource"),
    ("<div class='widget'><article><p>one</p><div class='share'>share</div></article></div><p>two</p>", "one"),
    ("<div class='related'><article>a</article><article>b</article></div><p>one</p>", "one"),
    ("<div hidden><article>a</article></div><p>one</p>", "one"),
    ("<ul><li><a href=a>Menu</a></ul><p>one</p>", "one"),
    ("<main><article>teaser card</article><p>the long main story</p></main>", "teaser card\nthe long main story"),
    ("<p>one</p><div class='user-comments'><p>nice post</p></div>", "one"),
    ("<p>one</p><div class='c-footer__links'><p>Imprint and terms</p></div><div id='siteFooter'>x</div>", "one"),
    ("<div><h1>T</h1><p>one</p><ul><li><a>Source one</a><li><a>Source two</a></ul></div>", "T\none\nSource one\nSource two"),
    ("<p>a&nbsp; b&amp;<br>c<script>'</p>'</script><![CDATA[x]]></p>", "a b& c"), 
    ("<p>a <button><b>press</b></button>b<svg><text>c</text></svg></p>", "a b"), ("<head><title>t</title><p>one", "one"), ("", ""), ("<p", ""), ("plain", "plain")])
def test_what_belongs_to_the_article(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html", ["<div>" * 50_000 + "deep", "<b>" * 50_000 + "deep", "<div><b></i>" * 30_000 + "deep" + "</p></div>" * 30_000,
                                  "<ul>" + "<li><a>" * 50_000 + "</ul><p>deep"])
def test_deep_pages_take_seconds(html):
    began = time.time()
    assert "deep" in main_text(html)
    assert time.time() - began < 20


PAGE = ("<html><body><header>Site</header><div class='cookie-notice'>Cookies</div><div id=sidebar><p>side</p></div>"
        "<div><p>Printed daily</p></div><div><h1>Title &amp; more</h1><p>One<br>two&nbsp; <i>{0}</i> {1}<p>Five<ul><li>six {0}<li>seven</ul>"
        "<div class=comments><p>nice</p></div><script>var a='</p>'</script></div><footer>f</footer>")


def test_templates_match_plain_counting(spark):
    pages = [("h.org", PAGE.format(f"word{i}", "x" * i)) for i in range(30)]
    pages += [("copies.org", PAGE.format("same", "story"))] * 40 + [("few.org", PAGE.format(i, "y" * i)) for i in range(2)]
    # A layout that only some pages of a host have still has a template of its own.
    pages += [("h.org", f"<section><p>Rare layout</p></section><section class=b>{'z' * i} story</section>") for i in range(9)]
    pages += [("h.org", f"<article>Printed daily</article><p>{i}</p>") for i in range(5)] + [("h.org", None), ("h.org", ""), (None, "<p>x")]
    rows = [(i, host and f"http://{host}/{i}", html, "t", "u") for i, (host, html) in enumerate(pages)]
    table = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string, template string")
    seen, there = defaultdict(set), defaultdict(set)
    for host, html in pages:
        blocks, named = article_blocks(html or "")
        if not named and blocks:
            longest = max((t for _, t in blocks), key=len)
            for place, text in blocks:
                seen[host, place, text].add(longest)
                there[host, place].add(longest)
    got = extract_pages(table).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        host, html = pages[r["page_id"]]
        blocks, named = article_blocks(html or "")
        kept = [t for p, t in blocks if named or not (len(seen[host, p, t]) >= LEAST_PAGES and 2 * len(seen[host, p, t]) > len(there[host, p]))]
        assert (r["text"], r["n_chars"]) == ("\n".join(kept), len("\n".join(kept)))
    text = {r["page_id"]: r["text"] for r in got}
    assert "word3" in text[3] and "Printed daily" not in text[3] and "Cookies" not in text[3] and "nice" not in text[3]
    assert text[31].startswith("Printed daily\nTitle & more") and text[73] == "z story" and text[82] == "Printed daily"
    assert extract_pages(table.where("false")).count() == 0
