"""Main text of web pages, with a template learnt per host.

Pages of a host are aligned by the places of their elements. Text that stays the same at one place on most pages is
the host's template and is dropped; places where it varies hold content, unless their element says that they serve
another purpose (menu, footer, advert, comments and the like). Every page counts, and a page that names its article
needs no template.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table, with_columns_of
from punctual.session import shared_dir

# A text is template at a place if it stands there on more than half of the pages, and on three at least.
LEAST_PAGES = 3
# Templates of up to this many bytes are sent to all tasks; beyond, pages and templates are joined by a shuffle.
SENT_BYTES = 32 << 20

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
ASIDE = frozenset("""aside button canvas dialog footer form head iframe input label menu nav noscript object option script
select style svg template textarea title""".split())
# Words in classes, ids and roles that mark an element as something other than the article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disclaimer discussion disqus dialog footer form gdpr login masthead menu modal
nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion related reply replies
respond search share sharing sidebar sidebars signup social sponsor sponsored subscribe teaser toolbar widget widgets""".split())
# Words that turn a name into a statement about the page: one of class "has-sidebar" is no sidebar.
SAYING = frozenset("has with without no not and is of for in free page layout enabled disabled count".split())
# Elements that can stand in the head of a page; any other one ends it.
HEAD = frozenset("base head link meta noscript script style template title".split())
# Elements that hold the whole page, whatever their class.
WHOLE = frozenset(("html", "body"))
# Elements whose id is the anchor of a heading, such as "discussion", and says nothing about their purpose.
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
# Elements that the start of another one of the group closes.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
_CLOSED_BY = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",),
              "option": ("select",)}


@lru_cache(maxsize=10_000)
def names_aside(name: str) -> bool:
    """Whether a class, id or role such as ``c-footer__links`` says that its element is not the article."""
    words = re.split(r"[-_]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
    return not ASIDE_WORDS.isdisjoint(words) and SAYING.isdisjoint(words)


class Node:
    """An open element; ``block`` is the innermost one around it, itself included, that holds blocks of text.

    ``place`` is a hash of the tags and classes from the root to here. ``aside`` tells whether it or an element around
    it serves another purpose than the article, ``fixed`` whether that holds by more than a class, and ``within`` the
    same as ``aside`` without the classes of elements around the innermost ``article`` or ``main``. ``spoken`` is true
    once it holds text that is not a link.
    """

    __slots__ = ("tag", "block", "above", "place", "aside", "fixed", "within", "scope", "spoken")

    def __init__(self, tag: str, above: Node | None, place: int, aside: bool, fixed: bool, within: bool, scope: str):
        self.tag, self.above, self.place, self.scope = tag, above, place, scope
        self.aside, self.fixed, self.within, self.spoken = aside, fixed, within, False
        self.block = self


class PageTree(HTMLParser):
    """Reads a page into nodes and, in page order, blocks of text with the node that each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open, self.blocks, self.scopes = [Node("", None, 0, False, False, False, "")], [], []
        self._opened = Counter()
        self._text, self._linked, self._links = [], 0, 0
        # Marked sections are markup, and so is a tag that the end of the page cuts off.
        self.feed(re.sub(r"<!\[[^>]*>|<[a-zA-Z/!?][^<>]*\Z", " ", html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD:
            self._close_to("head", ())
        if tag in BLOCKS:
            self._end_block()
            self._close_to("p", ())
        if tag in CLOSES:
            for other in CLOSES[tag]:
                self._close_to(other, _CLOSED_BY[tag])
        if tag in VOID:
            self._text.append(" ")
            return
        if tag == "a":
            self._links += 1
        self._opened[tag] += 1
        above, silent = self.open[-1].block, self.open[-1].fixed
        if tag not in BLOCKS:
            inline = Node(tag, above, above.place, above.aside, silent or tag in ASIDE, above.within, above.scope)
            inline.block = above
            self.open.append(inline)
            return
        named = {k: v or "" for k, v in attrs}
        marks = " ".join(named.get(k, "") for k in ("class", "role", "id") if k != "id" or tag not in ANCHORED)
        marked = tag not in WHOLE and any(map(names_aside, marks.split()))
        scope = tag if tag in ("article", "main") and above.scope != "article" else above.scope
        fixed = silent or tag in ASIDE or "hidden" in named or (tag == "header" and not scope)
        if tag in ("article", "main"):
            self.scopes.append(tag)
        within = fixed or marked or (above.within and tag not in ("article", "main"))
        place = (above.place * 1_000_003 + crc32(f"{tag}.{named.get('class', '')}".encode("utf-8", "replace"))) % ((1 << 61) - 1)
        self.open.append(Node(tag, above, place, above.aside or fixed or marked, fixed, within, "" if within else scope))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        if tag == "br":
            self._text.append(" ")
        self._close_to(tag, ())

    def handle_data(self, data):
        if self.open[-1].fixed:
            return
        self._text.append(data)
        if self._links:
            self._linked += len("".join(data.split()))

    def _close_to(self, tag: str, inside: tuple[str, ...]) -> None:
        """Close the innermost open ``tag`` with all it holds, looking no further than the elements ``inside``."""
        for at in range(len(self.open) - 1 if self._opened[tag] else 0, 0, -1):
            if self.open[at].tag == tag:
                if any(n.tag in BLOCKS for n in self.open[at:]):
                    self._end_block()
                self._links -= sum(n.tag == "a" for n in self.open[at:])
                self._opened.subtract(n.tag for n in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in inside or (tag == "p" and self.open[at].tag in BLOCKS):
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            node = self.open[-1].block
            menu = self._linked >= len(text.replace(" ", "")) and node.tag not in ("h1", "p") and not self._follows_text(node)
            self.blocks.append((node, text, menu))
            while not menu and node is not None and not node.spoken:
                node.spoken, node = True, node.above
        self._text, self._linked = [], 0

    @staticmethod
    def _follows_text(node: Node) -> bool:
        """Whether links belong to the text before them, as a list of sources does, and are no menu."""
        while node.above is not None and node.tag in ("li", "ul", "ol", "dl", "dt", "dd"):
            node = node.above
        return node.spoken


def article_blocks(html: str) -> tuple[list[tuple[int, str]], bool]:
    """The blocks of a page that may be its article, as place and text, and whether the page itself says so."""
    page = PageTree(html)
    blocks = [(n, t) for n, t, menu in page.blocks if not n.within and not (menu and not n.scope)]
    sizes = {scope: sum(len(t) for n, t in blocks if n.scope == scope) for scope in ("article", "main")}
    # An article that is smaller than the rest of the main part is a teaser or a card in it.
    for scope in ("article", "main") if sizes["article"] >= sizes["main"] else ("main",):
        # A page's only article is its article, whatever the classes around it; of several, marked ones are teasers.
        only = page.scopes.count(scope) == 1
        found = [(n.place, t) for n, t in blocks if n.scope and (n.scope == scope or scope == "main") and (only or not n.aside)]
        if found:
            return found, True
    return [(n.place, t) for n, t in blocks if not n.aside], False


def place_key(place: int, text: str) -> int:
    """A hash of a text at its place."""
    return int.from_bytes(blake2b(f"{place} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_text(html: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The article's blocks of text in page order, one per line. ``template`` has the place keys to leave out."""
    blocks, named = article_blocks(html)
    return "\n".join(t for place, t in blocks if named or place_key(place, t) not in template)


def _places(batches):
    """Each text of the pages that name no article, with its place and the page's longest text."""
    for batch in batches:
        rows = set()
        for host, html in zip(batch.column("__host").to_pylist(), batch.column("__html")):
            blocks, named = article_blocks(html.as_py())
            if blocks and not named:
                longest = place_key(0, max((t for _, t in blocks), key=len))
                rows |= {(host, place, place_key(place, t), longest) for place, t in blocks}
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), *[pa.int64()] * 3))],
                                         ["host", "place", "text", "page"])


def learn_templates(source: DataFrame) -> DataFrame:
    """host and template (place keys) of every host that has one, counted over all pages.

    Pages with the same longest text count once: copies of one article do not make it a template.
    """
    texts = source.mapInArrow(_places, "host string, place long, text long, page long").distinct().checkpoint()
    counts = texts.groupBy("host", "place", "text").agg(F.count("*").alias("n"))
    pages = texts.select("host", "place", "page").distinct().groupBy("host", "place").agg(F.count("*").alias("pages"))
    same = counts.where(F.col("n") >= LEAST_PAGES).join(pages, ["host", "place"]).where("n * 2 > pages")
    return same.groupBy("host").agg(F.collect_list("text").alias("template"))


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Adds ``text`` (the main text, empty if there is none) and ``n_chars`` to ``keep`` for every row.

    A NULL page is empty, pages without a host share one, repeated rows stay, and an empty table gives no rows.
    """
    shared_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#]*)", 1))
    source = pages.select(*keep, host.alias("__host"), F.coalesce(F.col(html), F.lit("")).alias("__html"))
    templates = learn_templates(source.select("__host", "__html")).checkpoint()
    size = templates.agg(F.sum(F.size("template") * 8 + F.length("host") + 16)).first()[0] or 0
    if size <= SENT_BYTES:
        templates = F.broadcast(templates)

    def extract(batches):
        for batch in batches:
            texts, known = [], {}
            for page, host, template in zip(batch.column("__html"), batch.column("__host").to_pylist(), batch.column("template")):
                if host not in known:
                    known[host] = frozenset(template.as_py() or ())
                texts.append(main_text(page.as_py(), known[host]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], [*keep, "text", "n_chars"])

    return source.join(templates.withColumnRenamed("host", "__host"), "__host", "left").mapInArrow(
        extract, with_columns_of(pages, keep, "text string, n_chars long"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(corpus_table(spark, base_dir, "pages"))
