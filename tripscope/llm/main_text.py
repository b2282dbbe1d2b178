"""Main text of web pages by deducing the template that pages of a host share.

A site fills its contents into a template, so what the template brings along is on most pages
of a host, and the slots between differ. All pages of a host are counted together: a text block
or a tag with its class and id that most of them have is part of the template. The article of a
page is what stands in the element for it, less asides and the template's own blocks.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.arrow import slices
from tripscope.session import materialize

#: Elements that hold an article, the most telling first.
CONTAINERS = ("article", "main", "body")
#: Elements that never belong to an article, by name or by a class, id or role. Where such a word is
#: only part of a class or id, the template of the host has to have the tag as well.
ASIDE_ELEMENTS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "iframe", "svg", "object"}
ASIDE_WORDS = {"nav", "navigation", "navbar", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "ad", "ads", "advert",
               "adverts", "advertisement", "banner", "sponsored", "promo", "notice", "cookie", "cookies", "consent", "newsletter",
               "subscribe", "share", "social", "related", "comment", "comments", "reply", "replies", "disqus", "complementary",
               "contentinfo", "search"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Pages of a host from which its template can be told.
FEWEST_PAGES = 3
#: What ends an open element when another one begins, up to the list or table around them.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
LISTS = {"ul", "ol", "menu", "dl", "table", *CONTAINERS}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


def tokens(page: str) -> Iterator[tuple[str, str, str, int, int]]:
    """``(kind, name, marks, start, end)`` of a page's tags: kind "open", "close" or "skip"
    (comments, scripts and the like), and the words of class, id and role."""
    for tag in _MARKUP.finditer(page):
        name = (tag["name"] or "").lower()
        if not name:
            yield "skip", "", "", tag.start(), tag.end()
        elif tag["end"]:
            yield "close", name, "", tag.start(), tag.end()
        else:
            marks = " ".join(value.strip("\"'").lower() for _, value in _MARKS.findall(tag["rest"])) if tag["rest"] else ""
            yield "open", name, marks, tag.start(), tag.end()


def block_key(text: str) -> int:
    """A 64-bit hash by which blocks are counted."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _end_of(name: str, opened: list[tuple]) -> int:
    """Where ``opened`` is cut by the end tag of ``name``; its length if the tag ends nothing."""
    for at in range(len(opened) - 1, -1, -1):
        other = opened[at][0]
        if other == name:
            return at
        if other in CONTAINERS and name not in CONTAINERS or name in INLINE and other not in INLINE:
            break
    return len(opened)


def _implied_end(name: str, opened: list[tuple]) -> int:
    """Where ``opened`` is cut because the element ``name`` begins: a paragraph ends at the
    next block, an item at the next item."""
    cut = len(opened)
    for at in range(len(opened) - 1, -1, -1):
        other = opened[at][0]
        if other == "p" or other in SIBLINGS.get(name, ()):
            cut = at
        if other in LISTS or other not in INLINE and other != "p" and name not in SIBLINGS:
            break
    return cut


def article_blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """The texts between block tags in the article of a page, without asides, and the tags
    around each that are asides if the template has them."""
    found = list(tokens(page))
    names = {name for kind, name, *_ in found if kind == "open"}
    holder = next((c for c in CONTAINERS if c in names), None)

    # Articles within asides, such as readers' remarks, count only on pages without others:
    # what surrounds the article may be named after the layout of the page.
    blocks: tuple[list, list] = ([], [])
    parts: list[str] = []
    opened = [("", holder is None, False, False, ())]  # name, in the article, article in an aside, aside in the article, signs
    last, beside_at, signs_at = 0, False, ()
    for kind, name, marks, start, end in [*found, ("end", "", "", len(page), len(page))]:
        _, inside, beside, aside, signs = opened[-1]
        if inside and not aside:
            parts.append(html.unescape(page[last:start]))
            beside_at, signs_at = beside, signs
        last = end
        if kind == "skip":
            continue
        if name not in INLINE:
            if text := " ".join("".join(parts).split()):
                blocks[beside_at].append((text, signs_at))
            parts = []
        if kind == "close":
            del opened[_end_of(name, opened):]
        elif kind == "open" and name not in VOID:
            if name not in INLINE:
                del opened[_implied_end(name, opened):]
                _, inside, beside, aside, signs = opened[-1]
            named = name in ASIDE_ELEMENTS or name == "header" and holder == "body" or not ASIDE_WORDS.isdisjoint(marks.split())
            if marks and inside and not named and name not in INLINE and not ASIDE_WORDS.isdisjoint(_WORDS.findall(marks)):
                signs = (*signs, f"<{name} {marks}>")
            opened.append((name, inside or name == holder, beside or named and not inside, aside or named and inside, signs))
    return blocks[0] or blocks[1]


def page_text(page: str, template: set[int]) -> str:
    """The article of a page, its blocks in order with a space between them, without those
    that the ``template`` of its host has or puts into an aside.

    Either kind stays if it is more than half of the article: then the host has copies of the
    article, or the tag is around the article itself.
    """
    blocks = article_blocks(page)
    if template:
        for keys in (lambda text, signs: signs, lambda text, signs: (text,)):
            own = [b for b in blocks if template.isdisjoint(map(block_key, keys(*b)))]
            if 2 * sum(len(text) for text, _ in own) >= sum(len(text) for text, _ in blocks):
                blocks = own
    return " ".join(text for text, _ in blocks)


def host_templates(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and its ``template``: keys of what at least half of its pages have.
    Hosts with fewer than ``FEWEST_PAGES`` pages have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                rows = []
                for host, page in zip(*(batch.column(c).to_pylist() for c in ("host", "text")), strict=True):
                    keys = {block_key(k) for text, signs in article_blocks(page.decode("utf-8", "replace")) for k in (text, *signs)}
                    rows += [(host, key) for key in (None, *keys)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), ("string", "int64"), strict=True)], ["host", "key"])

    # Without a key: the pages themselves.
    counts = materialize(with_hosts(pages, id_col, url_col, html_col).where(F.octet_length("text") > 0).select("host", "text")
                         .mapInArrow(count, "host string, key long").groupBy("host", "key").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= FEWEST_PAGES), "page-blocks")
    hosts = counts.where("key IS NULL").select("host", F.col("n").alias("pages"))
    return counts.where("key IS NOT NULL").join(hosts, "host").where("2 * n >= pages") \
        .groupBy("host").agg(F.collect_list("key").alias("template"))


def with_hosts(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``page_id``, ``url``, ``host`` ("" without one) and the page as UTF-8 bytes (NULL: empty)."""
    url = F.col(url_col).cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://([^/?#]*)", 1))
    return pages.select(F.col(id_col).cast("long").alias("page_id"), url.alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("text"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; empty if it has none.
    Repeated rows give a row each."""
    rows = with_hosts(pages, id_col, url_col, html_col)
    framed = rows.join(host_templates(pages, id_col, url_col, html_col), "host", "left").select(
        "page_id", "url", "text", F.coalesce("template", F.array().cast("array<long>")).alias("template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                texts = [page_text(page.decode("utf-8", "replace"), set(template)) for page, template in zip(
                    batch.column("text").to_pylist(), batch.column("template").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, "string")],
                                                 ["page_id", "url", "text"])

    return framed.mapInArrow(extract, "page_id long, url string, text string")
