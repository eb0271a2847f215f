"""Main text of web pages, without what a site repeats on its pages.

A site's template (menus, banners, boxes) recurs as equal element subtrees on many pages.
Every subtree outside a page's marked main element and every box (a div, list, table and the
like) inside it is hashed, hashes are counted per host in Spark, and subtrees found on many of
a host's pages are deleted, along with elements whose tag or class says that they aren't text
of the article.  The main element's own paragraphs are never counted: a licence line or a
quotation may recur and still be text.  An article that a site serves under many addresses
isn't template either, so a box has to recur in different main elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.runs import stage

MIN_PAGES = 10
MIN_SHARE = 0.1

# A quote opens a value only right after an equals sign; elsewhere it is a plain character.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+{_VALUE}|[^>])*+)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(rf"([^\s=/>]+)\s*+=\s*+({_VALUE})", re.S)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr br img".split())
_CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                      "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
_NOT_TEXT = frozenset("head nav header footer aside form button select menu dialog".split()) | _RAW
# Elements that are counted inside a main element too.
_BOXES = frozenset("center details div dl figure ol section table ul".split())
# Landmark roles of the accessibility standard that aren't the article.
_NOT_TEXT_ROLES = frozenset("alertdialog banner complementary contentinfo dialog form navigation search".split())
# Classes and ids of what differs from page to page, so that counting can't find it.
_NOT_TEXT_NAMES = frozenset("ad ads advert advertisement comment comments promo related sidebar sponsored".split())
# SVG that isn't closed ends where text elements go on.
_SVG_END = re.compile(r"</svg\s*>|(?=</?(?:p|div|h[1-6]|ul|ol|dl|li|table|blockquote|pre|article|section|main|body)\b)", re.I)


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """Whole class names and ids, and roles."""
    found = {name.lower(): unescape(value.strip("\"'")).lower().split() for name, value in _ATTRIBUTE.findall(attributes)}
    return {*found.get("class", ()), *found.get("id", ())}, {*found.get("role", ())}


class _Element:
    __slots__ = ("tag", "main", "top", "hidden", "counted", "hash", "digest")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names, roles = _names(attributes) if "=" in attributes else (set(), set())
        self.tag = tag
        self.hidden = bool(parent and parent.hidden) or tag in _NOT_TEXT or bool(names & _NOT_TEXT_NAMES or roles & _NOT_TEXT_ROLES)
        inside = bool(parent and parent.main)
        self.main = inside or (tag in ("article", "main") or "main" in names | roles) and not self.hidden
        self.top = self.main and not inside
        self.counted = tag in _BOXES and not self.hidden if inside else not self.main
        self.digest = None if inside and self.hidden else xxhash.xxh3_64(tag)
        self.hash = 0


def parse_blocks(html: str) -> tuple[list[tuple[str, list[_Element]]], list[_Element]]:
    """Blocks of text in page order, each with its open elements, and all main or counted elements.

    The hash of an element covers its tag, its text and its subelements, but no main element
    below it and, inside a main element, nothing hidden.
    """
    root = _Element("html", "", None)
    stack, blocks, text, elements = [root], [], [], []
    place = 0

    def end_block() -> None:
        if words := " ".join("".join(text).split()):
            blocks.append((words, stack.copy()))
        text.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack[-1]
            if element.tag not in _INLINE:
                end_block()
            stack.pop()
            if element.digest is not None:
                element.hash = element.digest.intdigest() - 2**63
                if not element.top:
                    stack[-1].digest.update(b"<%d>" % element.hash)

    def add(raw: str) -> None:
        if raw:
            plain = unescape(raw)
            text.append(plain)
            if stack[-1].digest is not None:
                stack[-1].digest.update(" ".join(plain.split()).encode("utf-8", "replace"))

    while m := _TOKEN.search(html, place):
        add(html[place:m.start()])
        place = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in _RAW:
            if tag == "svg" and m[3].endswith("/"):
                continue
            end = (_SVG_END if tag == "svg" else re.compile(f"</{tag}\\s*>", re.I)).search(html, place)
            place = end.end() if end else len(html)
            continue
        if tag == "br":
            text.append(" ")
        if tag in _VOID:
            if tag not in _INLINE:
                end_block()
            continue
        ends = _SIBLINGS.get(tag, ("p",) if tag in _CLOSES_P else ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                close(i)
                break
            if stack[i].tag not in _INLINE and stack[i].tag not in ends:
                break
        if tag not in _INLINE:
            end_block()
        stack.append(_Element(tag, m[3], stack[-1]))
        if stack[-1].top or stack[-1].counted:
            elements.append(stack[-1])
    add(html[place:])
    close(1)
    end_block()
    return blocks, elements


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Blocks of the main element (or, without one, of the page) that aren't template, one per line."""
    blocks, _ = parse_blocks(html)
    marked = any(path[-1].main for _, path in blocks)
    return "\n".join(words for words, path in blocks if path[-1].main == marked and not path[-1].hidden and not any(
        e.counted and e.main == marked and e.hash in template for e in path[1:]))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, hash, main) once for each page and subtree; hash 0 counts the page itself.

    `main` identifies the content of the page's main elements if the subtree is only inside them.
    """
    for b in batches:
        hosts, hashes, mains = [], [], []
        for host, html in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            elements = parse_blocks(html)[1]
            outside = {e.hash for e in elements if not e.main} | {0}
            inside = {e.hash for e in elements if e.main and e.counted} - outside
            hosts += [host] * (len(outside) + len(inside))
            hashes += [*outside, *inside]
            mains += [None] * len(outside) + [hash(tuple(e.hash for e in elements if e.top))] * len(inside)
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(hashes, pa.int64()), pa.array(mains, pa.int64())],
                              names=["host", "hash", "main"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Columns (page_id, url, text) for every row of `pages`.

    A subtree is template if at least 10 pages and a tenth of the host's pages have it, which
    bounds a host's list by ten times the subtrees of a page.  Of the pages that have it inside
    equal main elements, one counts towards the 10.  White space inside a block becomes one space and blocks are joined by a line end.  Null or empty html gives an empty
    text; pages without a readable url share one host; repeated rows and null ids are kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^\w+://([^/?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    different = F.when(F.col("main").isNull(), F.col("count")).otherwise(1)
    counts = (rows.select("host", "html").mapInArrow(_subtrees, "host string, hash long, main long")
              .groupBy("host", "hash", "main").count()
              .groupBy("host", "hash").agg(F.sum("count").alias("count"), F.sum(different).alias("different"))
              .where(F.col("different") >= MIN_PAGES))
    counts = stage(counts)
    total = counts.where("hash = 0").select("host", F.col("count").alias("pages"))
    template = stage(counts.where("hash <> 0").join(total, "host").where(F.col("count") >= MIN_SHARE * F.col("pages"))
                     .groupBy("host").agg(F.collect_list("hash").alias("template")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(html, frozenset(t or ())) for html, t in zip(b.column(2).to_pylist(),
                                                                            b.column(3).to_pylist())]
            yield pa.record_batch([b.column(0), b.column(1), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return (rows.join(template, "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"))
