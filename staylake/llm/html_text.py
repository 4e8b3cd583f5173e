"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block (paragraph, heading, list item) is one line. The
text lengths of lines are summed over a sliding window. Where the sum surges, the article
begins; where a whole window holds no text, it has ended. Links and what the markup names
as something else (menus, forms, adverts, comments) weigh nothing.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm import arrow_text

WINDOW = 3
SURGE = 80

ATTRIBUTE = r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:{re.sub(r'[(](?![?])', '(?:', ATTRIBUTE)})*+)[\s/]*+>")
ATTRIBUTES = re.compile(ATTRIBUTE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup: it ends at their own end tag only.
RAW = set("script style title textarea xmp iframe noembed noframes".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody tfoot thead tr ul".split())
CELLS = {"br", "td", "th"}
PROSE = set("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt".split())
# Start tags that end an open element of the same kind, unless one of the second set lies between.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

OTHER = set("script style noscript template iframe object svg canvas audio video map head title nav aside footer "
            "button select textarea dialog menu search".split())
OTHER_ROLES = set("navigation banner complementary contentinfo search form dialog alert alertdialog menu menubar "
                  "toolbar".split())
COMMENTS = set("comment comments commentlist disqus discussion replies reply respond".split())
OTHER_NAMES = COMMENTS | set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion promoted banner "
    "sidebar menu submenu nav navbar navigation topbar toolbar breadcrumb breadcrumbs footer cookie cookies consent "
    "gdpr notice notices newsletter subscribe subscription signup login register paywall popup modal overlay share "
    "sharing social related recommended recommendations trending widget widgets pagination pager".split())
HEADERS = {"header", "masthead"}


class Line(NamedTuple):
    text: str
    own: int  # characters outside links
    area: int  # number of the article or main element around it, 0 if none
    other: bool  # in an element that is no part of an article
    prose: bool


class Element(NamedTuple):
    tag: str
    area: int
    other: str  # why it is no part of an article
    link: bool


def _other(tag: str, attributes: str, area: int) -> str:
    """Why an element is no part of an article: its ``tag``, its ``name`` or nothing."""
    if tag in OTHER or (tag == "header" and not area):
        return "tag"
    found = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTES.finditer(attributes)} \
        if attributes else {}
    if "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", "")):
        return "tag"
    if tag == "form" or found.get("role") in OTHER_ROLES:
        return "name"
    if tag in ("html", "body", "main"):
        return ""
    names = re.sub(r"\b(with|without|has|no)[-_]+[a-z]+", "", f"{found.get('class', '')} {found.get('id', '')}")
    words = set(re.findall(r"[a-z]+", names))
    listed = COMMENTS if tag == "article" else OTHER_NAMES if area else OTHER_NAMES | HEADERS
    return "name" if words & listed else ""


def lines(html: str) -> list[Line]:
    """Text of each block of a page, in order, with white space joined and references decoded."""
    found, parts, open_ = [], [], [Element("", 0, "", False)]
    areas, own = 0, 0

    def add(text: str) -> None:
        nonlocal own
        if text:
            text = unescape(text)
            parts.append(text)
            if not open_[-1].link:
                own += len(text.split()) and len(text)

    def end_line() -> None:
        nonlocal own
        if text := " ".join("".join(parts).split()):
            inner = next((e.tag for e in reversed(open_) if e.tag in BLOCKS), "")
            found.append(Line(text, own, open_[-1].area, bool(open_[-1].other), inner in PROSE))
        parts.clear()
        own = 0

    def close(tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` with all in it, unless one of ``within`` comes first."""
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in tags:
                del open_[i:]
                return
            if open_[i].tag in within:
                return

    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        add(html[at:start if start >= 0 else size])
        if start < 0:
            break
        if html.startswith("<!--", start):
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else size
            continue
        tag = TAG.match(html, start)
        if not tag:
            markup = html[start + 1:start + 2] in ("!", "?", "/")
            end = html.find(">", start) if markup else start
            at = end + 1 if end >= 0 else size
            if not markup:
                add("<")
            continue
        at, name = tag.end(), tag[2].lower()
        if name in BLOCKS:
            end_line()
        elif name in CELLS:
            add(" ")
        if tag[1]:
            close({name}, set() if name in BLOCKS else BLOCKS)
            continue
        if name in BLOCKS:
            close({"p"}, BLOCKS - {"p"})
        if name in SIBLINGS:
            close(*SIBLINGS[name])
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else size
        outer = open_[-1]
        area, other = outer.area, outer.other
        if name in ("article", "main") and not area and other != "tag":
            # A name around the whole article, such as that of a form, says nothing about it.
            areas, other = areas + 1, ""
            area = areas
        open_.append(Element(name, area, other or _other(name, tag[3], area), outer.link or name == "a"))
    end_line()
    return found


def main_lines(found: list[Line]) -> list[Line]:
    """Lines between the surges and dives of the text distribution."""
    kept = [x for x in found if not x.other]
    sizes: dict[int, int] = {}
    for x in kept:
        sizes[x.area] = sizes.get(x.area, 0) + x.own
    # The largest article; every line of it counts as a surge, so none is cut off.
    article = max((a for a in sizes if a), key=lambda a: (sizes[a], -a), default=0)
    weights = [0 if x.area != article else max(x.own, SURGE if article else 0) for x in kept]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    surge = min(SURGE, max(sums, default=0))  # the densest window of a short page is its article
    out, i = [], 0
    while i < len(sums) and surge:
        dive = next((k for k in range(i, len(sums)) if not sums[k]), len(sums))
        if max(sums[i:dive], default=0) >= surge:
            first, last = i, dive
            while not weights[first] or not (kept[first].prose or weights[first] >= surge // WINDOW):
                first += 1
            while not weights[last - 1] or not (kept[last - 1].prose or weights[last - 1] >= surge // WINDOW):
                last -= 1
            out += [x for x, w in zip(kept[first:last], weights[first:last]) if w or not article]
        i = dive + 1
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    return "\n".join(x.text for x in main_lines(lines(html or "")))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    A null or empty page, or one without an article, has an empty text. Pages are read
    whole. Columns of these names are replaced.
    """
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for _, part in arrow_text.slices(column) for page in part.to_pylist()],
                        pa.string())

    return pages.withColumn("text", extract(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
