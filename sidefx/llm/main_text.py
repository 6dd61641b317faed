"""Extract the main text of web pages from the distribution of text over their lines.

Markup is stripped so that each block with text becomes one line, and page
furniture (menus, footers, adverts, forms and the like) is left out. Sums of text
lengths over a sliding window of lines surge where text begins and dive where only
scraps follow. The text from the first surge to the last dive is kept, so that
lists and verses within it stay; runs of links are not. Short lines around it stay
too, if they stand in the same element.

An article element is a hint: its lines count as text however short they are, and
those before and after it are searched on their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.llm.texts import map_slices

#: Lines whose lengths are summed.
WINDOW_LINES = 3
#: A window with fewer characters outside links is no text: some ten a line, as in menus.
QUIET_CHARS = 30

#: Elements whose content is not shown as text, or can't hold markup.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object")
ARTICLE = ("article", "main")
#: Elements that hold page furniture; the second kind may also wrap a whole page.
FURNITURE = ("nav", "footer", "menu", "dialog", "button", "select")
OFTEN_FURNITURE = ("header", "aside", "form")
#: Words in a class, id or role that mark what readers wrote, and other furniture.
READERS = re.compile(r"(?<![a-z])(comments?|disqus|replies|responses|reactions|discussion)(?![a-z])")
FURNITURE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal|nav\w*|menu|breadcrumbs?|"
    r"side-?bar|foot(er)?|masthead|site-?header|page-?header|related|share|sharing|social|toolbar|pagination|login|search)(?![a-z])"
)
#: With such words a name says what a page or an element has, not what it is.
STATES = re.compile(r"(?<![a-z])(has|with|without|no|enabled|disabled|on|off|open|closed)(?![a-z])")
#: Elements that do not end a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Blocks of text, which share the element around them with the blocks beside them.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table tbody tr td th figure figcaption".split())
#: Elements that end where the next one of their kind begins.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
#: Elements that the end tag of another element inside them does not close.
BARRIERS = frozenset(("article", "main", "body", "html"))

_NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_STOP = re.compile(r"[>\"']")
_WORD = re.compile(r"\w")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _tokens(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """(text before, tag, closes, attributes) for each tag, and the last text; comments and raw elements are left out.

    One pass, however broken the markup is: once a tag's quotes have no end,
    quotes are taken as text from there on.
    """
    at = begin = 0
    quotes = True
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4) + 3
        elif html.startswith("<![CDATA[", start):
            end = html.find("]]>", start) + 3
        elif html.startswith(("<!", "<?"), start):
            end = html.find(">", start) + 1
        elif not (name := _NAME.match(html, start)):
            at = start + 1
            continue
        else:
            end, stop = 0, name.end()
            while quotes and not end:
                m = _STOP.search(html, stop)
                if m and m[0] == ">":
                    end = m.end()
                elif not m or (stop := html.find(m[0], m.end()) + 1) == 0:
                    quotes = False
            end = end or html.find(">", name.end()) + 1
            if not end:  # no tag ends any more
                break
            closes, tag = name[1] == "/", name[2].lower()
            yield html[begin:start], tag, closes, html[name.end() : end - 1]
            if tag in RAW and not closes:
                m = re.compile(rf"</{tag}\s*>", re.I).search(html, end)
                end = m.end() if m else len(html)
            at = begin = end
            continue
        # A comment without an end hides the rest; other marks without one are text.
        end = end if end > 3 or end == 1 else len(html) if html.startswith("<!--", start) else start + 1
        if end > start + 1:
            yield html[begin:start], "", False, ""
            begin = end
        at = end
    yield html[begin:], "", False, ""


@dataclass
class Region:
    """An element that looks like furniture: what is around it, whether it is furniture in any case, and the text in it."""

    parent: int
    certain: bool
    size: int = 0
    article_size: int = 0


class Element(NamedTuple):
    """An open element: the furniture and the number of articles it is in, and the element that its text shares with its neighbours."""

    tag: str
    region: int
    articles: int
    holder: int


class Line(NamedTuple):
    """The text of one block, what it counts in the sums, whether it is in an article element, and where it stands."""

    text: str
    size: int
    in_article: bool
    region: int = 0
    holder: int = 0


def _furniture(tag: str, attributes: str, in_article: bool) -> bool | None:
    """True for an element that is furniture in any case, False for one that may be, None for others."""
    if tag in BARRIERS:
        return None
    names = [n for found in _NAMED.findall(attributes) for n in "".join(found).lower().split() if not STATES.search(n)] if "=" in attributes else []
    if tag in FURNITURE or any(READERS.search(n) for n in names):
        return True
    if any(FURNITURE_NAMES.search(n) for n in names) or tag in OFTEN_FURNITURE and not (in_article and tag == "header"):
        return in_article  # what stands within an article doesn't hold it
    return None


def page_lines(html: str) -> list[Line]:
    """The page's text without furniture, one line for each block that has any.

    What only looks like furniture is kept if it holds most of the page's text,
    or most of what stands in article elements.
    """
    lines: list[Line] = []
    parts: list[str] = []
    regions = [Region(0, False)]
    opened = [Element("", 0, 0, 0)]
    counts: list[Counter] = [Counter()]  # open elements by tag, within each barrier
    barriers: Counter = Counter()
    linked, plain, holders = False, False, 0

    def end_line(title: bool = False) -> None:
        nonlocal linked, plain
        if text := " ".join(unescape("".join(parts)).split()):
            e = opened[-1]
            lines.append(Line(text, max(len(text), QUIET_CHARS) if title else len(text) if plain else 0, e.articles > 0, e.region, e.holder))
        parts.clear()
        linked = plain = False

    def pop(own: bool) -> None:
        e = opened.pop()
        if e.tag in BARRIERS:
            counts.pop()
            barriers[e.tag] -= 1
        counts[-1][e.tag] -= 1
        if e.region != opened[-1].region and not own:
            regions[e.region].certain = False  # its end tag is missing, so it may reach too far

    for text, tag, closes, attributes in _tokens(html):
        if text:
            parts.append(text)
            plain = plain or not linked and _WORD.search(text) is not None
        if not tag or tag in RAW:
            continue
        if tag == "a":
            linked = not closes and "href" in attributes.lower()
        kind = None if closes else _furniture(tag, attributes, opened[-1].articles > 0)
        # Inline elements matter only as furniture, and then those of the same tag in them have to be counted.
        if tag in INLINE and kind is None and not counts[-1][tag]:
            continue
        if tag not in INLINE or kind is not None or opened[-1].tag == tag and closes:
            end_line(closes and tag == "h1")
        if closes:
            if tag in BARRIERS:
                while barriers[tag] and opened[-1].tag != tag:
                    pop(False)
            elif counts[-1][tag]:
                while opened[-1].tag != tag:
                    pop(False)
            if opened[-1].tag == tag and len(opened) > 1:
                pop(True)
            continue
        if tag in VOID or attributes.endswith("/"):
            continue
        if tag in UNCLOSED and opened[-1].tag == tag or opened[-1].tag == "p" and tag not in INLINE:
            pop(True)
        around = opened[-1]
        region = around.region
        if kind is not None:
            regions.append(Region(region, kind))
            region = len(regions) - 1
        if tag not in TEXT_BLOCKS and tag not in INLINE:
            holders += 1
        holder = around.holder if tag in TEXT_BLOCKS or tag in INLINE else holders
        counts[-1][tag] += 1
        if tag in BARRIERS:
            counts.append(Counter())
            barriers[tag] += 1
        opened.append(Element(tag, region, around.articles + (tag in ARTICLE), holder))
    end_line()
    while len(opened) > 1:
        pop(opened[-1].tag in UNCLOSED)
    return _without_furniture(lines, regions)


def _without_furniture(lines: list[Line], regions: list[Region]) -> list[Line]:
    """The lines outside of what is furniture, certainly or because most text stands elsewhere."""
    hidden = [False] * len(regions)
    for i, r in enumerate(regions[1:], 1):
        hidden[i] = r.certain or hidden[r.parent]
    for x in lines:
        if not hidden[x.region]:
            regions[x.region].size += x.size
            regions[x.region].article_size += x.size * x.in_article
    for r in reversed(regions[1:]):
        regions[r.parent].size += r.size
        regions[r.parent].article_size += r.article_size
    page = regions[0]
    for i, r in enumerate(regions[1:], 1):
        most = 2 * r.article_size > page.article_size if page.article_size else 2 * r.size > page.size
        hidden[i] = r.certain or hidden[r.parent] or not most
    return [x for x in lines if not hidden[x.region]]


def _from_surge_to_dive(lines: list[Line], window: int) -> list[Line]:
    """The lines from the first surge to the last dive, without runs of links between.

    Short lines before and after stay if they stand in the same element as the text.
    """
    width = np.ones(min(window, len(lines)), int)
    sums = np.convolve([x.size for x in lines], width, "valid")
    quiet = np.convolve(sums < QUIET_CHARS, width) > 0  # lines of any window that is quiet
    loud = np.flatnonzero(~quiet)
    if not len(loud):
        return []
    first, last = int(loud[0]), int(loud[-1])
    # A surge begins and ends with text, not with the links beside it.
    while first < last and not lines[first].size:
        first += 1
    while first < last and not lines[last].size:
        last -= 1
    while first and lines[first - 1].size and lines[first - 1].holder == lines[first].holder:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].size and lines[last + 1].holder == lines[last].holder:
        last += 1
    return [x for i, x in enumerate(lines[first : last + 1], first) if x.size or not quiet[i]]


def main_text(html: str | None, window: int = WINDOW_LINES) -> str:
    """The text where the line-block distribution is high; all of a page's text if it is high nowhere."""
    lines, kept = page_lines(html or ""), []
    for in_article, run in groupby(lines, key=lambda x: x.in_article):
        kept += run if in_article else _from_surge_to_dive(list(run), window)
    return " ".join(x.text for x in kept or lines)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """`pages` with the main text of the column `html` as `into`, replacing a column of that name.

    White space within a block becomes one space, and so does the break between
    two blocks. A page that is null or has no article text gives an empty text.
    """
    kept = pages.select(*[f"`{c}`" for c in pages.columns if c != into or c == html])

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for s in found:
            own = dict(zip(s.schema.names, s.columns, strict=True))
            yield own | {into: pa.array([main_text(x) for x in own[html].to_pylist()], pa.string())}

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != into]
    return map_slices(kept, html, run, ", ".join([*fields, f"`{into}` string"]))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and how many characters it has."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
