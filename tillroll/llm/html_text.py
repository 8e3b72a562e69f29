"""The main text of web pages.

The parser's events give one line for each block of text, with the tags that
stood in it. Lines with much text for each tag are content; smoothing the ratio over
neighbours keeps a short paragraph with the long ones around it. What isn't linked in the content lines votes for the
element that holds nearly all of them, and everything in that element is
taken, except menus, adverts and the like. If that isn't an article by its tag, it may be one long list
or quotation of the text, so the elements around it add what they hold, except lists of links.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HOLDERS = set("html body main article section div nav header footer aside form ul ol dl table blockquote figure details fieldset".split())
_BLOCKS = _HOLDERS | set(
    "address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody td tfoot th thead tr title head".split()
)
#: Elements that a start tag ends if they are still open in the same list or table.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NOT_TEXT = set(
    "head title script style template noscript nav footer aside form button select textarea svg iframe object canvas dialog menu audio video".split()
)
_NOT_TEXT_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Elements that hold text of their own. Their names come from what they say, so no name marks them as something else.
_TEXT = set("h1 h2 h3 h4 h5 h6 p".split())
#: Words in a class, or a whole id, that mark what isn't part of the article.
_NOT_TEXT_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright"
    " disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion"
    " recommended related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Share of a line's characters in links from which it is part of a menu.
_MENU = 0.8
_WORD_IN_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class _Element:
    """number: of the innermost element with a number, itself included. in_article: whether it stands in an article."""

    tag: str
    number: int = 0
    skipped: bool = False
    in_article: bool = False


@dataclass
class _Line:
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0


class _Lines(HTMLParser):
    """Collects (text, tags, number of the element around it) for each block, and how much of it is linked.

    Elements that hold blocks are numbered from 1 in page order; ``parents`` has the number around each of them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.linked: list[float] = []
        self.articles: set[int] = set()
        self.parents = [0]
        self._open: list[_Element] = []
        self._tags: Counter[str] = Counter()
        self._in_link = False
        self._line = _Line()

    def _around(self) -> _Element:
        return self._open[-1] if self._open else _Element("")

    def _end_line(self) -> None:
        text = " ".join("".join(self._line.parts).split())
        if text:
            self.lines.append((text, self._line.tags, self._around().number))
            self.linked.append(self._line.linked / len("".join(text.split())))
            self._line = _Line()
        self._line.parts.clear()
        self._line.linked = 0

    def _skipped(self, tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
        if tag in ("html", "body", "main"):
            return False
        names = set()
        if tag not in _TEXT:
            names = {x.lower() for x in _WORD_IN_NAME.findall(attrs.get("class") or "")}
            if not in_article:  # there, ids are often made from headings
                names.add((attrs.get("id") or "").lower())
        if tag == "article":
            return bool(names & {"comment", "comments"})
        return (
            tag in _NOT_TEXT
            or not in_article and (tag == "header" or "header" in names)
            or bool(names & _NOT_TEXT_NAMES)
            or (attrs.get("role") or "").lower() in _NOT_TEXT_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        )

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, unless one of ``within`` lies between."""
        if not any(self._tags[x] for x in tags):
            return
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k].tag in tags:
                self._tags.subtract(x.tag for x in self._open[k:])
                del self._open[k:]
                return
            if self._open[k].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._line.tags += 1
        if tag in _BLOCKS:
            self._end_line()
            self._close({"p"}, _HOLDERS)
            if tag in _ENDS:
                self._close(_ENDS[tag], {"ul", "ol", "dl", "table"})
        elif tag == "br":
            self._line.parts.append(" ")
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
        if tag in _VOID:
            return
        around = self._around()
        skipped = around.skipped or self._skipped(tag, dict(attrs), around.in_article)
        if tag in _BLOCKS or skipped:
            number, article = around.number, tag in ("article", "main")
            if tag in _HOLDERS:
                self.parents.append(number)
                number = len(self.parents) - 1
                if article and not skipped:
                    self.articles.add(number)
            self._open.append(_Element(tag, number, skipped, around.in_article or article))
            self._tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag in ("svg", "script", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._line.tags += 1
        if tag in _BLOCKS:
            self._end_line()
        if tag == "a" or tag in _HOLDERS:
            self._in_link = False
        self._close({tag}, set() if tag in _HOLDERS else _HOLDERS)

    def handle_data(self, data: str) -> None:
        if not self._around().skipped:
            self._line.parts.append(data)
            if self._in_link:
                self._line.linked += len("".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_line()


def _smooth(values: np.ndarray, spread: float) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines."""
    reach = np.arange(-int(3 * spread), int(3 * spread) + 1)
    weights = np.exp(-0.5 * (reach / spread) ** 2)
    around = len(reach) // 2
    return np.convolve(np.pad(values, around, mode="edge"), weights / weights.sum(), mode="valid")


def _nearest(parents: list[int], chosen: set[int]) -> list[int]:
    """For each element, the innermost one around it (itself included) that is chosen or 0."""
    found = [0] * len(parents)
    for element, parent in enumerate(parents):
        found[element] = element if element in chosen else found[parent]
    return found


def _widened(parser: _Lines, region: int) -> set[int]:
    """Numbers of the lines in ``region`` and of those that the elements around it add, from the inside out.

    An element adds all its lines if most of their text isn't linked. Else it holds a menu too, and
    the lines that are nearly all links are left out.
    """
    above = [region]
    while above[-1]:
        above.append(parser.parents[above[-1]])
    nearest = _nearest(parser.parents, set(above))
    added = defaultdict(list)
    for k, (_, _, element) in enumerate(parser.lines):
        added[nearest[element]].append(k)
    taken = set(added.pop(region, ()))
    for lines in added.values():
        size = {k: len(parser.lines[k][0]) for k in lines}
        menu = sum(size[k] * parser.linked[k] for k in lines) > sum(size.values()) / 2
        taken |= {k for k in lines if not menu or parser.linked[k] < _MENU}
    return taken


def main_text(html: str | None, spread: float = 1.0, most_of: float = 0.9) -> str:
    """The article of a page: its blocks in page order, one a line, with single spaces in them.

    ``spread`` is how many lines the smoothing reaches; the element that is chosen holds at
    least ``most_of`` the content's characters. A page without text gives the empty text.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    if not parser.lines:
        return ""
    size = np.array([len(text) for text, _, _ in parser.lines], dtype=float)
    ratio = _smooth(size / np.maximum([tags for _, tags, _ in parser.lines], 1), spread)
    content = ratio >= min(ratio.std(), ratio.max())
    votes = size * content
    if (unlinked := votes * (1 - np.array(parser.linked))).any():
        votes = unlinked
    held = [0.0] * len(parser.parents)
    for (_, _, element), n in zip(parser.lines, votes):
        held[element] += n
    for element in range(len(held) - 1, 0, -1):
        held[parser.parents[element]] += held[element]
    # elements are numbered from the outside in
    region = max((x for x, n in enumerate(held) if n >= most_of * held[0]), default=0)
    outermost, element = 0, region
    while element:
        outermost = element if element in parser.articles else outermost
        element = parser.parents[element]
    if outermost or not region:
        around = _nearest(parser.parents, {outermost})
        return "\n".join(text for text, _, element in parser.lines if around[element] == outermost)
    taken = _widened(parser, region)
    return "\n".join(text for k, (text, _, _) in enumerate(parser.lines) if k in taken)


def _extracted(batches: Iterator[pa.RecordBatch], spread: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x, spread).encode("utf-8", "replace").decode() for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame, spread: float = 1.0) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; a null html gives the empty text. Other columns are ignored."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("string"))
    texts = rows.mapInArrow(partial(_extracted, spread=spread), "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
