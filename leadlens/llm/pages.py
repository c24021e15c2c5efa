"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into one line per block element.  Menus, forms, adverts and the like
leave blank lines.  Text lengths are summed over a sliding window of lines: the text starts
where the sum surges from zero and ends where it dives back to zero.  Further stretches of
text count if they lie in the same element as the largest, or in articles as it does.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3  # lines

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>""", re.IGNORECASE | re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_TELLING = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea noscript template svg iframe".split())  # no text of the page inside
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr td th br".split())
WHOLE = set("html body main article".split())  # never dropped for their names
APART = set("nav footer aside form button select dialog menu".split())
APART_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsored promo banner cookie cookies consent notice notices newsletter popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments respond disqus share sharing social related "
    "complementary contentinfo search".split()
)
# in a class name such as has-sidebar these say that the element holds the part, or lacks it
HOLDERS = set("has have with without no not hide show is layout content body".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Line:
    text: str
    links: bool  # most of it is inside links, and it lies in no article
    whole: int  # number of the main or article element around it, 0 for none
    around: tuple[int, int]  # numbers of the element that holds the text and of its parent


@dataclass
class Page:
    """Open elements and finished lines while a page is read."""

    open: list[tuple[str, int, int, int]] = field(default_factory=list)  # name, number of the dropped element, of the article, own number
    lines: list[Line] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    articles: int = 0
    elements: int = 0
    noted: int = 0  # the last dropped element that left a blank line
    inside: set[int] = field(default_factory=set)  # articles in elements that are dropped otherwise

    def add(self, text: str) -> None:
        if text and not (self.open and self.open[-1][1]):
            self.parts.append(text)
            if any(name == "a" for name, *_ in self.open[-3:]):
                self.linked += len(text)

    def end_line(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        _, apart, whole, _ = self.open[-1] if self.open else ("", 0, 0, 0)
        if text or apart and apart != self.noted:
            holders = [number for name, _, _, number in self.open[-4:] if name not in INLINE]
            self.lines.append(Line(text, not whole and 2 * self.linked > len(text), whole, tuple(([0, 0] + holders)[-2:])))
            self.noted = apart or self.noted
        self.parts, self.linked = [], 0

    def edge(self) -> None:
        """Text outside an article is never in one stretch with text inside."""
        self.lines += [Line("", False, 0, (0, 0))] * WINDOW

    def start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self.end_line()
            while self.open and self.open[-1][0] == "p":
                self.open.pop()
        elif name in ("br", "td", "th"):
            self.add(" ")
        if name in CLOSES and self.open and self.open[-1][0] in CLOSES[name]:
            self.open.pop()
        if name in VOID or attributes.endswith("/") and name not in WHOLE:
            return
        self.elements += 1
        _, apart, whole, _ = self.open[-1] if self.open else ("", 0, 0, 0)
        if name in ("main", "article") and not (apart and whole):
            self.articles += 1
            if not whole:
                self.edge()
            whole = whole or self.articles  # an article inside another belongs to it
            if apart:
                self.inside.add(whole)
                apart = 0
        if not apart and (name in APART or name == "header" and not whole or name not in WHOLE and _is_apart(attributes)):
            apart = self.elements
        self.open.append((name, apart, whole, self.elements))

    def end(self, name: str) -> None:
        if name not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                if self.open[i][2] and not (i and self.open[i - 1][2]):
                    self.edge()
                del self.open[i:]
                break


def _is_apart(attributes: str) -> bool:
    """Whether an element is page furniture by its class, its whole id or role, or hidden."""
    if not _TELLING.search(attributes):
        return False
    values = {name.lower(): (a or b or c).lower() for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    classes = (set(re.split(r"[^a-z]+", name)) for name in values.get("class", "").split())
    return (
        "hidden" in values
        or values.get("id") in APART_NAMES
        or values.get("role") in APART_NAMES
        or any(c & APART_NAMES and not c & HOLDERS for c in classes)
        or bool(_UNSEEN.search(values.get("style", "")))
    )


def read_page(source: str) -> Page:
    """The page with its text in lines, one per block; blank lines stand for the parts that aren't content."""
    page, at = Page(), 0
    while match := _TAG.search(source, at):
        page.add(source[at : match.start()])
        at = match.end()
        if not (name := (match[2] or "").lower()):
            continue
        if match[1]:
            page.end(name)
        elif name in RAW and not match[3].endswith("/"):
            close = re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE).search(source, at)
            at = close.end() if close else len(source)
        else:
            page.start(name, match[3])
    page.add(source[at:])
    page.end_line()
    return page


def main_text(source: str | None) -> str:
    """The blocks of the page's main text, joined by an empty line; empty if there is none.

    Outside articles, lines made of links count as blank where several follow each other:
    they are a menu.
    """
    page = read_page(source or "")
    lines = page.lines
    links = [False, *(x.links for x in lines), False]
    lengths = [0 if links[i + 1] and (links[i] or links[i + 2]) else len(x.text) for i, x in enumerate(lines)]
    regions = _regions(lengths)
    if not regions:
        return ""
    main = max(regions, key=lambda r: (sum(lengths[r[0] : r[1]]), -r[0]))
    if article := lines[main[0]].whole:
        belongs = lambda line: line.whole == article or line.whole and line.whole not in page.inside
    else:
        held: dict[int, int] = {}
        for i in range(*main):
            for element in lines[i].around:
                held[element] = held.get(element, 0) + lengths[i]
        parent = max(held, key=lambda e: (held[e], -e))
        belongs = lambda line: parent in line.around
    regions = [r for r in regions if r == main or any(lengths[i] and belongs(lines[i]) for i in range(*r))]
    return "\n\n".join(lines[i].text for a, b in regions for i in range(a, b) if lengths[i])


def _regions(lengths: list[int]) -> list[tuple[int, int]]:
    """Stretches of lines between a surge of the windowed sums and the next dive."""
    padded = [0] * (WINDOW - 1) + lengths + [0] * WINDOW
    sums = [sum(padded[i : i + WINDOW]) for i in range(len(padded) - WINDOW + 1)]
    found, surge = [], None
    for i, total in enumerate(sums):  # the window that ends at line i
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            found.append((surge, min(i, len(lengths))))
            surge = None
    return found


def page_text(source: Column | str) -> Column:
    """Main text of each page; null and empty pages have an empty one."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return text(source)
