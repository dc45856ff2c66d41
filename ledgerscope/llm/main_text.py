"""The main text of web pages, by the ratio of text to tags.

The parser's events are read once and cut into lines, one per block element.
Each line has its number of characters per tag. The ratios are smoothed with a
Gaussian over neighbouring lines, and lines above a threshold form the content
regions. The page's text is that of all ``article`` and ``main`` elements with
content lines or, on pages without such, everything from the first to the last
content line and the short paragraphs beside them. Lists of links are left out.

Navigation, adverts, notices, comments and the like never count as text. Where only
a class or a form marks such a part, it is one unless it holds most of the page's
content: ``has-sidebar`` and ``has-comments`` may name what surrounds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_rows

SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2)

# Elements that hold no article text.
HIDDEN = frozenset("title script style template noscript iframe object svg canvas nav footer aside button "
                   "select textarea input dialog menu audio video".split())
# Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others begin a new line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that make up running text; what holds them is the text's container.
TEXT = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table tbody thead tr td th figure "
                          "figcaption".split())
REGIONS = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Words in a class or id, and values of role, that mark parts beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent notice notices alert popup modal overlay newsletter subscribe signup paywall sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs pagination pager footer comment comments disqus respond replies "
    "share sharing social related recommended recommendations teaser widget toolbar".split())
# Those that also name the layout of what they wrap, which may be the article.
LAYOUT_WORDS = frozenset("ad ads banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing "
                         "social promo overlay widget toolbar".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert "
                        "menu menubar toolbar".split())
# Elements whose class describes the whole page; only a comment or teaser can be an article itself.
PAGE_ELEMENTS = frozenset(("html", "body", "main"))
NOT_ARTICLES = frozenset("ad ads advert sponsored promo comment related recommended teaser".split())

_NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+(?![a-z])")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def main_texts(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``(id, text)`` of every page: its blocks joined by line breaks.

    A null or empty page, and one without content, has an empty text.
    """
    id_type = pages.schema[id_column].dataType.simpleString()
    return map_rows(pages.select(id_column, html_column), lambda i, html: (i, main_text(html)),
                    f"`{id_column}` {id_type}, text string")


@dataclass
class Line:
    text: str
    tags: int
    region: int
    heading: bool
    visible: bool
    link_share: float
    single_link: bool  # a paragraph that is one link
    container: int
    wrappers: tuple[int, ...]


@dataclass
class _Element:
    tag: str
    hidden: bool
    header: bool
    region: int
    container: int
    wrappers: tuple[int, ...]  # elements around it that their class alone may hide


@dataclass
class _Part:
    """What has been read of the current line."""
    texts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    links: int = 0


class PageLines(HTMLParser):
    """Collects the lines of a page from the parser's events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.part = _Part()
        self.open = [_Element("", False, False, 0, 0, ())]
        self.places: dict[str, list[int]] = {}
        self.regions = 0
        self.containers = 0
        self.wrappers = 0
        # Forms and wrappers named after a part beside the article, each with the wrappers around it.
        self.asides: dict[int, set[int]] = {}
        self.titled: set[int] = set()  # wrappers with a heading of the first level

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
            self._close_implied(tag)
        self.part.tags += 1
        self.part.links += tag == "a"
        if tag == "br":
            self.part.texts.append(" ")
        if tag in VOID:
            return
        above, given = self.open[-1], dict(attrs)
        region = above.region
        if tag in REGIONS and not above.hidden:
            # A region inside another belongs to it: the outer one holds the whole article.
            if not region:
                self.regions += 1
                region = self.regions
        names = set(map(str.lower, _NAME_PARTS.findall(f"{given.get('class') or ''} {given.get('id') or ''}")))
        hidden = above.hidden or tag in HIDDEN or _is_hidden(tag, given, names)
        wrappers = above.wrappers
        if not hidden and tag not in PAGE_ELEMENTS | REGIONS and (tag == "form" or names & ASIDE_WORDS):
            self.wrappers += 1
            if tag == "form" or names & ASIDE_WORDS - LAYOUT_WORDS:
                self.asides[self.wrappers] = set(wrappers)
            wrappers += (self.wrappers,)
        if tag == "h1":
            self.titled.update(wrappers)
        container = above.container
        if tag not in TEXT:
            self.containers += 1
            container = self.containers
        header = above.header or tag == "header" or "header" in names and tag not in HEADINGS | PAGE_ELEMENTS | REGIONS
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(_Element(tag, hidden, header, region, container, wrappers))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        self.part.tags += 1
        if self.places.get(tag):
            self._close(self.places[tag][-1])

    def handle_data(self, data):
        self.part.texts.append(data)
        if self.places.get("a"):
            self.part.linked += len(data)

    def close(self):
        super().close()
        self._end_line()

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _close_implied(self, tag: str) -> None:
        """Ends the paragraph, item or cell that cannot hold ``tag``."""
        if self.places.get("p"):
            self._close(self.places["p"][-1])
        for items, holders in ((("li",), ("ul", "ol")), (("dt", "dd"), ("dl",)), (("td", "th"), ("table", "tr")),
                               (("tr",), ("table",))):
            if tag in items:
                last = max((self.places[x][-1] for x in items if self.places.get(x)), default=0)
                if last > max((self.places[x][-1] for x in holders if self.places.get(x)), default=0):
                    self._close(last)

    def _end_line(self) -> None:
        text = "".join(self.part.texts)
        shown = " ".join(text.split())
        if shown:
            element = self.open[-1]
            heading = any(self.places.get(tag) for tag in HEADINGS)
            # The header of a page is no text; that of an article holds its heading.
            visible = not element.hidden and (not element.header or heading and element.region > 0)
            self.lines.append(Line(shown, self.part.tags, element.region, heading, visible,
                                   self.part.linked / len(text), self.part.links == 1 and bool(self.places.get("p")),
                                   element.container, element.wrappers))
        self.part = _Part()


def _is_hidden(tag: str, given: dict, names: set[str]) -> bool:
    if "hidden" in given or given.get("aria-hidden") == "true" or _NO_DISPLAY.search(given.get("style") or ""):
        return True
    if tag in PAGE_ELEMENTS:
        return False
    if tag == "article":
        return bool(names & NOT_ARTICLES)
    return (given.get("role") or "").lower() in ASIDE_ROLES


def content_lines(lines: list[Line]) -> np.ndarray:
    """Whether each line's smoothed ratio of text to tags reaches the threshold."""
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    weights = np.convolve(np.ones(len(lines)), SMOOTHING)[2:-2]
    smooth = np.convolve(ratios, SMOOTHING)[2:-2] / weights
    return smooth >= min(smooth.std(), smooth.mean())


def hide_asides(page: PageLines, content: np.ndarray) -> None:
    """Hides the lines in elements whose class names a part beside the article.

    An element that holds most of the content is such a part only if its name says
    so outright, as ``comments`` does, it has no title, and the article stands elsewhere.
    """
    counted = [line for line, counts in zip(page.lines, content) if line.visible and counts and line.link_share < 0.5]

    def main_wrappers(lines: list[Line]) -> set[int]:
        held = Counter()
        for line in lines:
            for wrapper in line.wrappers:
                held[wrapper] += len(line.text)
        total = sum(len(line.text) for line in lines)
        return {wrapper for wrapper, n in held.items() if 2 * n > total}

    def article_elsewhere(aside: int) -> bool:
        around = page.asides[aside]
        return any(line.region and page.asides.keys() & line.wrappers <= around
                   or line.heading and around.issuperset(line.wrappers)
                   for line in page.lines if line.visible and aside not in line.wrappers)

    shown = {wrapper for wrapper in main_wrappers(counted) & page.asides.keys()
             if wrapper in page.titled or not article_elsewhere(wrapper)}
    for line in page.lines:
        line.visible = line.visible and page.asides.keys() & line.wrappers <= shown
    shown |= main_wrappers([line for line in counted if line.visible])
    for line in page.lines:
        line.visible = line.visible and shown.issuperset(line.wrappers)


def main_text(html: str | None) -> str:
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.lines
    if not lines:
        return ""
    content = content_lines(lines)
    hide_asides(page, content)
    chosen = [i for i, line in enumerate(lines) if line.visible and content[i] and line.link_share < 0.5]
    if not chosen:  # very short texts may have no content line
        chosen = [i for i, line in enumerate(lines)
                  if line.visible and (line.region or line.heading) and line.link_share < 0.5]
    if not chosen:
        return ""
    regions = {lines[i].region for i in chosen} - {0}
    if regions:
        # Smoothing lowers the first and last paragraphs, so the element sets the bounds.
        found = [i for i, line in enumerate(lines) if line.region in regions]
    else:
        containers = {lines[i].container for i in chosen}
        beside = [i for i, line in enumerate(lines) if line.visible and line.container in containers]
        first, last = min(chosen[0], beside[0]), max(chosen[-1], beside[-1])
        while first and lines[first - 1].heading and lines[first - 1].visible:
            first -= 1
        found = range(first, last + 1)
    return "\n".join(lines[i].text for i in found if lines[i].visible and _is_text(lines, i))


def _is_text(lines: list[Line], i: int) -> bool:
    """Whether a line is no part of a list of links."""
    if lines[i].link_share < 0.5 or lines[i].heading:
        return True
    return lines[i].single_link and all(line.link_share < 0.5 for line in lines[max(0, i - 1):i] + lines[i + 1:i + 2])
