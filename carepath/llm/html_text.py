"""Main text of web pages.

The standard library's parser streams through a page. Text between block tags makes a line; its
text-to-tag ratio, smoothed over its neighbours with a Gaussian, tells prose from page furniture.
Lines above the page's mean ratio cluster into content regions, and the element that holds most
of their text is the article. All its lines are kept, short ones too, but for furniture inside it.

Names in a class or id only suggest furniture. An element with such a name stays if it holds most of
the page's content, or if its own lines read as prose. Comments, adverts and notes on cookies read as
prose too, so their names count unless the article lies inside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
FURNITURE = frozenset(
    "head script style noscript template nav aside footer button select textarea dialog iframe object svg canvas "
    "audio video menu".split()
)
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Elements that may stand in a head. Any other ends it, as text does: its end tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
#: Words in a class or id that suggest furniture: kinds that read as prose, and others.
PROSE_NAMES, OTHER_NAMES = (
    re.compile(rf"(?<![a-z])({words})(?![a-z])")
    for words in (
        r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|modal|comments?|replies|disqus|newsletter",
        r"banner|notices?|alert|overlay|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|topbar|respond|"
        r"share|sharing|social|related|recommended|subscribe|signup|login|search|pagination|pager|widget",
    )
)
#: The class of an article element that is a reader's comment.
COMMENT = re.compile(r"(?i)(?<![a-z])comment(?![a-z])")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters for each tag from which a line is prose, however long the page's other lines are.
PROSE = 20
#: Elements that may be the article as a whole.
REGIONS = frozenset("article main section div td body".split())
#: An open element of the kind on the left ends when one on the right starts.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}


#: Tags without an end that a page may have before the other ones are read without attributes.
UNENDED = 50
PLAIN_TAG = re.compile(r"<([a-zA-Z][^\s/<>]*)[^<>]*>")


class PageLines(HTMLParser):
    """Collects (text, tags in the line, innermost region, innermost suspect) of all lines outside
    what is furniture by its element or role. Suspects are forms and elements named like furniture.
    Regions and suspects are numbered in the order of their start, and -1 stands for none."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # element; whether it is furniture; whether a suspect
        self.count: Counter[str] = Counter()
        self.hidden = 0  # open elements that are furniture
        self.region = -1
        self.kinds: list[str] = []  # of each region
        self.outer_regions: list[int] = []  # the region around each region
        self.suspect = -1
        self.reasons: list[str] = []  # of each suspect: prose, other or form
        self.outer_suspects: list[int] = []  # the suspect around each suspect
        self.around: dict[int, int] = {}  # the suspect around each article or main element
        self.titled: set[int] = set()  # suspects around a main heading
        self.lines: list[tuple[str, int, int, int]] = []
        self.unended = 0
        self.open_end = False  # no comment or marked section ends from here on
        self.text: list[str] = []
        self.tags = 0

    def read(self, html: str) -> None:
        """Read a whole page. Behind its last ``>`` no tag is complete, so the rest is text."""
        end = html.rfind(">") + 1
        self.feed(html[:end])
        self.close()
        if end < len(html):
            self.handle_data(unescape(html[end:]))
        self.end_line()

    # The parser looks for the end of a tag or comment up to the end of the page. These keep it from
    # doing so again and again on pages with many that have none.

    def parse_starttag(self, i: int) -> int:
        if self.unended < UNENDED:
            end = super().parse_starttag(i)
            self.unended += end < 0
            return end
        tag = PLAIN_TAG.match(self.rawdata, i)
        if not tag:
            return -1
        self.handle_starttag(tag[1].lower(), [])
        return tag.end()

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = -1 if self.open_end else super().parse_comment(i, report)
        self.open_end |= end < 0
        return end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        try:
            end = super().parse_marked_section(i, report) if self.unended < UNENDED else -1
        except AssertionError:  # an unknown kind
            end = -1
        if end < 0:
            self.unended += 1
            end = self.rawdata.index(">", i) + 1
        return end

    def end_line(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.lines.append((text, self.tags, self.region, self.suspect))
                self.tags = 0
            self.text = []

    def _pop(self) -> str:
        tag, furniture, suspect = self.open.pop()
        self.count[tag] -= 1
        self.hidden -= furniture
        if tag in REGIONS:
            self.region = self.outer_regions[self.region]
        if suspect:
            self.suspect = self.outer_suspects[self.suspect]
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.count["head"] and (tag == "body" or self.open[-1][0] == "head" and tag not in HEAD):
            self.handle_endtag("head")
        if tag not in INLINE:
            self.end_line()
            while self.open and tag in ENDS.get(self.open[-1][0], ()):
                self._pop()
            if self.count["p"]:  # no block lies inside a paragraph
                self.handle_endtag("p")
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in REGIONS:
            if tag in ("article", "main") and not any(n == "class" and COMMENT.search(v or "") for n, v in attrs):
                self.around[len(self.kinds)] = self.suspect
            self.outer_regions.append(self.region)
            self.region = len(self.kinds)
            self.kinds.append(tag)
        elif tag == "h1":
            self.titled.add(self.suspect)
        furniture = tag in FURNITURE or any(n == "hidden" or n == "role" and v in FURNITURE_ROLES for n, v in attrs)
        if tag in ("html", "body"):
            furniture = False
        if tag == "header" and not (self.count["article"] or self.count["main"]):
            furniture = True
        reason = "" if furniture or self.hidden else self._reason(tag, attrs)
        if reason:
            self.outer_suspects.append(self.suspect)
            self.suspect = len(self.reasons)
            self.reasons.append(reason)
        self.open.append((tag, furniture, bool(reason)))
        self.count[tag] += 1
        self.hidden += furniture

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, the slash is ignored

    def _reason(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Why an element may be furniture; empty if nothing suggests it."""
        if tag in ("html", "body", "article", "main"):
            return ""
        # Ids of headings and of an article's sections are made from their titles.
        titles = tag in HEADINGS or tag == "section" and self.count["article"] > 0
        names = " ".join(v.lower() for n, v in attrs if v and (n == "class" or n == "id" and (not titles or v == "comments")))
        if names and PROSE_NAMES.search(names):
            return "prose"
        if tag == "form":
            return "form"
        return "other" if names and OTHER_NAMES.search(names) else ""

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.count[tag] > 0:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            self.text.append(data)


def content_regions(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """True for lines whose smoothed text-to-tag ratio reaches the page's mean ratio."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= min(ratios.mean(), smooth.max())


def _ratios(lines: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each line, and its text-to-tag ratio."""
    sizes = np.array([len(line[0]) for line in lines], float)
    return sizes, sizes / np.array([line[1] + 1 for line in lines])


def _sums(sizes: np.ndarray, innermost: Iterable[int], outer: list[int]) -> list[float]:
    """For each region or suspect the sizes of all lines inside it, at any depth."""
    found = [0.0] * len(outer)
    for size, i in zip(sizes.tolist(), innermost, strict=True):
        if i >= 0:
            found[i] += size
    for i in range(len(outer) - 1, -1, -1):  # what lies inside starts later
        if outer[i] >= 0:
            found[outer[i]] += found[i]
    return found


def _inside(chosen: set[int], outer: list[int]) -> list[bool]:
    """Whether each region or suspect is a chosen one or lies in one; the last entry is for none."""
    found: list[bool] = []
    for i, around in enumerate(outer):
        found.append(i in chosen or around >= 0 and found[around])
    return [*found, False]


def _with_outer(ids: Iterable[int], outer: list[int]) -> set[int]:
    found: set[int] = set()
    for i in ids:
        while i >= 0 and i not in found:
            found.add(i)
            i = outer[i]
    return found


def without_suspects(page: PageLines) -> list[tuple[str, int, int, int]]:
    """The page's lines without those of suspects that prove to be furniture."""
    lines, outer = page.lines, page.outer_suspects
    if not lines or not page.reasons:
        return lines

    def outside(gone: set[int]) -> list[tuple[str, int, int, int]]:
        hidden = _inside(gone, outer)
        return [line for line in lines if not hidden[line[3]]]

    sizes, _ = _ratios(lines)
    half = sizes.sum() / 2
    held = _sums(sizes, [line[3] for line in lines], outer)
    articles = _sums(sizes, [line[2] for line in lines], page.outer_regions)
    gone = {i for i, reason in enumerate(page.reasons) if reason == "prose"}
    rest = sum(len(line[0]) for line in outside(gone))
    holders = {i for i in _with_outer(page.titled, outer) if held[i] >= rest}  # of the article
    holders |= _with_outer((i for r, i in page.around.items() if articles[r] >= max(rest, 1)), outer)
    gone -= holders
    if not any(len(text) >= PROSE * (tags + 1) for text, tags, *_ in outside(gone)):
        gone = {i for i in gone if held[i] < half}  # nothing else could be the article
    lines = outside(gone)
    if not lines:
        return lines

    sizes, ratios = _ratios(lines)
    suspects = [line[3] for line in lines]
    chosen = sizes * content_regions(ratios)
    content, most = _sums(chosen, suspects, outer), chosen.sum()
    prose = _sums(sizes * (ratios >= min(ratios.mean(), PROSE)), suspects, outer)
    held = _sums(sizes, suspects, outer)
    return outside({
        i for i, reason in enumerate(page.reasons)
        if held[i] and i not in holders and reason != "prose"
        and content[i] < most / 2 and (reason == "form" or prose[i] < held[i] / 2)
    })


def main_text(html: str | None) -> str:
    """The article's blocks, one on each line; empty if there is none."""
    page = PageLines()
    page.read(html or "")
    lines = without_suspects(page)
    if not lines:
        return ""
    sizes, ratios = _ratios(lines)
    content = content_regions(ratios)
    weight = _sums(sizes * content, [line[2] for line in lines], page.outer_regions)
    most = sizes[content].sum()
    # The innermost article with half of the content, else the innermost region with nearly all.
    held = [(r, w) for r, w in enumerate(weight) if w]
    articles = [r for r, w in held if page.kinds[r] in ("article", "main") and w >= 0.5 * most]
    root = max(articles or [r for r, w in held if w >= 0.9 * most], default=None)
    if root is None:
        return "\n".join(line[0] for line in lines)
    inside = _inside({root}, page.outer_regions)
    return "\n".join(line[0] for line in lines if inside[line[2]])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its code points, in place
    of ``html``. A null or empty page has an empty text; columns named text or n_chars are replaced;
    every row gives one row."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    own = pages.select(*[c for c in pages.columns if c not in ("text", "n_chars")])
    schema = own.drop("html").schema.add("text", "string").add("n_chars", "long")
    return own.mapInPandas(extract, schema)
