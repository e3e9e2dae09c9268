"""Main text of web pages by the distribution of text over lines.

1. Markup is stripped: every block element gives one line of text.  Elements
   that never hold the article - menus, headers, footers, sidebars, forms,
   scripts, adverts, notices, reader comments - are left out, by their tag or
   by the words of their class, id and role.  A form or named element that
   holds the page's heading and most of its text is a wrapper, and stays.
2. Each line weighs as much as its text outside links.  The weights are summed
   over windows of a few lines.  Where the page marks its article, lines outside
   it are left out.
3. Going down the page, the sum surges where the article starts and dives where
   it ends, measured by the page's fullest window.
4. Headings and short paragraphs that adjoin this span belong to the text too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.llm.batches import read_table, texts, with_columns

# Elements that end a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without any of the article's text, but for forms around a whole page.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea "
    "title video".split()
)
# Elements without content, which have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark what surrounds an article.
_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|page-header|site-header|topbar|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
_AROUND = re.compile(rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])", re.I)
_WORD = re.compile(_WORDS, re.I)
# Words for boxes, which may stand beside them.
_BOXES = frozenset(
    "area article bar block box button buttons container entry form inline inner item items link links list outer post posts section "
    "signup slot stories thread unit wrap wrapper".split()
)
_MARKED = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Lines in a window, and the share of the fullest window's text that starts the article.
WINDOW, SURGE = 3, 1 / 8


def surrounds(names: str, marked: bool) -> bool:
    """Whether an element of these names surrounds articles.

    Inside a marked article any word may belong to its subject, as in
    "social-history".  There all parts of a name must be such words or boxes.
    """
    if not names or not _AROUND.search(names):
        return False
    if not marked:
        return True
    for name in names.split():
        parts = [part for part in re.split("[_-]", name) if part and not part.isdigit()]
        known = [bool(_WORD.fullmatch(part)) for part in parts]
        if any(known) and all(k or part.lower() in _BOXES for k, part in zip(known, parts)):
            return True
    return False


class Around:
    """An open element that surrounds articles, unless it turns out to be a wrapper of the page."""

    def __init__(self, tag: str, wraps: bool) -> None:
        self.tag, self.wraps = tag, wraps
        self.depth, self.plain, self.heading = 1, 0, False


class Line(NamedTuple):
    text: str
    plain: int  # characters outside links, without white space
    marked: bool  # inside an element that marks the article
    block: str  # the element that began the line
    around: tuple[Around, ...]  # elements that may have to be left out, outermost first

    def is_prose(self) -> bool:
        """Whether at least half of the line is outside links."""
        return 2 * self.plain >= len(self.text.replace(" ", ""))


class PageLines(HTMLParser):
    """Collects a page's lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.plain, self.block = 0, ""
        self.marked = self.links = 0
        self.around: list[Around] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append(Line(line, self.plain, self.marked > 0, self.block, tuple(self.around)))
            for element in self.around:
                element.plain += self.plain
                element.heading |= self.block == "h1"
        self.text, self.plain, self.block = [], 0, ""

    def left_out(self) -> bool:
        """Whether the place is inside an element that can't be a wrapper."""
        return bool(self.around) and not self.around[-1].wraps

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for element in self.around:
            element.depth += tag == element.tag
        if tag in _MARKED and not self.marked:
            self.end_line()
            self.around = []
        elif self.left_out():
            return
        if tag in BLOCKS:
            self.end_line()
            self.block = tag
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        named = surrounds(names, self.marked > 0)
        never = tag in LEFT_OUT and tag != "form" or tag == "header" and not self.marked
        if (named or never or tag == "form") and tag not in _VOID and tag not in ("html", "body", *_MARKED):
            self.end_line()
            self.block = tag
            self.around.append(Around(tag, not never))
        elif tag in _MARKED:
            self.marked += 1
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        hidden = self.left_out()
        for element in self.around:
            element.depth -= tag == element.tag
        closed = next((i for i, element in enumerate(self.around) if element.depth == 0), None)
        if closed is not None:
            self.end_line()
            del self.around[closed:]
        if hidden:
            return
        if tag in BLOCKS:
            self.end_line()
            self.links = 0
        if tag in _MARKED:
            self.marked = max(0, self.marked - 1)
        elif tag == "a":
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.left_out():
            self.text.append(data)
            if not self.links:
                self.plain += len("".join(data.split()))

    def kept_lines(self) -> list[Line]:
        """The lines outside all elements that surround the article."""
        total = sum(line.plain for line in self.lines)
        heading = any(line.block == "h1" for line in self.lines)
        return [
            line for line in self.lines if all(2 * e.plain > total and (e.heading or not heading) for e in line.around)
        ]


def text_span(weights: list[int]) -> tuple[int, int]:
    """First and last line (exclusive) of the text, from the lines' weights.

    The text starts in the first window that holds the share ``SURGE`` of the
    fullest one, and ends in the last.  Of these windows' lines, those that hold
    less than an even part of that neither start nor end it.
    """
    if not any(weights):
        return 0, 0
    size = min(WINDOW, len(weights))
    sums = np.convolve(weights, np.ones(size, int), "valid")
    surge = SURGE * sums.max()
    high = np.flatnonzero(sums >= surge)
    heavy = np.flatnonzero(np.array(weights) >= surge / size)
    return int(heavy[heavy >= high[0]][0]), int(heavy[heavy < high[-1] + size][-1]) + 1


def main_text(html: str) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.kept_lines()
    marked = any(line.marked for line in lines)
    lines = [line for line in lines if line.marked == marked]
    start, end = text_span([line.plain for line in lines])
    if start == end:
        return ""

    def adjoins(line: Line, text: Line) -> bool:
        if line.block in _HEADINGS or line.is_prose() and (marked or line.block == "p"):
            return True
        # Paragraphs of a marked article, and items of a list that has text, may be links.
        return marked and (line.block == "p" or line.block == text.block == "li")

    while start and adjoins(lines[start - 1], lines[start]):
        start -= 1
    while end < len(lines) and adjoins(lines[end], lines[end - 1]):
        end += 1
    if marked:
        # A list of contents or authors may stand between an article's title and its text.
        start = next((i for i, line in enumerate(lines[:start]) if line.block == "h1"), start)
    return "\n".join(line.text for line in lines[start:end])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page.

    Character references are decoded, white space within a block becomes one
    blank, and blocks are joined by line breaks in page order.  NULL, empty and
    broken pages give what text there is, at worst the empty text.
    """

    def task():
        return lambda part: [pa.array([main_text(h) for h in texts(part, html_col)], pa.string())]

    return with_columns(pages, html_col, {text_col: T.StringType()}, task)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
