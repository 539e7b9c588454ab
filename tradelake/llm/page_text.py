"""The main text of web pages, found by how text is spread over their lines.

A page is stripped of its markup, one line for each block element.  Parts that say what they
are (menus, footers, forms, adverts, readers' comments) leave no text.  Text lengths are then
summed over a sliding window of lines: the main text starts where the sums surge from nothing
and ends where they dive back.  Links outside paragraphs and headings have no length, so lists
of them read as gaps.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import small_batches

# Lines in a window, and the share of the page's highest sum that a stretch of text must reach.
WINDOW = 3
SURGE = 0.2

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/><]*+)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>
    | <[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
ITEMS = frozenset("dd dt li option td th tr".split())
CONTAINERS = frozenset(
    "address article aside body caption center details dialog div dl fieldset figcaption figure footer form"
    " header hr html main menu nav ol section summary table tbody tfoot thead ul".split()
)
BLOCKS = PROSE | ITEMS | CONTAINERS
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements that never hold main text, and words in class, id or role that say the same.
ASIDE = frozenset("aside button dialog footer form menu nav select".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo"
    " related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# Beside one of these, such a word describes a page's layout, as in "has-sidebar".
LAYOUT_WORDS = frozenset("closed free has no open status with without".split())


def _set_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it holds no main text."""
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")):
        return True
    for name in " ".join(given.get(k, "") for k in ("class", "id", "role")).split():
        words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
        words = [w.lower() for w in words]
        if words and not LAYOUT_WORDS.intersection(words) and ASIDE_WORDS.intersection((words[0], words[-1])):
            return True
    return False


class _Page:
    """The lines of one page: text, length that counts, and whether an article holds them."""

    def __init__(self, html: str):
        self.lines: list[tuple[str, int, bool]] = []
        # Open elements: tag, set aside or not, within an article or not.
        self.open: list[tuple[str, bool, bool]] = []
        self.counts: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked: list[bool] = []
        self.kind = ""
        at = 0
        for token in TOKEN.finditer(html):
            self._text(html[at : token.start()])
            at = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attributes"])
        self._text(html[at:])
        self._end_line()

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def _text(self, text: str) -> None:
        if text and not self._state()[0]:
            self.parts.append(entities.unescape(text))
            self.linked.append(self.counts["a"] > 0)

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            length = len(text)
            if self.kind not in PROSE and any(self.linked):
                plain = (p for p, link in zip(self.parts, self.linked) if not link)
                length = sum(len("".join(p.split())) for p in plain)
            self.lines.append((text, length, self._state()[1]))
        self.parts, self.linked = [], []

    def _close(self, upto: int) -> None:
        self.counts.subtract(tag for tag, _, _ in self.open[upto:])
        del self.open[upto:]

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        block = tag in BLOCKS
        if block:
            self._end_line()
            self.kind = "" if ends else tag
        elif tag == "br":
            self._text(" ")
        # Outside articles, where a container starts or ends there is an empty line.
        if tag in CONTAINERS and not self._state()[1]:
            self.lines.append(("", 0, False))
        if ends:
            if self.counts[tag]:
                self._close(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))
            return
        if tag == "body":
            self._close(0)
        elif block:
            self._end_implied(tag)
        out, article = self._state()
        if tag not in VOID:
            out = out or _set_aside(tag, attributes, article)
            self.counts[tag] += 1
            self.open.append((tag, out, article or tag in ("article", "main") and not out))

    def _end_implied(self, tag: str) -> None:
        """A block ends an open paragraph, an item the item before it."""
        at = len(self.open)
        while at and self.open[at - 1][0] not in CONTAINERS:
            at -= 1
            if self.open[at][0] == "p" or tag in ITEMS and self.open[at][0] == tag:
                self._close(at)
                return


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, with an empty line between two.

    References are decoded and white space within a block is one space.  If the page marks
    articles, only they count.  A page without text, or with nothing but links, gives "".
    """
    lines = _Page(html or "").lines
    articles = [line for line in lines if line[2]]
    lines = articles or lines
    if articles and not any(length for _, length, _ in lines):
        return "\n\n".join(text for text, _, _ in lines)
    sums = [sum(length for _, length, _ in lines[i : i + WINDOW]) for i in range(len(lines))]
    surge = SURGE * max(sums, default=0)
    kept: list[str] = []
    start = 0
    while start < len(sums):
        # A stretch runs from a surge above zero to the dive where a window holds no length.
        end = start
        while end < len(sums) and sums[end]:
            end += 1
        if end > start and max(sums[start:end]) >= surge:
            sized = [i for i in range(start, end) if lines[i][1]]
            kept += [text for text, _, _ in lines[sized[0] : sized[-1] + 1] if text]
        start = end + 1
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    Columns of those names are replaced, all others stay.  A null or empty page has the
    text "".  Repeated rows stay as they are.
    """
    small_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    found = pages.withColumn("text", extracted(F.coalesce(F.col(html), F.lit(""))))
    return found.withColumn("n_chars", F.length("text").cast("long"))
