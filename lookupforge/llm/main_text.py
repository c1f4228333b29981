"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element. What elements mark
as menus, notices, adverts, comments and the like becomes lines of length zero.
Class names only hint at that: sites also name the frame around a whole page
"sidebar-right", so an element that holds most of the text keeps it. Text lengths are then summed over a sliding window of lines: the main text
begins where the sums surge and ends where they dive to zero. ``article`` and
``main`` elements only help to place the edges of what was found so.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_CONTENT = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style "
    "svg template textarea title video".split())
NOT_CONTENT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words of class names and ids that mark what readers wrote.
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply responses".split())
#: Words of class names and ids that mark what isn't the page's own text, unless it holds most of that.
NOT_CONTENT_NAMES = frozenset(
    "ad ads adslot advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "recommended share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words of names that say what an element is like or has, as in "no-sidebar" or "comments-open".
STATES = frozenset("enabled has layout no open with".split())
#: States of a place in a page besides None and the number of the article it is in.
OTHER_TEXT, IN_FORM = 0, -1
WINDOW, SURGE = 3, 0.1
_NAME_PARTS = re.compile(r"[a-z]+")
_TAG_BEGINS = re.compile(r"<[a-zA-Z/!?]")


def name_words(attributes: dict[str, str | None]) -> set[str]:
    """The words of an element's class names and id that say what it is."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    return {word for words in map(_NAME_PARTS.findall, names) if STATES.isdisjoint(words) for word in words}


def marks_other_text(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element surely holds something else than the page's own text."""
    return (tag in NOT_CONTENT or "hidden" in attributes or attributes.get("aria-hidden") == "true"
            or (attributes.get("role") or "").lower() in NOT_CONTENT_ROLES)


class PageLines(HTMLParser):
    """Lines of a page: ``(text, number of its article or main)``, 0 outside; other text gives empty lines."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[str, int, int]] = []
        self._pieces: list[str] = []
        self._open: list[tuple[str, int | None, int]] = []
        self._count: Counter[str] = Counter()
        self._state: int | None = None
        self._articles = 0
        #: Elements whose names speak against them, by the one around them; 0 is the page.
        self._around = [0]
        self._named = 0
        # A tag that never ends is no text, and looking for its end again and again takes long.
        whole, end, rest = html.rpartition(">")
        self.feed(whole + end + _TAG_BEGINS.split(rest, maxsplit=1)[0])
        self.close()
        self._end_line()
        own = self._named_but_own()
        self.lines = [(text, article) if named in own else ("", 0) for text, article, named in self._found]

    def _named_but_own(self) -> set[int]:
        """The page and those of its named elements that hold most of its text and of its articles."""
        text, in_articles = [0] * len(self._around), [0] * len(self._around)
        for line, article, named in self._found:
            text[named] += len(line)
            in_articles[named] += len(line) if article else 0
        for named in range(len(self._around) - 1, 0, -1):
            text[self._around[named]] += text[named]
            in_articles[self._around[named]] += in_articles[named]
        own = {0}
        for named in range(1, len(self._around)):
            if self._around[named] in own and 2 * text[named] > text[0] and 2 * in_articles[named] >= in_articles[0]:
                own.add(named)
        return own

    def _end_line(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self._pieces.clear()
            if text:
                own = self._state not in (OTHER_TEXT, IN_FORM)
                self._found.append((text, self._state or 0, self._named) if own else ("", 0, 0))

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        state, named = self._state, self._named
        in_article = state is not None and state > 0
        words = name_words(attributes) if tag not in ("html", "body") else set()
        if (marks_other_text(tag, attributes) or not COMMENT_NAMES.isdisjoint(words)
                or tag == "header" and not in_article):
            # Some sites wrap the whole page in a form, so an article in one still counts.
            state = IN_FORM if tag == "form" and state != OTHER_TEXT else OTHER_TEXT
        elif tag == "main" and not in_article or tag == "article" and state in (None, IN_FORM):
            self._articles += 1
            state = self._articles
        if not NOT_CONTENT_NAMES.isdisjoint(words) and tag not in VOID:
            self._around.append(named)
            named = len(self._around) - 1
        elif tag == "main" and not in_article:
            named = 0
        if tag in BLOCKS or (state, named) != (self._state, self._named):
            self._end_line()
        elif tag in ("br", "td", "th"):
            self._pieces.append(" ")
        if tag not in VOID:
            self._open.append((tag, self._state, self._named))
            self._count[tag] += 1
            self._state, self._named = state, named

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_line()
        if not self._count[tag]:
            return
        while True:
            name, *before = self._open.pop()
            self._count[name] -= 1
            if before != [self._state, self._named]:
                self._end_line()
                self._state, self._named = before
            if name == tag:
                return

    def handle_data(self, data):
        self._pieces.append(data)


def window_sums(lengths: list[int]) -> list[int]:
    return [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]


def between_surge_and_dive(lengths: list[int], least: float) -> list[tuple[int, int]]:
    """The stretches of lines whose highest window sum reaches ``least``.

    A stretch ends where a whole window of lines is empty.
    """
    sums, found, start = window_sums(lengths), [], 0
    for i in range(len(lengths) + 1):
        if i == len(lengths) or sums[i] == 0:
            if max(sums[start:i], default=0) >= least:
                found.append((start, i))
            start = i + 1
    return found


def within_articles(stretch: tuple[int, int], lengths: list[int], articles: list[int],
                    least: float) -> tuple[int, int]:
    """The stretch with its edges at those of its articles, if they hold most of its text.

    Lines before or after them stay if they surge by themselves.
    """
    start, end = stretch
    inside = [i for i in range(start, end) if articles[i]]
    if 2 * sum(lengths[i] for i in inside) > sum(lengths[start:end]):
        first, last = inside[0], inside[-1] + 1
        if max(window_sums(lengths[start:first]), default=0) < least:
            start = first
        if max(window_sums(lengths[last:end]), default=0) < least:
            end = last
    return start, end


def main_text(html: str | None) -> str:
    """The page's own text, one line for each block; empty if it has none."""
    lines = PageLines(html or "").lines
    lengths, articles = [len(text) for text, _ in lines], [article for _, article in lines]
    least = max(SURGE * max(window_sums(lengths), default=0), 1)
    kept = {i for stretch in between_surge_and_dive(lengths, least)
            for i in range(*within_articles(stretch, lengths, articles, least))}
    # Of an article that holds main text, even the shortest stretch belongs to it.
    whole = {articles[i] for i in kept} - {0}
    return "\n".join(text for i, (text, article) in enumerate(lines) if text and (i in kept or article in whole))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row's whole ``html``; a NULL page is an empty one.

    Returns ``page_id, url, text, n_chars``; other columns are ignored and
    repeated rows are extracted each.
    """
    extract = F.pandas_udf(lambda pages: pages.map(main_text).astype(object), "string")
    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
