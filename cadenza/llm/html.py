"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element leaves one line of text. Then
the lengths of a few consecutive lines are summed at each line. The sums surge
where the article begins and dive to nothing where it ends; the lines between
these points are kept. Elements that never hold the article are left out.
Those around it (menus, footers and so on) leave empty lines, which make the
sums dive; those that may stand within it (adverts, share bars, notices) don't.
"""

from __future__ import annotations

import html
import re
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import read_table

#: Elements whose content is not HTML text, or not text of the page.
_RAW = "script|style|noscript|template|iframe|svg|title|textarea|select|object|canvas|audio|video"
#: Elements that hold what surrounds an article.
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
_BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
           "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
           "html", "head", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
           "tfoot", "th", "thead", "tr", "ul", "aside", "dialog"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Those that stand before or after an article, not within it.
_AROUND = {"nav", "footer", "menu", "header"}
#: Words in class, id or role that name such surroundings.
_AROUND_NAMES = set("sidebar menu nav navbar navigation footer masthead complementary contentinfo".split())
#: And those that name what may stand within an article without being part of it.
_WITHIN_NAMES = set("""ad ads advert adverts advertisement advertisements sponsor sponsors sponsored promo promos
    promotion banner banners cookie cookies consent gdpr notice notices comment comments disqus replies breadcrumb
    breadcrumbs newsletter subscribe related share social popup modal""".split())
#: Words that say how such an element is laid out, not what it is about.
_LAYOUT_NAMES = set("""area articles bar block body bottom box buttons container content form group header icons inner
    items left links list main outer page panel posts primary right secondary section signup site slot stories top unit
    widget wrap wrapper""".split())
#: Elements that group others. Headings, paragraphs and parts of a line are text, whatever they are called.
_CONTAINERS = {"center", "details", "div", "dl", "fieldset", "figure", "header", "ol", "section", "table", "ul"}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE = _HEADINGS | {"p", "blockquote", "pre"}
#: A link that doesn't lead to a place in a page.
_OTHER_PAGE = re.compile(r"""\bhref\s*=\s*(?:"[^"#]+"|'[^'#]+'|[^\s"'#>]+(?=[\s>]|\Z))""", re.I)
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.I | re.S)


def names_of(attributes: str) -> set[str]:
    """What the class, id and role of an element call it, if that is no part of an article.

    Each word of a name must say so: "share-bar" does, but "share-prices" may head a section of the article."""
    found: set[str] = set()
    for values in _NAMED.findall(attributes):
        for name in "".join(values).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            named = words & (_AROUND_NAMES | _WITHIN_NAMES)
            if named and words <= named | _LAYOUT_NAMES:
                found |= named
    return found


class Line(NamedTuple):
    """Text of one block element; an empty text stands for what was left out."""

    text: str
    #: 0 outside <main> and <article>, -1 in <main> only, n in the n-th outermost <article>.
    place: int = 0
    #: The block element that the text stands in; of an empty line, what was left out.
    block: str = ""


def text_lines(page: str) -> tuple[list[Line], set[int]]:
    """The page's lines in order, and the articles that are teasers: cards whose heading leads to another page."""
    lines: list[Line] = []
    parts: list[str] = []
    teasers: set[int] = set()
    titled: set[int] = set()
    mains, articles, count, skipped, depth, at = 0, 0, 0, "", 0, 0
    block, link, linked = "", False, 0

    def add_text(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.strip()) * link

    def end_line() -> None:
        nonlocal linked
        raw = "".join(parts)
        line = " ".join(html.unescape(raw).split())
        if line:
            place = count if articles else -bool(mains)
            lines.append(Line(line, place, block))
            if articles and block == "h1":
                titled.add(place)
            elif articles and block in _HEADINGS and 2 * linked > len(raw.strip()):
                teasers.add(place)
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if not skipped:
            add_text(page[at:token.start()])
        at = token.end()
        closing, name = token[2], (token[3] or "").lower()
        if not name:
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            elif skipped == "p" and name in _BLOCKS or closing and name in ("article", "main", "body"):
                depth = 0
            if depth:
                continue
            was, skipped = skipped, ""
            if name == was:
                continue
        names = names_of(token[4]) if name in _CONTAINERS and not closing else set()
        if not closing and (name in _ASIDE or name == "header" and not (articles or mains) or names):
            end_line()
            if name in _AROUND or names & _AROUND_NAMES:
                lines.append(Line("", block="footer" if name == "footer" else ""))
            skipped, depth = name, 1
        elif name in _BLOCKS:
            end_line()
            block = "" if closing else name
            if name == "main":
                mains = max(0, mains + (-1 if closing else 1))
            elif name == "article":
                count += not closing and not articles
                articles = max(0, articles + (-1 if closing else 1))
        elif name == "a":
            link = not closing and bool(_OTHER_PAGE.search(token[4]))
        elif name == "br":
            parts.append(" ")
    if not skipped:
        add_text(page[at:])
    end_line()
    return lines, teasers - titled


class Part(NamedTuple):
    """Lines without a dive between them."""

    place: int
    lines: list[Line]
    #: The largest sum.
    peak: int
    after_footer: bool

    def size(self) -> int:
        return sum(len(line.text) for line in self.lines)


def _with_short_parts(parts: list[Part], surge: int) -> list[Part]:
    """Parts that reach ``surge``, all between them, and the headings and paragraphs next to them."""
    found = [i for i, part in enumerate(parts) if part.peak >= surge]
    if not found:
        return [max(parts, key=Part.size)]

    def prose(part: Part) -> bool:
        return all(line.block in _PROSE for line in part.lines)

    first, last = found[0], found[-1]
    while first and prose(parts[first - 1]) and not parts[first].after_footer:
        first -= 1
    while last + 1 < len(parts) and prose(parts[last + 1]) and not parts[last + 1].after_footer:
        last += 1
    return parts[first:last + 1]


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """The article of one page, its blocks joined by an empty line.

    Lines are summed over ``window`` lines from each line on. Text begins where
    the sum reaches ``surge`` characters and ends where it dives to nothing: at
    menus and the like, and at the edges of <main> and <article>. If the longest
    text lies in such an element, these edges bound the article and all between
    them is kept; else the sums decide, and short parts between or next to the
    text stay with it. Teasers are left out unless one holds the longest text. A
    page whose sums never reach ``surge`` keeps the part with the most text.
    Null, empty and text-free pages give an empty string.
    """
    lines, teasers = text_lines(page or "")
    parts: list[Part] = []
    dense: list[int] = []
    after_footer = False
    for (place, empty), group in groupby(lines, lambda line: (line.place, not line.text)):
        part = list(group)
        if empty:
            after_footer = any(line.block == "footer" for line in part)
            continue
        lengths = [len(line.text) for line in part]
        sums = [sum(lengths[i:i + window]) for i in range(len(part))]
        if not parts or parts[-1].place != place:
            dense.append(0)
        dense[-1] += sum(length for length, total in zip(lengths, sums) if total >= surge)
        parts.append(Part(place, part, max(sums), after_footer))
        after_footer = False
    if not parts:
        return ""
    # Text of one place counts together, whatever was left out within it.
    places = [place for place, _ in groupby(parts, lambda part: part.place)]
    longest = places[dense.index(max(dense))] if any(dense) else max(parts, key=Part.size).place
    if longest not in teasers:
        parts = [part for part in parts if part.place not in teasers]
    if longest and longest not in teasers:
        kept = [part for part in parts if part.place]
    else:
        kept = _with_short_parts(parts, surge)
    return "\n\n".join(line.text for part in kept for line in part.lines)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, column: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page; an existing column ``into`` is replaced."""
    return pages.withColumn(into, F.pandas_udf(_main_texts, "string")(F.col(column)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return (extract_main_text(read_table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
