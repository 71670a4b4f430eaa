"""Extract the main text of web pages as the best-scoring stretch of the page.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, and one linear scan finds the contiguous stretch with the largest
sum: the article.  The weights come from labelled pages, those whose authors
mark their content with ``<article>`` or ``<main>``: a tag costs more the more
often labelled pages use it outside their content, and words under an element
that belongs outside count against the stretch.  Where such an element stands
within an article, it is left out and the stretch goes on behind it.  What
surrounds the article is never judged by its name: ``<body class="no-sidebar">``
or a form around the whole page says nothing about the text.

A page that marks most of its text as content scores words of that content only,
so the stretch joins all its articles.  On other pages a tag's bare name says
little: its ``<div>`` or ``<li>`` may hold the article, though labelled pages use
them for menus only.  There a bare name is a small cost in the scan and never
excludes words; only elements such as ``<nav>`` and telling class, id or role
names do.

Fitting reads ``max_labelled`` pages, chosen by a hash of the markup (and their copies);
every page is extracted whole, in time proportional to its length.  Defined cases: a missing or empty page, or one
with no text outside menus and notices, gives an empty text; repeated rows give
equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from ..sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+\"[^\"]*+\"?|=\s*+'[^']*+'?|=)*+)>?"
    r"|<[!?][^>]*>?"
    r"|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CONTENT = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr",
}
# Elements, and words in class names, that mean something other than the main text on any page.
APART = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
APART_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|popup"
    r"|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe"
)
# Words that may stand beside them without a meaning of their own: "related-posts" is apart, "related-work" is not.
PLACE_WORD = re.compile(
    r"\d*|area|articles?|bar|block|body|bottom|box|buttons?|consent|container|content|global|header|icons?|inner|items?|left"
    r"|links?|list|main|media|modal|module|outer|overlay|page|panel|posts?|primary|right|row|secondary|section|site|slot"
    r"|stories|story|text|thread|title|top|unit|widget|wrap|wrapper"
)
LEAST_COST, OUTSIDE = 0.01, 2.0
# Of a bare tag name on a page without marked content: a list item of one word still gains, one that is a link does not.
MOST_BARE_COST = 0.35


@dataclass(slots=True)
class Element:
    """An element of a page: what it is known by, the number of the element around it, and the words it holds."""

    marks: list[str]
    parent: int
    words: int = 0
    within: bool = False  # in marked content
    apart: bool = False  # in something other than the main text


def marks(name: str, attributes: str) -> list[str]:
    """What an element is known by: its name, and its name with each class, id or role."""
    named = " ".join("".join(m) for m in NAMED.findall(attributes)).lower().split() if attributes else []
    return [name, *(f"{name}.{word}" for word in named)]


def means_apart(mark: str) -> bool:
    words = re.split("[-_]+", mark.partition(".")[2])
    return any(map(APART_WORD.fullmatch, words)) and all(APART_WORD.fullmatch(w) or PLACE_WORD.fullmatch(w) for w in words)


def is_apart(own: list[str]) -> bool:
    return own[0] in APART or any(map(means_apart, own[1:]))


def read_page(page: str) -> tuple[list[Element], list[tuple[int, str, str, int]]]:
    """The elements of a page, the first standing for the page, and its texts and tags in order.

    Each of those is the number of its element, the tag's name or nothing, the text or a closing tag's slash, and
    its number of words.
    """
    elements, parts = [Element([""], -1)], []
    open_, names = [0], Counter()
    for token in TOKEN.finditer(page):
        closes, name, attributes = token.group(2, 3, 4)
        if name is None or token[0][-1] != ">":
            if name or token[0][0] != "<" or len(token[0]) == 1:
                n = len(token[0].split())
                elements[open_[-1]].words += n
                parts.append((open_[-1], "", token[0], n))
            continue
        name = name.lower()
        last = None
        if closes:
            last = name if names[name] else None
        elif name == "p" and any(elements[e].marks[0] == "p" for e in open_[-2:]):
            last = "p"
        while last:
            ended = elements[open_.pop()].marks[0]
            names[ended] -= 1
            last = None if ended == last else last
        own = open_[-1]
        if not closes:
            own = len(elements)
            elements.append(Element(marks(name, attributes), open_[-1]))
            if name not in VOID and not attributes.endswith("/"):
                open_.append(own)
                names[name] += 1
        parts.append((own, name, closes, 0))
    for e in elements[1:]:
        e.within = e.marks[0] in CONTENT or elements[e.parent].within
    return elements, parts


def words_held(elements: list[Element], counted: list[int]) -> list[int]:
    """For each element, the sum of ``counted`` over itself and all elements in it."""
    held = list(counted)
    for e in range(len(elements) - 1, 0, -1):
        held[elements[e].parent] += held[e]
    return held


def count_marks(page: str) -> tuple[Counter, Counter]:
    """Words that each mark's elements hold inside and outside the labelled content of a page."""
    elements, _ = read_page(page)
    sides = Counter(), Counter()
    for side, within in zip(sides, (True, False)):
        for e, n in zip(elements, words_held(elements, [e.words if e.within == within else 0 for e in elements])):
            if n:
                side.update(dict.fromkeys(e.marks, n))
    return sides


def learn_weights(pages: DataFrame, page: str = "html", max_labelled: int = 2000) -> dict[str, float]:
    """Log odds, by mark, that its words lie outside the content of labelled pages."""
    ship_package()
    labelled = pages.select(F.col(page).cast("string").alias("page")).filter(F.col("page").rlike("(?i)<(article|main)\\b"))
    order = F.xxhash64("page")
    # Only hashes are sorted; the pages up to the last chosen hash are then read where they lie.
    last = labelled.select(order.alias("h")).orderBy("h").limit(max_labelled).agg(F.max("h")).first()[0]
    sample = labelled.filter(order <= F.lit(last))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for text in batch["page"]:
                i, o = count_marks(text)
                inside += i
                outside += o
            names = list(inside | outside)
            yield pd.DataFrame({"mark": names, "i": [inside[m] for m in names], "o": [outside[m] for m in names]})

    counted = sample.mapInPandas(count, "mark string, i long, o long").groupBy("mark").agg(F.sum("i").alias("i"), F.sum("o").alias("o"))
    return {r["mark"]: log((r["o"] + 1) / (r["i"] + 1)) for r in counted.collect()}


def judge(elements: list[Element], weights: dict[str, float]) -> bool:
    """Mark what is apart from the main text; whether most of the other text stands in marked content."""
    held = words_held(elements, [e.words for e in elements])
    # The largest marked content, or a form around most of the page, is no part of what its surroundings are called.
    at = max((i for i, e in enumerate(elements) if e.marks[0] in CONTENT and held[i]), key=held.__getitem__, default=0)
    if not at:
        at = max((i for i, e in enumerate(elements) if e.marks[0] == "form" and 2 * held[i] > held[0]), default=0)
    around = {0}
    while at:
        around.add(at)
        at = elements[at].parent
    content = rest = 0
    for i, e in enumerate(elements[1:], 1):
        learned = not e.within and (e.marks[0] == "header" or any(weights.get(m, 0.0) > OUTSIDE for m in e.marks[1:]))
        own = i not in around and e.marks[0] != "body" and (learned or is_apart(e.marks))
        e.apart = own or elements[e.parent].apart
        if not e.apart:
            content, rest = content + e.within * e.words, rest + (not e.within) * e.words
    return content > 0 and content >= rest


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring stretch, each on one line, two line feeds apart."""
    elements, parts = read_page(page)
    marked = judge(elements, weights)
    best = total = 0.0
    start = best_start = best_end = 0
    pieces: list[str | None] = []
    for at, tag, text, words in parts:
        e = elements[at]
        out = e.apart or marked and not e.within
        if not tag:
            total += words if not out else 0 if marked or e.within else -words
            pieces.append("" if out else text)
        else:
            if not marked:
                bare = min(weights.get(tag, 0.0), MOST_BARE_COST)
                named = [] if text else [weights.get(m, 0.0) for m in e.marks[1:]]
                total -= LEAST_COST if e.within else max(LEAST_COST, bare, *named)
            pieces.append(" " if tag in ("br", "td", "th") else "" if tag in INLINE else None)
        if total <= 0:
            total, start = 0.0, len(pieces)
        elif total > best:
            best, best_start, best_end = total, start, len(pieces)
    blocks, block = [], []
    for piece in [*pieces[best_start:best_end], None]:
        if piece is not None:
            block.append(piece)
        elif block:
            if line := " ".join(html.unescape("".join(block)).split()):
                blocks.append(line)
            block = []
    return "\n\n".join(blocks)


def with_main_text(pages: DataFrame, weights: dict[str, float], page: str = "html", out: str = "text") -> DataFrame:
    ship_package()

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "", weights) for p in batch], dtype="object")

    return pages.withColumn(out, extract(F.col(page).cast("string")))


def extract_main_text(pages: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page."""
    return with_main_text(pages, learn_weights(pages, page), page, out)


def main_text_job(spark, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
