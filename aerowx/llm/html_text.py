"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped first: each block element starts a new line, and menus,
adverts, forms and other page furniture leave empty lines behind. A line's
weight is its text outside links. Summed over a sliding window of lines, the
weights surge where the article begins and dive to nothing where it ends; the
text between those points is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.words import text_slices
from aerowx.sources.tables import read_table

WINDOW = 3
SURGE_SHARE = 0.25

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME_PART = re.compile(r"[a-z0-9]+")

_BLOCKS = set((
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul").split())
# Blocks that follow each other within one text.
_FLOWING = set("blockquote br center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = set("aside dialog footer form header menu nav".split())
_FURNITURE_NAMES = set((
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer form header login masthead menu modal nav "
    "navbar navigation newsletter notice notices notification pager pagination popup promo promoted related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget").split())
_CONTENT = {"article", "main"}
# An element that holds nearly all text of a page is no furniture, whatever it is called.
_NEARLY_ALL = 0.95


def _is_furniture(tag: str, attributes: str, in_content: bool, by_name: bool) -> bool:
    """Whether an element is no part of the article, by its tag and, if asked, by its attributes.

    A header inside the article is the article's own.
    """
    if tag in _FURNITURE and not (tag == "header" and in_content):
        return True
    if not attributes or not by_name or tag in ("html", "body"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        found = _FURNITURE_NAMES.intersection(_NAME_PART.findall(value)) if name in ("class", "id", "role") else ()
        if found and not (in_content and set(found) == {"header"}):
            return True
    return False


def text_lines(html: str, by_name: bool = True,
               spared: frozenset[int] = frozenset()) -> tuple[list[str], list[int], list[bool]]:
    """The page's lines, their weights, and whether each lies in an article or main element.

    Names are a hint only: an element named like furniture (``has-sidebar``) is
    kept if it holds most of the text and the page's headline or article, or nearly
    all text. ``spared`` are such elements, by their place in ``html``.

    Empty lines stand for furniture and for the edges of containers. Inside an
    article or main element there are none, so nothing parts the article; nor
    does furniture leave any in a container that has text of its own.
    """
    lines, weights, inside = [], [], []
    # The container of each line that stands for furniture, else None; and containers with text of their own.
    around: list[int | None] = []
    with_text: set[int] = set()
    container = containers = 0
    text: list[str] = []
    weight = links = content = skipped = 0
    open_tags: list[tuple[str, bool, int]] = []
    # Text of each outermost element that only its name makes furniture, and those with a headline or article.
    held: dict[int, int] = {}
    headed: set[int] = set()
    named, by_tag = 0, 0

    def end_line(gap: bool, furniture: bool = False) -> None:
        nonlocal weight
        line = " ".join(unescape("".join(text)).split())
        if line or not content and (gap or skipped):
            lines.append(line)
            weights.append(weight if line else 0)
            inside.append(content > 0)
            around.append(container if not line and (furniture or skipped) else None)
            if line and weight:
                with_text.add(container)
        text.clear()
        weight = 0

    def close(index: int) -> None:
        nonlocal skipped, links, content, container, by_tag
        container = open_tags[index][2]
        for tag, furniture, _ in open_tags[index:]:
            skipped -= furniture
            by_tag -= furniture and tag in _FURNITURE
            links -= tag == "a"
            content -= tag in _CONTENT
        del open_tags[index:]

    def close_last(names: tuple[str, ...], within: set[str]) -> None:
        """Close the innermost open element of these names, unless one of ``within`` lies deeper."""
        for index in range(len(open_tags) - 1, -1, -1):
            if open_tags[index][0] in names:
                return close(index)
            if open_tags[index][0] in within:
                return None

    place = 0
    for match in _MARKUP.finditer(html):
        if not skipped and match.start() > place:
            piece = html[place:match.start()]
            text.append(piece)
            weight += 0 if links else len(piece.strip())
        elif skipped and not by_tag and not links:
            held[named] += len(html[place:match.start()].strip())
        place = match.end()
        ending, tag, attributes = match[2], match[3], match[4]
        if not tag:
            continue
        tag = tag.lower()
        single = tag in _VOID or attributes.endswith("/")
        furniture = (not ending and not single and match.start() not in spared
                     and _is_furniture(tag, attributes, content > 0, by_name))
        if furniture and not skipped:
            named = match.start()
            held[named] = 0
        elif skipped and not by_tag and tag in ("h1", "article", "main"):
            headed.add(named)
        if tag in _BLOCKS:
            end_line(tag not in _FLOWING, furniture)
        if ending:
            close_last((tag,), set() if tag in _BLOCKS else _BLOCKS - {"p"})
            continue
        if tag in _BLOCKS - {"br"}:
            close_last(("p",), _BLOCKS - {"p"})
        if tag == "li":
            close_last(("li",), {"ul", "ol", "menu"})
        if single:
            continue
        open_tags.append((tag, furniture, container))
        skipped += furniture
        by_tag += furniture and tag in _FURNITURE
        if not skipped and tag in _BLOCKS - _FLOWING:
            containers += 1
            container = containers
        links += tag == "a"
        content += tag in _CONTENT
    if not skipped:
        text.append(html[place:])
        weight += 0 if links else len(html[place:].strip())
    end_line(False)
    total = sum(weights) + sum(held.values())
    wrappers = {start for start, size in held.items() if size > (0.5 if start in headed else _NEARLY_ALL) * total}
    if wrappers:
        return text_lines(html, by_name, spared | wrappers)
    kept = [i for i, own in enumerate(around) if own not in with_text]
    return [lines[i] for i in kept], [weights[i] for i in kept], [inside[i] for i in kept]


def main_lines(lines: list[str], weights: list[int]) -> list[str]:
    """The lines between the first surge of the window sums and the last dive after one.

    The sums surge where they reach ``SURGE_SHARE`` of their peak and dive where
    a whole window is empty. Short lines next to a surge belong to it.
    """
    if not any(weights):
        return []
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW - 1:]
    # Lines of one stretch have no empty window between them.
    empty = np.append(sums[:-WINDOW + 1] == 0, np.zeros(WINDOW - 1, bool))[:len(sums)]
    stretch = np.cumsum(empty)
    surges = np.flatnonzero(sums >= SURGE_SHARE * sums.max())
    start = int(np.searchsorted(stretch, stretch[surges[0]]))
    stop = int(np.searchsorted(stretch, stretch[surges[-1]], side="right"))
    return [line for line in lines[start:stop] if line]


def extract_text(html: str) -> str:
    """A page's main text: its lines joined by spaces, empty if there is none.

    Text outside article and main elements counts only if those hold none. If
    furniture names swallow the whole page, the tags alone decide.
    """
    for by_name in (True, False):
        lines, weights, inside = text_lines(html, by_name)
        marked = any(line and own for line, own in zip(lines, inside))
        if marked:
            # The article's own links are text too.
            lines = [line if own else "" for line, own in zip(lines, inside)]
            weights = [len(line) for line in lines]
        if text := " ".join(main_lines(lines, weights)):
            return text
    return ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page's ``html``; a null page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [extract_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
