"""HTML extraction: main text by the distribution of text over a page's lines.

The markup is stripped to lines, one per block, without those of menus, adverts,
forms and the like. Text lengths are summed over a sliding window of lines; the
main text starts where the sums surge and ends where they dive. Links carry no
length, so lists of them never cause a surge. Where a page marks an article that
holds a fair share of its text, only the article's lines take part.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from storelens.llm.common import read

# A tag ends at ">", or before the next "<" if it was never closed. Nothing here goes back over text once read,
# so the time grows evenly with the page.
ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+(?:>|(?=<)|\Z)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|iframe|textarea|select|title|svg)(?![^\s/>]){ATTRIBUTES}.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({ATTRIBUTES})"
    r"|<[!?][^<>]*+>?", re.I | re.S)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split())
OTHER_PARTS = frozenset("nav header footer aside form menu dialog button head".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMING = re.compile(r"""(?<![^\s"'/])(?:class|id|role|aria-label)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.I)
# Class names, ids and roles of parts that are not the article, on any tag.
OTHER_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|breadcrumbs?|comments?|replies|disqus|cookies?|consent"
    r"|notices?|newsletter|subscribe|complementary|contentinfo)(?![a-z])", re.I)
# Names that tell such a part only on a tag that groups others; a paragraph about social matters may carry them too.
OTHER_GROUPS = re.compile(
    r"(?<![a-z])(?:nav\w*|menu\w*|sidebar|side-bar|footer|masthead|popup|modal|share|social|related|login|search)(?![a-z])",
    re.I)
SINGLE = HEADINGS | frozenset("p li td dd dt blockquote pre figcaption a b i em strong span".split())
# Articles are other parts only if a whole name says so, as where each reader comment is an article.
OTHER_ARTICLES = frozenset("comment comments reply ad advert advertisement sponsored promo".split())


def other_part(tag: str, attributes: str) -> bool:
    """Whether the names on a tag say that it is no part of the main text."""
    if tag in ("html", "body", "main"):
        return False
    for m in NAMING.finditer(attributes):
        name = m[1].strip("\"'")
        if tag == "article":
            if not OTHER_ARTICLES.isdisjoint(name.lower().split()):
                return True
        elif OTHER_NAMES.search(name) or (tag not in SINGLE and OTHER_GROUPS.search(name)):
            return True
    return False


def page_lines(page: str) -> list[tuple[str, int, str]]:
    """Text lines of a page outside other parts: text, its length without links, and the part it lies in.

    The part is ``article``, ``main`` or empty. A heading counts at least one character, also if all of it is a link.
    """
    lines, parts = [], []
    open_tags: list[tuple[str, bool]] = []
    count: Counter[str] = Counter()
    other = linked = at = 0

    def end_line():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            heading = any(count[h] for h in HEADINGS)
            lines.append((text, max(len(text) - linked, int(heading)),
                          "article" if count["article"] else "main" if count["main"] else ""))
        parts.clear()
        linked = 0

    def leave(tag: str):
        nonlocal other
        while open_tags:
            name, marked = open_tags.pop()
            other -= marked
            count[name] -= 1
            if name == tag:
                break

    for m in TOKEN.finditer(page):
        if m.start() > at and not other:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * (count["a"] > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            end_line()
        if not tag or tag in EMPTY:
            continue
        if m[2]:
            if count[tag]:
                leave(tag)
            continue
        if tag == "p" and open_tags and open_tags[-1][0] == "p":
            leave("p")
        inside = count["article"] > 0 and tag == "header"  # an article's own header holds its title
        marked = (tag in OTHER_PARTS and not inside) or (len(m[4]) > 1 and other_part(tag, m[4]))
        open_tags.append((tag, marked))
        other += marked
        count[tag] += 1
    if not other:
        parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """The main text of a page, one block a line; empty if there is none.

    Text starts where the lines of a window hold ``surge`` characters outside
    links, or a quarter of the page's fullest window if that is less, reaches to
    the last such window, takes in the lines that touch it, and holds every line
    between. An article with at least a quarter as much text as lies beside it
    is read alone and from its first line to its last, else the page's ``main``
    part likewise, else the whole page.
    """
    lines = page_lines(page or "")
    for part in (("article",), ("article", "main")):
        inside = [(text, max(size, 1)) for text, size, of in lines if of in part]
        beside = sum(size for _, size, of in lines if of not in part)
        if inside and 4 * sum(size for _, size in inside) >= beside:
            break
    else:
        inside = [(text, size) for text, size, _ in lines]
    sizes = [size for _, size in inside]
    totals = [sum(sizes[i:i + window]) for i in range(len(sizes))]
    least = min(surge, max(totals, default=0) / 4)
    high = [i for i, total in enumerate(totals) if total >= least > 0]
    if not high:
        return ""
    first, last = high[0], min(high[-1] + window, len(sizes)) - 1
    while not sizes[first]:
        first += 1
    while not sizes[last]:
        last -= 1
    while first > 0 and sizes[first - 1]:
        first -= 1
    while last + 1 < len(sizes) and sizes[last + 1]:
        last += 1
    return "\n".join(text for text, _ in inside[first:last + 1])


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text`` (main text) and ``n_chars`` (its code points) to page_id and url.

    Each page is read whole, in the row's own task. Null and empty pages have an
    empty text, repeated rows keep a row each, and other columns are ignored.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(p) for p in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select("page_id", "url", pages[page].alias("html"))
    kinds = dict(rows.dtypes)
    return rows.mapInPandas(run, f"page_id {kinds['page_id']}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(read(spark, folder, "pages"))
