"""Main text of web pages from flat text blocks.

The markup is cut into blocks at block-level tags. A decision tree, trained on a small labelled
table, decides for each block from its words and link density, those of its neighbours, and
whether an element around it is an article or is named as page furniture.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.boosting import Tree, binned, cut_points, fit_tree
from tarmac.llm.tables import column, read_table, ship

#: Elements whose content is no text of the page, up to their end tag. Without one, code runs to the end of the page, the rest is empty.
CODE, SILENT = "script|style", "noscript|template|svg|math|iframe|object|canvas|textarea|title"
#: Controls, whose text is none of the page's. They hold no blocks, so the next one ends them if their end tag is missing.
CONTROLS, OPTIONS = frozenset(["button", "select"]), frozenset(["option", "optgroup"])
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset("nav footer aside form dialog menu".split())
ARTICLE_TAGS = frozenset("article main".split())
FURNITURE_NAMES = re.compile(
    r"(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer"
    r"|sidebar|side|aside|related|recommended|share|sharing|social|comments?|replies|respond|disqus|cookies?|consent|notice|alert|popup|modal"
    r"|newsletter|subscribe|signup|login|search|form|widget|pagination|pager|complementary|contentinfo)", re.I)
#: Names with such a part tell how an element is laid out, as in has-sidebar, not what it is.
LAYOUT_NAMES = frozenset("has have no not with without hide show layout content".split())
#: What an article is called when it is a reader's comment.
COMMENT_NAMES = re.compile(r"(?:comment|reply)(?:[_-](?:body|item|\d+))?", re.I)
_REST = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
#: ``end``, ``name`` and ``rest`` (attributes) of a tag; comments, declarations and silent elements match without a name.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<(?:svg|math)(?=[\s/>]){_REST}(?<=/)>|<({CODE})(?=[\s/>]){_REST}>.*?(?:</\1\s*>|$)"
    rf"|<({SILENT})(?=[\s/>]){_REST}>(?:.*?</\2\s*>)?|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>{_REST})>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Labelled blocks: words, link density, the same of the block before and after, inside an article, inside furniture; is it main text?
LABELLED_BLOCKS = [
    (120, .00, 90, .00, 80, .00, 1, 0, 1), (60, .02, 12, .00, 75, .01, 1, 0, 1), (8, .00, 0, .00, 70, .00, 1, 0, 1),
    (1, .00, 40, .00, 55, .00, 1, 0, 1), (3, .00, 2, .00, 60, .00, 1, 0, 1), (25, .30, 40, .05, 35, .00, 1, 0, 1),
    (2, .00, 1, 1.0, 1, .00, 1, 0, 1), (40, .00, 7, .00, 0, .00, 1, 0, 1), (5, 1.0, 60, .00, 50, .00, 1, 0, 1),
    (14, .00, 30, .10, 6, .00, 1, 0, 1), (200, .05, 9, .00, 10, .20, 1, 0, 1), (1, .00, 0, .00, 0, .00, 1, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (2, 1.0, 0, .00, 2, 1.0, 0, 1, 0), (8, .00, 1, 1.0, 9, .00, 0, 1, 0),
    (9, .00, 80, .00, 0, .00, 0, 1, 0), (45, .00, 8, .00, 6, .50, 0, 1, 0), (30, .10, 3, .00, 25, .00, 0, 1, 0),
    (70, .00, 60, .00, 50, .00, 0, 1, 0), (12, .40, 4, 1.0, 7, .00, 0, 1, 0), (3, .00, 5, .00, 4, .00, 0, 1, 0),
    (40, .00, 90, .00, 35, .00, 1, 1, 0), (6, .00, 70, .00, 40, .00, 1, 1, 0), (4, 1.0, 55, .00, 3, 1.0, 1, 1, 0),
    (15, .00, 20, .00, 18, .00, 1, 1, 0), (1, 1.0, 90, .00, 60, .00, 1, 1, 0), (100, .00, 30, .00, 20, .00, 1, 1, 0),
    (90, .00, 60, .00, 70, .00, 0, 0, 1), (35, .05, 50, .00, 2, .80, 0, 0, 1), (22, .00, 6, .00, 40, .00, 0, 0, 1),
    (7, .00, 1, 1.0, 60, .00, 0, 0, 1), (5, .00, 45, .00, 50, .00, 0, 0, 1), (28, .10, 30, .00, 25, .00, 0, 0, 1),
    (1, 1.0, 2, 1.0, 1, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 40, .00, 0, 0, 0), (12, .90, 3, 1.0, 4, 1.0, 0, 0, 0),
    (4, .00, 2, 1.0, 3, 1.0, 0, 0, 0), (6, .50, 5, .80, 0, .00, 0, 0, 0), (3, 1.0, 60, .00, 2, 1.0, 0, 0, 0),
    (20, .70, 8, .90, 10, .60, 0, 0, 0), (5, .00, 3, .00, 4, 1.0, 0, 0, 0), (30, .00, 0, .00, 0, .00, 0, 0, 1),
    (80, .00, 70, .00, 4, 1.0, 0, 0, 1), (60, .00, 0, .00, 5, 1.0, 0, 0, 1), (45, .05, 3, 1.0, 2, 1.0, 0, 0, 1),
    (25, .00, 40, .00, 1, 1.0, 0, 0, 1), (30, .00, 1, 1.0, 1, 1.0, 0, 0, 1), (18, .00, 30, .00, 3, 1.0, 0, 0, 1),
    (150, .02, 2, 1.0, 6, 1.0, 0, 0, 1), (20, .10, 60, .00, 5, 1.0, 0, 0, 1), (3, .00, 2, 1.0, 1, 1.0, 0, 0, 0),
    (5, 1.0, 60, .00, 1, 1.0, 0, 0, 0), (6, 1.0, 80, .00, 0, .00, 0, 0, 0), (4, 1.0, 99, .00, 70, .00, 0, 0, 0),
    (60, .00, 50, .00, 5, 1.0, 1, 0, 1), (5, 1.0, 60, .00, 0, .00, 1, 0, 1), (40, .00, 4, 1.0, 3, 1.0, 1, 0, 1),
    (7, .00, 50, .00, 4, 1.0, 1, 0, 1), (90, .00, 60, .00, 3, 1.0, 0, 1, 0), (50, .00, 2, 1.0, 2, 1.0, 1, 1, 0),
    (3, .00, 1, 1.0, 8, .15, 1, 0, 1), (4, .00, 2, 1.0, 60, .00, 1, 0, 1), (3, .00, 3, 1.0, 4, 1.0, 1, 0, 1),
    (1, .00, 2, 1.0, 2, 1.0, 1, 0, 1), (2, 1.0, 1, 1.0, 3, 1.0, 1, 0, 1), (8, .60, 5, 1.0, 0, .00, 1, 0, 1),
]


def train_blocks() -> tuple[list[np.ndarray], Tree]:
    """The cut points and the decision tree learned from the labelled blocks."""
    rows = np.array(LABELLED_BLOCKS, float)
    cuts = cut_points(rows[:, :-1], 32)
    return cuts, fit_tree(binned(rows[:, :-1], cuts), 0.5 - rows[:, -1], np.ones(len(rows)), depth=6, min_rows=1, ridge=1e-6)


def named_furniture(tag: str, names: str) -> bool:
    """Whether an element's class, id and role name it as page furniture.

    A name counts as a whole. Its first part (``cookie-notice``) and its last (``site-footer``)
    count unless a part speaks of the layout or the element is also called content or main.
    Articles are only furniture when they are comments.
    """
    words = names.lower().split()
    if tag in ARTICLE_TAGS:
        return any(map(COMMENT_NAMES.fullmatch, words))
    if any(map(FURNITURE_NAMES.fullmatch, words)):
        return True
    parts = [re.split("[_-]+", word.strip("_-")) for word in words if word not in ("content", "main")]
    return len(parts) == len(words) and any(
        (FURNITURE_NAMES.fullmatch(p[0]) or FURNITURE_NAMES.fullmatch(p[-1])) and LAYOUT_NAMES.isdisjoint(p) for p in parts)


def page_article(elements: list[tuple[str, int, bool]], words: list[tuple[int, float]]) -> int:
    """The place of the article or main element with the most words of its own; 0 if more stand outside of all.

    Comments and what is in furniture by its tag do not count, nor does named furniture outside of articles.
    """
    article, aside, named = [0], [False], [False]
    for i, (tag, around, name) in enumerate(elements[1:], 1):
        article.append(i if tag in ARTICLE_TAGS else article[around])
        aside.append(aside[around] or tag in FURNITURE_TAGS or name and tag in ARTICLE_TAGS)
        named.append(named[around] or name or tag == "header")
    own = [0.0] * len(elements)
    for place, n in words:
        if not aside[place] and (article[place] or not named[place]):
            own[article[place]] += n
    return max(range(len(own)), key=own.__getitem__)


def without_page_forms(elements: list[tuple[str, int, bool]], words: list[tuple[int, float]]) -> list[tuple[str, int, bool]]:
    """The elements, where a form around most of the page's words is a plain one."""
    inside = [0.0] * len(elements)
    for place, n in words:
        inside[place] += n
    for i in range(len(elements) - 1, 0, -1):
        inside[elements[i][1]] += inside[i]
    return [("div", around, False) if tag == "form" and 2 * n > inside[0] else (tag, around, named)
            for (tag, around, named), n in zip(elements, inside, strict=True)]


def element_flags(elements: list[tuple[str, int, bool]], article_at: int) -> list[tuple[bool, bool]]:
    """(inside an article, inside furniture) of each element; what holds the page's article is no furniture by name."""
    holders = set()
    while article_at:
        holders.add(article_at)
        article_at = elements[article_at][1]
    flags = [(False, False)]
    for i, (tag, around, named) in enumerate(elements[1:], 1):
        article, furniture = flags[around]
        if tag in FURNITURE_TAGS or tag == "header" and not article or named and i not in holders:
            furniture = True
        elif tag in ARTICLE_TAGS and not furniture:
            article = True
        flags.append((article, furniture))
    return flags


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """(text, words, link density, inside an article, inside furniture) of each block in page order."""
    elements: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, place of the element around it, named as furniture
    open_tags: list[int] = []  # places in elements
    blocks, parts, linked, links, control = [], [], 0, 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(1.0, linked / words), open_tags[-1] if open_tags else 0))
        parts.clear()
        linked = 0

    at = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at and not control:
            text = html.unescape(page[at:mark.start()])
            parts.append(text)
            linked += len(text.split()) if links else 0
        at = mark.end()
        if mark["name"] is None:
            continue
        name = mark["name"].lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            links = max(0, links + (-1 if mark["end"] else 1))
        if name in CONTROLS:
            parts.append(" ")
            control = not mark["end"]
        if name in INLINE or name in CONTROLS or control and name in OPTIONS:
            continue
        control = False
        end_block()
        if name in VOID:
            continue
        if mark["end"]:
            for i in range(len(open_tags) - 1, -1, -1):
                if elements[open_tags[i]][0] == name:
                    del open_tags[i:]
                    break
            continue
        links = 0
        if name == "p" and open_tags and elements[open_tags[-1]][0] == "p":
            open_tags.pop()
        names = " ".join("".join(x) for x in NAMES.findall(mark["rest"])) if "=" in mark["rest"] else ""
        elements.append((name, open_tags[-1] if open_tags else 0, name not in ("html", "body") and named_furniture(name, names)))
        open_tags.append(len(elements) - 1)
    if at < len(page) and not control:
        parts.append(html.unescape(page[at:]))
    end_block()
    words = [(place, n * (1 - density)) for _, n, density, place in blocks]
    elements = without_page_forms(elements, words)
    inside = element_flags(elements, page_article(elements, words))
    return [(text, n, density, *inside[place]) for text, n, density, place in blocks]


def main_text(page: str | None, model: tuple[list[np.ndarray], Tree]) -> str:
    """The blocks of main text by the trained tree, joined by blank lines; empty if there are none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    own = np.array([b[1:3] for b in blocks], float)
    around = np.pad(own, ((1, 1), (0, 0)))
    inside = np.array([b[3:] for b in blocks], float)
    cuts, tree = model
    chosen = tree.predict(binned(np.hstack([own, around[:-2], around[2:], inside]), cuts)) > 0
    return "\n\n".join(b[0] for b, keep in zip(blocks, chosen.tolist(), strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: page_id, url, text, n_chars. Null and empty pages, and pages without main text, give an empty text."""
    rows = pages.select(column(pages, id_col).alias("page_id"), column(pages, url_col).alias("url"), column(pages, html_col).alias("html"))
    model = train_blocks()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


ship(sys.modules[__name__])
