"""Main text of web pages, by classifying their flat text blocks.

A page is cut into blocks at its block elements. Each block is described by its own
word count and link density, those of the blocks before and after it, and by what
the markup around it says. A decision tree, grown from the small labelled table
below, tells the article's blocks from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import read_table

#: Elements that begin and end a block of text.
BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section"
    " select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page.
SKIPPED = set(
    "audio canvas datalist iframe head math noembed noframes noscript object script style svg template textarea title"
    " video".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no part of an article, and words that say so if a class, id or role has no others
#: than these, ``ARTICLE_NAMES`` and ``PART_NAMES``: "page-footer" is a footer, "has-sidebar" is no sidebar.
ASIDE = set("aside button dialog fieldset footer form header menu nav search select".split())
ARTICLE_NAMES = set("article entry post story".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments commentlist complementary"
    " consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login masthead menu menubar modal nav"
    " navbar navigation newsletter notice outbrain pager pagination popup promo promotion recommended related replies"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar topbar widget".split()
)
PART_NAMES = set(
    "area bar block body bottom box btn button buttons column container desktop form global group holder icons id inner item"
    " items left links list main media mobile page panel posts primary reader readers right secondary section site slot"
    " thread title top unit user wrapper zone".split()
)

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'<]|\"[^\"<]*\"|'[^'<]*')*+|[^>]*)>", re.DOTALL
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
WORD_IN_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Blocks labelled by hand. aside, article, heading: 1 if the block stands in an element for something
#: else, in one for an article, or is a heading; words, links: word count and share of linked words of the
#: block before, the block itself and the block after; main: 1 if it is part of the main text.
LABELLED = """\
aside article heading words_before words words_after links_before links links_after main
0 0 1 0 7 50 0 0 0 1
0 0 1 2 9 35 1 0 0 1
0 0 0 7 50 45 0 0 0 1
0 0 0 50 45 4 0 0.1 0 1
0 0 0 45 4 38 0 0 0 1
0 0 0 38 14 20 0 0 0 1
0 0 0 20 28 2 0 0 1 1
0 0 0 2 25 30 1 0.2 0 1
0 0 1 40 3 25 0 0 0 1
0 1 0 6 30 2 0 0 1 1
0 1 0 5 2 1 0 0 1 1
0 1 1 0 6 1 0 0 1 1
0 1 0 9 12 4 0.2 0.1 1 1
0 1 0 14 3 1 0 0.5 1 1
0 0 0 33 6 41 0 0 0.1 1
0 0 0 0 1 1 0 1 1 0
0 0 0 1 2 1 1 1 1 0
0 0 0 2 3 2 0.9 1 1 0
0 0 0 30 4 5 0 1 1 0
0 0 0 5 12 4 1 0.9 1 0
0 0 0 12 40 10 1 0.8 1 0
0 0 0 28 5 2 0 0 1 0
0 0 0 2 4 3 1 0 1 0
0 0 0 3 6 0 1 0.2 0 0
0 0 0 4 2 5 0 0 0 0
0 0 1 5 3 4 1 0 1 0
0 0 0 35 7 0 0.1 0 0 0
0 0 0 0 15 0 0 0 0 1
0 0 0 0 60 0 0 0.1 0 1
0 1 1 0 6 40 0 0 0 1
0 1 0 6 40 55 0 0 0 1
0 1 0 40 2 55 0 0.5 0 1
0 1 0 55 1 0 0 0 0 1
0 1 0 0 1 0 0 0 0 1
0 1 0 1 3 2 0 0 0 1
0 1 1 3 8 70 1 0 0 1
0 1 0 90 12 30 0.1 0.3 0 1
0 1 0 12 60 5 0 0.1 1 1
0 1 0 60 5 6 0 1 1 0
0 1 0 5 6 5 1 1 1 0
0 1 0 6 5 3 1 1 0 0
0 1 0 0 5 0 0 1 0 0
0 1 0 40 35 0 0 0.3 0 1
0 1 0 3 25 4 0 0.4 0 1
0 1 0 0 12 0 0 0.25 0 1
0 1 0 60 18 9 0.2 0.5 0 1
0 1 0 5 4 6 0 0 0 1
0 1 1 0 3 0 0 0 0 1
0 1 0 8 2 3 0 0 0 1
0 1 0 4 5 6 1 1 1 0
0 1 0 9 4 30 0 1 1 0
1 0 0 0 1 1 0 1 1 0
1 0 0 1 1 1 1 1 1 0
1 0 0 1 9 6 1 0 0 0
1 0 0 9 45 30 0 0 0 0
1 0 0 30 120 4 0 0 0 0
1 0 1 4 5 80 0 0 0 0
1 0 0 80 7 0 0 0 0 0
1 0 0 90 60 90 0 0.2 0 0
1 0 1 3 8 90 0 0 0 0
1 0 0 0 90 40 0 0 0 0
1 0 1 40 3 60 0 0 0 0
1 0 0 60 50 0 0 0 0 0
1 0 0 2 2 25 0 0 0 0
1 1 0 10 30 8 0 0 0 0
1 1 0 50 7 60 0 0 0 0
1 1 0 0 80 0 0 0 0 0
1 1 0 70 9 3 0 1 0 0
1 1 0 20 90 90 0 0 0 0
1 1 0 90 6 90 0 0 0 0
"""


class Tree:
    """A binary decision tree grown by the greatest fall in Gini impurity."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.label, self.split = labels.mean() >= 0.5, None
        best = len(labels) * self._gini(labels)
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for bound in (values[1:] + values[:-1]) / 2:
                low = rows[:, column] < bound
                impurity = low.sum() * self._gini(labels[low]) + (~low).sum() * self._gini(labels[~low])
                if impurity < best - 1e-9:
                    best, self.split = impurity, (column, bound)
        if self.split:
            low = rows[:, self.split[0]] < self.split[1]
            self.low, self.high = Tree(rows[low], labels[low]), Tree(rows[~low], labels[~low])

    @staticmethod
    def _gini(labels: np.ndarray) -> float:
        return 2 * labels.mean() * (1 - labels.mean())

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if not self.split:
            return np.full(len(rows), self.label)
        low = rows[:, self.split[0]] < self.split[1]
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out


@lru_cache(maxsize=1)
def block_classifier() -> Tree:
    rows = np.array([line.split() for line in LABELLED.splitlines()[1:]], float)
    return Tree(rows[:, :-1], rows[:, -1] == 1)


def _role(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's markup says that it holds an article, and that it holds something else."""
    names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).split() if attributes else []
    names = [{w.lower() for w in WORD_IN_NAME.findall(name)} for name in names]
    aside = tag in ASIDE or any(map(_names_aside, names)) or bool(attributes) and _is_hidden(attributes)
    return not aside and (tag in ("article", "main") or any(name & ARTICLE_NAMES for name in names)), aside


def _names_aside(words: set[str]) -> bool:
    found = words & ASIDE_NAMES
    if found == {"header"} and words & ARTICLE_NAMES:  # holds the article's title
        return False
    return bool(found) and words <= ASIDE_NAMES | ARTICLE_NAMES | PART_NAMES


def _is_hidden(attributes: str) -> bool:
    """Whether there is an attribute ``hidden``, or a style that hides the element."""
    return bool(HIDDEN_STYLE.search(attributes) or HIDDEN.search(QUOTED.sub("''", attributes)))


def text_blocks(html: str) -> list[tuple[str, int, int, int, int, int]]:
    """(text, words, linked words, in something else, in an article, heading) of each block of the page."""
    blocks, runs, linked, in_link, heading = [], [], [], False, 0
    #: Open block elements: tag, whether in an article, and whether in something else (1: in a form alone).
    stack, n_open = [("", False, 0)], Counter()
    unclosed = set()  # skipped elements without an end tag further on
    last = html.rfind(">") + 1  # no tag ends after this, so no search needs to go beyond

    def close_block() -> None:
        words = "".join(runs).split()
        if words:
            links = sum(len(x.split()) for x in linked)
            _, article, aside = stack[-1]
            blocks.append((" ".join(words), len(words), min(links, len(words)), int(aside > 0), int(article), heading))
        runs.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            runs.append(unescape(text))
            if in_link:
                linked.append(runs[-1])

    at = 0
    while found := TAG.search(html, at, last):
        add(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            if at == last and found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(html)  # a comment without an end
        elif tag in SKIPPED and not closing:
            end = None if tag in unclosed else re.compile(f"</{tag}\\b[^>]*>", re.IGNORECASE).search(html, at, last)
            if not end:
                unclosed.add(tag)
            at = end.end() if end else len(html) if tag in ("script", "style") else at
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            runs.append(" ")
        elif tag in BLOCK:
            close_block()
            heading = int(not closing and tag in ("h1", "h2", "h3", "h4", "h5", "h6"))
            if tag in VOID or tag == "p":
                continue
            if closing:
                while n_open[tag]:
                    ended = stack.pop()[0]
                    n_open[ended] -= 1
                    if ended == tag:
                        break
            else:
                _, article, aside = stack[-1]
                holds, own = _role(tag, attributes) if tag not in ("html", "body") else (False, False)
                if holds and (tag == "main" or tag == "article" and aside == 1):  # a form may enclose the whole page
                    aside = 0
                if tag == "header" and article:
                    own = False
                stack.append((tag, article or holds, max(aside, (1 if tag == "form" else 2) if own else 0)))
                n_open[tag] += 1
    add(html[at:].partition("<!--")[0])
    close_block()
    return blocks


def main_text(html: str) -> str:
    """The main text's blocks in page order, one a line; empty if there are none."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    own = np.array([b[1:] for b in blocks], float)
    words, links = own[:, 0], own[:, 1] / own[:, 0]
    beside = [np.concatenate([[0], x[:-1]]) for x in (words, links)], [np.append(x[1:], 0) for x in (words, links)]
    columns = [*own[:, 2:].T, beside[0][0], words, beside[1][0], beside[0][1], links, beside[1][1]]
    keep = block_classifier().predict(np.stack(columns, axis=1))
    return "\n".join(b[0] for b, k in zip(blocks, keep, strict=True) if k)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The rows without their html, with ``text``, their main text, and ``n_chars``, its code points.

    Character references are decoded and white space within a block is one blank. NULL
    or empty html, and pages without an article, give an empty text. Columns of the
    input named text or n_chars give way to the new ones.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = pa.array([main_text(x or "") for x in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(1), texts], names=["row", "text"])

    rows = pages.select(F.col(f"`{html_col}`").alias("html"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    out = rows.mapInArrow(batches, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return out.select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
