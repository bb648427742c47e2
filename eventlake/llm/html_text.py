"""Main text of web pages by text-to-tag ratio.

The events of the standard library's HTML parser are cut into lines, one for each
block of text. A line's ratio is its length over the tags seen since the line before.
The ratios are smoothed with a Gaussian window and split at one standard deviation;
the lines above it locate the content region: the article or main element around most of
their text or, without one, the part of the page from the first element with a good share
of them to the last. All lines of the region are kept, but for elements that are never
part of an article's text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read, slices

# Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
# Elements that hold other blocks; the content region is one of them.
CONTAINERS = frozenset("article body div main section table td".split())
# Elements that a new one of their kind, or any block for p, closes by itself.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of the article.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object script search select "
    "style svg template textarea title video".split()
)
# Classes, ids and roles of menus, adverts, notices, comments and the like. They count as a
# whole: a class such as comments-open says something about the page, not about the element.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements ad-banner ad-container ad-slot adsbygoogle banner breadcrumb breadcrumbs "
    "comment comments comment-form comment-list comments-area comments-section complementary consent contentinfo cookie cookies "
    "cookie-banner cookie-consent cookie-notice disqus disqus_thread footer header main-menu main-nav masthead menu modal nav navbar "
    "navigation newsletter newsletter-signup notice notices page-footer page-header pager pagination popup promo promoted promotion "
    "related related-articles related-posts reply replies respond search search-form share share-buttons sharing sidebar side-bar "
    "site-footer site-header site-nav skip-link social social-links social-share sponsor sponsored subscribe toolbar widget widgets".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOTHING: frozenset[str] = frozenset()

# Gaussian window over seven lines.
WINDOW = np.exp(-0.5 * np.arange(-3, 4) ** 2)
WINDOW /= WINDOW.sum()

# Share of the dense text that makes an element of a page without an article element a part of the content.
LEAST_SHARE = 0.15


def _named_as_dropped(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is hidden or named as no part of the article."""
    for name, value in attrs:
        if name in ("hidden", "aria-hidden") and value != "false":
            return True
        if name in ("class", "id", "role") and value and not DROPPED_NAMES.isdisjoint(value.lower().split()):
            return True
    return False


@dataclass
class _Container:
    tag: str
    parent: int
    named: bool = False  # as a menu, an advert or the like
    has_article: bool = False


@dataclass
class _Line:
    text: str
    tags: int  # since the line before
    inside: int
    block: str  # innermost block element that began before the text, empty after one has ended


class _Lines(HTMLParser):
    """Collects the lines of a page outside elements that never hold an article's text.

    Only containers and what lies in dropped elements are kept on the stack of open
    elements, each with the tags that bring text back inside it: None if text is kept,
    headings and paragraphs in the header of an article, an article in a form.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.containers = [_Container("html", -1)]
        self._open: list[tuple[str, int, frozenset[str] | None]] = [("html", 0, None)]
        self._pieces: list[str] = []
        self._tags, self._articles, self._block = 0, 0, ""

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            self.lines.append(_Line(text, self._tags, self._open[-1][1], self._block))
            self._tags = 0

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return

    def _close_implied(self, tag: str) -> None:
        """Close the element that a new one ends without an end tag, also from inside an open inline element."""
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0]
            if name == tag and tag in SELF_CLOSING or name == "p" and tag in BLOCKS:
                del self._open[i:]
                return
            if name in BLOCKS:
                return

    def _restoring(self, tag: str) -> frozenset[str] | None:
        around = self._open[-1][2]
        if around is not None:
            return None if tag in around else NOTHING if tag in DROPPED else around
        if tag == "header" and any(name == "article" for name, _, _ in self._open):
            return HEADINGS | {"p"}
        if tag == "form":
            return frozenset(("article", "main"))
        return NOTHING if tag in DROPPED else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag == "br":
            self._pieces.append(" ")
        self._tags += 1
        if tag in VOID:
            return
        if tag == "body":
            self._close("head")
        self._close_implied(tag)
        self._block = tag if tag in BLOCKS else self._block
        restoring = self._restoring(tag)
        inside = self._open[-1][1]
        named = tag not in ("html", "body") and bool(attrs) and _named_as_dropped(attrs)
        if tag in CONTAINERS or named:
            self.containers.append(_Container(tag, inside, named))
            inside = len(self.containers) - 1
        # Later article elements may be comments or teasers.
        if tag in ("main", "h1") or tag == "article" and not self._articles:
            around = inside if tag == "h1" else self.containers[inside].parent
            while around > 0 and not self.containers[around].has_article:
                self.containers[around].has_article = True
                around = self.containers[around].parent
        self._articles += tag == "article"
        if tag in CONTAINERS or named or restoring is not None or self._open[-1][2] is not None:
            self._open.append((tag, inside, restoring))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
            self._block = ""
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1][2] is None:
            self._pieces.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _dense_lines(lines: list[_Line]) -> np.ndarray:
    """Whether each line's smoothed text-to-tag ratio is at least one standard deviation."""
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), WINDOW, "valid")
    return (smooth >= smooth.std()) & (ratios >= smooth.std())


def _within(containers: list[_Container], chosen: Callable[[int], bool]) -> list[bool]:
    """Whether each container is a chosen one or lies in one; parents come before their children."""
    within: list[bool] = []
    for i, container in enumerate(containers):
        within.append(chosen(i) or container.parent >= 0 and within[container.parent])
    return within


def _without_named(parser: _Lines) -> list[_Line]:
    """The lines outside elements named as no part of the article.

    An element keeps its text, whatever its name, if the article lies in it or if there is
    no text without it.
    """
    containers = parser.containers
    dropped = _within(containers, lambda i: containers[i].named and not containers[i].has_article)
    return [line for line in parser.lines if not dropped[line.inside]] or parser.lines


def _content(lines: list[_Line], containers: list[_Container]) -> list[_Line]:
    """The lines of the content region."""
    dense = _dense_lines(lines)
    weight = [0] * len(containers)
    for line, is_dense in zip(lines, dense, strict=True):
        weight[line.inside] += len(line.text) * bool(is_dense)
    for i in range(len(containers) - 1, 0, -1):
        weight[containers[i].parent] += weight[i]
    region = max((i for i, w in enumerate(weight) if 2 * w > weight[0]), default=0)
    around = region
    while around > 0 and containers[around].tag not in ("article", "main"):
        around = containers[around].parent
    if around > 0:
        inside = _within(containers, lambda i: i == around)
        return [line for line in lines if inside[line.inside]]

    # Up to the element of which no child holds nearly all of the text.
    while region > 0 and weight[region] < (1 - LEAST_SHARE) * weight[0]:
        region = containers[region].parent
    inside = _within(containers, lambda i: i == region)
    lines, dense = zip(*((line, d) for line, d in zip(lines, dense, strict=True) if inside[line.inside]), strict=True)

    def counts(line: _Line, is_dense: bool) -> bool:
        part = line.inside
        while part != region and containers[part].parent != region:
            part = containers[part].parent
        if part == region:
            return bool(is_dense) or line.block == "p" or line.block in HEADINGS
        return line.block == "h1" or weight[part] >= LEAST_SHARE * weight[0] > 0

    content = [i for i, (line, is_dense) in enumerate(zip(lines, dense, strict=True)) if counts(line, is_dense)]
    return list(lines[content[0] : content[-1] + 1]) if content else list(lines)


def main_text(html: str | None) -> str:
    """The blocks of a page's content region, separated by a blank line; empty if there is no text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = _without_named(parser)
    return "\n\n".join(line.text for line in _content(lines, parser.containers)) if lines else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of pages: page_id, url, text, n_chars.

    ``text`` holds the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, markup and comments. Character references are decoded and white space
    inside a block becomes one space. A NULL or empty page, or one without text, gives the
    empty text. Repeated rows are kept. Other columns of pages are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [main_text(html) for html in part.column(2).to_pylist()]
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")]
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(read(spark, tables, "pages"))
