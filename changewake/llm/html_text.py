"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, and blank lines in place of layout and
boilerplate. A sliding window sums the line lengths to measure density. A dense span is a run of
non-zero window sums whose peak reaches a threshold, and these spans form the main text. Notices and
comments can be as dense as an article, so if one container holds a headline and most of the dense
text, spans outside that container are discarded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.llm.frames import use_small_arrow_batches

# HTML tags, grouped by how they affect line extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    """address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary
    tbody td tfoot th thead tr ul""".split()
)
_LAYOUT_TAGS = set(
    "article aside body center div footer form header main nav section table".split()
)
_CONTAINER_TAGS = {"center", "div", "table", "td"}
_INVISIBLE_TAGS = set(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_SIBLING_CLOSED_TAGS = set("dd dt li td th tr".split())
# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)
# Words indicating that a class name describes the surrounding layout, as in "has-sidebar".
_QUALIFIERS = {"has", "no", "with", "without"}
# Class name prefixes that blogs use for article topics, as in "tag-social".
_TOPIC_PREFIXES = ("category-", "tag-")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_TAG_PATTERN = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# A higher priority is a stronger signal that the element holds the main content.
_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}


def extract_text(pages: DataFrame, window: int = 3, threshold: int = 86) -> DataFrame:
    """Replace the `html` column with `text`, the page's main text with blank lines between blocks.

    `threshold` is the minimum text length within `window` lines for a span to count as dense; if no
    span reaches it, the densest spans are used. Long or malformed pages are parsed in full, and null
    or empty pages produce empty text. Each input row produces one output row. Other columns are
    preserved, but an existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(html.as_py() or "", window, threshold)
            for html in documents
        ]
        return pa.array(texts, pa.string())

    use_small_arrow_batches(pages.sparkSession)
    return pages.withColumn("text", extract("html")).drop("html")


def extract_main_text(html: str, window: int = 3, threshold: int = 86) -> str:
    page = _MarkupStripper(window).strip(html)
    if not page.declares_content and page.lengths.sum() < threshold:
        # Some pages wrap nearly everything, including the article, in a form or a "sidebar-layout".
        unwrapped_page = _MarkupStripper(window, unwrap=True).strip(html)
        page = max(page, unwrapped_page, key=lambda candidate: candidate.lengths.sum())
    dense_lengths = np.zeros_like(page.lengths)
    for span in find_dense_spans(page.lengths, window, threshold):
        dense_lengths[span] = page.lengths[span]
    container = _find_main_container(
        dense_lengths, [] if page.declares_content else page.headed_boxes
    )
    return "\n\n".join(page.lines[i] for i in container if dense_lengths[i])


def find_dense_spans(
    lengths: np.ndarray, window: int, threshold: int
) -> Iterator[slice]:
    """Yield a slice of lines for each run of non-zero window sums that reaches `threshold`.

    The threshold is capped at the largest window sum.
    """
    if not lengths.any():
        return
    window_sums = np.convolve(lengths, np.ones(window, np.int64))
    effective_threshold = min(threshold, window_sums.max())
    boundaries = np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
    for start, stop in boundaries.reshape(-1, 2):
        if window_sums[start:stop].max() >= effective_threshold:
            yield slice(start, stop)


def _find_main_container(lengths: np.ndarray, containers: list[range]) -> range:
    """Return the first container holding over half of the text, or all lines if none does."""
    offsets = np.r_[0, np.cumsum(lengths)]
    matches = (
        span
        for span in containers
        if 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]
    )
    return next(matches, range(len(lengths)))


class _Page(NamedTuple):
    """A page without markup. `headed_boxes` holds the line ranges of containers enclosing an `h1`."""

    lines: list[str]
    lengths: np.ndarray
    declares_content: bool
    headed_boxes: list[range]


class _Element(NamedTuple):
    """An open element's state, including inherited state. `claim` is its content priority."""

    tag: str = ""
    hidden: bool = False
    link: bool = False
    claim: int = 0
    first_line: int = 0


class _MarkupStripper(HTMLParser):
    """Converts HTML to lines of text, removing boilerplate and lines that are mostly links."""

    def __init__(self, window: int, unwrap: bool = False):
        super().__init__(convert_charrefs=True)
        self._unwrap = unwrap
        self._window = window
        self._open = [_Element()]
        self._open_tags = Counter()
        self._lines: list[tuple[str, int]] = []
        self._blanks = 0
        self._words: list[str] = []
        self._linked = 0
        self._last_headline = -1
        self._headed_boxes: list[range] = []

    def strip(self, html: str) -> _Page:
        """Parse `html` into lines. If the page declares its main content, blank all other lines."""
        self.feed(
            _LONG_CHAR_REF_PATTERN.sub(r"&#\1", _TRUNCATED_TAG_PATTERN.sub("", html))
        )
        self.close()
        self._end_line()
        max_priority = max(
            (priority for text, priority in self._lines if text), default=0
        )
        lines = [
            text if priority == max_priority else "" for text, priority in self._lines
        ]
        lengths = np.array([len(line) for line in lines], np.int64)
        return _Page(lines, lengths, max_priority > 0, self._headed_boxes)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self._close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close(tag)
            self._end_block(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        tag_priority = _CONTENT_TAG_PRIORITY.get(tag) or _CONTENT_TAG_PRIORITY.get(
            attributes.get("role"), 0
        )
        is_hidden = parent.hidden or _is_boilerplate(tag, attributes, parent.claim)
        if self._unwrap and tag_priority > parent.claim:
            is_hidden = False
        in_link = parent.link or (tag == "a" and "href" in attributes)
        priority = max(parent.claim, tag_priority)
        self._open.append(_Element(tag, is_hidden, in_link, priority, len(self._lines)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_block(tag)
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._words.append(data)
            self._linked += len(data.strip()) if self._open[-1].link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers treat `<![...>` as a comment; the base class raises on unknown sections.
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            if self._open[-1].claim != self._open[-2].claim:
                self._end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if (
                element.tag in _CONTAINER_TAGS
                and element.first_line <= self._last_headline
            ):
                self._end_line()
                self._headed_boxes.append(range(element.first_line, len(self._lines)))

    def _end_block(self, tag: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self._end_line()
        # Cap blank lines inside declared content so that layout, such as an ad, cannot split a span.
        if tag in _LAYOUT_TAGS and (
            not self._open[-1].claim or self._blanks < self._window - 1
        ):
            self._lines.append(("", 0))
            self._blanks += 1

    def _end_line(self) -> None:
        text = " ".join("".join(self._words).split())
        priority = self._open[-1].claim
        if text and (
            priority == _CONTENT_TAG_PRIORITY["article"]
            or 2 * self._linked <= len(text)
        ):
            if self._open_tags["h1"]:
                self._last_headline = len(self._lines)
            self._lines.append((text, priority))
            self._blanks = 0
        self._words, self._linked = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str], parent_priority: int) -> bool:
    if tag in ("html", "body", "main"):
        return False
    style = attributes.get("style", "").replace(" ", "").lower()
    if tag in _INVISIBLE_TAGS or "hidden" in attributes or "display:none" in style:
        return True
    markers = ({tag} & _BOILERPLATE_TAGS) | (
        {attributes.get("role")} & _BOILERPLATE_ROLES
    )
    # Ignore heading ids, which repeat the heading text rather than describe the element's purpose.
    element_id = "" if tag in _HEADING_TAGS else attributes.get("id", "")
    for name in f"{attributes.get('class', '')} {element_id}".split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        is_topic = tag == "article" and name.startswith(_TOPIC_PREFIXES)
        if not words & _QUALIFIERS and not is_topic:
            markers |= words & _BOILERPLATE_WORDS
    # A header inside an article holds the title, so it is not boilerplate.
    return bool(
        markers - {"header"}
        if parent_priority == _CONTENT_TAG_PRIORITY["article"]
        else markers
    )
