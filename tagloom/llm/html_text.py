"""The main text of web pages, by scoring the containers of their paragraphs.

A page is read into a tree of elements that forgives missing end tags.  Every
text block passes points for its length and commas to the elements around it,
half as many at each step out and the fewer the more of it is links.  The
container with the most points is the article; siblings that score well beside
it are kept too, and so are the headline and lead before it.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option "
    "p pre search section summary table tbody tfoot thead tr ul".split()
)
# Elements that a start tag closes when they are still open, up to the given boundary.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
    "a": ({"a"}, set(BLOCKS)),
}
DROPPED = frozenset(
    "head nav footer aside form button select option svg canvas object audio video map menu dialog template "
    "noscript search script style textarea title iframe noembed noframes xmp".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu".split())
# Words in a class or id that mark page furniture, if all its other words are common ones.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login masthead menu menubar modal nav navbar navigation newsletter notice notices outbrain "
    "pager pagination popup promo promotion related replies respond share sharing shoutbox sidebar signup social "
    "sponsor sponsored subscribe taboola toolbar widget widgets".split()
)
COMMON = frozenset(
    "area bar block body bottom box button buttons container content count fixed form global group icon icons inner item items left link "
    "links list main more news outer page panel popular post posts right section site slot stories text thread title top unit wrap wrapper".split()
)
HEADINGS = frozenset(("h1", "h2", "h3"))
# Points that a paragraph before the article needs to count as its lead.
LEAD_POINTS = 1.5

MARKUP = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|</[^>]*(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element is page furniture; None: only if it is mostly links.

    A name such as ``related-work`` may be that of an article's section, while
    ``related-posts`` is not.
    """
    unsure = False
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            for word in value.split():
                parts = {part.lower() for part in NAME_PARTS.findall(word)}
                if parts & FURNITURE:
                    if parts <= FURNITURE | COMMON:
                        return True
                    unsure = True
        elif name == "role":
            if value.lower() in DROPPED_ROLES:
                return True
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return None if unsure else False


class Page:
    """Elements in page order with their parents, and the text blocks."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends, self.dropped = ["#page"], [0], [0], [False]
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of it in links
        self._unsure: set[int] = set()
        self._open = [0]
        self._counts = Counter()  # open elements by tag
        self._words: list[str] = []
        self._linked = self._links = 0
        self._read(source)

    def _text(self, text: str) -> None:
        if self.dropped[self._open[-1]]:
            return
        self._words.append(html.unescape(text) if "&" in text else text)
        if self._links:
            self._linked += len(text)

    def _flush(self) -> None:
        if self._words:
            text = " ".join("".join(self._words).split())
            if text:
                element = next(e for e in reversed(self._open) if self.tags[e] in BLOCKS or e == 0)
                self.blocks.append((element, text, min(1.0, self._linked / len(text))))
            self._words, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._flush()
            self._close({"p"}, {"#page", "table", "td", "th", "button", "caption", "object", "template"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in ("br", "td", "th", "img"):
            self._text(" ")
        if tag in VOID:
            return
        parent = self._open[-1]
        in_article = self._counts["article"] + self._counts["main"] > 0
        furniture = is_furniture(tag, attributes, in_article)
        if furniture is None:
            self._unsure.add(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(0)
        self.dropped.append(self.dropped[parent] or bool(furniture))
        self._counts[tag] += 1
        self._open.append(len(self.tags) - 1)
        self._links += tag == "a"

    def _close(self, names: set[str], boundary: set[str]) -> None:
        """Close the nearest open element of these names, with all inside it."""
        if not any(self._counts[name] for name in names):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in names:
                if any(self.tags[e] in BLOCKS for e in self._open[depth:]):
                    self._flush()
                for element in self._open[depth:]:
                    self.ends[element] = len(self.tags)
                    self._links -= self.tags[element] == "a"
                    self._counts[self.tags[element]] -= 1
                del self._open[depth:]
                return
            if tag in boundary:
                return

    def _read(self, source: str) -> None:
        at = 0
        while match := MARKUP.search(source, at):
            if match.start() > at:
                self._text(source[at:match.start()])
            at = match.end()
            tag = (match[2] or "").lower()
            if not tag:
                continue
            if match[1]:
                self._close({tag}, set() if tag in BLOCKS else set(BLOCKS))
            elif tag in RAW and not match[3].endswith("/"):
                ending = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(source, at)
                at = ending.end() if ending else len(source)
            else:
                self._start(tag, match[3])
        if at < len(source):
            self._text(source[at:])
        self._flush()
        for element in self._open:
            self.ends[element] = len(self.tags)

    def _drop_links(self) -> None:
        """Drop the elements of unsure names that are mostly links."""
        length, linked = [0.0] * len(self.tags), [0.0] * len(self.tags)
        for element, text, share in self.blocks:
            length[element] += len(text)
            linked[element] += len(text) * share
        for element in range(len(self.tags) - 1, 0, -1):
            length[self.parents[element]] += length[element]
            linked[self.parents[element]] += linked[element]
        for element in range(1, len(self.tags)):
            self.dropped[element] = self.dropped[self.parents[element]] or (
                self.dropped[element] or element in self._unsure and 2 * linked[element] > length[element]
            )
        self.blocks = [block for block in self.blocks if not self.dropped[block[0]]]

    def main_text(self) -> str:
        if self._unsure:
            self._drop_links()
        if not self.blocks:
            return ""
        # Parents come before their children, so one pass from the end adds up.
        own, score = [0.0] * len(self.tags), [0.0] * len(self.tags)
        for element, text, linked in self.blocks:
            points = (1 + text.count(",") + min(len(text) / 100, 10)) * (1 - linked)
            own[element] += points
            score[element if self.tags[element] == "body" else self.parents[element]] += points
        for element in range(len(self.tags) - 1, 0, -1):
            score[self.parents[element]] += score[element] / 2
        best = max(range(len(score)), key=lambda e: (score[e], e))
        # An article split into sections is one article.
        around = best
        while around:
            if self.tags[around] in ("article", "main"):
                best = around
                break
            around = self.parents[around]
        kept = [best]
        if best and self.tags[best] != "body":
            whole = self.tags[best] in ("article", "main")
            kept += [
                e for e in range(1, len(self.tags))
                if self.parents[e] == self.parents[best] and e != best and (
                    score[e] >= max(3.0, 0.2 * score[best])
                    or not whole and e < best and own[e] and (self.tags[e] in HEADINGS or own[e] >= LEAD_POINTS)
                )
            ]
        inside = bytearray(len(self.tags))
        for e in kept:
            inside[e:self.ends[e]] = b"\x01" * (self.ends[e] - e)
        return "\n\n".join(text for element, text, _ in self.blocks if inside[element])


def extract_text(source: str | None) -> str:
    return Page(source).main_text() if source else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    White space inside a block becomes one space; blocks are joined in page
    order by two newlines.  A null or empty page gives an empty text.  Repeated
    rows each get a row; other columns are ignored.
    """

    def rows(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [extract_text(source.as_py()) for source in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"],
                )

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        rows, "page_id BIGINT, url STRING, text STRING"
    )
