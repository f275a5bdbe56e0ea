"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element gives one line.  Lines of menus, adverts and
other page furniture, and text inside links, weigh nothing.  The weights are summed over
a sliding window of lines: where the sum surges the article begins, where it dives to nothing it pauses,
and the text between is kept.  In pages that mark their article, only its lines have weight.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from sentiloom.llm.arrow_batches import text_slices, texts_of

#: Lines in a window.
WINDOW = 3
#: Characters in a window that make a surge on pages without a marked article.
SURGE = 80

# Comments, elements whose content is no text, and tags with quoted attributes.  What is left open runs to the end of the
# page, as in browsers, so no character is looked at twice.
_ATTRIBUTES = r"""((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|iframe|object|svg|math|textarea|title)\b{_ATTRIBUTES}.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+){_ATTRIBUTES}"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("head nav footer aside form menu dialog button select".split())
ARTICLE = frozenset("article main".split())
#: Elements that the start tag of another closes, unless a list or other section (or a table) was opened inside them.
_CELLS = ("td", "th")
_ROWS = (*_CELLS, "tr", "caption", "colgroup")
_ROW_GROUPS = (*_ROWS, "thead", "tbody", "tfoot")
IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "optgroup": ("option", "optgroup"),
    "td": _CELLS,
    "th": _CELLS,
    "tr": _ROWS,
    "thead": _ROW_GROUPS,
    "tbody": _ROW_GROUPS,
    "tfoot": _ROW_GROUPS,
}
#: Elements in which a list item may still be closed from within.
PASSED = INLINE | frozenset("address dd div dt li optgroup option p".split())
#: Class, id and role words of page furniture.
LABEL_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|respond|repl(?:y|ies)|"
    r"disqus\w*|cookies?|consent|notices?|alerts?|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommend\w*|widget|pagination|pager|copyright|toolbar|skip)"
)
#: Words that may stand beside them: "related-posts" is furniture, "related-work" is not.
LABEL_COMPANIONS = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|footer|form|header|icons?|inner|item|left|links?|list|main|page|"
    r"panel|posts?|primary|right|secondary|section|site|slot|stories|text|thread|top|unit|user|wrap|wrapper|zone|\d+)"
)
LABELS = re.compile(
    rf"(?:^|\s)(?:{LABEL_COMPANIONS}[_-]+)*{LABEL_WORDS}(?:[_-]+(?:{LABEL_WORDS}|{LABEL_COMPANIONS}))*(?=$|\s)", re.IGNORECASE
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: "with-sidebar" says what stands beside an element, not what it is.
BESIDE = re.compile(r"(?:with|has|no|without)[_-]\w+", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)


class PageLines:
    """The lines of a page, each with its weight and the article it stands in."""

    def __init__(self, page: str, labels: bool = True):
        self.labels = labels
        self.lines: list[tuple[str, int, int]] = []
        self.articles = 0
        # Open elements: (name, furniture, number of the article or 0).
        self.stack: list[tuple[str, bool, int]] = [("", False, 0)]
        # Where in the stack the elements of each name are; under "#section", those not in PASSED.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.parts: list[str] = []
        self.linked = self.in_link = 0
        at = 0
        for m in MARKUP.finditer(page):
            if m.start() > at:
                self.text(page[at : m.start()])
            at = m.end()
            if m[4]:
                name = m[4].lower()
                if m[3]:
                    self.close(name)
                else:
                    self.open(name, m[5])
        self.text(page[at:])
        self.end_line()

    def text(self, raw: str) -> None:
        if self.stack[-1][1]:
            return
        text = html.unescape(raw)
        self.parts.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def end_line(self) -> None:
        line = " ".join("".join(self.parts).split())
        if line:
            self.lines.append((line, max(0, len(line) - self.linked), self.stack[-1][2]))
        self.parts, self.linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self.in_link = 1
        if name == "br":
            self.parts.append(" ")
        block = name not in INLINE and name != "br"
        if block:
            self.end_line()
            self.in_link = 0
            if name == "body":
                self.cut(1)
            elif self.stack[-1][0] == "p":
                self.cut(len(self.stack) - 1)
            if name in IMPLIED_ENDS:
                bound = self.innermost("table" if name in _ROW_GROUPS else "#section")
                ended = [at for at in map(self.innermost, IMPLIED_ENDS[name]) if at > bound]
                self.cut(min(ended, default=len(self.stack)))
        if name in VOID:
            return
        _, furniture, article = self.stack[-1]
        labels = " ".join(m[1].strip("\"'") for m in ATTRIBUTE.finditer(attributes)) if "=" in attributes else ""
        labelled = bool(self.labels and labels and LABELS.search(BESIDE.sub("", labels))) or bool(attributes and HIDDEN.search(attributes))
        if name in ARTICLE and not labelled:
            # A wrapper's label, such as "with-sidebar", does not speak for the article in it.
            furniture = any(self.places[n] for n in FURNITURE)
            if not article:
                self.articles += 1
                article = self.articles
        elif name in FURNITURE or (name == "header" and not article):
            furniture = True
        elif labelled and name not in ("html", "body"):
            furniture = True
        if block or furniture != self.stack[-1][1]:
            for group in (name,) if name in PASSED else (name, "#section"):
                self.places[group].append(len(self.stack))
            self.stack.append((name, furniture, article))

    def innermost(self, name: str) -> int:
        """Where in the stack the last opened element of this name is; 0 if there is none."""
        return self.places[name][-1] if self.places[name] else 0

    def cut(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(self.stack) > depth:
            name = self.stack.pop()[0]
            for group in (name,) if name in PASSED else (name, "#section"):
                self.places[group].pop()

    def close(self, name: str) -> None:
        if name == "a":
            self.in_link = 0
        if name not in INLINE:
            self.end_line()
        # An end tag without a start tag is passed over.
        self.cut(self.innermost(name) or len(self.stack))


def text_between(weights: list[int], surge: int) -> list[tuple[int, int]]:
    """Line ranges in which the window sums stay above zero, from the first sum above ``surge`` on.

    Once text has surged, any later line of weight belongs to it, however short.
    """
    total = [0, *accumulate(weights)]
    ranges: list[tuple[int, int]] = []
    inside = False
    for start in range(len(weights)):
        end = min(start + WINDOW, len(weights))
        before, inside = inside, total[end] - total[start] > (0 if ranges else surge)
        if not inside:
            continue
        while not weights[end - 1]:
            end -= 1
        if before:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            while not weights[start]:
                start += 1
            ranges.append((start, end))
    return ranges


def main_text(page: str) -> str:
    """The article's text, its blocks joined by one space; empty if there is none.

    Where labels would make furniture of all text, such as that of a wrapper around the whole page, they are not heeded.
    """
    return _text_of(PageLines(page)) or _text_of(PageLines(page, labels=False))


def _text_of(found: PageLines) -> str:
    by_article: dict[int, int] = {}
    for _, weight, article in found.lines:
        by_article[article] = by_article.get(article, 0) + weight
    marked = {a: w for a, w in by_article.items() if a and w}
    if marked:
        # A marked article is kept whole: link lines and far-apart paragraphs count too.
        best = max(marked, key=marked.get)
        lines = [line for line, _, article in found.lines if article == best]
        ranges = text_between([len(line) for line in lines], 0)
    else:
        lines = [line for line, _, _ in found.lines]
        weights = [weight for _, weight, _ in found.lines]
        ranges = text_between(weights, SURGE) or text_between(weights, 0)
    return " ".join(line for a, b in ranges for line in lines[a:b])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page.

    A null or empty page has the empty text.  Repeated rows give repeated results, an empty table gives none, and other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = pa.array([main_text(page) for page in texts_of(batch, "html")], pa.string())
            columns = [batch.column("page_id"), batch.column("url"), texts]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
