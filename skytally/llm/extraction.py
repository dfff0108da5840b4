"""Main text of web pages from the ratios of text and punctuation along tag paths.

The text of a page hangs under paths from its root to its leaves. Paths of articles
hold long text with much punctuation; those of menus, notices and adverts don't. Per
path, both measures are added up, smoothed over neighbouring paths, fused and compared
with a threshold. The part of the page that holds most of the text on the chosen paths is
the article. Parts that are notices, adverts or comments by their names are taken out before.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I,
)
#: Elements that belong to the line around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end where one of the same group begins.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
HOLDERS = frozenset("article body div main section table td html ul ol dl blockquote".split())
#: Elements, and words of class, id or role, that hold no article text.
OTHER_TAGS = frozenset("nav header footer aside form button menu dialog head object".split())
OTHER_NAMES = re.compile(
    r"(?:\A|[\s_-])(?:ad|ads|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|newsletter|subscribe|popup|modal"
    r"|sidebar|side|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|header|masthead|footer|foot|copyright"
    r"|comments?|replies|reply|respond|disqus|discussion|share|sharing|social|related|recommended|login|signup|search"
    r"|complementary|contentinfo)(?:[\s_-]|\d|\Z)", re.I,
)
#: Of those, the ones that bar a whole article element.
OTHER_ARTICLES = re.compile(r"(?:\A|[\s_-])(?:ad|advert\w*|comments?|reply|replies|related|recommended|sponsor\w*|promo\w*|teaser)(?:[\s_-]|\d|\Z)", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ATTRIBUTE = re.compile(r"([^\s\"'=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
HIDING_STYLE = re.compile(r"(?:\A|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
MAY_HIDE = re.compile(r"hidden|none", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")

#: A path is content when its fused measure reaches this share of the mean over all paths.
THRESHOLD = 0.5
#: The article's element holds at least this share of the text on content paths around it.
MOST_TEXT = 0.5
HEADING = re.compile(r"(?:\A|/)h[1-6](?:/|\Z)")


class Block(NamedTuple):
    """A piece of text between block elements: the elements around it, its path of names, and whether an element bars it."""

    nodes: tuple[int, ...]
    path: str
    other: bool
    text: str


def _hidden(attributes: str) -> bool:
    """Whether an element is invisible by its own attributes; `overflow: hidden` and the like only clip what is too long."""
    if not MAY_HIDE.search(attributes):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.strip().lower() == "true" or name == "style" and HIDING_STYLE.search(value):
            return True
    return False


def _barred(tag: str, attributes: str) -> bool:
    """Whether an element's names or style say that it holds no article text."""
    if tag in ("html", "body"):
        return False
    names = OTHER_ARTICLES if tag in ("article", "main") else OTHER_NAMES
    return any(names.search(next(filter(None, m), "")) for m in NAMED.findall(attributes)) or _hidden(attributes)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space run together."""
    stack: list[tuple[str, int, bool]] = []
    blocks: list[Block] = []
    pending: list[str] = []
    serial = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append(Block(tuple(n for _, n, _ in stack), "/".join(t for t, _, _ in stack), any(o for _, _, o in stack), text))

    done = 0
    for token in TOKEN.finditer(page):
        pending.append(page[done : token.start()])
        done = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            if tag in INLINE:
                if stack and stack[-1][0] == tag:
                    flush()
                    stack.pop()
                continue
            flush()
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        other = tag in OTHER_TAGS or bool(token[4]) and _barred(tag, token[4])
        if tag in INLINE:
            if other:
                flush()
                serial += 1
                stack.append((tag, serial, True))
            continue
        flush()
        if tag in EMPTY:
            continue
        ends = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ends:
                del stack[k:]
                break
            if stack[k][0] in HOLDERS:
                break
        serial += 1
        stack.append((tag, serial, other))
    pending.append(page[done:])
    flush()
    return blocks


def content_paths(blocks: list[Block]) -> set[str]:
    """Paths whose text and punctuation, smoothed over their neighbours and fused, reach the threshold."""
    lengths: dict[str, list[int]] = {}
    for b in blocks:
        sums = lengths.setdefault(b.path, [0, 0, 0])
        sums[0] += len(b.text)
        sums[1] += len(PUNCTUATION.findall(b.text))
        sums[2] += 1
    paths = list(lengths)
    raw = [(n / k) * (1 + p) for n, p, k in lengths.values()]
    smooth = [(raw[max(i - 1, 0)] + 2 * x + raw[min(i + 1, len(raw) - 1)]) / 4 for i, x in enumerate(raw)]
    fused = [(x * y) ** 0.5 for x, y in zip(raw, smooth, strict=True)]
    least = THRESHOLD * sum(fused) / max(len(fused), 1)
    return {p for p, x in zip(paths, fused, strict=True) if x >= least}


def content_node(blocks: list[Block]) -> tuple[int, ...]:
    """The element that holds the article, as the elements from the root down to it.

    From the root, the way leads into the child that has most of the text on content paths.
    It ends where no child has most of it, where another child has text on the same paths
    (sections and paragraphs belong together), at an article element, and above a lone
    paragraph with a heading beside it.
    """
    chosen = content_paths(blocks)
    inside, top = blocks, ()
    while True:
        depth = len(top)
        text: dict[int, int] = {}
        for b in inside:
            if b.path in chosen and len(b.nodes) > depth:
                text[b.nodes[depth]] = text.get(b.nodes[depth], 0) + len(b.text)
        best = max(text, key=lambda n: text[n], default=None)
        if best is None or text[best] < MOST_TEXT * sum(len(b.text) for b in inside if b.path in chosen):
            return top
        below = [b for b in inside if len(b.nodes) > depth and b.nodes[depth] == best]
        paths = {b.path for b in below} & chosen
        if sum(b.path in paths for b in inside) > sum(b.path in paths for b in below):
            return top
        if len(below) == 1 and any(HEADING.search(b.path) for b in inside):
            return top
        inside, top = below, (*top, best)
        if below[0].path.split("/", depth + 1)[depth] == "article":
            return top


def main_text(page: str | None) -> str:
    """The article of a page: all its blocks in order, joined by one space; empty for a null or empty page."""
    blocks = [b for b in blocks_of(page or "") if not b.other]
    top = content_node(blocks)
    return " ".join(b.text for b in blocks if b.nodes[: len(top)] == top)


def extracted_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """The other columns of `pages`, then text (empty if none) and n_chars.

    Columns of `pages` that are called text or n_chars are replaced. An empty table gives an empty one.
    """
    kept = [f for f in pages.schema if f.name.lower() not in (page.lower(), "text", "n_chars")]
    # Names of our own on the way: Python stages don't take column names with dots.
    names = [f"c{k}" for k in range(len(kept))]
    schema = ", ".join([*(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, kept, strict=True)), "text string", "n_chars long"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*names, "text", "n_chars"]
            )

    rows = pages.select(*(F.col(f"`{f.name}`").alias(n) for n, f in zip(names, kept, strict=True)), F.col(page).alias("page"))
    return rows.mapInArrow(extract, schema).toDF(*(f.name for f in kept), "text", "n_chars")
