"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text at its block elements. The first pass decides
blocks on their own: those in menus, notices and the like are out, blocks
mostly made of links are out, long blocks with enough stop words are in. The
second pass lets undecided blocks (short ones, or long ones without stop words,
such as tables) inherit the label of the nearest decided block.

Class names and ids only hint at what an element holds: a "sidebar-wrap" may
hold the whole article. Prose under such a name overrules it when it outweighs
the page's other prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.quality_rules import STOP_WORDS

LONG_BLOCK = 10
STOP_WORD_SHARE = 0.1
LINK_SHARE = 0.5

# Elements that are never read, those that hold no main text, those that hold it, and those that end a block.
UNREAD = frozenset("script style title noscript template textarea select button iframe svg object canvas".split())
ASIDE = frozenset("nav aside form footer dialog menu".split())
MAIN = frozenset("article main".split())
CONTAINERS = UNREAD | ASIDE | MAIN | frozenset("header section div ul ol dl table figure blockquote body".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre hr address caption figcaption details summary".split())
VOID = frozenset("hr br img input meta link".split())

# Words in the class, id or role of an element that mostly holds no main text.
ASIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments commentlist complementary
    consent contentinfo cookie cookies disqus footer login menu nav navbar navigation newsletter notice pagination popup
    promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
""".split())
# Those of elements that hold prose by nature, so that prose alone does not overrule them, and the words that do.
PROSE_WORDS = frozenset("comment comments commentlist consent cookie cookies disqus newsletter notice replies respond".split())
PROSE_PAGE = 100
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    linked: int
    aside: bool
    main: int
    hint: str


def _is_aside(tag: str, attrs: dict[str, str | None], in_main: bool) -> bool:
    if tag in ASIDE or tag in UNREAD or (tag == "header" and not in_main) or "hidden" in attrs:
        return True
    if attrs.get("aria-hidden") == "true":
        return True
    return tag not in ("body", "main") and bool(_aside_name(attrs.get("role")))


def _aside_name(names: str | None) -> str:
    """The first name that has a word of elements without main text, or nothing."""
    for name in (names or "").split():
        p = _parts(name)
        # "has-sidebar" or "no-comments" describe what stands beside or is missing.
        if p and not ASIDE_WORDS.isdisjoint(p) and p[0] not in ("has", "no", "with", "without"):
            return name
    return ""


def _parts(name: str) -> list[str]:
    return [p.lower() for p in PART.findall(name)]


class _Page(HTMLParser):
    """Collects the blocks of a page; forgives unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, str]] = []
        self.mains = 0
        self.in_link = False
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                around = (element for element in reversed(self.open) if element[0] not in UNREAD)
                _, aside, main, hint = next(around, ("", False, 0, ""))
                self.blocks.append(Block(text, self.linked, aside, main, hint))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if tag not in UNREAD:  # these may stand in the middle of a sentence
                self.end_block()
                self.in_link = False
            if tag in CONTAINERS:
                _, aside, main, hint = self.open[-1] if self.open else ("", False, 0, "")
                named = dict(attrs)
                if tag not in MAIN and tag != "body":
                    hint = _aside_name(f"{named.get('class') or ''} {named.get('id') or ''}") or hint
                if tag in MAIN and not main:
                    self.mains += 1
                    main = self.mains
                self.open.append((tag, aside or _is_aside(tag, named, main > 0), main, hint))
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "td", "th", "img"):
            self.parts.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "iframe", "object", "canvas"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            if tag not in UNREAD:
                self.end_block()
            if tag in CONTAINERS:
                at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
                if at is not None:
                    del self.open[at:]
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] in UNREAD:
            return
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data)


def _decide(block: Block) -> bool | None:
    """True for main text, False for the rest, None where the block alone does not tell."""
    if block.linked > LINK_SHARE * len(block.text):
        return False
    words = block.text.split()
    if len(words) < LONG_BLOCK:
        return None
    stops = sum(w.strip(".,;:!?\"'()").lower() in _STOPS for w in words)
    return True if stops >= STOP_WORD_SHARE * len(words) else None


_STOPS = frozenset(STOP_WORDS)


def _inherit(labels: list[bool | None]) -> list[bool]:
    """Undecided labels from the nearest decided ones; at equal distance, or with none at all, the text stays."""
    n, before, after = len(labels), [(0, True)] * len(labels), [(0, True)] * len(labels)
    for order, side in ((range(n), before), (range(n - 1, -1, -1), after)):
        last: tuple[float, bool] = (float("inf"), True)
        for i in order:
            last = (0, labels[i]) if labels[i] is not None else (last[0] + 1, last[1])
            side[i] = last
    return [b[1] if b[0] < a[0] else a[1] if a[0] < b[0] else a[1] or b[1] for b, a in zip(before, after, strict=True)]


def _believed(blocks: list[Block]) -> set[str]:
    """The hints that stand, as the prose under them does not outweigh the rest of the page."""
    prose = Counter({b.hint: 0 for b in blocks})
    for b in blocks:
        if _decide(b):
            prose[b.hint] += len(b.text.split())
    by_nature = {h for h in prose if not PROSE_WORDS.isdisjoint(_parts(h))}
    fullest = max((n for h, n in prose.items() if h not in by_nature), default=0)

    def overruled(hint: str) -> bool:
        if hint in by_nature:
            return not fullest and prose[hint] >= PROSE_PAGE
        return prose[hint] > prose[""] and 2 * prose[hint] >= fullest

    return {h for h in prose if h and not overruled(h)}


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in order, one per line, white space collapsed.

    Where a page marks its article or main part, only text in there counts.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = [b for b in page.blocks if not b.aside]
    hints = _believed([b for b in blocks if b.main] or blocks)
    # An article or main part that only holds comments or the like is none.
    if any(b.main and b.hint not in hints for b in blocks):
        blocks = [b for b in blocks if b.main]
    else:
        hints = _believed(blocks)
    blocks = [b for b in blocks if b.hint not in hints]
    keep = _inherit([_decide(b) for b in blocks])
    return "\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row; NULL or empty html gives an empty text. Repeated rows give repeated results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(h) for h in b.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string")
