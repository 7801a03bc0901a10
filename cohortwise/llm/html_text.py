"""The main text of a web page by two passes over its blocks.

The first pass decides blocks by what they are part of, their length, the share of
their text in links and the density of stop words. The second gives every block it
left open the label of the nearest decided neighbour.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose text is never read.
UNREAD = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "select", "textarea", "title"}
#: Those of them that hold no tags, so that everything up to their end tag belongs to them, if need be the whole rest.
RAW = {"script", "style", "iframe", "textarea", "title"}
#: Elements that hold no part of an article.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
ARTICLE = {"article", "main"}
#: Elements that stand inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr br input".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that name parts around an article.
AROUND = re.compile(
    r"(?<![a-z])(?:ads?|advert(?:s|isements?)?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|"
    r"modal|nav(?:igation|bar)?|newsletter|notices?|popup|promo|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsor(?:ed|s)?|subscribe|toolbar|widget|complementary|contentinfo|search)(?![a-z])", re.I)
#: Those of them that also name the layout of a whole page ("no-sidebar", "header-wide").
LAYOUT = re.compile(r"banner|breadcrumb|footer|header|menu|nav|search|shar|sidebar|social|toolbar|widget", re.I)
STOP_WORDS = frozenset(
    "a about all also an and are as at be been but by can for from had has have he her his i if in into is it its not of on "
    "or our she so that the their there they this to was we were which will with you "
    "aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat im in ist mit nach nicht "
    "noch oder sich sie sind so um und von vor war wie wird zu zum zur "
    "au aux avec ce cette dans de des du elle en est et il je la le les leur mais ne nous on ou par pas plus pour qui que "
    "sa se ses son sont sur un une vous "
    "al como con de del el ella en es esta este ha la las lo los más muy no o para pero por que se ser sin sobre su sus "
    "también un una y".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|"
                   # A quote opens a value only after an equals sign; elsewhere it is a character like any other.
                   r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>\"'][^\s>]*|(?=>)|\Z))*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[^\W\d_]+")
GOOD, BAD, OPEN = 1, -1, 0


class Part(NamedTuple):
    """An article, or an element around one by its kind or because it is ``named`` so; ``depth`` counts the latter outside it."""

    start: int
    element: str
    named: str
    depth: int


class Block:
    """Text without a break: its pieces, how much of it is linked, and the part of the page it is in."""

    __slots__ = ("parts", "linked", "aside", "article", "heading", "inside")

    def __init__(self, aside: bool, article: int, heading: bool, inside: tuple[Part, ...]):
        self.parts, self.linked = [], 0
        self.aside, self.article, self.heading, self.inside = aside, article, heading, inside


def blocks_of(html: str) -> list[tuple[str, Block]]:
    """The blocks with text, in page order. Unclosed and unmatched tags are taken as browsers do, roughly."""
    blocks = _blocks_of(html, frozenset())
    wrappers = _wrappers(blocks)
    return _blocks_of(html, wrappers) if wrappers else blocks


def _wrappers(blocks: list[tuple[str, Block]]) -> frozenset[int]:
    """Where elements start that are named like a part around the article, but hold it.

    They hold the page's main element or else its leading article (the one in the fewest
    such elements, then the longest), or most of its prose. Names that do not also name a
    layout, as of comments, need nearly all of the prose.
    """
    if not any(part.named for _, block in blocks for part in block.inside):
        return frozenset()
    prose: dict[Part, int] = {}
    total = 0
    for text, block in blocks:
        if any(part.element in ASIDE for part in block.inside):
            continue
        size = max(0, len(text) - block.linked) if len(text) >= 70 else 0
        total += size
        for part in block.inside:
            prose[part] = prose.get(part, 0) + size
    found = {part.start for part, size in prose.items()
             if part.named and size > total * (0.5 if all(map(LAYOUT.search, part.named.split())) else 0.9)}
    articles = [part for part in prose if part.element in ARTICLE]
    if articles:
        lead = min(articles, key=lambda part: (part.element != "main", part.depth, -prose[part]))
        inside = next(block.inside for _, block in blocks if lead in block.inside)
        found.update(part.start for part in inside[:inside.index(lead)] if part.named)
    return frozenset(found)


def _blocks_of(html: str, wrappers: frozenset[int]) -> list[tuple[str, Block]]:
    """The blocks, where names of the elements that start at ``wrappers`` say nothing."""
    found: list[Block] = []
    stack: list[tuple[str, bool, int]] = []  # open elements: name, around an article, number of the article
    insides: list[tuple[Part, ...]] = [()]  # and the parts they are in, themselves included
    links, articles, at = 0, 0, 0
    current: Block | None = None

    def add(text: str) -> None:
        nonlocal current
        if text:
            if current is None:
                current = Block(bool(stack and stack[-1][1]), stack[-1][2] if stack else 0,
                                any(len(name) == 2 and name[0] == "h" and name[1].isdigit() for name, _, _ in stack), insides[-1])
                found.append(current)
            current.parts.append(text)
            current.linked += len(text) if links else 0

    size = len(html)
    while at < size:
        tag = TOKEN.search(html, at)
        add(html[at:tag.start() if tag else size])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "br":
            add(" ")
        if name not in INLINE:
            current = None
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None and (name not in INLINE or all(n in INLINE for n, _, _ in stack[depth:])):
                links -= sum(n == "a" for n, _, _ in stack[depth:])
                del stack[depth:], insides[depth + 1:]
            continue
        if name in UNREAD:
            if name in RAW or not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else size if name in RAW else at
            continue
        if name in EMPTY or tag[3].endswith("/") and name not in INLINE:
            continue
        if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or name == "a":
            same = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            between = [] if same is None else [n for n, _, _ in stack[same + 1:]]
            if same is not None and all(n in INLINE or n == "p" for n in between):
                links -= sum(n == "a" for n, _, _ in stack[same:])
                del stack[same:], insides[same + 1:]
        aside, article = (stack[-1][1], stack[-1][2]) if stack else (False, 0)
        if name in ARTICLE and not aside:
            articles += not article
            article = article or articles
        named = " ".join(NAMES.findall(tag[3])) if tag[3] else ""
        page = name in ("html", "body") or name in ARTICLE or tag.start() in wrappers
        around = AROUND.findall(named) if named and not page else ()
        inside = insides[-1]
        if around or name in ARTICLE or name in ASIDE:
            inside += (Part(tag.start(), name, " ".join(around), sum(bool(part.named) for part in inside)),)
        insides.append(inside)
        aside = aside or name in ASIDE or name == "header" and not article or bool(around)
        links += name == "a"
        stack.append((name, aside, article))
    texts = [(" ".join(unescape("".join(block.parts)).split()), block) for block in found]
    return [(text, block) for text, block in texts if text]


def first_pass(text: str, block: Block, articles: bool, *, short: int = 70, linked: float = 0.35,
               dense: float = 0.12) -> int:
    """GOOD, BAD, or OPEN for blocks too short or too unlike prose to tell."""
    if block.aside or articles and not block.article:
        return BAD
    share = block.linked / max(1, sum(map(len, block.parts)))
    if share > linked:
        return OPEN if block.article else BAD
    if len(text) < short or block.heading:
        return OPEN
    words = WORD.findall(text.lower())
    stops = sum(word in STOP_WORDS for word in words)
    return GOOD if words and stops >= dense * len(words) else OPEN


def second_pass(labels: list[int], regions: list[int]) -> list[int]:
    """Open blocks take the label of the nearest decided one in their own part of the page.

    Of two equally near, the following one counts: a heading belongs to the text below
    it. A part without a decided block is kept if it is an article.
    """
    before: list[tuple[int, int] | None] = []
    after: list[tuple[int, int] | None] = []
    for order, into in ((range(len(labels)), before), (range(len(labels) - 1, -1, -1), after)):
        last: dict[int, tuple[int, int]] = {}
        for i in order:
            if labels[i]:
                last[regions[i]] = (i, labels[i])
            into.append(last.get(regions[i]))
    after.reverse()
    result = []
    for i, label in enumerate(labels):
        near = [x for x in (after[i], before[i]) if x]
        result.append(label or (min(near, key=lambda x: abs(x[0] - i))[1] if near else GOOD if regions[i] else BAD))
    return result


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    White space inside a block becomes one space and character references are decoded.
    """
    if not html:
        return ""
    blocks = blocks_of(html)
    articles = any(block.article and not block.aside for _, block in blocks)
    labels = [first_pass(text, block, articles) for text, block in blocks]
    labels = second_pass(labels, [0 if block.aside else block.article for _, block in blocks])
    return "\n".join(text for (text, _), label in zip(blocks, labels) if label == GOOD)


@F.pandas_udf(T.StringType())
def extract_text(html: pd.Series) -> pd.Series:
    """``main_text`` of a column of pages."""
    return html.map(main_text, na_action=None)
