"""Main text of web pages: the best-scoring contiguous region between tags.

Every word scores by where it stands and every tag costs a little, so navigation, which is mostly
tags, scores below running text. One linear scan finds the region with the highest sum. The scores
are learned from pages that label themselves: in a page with an ``article`` or ``main`` element, words
inside it are content and all others aren't. An element's name and its class and id words then get
the logarithm of the odds that words in it are content. Names that no labelled page shows fall back on
their plain meaning (``sidebar``, ``comments``).

Inside the region, elements that score as boilerplate (an advert between two paragraphs) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the scores are learned from, at most; the ones whose urls have the smallest hashes.
TRAINING_PAGES = 2000

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|title|select|object)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Tags that don't end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
LABELS = {"article", "main"}
#: Elements whose name says what they are for; only they and class or id words count as evidence.
SECTIONS = {"article", "main", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
BOILERPLATE = re.compile(
    r"^(?:nav|navbar|navigation|menu|header|masthead|footer|aside|sidebar|form|dialog|button|ad|ads|advert|adverts|advertisement|banner|sponsor|sponsored|promo|promotion|cookie|cookies|consent|notice|notices|alert|popup|modal|newsletter|subscribe|signup|login|search|share|social|related|recommended|breadcrumb|breadcrumbs|pagination|pager|comment|comments|commentlist|respond|disqus|replies|reply|widget|toolbar|copyright|legal)$"
)
#: Class names that say what a text is about or which kind of post it is, not what the element is for.
TOPIC = re.compile(r"^(?:category|tag|topic|section|post|type|format|status|label)-")
#: Marks class and id words of an ``article`` or ``main`` element and of what is around it.
ABOVE = "^"
UNKNOWN = 1.0
#: A block of boilerplate is left out anyway, so it costs the region around it no more than this.
GAP = -0.5


@dataclass
class Block:
    words: str
    #: Evidence from all elements around the block.
    around: frozenset[str]
    labelled: bool
    tags: int


@dataclass
class Scores:
    """Log odds of content for elements' names, and the cost of a tag."""

    names: dict[str, float] = field(default_factory=dict)
    tag: float = 0.1

    def word(self, around: frozenset[str]) -> float:
        """The lowest score of all elements around a word; a menu in an article stays a menu."""
        inside = bool(around & LABELS)
        known = [self.names.get(n.removeprefix(ABOVE), self.fallback(n, inside)) for n in around]
        return min(known, default=UNKNOWN)

    @staticmethod
    def fallback(name: str, inside: bool) -> float:
        if inside and name == "header":  # an article's own header holds its title
            return UNKNOWN
        if name.startswith(ABOVE):  # only a plain ``comment`` or ``sidebar`` speaks against an article as a whole
            return -4.0 if BOILERPLATE.match(name[2:]) else UNKNOWN
        return -4.0 if is_boilerplate(name) else UNKNOWN


def is_boilerplate(name: str) -> bool:
    """Whether an element's name, class or id sounds like a menu, an advert and so on."""
    return not TOPIC.match(name.lstrip(".")) and any(BOILERPLATE.match(w) for w in re.split(r"[^a-z]+", name))


def evidence(tag: str, attributes: str) -> set[str]:
    found = {tag} & SECTIONS
    for match in NAMES.finditer(attributes):
        found.update("." + w for w in next(g for g in match.groups() if g is not None).lower().split())
    return found


def blocks_of(page: str) -> list[Block]:
    """A page's blocks of text in order, without scripts, styles, titles and comments in the markup."""
    blocks: list[Block] = []
    opened: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    tags = at = 0

    def close() -> None:
        nonlocal tags
        words = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if words:
            around = opened[-1][1] if opened else frozenset()
            blocks.append(Block(words, around, bool(around & LABELS), tags))
            tags = 0

    for token in TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        tags += 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            if not token[2] and not NAMES.search(token[4]) or tag in VOID:
                continue
        if token[2]:
            place = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if tag not in INLINE or place is not None and opened[place][1] != (opened[place - 1][1] if place else frozenset()):
                close()
            if place is not None:
                del opened[place:]
            continue
        own = evidence(tag, token[4])
        around = opened[-1][1] if opened else frozenset()
        if tag not in INLINE or own - around:
            if tag not in INLINE or any(map(is_boilerplate, own)):
                close()
            else:
                own = set()
        if tag in VOID:
            continue
        if tag == "p" and opened and opened[-1][0] == "p":  # a paragraph ends where the next one starts
            opened.pop()
            around = opened[-1][1] if opened else frozenset()
        around = around | own
        if tag in LABELS:
            around = frozenset(ABOVE + n if n.startswith(".") else n for n in around)
        opened.append((tag, around))
    parts.append(page[at:])
    close()
    return blocks


def learn_scores(pages: Iterator[str]) -> Scores:
    """Count words and tags inside and outside the labelled element of each page that has one."""
    inside, outside = Counter(), Counter()
    words, tags = [1, 1], [1, 1]
    for page in pages:
        found = blocks_of(page)
        if not any(b.labelled for b in found):
            continue
        for b in found:
            count = b.words.count(" ") + 1
            (inside if b.labelled else outside).update(dict.fromkeys({n.removeprefix(ABOVE) for n in b.around}, count))
            words[b.labelled] += count
            tags[b.labelled] += b.tags
    names = {n: math.log((inside[n] + 1) / (outside[n] + 1)) for n in inside.keys() | outside.keys() if inside[n] + outside[n] >= 20}
    # tags are dearer the denser they are outside content; a one-word paragraph still gains
    density = (tags[0] / words[0]) / (tags[1] / words[1])
    return Scores(names, min(0.2, max(0.02, 0.05 * math.log(max(density, 1.5)))))


def main_text(page: str | None, scores: Scores) -> str:
    """The text of the best region, one line a block; empty if nothing scores above zero."""
    blocks = blocks_of(page or "")
    values = [scores.word(b.around) for b in blocks]
    best, best_sum, start, total = (0, 0), 0.0, 0, 0.0
    for i, (b, value) in enumerate(zip(blocks, values, strict=True)):
        gain = max(value * (b.words.count(" ") + 1), GAP)
        if total - scores.tag * b.tags <= 0:
            start, total = i, 0.0
        else:
            total -= scores.tag * b.tags
        total += gain
        if total > best_sum:
            best, best_sum = (start, i + 1), total
    return "\n".join(b.words for b, value in zip(blocks[slice(*best)], values[slice(*best)], strict=True) if value > 0)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", training: int = TRAINING_PAGES) -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page; NULL and empty pages have an empty text.

    The driver reads at most ``training`` labelled pages to learn the scores; rows that repeat a page
    repeat its result.
    """
    chosen = pages.where(F.col(page).rlike("(?i)<(article|main)[ >]")).select(key, F.xxhash64(url, key).alias("_turn")).distinct().orderBy("_turn", key).limit(training)
    labelled = pages.join(F.broadcast(chosen), key, "left_semi").groupBy(key).agg(F.min(page)).drop(key)
    scores = learn_scores(row[0] for row in labelled.toLocalIterator())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), scores) for x in batch.column(2)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], [key, url, "text"])

    kinds = dict(pages.dtypes)
    return pages.select(key, url, page).mapInArrow(read, f"`{key}` {kinds[key]}, `{url}` string, text string")
