"""Main text of web pages: blocks labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.DOTALL)
# A tag whose quoted values may hold '>', and one that ends at the first '>'.
QUOTED_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>""")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
DECLARATION = re.compile(r"<[!?][^>]*>")
RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("script", "style")}
# Elements whose inside is never shown as text of the page.  Those that a head may hold are among them, so a
# head needs no end of its own: the first thing that can't stand in it belongs to the page.
UNSEEN = "script style noscript template svg math iframe object select textarea button title".split()
VOID = set("area base br col embed head hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var br img wbr input".split()
)
ENDS_PARAGRAPH = {"li", "dd", "dt", "td", "th", "tr", "option"}

# Evidence that a block is content (above 0) or boilerplate (below 0), as log-odds: from the
# elements around it, and from words in their class, id and role.
ELEMENTS = {
    "article": 4.0, "main": 2.0, "h1": 1.5, "h2": 1.0, "h3": 1.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "dialog": -8.0, "menu": -8.0, "header": -2.0,
}
# Words for what a text is, and words that also name a wrapper for what it holds beside the content.
FURNITURE, LAYOUT = (
    re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])")
    for words in (
        r"ads?|advert\w*|promo\w*|sponsor\w*|breadcrumbs?|footer|cookies?|consent|notice|popup|modal|newsletter|subscri\w*|signup|login|"
        r"share|sharing|social|related|recommend\w*|comments?|replies|disqus|pagination|pager|complementary|navigation|contentinfo",
        r"banner|sidebar|side|nav\w*|menu|header|masthead|widget|toolbar|tags|search|form",
    )
)
PENALTY = 8.0
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass
class Element:
    """An element's own evidence, its penalty as furniture, and how much unlinked text it holds.

    Elements are numbered in page order, so that each comes after its ``parent``.  ``box`` is the
    innermost element around its text that is neither inline nor a paragraph, ``depth`` the number of those.
    """

    tag: str
    parent: int
    box: int = 0
    depth: int = 1
    furniture: bool = False
    penalty: float = 0.0
    plain: int = 0

    @property
    def evidence(self) -> float:
        return ELEMENTS.get(self.tag, 0.0)


@dataclass
class Block:
    """A stretch of text without block-level markup inside."""

    element: int
    text: list[str] = field(default_factory=list)
    linked: int = 0


@dataclass
class Markup:
    """A tag, or a comment or declaration, which has no name."""

    start: int
    end: int
    tag: str = ""
    closing: bool = False
    rest: str = ""


def self_closed(tag: str, rest: str) -> bool:
    """Whether a tag ends its own element, which only those of drawings and formulas can."""
    return tag in ("svg", "math") and rest.endswith("/")


def page_markup(page: str) -> Iterator[Markup]:
    """Every tag, comment and declaration in page order; scripts and styles count as part of their tag.

    Quoted values may hold '>' until a quote leaves no end for its tag; from there on every '>' ends one.
    So no part of the page is read more than a few times.
    """
    last = page.rfind(">")
    pattern = QUOTED_TAG
    at = page.find("<")
    while at >= 0:
        found = None
        if page.startswith("<!--", at):
            found = Markup(at, COMMENT.match(page, at).end())
        elif at < last and page[at + 1] in "!?":
            found = Markup(at, DECLARATION.match(page, at).end())
        elif at < last and PLAIN_TAG.match(page, at):
            tag = pattern.match(page, at)
            if not tag:
                pattern = PLAIN_TAG
                tag = pattern.match(page, at)
            found = Markup(at, tag.end(), tag[2].lower(), bool(tag[1]), tag[3])
            if found.tag in RAW_END and not found.closing:
                close = RAW_END[found.tag].search(page, found.end)
                found.end = close.end() if close else len(page)
        if found:
            yield found
        at = page.find("<", found.end if found else at + 1)


def unseen_ends(markup: list[Markup]) -> dict[int, int]:
    """Where each unseen element with an end tag ends, by the place after its start tag.

    An end tag closes the last open element of its name, so one left open takes no other's end.
    """
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in UNSEEN if tag not in RAW_END}
    for found in markup:
        if found.tag not in opened or self_closed(found.tag, found.rest):
            continue
        if not found.closing:
            opened[found.tag].append(found.end)
        elif opened[found.tag]:
            ends[opened[found.tag].pop()] = found.end
    return ends


def spare_wrappers(elements: list[Element], free: int) -> None:
    """Lift the penalty of elements that wrap the page's content rather than being furniture.

    Those are the elements around the article or main element with the most unlinked text, unless more
    text is ``free`` of penalties elsewhere.  On pages without such an article, they are also the
    elements that hold most of the unlinked text, if their names don't say what the text itself is.
    """
    most = lambda tag: max((e for e in elements if e.tag == tag and not e.furniture), key=lambda e: e.plain, default=None)
    article, main = most("article"), most("main")
    if article and main and 2 * article.plain < main.plain:
        article = None
    core = article or main
    if core and core.plain >= free:
        while core is not elements[0]:
            core.penalty = 0.0
            core = elements[core.parent]
    if not article:
        for element in elements:
            if not element.furniture and 2 * element.plain > elements[0].plain:
                element.penalty = 0.0


class OpenElements:
    """The elements that are open at a place of the page, outermost first."""

    def __init__(self) -> None:
        self.elements = [Element("", 0)]
        self.stack = [0]
        self.outer = [0]  # for each open element, the place of the innermost one that is not inline
        self.count: Counter[str] = Counter()

    def close_from(self, place: int) -> None:
        for number in self.stack[place:]:
            self.count[self.elements[number].tag] -= 1
        del self.stack[place:], self.outer[place:]

    def close(self, tag: str) -> None:
        """Close the innermost element of that name with all it holds, if one is open."""
        if self.count[tag]:
            place = len(self.stack) - 1
            while self.elements[self.stack[place]].tag != tag:
                place -= 1
            self.close_from(place)

    def open(self, tag: str, rest: str) -> None:
        if tag not in INLINE:  # a paragraph ends at the next block, a list item or cell at the next of its kind
            place = self.outer[-1]
            if place and self.elements[self.stack[place]].tag in ({"p", tag} if tag in ENDS_PARAGRAPH else {"p"}):
                self.close_from(place)
        parent, number = self.stack[-1], len(self.elements)
        element = Element(tag, parent, self.elements[parent].box, self.elements[parent].depth, penalty=PENALTY * (tag == "form"))
        if tag not in INLINE and tag != "p":
            element.box, element.depth = number, element.depth + 1
        if tag != "body":
            names = ["".join(v).lower() for v in ATTRIBUTE.findall(rest)]
            element.furniture = any(map(FURNITURE.search, names))
            element.penalty += PENALTY * (element.furniture or any(map(LAYOUT.search, names)))
        self.outer.append(self.outer[-1] if tag in INLINE else len(self.stack))
        self.elements.append(element)
        self.stack.append(number)
        self.count[tag] += 1


def page_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Every stretch of seen text, and all elements, in page order."""
    blocks: list[Block] = []
    opened = OpenElements()
    current: Block | None = None
    at = 0
    markup = list(page_markup(page))
    ends = unseen_ends(markup)
    for found in [*markup, Markup(len(page), len(page))]:
        if found.start < at:  # inside an unseen element
            continue
        if text := page[at : found.start]:
            if current is None:
                current = Block(opened.stack[-1])
                blocks.append(current)
            current.text.append(text)
            if opened.count["a"]:
                current.linked += len(text)
        at = found.end
        tag = found.tag
        if not tag:
            continue
        if tag not in INLINE:
            current = None
        elif tag == "br" and current is not None:
            current.text.append(" ")
        if found.closing:
            opened.close(tag)
        elif tag in UNSEEN:
            at = ends.get(at, at)  # without an end tag, only the tag itself is skipped
        elif tag not in VOID:
            opened.open(tag, found.rest)
    return blocks, opened.elements


def text_blocks(page: str) -> tuple[list[tuple[str, float, int]], list[Element]]:
    """Text, evidence and innermost box of every block with text, and all elements, in page order."""
    blocks, elements = page_blocks(page)
    shown = [(block, text) for block in blocks if (text := " ".join(html.unescape("".join(block.text)).split()))]
    for block, text in shown:
        elements[block.element].plain += max(0, len(text) - block.linked)
    own = [element.plain for element in elements]
    for element in reversed(elements[1:]):
        elements[element.parent].plain += element.plain
    unpunished = [True]
    for element in elements[1:]:
        unpunished.append(unpunished[element.parent] and element.evidence - element.penalty > -PENALTY)
    spare_wrappers(elements, sum(plain for plain, free in zip(own, unpunished) if free))
    around = [0.0]
    for element in elements[1:]:
        around.append(around[element.parent] + element.evidence - element.penalty)
    rows = []
    for block, text in shown:
        share = min(1.0, block.linked / len(text))
        prose = min(len(text) / 60, 3.0) + (0.5 if text[-1] in ".!?…:;\"'”»)" else -0.5)
        rows.append((text, around[block.element] + prose - 1.0 - 3.0 * share, elements[block.element].box))
    return rows, elements


def boxes_between(elements: list[Element], a: int, b: int) -> int:
    """Steps in the element tree from one box to another."""
    steps = 0
    while a != b:
        if elements[a].depth < elements[b].depth:
            a, b = b, a
        a = elements[elements[a].parent].box
        steps += 1
    return steps


def content_side(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the content terminal after a maximum flow.

    Evidence is the capacity to the content terminal (above 0) or to the
    boilerplate terminal (below 0); edges have the same capacity either way.
    """
    excess = list(evidence)
    room: list[dict[int, float]] = [{} for _ in evidence]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity

    def distances() -> list[int]:
        """Steps from the nearest node with evidence for content left, along edges with room; -1 where none leads."""
        far = [0 if e > 1e-9 else -1 for e in excess]
        queue = deque(i for i, d in enumerate(far) if d == 0)
        while queue:
            node = queue.popleft()
            for other, capacity in room[node].items():
                if capacity > 1e-9 and far[other] < 0:
                    far[other] = far[node] + 1
                    queue.append(other)
        return far

    while True:
        far = distances()
        if not any(d > 0 and e < -1e-9 for d, e in zip(far, excess)):
            return [d >= 0 for d in far]
        # Each round fills all shortest paths; an edge that leads no further is not tried again in it.
        untried = [iter(list(edges)) for edges in room]
        for start in [i for i, d in enumerate(far) if d == 0]:
            path = [start]
            while path and excess[start] > 1e-9:
                node = path[-1]
                if excess[node] < -1e-9:
                    steps = list(zip(path, path[1:]))
                    flow = min(excess[start], -excess[node], *[room[a][b] for a, b in steps])
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    excess[start] -= flow
                    excess[node] += flow
                    full = next((i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-9), len(steps))
                    del path[full + 1 :]
                    continue
                step = next((o for o in untried[node] if far[o] == far[node] + 1 and room[node][o] > 1e-9), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)


def main_text(page: str, smoothness: float = 1.5) -> str:
    """The page's content blocks in page order, with an empty line between them."""
    blocks, elements = text_blocks(page)
    edges: dict[tuple[int, int], float] = {}
    last_in: dict[int, int] = {}
    for i, (_, _, box) in enumerate(blocks):
        if i:  # neighbours on the page, the weaker the more elements lie between them
            edges[i - 1, i] = smoothness / (1 + boxes_between(elements, blocks[i - 1][2], box))
        if box in last_in:  # and neighbours within one element
            edges[last_in[box], i] = edges.get((last_in[box], i), 0.0) + smoothness
        last_in[box] = i
    keep = content_side([evidence for _, evidence, _ in blocks], edges)
    return "\n\n".join(text for (text, _, _), kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page: empty for null, empty and content-free pages.

    Blocks are the nodes of a graph.  Evidence for content or boilerplate ties each to one of two
    terminals, and edges join blocks that are near each other on the page or in its
    element tree; the minimum cut between the terminals labels all blocks at once.
    Character references are decoded and white space inside a block becomes one space.
    A column named ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return values.map(main_text)

    return pages.withColumn("text", extract(F.coalesce(F.col(html_col), F.lit(""))))
