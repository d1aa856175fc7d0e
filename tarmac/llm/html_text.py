"""The main text of web pages, by minimum-cut labelling of their blocks.

A page is cut into blocks of text. A logistic classifier gives each block the
cost of calling it content or boilerplate; these costs are the capacities of its
edges to the two terminals of a graph. Blocks that follow each other, or have
the same parent in the page, are joined by smoothness edges. The minimum cut,
found by maximum flow, is the cheapest labelling of the whole page: a doubtful
block goes with its surroundings.

Elements that state their role (``article``, ``nav``, a class such as
``cookie-banner``) give their blocks the highest cost either way. A name on an
element around most of the page's main text (``has-sidebar``) describes the
layout and states nothing. Blocks with a stated role are also the labelled examples from which the classifier for all other blocks
is fitted, on a bounded sample of the pages themselves.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li "
    "main menu nav ol option p pre search section select summary table tbody td tfoot th thead "
    "title tr ul".split())
# Elements whose contents are no text of the page.
SKIPPED_TAGS = frozenset(
    "script style noscript template svg math iframe object canvas audio video textarea title "
    "head".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset(
    "nav footer aside form menu dialog button select header search fieldset".split())
# Words in classes, ids and roles that name boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
    "cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe signup "
    "login sidebar widget menu nav navbar navigation breadcrumb breadcrumbs pagination footer "
    "masthead toolbar share sharing social related recommended comment comments disqus respond "
    "replies reply discussion complementary contentinfo search dialog form".split())
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

SAMPLE_PAGES = 2000
FEATURES = 7

# Cost bounds and smoothness: a block with a stated role outweighs all of its
# neighbours, a doubtful one doesn't.
MAX_COST = 4.0
NEXT_BLOCK = 0.8
SAME_PARENT = 0.6


@dataclass
class Block:
    """A piece of text between block elements and what surrounds it."""

    text: str
    parent: int
    tag: str
    in_content: bool
    in_boilerplate: bool
    link_chars: int

    @property
    def role(self) -> int:
        """1 for stated content, -1 for stated boilerplate, 0 if neither."""
        return -1 if self.in_boilerplate else int(self.in_content)

    def features(self) -> list[float]:
        size = len(self.text)
        return [1.0, min(np.log1p(size), 7.0) / 7, self.link_chars / size,
                min(sum(map(self.text.count, ".,;:!?")) / size * 20, 1.0),
                float(self.tag in ("p", "pre", "blockquote")), float(self.tag == "li"),
                float(self.tag[0] == "h" and self.tag[1:].isdigit())]


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, references decoded, white space joined.

    Unclosed and wrongly nested elements are allowed; an end tag closes the
    nearest open element of its name and all within.
    """
    blocks: list[Block] = []
    # Of each block: the innermost article around it, and elements named as boilerplate.
    around: list[tuple[int, tuple[int, ...]]] = []
    # Open elements: name, number, article, in boilerplate, skipped, in a link, named ones.
    stack = [("", 0, 0, False, False, False, ())]
    parts: list[str] = []
    link_chars = position = count = 0

    def close_block() -> None:
        nonlocal link_chars
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            top = next(e for e in reversed(stack) if e[0] in BLOCK_TAGS or not e[0])
            at = stack.index(top)
            parent = stack[at - 1][1] if at else 0
            blocks.append(Block(text, parent, top[0] or "-", top[2] > 0, top[3], min(link_chars, len(text))))
            around.append((top[2], top[6]))
        parts.clear()
        link_chars = 0

    while position < len(page):
        match = _TOKEN.search(page, position)
        start = match.start() if match else len(page)
        if start > position and not stack[-1][4]:
            parts.append(page[position:start])
            if stack[-1][5]:
                link_chars += start - position
        if not match:
            break
        position = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if any(e[0] == tag for e in stack):
                if tag in BLOCK_TAGS:
                    close_block()
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag == "br":
            parts.append("\n")
        if tag in BLOCK_TAGS:
            close_block()
            if stack[-1][0] == "p" or tag in ("li", "option", "tr", "td", "th") and stack[-1][0] == tag:
                stack.pop()  # its end tag may be left out
            elif any(e[0] == "p" for e in stack):
                # Inline elements left open in a paragraph end with it.
                while stack[-1][0] not in BLOCK_TAGS and stack[-1][0]:
                    stack.pop()
                if stack[-1][0] == "p":
                    stack.pop()
        if tag in VOID_TAGS or match[3].endswith("/") and tag not in BLOCK_TAGS:
            continue
        if tag in ("script", "style", "textarea", "title"):  # only their own end tag ends them
            end = re.compile(rf"</{tag}\s*>|\Z", re.I).search(page, position)
            position = end.end()
            continue
        count += 1
        _, _, article, boilerplate, skipped, link, names = stack[-1]
        attributes = match[3]
        named = attributes and any(
            word.lower() in BOILERPLATE_WORDS for values in _NAMES.findall(attributes)
            for word in _NAME_PARTS.findall("".join(values)))
        if named and tag not in ("body", "html", "article", "main"):
            names += (count,)
        stack.append((tag, count, count if tag in CONTENT_TAGS else article,
                      boilerplate or tag in BOILERPLATE_TAGS and not (tag == "header" and article),
                      skipped or tag in SKIPPED_TAGS and tag != "head"
                      or bool(attributes and _HIDDEN.search(attributes)), link or tag == "a", names))
    close_block()
    _apply_names(blocks, around)
    return blocks


def _apply_names(blocks: list[Block], around: list[tuple[int, tuple[int, ...]]]) -> None:
    """Mark what lies in elements named as boilerplate, unless they hold the main text.

    The main text is the longest article or, without one, all text outside
    boilerplate elements. An element with more than half of it is layout.
    """
    sizes: Counter[int] = Counter()
    held: Counter[tuple[int, int]] = Counter()
    for block, (article, names) in zip(blocks, around):
        if not block.in_boilerplate:
            sizes[article] += len(block.text)
            for name in names:
                held[article, name] += len(block.text)
    main = max((a for a in sizes if a), key=sizes.__getitem__, default=0)
    for block, (_, names) in zip(blocks, around):
        if any(2 * held[main, name] <= sizes[main] for name in names):
            block.in_boilerplate = True


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in the cheapest cut.

    A positive cost is the price of parting a node from the source, a negative
    one that of parting it from the sink. Edges have the same price both ways.
    Shortest augmenting paths are saturated level by level.
    """
    size = len(costs)
    if all(c > 0 for c in costs) or all(c <= 0 for c in costs):
        return [c > 0 for c in costs]
    near: list[list[int]] = [[] for _ in range(size)]
    to, room = [], []
    for a, b, price in edges:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += [b, a]
        room += [price, price]
    supply = [max(c, 0.0) for c in costs]
    demand = [max(-c, 0.0) for c in costs]
    tiny = 1e-9
    while True:
        level = [0 if s > tiny else -1 for s in supply]
        queue = deque(i for i in range(size) if level[i] == 0)
        reached = False
        while queue:
            a = queue.popleft()
            reached = reached or demand[a] > tiny
            for e in near[a]:
                if room[e] > tiny and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if not reached:
            return [at >= 0 for at in level]
        turn = [0] * size
        for source in range(size):
            while level[source] == 0 and supply[source] > tiny:
                path, a = [], source
                while demand[a] <= tiny:
                    while turn[a] < len(near[a]):
                        e = near[a][turn[a]]
                        if room[e] > tiny and level[to[e]] == level[a] + 1:
                            break
                        turn[a] += 1
                    if turn[a] < len(near[a]):
                        path.append(near[a][turn[a]])
                        a = to[path[-1]]
                    elif path:
                        a = to[path.pop() ^ 1]
                        turn[a] += 1
                    else:
                        break
                if demand[a] <= tiny:
                    break
                flow = min([supply[source], demand[a], *(room[e] for e in path)])
                supply[source] -= flow
                demand[a] -= flow
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow


def content_blocks(blocks: list[Block], weights: np.ndarray) -> list[Block]:
    """The blocks on the content side of the minimum cut."""
    if not blocks:
        return []
    roles = np.array([b.role for b in blocks])
    judged = np.array([b.features() for b in blocks]) @ weights
    costs = np.where(roles, roles * MAX_COST, np.clip(judged, 1 - MAX_COST, MAX_COST - 1))
    edges = [(i, i + 1, NEXT_BLOCK) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    return [b for b, kept in zip(blocks, minimum_cut(costs.tolist(), edges)) if kept]


def fit_block_classifier(pages: DataFrame, max_pages: int = SAMPLE_PAGES, id_col: str = "page_id",
                         html_col: str = "html", seed: int = 5) -> np.ndarray:
    """Classifier weights from at most ``max_pages`` pages, chosen by a hash of their id."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(b.role > 0, b.features()) for page in batch.column(0)
                    for b in page_blocks(page.as_py() or "") if b.role]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.bool_()),
                 pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["content", "features"])

    chosen = pages.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_pages)
    rows = (pages.join(F.broadcast(chosen), id_col).select(html_col)
            .mapInArrow(examples, "content boolean, features array<double>")
            .groupBy("content", "features").count().collect())
    if len({r["content"] for r in rows}) < 2:
        return np.eye(FEATURES)[4]  # nothing to learn from: paragraphs are content
    x = np.array([r["features"] for r in rows])
    y = np.array([r["content"] for r in rows], float)
    n = np.array([r["count"] for r in rows], float)
    for label in (0, 1):  # both weigh the same, however long the menus are
        n[y == label] /= n[y == label].sum()
    weights = np.zeros(FEATURES)
    for _ in range(30):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (p - y)) + 1e-2 * weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(FEATURES)
        weights -= np.linalg.solve(curve, slope)
    return weights


def extract_text(pages: DataFrame, weights: np.ndarray | None = None, id_col: str = "page_id",
                 html_col: str = "html") -> DataFrame:
    """Per row: id, the main ``text`` (blocks joined by a space) and ``n_blocks``.

    A null or empty page, or one without content, has an empty text.
    """
    if weights is None:
        weights = fit_block_classifier(pages, id_col=id_col, html_col=html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [content_blocks(page_blocks(page.as_py() or ""), weights) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([" ".join(b.text for b in k) for k in kept], pa.string()),
                 pa.array([len(k) for k in kept], pa.int32())], ["id", "text", "n_blocks"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(id_col, html_col).mapInArrow(extract, f"id {kind}, text string, n_blocks int")
            .withColumnRenamed("id", id_col))
