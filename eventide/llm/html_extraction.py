"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. A linear classifier prices both labels of each block from
its surroundings in the document tree, its links and its words; the prices are capacities
from the source and to the sink. Neighbouring blocks, and blocks under one parent, are tied
by edges that cost something to cut, the more the closer they are in the tree. The maximum
flow finds the cheapest labelling, so a short paragraph stays with the article around it.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>template|noscript|svg|select|iframe|object)\b(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_WORD = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+|[A-Z]?[a-z]+|[A-Z]+")  # has-sidebar is no sidebar

BREAKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ALONE = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACED = frozenset(["br"])
CONTENT_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("form header fieldset".split())
OUTSIDE_TAGS = frozenset("nav footer aside menu button dialog head".split())
CONTENT_NAMES = frozenset("article content post entry story main".split())
OTHER_NAMES = frozenset(
    "breadcrumb breadcrumbs contentinfo footer header login masthead menu nav navbar navigation related search share sharing sidebar social"
    " toolbar widget".split()
)
NOTICE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner consent cookie cookies gdpr modal newsletter notice popup promo promoted signup"
    " sponsor sponsored subscribe".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
COUNTS = frozenset("count counter open closed".split())  # comment-count or comments-open tell nothing about the text inside
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())

# prices in hundredths: positive speaks for content
INSIDE_CONTENT, ANYWHERE = 400, -150
INSIDE_OTHER, INSIDE_NOTICE, OUTSIDE = -640, -680, -900  # an article ends the first two, a content name only the first
PER_WORD, MOST_FOR_WORDS, SENTENCE = 12, 500, 80
ALL_LINKS, LINKS_INSIDE_CONTENT = -500, -250  # an article's references are links as well
NEIGHBOURS, SAME_PARENT = 160, 60
LEVELS = 16  # elements around a block, innermost first, that tell how close two blocks are


class Block:
    """A stretch of text between block tags."""

    __slots__ = ("text", "place", "path", "linked", "heading")

    def __init__(self, text: str, place: int, path: tuple[int, ...], linked: float, heading: bool):
        self.text, self.place, self.path, self.linked, self.heading = text, place, path, linked, heading  # path: elements around, innermost first


def _name_words(more: str) -> set[str]:
    """The telling words of an element's names. Of ``social-article`` that is the last one, of ``main-menu`` what isn't content."""
    words: set[str] = set()
    for name in " ".join(NAMES.findall(more)).strip("\"' ").split():
        found = [w.lower() for w in NAME_WORD.findall(name)]
        if found and found[-1] not in COUNTS:
            against = COMMENT_NAMES | NOTICE_NAMES
            if found[-1] in CONTENT_NAMES and against.isdisjoint(found):
                words.add(found[-1])
            else:
                words.update(found if (against | OTHER_NAMES).isdisjoint(found) else set(found) - CONTENT_NAMES)
    return words


def _place(tag: str, more: str, parent: str, around: int) -> int:
    """Evidence of the nearest telling element: what this one says, or else what the one around it said.

    Names of page parts also stand on wrappers of whole pages, so an article inside still counts.
    Comments and side elements such as ``nav`` hold no main text, whatever is inside them.
    """
    if around == OUTSIDE:
        return OUTSIDE
    words = _name_words(more) if more else set()
    if tag in CONTENT_TAGS:
        return INSIDE_CONTENT if {"comment", "comments", "reply"}.isdisjoint(words) else OUTSIDE
    if around == INSIDE_CONTENT:
        words.discard("header")  # an article's own header holds its headline
    if not CONTENT_NAMES.isdisjoint(words):
        words -= OTHER_NAMES
    if words and tag not in ("body", "html"):
        for names, price in ((COMMENT_NAMES, OUTSIDE), (NOTICE_NAMES, INSIDE_NOTICE), (OTHER_NAMES, INSIDE_OTHER)):
            if not names.isdisjoint(words):
                return min(around, price)
    if tag in OUTSIDE_TAGS:
        return OUTSIDE
    if tag in OTHER_TAGS and not (tag == "header" and around == INSIDE_CONTENT) and not (tag == "form" and parent in ("", "html", "body")):
        return min(around, INSIDE_OTHER)  # a form right below the body is around the whole page
    if around in (ANYWHERE, INSIDE_OTHER) and not CONTENT_NAMES.isdisjoint(words):
        return INSIDE_CONTENT
    return around


def hidden_parts(page: str) -> dict[int, int]:
    """Begin and end of each element whose text isn't shown. Self-closed and unclosed ones hold nothing."""
    parts: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for match in HIDDEN.finditer(page):
        if not match["tag"]:
            continue
        starts = opened.setdefault(match["tag"].lower(), [])
        if not match["end"]:
            if not match["more"].endswith("/"):
                starts.append(match.start())
        elif starts:
            parts[starts.pop()] = match.end()
    return parts


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order: character references decoded, white space made single, empty ones left out."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, int, int]] = [("", ANYWHERE, 0)]  # tag, evidence, number of the element
    opened: Counter[str] = Counter()
    elements = links = at = 0

    def close_block() -> None:
        if parts:
            text = " ".join("".join(p for p, _ in parts).split())
            if text:
                linked = sum(len(p) for p, link in parts if link) / sum(len(p) for p, _ in parts)
                around = (s[2] for s in reversed(stack) if s[0] in BREAKS)
                blocks.append(Block(text, stack[-1][1], tuple(itertools.islice(around, LEVELS)), linked, any(opened[h] for h in HEADINGS)))
            parts.clear()

    def leave(index: int) -> None:
        nonlocal links
        links -= sum(s[0] == "a" for s in stack[index:])
        opened.subtract(s[0] for s in stack[index:])
        del stack[index:]

    hidden = hidden_parts(page)
    while match := MARKUP.search(page, at):
        if match.start() > at:
            parts.append((html.unescape(page[at : match.start()]), links > 0))
        at = hidden.get(match.start(), match.end())
        if not match["tag"] or match.start() in hidden:
            if match["raw"] or match.start() in hidden:
                parts.append((" ", False))
            continue
        tag = match["tag"].lower()
        if tag in SPACED:
            parts.append((" ", links > 0))
        if tag in BREAKS:
            close_block()
        if match["end"]:
            if opened[tag]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in BREAKS:  # a paragraph ends where the next block begins
            for index in range(len(stack) - 1, 0, -1):
                if stack[index][0] == "p" or stack[index][0] == tag == "li":
                    leave(index)
                    break
                if stack[index][0] in BREAKS:
                    break
        if tag not in ALONE and not match["more"].endswith("/"):
            elements += 1
            links += tag == "a"
            opened[tag] += 1
            stack.append((tag, _place(tag, match["more"], stack[-1][0], stack[-1][1]), elements))
    parts.append((html.unescape(page[at:]), links > 0))
    close_block()
    return blocks


def steps_between(one: tuple[int, ...], other: tuple[int, ...]) -> int:
    """Steps up the tree from both blocks to the element that holds them both."""
    return next((i + other.index(element) for i, element in enumerate(one) if element in other), len(one) + len(other))


def block_price(block: Block) -> int:
    """How much dearer it is to call the block boilerplate than content."""
    words = block.text.count(" ") + 1
    price = block.place + min(MOST_FOR_WORDS, PER_WORD * words)
    if not (block.heading and block.place == INSIDE_CONTENT):  # headlines often link to their article
        price += round((LINKS_INSIDE_CONTENT if block.place == INSIDE_CONTENT else ALL_LINKS) * block.linked)
    return price + SENTENCE * block.text.endswith((".", "!", "?", "…", "。", '."', ".”"))


def source_side(prices: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive price is a capacity from the source, a negative one a capacity to the sink;
    ``edges`` (i, j, capacity) hold in both directions. Flow is pushed along shortest paths,
    one layering of the graph after another. Of equal cuts, the one with fewest nodes on the source's side is taken.
    """
    into, out = [max(p, 0) for p in prices], [max(-p, 0) for p in prices]
    near: list[list[list[int]]] = [[] for _ in prices]  # [neighbour, capacity left, position of the way back]
    for i, j, capacity in edges:
        near[i].append([j, capacity, len(near[j])])
        near[j].append([i, capacity, len(near[i]) - 1])
    while True:
        level = [0 if c else -1 for c in into]
        queue, reached = deque(i for i, c in enumerate(into) if c), False
        while queue:
            i = queue.popleft()
            reached = reached or out[i] > 0
            for j, capacity, _ in near[i]:
                if capacity and level[j] < 0:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [x >= 0 for x in level]
        following = [0] * len(prices)
        for start in [i for i, c in enumerate(into) if c]:
            path: list[tuple[int, list[int]]] = []
            i = start
            while into[start]:
                if out[i]:
                    flow = min(into[start], out[i], *(edge[1] for _, edge in path))
                    into[start] -= flow
                    out[i] -= flow
                    for _, edge in path:
                        edge[1] -= flow
                        near[edge[0]][edge[2]][1] += flow
                    path, i = [], start
                elif following[i] < len(near[i]):
                    edge = near[i][following[i]]
                    if edge[1] and level[edge[0]] == level[i] + 1:
                        path.append((i, edge))
                        i = edge[0]
                    else:
                        following[i] += 1
                elif path:
                    i, _ = path.pop()
                    following[i] += 1
                else:
                    break


def main_text(page: str | None) -> str:
    """The page's content blocks, one per line; empty for a null page and for one without content."""
    blocks = text_blocks(page or "")
    edges, last_under = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS // (1 + steps_between(blocks[i - 1].path, block.path))))
        parent = block.path[1:2]
        if last_under.get(parent, i - 1) < i - 1:
            edges.append((last_under[parent], i, SAME_PARENT))
        last_under[parent] = i
    keep = source_side([block_price(b) for b in blocks], edges)
    return "\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text, n_chars) per row of ``pages``; further columns are left out.

    A null page has an empty text. Repeated rows are extracted each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    found = pages.select(columns).mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts the main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
