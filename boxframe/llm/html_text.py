"""The main text of web pages, by minimum-cut labelling of their blocks.

A page is cut into blocks at its block-level tags.  A small classifier says from
a block's tags, names, links and length how much it costs to call it content, or
boilerplate; neighbours, and more so blocks of one section, pay to be told
apart.  The labelling of least total cost is a minimum cut between a source (content)
and a sink (boilerplate).  Blocks whose own cost outweighs all their ties are
decided at once, which leaves few for the flow."""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)", re.S | re.I)
TAG_PART = re.compile(r">|=\s*")
SPACE = re.compile(r"\s+")
NAMES = re.compile(r"\b(?:class|id|role|hidden|aria-label)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
NAME_PART = re.compile(r"[a-z]+")
# Names that tell what an element has around or in it (has-sidebar, overflow-hidden), not what it is.
LAYOUT_NAME = re.compile(r"\b(?:has|with|without|no|overflow)[-_][\w-]*")
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article aside body div footer form header main nav section".split())
CLOSES_PARAGRAPH = BLOCKS - frozenset("td th tr tbody thead tfoot li dt dd body html head".split())

# Log-odds of being content that an enclosing element gives to its blocks.
BY_TAG = {"article": 3.0, "main": 2.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "header": -3.0, "form": -8.0, "button": -8.0,
          "head": -20.0, "dialog": -8.0, "menu": -8.0}
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion disqus footer form gdpr hidden legal login masthead menu modal nav navbar navigation newsletter notice notices "
    "overlay pagination popup promo promoted promotion reader recommended related replies reply respond share sharing sidebar "
    "signup skip social sponsor sponsored subscribe tags teaser toolbar widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
NAMED_BOILERPLATE, NAMED_CONTENT = -8.0, 2.5
SAME_PARENT, NEIGHBOUR = 2.0, 0.7
WRAPS = 4  # an element with so many times the text of what is surely not boilerplate is no boilerplate itself


class Block:
    """One block's text, and what the classifier looks at."""

    __slots__ = ("text", "linked", "tag", "parent", "prior")

    def __init__(self, text: str, linked: int, tag: str, parent: int, prior: float):
        self.text, self.linked, self.tag, self.parent, self.prior = text, linked, tag, parent, prior

    def odds(self) -> float:
        """Log-odds that the block is content."""
        n = len(self.text)
        odds = self.prior - 1.0 + min(n, 200) / 80 - 4.0 * self.linked / n
        return odds + (0.8 if self.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") else 0.0)


def _named(attributes: str) -> float:
    """What an element's class, id and role say about its blocks."""
    names = set()
    for match in NAMES.finditer(attributes):
        names.update(NAME_PART.findall(LAYOUT_NAME.sub(" ", (match[1] or match[0]).lower())))
    if names & BOILERPLATE_NAMES:
        return NAMED_BOILERPLATE
    return NAMED_CONTENT if names & CONTENT_NAMES else 0.0


def _spare_wrappers(tags: list[str], above: list[int], named: list[float], text: list[int]) -> None:
    """Clears what speaks against elements that wrap the page's content, in ``named``.

    Elements are numbered in page order; ``above`` has their parents, ``text`` the
    length of their own unlinked text.  A form or a boilerplate name is overruled
    if the element holds the main element, or the longest article and more text than
    all that nothing speaks against, or most of the page's text and ``WRAPS`` times as much."""
    inside, doubted = list(text), [0] * len(tags)  # text in each element, and the part of it in doubtful elements
    for i in range(len(tags) - 1, 0, -1):
        if tags[i] == "form" or BY_TAG.get(tags[i], 0.0) >= 0:
            inside[above[i]] += inside[i]
            doubted[above[i]] += inside[i] if named[i] < 0 else doubted[i]
    core = max((i for i, tag in enumerate(tags) if tag in ("article", "main") and named[i] >= 0),
               key=lambda i: (tags[i] == "main", inside[i]), default=0)
    holders, i = set(), core
    while i:
        i = above[i]
        holders.add(i)
    free, sure = inside[0] - doubted[0], [True] * len(tags)
    for i in range(1, len(tags)):
        sure[i] = sure[above[i]] and (tags[i] == "form" or BY_TAG.get(tags[i], 0.0) >= 0)
        if named[i] < 0 and sure[i]:
            if (i in holders and (tags[core] == "main" or inside[i] > free)) or (2 * inside[i] > inside[0] and inside[i] > WRAPS * free):
                named[i] = 0.0
                free += inside[i] - doubted[i]
            else:
                sure[i] = False


def _tag_end(page: str, at: int, last_quotes: dict[str, int]) -> int:
    """Where the tag ends whose attributes start at ``at``.  As in browsers, a quote opens a
    value only after =, and > ends the tag anywhere else; a quote that is never closed is a
    character like any other."""
    while match := TAG_PART.search(page, at):
        at = match.end()
        if match[0] == ">":
            return at
        if at < last_quotes.get(page[at:at + 1], 0):
            at = page.index(page[at], at + 1) + 1
    return len(page)


def blocks_of(page: str) -> list[Block]:
    """The blocks of text of a page, in page order, as a browser would open and close elements."""
    found: list[Block] = []
    # Of every element: its tag, its parent, what its names (or being a form) say, and the length of its own unlinked text.
    tags, above, named, unlinked = [""], [0], [0.0], [0]
    owners: list[int] = []
    # Open elements: tag, number, links around, and the places here of the block and the section that they are in.
    open_: list[tuple[str, int, int, int, int]] = [("", 0, 0, 0, 0)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = SPACE.sub(" ", unescape("".join(pieces))).strip()
            if text:
                tag, owner = open_[open_[-1][3]][:2]
                parent = open_[open_[-1][4]][1]
                found.append(Block(text, min(linked, len(text)), tag, parent, 0.0))
                owners.append(owner)
                unlinked[owner] += len(text) - found[-1].linked
            pieces.clear()
        linked = 0

    def close(place: int) -> None:
        opened.subtract(e[0] for e in open_[place:])
        del open_[place:]

    last_quotes, last_end = {quote: page.rfind(quote) for quote in "\"'"}, page.rfind(">")
    while match := TOKEN.search(page, at):
        if match[3] and match.start() > last_end:
            break  # no tag, but a "less than"
        if match.start() > at:
            text = page[at:match.start()]
            pieces.append(text)
            linked += len(text) if open_[-1][2] else 0
        at = match.end()
        if match[3] is None:
            continue
        at = _tag_end(page, at, last_quotes)
        attributes, tag = page[match.end():at - 1], match[3].lower()
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if match[2]:
            if opened[tag]:
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag))
        elif tag not in VOID:
            if tag in CLOSES_PARAGRAPH and open_[open_[-1][3]][0] == "p":
                close(open_[-1][3])
            says = _named(attributes) if attributes and tag not in ("body", "html") else 0.0
            _, parent, links, block, section = open_[-1]
            above.append(parent)
            open_.append((tag, len(tags), links + (tag == "a"), len(open_) if tag in BLOCKS else block,
                          len(open_) if tag in SECTIONS else section))
            opened[tag] += 1
            tags.append(tag)
            named.append(says + BY_TAG["form"] if tag == "form" else says)
            unlinked.append(0)
    pieces.append(page[at:])
    flush()
    if min(named) < 0:
        _spare_wrappers(tags, above, named, unlinked)
    priors = [0.0]
    for i in range(1, len(tags)):
        before = priors[above[i]]
        if tags[i] == "header" and before > 2:
            priors.append(before)  # an article's own heading
        else:
            priors.append(before + named[i] + (0.0 if tags[i] == "form" else BY_TAG.get(tags[i], 0.0)))
    for block, owner in zip(found, owners):
        block.prior = priors[owner]
    return found


def minimum_cut(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (content or not) of least cost: a block pays its odds if it goes against
    them, and a tie (a, b, cost) its cost if its ends differ."""
    n = len(odds)
    around: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, cost in ties:
        around[a][b] = around[b][a] = around[a].get(b, 0.0) + cost
    label: list[bool | None] = [None] * n
    odds, queue = list(odds), deque(range(n))
    while queue:  # a block that no choice of its neighbours can sway is decided, and then weighs on them
        i = queue.popleft()
        if label[i] is None and abs(odds[i]) >= sum(around[i].values()):
            label[i] = odds[i] > 0
            for j, cost in around[i].items():
                odds[j] += cost if label[i] else -cost
                del around[j][i]
                queue.append(j)
            around[i] = {}
    rest = [i for i in range(n) if label[i] is None]
    if rest:
        source, sink = n, n + 1
        flow: dict[int, dict[int, float]] = {i: dict(around[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            a, b = (source, i) if odds[i] > 0 else (i, sink)
            flow[a][b] = abs(odds[i])
            flow[b].setdefault(a, 0.0)
        while True:
            before, queue = {source: source}, deque([source])
            while queue and sink not in before:
                i = queue.popleft()
                for j, room in flow[i].items():
                    if room > 1e-9 and j not in before:
                        before[j] = i
                        queue.append(j)
            if sink not in before:
                break
            path, j = [], sink
            while j != source:
                path.append((before[j], j))
                j = before[j]
            least = min(flow[a][b] for a, b in path)
            for a, b in path:
                flow[a][b] -= least
                flow[b][a] = flow[b].get(a, 0.0) + least
        for i in rest:
            label[i] = i in before
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """The content blocks of a page, white space evened out, two line ends between them."""
    blocks = blocks_of(page or "")
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEIGHBOUR))
        if block.parent in last:
            ties.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    content = minimum_cut([b.odds() for b in blocks], ties)
    return "\n\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    Null html counts as empty, and a page without content gives an empty text.
    Repeated rows give repeated results; other columns are ignored."""
    def of(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(page) for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(of, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
