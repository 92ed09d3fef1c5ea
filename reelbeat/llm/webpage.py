"""Main text of web pages by scoring their element tree.

Each text block gives points for its length and commas to the elements around it, fewer the further
out they are. A container's points are discounted by the share of its text that lies in links. The
best container is the article; siblings that look like more of it are kept too.

Class and id words can mark comments, sidebars and the like. Such parts are left out at first, but
as words can mislead, they are taken in where they hold nearly all there is to read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reelbeat.tables import load

# Elements whose text is never part of an article.
DROPPED = frozenset("script style noscript template head title nav footer aside button select option textarea input iframe svg object dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text; all others run on within a line.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul br".split()
)
# Class and id words that mark parts around an article, and those that mark the article itself.
CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|"
    r"notice|pager|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|side-?bar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)
# A name made of article words only, and one that tells which other parts a page has, as "has-sidebar" and "comments-open".
ARTICLE_NAME = re.compile(r"(?:article|body|content|entry|main|post|story|text)(?:[_-]+(?:article|body|content|entry|main|post|story|text))*", re.I)
STATE_NAME = re.compile(r"(?:has|with|no|without)[_-].+|.+[_-](?:open|closed|enabled|disabled)", re.I)
# Names of parts that hold what readers wrote.
COMMENTS = re.compile(r"(?:^|[_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[_-])", re.I)
# How much a part marked as clutter counts against text without such marks.
CLUTTER_WORTH = 0.05
CLUTTER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
# Start tags that end an open paragraph, and elements that end an open one of their own kind.
ENDS_PARAGRAPH = BLOCKS - {"br"}
REPEATS = frozenset("li dt dd tr td th option".split())
SPACE = re.compile(r"\s+")


def marks_clutter(named: str) -> bool:
    """Whether class and id words say that an element is no part of an article."""
    if not CLUTTER.search(named):
        return False
    names = named.split()
    return not any(ARTICLE_NAME.fullmatch(n) for n in names) and any(CLUTTER.search(n) and not STATE_NAME.fullmatch(n) for n in names)


def holds_comments(named: str) -> bool:
    """Whether class and id words say that an element holds readers' comments."""
    return marks_clutter(named) and any(COMMENTS.search(n) and not STATE_NAME.fullmatch(n) for n in named.split())


class Node:
    """An element; ``doubt`` is the number of elements marked as clutter that it lies in or is."""

    __slots__ = ("tag", "parent", "depth", "skip", "wanted", "doubt", "in_link", "in_article", "points", "length", "linked", "kept")

    def __init__(self, tag: str, parent: Node | None, skip: bool, wanted: bool, clutter: bool = False):
        self.tag, self.parent, self.skip, self.wanted = tag, parent, skip, wanted
        self.depth = parent.depth + 1 if parent else 0
        self.doubt = (parent.doubt if parent else 0) + clutter
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.points, self.length, self.linked, self.kept = 0.0, 0, 0, False


class Block(NamedTuple):
    owner: Node
    doubt: int
    text: str
    linked: int
    points: float


class PageTree(HTMLParser):
    """Builds the element tree and its text blocks, forgiving missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.here = self.root = Node("", None, False, False)
        self.nodes = [self.root]
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        # Of the open block, by doubt: the element it belongs to, its texts, and how much of them lies in links.
        self.parts: dict[int, tuple[Node, list[str], list[int]]] = {}

    def end_block(self) -> None:
        for doubt, (owner, parts, links) in self.parts.items():
            text = SPACE.sub(" ", "".join(parts)).strip()
            if text:
                self.blocks.append(Block(owner, doubt, text, sum(links), 1 + min(len(text) / 100, 3) + text.count(",")))
        self.parts = {}

    def close_to(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open ``tag``, unless one of ``within`` is open inside which it lies."""
        if not self.open[tag]:
            return
        node = self.here
        while node.tag != tag:
            if node.tag in within:
                return
            node = node.parent
        while self.here is not node.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self.close_to("p", ENDS_PARAGRAPH - {"p"})
        if tag in REPEATS:
            self.close_to(tag, frozenset(("ul", "ol", "dl", "table", "select")))
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")} if attrs else {}
        named = f"{given.get('class', '')} {given.get('id', '')}"
        around = tag in DROPPED or "hidden" in given or given.get("aria-hidden") == "true" or given.get("role", "") in CLUTTER_ROLES
        around |= tag == "header" and not self.here.in_article
        # Some pages lie in one form as a whole, so a form is only doubted.
        clutter = tag == "form" or (tag not in ("html", "body", "article", "main") and marks_clutter(named))
        around |= clutter and holds_comments(named)
        self.here = Node(tag, self.here, self.here.skip or around, tag in ("article", "main") or bool(ARTICLE.search(named)), clutter)
        self.nodes.append(self.here)
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if tag not in VOID:
            self.close_to(tag)

    def handle_data(self, data):
        if self.here.skip:
            return
        doubt = self.here.doubt
        if doubt not in self.parts:
            owner = self.here
            while owner.parent and owner.tag not in BLOCKS:
                owner = owner.parent
            self.parts[doubt] = (owner, [], [])
        _, parts, links = self.parts[doubt]
        parts.append(data)
        if self.here.in_link:
            links.append(len(data.strip()))


def worth(node: Node) -> float:
    """Points of a container after the discount for text in links."""
    return node.points * (1 - min(1.0, node.linked / max(1, node.length)))


def appeal(node: Node) -> float:
    """Worth of a container, raised where its name is that of an article."""
    return worth(node) * (1.5 if node.wanted else 1.0)


def best_container(nodes: list[Node], blocks: list[Block]) -> Node:
    """The container that the given blocks make the most appealing; nodes keep their points from it."""
    for node in nodes:
        node.points, node.length, node.linked = 0.0, 0, 0
    for block in blocks:
        node = block.owner
        node.length += len(block.text)
        node.linked += block.linked
        if node.parent and node.tag in ("p", "pre", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6"):
            node = node.parent
        for share in (1.0, 0.5, 1 / 3, 0.25):
            node.points += block.points * share
            if not node.parent:
                break
            node = node.parent
    for node in reversed(nodes):  # elements come after those they lie in
        if node.parent:
            node.parent.length += node.length
            node.parent.linked += node.linked
    return max((n for n in nodes if n.length), key=lambda n: (appeal(n), -n.depth))


def article_lines(nodes: list[Node], blocks: list[Block]) -> tuple[list[str], float]:
    """The article among the given blocks, and the appeal of its container."""
    best = best_container(nodes, blocks)
    found = appeal(best)
    outer = best  # an article's parts can be scored apart: take the article whole
    while outer.parent:
        outer = outer.parent
        if outer.tag in ("article", "main"):
            best = outer
    for node in nodes:
        node.kept = node is best or (node.parent is not None and node.parent.kept)
        if node.parent is best.parent and node is not best and node.length and (not node.parent or node.doubt == node.parent.doubt):
            density = node.linked / node.length
            alike = worth(node) >= 0.2 * worth(best) and node.tag == best.tag
            prose = node.tag == "p" and density < 0.25 and (node.length > 80 or density == 0)
            node.kept |= density < 0.5 and (alike or prose)
    lines = [block.text for block in blocks if block.owner.kept]
    return lines, found


def main_text(html: str) -> str:
    """The article of a page: white space inside a block becomes one space, blocks one line each."""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    tree.end_block()
    lines: list[str] = []
    most = 0.0
    for doubt in sorted({b.doubt for b in tree.blocks}):
        blocks = [b for b in tree.blocks if b.doubt <= doubt]
        # No container can be worth more than all points, so most pages need no second look.
        if lines and 1.5 * CLUTTER_WORTH * sum(b.points for b in blocks) <= most:
            continue
        told, found = article_lines(tree.nodes, blocks)
        if not lines or CLUTTER_WORTH * found > most:
            lines, most = told, found
    return "\n".join(lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; NULL or empty html gives an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) if isinstance(h, str) else "" for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(load(spark, data_dir, "pages"))
