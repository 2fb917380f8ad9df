"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas.  It passes them to its
parent in full and to the ancestors above in falling shares; a container's sum is
discounted by its link density (the share of its text that is link text).  The best
container is found; inside an article or main element it stands for that whole element.
What stands beside it is kept at any length, unless it consists of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.DOTALL)
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "iframe", "object", "svg", "math", "textarea", "title"}
# Of these, the ones that may be closed in their own tag.
FOREIGN = {"svg", "math"}
# Elements around an article that are never part of it.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "img", "wbr"}
# A new one of these closes an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "blockquote", "div", "dl", "fieldset", "figure", "h1", "h2", "h3", "h4", "h5",
                  "h6", "hr", "main", "ol", "pre", "section", "table", "ul"} | ASIDE
# Words in class, id or role that mark what surrounds an article, unless they tell whether
# there is such a thing at all, as in "no-sidebar".
UNWANTED = re.compile(r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
                      r"|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|notice|pagination|popup|promo\w*"
                      r"|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
                      r"(?:$|[\s_-])", re.IGNORECASE)
# Blocks of text, which pass their points to the container around them.
TEXT_BLOCKS = {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}
# Text that belongs to what is around it, whatever its own class says.
ARTICLE_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
SPACE = re.compile(r"\s+")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Blocks beside the article with at least this share of link text are lists of links.
LINK_LIST = 0.25


class Node:
    __slots__ = ("tag", "parent", "children", "unwanted", "score", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, unwanted: bool = False) -> None:
        self.tag, self.parent, self.unwanted = tag, parent, unwanted
        self.children: list[Node | str] = []
        self.score, self.length, self.linked = 0.0, 0, 0


def _is_unwanted(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    if tag in ("body", "html", "article", "main") or tag in ARTICLE_TEXT or "=" not in attributes:
        return False
    return any(UNWANTED.search(a or b or c) for _, a, b, c in ATTRIBUTE.findall(attributes))


def _closed(node: Node, last: Node, opened: Counter[str]) -> Node:
    """The element that text goes to when ``last`` and all inside it down to ``node`` end."""
    while node is not last.parent:
        opened[node.tag] -= 1
        node = node.parent
    return node


def parse(html: str) -> tuple[Node, list[Node]]:
    """Element tree of a page, and its elements in page order.  Mends what browsers mend:
    missing end tags, stray end tags, and paragraphs inside paragraphs."""
    root = node = Node("html", None)
    nodes, at, position = [root], 0, 0
    opened: Counter[str] = Counter()  # so that no search for an open element is in vain
    while found := TAG.search(html, position):
        if found.start() > at:
            node.children.append(html[at:found.start()])
        at = position = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing:
            open_ = node if opened[tag] else root
            while open_ is not root and open_.tag != tag:
                open_ = open_.parent if open_.tag in INLINE or tag not in INLINE else root
            if open_ is not root:
                node = _closed(node, open_, opened)
            continue
        if tag in FOREIGN and attributes.endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = position = end.end() if end else len(html)
            continue
        closes = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        last, open_, left = None, node, sum(opened[c] for c in closes)
        while left and (open_.tag in INLINE or open_.tag in closes):
            if open_.tag in closes:
                last, left = open_, left - 1
            open_ = open_.parent
        if last is not None:
            node = _closed(node, last, opened)
        child = Node(tag, node, _is_unwanted(tag, attributes))
        node.children.append(child)
        nodes.append(child)
        if tag not in VOID and not attributes.endswith("/"):
            node = child
            opened[tag] += 1
    if at < len(html):
        node.children.append(html[at:])
    return root, nodes


def text_blocks(top: Node) -> list[str]:
    """Text of each block below ``top`` in page order, blanks collapsed."""
    blocks, run = [], []

    def end_block() -> None:
        text = SPACE.sub(" ", unescape("".join(run))).strip()
        if text:
            blocks.append(text)
        run.clear()

    stack: list[Node | str | None] = [top]
    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            run.append(item)
        elif item.tag == "br":
            run.append(" ")
        elif not item.unwanted:
            if item.tag not in INLINE:
                end_block()
                stack.append(None)
            stack.extend(reversed(item.children))
    end_block()
    return blocks


def _measure(nodes: list[Node]) -> None:
    """Text and link lengths of each element, and the points passed up by paragraphs."""
    for node in reversed(nodes):
        own = [c for c in node.children if isinstance(c, str)]
        node.length += sum(len(s.strip()) for s in own)
        if node.tag == "a":
            node.linked = node.length
        if node.parent is not None and not node.unwanted:
            node.parent.length += node.length
            node.parent.linked += node.linked
    for node in nodes:
        if node.tag in INLINE or node.unwanted:
            continue
        own = "".join(c for c in node.children if isinstance(c, str))
        size = sum(len(c.strip()) if isinstance(c, str) else c.length for c in node.children
                   if isinstance(c, str) or c.tag in INLINE)
        if size == 0:
            continue
        points = size / 100 + own.count(",") + (1 if size >= 25 else 0)
        holder = node.parent if node.tag in TEXT_BLOCKS and node.parent else node
        share = 1.0
        while holder is not None and share > 0.05:
            holder.score += points * share
            holder, share = holder.parent, share / 2


def _density(node: Node) -> float:
    return node.linked / node.length if node.length else 0.0


def main_text(html: str) -> str:
    """The article of a page as text blocks joined by line breaks; empty if it has none."""
    root, nodes = parse(html)
    hidden = set()
    for node in nodes:
        if node.unwanted or id(node.parent) in hidden:
            hidden.add(id(node))
            node.unwanted = True
    _measure(nodes)
    scored = {id(n): n.score * (1 - _density(n)) for n in nodes if not n.unwanted and n.tag not in INLINE | VOID}
    best = max((n for n in nodes if id(n) in scored and n.tag not in TEXT_BLOCKS), key=lambda n: scored[id(n)], default=root)
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    for tag in ("main", "article"):
        best = next((n for n in reversed(around) if n.tag == tag), best)
    if best.parent is None:
        return "\n".join(text_blocks(best))
    kept, run = [], Node("div", None)
    for sibling in [*best.parent.children, None]:
        if isinstance(sibling, str) or sibling is not None and sibling.tag in INLINE | {"br"}:
            run.children.append(sibling)
            continue
        linked = sum(c.linked for c in run.children if isinstance(c, Node))
        length = sum(len(c.strip()) if isinstance(c, str) else c.length for c in run.children)
        if linked < LINK_LIST * length:
            kept += text_blocks(run)
        run = Node("div", None)
        if sibling is not None and (sibling is best or sibling.tag in HEADINGS or _density(sibling) < LINK_LIST):
            kept += ([] if sibling.unwanted else text_blocks(sibling))
    return "\n".join(kept)


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the article text of column ``html`` in column ``into``.

    Null and empty pages, and pages without text, give an empty string.  A column already
    named ``into`` is replaced; other columns and repeated rows stay as they are."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) if page else "" for page in batch], dtype=object)

    return pages.withColumn(into, extract(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
