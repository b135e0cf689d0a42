"""The main text of web pages, by composite text density.

A page becomes a tree of its block elements. Elements that say what they are (navigation,
adverts, forms, comments) are left out, unless they hold the article. Every other node gets a
density: characters per tag, lowered by the share of linked text. The node whose children
have the largest densities in sum lies in the article, which is all of the outermost article
or main element around it. Parts beside the article count as well if they are at least as
dense as the sparsest node on the path from there up to the body. On a page without such an
element nothing says where the article ends, so all parts count but those that are mostly
links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.text_arrays import slices

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)")
UNSEEN = re.compile(r"""(?:^|\s)style\s*=\s*(?:"[^"]*|'[^']*|[^\s"']*)\bdisplay\s*:\s*none""")

#: Their content is text up to the end tag, not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
LEFT_OUT = {
    "head", "nav", "footer", "aside", "button", "select", "template", "svg", "menu",
    "dialog", "canvas", "object", "audio", "video", "datalist",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hgroup", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *LEFT_OUT,
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in an element's class, id or role that say it is not the article.
BOILERPLATE = {
    "ad", "ads", "adv", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
    "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "promotion", "related", "replies", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Inside an article, a name says so only if the rest of it is one of these: "related-links"
#: are not part of the text, "related-work" is.
PARTS_OF_A_PAGE = {
    "area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "container", "content",
    "footer", "form", "group", "icons", "inline", "inner", "item", "items", "link", "links", "list", "media",
    "outer", "panel", "posts", "row", "section", "signup", "slot", "thread", "top", "unit", "wrap", "wrapper",
}
#: "has-sidebar" and "no-comments" speak of what an element holds, not of what it is.
HOLDS = re.compile(r"(?<![^\s\"'])(?:has|no|with|without)[-_][^\s\"']*")
#: An opening tag ends an open element of these kinds.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"},
}


class Node:
    __slots__ = (
        "parent", "name", "dropped", "doubted", "chars", "linked", "tags", "links", "total", "density", "chosen",
    )

    def __init__(self, parent: Node | None, name: str, dropped: bool, doubted: bool):
        self.parent, self.name, self.dropped, self.doubted = parent, name, dropped, doubted
        self.chars = self.linked = self.tags = self.links = 0
        self.total = self.density = 0.0
        self.chosen = False


def _is_hidden(attributes: str) -> bool:
    """Whether an attribute hides the element; other attributes may hold the same words."""
    lowered = attributes.lower()
    if "hidden" in lowered and HIDDEN.search(QUOTED.sub('""', lowered)):
        return True
    return "none" in lowered and bool(UNSEEN.search(lowered))


def _is_left_out(name: str, attributes: str, inside: set[str]) -> bool:
    if name in LEFT_OUT or (name == "header" and not inside & {"article", "main"}):
        return True
    return name not in ("html", "body", "article", "main") and _is_hidden(attributes)


def _is_doubted(name: str, attributes: str, inside: set[str]) -> bool:
    """Whether it is a form or named like boilerplate, which wrappers of a whole page can be too."""
    if name == "form":
        return True
    if not attributes or name in ("html", "body", "main") or name in HEADINGS:
        return False
    for value in NAMES.findall(attributes):
        for own in HOLDS.sub("", value.lower()).split():
            words = set(re.findall("[a-z]+", own))
            if words & BOILERPLATE and ("article" not in inside or words <= BOILERPLATE | PARTS_OF_A_PAGE):
                return True
    return False


def _drop_doubted(nodes: list[Node]) -> None:
    """Drop the doubted elements and all in them, except those that hold the page's article.

    That is a main element; an article, if none stands outside doubted elements; or over half
    of the page's unlinked text, if that is not just longer than the article beside it. Text
    inside a further doubted element counts for that one alone. An article named like a
    comment does not count as one, but is only dropped with what is around it.
    """
    nodes = [node for node in nodes if not node.dropped]
    plain = {id(node): max(node.chars - node.linked, 0) for node in nodes}
    half = sum(plain.values()) / 2
    articles = {id(node) for node in nodes if node.name == "article" and not node.doubted}
    for node in reversed(nodes[1:]):
        if not node.doubted:
            plain[id(node.parent)] += plain[id(node)]
        if id(node) in articles:
            articles.add(id(node.parent))
    outside, within, standing = {id(nodes[0])}, set(), False
    for node in nodes[1:]:
        marked = node.name in ("article", "main")
        if marked or id(node.parent) in within:
            within.add(id(node))
        if id(node.parent) in outside and not node.doubted:
            outside.add(id(node))
            standing = standing or marked and plain[id(node)] > 0
    kept = set()
    for node in reversed(nodes[1:]):
        own = id(node)
        most = node.doubted and plain[own] > half
        if standing:
            holds = most and (own in within or own in articles)
        else:
            holds = most or own in articles
        if holds or own in kept or node.name == "main":
            kept |= {own, id(node.parent)}
    for node in nodes[1:]:
        doubted = node.doubted and node.name != "article" and id(node) not in kept
        node.dropped = node.parent.dropped or doubted


def parse(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The page's block elements in page order, and its text blocks with their elements."""
    root = Node(None, "", False, False)
    nodes, stack, blocks = [root], [root], []
    open_names: Counter[str] = Counter()
    run: list[str] = []
    at, link = 0, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text and not stack[-1].dropped:
            blocks.append((stack[-1], text))
            stack[-1].chars += len(text)

    def close(names: set[str]) -> None:
        while stack[-1].name not in names:
            open_names[stack.pop().name] -= 1
        open_names[stack.pop().name] -= 1

    while True:
        found = TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            run.append(text)
            if link:
                stack[-1].linked += len(text)
        if not found:
            break
        at = found.end()
        ending, name, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not name:
            continue
        name = name.lower()
        if name in RAW and not ending:
            stop = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(html, at)
            at = stop.start() if stop else len(html)
        elif name == "a":
            link = 0 if ending else 1
            stack[-1].links += not ending
            stack[-1].tags += not ending
        elif name in ("br", "hr"):
            run.append(" ")
        elif name not in BLOCKS:
            stack[-1].tags += not ending
        elif ending:
            if open_names[name]:
                end_block()
                close({name})
        else:
            end_block()
            if stack[-1].name == "p":
                close({"p"})
            ended = CLOSES.get(name, set())
            if stack[-1].name in ended:
                close(ended)
                if name == "tr" and stack[-1].name == "tr":
                    close({"tr"})
            parent = stack[-1]
            inside = {k for k in ("article", "main") if open_names[k]}
            dropped = parent.dropped or _is_left_out(name, attributes, inside)
            node = Node(parent, name, dropped, not dropped and _is_doubted(name, attributes, inside))
            nodes.append(node)
            if name not in VOID and not attributes.endswith("/"):
                stack.append(node)
                open_names[name] += 1
    end_block()
    if any(node.doubted for node in nodes):
        _drop_doubted(nodes)
    return nodes, [(node, text) for node, text in blocks if not node.dropped]


def _weigh(nodes: list[Node]) -> None:
    """Sum characters and tags up the tree and set each node's density and its children's."""
    for node in reversed(nodes[1:]):
        if not node.dropped:
            up = node.parent
            up.chars, up.linked = up.chars + node.chars, up.linked + node.linked
            up.tags, up.links = up.tags + node.tags + 1, up.links + node.links
    whole = nodes[0]
    share = whole.linked / max(whole.chars, 1)
    for node in nodes:
        if node.dropped or not node.chars:
            continue
        chars, linked = node.chars, min(node.linked, node.chars)
        plain = max(chars - linked, 1)
        scale = log(log(chars / plain * linked + share * chars + e) + e - 1)
        worth = log(max(chars / max(linked, 1) * max(node.tags, 1) / max(node.links, 1), 1) + 1)
        node.density = chars / max(node.tags, 1) * worth / max(scale, 1e-9)
        if node.parent:
            node.parent.total += node.density


def main_text(html: str) -> str:
    """The article's text blocks in page order, one a line."""
    nodes, blocks = parse(html)
    if not blocks:
        return ""
    _weigh(nodes)
    best = max(nodes, key=lambda node: node.total)
    path, node = [], best
    while node:
        path.append(node)
        node = node.parent
    least = min(node.density for node in path)
    marked = [node for node in path if node.name in ("article", "main")]
    article = marked[-1] if marked else best
    on_path = set(map(id, path[path.index(article) + 1 :]))

    def belongs(node: Node) -> bool:
        if node.density >= least:
            return True
        return not marked and (node.name in HEADINGS or 2 * node.linked <= node.chars)

    for node in nodes:
        up = node.parent
        node.chosen = node is article or bool(up) and (
            up.chosen or id(up) in on_path and id(node) not in on_path and belongs(node)
        )
    return "\n".join(text for node, text in blocks if node.chosen or id(node) in on_path)


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """All columns of ``pages`` but the HTML, and the page's main ``text``.

    A NULL or empty page, or one without an article, gives an empty text. White space inside
    a block becomes one space, character references are decoded, and blocks are joined by
    line feeds. Repeated rows each get their text; a column already named ``text`` is
    replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    schema = pages.select(*kept, F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                texts = [main_text(page or "") for page in part.column(html).to_pylist()]
                yield pa.record_batch(
                    [*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                    names=[*kept, "text"],
                )

    return pages.select(*kept, html).mapInArrow(extract, schema)
