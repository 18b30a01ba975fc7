"""Extract the main text of web pages by scoring the tree of their containers.

Every block of text gives points for its length and commas, fewer the more of it is link text, to the
container it stands in and, in falling parts, to the containers around that one. The container with the
most points holds the article; its siblings are kept where they have a good part of its points. What
tags or class names mark as menus, adverts, comments and the like never counts and is never kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from editlake.llm.words import slices

_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that never hold article text.
DROPPED = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas", "head"}
#: Words in class, id or role names that mark page furniture.
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "recommended",
    "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "param", "track"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
_ARTICLES = {"article", "main"}
_LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption", "caption"}
#: An element that closes an open one of these before it starts.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class _Node:
    name: str
    parent: _Node | None
    dropped: bool
    points: float = 0.0
    blocks: list[int] = field(default_factory=list)


def _is_furniture(name: str, attributes: str, inside_article: bool) -> bool:
    if name in DROPPED or (name == "header" and not inside_article):
        return True
    if not attributes or name in _ARTICLES or name in ("html", "body"):
        return False
    words = {w.lower() for m in _NAMES.finditer(attributes) for w in _NAME_PART.findall(m[1] or m[2] or m[3] or "")}
    return bool(words & (FURNITURE - {"header"} if inside_article else FURNITURE)) or bool(_HIDDEN.search(attributes))


def _blocks(page: str) -> list[tuple[_Node, str, float]]:
    """Every block of text that isn't page furniture, with its container and the share of link text."""
    at = root = _Node("", None, False)
    blocks: list[tuple[_Node, str, float]] = []
    text: list[str] = []
    linked, link_depth, skip_depth = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split()) if text else ""
        if words and not at.dropped:
            blocks.append((at, words, min(1.0, linked / len(words))))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not skip_depth:
            text.append(piece)
            linked += len(piece) * bool(link_depth)

    position = 0
    for tag in _TAG.finditer(page):
        add(page[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                link_depth = 0 if tag["close"] else 1
            if tag["close"]:
                skip_depth = max(0, skip_depth - 1) if skip_depth else 0
            elif skip_depth or (tag["rest"].strip() and name not in _VOID and _is_furniture(name, tag["rest"], True)):
                skip_depth += name not in _VOID
            continue
        if name == "br":
            add(" ")
            continue
        end_block()
        link_depth = skip_depth = 0
        if tag["close"]:
            node = at
            while node is not root and node.name != name:
                node = node.parent
            at = node.parent if node is not root else at
        elif name not in _VOID:
            if at.name == "p":
                at = at.parent
            node = at
            while node is not root and name in _CLOSES and node.name not in ("ul", "ol", "dl", "table"):
                if node.name in _CLOSES[name]:
                    at = node.parent
                    break
                node = node.parent
            around, inside = at, False
            while around is not None and not inside:
                inside, around = around.name in _ARTICLES, around.parent
            at = _Node(name, at, at.dropped or _is_furniture(name, tag["rest"], inside))
    add(page[position:])
    end_block()
    return blocks


def main_text(page: str) -> str:
    """The article of ``page``: one line for each block, or an empty string."""
    blocks = _blocks(page)
    containers: dict[int, _Node] = {}
    for i, (node, text, linked) in enumerate(blocks):
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
        around, share = node.parent if node.name in _LEAVES and node.parent else node, 1
        while around is not None:
            containers[id(around)] = around
            around.points += points / share
            around.blocks.append(i)
            around, share = around.parent, share + 1
    if not containers:
        return ""
    best = max(containers.values(), key=lambda node: node.points)
    around = best
    while around is not None:  # an article that the page marks is kept whole
        if around.name in _ARTICLES:
            best = around
            break
        around = around.parent
    kept = set(best.blocks)
    if best.parent is not None:
        for node in containers.values():
            if node.parent is best.parent and node.points >= max(3.0, 0.2 * best.points):
                kept.update(node.blocks)
        for i, (node, text, linked) in enumerate(blocks):
            if node.parent is best.parent and node.name in _LEAVES and linked < 0.25 and (node.name[0] == "h" or len(text) > 80):
                kept.add(i)
    return "\n".join(blocks[i][1] for i in sorted(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    A null page, or one without text, gives an empty text. Character references are decoded, white space
    inside a block becomes one space and blocks are lines. Repeated rows give repeated results, an empty
    table an empty one, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = pa.array([main_text(page or "") for page in part.column("html").to_pylist()], pa.string())
            yield pa.record_batch([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return source.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
