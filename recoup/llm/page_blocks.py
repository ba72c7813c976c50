"""Parsing an HTML page into text blocks and the layout nodes that contain them.

A node's key identifies its path within the site: the host, then each element's tag, classes and
rank among siblings with the same signature. Equal keys on different pages refer to the same node of
the site style tree. Plain paragraphs, headings, lists and similar elements count as content of the
enclosing node rather than as nodes, so that articles of any length map to the same node.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

from recoup.llm.markup import END, START, parse_attributes, iter_html_events

PAGE_SCHEMA = (
    "nodes array<struct<node: long, style: long, closeness: int, role: string>>, "
    "blocks array<struct<node: long, text: string, link_chars: int>>"
)
# Node roles declared by the markup: an article, content inside an article or the main element,
# boilerplate (FURNITURE), or undeclared.
ARTICLE = "article"
CONTENT = "content"
FURNITURE = "furniture"
UNKNOWN = "unknown"

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figcaption",
}
_LAYOUT_TAGS = {
    *(
        "div",
        "section",
        "article",
        "main",
        "header",
        "footer",
        "nav",
        "aside",
        "form",
        "menu",
    ),
    *("table", "caption", "tr", "td", "th", "figure", "address", "details", "summary"),
    *("center", "dialog", "fieldset", "hgroup"),
}
_VOID_TAGS = {
    *(
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "source",
    ),
    *("track", "wbr"),
}
_NON_TEXT_TAGS = {
    "template",
    "svg",
    "object",
    "canvas",
    "select",
    "button",
    "label",
    "audio",
    "video",
}
_IMPLIED_TAGS = {"html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes when one is the innermost block.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = {
    *(
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "search",
    ),
    *(
        "footer",
        "contentinfo",
        "masthead",
        "banner",
        "sidebar",
        "complementary",
        "related",
    ),
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
        "share",
        "social",
    ),
    *(
        "cookie",
        "cookies",
        "consent",
        "notice",
        "popup",
        "modal",
        "newsletter",
        "subscribe",
    ),
    *("comment", "comments", "reply", "replies"),
}
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_LETTERS = re.compile(r"[a-z]+")
_NAME_PARTS = re.compile(r"[a-z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class _Node:
    tag: str
    signature: str
    parent: "_Node | None"
    is_marked: bool = False
    rank: int = 0
    children: dict[str, int] = field(default_factory=dict)
    style: list[str] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)
    key: int = 0
    headlines: int = 0
    closeness: int = 0
    role: str = UNKNOWN


def parse_page(host: str, html: str) -> tuple[list[tuple], list[tuple]]:
    """Return the nodes with text and the blocks in page order, matching ``PAGE_SCHEMA``.

    Accepts any markup, even if malformed.
    """
    parser = _PageParser(html)
    root, *descendants = parser.nodes
    root.key = _hash(host)
    for node in descendants:
        n_siblings = node.parent.children[node.signature]
        node.key = _hash(f"{node.parent.key} {node.signature} {node.rank}/{n_siblings}")
    _assign_roles(parser.nodes)
    _assign_headline_closeness(parser.nodes)
    _confine_to_declared_content(parser.nodes, parser.blocks)
    text_nodes = dict.fromkeys(node for node, _, _ in parser.blocks)
    return (
        [
            (node.key, _hash(" ".join(node.style)), node.closeness, node.role)
            for node in text_nodes
        ],
        [(node.key, text, link_chars) for node, text, link_chars in parser.blocks],
    )


def _hash(text: str) -> int:
    return xxh64_intdigest(text) >> 1


def _assign_roles(nodes: list[_Node]) -> None:
    """Assign each node its declared or inherited role. Parents must precede their children."""
    for node in reversed(nodes[1:]):
        node.parent.holds |= node.holds
    for node in nodes[1:]:
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        wraps_article = "main" in node.holds or node.holds >= {"h1", "p"}
        is_site_header = node.tag == "header" and node.parent.role != CONTENT
        if (
            node.parent.role == FURNITURE
            or is_site_header
            or node.is_marked
            and not wraps_article
        ):
            node.role = FURNITURE
        else:
            node.role = CONTENT if node.tag in ("article", "main") else node.parent.role


def _assign_headline_closeness(nodes: list[_Node]) -> None:
    """Set each node's ``closeness`` to the number of nested headline containers it belongs to.

    A headline container holds every headline and at least one paragraph. Parts of an article and
    repeated sibling sections do not qualify, since the main content continues beyond them.
    """
    for node in reversed(nodes[1:]):
        node.headlines *= node.role != FURNITURE
        node.parent.headlines += node.headlines
    container = nodes[0]
    for node in nodes[1:]:
        node.closeness = node.parent.closeness
        if node.parent is container and node.headlines == container.headlines > 0:
            is_repeated = (
                node.signature != "div" and container.children[node.signature] > 1
            )
            if "p" in node.holds and container.tag != "article" and not is_repeated:
                node.closeness += 1
                container = node


def _confine_to_declared_content(nodes: list[_Node], blocks: list[tuple]) -> None:
    """If the markup reliably identifies the main content, mark everything else as boilerplate."""
    prose_chars = Counter()
    for node, text, link_chars in blocks:
        prose_chars[node.role] += len(text) - link_chars
    content_has_headline = any(
        node.role == CONTENT and "h1" in node.holds for node in nodes
    )
    if prose_chars[CONTENT] > (0 if content_has_headline else prose_chars[UNKNOWN]):
        for node in nodes:
            if node.role != CONTENT:
                node.role = FURNITURE
            elif node.tag == "article":
                node.role = ARTICLE


class _PageParser:
    def __init__(self, html: str):
        self.nodes = [_Node("body", "body", None)]
        self.blocks: list[tuple[_Node, str, int]] = []
        # Per open element: (tag, innermost block tag, innermost node, whether to skip its text).
        self._stack = [("", "", self.nodes[0], False)]
        self._open: Counter = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        for kind, value, attrs in iter_html_events(html):
            if kind == START:
                self._start(value, attrs)
            elif kind == END:
                self._end(value)
            else:
                self._add_text(value)
        self._end_block()

    def _start(self, tag: str, attrs: str) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        is_block = tag in _PROSE_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_block()
            while (
                inner := self._stack[-1][1]
            ) == "p" or inner in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end(inner)

        _, block_tag, node, skip_text = self._stack[-1]
        names, hidden = _parse_presentation(attrs) if attrs else ("", False)
        is_boilerplate = bool(names) and _has_boilerplate_name(names)
        if is_block:
            block_tag = tag
            node = self._enter(node, tag, names, is_boilerplate)
        skip_text = (
            skip_text
            or hidden
            or tag in _NON_TEXT_TAGS
            or is_boilerplate
            and not is_block
        )
        self._stack.append((tag, block_tag, node, skip_text))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        is_block = tag in _PROSE_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_block()
        while self._open[tag]:
            if self._stack[-1][2] is not self._stack[-2][2]:
                self._end_block()
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _add_text(self, data: str) -> None:
        if not self._stack[-1][3]:
            self._text.append(data)
            if self._open["a"]:
                self._link_chars += len(data)

    def _enter(
        self, parent: _Node, tag: str, names: str, is_boilerplate: bool
    ) -> _Node:
        signature = ".".join([tag, *_LETTERS.findall(names)]) if names else tag
        parent.style.append(signature)
        node = parent
        if tag in _LAYOUT_TAGS or names:
            rank = parent.children[signature] = parent.children.get(signature, 0) + 1
            node = _Node(
                tag, signature, parent, is_boilerplate or tag in _BOILERPLATE_TAGS, rank
            )
            self.nodes.append(node)
        if tag in ("main", "h1", "p"):
            node.holds.add(tag)
            node.headlines += tag == "h1"
        return node

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    (self._stack[-1][2], text, min(self._link_chars, len(text)))
                )
            self._text, self._link_chars = [], 0


def _parse_presentation(attrs: str) -> tuple[str, bool]:
    """Return an element's class, id and role as one string, and whether it is hidden."""
    values = parse_attributes(attrs.lower())
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return names, hidden or bool(_HIDDEN_STYLE.search(values.get("style", "")))


def _has_boilerplate_name(names: str) -> bool:
    return not _BOILERPLATE_WORDS.isdisjoint(
        _NAME_PARTS.findall(_MODIFIER.sub("", names))
    )
