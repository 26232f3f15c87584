"""Parse a web page into a tree of block elements, with one leaf per text block.

Inline elements never split a text block. However, a named inline element that wraps whole blocks, such as a web
component or an ad slot, becomes a node like a ``<div>`` so that its names are available as features.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by behaviour. Block tags split the surrounding text; all others, even unknown ones, are inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
_NON_TEXT_TAGS = frozenset(
    """annotation audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_FORM_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
_NAMING_ATTRIBUTES = (
    "class",
    "role",
    "itemprop",
    "id",
    "data-component",
    "data-module",
    "data-testid",
)
# Maps ARIA landmark roles to their equivalent HTML tags.
_LANDMARK_ROLES = {
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "main": "main",
    "navigation": "nav",
    "search": "search",
}
# Inside these tags, the names of inline elements describe styling rather than semantics.
_STYLED_TAGS = HEADING_TAGS | {"p", *_IMPLIED_END_TAGS}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TEXT_TAG = "#text"


@dataclass
class Node:
    """An element or a ``text`` block. ``names`` holds an element's class, role and id, e.g. ``id=top``."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    is_hidden: bool = False
    has_controls: bool = False
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the root and all nodes with visible text, in document order.

    Malformed markup is repaired as a browser would repair it.
    """
    builder = _TreeBuilder()
    # HTMLParser fails on unknown marked sections, whereas browsers treat them as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return builder.nodes


@dataclass
class _InlineElement:
    """An inline element. ``node`` is set once the element is found to wrap whole blocks."""

    tag: str
    attributes: dict[str, str]
    is_open: bool = True
    node: Node | None = None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#page", 0, 0)]
        self._path = [0]
        self._end_tags = [""]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        # Stack and per-tag counts of the current non-text element and the elements open inside it.
        self._muted_by, self._open_muted = [], Counter()
        # Open inline elements by tag, and the named ones that enclose all of the current block so far.
        self._inline = defaultdict(list)
        self._wrappers = []
        # Outermost wrapper that ended within the current block. It is closed once the block ends.
        self._ended: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._path[-1]].has_controls = True
        if tag in _NON_TEXT_TAGS or (self._muted_by and tag not in _VOID_TAGS):
            self._muted_by.append(tag)
            self._open_muted[tag] += 1
        elif self._muted_by:
            return
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _LINE_BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = (
                HEADING_TAGS if tag in HEADING_TAGS else _IMPLIED_END_TAGS.get(tag, ())
            )
            while self._end_tags[-1] == "p" or self._end_tags[-1] in tags_to_close:
                self._close_element()
            self._open_element(tag, {name: value or "" for name, value in attrs})
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._open_inline(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if (
            tag in HEADING_TAGS
            and not self._muted_by
            and self._end_tags[-1] in HEADING_TAGS
        ):
            tag = self._end_tags[-1]
        if self._open_muted[tag]:
            while self._close_muted() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif self._inline.get(tag):
            self._close_inline(tag)
        elif self._open[tag] and tag in _BLOCK_TAGS:
            # Unclosed non-text elements, such as <button> or <svg>, end with their enclosing element.
            while self._muted_by:
                self._close_muted()
            self.end_block()
            while self._close_element() != tag:
                pass
        elif tag == "p" and not self._muted_by:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._muted_by and (self._pieces or not data.isspace()):
            while (
                self._wrappers and not self._wrappers[-1].is_open and not data.isspace()
            ):
                self._wrappers.pop()
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self.end_block()
        while len(self._path) > 1:
            self._close_element()

    def end_block(self) -> None:
        for wrapper in self._wrappers:
            wrapper.node = self._open_element(wrapper.tag, wrapper.attributes)
            if not wrapper.is_open:
                self._ended = self._ended or wrapper.node
        if (text := " ".join("".join(self._pieces).split())) and not self.nodes[
            self._path[-1]
        ].is_hidden:
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    self._path[-1],
                    len(self._path),
                    text=text,
                    link_chars=link_chars,
                )
            )
        while self._is_on_path(self._ended):
            self._close_element()
        self._pieces, self._link_chars, self._wrappers, self._ended = [], 0, [], None

    def _is_on_path(self, node: Node | None) -> bool:
        return (
            bool(node)
            and node.depth < len(self._path)
            and self.nodes[self._path[node.depth]] is node
        )

    def _open_inline(self, tag: str, attributes: dict[str, str]) -> None:
        element = _InlineElement(tag, attributes)
        self._inline[tag].append(element)
        is_styled = (
            self._end_tags[-1] in _STYLED_TAGS
            or self._open["pre"]
            or self._inline["code"]
        )
        if not self._pieces and not is_styled and _extract_names(tag, attributes):
            self._wrappers.append(element)

    def _close_inline(self, tag: str) -> None:
        element = self._inline[tag].pop()
        element.is_open = False
        if self._is_on_path(element.node):
            self._ended = element.node
            if not self._pieces or self._end_tags[-1] in _BLOCK_TAGS:
                self.end_block()
        elif not self._pieces and self._wrappers and self._wrappers[-1] is element:
            self._wrappers.pop()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> Node:
        node_tag = tag if tag in _BLOCK_TAGS else "div"
        node = Node(
            node_tag,
            self._path[-1],
            len(self._path),
            is_hidden=self.nodes[self._path[-1]].is_hidden,
        )
        if attributes or node_tag != tag:
            node.names = _extract_names(tag, attributes)
            if node_tag in ("div", "section"):
                node.tag = _LANDMARK_ROLES.get(attributes.get("role"), node_tag)
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            ):
                node.is_hidden = True
        self._path.append(len(self.nodes))
        self._end_tags.append(tag)
        self._open[tag] += 1
        self.nodes.append(node)
        return node

    def _close_muted(self) -> str:
        tag = self._muted_by.pop()
        self._open_muted[tag] -= 1
        return tag

    def _close_element(self) -> str:
        if self._path.pop() == len(self.nodes) - 1:
            self.nodes.pop()
        tag = self._end_tags.pop()
        self._open[tag] -= 1
        return tag


def _extract_names(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Return ``key=value`` names, treating a custom element's tag as a class and ``aria-label`` as an id."""
    names = [f"class={tag}"] if "-" in tag else []
    names += [
        f"{key}={attributes[key]}" for key in _NAMING_ATTRIBUTES if key in attributes
    ]
    if label := attributes.get("aria-label"):
        names.append(f"id={'-'.join(label.split())}")
    return tuple(names)
