"""Feature extraction for the main-text model: a set of named, hashed features for each DOM node.

Features describe a node's tag and attributes, its contents, and its position relative to the page's headline
and densest text. Class and id values have no hard-coded meaning; the model learns a weight for each word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from zlib import crc32

import numpy as np

from plumbline.llm.page_tree import HEADING_TAGS, TEXT_TAG, Node
from plumbline.llm.tasks import BoundedCache

NUM_BUCKETS = 1 << 18
# Tags that HTML semantics place outside a page's main content, followed by the tags that make up body text.
ASIDE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_PARAGRAPH_TAGS = (
    HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split()) | {TEXT_TAG}
)
_SENTENCE_ENDS = tuple('.!?:。！？"”')
# Multiplier applied to the text length of an element that has an <h1>.
_HEADLINE_BONUS = 4
# An element with an <h1> and at most this many characters is treated as a header, not the article body.
_MAX_HEADER_CHARS = 200
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Words are truncated to this length, so inflections and cognates in related languages share one feature.
_STEM_LENGTH = 6


def bucket(feature: str) -> int:
    """Return the hash bucket that indexes a feature's weights."""
    return crc32(feature.encode()) % NUM_BUCKETS


def extract_name_features(attribute: str, value: str) -> Iterator[str]:
    """Yield features for the words in a class, id or role attribute.

    Two cases get separate features: multi-word ids, which are often just a heading's slug, and the ``outer``
    names of elements that wrap the whole article, which often describe its contents or topic.
    """
    for name in value.split():
        stems = [
            word[:_STEM_LENGTH].lower() for word in _NAME_WORD_PATTERN.findall(name)
        ]
        if attribute.startswith("outer"):
            yield from (f"outer {stem}" for stem in stems)
        elif attribute == "id" and len(stems) > 1:
            yield from (f"slug {stem}" for stem in stems)
        else:
            yield from (f"name {stem}" for stem in stems)
            yield from (
                f"{'prefix' if len(stems) > 1 else 'whole'} {stem}"
                for stem in stems[:1]
            )


class FeatureHasher:
    """Hash node features into buckets. Results are cached because most nodes repeat earlier features."""

    def __init__(self) -> None:
        self._described = BoundedCache(
            lambda properties: _hash_features(_generate_features(*properties)),
            entries=100_000,
        )
        self._named = BoundedCache(
            lambda attribute: _hash_features(
                extract_name_features(*attribute.split("=", 1))
            ),
            entries=100_000,
        )

    def buckets(self, nodes: list[Node]) -> list[tuple[int, ...]]:
        """Return the feature buckets of each node."""
        layout = _PageLayout(nodes)
        buckets = [self._described[layout.facts(idx)] for idx in range(len(nodes))]
        for idx, node in enumerate(nodes):
            for name in node.names:
                buckets[idx] += self._named[
                    f"outer {name}" if layout.holds_story(idx) else name
                ]
        return buckets


def _hash_features(features: Iterable[str]) -> tuple[int, ...]:
    return tuple(map(bucket, dict.fromkeys(features)))


def _generate_features(
    kind: str, tag: str, article_relation: str, region: str, *properties: str
) -> Iterator[str]:
    """Yield a feature for each node property, plus feature crosses with the node's position and tag."""
    yield from (
        kind,
        f"{kind} {article_relation}",
        f"{kind} {region}",
        f"{kind} {article_relation} {region}",
    )
    for prop in (tag, *properties):
        yield from (
            f"{kind} {prop}",
            f"{kind} {prop} {article_relation}",
            f"{kind} {prop} {region}",
        )
    yield from (f"{kind} {tag} {prop}" for prop in properties)


class _PageLayout:
    """Subtree statistics and enclosing page regions for each node of a page."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.ends = list(range(1, len(nodes) + 1))
        for idx in range(len(nodes) - 1, 0, -1):
            self.ends[nodes[idx].parent] = max(
                self.ends[nodes[idx].parent], self.ends[idx]
            )
        node_stats = [
            (len(node.text), node.link_chars, node.tag == "h1", node.tag == "main")
            for node in nodes
        ]
        prefix_sums = np.cumsum([(0, 0, 0, 0), *node_stats], axis=0)
        self.chars, self.link_chars, self.headlines, main_counts = (
            prefix_sums[self.ends] - prefix_sums[:-1]
        ).T.tolist()
        signatures = [(node.parent, node.tag, node.names[:1]) for node in nodes]
        self.twins = list(map(Counter(signatures).__getitem__, signatures))

        self.is_aside = self._asides(main_counts)
        tags = [
            None if is_aside else node.tag
            for node, is_aside in zip(nodes, self.is_aside)
        ]
        self.article = self._span(self._own_article(tags))
        self.holders, self.is_box = [], self._boxes(signatures)
        for idx, node in enumerate(nodes):
            is_paragraph = node.tag in _PARAGRAPH_TAGS or self.is_box[idx]
            self.holders.append(self.holders[node.parent] if is_paragraph else idx)
        self.densest = self._span(self._densest())
        body_indices = [
            idx for idx in self.densest if self.holders[idx] == self.densest.start
        ]
        # Sites tend to use one tag for article paragraphs and a different one for other text.
        self.paragraph_tag = nodes[
            nodes[max(body_indices, key=lambda idx: len(nodes[idx].text))].parent
        ].tag
        headline_idx = self._headline(tags, body_indices[-1])
        self.headline = self._span(headline_idx)
        self.text_end = body_indices[-1]
        story_idx = self.densest.start
        while headline_idx is not None and story_idx > headline_idx:
            story_idx = nodes[story_idx].parent
        self.story = self._span(story_idx)

    def facts(self, idx: int) -> tuple[str, ...]:
        """Return a node's properties, as the arguments to ``_generate_features``."""
        node, chars = self.nodes[idx], self.chars[idx]
        article_relation = (
            "inside"
            if idx in self.article
            else "outside" if self.article else "unmarked"
        )
        position = (
            "around" if idx < self.article.start < self.ends[idx] else article_relation
        ), self._place(idx)
        link_density = f"links {min(-(-4 * self.link_chars[idx] // max(chars, 1)), 4)}"
        properties = (
            link_density,
            f"size {min(chars.bit_length() // 2, 5)}",
            "aside" if self.is_aside[idx] else "main",
        )
        if node.tag == TEXT_TAG:
            ending = "sentence" if node.text.endswith(_SENTENCE_ENDS) else "fragment"
            paragraph_style = (
                "usual"
                if self.nodes[node.parent].tag == self.paragraph_tag
                else "unusual"
            )
            return (
                "text",
                self.nodes[node.parent].tag,
                *position,
                *properties,
                ending,
                paragraph_style,
            )
        next_tag = self.nodes[min(idx + 1, len(self.nodes) - 1)].tag
        return (
            "element",
            node.tag,
            *position,
            *properties,
            f"opens {next_tag}",
            f"twins {min(self.twins[idx], 3)}",
            f"named {node.names[0].partition('=')[0] if node.names else 'not'}",
            (
                "controls"
                if node.has_controls
                else "box" if self.is_box[idx] else "static"
            ),
            f"closes {'link' if self.nodes[self.ends[idx] - 1].link_chars else 'plain'}",
        )

    def holds_story(self, idx: int) -> bool:
        """Return whether a node contains the main article or, failing that, the headline and densest text."""
        story_span = self.story if self.headline and not self.article else self.article
        return bool(story_span) and idx <= story_span.start < self.ends[idx]

    def _place(self, idx: int) -> str:
        if idx in self.headline:
            return "headline"
        if idx in self.densest:
            is_nested = self.holders[idx] != self.densest.start
            return ("tail" if idx > self.text_end else "inset") if is_nested else "body"
        if idx < self.densest.start < self.ends[idx]:
            return "wrapper"
        if not self.headline:
            return "above" if idx < self.densest.start else "below"
        if idx < self.densest.start:
            return "lead" if self.ends[idx] > self.headline.start else "before"
        return "sequel" if idx in self.story else "after"

    def _span(self, idx: int | None) -> range:
        """Return the index range of a node's subtree, which is contiguous in document order."""
        return range(0) if idx is None else range(idx, self.ends[idx])

    def _prose(self, idx: int) -> int:
        return self.chars[idx] - self.link_chars[idx]

    def _boxes(self, signatures: Sequence[tuple]) -> list[bool]:
        """Flag repeated single-child ``<div>`` siblings, which many sites use to wrap each block."""
        is_single_child_div = [
            node.tag == "div"
            and self.ends[idx + 1] == self.ends[idx]
            and self.nodes[idx + 1].tag != "div"
            for idx, node in enumerate(self.nodes)
        ]
        signature_counts = Counter(compress(signatures, is_single_child_div))
        return [
            is_candidate and signature_counts[signature] > 1
            for signature, is_candidate in zip(signatures, is_single_child_div)
        ]

    def _asides(self, main_counts: Sequence[int]) -> list[bool]:
        """Flag nodes within aside tags, ignoring the tag on article headers and whole-page wrappers."""
        is_aside, in_article = [False], [False]
        for idx, node in enumerate(self.nodes[1:], 1):
            in_article.append(
                in_article[node.parent] or node.tag in ("article", "main")
            )
            is_marked = node.tag in ASIDE_TAGS and not main_counts[idx]
            if is_marked and node.tag == "header":
                is_marked = not in_article[idx]
            if is_marked and self.headlines[idx]:
                is_marked = 2 * self._prose(idx) <= self._prose(0)
            is_aside.append(is_marked or is_aside[node.parent])
        return is_aside

    def _own_article(self, tags: list[str | None]) -> int | None:
        """Find the primary ``<article>``, falling back to ``<main>``. Other articles are teasers or comments."""

        def score_article(idx: int) -> tuple:
            return self.headlines[idx] > 0, self.twins[idx] == 1, self._prose(idx)

        article_indices = [idx for idx, tag in enumerate(tags) if tag == "article"]
        best_idx = max(article_indices, key=score_article, default=None)
        if article_indices and (
            len(article_indices) == 1 or self.headlines[best_idx] or "h1" not in tags
        ):
            return best_idx
        return tags.index("main") if "main" in tags else None

    def _headline(self, tags: list[str | None], text_end: int) -> int | None:
        """Find the last ``<h1>`` up to ``text_end``, or the article's opening heading if that comes later."""
        last_h1 = next(
            (idx for idx in range(text_end, -1, -1) if tags[idx] == "h1"), None
        )
        first_block = next(
            (idx for idx in self.article if tags[idx] in _PARAGRAPH_TAGS), 0
        )
        return (
            first_block
            if tags[first_block] in HEADING_TAGS
            and (last_h1 is None or last_h1 < first_block)
            else last_h1
        )

    def _densest(self) -> int:
        """Find the element whose direct paragraphs have the most text, excluding links and asides."""
        char_counts = Counter({self.article.start: 0})
        headline_containers = set()
        heading_end = None
        for idx in self.article or range(len(self.nodes)):
            node = self.nodes[idx]
            if not self.is_aside[idx]:
                char_counts[self.holders[idx]] += len(node.text) - node.link_chars
            if node.tag == "h1" and not self.is_aside[idx]:
                headline_containers.add(self.holders[idx])
                heading_end = self.ends[idx]
            elif (
                heading_end
                and idx >= heading_end
                and node.text
                and self.holders[idx] not in headline_containers
            ):
                # If the heading has its own wrapper, also give the bonus to the container of the following text.
                if char_counts[self.holders[heading_end - 1]] <= _MAX_HEADER_CHARS:
                    headline_containers.add(self.holders[idx])
                heading_end = None
        return max(
            char_counts,
            key=lambda idx: char_counts[idx]
            * (_HEADLINE_BONUS if idx in headline_containers else 1),
        )
