"""Parse a web page into a tree of containers and text blocks, using Python's lenient HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how the parser treats them.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = {"p", "pre", *HEADING_TAGS}
_CONTAINER_TAGS = PARAGRAPH_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup legend li main menu nav ol section summary table td th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, and the tags that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_SCOPE_BOUNDARY_TAGS = {"dl", "menu", "ol", "table", "ul"}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True)
class Container:
    """A block-level element. ``names`` holds the tokens of its class, id and role. The page root has index 0."""

    tag: str
    parent: int
    names: frozenset[str]

    def is_called(self, keywords: set[str]) -> bool:
        """Return whether the tag or any name token is in ``keywords``."""
        return self.tag in keywords or not self.names.isdisjoint(keywords)


@dataclass(frozen=True)
class TextBlock:
    """Whitespace-normalised text between two breaks, with the number of characters inside links."""

    container: int
    text: str
    n_link_chars: int


@dataclass(frozen=True)
class Outline:
    """The containers and visible text blocks of a page, both in document order."""

    tree: list[Container]
    blocks: list[TextBlock]

    @classmethod
    def of(cls, html: str) -> Outline:
        """Parse HTML into an outline."""
        parser = _OutlineParser()
        # HTMLParser fails on "<![" and overlong character references, which browsers treat as a comment and an
        # invalid character respectively.
        parser.feed(_OVERLONG_CHAR_REF.sub("&#0", html.replace("<![", "<! [")))
        parser.close()
        parser.end_block()
        return cls(parser.containers, parser.blocks)

    def tagged(self, *tags: str) -> set[int]:
        """Return the indices of the containers with any of the given tags."""
        return {
            index for index, container in enumerate(self.tree) if container.tag in tags
        }

    def holder(self, block: TextBlock) -> int:
        """Return the index of the block's container, or of its parent if that container is paragraph-level."""
        container = self.tree[block.container]
        return container.parent if container.tag in PARAGRAPH_TAGS else block.container

    def lineage(self, index: int) -> Iterator[int]:
        """Yield the indices of a container and its ancestors, up to the root."""
        yield index
        while index:
            index = self.tree[index].parent
            yield index

    def inside(self, indices: set[int]) -> list[bool]:
        """Return, for each container, whether it or an ancestor is in ``indices``."""
        flags = [0 in indices]
        for index, container in enumerate(self.tree[1:], 1):
            flags.append(index in indices or flags[container.parent])
        return flags

    def without(self, indices: set[int]) -> Outline:
        """Return the outline without the blocks inside the given containers."""
        is_removed = self.inside(indices)
        return Outline(
            self.tree,
            [block for block in self.blocks if not is_removed[block.container]],
        )

    def totals(self, metric: Callable[[TextBlock], int]) -> list[int]:
        """Sum ``metric`` over all blocks in each container's subtree."""
        totals = [0] * len(self.tree)
        for block in self.blocks:
            totals[block.container] += metric(block)
        for index in range(len(self.tree) - 1, 0, -1):
            totals[self.tree[index].parent] += totals[index]
        return totals

    def titles(self) -> list[int]:
        """Count the ``<h1>`` blocks in each container's subtree."""
        return self.totals(lambda block: self.tree[block.container].tag == "h1")


@dataclass(frozen=True)
class _OpenElement:
    tag: str
    container: int
    is_unread: bool


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.containers = [Container("", 0, frozenset())]
        self.blocks = []
        self._stack = [_OpenElement("", 0, False)]
        self._n_open = Counter()
        self._texts, self._n_link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _CONTAINER_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._close_implied(tag)

        attributes = {name: value or "" for name, value in attrs}
        parent = self._stack[-1]
        style = attributes.get("style", "")
        hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(style)
        )
        container = parent.container
        if tag in _CONTAINER_TAGS:
            name_tokens = _NAME_TOKEN_PATTERN.findall(
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            )
            self.containers.append(
                Container(tag, container, frozenset(map(str.lower, name_tokens)))
            )
            container = len(self.containers) - 1
        self._stack.append(
            _OpenElement(
                tag, container, parent.is_unread or tag in _IGNORED_TAGS or bool(hidden)
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _CONTAINER_TAGS:
            self.end_block()
        while self._n_open[tag]:
            if self._stack[-1].tag in _CONTAINER_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if not self._stack[-1].is_unread:
            self._texts.append(data)
            if self._n_open["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def end_block(self):
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                TextBlock(self._stack[-1].container, text, self._n_link_chars)
            )
        self._texts, self._n_link_chars = [], 0

    def _close_implied(self, tag):
        if tag == "a":
            self.handle_endtag("a")
        current = self.containers[self._stack[-1].container]
        if (
            tag in _CONTAINER_TAGS
            and current.tag in PARAGRAPH_TAGS - {"pre"}
            and not any(map(self._n_open.get, _IGNORED_TAGS))
        ):
            self.handle_endtag(current.tag)
        if any(map(self._n_open.get, _IMPLIED_END_TAGS.get(tag, ()))):
            while current.tag not in _SCOPE_BOUNDARY_TAGS | _IMPLIED_END_TAGS[tag]:
                current = self.containers[current.parent]
            if current.tag in _IMPLIED_END_TAGS[tag]:
                self.handle_endtag(current.tag)
