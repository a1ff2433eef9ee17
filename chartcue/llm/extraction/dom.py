"""Lenient HTML parser that produces an element tree and a list of visible text fragments."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Deeper elements become siblings, as in browsers. This limits the number of message-passing rounds.
MAX_DEPTH = 200
# Attribute that labels main content in training pages, with the value "yes" or "no".
LABEL_ATTRIBUTE = "data-main"

# Element categories, based on the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Page:
    """A parsed page's nodes and their text, in document order. Node 0 is the root.

    An inline element becomes a node only if it has its own class, id, role or label attribute.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[dict[str, str]] = field(default_factory=lambda: [{}])
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    # Text fragments as (node, text, is_link) tuples. Node -1 marks a block separator.
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)
    # Nodes that directly contain a form field.
    with_fields: set[int] = field(default_factory=set)

    def text(self, node_mask: list[bool]) -> str:
        """Return the selected nodes' text, collapsing whitespace and block breaks to one space."""
        fragments = (
            text for node, text, _ in self.pieces if node < 0 or node_mask[node]
        )
        return " ".join("".join(fragments).split())


class _PageBuilder:
    """Build a `Page` using a stack of open elements.

    Each entry pairs a tag with the node that receives its text, or None if the text is hidden.
    """

    def __init__(self) -> None:
        self.page = Page()
        self._open: list[tuple[str, int | None]] = [("body", 0)]
        self._counts = Counter()

    def text(self, text: str) -> None:
        if (node := self._open[-1][1]) is not None:
            self.page.pieces.append(
                (node, _decode_entities(text), self._counts["a"] > 0)
            )

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag not in INLINE_TAGS and tag not in _VOID_TAGS and tag not in _HIDDEN_TAGS:
            end_tags = _IMPLIED_END_TAGS.get(tag, ("p",))
            while (
                any(map(self._counts.get, end_tags))
                and self._innermost_block() in end_tags
            ):
                self.end(self._innermost_block())
        elif tag == "a":
            self.end("a")
        self._part_blocks(tag)
        node = self._open[-1][1]
        if tag in ("input", "select", "textarea") and node is not None:
            self.page.with_fields.add(node)
        if (
            tag in _VOID_TAGS
            or tag in _RAW_TEXT_END_PATTERNS
            or _is_self_closing(raw_attrs)
        ):
            return
        attributes = _parse_attributes(raw_attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if node is None or is_hidden or tag in _HIDDEN_TAGS:
            node = None
        elif tag not in INLINE_TAGS or attributes.keys() & {
            "class",
            "id",
            "role",
            LABEL_ATTRIBUTE,
        }:
            node = self._add_node(tag, attributes, node)
        self._open.append((tag, node))
        self._counts[tag] += 1

    def end(self, tag: str) -> None:
        if self._counts[tag]:
            index = len(self._open) - 1
            while self._open[index][0] != tag:
                index -= 1
            # Closing an inline element does not close block elements opened inside it.
            to_close = slice(index, index + 1 if tag in INLINE_TAGS else None)
            for open_tag, _ in self._open[to_close]:
                self._counts[open_tag] -= 1
            del self._open[to_close]
        self._part_blocks(tag)

    def _part_blocks(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and self._open[-1][1] is not None
        ):
            self.page.pieces.append((-1, " ", False))

    def _innermost_block(self) -> str:
        return next(tag for tag, _ in reversed(self._open) if tag not in INLINE_TAGS)

    def _add_node(self, tag: str, attributes: dict[str, str], parent: int) -> int:
        page = self.page
        if page.depths[parent] == MAX_DEPTH:
            parent = page.parents[parent]
        page.tags.append(tag)
        page.attributes.append(attributes)
        page.parents.append(parent)
        page.depths.append(page.depths[parent] + 1)
        return len(page.tags) - 1


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): a or b or c
        for name, a, b, c in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether the tag ends with a slash that is not part of an unquoted attribute value."""
    return raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/"))


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits, which are invalid code points anyway.
    return unescape(re.sub(r"&#\d{1000,};?", "\ufffd", text))


def parse(html: str) -> Page:
    """Parse any string as HTML, skipping scripts, styles, comments, titles and hidden elements."""
    builder = _PageBuilder()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        if (tag := tag.lower()) in _DOCUMENT_TAGS:
            # Keep only the label from document-level tags: their classes describe the whole page.
            if label := _parse_attributes(raw_attrs).get(LABEL_ATTRIBUTE):
                builder.page.attributes[0][LABEL_ATTRIBUTE] = label
        elif is_end_tag:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS or tag == "textarea":
            builder.start(tag, raw_attrs)
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not is_end_tag
            and not _is_self_closing(raw_attrs)
        ):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    builder.text(html[pos:])
    return builder.page
