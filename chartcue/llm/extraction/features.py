"""Extract markup, text and position features for each DOM node."""

import re
from collections import defaultdict
from functools import lru_cache

from chartcue.llm.extraction.dom import INLINE_TAGS, Page

# Common keywords in class, id and role attributes, grouped by what they usually indicate.
HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "title": "headline heading lead standfirst subtitle title",
    "layout": "col column container grid inner layout outer page row site wrap wrapper",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip tabs toc toolbar topnav",
    "header": "banner branding hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser "
    "trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification "
    "overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adslot adv advert advertisement advertising promo "
    "promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "cmt comment commentlist comments discussion feedback replies reply respond "
    "responses thread",
    "extras": "author bio byline dateline meta share sharing social tags",
}
_WORD_HINTS = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_TAG_HINTS = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
}
_NON_BOILERPLATE_HINTS = frozenset(("content", "title", "layout"))
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre th".split()
)
_NON_CONTAINER_TAGS = _TEXT_BLOCK_TAGS | INLINE_TAGS | {"dl", "ol", "ul"}

NUM_EDGE_TYPES = 3

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes that describe a state or topic rather than the element itself.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|cookies|advertisement|sponsored|subscribe|sign up|log in|"
    r"privacy policy|newsletter|comments?|reply|read more|related|share this|posted by)\b",
    re.IGNORECASE,
)


@lru_cache(maxsize=4096)
def _extract_hints(tag: str, names: str) -> frozenset[str]:
    words = _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub(" ", names))
    return frozenset(
        filter(
            None, [_TAG_HINTS.get(tag), *(_WORD_HINTS.get(w.lower()) for w in words)]
        )
    )


def subtree_sums(page: Page, values: list[int]) -> list[int]:
    """Return the sum of `values` over each node and all its descendants."""
    sums = list(values)
    for node in range(len(sums) - 1, 0, -1):
        sums[page.parents[node]] += sums[node]
    return sums


def _propagate_flags(page: Page, flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    propagated = list(flags)
    for node in range(1, len(propagated)):
        propagated[node] = propagated[node] or propagated[page.parents[node]]
    return propagated


def edge_kinds(page: Page) -> list[int]:
    """Return each node's parent-child potential type: 0 for inline, 1 for text blocks, else 2."""
    return [
        0 if tag in INLINE_TAGS else 1 if tag in _TEXT_BLOCK_TAGS else 2
        for tag in page.tags
    ]


def _get_relative_positions(page: Page, ref_node: int) -> list[str]:
    """Return each node's position relative to `ref_node`."""
    inside = _propagate_flags(
        page, [node == ref_node for node in range(len(page.tags))]
    )
    positions = ["before"] * ref_node + [
        "inside" if flag else "after" for flag in inside[ref_node:]
    ]
    node = ref_node
    while node >= 0:
        positions[node] = "itself" if node == ref_node else "around"
        node = page.parents[node]
    return positions


def _detect_cards(page: Page, text_chars: list[int]) -> list[bool]:
    """Flag groups of similar sibling nodes that all start with a link or short text such as a name.

    Comments and teasers follow this pattern, whereas article sections start with a heading.
    """
    has_card_prefix: dict[int, bool] = {}
    for node, text, is_link in page.pieces:
        if node >= 0 and (length := len(text.strip())):
            is_card_prefix = is_link or (
                length < 40 and page.tags[node] not in ("h1", "h2", "h3")
            )
            while node >= 0 and node not in has_card_prefix:
                has_card_prefix[node] = is_card_prefix and text_chars[node] > length
                node = page.parents[node]
    sibling_groups = defaultdict(list)
    for node in has_card_prefix:
        if page.tags[node] in ("article", "div", "li"):
            class_names = page.attributes[node].get("class", "").split()
            sibling_groups[
                page.parents[node], page.tags[node], *class_names[:1]
            ].append(node)
    is_card = [False] * len(text_chars)
    for siblings in sibling_groups.values():
        if len(siblings) > 1 and all(map(has_card_prefix.get, siblings)):
            for node in siblings:
                is_card[node] = True
    return is_card


def _find_main_container(page: Page, prose_chars: list[int]) -> int:
    """Return the innermost container with more than two thirds of the page's prose."""
    candidates = (
        node
        for node, length in enumerate(prose_chars)
        if 3 * length > 2 * prose_chars[0]
    )
    return max(
        (node for node in candidates if page.tags[node] not in _NON_CONTAINER_TAGS),
        default=0,
    )


def _find_article_container(page: Page, prose_chars: list[int], headline: int) -> int:
    """Return the headline's nearest ancestor that contains additional prose."""
    node = headline
    while node > 0 and prose_chars[node] <= prose_chars[headline]:
        node = page.parents[node]
    return node


def extract_node_features(page: Page) -> list[list[str]]:
    """Return the names of the active features for each node."""
    nodes = range(len(page.tags))
    direct_chars, direct_link_chars, boilerplate_chars = (
        [0] * len(nodes) for _ in range(3)
    )
    for node, text, is_link in page.pieces:
        if node >= 0 and (length := len(text.strip())):
            direct_chars[node] += length
            direct_link_chars[node] += length * is_link
            boilerplate_chars[node] += length * (
                length < 200 and bool(_BOILERPLATE_PATTERN.search(text))
            )
    text_chars, link_chars, boilerplate_chars = (
        subtree_sums(page, values)
        for values in (direct_chars, direct_link_chars, boilerplate_chars)
    )
    h1_counts = subtree_sums(page, [tag == "h1" for tag in page.tags])
    main_counts = subtree_sums(page, [tag == "main" for tag in page.tags])
    field_counts = subtree_sums(page, [node in page.with_fields for node in nodes])
    hints = [
        _extract_hints(
            tag,
            " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            ),
        )
        for tag, attrs in zip(page.tags, page.attributes)
    ]

    # A node containing the article is not boilerplate, even if named like "content-sidebar-wrap".
    non_link_chars = text_chars[0] - link_chars[0]
    is_boilerplate = [
        bool(hints[node] - _NON_BOILERPLATE_HINTS)
        and not main_counts[node]
        and not (
            h1_counts[node]
            and 2 * (text_chars[node] - link_chars[node]) > non_link_chars
        )
        for node in nodes
    ]
    in_boilerplate = _propagate_flags(page, is_boilerplate)
    in_card = _propagate_flags(page, _detect_cards(page, text_chars))
    in_content = _propagate_flags(
        page, ["content" in hints[n] and not in_boilerplate[n] for n in nodes]
    )
    card_chars = subtree_sums(page, [direct_chars[n] * in_card[n] for n in nodes])
    direct_prose_chars = [
        0 if in_boilerplate[n] or in_card[n] else direct_chars[n] - direct_link_chars[n]
        for n in nodes
    ]
    prose_chars = subtree_sums(page, direct_prose_chars)
    has_content = any(in_content)

    candidates = [
        n
        for n in nodes
        if (in_content[n] or not in_boilerplate[n]) and link_chars[n] < text_chars[n]
    ]
    headline = next(
        (n for level in ("h1", "h2") for n in candidates if page.tags[n] == level), 0
    )
    article = _find_article_container(page, prose_chars, headline)
    article_kind = f"{page.tags[headline]}/{min(prose_chars[article] // 200, 2)}"
    main_positions = _get_relative_positions(
        page, _find_main_container(page, prose_chars)
    )
    article_positions = _get_relative_positions(page, article)

    features = []
    for node, tag in enumerate(page.tags):
        length = max(text_chars[node], 1)
        main_pos = main_positions[node]
        article_pos = article_positions[node]
        boilerplate_source = (
            "own"
            if is_boilerplate[node]
            else "above" if in_boilerplate[node] else "none"
        )
        scope = "in" if in_content[node] else "out" if has_content else "none"
        kind = "h1" if h1_counts[node] else "text" if tag in _TEXT_BLOCK_TAGS else "box"
        kind = "inline" if tag in INLINE_TAGS else kind
        features.append(
            [
                f"tag={tag}",
                f"mark={boilerplate_source}",
                f"mark={boilerplate_source} scope={scope} kind={kind}",
                f"core={main_pos} kind={kind} mark={boilerplate_source}",
                f"core={main_pos} story={article_pos} headline={page.tags[headline]}",
                f"story={article_pos} {article_kind} mark={boilerplate_source}",
                f"story={article_pos} scope={scope} own={bool(direct_chars[node])}",
                f"cards={2 * card_chars[node] // length} item={tag in ('li', 'ul', 'ol')}",
                f"size={min(text_chars[node].bit_length(), 11)} kind={kind}",
                f"links={4 * link_chars[node] // length} kind={kind}",
                f"stock={2 * boilerplate_chars[node] // length if boilerplate_chars[node] else None}",
                f"prose={4 * prose_chars[node] // max(prose_chars[0], 1)} kind={kind}",
                f"fields={bool(field_counts[node])} core={main_pos}",
                *(f"hint={hint}" for hint in sorted(hints[node])),
            ]
        )
    return features
