"""Per-block features and neighbour pairs for classifying text as main content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

from learnframe.llm.kernels.markup import (
    ARTICLE_MARK,
    BY_ANCHOR,
    BY_NAME,
    BY_READERS,
    BY_TAG,
    HEADING_TAGS,
    NO_DOUBT,
    PROSE_TAGS,
    Element,
    TextBlock,
)

FEATURE_NAMES = (
    "bias",
    "length",
    "linked_share",
    "ends_sentence",
    "is_prose",
    "is_headline",
    "is_notice",
    "in_furniture",
    "in_named_boilerplate",
    "in_named_section",
    "in_discussion",
    "in_marked_text",
    "outside_marked_text",
    "in_fullest_element",
)
# Text weights indexed by content level: unmarked, main content, article.
MARKUP_WEIGHTS = (1, 4, 32)
# Weight of text that shares a container with the headline, and its minimum share of the page's text.
HEADLINE_WEIGHT = 8
MIN_HEADLINE_TEXT_SHARE = 0.15
# Text weights by boilerplate flag, for flagged elements that may only be wrappers around the content.
WRAPPED_TEXT_WEIGHTS = {BY_NAME: 1, BY_READERS: 1 / 256}
# Penalty for a flagged element with no headline when the page has an unflagged headline or article.
NO_HEADLINE_WEIGHT = 1 / 64
MAX_NOTICE_LENGTH = 300
MAX_TREE_DISTANCE = 6
_NOTICE = re.compile(
    "©|advertisement|cookies|privacy policy|rights reserved|sponsored|subscribe"
)
_COMMENTS = "(?:comments?|repl(?:y|ies)|responses?)"
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+|leave a|one|readers?'?) {_COMMENTS}(?: (?:on|to) .*)?:?|{_COMMENTS} ?\(\d+\)"
)


def extract_block_features(
    blocks: list[TextBlock], elements: list[Element]
) -> list[tuple[float, ...]]:
    """Return a feature vector for each block of a page, in ``FEATURE_NAMES`` order."""
    _measure(blocks, elements)
    content_levels = {elements[0]: elements[0].mark}
    for element in elements[1:]:
        content_levels[element] = max(element.mark, content_levels[element.parent])
    comment_mask = _flag_comment_blocks(blocks)
    non_comments = [
        block for block, is_comment in zip(blocks, comment_mask) if not is_comment
    ]
    element_flags = _propagate_boilerplate_levels(
        elements, _find_content_wrappers(non_comments, elements, content_levels)
    )
    candidates = [
        block for block in non_comments if not element_flags[block.element] & ~BY_ANCHOR
    ]
    headline_subtree = _subtree(
        _find_headline_container(candidates, elements[0]), elements
    )
    weights = {
        element: HEADLINE_WEIGHT if element in headline_subtree else 1
        for element in elements
    }
    content_root = _expand_to_article(
        _find_top_scoring_element(candidates, content_levels, weights), content_levels
    )
    content_subtree = _subtree(content_root, elements)
    features = []
    for block, is_comment in zip(blocks, comment_mask):
        text, element = block.text, block.element
        is_headline = element.tag == "h1"
        flags = element_flags[element]
        # An article's header is treated as boilerplate, except for the headline inside it.
        if (
            is_headline
            and content_levels[element]
            and (header := _find_ancestor(element, "header"))
        ):
            flags = element_flags[header.parent]
        is_outside = (
            content_levels[element] < ARTICLE_MARK
            and element not in headline_subtree
            and element not in content_subtree
        )
        features.append(
            (
                1.0,
                min(math.log2(1 + len(text) / 40), 3.0),
                block.linked_share,
                text[-1] in '.!?…。"”',
                element.tag in PROSE_TAGS,
                is_headline and not flags,
                len(text) < MAX_NOTICE_LENGTH and bool(_NOTICE.search(text.lower())),
                bool(flags & BY_TAG),
                bool(flags & BY_NAME),
                bool(flags & BY_ANCHOR),
                bool(flags & BY_READERS) or is_comment,
                content_levels[element] / ARTICLE_MARK,
                is_outside
                or content_levels[element] < content_levels.get(content_root, 0),
                element in content_subtree,
            )
        )
    return features


def iter_neighbour_pairs(
    blocks: list[TextBlock],
) -> Iterator[tuple[int, int, bool, float]]:
    """Yield pairs of blocks that are consecutive in the document or among an element's children.

    Each tuple has the two block indices, whether the blocks are adjacent in the document, and
    their tree proximity from 0 to 1.
    """
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, True, _tree_proximity(
                blocks[index - 1].element, block.element
            )
        sibling = last_child_index.get(block.element.parent, index - 1)
        if sibling != index - 1:
            yield sibling, index, False, _tree_proximity(
                blocks[sibling].element, block.element
            )
        last_child_index[block.element.parent] = index


def _measure(blocks: list[TextBlock], elements: list[Element]) -> None:
    """Aggregate non-link text length, headlines and content markup up the tree, in place."""
    for block in blocks:
        block.element.characters += round(len(block.text) * (1 - block.linked_share))
    for element in reversed(elements[1:]):
        element.holds_mark |= element.tag in ("article", "main", "h2")
        element.parent.characters += element.characters
        element.parent.holds_headline |= element.holds_headline or element.tag in (
            "h1",
            "main",
        )
        element.parent.holds_mark |= element.holds_mark or bool(element.mark)


def _flag_comment_blocks(blocks: list[TextBlock]) -> list[bool]:
    """Flag the blocks from a heading such as '3 comments' to the end of its section."""
    comment_mask, section = [], None
    for block in blocks:
        element = block.element
        if section is not None and not _is_within(element, section):
            section = None
        if not section and element.tag in HEADING_TAGS - {"h1"}:
            if _COMMENTS_HEADING.fullmatch(block.text.lower()):
                section = element.parent
                while section.parent and section.characters <= element.characters:
                    section = section.parent
        comment_mask.append(section is not None)
    return comment_mask


def _find_content_wrappers(
    blocks: list[TextBlock],
    elements: list[Element],
    content_levels: Mapping[Element, int],
) -> set[Element]:
    """Return the elements enclosing the most likely main content, whose flags should be ignored.

    The content can be inside an element with a boilerplate-like class or id if that element also
    contains a heading or content markup. The flag then only lowers its weight against the other
    candidates.
    """
    element_flags = _propagate_boilerplate_levels(elements, set())
    has_unflagged_content = any(
        node.tag in ("h1", "h2", "article") and not element_flags[node]
        for node in elements
    )
    no_headline_weight = (
        NO_HEADLINE_WEIGHT if has_unflagged_content else HEADLINE_WEIGHT
    )
    weights = {elements[0]: 1.0}
    for element in elements[1:]:
        weights[element] = weights[element.parent]
        if flags := element.doubt & ~BY_ANCHOR:
            content_weight = (
                HEADLINE_WEIGHT
                if element.holds_headline
                else no_headline_weight * element.holds_mark
            )
            weights[element] *= content_weight * WRAPPED_TEXT_WEIGHTS.get(flags, 0)
    wrappers = set()
    element = _find_top_scoring_element(blocks, content_levels, weights)
    while element and weights[element]:
        wrappers.add(element)
        element = element.parent
    return wrappers


def _propagate_boilerplate_levels(
    elements: list[Element], wrappers: set[Element]
) -> dict[Element, int]:
    element_flags = {elements[0]: NO_DOUBT}
    for element in elements[1:]:
        inherited = element_flags[element.parent] | element.doubt
        element_flags[element] = NO_DOUBT if element in wrappers else inherited
    return element_flags


def _subtree(root: Element | None, elements: list[Element]) -> set[Element | None]:
    nodes = {root}
    for element in elements[1:]:
        if element.parent in nodes:
            nodes.add(element)
    return nodes


def _is_within(element: Element, ancestor: Element) -> bool:
    while element.depth > ancestor.depth:
        element = element.parent
    return element is ancestor


def _find_ancestor(element: Element, tag: str) -> Element | None:
    for _ in range(MAX_TREE_DISTANCE):
        if (element := element.parent) is None or element.tag == tag:
            return element
    return None


def _find_headline_container(blocks: list[TextBlock], root: Element) -> Element:
    """Return the smallest element containing the first headline and enough other text, or the root."""
    headings = (block.element for block in blocks if block.element.tag in ("h1", "h2"))
    headline = element = min(headings, key=lambda heading: heading.tag, default=root)
    total_chars = sum(len(block.text) * (1 - block.linked_share) for block in blocks)
    while (
        element is not root
        and element.characters
        <= headline.characters + MIN_HEADLINE_TEXT_SHARE * total_chars
    ):
        element = element.parent
    return element


def _find_top_scoring_element(
    blocks: list[TextBlock],
    content_levels: Mapping[Element, int],
    weights: Mapping[Element, float],
) -> Element | None:
    """Return the element with the most weighted non-link text in itself and its direct children."""
    scores: Counter[Element] = Counter()
    for block in blocks:
        element = block.element
        score = len(block.text) * (1 - block.linked_share) * weights[element]
        if element.tag not in PROSE_TAGS:
            scores[element] += score
        if element.parent:
            scores[element.parent] += score if element.tag in PROSE_TAGS else score / 2
    return max(
        scores,
        key=lambda node: scores[node] * MARKUP_WEIGHTS[content_levels[node]],
        default=None,
    )


def _expand_to_article(
    element: Element | None, content_levels: Mapping[Element, int]
) -> Element | None:
    """Return the enclosing article, or the element itself if there is none."""
    while (
        element
        and content_levels[element] == ARTICLE_MARK
        and element.mark != ARTICLE_MARK
    ):
        element = element.parent
    return element


def _tree_proximity(left: Element, right: Element) -> float:
    """Return 1 for elements at most two edges apart, such as siblings, decaying with tree distance."""
    distance = 0
    while left is not right and distance <= MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return 1 / max(1, distance - 1) if distance <= MAX_TREE_DISTANCE else 0.0
