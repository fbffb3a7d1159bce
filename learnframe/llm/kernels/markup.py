"""Lenient HTML parser that splits a page into text blocks linked to their enclosing elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by their effect on text extraction, based on the HTML standard.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    """annotation annotation-xml audio button canvas datalist object select svg template
    video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Tags that are implicitly closed by the next tag of the same name, mapped to their list or table tags.
ITEM_PARENT_TAGS = {
    "dd": ("dl",),
    "dt": ("dl",),
    "li": ("menu", "ol", "ul"),
    "td": ("table",),
    "th": ("table",),
    "tr": ("table",),
}
# Keywords in class, id and role attributes that indicate boilerplate, user comments, main content
# and source code, respectively.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
DISCUSSION_WORDS = frozenset(
    "comment comments discussion replies reply respond".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
CODE_WORDS = frozenset("code highlight source".split())
NO_MARK, MAIN_MARK, ARTICLE_MARK = 0, 1, 2
# Bit flags for why an element may be boilerplate. BY_ANCHOR is for an id that may have been
# generated from heading text, and so may not describe the element's purpose.
NO_DOUBT = 0
BY_TAG = 1
BY_NAME = 2
BY_READERS = 4
BY_ANCHOR = 8

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as category-legal or has-comments describe an element's topic or state, not its purpose.
_TOPIC_OR_STATE = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_LONG_NUMBER = re.compile(r"&#0*([0-9]{8})[0-9]*")


class ElementHints(NamedTuple):
    """Classification hints derived from an element's own tag and attributes."""

    doubt: int = NO_DOUBT
    mark: int = NO_MARK
    unseen: bool = False
    is_code: bool = False


@dataclass(eq=False)
class Element:
    """An HTML element with its ``ElementHints`` fields and subtree statistics.

    ``unseen`` and ``is_code`` are inherited from ancestors.
    """

    tag: str
    parent: Element | None
    depth: int
    doubt: int = NO_DOUBT
    mark: int = NO_MARK
    unseen: bool = False
    is_code: bool = False
    breaks_text: bool = True
    characters: int = 0
    holds_headline: bool = False
    holds_mark: bool = False


@dataclass
class TextBlock:
    text: str
    linked_share: float
    element: Element


def parse_page(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Parse a page into its visible text blocks and its elements, both in document order."""
    builder, pos = _PageBuilder(), 0
    while token := _TOKEN.search(html, pos):
        if token.start() > pos:
            builder.add_text(html[pos : token.start()])
        pos = token.end()
        closing_slash, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not _is_self_closing(attributes):
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.blocks, builder.elements


class _PageBuilder:
    def __init__(self) -> None:
        self.elements = [Element("", None, 0)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked_parts: list[str] = []
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._current.unseen:
            return
        if "&" in text:
            text = unescape(_LONG_NUMBER.sub(r"&#\1", text))
        self._parts.append(text)
        if self._in_link:
            self._linked_parts.append(text)

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            link_length = len(" ".join(" ".join(self._linked_parts).split()))
            self.blocks.append(
                TextBlock(text, min(1.0, link_length / len(text)), self._current)
            )
        self._parts, self._linked_parts = [], []

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in VOID_TAGS or _is_self_closing(attributes):
            if not self._is_inline(tag):
                self.end_block()
        elif self._is_inline(tag):
            hints = _extract_hints(tag, attributes)
            # Inside prose or code, an inline element is part of the text regardless of its class or id.
            in_prose_or_code = self._current.tag in PROSE_TAGS or self._current.is_code
            flags = NO_DOUBT if in_prose_or_code else hints.doubt
            if (
                flags
                or hints.unseen
                or hints.is_code
                or tag == "math"
                or self._open[tag]
            ):
                self._push(tag, hints._replace(doubt=flags, mark=NO_MARK), bool(flags))
        elif tag not in ("html", "head", "body"):
            self._close_implied(tag)
            self._push(tag, _extract_hints(tag, attributes), tag not in HIDDEN_TAGS)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            parent = self._open[tag][-1].parent
            while self._current is not parent:
                if self._current.breaks_text:
                    self.end_block()
                self._open[self._current.tag].pop()
                self._current = self._current.parent
            self._in_link &= tag in INLINE_TAGS or tag in HEADING_TAGS
        elif not self._is_inline(tag):
            self.end_block()

    def _is_inline(self, tag: str) -> bool:
        """Return whether a tag is inline. This includes ``<math>`` and any non-prose tag inside it."""
        return (
            tag in INLINE_TAGS
            or tag == "math"
            or (bool(self._open["math"]) and tag not in PROSE_TAGS)
        )

    def _push(self, tag: str, hints: ElementHints, breaks_text: bool) -> None:
        parent = self._current
        breaks_text &= not parent.unseen
        if breaks_text:
            self.end_block()
        inherited = hints.unseen or parent.unseen, hints.is_code or parent.is_code
        self._current = Element(
            tag, parent, parent.depth + 1, *hints[:2], *inherited, breaks_text
        )
        self._open[tag].append(self._current)
        self.elements.append(self._current)

    def _close_implied(self, tag: str) -> None:
        if self._current.tag == "p" and tag not in HIDDEN_TAGS:
            self.close("p")
        if tag in ITEM_PARENT_TAGS and self._open[tag]:
            parent_depths = (
                self._open[name][-1].depth
                for name in ITEM_PARENT_TAGS[tag]
                if self._open[name]
            )
            if self._open[tag][-1].depth > max(parent_depths, default=0):
                self.close(tag)


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted value like action=/find/."""
    if not attributes.endswith("/"):
        return False
    last_attr = _ATTRIBUTE.findall(attributes)[-1:]
    return not (
        last_attr
        and last_attr[0][1].endswith("/")
        and attributes.endswith(last_attr[0][1])
    )


def _extract_hints(tag: str, attributes: str) -> ElementHints:
    flags = (
        BY_TAG if tag in BOILERPLATE_TAGS else BY_NAME if tag == "form" else NO_DOUBT
    )
    content_level = (
        ARTICLE_MARK if tag == "article" else MAIN_MARK if tag == "main" else NO_MARK
    )
    is_hidden = tag in HIDDEN_TAGS
    is_code = tag in ("code", "pre")
    if attributes:
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        words = _attribute_words(attrs, "class", "role", "itemprop")
        id_words = _attribute_words(attrs, "id")
        if tag == "section" and not id_words.isdisjoint(
            BOILERPLATE_WORDS | DISCUSSION_WORDS
        ):
            flags |= BY_READERS if id_words == {"comments"} else BY_ANCHOR
        elif tag not in PROSE_TAGS:
            words |= id_words
        if not words.isdisjoint(CONTENT_WORDS):
            content_level = max(content_level, MAIN_MARK)
        if not words.isdisjoint(DISCUSSION_WORDS):
            flags |= BY_READERS
        elif not words.isdisjoint(BOILERPLATE_WORDS) or (
            "header" in words and not content_level
        ):
            flags = flags or BY_NAME
        is_hidden |= "hidden" in attrs or bool(
            _INVISIBLE.search(attrs.get("style", ""))
        )
        is_code |= not words.isdisjoint(CODE_WORDS)
    return ElementHints(flags, content_level, is_hidden, is_code)


def _attribute_words(attrs: dict[str, str], *attr_names: str) -> set[str]:
    values = _TOPIC_OR_STATE.sub(
        "", " ".join(attrs.get(name, "") for name in attr_names)
    )
    return {word.lower() for word in _NAME_WORD.findall(values)}
