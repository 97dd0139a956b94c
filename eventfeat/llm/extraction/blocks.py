"""Parse an HTML page into a flat list of text blocks with markup-derived features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# Inline elements, which do not end the current text block.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not body text and is skipped.
IGNORED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Elements that are implicitly closed by a sibling with the same tag.
SIBLING_TAGS = frozenset("dd dt li td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEADLINE_TAGS = frozenset(["h1", "h2"])
# Elements that format body text. All others are treated as layout containers.
TEXT_TAGS = (
    INLINE_TAGS | HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
)

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

BLOCK_TYPE = (
    "struct<text: string, words: int, link_density: double, sibling_words: double,"
    " in_leading_container: boolean, near_headline: boolean, is_heading: boolean,"
    " in_article: boolean, in_furniture: boolean>"
)

_HEADLINE_BONUS = 5
# Modifier classes such as `has-sidebar` are ignored, as they do not describe the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_][\w-]+"
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def extract_text_blocks(html: str) -> list[tuple]:
    """Return the page's blocks in order as `BLOCK_TYPE` tuples. Malformed HTML never raises.

    A block's siblings are all blocks in the same container, including itself. The page's leading
    container is the one with the highest non-link word count, after applying the headline bonus.
    """
    parser = _BlockParser()
    parser.feed(_repair_html(html))
    parser.close()
    blocks = parser.blocks

    word_offsets = [0, *accumulate(block.words for block in blocks)]
    boilerplate_flags = [
        _is_boilerplate(block.holder.furniture, word_offsets) for block in blocks
    ]
    non_link_words = Counter()
    headline_containers = set()
    after_headline = False
    for block, is_boilerplate in zip(blocks, boilerplate_flags):
        is_headline = block.holder.heading in HEADLINE_TAGS
        if not is_boilerplate:
            non_link_words[block.container] += block.words * (1 - block.link_density)
            if is_headline or after_headline:
                headline_containers.add(block.container)
            after_headline = is_headline
    leading_container = max(
        non_link_words,
        key=lambda c: non_link_words[c] * _HEADLINE_BONUS ** (c in headline_containers),
        default=0,
    )
    return [
        (
            block.text,
            block.words,
            block.link_density,
            float(non_link_words[block.container]),
            block.container is leading_container,
            block.container in headline_containers,
            bool(block.holder.heading),
            block.holder.in_article and not is_boilerplate,
            is_boilerplate,
        )
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
    ]


def _repair_html(html: str) -> str:
    """Repair markup that browsers accept but `HTMLParser` would emit as text or fail on.

    Handles truncated trailing tags and comments, `<![`, and overlong numeric character references.
    """
    truncated_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    terminated_html = (
        html if truncated_tag is None else html[: truncated_tag.start()]
    ) + "<!-- -->"
    return _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", terminated_html.replace("<![", "<!-["))


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element with its inherited state and the index range of the blocks it contains."""

    tag: str
    start: int = 0
    stop: int = 0
    block_tag: str = ""
    heading: str = ""
    is_silent: bool = False
    in_link: bool = False
    in_article: bool = False
    has_title: bool = False
    furniture: _Element | None = None
    # The two innermost enclosing layout containers, which may include the element itself.
    boxes: tuple[_Element, ...] = ()


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    holder: _Element

    @property
    def container(self) -> _Element | None:
        """The enclosing layout container. One with only bare text counts as a paragraph instead."""
        inner, outer, *_ = *self.holder.boxes, None, None
        is_text_only = (
            inner
            and inner.tag == self.holder.block_tag
            and inner.stop - inner.start == 1
        )
        return outer if is_text_only else inner


def _is_boilerplate(flagged_element: _Element | None, word_offsets: list[int]) -> bool:
    """Check whether an element flagged by its markup is really boilerplate.

    An element containing the title and most of the page's words is an article wrapper,
    regardless of its tag or attributes.
    """
    if flagged_element is None:
        return False
    word_count = (
        word_offsets[flagged_element.stop] - word_offsets[flagged_element.start]
    )
    return not (flagged_element.has_title and 2 * word_count > word_offsets[-1])


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pieces = []
        self._link_length = 0
        self._holder = None
        self._held_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_inline = tag in INLINE_TAGS or tag in IGNORED_TAGS
        if tag == "br":
            self._pieces.append(" ")
        elif not is_inline:
            self._end_block()
            enclosing_tag = self._open[-1].block_tag
            if enclosing_tag == "p" or (enclosing_tag == tag and tag in SIBLING_TAGS):
                self.handle_endtag(enclosing_tag)
        if tag in VOID_TAGS:
            return

        parent, attributes = self._open[-1], dict(attrs)
        element = _Element(
            tag,
            start=len(self.blocks),
            block_tag=parent.block_tag if tag in INLINE_TAGS else tag,
            heading=tag if tag in HEADING_TAGS else parent.heading,
            is_silent=parent.is_silent or tag in IGNORED_TAGS or _is_hidden(attributes),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_article=parent.in_article or tag == "article",
            has_title=tag in ("h1", "main"),
        )
        element.boxes = (
            parent.boxes if tag in TEXT_TAGS else (element, *parent.boxes[:1])
        )
        is_page_header = tag == "header" and not (
            parent.in_article or self._open_tags["main"]
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_page_header
            or _has_boilerplate_keyword(attributes)
        )
        element.furniture = (
            element if is_boilerplate and tag != "body" else parent.furniture
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in IGNORED_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_silent:
            return
        self._pieces.append(data)
        length = len(data.strip())
        if element.in_link:
            self._link_length += length
        if length > self._held_length:
            self._holder, self._held_length = element, length

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close_element()

    def _close_element(self) -> str:
        element = self._open.pop()
        element.stop = len(self.blocks)
        self._open_tags[element.tag] -= 1
        self._open[-1].has_title |= element.has_title
        return element.tag

    def _end_block(self) -> None:
        """Flush the current block, assigning it to the element with its longest text fragment."""
        if self._held_length:
            words = "".join(self._pieces).split()
            text = " ".join(words)
            link_density = min(self._link_length / len(text), 1.0)
            self.blocks.append(_Block(text, len(words), link_density, self._holder))
        self._pieces, self._link_length, self._held_length = [], 0, 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _has_boilerplate_keyword(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and any(
        word.lower() in BOILERPLATE_KEYWORDS
        for name in ("class", "id", "role")
        for word in _ATTRIBUTE_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attributes.get(name) or "")
        )
    )
