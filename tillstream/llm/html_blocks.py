"""Segment an HTML page into leaf blocks: runs of text uninterrupted by block-level tags."""

import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from tillstream.llm.html_tokens import Tag, tokenize_html

# HTML element categories: inline, void (no content), non-text (content isn't page text) and form controls.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s"
    " samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())

# Non-text elements that can appear mid-sentence, and blocks in which custom elements are treated as inline.
_NON_BREAKING_TAGS = frozenset("noscript script style svg template".split())
_PHRASING_ONLY_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())

# Maps a start tag to the open elements it implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "body": {"head", "title"},
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags and class/id/role attribute keywords that commonly indicate the role of a page section.
_SEMANTIC_TAGS = frozenset(
    "article aside blockquote button dialog figure footer form header label main menu nav ol table ul".split()
)
ROLE_KEYWORDS = {
    "content": "article content entry main post story text".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar".split(),
    "header": "header masthead topbar".split(),
    "footer": "contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary popular recommended related share side sidebar social tags widget".split(),
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice popup".split(),
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split(),
    "form": "login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion replies reply respond responses".split(),
}
_ROLE_BY_KEYWORD = {
    keyword: role for role, keywords in ROLE_KEYWORDS.items() for keyword in keywords
}
_ARTICLE_MARKERS = frozenset({"<article>", "<main>", "content"})
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """A block-level element. `marks` holds the semantic tag and role markers of the element and its ancestors."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        parent: "Element | None",
        first_block: int,
    ):
        self.tag, self.style, self.parent = tag, attributes.get("class"), parent or self
        self.marks = _extract_markers(tag, attributes)
        self.depth = parent.depth + 1 if parent else 0
        self.first_block = self.end_block = first_block
        self.has_controls = False

    def holds(self, block_index: int) -> bool:
        return self.first_block <= block_index < self.end_block


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return non-blank blocks in document order, with character references decoded and whitespace collapsed.

    Accepts any string, tolerating missing and unmatched end tags. Null input produces no blocks.
    """
    builder = _BlockBuilder()
    builder.read(html or "")
    _propagate_markers(builder.elements, builder.blocks)
    return builder.blocks


def _propagate_markers(elements: list[Element], blocks: list[Block]) -> None:
    """Propagate markers from parents to children.

    A wrapper containing an h1 and most of the non-link text drops its own non-article markers,
    since they describe sections inside the wrapper rather than its own role.
    """
    text_sums = [
        0,
        *accumulate(len(block.text) * (1 - block.link_share) for block in blocks),
    ]
    h1_counts = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    for element in elements:
        start = element.first_block
        end = element.end_block
        if (
            h1_counts[end] > h1_counts[start]
            and text_sums[end] - text_sums[start] > text_sums[-1] / 2
        ):
            element.marks &= _ARTICLE_MARKERS
        if element.tag != "main":
            element.marks |= element.parent.marks


class _BlockBuilder:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("", {}, None, 0)]
        self._open_tags = Counter()
        self._parts = []
        self._link_characters = 0
        self._in_link = False
        self._unseen = 0

    def read(self, html: str) -> None:
        for token in tokenize_html(html):
            if isinstance(token, str):
                self._text(token)
            elif token.is_end:
                self._end_tag(token.name)
            elif token.name == "br":
                self._text(" ")
            elif token.name in _INLINE_TAGS or (
                "-" in token.name and self._open[-1].tag in _PHRASING_ONLY_TAGS
            ):
                self._in_link |= token.name == "a" and not self._unseen
            else:
                self._start_element(token)
        while self._open:
            self._close_element()

    def _text(self, text: str) -> None:
        if not self._unseen:
            self._parts.append(text)
            self._link_characters += len(text.strip()) if self._in_link else 0

    def _start_element(self, tag: Tag) -> None:
        name = tag.name
        if name not in _NON_BREAKING_TAGS:
            self._end_block()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(
            name, () if name in _NON_TEXT_TAGS else ("p",)
        ):
            self._close_element()
        self._open[-1].has_controls |= name in _FORM_CONTROL_TAGS
        if name not in _VOID_TAGS:
            self.elements.append(
                Element(name, tag.attributes(), self._open[-1], len(self.blocks))
            )
            self._open.append(self.elements[-1])
            self._open_tags[name] += 1
            self._unseen += name in _NON_TEXT_TAGS

    def _end_tag(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        elif self._open_tags[name]:
            # Closing a visible block ends the current link; closing a non-text element such as an icon doesn't.
            self._in_link &= self._unseen > 0
            while self._close_element() != name:
                pass

    def _end_block(self) -> None:
        if self._parts and not self._unseen:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        text, min(self._link_characters / len(text), 1), self._open[-1]
                    )
                )
            self._parts, self._link_characters = [], 0

    def _close_element(self) -> str:
        self._end_block()
        element = self._open.pop()
        element.end_block = len(self.blocks)
        self._open_tags[element.tag] -= 1
        self._unseen -= element.tag in _NON_TEXT_TAGS
        return element.tag


def _extract_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = {f"<{tag}>"} if tag in _SEMANTIC_TAGS else set()
    for name, value in attributes.items() if tag not in ("html", "body") else ():
        if name in ("class", "id", "role") and value:
            markers.update(
                filter(
                    None,
                    (
                        _ROLE_BY_KEYWORD.get(part.lower())
                        for part in _NAME_PART.findall(value)
                    ),
                )
            )
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            markers.add("hidden")
    return frozenset(markers)
