"""Parse an HTML page into text blocks and their enclosing elements, with a hash per subtree."""

import re
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in text extraction.
_NON_CONTENT_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object audio video select textarea"
    " button".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure"
        " header hgroup legend li main ol p pre section summary table tbody td tfoot th thead tr"
        " ul".split()
    )
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Keywords in class, id and role attributes that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies search share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementRole(IntEnum):
    """An element's role as inferred from its markup. ``FURNITURE`` is boilerplate or hidden."""

    PLAIN = 0
    TITLE = 1
    HEADER = 2
    FURNITURE = 3
    MAIN = 4
    ARTICLE = 5


class Element(NamedTuple):
    """An element spanning the text blocks from ``first`` (inclusive) to ``end`` (exclusive).

    The digest covers its ancestor tags and the tags and text in its subtree.
    """

    digest: int
    first: int
    end: int
    role: int


class Outline(NamedTuple):
    """A page's text blocks, the link character count of each, and its elements in post-order."""

    blocks: list[str]
    linked: list[int]
    elements: list[Element]


def parse_outline(html: str) -> Outline:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace."""
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    return parser.outline


@dataclass(slots=True)
class _OpenElement:
    tag: str
    path: int
    role: int
    first: int
    parts: list[str] = field(default_factory=list)


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.outline = Outline([], [], [])
        self._open = [_OpenElement("", 0, ElementRole.PLAIN, 0)]
        self._open_tags = dict.fromkeys(_BLOCK_TAGS, 0)
        self._unseen: list[str] = []
        self._text: list[str] = []
        self._in_link, self._linked = False, 0

    def handle_starttag(self, tag, attrs):
        if self._unseen or tag in _NON_CONTENT_TAGS:
            if not self._unseen or tag == self._unseen[0]:
                self._unseen.append(tag)
        elif tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
            self._end_loose_block()
            attr_text = " ".join(
                v for k, v in attrs if v and k in ("class", "id", "role")
            )
            is_hidden = any(name == "hidden" for name, _ in attrs)
            role = (
                ElementRole.FURNITURE
                if is_hidden
                else _classify_element(tag, attr_text)
            )
            path_hash = _hash_text(tag, self._open[-1].path)
            self._open.append(
                _OpenElement(tag, path_hash, role, len(self.outline.blocks))
            )
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_loose_block()

    def handle_endtag(self, tag):
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
        elif tag == "a":
            self._in_link = False
        elif self._open_tags.get(tag):
            while self._close_element() != tag:
                pass

    def handle_data(self, data):
        if not self._unseen:
            self._text.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start, report=True):
        """Parse ``<![...]>`` as a comment, as browsers do; the base class may reject it."""
        return self.parse_bogus_comment(start)

    def close(self):
        super().close()
        while len(self._open) > 1:
            self._close_element()
        self._end_loose_block()

    def _end_block(self) -> str:
        text = " ".join("".join(self._text).split())
        if text:
            self.outline.blocks.append(text)
            self.outline.linked.append(self._linked)
            self._open[-1].parts.append(text)
            self._in_link = False
        self._text, self._linked = [], 0
        return text

    def _end_loose_block(self) -> None:
        """Flush buffered text adjacent to other blocks as its own anonymous element."""
        if self._text and (text := self._end_block()):
            end = len(self.outline.blocks)
            self.outline.elements.append(
                Element(_hash_text(text, self._open[-1].path), end - 1, end, 0)
            )

    def _close_element(self) -> str:
        if self._open[-1].parts:
            self._end_loose_block()
        else:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.parts:
            digest = _hash_text("\n".join(element.parts), element.path)
            end = len(self.outline.blocks)
            self.outline.elements.append(
                Element(digest, element.first, end, int(element.role))
            )
            self._open[-1].parts.append(f" {digest}")
        return element.tag


def _hash_text(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify_element(tag: str, attr_text: str) -> ElementRole:
    tokens = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(attr_text)}
        if attr_text
        else frozenset()
    )
    if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens):
        return ElementRole.FURNITURE
    if tag == "article":
        return ElementRole.ARTICLE
    if tag == "main" or attr_text == "main":
        return ElementRole.MAIN
    if tag == "header" or "header" in tokens:
        return ElementRole.HEADER
    return ElementRole.TITLE if tag == "h1" else ElementRole.PLAIN
