"""Lenient single-pass HTML parser that builds a tree of block elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_DIGITS_PATTERN = re.compile("[0-9]+")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-social do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = frozenset(
    "li dt dd tr pre blockquote caption figcaption summary address".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "div section article main ul ol dl table td th figure details center fieldset hgroup".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _ITEM_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_NON_TEXT_TAGS = frozenset(
    "svg template select button object video audio canvas".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Each start tag implicitly closes the listed elements, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tokens in class names, IDs and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary
    widget related share sharing social cookie cookies consent notice alert dialog modal popup
    newsletter subscribe signup login search comment comments replies""".split()
)
_DISTINCT_SIBLINGS = 8


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Elements with the same DOM path share a ``node`` ID across pages."""

    tag: str
    node: int
    parent: "Element | None" = None
    is_furniture: bool = False
    is_article: bool = False
    style: list[str] = field(default_factory=list)
    seen: dict[str, int] = field(default_factory=dict)

    @property
    def is_paragraph(self) -> bool:
        """Whether this element is a paragraph or a heading."""
        return self.tag in _PARAGRAPH_TAGS


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries. ``linked`` counts the characters inside links."""

    element: Element
    text: str
    linked: int


def digest(text: str) -> int:
    """Return a 63-bit hash of the text, which fits in a signed long."""
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def normalize_numbers(text: str) -> str:
    """Replace digit sequences with 0 so template text matches despite varying counters or dates."""
    return _DIGITS_PATTERN.sub("0", text)


class Outline:
    """A parsed page, with ``elements`` in pre-order and visible ``blocks`` in document order."""

    def __init__(self, page_html: str) -> None:
        self.elements = [Element("body", 0)]
        self.blocks: list[Block] = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._unshown = None
        offset = 0
        for match in _MARKUP_PATTERN.finditer(page_html):
            self._add_text(page_html[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, raw_attributes = match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._add_text(page_html[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._unshown:
            self._pieces.append(html.unescape(text))
            self._linked += self._in_link and len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._open, text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in raw_attributes.lower()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._open.tag in _PARAGRAPH_TAGS
                or self._open.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._add_element(tag, _parse_attributes(raw_attributes))
        elif not (
            self._unshown
            or tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or raw_attributes.endswith("/")
        ):
            if tag in _NON_TEXT_TAGS or _is_hidden(_parse_attributes(raw_attributes)):
                self._unshown = (tag, self._open)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()
        elif self._unshown and self._unshown[0] == tag:
            self._unshown = None

    def _close(self) -> str:
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        self._in_link = False
        if self._unshown and self._unshown[1] is closed:
            self._unshown = None
        return closed.tag

    def _add_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open
        names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        signature = f"{tag} {normalize_numbers(names)}"
        parent.style.append(signature)
        # Paragraphs and items with equal signatures share a node. Containers also key on position.
        parent.seen[signature] = min(
            parent.seen.get(signature, 0) + (tag in _CONTAINER_TAGS), _DISTINCT_SIBLINGS
        )
        tokens = {
            token.lower()
            for token in _NAME_PART_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        }
        is_comment = tag == "article" and self._open_tags[tag] > 0
        self._open = Element(
            tag,
            digest(f"{parent.node} {signature} {parent.seen[signature]}"),
            parent,
            is_furniture=is_comment
            or tag in _BOILERPLATE_TAGS
            or not tokens.isdisjoint(_BOILERPLATE_NAMES),
            is_article=tag in ("article", "main") or attributes.get("role") == "main",
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open)
        if not self._unshown and _is_hidden(attributes):
            self._unshown = (None, self._open)


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
