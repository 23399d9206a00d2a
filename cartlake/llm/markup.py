"""Parse real-world HTML into a sequence of text blocks with their positions in the DOM.

The parser never rejects input: it tolerates missing or unmatched end tags and truncated pages.
"""

import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import accumulate, zip_longest

PATH_BITS = 128

# Standard HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "body": {"head"},
}

# Keywords that identify page sections in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|no|and|tag|category)[-_]\S+")

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+"""
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Role(IntEnum):
    """An element's role, inferred from markup. Children inherit it unless their own is higher."""

    UNSTATED = 0
    MAIN = 1
    ARTICLE = 2
    FRAMING = 3
    UNSEEN = 4


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    Attributes:
        number: Index of its start tag among the page's tags.
        parent: Nearest non-inline ancestor.
        path: Bitmask of the hashed tags and attribute keywords from the root to this element.
        first, end: Half-open index range of the blocks it contains.
    """

    number: int
    tag: str
    parent: "Element | None"
    depth: int
    role: Role
    path: int
    inline: bool
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with its link density."""

    text: str
    link_share: float
    element: Element


def scan(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Tokenize HTML, yielding (preceding text, is end tag, tag name, raw attributes) per tag.

    The tag name is empty for comments, declarations, scripts, styles, titles and the end of input.
    """
    parts = _TOKEN.split(html)
    for text, slash, tag, markup in zip_longest(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        yield text, bool(slash), tag.lower() if tag else "", markup


def parse_attributes(markup: str) -> dict[str, str]:
    """Return a tag's attributes keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(markup))
    return {
        name.lower(): _decode_entities("".join(values)) for name, *values in matches
    }


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    blocks = _BlockParser().read(html)
    if wrapper_indices := _find_misclassified_wrappers(blocks):
        return _BlockParser(wrapper_indices).read(html)
    return blocks


def _find_misclassified_wrappers(blocks: list[Block]) -> set[int]:
    """Find elements that look like boilerplate but contain the only headline and most of the text.

    Examples are a form that wraps the whole page, or a column named "content-sidebar-wrap".
    """
    headlines = [block.element for block in blocks if block.element.tag == "h1"]
    if not headlines or any(headline.role != Role.FRAMING for headline in headlines):
        return set()
    offsets = [0, *accumulate(len(block.text) for block in blocks)]
    wrapper_indices, element = set(), headlines[-1]
    while element := element.parent:
        contains_most_text = (
            2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
        )
        if contains_most_text and element.tag not in _BOILERPLATE_TAGS - {"form"}:
            wrapper_indices.add(element.number)
    return wrapper_indices


class _BlockParser:
    """Tracks the stack of open elements and collects the text between block-level tags."""

    def __init__(self, wrapper_indices: Container[int] = ()):
        self._wrappers = wrapper_indices
        self._blocks: list[Block] = []
        self._open = [Element(-1, "", None, 0, Role.UNSTATED, 0, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> list[Block]:
        for index, (text, is_end_tag, tag, markup) in enumerate(scan(html)):
            if text:
                self._add_text(text)
            if tag in _VOID_TAGS:
                self._add_void(tag)
            elif is_end_tag:
                self._end(tag)
            elif tag:
                self._start(index, tag, markup)
        while self._open:
            self._close()
        return self._blocks

    def _add_text(self, text: str) -> None:
        if self._open[-1].role != Role.UNSEEN and (self._texts or not text.isspace()):
            text = _decode_entities(text)
            self._texts.append(text)
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def _add_void(self, tag: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()

    def _start(self, index: int, tag: str, markup: str) -> None:
        role, path = _classify_tag(tag, markup, index not in self._wrappers)
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            while (
                open_tag := self._holder().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "a":
            self._end("a")
        # Mid-sentence, a class name such as "comment" does not indicate a page section.
        inline = tag in _INLINE_TAGS and (role != Role.FRAMING or bool(self._texts))
        if inline and role != Role.UNSEEN:
            role = Role.UNSTATED
        parent = self._holder()
        inherited_role = self._open[-1].role
        if (
            inherited_role == Role.FRAMING
            and tag in _HEADING_TAGS
            and parent.tag == "header"
        ):
            inherited_role = (
                Role.ARTICLE if parent.parent.role == Role.ARTICLE else inherited_role
            )
        elif inherited_role == Role.FRAMING and tag == "main":
            inherited_role = Role.MAIN
        role = max(role, inherited_role)
        inline = inline or role == Role.UNSEEN and tag not in ("p", *_IMPLIED_END_TAGS)
        if not inline:
            self._end_block()
        path |= parent.path
        first = len(self._blocks)
        self._open.append(
            Element(index, tag, parent, parent.depth + 1, role, path, inline, first)
        )
        self._open_tags[tag] += 1
        if markup == "/" or markup.endswith((" /", '"/', "'/")):
            self._end(tag)

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._holder().tag in _HEADING_TAGS:
            tag = self._holder().tag
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _holder(self) -> Element:
        innermost = self._open[-1]
        return innermost.parent if innermost.inline else innermost

    def _close(self) -> str:
        if not self._open[-1].inline:
            self._end_block()
        element = self._open.pop()
        element.end = len(self._blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                link_density = min(self._link_chars / len(text), 1)
                self._blocks.append(Block(text, link_density, self._holder()))
            self._texts, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate to eight (still out of range).
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, markup: str, may_frame: bool) -> tuple[Role, int]:
    """Return a start tag's own role and the bits it adds to the path bitmask."""
    attrs = parse_attributes(markup)
    hints = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hints = " ".join(name for name in hints.split() if not _MODIFIER_CLASS.match(name))
    names = (
        set()
        if tag in ("html", "body")
        else set(map(str.lower, _NAME_WORD.findall(hints)))
    )
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        role = Role.UNSEEN
    elif may_frame and (tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES):
        role = Role.FRAMING
    elif tag == "article" or names & _ARTICLE_NAMES:
        role = Role.ARTICLE
    elif tag == "main" or names & _MAIN_NAMES:
        role = Role.MAIN
    else:
        role = Role.UNSTATED
    return role, sum(
        {1 << zlib.crc32(name.encode()) % PATH_BITS for name in (f"<{tag}", *names)}
    )
