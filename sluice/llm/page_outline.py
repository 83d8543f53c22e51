"""Parse an HTML page into text blocks and hashes of its element subtrees."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML element categories: void, not rendered as text, and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNSEEN = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Prose blocks, where labels on inline elements are treated as styling only.
_PROSE_TAGS = frozenset("blockquote dd h1 h2 h3 h4 h5 h6 li p pre td".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer form header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Generic suffixes after a name's head word ("nav-bar"), and modifier prefixes ("has-sidebar").
_CONTAINER_WORDS = frozenset(
    "area bar block box container list section slot wrap wrapper".split()
)
_PROPERTY_WORDS = frozenset("category has no tag with without".split())
_COMMENT_WORDS = frozenset("comment comments replies".split())
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")

_UNMARKED, _MAIN, _ARTICLE = range(3)
_MENU_LINK_DENSITY = 0.8


class BoilerplateLabel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NONE = 0
    # A name that only contains a boilerplate keyword, like "related-work".
    HINTED = 1
    # A name whose head word is a boilerplate keyword, like "cookie-notice" or "comment-list".
    NAMED = 2
    COMMENTS = 3
    # A semantic HTML tag that denotes boilerplate, like <nav>.
    LANDMARK = 4


class Block(NamedTuple):
    """A line of text. ``zone`` is 1 in the main region, 2 in an article, and 0 otherwise."""

    text: str
    zone: int
    is_title: bool
    is_links: bool


class Subtree(NamedTuple):
    """A block-level element spanning the block indices ``[first, stop)``.

    The ``hash`` covers tags and text but excludes attributes, which often vary between pages.
    """

    hash: int
    first: int
    stop: int
    zone: int
    label: int


@dataclass(slots=True)
class _Element:
    tag: str
    first_block: int
    zone: int = _UNMARKED
    block_depth: int = 0
    is_unseen: bool = False
    is_link: bool = False
    label: BoilerplateLabel = BoilerplateLabel.NONE
    content: list[str] = field(default_factory=list)


def parse_outline(
    html: str, use_labels: bool = True
) -> tuple[list[Block], list[Subtree]]:
    """Return the page's visible blocks in document order and its subtrees in post-order."""
    parser = _OutlineParser(use_labels)
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
    parser.close()
    return parser.blocks, parser.subtrees


def _classify_name(name: str) -> BoilerplateLabel:
    words = [word.lower() for word in _LABEL_WORD.findall(name)]
    if _BOILERPLATE_WORDS.isdisjoint(words) or words[0] in _PROPERTY_WORDS:
        return BoilerplateLabel.NONE
    head_word = next(word for word in reversed(words) if word not in _CONTAINER_WORDS)
    if head_word in _COMMENT_WORDS:
        return BoilerplateLabel.COMMENTS
    return (
        BoilerplateLabel.NAMED
        if head_word in _BOILERPLATE_WORDS
        else BoilerplateLabel.HINTED
    )


class _OutlineParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self, use_labels: bool):
        super().__init__()
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._use_labels = use_labels
        self._open = [_Element("", 0)]
        self._depths = defaultdict(list)
        self._pending = []
        self._link_chars = 0
        self._zones_seen = {_UNMARKED}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _BLOCK_TAGS
        if (is_block or tag in ("br", "hr")) and not self._open[-1].is_unseen:
            self._end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ()
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self._close_to(depth)
        if tag in _VOID_TAGS:
            return
        parent, depth = self._open[-1], len(self._open)
        element = _Element(
            tag,
            len(self.blocks),
            parent.zone,
            depth if is_block else parent.block_depth,
            parent.is_unseen or tag in _UNSEEN,
            parent.is_link or (tag == "a" and any(name == "href" for name, _ in attrs)),
        )
        if tag not in ("html", "body") and (attrs or is_block):
            self._read_labels(element, {name: value or "" for name, value in attrs})
        self._depths[tag].append(depth)
        self._open.append(element)

    def _read_labels(self, element: _Element, attrs: dict[str, str]) -> None:
        if (
            "hidden" in attrs
            or "style" in attrs
            and _INVISIBLE_STYLE.search(attrs["style"])
        ):
            element.is_unseen = True
        if not self._use_labels or element.is_unseen:
            return
        tag, role = element.tag, attrs.get("role")
        if "main" in (tag, role):
            element.zone = max(element.zone, _MAIN)
        elif "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
            element.zone = _ARTICLE
        if element.zone not in self._zones_seen:
            # The first main region and first article are never labeled boilerplate.
            self._zones_seen.add(element.zone)
            return
        names = " ".join(
            [tag, *(attrs.get(name, "") for name in ("class", "id", "role"))]
        )
        if element.zone and "header" in names.lower():
            # A header inside an article contains the title, so it is not boilerplate.
            return
        label = (
            BoilerplateLabel.LANDMARK
            if tag in _BOILERPLATE_TAGS
            else max(map(_classify_name, names.split()))
        )
        if tag in _BLOCK_TAGS:
            element.label = label
        elif (
            label > BoilerplateLabel.HINTED
            and self._open[element.block_depth].tag not in _PROSE_TAGS
        ):
            self._end_block()
            element.label, element.first_block = label, len(self.blocks)
            element.block_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        innermost = self._open[-1]
        # A misnested inline end tag does not close block elements opened inside it.
        if depths and (
            tag in _BLOCK_TAGS or depths[-1] > innermost.block_depth or tag == "a"
        ):
            self._close_to(depths[-1])
        elif depths and (
            self._open[depths[-1]].is_unseen or self._open[depths[-1]].label
        ):
            self._close_to(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pending.append(data)
            self._link_chars += len(data.strip()) * element.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as HTML specifies; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_to(1)

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            container = self._open[self._open[-1].block_depth]
            container.content.append(text)
            is_link_dense = self._link_chars >= _MENU_LINK_DENSITY * (
                len(text) - text.count(" ")
            )
            self.blocks.append(
                Block(text, container.zone, container.tag == "h1", is_link_dense)
            )
        self._pending, self._link_chars = [], 0

    def _close_to(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth and not self._open[depth].is_unseen:
            self._end_block()
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if not element.content:
                continue
            digest = xxhash.xxh3_64_intdigest(
                "\0".join([element.tag, *element.content])
            )
            self._open[-1].content.append(str(digest))
            block_range = element.first_block, len(self.blocks)
            self.subtrees.append(
                Subtree(digest - (1 << 63), *block_range, element.zone, element.label)
            )
