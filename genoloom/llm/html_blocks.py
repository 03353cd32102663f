"""Parse HTML into text blocks, each annotated with the path of its ancestor elements.

HTML is often malformed, so the parser only tracks a stack of open elements: an end tag closes all
elements opened inside it, unmatched end tags are ignored, and paragraphs, list items and cells are
implicitly closed by the next one. Runtime is linear in page length, regardless of nesting or
truncation.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

BLOCK_TAGS = """
    address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul
""".split()
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not parsed as markup, and elements whose content is not visible text.
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
HIDDEN_TAGS = "audio button canvas datalist object select svg template video".split()

# Page section types, mapped to the tags, roles and class/id keywords that indicate them.
CUES = {
    "landmark": "article articlebody main",
    "content": "content entry post prose story",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "banner branding hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adv advert advertisement advertising adverts promo sponsor sponsored",
    "form": "fieldset form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion replies reply respond",
    "sharing": "byline meta share sharing social tags",
}

# A path is a bitmask with one bit per tag below, per cue, and per hash bucket of other name words.
PATH_TAGS = """
    a article aside blockquote dd div figure footer form h1 h2 h3 h4 header li main nav p pre
    section small span table td ul
""".split()
NAME_BITS = 12
PATH_BITS = len(PATH_TAGS) + len(CUES) + NAME_BITS
TAG_BIT = {tag: 1 << bit for bit, tag in enumerate(PATH_TAGS)}
CUE_BIT = {cue: 1 << bit for bit, cue in enumerate(CUES, len(PATH_TAGS))}
BOILERPLATE_MASK = sum(
    bit for cue, bit in CUE_BIT.items() if cue not in ("landmark", "content")
)

_HIDDEN_BIT = 1 << PATH_BITS
_BLOCKS = frozenset(BLOCK_TAGS)
_EMPTY = frozenset(VOID_TAGS)
_CUE_BIT_BY_WORD = {
    word: CUE_BIT[cue] for cue, words in CUES.items() for word in words.split()
}
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
        | !--(?:-?>|.*?(?:-->|\Z))
        | [!?/][^>]*+ (?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Prefixes of classes that describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``box`` is the element itself or, if inline, its nearest block ancestor.

    ``depth`` is the block-level nesting depth. ``prose`` is the number of characters in the subtree,
    excluding links and headlines. The page's *core* is the innermost element that contains multiple
    blocks and most of the prose, preferring elements that also contain a headline.
    """

    tag: str
    parent: Element | None
    depth: int
    tag_bits: int
    name_bits: int
    path: int
    box: Element | None = None
    prose: int = 0
    n_blocks: int = 0
    has_headline: bool = False
    in_core: bool = False


@dataclass(slots=True)
class Block:
    """A run of text and the innermost ``element`` that fully contains it.

    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    link_share: float
    shared_depth: int


@lru_cache(1 << 12)
def _element_path_bits(tag: str, attributes: str) -> tuple[int, int]:
    """Return the path bits an element contributes through its tag and through its attributes."""
    tag_bits = TAG_BIT.get(tag, 0) | _HIDDEN_BIT * (tag in HIDDEN_TAGS)
    tag_bits, name_bits = (
        (tag_bits, _CUE_BIT_BY_WORD[tag])
        if tag == "form"
        else (tag_bits | _CUE_BIT_BY_WORD.get(tag, 0), 0)
    )
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden" or key == "style" and _HIDDEN_STYLE.search(value):
            tag_bits |= _HIDDEN_BIT
        elif key in ("class", "id", "role", "itemprop"):
            for name in value.strip("\"'").split():
                words = (
                    []
                    if name.startswith(_MODIFIER_PREFIXES)
                    else _NAME_WORD.findall(name)
                )
                for word in map(str.lower, words):
                    hash_bit = (
                        1 << PATH_BITS - 1 - zlib.crc32(word.encode()) % NAME_BITS
                    )
                    name_bits |= _CUE_BIT_BY_WORD.get(word, hash_bit)
    return tag_bits, name_bits


def _iter_tag_events(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, tag name, attributes) per tag. Attributes are None for end tags."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        slash, tag, attributes = match.groups("")
        text = html[pos : match.start()]
        pos = match.end()
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not slash and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            tag = ""
        elif tag in ("html", "head", "body"):
            tag = ""
        yield text, tag, None if slash else attributes
    yield html[pos:], "", None


class _PageParser:
    """Parser that tracks the stack of open elements and the current text block."""

    def __init__(self) -> None:
        root = Element("", None, 0, 0, 0, 0)
        root.box = root
        self.elements = [root]
        self.open = [root]
        self.open_tags = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.owner = None
        self.linked = 0
        self.lowest = 0
        self.shared_depth = 0
        self.line_is_empty = False

    def add_text(self, text: str) -> None:
        path = self.open[-1].path
        if path & _HIDDEN_BIT:
            return
        text = _decode_entities(text)
        self.pieces.append(text)
        if text and not text.isspace():
            if self.owner is None:
                self.shared_depth, self.lowest = (
                    self.open[self.lowest].depth,
                    len(self.open) - 1,
                )
            self.owner, self.line_is_empty = self.open[self.lowest], False
            self.linked += len(text) if path & TAG_BIT["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self.open[-1].box.tag, ())
                and not self._within_unshown()
            ):
                self.end(self.open[-1].box.tag)
            self.end_block()
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self.end("a")
        if tag not in _EMPTY and not (attributes.endswith("/") and tag in HIDDEN_TAGS):
            parent = self.open[-1]
            tag_bits, name_bits = _element_path_bits(tag, attributes)
            path = parent.path | tag_bits | name_bits
            depth = parent.depth + (tag in _BLOCKS)
            element = Element(tag, parent, depth, tag_bits, name_bits, path)
            element.box = element if tag in _BLOCKS else parent.box
            self.elements.append(element)
            self.open.append(element)
            self.open_tags[tag] += 1

    def _within_unshown(self) -> bool:
        return bool(self.open[-1].path & ~self.open[-1].box.path & _HIDDEN_BIT)

    def _break_line(self) -> None:
        if self.line_is_empty:
            self.end_block()
        self.add_text(" ")
        self.line_is_empty = True

    def end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        while True:
            if self.open[-1].tag in _BLOCKS:
                if tag not in _BLOCKS and tag not in HIDDEN_TAGS and tag != "a":
                    return
                self.end_block()
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            self.lowest = min(self.lowest, len(self.open) - 1)
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if self.owner is not None:
            raw_text = "".join(self.pieces)
            text = " ".join(raw_text.split())
            link_share = self.linked / len(raw_text)
            self.blocks.append(Block(text, self.owner, link_share, self.shared_depth))
        self.pieces, self.owner, self.linked = [], None, 0


def _decode_entities(text: str) -> str:
    # Truncate numeric references because Python rejects integers with thousands of digits.
    # Nine digits is already beyond the Unicode range, so the result is unaffected.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed.

    Block-level tags end a block. A single ``<br>`` counts as whitespace; two in a row end the block.
    """
    parser = _PageParser()
    for text, tag, attributes in _iter_tag_events(html.removeprefix("\ufeff")):
        if text:
            parser.add_text(text)
        if tag and attributes is None:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
    parser.end_block()
    _finalise_paths(parser.elements, parser.blocks)
    return parser.blocks


def _finalise_paths(elements: list[Element], blocks: list[Block]) -> None:
    """Aggregate prose length per subtree, mark the page's core, and recompute the paths.

    An element containing the headline and most of the prose is a page wrapper. Its boilerplate name
    bits are cleared, since being named "content-sidebar" or being a form says nothing about its text.
    """
    for block in blocks:
        block.element.n_blocks += 1
        if block.element.path & TAG_BIT["h1"]:
            block.element.has_headline = True
        else:
            block.element.prose += round(len(block.text) * (1 - block.link_share))
    for element in elements[:0:-1]:
        element.parent.prose += element.prose
        element.parent.n_blocks += element.n_blocks
        element.parent.has_headline |= element.has_headline
    core_candidates = [
        el for el in elements if 2 * el.prose > elements[0].prose and el.n_blocks > 1
    ]
    wrappers = [el for el in core_candidates if el.has_headline]
    for element in wrappers:
        element.name_bits &= ~BOILERPLATE_MASK
    (wrappers or core_candidates or elements[:1])[-1].in_core = True
    for element in elements[1:]:
        element.in_core |= element.parent.in_core
        element.path = element.parent.path | element.tag_bits | element.name_bits
