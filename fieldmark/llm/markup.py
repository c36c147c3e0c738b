"""Tokenize HTML into tags and text runs, each with the attributes used to score it.

The scanner tolerates malformed HTML as a browser does: end tags may be missing or unmatched, and
script and style content is never parsed as markup.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Element names from the HTML standard, grouped by their role in text extraction.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    nobr noscript q rp rt ruby s samp script small span strike strong style sub sup svg time tt u
    var wbr""".split()
)
PROSE_TAGS = frozenset(
    """blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody
    tfoot th thead tr ul""".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)

# Elements that identify a page's main content. A higher rank is more specific.
CONTENT_TAG_RANKS = {"main": 1, "article": 2}

# Keywords in an element's class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)

# Weight of boilerplate text relative to other text. A form, or a class that only contains a
# keyword, is possible boilerplate; a <nav> or the class "sidebar" is clear boilerplate.
_DOUBTFUL_CREDIT, _PLAIN_CREDIT = 1 / 2, 1 / 8
_NON_TEXT_TAGS = frozenset("button select svg template".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
# Python rejects integers with thousands of digits. Eight digits already exceed any code point.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_TOPIC_PATTERN = re.compile(r"\b(?:tag|category)-[\w-]+")
_LAYOUT_WORDS = frozenset({"has", "no", "with"})
_HIDDEN_PATTERN = re.compile(
    r"""\A(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display:\s*none"""
)


class Token(NamedTuple):
    """An HTML tag (``text`` is None) or a text run.

    ``kind`` is "word" or "link word" for text. For tags it is "inline", "prose", "box" (at most one
    text block) or "container" (several). ``name`` is the tag name, or the enclosing block element
    for text. ``block`` is the index of the token's block. ``section`` is the class or id of the
    nearest ancestor that has one, and ``mark`` is the highest ``CONTENT_TAG_RANKS`` value among
    its ancestors, or 0.
    """

    kind: str
    name: str
    text: str | None
    block: int
    section: str
    mark: int


@dataclass
class _Furniture:
    """A suspected boilerplate element, or an article inside one, with stats on its own text."""

    label: str
    credit: float
    outer: "_Furniture | None"
    is_article: bool
    size: int = 0
    blocks: set[int] = field(default_factory=set)

    def claim(self) -> float:
        """Score this element as a main text candidate. A single-block banner scores 0."""
        is_banner = (
            self.credit <= _PLAIN_CREDIT
            and len(self.blocks) < 2
            and not self.is_article
        )
        return 0.0 if is_banner else self.credit * self.size


class _Element(NamedTuple):
    name: str = ""
    block_name: str = "body"
    in_link: bool = False
    section: str = ""
    mark: int = 0
    furniture: _Furniture | None = None


def tokenize(page: str | None) -> list[Token]:
    """Tokenize a page, dropping scripts, styles and boilerplate.

    A boilerplate name only down-weights an element. If its text still outscores the non-boilerplate
    text and every other boilerplate element, it is kept as a content wrapper, along with its
    ancestors and elements with the same label. Each ``CONTENT_TAG_RANKS`` level doubles the weight
    of the text.
    """
    parser = _parse_page(page or "", set())
    if wrapper_labels := parser.wrappers():
        parser = _parse_page(page, wrapper_labels)
    return parser.finish()


def _parse_page(page: str, wrapper_labels: set[str]) -> "_Reader":
    parser = _Reader(wrapper_labels)
    for closing, name, content in _scan(page):
        if not name:
            parser.read_text(content)
        elif closing:
            parser.read_end_tag(name)
        else:
            parser.read_start_tag(name, content)
    return parser


class _Reader:
    """HTML parser that tracks the stack of open elements and collects tokens."""

    def __init__(self, wrapper_labels: set[str]):
        self._wrappers = wrapper_labels
        self._furniture: list[_Furniture] = []
        self._size = 0
        self._tokens: list[Token] = []
        self._inner = _Element()
        # Per open element: (parent, start tag token index, number of preceding text blocks).
        self._opened: list[tuple[_Element, int, int]] = []
        self._open_count: Counter[str] = Counter()
        self._block = 0
        self._text_blocks: set[int] = set()

    def read_text(self, content: str) -> None:
        element = self._inner
        size = 0 if element.in_link else len(content.strip()) * 2**element.mark
        if not element.furniture:
            kind = "link word" if element.in_link else "word"
            text = html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", content))
            self._add(kind, element.block_name, text)
            if size:
                self._size += size
                self._text_blocks.add(self._block)
        elif size:
            if not element.furniture.size:
                self._furniture.append(element.furniture)
            element.furniture.size += size
            element.furniture.blocks.add(self._block)

    def read_start_tag(self, name: str, attributes: str) -> None:
        if name in IMPLICITLY_CLOSED_TAGS and self._inner.block_name == name:
            self.read_end_tag(name)
        element = _build_element(name, attributes.lower(), self._inner, self._wrappers)
        self._block += name not in INLINE_TAGS
        self._opened.append((self._inner, len(self._tokens), len(self._text_blocks)))
        if not element.furniture:
            self._add(_classify_tag(name, 0), name)
        self._inner = element
        self._open_count[name] += 1
        if (
            name in VOID_TAGS
            or name in RAW_TEXT_TAGS
            or _SELF_CLOSING_PATTERN.search(attributes[-2:])
        ):
            self._close_inner()

    def read_end_tag(self, name: str) -> None:
        initial_count = self._open_count[name]
        while initial_count and self._open_count[name] == initial_count:
            self._close_inner()

    def wrappers(self) -> set[str]:
        """Return the labels of elements classified as boilerplate that contain the main text."""
        candidate = max(self._furniture, key=_Furniture.claim, default=None)
        labels = set()
        if candidate and candidate.claim() > self._size:
            while candidate:
                labels.add(candidate.label)
                candidate = candidate.outer
        return labels

    def finish(self) -> list[Token]:
        while self._opened:
            self._close_inner()
        return self._tokens

    def _add(self, kind: str, name: str, text: str | None = None) -> None:
        parent = self._inner
        self._tokens.append(
            Token(kind, name, text, self._block, parent.section, parent.mark)
        )

    def _close_inner(self) -> None:
        """Close the innermost element, even without an end tag. Its kind is only known on close."""
        element = self._inner
        self._inner, start_index, blocks_before = self._opened.pop()
        self._open_count[element.name] -= 1
        if not element.furniture:
            kind = _classify_tag(element.name, len(self._text_blocks) - blocks_before)
            if kind != self._tokens[start_index].kind:
                self._tokens[start_index] = self._tokens[start_index]._replace(
                    kind=kind
                )
            self._add(kind, f"/{element.name}")
        self._block += element.name not in INLINE_TAGS


def block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the whitespace-normalised text of each non-empty block, in page order."""
    parts_by_block: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            parts_by_block.setdefault(token.block, []).append(token.text)
    texts = {
        block: " ".join("".join(parts).split())
        for block, parts in parts_by_block.items()
    }
    return {block: text for block, text in texts.items() if text}


def _scan(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("/" or "", name, attributes) for each tag and ("", "", text) for text between tags."""
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            yield "", "", page[pos : match.start()]
        pos = match.end()
        if match[2]:
            closing, name = match[1], match[2].lower()
            yield closing, name, match[3]
            if name in RAW_TEXT_TAGS and not closing:
                end_tag = re.compile(
                    rf"</{name}(?![\w-])[^>]*+>?", re.IGNORECASE
                ).search(page, pos)
                pos = end_tag.end() if end_tag else len(page)
    if pos < len(page):
        yield "", "", page[pos:]


def _classify_tag(name: str, num_text_blocks: int) -> str:
    if name in INLINE_TAGS:
        return "inline"
    if name in PROSE_TAGS or (name == "td" and num_text_blocks < 2):
        return "prose"
    return "box" if num_text_blocks < 2 or name == "section" else "container"


def _content_weight(
    name: str, attributes: str, attr_values: str, keywords: list[str], rank: int
) -> float:
    """Return an element's text weight from its tag and attributes: 1 for content, 0 if hidden."""
    if name in _NON_TEXT_TAGS or (attributes and _HIDDEN_PATTERN.search(attributes)):
        return 0.0
    if (name in BOILERPLATE_TAGS and name != "form") or (name == "header" and not rank):
        return _PLAIN_CREDIT
    hints = {
        word
        for word in keywords
        if word in BOILERPLATE_KEYWORDS or (word == "header" and not rank)
    }
    if hints and not hints.isdisjoint(re.findall(r"[\w-]+", attr_values)):
        return _PLAIN_CREDIT
    return _DOUBTFUL_CREDIT if hints or name == "form" else 1.0


def _build_element(
    name: str, attributes: str, parent: _Element, wrapper_labels: set[str]
) -> _Element:
    attr_values = (
        _TOPIC_PATTERN.sub("", " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes)))
        if attributes
        else ""
    )
    words = re.findall("[a-z]+", attr_values) if attr_values else []
    # A class such as "has-sidebar" describes the layout inside an element, not the element itself.
    is_wrapper = name in ("html", "body") or not _LAYOUT_WORDS.isdisjoint(words)
    keywords = [] if is_wrapper else words
    boilerplate = None
    if name != "main":
        boilerplate = parent.furniture
        weight = _content_weight(name, attributes, attr_values, keywords, parent.mark)
        if weight < 1 or (boilerplate and name == "article"):
            label = " ".join([name, *keywords])
            if not weight or label not in wrapper_labels:
                weight = min(weight, boilerplate.credit) if boilerplate else weight
                boilerplate = _Furniture(label, weight, boilerplate, name == "article")
    is_inline = name in INLINE_TAGS
    return _Element(
        name,
        parent.block_name if is_inline else name,
        parent.in_link or name == "a",
        "-".join(keywords[:2]) if keywords and not is_inline else parent.section,
        max(parent.mark, CONTENT_TAG_RANKS.get(name, 0)),
        boilerplate,
    )
