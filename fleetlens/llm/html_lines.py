"""Parses HTML into lines, one per block of text, each with its position in the page structure."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Container tags define the page layout; the other block tags only start a new line within a container.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td th".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table tr ul".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
_IMPLIED_END_TAGS = dict.fromkeys(_BLOCK_TAGS - {"br"}, ("p",)) | {
    "a": ("a",),
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Boilerplate is detected by tag, or by a word in the element's class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share side sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Words that only describe position or layout. Combined with any other word, a boilerplate word is ambiguous.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons col column container content count form global holder icons inner "
    "inline item items js label left link links list main media mobile outer page panel policy post posts primary "
    "reader right secondary section signup site slot sticky stories sub text thread tools top unit user wrap "
    "wrapper".split()
)
# Headings that introduce reader comments or related-content teasers, in four languages.
_BOILERPLATE_HEADING = re.compile(
    r"""[\W\d]*+(?: (?:readers?['’]?\ |user\ )?comments? | (?<=\d\ )(?:responses?|replies|reply)
        | (?:leave|add|post)\ a\ (?:comment|reply) | related\ (?:articles|posts|stories) | you\ m\w+\ also\ like
        | (?:leser)?kommentare? | commentaires? | comentarios? )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
# A quoted value may have any length, but the next quote closes it only if valid tag syntax follows. Otherwise
# the value is unterminated and must not consume the text up to the next quote.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/<>]*+)
             ((?: =\s*+(?:"[^"]*+"|'[^']*+')(?=\s|/?>|\Z|[\w:-]++=["'])
                | [^>=]++ | = )*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as ``has-sidebar``, ``tag-social`` and ``post-header`` describe content and do not indicate boilerplate.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_]\S*|(?:article|entry|post|section)[-_]+header)"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")
# Longer attribute strings bypass the cache to keep it small.
_MAX_CACHED_CHARS = 2048


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element nested in ``depth`` containers. ``style`` is a hash of their tags and classes.

    ``furniture`` is true if the element is boilerplate.
    ``article_depth`` is the depth of the innermost enclosing element that declares the main content, or 0.
    ``suspect`` is the innermost one whose name mixes boilerplate and other words, like ``ad-x9`` or ``side-effects``.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    block: str = ""
    style: int = 0
    depth: int = 0
    furniture: bool = False
    is_header: bool = False
    article_depth: int = 0
    has_headline: bool = False
    has_heading: bool = False
    suspect: "Element | None" = None
    chars: int = 0
    lines: int = 0


class Line(NamedTuple):
    """A block of text. ``shallowest`` is the minimum container depth reached since the previous line."""

    text: str
    link_chars: int
    element: Element
    shallowest: int


def extract_visible_lines(html: str) -> list[Line]:
    """Return the page's visible lines, excluding boilerplate. Tolerates malformed or truncated markup."""
    parser, position = _LineParser(), 0
    for match in _MARKUP.finditer(html):
        parser.read_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.read_text(html[position:])
    return list(_skip_boilerplate_sections(parser.finish()))


def _skip_boilerplate_sections(lines: list[Line]) -> Iterator[Line]:
    """Skip from a heading such as "3 Comments" to the end of its container or the next same- or higher-level heading."""
    heading = None
    for line in lines:
        element = line.element
        if heading:
            is_next_section = (
                element.container is heading.container
                and "h1" <= element.block <= heading.block
            )
            if (
                line.shallowest < heading.depth
                or is_next_section
                or element.block == "h1"
            ):
                heading = None
        if (
            not heading
            and element.block in HEADING_TAGS[1:]
            and _BOILERPLATE_HEADING.fullmatch(line.text)
        ):
            heading = element
        if not heading:
            yield line


class _LineParser:
    """Tracks open elements and collects the text between block boundaries."""

    def __init__(self) -> None:
        self._top = Element("")
        self._top.container = self._top
        self._elements = [self._top]
        self._open: Counter[str] = Counter()
        self._blocks: list[tuple[list[tuple[str, bool, Element]], int]] = []
        self._pieces: list[tuple[str, bool, Element]] = []
        self._shallowest = 0

    def read_text(self, text: str) -> None:
        if text and (self._pieces or not text.isspace()):
            is_link = self._open["a"] > 0
            self._pieces.append((text, is_link, self._top))
            self._top.chars += 0 if is_link else len(text)

    def open(self, tag: str, attributes: str) -> None:
        for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if end_tag in (self._top.block, "a"):
                self.close(end_tag)
        if tag in _BLOCK_TAGS:
            self._end_block()
        is_self_closing = (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        )
        if is_self_closing or (tag == "a" and "href" not in attributes.lower()):
            return
        classify = (
            _classify_element
            if len(attributes) <= _MAX_CACHED_CHARS
            else _classify_element.__wrapped__
        )
        parent, (classes, markers, is_suspect, is_main) = self._top, classify(
            tag, attributes
        )
        element = Element(
            tag,
            parent,
            parent.container,
            tag if tag in _BLOCK_TAGS else parent.block,
            parent.style,
        )
        element.depth = parent.depth + (tag in _CONTAINER_TAGS)
        element.article_depth = element.depth if is_main else parent.article_depth
        # In a code block, classes such as ``comment`` are only syntax highlighting.
        is_highlighting = (
            tag == "span"
            and self._open["pre"] + self._open["code"] > 0
            and "hidden" not in markers
        )
        element.furniture, element.is_header = bool(
            markers
        ) and not is_highlighting, markers == {"header"}
        element.has_headline, element.has_heading = (
            tag in ("h1", "main"),
            tag in HEADING_TAGS,
        )
        element.suspect = (
            element if is_suspect and tag in _BLOCK_TAGS else parent.suspect
        )
        if tag in _CONTAINER_TAGS:
            element.container, element.style = element, hash(
                (parent.style, tag, classes)
            )
        self._top = element
        self._elements.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # The end tag of an inline element never closes a block that was opened inside it.
        while self._open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._top.tag not in _CONTAINER_TAGS
        ):
            closed, self._top = self._top, self._top.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break
        self._shallowest = min(self._shallowest, self._top.depth)

    def finish(self) -> list[Line]:
        self._end_block()
        self._settle_furniture()
        lines, min_depth = [], 0
        for fragments, block_min_depth in self._blocks:
            min_depth = min(min_depth, block_min_depth)
            visible = [fragment for fragment in fragments if not fragment[2].furniture]
            if text := _normalize_text("".join(text for text, _, _ in visible)):
                element = visible[0][2]
                element.container.lines += 1
                link_chars = sum(
                    len(_normalize_text(text))
                    for text, is_link, _ in visible
                    if is_link
                )
                lines.append(Line(text, link_chars, element, min_depth))
                min_depth = element.depth
        return lines

    def _end_block(self) -> None:
        if self._pieces:
            self._blocks.append((self._pieces, self._shallowest))
            self._pieces, self._shallowest = [], self._top.depth

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting whole-page wrappers and article headings."""
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline
            element.parent.has_heading |= element.has_heading
        for element in elements:
            parent = element.parent
            wraps_page = element.chars > root.chars * (
                0.5 if element.has_headline else 0.95
            )
            has_title = (
                element.has_headline
                if root.has_headline
                else element.has_heading and element.tag == "div"
            )
            if (
                wraps_page
                and not element.is_header
                and (has_title or element.tag == "form")
            ):
                element.furniture = False
            if parent.furniture:
                element.is_header = parent.is_header and (
                    element.is_header or not element.furniture
                )
                element.furniture = True
            if (
                element.is_header
                and element.article_depth
                and element.tag in ("h1", "h2", "h3")
            ):
                element.furniture = False


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str
) -> tuple[str, frozenset[str], bool, bool]:
    """Return an element's classes without numeric suffixes, boilerplate markers, and suspect and main-content flags."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_main = (
        tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    )
    # Ignore a heading's id, which is usually generated from its text.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attrs.get(name, "") for name in name_attrs)
    )
    markers = _BOILERPLATE_TAGS & {tag}
    is_suspect = False
    for name in names.split() if tag not in ("html", "body", "main") else ():
        words = set(re.findall("[a-z]+", name)) - _LAYOUT_WORDS
        if words <= _BOILERPLATE_WORDS:
            markers |= words
        elif words & _BOILERPLATE_WORDS:
            is_suspect = True
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    ):
        markers |= {"hidden"}
    return re.sub(r"[-_]\d+", "", attrs.get("class", "")), markers, is_suspect, is_main


def _normalize_text(text: str) -> str:
    return " ".join(unescape(_OVERLONG_REFERENCE.sub("�", text)).split())
