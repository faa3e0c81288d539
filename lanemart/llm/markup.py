"""HTML parsing into a sequence of tags and text blocks, with their enclosing elements.

Like a browser, the parser tolerates malformed markup. It runs in time linear in the page length.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block: prose elements, then all other block-level elements.
PROSE_TAGS = HEADINGS | frozenset("p br blockquote pre figure figcaption".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset footer form "
    "header hgroup hr html legend li main menu nav ol section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Void elements, and elements implicitly closed by a sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_TAGS = frozenset("dd dt li td th tr".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        .*?(?:</(?P=raw)\s*>|\Z)
    | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A numeric character reference too long to be a code point, or for Python to convert.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with counts aggregated over its contents."""

    name: str
    parent: "Element | None" = None
    is_furniture: bool = False
    is_landmark: bool = False
    block: "Element | None" = None
    words: int = 0
    titles: int = 0
    landmarks: int = 0


@dataclass(slots=True)
class Token:
    """A block-level tag of ``element`` or, if ``words`` is non-zero, a text block inside it."""

    element: Element
    text: str = ""
    words: int = 0
    is_all_links: bool = False


@dataclass
class Page:
    """A parsed page: ``tokens`` in document order and ``elements`` with parents before children."""

    tokens: list[Token] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML: skip scripts, styles and comments, decode entities and collapse whitespace."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._current = Element("html")
        self._current.block = self._current
        self._page = Page(elements=[self._current])
        self._open: Counter[str] = Counter()
        self._hidden_by: Element | None = None
        self._pieces: list[str] = []
        self._has_plain_words = self._has_links = False

    def text(self, raw: str) -> None:
        if self._hidden_by:
            return
        text = unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if self._open["a"]:
            self._has_links = True
        elif not self._has_plain_words:
            self._has_plain_words = any(map(str.isalnum, text))

    def open(self, name: str, attributes: str) -> None:
        is_block = name in BLOCK_TAGS
        if is_block:
            self._end_block()
            open_tag = self._current.block.name
            if (open_tag == "p" and name != "br") or (
                open_tag == name and name in _SIBLING_TAGS
            ):
                self.close(open_tag)
        element = Element(name, self._current, *_classify_element(name, attributes))
        element.block = element if is_block else self._current.block
        self._page.elements.append(element)
        if is_block:
            self._page.tokens.append(Token(element))
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._current = element
            self._open[name] += 1
            if element.is_furniture and not is_block:
                self._hidden_by = self._hidden_by or element

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_block()
        target_depth = self._open[name] - 1
        while self._open[name] > target_depth >= 0:
            element = self._current
            if element.block is element:
                self._end_block()
                self._page.tokens.append(Token(element))
            if element is self._hidden_by:
                self._hidden_by = None
            self._open[element.name] -= 1
            self._current = element.parent

    def finish(self) -> Page:
        self._end_block()
        for element in self._page.elements[:0:-1]:
            element.parent.words += element.words
            element.parent.titles += element.titles + (element.name == "h1")
            element.parent.landmarks += element.landmarks + element.is_landmark
        return self._page

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            element = self._current.block
            element.words += len(words)
            is_all_links = self._has_links and not self._has_plain_words
            self._page.tokens.append(
                Token(element, " ".join(words), len(words), is_all_links)
            )
        self._pieces.clear()
        self._has_plain_words = self._has_links = False


def _classify_element(name: str, attributes: str) -> tuple[bool, bool]:
    """Return whether an element looks like boilerplate, and whether it is a content landmark."""
    has_boilerplate_keyword, is_hidden, is_main = _parse_attribute_hints(attributes)
    # On inline and page-level elements, keywords describe the contents or topic, not the role.
    has_boilerplate_keyword &= name in BLOCK_TAGS and name not in (
        "html",
        "body",
        "main",
    )
    is_boilerplate = has_boilerplate_keyword or is_hidden or name in _BOILERPLATE_TAGS
    return is_boilerplate, is_main or name in ("article", "main")


@lru_cache(maxsize=1_024)
def _parse_attribute_hints(attributes: str) -> tuple[bool, bool, bool]:
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    names = " ".join(
        name for name in names if not name.startswith(("tag-", "category-", "has-"))
    )
    return (
        not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, _NAME_WORD.findall(names))),
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
        values.get("role") in ("main", "article")
        or values.get("itemprop") == "articleBody",
    )
