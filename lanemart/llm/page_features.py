"""Feature extraction for page tokens, based on their type and position in the DOM.

A page's *core* is the element most likely to contain its article. It is *marked* if a landmark such
as ``<article>`` identifies it, and can always be *guessed* as the container with the most prose.
"""

from collections import Counter
from typing import NamedTuple

from lanemart.llm.markup import HEADINGS, PROSE_TAGS, Element, Page, Token, parse_page

# Word count multiplier for an element that contains the page title.
_TITLE_BONUS = 4


class TokenFeature(NamedTuple):
    """The class of a token. There are at most a few hundred, as ``name`` is always a block tag."""

    is_word: bool
    name: str
    is_marked: bool
    in_core: bool


class PageOutline:
    """A page's core elements and its ``tokens``, excluding boilerplate and link lists."""

    def __init__(self, html: str):
        page = parse_page(html)
        _propagate_boilerplate(page)
        self._elements = page.elements
        self.tokens = [token for token in page.tokens if _is_content_candidate(token)]
        self._words = Counter()
        for token in self.tokens:
            self._words[token.element] += token.words
        for element in page.elements[:0:-1]:
            self._words[element.parent] += self._words[element]
        self.marked_core = self._marked_core()

    def within(self, core: Element | None) -> list[bool]:
        """Return whether each token is inside ``core``. The core's own tags count as outside."""
        subtree = {core}
        for element in self._elements:
            if core and element.parent in subtree:
                subtree.add(element)
        return [
            token.element in subtree and (token.words > 0 or token.element is not core)
            for token in self.tokens
        ]

    def features(self, use_landmarks: bool = True) -> list[TokenFeature]:
        """Return each token's feature, ignoring any marked core if ``use_landmarks`` is false."""
        is_marked = use_landmarks and self.marked_core is not None
        core_mask = self.within(self.marked_core if is_marked else self._guessed_core())
        return [
            TokenFeature(token.words > 0, token.element.name, is_marked, in_core)
            for token, in_core in zip(self.tokens, core_mask)
        ]

    def _marked_core(self) -> Element | None:
        """Find the innermost landmark that contains the title or most of the text."""
        word_threshold = self._words[self._elements[0]] / 2
        candidates = [
            element
            for element in self._elements
            if element.is_landmark
            and self._words[element] > (0 if element.titles else word_threshold)
        ]
        return max(
            candidates,
            key=lambda element: (
                element.titles > 0,
                element.name != "main",
                self._words[element],
            ),
            default=None,
        )

    def _guessed_core(self) -> Element | None:
        """Find the container with the most prose, expanded to include an adjacent title."""
        word_counts = Counter()
        title_containers = set()
        title_words = 0
        for token in self.tokens:
            container = token.element
            if container.parent and (
                container.name in PROSE_TAGS or container.words == token.words
            ):
                container = container.parent.block
            word_counts[container] += token.words
            if token.element.name == "h1":
                title_containers.add(container)
                title_words += token.words
        core = max(
            word_counts,
            key=lambda element: word_counts[element]
            * _TITLE_BONUS ** (element in title_containers),
            default=None,
        )
        ancestor = core
        while ancestor and self._words[ancestor] <= self._words[core] + title_words:
            if ancestor.titles:
                return ancestor
            ancestor = ancestor.parent
        return core


def _propagate_boilerplate(page: Page) -> None:
    """Propagate the boilerplate flag to descendants, clearing obvious false positives."""
    total_words = page.elements[0].words
    in_article = set()
    for element in page.elements[1:]:
        parent = element.parent
        if parent.name == "article" or parent in in_article:
            in_article.add(element)
        # A form or a "with-sidebar" wrapper may enclose the whole page.
        wraps_page = (
            element.titles
            and element.words > total_words / 2
            and element.name != "header"
        )
        is_article_header = element.titles and element in in_article
        is_nested_article = element.name == "article" and element in in_article
        element.is_furniture = parent.is_furniture or bool(
            (element.is_furniture or is_nested_article)
            and not (wraps_page or is_article_header)
        )


def _is_content_candidate(token: Token) -> bool:
    name = token.element.name
    is_link_list = token.is_all_links and name != "p" and name not in HEADINGS
    return not (token.element.is_furniture or is_link_list)
