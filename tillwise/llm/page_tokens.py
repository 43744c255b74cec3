"""Tokenize a web page into the tags and word runs scored by main-text extraction.

Each token has a *kind*, which combines its type with its page region, and a weight is learned for each kind.
Boilerplate (anything the markup identifies as a menu, advert, form and so on) is a separate region, with one weight per
*marker*: the element or class keyword that identifies it. Elements that wrap the main text are not boilerplate.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from tillwise.llm.markup import parse_attributes, iter_tags_and_text

TAG = "tag"
WORD = "word"
LINKED_WORD = "linked word"

# Page regions: inside or outside the article element or, if there is none, the element containing the most prose.
ARTICLE = "article"
BESIDE_ARTICLE = "beside article"
DENSEST = "densest"
BESIDE_DENSEST = "beside densest"
BOILERPLATE = "furniture"

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
# Maps each list or table tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_LISTS = frozenset("dl menu ol table ul".split())
_OTHER_BLOCKS = "address blockquote br caption details dialog fieldset figcaption figure hgroup hr p pre summary"
_BLOCKS = (
    _HEADINGS | _CONTAINERS | _LISTS | {*_IMPLIED_END_TAGS, *_OTHER_BLOCKS.split()}
)

# Elements and class, id or role keywords that identify boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
# A class such as ``has-sidebar`` or ``category-social`` describes content and does not indicate boilerplate.
_QUALIFIERS = frozenset("category has no tag with without".split())
_CLASS_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Word count multiplier for an element that contains the page title.
_TITLE_BONUS = 4
_MAX_WORDS_BELOW_TITLE = 25
# A container without blocks may just be a paragraph, so this fraction of its words also counts toward its parent.
_PARAGRAPH_SHARE = 0.75

# Some sites wrap the whole page in a form, or in an element named after the sidebar next to the content.
_WRAPPER_MARKERS = _BOILERPLATE_WORDS | {"<form>", "header"}
# Text marked as boilerplate is treated as main text if its word count exceeds the unmarked text's by this factor.
_WRAPPER_LEAD = 4
# Marked text up to this length with no title or article is treated as a notice, even if the page has no other text.
_MAX_NOTICE_WORDS = 25


class Token(NamedTuple):
    kind: tuple[
        str, str, str
    ]  # Region; TAG, WORD or LINKED_WORD; tag name, enclosing block or boilerplate marker
    count: int
    text: str  # For tags: a newline at a block boundary, otherwise empty


def tokenize_page(html: str, trust_article: bool = True) -> list[Token]:
    """Tokenize an HTML page. If ``trust_article`` is false, treat ``article`` and ``main`` as plain ``div`` tags."""
    reader = _Reader(trust_article, set()).read(html)
    if wrappers := reader.find_wrappers():
        reader = _Reader(trust_article, wrappers).read(html)
    return reader.finish()


def extract_text_blocks(tokens: list[Token]) -> list[tuple[str, slice]]:
    """Return the whitespace-normalized text and token span of each non-empty block."""
    boundaries = [
        index
        for index, token in enumerate(tokens)
        if token.kind[1] == TAG and token.text
    ]
    spans = (
        slice(start + 1, stop)
        for start, stop in zip([-1, *boundaries], [*boundaries, len(tokens)])
        if stop > start + 1
    )
    blocks = (
        (" ".join("".join([token.text for token in tokens[span]]).split()), span)
        for span in spans
    )
    return [block for block in blocks if block[0]]


@dataclass(slots=True)
class _Furniture:
    start: int
    outer: "_Furniture | None"
    may_wrap: bool
    has_title: bool = False


@dataclass(slots=True)
class _Element:
    name: str
    start: int
    block: str
    container: "_Element | None"  # Nearest ancestor container
    mark: str = (
        ""  # This element's boilerplate marker, or the one inherited from an ancestor
    )
    furniture: "_Furniture | None" = None
    is_in_article: bool = False
    stop: int = 0
    own_words: float = 0  # Word count, excluding links and nested containers
    has_blocks: bool = False
    has_title: bool = False


class _Reader:
    """HTML parser that tracks open elements and closes those whose end tags are optional."""

    def __init__(self, trust_article: bool, wrappers: set[int]) -> None:
        self.wrappers = wrappers
        self.renamed = {} if trust_article else {"article": "div", "main": "div"}
        self.stack = [_Element("", 0, "div", None)]
        self.containers = [self.stack[0]]
        self.marked_containers: list[_Element] = []
        self.open_names = Counter()
        self.tokens: list[tuple[str, str, int, str, str]] = []

    def read(self, html: str) -> "_Reader":
        for tag, source in iter_tags_and_text(html):
            if not tag:
                self.add_text(source)
            elif tag[0] == "/":
                self.close(tag[1:])
            else:
                self.open(tag, source)
        for element in self.stack:
            element.stop = len(self.tokens)
        for node in self.containers + self.marked_containers:
            if (
                node.container
                and not node.has_blocks
                and node.furniture is node.container.furniture
            ):
                node.container.own_words += _PARAGRAPH_SHARE * node.own_words
        self.article = self._largest("article") or self._largest("main")
        return self

    def add_text(self, text: str) -> None:
        element = self.stack[-1]
        container = self._container()
        word_count = len(text.split())
        is_linked = self.open_names["a"] > 0
        self.tokens.append(
            (
                LINKED_WORD if is_linked else WORD,
                element.block,
                word_count,
                text,
                element.mark,
            )
        )
        if not is_linked and element.furniture is container.furniture:
            container.own_words += word_count

    def open(self, name: str, raw_attributes: str) -> None:
        name = self.renamed.get(name, name)
        if name in _BLOCKS and name != "br" and self.open_names["p"]:
            self.close("p")
        if name == "a" and self.open_names["a"]:
            self.close("a")
        while (
            name in _IMPLIED_END_TAGS
            and self.stack[-1].name in _IMPLIED_END_TAGS[name].split()
        ):
            self.close(self.stack[-1].name)
        parent = self.stack[-1]
        container = self._container()
        self._add_tag(name, name)
        container.has_blocks |= (
            name in _BLOCKS and parent.furniture is container.furniture
        )
        if (
            name in _VOID_ELEMENTS
            or raw_attributes.endswith("/")
            and name not in _BLOCKS
            and name != "a"
        ):
            return
        element = _Element(
            name, len(self.tokens), name if name in _BLOCKS else parent.block, container
        )
        element.is_in_article = parent.is_in_article or name == "article"
        if not (name == "main" or name == "article" and self.open_names["form"]):
            element.mark, element.furniture = parent.mark, parent.furniture
        if element.start not in self.wrappers and (
            marker := self._mark_of(name, raw_attributes)
        ):
            outer = element.furniture
            may_wrap = marker in _WRAPPER_MARKERS and (not outer or outer.may_wrap)
            element.mark, element.furniture = marker, _Furniture(
                element.start, outer, may_wrap
            )
        if name == "h1":
            container.has_title |= element.furniture is container.furniture
            if element.furniture:
                element.furniture.has_title = True
        self.stack.append(element)
        self.open_names[name] += 1
        if name in _CONTAINERS and not element.furniture:
            self.containers.append(element)
        elif name in _CONTAINERS and element.furniture.may_wrap:
            self.marked_containers.append(element)

    def close(self, name: str) -> None:
        name = self.renamed.get(name, name)
        target_depth = max(self.open_names[name] - 1, 0)
        while self.open_names[name] > target_depth:
            element = self.stack.pop()
            element.stop = len(self.tokens)
            self.open_names[element.name] -= 1
        self._add_tag(f"/{name}", name)

    def find_wrappers(self) -> set[int]:
        """Return start indices of marked elements around the densest marked text, if it outscores the unmarked text."""

        def score_container(node: _Element) -> float:
            num_signals = node.furniture.has_title + node.is_in_article
            return (
                node.own_words * _TITLE_BONUS**num_signals
                if num_signals or node.own_words > _MAX_NOTICE_WORDS
                else 0
            )

        candidates = list(filter(score_container, self.marked_containers))
        in_titled_articles = [
            node
            for node in candidates
            if node.is_in_article and node.furniture.has_title
        ]
        best_candidate = max(
            in_titled_articles or candidates, key=score_container, default=None
        )
        if not best_candidate:
            return set()
        main_tokens = [self.tokens[index] for index in self._core()]
        word_count = sum(
            count
            for token_type, name, count, _, marker in main_tokens
            if token_type == WORD and name != "h1" and not marker
        )
        has_title = any(
            name == "h1" and not marker for _, name, _, _, marker in main_tokens
        )
        is_outside_article = (
            self.article
            and not self.article.start < best_candidate.start <= self.article.stop
        )
        if word_count and is_outside_article and not best_candidate.furniture.has_title:
            return set()
        wrappers = set()
        boilerplate = best_candidate.furniture
        while (
            boilerplate
            and score_container(best_candidate)
            > _WRAPPER_LEAD * word_count * _TITLE_BONUS**has_title
        ):
            wrappers.add(boilerplate.start)
            boilerplate = boilerplate.outer
        return wrappers

    def finish(self) -> list[Token]:
        main_range = self._core()
        inside, outside = (
            (ARTICLE, BESIDE_ARTICLE) if self.article else (DENSEST, BESIDE_DENSEST)
        )
        return [
            Token(
                (
                    (BOILERPLATE, token_type, marker)
                    if marker
                    else (inside if index in main_range else outside, token_type, name)
                ),
                count,
                text,
            )
            for index, (token_type, name, count, text, marker) in enumerate(self.tokens)
        ]

    def _core(self) -> range:
        if self.article:
            return range(self.article.start, self.article.stop)
        densest = max(
            self.containers,
            key=lambda node: node.own_words * _TITLE_BONUS**node.has_title,
        )
        return range(self._title_above(densest), densest.stop)

    def _add_tag(self, tag: str, name: str) -> None:
        self.tokens.append(
            (TAG, tag, 1, "\n" if name in _BLOCKS else "", self.stack[-1].mark)
        )

    def _container(self) -> _Element:
        element = self.stack[-1]
        return (
            element
            if element.name in _CONTAINERS or not element.container
            else element.container
        )

    def _mark_of(self, name: str, raw_attributes: str) -> str:
        """Return the element's boilerplate marker, or an empty string if it has none."""
        is_in_article = self.open_names["article"] or self.open_names["main"]
        if name in _BOILERPLATE_ELEMENTS or name == "header" and not is_in_article:
            return f"<{name}>"
        if not raw_attributes or name in ("html", "body", "main"):
            return ""
        attributes = parse_attributes(raw_attributes)
        if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
            return "hidden"
        for label in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {word.lower() for word in _CLASS_WORD.findall(label)}
            is_page_header = (
                "header" in words
                and not is_in_article
                and not words & {"article", "entry", "post"}
            )
            if (
                is_page_header or words & _BOILERPLATE_WORDS
            ) and not words & _QUALIFIERS:
                return min(words & _BOILERPLATE_WORDS, default="header")
        return ""

    def _largest(self, name: str) -> _Element | None:
        """Return the non-empty ``name`` element with the highest title-weighted word count, if any."""
        cumulative_words, cumulative_titles = [0], [0]
        for token_type, block, count, _, marker in self.tokens:
            cumulative_words.append(
                cumulative_words[-1] + count * (token_type != TAG and not marker)
            )
            cumulative_titles.append(
                cumulative_titles[-1] + (block == "h1" and not marker)
            )

        def score_container(node: _Element) -> int:
            return (
                cumulative_words[node.stop] - cumulative_words[node.start]
            ) * _TITLE_BONUS ** (
                cumulative_titles[node.stop] > cumulative_titles[node.start]
            )

        return max(
            (
                node
                for node in self.containers
                if node.name == name and score_container(node)
            ),
            key=score_container,
            default=None,
        )

    def _title_above(self, element: _Element) -> int:
        """Return the element's start index, or the preceding title's if only a few unlinked words separate them."""
        words_between = 0
        for index in reversed(range(0 if element.has_title else element.start)):
            token_type, name, count, _, marker = self.tokens[index]
            if marker:
                continue
            if (token_type, name) == (TAG, "h1"):
                return index
            if token_type != TAG and name != "h1":
                words_between += count
                if words_between > _MAX_WORDS_BELOW_TITLE or token_type == LINKED_WORD:
                    break
        return element.start
