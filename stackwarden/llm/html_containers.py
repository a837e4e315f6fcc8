"""Score the containers of an HTML page by how likely each is to hold the main article."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from stackwarden.llm.html_tree import Element, Tree

_CONTAINER_TAGS = frozenset("body main article section div td center".split())
_LINK_LIST_TAGS = frozenset("ul ol div section".split())

# Boilerplate is detected by an element's tag, role, class, id or heading.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adslot alert aside discussion foot gdpr header modal nav notice pager promo
    related replies reply respond responses share sharing side signup social""".split()
)
_BOILERPLATE_STEMS = re.compile(
    """advert|banner|breadcrumb|comment(?!ar)|consent|cookie|copyright|disclaimer|footer|masthead
    |menu|nav$|navbar|navigation|newsletter|pagination|popup|sidebar|sponsor|subscribe(?!r)|toolbar
    |topbar|widget""",
    re.VERBOSE,
)
_BOILERPLATE_HEADING = re.compile(
    r"[\d\s]*+(?:advertisement|(?:reader )?comments|leave a (?:comment|reply))[\W\d]*+",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Class names such as has-sidebar and tag-social describe the content rather than the element.
_MODIFIER_CLASS = re.compile(
    r"^(?:is|tag|category|layout)[-_]|(?:^|[-_])(?:has|no|with)[-_]"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# A plain wrapper outscores its largest child only if the other children total nearly as much text.
_WRAPPER_DISCOUNT = 0.55
_SEMANTIC_MARKUP_BONUS = 2.5
_HEADLINE_BONUS = 2.4
_NAME_BONUS = 1.25
_MIN_WRAPPED_ARTICLE_LENGTH = 200
_MAX_SHORT_HEADING_PIECES = 5
_MAX_PATH_LENGTH = 200


@dataclass(slots=True)
class _ContentStats:
    """Stats for an element's non-boilerplate content. `direct` omits text in nested containers."""

    characters: int
    direct: int
    link_characters: int = 0
    links: int = 0
    nested: float = 0.0
    has_paragraph: bool = False
    has_headline: bool = False
    has_furniture_heading: bool = False
    holds_headline: bool = False
    holds_article: bool = False
    holds_main: bool = False


@dataclass(slots=True)
class Container:
    """A candidate article element, with a path that is stable across a site's pages."""

    element: Element
    score: float
    path: str = ""

    @property
    def is_named(self) -> bool:
        """Whether the last path segment has a class, an id, or an `article` or `main` tag."""
        return self.element.tag in ("article", "main") or bool(
            _get_element_name(self.element)
        )


class Page:
    """A parsed page with scored `containers` in document order and boilerplate removed."""

    def __init__(self, html: str) -> None:
        self._tree = Tree(html)
        self._dropped: list[Element] = []
        self.containers = self._visible(self._score())

    def best(self) -> Container:
        """Return the highest-scoring container, preferring the outermost on ties."""
        return max(self.containers, key=lambda container: container.score)

    def at(self, path: str) -> list[Container]:
        """Return the best container at `path`, plus same-class ones if the article is split."""
        matches = [container for container in self.containers if container.path == path]
        if not matches:
            return []
        best = max(matches, key=lambda container: container.score)
        classes = best.element.attributes.get("class")
        if best.element.tag == "article" or not (
            classes or best.element.tag == "section"
        ):
            return [best]
        return [
            other
            for other in matches
            if other.element.attributes.get("class") == classes
        ]

    def text(self, containers: Sequence[Container]) -> str:
        """Return the containers' text, collapsing whitespace and joining blocks with a space."""
        pieces = self._tree.pieces
        texts = ("".join(pieces[c.element.start : c.element.end]) for c in containers)
        return " ".join(" ".join(texts).split())

    def _score(self) -> dict[Element, float]:
        """Score containers by aggregating content stats bottom-up, and record the boilerplate."""
        elements = self._tree.elements
        element_stats = {
            e: _ContentStats(e.own_characters, e.own_characters) for e in elements
        }
        page_length = sum(element.own_characters for element in elements)
        scores = {}
        for element in reversed(elements):
            stats = element_stats[element]
            if element.parent and _is_boilerplate(element, stats, page_length):
                self._dropped.append(element)
                continue
            if element.tag == "a" and "href" in element.attributes:
                stats.links, stats.link_characters = 1, stats.characters
                stats.direct = min(stats.direct, 1)
            elif element.tag == "p":
                stats.has_paragraph = stats.direct > 0
            elif element.tag == "h1":
                stats.has_headline = stats.holds_headline = True
            elif element.tag in ("h2", "h3", "h4"):
                element_stats[
                    element.parent
                ].has_furniture_heading |= self._announces_furniture(element)
            elif element.tag in _CONTAINER_TAGS:
                is_text_block = stats.has_paragraph and element.parent
                base_score = stats.direct + stats.nested * (
                    1 if is_text_block else _WRAPPER_DISCOUNT
                )
                scores[element] = base_score * _compute_score_bonus(element, stats)
                stats.direct, stats.nested = 0, base_score
                stats.has_paragraph = stats.has_headline = False
                stats.holds_article |= element.tag == "article" and stats.holds_headline
                stats.holds_main |= "main" in (
                    element.tag,
                    element.attributes.get("role"),
                )
            if element.parent:
                _add(stats, element_stats[element.parent])
        return scores

    def _announces_furniture(self, heading: Element) -> bool:
        """Return whether a boilerplate heading such as '3 Comments' is its parent's first text."""
        pieces = self._tree.pieces
        preceding_indices = reversed(range(heading.parent.start, heading.start))
        return (
            heading.end - heading.start <= _MAX_SHORT_HEADING_PIECES
            and bool(
                _BOILERPLATE_HEADING.fullmatch(
                    "".join(pieces[heading.start : heading.end])
                )
            )
            and not any(pieces[i].strip() for i in preceding_indices)
        )

    def _visible(self, scores: dict[Element, float]) -> list[Container]:
        """Clear boilerplate text and return the remaining containers with their paths."""
        dropped = set(self._dropped)
        paths: dict[Element | None, str] = {None: ""}
        containers = []
        for element in self._tree.elements:
            if (path := paths.get(element.parent)) is None:
                continue
            if element in dropped:
                start, end = element.start, element.end
                self._tree.pieces[start:end] = [""] * (end - start)
                continue
            if element in scores:
                path = _extend_path(path, element)
                containers.append(Container(element, scores[element], path))
            paths[element] = path
        return containers


def _add(stats: _ContentStats, total: _ContentStats) -> None:
    total.characters += stats.characters
    total.direct += stats.direct
    total.link_characters += stats.link_characters
    total.links += stats.links
    total.nested += stats.nested
    total.has_paragraph |= stats.has_paragraph
    total.has_headline |= stats.has_headline
    total.holds_headline |= stats.holds_headline
    total.holds_article |= stats.holds_article
    total.holds_main |= stats.holds_main


def _is_boilerplate(element: Element, stats: _ContentStats, page_length: int) -> bool:
    tag, attributes = element.tag, element.attributes
    if stats.holds_main or tag == "main":
        return False
    if tag in _BOILERPLATE_TAGS or (
        stats.has_furniture_heading and not stats.holds_headline
    ):
        return True
    if tag in _LINK_LIST_TAGS and stats.links >= 3 and not stats.holds_headline:
        if stats.link_characters > 0.8 * stats.characters:
            return True
    if not attributes and tag != "form":
        return False
    if "hidden" in attributes or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    is_most_of_page = stats.characters > max(
        page_length / 2, _MIN_WRAPPED_ARTICLE_LENGTH
    )
    if stats.holds_article or (stats.holds_headline and is_most_of_page):
        return False
    # Table headers and comments in code blocks are article content.
    if tag in ("thead", "tr", "th") or element.block.tag == "pre":
        return False
    words = _tokenize_class_and_id(element)
    return tag == "form" or any(
        w in _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(w) for w in words
    )


def _compute_score_bonus(element: Element, stats: _ContentStats) -> float:
    if element.parent is None:
        return 1.0
    bonus = _HEADLINE_BONUS if stats.has_headline else 1.0
    if element.tag == "article" or element.attributes.get("itemprop") == "articleBody":
        return bonus * _SEMANTIC_MARKUP_BONUS
    if element.tag == "main" or not _ARTICLE_WORDS.isdisjoint(
        _tokenize_class_and_id(element)
    ):
        return bonus * _NAME_BONUS
    return bonus


def _tokenize_class_and_id(element: Element) -> list[str]:
    """Split the class and id into words. Heading ids are skipped, as they repeat the text."""
    names = element.attributes.get("class", "").split()
    if not element.tag[1:].isdigit():
        names.append(element.attributes.get("id", ""))
    filtered_names = " ".join(
        name for name in names if not _MODIFIER_CLASS.search(name)
    )
    return [word.lower() for word in _WORD.findall(filtered_names)]


def _get_element_name(element: Element) -> str:
    """Return a selector for the first class, or else the id, with page-specific numbers masked."""
    for prefix, attribute in ((".", "class"), ("#", "id")):
        if names := element.attributes.get(attribute, "").split():
            return prefix + _SERIAL_NUMBER.sub("*", names[0])
    return ""


def _extend_path(path: str, element: Element) -> str:
    """Append the element to its parent's path, replacing a long parent path with its checksum."""
    if len(path) > _MAX_PATH_LENGTH:
        path = f"{crc32(path.encode()):08x}"
    return f"{path}/{element.tag}{_get_element_name(element)}"
