"""Parse arbitrary HTML into an element tree and a list of text fragments in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag names, grouped by how the HTML standard treats them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Open blocks that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>]){_INSIDE_TAG}
            (?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_INSIDE_TAG})(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Truncate to eight digits: that is already out of range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning text fragments `start` to `end`. `block` is its nearest block ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None"
    start: int
    end: int = 0
    own_characters: int = 0


class Tree:
    """A parsed page, with `elements` in document order under a single root.

    `pieces` holds the text fragments, with a space between blocks. Character references are
    decoded. Comments, scripts and styles are dropped, unmatched end tags are ignored, and unclosed
    elements are closed where a browser would close them.
    """

    def __init__(self, html: str) -> None:
        self.pieces: list[str] = []
        self.elements = [Element("body", {}, None, None, 0)]
        self._current = root = self.elements[0]
        self._open: Counter[str] = Counter()

        parts = _MARKUP.split(html)
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        while self._current is not root:
            self._close()
        root.end = len(self.pieces)

    def _add_text(self, text: str) -> None:
        self.pieces.append(
            unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        self._current.own_characters += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._open["p"]:
                self._end("p")
            while (open_block := self._block().tag) in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_block)
        elif tag == "a":
            self._end("a")
        if tag in _BLOCK_TAGS or tag == "br":
            self.pieces.append(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parsed_attrs = {
            name.lower(): a or b or c
            for name, a, b, c in _ATTRIBUTE.findall(attributes)
        }
        self._current = Element(
            tag, parsed_attrs, self._current, self._block(), len(self.pieces)
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self.pieces.append(" ")

    def _close(self) -> str:
        element = self._current
        element.end = len(self.pieces)
        if element.tag in _BLOCK_TAGS:
            self.pieces.append(" ")
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _block(self) -> Element:
        current = self._current
        return current if current.tag in _BLOCK_TAGS else current.block or current
