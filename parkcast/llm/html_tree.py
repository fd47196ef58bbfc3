"""Parses HTML, including malformed markup, into a flattened tree of elements and text nodes."""

import re
from collections import Counter
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The root element represents these tags, whether or not the page has them.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class Element:
    """An HTML element at position `index` in document order. Its subtree spans `[index, end)`."""

    def __init__(
        self, tag: str, attributes: dict, parent: "Element | None", index: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.index = index
        self.end = index + 1
        self.is_block = parent is None or tag in BLOCK_TAGS
        self.block = self if self.is_block else parent.block
        self.is_link = tag == "a" and "href" in attributes
        self.in_link = self.is_link or parent is not None and parent.in_link

    def holds(self, other: "Element") -> bool:
        """Return whether `other` is this element or one of its descendants."""
        return self.index <= other.index < self.end

    def names(self) -> set[str]:
        """Split the class and id into lowercase words; `mainNav top-bar` yields four."""
        class_and_id = (
            f"{self.attributes.get('class') or ''} {self.attributes.get('id') or ''}"
        )
        return {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)
        }


class Page(HTMLParser):
    """A parsed page, with `elements` in document order and `texts` as (element, line, text).

    Text nodes share a line if no block starts or ends between them. Parsing is iterative, so deep
    nesting cannot hit the recursion limit.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None, 0)]
        self.texts: list[tuple[Element, int, str]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._line = 0
        # Truncate long numeric character references: Python refuses to convert thousands of
        # digits to an int, and no valid code point has more than seven.
        self.feed(re.sub(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html))
        self.close()
        for element in reversed(self.elements[1:]):
            element.parent.end = max(element.parent.end, element.end)

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._line += 1
            tags_to_close = (
                () if tag == "br" else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._current.block.tag in tags_to_close:
                self.handle_endtag(self._current.block.tag)
        elif tag == "a":
            self.handle_endtag("a")
        element = Element(tag, dict(attrs), self._current, len(self.elements))
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._line += tag in BLOCK_TAGS
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._current.tag] -= 1
            self._line += self._current.is_block
            self._current = self._current.parent

    def handle_data(self, data):
        self.texts.append((self._current, self._line, data))

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do; the standard library would raise."""
        return self.parse_bogus_comment(i, report)
