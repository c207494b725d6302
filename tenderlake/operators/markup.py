"""Parse an HTML page into elements in a single pass of the standard library's parser.

Real pages are not well-formed. An element extends to its own end tag or, if it is unclosed, to an
ancestor's end tag or the end of a truncated page. Unmatched end tags are ignored, as are inline
end tags that would close a table or a div with a class. Elements are stored in a flat list, so
deep nesting adds no overhead. Scripts and comments are skipped.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from html import unescape
from html.parser import HTMLParser
from itertools import zip_longest

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b big code em font i label nobr s small span strong sub sup u".split()
)

# A div with a class is part of the page layout. One without may be left unclosed inside a value.
_LAYOUT_DIV = "div with a class"

# Tags with an optional end tag, mapped to (open tags they implicitly close, scope boundary tags).
_IMPLIED_ENDS = {
    "p": (["p"], ["div", "table"]),
    "li": (["li"], ["ul", "ol", "table"]),
    "option": (["option"], ["select"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
}

# Eight digits already exceed the Unicode range, and thousands exceed Python's int conversion limit.
_OVERLONG_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# A candidate tag and the text up to the next tag.
_TAG_AND_TEXT = re.compile("<([^<>]*+)>([^<]*+)(?=<)")

# Plain tags parse unambiguously: simple names, and quoted values without entities.
_NAME = "[a-zA-Z][-a-zA-Z0-9_:]*+"
_PLAIN_ATTRIBUTE = re.compile(rf'[ \t\r\n]++({_NAME})="([^"&]*+)"')
_PLAIN_TAG = re.compile(f"/({_NAME})|({_NAME})(?:{_PLAIN_ATTRIBUTE.pattern})* *")

# Elements whose content is treated as raw text by some or all versions of the standard parser.
_RAW_TAGS = (
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)

# A site's pages repeat the same short tags, so recently parsed tags are cached.
_TAG_CACHE_SIZE = 4_096
_MAX_PLAIN_TAG_LENGTH = 1_000

_UNCLOSED_END = 2**62

_Attributes = dict[str, str | None]


@dataclass(slots=True)
class Element:
    """An HTML element, located by indexes into its page's lists of elements and text nodes."""

    tag: str
    attributes: _Attributes
    classes: frozenset[str]
    number: int
    text_start: int
    end: int = _UNCLOSED_END
    text_end: int = _UNCLOSED_END
    last_child: int = _UNCLOSED_END
    next_sibling: int = _UNCLOSED_END
    next_div: int = _UNCLOSED_END
    own_texts: list[str] = field(default_factory=list)
    own_text: str = ""


@dataclass(frozen=True)
class Selector:
    """A selector for elements with one of `tags` (any tag if empty) and all of `classes`.

    Both are space-separated. Additional classes are allowed unless `only` is set.
    """

    tags: str = ""
    classes: str = ""
    only: bool = False

    @cached_property
    def _sets(self) -> tuple[set[str], set[str]]:
        return set(self.tags.split()), set(self.classes.split())

    def matches(self, element: Element) -> bool:
        tags, classes = self._sets
        if tags and element.tag not in tags:
            return False
        if not classes:
            return True
        return classes == element.classes if self.only else classes <= element.classes

    def among(self, elements: list[Element]) -> Iterator[Element]:
        """Return the matching elements, preserving their order."""
        if classes := self._sets[1]:
            elements = [element for element in elements if classes <= element.classes]
        return filter(self.matches, elements)


def _parse_attributes(
    pairs: list[tuple[str, str | None]],
) -> tuple[_Attributes, frozenset[str]]:
    """Return a tag's attributes and classes, keeping the first value of a duplicate attribute."""
    attributes = dict(reversed(pairs))
    return attributes, frozenset((attributes.get("class") or "").split())


def _parse_plain_tag(
    source: str,
) -> tuple[str, _Attributes | None, frozenset[str] | None] | None:
    """Return (name, attributes, classes), or None if not plain. End tags have only a name."""
    if not (match := _PLAIN_TAG.fullmatch(source)):
        return None
    if match[1]:
        return match[1].lower(), None, None
    if (tag := match[2].lower()) in _RAW_TAGS:
        return None
    pairs = [(name.lower(), value) for name, value in _PLAIN_ATTRIBUTE.findall(source)]
    return tag, *_parse_attributes(pairs)


class _PlainTagCache(dict):
    """A bounded `_parse_plain_tag` cache. Unlike `lru_cache`, it can be serialized with a job."""

    def __missing__(self, source: str) -> tuple | None:
        if len(self) >= _TAG_CACHE_SIZE:
            self.clear()
        return self.setdefault(source, _parse_plain_tag(source))


class _Parser(HTMLParser):
    _plain_tags = _PlainTagCache()

    def __init__(self):
        super().__init__()
        self.elements, self.texts = [], []
        self._stack = [Element("", {}, frozenset(), -1, 0)]
        self._depths = defaultdict(lambda: [0])

    def parse_starttag(self, start: int) -> int:
        """Parse consecutive plain tags, falling back to the much slower base class for others."""
        html, pos = self.rawdata, start
        while token := _TAG_AND_TEXT.match(html, pos):
            source, text = token.groups()
            if len(source) > _MAX_PLAIN_TAG_LENGTH or not (
                parsed := self._plain_tags[source]
            ):
                break
            tag, attributes, classes = parsed
            if attributes is None:
                self.handle_endtag(tag)
            else:
                self._open(tag, attributes, classes)
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
            pos = token.end()
        return pos if pos > start else super().parse_starttag(start)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self._open(tag, *_parse_attributes(attributes))

    def _open(self, tag: str, attributes: _Attributes, classes: frozenset[str]) -> None:
        if tag in _IMPLIED_ENDS:
            self._end_unshielded(*_IMPLIED_ENDS[tag])
        element = Element(tag, attributes, classes, len(self.elements), len(self.texts))
        if tag != "script":
            parent = self._stack[-1]
            if parent.last_child != _UNCLOSED_END:
                self.elements[parent.last_child].next_sibling = element.number
            parent.last_child = element.number
            self.elements.append(element)
        self._depths[tag].append(len(self._stack))
        if tag == "div" and "class" in element.attributes:
            self._depths[_LAYOUT_DIV].append(len(self._stack))
        self._stack.append(element)
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self._stack[-1].tag:
            self._end_innermost()
        elif tag == "p":
            self._end_unshielded(*_IMPLIED_ENDS[tag])
        elif tag in _INLINE_TAGS:
            self._end_unshielded([tag], [_LAYOUT_DIV, "table"])
        elif depth := self._depths[tag][-1]:
            self._end_from(depth)

    def handle_data(self, text: str) -> None:
        if self._stack[-1].tag != "script":
            self.texts.append(text)
            self._stack[-1].own_texts.append(text)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse '<![' as a comment, as browsers do. Some versions of the base class raise."""
        return self.parse_bogus_comment(start, report)

    def updatepos(self, _: int, end: int) -> int:
        """Skip line number tracking, which is not needed here."""
        return end

    def _end_unshielded(self, tags: list[str], boundaries: list[str]) -> None:
        depth, boundary_depth = (
            max(self._depths[tag][-1] for tag in group) for group in (tags, boundaries)
        )
        if depth > boundary_depth:
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._end_innermost()

    def _end_innermost(self) -> None:
        element = self._stack.pop()
        element.end, element.text_end = len(self.elements), len(self.texts)
        if self._depths[element.tag].pop() == self._depths[_LAYOUT_DIV][-1]:
            self._depths[_LAYOUT_DIV].pop()


@dataclass(frozen=True)
class Region:
    """A view of all or part of a page. Searches and text extraction stay within its bounds."""

    elements: list[Element]
    texts: list[str]
    start: int = 0
    end: int = _UNCLOSED_END
    text_end: int = _UNCLOSED_END

    @classmethod
    def of_page(cls, html: str) -> "Region":
        parser = _Parser()
        parser.feed(_OVERLONG_ENTITY.sub(r"&#\1", html))
        parser.close()
        for element in reversed(parser.elements):
            element.own_text = "".join(element.own_texts)
            if element.next_sibling != _UNCLOSED_END:
                sibling = parser.elements[element.next_sibling]
                element.next_div = (
                    sibling.number if sibling.tag == "div" else sibling.next_div
                )
        return cls(parser.elements, parser.texts)

    def at(self, index: int) -> Element | None:
        return self.elements[index] if index < self.end else None

    def text(self, element: Element) -> str:
        """Return the element's full text, with entities decoded."""
        return "".join(
            self.texts[element.text_start : min(element.text_end, self.text_end)]
        )

    def inside(self, element: Element) -> "Region":
        end = min(element.end, self.end)
        return Region(self.elements, self.texts, element.number + 1, end, self.text_end)

    def find(self, selector: Selector, phrase: str | None = None) -> Iterator[Element]:
        """Return matches in document order, optionally requiring `phrase` in their direct text."""
        candidates = self.elements[self.start : self.end]
        return selector.among(
            [el for el in candidates if phrase in el.own_text] if phrase else candidates
        )

    def outermost(self, selector: Selector) -> Iterator["Region"]:
        """Yield the inner region of each match that is not nested in another match."""
        previous_end = 0
        for element in self.find(selector):
            if element.number >= previous_end:
                previous_end = element.end
                yield self.inside(element)

    def apart(self, selector: Selector) -> Iterator[tuple[Element, "Region"]]:
        """Yield each match with its inner region, truncated at the next match if unclosed."""
        matches = list(self.find(selector))
        for element, next_match in zip_longest(matches, matches[1:]):
            region = self.inside(element)
            if next_match and next_match.number < region.end:
                region = replace(
                    region, end=next_match.number, text_end=next_match.text_start
                )
            yield element, region
