"""A lenient, non-recursive, linear-time parser for real-world HTML."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

#: Elements whose content is neither markup nor page text.
_RAW_TEXT_TAGS = (
    "script style title textarea noscript noframes iframe template xmp".split()
)
#: Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Inline elements, which do not break a text block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time
    tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that contain a paragraph.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre li dd dt figcaption address".split())
#: Elements that delimit a text block. Unknown elements do too, except inside a paragraph.
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote br caption center details dialog div dl fieldset figure footer form
    header hgroup hr legend main menu nav ol section summary table tbody td tfoot th thead tr
    ul""".split()
)
#: Maps a start tag to (tags it implicitly closes, scope boundary tags). An open element is not
#: closed if a scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": (["a"], ["td", "th"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "main": (["nav", "header", "aside", "footer"], []),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
}
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
#: An invalid numeric character reference that may exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    depth: int = 0
    attributes: dict[str, str] = field(default_factory=dict)
    #: The nearest enclosing block-level element, which may be this element itself.
    block: "Element | None" = None
    in_link: bool = False

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class Page:
    """A parsed page: its `elements`, parents first, and its text `runs` as (text, element) pairs.

    A run whose text is None marks the end of a text block. Character references are decoded.
    """

    def __init__(self, html: str):
        self._current = root = Element("body")
        root.block = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self.elements = [root]
        self.runs: list[tuple[str | None, Element]] = []
        html = _OVERSIZED_CHAR_REF.sub("\ufffd", html)
        pos = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > pos:
                self.runs.append((unescape(html[pos : markup.start()]), self._current))
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if is_block := self._is_block(tag, is_end=bool(markup["slash"])):
                self.runs.append((None, self._current))
            if markup["slash"]:
                self._end(tag)
            else:
                self._start(tag, markup["attributes"], is_block)
        self.runs += (unescape(html[pos:]), self._current), (None, root)

    def summed_upwards(self, counts: Counter) -> Counter:
        """Return each element's count plus the counts of all its descendants."""
        totals = counts.copy()
        for element in reversed(self.elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def nearest(self, tags: Collection[str]) -> dict[Element, Element]:
        """Map each element to its closest ancestor-or-self with one of `tags`, if there is one."""
        closest = {}
        for element in self.elements:
            if element.tag in tags:
                closest[element] = element
            elif element.parent in closest:
                closest[element] = closest[element.parent]
        return closest

    def _is_block(self, tag: str, is_end: bool) -> bool:
        if tag in _BLOCK_TAGS or tag in _INLINE_TAGS:
            return tag in _BLOCK_TAGS
        if is_end:
            return any(element.block is element for element in self._open[tag][-1:])
        return self._current.block.tag not in PARAGRAPH_TAGS

    def _start(self, tag: str, attribute_text: str, is_block: bool) -> None:
        if is_block and tag != "br":
            block = self._current.block
            if (
                block.tag == "p"
                or block.tag in HEADING_TAGS
                and (tag == "p" or tag in HEADING_TAGS)
            ):
                self._close(block)
        if tag in _IMPLIED_END_TAGS:
            to_close, scope_boundary = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if to_close.depth > scope_boundary.depth:
                self._end(to_close.tag)
        if tag in _VOID_TAGS or attribute_text[-2:] in ("/", " /", '"/', "'/"):
            return
        matches = _ATTRIBUTE.findall(attribute_text)
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        parent = self._current
        self._current = element = Element(tag, parent, parent.depth + 1, attributes)
        element.block = element if is_block else parent.block
        element.in_link = parent.in_link or tag == "a" and "href" in attributes
        self.elements.append(element)
        self._open[tag].append(element)

    def _innermost(self, tags: list[str]) -> Element:
        innermost = self.elements[0]
        for tag in tags:
            if self._open[tag] and self._open[tag][-1].depth > innermost.depth:
                innermost = self._open[tag][-1]
        return innermost

    def _end(self, tag: str) -> None:
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if tag in ("a", "button", "select", "svg") or tag not in _INLINE_TAGS:
            self._close(element)
        # A misnested formatting end tag must not close a block opened inside its element.
        elif element.block is self._current.block:
            self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
