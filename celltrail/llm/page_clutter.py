"""Detect web page boilerplate, such as menus, adverts and comments, from its markup.

Class names and ids can mislead: a layout wrapper may be named after its sidebar, and a section id
may be the slug of a heading such as "Side effects". A boilerplate marker therefore only counts when
the page structure does not contradict it.
"""

import re
from collections import Counter
from functools import lru_cache

from celltrail.llm.html_tree import HEADING_TAGS, Element, Page

#: Tags and ARIA roles that indicate boilerplate.
_CLUTTER_TAGS = frozenset(
    "nav aside footer menu dialog button select svg canvas audio video object".split()
)
_CLUTTER_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)
#: Class and id tokens that indicate a layout element, which may also wrap the article.
_LAYOUT_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar masthead
    sidebar side rail widget""".split()
)
#: Class and id tokens that indicate non-article text.
_NON_CONTENT_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner
    footer foot copyright disclaimer aside related recommended share sharing social cookie cookies
    consent gdpr notice alert dialog popup modal overlay newsletter subscribe signup login comment
    comments reply replies respond responses disqus discussion""".split()
)
_CLUTTER_WORDS = _LAYOUT_WORDS | _NON_CONTENT_WORDS
#: Affixes that form compound names with these tokens, as in "sitefooter" and "commentlist".
_PREFIXES = "site page main top bottom left right user reader".split()
_SUFFIXES = "area articles bar block box container form links list posts slot stories wrap".split()
_COMPOUND_CLUTTER_NAME = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map("|".join, (_PREFIXES, sorted(_CLUTTER_WORDS), _SUFFIXES))
    )
)
_BOILERPLATE_WORDS = _CLUTTER_WORDS.union(_PREFIXES, _SUFFIXES, ["this"])
#: Modifier classes such as "has-sidebar", "tag-social" or "comments-open" do not identify an element.
_QUALIFIERS = ("has", "with", "no", "without", "tag", "category")
_STATES = ("open", "closed", "enabled", "disabled", "free")

#: Matches comment section headings such as "12 comments" or "3 thoughts on “...”".
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:reader |leave a )?(?:comments?|replies|reply|kommentare|commentaires|comentarios)"
    r"[\W\d]*+"
    r"|(?:\d++|one|no) (?:comments?|replies|reply|responses?|thoughts?) (?:on|to|yet)"
    r"\s*+(?:[\"“«„].*)?",
    re.IGNORECASE,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_CHARS = 250


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(text)]


@lru_cache(maxsize=2**12)
def _tokenize_names(names: str) -> frozenset[str]:
    tokens = set()
    for words in map(_split_words, names.split()):
        for word in words:
            if word in _QUALIFIERS or words[-1] in _STATES:
                break
            tokens.add(
                match[1] if (match := _COMPOUND_CLUTTER_NAME.fullmatch(word)) else word
            )
    return frozenset(tokens)


def get_name_tokens(element: Element, with_id: bool = True) -> frozenset[str]:
    """Return the tokens in an element's tag, class, role, itemprop and, optionally, id."""
    attributes = (
        ("class", "role", "itemprop", "id")
        if with_id
        else ("class", "role", "itemprop")
    )
    names = (element.attributes.get(attribute, "") for attribute in attributes)
    return _tokenize_names(" ".join([element.tag, *names]))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


def _has_article_marker(element: Element) -> bool:
    return element.tag == "main" or not get_name_tokens(element).isdisjoint(
        ("article", "entry", "post")
    )


class _PageStructure:
    """Index of a page's prose, titles and headings, used to validate boilerplate markers."""

    def __init__(self, page: Page):
        self._page, self._root = page, page.elements[0]
        self._comment_headings = set()
        self._named_by_heading = set()
        self._article_prose = Counter()
        prose_chars = Counter()
        title = ""
        nearest_article = page.nearest({"article"})
        self._code = page.nearest({"pre", "code"})
        for text, element in page.runs:
            if not (text := (text or "").strip()):
                continue
            if element.block.tag == "h1":
                title = text
            elif element.block.tag in HEADING_TAGS:
                self._read_subheading(element, text, title)
            if not element.in_link:
                prose_chars[element] += len(text)
                self._article_prose[nearest_article.get(element)] += len(text)
        self._prose = page.summed_upwards(prose_chars)
        landmarks = (
            element for element in page.elements if element.tag in ("main", "h1")
        )
        self._landmarks = page.summed_upwards(Counter(landmarks))

    def _read_subheading(self, element: Element, text: str, title: str) -> None:
        section = element.block.parent
        tokens = _tokenize_names(text)
        if element is element.block and not element.in_link:
            if any(map(_COMMENTS_HEADING.fullmatch, (text, text.removesuffix(title)))):
                self._comment_headings.add(element)
        if (
            tokens == _tokenize_names(section.attributes.get("id", ""))
            and tokens - _BOILERPLATE_WORDS
        ):
            self._named_by_heading.add(section)

    def _is_marked(self, element: Element, in_article: bool) -> bool:
        attributes = element.attributes
        if element.tag in _CLUTTER_TAGS or attributes.get("role") in _CLUTTER_ROLES:
            return True
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        if (is_hidden := _is_hidden(attributes)) or element.parent in self._code:
            return is_hidden
        is_anchor = (
            element.block.tag in HEADING_TAGS
            or in_article
            and element in self._named_by_heading
        )
        tokens = get_name_tokens(element, with_id=not is_anchor)
        has_clutter_name = not tokens.isdisjoint(_CLUTTER_WORDS)
        if "header" in tokens:
            return has_clutter_name or not in_article
        return (has_clutter_name or "form" in tokens) and not self._wraps(element)

    def _wraps(self, element: Element) -> bool:
        """Return whether the element is a page-wide form, or has a landmark and substantial prose."""
        element_chars = self._prose[element]
        page_chars = self._prose[self._root]
        is_page_form = (
            element.tag == "form" and element_chars > 0.9 * page_chars > _ARTICLE_CHARS
        )
        has_enough_prose = element_chars > min(page_chars / 2, _ARTICLE_CHARS)
        return is_page_form or (has_enough_prose and element in self._landmarks)

    def marked(self, spared: frozenset[Element] = frozenset()) -> set[Element]:
        """Return boilerplate elements and their descendants, ignoring markers on those in `spared`."""
        boilerplate = set()
        in_article = set()
        comment_parents = set()
        seen_main_article = False
        for element in self._page.elements[1:]:
            if element in self._comment_headings:
                comment_parents.add(element.parent)
            # Untitled articles inside or after the main article are comments or teasers.
            is_secondary_article = (
                seen_main_article
                and element.tag == "article"
                and element not in self._landmarks
            )
            if (
                element.parent in boilerplate
                or element.parent in comment_parents
                or is_secondary_article
            ):
                boilerplate.add(element)
                continue
            if element.parent in in_article or _has_article_marker(element):
                in_article.add(element)
            if element not in spared and self._is_marked(
                element, element in in_article
            ):
                boilerplate.add(element)
            elif (
                element in self._landmarks
                and self._article_prose[element] > _ARTICLE_CHARS
            ):
                seen_main_article = True
        return boilerplate

    def buried_article(self, boilerplate: set[Element]) -> Element | None:
        """Find an article with most of the page's prose that was flagged only by layout markers.

        Return None if there is no such article, or if any article lies outside `boilerplate`.
        """
        non_content, candidate = set(), None
        for element in self._page.elements[1:]:
            if element not in boilerplate:
                if _has_article_marker(element):
                    return None
            elif element.parent in non_content or not get_name_tokens(
                element
            ).isdisjoint(_NON_CONTENT_WORDS):
                non_content.add(element)
            elif self._prose[element] > max(
                self._prose[self._root] / 2, _ARTICLE_CHARS
            ):
                candidate = element if _has_article_marker(element) else candidate
        return candidate


def find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the page's boilerplate elements, including their descendants."""
    structure = _PageStructure(page)
    boilerplate = structure.marked()
    article = structure.buried_article(boilerplate)
    return (
        structure.marked(spared=frozenset(article.lineage()))
        if article
        else boilerplate
    )
