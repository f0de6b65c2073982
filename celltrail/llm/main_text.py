"""Extract the main text of web pages by scoring the element tree.

Elements marked as navigation, adverts or other boilerplate are excluded. Each remaining paragraph
is scored by length and comma count, and its score propagates to its ancestors, decaying at each
level. Scores are then discounted by link density. The highest-scoring container is kept, along
with any siblings that appear to continue the article.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from celltrail.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page
from celltrail.llm.page_clutter import find_boilerplate_elements, get_name_tokens
from celltrail.llm.tasks import apply_text_udf

#: Tokens in a class, id, role or item property that indicate article content.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
#: Elements that only group paragraphs within an article.
_GROUPING_TAGS = frozenset("ul ol dl blockquote figure hgroup header".split())
#: Exempt from the link density check, provided the enclosing container, list or table passes it.
_LINK_DENSITY_EXEMPT_TAGS = PARAGRAPH_TAGS | {"tr", "td", "th"}
#: Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 10
_TITLE_FACTOR = 3
_SIBLING_SCORE_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.5
_SENTENCE_CHARS = 80


@dataclass(slots=True)
class _Block:
    text: str
    link_chars: int
    element: Element


def _is_content_element(element: Element) -> bool:
    return element.tag in PARAGRAPH_TAGS or element.tag in _GROUPING_TAGS


def _iter_text_blocks(page: Page) -> Iterator[_Block]:
    boilerplate = find_boilerplate_elements(page)
    fragments = []
    link_chars = 0
    block_element = None
    for text, element in page.runs:
        if text is not None and element not in boilerplate:
            fragments.append(text)
            link_chars = link_chars + element.in_link * len(text.strip())
            block_element = element.block
        elif text is None and fragments and element not in boilerplate:
            if block_text := " ".join("".join(fragments).split()):
                yield _Block(
                    block_text, min(link_chars, len(block_text)), block_element
                )
            fragments, link_chars = [], 0


class _ContainerScores:
    """Scores each element of a page as a candidate article container."""

    def __init__(self, page: Page, blocks: list[_Block]):
        chars = Counter()
        link_chars = Counter()
        self._points = Counter()
        containers = {}
        for element in page.elements:
            containers[element] = (
                containers[element.parent] if _is_content_element(element) else element
            )
        for block in blocks:
            chars[block.element] += len(block.text)
            link_chars[block.element] += block.link_chars
            n_commas = sum(map(block.text.count, ",，、،"))
            block_score = (
                min(len(block.text) / 25, 1) + min(len(block.text) / 100, 3) + n_commas
            )
            ancestor = containers[block.element]
            for weight in _ANCESTOR_WEIGHTS[: ancestor.depth + 1]:
                self._points[ancestor] += weight * block_score
                ancestor = ancestor.parent
        self.chars = page.summed_upwards(chars)
        self._link_chars = page.summed_upwards(link_chars)
        titles = [block.element for block in blocks if block.element.tag == "h1"]
        self._titled = {containers[title] for title in titles}
        self.titles = page.summed_upwards(Counter(titles))

    def link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        content_score = self._points[element]
        if content_score and not get_name_tokens(element).isdisjoint(_ARTICLE_WORDS):
            content_score = 1.5 * content_score + _ARTICLE_BONUS
        if element in self._titled:
            content_score *= _TITLE_FACTOR
        return content_score * (1 - self.link_density(element))

    def best(self) -> Element:
        return max(self._points, key=self.score)


def _expand_container(best: Element, scores: _ContainerScores) -> Element:
    """Expand `best` to its enclosing `article`, or else its outermost wrapper with the same text."""
    if article := next(
        (ancestor for ancestor in best.lineage() if ancestor.tag == "article"), None
    ):
        return article
    while best.parent and scores.chars[best.parent] == scores.chars[best]:
        best = best.parent
    return best


def _article_parts(page: Page, scores: _ContainerScores) -> set[Element]:
    """Return the highest-scoring container and the siblings that continue the article."""
    best = scores.best()
    container = _expand_container(best, scores)

    def continues_article(sibling: Element) -> bool:
        if sibling is container:
            return True
        if container.tag in ("article", "main"):
            return sibling.tag == "h1" and not scores.titles[container]
        if _is_content_element(sibling):
            return (
                sibling.tag in HEADING_TAGS or scores.chars[sibling] >= _SENTENCE_CHARS
            )
        container_class, sibling_class = (
            element.attributes.get("class") for element in (container, sibling)
        )
        if container_class and container_class == sibling_class:
            return True
        # If the container has the title as well as most of the text, reject other CSS classes.
        if scores.titles[container] and container_class != sibling_class:
            return False
        meets_threshold = scores.score(sibling) >= _SIBLING_SCORE_RATIO * scores.score(
            best
        )
        return meets_threshold or scores.titles[sibling] > scores.titles[container]

    siblings = [
        element
        for element in filter(scores.chars.__contains__, page.elements)
        if element is container
        or (
            element.parent is container.parent
            and scores.link_density(element) <= _LINK_DENSITY_THRESHOLD
        )
    ]
    part_indices = [
        i for i, sibling in enumerate(siblings) if continues_article(sibling)
    ]
    # Paragraphs between two article parts are included regardless of length.
    return {siblings[i] for i in part_indices}.union(
        sibling
        for sibling in siblings[part_indices[0] : part_indices[-1]]
        if _is_content_element(sibling)
        or (sibling.tag, sibling.attributes) == (container.tag, container.attributes)
    )


def _select_content_elements(page: Page, scores: _ContainerScores) -> set[Element]:
    """Return the article parts and their descendants, excluding link-heavy lists and containers."""
    parts = _article_parts(page, scores)
    selected = set()
    for element in filter(scores.chars.__contains__, page.elements):
        if element in parts or element.parent in selected:
            if (
                element.tag in _LINK_DENSITY_EXEMPT_TAGS
                or scores.link_density(element) <= _LINK_DENSITY_THRESHOLD
            ):
                selected.add(element)
    return selected


def main_text(html: str) -> str:
    """Return the article's text blocks in order, one per line, with whitespace collapsed."""
    page = Page(html)
    if not (blocks := list(_iter_text_blocks(page))):
        return ""
    content_elements = _select_content_elements(page, _ContainerScores(page, blocks))
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column by applying `main_text` to the full `html`.

    The text is empty if `html` is null or has no article. Malformed HTML is parsed on a best-effort
    basis. Each row is processed independently, regardless of its other columns.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", apply_text_udf(pages.sparkSession, extract, "string", "html")
    )
