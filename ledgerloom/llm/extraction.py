"""Main content extraction from web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and scores propagate to their ancestors with
decreasing weight. Each container's score is discounted by its link density. The top-scoring
container is selected, along with any siblings that appear to continue the same article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from ledgerloom.llm.batches import with_text_results
from ledgerloom.llm.page_tree import (
    ADVERT_WORDS,
    HEADINGS,
    TextBlock,
    Element,
    parse_page,
)

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog disqus foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing side
    sidebar social subscribe toolbar topbar widget""".split()
)
# Headings that start a boilerplate container, regardless of its class, id or role.
BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|advertisement"
    r"|sponsored|related (?:articles|posts|stories))[\d\W]*",
    re.IGNORECASE,
)
# Tags and keywords that indicate main content.
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Elements that hold a single paragraph. Score propagation starts at their parent.
PARAGRAPH_TAGS = HEADINGS | frozenset("p pre li dt dd figcaption".split())
_TEXT_CONTAINER_TAGS = PARAGRAPH_TAGS | {"td", "th", "tr"}
_PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "ol", "table", "ul"}

# Fraction of a paragraph's score added to its parent, its grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 2.0
MAX_LINK_DENSITY = 0.5

# Score threshold for including a sibling: a fraction of the top container's score plus a minimum.
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 3.0

# A class like "has-sidebar" describes the layout or the topic, not the element.
_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category|content-sidebar)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Malformed HTML is parsed on a best-effort basis, with no depth
    limit. Null, empty and boilerplate-only pages yield "". Score ties go to the first container.
    Duplicate rows are preserved and no shuffle is required. Other columns pass through, except
    those with the same name as an output column, which are overwritten.
    """
    extracted_df = with_text_results(
        pages, "html", "text string", lambda: _extract_text_batch
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    # Some sites wrap the page in a form or a misleadingly named container, so protect <main>, any
    # <article> with an <h1>, and their ancestors. The fallback protects any <article> or <h1> too.
    h1_ancestors = _with_ancestors(e for e in elements if e.tag == "h1")
    content_roots = [e for e in elements if e.tag in CONTENT_TAGS]
    protected = _with_ancestors(
        e for e in content_roots if e.tag == "main" or e in h1_ancestors
    )
    excluded = (
        (_find_boilerplate_by_heading(blocks) | _find_nested_articles(elements, blocks))
        - h1_ancestors
        - protected
    )
    content = _remove_boilerplate(elements, protected, excluded)
    if not any(block.element in content for block in blocks):
        content = _remove_boilerplate(
            elements, h1_ancestors | _with_ancestors(content_roots), set()
        )
    blocks = [block for block in blocks if block.element in content]
    _propagate_scores(elements, blocks)
    selected = _select_best_with_siblings(elements)
    for element in elements:
        if element.parent in selected and not _is_link_list(element):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _extract_text_batch(pages: list[str]) -> dict[str, list[str]]:
    return {"text": [extract_article_text(html) for html in pages]}


def _tokenize_names(element: Element) -> set[str]:
    if not element.names:
        return set()
    return {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", element.names))
    }


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        visited.update(
            [*takewhile(lambda ancestor: ancestor not in visited, element.lineage())]
        )
    return visited


def _find_boilerplate_by_heading(blocks: list[TextBlock]) -> set[Element]:
    """Find the innermost containers that start with a heading like "3 comments" and more text."""
    containers, visited = set(), set()
    for block, next_block in pairwise(blocks):
        newly_visited = [
            *takewhile(lambda element: element not in visited, block.element.lineage())
        ]
        visited.update(newly_visited)
        if block.element.tag in HEADINGS and BOILERPLATE_HEADING.fullmatch(block.text):
            container = next(
                element
                for element in next_block.element.lineage()
                if element in visited
            )
            if container in newly_visited and not _has_content_hint(container):
                containers.add(container)
    return containers


def _find_nested_articles(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Find articles nested in one with its own paragraphs, the HTML convention for comments."""
    nearest_article = {None: None}
    for element in elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    prose_articles = {
        nearest_article[block.element] for block in blocks if block.element.tag == "p"
    } - {None}
    return {
        e
        for e in elements
        if e.tag == "article" and nearest_article[e.parent] in prose_articles
    }


def _remove_boilerplate(
    elements: list[Element], protected: set[Element], excluded: set[Element]
) -> set[Element]:
    """Return the elements outside boilerplate, including headings in an article's own header."""
    content = {elements[0]}
    in_article = set()
    in_article_header = set()
    for element in elements[1:]:
        if element in excluded:
            continue
        parent = element.parent
        signals = _get_boilerplate_signals(element, element in protected)
        if parent in in_article or _has_content_hint(element):
            in_article.add(element)
        if parent in content and not signals:
            content.add(element)
        elif parent in content and parent in in_article and signals == {"header"}:
            in_article_header.add(element)
        elif parent in in_article_header and signals <= {"header"}:
            (content if element.tag in HEADINGS else in_article_header).add(element)
    return content


def _get_boilerplate_signals(element: Element, is_protected: bool) -> set[str]:
    tag_signals = {element.tag} & BOILERPLATE_TAGS
    if is_protected or element.tag in HEADINGS:
        return tag_signals - {"form"}
    return tag_signals | _tokenize_names(element) & BOILERPLATE_WORDS


def _has_content_hint(element: Element) -> bool:
    return element.tag in CONTENT_TAGS or bool(_tokenize_names(element) & CONTENT_WORDS)


def _propagate_scores(elements: list[Element], blocks: list[TextBlock]) -> None:
    for text, link_chars, node in blocks:
        node.blocks += 1
        node.chars += len(text)
        node.link_chars += min(link_chars, len(text))
        container = node.parent if node.tag in PARAGRAPH_TAGS else node
        score = _score_paragraph(text)
        container.own_points += score
        for weight, ancestor in zip(ANCESTOR_WEIGHTS, container.lineage()):
            ancestor.points += weight * score
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _score_paragraph(paragraph: str) -> float:
    """Score 1 point per 25 characters (max 1), 1 per comma and 1 per 100 characters (max 3)."""
    return (
        min(len(paragraph) / 25, 1)
        + paragraph.count(",")
        + min(len(paragraph) / 100, 3)
    )


def _score_element(element: Element) -> float:
    if not element.points:
        return 0.0
    bonus = CONTENT_BONUS if _has_content_hint(element) else 1
    return element.points * (1 - element.link_density) * bonus


def _is_link_list(element: Element) -> bool:
    return (
        element.link_density > MAX_LINK_DENSITY
        and element.tag not in _TEXT_CONTAINER_TAGS
    )


def _select_best_with_siblings(elements: list[Element]) -> set[Element]:
    best = max(elements, key=_score_element)
    if not _score_element(best):
        return set()
    threshold = MIN_SIBLING_SCORE + SIBLING_SCORE_RATIO * best.points * (
        1 - best.link_density
    )
    # Expand to the enclosing article, if any, then to any wrappers that contain no other text.
    best = next(
        (element for element in best.lineage() if element.tag == "article"), best
    )
    is_article = best.tag == "article"
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    # Score a sibling by the maximum in its subtree, so many short posts can't add up to an article.
    max_scores = {
        element: element.own_points * (1 - element.link_density) for element in elements
    }
    for element in reversed(elements[1:]):
        max_scores[element.parent] = max(
            max_scores[element.parent], max_scores[element]
        )

    def should_include(sibling: Element) -> bool:
        if is_article and sibling.tag not in (best.tag, "h1"):
            return False
        is_prose = sibling.tag in _PROSE_TAGS
        are_paragraphs = all(
            node.tag == "div" and node.blocks == 1 for node in (best, sibling)
        )
        same_structure = are_paragraphs or best.tag == sibling.tag == "section"
        is_similar = sibling.names == best.names and (
            same_structure or bool(best.names)
        )
        is_link_heavy = sibling.link_density > MAX_LINK_DENSITY
        return not is_link_heavy and (
            is_prose or is_similar or max_scores[sibling] >= threshold
        )

    return {
        best,
        *(
            other
            for other in elements
            if other.parent is best.parent and should_include(other)
        ),
    }
