"""Extracts the main text of web pages by composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. Each element gets a density score and a
density sum over its children. The subtree with the highest sum is content, and the minimum density
on its path to the body is the threshold that any other subtree must reach.

Semantic markup is also used: menus, ads, comments and similar boilerplate are excluded, and content
found inside an `<article>` selects the whole article.
"""

import math
import re
from bisect import bisect_left
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from parkcast.llm.batches import apply_text_udf
from parkcast.llm.columns import sanitize_text, with_struct_fields
from parkcast.llm.html_tree import HEADING_TAGS, Element, Page

BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id tokens that suggest an element is not part of the article.
COMMENT_NAMES = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Detects consent notices by their text when the markup doesn't identify them.
COOKIE_CONSENT_PATTERN = re.compile(
    r"\b(we use|this (web)?site uses) cookies\b", re.IGNORECASE
)
# Subtrees reaching this fraction of the top density sum distinguish the `<article>` from teasers.
MAJOR_SUBTREE_RATIO = 0.5
# A container with more than this fraction of its characters in links is treated as a menu.
MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `text`: the page's article, one block per line, with whitespace collapsed.

    Null HTML and pages without an article produce empty text. See `parkcast.llm` for the handling
    of duplicate rows, empty tables and other columns.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page) for page in batch.to_pylist()], pa.string()
        )

    return with_struct_fields(
        pages,
        struct(apply_text_udf(extract, sanitize_text(html), "string").alias("text")),
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html.removeprefix("\ufeff"))
    is_boilerplate = _flag_boilerplate(page)
    stats = SubtreeStats(page, is_boilerplate)
    root_indices = {element.index for element in _find_content_roots(page, stats)}
    is_content = [False] * len(page.elements)
    for element in page.elements:
        parent_is_content = (
            element.parent is not None and is_content[element.parent.index]
        )
        is_candidate = (
            element.index in root_indices
            or parent_is_content
            and not stats.is_menu(element)
        )
        is_content[element.index] = is_candidate and not is_boilerplate[element.index]
    text_nodes = (node for node in page.texts if is_content[node[0].index])
    lines = (
        " ".join("".join(text for _, _, text in line).split())
        for _, line in groupby(text_nodes, key=lambda node: node[1])
    )
    return "\n".join(filter(None, lines))


class SubtreeStats:
    """Character, link character, tag and link counts for each subtree, excluding boilerplate.

    Inline formatting tags are not counted, so emphasis doesn't lower a paragraph's density.
    """

    def __init__(self, page: Page, is_boilerplate: list[bool]):
        self.chars, self.link_chars, self.tags, self.links = (
            [0] * len(page.elements) for _ in range(4)
        )
        for element, _, text in page.texts:
            if not is_boilerplate[element.index]:
                length = len(text.strip())
                self.chars[element.index] += length
                self.link_chars[element.index] += length * element.in_link
        for element in reversed(page.elements[1:]):
            index = element.index
            parent_index = element.parent.index
            if not is_boilerplate[index]:
                is_counted = (
                    element.is_link or element.is_block and self.chars[index] > 0
                )
                self.chars[parent_index] += self.chars[index]
                self.link_chars[parent_index] += self.link_chars[index]
                self.tags[parent_index] += self.tags[index] + is_counted
                self.links[parent_index] += self.links[index] + element.is_link

    def of(self, element: Element) -> list[int]:
        """Return `[chars, link_chars, tags, links]` for an element."""
        i = element.index
        return [self.chars[i], self.link_chars[i], self.tags[i], self.links[i]]

    def density(self, chars: int, link_chars: int, tags: int, links: int) -> float:
        """Compute characters per tag, penalized by the link density of the subtree and the body."""
        if not chars:
            return 0.0
        tags = max(tags, 1)
        inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
        weighted_link_chars = chars / max(chars - link_chars, 1) * link_chars
        expected_link_chars = self.link_chars[0] / self.chars[0] * chars
        # Adding e**e keeps the log base at least e, even on a page without links.
        return (
            chars
            / tags
            * math.log(
                1 + inverse_link_ratio,
                math.log(weighted_link_chars + expected_link_chars + math.e**math.e),
            )
        )

    def is_menu(self, element: Element) -> bool:
        """Return whether the element is a container that consists mostly of links."""
        chars, link_chars, _, links = self.of(element)
        is_container = (
            element.is_block and element.tag != "p" and element.tag not in HEADING_TAGS
        )
        return is_container and links > 1 and link_chars > MENU_LINK_DENSITY * chars


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag each element whose markup, or an ancestor's, identifies it as boilerplate."""
    is_boilerplate = [False] * len(page.elements)
    for element in page.elements[1:]:
        is_boilerplate[element.index] = is_boilerplate[
            element.parent.index
        ] or _has_boilerplate_markup(element)
    visible_stats = SubtreeStats(page, is_boilerplate)
    non_link_chars = [
        chars - link_chars
        for chars, link_chars in zip(visible_stats.chars, visible_stats.link_chars)
    ]
    has_content_marker = [
        _is_article(node) or _is_main(node) or node.tag == "h1"
        for node in page.elements
    ]
    for element in reversed(page.elements[1:]):
        has_content_marker[element.parent.index] |= (
            has_content_marker[element.index] and not is_boilerplate[element.index]
        )

    in_article = [False] * len(page.elements)
    for element in page.elements[1:]:
        index = element.index
        parent_index = element.parent.index
        in_article[index] = (
            in_article[parent_index] or _is_article(element) or _is_main(element)
        )
        names = element.names() if element.attributes else set()
        is_header = (element.tag == "header" or "header" in names) and not in_article[
            index
        ]
        likely_boilerplate = (
            is_header
            or element.tag == "form"
            or not names.isdisjoint(BOILERPLATE_NAMES)
        )
        # A form, or an element with a class like `has-sidebar`, may wrap the whole article.
        min_text_ratio = 0.5 if has_content_marker[index] else 0.95
        is_wrapper = (
            visible_stats.tags[index] > 1
            and non_link_chars[index] > min_text_ratio * non_link_chars[0]
        )
        is_boilerplate[index] |= (
            is_boilerplate[parent_index]
            or likely_boilerplate
            and not (is_wrapper and names.isdisjoint(COMMENT_NAMES))
        )
    return is_boilerplate


def _has_boilerplate_markup(element: Element) -> bool:
    attrs = element.attributes
    style = (attrs.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    return (
        is_hidden
        or element.tag in BOILERPLATE_TAGS
        or attrs.get("role") in BOILERPLATE_ROLES
    )


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _find_content_roots(page: Page, stats: SubtreeStats) -> list[Element]:
    """Return the roots of the subtrees that make up the article."""
    major, minor = _find_dense_subtrees(page, stats)
    dense_roots = _filter_outermost(major)
    dense_chars = sum(stats.chars[element.index] for element in dense_roots)
    titles = [
        node for node in page.elements if node.tag == "h1" and stats.chars[node.index]
    ][:1]
    for predicate in (_is_article, _is_main):
        semantic_roots = _filter_outermost(filter(predicate, page.elements))
        overlapping = [
            node
            for node in _filter_overlapping(semantic_roots, dense_roots)
            if stats.chars[node.index]
        ]
        has_title = any(node.holds(title) for node in overlapping for title in titles)
        if (
            has_title
            or 3 * sum(stats.chars[node.index] for node in overlapping) > dense_chars
        ):
            return overlapping
    if not dense_roots or stats.is_menu(dense_roots[0]):
        return []
    minor = _drop_consent_notices(page, minor)
    # The title is often next to the article's container rather than inside it.
    for title in titles:
        following = (
            subtree
            for subtree in (dense_roots[0], *minor)
            if title.index < subtree.index
        )
        if any(subtree.parent.holds(title) for subtree in following):
            dense_roots.append(title)
    return dense_roots + minor


def _drop_consent_notices(page: Page, subtrees: list[Element]) -> list[Element]:
    """Filter out the subtrees that contain a cookie consent notice."""
    notice_indices = sorted(
        element.index
        for element, _, text in page.texts
        if COOKIE_CONSENT_PATTERN.search(text)
    )
    return [
        subtree
        for subtree in subtrees
        if bisect_left(notice_indices, subtree.index)
        == bisect_left(notice_indices, subtree.end)
    ]


def _find_dense_subtrees(
    page: Page, stats: SubtreeStats
) -> tuple[list[Element], list[Element]]:
    """Select major subtrees (in document order) and minor subtrees by composite text density."""
    blocks = [
        node for node in page.elements if node.is_block and stats.chars[node.index]
    ]
    if not blocks:
        return [], []
    body = blocks[0]
    density = {block: stats.density(*stats.of(block)) for block in blocks}

    # Text directly inside a block counts as an additional child.
    density_sum = dict.fromkeys(blocks, 0.0)
    direct_counts = {block: stats.of(block) for block in blocks}
    densest = {}
    for block in reversed(blocks):
        chars, link_chars, _, links = direct_counts[block]
        density_sum[block] += stats.density(chars, link_chars, links, links)
        densest[block] = max(block, densest.get(block, block), key=density_sum.get)
        if block is not body:
            parent = block.parent.block
            density_sum[parent] += density[block]
            direct_counts[parent] = [
                remaining - count
                for remaining, count in zip(direct_counts[parent], stats.of(block))
            ]
            candidate = densest[block]
            densest[parent] = max(
                candidate, densest.get(parent, candidate), key=density_sum.get
            )

    top_block = ancestor = densest[body]
    threshold = density[top_block]
    while ancestor is not body:
        ancestor = ancestor.parent.block
        threshold = min(threshold, density[ancestor])

    visited = {body}
    in_menu = set()
    major = {top_block}
    minor = []
    for block in blocks[1:]:
        if block.parent.block in visited and density[block] >= threshold:
            visited.add(block)
            if (
                density_sum[densest[block]]
                >= MAJOR_SUBTREE_RATIO * density_sum[top_block]
            ):
                major.add(densest[block])
            is_top_sibling = (
                top_block is not body and block.parent.block is top_block.parent.block
            )
            subtree = block if is_top_sibling else densest[block]
            if (
                block.parent.block in in_menu
                or stats.is_menu(block)
                and not block.holds(top_block)
            ):
                in_menu.add(block)
            elif not stats.is_menu(subtree):
                minor.append(subtree)
        if _is_continuation(block, top_block) and not stats.is_menu(block):
            major.add(block)
    return sorted(major, key=lambda block: block.index), minor


def _is_continuation(block: Element, reference: Element) -> bool:
    """Return whether two blocks look like sibling sections of one article, by tag and class."""
    css_class = reference.attributes.get("class")
    same_markup = (
        block.tag == reference.tag and block.attributes.get("class") == css_class
    )
    return (
        block.parent is reference.parent
        and same_markup
        and (bool(css_class) or reference.tag == "section")
    )


def _filter_outermost(elements) -> list[Element]:
    """Drop elements nested inside another input element. The input must be in document order."""
    outermost: list[Element] = []
    for element in elements:
        if not (outermost and outermost[-1].holds(element)):
            outermost.append(element)
    return outermost


def _filter_overlapping(
    elements: list[Element], others: list[Element]
) -> list[Element]:
    """Return the elements that contain, or are contained in, one of `others`.

    Each list must consist of disjoint subtrees in document order.
    """
    pending = others[::-1]
    overlapping = []
    for element in elements:
        while pending and pending[-1].end <= element.index:
            pending.pop()
        if pending and pending[-1].index < element.end:
            overlapping.append(element)
    return overlapping
