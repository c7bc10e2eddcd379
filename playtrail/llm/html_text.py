"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011)."""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.dom import BLOCKS, HEADINGS, Element, parse
from playtrail.llm.tasks import apply_arrow_udf

# Elements that can contain a whole article rather than a single block.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Elements whose content is excluded from text extraction.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Tags, ARIA roles and class or id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies disclaimer footer header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
# In a class name, words after one of these describe the element's state or topic, not its type.
_STATE_WORDS = frozenset("category has is no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A list or container with several links is a menu if at least this fraction of its text is links.
_MENU_LINK_DENSITY = 0.8
# Elements that can contain one user comment, and the maximum length of its byline.
_POST_TAGS = frozenset("article div li section".split())
_BYLINE_CHARS = 60
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(reader )?(comments?|replies|responses)[\d\W]*", re.I
)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` extracted from each page's ``html`` column.

    Each input row produces one output row, including duplicates and null ids or urls, and empty
    input returns no rows. Null, empty and textless pages produce an empty string. Pages are
    processed independently, with no shuffle and no length or depth limit. See :func:`main_text`.
    """
    text_col = apply_arrow_udf(main_text, "string", F.col("html"))
    return pages_df.select("page_id", "url", text_col.alias("text"))


def main_text(html: str | None) -> str:
    """Return a page's article text: one line per block, in document order, whitespace collapsed.

    Elements marked as scripts, menus, adverts and other boilerplate are removed, as are comment
    threads, which are as dense as any article. The remaining container with the highest sum of
    child densities is the core of the article (the first, on a tie). The minimum density on the
    path from the body to the core is the threshold that any other element must reach to be
    included.
    """
    page = _Page(parse(html or ""))
    return "\n".join(page.blocks(page.content()))


@dataclass(slots=True)
class SubtreeStats:
    """Character and tag counts for a node's subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def composite_density(stats: SubtreeStats, body_stats: SubtreeStats) -> float:
    """Compute characters per tag, weighted up if links are rare and down if they dominate."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    link_chars = max(stats.link_chars, 1)
    link_weight = stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
    base = math.log(
        link_weight + body_stats.link_chars / body_stats.chars * stats.chars + math.e
    )
    inverse_link_ratio = stats.chars / link_chars * tags / max(stats.link_tags, 1)
    return stats.chars / tags * math.log(inverse_link_ratio, base)


class _Page:
    """A page's elements and their densities. Traversals are iterative, so deep nesting is safe."""

    def __init__(self, elements: list[Element]):
        self.body = elements[0]
        readable = _exclude_subtrees(
            elements, {element for element in elements if _is_ignored(element)}
        )
        stats_with_boilerplate = _compute_subtree_stats(readable)[self.body]
        self.page_density = composite_density(
            stats_with_boilerplate, stats_with_boilerplate
        )
        self.elements = _exclude_subtrees(readable, _find_boilerplate(readable))
        self.counts = _compute_subtree_stats(self.elements)
        if posts := self._reader_posts():
            self.elements = _exclude_subtrees(self.elements, posts)
            self.counts = _compute_subtree_stats(self.elements)
        body_stats = self.counts[self.body]
        self.density = {
            node: composite_density(self.counts[node], body_stats)
            for node in self.elements
        }

        # For each element, the best container in its subtree, as (density sum, -number, element).
        self.densest: dict[Element, tuple[float, int, Element]] = {}
        for node in reversed(self.elements):
            candidates = [
                self.densest[child]
                for child in self._kept(node)
                if child in self.densest
            ]
            if node.tag in _CONTAINER_TAGS:
                candidates.append((self._density_sum(node), -node.number, node))
            if candidates:
                self.densest[node] = max(candidates)

    def content(self) -> dict[Element, bool]:
        """Map subtree roots to an include flag. Text inherits from its nearest mapped ancestor."""
        titles = [node for node in self.elements if node.tag == "h1"]
        # Prefer semantic markup, so that a longer notice cannot outscore a short article.
        title_containers = _find_containing_elements(self.elements, set(titles))
        scopes = [node for node in title_containers if node.tag == "article"]
        scopes = scopes or [node for node in self.elements if node.tag == "main"]
        scopes = [node for node in scopes if self.counts[node].chars] or [self.body]
        core = max(self.densest[node] for node in scopes)[2]
        path = list(_iter_ancestors(core))
        threshold = min(self.density[node] for node in path)
        # Bound the article by its own element, or by the ancestor it shares with its title.
        boundaries = [node for node in path if node.tag == "article"]
        boundaries += [
            node for node in path if node in title_containers or node.tag == "main"
        ]
        boundary = boundaries[0] if boundaries else self.body
        if boundary.tag == "article":
            # With menus removed the body may be all article, half of it below the mean density.
            threshold = min(threshold, self.page_density)

        selected, stack = set(), [boundary]
        while stack:
            node = stack.pop()
            if self.density[node] >= threshold:
                selected.add(self.densest[node][2] if node in self.densest else node)
                stack += self._kept(node)
        if boundary is self.body:
            # Menus lower the threshold so much that any unrelated line would pass it.
            selected = {
                node
                for node in selected
                if self._density_sum(node) >= self.density[core]
            }
            sibling_flags = {}
        else:
            sibling_flags = self._beside(path[: path.index(boundary) + 1], threshold)
        preceding_titles = [
            node for node in titles if boundary.number < node.number < core.number
        ]
        return sibling_flags | dict.fromkeys(
            [core, *selected, *preceding_titles[-1:]], True
        )

    def blocks(self, include_flags: dict[Element, bool]) -> Iterator[str]:
        """Yield the article's non-empty text blocks in document order."""
        fragments: list[str] = []
        # None is a sentinel for the end of a block.
        stack: list[tuple[Element | str | None, bool]] = [(self.body, False)]
        while stack:
            node, included = stack.pop()
            if node is None:
                if block := " ".join("".join(fragments).split()):
                    yield block
                fragments.clear()
            elif isinstance(node, str):
                if included:
                    fragments.append(node)
            elif node in self.counts:
                included = include_flags.get(node, included)
                separator = [None] if node.tag in BLOCKS or node.tag == "br" else []
                children = (
                    [] if included and self._is_menu(node) else reversed(node.children)
                )
                stack += [
                    (part, included) for part in [*separator, *children, *separator]
                ]
            elif node.tag in BLOCKS:
                stack.append((None, included))

    def _beside(self, path: list[Element], threshold: float) -> dict[Element, bool]:
        """Return include flags for the core's ancestor path and the sibling containers along it.

        The density of a single block reflects only its length, so headings and short lines are
        kept. A container must reach the threshold, unless it has the same tag and class as its
        sibling on the path (plain divs do not count).
        """
        include_flags = dict.fromkeys(path, True)
        for child, parent in itertools.pairwise(path):
            signature = (
                _get_tag_and_class(child)
                if _get_tag_and_class(child) != ("div", None)
                else None
            )
            for sibling in self._kept(parent):
                if sibling.tag in _CONTAINER_TAGS and sibling is not child:
                    include_flags[sibling] = (
                        self.density[sibling] >= threshold
                        or _get_tag_and_class(sibling) == signature
                    )
        return include_flags

    def _reader_posts(self) -> set[Element]:
        """Find comments: similar siblings that follow a comments heading or each have a byline.

        They must be preceded by article text, because a forum's posts are its main text.
        """
        non_headings = (node for node in self.elements if node.tag not in HEADINGS)
        first_paragraph = next(
            (
                node
                for node in non_headings
                if _count_direct_chars(node) > _BYLINE_CHARS
            ),
            None,
        )
        if first_paragraph is None:
            return set()
        groups = defaultdict(list)
        for node in self.elements:
            if node.tag in _POST_TAGS and self.counts[node].tags:
                groups[node.parent, _get_tag_and_class(node)].append(node)
        groups = [
            group
            for group in groups.values()
            if len(group) > 1 and group[0].number > first_paragraph.number
        ]
        if not groups:
            return set()

        title_containers = _find_containing_elements(
            self.elements, {node for node in self.elements if node.tag == "h1"}
        )
        article_nodes = _collect_subtrees(
            self.elements, {node for node in title_containers if node.tag == "article"}
        )
        sibling_pairs = (itertools.pairwise(self._kept(node)) for node in self.elements)
        previous_sibling = {
            later: earlier for pairs in sibling_pairs for earlier, later in pairs
        }
        posts = set()
        for group in filter(title_containers.isdisjoint, groups):
            heading = previous_sibling.get(group[0]) or previous_sibling.get(
                group[0].parent
            )
            if heading and _is_comments_heading(heading):
                posts.update([heading, *group])
            # Inside an article, such groups are more likely to be Q&A content.
            elif group[0] not in article_nodes and all(map(self._has_byline, group)):
                posts.update(group)
        return posts

    def _has_byline(self, post: Element) -> bool:
        parts = [child for child in self._kept(post) if self.counts[child].chars]
        if len(parts) < 2 or parts[0].tag in HEADINGS or parts[0].tag == "p":
            return False
        is_short = self.counts[parts[0]].chars <= _BYLINE_CHARS
        return is_short and any(part.tag in BLOCKS for part in parts[1:])

    def _kept(self, node: Element) -> list[Element]:
        return [
            child
            for child in node.children
            if type(child) is Element and child in self.counts
        ]

    def _has_title(self, node: Element) -> bool:
        return any(child.tag == "h1" for child in self._kept(node))

    def _density_sum(self, node: Element) -> float:
        text_stats = [
            SubtreeStats(len(child.strip()))
            for child in node.children
            if isinstance(child, str)
        ]
        text_density = sum(
            composite_density(stats, self.counts[self.body]) for stats in text_stats
        )
        return text_density + sum(self.density[child] for child in self._kept(node))

    def _is_menu(self, node: Element) -> bool:
        stats = self.counts[node]
        is_group = node.tag in _CONTAINER_TAGS or node.tag in ("ol", "ul")
        mostly_links = (
            stats.link_tags > 1 and stats.link_chars >= _MENU_LINK_DENSITY * stats.chars
        )
        return is_group and mostly_links and not self._has_title(node)


def _iter_ancestors(node: Element | None) -> Iterator[Element]:
    while node is not None:
        yield node
        node = node.parent


def _get_tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _count_direct_chars(element: Element) -> int:
    return sum([len(child.strip()) for child in element.children if type(child) is str])


def _is_comments_heading(element: Element) -> bool:
    if element.tag not in HEADINGS:
        return False
    text = "".join(child for child in element.children if type(child) is str)
    return bool(_COMMENTS_HEADING.fullmatch(text))


def _exclude_subtrees(elements: list[Element], roots: set[Element]) -> list[Element]:
    excluded = _collect_subtrees(elements, roots)
    return [element for element in elements if element not in excluded]


def _collect_subtrees(elements: list[Element], roots: set[Element]) -> set[Element]:
    members = set(roots)
    for element in elements:
        if element.parent in members:
            members.add(element)
    return members


def _find_containing_elements(
    elements: list[Element], targets: set[Element]
) -> set[Element]:
    containers = set(targets)
    for element in reversed(elements):
        if element in containers and element.parent:
            containers.add(element.parent)
    return containers


def _compute_subtree_stats(elements: list[Element]) -> dict[Element, SubtreeStats]:
    links = {node for node in elements if node.tag == "a" and "href" in node.attributes}
    link_nodes = _collect_subtrees(elements, links)
    counts = {element: SubtreeStats() for element in elements}
    for element in reversed(elements):
        stats = counts[element]
        stats.chars += _count_direct_chars(element)
        if element in link_nodes:
            stats.link_chars = stats.chars
        if parent_stats := counts.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_tags += stats.link_tags + (element in links)
    return counts


def _is_ignored(element: Element) -> bool:
    attributes = element.attributes
    hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    return element.tag in _IGNORED_TAGS or bool(hidden)


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements marked as boilerplate by their tag, role, class or id.

    An article's own header is exempt, as is a page-level wrapper: one that contains both the
    page's title and most of its text.
    """
    markers_by_element = {
        element: markers
        for element in elements
        if (markers := _get_boilerplate_markers(element))
    }
    content_containers = _find_containing_elements(
        elements, {node for node in elements if node.tag in ("h1", "main")}
    )
    if content_containers.isdisjoint(markers_by_element):
        return set(markers_by_element)
    counts = _compute_subtree_stats(elements)
    article_nodes = _collect_subtrees(
        elements, {node for node in elements if node.tag in ("article", "main")}
    )

    def is_exempt(element: Element) -> bool:
        if "header" in markers_by_element[element]:
            return element in article_nodes
        stats = counts[element]
        body_stats = counts[elements[0]]
        return (
            2 * (stats.chars - stats.link_chars)
            > body_stats.chars - body_stats.link_chars
        )

    return {
        element
        for element in markers_by_element
        if not (element in content_containers and is_exempt(element))
    }


def _get_boilerplate_markers(element: Element) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {element.tag}
    if attributes := element.attributes:
        markers |= _BOILERPLATE_ROLES & {attributes.get("role")}
        for (
            name
        ) in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            words = map(str.lower, _NAME_WORD.findall(name))
            type_words = itertools.takewhile(
                lambda word: word not in _STATE_WORDS, words
            )
            markers |= _BOILERPLATE_WORDS.intersection(type_words)
    return markers
