"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and few links. Each node gets a density score that reflects both, and the
container with the highest sum of child densities is the core of the article. The minimum density on the path
from the core to the body is the threshold that other parts of the page must meet to be included.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from areajoin.llm.batches import text_slices
from areajoin.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_TAG,
    Node,
    parse,
)
from areajoin.llm.frames import text_or_empty
from areajoin.llm.page_markup import (
    is_advert_label,
    is_appendix_heading,
    is_article,
    is_boilerplate,
    is_main,
    has_title_derived_id,
    is_ignored,
)
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_SLICE_BYTES = 2**20
# Density sum multiplier for containers that have the headline or are marked up as content.
_SEMANTIC_MARKUP_WEIGHT = 4
# Minimum density sum for an additional article part, as a fraction of the best container's.
_MIN_PART_RATIO = 0.25
# Link density above which a list or container is treated as a menu or advert.
_MENU_LINK_DENSITY = 0.6
# Maximum characters in a boilerplate heading or label, and in an advert identified only by its label.
_LONGEST_CAPTION, _LONGEST_ADVERT = 60, 300


def extract_main_text(
    pages: DataFrame, html_column: str = "html", output_column: str = "text"
) -> DataFrame:
    """Add each page's main text as ``output_column``, replacing any existing column with that name.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed. HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order; ``<br>`` also ends a block. There is no limit on page length or nesting depth. As in a browser,
    an unterminated tag or comment hides everything after it. A null or empty page produces an empty string. If
    containers tie, the first is chosen. Rows are processed independently, so duplicate rows produce duplicate results
    and no shuffle is needed.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in text_slices(batch, _SLICE_BYTES):
                yield pa.array(
                    [main_text(page) for page in batch[batch_slice].to_pylist()],
                    pa.string(),
                )

    return pages.withColumn(
        output_column, extract(make_valid_utf8(text_or_empty(html_column)))
    )


def main_text(html: str) -> str:
    page = _Page(parse(html))
    return "\n".join(line for part in page.article_parts() for line in page.lines(part))


@dataclass(slots=True)
class _Counts:
    """Statistics for a node's subtree, plus flags inherited from its ancestors."""

    chars: int = 0
    own_chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    paragraphs: int = 0
    own_paragraphs: int = 0
    headlines: int = 0
    mains: int = 0
    articles: int = 0
    first_text: Node | None = None
    density: float = 0.0
    density_sum: float = 0.0
    in_link: bool = False
    in_content: bool = False
    dropped: bool = False

    def add(self, child: "_Counts", node: Node) -> None:
        """Accumulate a child's counts. Children must be added in reverse document order."""
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.first_text = child.first_text or self.first_text
        if node.tag == TEXT_TAG:
            self.own_chars += child.chars
        else:
            self.tags += child.tags + 1
            self.links += child.links + _is_link(node)
            self.paragraphs += child.paragraphs + (node.tag == "p")
            self.own_paragraphs += node.tag in ("p", "br")
            self.headlines += child.headlines + (node.tag == "h1")
            self.mains += child.mains + is_main(node)
            self.articles += child.articles + (node.tag == "article")


class _Page:
    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        ignored = {node for node in nodes if is_ignored(node)}
        raw_counts = self._count(ignored)
        boilerplate = {
            node for node in nodes[1:] if _is_boilerplate_element(node, raw_counts)
        }
        boilerplate.update(
            _find_nested_comments(nodes, raw_counts),
            _find_appendices(nodes, raw_counts),
            _find_labelled_adverts(nodes, raw_counts),
        )
        self.counts = self._count(ignored | boilerplate)
        self.kept = [node for node in nodes if self.counts[node.index].chars]

        page_link_density = raw_counts[0].link_chars / max(raw_counts[0].chars, 1)
        for node in self.kept:
            stats = self.counts[node.index]
            stats.density = _composite_density(stats, page_link_density)
            if node.parent:
                self.counts[node.parent.index].density_sum += stats.density

    def _count(self, dropped: set[Node]) -> list[_Counts]:
        """Compute the counts for every node, excluding the dropped subtrees."""
        counts = [_Counts() for _ in self.nodes]
        for node in self.nodes[1:]:
            stats = counts[node.index]
            parent_stats = counts[node.parent.index]
            stats.dropped = parent_stats.dropped or node in dropped
            stats.in_link = parent_stats.in_link or _is_link(node)
            stats.in_content = parent_stats.in_content or (
                node.tag in CONTAINER_TAGS and (is_main(node) or is_article(node))
            )
        for node in reversed(self.nodes[1:]):
            stats = counts[node.index]
            if not stats.dropped:
                if node.tag == TEXT_TAG:
                    stats.chars = len(node.text.strip())
                    stats.link_chars = stats.chars * stats.in_link
                    stats.first_text = node if stats.chars else None
                counts[node.parent.index].add(stats, node)
        return counts

    def article_parts(self) -> Iterator[Node]:
        """Yield the subtrees that make up the article, in document order."""
        if not self.kept:
            return
        path = [max(self._contenders(), key=self._merit)]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self.counts[node.index].density for node in path)
        min_density_sum = _MIN_PART_RATIO * self.counts[path[0].index].density_sum
        # If semantic markup encloses the densest container, use it as the article boundary.
        articles = [node for node in path if is_article(node)]
        wrappers = [
            node
            for node in path
            if self.counts[node.index].chars == self.counts[path[0].index].chars
        ]
        core = (articles or wrappers)[-1]
        scope = (
            core
            if articles
            else next((node for node in path if is_main(node)), path[-1])
        )
        scope = scope if scope.holds(core) else core

        index = scope.index
        while index < scope.end:
            node, stats = self.nodes[index], self.counts[index]
            is_dense = (
                node.tag in CONTAINER_TAGS
                and stats.density >= threshold
                and not self._is_menu(node)
            )
            is_part = (
                is_dense
                and stats.density_sum >= min_density_sum
                and self._resembles(node, core)
            )
            if node is not core and node.holds(core):
                index += 1
            elif node is core or self._continues(node, core) or is_part:
                yield node
                index = node.end
            else:
                index = index + 1 if is_dense else node.end

    def lines(self, subtree: Node) -> Iterator[str]:
        """Return the text of each block in a subtree, skipping dropped nodes and menus detected by link density."""
        fragments: list[list[str]] = [[]]
        index, block = subtree.index, None
        while index < subtree.end:
            node = self.nodes[index]
            if node.tag in BLOCK_TAGS or (
                node.tag == TEXT_TAG and node.block is not block
            ):
                fragments.append([])
            if node.tag == TEXT_TAG:
                fragments[-1].append(node.text)
                block = node.block
            index = (
                node.end
                if self.counts[index].dropped
                or (node is not subtree and self._is_menu(node))
                else index + 1
            )
        return filter(None, (" ".join("".join(texts).split()) for texts in fragments))

    def _contenders(self) -> list[Node]:
        """Return candidate core containers. If exactly one article has a headline and prose, search only within it."""
        containers = [node for node in self.kept if node.tag in CONTAINER_TAGS]
        stories = [node for node in containers if _is_story(node, self.counts)]
        return (
            list(filter(stories[0].holds, containers))
            if len(stories) == 1
            else containers
        )

    def _merit(self, node: Node) -> float:
        stats = self.counts[node.index]
        has_content_markup = stats.in_content or (
            stats.headlines and stats.own_paragraphs and node.parent
        )
        return stats.density_sum * (
            _SEMANTIC_MARKUP_WEIGHT if has_content_markup else 1
        )

    def _resembles(self, node: Node, core: Node) -> bool:
        """Check whether a container has the same signature as the core.

        Without a class or id, it must also have multiple paragraphs, and the core must not contain a headline.
        """
        if _node_signature(node) != _node_signature(core):
            return False
        has_class_or_id = any(_node_signature(node)[1:])
        return has_class_or_id or (
            self.counts[node.index].own_paragraphs > 1
            and not self.counts[core.index].headlines
        )

    def _continues(self, node: Node, core: Node) -> bool:
        """Check whether a block belongs with the core regardless of its length.

        This covers matching sibling sections, and headings or prose around a core that has no headline.
        """
        if node.parent is core.parent and node.tag == "section":
            return _node_signature(node) == _node_signature(core) and not self._is_menu(
                node
            )
        if (
            node.tag not in PROSE_TAGS
            or self.counts[core.index].headlines
            or self._is_menu(node)
        ):
            return False
        is_sibling = node.parent is core.parent is not self.nodes[0]
        if node.tag in HEADING_TAGS:
            return node.index < core.index and (
                is_sibling or (node.tag == "h1" and node.parent.holds(core))
            )
        return is_sibling

    def _is_menu(self, node: Node) -> bool:
        stats = self.counts[node.index]
        is_candidate = node.tag == "div" or (
            stats.links > 1 and (node.tag in CONTAINER_TAGS or node.tag in ("ul", "ol"))
        )
        return (
            is_candidate
            and not stats.headlines
            and stats.link_chars > _MENU_LINK_DENSITY * stats.chars
        )


def _composite_density(stats: _Counts, page_link_density: float) -> float:
    """Compute characters per tag, scaled by a log term that decreases with link density. Zero divisors become 1."""
    tags = max(stats.tags, 1)
    link_chars = max(stats.link_chars, 1)
    link_penalty = (
        stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
        + page_link_density * stats.chars
    )
    text_to_link_ratio = stats.chars / link_chars * tags / max(stats.links, 1)
    return (
        stats.chars
        / tags
        * math.log(text_to_link_ratio, math.log(link_penalty + math.e))
    )


def _is_boilerplate_element(node: Node, counts: list[_Counts]) -> bool:
    """Check whether an element is marked up as boilerplate and is neither an article section nor an article wrapper."""
    stats = counts[node.index]
    if node.tag == TEXT_TAG or stats.dropped or stats.mains or is_main(node):
        return False
    if node.tag == "section" and stats.in_content and stats.first_text:
        title = stats.first_text
        if title.block.tag in HEADING_TAGS and has_title_derived_id(
            node, title.text[:_LONGEST_CAPTION]
        ):
            return False
    return is_boilerplate(
        node, stats.in_content, _is_in_sentence(node, counts)
    ) and not _wraps_article(node, counts)


def _is_in_sentence(node: Node, counts: list[_Counts]) -> bool:
    return (
        node.tag not in BLOCK_TAGS
        and node.block.tag in PROSE_TAGS
        and counts[node.parent.index].own_chars > 0
    )


def _wraps_article(node: Node, counts: list[_Counts]) -> bool:
    stats, page_stats = counts[node.index], counts[0]
    has_most_text = 2 * stats.chars > page_stats.chars
    if stats.headlines and stats.paragraphs and node.tag != "header":
        return has_most_text or (
            is_article(node) and stats.headlines == page_stats.headlines
        )
    has_sole_article = (
        stats.articles == 1
        and stats.paragraphs == page_stats.paragraphs
        and not page_stats.headlines
    )
    return stats.paragraphs > 1 and (
        stats.chars == page_stats.chars or (has_most_text and has_sole_article)
    )


def _is_story(node: Node, counts: list[_Counts]) -> bool:
    return bool(
        counts[node.index].headlines
        and counts[node.index].paragraphs
        and is_article(node)
    )


def _find_nested_comments(nodes: list[Node], counts: list[_Counts]) -> Iterator[Node]:
    """Yield nested articles that follow the outer article's paragraphs, the HTML convention for reader comments."""
    story, headline, n_paragraphs = None, None, 0
    for node in nodes:
        if story and story.holds(node):
            n_paragraphs += (
                node.tag == "p"
                and node.parent.tag != "header"
                and node.index > headline.index
            )
            if (
                node.tag == "article"
                and n_paragraphs > 1
                and not counts[node.index].headlines
            ):
                yield node
        elif _is_story(node, counts):
            story, n_paragraphs = node, 0
            headline = next(
                descendant
                for descendant in nodes[node.index : node.end]
                if descendant.tag == "h1"
            )


def _find_appendices(nodes: list[Node], counts: list[_Counts]) -> Iterator[Node]:
    """Yield headings such as "Comments" that follow a paragraph, plus their siblings up to the end of the section."""
    index = next(
        (node.end for node in nodes if node.tag == "p" and counts[node.index].chars),
        len(nodes),
    )
    while index < len(nodes):
        heading, stats = nodes[index], counts[index]
        if (
            heading.tag not in HEADING_TAGS
            or heading.tag == "h1"
            or not 0 < stats.chars <= _LONGEST_CAPTION
        ):
            index += 1
            continue
        index = heading.end
        if not stats.link_chars and is_appendix_heading(
            "".join(node.text for node in nodes[heading.index : index])
        ):
            yield (wrapper := _outermost_wrapper(heading, counts))
            index = wrapper.end
            while index < wrapper.parent.end and not _ends_appendix(
                nodes[index], heading, counts
            ):
                yield nodes[index]
                index = nodes[index].end


def _ends_appendix(node: Node, heading: Node, counts: list[_Counts]) -> bool:
    """Check whether a node ends the appendix with main content or a heading of the same or higher level.

    A bare paragraph alongside the article's own also ends it, because the heading introduced a mid-article callout.
    """
    stats = counts[node.index]
    parent_stats = counts[node.parent.index]
    first_block_tag = stats.first_text.block.tag if stats.first_text else None
    resumes_article = node.tag == "p" and not heading.holds(parent_stats.first_text)
    has_content = stats.headlines or stats.mains or is_main(node)
    return bool(
        has_content
        or resumes_article
        or (first_block_tag in HEADING_TAGS and first_block_tag <= heading.tag)
    )


def _find_labelled_adverts(nodes: list[Node], counts: list[_Counts]) -> Iterator[Node]:
    """Yield standalone labels such as "Advertisement", or the small containers that start with them."""
    for node in nodes:
        if (
            node.tag == TEXT_TAG
            and 0 < counts[node.index].chars <= _LONGEST_CAPTION
            and is_advert_label(node.text)
        ):
            label = _outermost_wrapper(node, counts)
            parent_stats = counts[label.parent.index]
            if (
                label.parent.tag in CONTAINER_TAGS
                and not parent_stats.own_chars
                and node.block.tag != "h1"
            ):
                is_small = parent_stats.paragraphs <= 2 and parent_stats.chars <= min(
                    _LONGEST_ADVERT, counts[0].chars / 2
                )
                yield (
                    label.parent
                    if parent_stats.first_text is node
                    and is_small
                    and not parent_stats.headlines
                    else label
                )


def _outermost_wrapper(node: Node, counts: list[_Counts]) -> Node:
    """Return the outermost ancestor below the body that contains no other text, or the node itself."""
    while (
        node.parent.parent
        and counts[node.parent.index].chars == counts[node.index].chars
    ):
        node = node.parent
    return node


def _is_link(node: Node) -> bool:
    return node.tag == "a" and "href" in node.attributes


def _node_signature(node: Node) -> tuple[str | None, ...]:
    attributes = node.attributes or {}
    return (
        node.tag,
        attributes.get("class"),
        None if node.tag == "section" else attributes.get("id"),
    )
