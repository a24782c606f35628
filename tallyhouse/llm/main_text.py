"""Extract the main content of a web page by composite text density (Sun et al., SIGIR 2011).

Content has many characters per tag and little link text. Each node is scored by this density, and
the node with the highest sum of child densities is the article's core. The minimum density on its
path to the body is the threshold for other nodes: siblings along that path are included if they
meet it, and link lists inside the article are removed if they do not. Because surrounding
boilerplate can outscore a short article, the search for the core is limited to the title's area.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tallyhouse.llm.batches import values_of
from tallyhouse.llm.dom import BLOCK_TAGS, HEADING_TAGS, Node, parse
from tallyhouse.llm.frames import sanitize_text

# Block tags that appear within body text and never contain a whole article.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody th thead tr ul".split()
)
_CONTAINER_TAGS = BLOCK_TAGS - _PROSE_TAGS
# Minimum fraction of the core's density sum for a similar container to be part of the article.
_CONTINUATION_SHARE = 0.1
# Minimum fraction of the page's non-link text that the title's container must hold.
_TITLED_SHARE = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text``, the main content of the full ``html``, and its length ``n_chars``.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is repaired
    much as in a browser. Rows are processed independently, without a shuffle.
    """

    @arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, values_of(html_batch)), pa.string())

    extracted = pages.withColumn("text", main_text_udf(sanitize_text("html")))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    body = parse(html)
    nodes = body.subtree()
    stats_by_node = _compute_node_stats(nodes)
    title_container = _find_title_container(nodes, stats_by_node)
    search_root, *descendants = (title_container or body).subtree()
    containers = [
        search_root,
        *(node for node in descendants if node.tag in _CONTAINER_TAGS),
    ]
    core = max(containers, key=lambda node: stats_by_node[node].density_sum)
    threshold = min(stats_by_node[node].density for node in core.path())

    menus = {node for node in nodes if _is_menu(node, stats_by_node[node], threshold)}
    article_nodes = _select_article_nodes(
        core, title_container, stats_by_node, threshold
    )
    return " ".join(
        "".join(_texts(body, article_nodes, menus - set(core.path()))).split()
    )


@dataclass
class _NodeStats:
    """Counts over a node's subtree and the text densities derived from them."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _compute_node_stats(nodes: list[Node]) -> dict[Node, _NodeStats]:
    """Compute statistics for every node of a page. Parents must precede their children."""
    stats_by_node = defaultdict(_NodeStats)
    direct_text_stats = {}
    for node in reversed(nodes):
        stats = stats_by_node[node]
        parent_stats = stats_by_node[node.parent]
        texts = (item for item in node.content if isinstance(item, str))
        direct_text_stats[node] = _NodeStats(
            chars=sum(len(" ".join(text.split())) for text in texts)
        )
        stats.chars += direct_text_stats[node].chars
        if node.tag == "a" and "href" in node.attributes:
            stats.link_chars, stats.links = stats.chars, stats.links + 1
        parent_stats.chars += stats.chars
        parent_stats.tags += stats.tags + 1
        parent_stats.link_chars += stats.link_chars
        parent_stats.links += stats.links

    body_stats = stats_by_node[nodes[0]]
    link_ratio = body_stats.link_chars / max(body_stats.chars, 1)
    for node in nodes:
        stats = stats_by_node[node]
        stats.density = _composite_density(stats, link_ratio)
        # Treat text directly inside a node as an additional child.
        stats.density_sum += _composite_density(direct_text_stats[node], link_ratio)
        stats_by_node[node.parent].density_sum += stats.density
    return stats_by_node


def _composite_density(stats: _NodeStats, link_ratio: float) -> float:
    """Return characters per tag, penalized for links. Zero counts become 1, as in the paper."""
    chars = stats.chars
    if not chars:
        return 0.0
    tags, link_chars, links = (
        max(n, 1) for n in (stats.tags, stats.link_chars, stats.links)
    )
    link_penalty = chars / max(chars - stats.link_chars, 1) * link_chars
    base = math.log(link_penalty + link_ratio * chars + math.e)
    return chars / tags * math.log(max(chars / link_chars * tags / links, 1), base)


def _find_title_container(
    nodes: list[Node], stats_by_node: dict[Node, _NodeStats]
) -> Node | None:
    """Find the closest non-body ancestor of the page's only title with enough non-link text."""

    def count_non_link_chars(node: Node) -> int:
        return stats_by_node[node].chars - stats_by_node[node].link_chars

    titles = [node for node in nodes if node.tag == "h1" and count_non_link_chars(node)]
    if len(titles) != 1:
        return None
    title, *ancestors, body = titles[0].path()
    min_chars = count_non_link_chars(title) + _TITLED_SHARE * count_non_link_chars(body)
    return next(
        (
            node
            for node in ancestors
            if count_non_link_chars(node) >= min_chars and not _is_heading(node)
        ),
        None,
    )


def _select_article_nodes(
    core: Node,
    title_container: Node | None,
    stats_by_node: dict[Node, _NodeStats],
    threshold: float,
) -> set[Node]:
    """Select the article's subtrees: the core and qualifying siblings on its path to the body."""
    path = list(core.path())
    if article_element := next((node for node in path if node.tag == "article"), None):
        return {article_element}

    article_nodes = {core}
    min_density_sum = _CONTINUATION_SHARE * stats_by_node[core].density_sum
    title_level = path.index(title_container) if title_container in path else 0
    for level, path_node in enumerate(path[:-1]):
        for sibling in path_node.parent.children:
            stats = stats_by_node[sibling]
            is_prose = sibling.tag in _PROSE_TAGS
            if level < title_level:
                is_content = (
                    is_prose
                    or _is_heading(sibling)
                    or _are_similar_containers(sibling, path_node)
                )
            elif _is_heading(sibling):
                # Headings are short, so select them by position rather than density.
                is_content = level < 2 and not stats.links and not title_container
            elif is_prose:
                is_content = (
                    level == 0
                    and len(path) > 2
                    and not title_container
                    and stats.density >= threshold
                )
            else:
                is_dense = (
                    stats.density >= threshold and stats.density_sum >= min_density_sum
                )
                is_content = is_dense and _are_similar_containers(sibling, path_node)
            if is_content and sibling is not path_node:
                article_nodes.add(sibling)
    return article_nodes


def _is_heading(node: Node) -> bool:
    """Return whether a node is a heading or a header that wraps one."""
    is_header = node.tag in ("header", "hgroup") or "head" in (
        node.attributes.get("class") or ""
    )
    return (
        is_header
        or node.tag in HEADING_TAGS
        or [child.tag for child in node.children] == ["h1"]
    )


def _are_similar_containers(node: Node, other: Node) -> bool:
    """Return whether two containers appear to be parts of the same article.

    Their tag and class must match. Unless they are sections, neither may have an id, and ``node``
    must have a class or a prose child.
    """
    node_class = node.attributes.get("class")
    if node.tag != other.tag or node_class != other.attributes.get("class"):
        return False
    neither_has_id = "id" not in node.attributes and "id" not in other.attributes
    has_prose = any(child.tag in _PROSE_TAGS for child in node.children)
    return node.tag == "section" or (neither_has_id and (bool(node_class) or has_prose))


def _is_menu(node: Node, stats: _NodeStats, threshold: float) -> bool:
    """Return whether a node is a low-density block consisting mostly of links.

    A list item or table cell with a single link still counts as content.
    """
    if (
        not stats.links
        or node.tag not in BLOCK_TAGS
        or node.tag == "p"
        or _is_heading(node)
    ):
        return False
    min_links = 2 if node.tag in _PROSE_TAGS or node.tag == "td" else 1
    is_mostly_links = (
        stats.links >= min_links and 3 * stats.link_chars > 2 * stats.chars
    )
    return is_mostly_links and stats.density < threshold


def _texts(body: Node, article_nodes: set[Node], menus: set[Node]) -> Iterator[str]:
    """Yield the text in ``article_nodes`` in document order, with spaces at block boundaries."""
    stack: list[tuple[Node | str, bool]] = [(body, False)]
    while stack:
        item, in_article = stack.pop()
        if isinstance(item, str):
            yield item if in_article else " "
            continue
        separator = [" "] if item.tag in BLOCK_TAGS or item.tag == "br" else []
        content = [] if item in menus else item.content
        in_article = in_article or item in article_nodes
        stack.extend(
            (child, in_article) for child in reversed(separator + content + separator)
        )
