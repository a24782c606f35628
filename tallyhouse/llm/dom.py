"""A lenient HTML parser that builds a DOM tree and strips hidden content and boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search.
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(_CELLS, (_CELLS, {"table"})),
    **dict.fromkeys(_TERMS, (_TERMS, {"dl"})),
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright discussion disqus foot footer "
    "gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_COMMENTS_HEADING = re.compile(
    r"[\d\s]*(reader )?(comments?|replies|responses)[\d\s():]*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Node:
    """An HTML element with its text and child elements in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Node | None"
    content: list["Node | str"] = field(default_factory=list)

    @property
    def children(self) -> list["Node"]:
        """The child elements."""
        return [item for item in self.content if not isinstance(item, str)]

    def subtree(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order.

        The traversal is iterative because deeply nested pages can exceed the recursion limit.
        """
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children)
        return nodes

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse(html: str) -> Node:
    """Parse a page and return its body with hidden and boilerplate elements emptied."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but some versions of HTMLParser raise on them.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    _clear_boilerplate(builder.body)
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body = self.current = Node("body", {}, None)
        self.n_open = Counter()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end({"p"}, shields=BLOCK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        node = Node(tag, dict(attributes), self.current)
        self.current.content.append(node)
        if tag not in _VOID_TAGS:
            self.current = node
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self.n_open[tag]:
            self.handle_starttag("br", [])
        self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_data(self, data: str) -> None:
        self.current.content.append(data)

    def _end(self, tags: set[str], shields: set[str] = frozenset()) -> None:
        """Close the nearest open element matching ``tags``, along with its open descendants.

        Nothing is closed if a scope boundary in ``shields`` is reached first.
        """
        if not any(self.n_open[tag] for tag in tags):
            return
        tags_to_close = []
        for node in self.current.path():
            tags_to_close.append(node.tag)
            if node.tag in tags:
                self.current = node.parent
                self.n_open.subtract(tags_to_close)
                return
            if node.tag in shields:
                return


def _clear_boilerplate(body: Node) -> None:
    """Empty hidden and boilerplate elements, keeping the nodes to preserve block boundaries."""
    nodes = body.subtree()
    n_chars = Counter()
    main_containers = set()
    article_nodes = set()
    for node in reversed(nodes):
        if _is_hidden(node):
            node.content = []
            continue
        n_chars[node] += sum(
            len(item.strip()) for item in node.content if isinstance(item, str)
        )
        n_chars[node.parent] += n_chars[node]
        if node.tag in ("h1", "main") or node in main_containers:
            main_containers.update((node, node.parent))

    for node in nodes:
        if node.tag in ("article", "main") or node.parent in article_nodes:
            article_nodes.add(node)
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        words = (
            set()
            if node.parent and node.parent.tag in ("code", "pre")
            else _get_class_and_id_words(node)
        )
        is_page_header = (node.tag == "header" or "header" in words) and not (
            node in article_nodes or words & {"article", "entry", "post"}
        )
        is_likely_boilerplate = (
            node.tag == "form" or is_page_header or words & _BOILERPLATE_WORDS
        )
        is_likely_boilerplate = is_likely_boilerplate or (
            node is not body and _starts_with_comments_heading(node)
        )
        # Some pages wrap everything, article included, in a form or a "sidebar-layout".
        is_wrapper = node in main_containers and 2 * n_chars[node] > n_chars[body]
        is_explicit_boilerplate = (
            node.tag in _BOILERPLATE_TAGS
            or node.attributes.get("role") in _BOILERPLATE_ROLES
        )
        if is_explicit_boilerplate or (
            is_likely_boilerplate and (node.tag == "header" or not is_wrapper)
        ):
            node.content = []


def _is_hidden(node: Node) -> bool:
    attributes = node.attributes
    return (
        node.tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _starts_with_comments_heading(node: Node) -> bool:
    first = next(
        (item for item in node.content if not isinstance(item, str) or item.strip()), ""
    )
    if isinstance(first, str) or first.tag not in HEADING_TAGS - {"h1"}:
        return False
    heading = "".join(item for item in first.content if isinstance(item, str))
    return bool(_COMMENTS_HEADING.fullmatch(heading.lower()))


def _get_class_and_id_words(node: Node) -> set[str]:
    """Return the words in an element's classes and id.

    Heading ids are skipped because they only repeat the heading text.
    """
    names = (node.attributes.get("class") or "").split()
    if node.tag not in HEADING_TAGS:
        names += (node.attributes.get("id") or "").split()
    words = set()
    for name in names:
        parts = {
            part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        }
        # Skip generated names such as "x3ad9f", where the letters between digits are not words.
        if not parts & _MODIFIER_WORDS and not re.search(r"\d[A-Za-z]", name):
            words |= parts
    return words
