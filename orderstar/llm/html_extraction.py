"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). A node's
density is its characters per tag, penalized by the proportion of link text and link tags. Articles
have many dense children, so the node with the highest sum of child densities is selected. The
minimum density on its path to the body is the threshold for including other regions.

Density alone cannot distinguish a long comment or notice from an article. Elements whose markup
identifies them as boilerplate therefore count towards page totals, but are excluded from density
sums and from the output.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.batches import map_texts

# Unclosed markup extends to the end of the page, as in browsers, so no match is attempted twice.
# By contrast, ``html.parser`` takes minutes on some malformed 100 KB pages.
TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<raw>script|style|textarea|title)(?=[\s/>]){TAG_BODY_PATTERN}(?<!/)>
              .*?(?:</(?P=raw)\b[^>]*>?|\Z)
            | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{TAG_BODY_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
SELF_CLOSING_SUFFIXES = {"/", " /", "\n/", '"/', "'/"}
# Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "article body center div main section td".split()
)
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol"
    " p pre summary table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to (elements it implicitly closes, ancestors that limit the search for them).
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
# Attributes that name an element, and the keywords in them that indicate boilerplate.
NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
COMMENT_NAMES = set(
    "comment comments commentlist discussion disqus replies reply respond".split()
)
BOILERPLATE_NAMES = COMMENT_NAMES.union(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs"
    " complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)
# Keywords that mark a header as part of the article, as in "entry-header".
ARTICLE_NAMES = set("article entry post story".split())
# Classes such as "has-sidebar" or "tag-social" describe an element's context, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]*"
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments|replies)(?: \(\d+\))?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Fraction of the highest density sum that another region needs to count as part of the article.
CONTINUATION_SHARE = 0.5


@dataclass(slots=True, eq=False)
class Node:
    tag: str
    parent: "Node | None" = None
    names: frozenset[str] = frozenset()
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    content: list["Node | str"] = field(default_factory=list)
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    has_article: bool = False
    has_headline: bool = False
    furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    def children(self) -> list["Node"]:
        return [
            item
            for item in self.content
            if isinstance(item, Node) and not item.furniture
        ]

    def path_to_body(self) -> Iterator["Node"]:
        node = self
        while node:
            yield node
            node = node.parent


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the article from each ``page_id, url, html`` row, returning ``page_id, url, text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and textless pages produce an empty string. Malformed markup is
    repaired in linear time, at any length or nesting depth. Regions tied on density are all kept.
    Rows are processed independently, regardless of their ids, and without a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_main_text(html) for html in html_batch.to_pylist()]]

    raw_pages = pages.select("page_id", "url", F.col("html").alias("text"))
    return map_texts(raw_pages, extract_batch, "article string").withColumnRenamed(
        "article", "text"
    )


def extract_main_text(html: str) -> str:
    nodes = _TreeBuilder().build(html)
    _accumulate_subtree_counts(nodes)
    _compute_densities(nodes)
    return _render_text(*_select_content_regions(nodes[0]))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links.

    Zero denominators are replaced with 1.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    return (
        chars
        / tags
        * log(chars / max(link_chars, 1) * tags / max(links, 1), log(link_penalty + e))
    )


class _TreeBuilder:
    """Parses a page into its visible elements, listed in pre-order starting with the body."""

    def __init__(self):
        self.nodes = [Node("body")]
        self.open = self.nodes[:]
        self.open_depths: dict[str, list[int]] = defaultdict(list)

    def build(self, html: str) -> list[Node]:
        html, offset = (
            DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")),
            0,
        )
        for markup in MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if not markup["slash"]:
                self._start(tag, markup["attributes"])
            if markup["slash"] or markup["attributes"][-2:] in SELF_CLOSING_SUFFIXES:
                self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        self._add_text(html[offset:])
        return self.nodes

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end({"p"}, NON_CONTENT_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        parent = self.open[-1]
        attrs = {
            name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        node = Node(tag, parent, unseen=parent.unseen or tag in NON_CONTENT_TAGS)
        node.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        node.in_article = parent.in_article or tag == "article"
        if attrs:
            labels = MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(attrs.get(n, "") for n in NAMING_ATTRIBUTES)
            )
            node.names = frozenset(
                word.lower() for word in NAME_WORD_PATTERN.findall(labels)
            )
            node.unseen |= "hidden" in attrs or bool(
                HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
        if not node.unseen:
            parent.content.append(node)
            self.nodes.append(node)
        if tag not in VOID_TAGS:
            self.open_depths[tag].append(len(self.open))
            self.open.append(node)

    def _add_text(self, escaped_text: str) -> None:
        if escaped_text and not (node := self.open[-1]).unseen:
            text = unescape(escaped_text)
            node.content.append(text)
            node.own_chars += len(text.strip())

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            while len(self.open) > depth:
                self.open_depths[self.open.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for tag in tags if (depths := self.open_depths.get(tag))],
            default=0,
        )


def _accumulate_subtree_counts(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts for every subtree."""
    for node in reversed(nodes):
        node.chars += node.own_chars
        node.link_chars += node.own_chars * node.in_link
        node.has_article |= node.tag in ("article", "main")
        node.has_headline |= node.tag == "h1"
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.links += node.links + (node.in_link and node.tag == "a")
            parent.has_article |= node.has_article
            parent.has_headline |= node.has_headline


def _compute_densities(nodes: list[Node]) -> None:
    """Set each node's density and density sum. A node's direct text counts as an extra child."""
    body = nodes[0]
    link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in nodes:
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, link_ratio
        )
        if not node.in_link:
            node.density_sum += composite_density(node.own_chars, 1, 0, 0, link_ratio)
        node.furniture = _is_boilerplate(node, body)
        if node.parent and not node.furniture:
            node.parent.density_sum += node.density


def _is_boilerplate(node: Node, body: Node) -> bool:
    markers = (node.names & BOILERPLATE_NAMES) | ({node.tag} & BOILERPLATE_TAGS)
    if node.in_article or node.names & ARTICLE_NAMES:
        markers -= {"header"}
    if _has_comments_heading(node):
        markers |= {"comments"}
    if (
        not markers
        or node.tag in ("main", "h1")
        or (node.tag == "article" and node.has_headline)
    ):
        return False
    if node.tag not in BLOCK_TAGS and node.parent.tag not in CONTAINER_TAGS:
        return False
    if node.tag in BOILERPLATE_TAGS - {"form"}:
        return True
    # A form or a "sidebar-layout" class may wrap the whole page, including the article.
    non_link_chars = node.chars - node.link_chars
    page_non_link_chars = body.chars - body.link_chars
    wraps_page = node.chars == body.chars or (
        node.tag == "form" and non_link_chars == page_non_link_chars
    )
    contains_article = node.has_headline or (
        node.has_article and not markers & COMMENT_NAMES
    )
    return not (
        2 * non_link_chars > page_non_link_chars and (contains_article or wraps_page)
    )


def _has_comments_heading(node: Node) -> bool:
    """Return whether a section starts with a heading such as "12 comments"."""
    if node.tag not in ("div", "section") or node.own_chars:
        return False
    first_child = next((item for item in node.content if isinstance(item, Node)), node)
    if first_child.tag not in HEADING_TAGS - {"h1"}:
        return False
    title = "".join(item for item in first_child.content if isinstance(item, str))
    return bool(COMMENTS_HEADING_PATTERN.fullmatch(" ".join(title.split())))


def _select_content_regions(body: Node) -> tuple[list[Node], float]:
    """Return the article's regions in document order, and the density threshold."""
    content_nodes = [body]
    for node in content_nodes:
        content_nodes.extend(node.children())
    best_in_subtree = {}
    for node in reversed(content_nodes):
        candidates = [*(best_in_subtree[child] for child in node.children()), node]
        best_in_subtree[node] = max(
            candidates, key=lambda candidate: candidate.density_sum
        )

    best = best_in_subtree[body]
    threshold = min(node.density for node in best.path_to_body())
    main = _find_enclosing_region(best)
    if main.tag == "article":
        return [main], threshold

    ancestors = set(main.path_to_body())
    regions = []
    stack = [body]
    while stack:
        node = stack.pop()
        is_matching_sibling = (
            node.parent is main.parent and node.names and node.names == main.names
        )
        is_large = (
            best_in_subtree[node].density_sum >= CONTINUATION_SHARE * best.density_sum
        )
        is_title = node.tag == "h1" or (
            node.has_headline and node.names & ARTICLE_NAMES
        )
        if node is main or (is_title and node.parent is main.parent and not node.links):
            regions.append(node)
        elif node in ancestors:
            stack.extend(reversed(node.children()))
        elif is_matching_sibling or (is_large and node.density >= threshold):
            regions.append(node)
    return regions, threshold


def _find_enclosing_region(node: Node) -> Node:
    """Return the enclosing article, or else the nearest container, never a lone paragraph."""
    region_tags = {"article"} if node.in_article else CONTAINER_TAGS
    return next(
        ancestor for ancestor in node.path_to_body() if ancestor.tag in region_tags
    )


def _render_text(regions: list[Node], threshold: float) -> str:
    """Render the regions as text blocks, skipping boilerplate and low-density link lists."""
    blocks, stack = [[]], regions[::-1]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        else:
            is_block = item.tag in BLOCK_TAGS or item.tag == "br"
            is_menu = (
                item.links > 1
                and 3 * item.link_chars > 2 * item.chars
                and item.tag != "p"
            )
            if is_block:
                blocks.append([])
                stack.append(None)
            if not item.furniture and not (
                is_block and is_menu and item.density <= threshold
            ):
                stack.extend(reversed(item.content))
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
