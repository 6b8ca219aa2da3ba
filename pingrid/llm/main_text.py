"""Main content extraction from web pages by composite text density (Sun et al., SIGIR 2011).

An element's density is its characters per tag, discounted by the share of characters and tags that
belong to links. The article is the element with the highest sum of child densities. The minimum
density on the path from that element to the body is the threshold for including further content.
Boilerplate counts as link text and is never extracted. It is identified by markup (menus, adverts
and similar), or by a structure or caption typical of menus and reader comments.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import dropwhile, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from pingrid.llm.batches import make_text_udf
from pingrid.llm.markup import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
)

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)

# Captions of comment and related-content sections in English, German, French and Spanish. They must
# match in full, apart from a leading or trailing count.
BOILERPLATE_CAPTIONS = frozenset(
    "comment, comments, reader comments, replies, responses, leave a comment, leave a reply, "
    "join the discussion, related articles, related posts, related stories, you may also like, "
    "most read, kommentar, kommentare, leserkommentare, ähnliche artikel, commentaire, "
    "commentaires, articles similaires, à lire aussi, comentario, comentarios, "
    "artículos relacionados".split(", ")
)
_CAPTION_STRIP_CHARS = " 0123456789():"

# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|tag|category)[-_]\S*")
_WORD = re.compile(r"(?<![a-z0-9])[a-z]++(?=[0-9]*+(?![a-z]))")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Minimum link count and link text ratio for an element to count as a menu, regardless of its
# markup. For a ``div``, one link is enough.
_MENU_LINKS, _MENU_SHARE = 3, 0.8

# Maximum byline length. A byline also contains a link, a ``time``, a date or text like "Ann wrote".
_MAX_BYLINE_CHARS = 80
_BYLINE_PATTERN = re.compile(
    r"\d[-/.]\d\d?[-/.]\d|\d:\d\d|\b\d\d?,? (?:\w+\.? )?\d{4}\b|\b(?:ago|says|wrote)\W*$"
)
_BARE_NAME = re.compile(r"@?[\w'.-]++(?: [\w'.-]++){0,2}:?")

_WRAPPER_TAGS = ("article", "div", "li", "section")

# An unrelated element is included if its density sum reaches this fraction of the article's.
_RUNNER_UP_RATIO = 0.5


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that decreases with link density.

    Divisors are clamped to at least 1. So is the expected link text in the logarithm's base;
    otherwise the density would be undefined for a page without links.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    expected_link_chars = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    inverse_link_density = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return (
        chars
        / tags
        * math.log(inverse_link_density, math.log(max(expected_link_chars, 1) + math.e))
    )


@dataclass(slots=True, eq=False)
class _Node:
    """An element with state inherited from its ancestors and totals aggregated over its subtree."""

    tag: str
    style: str
    parent: "_Node | None"
    article: "_Node | None" = None
    in_link: bool = False
    in_code: bool = False
    is_furniture: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    paragraphs: int = 0
    has_title: bool = False
    has_main: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


def _has_boilerplate_markup(element: Element, parent: _Node) -> bool:
    """Return whether the markup indicates boilerplate. An article's own header is exempt."""
    tag, attrs = element.tag, element.attributes
    markers = {tag} & BOILERPLATE_TAGS
    if attrs:
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
            return True
        attr_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        tokens = _WORD.findall(_MODIFIER_CLASS.sub("", attr_text))
        words = {*tokens, *map("".join, pairwise(tokens))}
        if tag not in HEADING_TAGS and not parent.in_code:
            markers |= words & BOILERPLATE_WORDS
        if words & {"article", "entry", "post"}:
            markers -= {"header"}
    return bool(markers - {"header"} if parent.article else markers)


def _build_nodes(page: Page) -> list[_Node]:
    """Build one node per element. Tag counts exclude inline formatting tags such as ``b``."""
    nodes = [_Node("body", "", None)]
    for element in page.elements[1:]:
        tag, parent = element.tag, nodes[element.parent]
        node = _Node(tag, element.attributes.get("class", ""), parent)
        node.article = node if tag == "article" else parent.article
        node.in_link = parent.in_link or (tag == "a" and "href" in element.attributes)
        node.in_code = parent.in_code or tag in ("code", "pre")
        node.is_furniture = _has_boilerplate_markup(element, parent)
        nodes.append(node)
    for run in page.runs:
        nodes[run.element].own_chars += len(run.text.strip())
    for node in reversed(nodes):
        node.chars += node.own_chars
        node.link_chars += node.own_chars * node.in_link
        node.has_title |= node.tag == "h1"
        node.has_main |= node.tag == "main"
        if parent := node.parent:
            is_link = node.in_link and node.tag == "a"
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (is_link or node.tag in BLOCK_TAGS)
            parent.link_tags += node.link_tags + is_link
            parent.paragraphs += node.paragraphs + (node.tag == "p")
            parent.has_title |= node.has_title
            parent.has_main |= node.has_main
    return nodes


class _LeadingBlock(NamedTuple):
    """Whether a node's first text block is a byline, a possible name or a boilerplate caption."""

    is_byline: bool
    is_name: bool
    is_caption: bool


def _classify_leading_blocks(
    page: Page, nodes: list[_Node]
) -> dict[_Node, _LeadingBlock]:
    """Classify the first text block of each node that contains text."""
    leading_blocks = {}
    for _, block in groupby(
        (run for run in page.runs if run.text.strip()), attrgetter("block")
    ):
        run_nodes, texts = zip(*((nodes[run.element], run.text) for run in block))
        node, line = run_nodes[0], " ".join(" ".join(texts).split())
        is_heading = any(n and n.tag in ("h1", "h2", "h3") for n in (node, node.parent))
        is_label = len(line) <= _MAX_BYLINE_CHARS and not is_heading
        has_link_or_time = any(n.in_link or n.tag == "time" for n in run_nodes)
        leading_block = _LeadingBlock(
            is_label and (has_link_or_time or bool(_BYLINE_PATTERN.search(line))),
            is_label
            and node.tag not in HEADING_TAGS
            and bool(_BARE_NAME.fullmatch(line)),
            line.strip(_CAPTION_STRIP_CHARS).lower() in BOILERPLATE_CAPTIONS,
        )
        while node and node not in leading_blocks:
            leading_blocks[node], node = leading_block, node.parent
    return leading_blocks


def _find_comment_threads(page: Page, nodes: list[_Node]) -> set[_Node]:
    """Find containers with a boilerplate caption, and similar siblings that all start with a byline.

    If the siblings' parent adds no more than a caption, the parent is returned instead and bare
    names also count as bylines. Matches must come after the container of the first paragraph below
    the title. Entries inside that container are article content, as in a diary or an interview.
    """
    content_nodes = (node for node in nodes if node.chars and not node.is_furniture)
    below_title = dropwhile(lambda node: node.tag != "h1", content_nodes)
    lead = next((node for node in below_title if node.tag == "p"), None)
    if not lead:
        return set()
    article_nodes = {lead.article or lead.parent} - {nodes[0]}
    sibling_groups = defaultdict(list)
    for node in nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
    for node in below_title:
        if node.tags and node not in article_nodes and node.tag in _WRAPPER_TAGS:
            sibling_groups[node.parent, node.tag, node.style].append(node)
    # The lead paragraph may itself be in the first of a series of entries, so exclude that group.
    while lead := lead.parent:
        if not lead.has_title:
            sibling_groups.pop((lead.parent, lead.tag, lead.style), None)
    leading_blocks = _classify_leading_blocks(page, nodes) if sibling_groups else {}
    comments = set()
    for (thread, tag, _), siblings in sibling_groups.items():
        comments.update(
            sibling for sibling in siblings if leading_blocks[sibling].is_caption
        )
        remaining_chars = thread.chars - sum(sibling.chars for sibling in siblings)
        is_standalone = remaining_chars <= _MAX_BYLINE_CHARS and not thread.has_title
        allow_names = is_standalone and tag != "section"
        blocks = (leading_blocks[sibling] for sibling in siblings)
        if len(siblings) > 1 and all(
            b.is_byline or (allow_names and b.is_name) for b in blocks
        ):
            comments.update([thread] if is_standalone else siblings)
    return comments


def _score_nodes(page: Page) -> list[_Node]:
    """Build the page's nodes, flag boilerplate and compute text densities."""
    body, *descendants = nodes = _build_nodes(page)
    half_page_chars = body.plain_chars / 2
    for node in descendants:
        # A form or a misnamed wrapper around the whole article is not boilerplate.
        has_most_text = node.plain_chars > half_page_chars and node.paragraphs > 1
        wraps_article = node.has_main or (
            has_most_text and (node.has_title or node.tag == "form")
        )
        min_links = 1 if node.tag == "div" else _MENU_LINKS
        is_menu = (
            node.link_tags >= min_links and node.link_chars >= _MENU_SHARE * node.chars
        )
        is_menu = is_menu and not (node.paragraphs or node.has_title)
        node.is_furniture = (
            node.parent.is_furniture
            or is_menu
            or (node.is_furniture and not wraps_article)
        )
    comments = _find_comment_threads(page, nodes)
    for node in descendants:
        node.is_furniture |= node.parent.is_furniture or node in comments
    for node in nodes:
        node.link_chars = node.own_chars * (node.in_link or node.is_furniture)
    for node in reversed(descendants):
        node.parent.link_chars += node.link_chars

    page_link_ratio = body.link_chars / max(body.chars, 1)
    for node in nodes:
        counts = node.chars, node.tags, node.link_chars, node.link_tags
        node.density = composite_density(*counts, page_link_ratio)
        if not node.is_furniture:
            if node.parent:
                node.parent.density_sum += node.density
            if not node.in_link:
                # An element's direct text counts as an additional child.
                node.density_sum += composite_density(
                    node.own_chars, 1, 0, 0, page_link_ratio
                )
    return nodes


def _find_densest_node(nodes: list[_Node]) -> _Node:
    """Return the node with the highest density sum, ignoring layout containers with boilerplate."""
    text_parents = {
        n.parent
        for n in nodes
        if n.tag in TEXT_BLOCK_TAGS and n.chars and not n.is_furniture
    }
    layout_nodes = {
        n.parent for n in nodes if n.is_furniture and not n.parent.own_chars
    } - text_parents
    return max(nodes, key=lambda node: 0 if node in layout_nodes else node.density_sum)


def _select_article_nodes(nodes: list[_Node]) -> set[_Node]:
    """Return the nodes whose text should be extracted."""
    body = nodes[0]
    main_node = densest = _find_densest_node(nodes)
    threshold, path, node = math.inf, set(), densest
    while node:
        path.add(node)
        threshold, node = min(threshold, node.density), node.parent
    while main_node.tag not in CONTAINER_TAGS:
        main_node = main_node.parent
    main_node = main_node.article or main_node
    titles = (
        set()
        if main_node.has_title
        else {n for n in nodes if n.tag == "h1" and not n.is_furniture}
    )
    title_parents = {title.parent for title in titles} - {body}

    def is_continuation(node: _Node) -> bool:
        """Return whether a dense node matches the main node in markup, title or amount of text."""
        is_similar = (node.tag, node.style) == (main_node.tag, main_node.style)
        if node.parent is main_node.parent:
            if main_node.parent in title_parents or (
                is_similar and (node.tag == "section" or main_node.own_chars)
            ):
                return True
            if node.tag in TEXT_BLOCK_TAGS and main_node.parent is not body:
                return True
        is_runner_up = (
            node.density_sum >= _RUNNER_UP_RATIO * densest.density_sum
            and node.paragraphs > 1
        )
        is_longer = node.plain_chars > main_node.plain_chars
        return (
            node in title_parents
            or is_runner_up
            or is_longer
            or (is_similar and bool(node.style))
        )

    dense_nodes, selected = set(path), {main_node}
    for node in nodes[1:]:
        if node.is_furniture:
            continue
        if node.parent in selected or (
            node in titles and node.parent is main_node.parent
        ):
            selected.add(node)
        elif (
            node.parent in dense_nodes
            and node not in path
            and node.density >= threshold
        ):
            (
                selected
                if not main_node.article and is_continuation(node)
                else dense_nodes
            ).add(node)
    return selected


def html_to_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, separated by blank lines."""
    page = Page(html)
    nodes = _score_nodes(page)
    article_nodes = _select_article_nodes(nodes)
    runs = (run for run in page.runs if nodes[run.element] in article_nodes)
    blocks = (
        "".join(run.text for run in group)
        for _, group in groupby(runs, attrgetter("block"))
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _extract_main_text_batch(sources: pa.Array) -> pa.Array:
    encoded = sources.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        (html_to_main_text(page.decode(errors="replace")) for page in encoded),
        pa.string(),
    )


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main content as ``text`` and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, and whitespace within a block, including a single
    ``br``, is collapsed to one space. Null, empty or boilerplate-only pages produce an empty string.
    Density ties go to the first element. Pages are parsed in full regardless of length or depth.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    produces empty output.
    """
    extracted_df = pages.withColumn(
        "text", make_text_udf(_extract_main_text_batch, "string")(html_col)
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))
