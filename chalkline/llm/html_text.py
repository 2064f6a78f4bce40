"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into weighted lines: prose has a high weight, links and notices have zero weight,
and layout elements leave blank lines. Density is the total weight in a sliding window of lines. The page is split
into regions at zero-density gaps, and each region whose peak density reaches a threshold is kept.

Markup hints such as ``class="sidebar"`` or ``<article>`` only adjust line weights, because they often appear on
a page-wide wrapper or on a teaser. Stripping needs a stack of open elements, so it runs in Python; density is
computed with Spark expressions. No shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    arrow_udf,
    get,
    least,
    length,
    lit,
    struct,
    transform,
    when,
)

from chalkline.llm.expressions import bind

# Matches one HTML token. Every alternative can also stop at end of input, so malformed markup parses in linear time.
TOKEN = re.compile(
    r"""
    <!--.*?(?:-->|\Z)
    | <(?P<opaque>script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</(?P=opaque)[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
    | <[!?/][^>]*+>?
    | (?P<text><?[^<]++|<)
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")

# Block-level elements, divided into page layout and text blocks. Both kinds end a line.
LAYOUT_TAGS = set(
    "html body main article div center header footer nav aside form dialog menu".split()
)
TEXT_TAGS = set(
    "section p h1 h2 h3 h4 h5 h6 hgroup br hr pre blockquote address ul ol li dl dt dd table caption thead tbody"
    " tfoot tr td th figure figcaption details summary fieldset legend".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "td", "th"}

# Elements that never contain main text. Their contents are stripped along with the markup.
BOILERPLATE_TAGS = set(
    "nav aside footer dialog menu button select template svg canvas audio video".split()
)

# Blocks in which a single link is treated as a heading or reference rather than a menu item.
PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role that mark an element as boilerplate. NOTICE_WORDS describe the element
# itself. LAYOUT_WORDS also appear on content wrappers, where they describe what is next to the content.
NOTICE_WORDS = set("""
    ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
    cookie cookies consent gdpr notice alert popup newsletter subscribe signup copyright disclaimer
    comment comments commentlist replies respond disqus
    """.split())
LAYOUT_WORDS = set("""
    banner nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination footer contentinfo
    aside sidebar complementary widget related recommended share social modal overlay dialog
    """.split())
HEADER_WORDS = {"header", "masthead"}

# Split a class, id or role into words, skipping modifiers such as "has-sidebar" that only describe nearby content.
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
NAME_WORD = re.compile(
    r"(?:has|with|no|and|tag|topic|category)[-_][a-z]+|comments[-_](?:open|closed)|([a-z]+)"
)

# Per-character weights: the default, then inside and outside the page's declared content (<article> or <main>).
NORMAL_WEIGHT, INSIDE_WEIGHT, OUTSIDE_WEIGHT = 8, 128, 1


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the markup hints that apply to its text."""

    tag: str = ""
    block: str = ""
    is_stripped: bool = False
    is_link: bool = False
    in_declared: bool = False
    mark: str | None = None
    # Containers only: parent container, character count, contained tags and per-character weight.
    parent: "Element | None" = None
    chars: int = 0
    holds: frozenset[str] = frozenset()
    weight: int = NORMAL_WEIGHT


class Block(NamedTuple):
    """A text block in ``container``. ``edges`` counts preceding block boundaries; ``chars`` excludes link text."""

    text: str
    chars: int
    container: Element
    edges: int


def _create_element(parent: Element, tag: str, attributes: str) -> Element:
    values = (
        {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
        if attributes
        else {}
    )
    names = (
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
        if values
        else ""
    )
    is_page_level = tag in ("html", "body", "main")
    words = (
        set(NAME_WORD.findall(CAMEL_CASE_BOUNDARY.sub("-", names).lower()))
        if names and not is_page_level
        else set()
    )
    mark = None
    if words & NOTICE_WORDS:
        mark = "notice"
    elif tag == "form" or (not parent.in_declared and {tag, *words} & HEADER_WORDS):
        mark = "frame"
    elif words & LAYOUT_WORDS:
        mark = "layout"

    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    return Element(
        tag,
        block=tag if tag in LAYOUT_TAGS or tag in TEXT_TAGS else parent.block,
        is_stripped=not is_page_level
        and (parent.is_stripped or tag in BOILERPLATE_TAGS or is_hidden),
        is_link=parent.is_link
        or (tag == "a" and "href" in values and parent.block != "h1"),
        in_declared=parent.in_declared or tag in ("article", "main"),
        mark=mark,
    )


def _parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse HTML into text blocks and containers (layout or boilerplate-marked elements, parents first)."""
    stack, open_tags = [Element()], Counter()
    containers, open_containers = [stack[0]], [stack[0]]
    blocks, fragments, n_links, plain_chars, link_chars = [], [], 0, 0, 0
    layout_breaks, has_text_break = 0, False

    def flush_line() -> None:
        nonlocal n_links, plain_chars, link_chars, layout_breaks, has_text_break
        if text := " ".join("".join(fragments).split()):
            is_menu = link_chars > 3 * plain_chars and (
                n_links > 1 or stack[-1].block not in PROSE_TAGS
            )
            blocks.append(
                Block(
                    text,
                    0 if is_menu else max(1, plain_chars),
                    open_containers[-1],
                    layout_breaks + has_text_break,
                )
            )
            layout_breaks, has_text_break = 0, False
            if stack[-1].block == "h1":
                open_containers[-1].holds |= {"h1"}
        fragments.clear()
        n_links = plain_chars = link_chars = 0

    def handle_boundary(element: Element) -> None:
        nonlocal layout_breaks, has_text_break
        if not element.is_stripped and (element.block == element.tag or element.mark):
            flush_line()
            layout_breaks += element.tag in LAYOUT_TAGS
            has_text_break |= element.tag not in LAYOUT_TAGS

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            handle_boundary(stack[-1])
            closed = stack.pop()
            open_tags[closed.tag] -= 1
            if closed is open_containers[-1]:
                open_containers.pop()
            if closed.tag == tag:
                return

    for token in TOKEN.finditer(html):
        _, closing, tag, attributes, text = token.groups()
        current = stack[-1]
        if text and not current.is_stripped:
            fragments.append(unescape(OVERLONG_REFERENCE.sub("&#0", text)))
            n_chars = len(fragments[-1].strip())
            plain_chars, link_chars = (
                (plain_chars, link_chars + n_chars)
                if current.is_link
                else (plain_chars + n_chars, link_chars)
            )
        elif tag and closing:
            close_tag(tag.lower())
        elif tag:
            tag = tag.lower()
            is_block = tag in LAYOUT_TAGS or tag in TEXT_TAGS
            if (
                is_block
                and tag != "br"
                and (
                    current.block == "p"
                    or current.block == tag in IMPLICITLY_CLOSED_TAGS
                )
            ):
                close_tag(current.block)
            element = _create_element(stack[-1], tag, attributes)
            handle_boundary(element)
            n_links += tag == "a" and not element.is_stripped
            if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
                stack.append(element)
                open_tags[tag] += 1
                if not element.is_stripped and (tag in LAYOUT_TAGS or element.mark):
                    element.parent = open_containers[-1]
                    containers.append(element)
                    open_containers.append(element)
    flush_line()
    return blocks, containers


def _assign_container_weights(blocks: list[Block], containers: list[Element]) -> None:
    """Set each container's per-character weight in place.

    A container marked as boilerplate gets zero weight unless it wraps the content, meaning that it contains
    ``<main>``, an article with the headline, or all of the page's text. It also counts as a wrapper if it contains
    most of the text and is not merely alongside an article; a notice, form or header must then contain the headline
    too. The highest-scoring ``<article>`` or ``<main>`` is treated as the main content if it contains the headline
    or more than a third of the text.
    """
    root, nodes = containers[0], containers[1:]

    def aggregate_subtrees(should_include: Callable[[Element], bool]) -> None:
        for container in containers:
            container.chars = 0
        for block in blocks:
            block.container.chars += block.chars
        for node in reversed(nodes):
            node.holds |= {node.tag}
            if should_include(node) or "main" in node.holds:
                node.parent.chars += node.chars
                node.parent.holds |= node.holds

    aggregate_subtrees(lambda node: node.mark != "notice" or "h1" in node.holds)
    for node in nodes:
        is_outside = (
            root.holds & {"article", "main"}
            and not node.in_declared
            and "article" not in node.holds
        )
        needs_headline = node.mark == "notice" or (
            node.mark == "frame" and "h1" in root.holds
        )
        has_most_content = (
            2 * node.chars > root.chars
            and not is_outside
            and (not needs_headline or "h1" in node.holds)
        )
        is_wrapper = (
            "main" in node.holds
            or {"article", "h1"} <= node.holds
            or has_most_content
            or not root.chars
        )
        node.weight = node.parent.weight if is_wrapper or not node.mark else 0

    aggregate_subtrees(lambda node: node.weight > 0)
    candidates = [
        node for node in nodes if node.tag in ("article", "main") and node.weight
    ]
    # Prefer an <article> over <main> when it makes up most of it, since it is more specific.
    content = max(
        candidates,
        key=lambda node: node.chars * (2 if node.tag == "article" else 1),
        default=None,
    )
    if content and ("h1" in content.holds or 3 * content.chars > root.chars):
        for container in containers:
            is_inside = container is content or (
                container.parent and container.parent.weight == INSIDE_WEIGHT
            )
            container.weight = container.weight and (
                INSIDE_WEIGHT if is_inside else OUTSIDE_WEIGHT
            )


def strip_markup(html: str | None) -> list[tuple[str | None, int]]:
    """Strip the markup and return the page's lines as ``(text, weight)`` pairs, with null text for blank lines.

    Each text block becomes a line. Each layout element boundary adds a blank line, while all text block boundaries
    between two lines collapse into one. Blank lines between two lines of declared content get a minimal weight, so
    layout alone cannot create a density gap there. Boilerplate between paragraphs of the same container is dropped.
    """
    blocks, containers = _parse_blocks(html or "")
    _assign_container_weights(blocks, containers)

    lines = []
    prose_container = None
    boilerplate_start = None
    for block in blocks:
        weight = block.chars * block.container.weight
        n_blanks = max(1, block.edges)
        if (
            weight
            and boilerplate_start is not None
            and prose_container is block.container
        ):
            del lines[boilerplate_start:]
            n_blanks = 1
        if block.container.weight:
            boilerplate_start = None
        elif boilerplate_start is None:
            boilerplate_start = len(lines)
        follows_prose = bool(weight and lines and lines[-1][1])
        is_within_content = (
            follows_prose
            and prose_container.weight == block.container.weight == INSIDE_WEIGHT
        )
        lines += [(None, int(is_within_content))] * n_blanks + [(block.text, weight)]
        prose_container = block.container if weight else prose_container
    return lines


def extract_dense_regions(
    lines: Column, window_size: int, threshold_chars: int, threshold_ratio: float
) -> Column:
    """Split ``lines`` at zero-density gaps and return the text of each region that reaches the density threshold.

    ``lines`` must be padded with ``window_size`` blank lines on both sides, so that there is a gap at each end.
    """

    def window_sum(_: Column, index: Column) -> Column:
        weights = F.slice(lines, index + 1, window_size)["weight"]
        return aggregate(
            weights, lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )

    def extract_between_gaps(
        densities: Column, gaps: Column, threshold: Column
    ) -> Column:
        def extract_region(gap: Column, gap_index: Column) -> Column:
            distance = get(gaps, gap_index + 1) - gap
            is_dense = (distance > 1) & (
                array_max(F.slice(densities, gap + 1, distance)) >= threshold
            )
            return when(
                is_dense,
                array_join(
                    F.slice(lines, gap + window_size + 1, distance - window_size)[
                        "text"
                    ],
                    " ",
                ),
            )

        return array_compact(transform(gaps, extract_region))

    def find_regions(densities: Column) -> Column:
        gaps = array_compact(
            transform(densities, lambda density, index: when(density == 0, index))
        )
        threshold = least(
            array_max(densities) * threshold_ratio, lit(threshold_chars * NORMAL_WEIGHT)
        )
        region_params = struct(gaps.alias("dives"), threshold.alias("surge"))
        return bind(
            region_params,
            lambda params: extract_between_gaps(
                densities, params["dives"], params["surge"]
            ),
        )

    return bind(transform(lines, window_sum), find_regions)


def extract_main_text(
    pages: DataFrame,
    window_size: int = 3,
    threshold_chars: int = 120,
    threshold_ratio: float = 0.3,
) -> DataFrame:
    """Add a ``text`` column with the main text blocks of the full ``html``, joined by spaces in page order.

    A window of ``window_size`` lines is a gap if its weight is zero. It is dense if its weight reaches that of
    ``threshold_chars`` normal-weight characters or, on pages with little text, ``threshold_ratio`` of the maximum
    window weight. Every region between two gaps that contains a dense window is kept in full, so all ties are
    kept, as are short lines next to a long one.

    Character references are decoded and whitespace is collapsed to single spaces. Null HTML and pages with only
    links or boilerplate yield an empty string. Duplicate rows and empty input pass through. An existing
    ``text`` column is overwritten and all other columns are preserved.
    """
    line_type = pa.list_(pa.struct([("text", pa.string()), ("weight", pa.int64())]))

    @arrow_udf("array<struct<text:string,weight:bigint>>")
    def parse_lines(html_batch: pa.Array) -> pa.Array:
        padding = [(None, 0)] * window_size
        return pa.concat_arrays(
            [
                pa.array(
                    [
                        padding + strip_markup(html) + padding
                        for html in html_batch[i : i + 256].to_pylist()
                    ],
                    line_type,
                )
                for i in range(0, max(1, len(html_batch)), 256)
            ]
        )

    regions = bind(
        parse_lines("html"),
        lambda lines: extract_dense_regions(
            lines, window_size, threshold_chars, threshold_ratio
        ),
    )
    return pages.withColumn("text", array_join(regions, " "))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each crawled page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
