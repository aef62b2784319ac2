"""Main text extraction from web pages, based on line-block text density.

A page is stripped of markup and reduced to a list of lines, with blanks for boilerplate, menus and
layout container boundaries. Text density is the sum of line lengths over a sliding window, and each
run of nonzero density is a text region. The article spans from its first high-density region to its
last. Adjacent low-density regions are included if they are in the same titled content container.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from botsift.llm.frames import (
    prepare_for_python_workers,
    or_empty,
    unpack_row,
    pack_row,
)
from botsift.llm.markup import Element, Line, extract_text_lines

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Text length multipliers for choosing the main region: text under the page title, in a content
# container, and in a content container that also contains the title.
_TITLE_WEIGHT = 4
_CONTENT_WEIGHT = 2
_TITLED_CONTENT_WEIGHT = 25


@dataclass(frozen=True)
class LineBlockConfig:
    """Sliding window size and text density thresholds.

    A window of ``lines`` lines is high-density if it reaches both ``surge_chars`` characters and
    ``surge_share`` of the main region's peak density.
    """

    lines: int = 3
    surge_chars: int = 200
    surge_share: float = 0.3


@dataclass(frozen=True)
class _TextRegion:
    """A contiguous range of lines with nonzero text density."""

    start: int
    stop: int
    peak: int
    chars: int
    box: tuple
    has_title: bool
    weight: int


def _is_menu(line: Line) -> bool:
    if line.block.tag in _PROSE_TAGS and line.links < 3:
        return False
    return line.unlinked < 0.2 * len(line.text)


def _layout_container(block: Element) -> tuple:
    """Return a block's layout container key. Sibling leaf ``div``s with equal names share a key."""
    if block.article:
        return block.article, None
    if block.layout is block and block.parent and not block.has_blocks:
        return block.parent.layout, None if block.tag == "td" else block.names
    return block.layout, None


def _block_weight(block: Element) -> int:
    if block.in_titled_content:
        return _TITLED_CONTENT_WEIGHT
    return _CONTENT_WEIGHT if block.in_content else 1


def _mask_boilerplate_lines(lines: list[Line], window_size: int) -> list[Line | None]:
    """Replace boilerplate lines with ``None`` and insert a window of blanks between containers."""
    masked_lines, container = [], None
    for line in lines:
        if line.block.is_clutter or _is_menu(line):
            masked_lines.append(None)
            continue
        if _layout_container(line.block) != container:
            masked_lines += [None] * window_size
            container = _layout_container(line.block)
        masked_lines.append(line)
    return masked_lines


def _find_text_regions(
    masked_lines: list[Line | None], window_size: int
) -> list[_TextRegion]:
    prefix_sums = list(
        accumulate((len(line.text) if line else 0 for line in masked_lines), initial=0)
    )
    densities = [
        prefix_sums[i + 1] - prefix_sums[max(0, i + 1 - window_size)]
        for i in range(len(masked_lines))
    ]
    regions = []
    for has_text, indices in groupby(
        range(len(masked_lines)), key=lambda i: densities[i] > 0
    ):
        if has_text:
            text_indices = [i for i in indices if masked_lines[i]]
            start = text_indices[0]
            stop = text_indices[-1] + 1
            peak = max(densities[start:stop])
            char_count = prefix_sums[stop] - prefix_sums[start]
            has_title = any(masked_lines[i].block.tag == "h1" for i in text_indices)
            first_block = masked_lines[start].block
            regions.append(
                _TextRegion(
                    start,
                    stop,
                    peak,
                    char_count,
                    _layout_container(first_block),
                    has_title,
                    _block_weight(first_block),
                )
            )
    return regions


def _is_continuation(region: _TextRegion, main: _TextRegion) -> bool:
    """Return whether a region continues ``main`` in a sibling container.

    The containers must have the same names, or the region must be at least half as long as ``main``.
    """
    (container, leaf_names), (main_container, main_leaf_names) = region.box, main.box
    if (container.parent, container.tag, leaf_names) != (
        main_container.parent,
        main_container.tag,
        main_leaf_names,
    ):
        return False
    return container.names == main_container.names or 2 * region.chars >= main.chars


def _select_article_regions(
    regions: list[_TextRegion], main: _TextRegion, min_density: float
) -> list[_TextRegion]:
    """Select the regions in the main region's container and their high-density continuations.

    If several containers with the same names hold high-density regions of the article, low-density
    regions in such containers are included too.
    """
    candidates = [
        region
        for region in regions
        if region.box != main.box and _is_continuation(region, main)
    ]
    selected = {region for region in candidates if region.peak >= min_density}
    same_name_regions = {
        region
        for region in candidates
        if region.box[0].names == main.box[0].names != ""
    }
    if selected & same_name_regions:
        selected |= same_name_regions
    return [
        region for region in regions if region.box == main.box or region in selected
    ]


def _find_titled_container(element: Element) -> Element | None:
    """Return the nearest content container that contains the title, starting from ``element``."""
    while element and not (element.is_content and element.holds_title):
        element = element.parent
    return element


def _is_within(element: Element, containers: set[Element]) -> bool:
    """Return whether ``element`` or one of its ancestors is in ``containers``.

    On a match, the visited elements are cached in ``containers`` to shorten later traversals.
    """
    path = []
    while element and element not in containers:
        path.append(element)
        element = element.parent
    if element:
        containers.update(path)
    return bool(element)


def _add_adjacent_regions(
    regions: list[_TextRegion], selected: list[_TextRegion], main: _TextRegion
) -> list[_TextRegion]:
    """Add adjacent regions of any density from the same titled content container or section series.

    An ``article`` element is self-contained, so it is neither extended nor added as a neighbour.
    """
    main_container = main.box[0]
    titled_container = _find_titled_container(main_container)
    containers = {titled_container} if titled_container else set()
    in_series = main_container.tag == "section" or (
        main_container.parent and main_container.parent.in_titled_content
    )

    def belongs_to_article(region: _TextRegion) -> bool:
        if main_container.article or region.box[0].article:
            return False
        return (in_series and _is_continuation(region, main)) or _is_within(
            region.box[0], containers
        )

    preceding = list(
        takewhile(belongs_to_article, reversed(regions[: regions.index(selected[0])]))
    )
    following = takewhile(
        belongs_to_article, regions[regions.index(selected[-1]) + 1 :]
    )
    # If the container may wrap the whole page, a title in its own container may be the site name.
    if (
        titled_container
        and titled_container.may_wrap_page
        and main_container.tag != "section"
    ):
        titles = (
            region
            for region in preceding
            if region.has_title and region.stop - region.start == 1
        )
        if any(title.box[0] is not titled_container for title in titles):
            preceding = []
    return [*reversed(preceding), *selected, *following]


def main_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the article text from ``html``, from its first text region through its last."""
    masked_lines = _mask_boilerplate_lines(extract_text_lines(html), config.lines)
    if not (regions := _find_text_regions(masked_lines, config.lines)):
        return ""
    title_by_region = {
        region: previous
        for previous, region in zip(regions, regions[1:], strict=False)
        if previous.has_title and not region.has_title and previous.chars < region.chars
    }
    titled_regions = {region for region in regions if region.has_title}
    titled_regions |= {
        region
        for region, title in title_by_region.items()
        if title.stop - title.start == 1
    }
    main = max(
        regions,
        key=lambda r: r.chars
        * r.weight
        * (_TITLE_WEIGHT if r in titled_regions else 1),
    )
    selected = _select_article_regions(
        regions, main, max(config.surge_chars, config.surge_share * main.peak)
    )
    selected = _add_adjacent_regions(regions, selected, main)
    start = title_by_region.get(selected[0], selected[0]).start
    return "\n".join(
        line.text for line in masked_lines[start : selected[-1].stop] if line
    )


def extract_main_text(
    pages_df: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add the article ``text`` from each row's full ``html``, and its code point count ``n_chars``.

    Blocks are trimmed and joined with newlines; a ``<br>`` also ends a block. Null, empty or
    boilerplate-only HTML produces empty text. If no region reaches the density threshold, the
    highest-scoring one is kept, with ties going to the first. Malformed markup is parsed on a
    best-effort basis in linear time. Duplicate rows are preserved. Input columns with the same
    names as the outputs are replaced.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), config) for html in html_batch], pa.string()
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    text = extract.asNondeterministic()(or_empty("html")).alias("text")
    extracted_df = prepare_for_python_workers(pages_df).select(pack_row(), text)
    return unpack_row(
        extracted_df, text=col("text"), n_chars=length("text").cast("long")
    )
