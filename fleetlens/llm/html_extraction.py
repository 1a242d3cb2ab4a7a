"""Extracts the main text of web pages using line-based text density.

Stripping the markup yields lines of text, with a blank line for each layout boundary between them, so the result
does not depend on how the source was wrapped. Text lengths are summed over a sliding window of lines. An article
shows up as a peak in that sum and ends where it drops to zero; menus and link lists have zero weight, and notices
stay low. A container whose name only suggests boilerplate has its weight halved and is then filtered by density.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Hashable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.chunks import Columns, map_chunks
from fleetlens.llm.expressions import text_or_empty
from fleetlens.llm.html_lines import HEADING_TAGS, Element, Line, extract_visible_lines

# A line with more than this fraction of link text gets zero weight.
_MAX_LINK_DENSITY = 0.7
# The region below the headline is the article unless another has this many times as much text.
_HEADLINE_BOOST = 8
_CELL_TAGS = ("td", "th")


def extract_main_text(
    pages: DataFrame, *, window_lines: int = 2, min_peak_chars: int = 80
) -> DataFrame:
    """Extract each page's article as ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points.

    Blocks are joined by a single newline, with character references decoded and whitespace collapsed. A region is
    an article candidate if a window sum in it reaches ``min_peak_chars``, or the page's maximum if that is lower.

    A null, empty or boilerplate-only page yields an empty text. Pages are never truncated. Ties between layouts go
    to the earlier one. Rows are processed independently without deduplication, other columns are ignored, and empty
    input yields empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html, window_lines, min_peak_chars)
            for html in batch["html"].to_pylist()
        ]
        return [batch["page_id"], batch["url"], texts]

    html_df = pages.select("page_id", "url", text_or_empty("html"))
    extracted_df = map_chunks(
        html_df, extract_batch, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(
    html: str, window_lines: int = 2, min_peak_chars: int = 80
) -> str:
    """Extract the text of one page, from the first to the last dense region of its article."""
    lines = extract_visible_lines(html)
    weights = _compute_line_weights(lines)
    if not any(weights):
        return ""
    regions = _find_dense_regions(lines, weights, window_lines)
    threshold = min(min_peak_chars, max(peak for _, peak in regions))
    article = _find_article_range(lines, weights, regions, threshold)
    boilerplate = _find_boilerplate_containers(
        lines, weights, article, window_lines, threshold
    )
    content_indices = [i for i in article if weights[i] or _is_prose(lines[i])]
    return "\n".join(
        lines[i].text
        for i in content_indices
        if lines[i].element.suspect not in boilerplate
    )


def _compute_line_weights(lines: list[Line]) -> list[int]:
    """Weight each line by its non-link characters. If the page declares an article with text, only that counts."""
    weights = [
        (
            len(line.text)
            if line.element.block == "h1"
            else (len(line.text) - line.link_chars) * (not _is_link_heavy(line))
        )
        for line in lines
    ]
    weights = [
        (weight + 1) // 2 if _is_suspect(line.element) else weight
        for line, weight in zip(lines, weights)
    ]
    article_weights = [
        weight * bool(line.element.article_depth)
        for line, weight in zip(lines, weights)
    ]
    for i, (line, next_line) in enumerate(pairwise(lines)):
        if _is_article_headline(line, next_line):
            article_weights[i] = weights[i]
    has_headline = any(
        line.element.article_depth and line.element.block == "h1" for line in lines
    )
    return (
        article_weights
        if has_headline or sum(article_weights) * _HEADLINE_BOOST > sum(weights)
        else weights
    )


def _find_dense_regions(
    lines: list[Line], weights: list[int], window_lines: int
) -> list[tuple[range, int]]:
    """Return the line ranges over which the window sum stays above zero, each with its peak sum."""
    positions = np.cumsum(
        [
            0,
            *(
                1 + _count_layout_breaks(prev_line, line)
                for prev_line, line in pairwise(lines)
            ),
        ]
    )
    lengths = np.zeros(positions[-1] + 1, np.int64)
    lengths[positions] = weights
    sums = np.convolve(lengths, np.ones(window_lines, np.int64))
    bounds = np.flatnonzero(np.diff(sums > 0, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [
        (
            range(*np.searchsorted(positions, [start, end - window_lines + 1])),
            sums[start:end].max(),
        )
        for start, end in bounds
    ]


def _count_layout_breaks(prev_line: Line, line: Line) -> int:
    """Count layout boundaries between two lines. Similar single-line containers or cells are treated as paragraphs."""
    left = prev_line.element.container
    right = line.element.container
    are_similar = left.style == right.style or (
        left.tag in _CELL_TAGS and right.tag in _CELL_TAGS and left.depth == right.depth
    )
    if (
        are_similar
        and left.lines == right.lines == 1
        and line.shallowest >= right.depth - 1
    ):
        return 0
    return max(left.depth + right.depth - 2 * line.shallowest, 0)


def _find_article_range(
    lines: list[Line],
    weights: list[int],
    regions: list[tuple[range, int]],
    threshold: int,
) -> range:
    """Return the line range from the start of the article's first region to the end of its last.

    Images, ads and sections split an article into several regions with the same layout. Regions that reach the
    threshold therefore vote for their layout, weighted by text length. This excludes comments, whose layout differs.
    """

    def argmax_weight(region: range) -> int:
        return max(region, key=weights.__getitem__)

    layouts = {
        region: _layout_signature(lines[argmax_weight(region)].element)
        for region, _ in regions
    }
    candidates = [region for region, peak in regions if peak >= threshold]
    headlines = [
        i for i, line in enumerate(lines) if line.element.block == "h1" and weights[i]
    ]
    headline_region = next(
        (region for region in candidates if headlines and region[-1] > headlines[-1]),
        None,
    )
    votes: Counter[Hashable] = Counter()
    for region in candidates:
        boost = _HEADLINE_BOOST if region == headline_region else 1
        votes[layouts[region]] += boost * sum(weights[region.start : region.stop])
    ((best_layout, _),) = votes.most_common(1)

    body = [region for region in candidates if layouts[region] == best_layout]
    anchor_region = (
        headline_region
        if headline_region in body
        else max(body, key=lambda region: weights[argmax_weight(region)])
    )
    anchor = argmax_weight(anchor_region)
    headline = max((i for i in headlines if i < anchor), default=anchor)
    declared_depth = lines[anchor].element.article_depth
    shared_depth = min(
        (line.shallowest for line in lines[headline + 1 : anchor + 1]), default=0
    )
    container_range = _get_container_range(
        lines, anchor, declared_depth or shared_depth
    )
    if declared_depth:
        # Inside an ``article`` element, every candidate region belongs to the article regardless of its layout.
        is_article = _ancestor_at(lines[anchor].element, declared_depth).tag != "main"
        article_regions = {
            region
            for region in candidates
            if is_article
            and _is_article_body_line(lines[argmax_weight(region)], declared_depth)
        }
        body = [
            r
            for r in layouts
            if r in article_regions
            or any(_layout_signature(lines[i].element) == best_layout for i in r)
        ]
    contained_regions = [
        region for region in body if argmax_weight(region) in container_range
    ]
    article = range(contained_regions[0].start, contained_regions[-1].stop)
    # A headline whose only common ancestor with the text is the page body may be the site name.
    if declared_depth or shared_depth > 1:
        inner_range = _get_container_range(
            lines, anchor, max(declared_depth, shared_depth)
        )
        later_regions = [
            region
            for region in layouts
            if region.start >= article.stop and argmax_weight(region) in inner_range
        ]
        start = min([article.start, *(i for i in headlines if i in container_range)])
        article = range(
            start, _extend_article_end(lines, weights, article, later_regions)
        )
    start = max(article.start, container_range.start)
    if container_range.start and _is_article_headline(
        lines[container_range.start - 1], lines[container_range.start]
    ):
        start = container_range.start - 1
    return range(start, min(article.stop, container_range.stop))


def _find_boilerplate_containers(
    lines: list[Line],
    weights: list[int],
    article: range,
    window_lines: int,
    threshold: int,
) -> set[Element]:
    """Return the suspect containers that stay below the threshold, or that end the article and have no heading.

    A container holding at least half of the article's weight is never treated as boilerplate.
    """
    weights_by_container: dict[Element, list[int]] = {}
    for i in article:
        if _is_suspect(lines[i].element):
            weights_by_container.setdefault(lines[i].element.suspect, []).append(
                weights[i]
            )
    half_weight = sum(weights[article.start : article.stop]) / 2
    window = np.ones(window_lines)
    low_density = {
        container
        for container, line_weights in weights_by_container.items()
        if np.convolve(line_weights, window).max() < threshold
    }
    trailing = {
        container
        for container in weights_by_container
        if container is lines[article[-1]].element.suspect and not container.has_heading
    }
    return {
        container
        for container in low_density | trailing
        if sum(weights_by_container[container]) < half_weight
    }


def _extend_article_end(
    lines: list[Line], weights: list[int], article: range, later_regions: list[range]
) -> int:
    """Return the article's end index, given the ``later_regions`` of its container, which have different layouts.

    The article extends through sections and code blocks, and from a lead paragraph into a longer body.
    """
    lead_weight = sum(
        weights[i] for i in article if lines[i].element.block not in HEADING_TAGS
    )
    stop, body_layout = article.stop, None
    for region in later_regions:
        element = lines[max(region, key=weights.__getitem__)].element
        follows_lead = stop == article.stop and element.container.lines > 1
        if follows_lead and element.container.chars > lead_weight:
            body_layout = _layout_signature(element)
        if (
            _layout_signature(element) == body_layout
            or element.container.tag == "section"
            or element.block == "pre"
        ):
            stop = region.stop
        elif body_layout is None:
            break
    return stop


def _layout_signature(element: Element) -> Hashable:
    """Return the key shared by the parts of one article. Bare lines, as in a table cell, match only their container."""
    is_bare = element.block == element.container.tag
    return (
        element.container
        if is_bare and element.container.lines > 1
        else (element.style, is_bare)
    )


def _get_container_range(lines: list[Line], anchor: int, depth: int) -> range:
    """Return the line range of the container at ``depth`` that encloses ``anchor``."""
    boundaries = [i for i, line in enumerate(lines) if line.shallowest < depth]
    position = bisect_right(boundaries, anchor)
    return range(
        boundaries[position - 1] if position else 0,
        boundaries[position] if position < len(boundaries) else len(lines),
    )


def _ancestor_at(element: Element, depth: int) -> Element:
    while element.depth > depth:
        element = element.parent
    return element.container


def _is_suspect(element: Element) -> bool:
    return element.suspect is not None and element.suspect.tag not in (
        "article",
        "section",
    )


def _is_article_body_line(line: Line, article_depth: int) -> bool:
    """Check that an article line is in neither a suspect container nor a nested article, such as a comment."""
    return line.element.article_depth == article_depth and not _is_suspect(line.element)


def _is_article_headline(line: Line, next_line: Line) -> bool:
    """Check whether a line is a headline and the preceding sibling of a declared article that starts without one."""
    is_sibling = (
        next_line.element.article_depth - 1
        == next_line.shallowest
        == line.element.depth
    )
    return is_sibling and line.element.block == "h1" != next_line.element.block


def _is_link_heavy(line: Line) -> bool:
    return line.link_chars > _MAX_LINK_DENSITY * len(line.text)


def _is_prose(line: Line) -> bool:
    """Check whether a zero-weight line is part of the surrounding text, such as a linked sentence or heading."""
    return _is_link_heavy(line) and line.element.block in ("p", *HEADING_TAGS)
