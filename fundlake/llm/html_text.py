"""Main-text extraction from web pages using line-block distribution (Chen Xin, 2010).

Stripping a page's markup leaves a list of lines, many of them blank. The sliding-window sum of line lengths rises
sharply where the article begins and drops where it ends. Here each line is a text block rather than a source line,
and blank lines represent layout boundaries, so minified and indented pages give the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from fundlake.llm.batches import map_texts
from fundlake.llm.markup import TextBlock, Element, extract_text_blocks

# Number of blank lines inserted for each container boundary between two blocks.
LINES_PER_BOUNDARY = 2

# Weights for lines outside the page's <article> elements or, if it has none, outside the headline's container.
OUTSIDE_ARTICLE_WEIGHT = 0.01
OUTSIDE_HEADLINE_WEIGHT = 0.2


def _find_positive_runs(values: list[float], indices: range) -> Iterator[range]:
    """Yield the index range of each run of consecutive positive values within ``indices``."""
    for is_positive, run in groupby(indices, lambda i: values[i] > 0):
        if is_positive:
            run = list(run)
            yield range(run[0], run[-1] + 1)


def _is_continuation(left: Element, right: Element) -> bool:
    """Return whether two containers are the same element, or siblings whose matching markup implies a single text."""
    is_matching_sibling = (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )
    return (
        left is right
        or is_matching_sibling
        and (left.tag == "section" or bool(left.classes))
    )


def _count_boundaries(previous: Element, current: Element) -> int:
    """Count the container boundaries between two blocks, ignoring plain wrappers and those within one article."""
    if previous.article and previous.article is current.article:
        return 0
    shallow = previous.container
    deep = current.container
    num_boundaries = 0
    while not _is_continuation(shallow, deep):
        if shallow.depth > deep.depth:
            shallow, deep = deep, shallow
        num_boundaries += (
            len(deep.blocks) > 1 or bool(deep.classes) or deep is deep.article
        )
        deep = deep.parent.container
    return num_boundaries


def _compute_block_weights(blocks: list[TextBlock]) -> list[float]:
    """Return a length weight per block, down-weighting blocks that the markup suggests are outside the article."""
    if any(block.element.article for block in blocks):
        return [
            1 if block.element.article else OUTSIDE_ARTICLE_WEIGHT for block in blocks
        ]
    headline_indices = [
        i for i, block in enumerate(blocks[:-1]) if block.element.tag == "h1"
    ]
    if len(headline_indices) != 1:
        return [1] * len(blocks)
    content_root = blocks[headline_indices[0]].element
    while headline_indices[0] + 1 not in content_root.blocks:
        content_root = content_root.parent
    return [
        1 if i in content_root.blocks else OUTSIDE_HEADLINE_WEIGHT
        for i in range(len(blocks))
    ]


def _iter_lines(blocks: list[TextBlock]) -> Iterator[tuple[TextBlock | None, float]]:
    """Yield ``(block, weighted length)`` per line. Link-heavy blocks are skipped as menus unless marked as prose."""
    previous = None
    for block, weight in zip(blocks, _compute_block_weights(blocks)):
        non_link_chars = len(block.text) - block.linked
        if (
            non_link_chars >= block.linked
            or block.element.article
            or block.element.tag == "p"
        ):
            if previous:
                yield from [(None, 0)] * (
                    LINES_PER_BOUNDARY
                    * _count_boundaries(previous.element, block.element)
                )
            yield block, max(non_link_chars, 1) * weight
            previous = block


@dataclass(frozen=True)
class LineBlockExtractor:
    """Main-text extractor based on line-block distribution.

    Line lengths are summed over ``window`` lines. A text region is detected when the sum reaches ``surge``
    characters (or the page's maximum sum, if lower) and ends when it drops to zero. The longest region is kept, along
    with any region that has at least ``share`` of its length or lies between it and the headline.
    """

    window: int = 3
    surge: int = 160
    share: float = 0.5

    def _stretches(self, lengths: list[float]) -> Iterator[range]:
        """Yield each text region's line range, trimming short runs separated by blank lines at either end."""
        prefix_sums = [0] * self.window + list(accumulate(lengths))
        window_sums = [
            end - start for start, end in zip(prefix_sums, prefix_sums[self.window :])
        ]
        threshold = min(self.surge, max(window_sums))
        for region in _find_positive_runs(window_sums, range(len(window_sums))):
            if max(window_sums[region.start : region.stop]) >= threshold:
                run_lengths = {
                    run: sum(lengths[run.start : run.stop])
                    for run in _find_positive_runs(lengths, region)
                }
                min_length = min(threshold, max(run_lengths.values()))
                long_runs = [
                    run for run, length in run_lengths.items() if length >= min_length
                ]
                yield range(long_runs[0].start, long_runs[-1].stop)

    def main_text(self, page: str) -> str:
        """Extract the main text of a page, with one block per line."""
        lines = list(_iter_lines(extract_text_blocks(page)))
        if not lines:
            return ""
        blocks, lengths = map(list, zip(*lines))
        region_lengths = {
            region: sum(lengths[region.start : region.stop])
            for region in self._stretches(lengths)
        }
        longest = max(region_lengths, key=region_lengths.get)
        headlines = (
            i
            for i in range(longest.stop)
            if blocks[i] and blocks[i].element.tag == "h1"
        )
        lead = range(max(headlines, default=longest.start), longest.stop)
        min_length = self.share * region_lengths[longest]
        selected = [
            region
            for region, length in region_lengths.items()
            if length >= min_length or region[-1] in lead
        ]
        indices = [i for region in selected for i in region if blocks[i]]
        # Add the headline separately: it is too short to reach the threshold and often has its own container.
        preceding = [block for block in blocks[: indices[0]] if block][-1:]
        headline = [
            block.text
            for block in preceding
            if block.element.tag == "h1" != blocks[indices[0]].element.tag
        ]
        return "\n".join(headline + [blocks[i].text for i in indices])


def extract_main_text(
    pages: DataFrame,
    extractor: LineBlockExtractor = LineBlockExtractor(),
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add a column with each full page's main text, excluding menus, ads, notices, forms, scripts and user comments.

    All rows are preserved, including duplicates and rows with nulls. Null, empty and boilerplate-only pages produce
    an empty string, and malformed markup never raises. An existing ``output`` column is overwritten. No shuffle is
    required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(extractor.main_text, batch.to_pylist()), pa.string())

    return pages.withColumn(output, map_texts(extract_batch, "string", html))
