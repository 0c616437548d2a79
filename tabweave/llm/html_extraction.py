"""Main-text extraction by text-to-tag ratio (Weninger et al., *CETR: Content Extraction via Tag Ratios*, 2010).

A line's ratio is its number of non-link characters per tag. Tag types, class and id names, and the headline position
only scale that ratio. The ratios are smoothed with a Gaussian kernel and thresholded into two clusters. The content
region is the container with the most text in the high cluster, plus the adjacent high-cluster runs that continue it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from tabweave.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    WRAPPER_WORDS,
    Element,
    Line,
    Page,
)
from tabweave.llm.tasks import with_text_columns

SMOOTHING_SIGMA = 1.0
MAX_LINK_DENSITY = 0.7

# Cap on a line's tag count. Any further preceding tags are wrappers of its container and say nothing about the line.
TELLING_TAGS = 16

# Ratio multipliers for lines in boilerplate, in an article or main element, and in the headline's body text.
FURNITURE_FACTOR = 1 / 256
DECLARED_FACTOR = 4
LEADING_FACTOR = 256

# Multiplier used while locating that body text, for boilerplate whose name could also denote a layout wrapper.
WRAPPER_FACTOR = 1 / 16

# Minimum characters per tag, after scaling, for a line to count as content, even on a page with little text.
MIN_RATIO = 2

# Containers that subdivide an article. A div is excluded because it could just as well hold unrelated content.
SECTION_TAGS = ("section", "article", "td")


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article text, one block per line. Does not shuffle.

    Character references are decoded and whitespace within a block is collapsed to a single space. Pages are never
    truncated. A null or empty page, or one with no article, produces an empty string, and malformed markup is parsed on
    a best-effort basis. All rows are preserved, including duplicates, and empty input produces empty output. An
    existing ``text`` column is replaced.
    """
    return with_text_columns(
        pages,
        lambda batch: [
            [extract_main_text(page.decode(errors="replace")) for page in batch]
        ],
        "text string",
        html_col,
    )


def extract_main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    if not (page := Page.parse(html)).lines:
        return ""
    layout = _Layout(page)
    # Log-transform so that one very long paragraph cannot form the high cluster on its own.
    smoothed = gaussian_smooth(np.log1p(layout.ratios))
    is_dense = high_cluster(smoothed) & (smoothed >= np.log1p(MIN_RATIO))
    return "\n".join(line.text for line in layout.content(smoothed, is_dense))


def gaussian_smooth(values: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, padding both ends with the edge values."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def high_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the high cluster in the two-cluster split with the least squared error.

    The low centroid is fixed at 0 so that a page that is almost all article is not split within the article.
    """
    descending = np.sort(values)[::-1]
    return (
        values
        >= descending[
            np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1))
        ]
    )


class _Layout:
    """The scaled text-to-tag ``ratios`` of a page's lines, and the layout features used to scale them."""

    def __init__(self, page: Page):
        self.page, self.lines = page, page.lines
        self.holders = [line.block.holder for line in self.lines]
        self.is_heading = np.array(
            [line.block.tag in HEADING_TAGS for line in self.lines]
        )
        non_link_chars, tag_counts = np.array(
            [(len(line.text) - line.link_chars, line.tags) for line in self.lines]
        ).T
        raw_ratios = np.maximum(non_link_chars, 0) / np.minimum(
            tag_counts, TELLING_TAGS
        )
        raw_ratios[_link_heavy_line_mask(self.lines)] = 0

        self.headline = self._find_headline(self._factors(self._inside_marked()))
        lead_container = self._find_leading(raw_ratios)
        # The lead container and its ancestors are never boilerplate, regardless of their names.
        self.in_furniture = self._inside_marked(
            but=set(_self_and_ancestors(lead_container))
        )
        self.ratios = raw_ratios * self._factors(self.in_furniture)
        if lead_container:
            is_continuation = {
                container: self._continues(lead_container, container)
                for container in set(self.holders)
            }
            self.ratios[
                ~self.in_furniture & list(map(is_continuation.get, self.holders))
            ] *= LEADING_FACTOR

    def content(self, smoothed: np.ndarray, is_dense: np.ndarray) -> list[Line]:
        """Return the lines of the content region, excluding boilerplate and menu lines below the cluster threshold."""
        signed_scores = np.where(is_dense, smoothed, -smoothed)
        if (
            main_container := self._strongest(signed_scores, self.ratios * is_dense)
        ) is None:
            return []
        in_menu = self._in_menus(main_container)
        below_threshold = np.log1p(self.ratios) < smoothed[is_dense].min()
        candidate_indices = np.flatnonzero(
            ~((self.in_furniture | in_menu) & below_threshold)
        ).tolist()
        runs = [
            list(run) for _, run in groupby(candidate_indices, self.holders.__getitem__)
        ]
        if not (
            main_run_indices := [
                i
                for i, run in enumerate(runs)
                if self.holders[run[0]] is main_container
            ]
        ):
            return []

        def find_boundary_run(boundary: int, step: int) -> list[int]:
            for i in range(boundary + step, len(runs) if step > 0 else -1, step):
                gap = slice(runs[min(i, i - step)][-1], runs[max(i, i - step)][0])
                if (in_menu[gap] & ~self.in_furniture[gap]).any():
                    break
                if (
                    self._continues(main_container, self.holders[runs[i][0]])
                    and is_dense[runs[i]].any()
                ):
                    boundary = i
                elif not self.is_heading[runs[i]].all():
                    break
            return runs[boundary]

        first = self._opening(
            find_boundary_run(main_run_indices[0], -1)[0], main_container, in_menu
        )
        last = find_boundary_run(main_run_indices[-1], 1)[-1]
        return [self.lines[i] for i in candidate_indices if first <= i <= last]

    def _strongest(
        self, signed_scores: np.ndarray, dense_ratios: np.ndarray
    ) -> Element | None:
        """Return the container with the most high-cluster text, among those that are mostly in the high cluster."""
        net_scores, ratio_sums = Counter(), Counter()
        for container, score, ratio in zip(
            self.holders, signed_scores.tolist(), dense_ratios.tolist()
        ):
            net_scores[container] += score
            ratio_sums[container] += ratio
        return max(
            (container for container in net_scores if net_scores[container] > 0),
            key=ratio_sums.get,
            default=None,
        )

    def _continues(self, main_container: Element, container: Element) -> bool:
        """Check whether ``container`` continues the article in ``main_container``.

        An article can continue in nested containers and in containers with the same structure, even one per paragraph.
        """
        if container is main_container:
            return True
        has_headline = (
            self.headline is not None and self.holders[self.headline] is main_container
        )
        if container.shape == main_container.shape:
            return main_container.tag == "section" or not has_headline
        parent = container.parent and container.parent.holder
        if main_container.tag == "body" or parent is None:
            return False
        if parent is main_container or (
            parent.tag in SECTION_TAGS and parent.parent.holder is main_container
        ):
            return True
        main_parent = main_container.parent.holder
        return (
            main_parent.tag == "article"
            and not has_headline
            and main_parent in (container, parent)
        )

    def _opening(self, first: int, main_container: Element, in_menu: np.ndarray) -> int:
        """Return the index of the region's first line, extended back to include the headline and lead if possible.

        The region is not extended if a menu separates it from the headline and they share no ancestor below ``body``.
        """
        headline = first - 1 if self.headline is None else self.headline
        if (
            not 0 <= headline < first
            or not self.is_heading[headline]
            or self.in_furniture[headline]
        ):
            return first
        common_ancestors = {*_self_and_ancestors(main_container)} & {
            *_self_and_ancestors(self.holders[headline])
        }
        is_separated = (
            all(element.tag in ("html", "body") for element in common_ancestors)
            and in_menu[headline:first].any()
        )
        return first if is_separated else headline

    def _find_headline(self, factors: np.ndarray) -> int | None:
        headings = (
            (i, self.lines[i]) for i in np.flatnonzero(self.is_heading).tolist()
        )
        candidates = [
            i
            for i, line in headings
            if line.block.tag == "h1" or line.text in self.page.title
        ]
        return max(
            candidates, key=lambda i: len(self.lines[i].text) * factors[i], default=None
        )

    def _find_leading(self, raw_ratios: np.ndarray) -> Element | None:
        """Find the lead container, which holds the body text that follows the headline.

        Prefer the most text-heavy container within the headline's own, or else a text-heavy one shortly after it.
        """
        headline_container = (
            None if self.headline is None else self.holders[self.headline]
        )
        ancestors = {
            element
            for element in _self_and_ancestors(headline_container)
            if element.tag in CONTAINER_TAGS
        }
        wrappers = {block for block in self.page.blocks if block.marks <= WRAPPER_WORDS}
        weights = np.sqrt(
            raw_ratios
            * np.maximum(
                self._factors(self._inside_marked(but=ancestors)), WRAPPER_FACTOR
            )
        )
        weights[self._inside_marked(but=ancestors | wrappers) | self.is_heading] = 0
        if headline_container is not None:
            weights[: self.headline] = 0
            in_headline_container = self._inside(
                {headline_container} if headline_container.tag != "body" else set()
            )
            if weights[in_headline_container].any():
                weights *= in_headline_container * [
                    1 + (container is headline_container) for container in self.holders
                ]
            else:
                container_ranks = {}
                for i in np.flatnonzero(weights).tolist():
                    weights[i] *= 0.5 ** container_ranks.setdefault(
                        self.holders[i], len(container_ranks)
                    )
        scores = Counter()
        for i in np.flatnonzero(weights).tolist():
            scores[self.holders[i]] += weights[i]
        return max(scores, key=scores.get, default=headline_container)

    def _inside_marked(self, but: set[Element] = frozenset()) -> np.ndarray:
        boilerplate_blocks = {block for block in self.page.blocks if block.marks} - but
        return self._inside(boilerplate_blocks) | [
            line.is_marked for line in self.lines
        ]

    def _inside(self, elements: set[Element]) -> np.ndarray:
        subtree_blocks = set(elements)
        for block in self.page.blocks:
            if block.parent in subtree_blocks:
                subtree_blocks.add(block)
        return np.array([line.block in subtree_blocks for line in self.lines])

    def _factors(self, in_boilerplate: np.ndarray) -> np.ndarray:
        in_article = np.array([line.block.is_declared for line in self.lines])
        return np.where(
            in_boilerplate, FURNITURE_FACTOR, np.where(in_article, DECLARED_FACTOR, 1)
        )

    def _in_menus(self, main_container: Element) -> np.ndarray:
        """Return a mask of menu lines. Links in the article's flow, or alone in one of its lists, are not menus."""
        line_counts = Counter(line.block.box for line in self.lines)

        def is_in_article_flow(box: Element) -> bool:
            return box.shape == main_container.shape or (
                line_counts[box] == 1
                and (box.holder is main_container or box.tag == "td")
            )

        return (
            _link_heavy_line_mask(self.lines)
            & ~self.is_heading
            & [not is_in_article_flow(line.block.box) for line in self.lines]
        )


def _link_heavy_line_mask(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of the lines whose nearest list or container has a link density above ``MAX_LINK_DENSITY``."""
    excess_link_chars = Counter()
    for line in lines:
        excess_link_chars[line.block.box] += line.link_chars - MAX_LINK_DENSITY * len(
            line.text
        )
    return np.array([excess_link_chars[line.block.box] > 0 for line in lines])


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
