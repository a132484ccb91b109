"""Main content extraction from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010).
"""

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.batches import to_python_strings, apply_text_udf
from txnrisk.llm.columns import sanitize_text
from txnrisk.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line, parse_lines

_CLUSTERING_ROUNDS = 20
# Weight of a dense line in the scores of its three nearest containers, innermost first.
_CONTAINER_WEIGHTS = (1.0, 0.5, 0.25)
# Score multiplier for containers that hold the title or are marked up as part of an article.
_LANDMARK_ODDS = 4
# Allow for a byline and a date between a title and the body text.
_LINES_BELOW_TITLE = 3


def compute_text_to_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return the number of text characters per tag for each line, excluding link text and boilerplate."""
    return np.array(
        [
            0 if line.block.furniture else line.plain_characters / max(line.tags, 1)
            for line in lines
        ],
        float,
    )


def gaussian_smooth(values: np.ndarray, deviation: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel whose standard deviation is `deviation` lines."""
    radius = int(np.ceil(3 * deviation))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / deviation) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def compute_content_threshold(values: np.ndarray) -> float:
    """Return the decision boundary between two k-means clusters, with the markup centroid fixed at 0."""
    threshold = values.mean() / 2
    for _ in range(_CLUSTERING_ROUNDS):
        previous = threshold
        threshold = values[values >= threshold].mean() / 2
        if threshold == previous:
            break
    return threshold


def _find_title_containers(lines: list[Line], title_indices: list[int]) -> set[Element]:
    """Return the container of the paragraph just after each title, falling back to the title's own container."""
    containers = set()
    for i in title_indices:
        next_blocks = (line.block for line in lines[i + 1 : i + 1 + _LINES_BELOW_TITLE])
        containers.add(
            next(
                (
                    block
                    for block in next_blocks
                    if block.tag == "p" and not block.furniture
                ),
                lines[i].block,
            ).box
        )
    return containers


def _find_article_elements(
    dense_lines: list[Line], title_containers: set[Element], elements: list[Element]
) -> set[Element]:
    """Return the container that scores highest on dense text, its matching siblings, and their descendants."""
    scores = Counter()
    for line in dense_lines:
        for container, weight in zip(line.block.boxes(), _CONTAINER_WEIGHTS):
            scores[container] += weight * line.plain_characters

    def get_boosted_score(container: Element) -> float:
        return scores[container] * (
            _LANDMARK_ODDS if container.article or container in title_containers else 1
        )

    best = max(scores, key=get_boosted_score)
    best = best.article or best
    region = set()
    for element in elements:
        matches_best = best.classes and (
            element.parent,
            element.tag,
            element.classes,
        ) == (best.parent, best.tag, best.classes)
        if (
            element is best
            or (matches_best and element in scores and not best.article)
            or element.parent in region
        ):
            region.add(element)
    return region


def extract_article_text(html: str, deviation: float = 1.0) -> str:
    """Extract a page's article text, one block per line in document order.

    Ratios are smoothed and then clustered on a log scale, so that one very long paragraph does not make the
    others look sparse. Dense lines determine the article region. Headings, short paragraphs and table cells in
    that region are also kept, since thresholding alone would drop them at the article's edges.
    """
    lines, elements = parse_lines(html)
    ratios = compute_text_to_tag_ratios(lines)
    if not ratios.any():
        return ""
    density = np.log1p(gaussian_smooth(ratios, deviation))
    dense_mask = (density >= compute_content_threshold(density[ratios > 0])) & (
        ratios > 0
    )
    title_indices = [
        i
        for i, line in enumerate(lines)
        if line.block.tag == "h1" and not line.block.furniture
    ]
    region = _find_article_elements(
        list(compress(lines, dense_mask)),
        _find_title_containers(lines, title_indices),
        elements,
    )

    def is_article_line(line: Line, is_dense: bool) -> bool:
        block = line.block
        if block.furniture or block not in region:
            return False
        if 5 * line.plain_characters < len(line.text):
            return block.tag == "p" or block.tag in HEADING_TAGS
        return (
            is_dense
            or block.tag in PROSE_TAGS
            or block.tag in ("td", "th")
            or block.article is not None
        )

    content_indices = [
        i for i, line in enumerate(lines) if is_article_line(line, dense_mask[i])
    ]
    if content_indices and not set(title_indices) & set(content_indices):
        content_indices[:0] = [
            i
            for i in title_indices
            if ratios[i] and 0 < content_indices[0] - i <= _LINES_BELOW_TITLE
        ][-1:]
    return "\n".join(lines[i].text for i in content_indices)


def extract_main_text(
    pages: DataFrame, output_col: str = "text", deviation: float = 1.0
) -> DataFrame:
    """Extract the article text from each page's full `html` into `output_col`, replacing it if it exists.

    Character references are decoded and whitespace within a block is collapsed. Pages that are null, empty or
    have no article yield an empty string, and malformed HTML is parsed on a best-effort basis. Rows are
    processed independently without a shuffle, so duplicates get identical results, other columns pass through,
    and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(html, deviation)
                for html in to_python_strings(html_batch)
            ],
            pa.string(),
        )

    return pages.withColumn(
        output_col, apply_text_udf(extract_batch, "string", sanitize_text("html"))
    )
