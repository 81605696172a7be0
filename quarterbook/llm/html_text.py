"""Main content extraction from web pages using tag-path ratios.

See Wu, Li, Hu and Wu, "Web news extraction via path ratios" (CIKM 2013). An article's paragraphs
share a tag path and contain more text and punctuation than menus and teasers. The steps are:

1. *Aggregate.* For each path, count non-link characters and punctuation, per parent element and
   per block. These features are down-weighted by distance from the headline, and paths marked as
   boilerplate are excluded.
2. *Smooth.* Propagate features to nearby paths in the tree, decaying with distance. This retains
   the short lists, quotes and headings between an article's paragraphs.
3. *Fuse.* Score each path as the geometric mean of its four features.
4. *Threshold.* Keep the blocks whose paths reach a minimum fraction of the top score.

Each page is processed independently, in time linear in its length, with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.llm.columns import apply_in_chunks, sanitize_text
from quarterbook.llm.html_blocks import HEADINGS, Block, TagPath, parse_blocks

MIN_SHARE = 0.35

# Decay factors applied to a path's features when exiting or entering a layout container.
_LEAVING_A_BOX, _ENTERING_A_BOX = 0.3, 0.25
_ARTICLE_EXIT_DECAY = 0.001
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")


def with_main_text(pages: DataFrame, min_score_ratio: float = MIN_SHARE) -> DataFrame:
    """Add ``text``: the content blocks of ``html`` in document order, separated by blank lines.

    The text is empty if the HTML is null, empty or only boilerplate. Malformed markup is parsed on
    a best-effort basis, and HTML without tags is one block. Tied paths are treated the same.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, min_score_ratio) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", apply_in_chunks(extract_batch, sanitize_text("html"), "string")
    )


def extract_main_text(html: str, min_score_ratio: float = MIN_SHARE) -> str:
    """Extract the main text from a single page."""
    paths, blocks = parse_blocks(html)
    blocks = [block for block in blocks if not block.path.furniture]
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)

    weights = _proximity_weights(
        paths, next((path for path in blocks_by_path if path.tag == "h1"), paths[0])
    )
    features = {
        path: [weights[path] * feature for feature in _density_features(path_blocks)]
        for path, path_blocks in blocks_by_path.items()
        if not _is_link_list(path_blocks)
    }
    smoothed = _smooth_features(paths, features)
    scores = {path: math.prod(smoothed[path]) ** (1 / 4) for path in features}
    threshold = min_score_ratio * max(scores.values(), default=0)

    content, is_content = [], False
    for block in reversed(blocks):
        meets_threshold = block.path in scores and scores[block.path] >= threshold
        is_content = meets_threshold or (is_content and block.path.tag in HEADINGS)
        if is_content:
            content.append(block.text)
    return "\n\n".join(reversed(content))


def _is_link_list(blocks: list[Block]) -> bool:
    """Return whether a path is mostly link text. Article paragraphs and headings are exempt."""
    path = blocks[0].path
    if path.in_article and (path.tag == "p" or path.tag in HEADINGS):
        return False
    return sum(block.link_chars - 2 / 3 * len(block.text) for block in blocks) > 0


def _density_features(blocks: list[Block]) -> tuple[float, ...]:
    """Return text and punctuation density per parent element and per block.

    Counts use add-one smoothing to avoid zeros.
    """
    n_chars = 1 + sum(len(block.text) - block.link_chars for block in blocks)
    n_punct = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_parents = (blocks[0].path.parent or blocks[0].path).elements
    return (
        n_chars / n_parents,
        n_chars / len(blocks),
        n_punct / n_parents,
        n_punct / len(blocks),
    )


def _proximity_weights(paths: list[TagPath], headline: TagPath) -> dict[TagPath, float]:
    """Return per-path weights that decay with each container exited on the way from the headline."""
    weights = {headline: 1.0}
    while headline.parent:
        weights[headline.parent] = weights[headline] * _exit_decay(headline)
        headline = headline.parent
    for path in paths[1:]:
        weights.setdefault(path, weights[path.parent])
    return weights


def _smooth_features(
    paths: list[TagPath], features: dict[TagPath, list]
) -> dict[TagPath, list]:
    """Propagate feature maxima up the path tree and then back down, with decay."""
    smoothed = defaultdict(lambda: [0, 0, 0, 0], features)

    def propagate(source: TagPath, target: TagPath, decay: float) -> None:
        smoothed[target] = list(
            map(max, smoothed[target], [decay * value for value in smoothed[source]])
        )

    for path in reversed(paths[1:]):
        propagate(path, path.parent, _exit_decay(path))
    for path in paths[1:]:
        propagate(path.parent, path, _ENTERING_A_BOX if path.is_box else 1.0)
    return smoothed


def _exit_decay(path: TagPath) -> float:
    if path.in_article:
        return 1.0 if path.parent.in_article else _ARTICLE_EXIT_DECAY
    return _LEAVING_A_BOX if path.is_box else 1.0
