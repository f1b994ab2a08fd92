"""Main text extraction from web pages, using a minimum cut over their text blocks.

A logistic classifier scores each block with its log-odds of being content, which set the capacity of its
source or sink edge. Smoothness edges link each block to the previous block and to its previous sibling,
with higher weights for blocks that are closer in the DOM tree. The cut therefore keeps a short line inside an
article and drops a long one inside a menu. Tags and class names supply only some of the features, and
every block has smoothness edges, so text features and neighbouring blocks can outweigh a misleading name.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from plumbline.llm.html_blocks import TextBlock, Element, read_blocks
from plumbline.llm.min_cut import minimum_cut
from plumbline.llm.workers import derived_column, map_column, sanitize_text

# Prior log-odds weight of each block feature: text and structure features first, then markup features.
PRIOR_WEIGHTS = {
    "bias": -0.8,
    "log_length": 0.5,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "paragraph": 0.3,
    "title": 2.5,
    "in_densest": 2.0,
    "outside_densest": -1.8,
    "furniture": -6.5,
    "doubtful_name": -1.5,
    "inside_main": 2.0,
    "outside_main": -3.0,
}
_NUM_MARKUP_FEATURES = 4

# Penalties, in log-odds, for cutting a block from the previous block and from an earlier sibling.
_ADJACENT, _SIBLING = 1.2, 0.6
_MAX_DISTANCE = 8

_CAPACITY_PER_LOG_ODDS = 20
_TYPICAL_CHARS = 80
_SIBLING_PROSE_RATIO = 0.3
_WRAPPED_TEXT_RATIO = 0.25
_SENTENCE_ENDS = tuple(".!?…。！？\"”'’)")

# Strength of the L2 regularisation towards the prior. Pages with semantic markup are a biased sample of all pages.
_PRIOR_STRENGTH = 0.25
_NEWTON_STEPS = 8


def _features(blocks: Sequence[TextBlock]) -> list[tuple[float, ...]]:
    """Return each block's feature vector, in the order of :data:`PRIOR_WEIGHTS`."""
    densest_flags = _in_densest_subtree(blocks)
    has_main_markup = _has_main_content_markup(blocks)
    return [
        (
            1.0,
            min(math.log(len(text) / _TYPICAL_CHARS), 2.0),
            link_chars / len(text),
            float(text.endswith(_SENTENCE_ENDS)),
            float(element.tag == "p"),
            float(element.tag == "h1"),
            float(in_densest),
            float(not in_densest),
            float(element.in_furniture),
            float(element.in_doubt),
            float(
                element.main is not None
                and not element.in_furniture
                and not element.in_doubt
            ),
            float(element.main is None and has_main_markup),
        )
        for (text, link_chars, element), in_densest in zip(
            blocks, densest_flags, strict=True
        )
    ]


def _has_main_content_markup(blocks: Sequence[TextBlock]) -> bool:
    return any(
        block.element.main and not block.element.in_furniture for block in blocks
    )


def _find_densest_element(blocks: Sequence[TextBlock]) -> Element | None:
    """Return the element whose children and grandchildren contain the most non-link text.

    The result expands to the enclosing article or, if siblings with the same tag and attributes contain enough
    text, to their parent. If the page marks no other main content, text in elements that could be either
    boilerplate or a page wrapper counts at a reduced weight.
    """
    scores: Counter[Element] = Counter()
    has_main_markup = _has_main_content_markup(blocks)
    for text, link_chars, element in blocks:
        chars = len(text) - link_chars
        if element.in_furniture:
            wrapper, main = element.furniture, element.main
            may_wrap = wrapper.hints.may_wrap or (
                main is not None and main.depth > wrapper.depth
            )
            chars *= _WRAPPED_TEXT_RATIO if may_wrap and not has_main_markup else 0
        elif element.in_doubt and element.main is None:
            chars *= 0 if has_main_markup else _WRAPPED_TEXT_RATIO
        if chars and element.parent:
            scores[element.parent] += chars
            if element.parent.parent:
                scores[element.parent.parent] += chars / 2
    best = max(scores, key=scores.get, default=None)
    if best is None or best.article:
        return best and best.article
    siblings = [
        node
        for node in scores
        if (node.parent, node.tag, node.attributes)
        == (best.parent, best.tag, best.attributes)
    ]
    return (
        best.parent
        if sum(map(scores.get, siblings)) >= (1 + _SIBLING_PROSE_RATIO) * scores[best]
        else best
    )


def _in_densest_subtree(blocks: Sequence[TextBlock]) -> list[bool]:
    in_subtree: dict[Element | None, bool] = {None: False}
    if densest := _find_densest_element(blocks):
        densest.mark_as_content()
        in_subtree[densest] = True
    for block in blocks:
        path, element = [], block.element
        while element not in in_subtree:
            path.append(element)
            element = element.parent
        in_subtree.update(dict.fromkeys(path, in_subtree[element]))
    return [in_subtree[block.element] for block in blocks]


def _smoothness_edges(blocks: Sequence[TextBlock]) -> Iterator[tuple[int, int, float]]:
    last_index_by_parent: dict[Element | None, int] = {}
    for index, (_, _, element) in enumerate(blocks):
        if index:
            yield index - 1, index, _ADJACENT / max(
                _tree_distance(blocks[index - 1].element, element) - 1, 1
            )
        if (
            sibling := last_index_by_parent.get(element.parent, index - 1)
        ) != index - 1:
            yield sibling, index, _SIBLING
        last_index_by_parent[element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    steps = 0
    while left is not right and steps < _MAX_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        steps += 1
    return steps


def extract_main_blocks(
    html: str, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> list[str]:
    """Return the text of each block on the content side of the page's minimum cut, in document order."""
    blocks = read_blocks(html)
    coefs = [weights[name] for name in PRIOR_WEIGHTS]
    gains = [
        round(sum(map(float.__mul__, vector, coefs)) * _CAPACITY_PER_LOG_ODDS)
        for vector in _features(blocks)
    ]
    edges = (
        (u, v, round(penalty * _CAPACITY_PER_LOG_ODDS))
        for u, v, penalty in _smoothness_edges(blocks)
    )
    return [
        block.text
        for block, is_content in zip(blocks, minimum_cut(gains, edges), strict=True)
        if is_content
    ]


def _extract_main_text_batch(
    weights: Mapping[str, float], separator: str, pages: pa.Array
) -> pa.Array:
    return pa.array(
        [
            separator.join(extract_main_blocks(html, weights))
            for html in pages.to_pylist()
        ],
        pa.string(),
    )


def _build_training_examples(pages: pa.Array) -> list[list]:
    """Build (features, label) pairs from the unambiguous blocks of each page that marks its main content.

    Each block is also emitted with its markup features zeroed, since those alone would determine every label.
    """
    examples = []
    for blocks in map(read_blocks, pages.to_pylist()):
        labelled = [
            (variant, element.main is not None and not element.in_furniture)
            for features, (_, _, element) in zip(_features(blocks), blocks, strict=True)
            for variant in (
                features,
                features[:-_NUM_MARKUP_FEATURES] + (0.0,) * _NUM_MARKUP_FEATURES,
            )
            if not element.in_doubt
        ]
        examples.append(labelled if _has_main_content_markup(blocks) else [])
    return [examples]


def fit_block_classifier(
    pages: DataFrame,
    *,
    sample_pages: int = 500,
    sample_blocks: int = 10_000,
    html_col: str = "html",
) -> dict[str, float]:
    """Fit the feature weights, using markup such as ``<article>`` as weak labels.

    Uses at most ``sample_blocks`` blocks from ``sample_pages`` distinct pages, both sampled by hash.
    The model is a class-balanced logistic regression, regularised towards :data:`PRIOR_WEIGHTS`. The
    prior weights are returned unchanged if the sample lacks either class.
    """
    hashed_df = pages.select(sanitize_text(html_col).alias("html")).withColumn(
        "draw", xxhash64("html")
    )
    sample_keys_df = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(sample_pages)
    )
    sample_df = hashed_df.join(
        broadcast(sample_keys_df), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    output_schema = "blocks array<struct<features: array<double>, is_content: boolean>>"
    blocks_df = map_column(
        sample_df, col("draw"), col("html"), _build_training_examples, output_schema
    ).select("draw", posexplode("blocks"))
    rows = (
        blocks_df.orderBy(xxhash64("draw", "pos"))
        .limit(sample_blocks)
        .select("col.*")
        .collect()
    )
    labels = np.array([row.is_content for row in rows], bool)
    if labels.all() or not labels.any():
        return dict(PRIOR_WEIGHTS)
    features = np.array([row.features for row in rows])
    sample_weights = 0.5 / np.where(labels, labels.sum(), (~labels).sum())
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (
            sample_weights * (predicted - labels)
        ) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        weights = weights - np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient
        )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist(), strict=True))


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    *,
    separator: str = " ",
    html_col: str = "html",
) -> DataFrame:
    """Replace the HTML column with ``text``: each page's content blocks in order, joined by ``separator``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and reader
    comments are removed. A null or empty page, or one without content, yields an empty string. Malformed
    HTML is parsed on a best-effort basis, with no limit on page length or nesting depth. Other columns are
    preserved, except that an existing ``text`` column is overwritten. Does not trigger a shuffle.
    """
    extract_fn = partial(
        _extract_main_text_batch,
        {name: float(weight) for name, weight in weights.items()},
        separator,
    )
    extracted_df = pages.withColumn(
        "text",
        derived_column(
            pages.sparkSession, sanitize_text(html_col), extract_fn, "string"
        ),
    )
    return extracted_df if html_col.lower() == "text" else extracted_df.drop(html_col)
