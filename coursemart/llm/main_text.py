"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives each block its log-odds of being content, which become its capacity from
the source or to the sink. Edges connect each block to its previous sibling and to its neighbour on
the page, with a higher weight for neighbours that are closer in the DOM tree. The cut therefore
keeps a one-word paragraph between long ones, and drops an isolated sentence between menus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.llm.frames import materialize_and_cleanup, expand_struct
from coursemart.llm.html_blocks import (
    ARTICLE,
    CHROME,
    HEADING_TAGS,
    TextBlock,
    extract_text_blocks,
)
from coursemart.llm.min_cut import find_min_cut_source_side
from coursemart.llm.tasks import (
    Columns,
    as_strings,
    map_batches,
    make_struct_udf,
    utf8_bytes,
)

BLOCK_SEPARATOR = "\n\n"

# Hand-tuned weights, in log-odds per unit of each feature. Use `fit_block_weights` to learn others.
DEFAULT_WEIGHTS = {
    "constant": -2.0,
    "length": 1.3,
    "link_share": -4.5,
    "sentence": 0.5,
    "paragraph": 0.8,
    "heading": 1.0,
    "title": 0.5,
    "notice": -3.0,
    "in_article": 3.0,
    "beside_article": -7.0,
    "in_chrome": -14.0,
}

# Penalties, in log-odds, for assigning different labels to adjacent blocks and to siblings.
ADJACENCY_COST, SIBLING_COST = 1.2, 0.4
_CAPACITY_PER_UNIT = 100

_SENTENCE_END = re.compile("[.!?…。！？][\"'”»)]?$")
_NOTICE = re.compile(
    "©|all rights reserved|uses? cookies|privacy policy|terms of (use|service)",
    re.IGNORECASE,
)
_NOTICE_CHARS = 300

_LABELLED_BLOCKS_SCHEMA = "blocks array<struct<text: string, tag: string, log_odds: double, content: boolean>>"


def _extract_features(blocks: list[TextBlock]) -> Iterator[dict[str, float]]:
    """Yield the features of each block on a page, with the same keys as `DEFAULT_WEIGHTS`."""
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.region] += len(block.text) * (1 - block.link_share)
    article_share = non_link_chars[ARTICLE] / (
        non_link_chars[ARTICLE] + non_link_chars[None] + 1
    )
    for text, tag, link_share, region, *_ in blocks:
        yield {
            "constant": 1.0,
            "length": min(math.log1p(len(text) / 25), 3.0),
            "link_share": link_share,
            "sentence": bool(_SENTENCE_END.search(text[-2:])),
            "paragraph": tag in ("p", "blockquote", "pre"),
            "heading": tag in HEADING_TAGS,
            "title": tag == "h1",
            "notice": not region
            and len(text) < _NOTICE_CHARS
            and bool(_NOTICE.search(text)),
            "in_article": region == ARTICLE,
            "beside_article": 0.0 if region else math.sqrt(article_share),
            "in_chrome": region == CHROME,
        }


def _build_edges(blocks: list[TextBlock]) -> Iterator[tuple[int, int, int]]:
    for i, block in enumerate(blocks[1:], 1):
        yield i - 1, i, round(
            _CAPACITY_PER_UNIT * ADJACENCY_COST / max(block.steps - 1, 1)
        )
        if block.sibling is not None:
            yield block.sibling, i, round(_CAPACITY_PER_UNIT * SIBLING_COST)


def _label_blocks(html: str, weights: Mapping[str, float]) -> list[tuple]:
    blocks = extract_text_blocks(html)
    log_odds = [
        sum(features[name] * weights[name] for name in features)
        for features in _extract_features(blocks)
    ]
    labels = find_min_cut_source_side(
        [round(_CAPACITY_PER_UNIT * gain) for gain in log_odds], _build_edges(blocks)
    )
    return [
        (block.text, block.tag, *rest) for block, *rest in zip(blocks, log_odds, labels)
    ]


def _label_pages(pages: pa.Array, weights: Mapping[str, float]) -> Columns:
    return [[_label_blocks(html, weights) for html in as_strings(pages)]]


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the main `text` extracted from `html`, its `n_chars`, and all labelled `blocks`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order by a blank line. Ties are resolved in favour of keeping a block.

    Null, empty and textless pages produce empty text. Malformed markup is repaired much as in a
    browser, and long or deeply nested pages are not truncated. Rows are processed independently, so
    ids and duplicates do not matter and there is no shuffle. Other columns pass through unless they
    share a name with an output column, and empty input returns no rows.
    """
    label_udf = make_struct_udf(
        pages.sparkSession,
        partial(_label_pages, weights=dict(weights)),
        _LABELLED_BLOCKS_SCHEMA,
    )
    content_blocks = F.filter("blocks", lambda block: block["content"])
    return (
        expand_struct(pages, label_udf(utf8_bytes("html")))
        .withColumn("text", F.concat_ws(BLOCK_SEPARATOR, content_blocks["text"]))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _build_training_rows(pages: pa.Array, texts: pa.Array) -> Iterator[Columns]:
    labels, feature_rows = [], []
    for html, text in zip(as_strings(pages), as_strings(texts)):
        blocks, content_texts = extract_text_blocks(html), set(
            text.split(BLOCK_SEPARATOR)
        )
        labels += [float(block.text in content_texts) for block in blocks]
        feature_rows += [
            [float(features[name]) for name in DEFAULT_WEIGHTS]
            for features in _extract_features(blocks)
        ]
    yield labels, feature_rows


def fit_block_weights(
    examples: DataFrame, reg_param: float = 0.001
) -> dict[str, float]:
    """Fit weights for `extract_main_text` on pages with `html` and ground-truth `text`."""
    pairs = examples.select(utf8_bytes("html"), utf8_bytes("text"))
    training_df = materialize_and_cleanup(
        map_batches(pairs, _build_training_rows, "label double, features array<double>")
    )
    vectorized_df = training_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=reg_param).fit(vectorized_df)
    weights = dict(zip(DEFAULT_WEIGHTS, model.coefficients.toArray().tolist()))
    return weights | {"constant": weights["constant"] + model.intercept}
