"""Extract the main text of web pages using shallow text features (based on Kohlschütter et al., WSDM 2010).

Each page is flattened into text blocks. A decision tree trained on a few labelled pages classifies each block as
content or boilerplate from its word count and link density, those of its two neighbours, and a few hints from its
ancestor elements. Pages are processed independently, so there is no shuffle.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.arrays import (
    SLICE_BYTES,
    decode_texts,
    counts_to_offsets,
    chunk_by_size,
    mark_run_starts,
)
from quartier.llm.decision_tree import Split, classify, grow_tree_per_value
from quartier.llm.html_blocks import NO_ASIDE, SURELY_ASIDE, Block, extract_text_blocks

_BASE_FEATURES = ("n_words", "link_density", "is_heading", "is_prose", "in_header")
FEATURES = (
    *_BASE_FEATURES,
    "previous_n_words",
    "previous_link_density",
    "next_n_words",
    "next_link_density",
    "placement",
)

# Block placement categories: in an element marked as the article; in the container with the most body text; in a
# direct child of that container; elsewhere; outside the marked article or in boilerplate (navigation, ads, etc.).
IN_ARTICLE, IN_MAIN_CONTAINER, JUST_INSIDE, ELSEWHERE, ASIDE = range(5)

# Word count multiplier for a container or article that contains a title.
_TITLE_BONUS = 5
# Article markup is assumed to cover the whole article unless this many times more words lie outside it.
_ASIDE_WORD_RATIO = 4


def _global_element_ids(element_ids: np.ndarray, page_ids: np.ndarray) -> np.ndarray:
    """Map per-page element ids to consecutive ids that are unique across pages."""
    return np.unique((page_ids << 32) + element_ids.astype(int), return_inverse=True)[1]


def _in_aside(
    cols: dict[str, np.ndarray], page_ids: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks inside an aside.

    A candidate aside is excluded if it wraps a titled article with far more words than lie outside all asides.
    """
    aside_ids = _global_element_ids(cols["aside"], page_ids)
    is_outside = cols["aside"] == NO_ASIDE
    n_titles, article_words = (
        np.bincount(aside_ids, weights * cols["in_article"])[aside_ids]
        for weights in (cols["is_title"], n_words)
    )
    wraps_article = (n_titles > 0) & (
        article_words
        > _ASIDE_WORD_RATIO * np.bincount(page_ids, n_words * is_outside)[page_ids]
    )
    return (cols["aside"] == SURELY_ASIDE) | ~(is_outside | wraps_article)


def _classify_placement(
    cols: dict[str, np.ndarray], page_ids: np.ndarray
) -> np.ndarray:
    plain_words = cols["n_words"] * (cols["link_density"] < 0.5)
    in_aside = _in_aside(cols, page_ids, plain_words)
    in_article = cols["in_article"] > 0
    body_words = plain_words * ~in_aside
    titles = cols["is_title"] * (in_article | (cols["in_header"] == 0))

    def score_groups(
        group_ids: np.ndarray, mask: np.ndarray | bool = True
    ) -> np.ndarray:
        bonus = np.where(np.bincount(group_ids, titles * mask) > 0, _TITLE_BONUS, 1)
        return (np.bincount(group_ids, body_words * mask) * bonus)[group_ids]

    # Treat a container whose only block is not prose-tagged as a paragraph of its parent container.
    container_ids = _global_element_ids(cols["container"], page_ids)
    is_paragraph = (np.bincount(container_ids)[container_ids] == 1) & (
        cols["is_prose"] == 0
    )
    parent_ids = np.where(is_paragraph, cols["outer_container"], cols["container"])
    main_container = parent_ids[
        np.lexsort(
            [-score_groups(_global_element_ids(parent_ids, page_ids)), page_ids]
        )[mark_run_starts(page_ids)]
    ][page_ids]
    has_article = (
        _ASIDE_WORD_RATIO * score_groups(page_ids, in_article)
        > np.bincount(page_ids, body_words * ~in_article)[page_ids]
    )
    conditions = {
        ASIDE: in_aside | (has_article & ~in_article),
        IN_ARTICLE: in_article,
        IN_MAIN_CONTAINER: cols["container"] == main_container,
        JUST_INSIDE: cols["outer_container"] == main_container,
    }
    return np.select(list(conditions.values()), list(conditions), ELSEWHERE)


def block_features(pages: list[list[Block]]) -> np.ndarray:
    """Build the ``FEATURES`` matrix with one row per block. Neighbour features are zero-padded at page boundaries."""
    counts = np.array([len(blocks) for blocks in pages if blocks], int)
    offsets = counts_to_offsets(counts)
    page_ids = np.repeat(np.arange(len(counts)), counts)
    values = np.array(
        [block[1:] for blocks in pages for block in blocks], float
    ).reshape(-1, len(Block._fields) - 1)
    cols = dict(zip(Block._fields[1:], values.T))
    text_features = np.column_stack([cols["n_words"], cols["link_density"]])
    previous = np.roll(text_features, 1, axis=0)
    following = np.roll(text_features, -1, axis=0)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
    return np.column_stack(
        [
            *(cols[name] for name in _BASE_FEATURES),
            previous,
            following,
            _classify_placement(cols, page_ids),
        ]
    )


def train_block_tree(
    labelled: DataFrame, max_pages: int = 2000, max_depth: int = 8, min_leaf: int = 5
) -> Split | bool:
    """Train the block classifier on up to ``max_pages`` distinct (``html``, ``main_text``) rows, sampled by hash.

    A block is labelled as main text if it matches a line of ``main_text``. Rows with a null in either column are
    ignored, and with no training blocks the tree keeps everything. The tree splits on placement first, so that
    rules learnt from pages without semantic markup are not applied to pages that have it.
    """
    distinct_pages = labelled.select("html", "main_text").dropna().distinct()
    rows = (
        distinct_pages.orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
        .collect()
    )
    pages = [list(extract_text_blocks(row.html)) for row in rows]
    labels = []
    for row, blocks in zip(rows, pages):
        lines = {" ".join(line.split()) for line in row.main_text.split("\n")}
        labels += [block.text in lines for block in blocks]
    root_feature = FEATURES.index("placement")
    return grow_tree_per_value(
        root_feature, block_features(pages), np.array(labels, bool), max_depth, min_leaf
    )


def extract_text_batch(htmls: list[str], tree: Split | bool) -> list[str]:
    pages = [list(extract_text_blocks(html)) for html in htmls]
    predictions = np.split(
        classify(tree, block_features(pages)),
        np.cumsum([len(blocks) for blocks in pages]),
    )
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(pages, predictions)
    ]


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as content, joined by newlines in document order.

    Within a block, character references are decoded and whitespace is collapsed. Scripts, styles and comments are
    always excluded.

    Rows are processed independently and never dropped. A null or empty page, or one with no main text, produces an
    empty string. Pages are never truncated, and unclosed or unmatched tags are tolerated. An existing ``text`` column
    is overwritten and all other columns are preserved. Empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            pc.binary_length(htmls).fill_null(0).to_numpy(), SLICE_BYTES
        )
        return pa.array(
            [
                text
                for chunk in chunks
                for text in extract_text_batch(decode_texts(htmls[chunk]), tree)
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(F.col("html").cast("string")))
