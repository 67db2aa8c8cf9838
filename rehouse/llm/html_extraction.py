"""Main text extraction from web pages using a decision tree to classify text blocks.

The features are the word count and link density of a block and its two neighbours, plus signals from the enclosing
elements. Pages are processed within their existing partitions, without a shuffle.
"""

from __future__ import annotations

import itertools
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions.sql_text import to_ddl
from rehouse.llm.decision_tree import DecisionTree, fit_tree
from rehouse.llm.frames import with_arrow_columns, sanitize_utf8
from rehouse.llm.html_blocks import FEATURES, text_blocks
from rehouse.operators.frames import literal_frame

MAX_LABELLED_BLOCKS = 100_000
MAX_DEPTH, MIN_LEAF_BLOCKS = 7, 2
BLOCK_SEPARATOR = "\n\n"

EXAMPLE_FILE = "labelled_pages.html"
PAGE_SEPARATOR = "<!-- next page -->"
MAIN_MARK = "¶"


def build_labelled_blocks(
    spark: SparkSession, annotated_pages: list[str] | None = None
) -> DataFrame:
    """Build a training DataFrame with ``text``, the features and ``is_main`` for each block of the annotated pages.

    In an annotated page, each main text block starts with a pilcrow. Defaults to the bundled example pages.
    """
    if annotated_pages is None:
        annotated_pages = (
            resources.files(__package__)
            .joinpath(EXAMPLE_FILE)
            .read_text("utf-8")
            .split(PAGE_SEPARATOR)
        )
    rows = [
        (
            text.removeprefix(MAIN_MARK),
            *map(float, features),
            text.startswith(MAIN_MARK),
        )
        for page in annotated_pages
        for text, features in zip(*text_blocks(page))
    ]
    return literal_frame(
        spark,
        rows,
        f"text string, {to_ddl(dict.fromkeys(FEATURES, 'double'))}, is_main boolean",
    )


def train_block_tree(
    blocks: DataFrame, max_blocks: int = MAX_LABELLED_BLOCKS
) -> DecisionTree:
    """Fit a tree on up to ``max_blocks`` labelled blocks without nulls. With no data, the tree keeps every block."""
    training_df = blocks.select(
        *(F.col(name).cast("double") for name in (*FEATURES, "is_main"))
    ).dropna()
    samples = np.array(
        training_df.orderBy(F.xxhash64(*FEATURES)).take(max_blocks)
    ).reshape(-1, len(FEATURES) + 1)
    return fit_tree(samples[:, :-1], samples[:, -1] > 0, MAX_DEPTH, MIN_LEAF_BLOCKS)


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Add a ``text`` column with the main blocks of the full ``html``, in document order and separated by blank lines.

    The text is empty if a page is null, empty or has no main block. Malformed or truncated markup is parsed on a
    best-effort basis. Duplicate blocks are preserved, and duplicate rows get the same text.
    """

    def extract_batch(html_pages: pa.Array) -> tuple[list[str]]:
        texts, features = zip(*map(text_blocks, html_pages.fill_null("").to_pylist()))
        predictions = iter(
            tree.predict(
                np.array(list(itertools.chain(*features)), float).reshape(
                    -1, len(FEATURES)
                )
            )
        )
        return (
            [
                BLOCK_SEPARATOR.join([text for text in page if next(predictions)])
                for page in texts
            ],
        )

    return with_arrow_columns(
        pages, sanitize_utf8("html"), extract_batch, "text string"
    )
