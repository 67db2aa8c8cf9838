"""Benchmark contamination detection in training documents using suffix arrays.

Each task builds a suffix array over one shard of documents at a time and binary-searches it for every benchmark
suffix. The documents are never shuffled. Large benchmarks are split into blocks, with one document scan per block.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.llm.arrays import offsets_to_run_ids
from rehouse.llm.frames import with_arrow_columns, blocks, settle, with_fields
from rehouse.llm.suffix_array import SuffixArray
from rehouse.llm.words import split_words

WINDOW_WORDS = 10
WORD_BYTES = rb"[0-9A-Za-z\x80-\xff]"
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

# Sentinel tokens: ITEM_END ends a benchmark item; NO_MATCH ends a document or marks an out-of-vocabulary word.
ITEM_END, NO_MATCH = -1, 0


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing the overlap of each ``text`` with ``benchmark``, which has ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. Lengths and zero-based offsets are in words:

    - ``matches``: the longest verbatim matches, with ``start``, ``n_words``, ``item_id`` and ``item_start``. They
      cover exactly the words in matching windows. If several items tie on length, only one is reported.
    - ``item_ids``: the sorted, distinct IDs of all items that have a window in the text.
    - ``n_words``, ``n_hit`` (the number of matched words), ``longest_match`` and ``contaminated``.

    Null and empty texts have no words and match nothing; long texts are never truncated. An item with a null ID counts
    as contamination but is omitted from ``item_ids``. Duplicate items have no effect, and duplicate documents get the
    same result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select("item_id", F.col("text").cast("string")).toDF(
        "item_id", "text"
    )
    id_type = items.dtypes[0][1]
    match_type = f"struct<start: bigint, n_words: bigint, item_id: {id_type}, item_start: bigint>"
    schema = f"n_words bigint, matches array<{match_type}>, item_ids array<{id_type}>"

    empty_cols = {
        "matches": F.array().cast(f"array<{match_type}>"),
        "item_ids": F.array().cast(f"array<{id_type}>"),
    }
    marked = docs.withColumns(empty_cols)
    input_col = F.struct(F.col("text").cast("string").alias("text"), *empty_cols)
    for block_idx, block in enumerate(
        blocks(items, F.octet_length("text"), block_bytes)
    ):
        search = _BenchmarkIndex(block, window).search
        marked = with_arrow_columns(
            settle(marked) if block_idx else marked,
            input_col,
            search,
            schema,
            shard_bytes,
        )
    summary = F.struct(
        _covered_length(F.col("matches")).alias("n_hit"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"),
        (F.size("matches") > 0).alias("contaminated"),
    )
    return with_fields(marked, summary)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`mark_contamination` and return the rest unchanged."""
    marked = mark_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window
    )
    return marked.where(~F.col("contaminated")).select("row.*")


def _covered_length(matches: Column) -> Column:
    """Count the words covered by the union of ``matches``, which must be sorted by start offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["n_words"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], match["start"])).alias("n"),
            end.alias("end"),
        )

    return F.aggregate(matches, F.expr("struct(0L AS n, 0L AS end)"), merge_match)["n"]


class _BenchmarkIndex:
    """A block of benchmark items encoded as token IDs, with a sorted index of the suffixes that start a window."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, offsets = split_words(items["text"].combine_chunks(), WORD_BYTES)
        encoded = words.dictionary_encode()
        sizes = np.diff(offsets)
        self.ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.depth = sizes.max(initial=1)
        self.tokens = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], ITEM_END)

        bounds = offsets + np.arange(len(offsets))
        starts = SuffixArray(self.tokens, self.depth).starts
        item_idx = offsets_to_run_ids(bounds)[starts]
        positions = starts - bounds[item_idx]
        windows = np.minimum(sizes[item_idx], window)
        has_window = positions + windows <= sizes[item_idx]
        self.starts = starts[has_window]
        self.items = item_idx[has_window]
        self.positions = positions[has_window]
        self.windows = windows[has_window]
        self.lengths = (sizes[item_idx] - positions)[has_window]

    def search(self, docs: pa.StructArray) -> tuple[np.ndarray, list, list]:
        """Return each document's word count, matches and item IDs, merging this block's results with earlier ones."""
        words, offsets = split_words(docs.field("text"), WORD_BYTES)
        token_ids = pc.add(
            pc.index_in(words, self.vocabulary), pa.scalar(1, pa.int32())
        ).fill_null(NO_MATCH)
        shard = SuffixArray(
            np.insert(token_ids.to_numpy(), offsets[1:], NO_MATCH), self.depth
        )
        bounds = offsets + np.arange(len(offsets))
        low, high = (
            shard.bisect(self.tokens, self.starts, self.windows, right)
            for right in (False, True)
        )

        matches = docs.field("matches").to_pylist()
        item_ids = list(map(set, docs.field("item_ids").to_pylist()))
        suffixes_by_range = defaultdict(list)
        for suffix in np.flatnonzero(low < high):
            suffixes_by_range[self.windows[suffix], low[suffix], high[suffix]].append(
                suffix
            )
        candidates = np.full(len(shard.starts), -1)
        for (_, range_start, range_end), suffixes in sorted(suffixes_by_range.items()):
            candidates[range_start:range_end] = suffixes[0]
            ids = {self.ids[item] for item in self.items[suffixes]} - {None}
            for doc_idx in np.unique(
                np.searchsorted(bounds, shard.starts[range_start:range_end], "right")
                - 1
            ):
                item_ids[doc_idx] |= ids

        for start, length, suffix in self._longest_matches(
            shard, low, high, candidates
        ):
            doc_idx = np.searchsorted(bounds, start, "right") - 1
            item = {
                "item_id": self.ids[self.items[suffix]],
                "item_start": self.positions[suffix],
            }
            matches[doc_idx].append(
                {"start": start - bounds[doc_idx], "n_words": length, **item}
            )
        sorted_matches = [
            sorted(doc_matches, key=lambda match: match["start"])
            for doc_matches in matches
        ]
        return np.diff(offsets), sorted_matches, list(map(sorted, item_ids))

    def _longest_matches(
        self,
        shard: SuffixArray,
        low: np.ndarray,
        high: np.ndarray,
        candidates: np.ndarray,
    ) -> zip:
        """Return the start, length and benchmark suffix of each match not contained in an earlier match.

        ``candidates`` maps each rank in the shard's suffix array to a benchmark suffix whose window matches there, or
        -1. The longest match comes from one of the two benchmark suffixes adjacent to that rank in sort order.
        """
        insertion_points = low.copy()
        has_match = low < high
        insertion_points[has_match] = shard.bisect(
            self.tokens, self.starts[has_match], self.lengths[has_match]
        )
        ranks = np.flatnonzero(candidates >= 0)
        ranks = ranks[np.argsort(shard.starts[ranks])]
        starts = shard.starts[ranks]
        suffixes = candidates[ranks]
        lengths = self.windows[candidates[ranks]]
        successors = np.searchsorted(insertion_points, ranks, "right")
        for adjacent in (
            np.maximum(successors - 1, 0),
            np.minimum(successors, len(insertion_points) - 1),
        ):
            n_common = shard.common_lengths(
                ranks, self.tokens, self.starts[adjacent], self.lengths[adjacent]
            )
            is_longer = (n_common > lengths) & (n_common >= self.windows[adjacent])
            suffixes = np.where(is_longer, adjacent, suffixes)
            lengths = np.where(is_longer, n_common, lengths)
        extends_coverage = (
            np.diff(np.maximum.accumulate(starts + lengths), prepend=0) > 0
        )
        return zip(
            starts[extends_coverage],
            lengths[extends_coverage],
            suffixes[extends_coverage],
        )
