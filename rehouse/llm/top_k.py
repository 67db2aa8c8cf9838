"""Exact top-k maximum inner product search, pruned by segment statistics.

When two vectors are split into segments of n components, their squared distance is at least the sum over segments of
n * ((difference of means) ** 2 + (difference of standard deviations) ** 2) (Hwang, Han and Ahn, 2012), and the bound
tightens as the segments shrink. Given the norms, a lower bound on the distance is an upper bound on the inner product.
A candidate is scored exactly only if its upper bound reaches the query's current k-th best score at every resolution.

Candidates are not shuffled. Queries are sent to the tasks in size-bounded blocks; each task returns k rows per query.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehouse.llm.arrays import expand_ranges
from rehouse.llm.frames import blocks, settle
from rehouse.operators.frames import union_all

BLOCK_BYTES = 16 << 20
PAIRS_PER_TILE = 1 << 17
COMPONENTS_PER_BATCH = 1 << 17
# Tolerance relative to the squared norms, well above any floating-point rounding error in a bound.
ROUNDING_MARGIN = 1e-9
INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if the vector is null or has a null or non-finite value."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to the lower
    id. Rows with a null id, vector or component are ignored. Shorter vectors, including empty ones, are zero-padded,
    and scores are clamped to the int64 range. Duplicate ids appear once in the result, with their highest
    score.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = settle(_filter_valid_vectors(queries))
    candidates = _filter_valid_vectors(candidates)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    results = []
    for block in blocks(queries, 8 * (F.size("vector") + 2 * k), block_bytes):
        search = functools.partial(_search_block, block.combine_chunks(), k)
        local_top_k = candidates.mapInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )
        deduped = (
            local_top_k.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        results.append(
            settle(
                deduped.select("query_id", rank.alias("rank"), "vec_id", "score").where(
                    F.col("rank") <= k
                )
            )
        )
    return union_all(results)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _search_block(
    block: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not block.num_rows:
        return
    (query_batch,) = block.to_batches()
    dim = max(query_batch["vector"].value_lengths().to_numpy().max(), 1)
    queries = _VectorBlock(query_batch, dim)
    top_k = _TopKAccumulator(query_batch.num_rows, k)
    tile_size = max(PAIRS_PER_TILE // max(query_batch.num_rows, dim), 4 * k)
    for batch in batches:
        for start in range(0, batch.num_rows, tile_size):
            tile = _VectorBlock(batch.slice(start, tile_size), dim)
            query_idx, candidate_idx = queries.survivors(tile, top_k.thresholds)
            top_k.offer(
                query_idx,
                tile.ids[candidate_idx],
                queries.inner_products(query_idx, tile, candidate_idx),
            )
    yield pa.record_batch(
        {
            "query_id": queries.ids[top_k.queries],
            "vec_id": top_k.ids,
            "score": top_k.scores,
        }
    )


class _VectorBlock:
    """Vectors truncated or zero-padded to a common dimension, with their segment statistics from coarse to fine."""

    def __init__(self, rows: pa.RecordBatch, dim: int):
        vectors = rows["vector"]
        self.ids = rows["vec_id"].to_numpy()
        lengths = np.minimum(vectors.value_lengths().to_numpy(), dim)
        self.values = np.zeros((len(vectors), dim), np.int64)
        self.values[np.arange(dim) < lengths[:, None]] = vectors.values.take(
            expand_ranges(vectors.offsets.to_numpy()[:-1], lengths)
        )
        self.squared_norms = np.square(self.values, dtype=np.float64).sum(axis=1)
        segment_sizes = [
            size for power in range(16) if (size := 2 * 4**power) <= max(dim, 2)
        ]
        self.levels = [self._statistics(size) for size in reversed(segment_sizes)]

    def _statistics(self, size: int) -> np.ndarray:
        """Return segment means and standard deviations, scaled so that row distances lower-bound vector distances."""
        padded = np.pad(self.values, ((0, 0), (0, -self.values.shape[1] % size)))
        segments = padded.reshape(len(padded), -1, size)
        return np.hstack((segments.mean(axis=2), segments.std(axis=2))) * np.sqrt(size)

    def survivors(
        self, candidates: _VectorBlock, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs whose inner product may reach the query's threshold."""
        rows = np.arange(len(self.ids))
        columns = np.arange(len(candidates.ids))
        mask = self.ids[:, None] != candidates.ids
        for query_stats, candidate_stats in zip(self.levels, candidates.levels):
            norms = self.squared_norms[rows, None] + candidates.squared_norms[columns]
            lower_bounds = norms - 2 * query_stats[rows] @ candidate_stats[columns].T
            mask &= (
                lower_bounds
                <= norms * (1 + ROUNDING_MARGIN) - 2 * thresholds[rows, None]
            )
            row_mask = mask.any(axis=1)
            column_mask = mask.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            mask = mask[row_mask][:, column_mask]
        row_idx, column_idx = np.nonzero(mask)
        return rows[row_idx], columns[column_idx]

    def inner_products(
        self, rows: np.ndarray, candidates: _VectorBlock, columns: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows), np.int64)
        batch_size = COMPONENTS_PER_BATCH // self.values.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", self.values[rows[batch]], candidates.values[columns[batch]]
            )
        for pair in np.flatnonzero(
            self.squared_norms[rows] * candidates.squared_norms[columns] >= 2.0**124
        ):
            exact = np.dot(
                self.values[rows[pair]].astype(object),
                candidates.values[columns[pair]].astype(object),
            )
            scores[pair] = min(max(exact, INT64_INFO.min), INT64_INFO.max)
        return scores


class _TopKAccumulator:
    """Tracks each query's running top ``k`` distinct ids and the score threshold for new candidates."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.thresholds = np.full(n_queries, -np.inf)
        self.queries, self.ids, self.scores = np.empty((3, 0), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        incoming = np.stack((query_idx, ids, scores))[
            :, scores >= self.thresholds[query_idx]
        ]
        current = np.stack((self.queries, self.ids, self.scores))
        needs_merge = np.isin(self.queries, incoming[0])
        merged = np.hstack((current[:, needs_merge], incoming))
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        dense_ids = np.unique(merged[1], return_inverse=True)[1]
        merged = merged[
            :,
            np.sort(
                np.unique(merged[0] * len(dense_ids) + dense_ids, return_index=True)[1]
            ),
        ]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        kth_best = merged[:, (ranks == self.k - 1) & (merged[2] > INT64_INFO.min)]
        self.thresholds[kth_best[0]] = kth_best[2]
        self.queries, self.ids, self.scores = np.hstack(
            (current[:, ~needs_merge], merged[:, ranks < self.k])
        )
