"""Cluster rows that are transitively linked by shared values.

Connected components are computed by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Between steps, each task also contracts the edges in its partition,
which resolves most short chains immediately. No step collects a whole component or adjacency list in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.operators.frames import union_all
from rehouse.operators.joins import lookup_join
from rehouse.storage.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def with_clusters(
    rows: DataFrame,
    id_column: str,
    match_keys: Sequence[Column],
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add ``cluster``: the minimum row id reachable through equal, non-null values of any of ``match_keys``.

    ``id_column`` must hold unique integers. Rows that share a value are linked to the one with the minimum id
    rather than pairwise, so a frequent value costs only one edge per row.
    """
    edges = []
    for match_key in match_keys:
        values_df = rows.select(
            F.col(id_column).cast("bigint").alias("node"), match_key.alias("value")
        ).where("value IS NOT NULL")
        shared_values_df = (
            values_df.groupBy("value")
            .agg(F.min("node").alias("lower"), F.count("*").alias("n"))
            .where("n > 1")
        )
        edges.append(
            lookup_join(values_df, shared_values_df, "value", "inner")
            .where("node > lower")
            .select("node", "lower")
        )
    components_df = connected_components(union_all(edges), edges_per_chunk).toDF(
        id_column, "cluster"
    )
    return rows.join(components_df, id_column, "left").withColumn(
        "cluster", F.coalesce("cluster", id_column)
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Reduce (``node``, ``lower``) edges to one edge per non-root node, pointing to its component's minimum id."""
    contract_partition = functools.partial(_contract_partition, edges_per_chunk)
    while True:
        rebalanced_df = edges.hint("rebalance", "lower")
        edges = materialize(
            rebalanced_df.mapInArrow(contract_partition, "node bigint, lower bigint")
        )
        if _has_converged(edges):
            return edges.distinct()
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a lower one."""
    min_neighbours_df = (
        edges.groupBy("node").agg(F.min("lower")).toDF("lower", "lowest")
    )
    return (
        lookup_join(edges, min_neighbours_df, "lower")
        .selectExpr("node", "coalesce(lowest, lower) AS lower")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    min_neighbours_df = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    joined_df = lookup_join(edges, min_neighbours_df, "node", "inner")
    return joined_df.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether, for every node, all incident edges have the same lower endpoint."""
    endpoints_df = edges.selectExpr("explode(array(node, lower)) AS end", "lower")
    return (
        endpoints_df.groupBy("end")
        .agg(F.expr("min(lower) != max(lower) AS is_torn"))
        .where("is_torn")
        .isEmpty()
    )


def _contract_partition(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_chunk):
            buffer.append(
                np.stack(
                    [
                        endpoints.to_numpy()
                        for endpoints in batch.slice(start, edges_per_chunk).columns
                    ]
                )
            )
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= edges_per_chunk:
                yield _contract_edges(np.hstack(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Contract a chunk of edges into one star per component, using a vectorized union-find."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(endpoints.shape)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "lower": nodes[root[is_non_root]]}
    )
