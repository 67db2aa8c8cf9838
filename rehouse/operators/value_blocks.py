"""Partition a table into size-bounded blocks that support local grouping by any set of columns.

Each column is the anchor (partition key) of a set of blocks, and all rows with the same anchor value go to the same
block. Rows that match on several columns are therefore colocated in a block of each of those columns, so any number
of column sets can be evaluated without another shuffle.

Common (skewed) values would overflow a block, so they are not used as partition keys. Groups with only common values
are counted in additional unanchored blocks, which together hold every row once, and Spark sums the partial counts.

Each row is replicated to many blocks, so its strings are dictionary-encoded first. The table is read in chunks, each
chunk's distinct strings are shuffled to hash buckets (slots) that assign integer IDs, and only the IDs are sent back.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import quoted
from rehouse.session import shuffle_partitions
from rehouse.storage.scratch import ROW_GROUP_BYTES, materialize

Batches = Iterator[pa.RecordBatch]

NO_ANCHOR = -1
# Target block size before encoding, and the per-cell overhead counted toward it.
BLOCK_BYTES = 48 << 20
BYTES_PER_CELL = 8
# For parallelism, split small tables into up to LEAST_BLOCKS blocks per column, of at least LEAST_BLOCK_ROWS rows.
LEAST_BLOCKS, LEAST_BLOCK_ROWS = 16, 30_000
# A value is common if it occurs in roughly this fraction of the rows or more, or would fill a block.
COMMON_VALUE_FRACTION = 1 / 64
MIN_COMMON_SAMPLE_ROWS = 32

_BLOCK_SCHEMA = "anchor bigint, n_rows bigint, ids array<binary>"
# A fragment holds a chunk's data for one slot of a column ("place" is the column index).
# The _NO_SLOT fragment holds each row's dictionary index.
_FRAGMENT_SCHEMA = "chunk bigint, place bigint, slot bigint, data binary"
_FRAGMENT_ARROW_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "place": pa.int64(), "slot": pa.int64(), "data": pa.binary()}
)
_FRAGMENT_BYTES = 1 << 20
_NO_SLOT = -1


class EncodedTable(NamedTuple):
    """A table encoded as ``blocks``, with per-column counts of common values and non-null rows."""

    blocks: DataFrame
    n_common: list[int]
    n_filled: list[int]


class Block(NamedTuple):
    """Per-column value ``ids`` for a subset of rows. IDs of null (0) and common values are the same in all blocks."""

    anchor: int
    ids: list[np.ndarray]
    is_filled: list[np.ndarray]
    is_common: list[np.ndarray]

    def owns(self, col_indices: Sequence[int]) -> np.ndarray:
        """Return a mask of the rows this block should group by the given columns.

        These rows have no nulls in those columns, and their first uncommon value, if any, is in the anchor column.
        """
        anchor_pos = (
            col_indices.index(self.anchor)
            if self.anchor in col_indices
            else len(col_indices)
        )
        masks = [
            (self.is_common if pos < anchor_pos else self.is_filled)[col_idx]
            for pos, col_idx in enumerate(col_indices)
        ]
        return functools.reduce(np.logical_and, masks)


def dictionary_encode(rows: DataFrame) -> EncodedTable:
    """Dictionary-encode ``rows`` and partition them into blocks, comparing values as strings.

    The input is scanned several times, so it should be cheap to read.
    """
    names = [f"text{col_idx}" for col_idx in range(len(rows.columns))]
    strings_df = rows.selectExpr(
        *(f"binary(string({quoted(name)}))" for name in rows.columns)
    ).toDF(*names)
    row_bytes = F.length(F.concat_ws("", *names)) + BYTES_PER_CELL * len(names)
    n_rows, mean_bytes, *non_null_counts = strings_df.agg(
        F.count("*"), F.avg(row_bytes), *map(F.count, names)
    ).first()
    rows_per_block = math.ceil(BLOCK_BYTES / (mean_bytes or 1))
    common_values = _find_common_values(
        strings_df, min(COMMON_VALUE_FRACTION * n_rows, rows_per_block)
    )

    n_blocks = [
        max(math.ceil(n / rows_per_block), min(n // LEAST_BLOCK_ROWS, LEAST_BLOCKS), 1)
        for n in non_null_counts
    ]
    bucketed_df = strings_df.select(
        "*",
        *(
            F.pmod(F.hash(name), n).alias(f"slot_{name}")
            for name, n in zip(names, n_blocks)
        ),
    )
    # Materialize so that dictionary and index fragments come from the same chunks even if a task is retried.
    fragments_df = materialize(
        bucketed_df.mapInArrow(_cut, _FRAGMENT_SCHEMA), _FRAGMENT_BYTES
    )
    n_common = list(map(len, common_values))
    is_dictionary = F.col("slot") != _NO_SLOT
    encoded_df = _apply_per_group(
        fragments_df.where(is_dictionary),
        ["place", "slot"],
        lambda group: _encode_slot(common_values, n_blocks, group),
    )
    distributed_df = _apply_per_group(
        encoded_df.union(fragments_df.where(~is_dictionary)),
        ["chunk"],
        lambda group: _distribute_to_blocks(n_common, n_blocks, group),
    )
    blocks_df = _apply_per_group(
        distributed_df,
        ["place", "slot"],
        lambda group: _block(n_common, group),
        _BLOCK_SCHEMA,
    )
    return EncodedTable(
        materialize(blocks_df, ROW_GROUP_BYTES), n_common, non_null_counts
    )


def read_blocks(batches: Batches, n_common: Sequence[int]) -> Iterator[Block]:
    """Deserialize the blocks in a task's record batches."""
    for batch in batches:
        for anchor, serialized_ids in zip(batch["anchor"].to_pylist(), batch["ids"]):
            ids = [
                _assign_singleton_ids(n, _values(data))
                for n, data in zip(n_common, serialized_ids.values)
            ]
            is_common = [
                (value_ids > 0) & (value_ids <= n)
                for value_ids, n in zip(ids, n_common)
            ]
            yield Block(anchor, ids, [value_ids > 0 for value_ids in ids], is_common)


def _find_common_values(strings_df: DataFrame, n_rows: float) -> list[pa.Array]:
    """Return each column's values that occur in roughly ``n_rows`` rows or more.

    Sampling affects only how rows are partitioned, never the resulting counts.
    """
    sample_df = strings_df.sample(
        MIN_COMMON_SAMPLE_ROWS / max(n_rows, MIN_COMMON_SAMPLE_ROWS), seed=0
    )
    counts_df = (
        sample_df.selectExpr("posexplode(array(*)) AS (place, value)")
        .dropna()
        .groupBy("place", "value")
        .count()
    )
    common_values = [[] for _ in strings_df.columns]
    for col_idx, value, _ in counts_df.where(
        F.col("count") >= MIN_COMMON_SAMPLE_ROWS
    ).collect():
        common_values[col_idx].append(bytes(value))
    return [pa.array(values, pa.binary()) for values in common_values]


def _iter_chunks(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _apply_per_group(
    fragments_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str = _FRAGMENT_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each group of fragments.

    Repartitions explicitly because fragments are too compressed for Spark to infer parallelism from their size.
    """
    return (
        fragments_df.repartition(shuffle_partitions(fragments_df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def _cut(batches: Batches) -> Batches:
    """Split each chunk's columns into fragments: distinct strings per slot, and each row's index (0 for null)."""
    for chunk_id, chunk in enumerate(
        _iter_chunks(batches), start=TaskContext.get().partitionId() << 32
    ):
        n_columns = chunk.num_columns // 2
        for col_idx in range(n_columns):
            encoded = chunk[col_idx].combine_chunks().dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy() + 1
            n_codes = len(encoded.dictionary) + 1
            slots = np.full(n_codes, _NO_SLOT)
            ranks = np.zeros(n_codes, np.uint32)
            slots[codes] = chunk[n_columns + col_idx].to_numpy()
            order, spans = _group_by_slot(slots[1:])
            ranks[order + 1] = np.arange(1, n_codes)
            strings, is_repeated = (
                encoded.dictionary.take(order),
                np.bincount(codes)[order + 1] > 1,
            )
            payloads = [
                (
                    slot,
                    _serialize_columns(text=strings[span], repeats=is_repeated[span]),
                )
                for slot, span in spans
            ]
            payloads.append((_NO_SLOT, _serialize_columns(value=ranks[codes])))
            yield from _build_fragment_table(
                [(chunk_id, col_idx, slot, data) for slot, data in payloads]
            ).to_batches()


def _encode_slot(
    common_values: Sequence[pa.Array], n_blocks: Sequence[int], fragments: pa.Table
) -> pa.Table:
    """Encode a slot's strings as integer IDs that do not collide with those of other slots.

    Common values get the lowest IDs. The next ID is a sentinel shared by all values that occur once in the table.
    """
    col_idx = fragments["place"][0].as_py()
    slot = fragments["slot"][0].as_py()
    common = common_values[col_idx]
    batches = list(map(_deserialize_batch, fragments["data"]))
    codes = (
        pa.concat_arrays([common, *(batch["text"] for batch in batches)])
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.bincount(codes) > 1
    codes = codes[len(common) :]
    is_repeated[
        codes[np.concatenate([np.asarray(batch["repeats"]) for batch in batches])]
    ] = True
    is_repeated = is_repeated[len(common) :]
    singleton_id = len(common) + 1
    uncommon_ids = np.where(
        is_repeated,
        singleton_id + 1 + slot + n_blocks[col_idx] * (np.cumsum(is_repeated) - 1),
        singleton_id,
    )
    ids_by_chunk = np.split(
        np.append(np.arange(1, singleton_id), uncommon_ids)[codes],
        np.cumsum(list(map(len, batches)))[:-1],
    )
    chunk_ids = fragments["chunk"].to_pylist()
    return _build_fragment_table(
        [
            (chunk_id, col_idx, slot, _serialize_columns(value=ids))
            for chunk_id, ids in zip(chunk_ids, ids_by_chunk)
        ]
    )


def _distribute_to_blocks(
    n_common: Sequence[int], n_blocks: Sequence[int], fragments: pa.Table
) -> pa.Table:
    """Partition a chunk's encoded rows into one column-major fragment per block.

    A row whose anchor value occurs only once matches no other row, so it is omitted from that anchor's blocks.
    """
    chunk_id = fragments["chunk"][0].as_py()
    arrays_by_column = [[] for _ in n_common]
    fragments = fragments.sort_by("slot")
    for col_idx, data in zip(fragments["place"].to_pylist(), fragments["data"]):
        arrays_by_column[col_idx].append(_values(data))
    columns = np.stack(
        [
            _downcast(np.concatenate([[0], *ids]))[ranks]
            for ranks, *ids in arrays_by_column
        ]
    )
    block_fragments = [
        (chunk_id, NO_ANCHOR, chunk_id, _serialize_columns(value=columns.ravel()))
    ]
    for anchor, ids in enumerate(columns):
        row_indices = np.flatnonzero(ids > n_common[anchor] + 1)
        order, spans = _group_by_slot(
            ids[row_indices].astype(np.int64) % n_blocks[anchor]
        )
        sorted_by_slot = columns.take(row_indices[order], axis=1)
        block_fragments += [
            (
                chunk_id,
                anchor,
                slot,
                _serialize_columns(value=sorted_by_slot[:, span].ravel()),
            )
            for slot, span in spans
        ]
    return _build_fragment_table(block_fragments)


def _block(n_common: Sequence[int], fragments: pa.Table) -> pa.Table:
    """Assemble one block from its fragments. Row order is not preserved."""
    columns = np.concatenate(
        [_values(data).reshape(len(n_common), -1) for data in fragments["data"]], axis=1
    )
    order = np.random.default_rng(0).permutation(columns.shape[1])
    ids = [
        _serialize_columns(value=_to_local_ids(n, global_ids)[order])
        for n, global_ids in zip(n_common, columns)
    ]
    return pa.table(
        {"anchor": fragments["place"][:1], "n_rows": [len(order)], "ids": [ids]}
    )


def _to_local_ids(n_common: int, numbers: np.ndarray) -> np.ndarray:
    """Remap repeated uncommon values to compact block-local IDs if the global IDs exceed the block's row count."""
    ids = numbers.copy()
    if numbers.max() > len(numbers):
        repeated_indices = np.flatnonzero(numbers > n_common + 1)
        ids[repeated_indices] = (
            pa.array(numbers[repeated_indices]).dictionary_encode().indices.to_numpy()
            + n_common
            + 2
        )
    return _downcast(ids)


def _assign_singleton_ids(n_common: int, ids: np.ndarray) -> np.ndarray:
    """Assign a unique ID to each value that occurs only once."""
    singleton_indices = np.flatnonzero(ids == n_common + 1)
    next_id = int(ids.max()) + 1
    ids = ids.astype(np.min_scalar_type(next_id + len(singleton_indices)))
    ids[singleton_indices] = np.arange(next_id, next_id + len(singleton_indices))
    return ids


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _group_by_slot(slots: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the indices that sort ``slots``, and each slot's slice of the sorted order."""
    sizes = np.bincount(slots)
    ends = np.cumsum(sizes)
    order = np.argsort(slots.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return order, [
        (slot, slice(ends[slot] - sizes[slot], ends[slot]))
        for slot in np.flatnonzero(sizes)
    ]


def _build_fragment_table(rows: Sequence[tuple[int, int, int, bytes]]) -> pa.Table:
    return pa.table(list(map(list, zip(*rows))), schema=_FRAGMENT_ARROW_SCHEMA)


def _serialize_columns(**columns: pa.Array | np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch(columns)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(data: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        data.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _values(data: pa.BinaryScalar) -> np.ndarray:
    return _deserialize_batch(data)["value"].to_numpy()
