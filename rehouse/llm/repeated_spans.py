"""Exact substring deduplication of a corpus using a distributed suffix sort.

Sampled boundaries range-partition the suffixes into evenly sized buckets by their leading bytes. Each bucket is
sorted with multikey quicksort, together with the first suffix of the next bucket, and adjacent suffixes are compared.

Boundaries can also split duplicates and suffixes with a frequent prefix, so a skewed group never has to fit in one
task. A group that spans a boundary is resolved by sorting its distinct members again with a longer prefix. After at
most a few passes the prefix covers the whole window, and the single suffix from the next bucket is sufficient.
The result is exact because bytes are compared rather than hashes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.llm.anchored_suffixes import SuffixLayout
from rehouse.llm.arrays import flatten_bytes, mix64, pieces, run_start_mask
from rehouse.llm.frames import with_arrow_columns, limit_arrow_batch_size, settle
from rehouse.operators.frames import union_all
from rehouse.operators.joins import shuffle_lookup_join
from rehouse.storage.scratch import materialize_with_count

MIN_LENGTH = 200
LEAD_BYTES = 32
BUCKET_BYTES = 32 << 20
TEXT_BYTES_PER_BATCH = 1 << 20
SHUFFLE_BYTES_PER_BATCH = 32 << 20
SAMPLES_PER_BUCKET = 64
SAMPLES_PER_TASK = 100_000
SUFFIXES_PER_ROW = 64
# Caps the number of boundaries sent to every task. Beyond this limit, buckets grow in size instead of number.
MAX_BUCKETS = 1 << 18

FINDINGS_SCHEMA = "id bigint, digest bigint, start bigint, end bigint, undecided binary"

SuffixExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def remove_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte ranges of ``text``, and ``kept``, the remaining bytes.

    A byte is removed if it is in a substring of ``min_length`` bytes that also occurs at another position in any
    text, including its own. All occurrences are removed, and matches never cross texts. ``kept`` is binary because a
    range may end inside a character. Null texts are treated as empty, and texts are never truncated. Each row is a
    separate document, so duplicate rows match each other. ``doc_id`` is only used to distribute duplicates across
    tasks; it may be null or non-unique.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    text = F.col("text").cast("string").cast("binary")
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), F.xxhash64(text)
    layout = SuffixLayout(
        min_length, min_length - min(LEAD_BYTES, math.ceil(min_length / 2))
    )
    source = docs.select(*doc_key, text).toDF("id", "digest", "text")
    extractor = functools.partial(_extract_text_suffixes, layout)
    spans = []
    while True:
        boundaries = _sample_bucket_boundaries(source, extractor, layout, bucket_bytes)
        findings = _find_repeated_spans(source, extractor, layout, boundaries)
        spans.append(findings.where("id IS NOT NULL"))
        if not len(boundaries) or not layout.reach:
            break
        source = findings.where("id IS NULL").select("undecided")
        extractor = functools.partial(_extract_undecided_suffixes, layout)
        layout = layout.narrower()

    doc_spans = (
        union_all(spans)
        .groupBy("id", "digest")
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
    )
    keyed_docs = docs.select(F.struct("*"), *doc_key).toDF("row", "id", "digest")
    joined = shuffle_lookup_join(keyed_docs, doc_spans, ["id", "digest"])
    cleaned = with_arrow_columns(
        joined,
        F.struct(
            F.col("row.text").cast("string").cast("binary").alias("text"), "spans"
        ),
        _remove_spans,
        "removed array<struct<start: bigint, end: bigint>>, kept binary",
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("removed", "kept").columns
    ]
    return cleaned.select(*passthrough_cols, "removed", "kept")


def _extract_text_suffixes(
    layout: SuffixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in pieces(batch, TEXT_BYTES_PER_BATCH):
            yield from layout.of_texts(
                *flatten_bytes(chunk["text"]),
                chunk["id"].to_numpy(),
                chunk["digest"].to_numpy(),
            )


def _extract_undecided_suffixes(
    wider: SuffixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in pieces(batch["undecided"], TEXT_BYTES_PER_BATCH):
            yield from wider.narrower().of_wider(
                wider, np.frombuffer(flatten_bytes(chunk)[0], wider.dtype)
            )


def _coalesce_arrays(
    arrays: Iterator[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Combine small arrays into batches of about ``target_bytes``. Each batch overwrites the previous one."""
    buffer, n_buffered = np.empty(0), 0
    for array in arrays:
        if n_buffered and n_buffered + len(array) > len(buffer):
            yield buffer[:n_buffered]
            n_buffered = 0
        if len(array) > len(buffer):
            buffer = np.empty(
                max(target_bytes // array.itemsize, len(array)), array.dtype
            )
        buffer[n_buffered : n_buffered + len(array)], n_buffered = (
            array,
            n_buffered + len(array),
        )
    if n_buffered:
        yield buffer[:n_buffered]


def _sample_bucket_boundaries(
    source: DataFrame,
    extractor: SuffixExtractor,
    layout: SuffixLayout,
    bucket_bytes: int,
) -> np.ndarray:
    """Return the lower bound of every bucket except the first, taken at even intervals from a sorted sample."""
    sample_interval = np.uint64(
        max(bucket_bytes // layout.dtype.itemsize // SAMPLES_PER_BUCKET, 1)
    )

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in extractor(batches):
            ids, digests, positions = (
                suffixes[name].astype(np.uint64)
                for name in ("id", "digest", "position")
            )
            sampled = suffixes[
                mix64(mix64(ids) + digests + positions) % sample_interval == 0
            ]
            yield pa.record_batch(
                {
                    "suffix": pa.array(
                        [suffix.tobytes() for suffix in sampled], pa.binary()
                    )
                }
            )

    sample, n_sampled = materialize_with_count(
        source.mapInArrow(sample_suffixes, "suffix binary")
    )
    step = max(SAMPLES_PER_BUCKET, math.ceil(n_sampled / MAX_BUCKETS))
    if n_sampled < step:
        return np.empty(0, layout.dtype)
    partitioned = sample.repartitionByRange("suffix").coalesce(
        math.ceil(n_sampled / SAMPLES_PER_TASK)
    )
    boundaries = partitioned.sortWithinPartitions("suffix").where(
        F.monotonically_increasing_id() % step == step - 1
    )
    return np.frombuffer(
        b"".join(sorted(set(boundaries.toArrow()["suffix"].to_pylist()))), layout.dtype
    )


def _find_repeated_spans(
    source: DataFrame,
    extractor: SuffixExtractor,
    layout: SuffixLayout,
    boundaries: np.ndarray,
) -> DataFrame:
    """Bucket and sort all suffixes. Each output row holds a repeated span or undecided suffixes at a boundary."""

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Records overlap, so they are several times the size of the text. The shuffle codec would barely compress them.
        compressor = zstandard.ZstdCompressor(level=1)
        for keys in _coalesce_arrays(
            map(layout.sort_keys, extractor(batches)), SHUFFLE_BYTES_PER_BATCH
        ):
            buckets = np.searchsorted(layout.sort_keys(boundaries), keys, "right")
            order = np.argsort(buckets, kind="stable")
            starts = np.flatnonzero(run_start_mask(buckets[order]))
            compressed = [
                compressor.compress(keys.take(rows))
                for rows in np.split(order, starts[1:])
            ]
            yield pa.record_batch(
                {"bucket": buckets[order[starts]], "packed": compressed}
            )

    def search_bucket(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        decompressor = zstandard.ZstdDecompressor()
        data = bytearray()
        for compressed in blocks["packed"]:
            data += decompressor.decompress(compressed.as_buffer())
        n_local = len(data) // layout.dtype.itemsize
        data += boundaries[bucket : bucket + 1].tobytes()
        suffixes = np.frombuffer(data, layout.dtype)
        spans, first_indices = layout.repeats(suffixes)

        on_boundary = np.zeros(len(suffixes), bool)
        for boundary in (
            boundaries[max(bucket - 1, 0) : bucket + 1] if layout.reach else ()
        ):
            on_boundary[:n_local] |= (
                suffixes["lead"][:n_local] == boundary["lead"]
            ).all(axis=1)
        undecided = suffixes[first_indices[on_boundary[first_indices]]]
        rows = [
            undecided[i : i + SUFFIXES_PER_ROW].tobytes()
            for i in range(0, len(undecided), SUFFIXES_PER_ROW)
        ]
        tables = pa.table(spans), pa.table({"undecided": pa.array(rows, pa.binary())})
        return pa.concat_tables(tables, promote_options="default")

    blocks = source.mapInArrow(partition_suffixes, "bucket bigint, packed binary")
    return settle(blocks.groupBy("bucket").applyInArrow(search_bucket, FINDINGS_SCHEMA))


def _remove_spans(docs: pa.StructArray) -> tuple[list, list]:
    removed, kept = [], []
    for text, spans in zip(
        docs.field("text").fill_null(b"").to_pylist(), docs.field("spans").to_pylist()
    ):
        endpoints: list[int] = []
        for start, end in sorted(spans or ()):
            if endpoints and start <= endpoints[-1]:
                endpoints[-1] = max(endpoints[-1], end)
            else:
                endpoints += start, end
        removed.append(list(zip(endpoints[::2], endpoints[1::2])))
        kept.append(
            b"".join(
                text[start:end]
                for start, end in zip([0, *endpoints[1::2]], [*endpoints[::2], None])
            )
        )
    return removed, kept
