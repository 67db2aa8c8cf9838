"""List, read and write plain files from executors.

Spark's built-in ``binaryFile`` source cannot split files, skips empty ones and holds the entire listing in one
process, and no Spark sink writes one named file per row. These helpers only perform byte I/O, through ``pyarrow.fs``;
all parsing is done in column expressions.
"""

from __future__ import annotations

import functools
import itertools
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.operators.frames import (
    is_broadcastable,
    literal_frame,
    prevent_broadcast,
    repartition_for_compute,
    union_all,
)
from rehouse.storage.paths import Folder
from rehouse.storage.scratch import materialize, materialize_with_metrics

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 32 << 20
MAX_LISTED_PER_BATCH = 10_000

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, n_bytes bigint, modified_at timestamp_ntz"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` with their relative ``path``, ``n_bytes`` and ``modified_at`` (UTC).

    The tree is traversed breadth-first, with each level's directories distributed across tasks.
    """
    folder = Folder(spark, root)
    if not folder.is_folder():
        raise FileNotFoundError(f"No such folder: {folder.uri}")
    list_children = functools.partial(_list_folders, folder.uri)
    level_df = literal_frame(spark, [("", True, None, None)], _ENTRY_SCHEMA).mapInArrow(
        list_children, _ENTRY_SCHEMA
    )
    file_dfs = []
    while True:
        listing_df = repartition_for_compute(level_df, "path").mapInArrow(
            list_children, _ENTRY_SCHEMA
        )
        entries_df, metrics = materialize_with_metrics(
            listing_df, n_folders=F.count_if("is_folder")
        )
        file_dfs.append(entries_df.where("NOT is_folder").drop("is_folder"))
        if not metrics["n_folders"]:
            return union_all(file_dfs)
        level_df = entries_df.where("is_folder")


def read_ranges(
    df: DataFrame, root: str, offset: Column, length: Column, into: str
) -> DataFrame:
    """Read the given byte range of the file at each row's ``path`` and add it as the binary column ``into``."""
    ranges_df = df.select(
        "*",
        offset.cast("bigint").alias("_offset"),
        length.cast("bigint").alias("_length"),
    )
    schema = df.withColumn(into, F.lit(None).cast("binary")).schema
    read_batches = functools.partial(_read, Folder(df.sparkSession, root).uri, into)
    return prevent_broadcast(ranges_df.mapInArrow(read_batches, schema))


def write_files(
    df: DataFrame,
    root: str,
    path: Column,
    content: Column,
    keep: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Write one file per row at its relative ``path``, and return the paths along with the ``keep`` SQL expressions.

    Text is written as UTF-8, and null content produces no file. Each file is written under a temporary name and renamed
    once complete, so a retried or lost task leaves no partial file at the target path. ``like`` is an equally sized
    DataFrame that Spark can use for size estimation.
    """
    folder = Folder(df.sparkSession, root)
    folder.create()
    files_df = df.select(
        path.alias("path"), content.cast("binary").alias("_content"), *map(F.expr, keep)
    )
    if is_broadcastable(files_df if like is None else like):
        files_df = repartition_for_compute(files_df, "path")
    return materialize(
        files_df.mapInArrow(
            functools.partial(_write, folder.uri), files_df.drop("_content").schema
        )
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _list_folders(uri: str, batches: Batches) -> Batches:
    """Replace each directory with its direct children. Files pass through unchanged."""
    filesystem, base_path = _resolve_filesystem(uri)

    def expand_entry(entry: dict) -> Iterator[dict]:
        if not entry["is_folder"]:
            yield entry
            return
        for info in filesystem.get_file_info(
            fs.FileSelector(posixpath.join(base_path, entry["path"]))
        ):
            if info.is_file or info.type == fs.FileType.Directory:
                yield {
                    "path": info.path[len(base_path) :].lstrip("/"),
                    "is_folder": not info.is_file,
                    "n_bytes": info.size,
                    "modified_at": info.mtime_ns // 1000 if info.is_file else None,
                }

    expanded_entries = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in expand_entry(entry)
    )
    while entries := list(itertools.islice(expanded_entries, MAX_LISTED_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)


def _read(uri: str, into: str, batches: Batches) -> Batches:
    filesystem, base_path = _resolve_filesystem(uri)
    for batch in batches:
        ranges = zip(
            *(batch[name].to_pylist() for name in ("path", "_offset", "_length"))
        )
        passthrough = batch.drop_columns(["_offset", "_length"])
        chunks, n_bytes = [], 0
        for rows_read, (path, offset, length) in enumerate(ranges, start=1):
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                chunks.append(file.read_at(length, offset))
            if len(chunks[-1]) < length:
                raise OSError(f"{path} has shrunk since it was listed")
            n_bytes += length
            if n_bytes >= MAX_BATCH_BYTES or rows_read == batch.num_rows:
                yield passthrough.slice(
                    rows_read - len(chunks), len(chunks)
                ).append_column(into, pa.array(chunks, pa.binary()))
                chunks, n_bytes = [], 0


def _write(uri: str, batches: Batches) -> Batches:
    filesystem, base_path = _resolve_filesystem(uri)
    create_dir_cached = functools.lru_cache(MAX_LISTED_PER_BATCH)(filesystem.create_dir)
    for batch in batches:
        non_null_batch = batch.filter(batch["_content"].is_valid())
        for path, content in zip(
            non_null_batch["path"].to_pylist(), non_null_batch["_content"]
        ):
            if ".." in path.split("/"):
                raise ValueError(f"{path} lies outside the target folder")
            parent_dir = posixpath.dirname(f"{base_path}/{path}")
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
            create_dir_cached(parent_dir)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, f"{base_path}/{path}")
        yield batch.drop_columns(["_content"])
