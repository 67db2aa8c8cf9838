"""Distributed reader for collections of DBF files.

Each file has its own schema, so headers are treated as data: they are parsed with column expressions and carried
alongside the records. Files are split into record-aligned blocks, which are the unit of parallelism, so a file of
any size can be decoded across many tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rehouse.functions import dbf_header
from rehouse.functions.dbf_values import is_deleted
from rehouse.functions.sql_text import let, lower_case
from rehouse.operators.frames import repartition_for_compute
from rehouse.sources.folders import find_files, has_suffix
from rehouse.storage.files import read_ranges
from rehouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    new_persistent_path,
)

log = logging.getLogger(__name__)

# Sort columns for write order: among records with the same key, the last one is the latest version.
FILE_ORDER = ("uploaded_at", "file_id", "rec_no")

BLOCK_BYTES = 256 << 10
# Number of blocks read from a file per request.
BLOCKS_PER_BATCH = 16

# Block boundaries within a file. The last block includes any trailing bytes after the last complete record.
_BLOCK_KEY = ("file_id", "first_rec_no")
_FIRST_REC_NOS = "sequence(1L, greatest(n_records, 1), per_block)"
_BLOCK_OFFSET = "(header_length + (first_rec_no - 1) * record_length)"
_BLOCK_LENGTH = f"IF(first_rec_no + per_block > n_records, n_bytes - {_BLOCK_OFFSET}, per_block * record_length)"
_TRAILING_BYTES = "substring(data, length(data) - length(data) % record_length + 1)"
_RECORD = "substring(bytes, start, record_length)"


@dataclass(frozen=True)
class DbfFiles:
    """A collection of DBF files stored in a binary column or a directory tree.

    ``files`` is the :meth:`catalog` plus each file's ``content``. Files flagged ``is_large`` have null content;
    their records are read by byte range from ``path`` under ``root``.
    """

    files: DataFrame
    block_bytes: int = BLOCK_BYTES
    root: str | None = None
    has_large_files: bool = False

    @classmethod
    def from_frame(cls, files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DbfFiles:
        """Create a collection from a DataFrame with a unique ``file_id``, a ``file_name`` and binary ``content``."""
        annotated_df = with_table_names(files).selectExpr(
            "*", "bigint(length(content)) AS n_bytes", "false AS is_large"
        )
        return cls(_with_catalog_columns(annotated_df), block_bytes)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        root: str,
        filter_listing: Callable[
            [DataFrame], DataFrame
        ] = lambda listing_df: listing_df,
        block_bytes: int = BLOCK_BYTES,
    ) -> DbfFiles:
        """Load the ``.dbf`` files under ``root``, applying ``filter_listing`` before any file is opened.

        All headers, and the content of files no larger than one block, are materialized in a scratch table, so
        multi-pass jobs open each small file only once and always see the same set of files.
        """
        discovered_df = with_table_names(find_files(spark, root, ".dbf"))
        listing_df = filter_listing(discovered_df).withColumn(
            "is_large", F.col("n_bytes") > block_bytes
        )
        sorted_df = repartition_for_compute(listing_df, "file_id").sortWithinPartitions(
            "table_name"
        )
        read_length = F.expr(
            f"IF(is_large, least(n_bytes, {dbf_header.MAX_HEADER_BYTES}), n_bytes)"
        )
        parsed_df = _with_catalog_columns(
            read_ranges(sorted_df, root, F.lit(0), read_length, into="content")
        )
        files_df = parsed_df.withColumn(
            "content", F.when(~F.col("is_large"), F.col("content"))
        )
        materialized_df, metrics = materialize_with_metrics(
            files_df, block_bytes, n_large=F.count_if("is_large")
        )
        return cls(
            materialized_df, block_bytes, root, has_large_files=metrics["n_large"] > 0
        )

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    def of_table(self, *table_names: str) -> DbfFiles:
        return self.where(F.col("table_name").isin(*table_names))

    def where(self, condition: Column | str) -> DbfFiles:
        return replace(self, files=self.files.where(condition))

    def with_fields(self, condition: str) -> DbfFiles:
        """Filter each file's columns by a SQL condition on ``field``, dropping files with no matching columns."""
        pruned_df = self.files.withColumn(
            "columns", F.expr(f"filter(columns, field -> {condition})")
        )
        return replace(self, files=pruned_df.where("size(columns) > 0"))

    def among(self, selected_df: DataFrame) -> DbfFiles:
        """Keep only the files whose ``file_id`` appears in ``selected_df``."""
        return replace(
            self,
            files=self.files.join(
                selected_df.select("file_id"), "file_id", "left_semi"
            ),
        )

    def beginnings(self, min_live_records: int) -> DbfFiles:
        """Limit each large file to its first block if that block has at least ``min_live_records`` live records."""
        if not self.has_large_files:
            return self
        first_blocks_df = self._read(
            self._to_cut().where("is_large").withColumn("first_rec_no", F.lit(1))
        )
        has_enough_records = f"{_live_record_count_sql('data')} >= {min_live_records}"
        truncated_df = first_blocks_df.withColumns(
            {
                "n_bytes": F.expr(
                    f"IF({has_enough_records}, header_length + length(data), n_bytes)"
                ),
                "n_records": F.expr(
                    f"IF({has_enough_records}, least(per_block, n_records), n_records)"
                ),
            }
        )
        large_files_df = materialize(truncated_df.select(self.files.columns))
        return replace(
            self, files=self.files.where("NOT is_large").union(large_files_df)
        )

    def catalog(self) -> DataFrame:
        """Return one row per file with ``table_name``, ``n_bytes``, header fields, ``columns`` and ``n_records``.

        ``status`` is ``readable``, ``broken`` (see ``problem`` for the reason) or ``ignored`` (not a ``.dbf`` file).
        """
        return self.files.drop("content")

    def readable(self) -> DataFrame:
        return self.catalog().where("status = 'readable'")

    def broken(self) -> DataFrame:
        """Return the name and failure reason of each unreadable DBF file."""
        path_columns = ["path"] if "path" in self.files.columns else []
        return (
            self.catalog()
            .where("status = 'broken'")
            .select("file_id", "table_name", "file_name", *path_columns, "problem")
        )

    def report_broken(self, output_dir: str | None = None) -> DbfFiles:
        """Write a JSON report of broken files to a new directory (shared by default) and warn with their count."""
        output_dir = output_dir or new_persistent_path(self.spark, "broken-files")
        observation = Observation()
        self.broken().observe(
            observation, F.count("*").alias("n"), F.min("path").alias("first")
        ).write.json(output_dir)
        if observation.get["n"]:
            log.warning(
                "Skipping %d broken files, such as %s. All are listed in %s",
                *observation.get.values(),
                output_dir,
            )
        return self

    def fields(self) -> DataFrame:
        """Return one row per field descriptor of each readable file."""
        return self.readable().selectExpr("* EXCEPT (fields)", "inline(fields)")

    def record_counts(self) -> DataFrame:
        """Return each readable file's declared, complete and live record counts, plus any trailing bytes."""
        file_columns = ["file_id", "table_name", "n_declared", "n_records"]
        return (
            self._blocks(numbered=False, balance=False)
            .selectExpr(
                *file_columns,
                f"{_live_record_count_sql('data')} AS n_live",
                f"{_TRAILING_BYTES} AS leftover",
            )
            .groupBy(*file_columns)
            .agg(F.sum("n_live").alias("n_live"), F.max("leftover").alias("leftover"))
        )

    def records(self, *file_exprs: str) -> DataFrame:
        """Return ``rec_no``, ``record`` and ``is_deleted`` for every complete record, ignoring the header's count.

        ``file_exprs`` are SQL expressions over a file's catalog row to include with each of its records.
        """
        return (
            self._blocks(numbered=False)
            .selectExpr(
                *file_exprs,
                "first_rec_no",
                f"{_transform_records_sql('data', _RECORD)} AS _records",
            )
            .selectExpr(
                "* EXCEPT (_records)", "posexplode_outer(_records) AS (_place, record)"
            )
            .where("record IS NOT NULL")
            .selectExpr(
                "*",
                "first_rec_no + _place AS rec_no",
                f"{is_deleted('record')} AS is_deleted",
            )
            .drop("first_rec_no", "_place")
        )

    def numbered_records(self, *file_exprs: str, first: int | None = None) -> DataFrame:
        """Return live (non-deleted) records with a 1-based ``live_no``, limited to ``first`` per file if given.

        Every row includes the file's live record count in ``n_live``. A readable file with no live records
        produces one row with ``live_no`` 0 and a null ``record``.
        """
        records_sql = _transform_records_sql(
            "data", f"struct(first_rec_no + place AS rec_no, {_RECORD} AS record)"
        )
        live_records_sql = (
            f"filter({records_sql}, found -> NOT {is_deleted('found.record')})"
        )
        blocks_df = self._blocks(
            numbered=True, wanted="true" if first is None else f"live_before < {first}"
        )
        if first is not None:
            live_records_sql = (
                f"slice({live_records_sql}, 1, CAST({first} - live_before AS int))"
            )
        return (
            blocks_df.selectExpr(
                *file_exprs,
                "n_live",
                "live_before",
                "first_rec_no",
                f"{live_records_sql} AS _records",
            )
            .selectExpr(
                "* EXCEPT (_records)", "posexplode_outer(_records) AS (_place, _found)"
            )
            .where("_found IS NOT NULL OR (n_live = 0 AND first_rec_no = 1)")
            .selectExpr(
                "*", "_found.*", "coalesce(live_before + _place + 1, 0) AS live_no"
            )
            .drop("live_before", "first_rec_no", "_place", "_found")
        )

    def heads(self, limit: int, *file_columns: str) -> DataFrame:
        """Return ``file_columns`` and the first ``limit`` live ``records``, one row per file that has any.

        The rest of a file is scanned only if its prefix has too few live records.
        """

        def build_live_records_sql(n_bytes: str) -> str:
            data_sql = (
                f"substring(content, header_length + 1, int(least({n_bytes}, n_bytes)))"
            )
            return f"slice(filter({_transform_records_sql(data_sql, _RECORD)}, record -> NOT {is_deleted('record')}), 1, {limit})"

        n_prefix_records = limit + limit // 4
        prefix_or_full_scan_sql = f"IF(size(early) = {limit} OR n_records <= {n_prefix_records}, early, {build_live_records_sql('n_bytes')})"
        small_files_df = self.files.where("status = 'readable' AND NOT is_large")
        records_sql = let(
            "early",
            build_live_records_sql(f"{n_prefix_records}L * record_length"),
            prefix_or_full_scan_sql,
        )
        heads_df = small_files_df.selectExpr(
            *file_columns, f"explode(array({records_sql})) AS records"
        ).where("size(records) > 0")
        if not self.has_large_files:
            return heads_df
        large_file_records_df = (
            self.beginnings(limit)
            .where("is_large")
            .numbered_records(*file_columns, first=limit)
            .where("live_no > 0")
        )
        return heads_df.union(
            large_file_records_df.groupBy(*file_columns).agg(F.collect_list("record"))
        )

    def _to_cut(self) -> DataFrame:
        block_bytes_sql = f"{self.block_bytes} * IF(is_large, {BLOCKS_PER_BATCH}, 1)"
        records_per_block_sql = (
            f"greatest({block_bytes_sql} div record_length, 1) AS per_block"
        )
        return self.files.where("status = 'readable'").selectExpr(
            "*", records_per_block_sql
        )

    def _blocks(
        self, numbered: bool, balance: bool = True, wanted: str = "true"
    ) -> DataFrame:
        """Split each readable file into one or more ``data`` blocks, then filter by the SQL predicate ``wanted``.

        If ``numbered``, add live record counts for the file (``n_live``) and its preceding blocks (``live_before``).
        """
        blocks_df = _cut(self._to_cut().where("NOT is_large"), numbered).where(wanted)
        if balance and self.root is None:
            blocks_df = repartition_for_compute(blocks_df, *_BLOCK_KEY)
        if not self.has_large_files:
            return blocks_df
        large_files_df = self._to_cut().where("is_large").drop("content")
        ranges_df = large_files_df.selectExpr(
            "*", f"explode({_FIRST_REC_NOS}) AS first_rec_no"
        )
        if numbered:
            file_window = Window.partitionBy("file_id")
            block_counts_df = self._read(ranges_df).selectExpr(
                "* EXCEPT (data)", f"{_live_record_count_sql('data')} AS _n"
            )
            live_before = F.sum("_n").over(file_window.orderBy("first_rec_no")) - F.col(
                "_n"
            )
            ranges_df = block_counts_df.withColumns(
                {"live_before": live_before, "n_live": F.sum("_n").over(file_window)}
            ).drop("_n")
        return blocks_df.unionByName(self._read(ranges_df.where(wanted)))

    def _read(self, ranges_df: DataFrame) -> DataFrame:
        ranges_df = repartition_for_compute(ranges_df, *_BLOCK_KEY)
        return read_ranges(
            ranges_df,
            self.root,
            F.expr(_BLOCK_OFFSET),
            F.expr(_BLOCK_LENGTH),
            into="data",
        )


def with_table_names(files: DataFrame) -> DataFrame:
    """Add ``table_name``: the lowercase ``file_name`` without ``.dbf``, or null for other file types."""
    stem_sql = lower_case("left(file_name, length(file_name) - 4)")
    return files.selectExpr(
        "*", f"IF({has_suffix('file_name', '.dbf')}, {stem_sql}, NULL) AS table_name"
    )


def _with_catalog_columns(files: DataFrame) -> DataFrame:
    status_sql = "CASE WHEN table_name IS NULL THEN 'ignored' WHEN problem IS NULL THEN 'readable' ELSE 'broken' END"
    return dbf_header.with_header(files).selectExpr(
        "*",
        f"{status_sql} AS status",
        "filter(fields, field -> field.is_column) AS columns",
        "(n_bytes - header_length) div nullif(record_length, 0) AS n_records",
    )


def _transform_records_sql(data_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates ``body_sql`` for each complete record in a block.

    The body can reference the block's ``bytes``, the record's 1-based byte position ``start`` and its 0-based
    index ``place``.
    """
    starts_sql = "IF(length(bytes) < record_length, array(), sequence(1, length(bytes) - record_length + 1, record_length))"
    return let(
        "bytes", data_sql, f"transform({starts_sql}, (start, place) -> {body_sql})"
    )


def _live_record_count_sql(data_sql: str) -> str:
    return f"CAST(size(array_remove({_transform_records_sql(data_sql, is_deleted('substring(bytes, start, 1)'))}, true)) AS bigint)"


def _cut(files: DataFrame, numbered: bool) -> DataFrame:
    data_sql = f"substring(whole, CAST({_BLOCK_OFFSET} + 1 AS int), CAST({_BLOCK_LENGTH} AS int))"
    block_sql = f"struct(first_rec_no, {data_sql} AS data)"
    blocks_sql = let(
        "whole", "content", f"transform({_FIRST_REC_NOS}, first_rec_no -> {block_sql})"
    )
    if numbered:
        blocks_with_counts_sql = """transform(blocks, (block, place) -> struct(
            block.first_rec_no,
            block.data,
            aggregate(slice(counts, 1, place), 0L, (total, n) -> total + n) AS live_before,
            aggregate(counts, 0L, (total, n) -> total + n) AS n_live))"""
        blocks_sql = let(
            "blocks",
            blocks_sql,
            let(
                "counts",
                f"transform(blocks, block -> {_live_record_count_sql('block.data')})",
                blocks_with_counts_sql,
            ),
        )
    return files.selectExpr("* EXCEPT (content)", f"inline({blocks_sql})")
