"""Read and write directories of uploaded files.

Any directory tree can be read. Files written by this library are prefixed with ``file=<id>_`` or
``file=<id>@<upload time>_``, which prevents name collisions and lets readers recover the id and upload time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions.sql_text import let
from rehouse.operators.frames import repartition_for_compute
from rehouse.operators.joins import lookup_join
from rehouse.storage.files import list_files, read_ranges, write_files
from rehouse.storage.scratch import materialize

NUM_BUCKETS = 1024
FILES_PER_SHELF = 5_000
# File systems limit names to 255 bytes, and the prefix uses up to 47.
MAX_NAME_BYTES = 200

# Characters to percent-encode in file names: those special to the encoding itself, and those reserved in paths.
_ESCAPED_CHARS = "%+/\\:\0"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FILE_NAME_PATTERN = r"r'(?:^|/)file=(-?\d+)(?:@(-?\d+))?[_/]([^/]*)\z'"


def file_path(file_id: str, file_name: str, uploaded_at: str = "NULL") -> Column:
    """Build a unique file name from SQL expressions, escaped to prevent path traversal.

    If the name is too long to be prefixed, the prefix becomes its parent directory instead.
    """
    prefix = f"concat_ws('@', concat('file=', {file_id}), ({uploaded_at} - {_EPOCH}) div INTERVAL 1 MICROSECOND)"
    name_expr = file_name
    for character in _ESCAPED_CHARS:
        name_expr = (
            f"replace({name_expr}, char({ord(character)}), '%{ord(character):02X}')"
        )
    name_expr = rf"regexp_replace({name_expr}, r'^\.', '%2E')"
    path_expr = f"concat({prefix}, IF(octet_length(escaped) > {MAX_NAME_BYTES}, '/', '_'), escaped)"
    return F.expr(
        let("escaped", f"coalesce(nullif({name_expr}, ''), 'unnamed')", path_expr)
    )


def bucketed_path(file_id: str, path: Column) -> Column:
    """Prefix a path with one of ``NUM_BUCKETS`` directories, by file id hash, so files can be listed in parallel."""
    return F.concat(
        F.expr(f"concat('shelf=', pmod(hash({file_id}), {NUM_BUCKETS}), '/')"), path
    )


def write_site_folders(
    uploads_df: DataFrame, root: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Write uploaded files unchanged to one directory per site, and return the result of :func:`write_files`.

    A site with too many files for one task to list is split into as many hash buckets as needed.
    """
    bucket_counts_df = uploads_df.groupBy("site_id").agg(
        F.ceil(F.count("*") / FILES_PER_SHELF).alias("_n_shelves")
    )
    joined_df = lookup_join(
        uploads_df, materialize(bucket_counts_df.where("_n_shelves > 1")), "site_id"
    )
    folder = F.expr(
        "concat_ws('/', 'site=' || site_id, 'shelf=' || pmod(hash(file_id), _n_shelves), '')"
    )
    path = F.concat(folder, file_path("file_id", "file_name", "uploaded_at"))
    return write_files(joined_df, root, path, F.col("content"), keep, like=uploads_df)


def find_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """List the files under ``root`` whose names end in ``suffix`` (case-insensitive).

    Columns: ``file_id``, ``file_name``, ``uploaded_at``, ``site_id``, the relative ``path`` and ``n_bytes``. Unless
    encoded in the path, the upload time defaults to the modification time, the site to null, and the id to a hash
    of path and modification time, so a file re-uploaded under the same name is treated as a new file.
    """
    id_expr, time_expr, name_expr = (
        f"regexp_extract(path, {_FILE_NAME_PATTERN}, {group})" for group in (1, 2, 3)
    )
    files_df = list_files(spark, root).selectExpr(
        "*",
        f"try_cast({id_expr} AS bigint) AS own_id",
        f"try_cast({time_expr} AS bigint) AS own_time",
        f"IF(own_id IS NULL, substring_index(path, '/', -1), {name_expr}) AS name",
    )
    return files_df.selectExpr(
        "coalesce(own_id, xxhash64(path, modified_at)) AS file_id",
        "coalesce(IF(own_id IS NULL, NULL, try_url_decode(name)), name) AS file_name",
        f"coalesce({_EPOCH} + own_time * INTERVAL 1 MICROSECOND, modified_at) AS uploaded_at",
        r"try_cast(regexp_extract(path, r'(?:^|/)site=(-?\d+)/', 1) AS bigint) AS site_id",
        "path",
        "n_bytes",
    ).where(has_suffix("file_name", suffix))


def read_text_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Read the full contents of each file matched by :func:`find_files` into a ``text`` column."""
    files_df = repartition_for_compute(find_files(spark, root, suffix), "file_id")
    contents_df = read_ranges(files_df, root, F.lit(0), F.col("n_bytes"), into="text")
    return contents_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def has_suffix(name_expr: str, suffix: str) -> str:
    """Build a SQL predicate that checks whether a file name ends in ``suffix`` (case-insensitive)."""
    return rf"{name_expr} RLIKE r'(?i){re.escape(suffix)}\z'"
