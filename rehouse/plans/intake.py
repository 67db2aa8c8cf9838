"""Ingest site uploads into landing folders of DBF files."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.operators.joins import lookup_join
from rehouse.plans.writes import delete, merge
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.folders import (
    file_path,
    has_suffix,
    bucketed_path,
    write_site_folders,
)
from rehouse.sources.hex_dumps import decode_dumps
from rehouse.storage.files import write_files
from rehouse.storage.scratch import materialize
from rehouse.storage.store import Store

log = logging.getLogger(__name__)

ACCEPTED_FILES = "accepted_files"
CURRENT_UPLOADS = "current_uploads"


def accept_uploads(uploads_df: DataFrame, landing: Store) -> DataFrame:
    """Publish the DBF files in each site's latest upload as its source folder, and return all sites' current files.

    Sites without a newer upload keep their folders. A new folder is fully written before the site is switched to it,
    so it never contains files from an older upload and in-progress loads are unaffected.
    ``n_replaced`` counts a site's files in superseded uploads within the same call.
    """
    is_dbf = has_suffix("file_name", ".dbf")
    intake_id = uuid.uuid4().hex
    upload_stats_df = uploads_df.groupBy("site_id", "upload_id").agg(
        F.expr("max(struct(uploaded_at, file_id)) AS newest"),
        F.expr(f"count_if({is_dbf}) AS n_files"),
    )
    latest_df = upload_stats_df.groupBy("site_id").agg(
        F.expr("max_by(upload_id, newest) AS upload_id"),
        F.expr("max(newest) AS newest"),
        F.expr("sum(n_files) - max_by(n_files, newest) AS n_replaced"),
        F.lit(intake_id).alias("intake"),
    )
    if CURRENT_UPLOADS in landing:
        watermarks_df = landing.read(CURRENT_UPLOADS).selectExpr(
            "site_id", "newest AS known"
        )
        latest_df = (
            latest_df.join(watermarks_df, "site_id", "left")
            .where("known IS NULL OR newest > known")
            .drop("known")
        )
    latest_df = materialize(latest_df)
    accepted_df = lookup_join(
        uploads_df.where(is_dbf), latest_df, ["site_id", "upload_id"], "inner"
    )
    metadata_exprs = (
        "file_id",
        "site_id",
        "upload_id",
        "file_name",
        "bigint(length(content)) AS n_bytes",
        "n_replaced",
    )
    files_df = write_site_folders(
        accepted_df, f"{landing.root}/sources/{intake_id}", metadata_exprs
    )
    with landing.transaction() as txn:
        merge(txn, CURRENT_UPLOADS, latest_df, latest_df.select("site_id"))
        if ACCEPTED_FILES in txn:
            delete(txn, ACCEPTED_FILES, latest_df.select("site_id"))
        txn.append(
            ACCEPTED_FILES,
            files_df.withColumn("path", F.concat(F.lit(f"{intake_id}/"), "path")),
        )
    return landing.read(ACCEPTED_FILES)


def source_folder(landing: Store, site_id: int) -> str:
    """Return the folder of a site's latest upload. The folder does not exist if the upload had no DBF files."""
    current_upload = (
        landing.read(CURRENT_UPLOADS).where(F.col("site_id") == site_id).first()
    )
    if current_upload is None:
        raise KeyError(f"Site {site_id} has sent nothing")
    return f"{landing.root}/sources/{current_upload.intake}/site={site_id}"


def current_files(landing: Store) -> DbfFiles:
    """Return the files in every site's current source folder, ready to load."""
    root = f"{landing.root}/sources"
    paths_df = landing.read(ACCEPTED_FILES).select("path")
    return DbfFiles.from_folder(
        landing.spark,
        root,
        lambda listing_df: listing_df.join(paths_df, "path", "left_semi"),
    )


def convert_dumps(dumps_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one binary file per valid hex dump, and return each dump's ``status`` with the file's size and digest."""
    metadata_exprs = (
        "file_id",
        "file_name",
        "IF(content IS NULL, 'invalid', 'converted') AS status",
        "CAST(length(content) AS bigint) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )
    path = bucketed_path("file_id", file_path("file_id", "file_name", "uploaded_at"))
    results_df = write_files(
        decode_dumps(dumps_df), output_dir, path, F.col("content"), keep=metadata_exprs
    ).drop("path")
    if n_invalid := results_df.where("status = 'invalid'").count():
        log.warning("%d dumps are not valid hex text and were not converted", n_invalid)
    return results_df
