"""Tests for the table scans and shuffles in the physical plans used for large inputs."""

from __future__ import annotations

import pytest

from rehouse.plans.sql_export import build_insert_statements
from rehouse.queries import get_jobs
from rehouse.sources.tables import staging, read_uploaded_files
from rehouse.standard import CITIES
from tests.helpers import final_plan


@pytest.mark.parametrize(
    "name", ["dbf_decode_values", "normalization_score_head", "approx_key_overlap"]
)
def test_upload_content_is_scanned_once(spark, sample_dir, no_broadcast, name):
    scans = [
        line
        for line in final_plan(get_jobs()[name](spark, sample_dir)).splitlines()
        if "FileScan" in line
    ]
    assert sum("content#" in line for line in scans) == 1


def test_duplicate_keys_job_scans_each_table_once(spark, sample_dir, no_broadcast):
    assert (
        final_plan(get_jobs()["duplicate_keys"](spark, sample_dir)).count("FileScan")
        == 4
    )


def test_dimension_id_assignment_does_not_rescan_source(spark, sample_dir):
    assert not any(
        "stg_" in file
        for file in CITIES.extract(staging(spark, sample_dir, "customers")).inputFiles()
    )


def test_exported_text_is_shuffled_once(spark, sample_dir):
    post_decode_plan = final_plan(
        build_insert_statements(read_uploaded_files(spark, sample_dir))
    ).partition("Generate")[0]
    assert post_decode_plan.count("Exchange") == 1
