"""Tests for validation rules, the data quality scan and the normalization score."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rehouse.operators.frames import literal_frame
from rehouse.operators.rules import Rule, check_rules
from rehouse.operators.scoring import measure, score_files, score_tables
from rehouse.operators.sketches import deterministic_sample
from rehouse.operators.spelling import suggest_spellings
from rehouse.plans.quality import scan_quality
from rehouse.plans.run_log import Run
from rehouse.sources import settings
from rehouse.sources.dbf import BLOCKS_PER_BATCH, DbfFiles
from rehouse.sources.tables import read_staging_data
from rehouse.standard import AMOUNT_RULE, ORDER_DATE_RULE
from tests.helpers import (
    DeletedRecord,
    assert_rows_equal,
    dbf,
    final_plan,
    make_upload_row,
    uploads,
    write_tree,
)


@pytest.fixture
def parts(spark):
    rows = [(1, "", 0), (1, "bolt", 5), (None, None, None), (None, "nut", 11)]
    return literal_frame(spark, rows, "id int, name string, n int")


def test_evaluates_rules_from_parsed_config(spark, parts):
    rules = settings.rules_from_mapping(
        {
            "Parts": {
                "NAME": [
                    {"type": "required", "msg": "No name"},
                    {"type": "regex", "pattern": "t"},
                    {"type": "enum", "values": ["nut"]},
                ],
                "N": [
                    {"type": "range", "min": 0, "max": 10.5},
                    {"type": "range", "min": 0},
                    {"type": "prime"},
                    {"type": "regex", "pattern": "1"},
                ],
            }
        }
    )
    assert [
        (row.status, row.details)
        for row in sorted(check_rules(spark, {"parts": parts}, rules).collect())
    ] == [
        ("failed", "No name (2 rows)"),
        ("failed", "Validation Failed (1 rows)"),
        ("failed", "Validation Failed (2 rows)"),
        ("failed", "Validation Failed (1 rows)"),
        ("passed", None),
        ("ignored", None),
        ("error", None),
    ]


def test_table_rules_share_one_column_pruned_scan(spark, sample_dir):
    plan = final_plan(
        check_rules(
            spark, read_staging_data(spark, sample_dir), [AMOUNT_RULE, ORDER_DATE_RULE]
        )
    )
    assert (
        plan.count("FileScan") == 1
        and "struct<order_dt:date,amount:decimal(14,2)>" in plan
    )


def test_spelling_suggestions_handle_very_long_strings(spark):
    long_name = "ab" * 20_000
    cities_df = literal_frame(
        spark,
        zip([long_name, long_name, long_name + "c", "Pune", "Pune", "Puna"]),
        "city string",
    )
    assert_rows_equal(
        suggest_spellings(cities_df, "city"),
        [(long_name + "c", 1, long_name, 2, 1), ("Puna", 1, "Pune", 2, 1)],
    )


def test_same_named_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    spark.range(0, 1200, 1, 1).selectExpr(
        "id % 30 AS place", "id div 30 AS site"
    ).write.parquet(str(tmp_path / "t.parquet"), partitionBy="site")
    sample = deterministic_sample(
        spark.read.parquet(str(tmp_path / "t.parquet")), "t.parquet", 0.1
    ).collect()
    assert 70 < len(sample) < 170 and len({row.place for row in sample}) > 20


def test_each_run_appends_its_own_issues(store, parts):
    for _ in range(2):
        issues_df = scan_quality({"parts": parts}, Run(store), {"parts": "id"})
        assert_rows_equal(
            issues_df.select("issue_type", "details"),
            [("DUPLICATE_PK", "Found 2 duplicate IDs")],
        )
    assert_rows_equal(store.read("issues").select("run_id"), [(1,), (2,)])


def test_check_errors_are_logged_without_aborting_scan(spark, store, parts):
    failing_df = spark.range(1).select(
        F.raise_error("made-up read error").cast("int").alias("id")
    )
    rules = [Rule("parts", "colour", "required"), Rule("parts", "n", "required")]
    run = Run(store)
    issues_df = scan_quality(
        {"parts": parts, "failing": failing_df}, run, {"failing": "id"}, rules
    )
    assert_rows_equal(issues_df.select("issue_type", "n"), [("MISSING_VALUE", 1)])
    assert_rows_equal(
        run.entries("errors").select("context"),
        [("Quality-parts",), ("Quality-failing",)],
    )


def test_redundancy_detection_is_exact_at_threshold(spark):
    df = spark.range(400_000).selectExpr(
        "string(id % 40000) AS a_tenth",
        "string(id % 39999) AS just_under",
        "'x' AS constant",
        "id % 2 AS number",
        "id % 2 = 0 AS flag",
        "nullif(id, 0) % 2 = 0 AS flag_with_null",
        "date_add(DATE '2024-01-01', int(id % 3)) AS day",
    )
    assert measure(df).redundant == ["just_under", "flag_with_null", "day"]


def test_normalization_scores_and_recommendations(spark):
    tables = {
        "three tenths null": spark.range(100).selectExpr("IF(id < 30, NULL, id)"),
        "sparse": spark.range(100).selectExpr("IF(id < 57, NULL, id)"),
        "fifteen columns": spark.range(5).selectExpr(
            *(f"id AS c{col_idx}" for col_idx in range(15))
        ),
        "empty": spark.range(0).selectExpr(
            *(f"id AS c{col_idx}" for col_idx in range(16))
        ),
        "worst": spark.range(100).selectExpr(
            *(f"string(id % 2) AS c{col_idx}" for col_idx in range(16))
        ),
    }
    scores = {row.table_name: row for row in score_tables(spark, tables).collect()}
    assert [scores[name].score for name in tables] == [0, 30, 0, 0, 100]
    assert (
        scores["sparse"].details
        == "NDS Score: 30/100. Sparse Data (57% Empty). Potential 1NF violation."
    )
    assert scores["empty"].details == "NDS Score: 0/100. Table is empty."
    assert (scores["worst"].label, scores["worst"].severity) == (
        "Needs Normalization",
        "High",
    )


def test_file_score_uses_only_first_non_deleted_records(spark):
    records = [DeletedRecord([""])] * 600 + [["north"], ["south"]] * 250 + [[""]] * 600
    files = DbfFiles.from_frame(
        uploads(spark, make_upload_row(1, "t.dbf", dbf("ZONE:C:5", records))),
        block_bytes=900,
    )
    assert_rows_equal(score_files(files).select("n_rows", "score"), [(500, 10)])


def test_scoring_reads_only_required_prefix_of_large_files(spark, tmp_path):
    active_records = [["north"], ["south"]] * 1000
    file_contents = {
        "early.dbf": dbf("ZONE:C:5", active_records),
        "late.dbf": dbf("ZONE:C:5", [DeletedRecord([""])] * 900 + active_records),
    }
    files = DbfFiles.from_folder(
        spark, write_tree(tmp_path, file_contents), block_bytes=3600 // BLOCKS_PER_BATCH
    )
    assert_rows_equal(
        files.beginnings(500).catalog().select("table_name", "n_records"),
        [("early", 600), ("late", 2900)],
    )
    assert_rows_equal(
        score_files(files).select("n_rows", "score"), [(500, 10), (500, 10)]
    )
