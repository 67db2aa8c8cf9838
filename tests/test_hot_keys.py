"""Tests that operators return correct results and keep partitions balanced under key skew."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rehouse.operators.joins import lookup_join, shuffle_lookup_join
from rehouse.operators.ordering import assign_row_ids, with_previous, with_running_total
from tests.helpers import NO_COALESCING, assert_rows_equal, final_plan, settings

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield rows where a third have key 1 and a third have a null key. Shuffles keep all eight partitions."""
    with settings(spark, NO_COALESCING):
        yield spark.range(N_ROWS).selectExpr(
            "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 5000 END AS k", "id"
        )


@pytest.fixture
def parents(spark):
    return spark.range(1, 5000, 2).selectExpr("id AS k", "-id AS v")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, parents, no_broadcast, how):
    assert_rows_equal(
        lookup_join(skewed, parents, "k", how), skewed.join(parents, "k", how).collect()
    )


@pytest.mark.parametrize("type_", ["int", "decimal(20,0)"])
def test_salted_lookup_matches_keys_across_numeric_types(
    skewed, parents, no_broadcast, type_
):
    cast_df = parents.withColumn("k", F.col("k").cast(type_))
    assert_rows_equal(
        lookup_join(skewed, cast_df, "k", "inner"), skewed.join(parents, "k").collect()
    )


def test_salted_lookup_distributes_hot_and_null_keys(skewed, parents, no_broadcast):
    partition_counts = (
        lookup_join(skewed, parents, "k")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < N_ROWS / 6


def test_salted_lookup_distributes_duplicate_rows(spark, skewed, parents, no_broadcast):
    duplicates_df = spark.range(0, N_ROWS, 1, 100).selectExpr(
        "1L AS k", "'same' AS text"
    )
    partition_counts = (
        lookup_join(duplicates_df, parents, "k")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < N_ROWS / 4


def test_shuffle_lookup_distributes_hot_keys_even_for_small_tables(skewed, parents):
    joined_df = shuffle_lookup_join(skewed, parents, ["k"])
    assert_rows_equal(joined_df, skewed.join(parents, "k", "left").collect())
    assert "ShuffledHashJoin" in final_plan(joined_df)
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < N_ROWS / 6
    )


def test_dataframe_is_sampled_once_per_join_key(skewed, parents, no_broadcast):
    skewed.selectExpr = Mock(wraps=skewed.selectExpr)
    for lookup_df, join_key in (
        (parents, "k"),
        (parents.where("v < -9"), "k"),
        (parents.toDF("id", "v"), "id"),
    ):
        lookup_join(skewed.where("id > 0"), lookup_df, join_key, like=skewed)
    assert skewed.selectExpr.call_count == 2


def test_small_table_lookup_avoids_shuffle(skewed, parents):
    assert "hashpartitioning" not in final_plan(lookup_join(skewed, parents, "k"))


def test_with_previous_matches_lag_across_partition_boundaries(skewed):
    expected_df = skewed.select(
        "id", F.lag("id").over(Window.partitionBy("k").orderBy("id"))
    )
    assert_rows_equal(
        with_previous(skewed, ["k"], "id").select("id", "previous.id"),
        expected_df.collect(),
    )


def test_running_total_matches_window_sum_across_partition_boundaries(skewed):
    weighted_df = skewed.withColumn("w", F.col("id") % 7)
    expected_df = weighted_df.select(
        "id", F.sum("w").over(Window.partitionBy("k").orderBy("id"))
    )
    assert_rows_equal(
        with_running_total(weighted_df, ["k"], "id", "w").select("id", "running_total"),
        expected_df.collect(),
    )


def test_row_numbers_are_dense_and_independent_of_partitioning(skewed):
    numbered_df = assign_row_ids(skewed, "n", ["k", "id"], after=10)
    assert "SinglePartition" not in final_plan(numbered_df)
    assert sorted(row.n for row in numbered_df.collect()) == list(
        range(11, N_ROWS + 11)
    )
    assert_rows_equal(
        assign_row_ids(skewed.repartition(3), "n", ["k", "id"], after=10),
        numbered_df.collect(),
    )
