"""Test that exported statements are complete and sorted by key, regardless of partition boundaries."""

from __future__ import annotations

from rehouse.operators.constraints import Field
from rehouse.operators.entities import Entity
from rehouse.plans.schema_export import export_schema
from tests.helpers import (
    NO_COALESCING,
    assert_rows_equal,
    settings,
    measure_shuffle_bytes,
)

ITEMS = Entity(
    "items",
    "items",
    (Field("id", "BIGINT", required=True), Field("label", "VARCHAR(64)")),
)


def test_export_shuffles_once_and_merges_batches_split_across_partitions(
    spark, store, tmp_path
):
    items_df = store.save(
        "items",
        spark.range(20_050).selectExpr(
            "id * id - 500 AS id", "sha2(string(id), 256) AS label"
        ),
    )
    exported = []
    with settings(spark, NO_COALESCING):
        baseline_bytes = measure_shuffle_bytes(
            spark, items_df.repartition("id").collect
        )
        actual_bytes = measure_shuffle_bytes(
            spark,
            lambda: exported.append(
                export_schema(store, [ITEMS], f"{tmp_path}/sql", "d", "")
            ),
        )
        inserts = (
            exported[0]
            .where("batch_no > 0")
            .select("batch_no", "n_rows", "statement")
            .collect()
        )
    lines = [f"\n  ({id_}, '{label}')" for id_, label in sorted(items_df.collect())]
    batches = [lines[start : start + 200] for start in range(0, len(lines), 200)]
    prefix = "INSERT INTO `items` (`id`, `label`) VALUES"
    assert_rows_equal(
        inserts,
        [
            (batch_no, len(batch), f"{prefix}{','.join(batch)};")
            for batch_no, batch in enumerate(batches, start=1)
        ],
    )
    assert baseline_bytes / 2 < actual_bytes < 1.5 * baseline_bytes


def test_split_matches_accepted_and_skipped_for_skewed_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 5000 END"
    label_expr = "repeat('x', IF(id % 7 = 0, 65, 1))"
    df = spark.range(18_000).selectExpr(
        f"{key_expr} AS id", f"{label_expr} AS label", "id AS seq", "-id AS note"
    )
    validated_df = ITEMS.validate(df.union(df.where("seq < 9")))
    accepted_df, skipped_df = ITEMS.split(validated_df, "seq")
    assert_rows_equal(accepted_df, ITEMS.accepted(validated_df, "seq").collect())
    assert_rows_equal(skipped_df, ITEMS.skipped(validated_df, "seq").collect())
