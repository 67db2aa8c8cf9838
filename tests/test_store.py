"""Test the table store: commits, schema evolution and key-based writes."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rehouse.functions.types import wider_type
from rehouse.operators.frames import literal_frame
from rehouse.plans import writes
from rehouse.plans.loading import upsert_records
from rehouse.session import map_concurrently
from rehouse.standard import CITIES, PRODUCTS
from rehouse.storage import key_ranges
from rehouse.storage.paths import Folder
from rehouse.storage.scratch import materialize, scratch_scope
from rehouse.storage.store import ConcurrentModificationError, Store, Transaction
from tests.helpers import assert_rows_equal, final_plan, settings, measure_shuffle_bytes


def make_key_value_df(spark, *rows):
    return literal_frame(spark, rows, "k bigint, v string")


def test_failed_transaction_leaves_store_unchanged(spark, store):
    store.save("t", make_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="made-up failure"), store.transaction() as txn:
        txn.notes["seen"] = True
        txn.replace("other", make_key_value_df(spark, (2, "b")))
        writes.upsert(txn, "t", make_key_value_df(spark, (1, "b")), ["k"])
        txn.append(
            "t",
            spark.range(1).select(
                F.raise_error("made-up failure").cast("bigint").alias("k")
            ),
        )
    for instance in (store, Store(spark, store.root)):
        assert list(instance.tables) == ["t"] and not instance.notes
        assert_rows_equal(instance.read("t"), [(1, "a")])


def test_dataframe_keeps_its_snapshot_after_overwrite(spark, store):
    snapshot_df = store.save("t", make_key_value_df(spark, (1, "a")))
    assert_rows_equal(
        store.save("t", snapshot_df.withColumn("v", F.lit("b"))), [(1, "b")]
    )
    assert_rows_equal(snapshot_df, [(1, "a")])
    (unused_dir,) = store.unused_folders()
    assert_rows_equal(spark.read.parquet(unused_dir), [(1, "a")])


def test_concurrent_transactions_conflict_only_on_same_table(spark, store):
    with store.transaction() as txn:
        txn.replace("a", make_key_value_df(spark))
        store.save("b", make_key_value_df(spark))
    assert set(store.tables) == {"a", "b"}
    with pytest.raises(ConcurrentModificationError), store.transaction() as txn:
        txn.append("a", make_key_value_df(spark, (1, "lost")))
        store.save("a", make_key_value_df(spark, (1, "first")))
    assert_rows_equal(store.read("a"), [(1, "first")])


def test_stale_writer_is_rejected(spark, store):
    Store(spark, store.root).save("t", make_key_value_df(spark, (1, "first")))
    with pytest.raises(ConcurrentModificationError):
        store.save("t", make_key_value_df(spark, (1, "second")))


@pytest.mark.parametrize(
    "first, second, wider",
    [
        ("int", "bigint", "bigint"),
        ("bigint", "decimal(5,2)", "decimal(21,2)"),
        ("decimal(38,0)", "decimal(3,1)", "string"),
        ("date", "boolean", "string"),
    ],
)
def test_type_widening(first, second, wider):
    assert wider_type(first, second) == wider_type(second, first) == wider


def test_append_adds_and_widens_columns(spark, store):
    store.save("t", literal_frame(spark, [(1, 2)], "`a.b` int, n int"))
    wider_df = literal_frame(
        spark,
        [("x", Decimal("0.5"), True)],
        "`A.B` string, N decimal(2,1), new boolean",
    )
    with store.transaction() as txn:
        txn.append("t", wider_df)
    assert store.read("t").dtypes == [
        ("a.b", "string"),
        ("n", "decimal(11,1)"),
        ("new", "boolean"),
    ]
    assert_rows_equal(store.read("t"), [("1", 2, None), ("x", Decimal("0.5"), True)])


def test_add_and_drop_column_do_not_rewrite_data(spark, store):
    original_files = store.save("t", make_key_value_df(spark, (1, "old"))).inputFiles()
    with store.transaction() as txn:
        txn.drop_column("t", "V")
        txn.add_column("t", "v", "string", "it's \\ new")
        txn.add_column("t", "V", "int", "7")
        txn.drop_column("t", "k")
        txn.add_column("t", "k", "bigint")
    assert store.read("t").inputFiles() == original_files
    with store.transaction() as txn:
        txn.append("t", make_key_value_df(spark, (2, None)))
        txn.append("t", make_key_value_df(spark, (3, None)).drop("v"))
    expected = [("it's \\ new", None), (None, 2), ("it's \\ new", 3)]
    assert_rows_equal(store.read("t"), expected)
    with store.transaction() as txn:
        txn.compact("t")
    assert_rows_equal(store.read("t"), expected)
    assert len(store.read("t").inputFiles()) == 1


def test_upsert_rewrites_only_affected_key_ranges(spark, store, monkeypatch):
    monkeypatch.setattr(key_ranges, "MIN_RANGE_ROWS", 100)
    with store.transaction() as txn:
        writes.upsert(
            txn,
            "t",
            spark.range(800).selectExpr("id AS k", "'old' AS v").repartition("k"),
            ["k"],
        )
    original_parts = store.tables["t"].parts
    updates = [(key, None) for key in range(770, 830)]
    with store.transaction() as txn:
        writes.upsert(txn, "t", make_key_value_df(spark, *updates), ["k"])
    assert (
        len(original_parts) == 8 and store.tables["t"].parts[:7] == original_parts[:7]
    )
    assert_rows_equal(store.read("t").where("v IS DISTINCT FROM 'old'"), updates)
    assert store.count("t") == store.read("t").count() == 830


def test_upsert_scans_and_shuffles_target_once(spark, store, no_broadcast, monkeypatch):
    store.save("t", make_key_value_df(spark, (1, "a"), (2, "a")))
    physical_plans = []
    original_rewrite = Transaction.rewrite

    def rewrite_spy(txn, name, keys, combine):
        def combine_spy(target_df, plan):
            physical_plans.append(final_plan(combine(target_df, plan)))
            return combine(target_df, plan)

        original_rewrite(txn, name, keys, combine_spy)

    monkeypatch.setattr(Transaction, "rewrite", rewrite_spy)
    with store.transaction() as txn:
        writes.merge(
            txn,
            "t",
            make_key_value_df(spark, (2, "b")),
            make_key_value_df(spark, (2, "b")).select("k"),
        )
    assert [
        (plan.count("FileScan"), plan.count("Exchange")) for plan in physical_plans
    ] == [(1, 1)]


def test_manifest_size_stays_bounded_across_batches(spark, store, monkeypatch):
    monkeypatch.setattr(key_ranges, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(key_ranges, "N_RANGES", 2)
    monkeypatch.setattr("rehouse.storage.store.MAX_APPENDED_PARTS", 4)
    rows = [(key, str(key)) for key in range(100)]
    for start in range(0, 100, 10):
        with store.transaction() as txn:
            txn.append("appended", make_key_value_df(spark, *rows[start : start + 10]))
            writes.upsert(
                txn,
                "keyed",
                make_key_value_df(spark, *rows[start // 2 : start + 10]),
                ["v"],
            )
        assert all(len(table.parts) <= 6 for table in store.tables.values())
    reopened = Store(spark, store.root)
    assert reopened.version == 10
    assert_rows_equal(reopened.read("appended").union(reopened.read("keyed")), rows * 2)


def test_upserts_and_deletes_match_dict_reference_model(
    spark, store, no_broadcast, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MIN_RANGE_ROWS", 2)
    rng, expected = random.Random(3), {key: "start" for key in range(60)}
    store.save("t", make_key_value_df(spark, *expected.items()))
    for step in range(6):
        batch = {
            key: rng.choice([None, f"step {step}"]) for key in rng.sample(range(90), 4)
        }
        with store.transaction() as txn:
            if step % 3 == 2:
                deleted = [(key, expected.pop(key)) for key in batch if key in expected]
                assert_rows_equal(
                    writes.delete(
                        txn, "t", make_key_value_df(spark, *batch.items()).select("k")
                    ),
                    deleted,
                )
            else:
                writes.upsert(txn, "t", make_key_value_df(spark, *batch.items()), ["k"])
                expected |= batch
        assert_rows_equal(Store(spark, store.root).read("t"), expected.items())
        assert store.count("t") == len(expected)


def test_ordered_upsert_ignores_stale_rows(spark, store):
    store.save("t", make_key_value_df(spark, (1, "b"), (2, "b")))
    with store.transaction() as txn:
        writes.upsert(
            txn, "t", make_key_value_df(spark, (1, "a"), (2, "c")), ["k"], order=["v"]
        )
    assert_rows_equal(store.read("t"), [(1, "b"), (2, "c")])


def test_insert_ignore_records_reason_for_each_rejected_row(spark, store):
    rows = [
        (1, 1, None, 1),
        (2, 1, "a", 1),
        (2, 1, "a", 1),
        (3, 1, "b", 1),
        (4, 2, "c", 2**31),
    ]
    products_df = literal_frame(
        spark, rows, "rec_seq bigint, prod_id bigint, prod_name string, stock bigint"
    )
    products_df = products_df.withColumn("price", F.lit(None).cast("decimal(14,2)"))
    for batch_df in (products_df, products_df.where("rec_seq = 3")):
        with store.transaction() as txn:
            writes.insert_ignore(txn, PRODUCTS, batch_df, "rec_seq")
    assert_rows_equal(store.read(PRODUCTS.name).select("prod_id", "rec_seq"), [(1, 2)])
    assert_rows_equal(
        store.read(writes.rejects_table_name(PRODUCTS.name)).select(
            "rec_seq", "reason"
        ),
        [
            (1, "null_name"),
            (2, "repeated_row"),
            (3, "duplicate_key"),
            (4, "overflow"),
            (3, "already_stored"),
        ],
    )


def test_dimension_surrogate_keys_are_stable(spark, store):
    id_mappings = []
    for cities in (["m", "n", "n", "", None], ["a", "n", "z"], ["a"]):
        with store.transaction() as txn:
            writes.extend_dimension(
                txn,
                CITIES,
                literal_frame(spark, [(city,) for city in cities], "city string"),
            )
        id_mappings.append(
            {row.city_name: row.city_id for row in store.read(CITIES.name).collect()}
        )
    assert sorted(id_mappings[0].values()) == [1, 2] and sorted(
        id_mappings[1].values()
    ) == [1, 2, 3, 4]
    assert id_mappings[0].items() <= id_mappings[1].items() == id_mappings[2].items()


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_dfs = map_concurrently(spark, materialize, [outer_df, outer_df])
        assert [df.count() for df in inner_dfs] == [3, 3]
    assert outer_df.count() == 3
    assert not any(
        Folder(spark, file).exists() for df in inner_dfs for file in df.inputFiles()
    )


def test_upsert_deduplicates_and_partitions_in_single_shuffle(
    spark, store, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MIN_RANGE_ROWS", 3000)
    source_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 1, id % 25000) AS k",
        "sha2(string(id), 256) AS v",
        "1 AS uploaded_at",
        "1 AS file_id",
        "id",
    )
    source_df = source_df.withColumnRenamed("id", "rec_no")
    target_df = store.save(
        "t",
        source_df.where("rec_no < 9").withColumns(
            {"k": F.col("rec_no") - 3, "file_id": F.lit(2)}
        ),
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, source_df.where("k != 1").repartition("k").collect
    )
    with store.transaction() as txn:
        actual_bytes = measure_shuffle_bytes(
            spark, lambda: upsert_records(txn, "t", source_df, "k")
        )
    assert_rows_equal(
        store.read("t"),
        {row.k: row for row in target_df.collect() + source_df.collect()}.values(),
    )
    assert baseline_bytes / 2 < actual_bytes < 1.4 * baseline_bytes
