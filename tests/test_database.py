"""Test JDBC upserts against an embedded in-memory database."""

from __future__ import annotations

import pytest

from rehouse.cli import main
from rehouse.operators.frames import literal_frame
from rehouse.sources.database import Database
from tests.helpers import assert_rows_equal, settings


def make_key_value_df(spark, *rows):
    return literal_frame(spark, rows, "k bigint, v string")


def test_upserts_replace_whole_rows_and_are_idempotent(spark):
    database = Database.from_settings(spark)
    database.upsert(make_key_value_df(spark, (1, "old"), (2, "")), "my_items", "k")
    with settings(spark, {"spark.rehouse.jdbc.url": database.url}):
        for _ in range(2):
            Database.from_settings(spark).upsert(
                make_key_value_df(spark, (1, None), (3, "é' " * 20_000)),
                "my_items",
                "k",
            )
    assert_rows_equal(
        database.scan("my_items", "k"), [(1, None), (2, ""), (3, "é' " * 20_000)]
    )


def test_failed_upsert_leaves_table_unchanged(spark):
    database = Database.from_settings(spark)
    database.upsert(make_key_value_df(spark, (1, "old")), "items", "k")
    with pytest.raises(Exception, match="NULL"):
        database.upsert(
            make_key_value_df(spark, (1, "new"), (None, "no key")), "items", "k"
        )
    assert_rows_equal(database.scan("items", "k"), [(1, "old")])


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        Database.from_settings(spark).upsert(
            make_key_value_df(spark), "items; DROP TABLE items", "k"
        )


def test_cli_publishes_stored_table(spark, store):
    database = Database.from_settings(spark)
    store.save("items", make_key_value_df(spark, (1, "a")))
    with settings(spark, {"spark.rehouse.jdbc.url": database.url}):
        assert main(["publish", store.root, "items", "k"]) == 0
    assert_rows_equal(database.scan("items", "k"), [(1, "a")])
