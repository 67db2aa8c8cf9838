"""Tests for normalization with a custom schema design."""

from __future__ import annotations

from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from rehouse.operators.constraints import Field
from rehouse.operators.dimensions import Dimension
from rehouse.operators.entities import Entity
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.frames import literal_frame
from rehouse.plans.normalization import normalize, topological_levels
from rehouse.plans.writes import rejects_table_name
from tests.helpers import NO_BROADCAST, assert_rows_equal, final_plan, settings

TOWNS = Dimension("towns", "town", "town_id", "town_name")
FIELDS = (Field("id", "INT", required=True), Field("town", "VARCHAR(5)"))
DEPOTS = Entity("depots", "depots", FIELDS, (TOWNS,))
SHOPS = Entity(
    "shops",
    "shops",
    (*FIELDS, Field("depot", "INT")),
    (TOWNS,),
    (ForeignKey("depot", "depots", "id"),),
)


@pytest.fixture
def staged(spark):
    return {
        "depots": literal_frame(
            spark, [(1, "north"), (2, "far too long")], "id bigint, town string"
        ),
        "shops": literal_frame(
            spark,
            [(1, "south", 1), (2, "north", 2)],
            "id bigint, town string, depot bigint",
        ),
    }


def test_entities_share_dimension_table_and_load_parents_first(store, staged):
    normalize(staged, store, [SHOPS, DEPOTS])
    for name, town in (("depots", "north"), ("shops", "south")):
        assert_rows_equal(
            store.read(name)
            .join(store.read("towns"), "town_id")
            .select("id", "town_name"),
            [(1, town)],
        )
    assert_rows_equal(
        store.read(rejects_table_name("shops")).select("id", "reason"), [(2, "orphan")]
    )


def test_rebuild_replaces_tables_atomically(store, staged):
    normalize(staged, store, [SHOPS, DEPOTS])
    failing_df = staged["shops"].withColumn(
        "depot", F.raise_error("made-up read error").cast("bigint")
    )
    with pytest.raises(Exception, match="made-up read error"):
        normalize({"shops": failing_df}, store, [SHOPS, DEPOTS])
    assert [store.count(name) for name in ("towns", "depots", "shops")] == [3, 1, 1]
    normalize({}, store, [SHOPS, DEPOTS])
    assert all(store.read(name).isEmpty() for name in store.tables)


@pytest.mark.parametrize("session_settings", [{}, NO_BROADCAST])
def test_accepted_and_skipped_rows_share_one_deduplication_pass(
    spark, session_settings
):
    rows = [
        (1, "alone", 1),
        (2, "far too long", 2),
        (2, "first", 3),
        (2, "first", 3),
        (2, "later", 4),
    ]
    rows += [(None, "lost", 5), (None, "lost", 5), (3, "any", None)]
    validated_df = DEPOTS.validate(
        literal_frame(spark, rows, "id bigint, town string, seq bigint")
    )
    with settings(spark, session_settings):
        accepted_df, skipped_df = DEPOTS.split(validated_df, "seq")
        assert_rows_equal(
            accepted_df, [(1, "alone", 1), (2, "first", 3), (3, "any", None)]
        )
        assert_rows_equal(
            skipped_df.select("seq", "reason", "kept_seq", "n_skipped"),
            [
                (2, "too_long", 3, 1),
                (3, "repeated_row", 3, 1),
                (4, "duplicate_key", 3, 1),
                (5, "null_key", None, 2),
            ],
        )
        for plan in map(final_plan, (accepted_df, skipped_df)):
            assert "partial_min(" not in plan and "SortMergeJoin" not in plan


def test_cyclic_foreign_keys_raise_error():
    with pytest.raises(CycleError):
        list(
            topological_levels(
                {
                    "a": [ForeignKey("b_id", "b", "id")],
                    "b": [ForeignKey("a_id", "a", "id")],
                }
            )
        )
