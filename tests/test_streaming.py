"""Test that streaming jobs match their batch equivalents regardless of micro-batch boundaries and crashes."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from rehouse.queries import get_jobs, sql, streams
from rehouse.storage.store import Store
from tests import awkward_tables
from tests.helpers import assert_rows_equal, run_sql, settings

STREAMING_JOBS = [
    name for name, job in get_jobs().items() if job.__module__ == streams.__name__
]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_with_out_of_order_input_and_crashes(
    spark, tmp_path, monkeypatch, name
):
    tables = {
        table: random.Random(6).sample(rows, len(rows))
        for table, rows in awkward_tables.build_tables().items()
    }
    monkeypatch.setattr(
        streams, "new_store", lambda *_: Store(spark, str(tmp_path / "store"))
    )
    original_commit = Store.commit

    def write_batch(index: int) -> str:
        return awkward_tables.write(
            tmp_path,
            {table: rows[index::3] for table, rows in tables.items()},
            str(index),
        )

    def run_with_crash(data_dir: str, after_commit: bool) -> None:
        def crashing_commit(store, new_tables, notes):
            is_batch_commit = notes != store.notes
            if after_commit or not is_batch_commit:
                original_commit(store, new_tables, notes)
            if is_batch_commit:
                raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Store, "commit", crashing_commit)
            get_jobs()[name](spark, data_dir)

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        run_with_crash(write_batch(0), after_commit=True)
        run_with_crash(write_batch(1), after_commit=False)
        result_df = get_jobs()[name](spark, write_batch(2))
    columns, expected = run_sql(str(tmp_path), sql.statement(name))
    assert_rows_equal(result_df.select(columns), expected)
