"""Tests that job results are unchanged when shuffle output is repeatedly dropped to simulate executor loss."""

from __future__ import annotations

import threading

import pytest

from rehouse.queries import get_jobs, sql
from tests.helpers import NO_COALESCING, assert_rows_equal, run_sql, settings

EXECUTOR_LOSS_INTERVAL_SECONDS = 1


@pytest.fixture
def losing_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize("name", ["normalize_staging"])
def test_results_are_correct_after_shuffle_output_loss(
    spark, awkward_dir, no_broadcast, losing_shuffle_output, name
):
    with settings(spark, NO_COALESCING):
        assert_rows_equal(
            get_jobs()[name](spark, awkward_dir),
            run_sql(awkward_dir, sql.statement(name))[1],
        )
