"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import struct
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rehouse.operators.frames import literal_frame
from rehouse.sources.tables import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

NEW_YEAR = datetime(2024, 1, 1)


class DeletedRecord(tuple):
    """A record that :func:`dbf` marks as deleted."""


def dbf(
    layout: str,
    records: Iterable[Sequence] = (),
    *,
    declared: int | None = None,
    code_page_mark: int = 0,
    header_padding: int = 0,
    record_padding: int = 0,
    tail: bytes = b"",
) -> bytes:
    """Build a DBF file from a layout such as ``ID:N:4 NAME:C:20 PRICE:N:8:2`` and records of text or bytes values."""
    field_specs = (field.split(":") for field in layout.split())
    fields = [
        (name, type_code, int(size), int(*decimals))
        for name, type_code, size, *decimals in field_specs
    ]
    body = []
    for record in records:
        values = ("" if value is None else value for value in record)
        raw = [
            value if isinstance(value, bytes) else str(value).encode()
            for value in values
        ]
        cells = [
            value.ljust(size)[:size]
            for value, (_, _, size, _) in zip(raw, fields, strict=True)
        ]
        body.append(
            (b"*" if isinstance(record, DeletedRecord) else b" ")
            + b"".join(cells)
            + b"#" * record_padding
        )
    header_length = 33 + 32 * len(fields) + header_padding
    record_length = 1 + sum(size for _, _, size, _ in fields) + record_padding
    n_declared = len(body) if declared is None else declared
    header = struct.pack(
        "<B3xIHH17xB2x", 3, n_declared, header_length, record_length, code_page_mark
    )
    for name, type_code, size, decimals in fields:
        header += struct.pack(
            "<11sc4xBB14x", name.encode(), type_code.encode(), size, decimals
        )
    return header + b"\r" + b"\0" * header_padding + b"".join(body) + tail


def make_upload_row(
    file_id: int,
    file_name: str,
    content: bytes,
    day: int | None = None,
    site_id: int = 1,
) -> tuple:
    """Build a ``dbf_files`` row. Upload timestamps follow file ID order unless ``day`` is given."""
    return (
        file_id,
        file_id,
        site_id,
        file_name,
        NEW_YEAR + timedelta(days=file_id if day is None else day),
        content,
    )


def uploads(spark: SparkSession, *rows: tuple) -> DataFrame:
    return literal_frame(spark, rows, SCHEMAS["dbf_files"])


def write_tree(root: Path, files: Mapping[str, bytes | str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_deduplicated_records(data_dir: str, name: str) -> list[dict]:
    """Read a staging table, deduplicated and sorted by ``rec_seq``."""
    rows_by_seq = {
        row["rec_seq"]: row for row in read_table_rows(data_dir, f"stg_{name}")
    }
    return [rows_by_seq[rec_seq] for rec_seq in sorted(rows_by_seq)]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""

    def to_multiset(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(
                f"{value:.12g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle write bytes across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
