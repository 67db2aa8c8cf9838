"""Test DBF file discovery and record splitting. The corrupt files are synthetic test data."""

from __future__ import annotations

import os
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rehouse.cli import main
from rehouse.operators.frames import is_broadcastable, literal_frame
from rehouse.operators.inspection import decode_values, preview, reconcile_counts
from rehouse.plans.intake import (
    accept_uploads,
    convert_dumps,
    current_files,
    source_folder,
)
from rehouse.sources.dbf import BLOCKS_PER_BATCH, DbfFiles
from rehouse.sources.dbf_rows import read_dbf, read_dbf_folder
from rehouse.sources.folders import find_files, write_site_folders
from rehouse.sources.hex_dumps import read_dump_folder
from rehouse.storage.files import write_files
from tests.helpers import (
    DeletedRecord,
    assert_rows_equal,
    dbf,
    make_upload_row,
    uploads,
    write_tree,
)

RECORDS = [
    DeletedRecord([rec_no]) if rec_no % 3 == 0 or rec_no < 12 else [rec_no]
    for rec_no in range(1, 101)
]
ACTIVE_RECORD_NUMBERS = [
    rec_no
    for rec_no, record in enumerate(RECORDS, start=1)
    if not isinstance(record, DeletedRecord)
]
FILES = (
    make_upload_row(
        1, "t.dbf", dbf("A:N:9", RECORDS, declared=7, header_padding=5, tail=b"\x1a")
    ),
    make_upload_row(2, "t.dbf", dbf("A:N:9", [DeletedRecord([1])] * 30, tail=b" cut")),
    make_upload_row(3, "t.dbf", dbf("A:N:9")),
)


@pytest.mark.parametrize("block_bytes", [1, 70, 500, 10**6])
@pytest.mark.parametrize("held_in", ["table", "folder"])
def test_results_are_independent_of_block_size(spark, tmp_path, held_in, block_bytes):
    if held_in == "folder":
        write_site_folders(uploads(spark, *FILES), str(tmp_path))
        files = DbfFiles.from_folder(spark, str(tmp_path), block_bytes=block_bytes)
    else:
        files = DbfFiles.from_frame(uploads(spark, *FILES), block_bytes)

    assert_rows_equal(
        decode_values(files),
        ((1, rec_no, "A", str(rec_no)) for rec_no in ACTIVE_RECORD_NUMBERS),
    )
    expected_preview = [
        (1, position, "t", len(ACTIVE_RECORD_NUMBERS), rec_no, f"A={rec_no}")
        for position, rec_no in enumerate(ACTIVE_RECORD_NUMBERS[:9], start=1)
    ]
    assert_rows_equal(
        preview(files, 9),
        [*expected_preview, (2, 0, "t", 0, None, None), (3, 0, "t", 0, None, None)],
    )
    assert_rows_equal(
        reconcile_counts(files).drop("table_name"),
        [
            (
                1,
                7,
                100,
                100 - len(ACTIVE_RECORD_NUMBERS),
                len(ACTIVE_RECORD_NUMBERS),
                1,
                "count_mismatch",
            ),
            (2, 30, 30, 30, 0, 4, "truncated"),
            (3, 0, 0, 0, 0, 0, "ok"),
        ],
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, no_broadcast):
    content = dbf("A:N:9", [[value] for value in range(40_000)])
    root = write_tree(tmp_path, {"t.dbf": content})
    files_from_df = DbfFiles.from_frame(
        uploads(spark, make_upload_row(1, "t.dbf", content)), block_bytes=2000
    )
    for files in (
        files_from_df,
        DbfFiles.from_folder(spark, root, block_bytes=2000 // BLOCKS_PER_BATCH),
    ):
        rows_per_partition = [
            row["count"]
            for row in files.records().groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(rows_per_partition) == 40_000 and max(rows_per_partition) < 10_000


def test_records_read_by_byte_range_are_not_broadcastable(spark, tmp_path):
    root = write_tree(tmp_path, {"t.dbf": dbf("A:N:9", RECORDS)})
    assert not is_broadcastable(
        DbfFiles.from_folder(spark, root, block_bytes=100).records()
    )


def test_reports_reason_for_each_corrupt_file(spark):
    valid_content = dbf("A:C:4", [["x"]])
    corrupt_contents = [
        b"",
        valid_content[:40],
        valid_content.replace(b"\r", b" "),
        dbf(":C:4"),
        dbf(""),
        dbf("A:C:4", record_padding=-1),
    ]
    upload_rows = (
        make_upload_row(file_id, "t.dbf", content)
        for file_id, content in enumerate([*corrupt_contents, valid_content])
    )
    files = DbfFiles.from_frame(uploads(spark, *upload_rows))
    assert [row.problem for row in sorted(files.broken().collect())] == [
        *["the file ends inside its header"] * 2,
        "the list of fields has no end mark",
        *["no field has a name"] * 2,
        "the fields do not fit the record length",
    ]


def test_folder_read_merges_schemas_from_file_headers(spark, tmp_path, caplog):
    tree = {
        "north/Stock.DBF": dbf("ID:N:4 PRICE:N:6:2 CODE:N:3", [[1, "999999", 7]]),
        "south/a/b/c d/stock.dbf": dbf(
            "id:N:12 PRICE:N:5:3 CODE:C:3 PATH:C:4", [[2, "0.125", "x7", "left"]]
        ),
        "_west/stock.dbf": b"",
        "other.dbf": dbf("ID:N:4", [[3]]),
    }
    stock = read_dbf(spark, write_tree(tmp_path / "legacy 100%", tree), "STOCK").drop(
        "file_id"
    )
    assert [type_ for _, type_ in stock.dtypes[2:]] == [
        "bigint",
        "decimal(9,3)",
        "string",
        "string",
    ]
    assert stock.columns == ["path", "rec_no", "id", "price", "code", "legacy_path"]
    assert_rows_equal(
        stock,
        [
            ("north/Stock.DBF", 1, 1, 999999, "7", None),
            ("south/a/b/c d/stock.dbf", 1, 2, Decimal("0.125"), "x7", "left"),
        ],
    )
    assert "_west/stock.dbf" in caplog.text
    tables = read_dbf_folder(spark, str(tmp_path))
    assert {name: df.count() for name, df in tables.items()} == {"stock": 2, "other": 1}


def test_every_reader_lists_all_corrupt_files(spark, tmp_path, caplog):
    names = [f"{index}/t.dbf" for index in range(150)]
    root = write_tree(tmp_path / "in", dict.fromkeys(names, b""))
    assert read_dbf(
        spark, root, "t", broken_files_to=str(tmp_path / "broken")
    ).isEmpty()
    assert_rows_equal(
        spark.read.json(str(tmp_path / "broken")).select("path"), zip(names)
    )
    assert read_dbf_folder(spark, root) == {}
    assert (
        main(["inspect", root])
        == main(["export-sql", root, str(tmp_path / "script")])
        == 0
    )
    report_paths = re.findall(
        r"Skipping 150 broken files.* listed in (\S+)", caplog.text
    )
    assert_rows_equal(spark.read.json(report_paths).select("path"), zip(names * 4))


def test_only_sites_over_file_limit_are_sharded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rehouse.sources.folders.FILES_PER_SHELF", 10)
    upload_rows = [
        make_upload_row(file_id, "t.dbf", b"", site_id=1 + (file_id >= 30))
        for file_id in range(35)
    ]
    paths = write_site_folders(uploads(spark, *upload_rows), str(tmp_path)).collect()
    assert {os.path.dirname(path) for (path,) in paths} == {
        "site=2",
        *(f"site=1/shelf={n}" for n in range(3)),
    }


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_dbf(spark, str(tmp_path), "stock").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_dbf(spark, str(tmp_path / "nowhere"), "stock")


def test_uploaded_at_defaults_to_file_modification_time(spark, tmp_path):
    write_tree(tmp_path, {"t.dbf": b"x"})
    os.utime(tmp_path / "t.dbf", (0, 86_400))
    assert find_files(spark, str(tmp_path), ".dbf").first().uploaded_at == datetime(
        1970, 1, 2
    )


def test_file_names_round_trip_through_site_folders(spark, tmp_path):
    names = [
        "a.dbf",
        "a.dbf",
        "../../up.dbf",
        "c:\\x y+%2F.dbf",
        ".dbf",
        "名前" * 30 + ".dbf",
    ]
    uploads_df = uploads(
        spark,
        *(
            make_upload_row(index - 2, name, b"x", site_id=-index)
            for index, name in enumerate(names)
        ),
    )
    assert write_site_folders(uploads_df, str(tmp_path / "in")).count() == len(names)
    metadata_columns = ["file_id", "file_name", "uploaded_at", "site_id"]
    assert_rows_equal(
        find_files(spark, str(tmp_path / "in"), ".dbf").select(metadata_columns),
        uploads_df.select(metadata_columns).collect(),
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the target"):
        write_files(
            literal_frame(spark, [("../x",)], "path string"),
            str(tmp_path / "in"),
            F.col("path"),
            F.lit(""),
        )


def test_upload_replaces_only_files_from_same_site(spark, store):
    initial_uploads = [
        make_upload_row(1, "a.dbf", b"1"),
        make_upload_row(2, "b.dbf", b"22", site_id=2),
    ]
    accept_uploads(uploads(spark, *initial_uploads), store)
    accept_uploads(
        uploads(
            spark,
            make_upload_row(3, "c.DBF", b"333"),
            make_upload_row(4, "notes.txt", b"", site_id=3),
        ),
        store,
    )
    accept_uploads(uploads(spark, make_upload_row(5, "late.dbf", b"", day=0)), store)
    assert_rows_equal(
        find_files(spark, source_folder(store, 1), "").select("file_name"), [("c.DBF",)]
    )
    current_df = current_files(store).files
    assert_rows_equal(
        current_df.select("site_id", "file_name", "content"),
        [(1, "c.DBF", b"333"), (2, "b.dbf", b"22")],
    )


def test_converts_hex_dumps_to_dbf_files(spark, tmp_path):
    content = dbf("A:C:3", [["abc"]])
    dumps = {
        "x/t.hex": content.hex(" "),
        "y/t.hex": content.hex("\n", 4).upper(),
        "empty.HEX": "",
        "odd.hex": "abc",
    }
    outcomes = convert_dumps(
        read_dump_folder(spark, write_tree(tmp_path / "in", dumps)),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        outcomes.where("status = 'invalid'").select("file_name"), [("odd.dbf",)]
    )
    files = [path for path in (tmp_path / "out").rglob("*") if path.is_file()]
    written = [(path.name.partition("_")[2], path.read_bytes()) for path in files]
    assert_rows_equal(
        written, [("t.dbf", content), ("t.dbf", content), ("empty.dbf", b"")]
    )
