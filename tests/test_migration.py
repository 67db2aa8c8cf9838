"""End-to-end migration tests on a small folder. The names and phone numbers are synthetic."""

from __future__ import annotations

import json
import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal

import pytest

from rehouse.cli import main
from rehouse.operators.frames import literal_frame
from rehouse.plans import loading
from rehouse.plans.incremental import IncrementalLoad
from rehouse.plans.migration import Migration, migrate
from rehouse.plans.normalization import normalize
from rehouse.plans.writes import rejects_table_name
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.tables import read_staging_tables
from rehouse.standard import DESIGN, KEYS
from rehouse.storage.store import Store
from tests.helpers import (
    DeletedRecord,
    assert_rows_equal,
    dbf,
    make_upload_row,
    uploads,
    write_tree,
)

CUSTOMERS_DBF = dbf(
    "CUST_ID:N:4 NAME:C:20 CITY:C:15 PHONE:C:10",
    [
        [1, "OLD", "ELSEWHERE", ""],
        [1, "O'HARE", "ASHBY", "0123456789"],
        [2, "", "BEXLEY", "12"],
        ["", "NOBODY", "", ""],
        DeletedRecord([3, "GONE", "", ""]),
    ],
)
ORDERS = dbf(
    "ORDER_ID:N:4 CUST_ID:N:4 ORDER_DT:D:8 AMOUNT:N:8:2",
    [[11, 1, "20240105", "15.5"], [12, 2, "", "0"]],
)
DAYBOOK_DBF = dbf("NOTE:C:5 POSTED:L:1", [["a", "T"], ["a", "T"]])


@pytest.fixture
def source(spark, tmp_path):
    valid_files = {
        "customers.dbf": CUSTOMERS_DBF,
        "x/ORDERS.DBF": ORDERS,
        "daybook.dbf": DAYBOOK_DBF,
    }
    return write_tree(
        tmp_path / "source", valid_files | {"y/orders.dbf": b"", "a.txt": "?"}
    )


def test_full_migration_and_rerun(spark, source, tmp_path):
    first = migrate(spark, source, str(tmp_path / "warehouse"))
    customers_df = first.normalized.read("customers_norm").join(
        first.normalized.read("cities"), "city_id"
    )
    assert_rows_equal(
        customers_df.select("cust_id", "name", "city_name"), [(1, "O'HARE", "ASHBY")]
    )
    assert_rows_equal(
        first.normalized.read("orders_norm"),
        [(11, 1, date(2024, 1, 5), Decimal("15.50"))],
    )
    assert_rows_equal(
        first.normalized.read(rejects_table_name("orders_norm")).select(
            "order_id", "reason"
        ),
        [(12, "orphan")],
    )
    assert_rows_equal(
        first.run.entries("broken_files").select("path"), [("y/orders.dbf",)]
    )

    report = json.loads((tmp_path / "warehouse/reports/run-000001.json").read_text())
    row_counts = {
        name: stats["rows"] for name, stats in report["migration_stats"].items()
    }
    assert row_counts == {"customers": 4, "orders": 2, "daybook": 2}
    assert report["start_time"] < report["end_time"]
    assert [issue["type"] for issue in report["data_quality_issues"]][:3] == [
        "NDS_SCORE"
    ] * 3
    assert (
        "[CUSTOMERS] MISSING_VALUE: Customer name is missing (1 rows)"
        in first.audit_text.splitlines()
    )
    assert (
        tmp_path / "warehouse/reports/run-000001.txt"
    ).read_text() == first.audit_text

    totals = set(first.totals().collect())
    second = migrate(spark, source, str(tmp_path / "warehouse"))
    assert set(second.totals().collect()) - totals == {("staged", "daybook", 4)}
    assert_rows_equal(
        second.staging.read(rejects_table_name("customers")).select("rec_no", "name"),
        [(4, "NOBODY")],
    )


def test_report_is_written_after_fatal_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        migrate(spark, str(tmp_path / "nowhere"), str(tmp_path))
    report = json.loads((tmp_path / "reports/run-000001.json").read_text())
    assert [error["context"] for error in report["errors"]] == ["MAIN_CRASH"]
    assert (
        "Status: COMPLETED WITH ERRORS"
        in (tmp_path / "reports/run-000001.txt").read_text()
    )


def test_table_failure_does_not_block_other_tables(
    spark, source, tmp_path, monkeypatch
):
    def upsert_then_fail_on_orders(transaction, name, *args):
        result = upsert_records(transaction, name, *args)
        if name == "orders":
            raise OSError("made-up disk failure")
        return result

    upsert_records = loading.upsert_records
    monkeypatch.setattr(loading, "upsert_records", upsert_then_fail_on_orders)
    migration = Migration(spark, str(tmp_path / "warehouse"))
    assert_rows_equal(
        migration.load(source).select("table_name", "n_after", "status"),
        [
            ("customers", 2, loading.LOADED_STATUS),
            ("daybook", 2, loading.LOADED_STATUS),
            ("orders", 0, loading.FAILED),
        ],
    )
    assert (
        migration.run.entries("errors")
        .where("error = 'OSError: made-up disk failure'")
        .count()
        == 1
    )


def test_mismatched_types_load_losslessly_without_breaking_checks(
    spark, source, tmp_path
):
    mismatched_dbf = dbf("ORDER_ID:N:4 CUST_ID:C:4 AMOUNT:C:9", [[13, "A-1", "a lot"]])
    write_tree(tmp_path / "source", {"z/orders.dbf": mismatched_dbf})
    migration = migrate(spark, source, str(tmp_path / "warehouse"))
    mismatched_df = migration.staging.read("orders").where("order_id = 13")
    assert_rows_equal(
        mismatched_df.select("cust_id", "amount", "amount_kept_as_text"),
        [(None, None, "a lot")],
    )
    assert {("violations", "orders", 3), ("normalized", "orders_norm", 2)} <= set(
        migration.totals().collect()
    )


def test_column_type_is_widened_only_on_overflow(spark, store):
    store.save("t", literal_frame(spark, [(1,)], "id bigint"))
    for value, type_ in ((2, "bigint"), (10**19, "decimal(20,0)")):
        files = DbfFiles.from_frame(
            uploads(spark, make_upload_row(1, "t.dbf", dbf("ID:N:20", [[1], [value]])))
        )
        loading.load_table(files, store, "t", {"id": "decimal(20,0)"}, "id")
        assert store.tables["t"].columns["id"] == type_
    assert_rows_equal(store.read("t").select("id"), [(1,), (2,), (10**19,)])


def test_interrupted_incremental_load_resumes(spark, store, monkeypatch):
    def make_upload(file_id, day, *records):
        return make_upload_row(file_id, "t.dbf", dbf("ID:N:2 V:C:5", records), day)

    def make_loader():
        return IncrementalLoad(
            Store(spark, store.root), "t", "id", {"id": "bigint", "v": "string"}
        )

    def interrupt(*_):
        raise KeyboardInterrupt

    initial_upload = make_upload(2, 10, [1, "first"], [2, "first"])
    later_uploads = [
        make_upload(1, 5, [1, "late"], [3, "late"]),
        make_upload(3, 20, [2, "new"], ["", "none"]),
        make_upload_row(4, "t.dbf", b""),
    ]
    all_uploads_df = uploads(spark, initial_upload, *later_uploads)
    assert make_loader().run_on_uploads(uploads(spark, initial_upload)) == 1
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", interrupt)
        make_loader().run_on_uploads(all_uploads_df)
    assert_rows_equal(make_loader().contributions(), [(2, 1, 2, 2)])

    assert [
        make_loader().run_on_uploads(all_uploads_df),
        make_loader().run_on_uploads(all_uploads_df),
    ] == [2, 0]
    assert_rows_equal(
        make_loader().store.read("t").select("id", "v"),
        [(1, "first"), (2, "new"), (3, "late")],
    )
    assert_rows_equal(
        make_loader().contributions(), [(2, 1, 2, 1), (1, 2, 2, 1), (3, 2, 2, 1)]
    )


def test_incremental_load_ingests_new_and_modified_files(spark, store, tmp_path):
    loader = IncrementalLoad(store, "t", "id", {"id": "bigint"})
    for number in (1, 2):
        assert (
            loader.run_on_folder(
                write_tree(
                    tmp_path / "in", {f"{number}/t.dbf": dbf("ID:N:2", [[number]])}
                )
            )
            == 1
        )
    assert (
        loader.run_on_folder(
            write_tree(tmp_path / "in", {"1/t.dbf": dbf("ID:N:2", [[3]])})
        )
        == 1
    )
    assert_rows_equal(store.read("t").select("id"), [(1,), (2,), (3,)])


def test_cli_runs_steps_individually(spark, source, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    rules_path = tmp_path / "rules.yaml"
    rules_path.write_text(
        "daybook:\n  NOTE:\n    - type: enum\n      values: [b]\n      msg: Odd note\n"
    )
    assert main(["inspect", source]) == 0
    assert "x/ORDERS.DBF" in capsys.readouterr().out
    assert main(["load", source, warehouse, "--key", "daybook=NOTE"]) == 0
    assert main(["check", warehouse, "--rules", str(rules_path)]) == 0
    assert "Odd note (1 rows)" in capsys.readouterr().out
    assert (
        main(["normalize", warehouse])
        == main(["tables", f"{warehouse}/normalized"])
        == 0
    )
    assert "orders_norm\t1" in capsys.readouterr().out
    assert main(["check", warehouse, "--rules", str(rules_path)]) == 0
    assert (
        main(
            [
                "dashboard",
                f"{warehouse}/reports",
                "--output",
                str(tmp_path / "dashboard"),
            ]
        )
        == 0
    )
    metrics_df = spark.read.parquet(str(tmp_path / "dashboard")).select(
        "labels", "row_counts", "n_errors", "n_issues"
    )
    assert_rows_equal(metrics_df, [("customers,daybook,orders", "4,2,2", 1, 4)])
    audit_text = (tmp_path / "warehouse/reports/run-000001.4.txt").read_text()
    assert (
        "Status: COMPLETED WITH ERRORS" in audit_text
        and audit_text.count("Odd note (1 rows)") == 1
    )


def test_exported_sql_script_recreates_tables(spark, source, tmp_path):
    write_tree(
        tmp_path / "source",
        {
            "z/daybook.dbf": dbf(
                "NOTE:N:4 TILL:N:2", [[number, 1] for number in range(450)]
            )
        },
    )
    assert (
        main(["export-sql", source, str(tmp_path / "script"), "--database", "legacy"])
        == 0
    )
    preamble, *parts = sorted(
        path for path in (tmp_path / "script").rglob("[!._]*") if path.is_file()
    )
    assert preamble.read_text().endswith(
        "DATABASE IF NOT EXISTS `legacy` CHARACTER SET utf8mb4;\nUSE `legacy`;\n"
    )
    assert "NO_BACKSLASH_ESCAPES" in preamble.read_text()
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript("".join(part.read_text() for part in parts))
        assert conn.execute("SELECT * FROM orders").fetchall() == [
            (11, 1, "2024-01-05", 15.5),
            (12, 2, None, 0),
        ]
        names = [name for (name,) in conn.execute("SELECT NAME FROM customers")]
        assert names == ["OLD", "O'HARE", None, "NOBODY"]
        notes = conn.execute("SELECT NOTE FROM daybook WHERE TILL = 1").fetchall()
        assert notes == [(str(number),) for number in range(450)]


def test_normalized_export_loads_with_constraints_enforced(
    spark, awkward_dir, tmp_path
):
    normalized_store = Store(spark, str(tmp_path / "normalized"))
    normalize(
        read_staging_tables(spark, awkward_dir, KEYS),
        normalized_store,
        DESIGN,
        "rec_seq",
    )
    assert main(["export-normalized", str(tmp_path), str(tmp_path / "script")]) == 0
    _, *parts, staging_script = sorted(
        path for path in (tmp_path / "script").rglob("[!._]*") if path.is_file()
    )
    assert (
        staging_script.read_text().count("PRIMARY KEY")
        == staging_script.read_text().count("BIGINT NOT NULL")
        == 4
    )
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.create_collation(
            "utf8mb4_0900_bin", lambda left, right: (left > right) - (left < right)
        )
        conn.executescript(
            "PRAGMA foreign_keys = ON;" + "".join(part.read_text() for part in parts)
        )
        for name in ("cities", "departments", "customers_norm"):
            assert_rows_equal(
                conn.execute(f"SELECT * FROM {name}"),
                normalized_store.read(name).collect(),
            )
        for table, values in (
            ("orders_norm", "777, 777, NULL, 1"),
            ("cities", "777, 'PUNE'"),
            ("cities", "777, NULL"),
        ):
            with pytest.raises(sqlite3.IntegrityError):
                conn.execute(f"INSERT INTO {table} VALUES ({values})")
