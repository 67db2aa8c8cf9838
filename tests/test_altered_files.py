"""Test migration of files with per-site schema drift against a Python reference and hand-computed rows."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from rehouse.plans.migration import Migration, migrate
from rehouse.plans.writes import rejects_table_name
from rehouse.standard import DATA_COLUMNS, KEYS
from tests import brute_force
from tests.helpers import assert_rows_equal, dbf, read_table_rows, write_tree

DBF_TYPE_CODES = {
    "bigint": "N",
    "decimal(14,2)": "N",
    "string": "C",
    "date": "D",
    "boolean": "L",
}


def staged(data_dir: str, strict: bool) -> dict[str, dict]:
    """Return the latest record per key in each table. ``strict`` enables both strict parsing and code page decoding."""
    tables = defaultdict(dict)
    for file in sorted(
        read_table_rows(data_dir, "dbf_altered_files"),
        key=lambda row: (row["uploaded_at"], row["file_id"]),
    ):
        name = file["file_name"].lower()
        if name.endswith(".dbf") and (table := name[:-4]) in KEYS:
            code_page = (
                {b"\1": "cp437", b"\2": "cp850"}.get(file["content"][29:30], "cp1252")
                if strict
                else None
            )
            for _, fields in brute_force.iter_active_records(file["content"]):
                typed_fields = (
                    (fields.get(column.upper()), DBF_TYPE_CODES[type_])
                    for column, type_ in DATA_COLUMNS[table].items()
                )
                key, *values = (
                    (
                        brute_force.value(*field, strict, code_page)
                        if field and field[0] == type_code
                        else None
                    )
                    for field, type_code in typed_fields
                )
                if key is not None:
                    tables[table][key] = values
    return tables


def normalized(tables: dict[str, dict]) -> list[tuple]:
    """Return the expected rows of the four keyed tables, with master table IDs resolved to their values."""

    def fits_numeric_type(value, limit: int = 2**63, scale: int = 0) -> bool:
        return (
            value is None
            or value == round(value, scale)
            and (abs(value) < limit or value == -limit and not scale)
        )

    def has_valid_text_fields(name, *optional_fields) -> bool:
        return name is not None and all(
            len(text or "") <= 50 for text in (name, *optional_fields)
        )

    rows, customer_names = [], {None: None}
    for key, (name, city, phone) in tables["customers"].items():
        if (
            fits_numeric_type(key)
            and has_valid_text_fields(name, city)
            and len(phone or "") <= 20
        ):
            rows.append(
                ("customers_norm", key, name, city, city, phone, None, None, None, None)
            )
            customer_names[key] = name
    for key, (name, dept, doj, active) in tables["employees"].items():
        if fits_numeric_type(key) and has_valid_text_fields(name, dept):
            rows.append(
                ("employees_norm", key, name, dept, dept, None, doj, active, None, None)
            )
    for key, (name, price, stock) in tables["products"].items():
        if (
            fits_numeric_type(key)
            and has_valid_text_fields(name)
            and fits_numeric_type(price, 10**8, 2)
            and fits_numeric_type(stock, 2**31)
        ):
            rows.append(
                ("products_norm", key, name, None, None, None, None, None, price, stock)
            )
    for key, (cust_id, order_date, amount) in tables["orders"].items():
        if (
            fits_numeric_type(key)
            and cust_id in customer_names
            and fits_numeric_type(amount, 10**8, 2)
        ):
            rows.append(
                (
                    "orders_norm",
                    key,
                    None,
                    cust_id,
                    customer_names[cust_id],
                    None,
                    order_date,
                    None,
                    amount,
                    None,
                )
            )
    return rows


def findings(table: str, rows: list[list]) -> str:
    checks = {
        "customers": {
            "INVALID_FORMAT: Invalid Phone Number (Must be 10 digits)": (
                lambda row: row[2] is not None and not re.fullmatch("[0-9]{10}", row[2])
            ),
            "MISSING_VALUE: Customer name is missing": lambda row: row[0] is None,
        },
        "employees": {
            "INVALID_CHOICE: Invalid Department Name": lambda row: row[1]
            not in (None, "IT", "HR", "SALES", "ADMIN")
        },
        "orders": {
            "MISSING_VALUE: Order Date is missing": lambda row: row[1] is None,
            "OUT_OF_RANGE: Order amount cannot be zero or negative": lambda row: row[2]
            is not None
            and row[2] < 1,
        },
    }
    counts = {
        message: sum(map(is_invalid, rows))
        for message, is_invalid in checks.get(table, {}).items()
    }
    return "; ".join(f"{message} ({n} rows)" for message, n in counts.items() if n)


def test_migration_handles_oversized_fields_and_conflicting_column_names(
    spark, tmp_path
):
    wide_schema = "ORDER_ID:N:40 CUST_ID:N:39 AMOUNT:N:40:2 REASON:C:4 N_SKIPPED:N:2 A.B:C:2 _SALT:C:1"
    tree = {
        "customers.dbf": dbf("CUST_ID:N:4 NAME:C:5", [[1, "ANN"]]),
        "a/orders.dbf": dbf(
            "ORDER_ID:N:4 CUST_ID:N:4 AMOUNT:N:8:2", [[1, 1, 0], [2, 1, -4]]
        ),
        "b/orders.dbf": dbf(
            wide_schema,
            [
                [3, 1, 5, *"abcd"],
                [4, 9, "9" * 40, "late", 1, *"cd"],
                ["8" * 40, 1, 6, *"abcd"],
            ],
        ),
    }
    migration = migrate(
        spark, write_tree(tmp_path / "source", tree), str(tmp_path / "warehouse")
    )
    orders = migration.staging.read("orders").select(
        "order_id", "cust_id", "amount", "amount_kept_as_text"
    )
    assert [type_ for _, type_ in orders.dtypes] == [
        "bigint",
        "bigint",
        "decimal(14,2)",
        "string",
    ]
    assert_rows_equal(
        orders,
        [(1, 1, 0, None), (2, 1, -4, None), (3, 1, 5, None), (4, 9, None, "9" * 40)],
    )
    assert_rows_equal(
        migration.staging.read(rejects_table_name("orders")).select(
            "rec_no", "order_id_kept_as_text"
        ),
        [(3, "8" * 40)],
    )
    assert_rows_equal(
        migration.run.entries("issues")
        .where("issue_type = 'OUT_OF_RANGE'")
        .select("n"),
        [(2,)],
    )
    rejects = migration.normalized.read(rejects_table_name("orders_norm"))
    assert_rows_equal(
        rejects.select("order_id", "reason", "legacy_reason", "`a.b`"),
        [(4, "orphan", "late", "c")],
    )
    assert (
        migration.normalized.count("orders_norm") == 3
        and migration.run.entries("errors").isEmpty()
    )


@pytest.mark.parametrize(
    "setting, expected",
    [("code_pages", ("Zoë", Decimal("1.23"), None)), ("strict", ("Zo", None, "1.2.3"))],
)
def test_code_pages_and_strict_parsing_are_independent_settings(
    spark, tmp_path, setting, expected
):
    tree = {
        "products.dbf": dbf(
            "PROD_ID:N:2 PROD_NAME:C:5 PRICE:N:6:2",
            [[1, b"Zo\x89", "1.2.3"]],
            code_page_mark=1,
        )
    }
    migration = Migration(spark, str(tmp_path / "warehouse"))
    migration.load(write_tree(tmp_path / "source", tree), **{setting: True})
    row = migration.staging.read("products").first().asDict()
    assert (row["prod_name"], row["price"], row.get("price_kept_as_text")) == expected
