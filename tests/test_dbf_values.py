"""Tests for decoding individual DBF fields. All malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest

from rehouse.functions import dbf_values
from rehouse.operators.frames import literal_frame
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.dbf_rows import read_typed_rows
from tests import brute_force
from tests.helpers import assert_rows_equal, dbf, make_upload_row, uploads


def decode(
    spark, field_spec: str, raw_values, type_: str, code_page_mark: int = 0, **options
) -> list:
    content = dbf(
        f"V:{field_spec}",
        [[value] for value in raw_values],
        code_page_mark=code_page_mark,
    )
    files = DbfFiles.from_frame(uploads(spark, make_upload_row(1, "t.dbf", content)))
    return [
        row.v
        for row in sorted(read_typed_rows(files, {"v": type_}, [], **options).collect())
    ]


def test_normalize_number_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    alphabets = ["0123456789", "099995.", "0123456789.-+ E*,", "0.-"]
    lengths = [1, 2, 3, 5, 8, 60, 255]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice(lengths))).strip()
        for _ in range(6000)
    ]
    cases = [
        (sign + text, rng.choice([0, 0, 1, 2, 2, 3, 40]))
        for text in texts
        if text
        for sign in ("", "-")
    ]
    input_df = literal_frame(spark, cases, "text string, decimals int")
    assert_rows_equal(
        input_df.selectExpr("*", dbf_values.normalize_number("text", "decimals")),
        ((*case, brute_force.format_number(*case)) for case in cases),
    )


@pytest.mark.parametrize("decimals", [0, 1, 2, 4])
@pytest.mark.parametrize(
    "type_, limit, scale", [("int", 2**31, 0), ("decimal(6,2)", 10**4, 2)]
)
def test_typed_numbers_are_exact_or_null(spark, decimals, type_, limit, scale):
    rng = random.Random(decimals)
    alphabets = ["0123456789", "0059.", "019.-+ E", "12-. \t\n\x00\x7fé٣"]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 12)))
        for _ in range(2000)
    ]

    def expected_value(text: str) -> Decimal | None:
        printable = brute_force.clean_ascii_text(text.encode()[:12])
        value = printable and Decimal(brute_force.format_number(printable, decimals))
        return (
            value
            if printable and -limit < value < limit and value == round(value, scale)
            else None
        )

    assert decode(spark, f"N:12:{decimals}", texts, type_) == [
        expected_value(text) for text in texts
    ]


def test_text_decoding_keeps_only_printable_ascii(spark):
    rng = random.Random(2)
    raw_values = [
        bytes(rng.choices([*b"  AZ~\x00\t\x7f", *range(128, 256, 9)], k=12))
        for _ in range(2000)
    ]
    assert decode(spark, "C:12", raw_values, "string") == [
        brute_force.clean_ascii_text(raw) for raw in raw_values
    ]


def test_malformed_numbers_are_coerced_unless_strict(spark):
    texts = ["1E5", "****", "1.2.3", "+5", "-.5", "2.345", ""]
    lenient, strict = (
        decode(spark, "N:8:2", texts, "decimal(8,2)", strict=mode)
        for mode in (False, True)
    )
    assert lenient == [
        15,
        0,
        Decimal("1.23"),
        5,
        Decimal("-0.5"),
        Decimal("2.35"),
        None,
    ]
    assert strict == [None, None, None, 5, Decimal("-0.5"), None, None]


def test_bigint_boundary_values(spark):
    assert decode(spark, "N:20", [2**63 - 1, 2**63, -(2**63)], "bigint") == [
        2**63 - 1,
        None,
        -(2**63),
    ]


def test_invalid_dates_decode_to_null(spark):
    texts = [
        "20240229",
        "00010101",
        "15821010",
        "19000229",
        "00000101",
        "2024011",
        "2024-1-1",
        "+2020101",
        "",
    ]
    assert decode(spark, "D:8", texts, "date") == [
        date(2024, 2, 29),
        date(1, 1, 1),
        date(1582, 10, 10),
        *[None] * 6,
    ]


def test_logical_fields_decode_to_boolean(spark):
    assert (
        decode(spark, "l:3", [*"YyTt1NnFf0?", "YES", ""], "boolean")
        == [True] * 5 + [False] * 5 + [None] * 3
    )


@pytest.mark.parametrize(
    "field, type_",
    [("C:8", "bigint"), ("C:8", "date"), ("N:8", "string"), ("F:8", "bigint")],
)
def test_type_mismatch_decodes_to_null(spark, field, type_):
    assert decode(spark, field, ["20240101"], type_) == [None]


def test_lossless_string_column_accepts_any_field_type(spark):
    assert decode(spark, "D:8", ["20240101"], "string", lossless=True) == ["2024-01-01"]
    assert decode(spark, "N:8:2", [".5"], "string", lossless=True) == ["0.50"]


@pytest.mark.parametrize("mark, codec", [(1, "cp437"), (2, "cp850"), (3, "cp1252")])
def test_text_is_decoded_with_declared_code_page(spark, mark, codec):
    raw = b"<" + bytes(range(128, 256)) + b">"
    assert decode(spark, "C:200", [raw], "string", mark, code_pages=True) == [
        raw.decode(codec, "replace")
    ]
