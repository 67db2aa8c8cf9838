"""Decode DBF field values with Spark SQL expressions.

Arguments and results are SQL strings. A field's type letter and decimals are expressions rather than constants, so a
single plan can decode files with different schemas.

Decoding is lenient: it recovers the digits of a malformed number and returns null for a malformed date or logical.
:func:`is_well_formed` validates the same input strictly.

Clean values take a short fast path that uses codegen. The long fallback expressions for malformed values are wrapped
in ``let``, which Spark interprets on demand. Including them in codegen would make the generated method too large for
the JIT compiler, and all decoding several times slower.
"""

from __future__ import annotations

from collections.abc import Callable

from rehouse.functions.sql_text import let, literal
from rehouse.functions.types import digits

# Accepted values for a logical (boolean) field.
TRUE_VALUES = "('Y', 'y', 'T', 't', '1')"
FALSE_VALUES = "('N', 'n', 'F', 'f', '0')"

# Code pages keyed by the code page mark in header byte 29. Other marks default to Windows Latin 1.
CODE_PAGES = {1: 437, 2: 850}
DEFAULT_CODE_PAGE = 1252


def is_deleted(record: str) -> str:
    return f"(substring({record}, 1, 1) = X'2A')"


def strip_padding(raw_bytes: str) -> str:
    """Cast a field's bytes to a string and trim spaces. The result is the ``entry`` argument of the decoders."""
    return f"trim(CAST({raw_bytes} AS string))"


# The trimmed raw value in ``record`` for the ``field`` descriptor.
RAW_FIELD_SQL = strip_padding(
    "substring(record, field.byte_offset + 1, field.field_length)"
)


def ascii_text(entry: str) -> str:
    """Keep only printable ASCII characters and trim spaces. Return null if the result is empty."""
    return f"IF({entry} = '', NULL, IF({entry} RLIKE '[^ -~]', {_decode_lenient(entry, str)}, {entry}))"


def code_page(mark: str) -> str:
    when_clauses = " ".join(
        f"WHEN {mark_value} THEN {page}" for mark_value, page in CODE_PAGES.items()
    )
    return f"CASE {mark} {when_clauses} ELSE {DEFAULT_CODE_PAGE} END"


def decode_with_code_page(entry: str, mark: str) -> str:
    """Decode a value according to the header's code page mark, preserving accented characters."""
    high_bytes = bytes(range(128, 256))
    latin1_text = rf"trim(regexp_replace(decode(CAST({entry} AS binary), 'ISO-8859-1'), r'[\x00-\x1F\x7F]', ''))"

    def transcode(page: int) -> str:
        target_chars = high_bytes.decode(f"cp{page}", errors="replace")
        return f"translate(nullif(latin, ''), {literal(high_bytes.decode('latin-1'))}, {literal(target_chars)})"

    when_clauses = " ".join(
        f"WHEN {mark_value} THEN {transcode(page)}"
        for mark_value, page in CODE_PAGES.items()
    )
    decoded_text = let(
        "latin",
        latin1_text,
        f"CASE {mark} {when_clauses} ELSE {transcode(DEFAULT_CODE_PAGE)} END",
    )
    return f"IF({entry} RLIKE '[^ -~]', {decoded_text}, nullif({entry}, ''))"


def normalize_number(entry: str, decimals: str) -> str:
    """Format a number with exactly ``decimals`` decimal places, no extra leading zeros and no negative zero.

    A leading minus is the sign, the first dot is the decimal point and other non-digit characters are ignored.
    """
    is_normalized = rf"{_count_decimal_places(entry)} = {decimals} AND {entry} RLIKE r'^(?:0|-?[1-9]\d*+)(?:\.\d++)?\z'"
    return f"IF({is_normalized}, {entry}, {_decode_lenient(entry, lambda text: _round_numeric_string(text, decimals))})"


def date_value(entry: str) -> str:
    """Parse an eight-digit YYYYMMDD date. The year must be at least 1."""
    return f"try_cast(coalesce({_format_iso_date(entry)}, {_decode_lenient(entry, _format_iso_date)}) AS date)"


def logical_value(entry: str) -> str:
    return (
        f"coalesce({_parse_boolean(entry)}, {_decode_lenient(entry, _parse_boolean)})"
    )


def value_text(entry: str, type_letter: str, decimals: str) -> str:
    """Decode a field of any type to a string. Memo pointers and unknown types are treated as text."""
    return f"""CASE {type_letter}
        WHEN 'N' THEN {normalize_number(entry, decimals)}
        WHEN 'D' THEN CAST({date_value(entry)} AS string)
        WHEN 'L' THEN CAST({logical_value(entry)} AS string)
        ELSE {ascii_text(entry)}
    END"""


def type_letter_for(dtype: str) -> str:
    """Return the DBF type letter of fields that can be read as the Spark type ``dtype``."""
    type_letter = (
        "N"
        if digits(dtype)
        else {"string": "C", "date": "D", "boolean": "L"}.get(dtype)
    )
    if type_letter is None:
        raise ValueError(f"A DBF field cannot be read as {dtype}")
    return type_letter


def decode_typed_value(entry: str, decimals: str, dtype: str) -> str:
    """Decode a compatible field (see :func:`type_letter_for`) as ``dtype``, or null if the cast would be lossy."""
    if decoder := {"C": ascii_text, "D": date_value, "L": logical_value}.get(
        type_letter_for(dtype)
    ):
        return decoder(entry)
    scale = digits(dtype)[1]

    def cast_lossless(text: str) -> str:
        pattern = (
            rf"^(-?\d+(?:\.\d{{1,{scale}}}+)?)0*$" if scale else r"^(-?\d+)(?:\.0+)?$"
        )
        return f"try_cast(regexp_extract({_round_numeric_string(text, decimals)}, r'{pattern}', 1) AS {dtype})"

    can_cast_directly = rf"{entry} RLIKE r'^-?\d++(?:\.\d++)?\z' AND {_count_decimal_places(entry)} <= least({decimals}, {scale})"
    if not dtype.startswith("decimal"):
        # An integer cast only accepts a sign and digits, so no regex check is needed.
        can_cast_directly = f"{decimals} = 0 AND {entry} != ''"
    return f"coalesce(IF({can_cast_directly}, try_cast({entry} AS {dtype}), NULL), {_decode_lenient(entry, cast_lossless)})"


def is_well_formed(entry: str, type_letter: str, decimals: str) -> str:
    """Check whether a field is blank or valid for its type."""

    def matches_type(text: str) -> str:
        return rf"""CASE {type_letter}
            WHEN 'N' THEN {text} RLIKE r'^[+-]?(?:\d++\.?\d*+|\.\d++)\z' AND {_count_decimal_places(text)} <= {decimals}
            WHEN 'D' THEN try_cast({_format_iso_date(text)} AS date) IS NOT NULL
            WHEN 'L' THEN {text} = '?' OR {_parse_boolean(text)} IS NOT NULL
            ELSE true
        END"""

    valid_after_cleaning = _decode_lenient(
        entry, lambda text: f"{text} IS NULL OR {matches_type(text)}"
    )
    return f"(({matches_type(entry)} OR {valid_after_cleaning}) IS NOT FALSE)"


def strip_non_printable(text: str) -> str:
    return f"trim(regexp_replace({text}, '[^ -~]', ''))"


def _decode_lenient(entry: str, decoder: Callable[[str], str]) -> str:
    """Strip non-printable characters, then apply ``decoder``, which receives null if stripping leaves nothing."""
    text = f"nullif({strip_non_printable(entry)}, '')"
    return f"IF({entry} != '', {let('cleaned', text, decoder('cleaned'))}, NULL)"


def _round_numeric_string(text: str, decimals: str) -> str:
    """Round half away from zero. Uses string operations because a field may exceed the maximum decimal precision."""
    integer_part = rf"regexp_replace({text}, r'\..*|\D', '')"
    fractional_part = rf"regexp_replace({text}, r'^[^.]*\.?|\D', '')"
    with_rounding_digit = f"concat('0', {integer_part}, IF({decimals} > 0, '.', ''), rpad({fractional_part}, {decimals} + 1, '0'))"
    carry_pattern = "([0-8][9.]*)[5-9]$"
    rounded = f"""concat(
        IF(startswith({text}, '-'), '-', ''),
        regexp_replace(digits, '{carry_pattern}|.$', ''),
        translate(regexp_extract(digits, '{carry_pattern}', 1), '0123456789', '1234567890'))"""
    return rf"regexp_replace({let('digits', with_rounding_digit, rounded)}, r'^(?:-(?=[0.]*$)|(-))?0*(?=\d)', '$1')"


def _format_iso_date(text: str) -> str:
    iso_date = f"concat_ws('-', substring({text}, 1, 4), substring({text}, 5, 2), substring({text}, 7, 2))"
    return rf"IF({text} RLIKE r'^(?!0000)\d{{8}}\z', {iso_date}, NULL)"


def _parse_boolean(text: str) -> str:
    return f"CASE WHEN {text} IN {TRUE_VALUES} THEN true WHEN {text} IN {FALSE_VALUES} THEN false END"


def _count_decimal_places(text: str) -> str:
    return (
        f"IF(contains({text}, '.'), octet_length(substring_index({text}, '.', -1)), 0)"
    )
