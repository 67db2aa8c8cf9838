"""Spark SQL expressions that generate SQL types, identifiers and literals for a target database."""

from __future__ import annotations

from rehouse.functions.dbf_values import (
    ascii_text,
    date_value,
    logical_value,
    normalize_number,
)
from rehouse.functions.sql_text import literal
from rehouse.functions.types import is_numeric_type

MAX_INT_DIGITS = 9
MAX_BIGINT_DIGITS = 18

_QUOTE = literal("'")


def default_sql_type() -> str:
    """Map a DBF field's ``type_letter``, ``field_length`` and ``decimals`` to its default SQL type."""
    return """CASE type_letter
        WHEN 'C' THEN concat('VARCHAR(', field_length, ')')
        WHEN 'N' THEN IF(decimals = 0, 'INT', concat('DECIMAL(', field_length, ',', decimals, ')'))
        WHEN 'D' THEN 'DATE'
        WHEN 'L' THEN 'BOOLEAN'
        WHEN 'M' THEN 'TEXT'
        ELSE 'VARCHAR(255)'
    END"""


def safe_type() -> str:
    """Like :func:`default_sql_type`, but widen integer fields that can overflow INT."""
    return f"""CASE
        WHEN type_letter != 'N' OR decimals > 0 OR field_length <= {MAX_INT_DIGITS} THEN {default_sql_type()}
        WHEN field_length <= {MAX_BIGINT_DIGITS} THEN 'BIGINT'
        ELSE concat('DECIMAL(', field_length, ',0)')
    END"""


def quote_identifier(name: str) -> str:
    return f"concat('`', replace({name}, '`', '``'), '`')"


def column_literal(value: str, dtype: str) -> str:
    """Format a Spark value as a SQL literal: numbers unquoted, booleans as 1 or 0, everything else single-quoted."""
    text = f"string(int({value}))" if dtype == "boolean" else f"string({value})"
    return f"coalesce({text if dtype == 'boolean' or is_numeric_type(dtype) else _quote_string(text)}, 'NULL')"


def dbf_value_literal(entry: str, type_letter: str, decimals: str) -> str:
    """Format a DBF value as a SQL literal: numbers unquoted, logicals as 1 or 0, dates and text single-quoted."""
    return f"""coalesce(CASE {type_letter}
        WHEN 'N' THEN {normalize_number(entry, decimals)}
        WHEN 'L' THEN CAST(CAST({logical_value(entry)} AS int) AS string)
        WHEN 'D' THEN concat({_QUOTE}, CAST({date_value(entry)} AS string), {_QUOTE})
        ELSE {_quote_string(ascii_text(entry))}
    END, 'NULL')"""


def _quote_string(text: str) -> str:
    return f"concat({_QUOTE}, replace({text}, {_QUOTE}, repeat({_QUOTE}, 2)), {_QUOTE})"
