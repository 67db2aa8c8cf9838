"""Helpers for building Spark SQL expression strings.

Long expressions that are repeated for every column are written in SQL. They are more readable that way, and take
one JVM call instead of hundreds.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as nested field access."""
    return F.col(quoted(name))


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    A lambda that references a binary column copies all its bytes on every call; a bound value is not copied.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def lower_case(text: str) -> str:
    """Lowercase Unicode text. An ASCII fast path saves executors the seconds needed to load case mapping tables."""
    return _convert_case(text, "lower", string.ascii_uppercase, string.ascii_lowercase)


def upper_case(text: str) -> str:
    """Uppercase Unicode text, with the same ASCII fast path as :func:`lower_case`."""
    return _convert_case(text, "upper", string.ascii_lowercase, string.ascii_uppercase)


def _convert_case(
    text: str, sql_function: str, source_chars: str, target_chars: str
) -> str:
    return f"IF(octet_length({text}) = length({text}), translate({text}, '{source_chars}', '{target_chars}'), {sql_function}({text}))"
