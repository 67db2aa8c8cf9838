"""Type widening and cast checks, using the type names from ``DataFrame.dtypes``."""

from __future__ import annotations

import re

from pyspark.sql import Column

MAX_DECIMAL_DIGITS = 38

# Number of digits in the maximum value of each integer type.
INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def digits(dtype: str) -> tuple[int, int] | None:
    """Return (integer digits, scale) for an integer or decimal type, or None for any other type."""
    if dtype in INTEGER_DIGITS:
        return INTEGER_DIGITS[dtype], 0
    match = re.fullmatch(r"decimal\((\d+), ?(\d+)\)", dtype)
    return (int(match[1]) - int(match[2]), int(match[2])) if match else None


def is_numeric_type(dtype: str) -> bool:
    return dtype in ("float", "double") or digits(dtype) is not None


def decimal_or_string_type(integer_digits: int, scale: int) -> str:
    """Return the decimal type with the given integer digits and scale, or string if it exceeds the maximum precision."""
    return (
        f"decimal({integer_digits + scale},{scale})"
        if integer_digits + scale <= MAX_DECIMAL_DIGITS
        else "string"
    )


def wider_type(left_type: str, right_type: str) -> str:
    """Return the narrowest type that represents both types losslessly, falling back to string."""
    if left_type == right_type:
        return left_type
    if left_type in INTEGER_DIGITS and right_type in INTEGER_DIGITS:
        return max(left_type, right_type, key=INTEGER_DIGITS.get)
    if digits(left_type) and digits(right_type):
        return decimal_or_string_type(*map(max, digits(left_type), digits(right_type)))
    return "string"


def is_lossy_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Check whether casting to the target type would lose or change a value. Casting null is never lossy."""
    converted = value.try_cast(target_type)
    if is_numeric_type(source_type):
        return ~converted.try_cast(source_type).eqNullSafe(value)
    return value.isNotNull() & converted.isNull()
