"""Parse DBF file headers with Spark SQL expressions.

A header is 32 bytes of file metadata, then one 32-byte descriptor per field, terminated by the byte 0x0D.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rehouse.functions.dbf_values import strip_non_printable
from rehouse.functions.sql_text import quoted

MAX_HEADER_BYTES = 0xFFFF

# Offset and size in bytes of the unsigned little-endian integers at the start of a file.
HEADER_FIELDS = {
    "version_byte": (0, 1),
    "n_declared": (4, 4),
    "header_length": (8, 2),
    "record_length": (10, 2),
    "code_page_mark": (29, 1),
}

# Field descriptor layout: the length of the leading field name and the offsets of the single-byte attributes.
NAME_BYTES = 11
DESCRIPTOR_OFFSETS = {"_letters": 11, "_lengths": 16, "_decimals": 17}

_FIELDS_SQL = """transform(_names, (name, place) -> struct(
    place + 1 AS field_no,
    name AS field_name,
    char(_letters[place] - IF(_letters[place] BETWEEN ascii('a') AND ascii('z'), 32, 0)) AS type_letter,
    _lengths[place] AS field_length,
    _decimals[place] AS decimals,
    aggregate(filter(_lengths, (size, other) -> other < place), 1, (taken, size) -> taken + size) AS byte_offset,
    name != '' AND array_position(reverse(_names), name) = size(_names) - place AS is_column))"""

_HEADER_ERROR_SQL = """CASE
    WHEN n_bytes < greatest(header_length, 32) THEN 'the file ends inside its header'
    WHEN fields IS NULL THEN 'the list of fields has no end mark'
    WHEN NOT exists(fields, field -> field.is_column) THEN 'no field has a name'
    WHEN exists(fields, field -> field.byte_offset + field.field_length > record_length)
        THEN 'the fields do not fit the record length'
END"""


def with_header(files_df: DataFrame) -> DataFrame:
    """Parse each file's header, adding the ``HEADER_FIELDS`` columns, ``fields`` and ``problem`` (null if valid).

    The input needs ``n_bytes`` and at least the header bytes of ``content``. Each field has ``field_no``,
    ``field_name``, ``type_letter``, ``field_length``, ``decimals``, its ``byte_offset`` in a record, and ``is_column``.
    ``is_column`` is false if the field is unnamed or shadowed by a later field of the same name; such fields still
    occupy their bytes. Corrupt content never raises an error.
    """
    descriptors_sql = r"regexp_extract_all(hex(substring(_head, 33, header_length - 32)), r'\G(?!0D).{64}', 0)"
    name_sql = strip_non_printable(
        rf"substring_index(CAST(unhex(left(digits, {2 * NAME_BYTES})) AS string), '\0', 1)"
    )
    attribute_exprs = [
        f"transform(_descriptors, digits -> int(conv(substring(digits, {2 * offset + 1}, 2), 16, 10))) AS {alias}"
        for alias, offset in DESCRIPTOR_OFFSETS.items()
    ]
    terminator_pos = "33 + 32 * size(_descriptors)"
    fields_sql = f"IF({terminator_pos} <= header_length AND substring(_head, {terminator_pos}, 1) = X'0D', {_FIELDS_SQL}, NULL) AS fields"
    # Wrap the result in a generator, because Catalyst inlines a plain expression into every filter that references it.
    header_sql = f"inline(array(struct({', '.join(HEADER_FIELDS)}, {fields_sql})))"
    return (
        files_df.selectExpr("*", f"substring(content, 1, {MAX_HEADER_BYTES}) AS _head")
        .selectExpr(
            "*",
            *(
                f"{_decode_uint('_head', *field_spec)} AS {alias}"
                for alias, field_spec in HEADER_FIELDS.items()
            ),
        )
        .selectExpr("*", f"{descriptors_sql} AS _descriptors")
        .selectExpr(
            "*",
            f"transform(_descriptors, digits -> {name_sql}) AS _names",
            *attribute_exprs,
        )
        .selectExpr(*map(quoted, files_df.columns), header_sql)
        .selectExpr("*", f"{_HEADER_ERROR_SQL} AS problem")
    )


def _decode_uint(data: str, offset: int, size: int) -> str:
    hex_bytes = ", ".join(
        f"hex(substring({data}, {offset + pos}, 1))" for pos in range(size, 0, -1)
    )
    return f"CAST(conv(concat('0', {hex_bytes}), 16, 10) AS {'int' if size < 4 else 'bigint'})"
