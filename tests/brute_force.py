"""Naive pure-Python reference implementations of the library's Spark logic."""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import date
from fractions import Fraction


def format_number(text: str, decimals: int) -> str:
    whole, _, fraction = (re.sub(r"\D", "", part) for part in text.partition("."))
    scaled = math.floor(
        Fraction(int("0" + whole + fraction), 10 ** len(fraction)) * 10**decimals
        + Fraction(1, 2)
    )
    units, remainder = divmod(scaled, 10**decimals)
    return (
        ("-" if text.startswith("-") and scaled else "")
        + str(units)
        + (f".{remainder:0{decimals}d}" if decimals else "")
    )


def clean_ascii_text(raw: bytes) -> str | None:
    return bytes(byte for byte in raw if 32 <= byte <= 126).decode().strip(" ") or None


def value(
    type_code: str,
    decimals: int,
    raw: bytes,
    strict: bool = False,
    code_page: str | None = None,
) -> object:
    text = clean_ascii_text(raw)
    if type_code == "C" and code_page:
        return (
            bytes(byte for byte in raw if byte >= 32 and byte != 127)
            .decode(code_page, "replace")
            .strip(" ")
            or None
        )
    if type_code == "N" and text:
        is_valid = re.fullmatch(rf"[+-]?(?=\.?\d)\d*(\.\d{{0,{decimals}}})?", text)
        return (
            Fraction(format_number(text, decimals)) if is_valid or not strict else None
        )
    if type_code == "D" and text:
        with suppress(ValueError):
            return date.fromisoformat(text) if re.fullmatch(r"\d{8}", text) else None
        return None
    if type_code == "L" and text:
        return (dict.fromkeys("YT1", True) | dict.fromkeys("NF0", False)).get(
            text.upper()
        )
    return text


def parse_field_descriptors(content: bytes) -> list[tuple[bytes, bytes, int, int]]:
    """Return each field's name, type code, size and decimal count, or an empty list for a corrupt file."""
    header_length, record_length = struct.unpack("<HH", content[8:12].ljust(4, b"\0"))
    terminator_offsets = [
        offset
        for offset in range(32, header_length, 32)
        if content[offset : offset + 1] == b"\r"
    ]
    if header_length > len(content) or not terminator_offsets:
        return []
    fields = list(
        struct.iter_unpack("<11sc4xBB14x", content[32 : terminator_offsets[0]])
    )
    is_valid = record_length > sum(size for _, _, size, _ in fields) and any(
        name[0] for name, *_ in fields
    )
    return fields if is_valid else []


def iter_active_records(
    content: bytes,
) -> Iterator[tuple[int, dict[str, tuple[str, int, bytes]]]]:
    """Yield each non-deleted record's number and its (type code, decimals, raw bytes) by field name.

    A corrupt file yields nothing.
    """
    if not (fields := parse_field_descriptors(content)):
        return
    header_length, record_length = struct.unpack("<HH", content[8:12])
    for rec_no, offset in enumerate(
        range(header_length, len(content) - record_length + 1, record_length), start=1
    ):
        deletion_flag, *raw_values = struct.unpack_from(
            "c" + "".join(f"{size}s" for _, _, size, _ in fields), content, offset
        )
        if deletion_flag != b"*":
            yield rec_no, {
                name.partition(b"\0")[0].decode(): (
                    type_code.decode().upper(),
                    decimals,
                    raw,
                )
                for (name, type_code, _, decimals), raw in zip(fields, raw_values)
            }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_insert_conflicts(
    rows: Mapping[int, Sequence[Hashable]],
) -> dict[int, int | None]:
    """Map each row to the earliest inserted row it conflicts with on a unique column, or None.

    ``rows`` holds the values of the unique columns, keyed by insertion order.
    """
    inserted_keys: dict[tuple, int] = {}
    conflicts = {}
    for row_no in sorted(rows):
        unique_keys = [key for key in enumerate(rows[row_no]) if key[1] is not None]
        conflicts[row_no] = min(
            (inserted_keys[key] for key in unique_keys if key in inserted_keys),
            default=None,
        )
        if conflicts[row_no] is None:
            inserted_keys.update(dict.fromkeys(unique_keys, row_no))
    return conflicts


def is_within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
