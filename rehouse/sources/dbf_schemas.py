"""Infer one schema per table from the headers of all its DBF files."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Row
from pyspark.sql import functions as F

from rehouse.functions.dbf_values import (
    RAW_FIELD_SQL,
    normalize_number,
    type_letter_for,
)
from rehouse.functions.sql_text import literal
from rehouse.functions.target_sql import MAX_BIGINT_DIGITS
from rehouse.functions.types import MAX_DECIMAL_DIGITS, digits, wider_type
from rehouse.sources.dbf import DbfFiles

# Suffix of the fallback column for values that do not fit their typed column. Too long to collide with a field name.
KEPT_AS_TEXT = "_kept_as_text"
# Maximum numeric field width written by dBase and FoxPro themselves.
STANDARD_NUMERIC_LENGTH = 20

Schemas = Mapping[str, Mapping[str, str]]


def infer_schemas(
    files: DbfFiles, declared_schemas: Schemas | None = None, strict: bool = False
) -> dict[str, dict[str, str]]:
    """Infer, for each table, lower-case column names and types that can hold the values of all its readable files.

    A column in ``declared_schemas`` is always included and stays numeric, string, date or boolean regardless of the
    headers, so schema drift in one file cannot change how keys compare or rules apply. Any other column becomes a
    string if its type varies. A ``<name>_kept_as_text`` fallback column is added where values may not fit because of
    a type mismatch, decimal overflow or, if ``strict``, malformed data.
    """
    definitions_df = (
        files.fields()
        .where("is_column")
        .groupBy(
            "table_name",
            "field_name",
            "type_letter",
            F.col("field_length") > STANDARD_NUMERIC_LENGTH,
        )
        .agg(
            F.min("field_no").alias("place"),
            F.max("field_length").alias("size"),
            F.max("decimals").alias("decimals"),
        )
    )
    fields_by_column = defaultdict(list)
    for field in sorted(
        definitions_df.collect(), key=lambda field: (field.place, field.field_name)
    ):
        fields_by_column[field.table_name, field.field_name.lower()].append(field)

    schemas = {
        table: dict((declared_schemas or {}).get(table, {}))
        for table, _ in fields_by_column
    }
    for (table, name), fields in fields_by_column.items():
        columns = schemas[table]
        type_letters = {field.type_letter for field in fields}
        if name not in columns and type_letters not in ({"N"}, {"D"}, {"L"}):
            columns[name] = "string"
            continue
        type_letter = (
            type_letter_for(columns[name]) if name in columns else min(type_letters)
        )
        is_lossless = True
        if type_letter == "N":
            numeric_fields = [field for field in fields if field.type_letter == "N"]
            columns[name], is_lossless = _infer_numeric_type(
                files.of_table(table), numeric_fields, columns.get(name)
            )
        else:
            columns[name] = {"C": "string", "D": "date", "L": "boolean"}[type_letter]
        if (
            type_letters != {type_letter}
            or not is_lossless
            or strict
            and type_letter != "C"
        ):
            columns[name + KEPT_AS_TEXT] = "string"
    return schemas


def _infer_numeric_type(
    files: DbfFiles, fields: Sequence[Row], declared_type: str | None
) -> tuple[str, bool]:
    """Return a numeric type at least as wide as ``declared_type``, and whether all values of ``fields`` fit in it.

    A value may fill its entire field with digits, even if the field declares decimals. Standard-width fields are sized
    for that worst case, while wider ones are sized by scanning the data. If the result exceeds the maximum decimal
    precision, the type that fits the most values is chosen.
    """
    min_width = digits(declared_type) if declared_type else (1, 0)
    widths = [
        (field.size, field.decimals)
        for field in fields
        if field.size <= STANDARD_NUMERIC_LENGTH
    ]
    if len(widths) < len(fields):
        widths += _count_digit_widths(files, fields, wider_than=STANDARD_NUMERIC_LENGTH)
    is_lossless = True
    if sum(_max_digit_widths([min_width, *widths])) > MAX_DECIMAL_DIGITS:
        counts = _count_digit_widths(files, fields, wider_than=0)
        candidates = (
            [
                width
                for width in counts
                if width[1] <= scale <= MAX_DECIMAL_DIGITS - width[0]
            ]
            for scale in range(min_width[1], MAX_DECIMAL_DIGITS - min_width[0] + 1)
        )
        widths = max(candidates, key=lambda candidate: sum(map(counts.get, candidate)))
        is_lossless = len(widths) == len(counts)
    int_digits, frac_digits = _max_digit_widths([(1, min_width[1]), *widths])
    type_ = (
        "bigint"
        if not frac_digits and int_digits <= MAX_BIGINT_DIGITS
        else f"decimal({int_digits + frac_digits},{frac_digits})"
    )
    return wider_type(type_, declared_type or type_), is_lossless


def _count_digit_widths(
    files: DbfFiles, fields: Sequence[Row], wider_than: int
) -> Counter:
    """Count non-deleted values by (integer digits, fractional digits) in fields longer than ``wider_than``."""
    names = ", ".join(literal(field.field_name) for field in fields)
    field_filter = f"field.field_name IN ({names}) AND field.type_letter = 'N' AND field.field_length > {wider_than}"
    records_df = (
        files.with_fields(field_filter).records("columns").where("NOT is_deleted")
    )
    raw_df = records_df.selectExpr("record", "explode(columns) AS field").selectExpr(
        "field", f"{RAW_FIELD_SQL} AS entry"
    )
    widths_df = raw_df.selectExpr(
        f"{normalize_number('entry', 'field.decimals')} AS text"
    ).selectExpr(
        r"length(regexp_extract(text, r'^-?(\d+)')) AS whole",
        r"length(regexp_extract(text, r'\.(\d*[1-9])')) AS fraction",
    )
    counts = widths_df.groupBy("whole", "fraction").count().collect()
    return Counter(
        {
            (int_digits, frac_digits): n
            for int_digits, frac_digits, n in counts
            if int_digits is not None
        }
    )


def _max_digit_widths(widths: Iterable[tuple[int, int]]) -> tuple[int, int]:
    int_digits, frac_digits = zip(*widths)
    return max(int_digits), max(frac_digits)
