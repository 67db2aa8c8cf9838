"""Read DBF records as typed rows, or as one text value per field."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions import dbf_values as values
from rehouse.functions.sql_text import let, literal, quoted, upper_case
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.dbf_schemas import KEPT_AS_TEXT, infer_schemas

LEGACY_PREFIX = "legacy_"

_FOUND_FIELDS = """struct(found.byte_offset AS _offsets, found.field_length AS _lengths,
    found.type_letter AS _letters, found.decimals AS _decimals)"""
_VALUE_TEXT = values.value_text("entry", "field.type_letter", "field.decimals")


def read_dbf(
    spark: SparkSession,
    root: str,
    table: str,
    columns: Mapping[str, str] | None = None,
    *,
    strict: bool = False,
    code_pages: bool = False,
    broken_files_to: str | None = None,
) -> DataFrame:
    """Read a table's non-deleted records from all its files under ``root``, with ``file_id``, ``path`` and ``rec_no``.

    If ``columns`` is omitted, a lossless schema is inferred from the file headers. Corrupt files are skipped and
    reported as JSON in a new directory: ``broken_files_to`` if given, otherwise one named in a warning.
    """
    files = DbfFiles.from_folder(
        spark, root, lambda df: df.where(F.col("table_name") == table.lower())
    )
    files.report_broken(broken_files_to)
    lossless = columns is None
    if lossless:
        columns = infer_schemas(files, strict=strict).get(table.lower(), {})
    return read_typed_rows(
        files,
        columns,
        ["file_id", "path"],
        lossless=lossless,
        strict=strict,
        code_pages=code_pages,
    )


def read_dbf_folder(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read every table with a readable file under ``root`` as :func:`read_dbf` does, listing the files only once."""
    files = DbfFiles.from_folder(spark, root).report_broken()
    return {
        table: read_typed_rows(
            files.of_table(table), columns, ["file_id", "path"], lossless=True
        )
        for table, columns in infer_schemas(files).items()
    }


def read_typed_rows(
    files: DbfFiles,
    columns: Mapping[str, str],
    keep: Sequence[str] = ("file_id", "uploaded_at"),
    *,
    with_deleted: bool = False,
    lossless: bool = False,
    strict: bool = False,
    code_pages: bool = False,
) -> DataFrame:
    """Return one row per non-deleted record, with its file's ``keep`` columns, ``rec_no`` and the typed ``columns``.

    Each column is resolved by its upper-case name against each file's own header. The value is null if the field is
    blank, missing or of another type, or if it cannot be represented exactly. A column is prefixed with ``legacy_``
    if its name collides with a metadata column or starts with an underscore, which is reserved for internal columns.

    :param with_deleted: include deleted records and add an ``is_deleted`` column.
    :param lossless: read with a schema from :func:`infer_schemas`. Names match case-insensitively, and values that do
        not fit their column go to ``<name>_kept_as_text``. String columns without that fallback accept any field type.
    :param strict: return null for malformed numbers instead of salvaging their digits.
    :param code_pages: decode text using the file's code page instead of keeping only ASCII characters.
    """
    metadata_cols = [*keep, "rec_no", *(["is_deleted"] if with_deleted else [])]
    typed_exprs = []
    for index, (name, type_) in enumerate(columns.items()):
        entry = f"_entry{index}"
        type_letter = f"_letters[{index}]"
        decimals = f"_decimals[{index}]"
        value = values.decode_typed_value(entry, decimals, type_)
        if code_pages and type_ == "string":
            value = values.decode_with_code_page(entry, "code_page_mark")
        if lossless and name.endswith(KEPT_AS_TEXT):
            typed_exprs.append(f"{value} AS _value{index}")
            continue
        if lossless and type_ == "string":
            value = f"IF({type_letter} IN ('N', 'D', 'L'), _as_text[{index}], {value})"
        if strict:
            value = f"IF({values.is_well_formed(entry, type_letter, decimals)}, {value}, NULL)"
        typed_exprs.append(f"{value} AS _value{index}")
    raw_df = _extract_raw_entries(files, columns, keep, lossless)
    decoded_df = (
        raw_df if with_deleted else raw_df.where("NOT is_deleted")
    ).selectExpr(*metadata_cols, *typed_exprs)

    value_cols = {name: f"_value{index}" for index, name in enumerate(columns)}
    output_exprs = []
    for name, value in value_cols.items():
        if lossless and name.endswith(KEPT_AS_TEXT):
            value = f"IF({value_cols[name.removesuffix(KEPT_AS_TEXT)]} IS NULL, {value}, NULL)"
        output_exprs.append(
            f"{value} AS {quoted(LEGACY_PREFIX + name if name in metadata_cols or name.startswith('_') else name)}"
        )
    return decoded_df.selectExpr(*metadata_cols, *output_exprs)


def read_integer_keys(files: DbfFiles, keys: Mapping[str, str]) -> DataFrame:
    """Read the ``table_name`` and integer ``key`` of non-deleted records from several tables in a single scan."""
    key_filter = " OR ".join(
        f"table_name = {literal(table)} AND field.field_name = {literal(key.upper())}"
        for table, key in keys.items()
    )
    records_df = files.with_fields(
        f"field.type_letter = 'N' AND ({key_filter})"
    ).records("table_name", "columns")
    key_expr = values.decode_typed_value("entry", "field.decimals", "bigint")
    return explode_field_values(records_df.where("NOT is_deleted")).selectExpr(
        "table_name", f"{key_expr} AS key"
    )


def decode_text_columns(
    files: DbfFiles, key: str, text_cols: Sequence[str]
) -> DataFrame:
    """Return each non-deleted record's integer key and its text columns, decoded using the file's ``code_page``.

    ``recovered`` is true if any column contains characters that ASCII-only decoding would have lost.
    """
    raw_df = _extract_raw_entries(
        files, dict.fromkeys(text_cols, "string") | {key: "bigint"}, ["file_id"]
    ).where("NOT is_deleted")
    raw_cols = {quoted(name): f"_entry{index}" for index, name in enumerate(text_cols)}
    decoded_df = raw_df.selectExpr(
        "*",
        *(
            f"{values.decode_with_code_page(entry, 'code_page_mark')} AS {name}"
            for name, entry in raw_cols.items()
        ),
    )
    return decoded_df.selectExpr(
        "file_id",
        "rec_no",
        f"{values.code_page('code_page_mark')} AS code_page",
        f"{values.decode_typed_value(f'_entry{len(text_cols)}', f'_decimals[{len(text_cols)}]', 'bigint')} AS {quoted(key)}",
        *raw_cols,
        " OR ".join(
            f"NOT {name} <=> {values.ascii_text(entry)}"
            for name, entry in raw_cols.items()
        )
        + " AS recovered",
    )


def explode_field_values(records_df: DataFrame) -> DataFrame:
    """Explode each record into one row per field descriptor in its ``columns``.

    Each row has the ``field`` descriptor, the raw ``entry``, its printable ``text`` and its ``value_text``.
    """
    return (
        records_df.selectExpr("* EXCEPT (columns)", "explode_outer(columns) AS field")
        .selectExpr("* EXCEPT (record)", f"{values.RAW_FIELD_SQL} AS entry")
        .selectExpr(
            "*", f"{values.ascii_text('entry')} AS text", f"{_VALUE_TEXT} AS value_text"
        )
    )


def transform_fields_sql(body: str = _VALUE_TEXT, fields: str = "columns") -> str:
    """Build SQL that maps each ``field`` and raw ``entry`` of a record to ``body`` (default: the value as text)."""
    return f"zip_with({fields}, transform({fields}, field -> {values.RAW_FIELD_SQL}), (field, entry) -> {body})"


def _extract_raw_entries(
    files: DbfFiles,
    columns: Mapping[str, str],
    keep: Sequence[str],
    lossless: bool = False,
) -> DataFrame:
    """Return the records with a raw ``_entry<index>`` per column, plus the ``_letters`` and ``_decimals`` arrays.

    Fields are resolved once per block. A lossless read also adds ``_as_text``, the values of fields whose type
    differs from their column's. For files with no such field it is null and adds no overhead.
    """

    def build_field_spec(name: str, type_: str) -> str:
        accepts_any_type = (
            lossless and type_ == "string" and name + KEPT_AS_TEXT not in columns
        )
        field_name = literal(name.removesuffix(KEPT_AS_TEXT).upper())
        type_letter = values.type_letter_for(type_)
        flags = f"{accepts_any_type} AS takes_any, {accepts_any_type and not name.endswith(KEPT_AS_TEXT)} AS decodes_any"
        return f"struct({field_name} AS name, '{type_letter}' AS letter, {flags})"

    field_specs = ", ".join(
        build_field_spec(*column) for column in (columns or {"": "string"}).items()
    )
    name_expr = upper_case("field.field_name") if lossless else "field.field_name"

    def build_field_lookup(predicate: str) -> str:
        matches = f"filter(columns, field -> {name_expr} = want.name AND ({predicate}))"
        return f"transform(array({field_specs}), want -> try_element_at({matches}, -1))"

    matched_fields = build_field_lookup(
        "want.takes_any OR field.type_letter = want.letter"
    )
    coerced_fields = build_field_lookup(
        "want.decodes_any AND field.type_letter IN ('N', 'D', 'L')"
    )
    records_df = files.records(
        *keep,
        "code_page_mark",
        f"inline(array({let('found', matched_fields, _FOUND_FIELDS)}))",
        f"{let('found', coerced_fields, 'IF(size(array_compact(found)) > 0, found, NULL)')} AS _retyped",
    )
    raw_exprs = (
        f"substring(record, _offsets[{index}] + 1, _lengths[{index}])"
        for index in range(len(columns))
    )
    entry_exprs = [
        f"{values.strip_padding(expr)} AS _entry{index}"
        for index, expr in enumerate(raw_exprs)
    ]
    return records_df.selectExpr(
        "*",
        *entry_exprs,
        *(
            [f"{transform_fields_sql(fields='_retyped')} AS _as_text"]
            if lossless
            else []
        ),
    )
