"""Read DBF files uploaded as hex dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rehouse.sources.dbf import DbfFiles
from rehouse.sources.folders import has_suffix, read_text_files


def read_dump_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``.hex`` files under ``root`` with the schema expected by :func:`decode_dumps`."""
    return read_text_files(spark, root, ".hex").selectExpr(
        "file_id", "file_name", "uploaded_at", "text AS hex_text"
    )


def decode_dumps(dumps_df: DataFrame) -> DataFrame:
    """Decode rows whose ``file_name`` ends in ``.hex`` into ``.dbf`` files, replacing ``hex_text`` with ``content``.

    Spaces and line breaks are ignored. The content is null unless the remaining text is an even number of hex digits.
    """
    digits_expr = r"replace(replace(replace(hex_text, ' ', ''), '\n', ''), '\r', '')"
    return (
        dumps_df.where(has_suffix("file_name", ".hex"))
        .selectExpr("*", f"{digits_expr} AS _digits")
        .selectExpr(
            "* EXCEPT (file_name, hex_text, _digits)",
            "concat(left(file_name, length(file_name) - 4), '.dbf') AS file_name",
            "IF(octet_length(_digits) % 2 = 0, unhex(_digits), NULL) AS content",
        )
    )


def dumps_to_dbf_files(dumps_df: DataFrame) -> DbfFiles:
    """Expose hex dumps as DBF files without a separate conversion step. Invalid dumps are treated as corrupt files."""
    decoded_df = decode_dumps(dumps_df).selectExpr(
        "* EXCEPT (content)", "coalesce(content, X'') AS content"
    )
    return DbfFiles.from_frame(decoded_df)
