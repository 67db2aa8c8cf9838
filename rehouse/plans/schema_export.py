"""Export a normalized schema as a MySQL script, including keys and constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import literal, quoted
from rehouse.functions.target_sql import column_literal
from rehouse.operators.constraints import Field
from rehouse.operators.entities import Entity
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.frames import literal_frame, union_with_label
from rehouse.operators.ordering import assign_ordered_row_ids
from rehouse.plans.normalization import topological_levels
from rehouse.plans.sql_export import ROWS_PER_INSERT, build_preamble
from rehouse.session import map_concurrently
from rehouse.sources.dbf_schemas import Schemas
from rehouse.storage.paths import Folder
from rehouse.storage.scratch import materialize
from rehouse.storage.store import Snapshot

# This collation treats values that differ in case, accents or trailing spaces as distinct.
BINARY_COLLATION = "COLLATE utf8mb4_0900_bin"
# Maximum string length that a unique index supports.
MAX_UNIQUE_TEXT_LENGTH = 768
LONG_RECORD_BYTES = 4000


@dataclass(frozen=True)
class TableDefinition:
    """Definition of a table in the target database. The first field is the primary key."""

    name: str
    fields: Sequence[Field]
    foreign_keys: Sequence[ForeignKey] = ()

    @property
    def statement(self) -> str:
        lines = [_column_ddl(field) for field in self.fields]
        lines.append(f"PRIMARY KEY ({quoted(self.fields[0].name)})")
        lines += [
            f"FOREIGN KEY ({quoted(key.column)}) REFERENCES {quoted(key.parent)} ({quoted(key.parent_key)})"
            for key in self.foreign_keys
        ]
        return (
            f"CREATE TABLE IF NOT EXISTS {quoted(self.name)} (\n  "
            + ",\n  ".join(lines)
            + "\n);"
        )


def build_table_definitions(design: Sequence[Entity]) -> list[TableDefinition]:
    """Return the table definitions of a design in dependency order, parents first."""
    tables = {}
    for entity in design:
        fk_fields, foreign_keys = {}, list(entity.foreign_keys)
        for dimension in entity.dimensions:
            name_field = Field(
                dimension.name_column,
                f"VARCHAR({dimension.max_length or MAX_UNIQUE_TEXT_LENGTH})",
                True,
                unique=True,
            )
            tables[dimension.name] = TableDefinition(
                dimension.name,
                [Field(dimension.id_column, "BIGINT", required=True), name_field],
            )
            fk_fields[dimension.column] = Field(dimension.id_column, "BIGINT")
            foreign_keys.append(
                ForeignKey(dimension.id_column, dimension.name, dimension.id_column)
            )
        tables[entity.name] = TableDefinition(
            entity.name,
            [fk_fields.get(field.name, field) for field in entity.fields],
            foreign_keys,
        )
    levels = topological_levels(
        {name: table.foreign_keys for name, table in tables.items()}
    )
    return [tables[name] for level in levels for name in sorted(level)]


def export_schema(
    snapshot: Snapshot,
    design: Sequence[Entity],
    output_dir: str,
    database: str,
    staging_ddl: str,
) -> DataFrame:
    """Export the tables of a design as UTF-8 SQL files to be executed in path order.

    ``1_database.sql`` and ``2_tables.sql`` come first, then one numbered folder per table in ``3_rows``, and finally
    ``4_staging.sql`` containing ``staging_ddl``. ``output_dir`` must be a new folder. Returns each table's
    ``definition`` as batch 0 and its INSERT statements as subsequent batches.
    """
    folder = Folder(snapshot.spark, output_dir)
    tables = build_table_definitions(design)
    folder.publish_text("1_database.sql", build_preamble(database))
    folder.publish_text(
        "2_tables.sql", "".join(f"{table.statement}\n" for table in tables)
    )
    folder.publish_text("4_staging.sql", staging_ddl)

    def write_inserts(table: TableDefinition) -> DataFrame:
        inserts_df = _build_insert_statements(snapshot.read(table.name), table)
        inserts_df.select("statement").write.text(
            f"{folder.uri}/3_rows/{tables.index(table) + 1:03d}_{table.name}"
        )
        return inserts_df

    inserts_df = union_with_label(
        {
            table.name: df
            for table, df in zip(
                tables, map_concurrently(snapshot.spark, write_inserts, tables)
            )
        }
    )
    schema = "table_name string, batch_no int, n_rows int, definition string"
    ddl_df = literal_frame(
        snapshot.spark,
        [(table.name, 0, 0, table.statement) for table in tables],
        schema,
    )
    return ddl_df.unionByName(inserts_df, allowMissingColumns=True)


def build_staging_ddl(schemas: Schemas, keys: Mapping[str, str], database: str) -> str:
    """Return DDL that creates the staging tables that have a primary key in a separate database."""
    statements = []
    for name in sorted(keys.keys() & schemas.keys()):
        sql_types = {
            col_name: "TEXT" if type_ == "string" else type_.upper()
            for col_name, type_ in schemas[name].items()
        }
        key_field = Field(keys[name], sql_types.pop(keys[name]), required=True)
        statements.append(
            TableDefinition(
                name, [key_field, *(Field(*column) for column in sql_types.items())]
            ).statement
        )
    return build_preamble(database) + "".join(
        f"{statement}\n" for statement in statements
    )


def _column_ddl(field: Field) -> str:
    options = {
        BINARY_COLLATION: field.unique and field.max_length,
        "NOT NULL": field.required,
        "UNIQUE": field.unique,
    }
    options[f"CHECK ({field.check})"] = field.check
    return " ".join(
        [
            quoted(field.name),
            field.sql_type,
            *(clause for clause, applies in options.items() if applies),
        ]
    )


def _build_insert_statements(df: DataFrame, table: TableDefinition) -> DataFrame:
    """Build batched INSERT statements in primary key order, with ``batch_no`` starting at 1.

    Lines are concatenated within the sorted partitions, so only incomplete batches are shuffled as text.
    """
    col_names = [field.name for field in table.fields]
    insert_prefix = literal(
        f"INSERT INTO {quoted(table.name)} ({', '.join(map(quoted, col_names))}) VALUES"
    )
    values_sql = ", ".join(
        column_literal(quoted(field.name), field.spark_type) for field in table.fields
    )
    lines_df = assign_ordered_row_ids(
        df.select(*map(quoted, col_names)), "_place", col_names[0]
    ).selectExpr(
        "_place - 1 AS place",
        rf"concat('\n  (', concat_ws(', ', {values_sql}), ')') AS line",
    )
    chunks_df = lines_df.mapInArrow(
        _concat_statement_lines, "place bigint, n_rows int, lines string"
    )
    chunks_df = materialize(chunks_df, ROWS_PER_INSERT * LONG_RECORD_BYTES, dense=True)
    chunks_df = chunks_df.selectExpr(
        "*", f"int(place div {ROWS_PER_INSERT} + 1) AS batch_no"
    )
    merged_lines = F.expr(
        "array_join(sort_array(collect_list(struct(place, lines))).lines, ',')"
    )
    merged_df = (
        chunks_df.where(F.col("n_rows") < ROWS_PER_INSERT)
        .groupBy("batch_no")
        .agg(F.sum("n_rows").cast("int"), merged_lines)
    )
    batches_df = (
        chunks_df.where(F.col("n_rows") == ROWS_PER_INSERT)
        .select("batch_no", "n_rows", "lines")
        .union(merged_df)
    )
    return batches_df.selectExpr(
        "batch_no", "n_rows", f"concat({insert_prefix}, lines, ';') AS statement"
    )


def _concat_statement_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each Arrow batch, concatenate consecutive lines of the same INSERT statement into one row."""
    for batch in batches:
        positions = batch["place"].to_numpy()
        lines = batch["line"]
        offsets = np.flatnonzero(
            (np.diff(positions, prepend=-2) != 1) | (positions % ROWS_PER_INSERT == 0)
        )
        chunks = pa.ListArray.from_arrays(
            np.append(offsets, len(positions)).astype(np.int32), lines
        )
        joined_lines = pc.binary_join(chunks, pa.scalar(",", lines.type))
        yield pa.record_batch(
            {
                "place": positions[offsets],
                "n_rows": chunks.value_lengths(),
                "lines": joined_lines,
            }
        )
