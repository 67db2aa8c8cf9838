"""Table metadata: the Parquet directories that make up a table and how they map to its current schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from rehouse.functions.sql_text import literal, quoted
from rehouse.functions.types import wider_type

# Kinds of generated column, computed on each load: an auto-increment ID and the load timestamp.
SERIAL, LOAD_TIME = "serial", "load time"


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files. ``fill`` holds backfill values, as strings, for columns missing from the files.

    In a table that is range-partitioned by key, a part covers the key positions from ``start`` (None for the lowest)
    up to the next part's start, and ``marks`` holds evenly spaced quantiles of those positions.
    """

    path: str
    columns: dict[str, str]
    n_rows: int
    fill: dict[str, str] = field(default_factory=dict)
    start: int | None = None
    marks: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class Table:
    """A table's schema and parts.

    A column omitted from a load takes its constant from ``defaults`` or is ``generated``. If the table is
    range-partitioned by key, ``filed_by`` is the SQL expression that computes a key's position.
    """

    columns: dict[str, str] = field(default_factory=dict)
    parts: list[Part] = field(default_factory=list)
    defaults: dict[str, str] = field(default_factory=dict)
    generated: dict[str, str] = field(default_factory=dict)
    last_serial: int = 0
    filed_by: str | None = None

    @classmethod
    def from_dict(cls, metadata: Mapping) -> Table:
        return cls(
            **{**metadata, "parts": [Part(**part) for part in metadata["parts"]]}
        )

    @property
    def n_rows(self) -> int:
        return sum(part.n_rows for part in self.parts)

    def column_named(self, name: str) -> str | None:
        """Resolve a column name case-insensitively, returning None if there is no match."""
        return next(
            (col_name for col_name in self.columns if col_name.lower() == name.lower()),
            None,
        )

    def projection(
        self, source_columns: Collection[str], fill: Mapping[str, str]
    ) -> list[str]:
        """Build SQL that casts ``source_columns`` to the table schema, using ``fill`` or null for missing columns."""
        present = {name.lower() for name in source_columns}
        return [
            f"CAST({quoted(name) if name.lower() in present else literal(fill.get(name))} AS {type_}) AS {quoted(name)}"
            for name, type_ in self.columns.items()
        ]

    def widened(self, columns: Mapping[str, str]) -> Table:
        """Return the table with columns added or widened to hold the given types."""
        types = dict(self.columns)
        for name, type_ in columns.items():
            resolved_name = self.column_named(name) or name
            types[resolved_name] = wider_type(types.get(resolved_name, type_), type_)
        return replace(self, columns=types)

    def with_rows(self, path: str, columns: Mapping[str, str], n_rows: int) -> Table:
        """Return the table with the rows at ``path`` added. They may have any key, so range partitioning is cleared."""
        table = self.widened(columns)
        if not n_rows:
            return table
        part_columns = {
            table.column_named(name): type_ for name, type_ in columns.items()
        }
        fill = {
            name: value
            for name, value in self.defaults.items()
            if name not in part_columns
        }
        return replace(
            table,
            parts=[*self.parts, Part(path, part_columns, n_rows, fill)],
            filed_by=None,
        )

    def with_column(
        self, name: str, type_: str, backfill: str | None, generated: str | None
    ) -> Table:
        """Return the table with a new column. Existing rows get ``backfill``, also its default unless generated."""
        if self.column_named(name):
            return self
        fill = {} if backfill is None else {name: backfill}
        updates = (
            {"generated": self.generated | {name: generated}}
            if generated
            else {"defaults": self.defaults | fill}
        )
        parts = [replace(part, fill=part.fill | fill) for part in self.parts]
        return replace(
            self, columns=self.columns | {name: type_}, parts=parts, **updates
        )

    def without_column(self, name: str) -> Table:
        def omit_column(entries: dict[str, str]) -> dict[str, str]:
            return {
                col_name: value
                for col_name, value in entries.items()
                if col_name.lower() != name.lower()
            }

        parts = [
            replace(
                part, columns=omit_column(part.columns), fill=omit_column(part.fill)
            )
            for part in self.parts
        ]
        partition_expr = (
            None
            if quoted(name).lower() in (self.filed_by or "").lower()
            else self.filed_by
        )
        updates = {
            attr: omit_column(getattr(self, attr))
            for attr in ("columns", "defaults", "generated")
        }
        return replace(self, parts=parts, filed_by=partition_expr, **updates)
