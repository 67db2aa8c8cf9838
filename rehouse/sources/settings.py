"""User-defined data quality rules, stored in config files or small tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rehouse.functions.sql_text import to_ddl
from rehouse.operators.frames import literal_frame
from rehouse.operators.rules import Rule

RULE_COLUMNS = {
    "rule_id": "bigint",
    "table_name": "string",
    "column_name": "string",
    "rule_type": "string",
    "min_value": "decimal(14,2)",
    "max_value": "decimal(14,2)",
    "pattern": "string",
    "allowed": "array<string>",
    "msg": "string",
}


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Load rules from a DataFrame whose column names match the attributes of :class:`Rule`."""
    return [Rule(**row.asDict()) for row in rules_df.collect()]


def rules_to_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert rules to a DataFrame that :func:`rules_from_table` can read."""
    return literal_frame(
        spark,
        ([getattr(rule, name) for name in RULE_COLUMNS] for rule in rules),
        to_ddl(RULE_COLUMNS),
    )


def rules_from_mapping(
    config: Mapping[str, Mapping[str, list[Mapping]]] | None,
) -> list[Rule]:
    """Load rules from a parsed YAML or JSON config keyed by table and column, assigning sequential ids.

    Each rule has a ``type`` and, where applicable, ``min``, ``max``, ``pattern``, ``values`` and ``msg``.
    """
    rule_specs = [
        (table, column, spec)
        for table, columns in (config or {}).items()
        for column, specs in (columns or {}).items()
        for spec in specs or ()
    ]
    return [
        Rule(
            table,
            column,
            *map(spec.get, ("type", "min", "max", "pattern", "values", "msg")),
            rule_id=rule_id,
        )
        for rule_id, (table, column, spec) in enumerate(rule_specs, start=1)
    ]
