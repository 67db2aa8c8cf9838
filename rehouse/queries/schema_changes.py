"""Jobs that apply schema migrations and track the versions applied at each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rehouse.operators.frames import literal_frame
from rehouse.operators.ledgers import get_latest_versions, find_pending_versions
from rehouse.operators.profiling import count_non_nulls
from rehouse.plans.schema_migrations import migrate_schema, read_migrations_from_table
from rehouse.queries.workspace import new_store
from rehouse.sources.tables import read_table

MIGRATION_RESULT_SCHEMA = "file_name string, version string, status string, user_columns string, filled_cells bigint"


def apply_schema_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a stored copy of the users table, and return each migration's status and resulting table state."""
    store = new_store(
        spark, "schema", {"users": read_table(spark, data_dir, "app_users")}
    )
    results, non_null_counts = [], {}
    for step in migrate_schema(
        store,
        read_migrations_from_table(read_table(spark, data_dir, "migration_files")),
    ):
        columns = list(step.after.tables["users"].columns)
        # Migrations never change a column's values, so count its non-nulls only when it first appears.
        if added_columns := [name for name in columns if name not in non_null_counts]:
            non_null_counts |= count_non_nulls(
                step.after.read("users").select(*added_columns)
            )
        non_null_counts = {name: non_null_counts[name] for name in columns}
        table_state = (
            (None, None)
            if step.status == "pending"
            else (",".join(columns), sum(non_null_counts.values()))
        )
        results.append(
            (
                step.migration.file_name,
                step.migration.version,
                step.status,
                *table_state,
            )
        )
    return literal_frame(spark, results, MIGRATION_RESULT_SCHEMA)


def pending_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's pending migrations in the order they must be applied."""
    available_versions = [
        migration.version
        for migration in read_migrations_from_table(
            read_table(spark, data_dir, "migration_files")
        )
    ]
    return find_pending_versions(
        read_table(spark, data_dir, "schema_versions"), available_versions
    )


def rollback_site_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each site's latest migration from the ledger if reversible, and return the outcome and new head."""
    ledgers_df = read_table(spark, data_dir, "schema_versions")
    heads_df = get_latest_versions(ledgers_df)
    remaining_df = ledgers_df.join(
        heads_df.where("can_undo"), ["site_id", "version"], "left_anti"
    )
    new_heads_df = get_latest_versions(
        new_store(spark, "ledgers").save("schema_versions", remaining_df)
    )
    new_heads_df = new_heads_df.selectExpr(
        "site_id", "n_entries AS n_left", "version AS new_head"
    )
    return heads_df.join(new_heads_df, "site_id", "left").selectExpr(
        "site_id",
        "version",
        "IF(can_undo, 'rolled_back', 'refused') AS outcome",
        "coalesce(n_left, 0) AS n_left",
        "new_head",
    )
