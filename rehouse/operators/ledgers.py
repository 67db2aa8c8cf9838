"""Query per-site migration ledgers with columns ``site_id``, ``version``, ``applied_at`` and ``rollback_sql``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import literal

# Prefix of the rollback SQL for migrations that cannot be rolled back automatically.
IRREVERSIBLE_MARKER = "-- WARNING"


def find_pending_versions(
    ledgers_df: DataFrame, available_versions: Iterable[str]
) -> DataFrame:
    """Return the available versions that each site has not applied, with their ``apply_order``.

    ``is_gap`` flags skipped versions, where the site has already applied a later one. Aggregation state per site
    is bounded by the number of available versions.
    """
    versions_sql = f"CAST(array({', '.join(map(literal, sorted(set(available_versions))))}) AS array<string>)"
    return (
        ledgers_df.groupBy("site_id")
        .agg(
            F.expr(
                f"collect_set(IF(array_contains({versions_sql}, version), version, NULL)) AS applied"
            )
        )
        .selectExpr(
            "site_id",
            "array_max(applied) AS newest",
            f"posexplode(array_except({versions_sql}, applied))",
        )
        .selectExpr(
            "site_id",
            "col AS version",
            "pos + 1 AS apply_order",
            "(col < newest) IS TRUE AS is_gap",
        )
    )


def get_latest_versions(ledgers_df: DataFrame) -> DataFrame:
    """Return each site's latest ``version``, whether it can be rolled back (``can_undo``), and ``n_entries``.

    An entry with a null ``applied_at`` counts as the latest. Ties are broken by the highest version.
    """
    can_undo_sql = (
        f"startswith(rollback_sql, '{IRREVERSIBLE_MARKER}') IS FALSE AS can_undo"
    )
    latest_entry = F.expr(
        f"max(struct(applied_at IS NULL, applied_at, version, {can_undo_sql})) AS head"
    )
    latest_df = ledgers_df.groupBy("site_id").agg(
        latest_entry, F.count("*").alias("n_entries")
    )
    return latest_df.select("site_id", "head.version", "head.can_undo", "n_entries")
