"""Streaming jobs that maintain running metrics on incoming rows and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import any_of
from rehouse.operators.frames import union_with_label
from rehouse.operators.keys import keep_last
from rehouse.operators.reports import REPORT_ORDER, aggregate_table_stats
from rehouse.operators.rules import Rule
from rehouse.plans.writes import upsert
from rehouse.sources.run_reports import parse_reports
from rehouse.storage.store import Store, Transaction
from rehouse.streaming.commits import StoreStreamWriter


def rule_counts(
    df: DataFrame, store: Store, table: str, rules: Mapping[str, Rule]
) -> StoreStreamWriter:
    """Track each site's row count, violations per rule, invalid row count and last load date with a violation."""
    violations = {label: rule.violation(df) for label, rule in rules.items()}
    is_invalid = any_of(violations.values())
    counts_df = df.groupBy("site_id").agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(violation).alias(f"n_{label}")
            for label, violation in violations.items()
        ),
        F.count_if(is_invalid).alias("n_bad"),
        F.max(F.when(is_invalid, F.col("loaded_at")))
        .cast("date")
        .alias("last_bad_day"),
    )
    return _upsert_aggregates(counts_df, store, table, ["site_id"])


def duplicate_keys(
    df: DataFrame,
    store: Store,
    table: str,
    key: str,
    record_id_col: str,
    columns: Sequence[str],
) -> StoreStreamWriter:
    """Track keys with multiple records, flagged as ``conflicting`` if the records differ in any of ``columns``."""
    conflict_sql = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in columns
    )
    key_stats_df = (
        df.dropna(subset=key)
        .dropDuplicates([record_id_col])
        .groupBy(key)
        .agg(
            F.count("*").alias("n_records"),
            F.min(record_id_col).alias(f"first_{record_id_col}"),
            F.max(record_id_col).alias(f"last_{record_id_col}"),
            F.expr(f"({conflict_sql}) IS TRUE AS conflicting"),
        )
    )
    return _upsert_aggregates(
        key_stats_df.where("n_records > 1"), store, table, [key], has_large_state=True
    )


def track_load_progress(
    streams: Mapping[str, DataFrame], store: Store, table: str, keys: Mapping[str, str]
) -> StoreStreamWriter:
    """Track row counts and null-key counts per staging table and load hour."""
    combined_df = union_with_label(
        {
            name: df.select("loaded_at", F.isnull(keys[name]).alias("no_key"))
            for name, df in streams.items()
        }
    )
    with_hour_df = combined_df.selectExpr(
        "*", "CAST(loaded_at AS date) AS load_day", "hour(loaded_at) AS load_hour"
    )
    group_cols = ["table_name", "load_day", "load_hour"]
    counts_df = with_hour_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), F.count_if("no_key").alias("n_null_keys")
    )
    return _upsert_aggregates(counts_df, store, table, group_cols)


def dashboard(reports_df: DataFrame, store: Store, table: str) -> StoreStreamWriter:
    """Maintain per-table statistics from each site's latest parseable report, stored in ``<table>/latest_reports``."""
    latest_reports_table = f"{table}/latest_reports"

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upsert(
            txn,
            latest_reports_table,
            keep_last(batch_df, ["site_id"], REPORT_ORDER),
            ["site_id"],
            REPORT_ORDER,
        )
        txn.replace(table, aggregate_table_stats(txn.read(latest_reports_table)))

    parsed_df = (
        parse_reports(reports_df)
        .where("is_readable")
        .select("site_id", *REPORT_ORDER, "loads", "issues")
    )
    return StoreStreamWriter(parsed_df, store, table, process_batch)


def _upsert_aggregates(
    aggregates_df: DataFrame,
    store: Store,
    table: str,
    key: Sequence[str],
    has_large_state: bool = False,
) -> StoreStreamWriter:
    """Upsert the rows of a streaming aggregation as they are updated."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upsert(txn, table, batch_df, key)

    return StoreStreamWriter(
        aggregates_df, store, table, process_batch, "update", has_large_state
    )
