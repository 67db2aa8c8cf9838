"""Streaming jobs that run until all available data in their input tables is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rehouse.operators.joins import lookup_join
from rehouse.queries.quality import CUSTOMER_FOREIGN_KEY
from rehouse.queries.workspace import new_store
from rehouse.sources.tables import stream_table
from rehouse.standard import CITIES, CUSTOMERS, DATA_COLUMNS, KEYS, ORDER_CHECKS
from rehouse.streaming import integrity, monitoring, staging


def stream_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from incoming files, and return each with its source file ID and record number."""
    uploads_df = stream_table(spark, data_dir, "dbf_files")
    columns = DATA_COLUMNS["customers"]
    feed = staging.upsert_files(
        uploads_df, new_store(spark, "staging"), "customers", "cust_id", columns
    )
    return feed.catch_up().read("customers").select(*columns, "file_id", "rec_no")


def stream_append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming shipment record exactly once, and return the stored table."""
    shipments_df = stream_table(spark, data_dir, "stg_shipments")
    feed = staging.append_deduplicated(
        shipments_df, new_store(spark, "staging"), "shipments", "rec_seq"
    )
    return (
        feed.catch_up()
        .read("shipments")
        .select("rec_seq", "site_id", "ship_no", "order_id", "freight", "remark")
    )


def stream_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts per site of incoming orders that violate quality rules."""
    orders_df = stream_table(spark, data_dir, "stg_orders")
    feed = monitoring.rule_counts(
        orders_df, new_store(spark, "monitoring"), "rule_counts", ORDER_CHECKS
    )
    counts_df = feed.catch_up().read("rule_counts")
    return counts_df.select(
        "site_id", "n_rows", "n_low_amount", "n_missing_date", "n_bad", "last_bad_day"
    )


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate order IDs in the stream and report whether their records conflict."""
    orders_df = stream_table(spark, data_dir, "stg_orders")
    store = new_store(spark, "monitoring")
    comparison_columns = ["cust_id", "order_dt", "amount"]
    feed = monitoring.duplicate_keys(
        orders_df, store, "findings", "order_id", "rec_seq", comparison_columns
    )
    return feed.catch_up().read("findings")


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows loaded per staging table and hour, including late-arriving rows."""
    streams = {name: stream_table(spark, data_dir, f"stg_{name}") for name in KEYS}
    feed = monitoring.track_load_progress(
        streams, new_store(spark, "monitoring"), "progress", KEYS
    )
    return feed.catch_up().read("progress")


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rows and issues per table across sites. Each incoming report replaces its site's previous one."""
    reports_df = stream_table(spark, data_dir, "run_reports")
    return (
        monitoring.dashboard(reports_df, new_store(spark, "monitoring"), "dashboard")
        .catch_up()
        .read("dashboard")
    )


def stream_orders_await_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each order until its customer arrives, and return each order's outcome and wait time."""
    buffer = integrity.PendingChildBuffer(
        new_store(spark, "orders"),
        "orders",
        CUSTOMER_FOREIGN_KEY,
        record="rec_seq",
        time="loaded_at",
    )
    buffer.feed(
        stream_table(spark, data_dir, "stg_orders"),
        stream_table(spark, data_dir, "stg_customers"),
    ).catch_up()
    outcomes_df = buffer.outcomes().select(
        "rec_seq", "cust_id", "outcome", "wait_seconds"
    )
    return outcomes_df.replace("unlinked", "no_customer", "outcome")


def stream_normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging changes into the normalized customer and city tables, and return the joined result."""
    customers_df = stream_table(spark, data_dir, "stg_customers")
    store = integrity.upsert_normalized(
        customers_df, new_store(spark, "normalized"), CUSTOMERS, "rec_seq"
    ).catch_up()
    joined_df = lookup_join(
        store.read(CUSTOMERS.name), store.read(CITIES.name), CITIES.id_column
    )
    return joined_df.select("cust_id", "name", "city_id", "city_name", "phone")
