"""Data quality checks on staging tables: key uniqueness, rules, referential integrity and target types."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions.sql_text import upper_case
from rehouse.operators import foreign_keys, keys, rules
from rehouse.operators.clusters import with_clusters
from rehouse.operators.constraints import (
    find_constraint_violations,
    check_type_conformance,
)
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.frames import union_with_label
from rehouse.operators.joins import flag_matches, lookup_join
from rehouse.operators.spelling import suggest_spellings
from rehouse.plans.quality import quarantine, scan_quality
from rehouse.plans.run_log import Run
from rehouse.plans.writes import load_with_constraints, rejects_table_name
from rehouse.queries.workspace import new_store
from rehouse.sources.settings import rules_from_table
from rehouse.sources.tables import (
    read_table,
    read_staging_data,
    staging,
    read_staging_tables,
)
from rehouse.standard import DESIGN, KEYS, ORDER_CHECKS, RULES, USER_FIELDS
from rehouse.storage.scratch import materialize

CUSTOMER_FOREIGN_KEY = ForeignKey("cust_id", "customers", "cust_id")
ORDER_FOREIGN_KEY = ForeignKey("order_id", "orders", "order_id")
STAGING_FOREIGN_KEYS = (
    ("orders", CUSTOMER_FOREIGN_KEY),
    ("shipments", CUSTOMER_FOREIGN_KEY),
    ("shipments", ORDER_FOREIGN_KEY),
)


def quality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staging for duplicate keys and standard rule violations, and return the logged issues."""
    return scan_quality(
        read_staging_data(spark, data_dir, KEYS),
        Run(new_store(spark, "log")),
        KEYS,
        RULES,
    ).drop("time")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staging and classify them as harmless reloads or conflicting versions."""
    duplicates_by_table = {
        name: keys.classify_duplicates(
            df.drop("site_id", "loaded_at"), KEYS[name], "rec_seq"
        )
        for name, df in read_staging_tables(spark, data_dir, KEYS).items()
    }
    return union_with_label(duplicates_by_table).withColumnsRenamed(
        {"first_record": "first_rec_seq", "last_record": "last_rec_seq"}
    )


def composite_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items that violate the composite primary key of order key and line number."""
    return keys.find_primary_key_violations(
        read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def configured_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each rule in the user-defined rule table. An invalid rule does not stop the others."""
    configured_rules = rules_from_table(read_table(spark, data_dir, "quality_rules"))
    return rules.check_rules(
        spark, read_staging_data(spark, data_dir), configured_rules
    ).drop("table_name")


def rule_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that violate a standard rule, with the offending values, so sites can correct them."""
    violations_by_table = {
        name: rules.find_violations(
            staging(spark, data_dir, name),
            table_rules,
            ["rec_seq", "site_id", F.col(KEYS[name]).alias("key_value")],
        )
        for name, table_rules in rules.group_by_table(RULES).items()
    }
    return (
        union_with_label(violations_by_table)
        .select(
            "table_name", "rec_seq", "column_name", "site_id", "key_value", "bad_value"
        )
        .distinct()
    )


def quality_by_site_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard rule violation rate per table, site and month, with the previous month's rate."""
    return union_with_label(
        {
            name: rules.monthly_violation_rates(
                staging(spark, data_dir, name), table_rules, "site_id", "loaded_at"
            )
            for name, table_rules in rules.group_by_table(RULES).items()
        }
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged orders into clean and quarantine tables, and return each record's route and rejection reasons."""
    store = new_store(spark, "quarantine")
    parents = {CUSTOMER_FOREIGN_KEY: staging(spark, data_dir, "customers")}
    quarantine(
        staging(spark, data_dir, "orders"),
        store,
        "orders",
        "order_id",
        "rec_seq",
        ORDER_CHECKS,
        parents,
    )
    clean_df = store.read("orders").selectExpr(
        "rec_seq", "order_id", "'clean' AS route", "'' AS reasons"
    )
    return clean_df.union(
        store.read(rejects_table_name("orders")).selectExpr(
            "rec_seq", "order_id", "'quarantine'", "reasons"
        )
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and order keys that are referenced by staged rows but missing from staging."""
    tables = read_staging_tables(spark, data_dir, ["customers", "orders", "shipments"])
    orphans_by_column = {
        f"{child}.{foreign_key.column}": foreign_keys.find_orphans(
            tables[child].select(foreign_key.column, "site_id", "rec_seq"),
            foreign_key,
            tables[foreign_key.parent],
        ).withColumnRenamed(foreign_key.column, "missing_key")
        for child, foreign_key in STAGING_FOREIGN_KEYS
    }
    return (
        union_with_label(orphans_by_column, "child_column")
        .groupBy("child_column", "missing_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("site_id").alias("n_sites"),
            F.min("rec_seq").alias("first_rec_seq"),
        )
    )


def cascade_shipment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments rejected for a missing order or original shipment, cascading recursively to their resends."""
    staged_df = staging(spark, data_dir, "shipments").select(
        "ship_no", "resend_of", "order_id", "rec_seq"
    )
    shipments_df = keys.keep_first(
        staged_df.dropna(subset="ship_no"), ["ship_no"], ["rec_seq"]
    )
    order_ids_df = staging(spark, data_dir, "orders").select("order_id")
    shipments_df = flag_matches(
        shipments_df, "order_id", order_ids_df, "has_order", like=staged_df
    )
    shipments_df = flag_matches(
        shipments_df,
        "resend_of",
        staged_df.select("ship_no"),
        "has_original",
        like=staged_df,
    )
    cause_sql = """CASE WHEN order_id IS NOT NULL AND NOT has_order THEN 'no_order'
        WHEN resend_of IS NOT NULL AND NOT has_original THEN 'no_original' END AS cause"""
    rejected_df = foreign_keys.cascade_rejections(
        shipments_df.selectExpr("ship_no", "resend_of", cause_sql),
        "ship_no",
        "resend_of",
    )
    return rejected_df.selectExpr(
        "ship_no", "CAST(depth AS int) AS depth", "cause", "root AS root_ship_no"
    )


def target_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged values against the column types of a target database with 32-bit IDs."""
    conformance_by_table = {}
    for entity in DESIGN:
        fields = [
            replace(field, sql_type=field.sql_type.replace("BIGINT", "INT"))
            for field in entity.fields
        ]
        conformance_by_table[entity.source] = check_type_conformance(
            staging(spark, data_dir, entity.source), fields
        )
    return union_with_label(conformance_by_table)


def user_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incoming user account and users table constraint that it violates."""
    return find_constraint_violations(
        read_table(spark, data_dir, "app_users"), "row_no", USER_FIELDS
    )


def load_users_with_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user accounts that row-by-row inserts would accept, and return each row's outcome."""
    store = new_store(spark, "users")
    with store.transaction() as txn:
        load_with_constraints(
            txn,
            "users",
            read_table(spark, data_dir, "app_users"),
            "row_no",
            USER_FIELDS,
        )
    rejected_df = store.read(rejects_table_name("users")).select(
        "row_no", "outcome", "blocked_by"
    )
    return rejected_df.union(
        store.read("users").selectExpr("row_no", "'inserted'", "NULL")
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that would load as separate cities, and suggest a similar common spelling for each."""
    return suggest_spellings(
        staging(spark, data_dir, "customers"), "city"
    ).withColumnRenamed("spelling", "city")


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers that share a valid phone number, or a name and city, with the lowest ID as the survivor."""
    staged_df = staging(spark, data_dir, "customers").drop("site_id", "loaded_at")
    latest_df = keys.get_latest_rows(staged_df, "cust_id", ["rec_seq"])
    name_sql = upper_case("trim(name)")
    city_sql = upper_case("trim(city)")
    customers_df = materialize(
        latest_df.selectExpr(
            "cust_id",
            r"IF(phone RLIKE r'^(?!(\d)\1{9})\d{10}\z', phone, NULL) AS phone",
            f"IF(trim(name) != '' AND trim(city) != '', struct({name_sql} AS name, {city_sql} AS city), NULL) AS person",
        )
    )
    clustered_df = with_clusters(
        customers_df, "cust_id", [F.col("phone"), F.col("person")]
    ).select("cust_id", "cluster")
    cluster_sizes_df = keys.find_duplicate_keys(clustered_df, ["cluster"])
    return lookup_join(clustered_df, cluster_sizes_df, "cluster").selectExpr(
        "cust_id", "cluster AS survivor_id", "coalesce(n_rows, 1) AS cluster_size"
    )
