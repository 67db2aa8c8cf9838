"""Jobs that fit rules and models on historical loads and apply them to later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.learning import amounts, field_names, prefixes
from rehouse.learning.rules import learn_rules
from rehouse.operators.frames import empty_frame, union_all
from rehouse.operators.rules import group_by_table, violation_rates
from rehouse.queries.workspace import new_store
from rehouse.sources.settings import rules_to_table
from rehouse.sources.tables import (
    LOAD_COLUMNS,
    staging,
    read_staging_records,
    read_uploaded_files,
)
from rehouse.standard import AMOUNT_RULE, DATA_COLUMNS, KEYS
from rehouse.storage.scratch import materialize

IS_TRAINING_RECORD = "loaded_at < TIMESTAMP_NTZ '2024-10-01 00:00:00'"
IS_TRAINING_FILE = "uploaded_at < TIMESTAMP_NTZ '2024-07-01 00:00:00'"


def learn_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save quality rules from the first three quarters and return each with its violation count on later records."""
    tables = {
        name: read_staging_records(spark, data_dir, name) for name in DATA_COLUMNS
    }
    training_tables = {
        name: df.where(IS_TRAINING_RECORD).drop(*LOAD_COLUMNS)
        for name, df in tables.items()
    }
    learned_rules = learn_rules(spark, training_tables)
    rules_df = new_store(spark, "rules").save(
        "quality_rules", rules_to_table(spark, learned_rules).coalesce(1)
    )
    counts_schema = {"rule_id": "bigint", "n_rows": "bigint", "n_violations": "bigint"}
    holdout_results = [
        violation_rates(tables[name].where(f"NOT {IS_TRAINING_RECORD}"), rules).select(
            *counts_schema
        )
        for name, rules in group_by_table(learned_rules).items()
    ]
    return rules_df.join(
        union_all([empty_frame(spark, counts_schema), *holdout_results]), "rule_id"
    ).selectExpr(
        "table_name",
        "column_name",
        "rule_type",
        "min_value",
        "max_value",
        "array_join(allowed, '|') AS allowed",
        "n_rows AS n_checked",
        "n_violations",
    )


def predict_customer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a phone prefix model on labeled records from the first three quarters and predict the city for the rest."""
    is_training = f"({IS_TRAINING_RECORD} AND city != '') IS TRUE AS is_example"
    customers_df = staging(spark, data_dir, "customers").selectExpr(
        "rec_seq", "city", "phone", is_training
    )
    deduplicated_df = materialize(customers_df.distinct())
    model = prefixes.fit(deduplicated_df.where("is_example"), "phone", "city")
    predictions_df = prefixes.predict(
        deduplicated_df.where("NOT is_example"), model, "phone"
    )
    return predictions_df.selectExpr("rec_seq", "city", "prediction AS predicted_city")


def recognize_legacy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the standard columns in files from the first half of the year and predict names for all other fields."""
    features_df = materialize(
        field_names.extract_field_features(
            read_uploaded_files(spark, data_dir).of_table(*KEYS)
        )
    )
    standard_fields = [
        f"{name}.{field.upper()}" for name in KEYS for field in DATA_COLUMNS[name]
    ]
    is_training = F.expr(IS_TRAINING_FILE) & F.concat_ws(
        ".", "table_name", "field_name"
    ).isin(standard_fields)
    return field_names.predict(
        features_df.where(~is_training), field_names.fit(features_df.where(is_training))
    )


def flag_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount passes the range rule but is an outlier for the customer, with a suggested correction."""
    orders_df = staging(spark, data_dir, "orders").select(
        "rec_seq", "order_id", "cust_id", "amount"
    )
    valid_df = materialize(
        orders_df.where(~AMOUNT_RULE.violation(orders_df)).distinct()
    )
    return amounts.find_amount_outliers(valid_df, "cust_id", "amount")
