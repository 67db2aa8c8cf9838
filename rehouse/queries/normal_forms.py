"""Jobs that build normalized tables from staging and report on rejected records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions.sql_text import literal
from rehouse.operators.entities import Entity
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.frames import (
    empty_frame,
    literal_frame,
    union_with_label,
    union_all,
)
from rehouse.operators.joins import lookup_join
from rehouse.operators.profiling import count_non_nulls
from rehouse.plans import normalization, schema_export, splitting, third_normal_form
from rehouse.plans.writes import extend_dimension
from rehouse.queries.workspace import new_store
from rehouse.session import map_concurrently
from rehouse.sources.tables import (
    LOAD_COLUMNS,
    read_table,
    staging,
    read_staging_records,
    read_staging_tables,
)
from rehouse.standard import (
    CITIES,
    CUSTOMERS,
    DATA_COLUMNS,
    DEPARTMENTS,
    DESIGN,
    EMPLOYEES,
    KEYS,
    ORDERS,
    SHIPMENT_MASTERS,
)
from rehouse.storage.scratch import materialize, new_persistent_path

TRADE_FOREIGN_KEYS = {
    "nation": (),
    "part": (),
    "customer": (ForeignKey("c_nationkey", "nation", "n_nationkey"),),
    "supplier": (ForeignKey("s_nationkey", "nation", "n_nationkey"),),
    "orders": (ForeignKey("o_custkey", "customer", "c_custkey"),),
    "lineitem": (
        ForeignKey("l_orderkey", "orders", "o_orderkey"),
        ForeignKey("l_partkey", "part", "p_partkey"),
        ForeignKey("l_suppkey", "supplier", "s_suppkey"),
    ),
}
MEMBER_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "member_name": "string",
    "member_id": "bigint",
    "n_rows": "bigint",
}


def normalize_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six normalized tables from staging and return stored, skipped and unlinked row counts per table."""
    store = new_store(spark, "normalized")
    normalization.normalize(
        read_staging_tables(spark, data_dir, KEYS), store, DESIGN, "rec_seq"
    )
    return normalization.normalization_summary(store, DESIGN)


def export_normalized_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six normalized tables and their constraints as a SQL script and return its DDL and INSERT statements."""
    design = [
        replace(
            entity,
            dimensions=tuple(
                replace(dimension, in_name_order=True)
                for dimension in entity.dimensions
            ),
        )
        for entity in DESIGN
    ]
    store = new_store(spark, "normalized")
    staging_ddl = schema_export.build_staging_ddl(DATA_COLUMNS, KEYS, "staging")
    normalization.normalize(
        read_staging_tables(spark, data_dir, KEYS), store, design, "rec_seq"
    )
    return schema_export.export_schema(
        store,
        design,
        new_persistent_path(spark, "sql-script"),
        "staging_norm",
        staging_ddl,
    )


def extract_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city and department dimension tables and return their members."""
    sources = {
        CITIES: staging(spark, data_dir, "customers"),
        DEPARTMENTS: staging(spark, data_dir, "employees"),
    }
    store = new_store(spark, "dimensions")
    map_concurrently(
        spark,
        lambda dimension: store.save(
            dimension.name, dimension.extract(sources[dimension])
        ),
        sources,
    )
    members = {
        dimension.name: store.read(dimension.name).selectExpr(
            f"{dimension.name_column} AS member_name",
            f"{dimension.id_column} AS member_id",
            "n_rows",
        )
        for dimension in sources
    }
    return union_with_label(members, "dimension")


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers with a city foreign key and return them joined to the city dimension."""
    return _read_entity_with_dimension(spark, data_dir, CUSTOMERS).select(
        "cust_id", "name", "city_id", "city_name", "phone"
    )


def normalize_employees_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write employees with a department foreign key, matching department names case-insensitively."""
    entity = replace(EMPLOYEES, dimensions=(replace(DEPARTMENTS, ignore_case=True),))
    employees_df = _read_entity_with_dimension(spark, data_dir, entity)
    return employees_df.select(
        "emp_id", "emp_name", "dept_id", "dept_name", "doj", "active"
    )


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first valid row of each order with a known customer and return the stored table."""
    accepted_df = ORDERS.accepted(
        _validate_staged_rows(spark, data_dir, ORDERS), "rec_seq"
    )
    return new_store(spark, "normalized").save(ORDERS.name, accepted_df.drop("rec_seq"))


def normalization_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged record rejected by normalization, with the reason and the record kept instead."""
    rejects_by_table = {}
    for entity in DESIGN:
        validated_df = _validate_staged_rows(spark, data_dir, entity).select(
            "rec_seq", entity.key, "reason"
        )
        validated_df = (
            materialize(validated_df) if entity.foreign_keys else validated_df
        )
        rejects_by_table[entity.source] = entity.skipped(
            validated_df, "rec_seq"
        ).withColumnRenamed(entity.key, "key_value")
    return (
        union_with_label(rejects_by_table)
        .where("reason != 'repeated_row'")
        .drop("n_skipped")
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly control totals that account for every staged order row and amount."""
    month = F.coalesce(F.date_format("order_dt", "yyyy-MM"), F.lit("none")).alias(
        "order_month"
    )
    orders_df = materialize(
        _validate_staged_rows(spark, data_dir, ORDERS).select(
            "order_id", "rec_seq", "amount", "reason", month
        )
    )
    totals_df = ORDERS.control_totals(orders_df, "rec_seq", "order_month", "amount")
    return totals_df.selectExpr(
        "order_month",
        "bucket",
        "n_rows",
        "CAST(total AS decimal(28,2)) AS total_amount",
    )


def enforce_foreign_key_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trade tables in dependency order, enforcing foreign keys, and return kept and rejected counts per table."""
    dfs = map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), TRADE_FOREIGN_KEYS
    )
    tables = dict(zip(TRADE_FOREIGN_KEYS, dfs))
    return normalization.enforce_foreign_keys(
        tables, new_store(spark, "trade"), TRADE_FOREIGN_KEYS
    )


def normalize_flat_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split shipments into province, place, carrier and fact tables and return the denormalized result."""
    store = new_store(spark, "shipments")
    splitting.split_by_design(
        staging(spark, data_dir, "shipments"), store, "shipments", SHIPMENT_MASTERS
    )
    id_cols = ("place_id", "province_id", "carrier_id")
    joined_df = splitting.denormalize(store, "shipments", SHIPMENT_MASTERS)
    return joined_df.select(
        "rec_seq",
        "ship_no",
        *id_cols,
        "postcode",
        "city",
        "province",
        "carrier",
        "carrier_nm",
    )


def design_third_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and populate a 3NF schema for shipments and return one row per stored column."""
    return _decompose_and_describe(
        read_staging_records(spark, data_dir, "shipments"), "shipments"
    )


def design_invoice_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and populate a 3NF schema for the flat invoice lines, where some columns have composite determinants."""
    return _decompose_and_describe(
        read_table(spark, data_dir, "flat_invoices").distinct(), "invoices"
    )


def extract_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each redundant string column in staging into a dimension table and return the dimension members."""
    tables = read_staging_tables(spark, data_dir)
    store = new_store(spark, "masters")
    extracted_dimensions = map_concurrently(
        spark,
        lambda name: splitting.extract_redundant(tables[name], store, name),
        tables,
    )
    members = [
        store.read(dimension.name)
        .selectExpr(
            literal(name),
            literal(dimension.column),
            dimension.name_column,
            dimension.id_column,
            "n_rows",
        )
        .toDF(*MEMBER_COLUMNS)
        for name, dimensions in zip(tables, extracted_dimensions)
        for dimension in dimensions
    ]
    return union_all([empty_frame(spark, MEMBER_COLUMNS), *members])


def split_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move sparse shipment columns to a side table and return each column's target table and non-null count."""
    store = new_store(spark, "sparse")
    names = ("main", "side")
    splitting.split_sparse(
        read_staging_records(spark, data_dir, "shipments"), store, "rec_seq", *names
    )
    non_null_counts = map_concurrently(
        spark, lambda name: count_non_nulls(store.read(name).drop(*LOAD_COLUMNS)), names
    )
    rows = [
        (field, name, store.count(name), n)
        for name, counts in zip(names, non_null_counts)
        for field, n in counts.items()
    ]
    return literal_frame(
        spark,
        rows,
        "column_name string, stored_in string, n_table_rows bigint, n_filled bigint",
    )


def extend_city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city dimension incrementally by quarter and return each city with the batch that introduced it."""
    quarter_expr = "trunc(CAST(loaded_at AS date), 'quarter') AS quarter"
    quarterly_cities_df = materialize(
        staging(spark, data_dir, "customers")
        .selectExpr(quarter_expr, "city")
        .distinct()
    )
    store = new_store(spark, "cities")
    with store.transaction() as txn:
        txn.create(
            CITIES.name,
            {"city_name": "string", "first_batch": "date", "city_id": "bigint"},
        )
    for (quarter_start,) in sorted(
        quarterly_cities_df.select("quarter").distinct().collect()
    ):
        batch_df = quarterly_cities_df.where(F.col("quarter") == quarter_start)
        with store.transaction() as txn:
            extend_dimension(txn, CITIES, batch_df, first_batch=F.lit(quarter_start))
    return store.read(CITIES.name)


def _decompose_and_describe(df: DataFrame, name: str) -> DataFrame:
    df, store = materialize(df), new_store(df.sparkSession, "third-normal-form")
    design = third_normal_form.derive_design(df.drop(*LOAD_COLUMNS))
    third_normal_form.decompose(df, store, name, "rec_seq", design)
    return third_normal_form.describe_design(store, name, "rec_seq", design)


def _validate_staged_rows(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Return an entity's staged rows, with a rejection reason on each invalid row."""
    parents = (
        {CUSTOMERS.name: CUSTOMERS.valid(staging(spark, data_dir, "customers"))}
        if entity.foreign_keys
        else {}
    )
    return entity.validate(
        staging(spark, data_dir, entity.source).drop("site_id", "loaded_at"), parents
    )


def _read_entity_with_dimension(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    staged_df = staging(spark, data_dir, entity.source)
    store = new_store(spark, "normalized")
    with store.transaction() as txn:
        normalization.write_master_tables(txn, {entity: staged_df}, "rec_seq")
        normalization.write_entity(
            txn,
            entity,
            entity.accepted(entity.validate(staged_df), "rec_seq"),
            like=staged_df,
        )
    (dimension,) = entity.dimensions
    return lookup_join(
        store.read(entity.name), store.read(dimension.name), dimension.id_column
    )
