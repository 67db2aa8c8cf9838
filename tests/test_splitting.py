"""Test that decomposing denormalized tables is lossless."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rehouse.plans import splitting
from rehouse.plans.third_normal_form import (
    Relation,
    decompose,
    derive_design,
    exceptions_table_name,
    recompose,
)
from rehouse.queries.normal_forms import design_invoice_tables
from rehouse.sources.tables import LOAD_COLUMNS, staging, read_staging_records
from tests.helpers import assert_rows_equal


def make_relation(key: str, attributes: str) -> Relation:
    return Relation(tuple(key.split()), tuple(attributes.split()))


def test_composite_determinants_get_separate_tables(spark, store):
    df = spark.range(3000).selectExpr(
        "id",
        *(
            f"pmod(hash(id, '{name}'), {cardinality}) AS {name}"
            for name, cardinality in (("a", 12), ("b", 7), ("c", 4), ("d", 30))
        ),
        "IF(id = 9, NULL, pmod(hash(a, b), 5)) AS tariff",
        "pmod(hash(a, b, c), 6) AS fee",
    )
    design = derive_design(df.drop("id"))
    assert set(design) == {
        make_relation("a b", "tariff"),
        make_relation("a b c", "fee"),
    }
    decompose(df, store, "t", "id", design)
    assert (
        store.count("t_by_a_and_b") == 84
        and store.count(exceptions_table_name("t")) == 1
    )
    assert_rows_equal(
        recompose(store, "t", "id", design).select(df.columns), df.collect()
    )


def test_invoice_design_uses_composite_keys(spark, larger_sample_dir):
    design_rows = design_invoice_tables(spark, larger_sample_dir).collect()
    table_by_column = {
        row.column_name: row.table_name
        for row in design_rows
        if row.table_name != exceptions_table_name("invoices")
    }
    assert (
        table_by_column["cust_name"] == "invoices_by_cust_id"
        and "_and_" in table_by_column["tariff"]
        and "_and_" in table_by_column["handling"]
    )


def test_detects_functional_dependencies_despite_rare_violations(spark, store):
    df = spark.range(3000).selectExpr(
        "id",
        "id % 300 AS buyer",
        "IF(id IN (5, 17), 'typo', concat('town ', id % 300 % 40)) AS town",
        "concat('region ', id % 300 % 40 % 3) AS region",
        "id % 7 AS code",
        "concat('carrier ', id % 7) AS carrier",
        "pmod(hash(id), 50) AS weight",
        "IF(id % 101 = 0, 'rare', NULL) AS remark",
        "'same' AS constant",
    )
    design = derive_design(df.drop("id"))
    assert set(design) == {
        make_relation("buyer", "town"),
        make_relation("town", "region"),
        make_relation("code", "carrier"),
    }
    decompose(df, store, "t", "id", design)
    assert store.read("t").columns == [
        "id",
        "buyer",
        "code",
        "weight",
        "remark",
        "constant",
    ]
    assert_rows_equal(
        store.read(exceptions_table_name("t")).select("id"), [(5,), (17,)]
    )
    assert_rows_equal(
        recompose(store, "t", "id", design).select(df.columns), df.collect()
    )


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_decomposition_is_lossless_even_when_data_violates_dependencies(
    spark, store, larger_sample_dir, request, folder
):
    design = derive_design(
        read_staging_records(spark, larger_sample_dir, "shipments").drop(*LOAD_COLUMNS)
    )
    assert {
        make_relation("city", "province"),
        make_relation("carrier", "carrier_nm"),
    } <= set(design)
    df = read_staging_records(spark, request.getfixturevalue(folder), "shipments")
    decompose(df, store, "t", "rec_seq", design)
    assert_rows_equal(
        recompose(store, "t", "rec_seq", design).select(df.columns), df.collect()
    )


def test_sparse_column_split_is_lossless(spark, store, awkward_dir):
    df = read_staging_records(spark, awkward_dir, "shipments")
    splitting.split_sparse(df, store, "rec_seq", "main", "side")
    assert 0 < store.count("side") < store.count("main")
    joined_df = store.read("main").join(store.read("side"), "rec_seq", "left")
    assert_rows_equal(joined_df.select(df.columns), df.collect())


def test_joining_dimensions_restores_extracted_columns(spark, store, awkward_dir):
    df = staging(spark, awkward_dir, "employees")
    dimensions = splitting.extract_redundant(df, store, "t")
    assert [dimension.column for dimension in dimensions] == ["emp_name", "dept"]
    restored_df = store.read("t")
    for dimension in dimensions:
        name_col = F.col(dimension.name_column).alias(dimension.column)
        lookup_df = store.read(dimension.name).select(dimension.id_column, name_col)
        restored_df = restored_df.join(lookup_df, dimension.id_column, "left")
    assert_rows_equal(restored_df.select(df.columns), df.replace("", None).collect())
