"""Tests for trained models on held-out data. The phone numbers and corrupted amounts are synthetic."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from rehouse.learning import field_names, prefixes
from rehouse.learning.amounts import find_amount_outliers
from rehouse.operators.frames import literal_frame
from rehouse.queries.predictions import recognize_legacy_fields
from rehouse.sources.dbf import DbfFiles
from rehouse.standard import DATA_COLUMNS
from tests.helpers import assert_rows_equal, dbf, make_upload_row, uploads


@pytest.mark.parametrize("folder", ["sample_dir", "larger_sample_dir"])
def test_fields_of_later_files_are_recognized(spark, request, folder):
    predictions = (
        recognize_legacy_fields(spark, request.getfixturevalue(folder))
        .dropna()
        .collect()
    )
    labelled = [
        row
        for row in predictions
        if row.field_name.lower() in DATA_COLUMNS[row.table_name]
    ]
    assert labelled and sum(
        row.predicted_name != row.field_name for row in labelled
    ) <= 0.05 * len(labelled)


def test_fields_are_recognized_despite_swapped_names(spark):
    rng = random.Random(7)
    records = [
        [5000 + n, rng.choice([1, rng.randint(2, 900)]), f"{rng.uniform(1, 500):.2f}"]
        for n in range(60)
    ]
    train_upload = make_upload_row(
        1, "orders.dbf", dbf("ID:N:8 BUYER:N:8 SUM:N:8:2", records[:30])
    )
    swapped_dbf = dbf("SUM:C:8 ID:C:8 BUYER:C:8", records[30:])
    test_uploads = make_upload_row(2, "orders.dbf", swapped_dbf), make_upload_row(
        3, "other.dbf", swapped_dbf
    )
    files = DbfFiles.from_frame(uploads(spark, train_upload, *test_uploads))
    features_df = field_names.extract_field_features(files)
    predictions_df = field_names.predict(
        features_df.where("file_id > 1"),
        field_names.fit(features_df.where("file_id = 1")),
    )
    assert_rows_equal(
        predictions_df.select("field_name", "predicted_name"),
        [
            ("SUM", "ID"),
            ("ID", "BUYER"),
            ("BUYER", "SUM"),
            ("SUM", None),
            ("ID", None),
            ("BUYER", None),
        ],
    )


def test_prediction_uses_most_informative_prefix(spark):
    examples = [(f"0110{n}", "large") for n in range(9)] + [
        (f"0119{n}", "small") for n in range(5)
    ]
    examples.append(("0111", "stray"))
    model = prefixes.fit(
        literal_frame(spark, examples, "phone string, city string"), "phone", "city"
    )
    expected = [
        ("01199", "small"),
        ("0111", "large"),
        ("777", "large"),
        (None, "large"),
    ]
    phones_df = literal_frame(spark, [row[:1] for row in expected], "phone string")
    assert_rows_equal(prefixes.predict(phones_df, model, "phone"), expected)


def test_detects_missing_decimal_points_at_any_customer_spend_level(spark):
    rng = random.Random(8)
    typical_amounts = [10 ** rng.uniform(1, 4) for _ in range(300)]
    orders = []
    corrupted_ids = set(rng.sample(range(6000), 60))
    for order_id in range(6000):
        customer_id = rng.choice([0, rng.randrange(300), rng.randrange(300)])
        amount = f"{typical_amounts[customer_id] * 10 ** rng.gauss(0, 0.2):.2f}"
        orders.append(
            (
                order_id,
                customer_id,
                Decimal(
                    amount.replace(".", "") if order_id in corrupted_ids else amount
                ),
            )
        )
    orders_df = literal_frame(spark, orders, "id int, buyer int, amount decimal(14,2)")
    outliers = find_amount_outliers(orders_df, "buyer", "amount").collect()
    assert (
        len({row.id for row in outliers} & corrupted_ids) >= 57 and len(outliers) <= 63
    )
    assert (
        sum(row.suggested_amount == round(row.amount / 100, 2) for row in outliers)
        >= 54
    )
