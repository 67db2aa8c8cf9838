"""Test the built-in jobs that have no SQL equivalent against Python references or their documented error bounds."""

from __future__ import annotations

import itertools
import math
import re
import sqlite3
from collections import Counter, defaultdict
from contextlib import closing
from datetime import datetime

from rehouse.queries import (
    estimates,
    legacy_files,
    normal_forms,
    predictions,
    quality,
    sql,
)
from rehouse.standard import DATA_COLUMNS, KEYS
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    run_sql,
    read_deduplicated_records,
    read_table_rows,
)

OCTOBER = datetime(2024, 10, 1)


def read_dbf_files(data_dir: str, table: str) -> list[dict]:
    return [
        file
        for file in read_table_rows(data_dir, "dbf_files")
        if file["file_name"].lower() == f"{table}.dbf"
    ]


def parse_int_field(fields: dict, name: str) -> int | None:
    field_type, decimals, raw = fields.get(name.upper(), ("", 0, b""))
    text = brute_force.clean_ascii_text(raw)
    return (
        int(brute_force.format_number(text, decimals))
        if field_type == "N" and text
        else None
    )


def read_staging_columns(data_dir: str, *types: str) -> dict[tuple[str, str], list]:
    """Return the values of each staging column of the given types, keyed by (table, column name)."""
    tables = {
        table: read_table_rows(data_dir, f"stg_{table}") for table in DATA_COLUMNS
    }
    return {
        (table, name): [row[name] for row in rows]
        for table, rows in tables.items()
        for name, dtype in DATA_COLUMNS[table].items()
        if dtype.startswith(types)
    }


def test_decodes_dbf_code_pages(spark, data_dir):
    expected = []
    for file in read_dbf_files(data_dir, "customers"):
        for rec_no, fields in brute_force.iter_active_records(file["content"]):
            code_page = {1: 437, 2: 850}.get(file["content"][29], 1252)
            raw_values = [
                fields.get(name, ("C", 0, b""))[2] for name in ("NAME", "CITY")
            ]
            printable = (re.sub(rb"[\x00-\x1f\x7f]", b"", raw) for raw in raw_values)
            decoded = [
                raw.decode(f"cp{code_page}", "replace").strip(" ") or None
                for raw in printable
            ]
            recovered = decoded != [
                brute_force.clean_ascii_text(raw) for raw in raw_values
            ]
            expected.append(
                (
                    file["file_id"],
                    rec_no,
                    code_page,
                    parse_int_field(fields, "cust_id"),
                    *decoded,
                    recovered,
                )
            )
    assert_rows_equal(legacy_files.dbf_read_code_pages(spark, data_dir), expected)


def test_user_load_matches_sequential_inserts(spark, data_dir):
    users = read_table_rows(data_dir, "app_users")
    valid_users = {
        user["row_no"]: (user["user_id"], user["username"], user["email"])
        for user in users
        if None not in (user["user_id"], user["username"])
        and len(user["username"]) <= 50
        and len(user["email"] or "") <= 255
        and (user["age"] or 0) >= 0
    }
    conflicts = brute_force.find_insert_conflicts(valid_users)
    expected = [
        (row_no, "inserted" if conflict is None else "conflict", conflict)
        for row_no, conflict in conflicts.items()
    ]
    expected += [
        (user["row_no"], "invalid", None)
        for user in users
        if user["row_no"] not in valid_users
    ]
    assert_rows_equal(quality.load_users_with_constraints(spark, data_dir), expected)


def test_city_spelling_variants(spark, data_dir):
    counts = Counter(
        row["city"]
        for row in read_table_rows(data_dir, "stg_customers")
        if (row["city"] or "").strip(" ")
    )
    normalized = {city: city.strip(" ").upper() for city in counts}
    expected = []
    for city in counts:
        candidates = (
            other
            for other in counts
            if brute_force.is_within_one_edit(normalized[city], normalized[other])
        )
        best = min(candidates, key=lambda other: (-counts[other], other))
        if counts[best] > counts[city]:
            expected.append(
                (
                    city,
                    counts[city],
                    best,
                    counts[best],
                    int(normalized[best] != normalized[city]),
                )
            )
    assert_rows_equal(quality.city_spelling_variants(spark, data_dir), expected)


def test_duplicate_customer_clusters(spark, data_dir):
    customers = {
        row["cust_id"]: row
        for row in read_deduplicated_records(data_dir, "customers")
        if row["cust_id"] is not None
    }
    ids_by_match_key = defaultdict(list)
    for cust_id, row in customers.items():
        if re.fullmatch("[0-9]{10}", row["phone"] or "") and len(set(row["phone"])) > 1:
            ids_by_match_key[row["phone"]].append(cust_id)
        if all(
            name_city_key := tuple(
                (row[name] or "").strip(" ").upper() for name in ("name", "city")
            )
        ):
            ids_by_match_key[name_city_key].append(cust_id)
    edges = (
        pair for ids in ids_by_match_key.values() for pair in itertools.pairwise(ids)
    )
    survivors = brute_force.find_connected_components(customers, edges)
    cluster_sizes = Counter(survivors.values())
    expected = [
        (cust_id, survivor_id, cluster_sizes[survivor_id])
        for cust_id, survivor_id in survivors.items()
    ]
    assert_rows_equal(quality.duplicate_customer_clusters(spark, data_dir), expected)


def test_learned_quality_rules(spark, data_dir):
    expected = []
    for table, columns in DATA_COLUMNS.items():
        records = read_deduplicated_records(data_dir, table)
        for name, dtype in columns.items():
            train = [row[name] for row in records if row["loaded_at"] < OCTOBER]
            test = [row[name] for row in records if row["loaded_at"] >= OCTOBER]
            train_values, test_values = (
                sorted(value for value in split if value is not None)
                for split in (train, test)
            )
            if train and sum(value in (None, "") for value in train) * 50 <= len(train):
                n_missing = sum(value in (None, "") for value in test)
                expected.append(
                    (table, name, "required", None, None, None, len(test), n_missing)
                )
            if train_values and dtype.startswith("decimal"):
                low, high = (
                    train_values[-(-len(train_values) * percentile // 100) - 1]
                    for percentile in (1, 99)
                )
                n_out_of_range = sum(not low <= value <= high for value in test_values)
                expected.append(
                    (table, name, "range", low, high, None, len(test), n_out_of_range)
                )
            frequent = {
                value: n
                for value, n in Counter(train_values).items()
                if n * 100 >= len(train_values)
            }
            if (
                train_values
                and dtype == "string"
                and sum(frequent.values()) * 10 >= len(train_values) * 9
            ):
                n_not_in_enum = sum(value not in frequent for value in test_values)
                expected.append(
                    (
                        table,
                        name,
                        "enum",
                        None,
                        None,
                        "|".join(frequent),
                        len(test),
                        n_not_in_enum,
                    )
                )
    assert_rows_equal(predictions.learn_quality_rules(spark, data_dir), expected)


def test_city_prediction_accuracy_is_comparable_to_phone_prefix_baseline(
    spark, data_dir
):
    records = read_deduplicated_records(data_dir, "customers")
    training = [row for row in records if row["loaded_at"] < OCTOBER and row["city"]]
    held_out = [
        row for row in records if not (row["loaded_at"] < OCTOBER and row["city"])
    ]
    city_counts = Counter(row["city"] for row in training)
    counts_by_prefix = defaultdict(Counter)
    for row in training:
        if row["phone"] is not None:
            counts_by_prefix[row["phone"][:3]][row["city"]] += 1

    def predict_baseline(phone: str | None) -> str:
        counts = (
            city_counts
            if phone is None
            else counts_by_prefix.get(phone[:3], city_counts)
        )
        return min(counts, key=lambda city: (-counts[city], city))

    predicted = predictions.predict_customer_city(spark, data_dir).collect()
    assert_rows_equal(
        (row[:2] for row in predicted),
        ((row["rec_seq"], row["city"]) for row in held_out),
    )
    assert {row.predicted_city for row in predicted} <= set(city_counts)
    labeled = [row for row in held_out if row["city"]]
    n_baseline_correct = sum(
        predict_baseline(row["phone"]) == row["city"] for row in labeled
    )
    assert sum(
        row.city == row.predicted_city for row in predicted
    ) >= n_baseline_correct - 0.05 * len(labeled)


def test_predicts_known_labels_for_held_out_legacy_fields(spark, data_dir):
    predicted = predictions.recognize_legacy_fields(spark, data_dir).collect()
    labels, held_out = defaultdict(set), []
    for table in KEYS:
        for file in read_dbf_files(data_dir, table):
            records = (
                fields for _, fields in brute_force.iter_active_records(file["content"])
            )
            cells = (cell for fields in records for cell in fields.items())
            non_empty_counts = Counter(
                name
                for name, (_, _, raw) in cells
                if name and brute_force.clean_ascii_text(raw)
            )
            for name in (name for name, n in non_empty_counts.items() if n >= 20):
                if (
                    file["uploaded_at"] < datetime(2024, 7, 1)
                    and name.lower() in DATA_COLUMNS[table]
                ):
                    labels[table].add(name)
                else:
                    held_out.append((file["file_id"], name, table))
    assert_rows_equal((row[:3] for row in predicted), held_out)
    assert all(
        row.predicted_name in (labels[row.table_name] or {None}) for row in predicted
    )


def test_third_normal_form_preserves_all_columns(spark, data_dir):
    design_rows = normal_forms.design_third_normal_form(spark, data_dir).collect()
    assert {row.column_name for row in design_rows} == {
        "rec_seq",
        "site_id",
        "loaded_at",
        *DATA_COLUMNS["shipments"],
    }
    assert {row.refers_to for row in design_rows} <= {
        None,
        *(row.table_name for row in design_rows),
    }
    n_records = len(read_deduplicated_records(data_dir, "shipments"))
    assert {row.n_rows for row in design_rows if row.table_name == "shipments"} == {
        n_records
    }


def test_flagged_outlier_amounts_pass_range_rule(spark, data_dir):
    amounts = {
        row["rec_seq"]: row["amount"]
        for row in read_deduplicated_records(data_dir, "orders")
    }
    flagged = predictions.flag_unusual_amounts(spark, data_dir).collect()
    assert len({row.rec_seq for row in flagged}) == len(flagged)
    assert all(row.amount == amounts[row.rec_seq] >= 1 for row in flagged)


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    columns = read_staging_columns(data_dir, "string", "date")
    actual = estimates.approx_column_redundancy(spark, data_dir).collect()
    assert_rows_equal(
        (row[:3] for row in actual),
        ((*column_key, len(values)) for column_key, values in columns.items()),
    )
    for row in actual:
        n_distinct = len(set(columns[row[:2]]) - {None})
        assert abs(row.est_distinct - n_distinct) <= 0.04 * n_distinct
        assert row.redundant == (1 < row.est_distinct < row.n_rows / 10)


def test_approx_frequent_values_are_within_error_bounds(spark, data_dir):
    actual = {
        row[:3]: row
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    for column_key, values in read_staging_columns(
        data_dir, "string", "bigint"
    ).items():
        for value, n in Counter(
            str(value) for value in values if value is not None
        ).items():
            row = actual.pop((*column_key, value), None)
            if row is None:
                assert n < 0.01 * len(values)
            else:
                assert row.n_rows == len(values) and n >= 0.005 * len(values) >= abs(
                    row.est_count - n
                )
    assert not actual


def test_approx_range_bounds_are_within_rank_tolerance(spark, data_dir):
    columns = read_staging_columns(data_dir, "decimal", "bigint")
    actual = estimates.approx_range_bounds(spark, data_dir).collect()
    assert len(actual) == 25
    for row in actual:
        values = [
            value
            for value in columns[tuple(row.column_name.split("."))]
            if value is not None
        ]
        assert row.n_values == len(values) and row.bound in (values or [None])
        assert (
            sum(value < row.bound for value in values)
            <= (row.per_mille + 0.5) / 1000 * len(values) + 1
        )
        assert (
            sum(value <= row.bound for value in values)
            >= (row.per_mille - 0.5) / 1000 * len(values) - 1
        )


def test_approx_key_overlap_is_within_error_bounds(spark, data_dir):
    actual = estimates.approx_key_overlap(spark, data_dir).collect()
    assert sorted(row.table_name for row in actual) == sorted(KEYS)
    for table, *estimated_counts in actual:
        staged_keys = {
            row[KEYS[table]] for row in read_table_rows(data_dir, f"stg_{table}")
        } - {None}
        records = (
            record
            for file in read_dbf_files(data_dir, table)
            for record in brute_force.iter_active_records(file["content"])
        )
        incoming_keys = {
            parse_int_field(fields, KEYS[table]) for _, fields in records
        } - {None}
        for estimate, keys in zip(
            estimated_counts, (staged_keys, incoming_keys, staged_keys | incoming_keys)
        ):
            assert abs(estimate - len(keys)) <= 0.04 * len(keys)
        assert abs(
            estimated_counts[3] - len(staged_keys & incoming_keys)
        ) <= 0.04 * len(staged_keys | incoming_keys)


def test_sampled_violation_rates_are_deterministic_and_within_error_bounds(
    spark, data_dir
):
    actual = estimates.sampled_violation_rates(spark, data_dir).collect()
    assert len(actual) == 5
    assert_rows_equal(estimates.sampled_violation_rates(spark, data_dir), actual)
    violations = {
        row[:3] for row in run_sql(data_dir, sql.statement("rule_violation_rows"))[1]
    }
    for table, name, n_sampled, n_violations, rate in actual:
        rows = read_table_rows(data_dir, f"stg_{table}")
        assert abs(n_sampled - len(rows) / 10) <= 5 + 1.5 * math.sqrt(len(rows))
        assert rate == (n_violations / n_sampled if n_sampled else None)
        if n_sampled:
            true_rate = sum(
                (table, row["rec_seq"], name) in violations for row in rows
            ) / len(rows)
            assert (
                abs(rate - true_rate)
                <= 5 * math.sqrt(true_rate * (1 - true_rate) / n_sampled)
                + 5 / n_sampled
            )


def test_all_values_fit_declared_column_types(spark, data_dir):
    for table, _, statement in legacy_files.staging_table_definitions(
        spark, data_dir
    ).collect():
        types = {
            name.lower(): spec
            for name, *spec in re.findall(
                r"  `(.*)` (\w+)(?:\((\d+),?(\d*)\))?", statement
            )
        }
        records = (
            record
            for file in read_dbf_files(data_dir, table)
            for record in brute_force.iter_active_records(file["content"])
        )
        for name, field in {
            cell for _, fields in records for cell in fields.items() if cell[0]
        }:
            (sql_type, size, scale), value = types[name.lower()], brute_force.value(
                *field
            )
            if value is None or sql_type == "TEXT":
                continue
            if field[0] == "N":
                limit = {
                    "INT": 2**31,
                    "BIGINT": 2**63,
                    "DECIMAL": 10 ** int(size or 0),
                }[sql_type]
                scaled = value * 10 ** int(scale or 0)
                assert scaled.denominator == 1 and abs(scaled) < limit
            else:
                assert sql_type == {"D": "DATE", "L": "BOOLEAN"}.get(
                    field[0], "VARCHAR"
                )
                assert sql_type != "VARCHAR" or len(value) <= int(size)


def test_staging_ddl_accepts_all_exported_inserts(spark, data_dir):
    definitions = legacy_files.staging_table_definitions(spark, data_dir).collect()
    _, inserts = run_sql(data_dir, sql.statement("export_sql_script"))
    with closing(sqlite3.connect(":memory:")) as connection:
        for statement in [row.statement for row in definitions] + [
            statement for *_, statement in inserts
        ]:
            connection.execute(statement)
        assert connection.total_changes == sum(n_rows for *_, n_rows, _ in inserts)
