"""All keys and passwords in this module are synthetic test data."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from rehouse.llm.queries import secret_report
from rehouse.llm.secret_samples import generate_labelled_samples
from rehouse.llm.secret_scan import find_secrets, redact_secrets, train_randomness_model
from rehouse.operators.frames import literal_frame
from tests.helpers import final_plan, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    find_pattern_spans,
    sha256,
    with_conflicting_columns,
)

KEY = "q7Zk2LxP9vTb4RmW8nYc3HdJ6sGf"
HEX = "0123456789abcdef"
NON_SECRET_TEXT = """
AbstractSingletonProxyFactoryBean getElementsByClassName internationalization_support MAXIMUM_RETRY_ATTEMPTS_ALLOWED
usr/local/share/applications Donaudampfschifffahrtsgesellschaft anticonstitutionnellement how-to-bake-bread-in-2019
XMLHttpRequestEventTarget test_utf8_decoding_of_surrogates Access-Control-Allow-Origin electroencefalografista
------------------------------ ______________________________ IllegalMonitorStateException libboost_filesystem-mt-x64
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(generate_labelled_samples(spark))


def test_patterns_match_python_reference_on_edge_case_long_and_duplicate_texts(
    spark, model
):
    rng = random.Random(1)
    parts = [
        "Token",
        "api_key",
        "PASSWD",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEFGH1234567",
        HEX,
        "secret",
        "😀",
        " ",
        "\n",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=30)) for _ in range(200)]
    texts += [
        'token=secret: "abcdefghijklmnop"',
        "to\u212aen=abcdefghijklmnop",
        f"é {HEX} " * 30_000,
        HEX,
        HEX,
    ]
    actual = collect_sorted(
        find_secrets(
            with_conflicting_columns(documents(spark, texts), "SECRETS", "start"), model
        )
    )
    assert [
        [tuple(span) for span in row.secrets if span.kind != "random"] for row in actual
    ] == [find_pattern_spans(text) for text in texts]
    assert (actual[0].start, actual[0]["a.b"], len(actual[0])) == ("start", "a.b", 5)


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        HEX.upper(),
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    actual = collect_sorted(
        find_secrets(
            documents(spark, [f"use {token} here" for token in keys + NON_SECRET_TEXT]),
            model,
        )
    )
    detected = [
        ("random", 4, 4 + len(key)) in map(tuple, row.secrets)
        for key, row in zip(keys, actual)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert [row.text for row in actual[len(keys) :] if row.secrets] == []


def test_redaction_masks_overlapping_spans_once(spark, model):
    texts = [
        f'😀 token = "{HEX}{HEX}"\ufeff and {KEY}\ufeff.',
        f"{KEY} {HEX}",
        "nothing to hide",
        "",
        None,
    ]
    redacted_df = find_secrets(documents(spark, texts), model).withColumn(
        "text", redact_secrets(F.col("text"), F.col("secrets"))
    )
    expected = [
        '😀 token = "[SECRET]"\ufeff and [SECRET]\ufeff.',
        "[SECRET] [SECRET]",
        *texts[2:],
    ]
    assert [row.text for row in collect_sorted(redacted_df)] == expected


def test_empty_tables_and_null_samples(spark, model):
    assert find_secrets(documents(spark, []), model).count() == 0
    null_samples_df = literal_frame(
        spark, [(None, True), ("abc", None)], "sample string, is_random boolean"
    )
    assert set(train_randomness_model(null_samples_df).log_ratios) == {0.0}


def test_report_is_exact_without_python_udfs_or_shuffles(spark, sample_dir):
    report = secret_report(spark, sample_dir)
    assert not any(
        node in final_plan(report) for node in ("Python", "Arrow", "Exchange")
    )
    for row, doc in zip(
        collect_sorted(report), read_table_rows(sample_dir, "documents"), strict=True
    ):
        spans = [
            ":".join(map(str, span))
            for span in find_pattern_spans(doc["text"], with_names=True)
        ]
        assert row.base_sha256 == sha256(",".join(spans))
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    texts = [f'😀 Token = "{HEX}"', "password: tooshort", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[1:5] for row in collect_sorted(secret_report(spark, str(tmp_path)))
    ] == [
        (1, 0, 1, sha256("assign:2:27,hex:11:27")),
        *[(0, 0, 0, sha256(""))] * 2,
    ]
