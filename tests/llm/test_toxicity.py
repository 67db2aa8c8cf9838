from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rehouse.llm import toxicity
from rehouse.llm.queries import toxicity_scores
from rehouse.llm.toxicity import (
    sample_labelled_docs,
    score_toxicity,
    train_toxicity_model,
)
from rehouse.llm.words import hash_subwords
from rehouse.operators.frames import literal_frame
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

# The abusive texts are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "dunderpate"]
SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            f"{generate_text(n, 40)} {rng.choice(INSULTS) * (n % 4 == 0)}",
            int(n % 4 == 0),
        )
        for n in range(300)
    ]
    edge_cases = [(None, 0), ("", 1), ("unlabelled", None), rows[0]]
    return train_toxicity_model(
        with_conflicting_columns(
            literal_frame(spark, rows + edge_cases, SCHEMA), "features"
        )
    )


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    toxic_texts = [
        "You BLOCKHEAD!",
        "such nincompoopery",
        f"{generate_text('long', 150_000, 'xyzq')} dunderpate",
        "You BLOCKHEAD!",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text("clean", 100), *toxic_texts]
    actual = collect_sorted(
        score_toxicity(
            with_conflicting_columns(documents(spark, texts), "Score", "toxic"), model
        )
    )
    assert [row.predicted for row in actual] == [
        int(text in toxic_texts) for text in texts
    ]
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert (
        actual[0].score == actual[1].score
        and actual[-1][1:] == actual[-4][1:]
        and actual[0].toxic == "toxic"
    )


@pytest.mark.parametrize(
    "rows, predicted",
    [([], 0), ([("kind words", 0)] * 5, 0), ([("blockhead", 1)] * 5, 1)],
)
def test_training_without_both_classes(spark, rows, predicted):
    degenerate_model = train_toxicity_model(literal_frame(spark, rows, SCHEMA))
    assert {
        row.predicted
        for row in score_toxicity(
            documents(spark, ["any", None]), degenerate_model
        ).collect()
    } == {predicted}
    assert score_toxicity(documents(spark, []), degenerate_model).count() == 0


def test_sampling_respects_max_examples_and_skips_null_labels(spark):
    docs = documents(spark, ["a", "b", "c", "d", "e"], [0, 1, 2, 3, 0])
    labels = literal_frame(
        spark,
        [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (2, 0)],
        "doc_id bigint, toxic int",
    )
    assert_rows_equal(sample_labelled_docs(docs, labels), [("a", 1), ("c", 0)])
    assert sample_labelled_docs(docs, labels, max_examples=1).count() == 1


def test_sampling_deduplicates_texts(spark):
    docs = documents(spark, ["copy"] * 98 + ["a", "b"])
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id = 7) AS toxic")
    assert_rows_equal(
        sample_labelled_docs(docs, labels, max_examples=3),
        [("copy", 1), ("a", 0), ("b", 0)],
    )


def test_training_deduplicates_texts(spark):
    rows = [
        (f"{generate_text(n, 10)} {INSULTS[0] * (n % 2)}", n % 2) for n in range(40)
    ]
    baseline, with_duplicates = (
        train_toxicity_model(literal_frame(spark, rows + [rows[1]] * n, SCHEMA))
        for n in (0, 50)
    )
    assert (
        baseline.weights.any()
        and np.array_equal(baseline.weights, with_duplicates.weights)
        and baseline.bias == with_duplicates.bias
    )


def test_training_converges_to_optimum_over_all_ngrams(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_GROWTH", 600)
    insults = ["".join(words((n, "insult"), 3)) for n in range(60)]
    texts = [
        f"{generate_text(n, 10)} {insults[n // 2 % 60] * (n % 2)}" for n in range(1_200)
    ]
    labels = [n % 2 for n in range(1_200)]
    model = train_toxicity_model(literal_frame(spark, zip(texts, labels), SCHEMA))
    buckets_per_text = [
        np.unique(
            hash_subwords(
                pa.array([text]), toxicity.NGRAM_SIZES, toxicity.HASH_BITS
            ).buckets
        )
        for text in texts
    ]
    assert (
        np.array_equal(model.buckets, np.unique(np.concatenate(buckets_per_text)))
        and np.count_nonzero(model.weights) > 1_500
    )

    gradient = toxicity.L2_PENALTY * model.weights
    for buckets, error in zip(
        buckets_per_text, model.predict(pa.array(texts))[0] - labels
    ):
        indices = np.searchsorted(model.buckets, buckets)
        gradient[indices] += error * model.ratios[indices]
    assert np.abs(gradient).max() < toxicity.L1_PENALTY + 0.01
    assert (
        np.abs(gradient + toxicity.L1_PENALTY * np.sign(model.weights))[
            model.weights != 0
        ].max()
        < 0.01
    )


def test_held_out_recall_when_toxic_duplicates_are_a_third_of_training_rows(spark):
    rows = [
        (f"{generate_text(n, 40)} {INSULTS[n % 3] * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(500)
    ]
    original = f"{generate_text('original', 400)} ninnyhammer"
    near_duplicates = [
        (f"{original} {generate_text((n, 'edit'), 3 * (n % 2))}", 1) for n in range(200)
    ]
    model = train_toxicity_model(
        literal_frame(spark, rows[:400] + near_duplicates, SCHEMA)
    )
    held_out = score_toxicity(literal_frame(spark, rows[400:], SCHEMA), model)
    assert_rows_equal(
        held_out.groupBy("toxic", "predicted").count(), [(1, 1, 25), (0, 0, 75)]
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(larger_sample_dir, "labels")
    }
    held_out = [
        row
        for row in toxicity_scores(spark, larger_sample_dir).collect()
        if row.held_out
    ]
    toxic_rows, clean_rows = (
        [row for row in held_out if labels.get(row.doc_id) == label] for label in (1, 0)
    )
    assert sum(row.predicted for row in toxic_rows) >= 0.5 * len(toxic_rows)
    assert sum(row.predicted for row in clean_rows) <= 0.03 * len(clean_rows)


def test_partition_sums_allocate_only_observed_buckets():
    last_bucket = (1 << toxicity.HASH_BITS) - 1
    schema = pa.schema({"buckets": pa.list_(pa.int32()), "toxic": pa.int32()})
    batches = [
        pa.record_batch([bucket_lists, [1, 0]], schema=schema)
        for bucket_lists in ([[7, last_bucket], []], [[3, 7], [7]])
    ]
    tracemalloc.start()
    try:
        sums = toxicity._sum_partition(
            iter(batches), lambda _, labels: (labels, 1 - labels), ["toxic", "clean"]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums.to_pydict() == {
        "bucket": [3, 7, last_bucket],
        "toxic": [1, 2, 1],
        "clean": [0, 1, 0],
    }
    assert peak_bytes < 1 << 20
