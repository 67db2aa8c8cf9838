"""Score toxicity with a linear model over character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

Features are binary n-gram indicators, so a few abusive words count as much in a long text as in a short one. Every
n-gram in the labelled sample is scaled by its log-count ratio and weighted by logistic regression.

The L1 penalty leaves most weights at zero, so training uses a growing active set. Spark computes the gradient for all
n-grams, and training stops only when no inactive n-gram could lower the loss, so the result is optimal over all n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    pieces,
    expand_ranges,
    sorted_unique,
)
from rehouse.llm.descent import TOLERANCE, minimize
from rehouse.llm.frames import with_arrow_columns, settle, sanitize_utf8
from rehouse.llm.words import hash_subwords

NGRAM_SIZES = (4, 5, 6, 7)
HASH_BITS = 23
MAX_EXAMPLES = 20_000
# Smoothing pseudo-count in documents per n-gram, split between the classes in proportion to their size.
PRIOR_COUNT = 8
L1_PENALTY, L2_PENALTY = 1.0, 1.0
COUNT_BATCH_BYTES = 1 << 20
# Sorting a text's n-grams takes about 100 times the text's size in memory.
TEXT_BYTES_PER_BATCH = 1 << 18
# Each pass can grow the active set by this many n-grams or double it. Affects the number of passes, not the optimum.
LEAST_GROWTH = 8_192
# Residuals are rounded to multiples of this, so their sums are exact regardless of task completion order.
ERROR_UNIT = 2.0**-30


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hash ``buckets``, with their log-count ``ratios`` and the ``weights`` of the scaled features."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, features = _extract_features(texts, self.buckets)
        scores = _sigmoid(
            np.bincount(rows, (self.ratios * self.weights)[features], len(texts))
            + self.bias
        )
        return scores, (scores >= 0.5).astype(np.int32)

    def without_zeros(self) -> ToxicityModel:
        """Drop zero-weight features, giving an equivalent model that is cheaper to send to tasks."""
        is_nonzero = self.weights != 0
        return ToxicityModel(
            self.buckets[is_nonzero],
            self.ratios[is_nonzero],
            self.weights[is_nonzero],
            self.bias,
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    Label rows containing a null are ignored. A duplicated id uses its minimum text and is toxic if any of its labels
    is. Ids with identical texts are deduplicated so that duplicates do not dominate the sample. The size limit allows
    the labels to be broadcast, which avoids shuffling the documents.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    text_hashes = docs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.xxhash64("text"))).alias("hashes")
    )
    duplicate_groups = text_hashes.join(doc_labels, "doc_id").groupBy("hashes")
    deduped = duplicate_groups.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    ).drop("hashes")
    sampled_labels = deduped.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        sampled_docs.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )


def train_toxicity_model(examples: DataFrame) -> ToxicityModel:
    """Train on a bounded set of ``text`` and ``toxic`` rows, such as the output of :func:`sample_labelled_docs`.

    Unlabelled rows are ignored, and null text is treated as empty. Identical texts are deduplicated and are toxic if
    any of their labels is. Unless both classes have n-grams, the model predicts a constant score; with no examples,
    that score is below 0.5.
    """
    text = F.coalesce(sanitize_utf8("text"), F.lit(""))
    toxic = F.col("toxic").cast("boolean").cast("int")
    texts = (
        examples.groupBy(text.alias("text"))
        .agg(F.max(toxic).alias("toxic"))
        .dropna(subset="toxic")
    )
    keyed = texts.withColumn("key", F.xxhash64("text"))
    rows = settle(
        with_arrow_columns(
            keyed,
            F.col("text"),
            _hash_ngrams,
            "buckets array<int>",
            TEXT_BYTES_PER_BATCH,
        ).drop("text")
    )

    buckets, n_toxic, n_clean = _sum_by_bucket(
        rows, lambda _, labels: (labels, 1 - labels), "toxic", "clean"
    )
    if not n_toxic.any() or not n_clean.any():
        return _refit(
            ToxicityModel(buckets[:0], np.empty(0), np.empty(0), 0.0),
            rows,
            np.empty(0, bool),
        )
    toxic_fraction = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
    ratios = np.log(
        (n_toxic / toxic_fraction + PRIOR_COUNT)
        / (n_clean / (1 - toxic_fraction) + PRIOR_COUNT)
    )

    model = ToxicityModel(buckets, ratios, np.zeros(len(buckets)), 0.0)
    is_active = np.zeros(len(buckets), bool)
    new_features = _select_features_by_gradient(
        ratios * (toxic_fraction * (n_toxic + n_clean) - n_toxic), is_active
    )
    while True:
        is_active[new_features] = True
        model = _refit(model, rows, is_active)
        new_features = _select_features_by_gradient(
            ratios * _sum_residuals(model.without_zeros(), rows), is_active
        )
        if not len(new_features):
            return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Null and empty texts get the bias-only score, like any text with no weighted n-grams. Duplicate rows score the same.
    """
    return with_arrow_columns(
        docs,
        sanitize_utf8("text"),
        model.without_zeros().predict,
        "score double, predicted int",
        TEXT_BYTES_PER_BATCH,
    )


def _extract_features(
    texts: pa.Array, buckets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature) pairs. A feature is a hash bucket, or its index in ``buckets`` if given."""
    subwords = hash_subwords(texts, NGRAM_SIZES, HASH_BITS)
    features = subwords.buckets
    offsets = subwords.word_offsets
    if buckets is not None:
        matched = np.flatnonzero(
            np.isin(features, buckets.astype(np.int32), kind="table")
        )
        features = np.searchsorted(buckets, features[matched])
        offsets = np.searchsorted(matched, offsets)
    rows, words = np.divmod(
        sorted_unique(
            offsets_to_run_ids(subwords.text_offsets) * len(offsets) + subwords.words
        ),
        len(offsets),
    )
    counts = np.diff(offsets)[words]
    pairs = sorted_unique(
        np.repeat(rows << HASH_BITS, counts)
        | features[expand_ranges(offsets[words], counts)]
    )
    return pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1


def _hash_ngrams(texts: pa.Array) -> tuple[pa.ListArray]:
    rows, buckets = _extract_features(texts)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return (
        pa.ListArray.from_arrays(offsets.astype(np.int32), buckets.astype(np.int32)),
    )


def _lookup_bucket_indices(
    bucket_lists: pa.ListArray, buckets: np.ndarray
) -> pa.ListArray:
    """Map each list's values to their indices in ``buckets``, dropping unmatched values."""
    values = bucket_lists.flatten().to_numpy()
    matched = np.flatnonzero(np.isin(values, buckets, kind="table"))
    offsets = np.searchsorted(
        matched, lengths_to_offsets(bucket_lists.value_lengths().to_numpy())
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        np.searchsorted(buckets, values[matched]).astype(np.int32),
    )


def _sum_by_bucket(
    rows: DataFrame,
    value_fn: Callable[[pa.ListArray, np.ndarray], Sequence[np.ndarray]],
    *names: str,
) -> list[np.ndarray]:
    """Return the sorted buckets, then the per-bucket sums of each named output of ``value_fn(bucket_lists, labels)``."""
    schema = ", ".join(["bucket int", *(f"{name} double" for name in names)])
    partial_sums = rows.mapInArrow(
        lambda batches: [_sum_partition(batches, value_fn, names)], schema
    )
    return [
        column.to_numpy()
        for column in partial_sums.groupBy("bucket")
        .sum(*names)
        .toArrow()
        .sort_by("bucket")
        .columns
    ]


def _sum_partition(
    batches: Iterator[pa.RecordBatch], value_fn: Callable, names: Sequence[str]
) -> pa.RecordBatch:
    """Compute one partition's partial sums, stored sparsely because it contains only a small fraction of all buckets."""
    seen = np.empty(0, np.int32)
    sums = np.empty((len(names), 0))
    for batch in batches:
        for chunk in pieces(batch, COUNT_BATCH_BYTES):
            bucket_lists = chunk["buckets"]
            buckets = bucket_lists.flatten().to_numpy()
            lengths = bucket_lists.value_lengths().to_numpy()
            prev_seen, prev_sums = seen, sums
            seen = sorted_unique(np.append(prev_seen, buckets))
            sums = np.zeros((len(names), len(seen)))
            indices = np.searchsorted(seen, buckets)
            sums[:, np.searchsorted(seen, prev_seen)] = prev_sums
            for total, values in zip(
                sums, value_fn(bucket_lists, chunk["toxic"].to_numpy().astype(float))
            ):
                np.add.at(total, indices, np.repeat(values, lengths))
    return pa.record_batch([seen, *sums], ["bucket", *names])


def _sum_residuals(model: ToxicityModel, rows: DataFrame) -> np.ndarray:
    """Sum the residuals (score minus label) of the rows containing each bucket, in bucket order."""

    def compute_residuals(
        bucket_lists: pa.ListArray, labels: np.ndarray
    ) -> tuple[np.ndarray]:
        indices = _lookup_bucket_indices(bucket_lists, model.buckets)
        terms = (model.ratios * model.weights)[indices.values.to_numpy()]
        scores = _sigmoid(
            np.bincount(
                offsets_to_run_ids(indices.offsets.to_numpy()), terms, len(bucket_lists)
            )
            + model.bias
        )
        return (np.round((scores - labels) / ERROR_UNIT) * ERROR_UNIT,)

    return _sum_by_bucket(rows, compute_residuals, "error")[1]


def _select_features_by_gradient(
    gradient: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Return the next features to activate; empty only if no inactive feature's gradient outweighs the L1 penalty."""
    eligible = np.flatnonzero(~is_active & (np.abs(gradient) > L1_PENALTY + TOLERANCE))
    return eligible[
        np.argsort(-np.abs(gradient[eligible]), kind="stable")[
            : max(LEAST_GROWTH, is_active.sum())
        ]
    ]


def _refit(
    model: ToxicityModel, rows: DataFrame, is_active: np.ndarray
) -> ToxicityModel:
    """Return the model with its bias and active weights refitted under an elastic-net penalty."""
    buckets = model.buckets[is_active]
    ratios = model.ratios[is_active]
    indexed = with_arrow_columns(
        rows,
        F.col("buckets"),
        lambda bucket_lists: (_lookup_bucket_indices(bucket_lists, buckets),),
        "features array<int>",
    )
    # Sort so that floating-point rounding does not depend on task completion order.
    table = indexed.drop("buckets").toArrow().sort_by("key")
    feature_lists = table["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().astype(np.intp)
    # Three empty pseudo-examples keep the bias finite for any label distribution.
    labels = np.append(table["toxic"].to_numpy(), [0, 0, 1])
    lengths = np.append(feature_lists.value_lengths().to_numpy(), [0, 0, 0])
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = np.full(len(labels), params[-1])
        logits[lengths > 0] += np.add.reduceat((ratios * weights)[features], starts)
        residuals = _sigmoid(logits) - labels
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + L2_PENALTY * (
            weights**2
        ).sum() / 2
        gradient = (
            ratios * np.bincount(features, np.repeat(residuals, lengths), len(ratios))
            + L2_PENALTY * weights
        )
        return loss, np.append(gradient, residuals.sum())

    weights = model.weights.copy()
    penalties = np.append(np.full(len(ratios), L1_PENALTY), 0)
    best_params = minimize(
        loss_and_gradient, np.append(weights[is_active], model.bias), penalties
    )
    weights[is_active] = best_params[:-1]
    return ToxicityModel(model.buckets, model.ratios, weights, float(best_params[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
