"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2016).

The model is trained with stochastic gradient descent on a bounded sample of passages. A fifth of the sampled documents
is held out to calibrate the softmax temperature and the two rejection thresholds.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.llm.arrays import offsets_to_run_ids, expand_ranges, sorted_unique
from rehouse.llm.frames import with_arrow_columns, uniform, sanitize_utf8
from rehouse.llm.words import hash_subwords

UNDETERMINED = "und"
LETTER = r"\p{L}"
SUBWORD_SIZES = (2, 3, 4)
HASH_BITS = 20
DIMENSIONS = 16

MAX_PASSAGES = 12_000
PASSAGES_PER_DOCUMENT = 32
SHORTEST_PASSAGE, LONGEST_PASSAGE = 32, 512
EPOCHS, MIN_STEPS, LEARNING_RATE = 3, 4_000, 1.0

CALIBRATION_FRACTION = 0.2
TEMPERATURES = np.geomspace(0.25, 8, 31)
TARGET_PRECISION = 0.95
# Below this calibrated probability, a prediction is more likely wrong than right.
MIN_SCORE = 0.5
# Reject a text whose subword vocabulary coverage is below this fraction of the calibration set's 1st percentile.
FAMILIARITY_MARGIN = 0.5


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one embedding per hash bucket seen in training. Unseen buckets embed as zero."""

    languages: list[str]
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = MIN_SCORE
    min_familiarity: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and vocabulary coverage (the fraction of its subwords seen in training).

        The output layer is linear, so it is applied before averaging, and each distinct word is summed only once.
        """
        hashed = hash_subwords(texts, SUBWORD_SIZES, HASH_BITS)
        rows = np.zeros(1 << HASH_BITS, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        rows, words, doc_idx = (
            rows[hashed.buckets],
            hashed.words.astype(np.intp),
            offsets_to_run_ids(hashed.text_offsets),
        )

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                doc_idx,
                np.add.reduceat(values.take(rows), hashed.word_offsets[:-1])[words],
                len(texts),
            )

        is_seen = np.ones((len(self.buckets), 1), np.float32)
        columns = np.pad(
            np.hstack((self.embeddings @ self.weights, is_seen)), ((1, 0), (0, 0))
        ).T.copy()
        counts = np.bincount(doc_idx, np.diff(hashed.word_offsets)[words], len(texts))
        means = (
            np.column_stack([sum_by_text(column) for column in columns])
            / np.maximum(counts, 1)[:, None]
        )
        return means[:, :-1], means[:, -1]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, its probability and a rejection flag for each text."""
        has_letter = (
            pc.match_substring_regex(texts, LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), ~has_letter
        logits, coverage = self.evidence(texts)
        scores = np.where(
            has_letter, _softmax(logits / self.temperature).max(axis=1), 0.0
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[logits.argmax(axis=1)],
            UNDETERMINED,
        )
        return (
            predictions,
            scores,
            ~has_letter | (scores < self.min_score) | (coverage < self.min_familiarity),
        )


def train_language_model(
    labelled_df: DataFrame,
    max_passages: int = MAX_PASSAGES,
    target_precision: float = TARGET_PRECISION,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows with a null in either column, or with no letters, are ignored.

    Samples about ``max_passages`` passages, balanced across languages, from random positions in the texts. The score
    threshold is the lowest at which the accepted calibration passages reach ``target_precision``, with a floor of 0.5.
    """
    passages = _sample_passages(labelled_df, max_passages)
    held_out = passages["draw"].to_numpy() < CALIBRATION_FRACTION
    languages, labels = np.unique(passages["lang"].to_numpy(), return_inverse=True)
    held_out &= np.isin(labels, labels[~held_out])
    texts = passages["passage"].combine_chunks()
    model = _train_sgd(texts.filter(~held_out), labels[~held_out], list(languages))
    return (
        _calibrate(model, texts.filter(held_out), labels[held_out], target_precision)
        if held_out.any()
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, computed from the full ``text``.

    A text is rejected if its score or vocabulary coverage is too low, as with a script not seen in training. It still
    gets the most likely language, with ties broken alphabetically. Null texts and texts with no letters are labelled
    ``und`` with score 0 and rejected. A model trained on no data labels every text ``und`` but rejects only null texts
    and texts with no letters. Duplicate rows get the same result.
    """
    return with_arrow_columns(
        docs,
        sanitize_utf8("text"),
        model.predict,
        "lang_pred string, score double, rejected boolean",
    )


def _sample_passages(labelled_df: DataFrame, max_passages: int) -> pa.Table:
    docs = labelled_df.select(F.col("lang").cast("string").alias("lang"), "text").where(
        "lang IS NOT NULL"
    )
    doc_counts = dict(docs.groupBy("lang").count().collect())
    rates = [
        min(max_passages / len(doc_counts) / count, PASSAGES_PER_DOCUMENT)
        for count in doc_counts.values()
    ]
    rate_by_lang = F.map_from_arrays(
        F.lit(list(doc_counts)).cast("array<string>"),
        F.lit(rates).cast("array<double>"),
    )
    sampled = docs.withColumn(
        "n", F.floor(rate_by_lang[F.col("lang")] + uniform("text"))
    ).where("n > 0")
    sampled = sampled.select(
        "lang",
        sanitize_utf8("text").alias("text"),
        F.xxhash64("text").alias("seed"),
        "n",
    )
    sampled = sampled.withColumn("number", F.explode(F.sequence(F.lit(1), "n")))

    length = SHORTEST_PASSAGE * F.pow(
        LONGEST_PASSAGE / SHORTEST_PASSAGE, uniform("seed", "number")
    )
    start = uniform("number", "seed") * F.greatest(F.length("text") - length, F.lit(0))
    passage = F.substring("text", start.cast("int") + 1, length.cast("int")).alias(
        "passage"
    )
    passages = sampled.select("lang", passage, uniform("seed").alias("draw")).where(
        F.col("passage").rlike(LETTER)
    )
    return (
        passages.distinct()
        .toArrow()
        .sort_by([(name, "ascending") for name in passages.columns])
    )


def _train_sgd(
    texts: pa.Array, labels: np.ndarray, languages: list[str]
) -> LanguageModel:
    """Minimize cross-entropy loss one passage at a time, with a learning rate that decays linearly to zero."""
    hashed = hash_subwords(texts, SUBWORD_SIZES, HASH_BITS)
    rng = np.random.default_rng(0)
    buckets = sorted_unique(hashed.buckets)
    word_sizes = np.diff(hashed.word_offsets)
    all_rows = np.searchsorted(buckets, hashed.buckets).astype(np.int32)
    examples = []
    for words, label in zip(np.split(hashed.words, hashed.text_offsets[1:-1]), labels):
        rows, counts = np.unique(
            all_rows[expand_ranges(hashed.word_offsets[words], word_sizes[words])],
            return_counts=True,
        )
        examples.append((rows, (counts / counts.sum()).astype(np.float32), label))

    embeddings = np.zeros((len(buckets), DIMENSIONS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, len(languages))).astype(np.float32)
    n_epochs = max(EPOCHS, math.ceil(MIN_STEPS / max(len(examples), 1)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(n_epochs)])
    for example_idx, learning_rate in zip(
        order, np.linspace(LEARNING_RATE, 0, len(order), dtype=np.float32)
    ):
        rows, frequencies, label = examples[example_idx]
        subword_vectors = embeddings.take(rows, axis=0)
        hidden = frequencies @ subword_vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        embeddings[rows] = subword_vectors - np.outer(
            frequencies, learning_rate * (weights @ error)
        )
        weights -= np.outer(hidden, learning_rate * error)
    return LanguageModel(languages, buckets, embeddings, weights)


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, target_precision: float
) -> LanguageModel:
    logits, coverage = model.evidence(texts)

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-9
        ).sum()

    temperature = min(TEMPERATURES, key=log_loss)
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    precisions = np.cumsum((logits.argmax(axis=1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    n_accepted = (
        np.flatnonzero(precisions >= min(target_precision, precisions.max()))[-1] + 1
    )
    return dataclasses.replace(
        model,
        temperature=temperature,
        min_score=max(
            scores[order[n_accepted - 1]] if n_accepted < len(order) else 0, MIN_SCORE
        ),
        min_familiarity=FAMILIARITY_MARGIN * np.quantile(coverage, 0.01),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
