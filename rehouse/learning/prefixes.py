"""Predict a label from a string prefix, such as a city from a phone number's dialling code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import most_frequent
from rehouse.operators.joins import lookup_join
from rehouse.storage.scratch import materialize

DIALLING_CODE_LENGTHS = (3, 4, 5)

# Pseudocount added to the confidence denominator to penalize rare prefixes.
SMOOTHING_COUNT = 2


def fit(
    train_df: DataFrame,
    text_col: str,
    label_col: str,
    prefix_lengths: Sequence[int] = DIALLING_CODE_LENGTHS,
) -> DataFrame:
    """Compute the most frequent label and its ``confidence`` for each ``length`` and ``prefix``.

    Length 0 holds the most frequent label overall. The model can be as large as the data, so it stays a DataFrame.
    """
    stack_args = ", ".join(
        [
            "0, ''",
            *(f"{length}, left({text_col}, {length})" for length in prefix_lengths),
        ]
    )
    label_counts_df = (
        train_df.selectExpr(
            f"{label_col} AS label",
            f"stack({len(prefix_lengths) + 1}, {stack_args}) AS (length, prefix)",
        )
        .dropna()
        .groupBy("length", "prefix", "label")
        .agg(F.count("*").alias("n"))
    )
    return materialize(
        label_counts_df.groupBy("length", "prefix").agg(
            most_frequent(F.col("label"), F.col("n")).alias("label"),
            F.expr(f"max(n) / (sum(n) + {SMOOTHING_COUNT}) AS confidence"),
        )
    )


def predict(
    df: DataFrame,
    model_df: DataFrame,
    text_col: str,
    prefix_lengths: Sequence[int] = DIALLING_CODE_LENGTHS,
) -> DataFrame:
    """Add ``prediction``: the label of the highest-confidence matching prefix, falling back to the most frequent label."""
    joined_df = df
    for length in prefix_lengths:
        prefix = F.left(text_col, F.lit(length))
        candidates_df = model_df.where(F.col("length") == length).selectExpr(
            "prefix AS _prefix", f"struct(confidence, -length, label) AS _guess{length}"
        )
        keyed_input_df = df.withColumn("_prefix", prefix)
        joined_df = lookup_join(
            joined_df.withColumn("_prefix", prefix),
            candidates_df,
            "_prefix",
            like=keyed_input_df,
        )
    best_label = F.array_max(
        F.array(*(f"_guess{length}" for length in prefix_lengths))
    )["label"]
    default_label = model_df.where("length = 0").select("label").scalar()
    return joined_df.select(
        *df.columns, F.coalesce(best_label, default_label).alias("prediction")
    )
