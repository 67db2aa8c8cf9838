"""Five-stage pipeline that turns raw documents into a cleaned, tokenized training corpus.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the full output of the previous
stage, which is checkpointed as Parquet under ``spark.checkpoint.dir``. Every stage accepts empty input, and extra
columns pass through unchanged regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.llm.decontamination import decontaminate
from rehouse.llm.frames import settle
from rehouse.llm.language_id import identify_languages, train_language_model
from rehouse.llm.near_duplicates import drop_near_duplicates
from rehouse.llm.secret_samples import generate_labelled_samples
from rehouse.llm.secret_scan import find_secrets, redact_secrets, train_randomness_model
from rehouse.llm.sentence_pieces import encode_and_verify, load_piece_model
from rehouse.session import build_session
from rehouse.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the corpus's own labels.

    This includes null texts and texts without letters. Documents with a null ``lang`` are classified like any other.
    """
    classified_df = identify_languages(_wrap_rows(docs), train_language_model(docs))
    return classified_df.where("NOT rejected").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster. Rows with no words or no id are all kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Documents without secrets, including null texts, are unchanged."""
    scanned_df = find_secrets(
        _wrap_rows(docs), train_randomness_model(generate_labelled_samples(spark))
    )
    redacted_df = scanned_df.withColumn(
        "text", redact_secrets(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return redacted_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``round_trip`` (whether the ids decode back to the text) and ``n_tokens``.

    A null text gets null ids and a token count of 0.
    """
    encoded_df = encode_and_verify(docs, load_piece_model()).drop("text")
    return encoded_df.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("bigint")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``text``, so that operators cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
