"""Predefined corpus jobs. Each applies one operator to a full input table and reports per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.llm.decontamination import mark_contamination
from rehouse.llm.html_extraction import (
    extract_main_text,
    build_labelled_blocks,
    train_block_tree,
)
from rehouse.llm.language_id import identify_languages, train_language_model
from rehouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from rehouse.llm.repeated_spans import remove_repeated_spans
from rehouse.llm.secret_samples import generate_labelled_samples
from rehouse.llm.secret_scan import KINDS, find_secrets, train_randomness_model
from rehouse.llm.sentence_pieces import encode_and_verify, load_piece_model
from rehouse.llm.top_k import quantize, top_inner_products
from rehouse.llm.toxicity import (
    sample_labelled_docs,
    score_toxicity,
    train_toxicity_model,
)
from rehouse.sources.tables import read_table

HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 = 0"
EMBEDDING_SCALE = 1024
QUERY_SPACING = 100
N_NEIGHBOURS = 10


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the regex-matched spans, and all spans."""
    model = train_randomness_model(generate_labelled_samples(spark))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), model, with_names=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS[:-1]
        ),
        F.sha2(format_spans(filter_by_kind(*KINDS[:-1])), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in repeated 200-byte substrings, and a digest of the rest."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding, by inner product after quantization."""
    vector = quantize(F.col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SPACING == 0), vectors, N_NEIGHBOURS
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", f"{HOLDOUT_CONDITION} AS held_out"
    )
    return identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    ).drop("text", "lang")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and report whether its token ids decode to the original text."""
    encoded = encode_and_verify(
        read_table(spark, data_dir, "documents"), load_piece_model()
    )
    n_tokens = "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens"
    return encoded.selectExpr("doc_id", "token_ids", n_tokens, "round_trip")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and longest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(
        sample_labelled_docs(docs, labels.where(f"NOT ({HOLDOUT_CONDITION})"))
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_tree(build_labelled_blocks(spark)),
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
