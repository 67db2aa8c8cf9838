"""Suggest canonical spellings for values that differ by case, padding or a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rehouse.functions.sql_text import column, upper_case
from rehouse.operators.joins import lookup_join
from rehouse.session import shuffle_partitions
from rehouse.storage.scratch import materialize


def suggest_spellings(df: DataFrame, col_name: str) -> DataFrame:
    """Suggest the most frequent fuzzy match for each ``spelling`` in a column, if the match occurs in more rows.

    Spellings match if their edit ``distance`` is at most one after trimming and uppercasing. This is equivalent to
    sharing a wildcard pattern, so keeping the top-ranked spelling per pattern avoids pairwise comparison.
    """
    spellings_df = materialize(
        df.groupBy(column(col_name).alias("spelling"))
        .agg(F.count("*").alias("n_rows"))
        .selectExpr("*", f"{upper_case('trim(spelling)')} AS folded")
        .where("folded != ''")
        .orderBy(F.desc("n_rows"), "spelling")
        .withColumn("rank", F.monotonically_increasing_id())
    )
    patterns_df = materialize(_wildcard_patterns(spellings_df))
    shared_patterns_df = (
        patterns_df.groupBy("head", "tail")
        .agg(F.expr("nullif(min(rank), max(rank)) AS best"))
        .dropna()
    )
    candidates_df = lookup_join(
        patterns_df, materialize(shared_patterns_df), ["head", "tail"], "inner"
    )
    best_matches_df = candidates_df.groupBy("rank").agg(F.min("best").alias("best"))
    matched_df = materialize(
        spellings_df.join(best_matches_df.where("best < rank"), "rank")
    )
    suggestions_df = lookup_join(
        matched_df,
        spellings_df.toDF("suggestion", "suggestion_rows", "other", "best"),
        "best",
        "inner",
    )
    return suggestions_df.selectExpr(
        "spelling",
        "n_rows",
        "suggestion",
        "suggestion_rows",
        "levenshtein(folded, other, 1) AS distance",
    ).where("suggestion_rows > n_rows AND distance >= 0")


def _wildcard_patterns(spellings_df: DataFrame) -> DataFrame:
    """Generate each string's single-wildcard patterns as a prefix hash (``head``) and a suffix hash (``tail``).

    The wildcard either replaces a character or is inserted before a character or the end marker. The hashes are
    cumulative, so the cost per string is linear in its length.
    """
    terminated_df = spellings_df.selectExpr(
        "rank", "folded || '$' AS text", "length(folded) AS size"
    )
    characters_df = terminated_df.repartition(
        shuffle_partitions(spellings_df.sparkSession), "rank"
    ).selectExpr("rank", "size", "posexplode(split(text, '')) AS (place, character)")
    spelling_window = Window.partitionBy("rank")
    forward_hash = F.xxhash64("character", "place")
    reverse_hash = F.xxhash64("character", F.col("size") - F.col("place"))
    hashed_df = characters_df.select(
        "rank",
        F.bit_xor(forward_hash)
        .over(spelling_window.orderBy("place"))
        .bitwiseXOR(forward_hash)
        .alias("head"),
        F.bit_xor(reverse_hash)
        .over(spelling_window.orderBy(F.desc("place")))
        .alias("rest"),
        reverse_hash.alias("own"),
    )
    return hashed_df.selectExpr(
        "rank", "head", "explode(array(rest, rest ^ own)) AS tail"
    ).where("tail != 0")
