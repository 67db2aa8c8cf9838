"""Normalization scoring: rate how much a table needs normalization, from 0 (not at all) to 100."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions.dbf_values import RAW_FIELD_SQL, value_text
from rehouse.functions.sql_text import let, quoted
from rehouse.operators.frames import (
    unpivot_columns,
    columns_of_type,
    literal_frame,
    repartition_for_compute,
)
from rehouse.operators.sketches import approx_distinct_sql
from rehouse.session import map_concurrently
from rehouse.sources.dbf import DbfFiles

# Scoring thresholds and the penalty for exceeding each.
ROWS_PER_REDUNDANT_VALUE = 10
REDUNDANT_COLUMN_PENALTY = 10
SPARSE_THRESHOLD_PERCENT = 30
SPARSE_TABLE_PENALTY = 30
WIDE_TABLE_THRESHOLD = 15
WIDE_TABLE_PENALTY = 20
MAX_SCORE = 100
HIGH_SCORE_THRESHOLD = 50
HEAD_ROWS = 500

# Recommendations reported with a score.
REDUNDANT_NOTE = "High Redundancy in: %s. Suggest extracting to master tables."
SPARSE_NOTE = "Sparse Data (%d%% Empty). Potential 1NF violation."
WIDE_NOTE = "Table is too wide (%d columns). Consider vertical partitioning."
HEALTHY_NOTE = "Structure looks good."
EMPTY_NOTE = "Table is empty."

# Approximate distinct counts are trusted beyond this relative distance from the threshold (over 20 standard errors).
ESTIMATE_MARGIN = 0.25


@dataclass(frozen=True)
class TableStats:
    """Table statistics used to compute the normalization score."""

    n_rows: int
    n_columns: int
    n_null: int
    redundant: list[str]


def is_redundant(n_distinct: Column, n_rows: Column) -> Column:
    return (n_distinct > 1) & (n_distinct * ROWS_PER_REDUNDANT_VALUE < n_rows)


def badge(score: Column) -> Column:
    return F.when(score > HIGH_SCORE_THRESHOLD, "Needs Normalization").when(
        score <= HIGH_SCORE_THRESHOLD, "Good Structure"
    )


def measure(rows: DataFrame) -> TableStats:
    """Compute statistics over a full table.

    Only string columns, date columns and boolean columns containing nulls can be redundant. Distinct counts are
    estimated in a single scan without shuffling rows; only those near the threshold are then counted exactly.
    """
    candidate_cols = columns_of_type(rows, "string", "date", "boolean")
    n_rows, non_null_counts, *estimates = rows.selectExpr(
        "count(*)",
        f"array({', '.join(f'count({quoted(name)})' for name in rows.columns)})",
        *(
            f"IF(min({col_sql}) < max({col_sql}), {approx_distinct_sql(col_sql)}, NULL)"
            for col_sql in map(quoted, candidate_cols)
        ),
    ).first()
    non_null_cols = {
        name for name, n in zip(rows.columns, non_null_counts) if n == n_rows
    }
    non_null_bool_cols = non_null_cols.intersection(columns_of_type(rows, "boolean"))
    n_distinct = {
        name: n
        for name, n in zip(candidate_cols, estimates)
        if n is not None and name not in non_null_bool_cols
    }

    threshold = n_rows / ROWS_PER_REDUNDANT_VALUE
    borderline_cols = [
        name
        for name, n in n_distinct.items()
        if abs(n - threshold) <= ESTIMATE_MARGIN * threshold + 1
    ]
    if borderline_cols:
        n_distinct.update(
            unpivot_columns(rows, borderline_cols)
            .groupBy("column_name")
            .agg(F.count_distinct("value"))
            .collect()
        )
    redundant_cols = [
        name for name, n in n_distinct.items() if n * ROWS_PER_REDUNDANT_VALUE < n_rows
    ]
    return TableStats(
        n_rows,
        len(non_null_counts),
        n_rows * len(non_null_counts) - sum(non_null_counts),
        redundant_cols,
    )


def score_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Score each table using all of its rows."""
    table_stats = map_concurrently(spark, measure, tables.values())
    schema = "table_name string, n_rows bigint, n_columns int, n_null bigint, redundant array<string>"
    return with_score(
        literal_frame(
            spark,
            [(name, *astuple(stats)) for name, stats in zip(tables, table_stats)],
            schema,
        )
    )


def score_files(files: DbfFiles, head_rows: int = HEAD_ROWS) -> DataFrame:
    """Score each file that has non-deleted records, using its first ``head_rows`` records."""
    # Numeric columns are never redundant, so only whether a value is null matters.
    text_sql = value_text("entry", "field.type_letter", "field.decimals")
    value_sql = (
        f"IF(field.type_letter = 'N', IF(entry RLIKE '[!-~]', '', NULL), {text_sql})"
    )
    non_null_sql = f"array_compact(transform(transform(records, record -> {RAW_FIELD_SQL}), entry -> {value_sql}))"
    counts_sql = "size(records) - size(filled) AS n_null, size(array_distinct(filled)) AS n_distinct"
    profile_sql = let(
        "filled",
        non_null_sql,
        f"struct(field.field_name AS name, field.type_letter AS letter, {counts_sql})",
    )
    heads_df = repartition_for_compute(
        files.heads(head_rows, "file_id", "table_name", "columns"), "file_id"
    )
    profiled_df = heads_df.selectExpr(
        "*",
        "size(records) AS n_rows",
        f"transform(columns, field -> {profile_sql}) AS profiles",
    )

    def is_redundant_column(profile: Column) -> Column:
        return is_redundant(profile["n_distinct"], F.col("n_rows")) & (
            (profile["letter"] != "L") | (profile["n_null"] > 0)
        )

    stats_df = profiled_df.select(
        "file_id",
        "table_name",
        F.col("n_rows").cast("bigint"),
        F.size("columns").cast("bigint").alias("n_columns"),
        F.expr(
            "aggregate(profiles, 0L, (total, found) -> total + found.n_null) AS n_null"
        ),
        F.filter("profiles", is_redundant_column)["name"].alias("redundant"),
    )
    return with_score(stats_df)


def with_score(stats_df: DataFrame) -> DataFrame:
    """Add ``null_ratio``, ``score``, ``details``, ``label`` and ``severity`` to rows of :class:`TableStats` fields."""
    n_cells = "greatest(n_rows * n_columns, 1)"
    is_sparse = f"n_null * 100 > {SPARSE_THRESHOLD_PERCENT} * {n_cells}"
    is_wide = f"n_rows > 0 AND n_columns > {WIDE_TABLE_THRESHOLD}"
    score_sql = f"""least({MAX_SCORE}, size(redundant) * {REDUNDANT_COLUMN_PENALTY}
        + IF({is_sparse}, {SPARSE_TABLE_PENALTY}, 0) + IF({is_wide}, {WIDE_TABLE_PENALTY}, 0))"""
    notes_sql = f"""concat_ws(' ',
        IF(n_rows = 0, '{EMPTY_NOTE}', NULL),
        IF(size(redundant) > 0, format_string('{REDUNDANT_NOTE}', array_join(redundant, ', ')), NULL),
        IF({is_sparse}, format_string('{SPARSE_NOTE}', n_null * 100 div {n_cells}), NULL),
        IF({is_wide}, format_string('{WIDE_NOTE}', n_columns), NULL))"""
    scored_df = stats_df.selectExpr(
        "*",
        f"n_null / {n_cells} AS null_ratio",
        f"{score_sql} AS score",
        f"{notes_sql} AS notes",
    )
    return scored_df.selectExpr(
        "* EXCEPT (notes)",
        f"concat('NDS Score: ', score, '/{MAX_SCORE}. ', IF(notes = '', '{HEALTHY_NOTE}', notes)) AS details",
        f"IF(score > {HIGH_SCORE_THRESHOLD}, 'High', 'Low') AS severity",
    ).withColumn("label", badge(F.col("score")))
