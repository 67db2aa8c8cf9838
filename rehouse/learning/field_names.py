"""Match legacy fields to standard columns based only on their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rehouse.operators.joins import lookup_join
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.dbf_rows import explode_field_values

MIN_VALUE_COUNT = 20

# Variance smoothing: even a constant feature gets this standard deviation. Features range roughly from 0 to 1.
MIN_STDDEV = 0.1

# Aggregates over a field's values, using each value's text, kind and (for numbers) log magnitude.
FEATURES = {
    "numbers": "count(magnitude) / count(text)",
    "fractions": "count_if(kind = 'fraction') / count(text)",
    "dates": "count_if(kind = 'date') / count(text)",
    "letters": "count_if(kind = 'letter') / count(text)",
    "words": "count_if(kind = 'word') / count(text)",
    "phrases": "count_if(kind = 'phrase') / count(text)",
    "length": "avg(ln(length(text))) / 3",
    "variety": "least(approx_count_distinct(text, 0.07) / count(text), 1)",
    "magnitude": "coalesce(avg(magnitude), 0) / 10",
    "scatter": "least(coalesce(stddev_pop(magnitude), 0), 1)",
}

_VALUE_KIND_SQL = r"""CASE
    WHEN NOT text RLIKE r'^-?\d++\.?\d*+$'
        THEN CASE WHEN length(text) = 1 THEN 'letter' WHEN contains(text, ' ') THEN 'phrase' ELSE 'word' END
    WHEN contains(text, '.') THEN 'fraction'
    WHEN length(text) = 8 AND text RLIKE r'^(18|19|20)\d\d[01]\d[0-3]' THEN 'date'
    ELSE 'integer'
END"""


def extract_field_features(files: DbfFiles) -> DataFrame:
    """Compute ``FEATURES`` for each file's columns that are populated in at least ``MIN_VALUE_COUNT`` non-deleted records."""
    return (
        explode_field_values(
            files.records("file_id", "table_name", "uploaded_at", "columns").where(
                "NOT is_deleted"
            )
        )
        .selectExpr("*", f"{_VALUE_KIND_SQL} AS kind")
        .selectExpr(
            "*",
            "IF(kind IN ('integer', 'fraction', 'date'), log10(1 + abs(double(text))), NULL) AS magnitude",
        )
        .groupBy("file_id", "table_name", "uploaded_at", "field.field_name")
        .agg(
            *(
                F.expr(
                    f"IF(count(text) >= {MIN_VALUE_COUNT}, {agg_sql}, NULL) AS {name}"
                )
                for name, agg_sql in FEATURES.items()
            )
        )
        .dropna(subset=list(FEATURES))
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit a nearest-centroid model: feature means per table and ``label``, with within-label variances pooled per table."""
    label_stats_df = train_df.groupBy(
        "table_name", F.col("field_name").alias("label")
    ).agg(
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(F.var_pop(name).alias(f"variance_{name}") for name in FEATURES),
    )
    table_window = Window.partitionBy("table_name")
    pooled_variances = {
        f"variance_{name}": F.avg(f"variance_{name}").over(table_window) + MIN_STDDEV**2
        for name in FEATURES
    }
    return label_stats_df.withColumns(pooled_variances)


def predict(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each field's ``predicted_name``: the nearest label for its table, or null if the table has no labels."""
    distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2) / variance_{name}" for name in FEATURES
    )
    return (
        lookup_join(features_df, model_df, "table_name")
        .groupBy("file_id", "field_name", "table_name")
        .agg(F.expr(f"min(struct({distance_sql}, label)).label AS predicted_name"))
    )
