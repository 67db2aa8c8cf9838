"""Detect per-customer amount outliers, such as amounts with a missing decimal point.

Order amounts vary multiplicatively, so all statistics use a log10 scale. Medians keep corrupt amounts from skewing
the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.types import digits
from rehouse.operators.joins import lookup_join
from rehouse.storage.scratch import materialize

# An outlier differs from the baseline by at least this many standard deviations and by at least this factor.
MIN_Z_SCORE = 4.5
MIN_FACTOR = 8

# Only customers with at least this many amounts are used to estimate the within-customer standard deviation.
MIN_SAMPLES_FOR_STDDEV = 5
# For a normal distribution: the IQR in standard deviations, and the variance ratio of sample median to sample mean.
NORMAL_IQR = 1.349
MEDIAN_VARIANCE_FACTOR = 1.571
MIN_STDDEV = 0.05
MEDIAN_ACCURACY = 1000


def find_amount_outliers(
    df: DataFrame, customer_col: str, amount_col: str
) -> DataFrame:
    """Return the records whose positive decimal amount is an outlier, with diagnostic columns.

    ``usual_amount`` is the customer's median, shrunk towards the global median (more so with fewer orders).
    ``deviations`` is the z-score against that baseline. ``likely_cause`` is lost_decimal_point for a whole-number
    amount that would be in range with its decimal point restored, in which case ``suggested_amount`` is the corrected
    value. Otherwise it is too_high or too_low.
    """
    amount_type = dict(df.dtypes)[amount_col]
    _, scale = digits(amount_type)
    log_amounts_df = df.where(F.col(amount_col) > 0).withColumn(
        "_size", F.log10(amount_col)
    )
    quantiles = F.percentile_approx(
        "_size", [0.25, 0.5, 0.5 + 1 / MEDIAN_ACCURACY, 0.75], MEDIAN_ACCURACY
    )
    customer_stats_df = materialize(
        log_amounts_df.groupBy(customer_col)
        .agg(F.count("*").alias("_n"), quantiles.alias("_q"))
        .selectExpr(
            customer_col,
            "_n",
            "_q[1] AS _low_median",
            "_q[2] AS _high_median",
            "_q[3] - _q[0] AS _span",
        )
    )
    global_median, between_stddev, within_stddev = _estimate_population_stats(
        customer_stats_df
    )

    # Clamp the global median to the customer's two middle values, so one corrupt amount out of two does not get
    # the other flagged.
    customer_median = f"least(greatest({global_median}D, _low_median), _high_median)"
    customer_weight = f"coalesce(_n / (_n + {MEDIAN_VARIANCE_FACTOR * within_stddev**2 / between_stddev**2}D), 0)"
    return (
        lookup_join(log_amounts_df, customer_stats_df, customer_col)
        .selectExpr(
            "*",
            f"{global_median}D + {customer_weight} * coalesce({customer_median} - {global_median}D, 0) AS _usual",
            f"sqrt({within_stddev**2}D + (1 - {customer_weight}) * {between_stddev**2}D) AS _deviation",
        )
        .selectExpr(
            "*", f"greatest({MIN_Z_SCORE} * _deviation, log10({MIN_FACTOR})) AS _limit"
        )
        .where("abs(_size - _usual) >= _limit")
        .selectExpr(
            "*",
            f"{amount_col} % 1 = 0 AND abs(_size - {scale} - _usual) < _limit AS _lost_point",
        )
        .selectExpr(
            *df.columns,
            "round(pow(10, _usual), 2) AS usual_amount",
            "round((_size - _usual) / _deviation, 2) AS deviations",
            "IF(_lost_point, 'lost_decimal_point', IF(_size > _usual, 'too_high', 'too_low')) AS likely_cause",
            f"CAST(IF(_lost_point, {amount_col} / {10**scale}, NULL) AS {amount_type}) AS suggested_amount",
        )
    )


def _estimate_population_stats(
    customer_stats_df: DataFrame,
) -> tuple[float, float, float]:
    """Estimate the median of customer medians and the between- and within-customer standard deviations (log10 scale)."""
    quartiles, median_iqr = customer_stats_df.selectExpr(
        "percentile_approx(_low_median, array(0.25D, 0.5D, 0.75D))",
        f"percentile_approx(IF(_n >= {MIN_SAMPLES_FOR_STDDEV}, _span, NULL), 0.5D)",
    ).first()
    q1, global_median, q3 = quartiles or (0.0, 0.0, 0.0)
    between_stddev = max((q3 - q1) / NORMAL_IQR, MIN_STDDEV)
    return (
        global_median,
        between_stddev,
        (
            between_stddev
            if median_iqr is None
            else max(median_iqr / NORMAL_IQR, MIN_STDDEV)
        ),
    )
