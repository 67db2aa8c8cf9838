"""Helpers for combining and labelling boolean column expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return functools.reduce(operator.or_, list(conditions) or [F.lit(False)])


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(None).cast("string"),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none matches."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by lowest value."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rank"), value.alias("value"))
        )
    )["value"]
