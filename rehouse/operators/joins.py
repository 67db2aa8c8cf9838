"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import quoted
from rehouse.functions.types import digits
from rehouse.operators.frames import is_broadcastable
from rehouse.session import shuffle_partitions

HOT_SAMPLE_FRACTION = 0.01
MIN_HOT_SAMPLE_ROWS = 10
MAX_HOT_KEYS = 200
# Salts are hash-partitioned, so several are needed per task to balance the load.
SALTS_PER_TASK = 16

_salt_cache: WeakKeyDictionary[DataFrame, dict[str, str]] = WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that stays balanced regardless of key skew in ``df``.

    A lookup table under the session's broadcast threshold uses a plain join, which Spark runs without shuffling
    ``df``. Otherwise, hot keys found by sampling are salted: their rows are spread across tasks and the matching
    lookup rows are replicated. Sampling affects only partitioning, never the result. Adaptive query execution
    splits any remaining skew, which is possible because both sides are reshuffled.

    ``like`` is a cheaper DataFrame with the same keys as ``df``, sampled in its place. Sampling results are
    cached per DataFrame and join key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash_sql = _join_key_hash(df, lookup_df, join_keys)
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, join_keys, how)
    return _salted_join(
        df, lookup_df, join_keys, how, df if like is None else like, key_hash_sql
    )


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a salted shuffle hash join, without broadcasting or sorting.

    Use instead of :func:`lookup_join` when ``df`` is large and the lookup table grows with it.
    """
    return _salted_join(
        df,
        lookup_df.hint("shuffle_hash"),
        join_keys,
        how,
        df,
        _join_key_hash(df, lookup_df, join_keys),
    )


def flag_matches(
    df: DataFrame,
    on: str,
    values_df: DataFrame,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col``, true where ``on`` appears in the single-column ``values_df``. Nulls never match."""
    lookup_df = values_df.toDF(on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_df, on, like=like).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def has_hot_key(like: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a predicate matching the most frequent keys in a sample of ``like``, up to ``MAX_HOT_KEYS``.

    Use it to choose between two equivalent code paths, so that only hot-key rows take the more expensive one.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quoted, key_cols))})"
    hot_keys = _find_hot_keys(like, key_hash_sql)
    return F.expr(
        f"{key_hash_sql} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    sample_source_df: DataFrame,
    key_hash_sql: str,
) -> DataFrame:
    cache = _salt_cache.setdefault(sample_source_df, {})
    n_salts_sql = cache.get(key_hash_sql) or cache.setdefault(
        key_hash_sql, _salts_per_key(sample_source_df, key_hash_sql)
    )
    # The salt must be deterministic so that a retried task sends each row to the same partition. The partition ID
    # spreads even identical rows, and hashing one non-key column spreads the rows within a task.
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if name not in join_keys and not re.search("map<|variant", dtype)
    ]
    salt_seed_sql = f"CAST(spark_partition_id() AS bigint) + hash({hashable_cols[0] if hashable_cols else 0})"
    salted_df = df.selectExpr(
        "*", f"CAST(pmod({salt_seed_sql}, {n_salts_sql}) AS int) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts_sql} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _join_key_hash(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> str:
    """Return SQL that hashes matching join keys identically on both sides, even if their numeric types differ."""
    schemas = [
        {name.lower(): dtype for name, dtype in side.dtypes} for side in (df, lookup_df)
    ]
    key_exprs = []
    for name in join_keys:
        left_type, right_type = (schema[name.lower()] for schema in schemas)
        if left_type != right_type and not (digits(left_type) and digits(right_type)):
            raise TypeError(
                f"Cannot look up the {left_type} column {name} in one of type {right_type}"
            )
        key_exprs.append(
            f"try_cast({quoted(name)} AS {left_type})"
            if digits(left_type)
            else quoted(name)
        )
    return f"xxhash64({', '.join(key_exprs)})"


def _salts_per_key(df: DataFrame, key_hash_sql: str) -> str:
    """Return SQL for a key's salt count. Hot keys split a fixed total by row count; all other keys get one."""
    hot_keys = _find_hot_keys(df, key_hash_sql)
    if not hot_keys:
        return "1"
    salts_per_row = (
        SALTS_PER_TASK * shuffle_partitions(df.sparkSession) / sum(hot_keys.values())
    )
    salt_counts_sql = ", ".join(
        f"{key}L, {math.ceil(n_rows * salts_per_row)}"
        for key, n_rows in hot_keys.items()
    )
    return f"IF({key_hash_sql} IN ({', '.join(f'{key}L' for key in hot_keys)}), map({salt_counts_sql})[{key_hash_sql}], 1)"


def _find_hot_keys(df: DataFrame, key_hash_sql: str) -> dict[int, int]:
    """Return a mapping of key hash to sampled row count for the most frequent keys."""
    sample_df = df.selectExpr(f"{key_hash_sql} AS fingerprint").sample(
        HOT_SAMPLE_FRACTION, seed=0
    )
    counts_df = (
        sample_df.groupBy("fingerprint")
        .count()
        .where(F.col("count") >= MIN_HOT_SAMPLE_ROWS)
    )
    return dict(counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
