"""Referential integrity checks: find orphan rows and cascade rejections to dependent rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import first_matching_label
from rehouse.operators.joins import lookup_join
from rehouse.storage.scratch import materialize_with_metrics

JUMPS_PER_PASS = 3


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key: ``column`` references ``parent_key`` in the table ``parent``."""

    column: str
    parent: str
    parent_key: str


def find_orphans(
    child_df: DataFrame, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent row."""
    parent_keys_df = parent_df.select(F.col(fk.parent_key).alias(fk.column)).distinct()
    return lookup_join(
        child_df.dropna(subset=fk.column), parent_keys_df, fk.column, "left_anti"
    )


def flag_foreign_key_violations(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the violation type (``verdict``) and the violated foreign key (``broken_key``), both null for valid rows.

    ``verdict`` is orphan if any foreign key has no parent row, or otherwise cascaded if any parent was rejected.
    Each DataFrame in ``parents`` must include both accepted and rejected rows, flagged by ``is_kept``.
    """
    joined_df = df
    orphan_conditions = {}
    cascade_conditions = {}
    for index, fk in enumerate(foreign_keys):
        status_column = f"_parent{index}_is_kept"
        parent_status_df = (
            parents[fk.parent]
            .groupBy(fk.parent_key)
            .agg(F.max("is_kept"))
            .toDF(fk.column, status_column)
        )
        joined_df = lookup_join(joined_df, parent_status_df, fk.column, like=df)
        label = f"{fk.column} -> {fk.parent}.{fk.parent_key}"
        orphan_conditions[label] = (
            F.col(fk.column).isNotNull() & F.col(status_column).isNull()
        )
        cascade_conditions[label] = ~F.col(status_column)
    orphaned_by = first_matching_label(orphan_conditions)
    cascaded_by = first_matching_label(cascade_conditions)
    return joined_df.select(
        *df.columns,
        first_matching_label(
            {"orphan": orphaned_by.isNotNull(), "cascaded": cascaded_by.isNotNull()}
        ).alias("verdict"),
        F.coalesce(orphaned_by, cascaded_by).alias("broken_key"),
    )


def cascade_rejections(df: DataFrame, key: str, fk_column: str) -> DataFrame:
    """Propagate rejections through a self-referencing foreign key.

    ``df`` has one row per ``key``, with a non-null ``cause`` on directly rejected rows. The result contains each
    such ``root`` and all its descendants, with the root's cause and their ``depth`` below it.

    Uses pointer jumping, so the number of passes is logarithmic in the length of the longest chain. Rows whose chain
    ends at a valid row drop out of the join. Depths are contiguous, so once a pass rejects no new rows, all
    unresolved rows lead into cycles.
    """
    pointers_df = df.where(f"cause IS NOT NULL OR {fk_column} IS NOT NULL").selectExpr(
        key,
        f"IF(cause IS NULL, {fk_column}, {key}) AS root",
        "IF(cause IS NULL, 1L, 0L) AS depth",
        "cause",
    )
    n_rejected = 0
    while True:
        pointers_df, counts = materialize_with_metrics(
            pointers_df, total=F.count("*"), rejected=F.count("cause")
        )
        if counts["rejected"] in (n_rejected, counts["total"]):
            return pointers_df.where("cause IS NOT NULL")
        n_rejected = counts["rejected"]
        ancestors_df = pointers_df.toDF("root", "next_root", "next_depth", "cause")
        next_pointers_df = pointers_df
        for _ in range(JUMPS_PER_PASS):
            next_pointers_df = lookup_join(
                next_pointers_df.drop("cause"),
                ancestors_df,
                "root",
                "inner",
                like=pointers_df,
            )
            next_pointers_df = next_pointers_df.selectExpr(
                key, "next_root AS root", "depth + next_depth AS depth", "cause"
            )
        pointers_df = next_pointers_df
