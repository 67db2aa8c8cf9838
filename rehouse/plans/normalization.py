"""Populate a normalized schema from staging tables in foreign key dependency order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions.conditions import any_of
from rehouse.operators.dimensions import Dimension
from rehouse.operators.entities import Entity
from rehouse.operators.foreign_keys import ForeignKey, flag_foreign_key_violations
from rehouse.operators.frames import empty_frame, union_with_label, union_all
from rehouse.plans.writes import rejects_table_name, replace_with_rejects
from rehouse.session import map_concurrently, run_concurrently
from rehouse.sources.dbf_rows import LEGACY_PREFIX
from rehouse.storage.scratch import materialize, scratch_scope
from rehouse.storage.store import Snapshot, Store, Transaction


def normalize(
    tables: Mapping[str, DataFrame],
    target: Store,
    design: Sequence[Entity],
    order_col: str | None = None,
) -> None:
    """Overwrite all tables of a design in a single transaction to preserve referential integrity.

    Valid rows are deduplicated by key, keeping the first by ``order_col``; without it, keys are assumed unique.
    Rejected rows go to each table's rejects table with a reason. Missing staging tables are treated as empty and
    missing columns as null. Staging columns that collide with a reject metadata column get the prefix ``legacy_``.
    """
    entities = {entity.name: entity for entity in design}
    sources = {
        entity: _get_source_rows(target.spark, entity, tables, order_col)
        for entity in design
    }

    def load_entity(entity: Entity) -> None:
        parents = {key.parent: txn.read(key.parent) for key in entity.foreign_keys}
        validated_df = entity.validate(sources[entity], parents)
        if parents and order_col is None:
            validated_df = materialize(validated_df)
        accepted_df, rejected_df = entity.split(
            validated_df, order_col, like=sources[entity]
        )
        run_concurrently(
            target.spark,
            lambda: write_entity(txn, entity, accepted_df, like=sources[entity]),
            lambda: txn.replace(rejects_table_name(entity.name), rejected_df),
        )

    with scratch_scope(target.spark), target.transaction() as txn:
        write_master_tables(txn, sources, order_col)
        for level in topological_levels(
            {entity.name: entity.foreign_keys for entity in design}
        ):
            map_concurrently(
                target.spark,
                load_entity,
                [entities[name] for name in level if name in entities],
            )


def write_master_tables(
    txn: Transaction, sources: Mapping[Entity, DataFrame], order_col: str | None
) -> None:
    """Rebuild each dimension table from all staging rows, valid or not, of the entities that reference it."""
    dfs_by_dimension = defaultdict(list)
    for entity, df in sources.items():
        for dimension in entity.dimensions:
            dfs_by_dimension[dimension].append(
                df.select(dimension.column, *([order_col] if order_col else []))
            )

    def write_dimension(dimension: Dimension) -> None:
        txn.replace(
            dimension.name,
            dimension.extract(union_all(dfs_by_dimension[dimension]), order_col).drop(
                "n_rows"
            ),
        )

    map_concurrently(txn.spark, write_dimension, dfs_by_dimension)


def write_entity(
    txn: Transaction, entity: Entity, accepted_df: DataFrame, like: DataFrame
) -> None:
    """Overwrite an entity's table with its accepted rows, looking up surrogate keys in the dimension tables.

    ``like`` is a cheaper DataFrame with roughly the same rows, used to detect skewed join keys.
    """
    accepted_df = accepted_df.select(*entity.columns)
    for dimension in entity.dimensions:
        accepted_df = dimension.link(accepted_df, txn.read(dimension.name), like=like)
    txn.replace(entity.name, accepted_df)


def normalization_summary(target: Snapshot, design: Sequence[Entity]) -> DataFrame:
    """Return counts of stored rows, skipped staging rows and rows with a null foreign key for each table."""
    metrics = {}
    for entity in design:
        for dimension in entity.dimensions:
            metrics[dimension.name] = target.read(dimension.name).selectExpr(
                "count(*) AS n_rows", "0L AS n_skipped", "0L AS n_unlinked"
            )
        n_skipped = (
            target.read(rejects_table_name(entity.name))
            .selectExpr("coalesce(sum(n_skipped), 0)")
            .scalar()
        )
        has_null_fk = any_of(F.col(name).isNull() for name in entity.link_columns)
        counts_df = target.read(entity.name).agg(
            F.count("*").alias("n_rows"), F.count_if(has_null_fk).alias("n_unlinked")
        )
        metrics[entity.name] = counts_df.select(
            "n_rows", n_skipped.alias("n_skipped"), "n_unlinked"
        )
    return union_with_label(metrics)


def enforce_foreign_keys(
    tables: Mapping[str, DataFrame],
    target: Store,
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
) -> DataFrame:
    """Write tables, cascading rejections from parent rows to child rows. Rejects record the violated foreign key.

    Returns the counts of orphaned, cascaded and retained rows for each table with foreign keys.
    """

    def read_with_kept_flag(name: str) -> DataFrame:
        valid_df = txn.read(name).withColumn("is_kept", F.lit(True))
        if not foreign_keys.get(name):
            return valid_df
        return valid_df.unionByName(
            txn.read(rejects_table_name(name))
            .withColumn("is_kept", F.lit(False))
            .select(valid_df.columns)
        )

    def load_table(name: str) -> None:
        keys = foreign_keys.get(name)
        if not keys:
            txn.replace(name, tables[name])
            return
        validated_df = flag_foreign_key_violations(
            tables[name],
            keys,
            {key.parent: read_with_kept_flag(key.parent) for key in keys},
        )
        replace_with_rejects(
            txn, name, validated_df, F.isnull("verdict"), ["verdict", "broken_key"]
        )

    with target.transaction() as txn:
        for level in topological_levels(
            {name: foreign_keys.get(name, ()) for name in tables}
        ):
            map_concurrently(target.spark, load_table, level)
    return union_with_label(
        {
            name: target.read(rejects_table_name(name)).selectExpr(
                f"count(*) + {target.count(name)} AS n_rows",
                "count_if(verdict = 'orphan') AS n_orphans",
                "count_if(verdict = 'cascaded') AS n_cascaded",
                f"{target.count(name)}L AS n_kept",
            )
            for name, keys in foreign_keys.items()
            if keys
        }
    )


def topological_levels(
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
) -> Iterator[tuple[str, ...]]:
    """Yield groups of table names that depend only on earlier groups. Circular references raise ``CycleError``."""
    sorter = TopologicalSorter(
        {name: {key.parent for key in keys} for name, keys in foreign_keys.items()}
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _get_source_rows(
    spark: SparkSession,
    entity: Entity,
    tables: Mapping[str, DataFrame],
    order_col: str | None,
) -> DataFrame:
    required_cols = entity.columns | ({order_col: "bigint"} if order_col else {})
    if entity.source not in tables:
        return empty_frame(spark, required_cols)
    df, reserved_cols = tables[entity.source], (
        "reason",
        "n_skipped",
        f"kept_{order_col}",
    )
    df = df.toDF(
        *(
            LEGACY_PREFIX + name if name.lower() in reserved_cols else name
            for name in df.columns
        )
    )
    existing_cols = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: F.lit(None).cast(required_cols[name])
            for name in required_cols
            if name.lower() not in existing_cols
        }
    )
