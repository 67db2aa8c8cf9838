"""Streaming jobs that maintain referential integrity when parent and child records arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.operators.entities import Entity
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.joins import flag_matches, lookup_join
from rehouse.operators.keys import get_latest_rows
from rehouse.plans.writes import delete, extend_dimension, merge, upsert
from rehouse.storage.key_ranges import RewritePlan
from rehouse.storage.scratch import materialize
from rehouse.storage.store import Store, Transaction
from rehouse.streaming.commits import StoreStreamWriter


@dataclass(frozen=True)
class PendingChildBuffer:
    """Buffers each child record until its parent arrives, with no timeout.

    Accepted records go to ``table``. Pending children and known parent keys are also kept in tables rather than in
    streaming state, so they can be queried and a heavily skewed parent key does not become one huge state entry.
    """

    store: Store
    table: str
    key: ForeignKey
    record: str
    time: str

    @property
    def waiting(self) -> str:
        return f"{self.table}/waiting"

    @property
    def known(self) -> str:
        return f"{self.table}/known_{self.key.parent}"

    def feed(self, children: DataFrame, parents: DataFrame) -> StoreStreamWriter:
        parent_keys = parents.selectExpr(
            f"{self.key.parent_key} AS {self.key.column}", f"{self.time} AS known_at"
        )
        with self.store.transaction() as txn:
            txn.create(self.table, dict(children.dtypes))
            txn.create(self.waiting, dict(children.dtypes))
            txn.create(self.known, dict(parent_keys.dtypes))
        combined_df = children.dropDuplicates([self.record]).unionByName(
            parent_keys.dropna(), allowMissingColumns=True
        )
        return StoreStreamWriter(
            combined_df, self.store, self.table, self._apply, has_large_state=True
        )

    def outcomes(self) -> DataFrame:
        """Return every child record so far, with an ``outcome`` based on event time rather than processing time.

        The outcome is unlinked (null foreign key), ready (parent came first), waited (for ``wait_seconds``) or orphan.
        """
        children = self.store.read(self.table).unionByName(
            self.store.read(self.waiting)
        )
        return lookup_join(
            children, self.store.read(self.known), self.key.column
        ).selectExpr(
            *children.columns,
            f"""CASE WHEN {self.key.column} IS NULL THEN 'unlinked' WHEN known_at IS NULL THEN 'orphan'
                WHEN known_at <= {self.time} THEN 'ready' ELSE 'waited' END AS outcome""",
            f"IF(known_at > {self.time}, (known_at - {self.time}) div INTERVAL 1 SECOND, NULL) AS wait_seconds",
        )

    def _apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        join_key = self.key.column
        batch_df = materialize(batch_df)
        parents = batch_df.where("known_at IS NOT NULL")
        first_seen_df = parents.groupBy(join_key).agg(
            F.min("known_at").alias("known_at")
        )
        prefer_earliest = F.expr("TIMESTAMP_NTZ '1970-01-01' - known_at")
        merge(
            txn, self.known, first_seen_df, parents.select(join_key), [prefer_earliest]
        )
        if txn.count(self.waiting):
            txn.append(
                self.table, delete(txn, self.waiting, first_seen_df.select(join_key))
            )
        children = batch_df.where("known_at IS NULL").drop("known_at")
        children = flag_matches(
            children, join_key, txn.read(self.known).select(join_key), "_may_pass"
        )
        children = children.withColumn(
            "_may_pass", F.col("_may_pass") | F.isnull(join_key)
        )
        txn.append_split(children, "_may_pass", self.table, self.waiting)


def upsert_normalized(
    df: DataFrame, store: Store, entity: Entity, order_col: str
) -> StoreStreamWriter:
    """Upsert the latest record per key by ``order_col`` into an entity and its dimensions, in any arrival order.

    A key whose latest record is invalid is deleted. New dimension members are committed with the rows that
    reference them, and their IDs never change.
    """
    versions_table = f"{entity.name}/versions"

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        latest_df = get_latest_rows(batch_df, entity.key, [order_col])
        upsert(
            txn,
            versions_table,
            latest_df.select(entity.key, order_col),
            [entity.key],
            [order_col],
        )
        updates_df = materialize(
            latest_df.join(txn.read(versions_table), [entity.key, order_col])
        )
        parents = {key.parent: txn.read(key.parent) for key in entity.foreign_keys}
        valid_df = entity.accepted(entity.validate(updates_df, parents), order=None)
        for dimension in entity.dimensions:
            extend_dimension(txn, dimension, batch_df)
            valid_df = dimension.link(valid_df, txn.read(dimension.name), like=batch_df)
        updated_keys = updates_df.select(entity.key)
        txn.create(entity.name, dict(valid_df.dtypes))

        def apply_updates(existing_df: DataFrame, plan: RewritePlan) -> DataFrame:
            return plan.dealt(
                existing_df.join(updated_keys, entity.key, "left_anti").unionByName(
                    valid_df
                )
            )

        txn.rewrite(entity.name, updated_keys, apply_updates)

    return StoreStreamWriter(df, store, entity.name, process_batch)
