"""Exactly-once streaming writes to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rehouse.session import SHUFFLE_PARTITIONS, shuffle_partitions
from rehouse.storage.scratch import scratch_scope
from rehouse.storage.store import Store, Transaction

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StoreStreamWriter:
    """Writes a stream to a store, processing each micro-batch in a transaction.

    A batch's changes and its ID are committed atomically. If Spark stops before checkpointing a batch and replays
    it, the stored ID shows that it was already applied. The checkpoint is kept under the store's root.

    No stream uses a watermark, because legacy loads can arrive months late and must still be processed. For queries
    with per-record or per-key state, ``has_large_state`` keeps that state in RocksDB rather than on the heap.
    """

    def __init__(
        self,
        stream: DataFrame,
        store: Store,
        name: str,
        process_batch: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
        has_large_state: bool = False,
    ):
        self.stream = stream
        self.store = store
        self.name = name
        self.apply = process_batch
        self.output_mode = output_mode
        self.has_large_state = has_large_state

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new input every ``interval`` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> Store:
        """Process all currently available input, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self.store

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._commit)
        )
        spark = self.stream.sparkSession
        state_settings = ROCKSDB_STATE_STORE_SETTINGS if self.has_large_state else {}
        with _with_default_settings(
            spark,
            {SHUFFLE_PARTITIONS: str(shuffle_partitions(spark)), **state_settings},
        ):
            return writer.option(
                "checkpointLocation", f"{self.store.root}/checkpoints/{self.name}"
            ).start()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"{self.name}/last_batch"
        if batch_id <= self.store.notes.get(last_batch_key, -1):
            # Consume the replayed batch anyway: Spark only saves a batch's state as its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark), self.store.transaction() as txn:
            self.apply(txn, batch_df)
            txn.notes[last_batch_key] = batch_id


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set. A query copies the session config when it starts."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
