"""Run streaming queries that write each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.schemas import Table
from starmill.session import changed_settings
from starmill.sources.scratch import working_scope
from starmill.sources.store import LoadTransaction, Store

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 << 30
# The partitioning of stored logs depends on this value, so changing it requires a new store.
LOG_BUCKETS = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Hadoop already checksums local files, and Spark's default local rename spawns a subprocess.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Queries copy the session config at startup, so they must start one at a time.
_QUERY_START_LOCK = Lock()


def bucket_partition_spec(key: str) -> dict[str, str]:
    """Return a hash-bucket partition spec, so a small batch reads only its own keys' buckets."""
    return {"bucket": f"pmod(xxhash64({key}), {LOG_BUCKETS})"}


def read_parquet_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that merges its micro-batches into a store."""

    name: str
    rows: DataFrame
    merge: Callable[[LoadTransaction, DataFrame], None]
    output_mode: str = "append"

    def start(self, store: Store, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint in the store, with ``availableNow`` by default.

        The batch ID is committed atomically with the batch's rows. If the job fails before Spark
        records its own commit, the replayed batch is detected and not merged again.
        """
        last_batch_key = f"last_batch_of_{self.name}"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with working_scope(), store.load() as load:
                if batch_id > load.notes.get(last_batch_key, -1):
                    self.merge(load, batch)
                    load.notes[last_batch_key] = batch_id
                else:
                    # Stateful operators save their state only when the batch is computed.
                    batch.write.format("noop").mode("append").save()

        with _QUERY_START_LOCK, changed_settings(
            store.spark, _build_stream_conf(store)
        ):
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .foreachBatch(process_batch)
                .option("checkpointLocation", store.files.path(f"_streams/{self.name}"))
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )

    def catch_up(self, store: Store) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(store).awaitTermination()

    @contextmanager
    def running(
        self, store: Store, interval: str = "100 milliseconds"
    ) -> Iterator[StreamingQuery]:
        """Run the query with a processing-time trigger until the context exits."""
        query = self.start(store, processingTime=interval)
        try:
            yield query
        finally:
            query.stop()


def _build_stream_conf(store: Store) -> dict[str, str]:
    """Return a query's config overrides. State store settings are fixed at its first start."""
    conf = store.spark.conf
    context = store.spark.sparkContext
    defaults = _ROCKSDB_STATE_CONF | (
        _LOCAL_CHECKPOINT_CONF if store.files.is_local else {}
    )
    settings = {
        key: value for key, value in defaults.items() if conf.get(key, None) is None
    }
    if context.master.startswith("local"):
        # Each partition opens its own state stores, so extra partitions only add overhead locally.
        n_partitions = min(
            int(conf.get(_SHUFFLE_PARTITIONS_KEY)), context.defaultParallelism
        )
        settings[_SHUFFLE_PARTITIONS_KEY] = str(n_partitions)
    return settings
