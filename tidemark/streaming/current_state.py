"""The continuously maintained current-state table and its live / deleted views.

``current_state_stream`` is a stateful streaming aggregation: per key and per
column, the last non-null value in log order.  Partial aggregation runs
before the shuffle to the state store, so a hot key is combined map-side.
Its state holds one entry per key for the life of the stream; use the
RocksDB state store provider when keys do not fit in memory.

In update mode every micro-batch emits the new state of the keys it
touched.  ``store_updates`` appends them as a commit;
``read_current`` takes the newest emitted row per key.  Live and deleted
rows are filters of that stored table, so a key whose last operation stops
matching disappears from them (a filter on the update stream itself would
lose that retraction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import envelope as E
from tidemark.operators import latest as L
from tidemark.sinks.commits import CommitStore, compact_after, first_stream_commit, read_newest_rows, stream_commit
from tidemark.spec import ACCOUNTS, TableSpec

LIVE_OPS = ("c", "u")


def current_state(envelopes: DataFrame, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """Per key, each column's last non-null value in log order (batch or streaming input)."""
    flat = E.flatten(envelopes, spec, "coalesce")
    return L.latest_by_offset(E.drop_invalid(flat, spec, require_op=False), spec)


def store_updates(target_root: str, spec: TableSpec = ACCOUNTS, first: int = 1, compact_every: int | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store = CommitStore(batch.sparkSession, target_root)
        store.write(batch, stream_commit(first, batch_id))
        compact_after(store, compact_every, spec, "newest_row")

    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state in RocksDB, with changelog checkpoints."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def current_state_stream(
    envelopes: DataFrame,
    target_root: str,
    checkpoint: str,
    spec: TableSpec = ACCOUNTS,
    trigger: str | None = "10 seconds",
    available_now: bool = False,
    rocksdb: bool = True,
    compact_every: int | None = 360,
) -> StreamingQuery:
    """Start the stateful current-state aggregation, storing every update.

    ``rocksdb`` keeps the per-key state in RocksDB on local disk (with
    changelog checkpoints) instead of executor memory, so the state can
    grow past memory.  The provider is fixed by the first run of a
    checkpoint.
    """
    if rocksdb:
        keep_state_on_disk(envelopes.sparkSession)
    first = first_stream_commit(envelopes.sparkSession, checkpoint, target_root)
    agg = current_state(envelopes, spec)
    writer = agg.writeStream.outputMode("update").foreachBatch(store_updates(target_root, spec, first, compact_every)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_current(store: CommitStore, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """The stored current-state table: the newest emitted row per key.

    The stream itself folds its updates into a snapshot now and then.
    """
    return read_newest_rows(store, None, spec)


def live_rows(current: DataFrame, ops=LIVE_OPS) -> DataFrame:
    """Keys whose last operation is a create or an update."""
    return current.where(F.col("last_op").isin(list(ops)))


def deleted_rows(current: DataFrame) -> DataFrame:
    """Audit view of deleted keys: last operation is a delete."""
    return current.where(F.col("last_op") == "d")
