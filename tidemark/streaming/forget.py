"""A replica that forgets deleted keys after a while, so that a job may run for ever.

To keep late changes from reviving a deleted key, its delete is remembered.
Here that ends when the topic's clock is more than ``keep`` past the delete;
changes that old when they land are ignored, so none can revive it later.

What is remembered is the stored replica itself.  A micro-batch looks up the
keys it changes and the deletes that have become due since the last one, in
joins, so its cost follows the changes and no state is kept beside the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import envelope as E
from tidemark.operators.latest import latest_per_key
from tidemark.operators.sizing import broadcast_if_small
from tidemark.sinks.commits import PRESENT, CommitStore, compact_after, first_stream_commit, read_keyed, stream_commit
from tidemark.spec import ACCOUNTS, TableSpec
from tidemark.streaming.replicate import upsert_delta

WEEK_MS = 7 * 86_400_000


def replicate_and_forget(
    envelopes: DataFrame, root: str, checkpoint: str, spec: TableSpec = ACCOUNTS, keep_ms: int = WEEK_MS,
    trigger: str = "10 seconds", available_now: bool = False, compact_every: int | None = 360,
) -> StreamingQuery:
    """Keep a replica of a log with ``record_ts`` and forget deleted keys; read it with :func:`read_remembered`.

    The topic's clock is the greatest ``record_ts`` of any row.  It is stored
    with the checkpoint, so a restart forgets on time.
    """
    first = first_stream_commit(envelopes.sparkSession, checkpoint, root)
    keys = list(spec.key)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, stream_commit(first, batch_id)
        store, clock = CommitStore(spark, root), CommitStore(spark, f"{checkpoint}/clock")
        earlier = [c for c in clock.commits() if c < n]
        before = clock.read_commit(earlier[-1]).first()["now"] if earlier else None
        now = max((t for t in (before, batch.agg(F.max(F.unix_millis("record_ts"))).first()[0]) if t is not None), default=None)
        counts = F.col("op").isin("r", "c", "u", "d") & (F.unix_millis("record_ts") - F.col("ts_ms") <= keep_ms)
        changes = upsert_delta(batch.where(counts), spec).persist()
        is_due = F.col("deleted") & F.coalesce(F.col("last_ts") + keep_ms < F.lit(now), F.lit(False))
        try:
            newest = changes.withColumn("_stored", F.lit(False))
            if any(c < n for c in store.commits()):
                # deletes due before the last micro-batch are forgotten already
                due = store.read_upto(n - 1).where(F.col(PRESENT) & is_due)
                due = due if before is None else due.where(F.col("last_ts") + keep_ms >= before)
                looked_up = broadcast_if_small(changes.select(*keys).unionByName(due.select(*keys)).distinct())
                stored = read_keyed(store, n - 1, spec, only_keys=looked_up).withColumn("_stored", F.lit(True))
                newest = latest_per_key(newest.unionByName(stored), spec, order=("last_ts", "last_seq", "_stored"))
            store.write(newest.withColumn(PRESENT, ~is_due).where(~F.col("_stored") | ~F.col(PRESENT)).drop("_stored"), n)
        finally:
            changes.unpersist()
        clock.write(spark.range(1).select(F.lit(now).cast("bigint").alias("now")), n, snapshot=True)
        compact_after(store, compact_every, spec, "keyed")

    writer = envelopes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_remembered(spark: SparkSession, root: str, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """The stored replica, deleted keys that are still remembered included (``deleted``)."""
    return read_keyed(CommitStore(spark, root), spec=spec)
