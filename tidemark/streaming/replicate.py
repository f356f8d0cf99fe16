"""Continuous replication of the landed change log with Structured Streaming.

The source is the file stream over the landed log (``stream_log``), read
with a fixed schema and a cap on new files per micro-batch.  Each
micro-batch is applied in ``foreachBatch`` and written as a commit of the
target's :class:`CommitStore`, numbered from above the commits that were
there when the checkpoint was new:

* ``strict_merge``: the classic conditional merge.  Landing hours inside a
  micro-batch are applied in ascending order, so the result is the same as
  one merge per landing hour whatever the trigger size.  Each commit holds
  the complete rows of the keys the micro-batch touched, derived from the
  commits before it; only those keys' rows are read.
* ``upsert``: each commit holds the batch's per-key winners only; readers
  take the newest version per key, so batching, order and redelivery do not
  change the result.

Because commit ``n`` is always derived from commits below ``n`` and written
with overwrite, a micro-batch replayed after a crash (data written, offsets
not yet committed) rewrites the same commit.  Empty micro-batches are
skipped.  The checkpoint makes a restart resume after the last committed
micro-batch.
"""

from __future__ import annotations

import signal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import apply as A
from tidemark.operators import envelope as E
from tidemark.operators import latest as L
from tidemark.operators.sizing import broadcast_if_small
from tidemark.sinks.commits import CommitStore, compact_after, first_stream_commit, keyed_delta, read_keyed, stream_commit
from tidemark.spec import ACCOUNTS, TableSpec

def hour_key():
    """Landing hour as one sortable number, ``YYYYMMDDHH``."""
    return (F.col("year") * 1_000_000 + F.col("month") * 10_000 + F.col("day") * 100 + F.col("hour")).cast("bigint")


def hourly_winners(batch: DataFrame, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """Per landing hour and key, the winning ``c``/``u``/``d`` change (field-by-field images)."""
    flat = E.flatten(batch, spec, "coalesce", keep=("year", "month", "day", "hour")).withColumn("_hour", hour_key())
    flat = E.only_ops(E.drop_invalid(flat, spec, require_op=True), ("c", "u", "d"))
    return L.latest_per_key(flat, spec, partition_extra=("_hour",))


def merge_batch(batch: DataFrame, target: DataFrame, spec: TableSpec = ACCOUNTS, now=None) -> DataFrame:
    """Strict-merge one micro-batch of envelopes into ``target``, landing hour by landing hour."""
    return A.strict_merge(target, hourly_winners(batch, spec), spec, batch_col="_hour", now=now)


def upsert_delta(batch: DataFrame, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """Per-key winners of one micro-batch as an upsert delta (version and deleted flag)."""
    flat = E.drop_invalid(E.flatten(batch, spec, "row"), spec, require_op=True)
    winners = L.latest_per_key(flat, spec)
    return winners.select(
        *spec.columns, F.col("ts_ms").alias("last_ts"), F.col("seq").alias("last_seq"), (F.col("op") == "d").alias("deleted")
    )


def _previous(store: CommitStore, n: int) -> int | None:
    done = [c for c in store.commits() if c < n]
    return done[-1] if done else None


def batch_writer(target_root: str, policy: str, spec: TableSpec = ACCOUNTS, first: int = 1, compact_every: int | None = None):
    """The ``foreachBatch`` function for a policy; ``first`` is the commit number of micro-batch 0."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        store = CommitStore(spark, target_root)
        n = stream_commit(first, batch_id)
        if policy == "upsert":
            store.write(upsert_delta(batch, spec), n)
        elif policy == "strict_merge":
            prev = _previous(store, n)
            if prev is None:
                raise FileNotFoundError(f"strict merge needs a seeded commit 0 under {target_root}")
            # the winners feed the key check, the merge and the emptied keys: compute them once
            winners = hourly_winners(batch, spec).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                touched = winners.select(*spec.key)
                current = read_keyed(store, prev, spec, only_keys=broadcast_if_small(touched))
                after = A.strict_merge(current, winners, spec, batch_col="_hour")
                # a key ends with no rows exactly when its last change in the micro-batch is a delete
                last = winners.groupBy(*spec.key).agg(F.max_by("op", "_hour").alias("_last_op"))
                emptied = last.where(F.col("_last_op") == "d")
                store.write(keyed_delta(after, touched, spec, emptied=emptied), n)
            finally:
                winners.unpersist()
        else:
            raise ValueError(f"unknown policy {policy!r}")
        compact_after(store, compact_every, spec, "versioned" if policy == "upsert" else "keyed")

    return apply


def replicate_stream(
    stream: DataFrame,
    target_root: str,
    checkpoint: str,
    policy: str = "upsert",
    trigger: str | None = "10 seconds",
    available_now: bool = False,
    spec: TableSpec = ACCOUNTS,
    name: str | None = None,
    compact_every: int | None = 360,
) -> StreamingQuery:
    """Start continuous apply of envelope stream ``stream`` into ``target_root``.

    After ``compact_every`` commits the stream folds them into a snapshot, so
    readers never rank more than that many deltas.
    """
    first = first_stream_commit(stream.sparkSession, checkpoint, target_root)
    writer = stream.writeStream.foreachBatch(batch_writer(target_root, policy, spec, first, compact_every)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_stopped(*queries: StreamingQuery) -> None:
    """Block until one of the queries ends; stop all cleanly then, and on an interrupt, a termination signal or an error."""
    before = signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        while all(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)
        for q in queries:
            if q.exception():
                raise q.exception()
    except KeyboardInterrupt:
        pass  # a requested stop is a normal end
    finally:
        signal.signal(signal.SIGTERM, before)
        for q in queries:
            q.stop()


def publish_stream_view(spark: SparkSession, name: str, target_root: str) -> None:
    """Replace the serving view once, at stream start; it follows the newest commit."""
    from tidemark.plans.catalog import publish_view

    publish_view(spark, name, target_root, replace=True)
