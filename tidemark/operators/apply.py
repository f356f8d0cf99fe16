"""Applying reduced changes to a replica.

Three policies decide what a key's latest change does to the stored rows:

``strict_merge``   conditional delete / update / insert, one merge per batch:
                   ``d`` deletes every stored row of the key, ``u`` updates
                   them (or inserts when absent), ``c`` inserts only when the
                   key is absent.  A stale row survives a delete + re-create.
``delete_insert``  delete the keys whose latest change is ``d`` or ``u``, then
                   append one row per key whose latest change is ``c`` or
                   ``u``; a ``c`` on a stored key duplicates it.
``upsert``         a change replaces the stored row only when its
                   ``(ts_ms, seq)`` is greater than the stored version; a
                   delete is remembered with ``deleted = true`` so a late,
                   older change cannot revive the key.  The result does not
                   depend on batching, order or redelivery.

The first two accept a *sequence* of batches (column ``batch_col`` orders
them) and compute, per key, the state after applying the batches one after
another.  This is the same answer as merging batch by batch, but it is one
plan with one join, however many batches there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.session import plain_unions
from tidemark.spec import ACCOUNTS, TableSpec

_BATCH = "_batch"


def _batches(winners: DataFrame, batch_col: str | None) -> DataFrame:
    return winners.withColumn(_BATCH, F.col(batch_col) if batch_col else F.lit(0))


def _keys(spec: TableSpec) -> list[str]:
    return list(spec.key)


def delete_by_keys(target: DataFrame, latest: DataFrame, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """Target rows minus those whose key's latest change is ``d`` or ``u``."""
    gone = latest.where(F.col("op").isin("d", "u")).select(*_keys(spec))
    return target.join(gone, _keys(spec), "left_anti")


def append_changes(target: DataFrame, latest: DataFrame, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """Target rows plus one row per key whose latest change is ``c`` or ``u``."""
    plain_unions(target.sparkSession)
    cols = list(spec.columns)
    added = latest.where(F.col("op").isin("c", "u")).select(*cols)
    return target.select(*cols).unionByName(added)


def delete_insert(
    target: DataFrame, winners: DataFrame, spec: TableSpec = ACCOUNTS, batch_col: str | None = None
) -> DataFrame:
    """Delete-then-insert over one or more batches of per-key winners.

    ``winners`` holds at most one change per key and batch.  For every key,
    the last batch whose winner is ``d`` or ``u`` removes all earlier rows;
    rows appended by ``c``/``u`` winners from that batch on survive.  Target
    rows survive only for keys that never saw ``d`` or ``u``.
    """
    plain_unions(target.sparkSession)
    keys = _keys(spec)
    w = _batches(winners, batch_col)
    per_key = Window.partitionBy(*keys)
    w = w.withColumn("_last_du", F.max(F.when(F.col("op").isin("d", "u"), F.col(_BATCH))).over(per_key))
    appended = w.where(
        F.col("op").isin("c", "u") & (F.col("_last_du").isNull() | (F.col(_BATCH) >= F.col("_last_du")))
    ).select(*spec.columns)
    removed = w.where(F.col("_last_du").isNotNull()).select(*keys).distinct()
    kept = target.select(*spec.columns).join(removed, keys, "left_anti")
    return kept.unionByName(appended)


def strict_merge(
    target: DataFrame,
    winners: DataFrame,
    spec: TableSpec = ACCOUNTS,
    batch_col: str | None = None,
    now: Column | None = None,
    stamp: str = "last_updated",
) -> DataFrame:
    """Conditional merge over one or more batches of per-key winners.

    ``winners`` holds at most one ``c``/``u``/``d`` change per key and batch.
    Per key, applying the batches in order means: the key exists after a
    batch unless its winner is ``d``; a ``u`` always writes its values; a
    ``c`` writes only when the key did not exist just before.  So the final
    values are those of the last such write, stored rows survive only when
    no ``d`` was seen, and rows written by the merge carry ``now``.
    """
    plain_unions(target.sparkSession)
    keys = _keys(spec)
    now = now if now is not None else F.current_timestamp()
    payload = list(spec.payload)
    w = _batches(winners, batch_col).select(*keys, *payload, "op", _BATCH)

    stored_keys = target.select(*keys).distinct().withColumn("_stored", F.lit(True))
    w = w.join(stored_keys, keys, "left").withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
    seq_w = Window.partitionBy(*keys).orderBy(F.col(_BATCH))
    prev = F.lag("op").over(seq_w)
    existed = F.when(prev.isNull(), F.col("_stored")).otherwise(prev != F.lit("d"))
    w = w.withColumn("_writes", (F.col("op") == "u") | ((F.col("op") == "c") & ~existed))

    values = F.struct(*[F.col(c) for c in payload])
    summary = w.groupBy(*keys).agg(
        F.max_by(F.col("op"), F.col(_BATCH)).alias("_last_op"),
        F.max((F.col("op") == "d").cast("int")).alias("_any_d"),
        F.max_by(values, F.when(F.col("_writes"), F.col(_BATCH))).alias("_write"),
        F.first("_stored").alias("_stored"),
    )

    t = target.join(summary, keys, "left")
    untouched = F.col("_last_op").isNull()
    survives = untouched | ((F.col("_any_d") == 0) & (F.col("_last_op") != "d"))
    written = ~untouched & F.col("_write").isNotNull()
    kept = t.where(survives).select(
        *keys,
        *[F.when(written, F.col("_write").getField(c)).otherwise(F.col(c)).alias(c) for c in payload],
        F.when(written, now).otherwise(F.col(stamp)).alias(stamp),
    )
    inserted = summary.where(
        (F.col("_last_op") != "d") & (~F.col("_stored") | (F.col("_any_d") == 1))
    ).select(*keys, *[F.col("_write").getField(c).alias(c) for c in payload], now.alias(stamp))
    return kept.unionByName(inserted)


def upsert(
    stored: DataFrame,
    changes: DataFrame | None,
    spec: TableSpec = ACCOUNTS,
    stored_stamp: str | None = "last_updated",
) -> DataFrame:
    """Version-checked upsert with remembered deletes.

    ``stored`` has the key, payload, ``last_ts``, ``last_seq`` and optionally
    ``deleted`` and a write stamp; duplicates of a key are allowed.
    ``changes`` are flat changes (any number per key, repeats allowed; None
    collapses the stored rows alone).  Per
    key the greatest ``(version ts, version seq)`` wins, nulls lowest; on a
    tie the stored row stays, then the most recently written stored row.
    Output: key, payload, ``last_ts``, ``last_seq``, ``deleted``.
    """
    keys = _keys(spec)
    payload = list(spec.payload)
    has_deleted = "deleted" in stored.columns
    s = stored.select(
        *keys,
        *payload,
        F.col("last_ts").alias("_v_ts"),
        F.col("last_seq").alias("_v_seq"),
        (F.coalesce(F.col("deleted"), F.lit(False)) if has_deleted else F.lit(False)).alias("deleted"),
        F.lit(1).alias("_stored"),
        (F.col(stored_stamp) if stored_stamp and stored_stamp in stored.columns else F.lit(None).cast("timestamp")).alias("_stamp"),
    )
    if changes is None:
        best = latest_per_key(s, spec, order=("_v_ts", "_v_seq", "_stored", "_stamp"))
        return best.select(*keys, *payload, F.col("_v_ts").alias("last_ts"), F.col("_v_seq").alias("last_seq"), "deleted")
    c = changes.select(
        *keys,
        *payload,
        F.col("ts_ms").alias("_v_ts"),
        F.col("seq").alias("_v_seq"),
        (F.col("op") == "d").alias("deleted"),
        F.lit(0).alias("_stored"),
        F.lit(None).cast("timestamp").alias("_stamp"),
    )
    both = s.unionByName(c)
    best = latest_per_key(both, spec, order=("_v_ts", "_v_seq", "_stored", "_stamp"))
    return best.select(
        *keys, *payload, F.col("_v_ts").alias("last_ts"), F.col("_v_seq").alias("last_seq"), "deleted"
    )


def visible(state: DataFrame) -> DataFrame:
    """Rows readers see: those not marked deleted."""
    return state.where(~F.col("deleted")).drop("deleted")
