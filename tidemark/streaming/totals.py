"""Totals per group, kept up to date from a change log without recounting.

Every micro-batch looks up what the keys it changes had contributed before,
takes that back, and adds what they contribute now.  What is taken back is
the stored row, not the change's before image, so lost, late and repeated
changes leave no trace in the totals.

Two tables are kept under one root: ``rows`` (each key's group and amounts,
with the version that set them) and ``totals``.  Both are written as the
micro-batch's own commit and derived from earlier ones only, so a
micro-batch repeated after a crash rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import envelope as E
from tidemark.operators.sizing import broadcast_if_small
from tidemark.sinks.commits import PRESENT, CommitStore, compact_after, first_stream_commit, read_keyed, read_versioned, stream_commit
from tidemark.spec import TableSpec
from tidemark.streaming.replicate import upsert_delta

#: Groups are one struct column, so that null group values are equal wherever groups are compared.
GROUPS = TableSpec(key=("group",), payload=())


def retractions(old: DataFrame | None, new: DataFrame, sums: list[str]) -> DataFrame:
    """Change of every group's ``rows`` and sums when ``new`` rows take the place of the ``old`` rows of their keys; deleted rows count nothing."""
    signed = new.where("not deleted").select("group", F.lit(1).alias("rows"), *[F.coalesce(c, F.lit(0).cast(new.schema[c].dataType)).alias(c) for c in sums])
    if old is not None:
        taken_back = old.where("not deleted").select("group", F.lit(-1).alias("rows"), *[(-F.coalesce(c, F.lit(0).cast(new.schema[c].dataType))).alias(c) for c in sums])
        signed = signed.unionByName(taken_back)
    return signed.groupBy("group").agg(F.sum("rows").alias("rows"), *[F.sum(c).alias(c) for c in sums])


def maintain_totals(
    envelopes: DataFrame, root: str, checkpoint: str, spec: TableSpec, by: dict[str, Column], sums: dict[str, Column],
    trigger: str = "10 seconds", available_now: bool = False, compact_every: int | None = 360,
) -> StreamingQuery:
    """Keep the number of rows and exact sums of every group of a replicated table.

    ``by`` and ``sums`` are named expressions over the columns of ``spec``;
    sums should be whole numbers or decimals, as fractions in floating point
    do not cancel exactly.  Only changes with operation ``r``, ``c``, ``u`` or
    ``d`` and a key count.  Read the result with :func:`read_totals`.
    """
    first = first_stream_commit(envelopes.sparkSession, checkpoint, f"{root}/rows", f"{root}/totals")
    keys = list(spec.key)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, stream_commit(first, batch_id)
        rows, totals = CommitStore(spark, f"{root}/rows"), CommitStore(spark, f"{root}/totals")
        started = any(c < n for c in totals.commits())
        group = F.struct(*[c.alias(name) for name, c in by.items()]).alias("group")
        latest = upsert_delta(E.only_ops(batch, ("r", "c", "u", "d")), spec)
        latest = latest.select(*keys, group, *[c.alias(name) for name, c in sums.items()], "last_ts", "last_seq", "deleted").persist()
        changed, old = latest, None
        try:
            if started:
                # one look at the stored rows gives both the version to beat and what is taken back
                stored = read_versioned(rows, n - 1, spec, include_deleted=True, only_keys=broadcast_if_small(latest.select(*keys)))
                stored = stored.select(*keys, F.struct("group", *sums, "last_ts", "last_seq", "deleted").alias("_stored"))
                newer = F.col("_stored").isNull() | (F.struct("last_ts", "last_seq") > F.struct("_stored.last_ts", "_stored.last_seq"))
                changed = latest.join(stored, keys, "left").where(newer).persist()
                old = changed.where("_stored is not null").select("_stored.*")
            delta = retractions(old, changed, list(sums))
            if started:
                delta = delta.persist()
                before = read_keyed(totals, n - 1, GROUPS, only_keys=broadcast_if_small(delta.select("group")))
                after = before.unionByName(delta).groupBy("group").agg(*[F.sum(c).cast(delta.schema[c].dataType).alias(c) for c in ("rows", *sums)])
            else:
                after = delta
            rows.write(changed.drop("_stored"), n)
            totals.write(after.withColumn(PRESENT, F.col("rows") > 0), n)
        finally:
            for df in (latest, *([changed, delta] if started else [])):
                df.unpersist()
        compact_after(rows, compact_every, spec, "versioned")
        compact_after(totals, compact_every, GROUPS, "keyed")

    writer = envelopes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored totals as of the newest finished micro-batch: group columns, ``rows`` and sums; groups without rows are absent."""
    return read_keyed(CommitStore(spark, f"{root}/totals"), spec=GROUPS).select("group.*", "*").drop("group")
