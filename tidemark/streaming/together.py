"""Replicas of several tables, published at one source time.

Logs reach the lake at different speeds, so replicas that are each as new as
possible do not fit together: an order may point to an account that is still
on its way.  Here a change is published once every log has got as far as its
time; until then it waits.

Under one root are ``<table>/published`` (versions up to the common time),
``<table>/waiting`` and ``progress``.  A micro-batch writes its commit of
``progress`` last, and readers go by that, so they see all tables at the same
time, and a micro-batch repeated after a crash changes nothing for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import envelope as E
from tidemark.operators.latest import latest_per_key
from tidemark.sinks.commits import CommitStore, compact_after, first_stream_commit, read_versioned, stream_commit
from tidemark.spec import TableSpec

BUCKETS = 16


def _stores(spark: SparkSession, root: str, table: str, spec: TableSpec) -> tuple[CommitStore, CommitStore]:
    return CommitStore(spark, f"{root}/{table}/published", (BUCKETS, spec.key)), CommitStore(spark, f"{root}/{table}/waiting")


def replicate_together(
    logs: dict[str, tuple[DataFrame, TableSpec]], root: str, checkpoint: str,
    trigger: str = "10 seconds", available_now: bool = False, compact_every: int | None = 360,
) -> StreamingQuery:
    """Keep a replica of every log in step with the others, deletes remembered; read them with :func:`read_together`.

    All logs are one stream with one checkpoint.  The common time is the least
    of their greatest change times; before every log has a change, nothing is published.
    """
    changes = {table: E.only_ops(E.drop_invalid(E.flatten(log, spec), spec), ("r", "c", "u", "d")) for table, (log, spec) in logs.items()}
    tagged = [
        df.select(F.lit(table).alias("table"), "ts_ms", *[F.struct(*df.columns).alias(t) if t == table else F.lit(None).cast(other.schema).alias(t) for t, other in changes.items()])
        for table, df in changes.items()
    ]
    stream = reduce(DataFrame.unionByName, tagged)
    first = first_stream_commit(stream.sparkSession, checkpoint, f"{root}/progress")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, stream_commit(first, batch_id)
        progress = CommitStore(spark, f"{root}/progress")
        earlier = [c for c in progress.commits() if c < n]
        batch = batch.persist()
        try:
            marks = progress.read_commit(earlier[-1]).select("table", "ts_ms") if earlier else None
            seen = batch.select("table", "ts_ms")
            marks = {r["table"]: r["ts_ms"] for r in (seen if marks is None else seen.unionByName(marks)).groupBy("table").agg(F.max("ts_ms").alias("ts_ms")).collect()}
            as_of = min(marks.values()) if len(marks) == len(logs) else None
            for table, (_, spec) in logs.items():
                published, waiting = _stores(spark, root, table, spec)
                rows = batch.where(F.col("table") == table).select(f"{table}.*")
                if earlier:
                    rows = rows.unionByName(waiting.read_commit(earlier[-1]))
                ready = F.lit(False) if as_of is None else F.col("ts_ms") <= as_of
                waiting.write(rows.where(~ready).dropDuplicates([*spec.key, "ts_ms", "seq"]), n, snapshot=True)
                newest = latest_per_key(rows.where(ready), spec)
                published.write(newest.select(*spec.columns, F.col("ts_ms").alias("last_ts"), F.col("seq").alias("last_seq"), (F.col("op") == "d").alias("deleted")), n)
            rows = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(ts).cast("bigint").alias("ts_ms"), F.lit(as_of).cast("bigint").alias("as_of")) for t, ts in marks.items()])
            progress.write(spark.range(1).select(F.inline(rows.cast("array<struct<table:string,ts_ms:bigint,as_of:bigint>>"))), n, snapshot=True)
        finally:
            batch.unpersist()
        for table, (_, spec) in logs.items():
            compact_after(_stores(spark, root, table, spec)[0], compact_every, spec, "versioned")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_together(spark: SparkSession, root: str, specs: dict[str, TableSpec]) -> tuple[int | None, dict[str, DataFrame]]:
    """The common source time (null before there is one) and the present rows of each table at that time."""
    progress = CommitStore(spark, f"{root}/progress")
    n = progress.latest()
    row = progress.read_commit(n).first()
    return row and row["as_of"], {table: read_versioned(_stores(spark, root, table, spec)[0], n, spec) for table, spec in specs.items()}
