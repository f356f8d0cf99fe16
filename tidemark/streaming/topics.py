"""Continuous jobs that start from the raw change topics.

All take a stream of topic records with the columns of Spark's Kafka source,
resume from their checkpoint, and put values that are not JSON objects into a
quarantine with their topic, partition and offset:

* ``land_changes`` writes the typed change log that batch runs read;
* ``maintain_account_tables`` keeps the current, live and deleted tables;
* ``replicate_topics`` keeps one replica for each source table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.operators import envelope as E
from tidemark.sinks.commits import PRESENT, CommitStore, compact_after, first_stream_commit, read_keyed, stream_commit
from tidemark.sinks.landing import HOUR_COLUMNS, with_hour_dirs
from tidemark.sources.registry import decode_framed
from tidemark.sources.topic import decode, split_parsable
from tidemark.spec import ACCOUNT_IMAGE, ACCOUNTS, TableSpec
from tidemark.streaming.current_state import LIVE_OPS, current_state, keep_state_on_disk
from tidemark.streaming.replicate import upsert_delta

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
#: Stored account tables and the last operations that keep a row in them (None: any).
ACCOUNT_TABLES = {"accounts_current": None, "accounts_live": LIVE_OPS, "accounts_deleted": ("d",)}


def stream_records(spark: SparkSession, path: str | None = None, servers: str | None = None, topics: Iterable[str] = ()) -> DataFrame:
    """Topic records as a stream: from Parquet files under ``path``, or from a Kafka cluster (needs Spark's connector)."""
    if path:
        return spark.readStream.schema(RECORD_SCHEMA).parquet(path)
    source = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    return source.option("startingOffsets", "earliest").load()


def _start(writer: DataStreamWriter, checkpoint: str, trigger: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def _quarantine(bad: DataFrame, root: str, checkpoint: str, trigger: str, available_now: bool) -> StreamingQuery:
    return _start(bad.writeStream.format("parquet").option("path", f"{root}/quarantine"), f"{checkpoint}/quarantine", trigger, available_now)


def land_changes(
    records: DataFrame, root: str, checkpoint: str, topic: str, image: T.StructType = ACCOUNT_IMAGE,
    trigger: str = "60 seconds", available_now: bool = False, max_records: int = 500, schemas: dict[int, str] | None = None,
) -> list[StreamingQuery]:
    """Land a topic's changes once each under ``<root>/<topic>/year=/month=/day=/hour=`` of their record time.

    Values are JSON, or with ``schemas`` Avro with a schema-registry header;
    these are the schemas by number, and changes then keep their ``schema_id``.

    Waiting records are written at every trigger, in files of at most
    ``max_records``.  The file sink's own log makes a repeated micro-batch
    harmless.  Every task writes the hours of its own rows, so a busy hour
    needs no shuffle.
    """
    changes, bad = decode(records, image, topic, objects=True) if schemas is None else decode_framed(records, schemas, image, topic)
    rows = with_hour_dirs(changes.select("partition", "offset", *(["schema_id"] if schemas else []), "before", "after", "op", "ts_ms", "record_ts"), "record_ts")
    writer = rows.writeStream.format("parquet").partitionBy(*HOUR_COLUMNS).option("maxRecordsPerFile", max_records).option("path", f"{root}/{topic}")
    return [_start(writer, f"{checkpoint}/landed", trigger, available_now), _quarantine(bad, root, checkpoint, trigger, available_now)]


def maintain_account_tables(
    records: DataFrame, root: str, checkpoint: str, topic: str,
    trigger: str = "10 seconds", available_now: bool = False, compact_every: int | None = 360,
) -> list[StreamingQuery]:
    """Keep the tables of ``ACCOUNT_TABLES`` under ``root``; read them with :func:`read_account_table`.

    Each micro-batch writes the changed accounts to every table: as a row
    where the table lists them, else as a marker that they left it.
    """
    spark = records.sparkSession
    keep_state_on_disk(spark)
    changes, bad = decode(records, topic=topic, objects=True)
    first = first_stream_commit(spark, f"{checkpoint}/tables", *[f"{root}/{name}" for name in ACCOUNT_TABLES])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, ops in ACCOUNT_TABLES.items():
                listed = F.lit(True) if ops is None else F.coalesce(F.col("last_op").isin(list(ops)), F.lit(False))
                store = CommitStore(batch.sparkSession, f"{root}/{name}")
                store.write(batch.withColumn(PRESENT, listed), stream_commit(first, batch_id))
                compact_after(store, compact_every, ACCOUNTS, "keyed")
        finally:
            batch.unpersist()

    state = current_state(changes.withColumn("seq", F.struct("offset", "partition")))
    tables = _start(state.writeStream.outputMode("update").foreachBatch(write), f"{checkpoint}/tables", trigger, available_now)
    return [tables, _quarantine(bad, root, checkpoint, trigger, available_now)]


def read_account_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the stored account tables as of its newest finished micro-batch."""
    return read_keyed(CommitStore(spark, f"{root}/{name}"))


def replicate_topics(
    records: DataFrame, root: str, checkpoint: str, tables: dict[str, tuple[TableSpec, T.StructType]],
    trigger: str = "10 seconds", available_now: bool = False, compact_every: int | None = 360,
) -> StreamingQuery:
    """Keep a replica of every topic in ``tables`` under ``<root>/<topic>``, deletes remembered.

    A change wins by (change time, partition, offset), so batching, order and
    redelivery do not matter.  ``<root>/lineage`` records the rows that each
    micro-batch read from and wrote for every topic.  A repeated micro-batch
    rewrites its own commit of each.
    """
    first = first_stream_commit(records.sparkSession, checkpoint, *[f"{root}/{topic}" for topic in tables])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, stream_commit(first, batch_id)
        batch = batch.where(F.col("topic").isin(list(tables))).persist()
        try:
            read = {r["topic"]: r["count"] for r in batch.groupBy("topic").count().collect()}
            counts = []
            for topic, (spec, image) in tables.items():
                changes, _ = decode(batch, image, topic, objects=True)
                changes = E.only_ops(changes.withColumn("seq", F.struct("partition", "offset")), ("r", "c", "u", "d"))
                store = CommitStore(spark, f"{root}/{topic}")
                store.write(upsert_delta(changes, spec), n)
                counts += [(n, "input", topic, read.get(topic, 0)), (n, "output", topic, store.read_commit(n).count())]
                compact_after(store, compact_every, spec, "versioned")
            CommitStore(spark, f"{root}/quarantine").write(split_parsable(batch, objects=True)[1], n)
            CommitStore(spark, f"{root}/lineage").write(spark.createDataFrame(counts, "run bigint, role string, dataset string, rows bigint"), n)
        finally:
            batch.unpersist()

    return _start(records.writeStream.foreachBatch(write), checkpoint, trigger, available_now)
