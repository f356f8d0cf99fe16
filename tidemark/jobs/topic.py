"""Jobs over the raw change topic and the consumers' committed offsets.

Records carry the columns of Spark's Kafka source, so the same code runs on
``spark.readStream.format("kafka")`` output where the connector is deployed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import envelope as E
from tidemark.operators import latest as L
from tidemark.operators.as_of import DAY_MS
from tidemark.operators.sequence import neighbours, prior_max
from tidemark.operators.sizing import broadcast_if_small
from tidemark.plans import catalog as C
from tidemark.session import new_work_dir
from tidemark.sinks import landing as LD
from tidemark.sources import topic as TP
from tidemark.sources.fields import field_history
from tidemark.spec import ACCOUNTS, TableSpec
from tidemark.tables import load

ACCOUNTS_TOPIC = "srv7.C__APPSYNC.ACCOUNTS"
CONTACTS_TOPIC = "srv7.C__APPSYNC.CONTACTS"
ROUTED_TABLES = ["C##APPSYNC.ACCOUNTS", "C##APPSYNC.CONTACTS"]
TOPIC_PREFIX = "srv7"

# Image of CONTACTS records on the topic; CHANNEL was added to the source mid-month.
CONTACT_TOPIC_IMAGE = T.StructType(
    [
        T.StructField("ACCOUNT_ID", T.LongType()),
        T.StructField("CONTACT_NO", T.IntegerType()),
        T.StructField("FULL_NAME", T.StringType()),
        T.StructField("PHONE", T.StringType()),
        T.StructField("CHANNEL", T.StringType()),
    ]
)
CONTACTS_FROM_TOPIC = TableSpec(
    key=("account_id", "contact_no"),
    payload=("full_name", "phone", "channel"),
    image_fields={"account_id": "ACCOUNT_ID", "contact_no": "CONTACT_NO", "full_name": "FULL_NAME", "phone": "PHONE", "channel": "CHANNEL"},
)


def records(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "topic_records")


def _quarantine(bad: DataFrame, spark: SparkSession, name: str) -> str:
    path = new_work_dir(spark, name)
    bad.write.mode("overwrite").parquet(path)
    return path


def decode_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed envelopes of the accounts topic; unparsable values go to a quarantine folder."""
    env, bad = TP.decode(records(spark, folder), topic=ACCOUNTS_TOPIC)
    _quarantine(bad, spark, "quarantine-accounts")
    return env.select("partition", "offset", "before", "after", "op", "ts_ms", "record_ts")


DECODE_TOPIC_SQL = """
WITH p AS (SELECT partition, "offset", timestamp, TRY(decode(value)::JSON) AS j FROM topic_records
           WHERE topic = 'srv7.C__APPSYNC.ACCOUNTS' AND value IS NOT NULL)
SELECT partition, "offset",
  json_transform(j->'$.before', '{"ID":"BIGINT","NAME":"VARCHAR","EMAIL":"VARCHAR"}') AS before,
  json_transform(j->'$.after', '{"ID":"BIGINT","NAME":"VARCHAR","EMAIL":"VARCHAR"}') AS after,
  j->>'$.op' AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms, timestamp AS record_ts
FROM p WHERE json_type(j) = 'OBJECT'
"""


def drop_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records without tombstones."""
    return E.drop_tombstones(records(spark, folder))


DROP_TOMBSTONES_SQL = "SELECT * FROM topic_records WHERE value IS NOT NULL"


def land_topic_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Land non-tombstone records as Parquet per topic and UTC hour; read them back."""
    path = new_work_dir(spark, "landed-topic")
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    LD.land_topics_hourly(E.drop_tombstones(records(spark, folder)), path, spread=spread)
    schema = T.StructType([T.StructField(c, t) for c, t in [("partition", T.IntegerType()), ("offset", T.LongType()), ("value", T.BinaryType())]])
    back = LD.read_topics(spark, path, lambda topic: LD.read_landed(spark, topic, schema))
    return back.select("topic", "partition", "offset", "value", "year", "month", "day", "hour")


LAND_TOPIC_HOURLY_SQL = """
SELECT topic, partition, "offset", value, strftime(timestamp, '%Y') AS year, strftime(timestamp, '%m') AS month,
       strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour
FROM topic_records WHERE value IS NOT NULL
"""


def land_rolled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land records in files closed at 500 records, 30 s of record time or a new hour; one row per file."""
    path = new_work_dir(spark, "rolled-files")
    return LD.land_rolled_files(E.drop_tombstones(records(spark, folder)), path, 500, 30_000)


def land_other_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Land records as Avro and JSON lines per topic partition; the Avro copy read back as text."""
    root = new_work_dir(spark, "other-formats")
    LD.land_other_formats(E.drop_tombstones(records(spark, folder)), f"{root}/avro", f"{root}/json")
    back = LD.read_avro(spark, f"{root}/avro")
    return back.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp"
    )


LAND_OTHER_FORMATS_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM topic_records WHERE value IS NOT NULL
"""


def route_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the listed source tables with the topic named from prefix, schema and table."""
    return TP.route(records(spark, folder), ROUTED_TABLES, TOPIC_PREFIX)


ROUTE_TABLES_SQL = """
WITH p AS (SELECT topic, partition, "offset", TRY(decode(value)::JSON) AS j FROM topic_records WHERE value IS NOT NULL)
SELECT topic, partition, "offset", 'srv7.' || replace(j->>'$.source.schema', '#', '_') || '.' || (j->>'$.source.table') AS routed_topic
FROM p WHERE j IS NOT NULL AND (j->>'$.source.schema') || '.' || (j->>'$.source.table') IN ('C##APPSYNC.ACCOUNTS', 'C##APPSYNC.CONTACTS')
"""


def compact_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Log compaction: each key's newest record per topic partition; tombstoned keys removed."""
    return TP.compact(records(spark, folder))


COMPACT_TOPIC_SQL = """
SELECT topic, partition, decode(key) AS key, "offset", value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
  FROM topic_records WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


def topic_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, tombstones, unparsable values, offset and time ranges."""
    return TP.partition_counts(records(spark, folder))


TOPIC_PARTITION_COUNTS_SQL = """
SELECT topic, partition, COUNT(*) AS records, COUNT(*) FILTER (WHERE value IS NULL) AS tombstones,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND TRY(json_type(decode(value)::JSON)) IS DISTINCT FROM 'OBJECT') AS invalid,
       MIN("offset") AS first_offset, MAX("offset") AS last_offset, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM topic_records GROUP BY topic, partition
"""


def topic_state_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table rebuilt straight from its topic: decode, rank, drop deleted keys."""
    env, bad = TP.decode(records(spark, folder), topic=ACCOUNTS_TOPIC)
    _quarantine(bad, spark, "quarantine-rebuild")
    flat = env.select(
        *[E.image_value(ACCOUNTS, c, "row").alias(c) for c in ACCOUNTS.columns], "op", "ts_ms", "partition", "offset"
    )
    flat = E.drop_invalid(flat, ACCOUNTS, require_op=True)
    latest = L.latest_per_key(flat, ACCOUNTS, order=("ts_ms", "partition", "offset"))
    return latest.where(F.col("op").isin("r", "c", "u")).select("id", "name", "email", F.col("ts_ms").alias("last_ts"))


TOPIC_STATE_REBUILD_SQL = """
WITH p AS (SELECT partition, "offset", TRY(decode(value)::JSON) AS j FROM topic_records
           WHERE topic = 'srv7.C__APPSYNC.ACCOUNTS' AND value IS NOT NULL),
f AS (SELECT partition, "offset",
        CAST(CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->>'$.after.ID' ELSE j->>'$.before.ID' END AS BIGINT) AS id,
        CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->>'$.after.NAME' ELSE j->>'$.before.NAME' END AS name,
        CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->>'$.after.EMAIL' ELSE j->>'$.before.EMAIL' END AS email,
        j->>'$.op' AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms
      FROM p WHERE j IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts_ms DESC, partition DESC, "offset" DESC) AS rn
      FROM f WHERE id IS NOT NULL AND op IS NOT NULL)
SELECT id, name, email, ts_ms AS last_ts FROM r WHERE rn = 1 AND op IN ('r', 'c', 'u')
"""


def decode_topic_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The contacts topic decoded into one schema; records older than CHANNEL read it as null."""
    env, bad = TP.decode(records(spark, folder), image=CONTACT_TOPIC_IMAGE, topic=CONTACTS_TOPIC)
    _quarantine(bad, spark, "quarantine-contacts")
    return env.select(
        "partition", "offset", *[E.image_value(CONTACTS_FROM_TOPIC, c, "row").alias(c) for c in CONTACTS_FROM_TOPIC.columns], "op", "ts_ms"
    )


DECODE_TOPIC_DRIFT_SQL = """
WITH p AS (SELECT partition, "offset", TRY(decode(value)::JSON) AS j FROM topic_records
           WHERE topic = 'srv7.C__APPSYNC.CONTACTS' AND value IS NOT NULL),
i AS (SELECT partition, "offset", CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->'$.after' ELSE j->'$.before' END AS img,
             j->>'$.op' AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms FROM p WHERE json_type(j) = 'OBJECT')
SELECT partition, "offset", CAST(img->>'$.ACCOUNT_ID' AS BIGINT) AS account_id, CAST(img->>'$.CONTACT_NO' AS INTEGER) AS contact_no,
       img->>'$.FULL_NAME' AS full_name, img->>'$.PHONE' AS phone, img->>'$.CHANNEL' AS channel, op, ts_ms
FROM i
"""


def topic_schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every source table as the raw topics show them, stored as tables; misfits are stored with their first record."""
    root = new_work_dir(spark, "schema-history")
    C.ensure_database(spark, "cdc")
    C.save_table(field_history(records(spark, folder)), "cdc.topic_fields", f"{root}/fields")
    history = spark.table("cdc.topic_fields")
    C.save_table(history.where("first_misfit is not null").select("topic", "field", "types", "first_misfit.*"), "cdc.topic_field_misfits", f"{root}/misfits")
    return history.drop("first_misfit")


TOPIC_SCHEMA_HISTORY_SQL = """
WITH p AS (SELECT topic, partition, "offset", timestamp, TRY(decode(value)::JSON) AS j FROM topic_records WHERE value IS NOT NULL),
i AS (SELECT *, UNNEST([j->'$.before', j->'$.after']) AS image FROM p WHERE json_type(j) = 'OBJECT'),
f AS (SELECT topic, partition, "offset", timestamp, image, UNNEST(json_keys(image)) AS field FROM i WHERE json_type(image) = 'OBJECT'),
t AS (SELECT *, CASE json_type(json_extract(image, concat('$."', field, '"'))) WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' END AS type FROM f),
g AS (SELECT topic, field, COALESCE(list_sort(list(DISTINCT type) FILTER (WHERE type IS NOT NULL)), []) AS types,
             COUNT(DISTINCT (partition, "offset")) AS records, MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen FROM t GROUP BY ALL)
SELECT topic, field, types, CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['decimal', 'integer'] THEN 'decimal' ELSE 'string' END AS read_as,
       records, first_seen, last_seen FROM g
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and topic partition: log end offset, committed offset and the gap."""
    ends = records(spark, folder).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    commits = load(spark, folder, "consumer_commits")
    last = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed_offset")
    )
    j = last.join(ends, ["topic", "partition"], "left")
    return j.select(
        "group_id", "topic", "partition", "log_end_offset", "committed_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
    )


CONSUMER_LAG_SQL = """
WITH e AS (SELECT topic, partition, MAX("offset") + 1 AS log_end_offset FROM topic_records GROUP BY ALL),
c AS (SELECT group_id, topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
      FROM consumer_commits GROUP BY ALL)
SELECT c.group_id, c.topic, c.partition, e.log_end_offset, c.committed_offset, e.log_end_offset - c.committed_offset AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c.partition = e.partition
"""


def offset_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Commits whose offset fell below the group's previous commit on the same partition."""
    commits = load(spark, folder, "consumer_commits").withColumn("_at", F.unix_millis("commit_ts"))
    prev = neighbours(commits, ["group_id", "topic", "partition"], ["_at", "commit_ts", "committed_offset"], [], DAY_MS, next=None)
    prev = prev.withColumn("previous_offset", F.col("_prev.committed_offset"))
    resets = prev.where(F.col("committed_offset") < F.col("previous_offset"))
    return resets.select(
        "group_id", "topic", "partition", "commit_ts", "committed_offset", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound"),
    )


OFFSET_RESETS_SQL = """
WITH p AS (SELECT *, LAG(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset) AS previous_offset
           FROM consumer_commits)
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_offset, previous_offset - committed_offset AS rewound
FROM p WHERE committed_offset < previous_offset
"""


#: Offsets of a partition that are scanned as one piece.
OFFSETS_A_SCAN = 1_000_000


def reading_delays(records: DataFrame, commits: DataFrame) -> DataFrame:
    """When each group had read each record of the partitions it reads: ``read_at`` (ms), null if it never did, and ``delay_ms``.

    A record is read by the earliest commit of a greater offset.  Records and
    commits are lined up by falling offset and scanned once for the earliest
    commit so far; a busy partition is scanned in pieces.
    """
    pair = ["group_id", "topic", "partition"]
    commits = commits.select(*pair, (-2 * F.col("committed_offset")).alias("place"), (-F.unix_millis("commit_ts")).alias("earliest"), F.lit(None).cast("timestamp").alias("timestamp"))
    readers = broadcast_if_small(commits.select(*pair).distinct())
    # a commit of the next offset comes just before the record
    asked = records.select("topic", "partition", "offset", "timestamp").join(readers, ["topic", "partition"])
    asked = asked.select(*pair, (-2 * F.col("offset") - 1).alias("place"), F.lit(None).cast("bigint").alias("earliest"), "timestamp")
    found = prior_max(commits.unionByName(asked), pair, "place", "earliest", 2 * OFFSETS_A_SCAN, name="_read").where("timestamp is not null")
    read_at = -F.col("_read")
    return found.select(*pair, "timestamp", read_at.alias("read_at"), F.when(read_at.isNotNull(), F.greatest(read_at - F.unix_millis("timestamp"), F.lit(0))).alias("delay_ms"))


def consumer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group, topic partition and UTC day: how long records waited until the group had read them."""
    delays = reading_delays(records(spark, folder), load(spark, folder, "consumer_commits"))
    return delays.groupBy("group_id", "topic", "partition", F.date_format("timestamp", "yyyy-MM-dd").alias("day")).agg(
        F.count("*").alias("records"), F.count_if(F.col("read_at").isNull()).alias("unread"), F.avg("delay_ms").alias("avg_delay_ms"), F.max("delay_ms").alias("max_delay_ms")
    )


CONSUMER_DELAY_SQL = """
WITH g AS (SELECT DISTINCT group_id, topic, partition FROM consumer_commits),
r AS (SELECT g.group_id, t.topic, t.partition, t.timestamp,
             (SELECT MIN(c.commit_ts) FROM consumer_commits c WHERE c.group_id = g.group_id AND c.topic = t.topic AND c.partition = t.partition
              AND c.committed_offset > t."offset") AS read_at
      FROM topic_records t JOIN g ON g.topic = t.topic AND g.partition = t.partition),
d AS (SELECT *, GREATEST(epoch_us(read_at) // 1000 - epoch_us(timestamp) // 1000, 0) AS delay FROM r)
SELECT group_id, topic, partition, strftime(timestamp, '%Y-%m-%d') AS day, COUNT(*) AS records, COUNT(*) FILTER (WHERE read_at IS NULL) AS unread,
       AVG(delay) FILTER (WHERE read_at IS NOT NULL) AS avg_delay_ms, MAX(delay) FILTER (WHERE read_at IS NOT NULL) AS max_delay_ms
FROM d GROUP BY ALL
"""
