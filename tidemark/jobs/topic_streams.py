"""Continuous jobs over the raw topics, run to the end of the stored records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.jobs.topic import ACCOUNTS_TOPIC, CONTACT_TOPIC_IMAGE, CONTACTS_FROM_TOPIC, CONTACTS_TOPIC
from tidemark.session import new_work_dir
from tidemark.sinks.commits import CommitStore, read_versioned
from tidemark.spec import ACCOUNT_IMAGE, ACCOUNTS, TableSpec
from tidemark.streaming import topics as S
from tidemark.tables import table_path

INVOICES_TOPIC = "srv7.C__BILLING.INVOICES"
# Image of INVOICES records; amounts are decimal text.
INVOICE_IMAGE = T.StructType(
    [
        T.StructField("INVOICE_NO", T.LongType()),
        T.StructField("ACCOUNT_ID", T.LongType()),
        T.StructField("AMOUNT", T.StringType()),
        T.StructField("STATUS", T.StringType()),
    ]
)
INVOICES = TableSpec(
    key=("invoice_no",), payload=("account_id", "amount", "status"), image_fields={f.name.lower(): f.name for f in INVOICE_IMAGE.fields}
)
TOPIC_TABLES = {
    ACCOUNTS_TOPIC: (ACCOUNTS, ACCOUNT_IMAGE),
    CONTACTS_TOPIC: (CONTACTS_FROM_TOPIC, CONTACT_TOPIC_IMAGE),
    INVOICES_TOPIC: (INVOICES, INVOICE_IMAGE),
}
REPLICA_ROW = {
    "id": "bigint", "account_id": "bigint", "contact_no": "int", "invoice_no": "bigint", "name": "string", "email": "string",
    "full_name": "string", "phone": "string", "channel": "string", "amount": "decimal(12,2)", "status": "string", "last_ts": "bigint",
}


def _records(spark: SparkSession, folder: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # a file stream takes a table stored as a single file only by a pattern
    return S.stream_records(spark, table_path(folder, "topic_record[s]"))


def stream_land_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts topic landed continuously as an hourly change log, read back."""
    root = new_work_dir(spark, "landed-changes")
    for query in S.land_changes(_records(spark, folder), root, new_work_dir(spark, "landed-changes-ck"), ACCOUNTS_TOPIC, available_now=True):
        query.awaitTermination()
    hours = "year int, month int, day int, hour int"
    image = "struct<ID: bigint, NAME: string, EMAIL: string>"
    schema = f"partition int, offset bigint, before {image}, after {image}, op string, ts_ms bigint, record_ts timestamp, {hours}"
    return spark.read.schema(schema).parquet(f"{root}/{ACCOUNTS_TOPIC}")


STREAM_LAND_CHANGE_LOG_SQL = """
WITH p AS (SELECT partition, "offset", timestamp, TRY(decode(value)::JSON) AS j FROM topic_records
           WHERE topic = 'srv7.C__APPSYNC.ACCOUNTS' AND value IS NOT NULL)
SELECT partition, "offset",
  json_transform(j->'$.before', '{"ID":"BIGINT","NAME":"VARCHAR","EMAIL":"VARCHAR"}') AS before,
  json_transform(j->'$.after', '{"ID":"BIGINT","NAME":"VARCHAR","EMAIL":"VARCHAR"}') AS after,
  j->>'$.op' AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms, timestamp AS record_ts,
  year(timestamp) AS year, month(timestamp) AS month, day(timestamp) AS day, hour(timestamp) AS hour
FROM p WHERE json_type(j) = 'OBJECT'
"""


def stream_account_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the current, live and deleted account tables, kept straight from the topic."""
    root = new_work_dir(spark, "account-tables")
    for query in S.maintain_account_tables(_records(spark, folder), root, new_work_dir(spark, "account-tables-ck"), ACCOUNTS_TOPIC, available_now=True):
        query.awaitTermination()
    rows = [S.read_account_table(spark, root, name).select(F.lit(name).alias("table_name"), "id", "name", "email", "last_op", "last_ts") for name in S.ACCOUNT_TABLES]
    return reduce(DataFrame.unionByName, rows)


STREAM_ACCOUNT_TABLES_SQL = """
WITH p AS (SELECT ("offset", partition) AS pos, TRY(decode(value)::JSON) AS j FROM topic_records
           WHERE topic = 'srv7.C__APPSYNC.ACCOUNTS' AND value IS NOT NULL),
f AS (SELECT pos, CAST(COALESCE(j->>'$.after.ID', j->>'$.before.ID') AS BIGINT) AS id, COALESCE(j->>'$.after.NAME', j->>'$.before.NAME') AS name,
             COALESCE(j->>'$.after.EMAIL', j->>'$.before.EMAIL') AS email, j->>'$.op' AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms
      FROM p WHERE json_type(j) = 'OBJECT'),
s AS (SELECT id, arg_max(name, pos) FILTER (WHERE name IS NOT NULL) AS name, arg_max(email, pos) FILTER (WHERE email IS NOT NULL) AS email,
             arg_max(op, pos) FILTER (WHERE op IS NOT NULL) AS last_op, arg_max(ts_ms, pos) FILTER (WHERE ts_ms IS NOT NULL) AS last_ts
      FROM f WHERE id IS NOT NULL GROUP BY id)
SELECT 'accounts_current' AS table_name, * FROM s
UNION ALL SELECT 'accounts_live', * FROM s WHERE last_op IN ('c', 'u')
UNION ALL SELECT 'accounts_deleted', * FROM s WHERE last_op = 'd'
"""


def stream_replicate_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three replicas that one job keeps from the raw topics."""
    root = new_work_dir(spark, "topic-replicas")
    S.replicate_topics(_records(spark, folder), root, new_work_dir(spark, "topic-replicas-ck"), TOPIC_TABLES, available_now=True).awaitTermination()
    rows = []
    for topic, (spec, _) in TOPIC_TABLES.items():
        kept = read_versioned(CommitStore(spark, f"{root}/{topic}"), spec=spec)
        rows.append(kept.select(F.lit(topic).alias("topic"), *[(F.col(c) if c in kept.columns else F.lit(None)).cast(t).alias(c) for c, t in REPLICA_ROW.items()]))
    return reduce(DataFrame.unionByName, rows)


STREAM_REPLICATE_ALL_TABLES_SQL = """
WITH p AS (SELECT topic, partition, "offset", TRY(decode(value)::JSON) AS j FROM topic_records WHERE value IS NOT NULL),
i AS (SELECT topic, partition, "offset", CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->'$.after' ELSE j->'$.before' END AS r,
             j->>'$.op' AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms FROM p WHERE json_type(j) = 'OBJECT'),
f AS (SELECT topic, partition, "offset", op, ts_ms, CAST(r->>'$.ID' AS BIGINT) AS id, CAST(r->>'$.ACCOUNT_ID' AS BIGINT) AS account_id,
             CAST(r->>'$.CONTACT_NO' AS INTEGER) AS contact_no, CAST(r->>'$.INVOICE_NO' AS BIGINT) AS invoice_no, r->>'$.NAME' AS name,
             r->>'$.EMAIL' AS email, r->>'$.FULL_NAME' AS full_name, r->>'$.PHONE' AS phone, r->>'$.CHANNEL' AS channel,
             CAST(r->>'$.AMOUNT' AS DECIMAL(12, 2)) AS amount, r->>'$.STATUS' AS status
      FROM i WHERE op IN ('r', 'c', 'u', 'd')),
k AS (SELECT *, CASE WHEN topic LIKE '%.ACCOUNTS' AND id IS NOT NULL THEN concat_ws('|', id)
                     WHEN topic LIKE '%.CONTACTS' AND account_id IS NOT NULL AND contact_no IS NOT NULL THEN concat_ws('|', account_id, contact_no)
                     WHEN topic LIKE '%.INVOICES' AND invoice_no IS NOT NULL THEN concat_ws('|', invoice_no) END AS k FROM f),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, k ORDER BY ts_ms DESC NULLS LAST, partition DESC, "offset" DESC) AS rn FROM k WHERE k IS NOT NULL)
SELECT topic, id, account_id, contact_no, invoice_no, name, email, full_name, phone, channel, amount, status, ts_ms AS last_ts
FROM w WHERE rn = 1 AND op <> 'd'
"""
