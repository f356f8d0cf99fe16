"""Capture-side jobs over full extracts of the CONTACTS source table.

Without access to the database's redo log, changes are captured by comparing
consecutive full extracts on the key: an initial snapshot emits ``r`` events,
and each later extract yields ``c``/``u``/``d`` events against the previous
one.  Events are then named for their topic and landed hourly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_work_dir
from tidemark.sinks import landing as LD
from tidemark.sources import snapshots as SN
from tidemark.spec import CONTACT_ROW, CONTACTS
from tidemark.tables import load

CONTACTS_TOPIC = "srv7.C__APPSYNC.CONTACTS"
_ROW = "account_id, contact_no, full_name, phone, tags, credit, modified_at"


def extracts(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "contact_snapshots")


def initial_snapshot(spark: SparkSession, folder: str, snap_id: int = 1) -> DataFrame:
    """Every row of the first extract as a snapshot-read event."""
    first = extracts(spark, folder).where(F.col("snap_id") == snap_id)
    return SN.initial_snapshot(first, CONTACTS, "taken_at")


INITIAL_SNAPSHOT_SQL = f"""
SELECT account_id, contact_no, 'r' AS op, epoch_us(taken_at) // 1000 AS ts_ms, NULL AS before,
       struct_pack(account_id, contact_no, full_name, phone, tags, credit, modified_at) AS after
FROM contact_snapshots WHERE snap_id = 1
"""


def capture_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Create, update and delete events between consecutive extracts."""
    return SN.snapshot_diff(extracts(spark, folder), CONTACTS, "snap_id", "taken_at")


#: Accounts whose contacts are compared as one range.
ACCOUNTS_IN_RANGE = 64


def capture_changed_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The same events, found by joining only those ranges of accounts whose digests differ."""
    return SN.snapshot_diff(extracts(spark, folder), CONTACTS, "snap_id", "taken_at", key_range=F.floor(F.col("account_id") / ACCOUNTS_IN_RANGE))


def _images(alias: str) -> str:
    return f"CASE WHEN {alias}.account_id IS NOT NULL THEN struct_pack({', '.join(f'{c} := {alias}.{c}' for c in _ROW.split(', '))}) END"


CAPTURE_CHANGED_RANGES_SQL = f"""
WITH t AS (SELECT snap_id, MAX(taken_at) AS taken, LEAD(snap_id) OVER (ORDER BY snap_id) AS next FROM contact_snapshots GROUP BY snap_id),
p AS (SELECT a.snap_id AS from_snap, a.next AS to_snap, b.taken FROM t a JOIN t b ON a.next = b.snap_id),
o AS (SELECT p.from_snap, s.* FROM contact_snapshots s JOIN p ON s.snap_id = p.from_snap),
n AS (SELECT p.from_snap, s.* FROM contact_snapshots s JOIN p ON s.snap_id = p.to_snap),
j AS (SELECT COALESCE(o.from_snap, n.from_snap) AS from_snap, COALESCE(o.account_id, n.account_id) AS account_id, COALESCE(o.contact_no, n.contact_no) AS contact_no,
             {_images("o")} AS before, {_images("n")} AS after
      FROM o FULL JOIN n ON o.from_snap = n.from_snap AND o.account_id = n.account_id AND o.contact_no = n.contact_no)
SELECT from_snap, to_snap, account_id, contact_no, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op,
       epoch_us(taken) // 1000 AS ts_ms, before, after
FROM j JOIN p USING (from_snap) WHERE before IS DISTINCT FROM after
"""
CAPTURE_SNAPSHOT_DIFF_SQL = CAPTURE_CHANGED_RANGES_SQL


def capture_and_land(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot, diff, name the topic and land the events hourly by change time; read back."""
    events = SN.capture_events(extracts(spark, folder), CONTACTS, "snap_id", "taken_at")
    path = f"{new_work_dir(spark, 'captured-contacts')}/{CONTACTS_TOPIC}"
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    LD.land_hourly(events, path, F.timestamp_millis("ts_ms"), spread=spread)
    image = T.StructType(list(CONTACT_ROW.fields))
    schema = T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("contact_no", T.IntegerType()),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("before", image),
            T.StructField("after", image),
        ]
    )
    back = LD.read_landed(spark, path, schema).withColumn("topic", F.lit(CONTACTS_TOPIC))
    return back.select("topic", "account_id", "contact_no", "op", "ts_ms", "before", "after", "year", "month", "day", "hour")
