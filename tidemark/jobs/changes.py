"""Jobs over the landed ACCOUNTS change log: flatten, filter, rank, as-of state.

The log is read once per job; filters on ``ts_ms`` are literals so they are
pushed into the Parquet scan, and only the columns a job needs are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import relative_cutoff_ms
from tidemark.operators import envelope as E
from tidemark.operators import latest as L
from tidemark.operators import watermark as WM
from tidemark.operators.as_of import DAY_MS, states_as_of
from tidemark.spec import ACCOUNTS
from tidemark.tables import load

PROGRESS_TABLE = "accounts"

FLAT_ROW_SQL = """
SELECT seq,
       CASE WHEN after IS NOT NULL THEN after.ID ELSE before.ID END AS id,
       CASE WHEN after IS NOT NULL THEN after.NAME ELSE before.NAME END AS name,
       CASE WHEN after IS NOT NULL THEN after.EMAIL ELSE before.EMAIL END AS email,
       op, ts_ms
FROM change_events
"""

FLAT_COALESCE_SQL = """
SELECT seq,
       COALESCE(after.ID, before.ID) AS id,
       COALESCE(after.NAME, before.NAME) AS name,
       COALESCE(after.EMAIL, before.EMAIL) AS email,
       op, ts_ms
FROM change_events
"""

STORED_MARK_SQL = "(SELECT COALESCE(MAX(last_ts), 0) FROM load_progress WHERE table_name = 'accounts')"


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "change_events")


def flat_changes(spark: SparkSession, folder: str, image: str = "row") -> DataFrame:
    return E.flatten(change_log(spark, folder), ACCOUNTS, image)


def accounts_mark(spark: SparkSession, folder: str) -> int:
    """Stored high-water mark of the accounts table (exact name match)."""
    return WM.stored_watermark(load(spark, folder, "load_progress"), PROGRESS_TABLE)


def scan_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole landed log as stored, directory values as integers."""
    return change_log(spark, folder).select("seq", "before", "after", "op", "ts_ms", "year", "month", "day", "hour")


SCAN_CHANGE_LOG_SQL = "SELECT seq, before, after, op, ts_ms, year, month, day, hour FROM change_events"


def flatten_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Flat change rows, taking the after image whole when present."""
    return flat_changes(spark, folder, "row")


FLATTEN_ENVELOPE_SQL = FLAT_ROW_SQL


def flatten_envelope_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Flat change rows, field by field (an update to null shows the old value)."""
    return flat_changes(spark, folder, "coalesce")


FLATTEN_ENVELOPE_COALESCE_SQL = FLAT_COALESCE_SQL


def drop_invalid_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Flat changes with a key and an operation."""
    return E.drop_invalid(flat_changes(spark, folder), ACCOUNTS, require_op=True)


DROP_INVALID_CHANGES_SQL = f"SELECT * FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL AND op IS NOT NULL"


def filter_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Flat creates, updates and deletes only."""
    return E.only_ops(flat_changes(spark, folder), ("c", "u", "d"))


FILTER_OPS_SQL = f"SELECT * FROM ({FLAT_ROW_SQL}) WHERE op IN ('c', 'u', 'd')"


def changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """Flat changes strictly after the stored accounts mark."""
    mark = accounts_mark(spark, folder)
    return E.flatten(E.since(change_log(spark, folder), mark), ACCOUNTS)


CHANGES_SINCE_SQL = f"SELECT * FROM ({FLAT_ROW_SQL}) WHERE ts_ms > {STORED_MARK_SQL}"

AS_OF_CUTOFF_MS = 1773792000000  # 2026-03-18 00:00 UTC
AS_OF_LABEL = "state as of 2026-03-18 00:00 UTC"


def changes_before(spark: SparkSession, folder: str, cutoff_ms: int = AS_OF_CUTOFF_MS) -> DataFrame:
    """Flat changes strictly before a cutoff."""
    return E.flatten(E.before(change_log(spark, folder), cutoff_ms), ACCOUNTS)


CHANGES_BEFORE_SQL = f"SELECT * FROM ({FLAT_ROW_SQL}) WHERE ts_ms < {AS_OF_CUTOFF_MS}"


def rekey_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed, field-by-field changes hash-partitioned on the account key."""
    changes = E.flatten(change_log(spark, folder), ACCOUNTS, "coalesce")
    return E.rekey(changes.where(F.col("id").isNotNull()), ACCOUNTS)


REKEY_CHANGES_SQL = f"SELECT * FROM ({FLAT_COALESCE_SQL}) WHERE id IS NOT NULL"


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's newest change by (ts_ms, seq)."""
    changes = E.drop_invalid(flat_changes(spark, folder), ACCOUNTS, require_op=False)
    return L.latest_per_key(changes, ACCOUNTS)


LATEST_PER_KEY_SQL = f"""
SELECT seq, id, name, email, op, ts_ms FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL)
WHERE rn = 1
"""


def latest_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, each column's last non-null value in log order."""
    changes = E.flatten(change_log(spark, folder), ACCOUNTS, "coalesce").where(F.col("id").isNotNull())
    return L.latest_by_offset(changes, ACCOUNTS)


LATEST_BY_OFFSET_SQL = f"""
SELECT id,
       arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(op, seq) FILTER (WHERE op IS NOT NULL) AS last_op,
       arg_max(ts_ms, seq) FILTER (WHERE ts_ms IS NOT NULL) AS last_ts
FROM ({FLAT_COALESCE_SQL}) WHERE id IS NOT NULL GROUP BY id
"""


def with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Changes with their change time declared as a UTC event timestamp."""
    log = change_log(spark, folder)
    return E.with_event_time(log.select("seq", E.envelope_key(ACCOUNTS).alias("id"), "op", "ts_ms"))


WITH_EVENT_TIME_SQL = """
SELECT seq, CASE WHEN after IS NOT NULL THEN after.ID ELSE before.ID END AS id, op, ts_ms,
       make_timestamp(ts_ms * 1000) AS event_time
FROM change_events
"""


def log_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest change time in the whole log, or 0."""
    return WM.high_water(change_log(spark, folder), 0, name="max_ts")


LOG_HIGH_WATER_SQL = "SELECT COALESCE(MAX(ts_ms), 0) AS max_ts FROM change_events"


def read_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's stored mark, or 0."""
    return WM.read_watermarks(load(spark, folder, "load_progress"))


READ_WATERMARK_SQL = "SELECT table_name, COALESCE(MAX(last_ts), 0) AS last_ts FROM load_progress GROUP BY table_name"


def next_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts mark after the next increment."""
    mark = accounts_mark(spark, folder)
    inc = E.since(change_log(spark, folder), mark).where(E.image_value(ACCOUNTS, "id", "coalesce").isNotNull())
    return WM.high_water(inc, mark, name="last_ts")


NEXT_WATERMARK_SQL = f"""
SELECT COALESCE(MAX(ts_ms), {STORED_MARK_SQL}) AS last_ts FROM change_events
WHERE ts_ms > {STORED_MARK_SQL} AND COALESCE(after.ID, before.ID) IS NOT NULL
"""


def upsert_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Progress rows with the accounts row replaced by the log's high-water mark."""
    mark = WM.high_water(change_log(spark, folder), 0, name="last_ts")
    return WM.upsert_watermark(load(spark, folder, "load_progress"), PROGRESS_TABLE, mark)


UPSERT_WATERMARK_SQL = """
SELECT table_name, last_ts FROM load_progress WHERE table_name IS DISTINCT FROM 'accounts'
UNION ALL SELECT 'accounts', (SELECT MAX(ts_ms) FROM change_events)
"""


def scan_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The replica as stored."""
    return load(spark, folder, "replica_rows").select("id", "name", "email", "last_updated", "last_ts", "last_seq")


SCAN_REPLICA_SQL = "SELECT id, name, email, last_updated, last_ts, last_seq FROM replica_rows"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored replica rows, repeats counted."""
    return load(spark, folder, "replica_rows").agg(F.count(F.lit(1)).alias("total_records"))


ROW_COUNT_SQL = "SELECT COUNT(*) AS total_records FROM replica_rows"


def ordered_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First ``n`` replica rows in key order, numbered from 1."""
    order = [F.col("id").asc(), F.col("last_updated").asc(), F.col("name").asc_nulls_first()]
    top = load(spark, folder, "replica_rows").orderBy(*order).limit(n)
    # numbering runs on the n rows left after the top-n, not on the table
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "id", "name", "email")


ORDERED_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id, last_updated, name NULLS FIRST) AS INTEGER) AS pos, id, name, email
FROM replica_rows ORDER BY id, last_updated, name NULLS FIRST LIMIT 20
"""


def state_as_of(
    spark: SparkSession, folder: str, cutoff_ms: int = AS_OF_CUTOFF_MS, description: str = AS_OF_LABEL
) -> DataFrame:
    """The account table as it stood just before ``cutoff_ms``, with a label."""
    changes = E.flatten(E.before(change_log(spark, folder), cutoff_ms), ACCOUNTS)
    latest = L.latest_per_key(changes.where(F.col("id").isNotNull()), ACCOUNTS)
    return latest.where(F.col("op").isin("r", "c", "u")).select("id", "name", "email", F.lit(description).alias("description"))


def _as_of_sql(cutoff: int, description: str) -> str:
    return f"""
SELECT id, name, email, '{description}' AS description FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL AND ts_ms < {cutoff})
WHERE rn = 1 AND op IN ('r', 'c', 'u')
"""


STATE_AS_OF_SQL = _as_of_sql(AS_OF_CUTOFF_MS, AS_OF_LABEL)

RELATIVE_NOW = dt.datetime(2026, 3, 20, 12, 0, 0, 500000, tzinfo=dt.timezone.utc)


def state_as_of_relative(
    spark: SparkSession, folder: str, now: dt.datetime = RELATIVE_NOW, hours: int = 2
) -> DataFrame:
    """The account table as it stood ``hours`` before ``now`` (cut to whole seconds)."""
    cutoff = relative_cutoff_ms(now, hours=hours)
    return state_as_of(spark, folder, cutoff, f"state as of {hours} hours ago")


STATE_AS_OF_RELATIVE_SQL = _as_of_sql(1774000800000, "state as of 2 hours ago")


def daily_account_states(spark: SparkSession, folder: str) -> DataFrame:
    """The account table as it stood at the start of every UTC day on which something changed."""
    changes = E.flatten(change_log(spark, folder), ACCOUNTS).where("id is not null")
    days = changes.select((F.floor(F.col("ts_ms") / DAY_MS) * DAY_MS).alias("cutoff_ms")).distinct()
    return states_as_of(changes, days).select("cutoff_ms", "id", "name", "email")


DAILY_ACCOUNT_STATES_SQL = f"""
WITH c AS (SELECT * FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL),
d AS (SELECT DISTINCT ts_ms // {DAY_MS} * {DAY_MS} AS cutoff_ms FROM c)
SELECT cutoff_ms, id, name, email FROM (
  SELECT d.cutoff_ms, c.*, ROW_NUMBER() OVER (PARTITION BY cutoff_ms, id ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM c JOIN d ON c.ts_ms < d.cutoff_ms)
WHERE rn = 1 AND op IN ('r', 'c', 'u')
"""
